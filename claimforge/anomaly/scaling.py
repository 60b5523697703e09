"""Z-score standardization of features."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

SIGNIFICANT_DIGITS = 11

_SHORT_NAMES = {
    "clm_pmt_amt": "payment",
    "clm_utlztn_day_cnt": "stay",
    "line_item_count": "lines",
    "provider_payment_deviation": "deviation",
}


class FeatureScale(NamedTuple):
    """The mean and population standard deviation of a feature; ``deviation`` is 0 for a constant feature."""

    feature: str
    mean: float
    deviation: float

    @property
    def z_name(self) -> str:
        """The name of the standardized column."""
        return f"z_{_SHORT_NAMES.get(self.feature, self.feature)}"

    @property
    def z_score(self) -> str:
        """The SQL expression for the standardized value, which is 0 for a constant feature."""
        if self.deviation == 0:
            return "0D"
        return f"(double({self.feature}) - double('{self.mean!r}')) / double('{self.deviation!r}')"


def fit_scales(df: DataFrame, features: Sequence[str]) -> list[FeatureScale]:
    """Compute the mean and standard deviation of ``features``, which must be non-null. Scans ``df`` twice.

    Each feature is first divided by the largest power of two not exceeding its maximum absolute value. This
    loses no precision and prevents overflow or underflow when very large or very small values are squared.
    """
    ranges = df.selectExpr(
        *(f"array(min(double({f})), max(double({f})))" for f in features)
    ).first()
    scale_factors = [
        math.ldexp(0.5, math.frexp(max(-(min_val or 0), max_val or 0))[1])
        for min_val, max_val in ranges
    ]
    scaled_exprs = (
        f"double({feature}) / double('{factor!r}')"
        for feature, factor in zip(features, scale_factors)
    )
    moments = df.selectExpr(
        *(f"array(avg({expr}), stddev_pop({expr}))" for expr in scaled_exprs)
    ).first()
    return [
        (
            FeatureScale(feature, min_val or 0.0, 0.0)
            if min_val == max_val
            else _build_rounded_scale(feature, mean * factor, stddev * factor)
        )
        for feature, (min_val, max_val), factor, (mean, stddev) in zip(
            features, ranges, scale_factors, moments
        )
    ]


def _build_rounded_scale(feature: str, mean: float, stddev: float) -> FeatureScale:
    stddev = max(stddev, math.ulp(0))
    # The last digits of a floating-point sum depend on row order. Round them off to keep the model reproducible.
    decimal_places = SIGNIFICANT_DIGITS - math.ceil(math.log10(stddev))
    return FeatureScale(
        feature, round(mean, decimal_places) + 0.0, round(stddev, decimal_places)
    )


def standardize(df: DataFrame, scales: Sequence[FeatureScale]) -> DataFrame:
    """Add a standardized ``z_`` column for each feature in ``scales``."""
    return df.selectExpr(
        "*", *(f"{scale.z_score} AS {scale.z_name}" for scale in scales)
    )
