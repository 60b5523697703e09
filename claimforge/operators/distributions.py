"""Aggregations for the distribution charts, per care setting.

Every broadcast DataFrame in this module has one row per care setting.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimforge.functions.columns import alias_expressions
from claimforge.functions.measures import CLAIM_MONTH

HISTOGRAM_BINS = 40
DENSITY_POINTS = 200


def payment_histogram(claims: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Count positive payments in equal-width bins from minimum to maximum; the last bin includes the maximum.

    Empty bins are included, and a setting with one distinct payment value has a single bin. Binning uses
    decimal arithmetic, so rounding error never puts a payment on a bin edge into the lower bin.
    """
    payments = claims.filter("clm_pmt_amt > 0").select("claim_type", "clm_pmt_amt")
    ranges = payments.groupBy("claim_type").agg(
        *alias_expressions(
            least="min(clm_pmt_amt)", span="max(clm_pmt_amt) - min(clm_pmt_amt)"
        )
    )
    bin_expr = (
        f"IF(span = 0, 1, least((clm_pmt_amt - least) * {bins} DIV span + 1, {bins}))"
    )
    binned_payments = payments.join(F.broadcast(ranges), "claim_type").selectExpr(
        *ranges.columns, f"int({bin_expr}) AS bin", "1L AS n"
    )
    empty_bins = ranges.selectExpr(
        "*", f"explode(sequence(1, IF(span = 0, 1, {bins}))) AS bin", "0L AS n"
    )
    return (
        binned_payments.unionByName(empty_bins)
        .groupBy(*ranges.columns, "bin")
        .agg(*alias_expressions(n="sum(n)"))
        .selectExpr(
            "claim_type",
            "bin",
            f"double(least + (bin - 1) * span / {bins}L) AS lo",
            f"double(least + bin * span / {bins}L) AS hi",
            "n",
        )
    )


def payment_density(
    claims: DataFrame, num_points: int = DENSITY_POINTS, bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Compute a Gaussian kernel density estimate of positive payments on an evenly spaced grid.

    The bandwidth follows Scott's rule. ``scaled`` is in claims per bin, to overlay :func:`payment_histogram`.
    Settings with fewer than two distinct payments are omitted. Each distinct payment is evaluated once and
    weighted by its frequency.
    """
    payments = claims.filter("clm_pmt_amt > 0").selectExpr(
        "claim_type", "double(clm_pmt_amt) AS payment"
    )
    kde_params = (
        payments.groupBy("claim_type")
        .agg(
            *alias_expressions(
                n="count(*)",
                least="min(payment)",
                step=f"(max(payment) - min(payment)) / {num_points - 1}",
                bandwidth="stddev_samp(payment) * pow(count(*), -0.2D)",
            )
        )
        .filter("step > 0")
    )
    return (
        payments.groupBy("claim_type", "payment")
        .agg(*alias_expressions(weight="count(*)"))
        .join(F.broadcast(kde_params), "claim_type")
        .selectExpr("*", f"explode(sequence(0, {num_points - 1})) AS i")
        .withColumn("z", F.expr("(least + i * step - payment) / bandwidth"))
        .groupBy("claim_type", "i")
        .agg(
            *alias_expressions(
                x="max(least + i * step)",
                density="sum(weight * exp(-z * z / 2)) / max(n * bandwidth * sqrt(2 * pi()))",
                claims_per_bin=f"max(n * step) * {num_points - 1} / {bins}",
            )
        )
        .selectExpr(
            "claim_type", "i", "x", "density", "density * claims_per_bin AS scaled"
        )
    )


def monthly_claim_volume(
    claims: DataFrame, group_by: Sequence[str] = ("claim_type",)
) -> DataFrame:
    """Count dated claims per calendar month, zero-filling gaps between each group's first and last month."""
    dated_claims = claims.filter("clm_from_dt IS NOT NULL")
    monthly_counts = dated_claims.groupBy(
        *group_by, *alias_expressions(busy_month=CLAIM_MONTH)
    ).agg(*alias_expressions(claims="count(*)"))
    next_active_month = F.lead("busy_month").over(
        Window.partitionBy(*group_by).orderBy("busy_month")
    )
    month_sequence = "sequence(busy_month, coalesce(add_months(following, -1), busy_month), INTERVAL 1 MONTH)"
    return (
        monthly_counts.withColumn("following", next_active_month)
        .selectExpr("*", f"explode({month_sequence}) AS month")
        .selectExpr(*group_by, "month", "IF(month = busy_month, claims, 0) AS n")
    )
