"""Fit, calibrate and apply anomaly detection models."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimforge.anomaly.features import has_features
from claimforge.anomaly.forest import NEUTRAL_SCORE, Forest, ForestOptions, fit_forest
from claimforge.layout import HIGH_RISK, NORMAL
from claimforge.operators.ordering import exact_quantile
from claimforge.workspace import materialize_with_count, materialize_as_parquet

# Expected fraction of anomalous rows: default and allowed range.
CONTAMINATION = 0.03
MIN_CONTAMINATION, MAX_CONTAMINATION = 0.01, 0.25


@dataclass(frozen=True)
class Detection:
    """A calibrated model, its scored and labeled training rows, and their count."""

    model: Forest
    scored: DataFrame
    row_count: int


def check_contamination(contamination: float) -> None:
    """Raise ``ValueError`` if ``contamination`` is outside the allowed range."""
    if not MIN_CONTAMINATION <= contamination <= MAX_CONTAMINATION:
        raise ValueError(
            f"contamination must be {MIN_CONTAMINATION} to {MAX_CONTAMINATION}, not {contamination}"
        )


def detect_anomalies(
    df: DataFrame,
    features: Sequence[str],
    contamination: float = CONTAMINATION,
    options: ForestOptions = ForestOptions(),
) -> Detection:
    """Fit an isolation forest on numeric columns and flag the lowest-scoring ``contamination`` fraction of rows.

    Rows with a missing feature are dropped. The rest are returned with ``anomaly_severity`` (negative if and
    only if the row is flagged) and the labels from :func:`add_anomaly_labels` appended. Scans ``df`` twice: to
    materialize the features, which fitting reads several times, and to materialize the scored rows.
    """
    check_contamination(contamination)
    if not features or not set(features) <= set(df.columns):
        raise ValueError(
            f"features must be some of {', '.join(df.columns)}, not {list(features)}"
        )
    valid_df = df.filter(has_features(features))
    features_df, row_count = materialize_with_count(
        valid_df.selectExpr(*(f"double({name}) AS {name}" for name in features))
    )
    model = fit_forest(features_df, features, options, row_count)
    scored_df = materialize_as_parquet(model.score(valid_df).drop("mean_path_length"))
    cutoff = (
        exact_quantile(scored_df, "raw_score", contamination, row_count)
        if row_count
        else NEUTRAL_SCORE
    )
    return Detection(
        replace(model, cutoff=cutoff), _add_severity(scored_df, cutoff), row_count
    )


def apply_model(df: DataFrame, model: Forest) -> DataFrame:
    """Score and label a batch or streaming DataFrame using a calibrated model from :func:`detect_anomalies`."""
    if model.cutoff is None:
        raise ValueError("The model has no cutoff. Fit it with detect_anomalies.")
    scored_df = model.score(df.filter(has_features(model.features))).drop(
        "mean_path_length"
    )
    return _add_severity(scored_df, model.cutoff)


def _add_severity(scored_df: DataFrame, cutoff: float) -> DataFrame:
    severity_df = scored_df.withColumn(
        "anomaly_severity", F.col("raw_score") - cutoff
    ).drop("raw_score")
    return add_anomaly_labels(severity_df, "anomaly_severity < 0")


def add_anomaly_labels(df: DataFrame, condition: str) -> DataFrame:
    """Add ``anomaly_score`` (-1 or 1) and ``risk_category``, flagging rows that match the SQL ``condition``."""
    return df.withColumns(
        {
            "anomaly_score": F.expr(f"IF({condition}, -1, 1)"),
            "risk_category": F.expr(f"IF({condition}, '{HIGH_RISK}', '{NORMAL}')"),
        }
    )
