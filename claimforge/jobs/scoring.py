"""Flag anomalous inpatient claims for fraud review, and read and export scored files."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from claimforge.anomaly import flags
from claimforge.anomaly.detection import (
    CONTAMINATION,
    check_contamination,
    detect_anomalies,
)
from claimforge.anomaly.features import (
    CLAIM_FEATURES,
    DRUG_FEATURES,
    compute_feature_coverage,
    add_provider_baselines,
    build_review_queue,
)
from claimforge.anomaly.forest import ForestOptions
from claimforge.jobs.exports import Exports, JobError, export_tables
from claimforge.layout import INPATIENT, SCORED_CLAIM_COLUMNS
from claimforge.operators.cleaning import clean_drug_events, clean_scored_claims
from claimforge.sources.delimited import WrittenTable, write_table
from claimforge.sources.raw import RawFolder, read_raw
from claimforge.sources.staged import StagedTables

log = logging.getLogger(__name__)

ALL_SCORES = "flagged_claims_full"
SEVERE_FLAGS = "flagged_claims_sample"
FLAG_SUMMARY = "flag_summary"
FEATURE_COVERAGE = "feature_coverage"
UNSCORED_CLAIMS = "unscored_claims"


class NothingToScoreError(JobError):
    """Raised when no row has all the required features."""


def run_anomaly_detection(
    spark: SparkSession,
    staged_dir: str,
    out_dir: str,
    features: Sequence[str] = CLAIM_FEATURES,
    contamination: float = CONTAMINATION,
    forest_options: ForestOptions = ForestOptions(),
    export_sample_size: int = flags.DEFAULT_SEVERE_CLAIM_COUNT,
) -> Exports:
    """Score the staged inpatient claims and overwrite five CSV outputs.

    ``flagged_claims_full`` contains every scored claim, and ``flagged_claims_sample`` the ``export_sample_size``
    most severe flagged claims. ``flag_summary`` counts scored and flagged claims. ``feature_coverage`` counts
    claims with no provider, low history or incomplete features. ``unscored_claims`` lists the claims with
    incomplete features and the reason, for manual review. ``forest_options`` sets the seed and per-tree sample size.

    Raises:
        NothingToScoreError: If no claim can be scored, in which case no output is written.
    """
    check_contamination(contamination)
    flags.check_severe_count(export_sample_size)
    claims = StagedTables(spark, staged_dir).claims(INPATIENT).drop("claim_type")
    claims_with_baselines = add_provider_baselines(claims)
    detection = detect_anomalies(
        claims_with_baselines, features, contamination, forest_options
    )
    if detection.row_count == 0:
        raise NothingToScoreError(
            f"No claim can be scored: {compute_feature_coverage(claims, features).first().asDict()}"
        )

    scored_claims = detection.scored
    builders = {
        ALL_SCORES: lambda: scored_claims,
        SEVERE_FLAGS: lambda: flags.get_most_severe_claims(
            scored_claims, export_sample_size
        ).drop("position"),
        FLAG_SUMMARY: lambda: flags.summarize_flags(scored_claims),
        FEATURE_COVERAGE: lambda: compute_feature_coverage(claims, features),
        UNSCORED_CLAIMS: lambda: build_review_queue(claims_with_baselines, features),
    }
    exports = export_tables(spark, builders, out_dir).raise_failures()
    if log.isEnabledFor(logging.INFO):
        for name in (FEATURE_COVERAGE, FLAG_SUMMARY):
            log.info("%s: %s", name, exports.written[name].read(spark).first().asDict())
    return exports


def save_drug_model(
    spark: SparkSession,
    raw_dir: str,
    model_dir: str,
    contamination: float = CONTAMINATION,
) -> None:
    """Fit the model on all drug events and save its scaling parameters, forest and threshold for later scoring."""
    training_df = clean_drug_events(RawFolder(spark, raw_dir).drug_events()).select(
        *DRUG_FEATURES
    )
    detection = detect_anomalies(training_df, DRUG_FEATURES, contamination)
    if detection.row_count == 0:
        raise NothingToScoreError(
            f"No prescription has all of {', '.join(DRUG_FEATURES)}; no model was saved."
        )
    detection.model.save(spark, model_dir)


def read_scored_file(spark: SparkSession, path: str) -> DataFrame:
    """Read typed scored claims from a CSV file with a case-insensitive header, or from its Parquet equivalent."""
    return clean_scored_claims(
        read_raw(spark, path, SCORED_CLAIM_COLUMNS, separator=",")
    )


def export_most_severe(
    spark: SparkSession,
    scored_path: str,
    out_dir: str,
    count: int = flags.DEFAULT_SEVERE_CLAIM_COUNT,
) -> WrittenTable:
    """Overwrite ``most_severe_claims`` with a scored file's most severe flagged claims (header only if none)."""
    severe_claims = flags.get_most_severe_claims(
        read_scored_file(spark, scored_path), count
    )
    output_df = severe_claims.select(
        "position", *flags.TIE_BREAKERS, "anomaly_severity"
    )
    return write_table(output_df, f"{out_dir}/most_severe_claims")
