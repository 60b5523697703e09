"""Queries for each stage of the anomaly detection pipeline, and reports on flagged claims."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from claimforge.anomaly import features, flags
from claimforge.anomaly.detection import detect_anomalies
from claimforge.anomaly.features import CLAIM_FEATURES, DRUG_FEATURES
from claimforge.anomaly.forest import Forest, fit_forest, read_nodes
from claimforge.anomaly.scaling import fit_scales, standardize
from claimforge.functions.frames import union_by_name
from claimforge.jobs.scoring import (
    ALL_SCORES,
    NothingToScoreError,
    export_most_severe,
    run_anomaly_detection,
)
from claimforge.jobs.screening import run_claim_screening
from claimforge.layout import INPATIENT
from claimforge.plans import inputs
from claimforge.workspace import materialize, materialize_with_count, new_scratch_path

_STAY_COLUMNS = (
    "bene_id",
    "clm_id",
    "prvdr_num",
    "clm_pmt_amt",
    "clm_utlztn_day_cnt",
    "line_item_count",
)
_DRUG_EVENT_COLUMNS = ("pde_id", "bene_id", "srvc_dt", *DRUG_FEATURES)
SCORED_DRUG_EVENT_COLUMNS = (*_DRUG_EVENT_COLUMNS, "anomaly_score", "anomaly_severity")

_FEATURE_TYPES = dict.fromkeys(
    ("bene_id", "clm_id", "prvdr_num"), "STRING"
) | dict.fromkeys(CLAIM_FEATURES, "DOUBLE")
_SCORED_TYPES = _FEATURE_TYPES | {
    "anomaly_score": "INT",
    "anomaly_severity": "DOUBLE",
    "risk_category": "STRING",
}


def _load_stays(spark: SparkSession, raw_dir: str) -> DataFrame:
    return materialize(inputs.claims(spark, raw_dir, INPATIENT).select(*_STAY_COLUMNS))


def _cast_columns(rows: DataFrame, column_types: dict[str, str]) -> DataFrame:
    return rows.selectExpr(
        *(
            f"CAST({column} AS {dtype}) AS {column}"
            for column, dtype in column_types.items()
        )
    )


def feature_coverage_audit(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Report how many inpatient claims the model cannot score, and why."""
    return features.compute_feature_coverage(inputs.claims(spark, raw_dir, INPATIENT))


def unscored_claims(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return the inpatient claims that the model cannot score, each with a reason, for manual review."""
    unscored = features.build_review_queue(
        features.add_provider_baselines(_load_stays(spark, raw_dir))
    )
    return unscored.select(
        "bene_id", "clm_id", "prvdr_num", "clm_pmt_amt", "provider_claims", "reason"
    )


def provider_baselines(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Compare each inpatient claim's payment with its provider's mean payment."""
    stays = inputs.claims(spark, raw_dir, INPATIENT).select(
        "bene_id", "clm_id", "prvdr_num", "clm_pmt_amt"
    )
    return features.add_provider_baselines(materialize(stays))


def claim_features(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Build the four model features for inpatient claims, excluding claims with a missing feature."""
    return _cast_columns(
        features.build_claim_features(_load_stays(spark, raw_dir)), _FEATURE_TYPES
    )


def standardize_features(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Standardize the four features to zero mean and unit variance."""
    claims = claim_features(spark, raw_dir)
    return standardize(claims, fit_scales(claims, CLAIM_FEATURES)).drop(
        "prvdr_num", *CLAIM_FEATURES
    )


def fit_isolation_forest(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Fit the model on inpatient claims, save it with its scaling parameters, and return the saved tree nodes."""
    model_dir = new_scratch_path(spark, "model")
    fit_forest(claim_features(spark, raw_dir), CLAIM_FEATURES).save(spark, model_dir)
    return read_nodes(spark, model_dir)


def score_claims(
    spark: SparkSession, raw_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Score inpatient claims with the model in ``model_dir``. If it is omitted, fit and save a model first."""
    claims, row_count = materialize_with_count(
        claim_features(spark, raw_dir).drop("prvdr_num")
    )
    if model_dir is None:
        model_dir = new_scratch_path(spark, "model")
        fit_forest(claims, CLAIM_FEATURES, row_count=row_count).save(spark, model_dir)
    return Forest.load(spark, model_dir).score(claims).drop(*CLAIM_FEATURES)


def anomaly_detection_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stage, score and export inpatient claims, and return the exported features and labels."""
    staged_dir = inputs.stage_inputs(spark, raw_dir, [INPATIENT])
    try:
        exports = run_anomaly_detection(
            spark, staged_dir, new_scratch_path(spark, "scores")
        )
    except NothingToScoreError:
        return spark.createDataFrame(
            [], ", ".join(f"{name} {dtype}" for name, dtype in _SCORED_TYPES.items())
        )
    return _cast_columns(exports.written[ALL_SCORES].read(spark), _SCORED_TYPES)


def new_claim_screening_job(
    spark: SparkSession, raw_dir: str, first_new_date: date = date(2023, 1, 1)
) -> DataFrame:
    """Fit and save a model on historical inpatient claims, then screen the new claims.

    Claims routed to manual review have no score.
    """
    staged_dir = inputs.stage_inputs(spark, raw_dir, [INPATIENT])
    exports = run_claim_screening(
        spark, staged_dir, new_scratch_path(spark, "screening"), first_new_date
    )
    score_columns = (
        "history_claims",
        "provider_payment_deviation",
        "anomaly_score",
        "anomaly_severity",
    )
    return union_by_name(
        table.read(spark) for table in exports.written.values()
    ).select(*_STAY_COLUMNS, *score_columns)


def provider_flag_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Aggregate anomaly flags by hospital to identify unusual billing."""
    claims = features.add_provider_baselines(_load_stays(spark, raw_dir)).select(
        "prvdr_num", *CLAIM_FEATURES
    )
    return flags.summarize_flags_by_provider(
        detect_anomalies(claims, CLAIM_FEATURES).scored
    )


def drug_event_anomalies(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Score prescription drug events and flag those with an anomalous cost, quantity or days' supply."""
    events = inputs.drug_events(spark, raw_dir).select(*_DRUG_EVENT_COLUMNS)
    return detect_anomalies(events, DRUG_FEATURES).scored.select(
        *SCORED_DRUG_EVENT_COLUMNS
    )


def most_severe_claims(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Export and return the 20 most severe flagged claims from the pre-scored input."""
    scored_path = inputs.scored_claims_path(spark, raw_dir)
    return export_most_severe(
        spark, scored_path, new_scratch_path(spark, "flags")
    ).read(spark)


def flag_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Summarize flagged claims in the pre-scored input: count, percentage, total payment and mean severity."""
    return flags.summarize_flags(inputs.scored_claims(spark, raw_dir))


def contamination_sweep(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Summarize the pre-scored claims that would be flagged at each contamination rate from 1% to 25%."""
    return flags.sweep_contamination(inputs.scored_claims(spark, raw_dir))


def approx_label_anomalies(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Relabel the pre-scored claims at 3% contamination using an approximate cutoff."""
    severities = inputs.scored_claims(spark, raw_dir).select(
        "bene_id", "clm_id", "anomaly_severity"
    )
    return flags.relabel_with_approx_cutoff(severities)
