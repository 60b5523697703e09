"""Data-quality reports."""

from pyspark.sql import DataFrame, SparkSession

from claimforge.layout import ALL_SETTINGS, DRUG_EVENTS, INPATIENT, REPORTED_SETTINGS
from claimforge.operators import quality, sketches
from claimforge.operators.claims import aggregate_claim_lines
from claimforge.plans import inputs
from claimforge.sources.raw import RawFolder

_CLAIM_FILES = tuple(setting.name for setting in ALL_SETTINGS)


def raw_column_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Profile missing values and approximate distinct counts for each column in the claim and drug files."""
    tables = RawFolder(spark, raw_dir).read_all([*_CLAIM_FILES, DRUG_EVENTS])
    return sketches.column_profile(
        {f"raw_{name}": table for name, table in tables.items()}
    )


def cleaning_audit(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Count the rows dropped, amounts clipped and duplicates removed when cleaning each of the seven claim files."""
    return quality.cleaning_audit(RawFolder(spark, raw_dir).read_all(_CLAIM_FILES))


def duplicate_claim_check(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Find claim IDs shared by more than one institutional or DME claim."""
    return quality.reused_claim_ids(inputs.claims(spark, raw_dir, *REPORTED_SETTINGS))


def claim_line_conflicts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Find inpatient claims whose lines have conflicting claim-level values, with one row per claim and field."""
    return quality.claim_line_conflicts(
        RawFolder(spark, raw_dir).claim_lines(INPATIENT)
    ).drop("claim_type")


def line_overcount_audit(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Measure how much summing raw claim lines would overstate each setting's spending."""
    return quality.line_overcount_audit(
        RawFolder(spark, raw_dir).claim_lines(*REPORTED_SETTINGS)
    )


def row_count_reconciliation(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return raw line and claim counts for the five reported settings, plus drug event and beneficiary row counts."""
    lines = RawFolder(spark, raw_dir).claim_lines(*REPORTED_SETTINGS)
    return quality.row_count_reconciliation(
        lines,
        aggregate_claim_lines(lines),
        inputs.drug_events(spark, raw_dir),
        inputs.snapshots(spark, raw_dir),
    )


def null_payment_check(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Count claims with no parseable payment on any line, for each of the five reported settings."""
    return quality.null_payment_check(inputs.claims(spark, raw_dir, *REPORTED_SETTINGS))
