"""Ingest delivered files and clean raw records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimforge.jobs.cleaning import REPORT, run_cleaning
from claimforge.jobs.deliveries import import_lines
from claimforge.jobs.refresh import IncrementalRefresh, refresh_from_lines
from claimforge.layout import INPATIENT
from claimforge.operators import cleaning, deliveries
from claimforge.plans import inputs
from claimforge.sources.raw import RawFolder
from claimforge.workspace import new_scratch_path


def cleaning_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Clean and export each raw input and return its row counts and payment total."""
    exports = run_cleaning(
        spark, raw_dir, new_scratch_path(spark, "clean"), compression="gzip"
    )
    return exports.written[REPORT].read(spark).drop("clipped_amounts", "overlong_lines")


def delivery_import_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Import the delivered files into raw tables and return each file's load status and row counts."""
    return import_lines(
        RawFolder(spark, raw_dir).delivered_lines(), new_scratch_path(spark, "imported")
    )


def delivery_refresh_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stage earlier deliveries, incrementally merge the latest, and return the claims for all seven settings."""
    lines = RawFolder(spark, raw_dir).delivered_lines()
    staged_dir = new_scratch_path(spark, "staged")
    latest_delivery_id = lines.agg(F.max("delivery_id")).first()[0]
    for batch_filter in (
        F.col("delivery_id") < latest_delivery_id,
        F.col("delivery_id") == latest_delivery_id,
    ):
        refresh_from_lines(lines.filter(batch_filter), staged_dir)
    claim_columns = (
        column
        for column in deliveries.CLAIM_FILE_COLUMNS
        if not column.startswith("line_")
    )
    staged_claims = IncrementalRefresh(spark, staged_dir).claims.table.read()
    return staged_claims.selectExpr(
        "lower(claim_type) AS setting", *claim_columns, "line_item_count"
    )


def read_claim_files(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Parse the delivered claim files into one DataFrame of string fields, using each file's own header."""
    return deliveries.parse_claim_files(RawFolder(spark, raw_dir).delivered_lines())


def read_beneficiary_years(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Clean and union the delivered yearly beneficiary files, handling schema drift."""
    return deliveries.parse_beneficiary_files(
        RawFolder(spark, raw_dir).delivered_lines()
    )


def duplicate_upload_check(spark: SparkSession, raw_dir: str) -> DataFrame:
    """List every delivered file, with the original file's name for duplicate uploads."""
    return deliveries.duplicate_uploads(RawFolder(spark, raw_dir).delivered_lines())


def read_scored_claims(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Read the pre-scored claims with explicit types, preserving their IDs."""
    return inputs.scored_claims(spark, raw_dir)


def clean_claim_lines(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return deduplicated inpatient claim lines with parsed amounts and dates."""
    return cleaning.clean_claim_lines(
        RawFolder(spark, raw_dir).read(INPATIENT.name, INPATIENT.columns)
    )


def clean_drug_events(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return typed drug events that have an ID and a service date."""
    return inputs.drug_events(spark, raw_dir)


def clean_beneficiary_years(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return deduplicated rows from all yearly beneficiary files, tagged with their reference year."""
    return cleaning.clean_beneficiary_years(RawFolder(spark, raw_dir).beneficiaries())
