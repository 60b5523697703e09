"""Typed input DataFrames for the predefined queries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from claimforge.jobs.scoring import read_scored_file
from claimforge.jobs.staging import stage_tables
from claimforge.layout import (
    INSTITUTIONAL,
    REPORTED_SETTINGS,
    SCORED_CLAIMS,
    CareSetting,
)
from claimforge.operators.beneficiaries import beneficiary_snapshots
from claimforge.operators.claims import aggregate_claim_lines
from claimforge.operators.cleaning import clean_drug_events
from claimforge.operators.financial import cost_ledger
from claimforge.sources.raw import RawFolder
from claimforge.sources.staged import claims_table
from claimforge.workspace import new_scratch_path


def claims(spark: SparkSession, raw_dir: str, *settings: CareSetting) -> DataFrame:
    """Aggregate the given care settings' claim lines into claims in a single shuffle."""
    return aggregate_claim_lines(RawFolder(spark, raw_dir).claim_lines(*settings))


def facility_claims(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Load the claims for the four institutional settings."""
    return claims(spark, raw_dir, *INSTITUTIONAL)


def drug_events(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Load and clean the drug events."""
    return clean_drug_events(RawFolder(spark, raw_dir).drug_events())


def snapshots(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Load typed snapshots from the yearly beneficiary files."""
    return beneficiary_snapshots(RawFolder(spark, raw_dir).beneficiaries())


def ledger(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Build the cost ledger of all institutional, DME and drug spending."""
    return cost_ledger(
        claims(spark, raw_dir, *REPORTED_SETTINGS), drug_events(spark, raw_dir)
    )


def scored_claims_path(spark: SparkSession, raw_dir: str) -> str:
    """Return the path to the externally scored claims."""
    return RawFolder(spark, raw_dir).locate(SCORED_CLAIMS)


def scored_claims(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Load the externally scored claims with typed columns."""
    return read_scored_file(spark, scored_claims_path(spark, raw_dir))


def stage_inputs(
    spark: SparkSession,
    raw_dir: str,
    settings: Sequence[CareSetting],
    *other_tables: str
) -> str:
    """Stage the claims for ``settings`` and any ``other_tables`` in a new scratch directory and return its path."""
    table_names = [*map(claims_table, settings), *other_tables]
    return stage_tables(
        spark, raw_dir, new_scratch_path(spark, "staged"), table_names
    ).path
