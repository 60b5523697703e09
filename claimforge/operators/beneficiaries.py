"""Patient demographics.

The source files have one or more rows per patient and year. Joining them to claims on the patient ID
alone would fan out the claims, so every join uses one of the two deduplicated tables defined here.
"""

from pyspark.sql import DataFrame

from claimforge.functions.columns import alias_expressions
from claimforge.functions.frames import align_columns
from claimforge.functions.text import as_text, as_whole_number
from claimforge.layout import BENEFICIARY_COLUMNS

DEMOGRAPHICS = {
    "state_code": as_text,
    "age_at_end_ref_yr": as_whole_number,
    "sex_ident_cd": as_text,
    "bene_race_cd": as_text,
    "esrd_ind": as_text,
}


def beneficiary_snapshots(raw: DataFrame) -> DataFrame:
    """Parse the demographic columns of the yearly files without filtering or deduplicating rows."""
    return align_columns(raw, ("file_year", *BENEFICIARY_COLUMNS)).selectExpr(
        f"{as_text('bene_id')} AS bene_id",
        "file_year",
        *(f"{parse(column)} AS {column}" for column, parse in DEMOGRAPHICS.items()),
        f"{as_whole_number('bene_enrollmt_ref_yr')} AS bene_enrollmt_ref_yr",
    )


def patient_years(snapshots: DataFrame) -> DataFrame:
    """Deduplicate to one row per patient and year, resolving conflicts with each column's maximum."""
    max_exprs = {column: f"max({column})" for column in DEMOGRAPHICS}
    return (
        snapshots.filter("bene_id IS NOT NULL")
        .groupBy("bene_id", "file_year")
        .agg(*alias_expressions(**max_exprs))
    )


def latest_patients(snapshots: DataFrame) -> DataFrame:
    """Return the latest :func:`patient_years` record for each patient.

    Taking the maximum (year, value) struct selects the latest year and merges its rows in one aggregation.
    The output is also valid input, so new files can be merged into stored patients in any order.
    """
    latest_exprs = {
        column: f"max(struct(file_year, {column})).{column}" for column in DEMOGRAPHICS
    }
    valid_snapshots = snapshots.filter("bene_id IS NOT NULL")
    return valid_snapshots.groupBy("bene_id").agg(
        *alias_expressions(file_year="max(file_year)", **latest_exprs)
    )
