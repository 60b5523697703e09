"""Care transitions from a hospital to a skilled nursing facility (SNF) shortly after discharge.

Joining on patient ID alone would compare all of a patient's stays with all of their SNF claims in one task.
Instead, dates are bucketed into blocks the length of the follow-up window, and the block is added to the join key:
an admission can only match a discharge in the same or the previous block. Skewed blocks are split further.
"""

from pyspark.sql import DataFrame

from claimforge.functions.columns import hash_prefixed_key, alias_expressions
from claimforge.functions.measures import percent
from claimforge.operators.claims import filter_has_provider
from claimforge.operators.joins import salted_many_to_many_join

# An SNF claim matches a stay if it starts between 0 and this many days after discharge, inclusive.
FOLLOW_UP_DAYS = 30

PATIENT_BLOCK_KEY = ["bene_id", "block"]


def discharges(stays: DataFrame, days: int) -> DataFrame:
    """Filter to stays with a patient ID and end date, and add the ``discharged`` date and its ``block``."""
    return stays.filter("bene_id IS NOT NULL AND clm_thru_dt IS NOT NULL").selectExpr(
        "*",
        "clm_thru_dt AS discharged",
        f"{date_block_expr('clm_thru_dt', days)} AS block",
    )


def admissions(snf_claims: DataFrame, days: int) -> DataFrame:
    """Return SNF claims with a patient ID and start date (``admitted``), one row per candidate discharge ``block``."""
    block_expr = date_block_expr("clm_from_dt", days)
    return snf_claims.filter(
        "bene_id IS NOT NULL AND clm_from_dt IS NOT NULL"
    ).selectExpr(
        "*",
        "clm_from_dt AS admitted",
        f"explode(array({block_expr} - 1, {block_expr})) AS block",
    )


def date_block_expr(date_column: str, days: int) -> str:
    """Build a SQL expression that maps a date to its block index, using blocks of ``days + 1`` days."""
    return f"int(floor(unix_date({date_column}) / {days + 1}))"


def care_transitions(
    stays: DataFrame, snf_claims: DataFrame, days: int = FOLLOW_UP_DAYS
) -> DataFrame:
    """Join each hospital stay to the same patient's SNF claims that start within ``days`` days after discharge."""
    discharges_df = discharges(stays, days).selectExpr(
        *PATIENT_BLOCK_KEY, "discharged", "clm_id AS inpatient_claim"
    )
    admissions_df = admissions(snf_claims, days).selectExpr(
        *PATIENT_BLOCK_KEY, "admitted", "clm_id AS snf_claim"
    )
    return (
        salted_many_to_many_join(discharges_df, admissions_df, PATIENT_BLOCK_KEY)
        .filter(f"datediff(admitted, discharged) BETWEEN 0 AND {days}")
        .selectExpr(
            "bene_id AS patient_id",
            "inpatient_claim",
            "discharged AS hospital_discharge_date",
            "snf_claim",
            "admitted AS snf_admission_date",
        )
    )


def hospital_transition_rates(
    stays: DataFrame, snf_claims: DataFrame, days: int = FOLLOW_UP_DAYS
) -> DataFrame:
    """Compute each hospital's SNF transition count and rate, and the mean days to the first SNF admission.

    To avoid a many-to-many join, each discharge joins to one array of admission dates spanning at most two blocks.
    """
    # The hash prefix also forces a separate shuffle for the join, which Spark needs to split a skewed block.
    by_block = admissions(snf_claims, days).groupBy(
        hash_prefixed_key(*PATIENT_BLOCK_KEY)
    )
    admission_dates = by_block.agg(*alias_expressions(days="collect_set(admitted)"))
    wait_days_expr = (
        "datediff(array_min(filter(days, day -> day >= discharged)), discharged)"
    )
    return (
        discharges(filter_has_provider(stays), days)
        .join(admission_dates, PATIENT_BLOCK_KEY, "left")
        .selectExpr("prvdr_num", f"{wait_days_expr} AS wait")
        .groupBy("prvdr_num")
        .agg(
            *alias_expressions(
                discharges="count(*)",
                followed_discharges=f"count_if(wait <= {days})",
                followed_pct=percent(f"count_if(wait <= {days})", "count(*)"),
                avg_wait_days=f"avg(wait) FILTER (WHERE wait <= {days})",
            )
        )
    )
