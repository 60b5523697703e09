"""Chronological claim sequences and episodes of care per patient."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimforge.functions.columns import alias_expressions
from claimforge.functions.measures import MONEY_TOTAL, sum_amount
from claimforge.operators.claims import SETTING_BIT
from claimforge.operators.ordering import with_running_totals
from claimforge.operators.transitions import FOLLOW_UP_DAYS

_HAS_PATIENT_AND_START = "bene_id IS NOT NULL AND clm_from_dt IS NOT NULL"


def patient_journeys(claims: DataFrame) -> DataFrame:
    """Number each patient's dated claims, adding the previous setting, gap in days and running payment total."""
    order_by = ["clm_from_dt", "claim_type", "clm_id"]
    sequenced_claims = with_running_totals(
        claims.filter(_HAS_PATIENT_AND_START).select(
            "bene_id", *order_by, "clm_pmt_amt"
        ),
        group_by=["bene_id"],
        order_by=order_by,
        totals={"step": "1", "running_payment": "coalesce(clm_pmt_amt, 0)"},
    )
    return sequenced_claims.selectExpr(
        "bene_id",
        "int(step) AS step",
        "claim_type",
        "clm_id",
        "clm_from_dt",
        "previous.claim_type AS previous_claim_type",
        "datediff(clm_from_dt, previous.clm_from_dt) AS days_since_previous",
        f"CAST(running_payment AS {MONEY_TOTAL}) AS running_payment",
    )


def care_episodes(claims: DataFrame, max_gap_days: int = FOLLOW_UP_DAYS) -> DataFrame:
    """Sessionize each patient's claims into episodes of continuous care and total their payments.

    A claim starts a new episode when it begins more than ``max_gap_days`` after all earlier claims ended.
    Claims with the same start date always share an episode, so they are pre-aggregated. This limits a
    patient's window partition to one row per day, regardless of claim volume.
    """
    daily_totals = (
        claims.filter(_HAS_PATIENT_AND_START)
        .groupBy("bene_id", "clm_from_dt")
        .agg(
            *alias_expressions(
                last_day="max(greatest(clm_from_dt, clm_thru_dt))",
                started="count(*)",
                setting_bits=f"bit_or({SETTING_BIT})",
                paid="sum(clm_pmt_amt)",
            )
        )
    )
    patient_window = Window.partitionBy("bene_id").orderBy("clm_from_dt")
    max_prior_end_date = F.max("last_day").over(
        patient_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        daily_totals.withColumn(
            "after_gap", F.datediff("clm_from_dt", max_prior_end_date) > max_gap_days
        )
        .withColumn("episode", F.count_if("after_gap").over(patient_window))
        .groupBy("bene_id", "episode")
        .agg(
            *alias_expressions(
                episode_start="min(clm_from_dt)",
                episode_end="max(last_day)",
                claims="sum(started)",
                settings="bigint(bit_count(bit_or(setting_bits)))",
                total_payment=sum_amount("paid"),
            )
        )
        .drop("episode")
    )
