"""Reports on claims scored by this package or externally. Lower severity values are more anomalous."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimforge.anomaly.detection import (
    CONTAMINATION,
    check_contamination,
    add_anomaly_labels,
)
from claimforge.functions.columns import ascending, alias_expressions
from claimforge.functions.measures import difference, percent, sum_amount
from claimforge.layout import HIGH_RISK
from claimforge.operators.ordering import top_k, with_running_totals
from claimforge.operators.sketches import PERCENTILE_ACCURACY

IS_FLAGGED = f"risk_category = '{HIGH_RISK}'"

# Number of most severe flagged claims to export: default and allowed range.
DEFAULT_SEVERE_CLAIM_COUNT = 20
MIN_SEVERE_CLAIMS, MAX_SEVERE_CLAIMS = 5, 200

TIE_BREAKERS = (
    "clm_id",
    "bene_id",
    "prvdr_num",
    "clm_pmt_amt",
    "clm_mdcr_non_pmt_rsn_cd",
)


def severity_order() -> list[Column]:
    """Return sort columns that put the most severe claims first, breaking ties with ``TIE_BREAKERS``."""
    return ascending("anomaly_severity", *TIE_BREAKERS)


def check_severe_count(count: int) -> None:
    """Raise ``ValueError`` if the number of claims to export is outside the allowed range."""
    if not MIN_SEVERE_CLAIMS <= count <= MAX_SEVERE_CLAIMS:
        raise ValueError(
            f"The number of claims must be {MIN_SEVERE_CLAIMS} to {MAX_SEVERE_CLAIMS}, not {count}"
        )


def get_most_severe_claims(
    scored_df: DataFrame, count: int = DEFAULT_SEVERE_CLAIM_COUNT
) -> DataFrame:
    """Return the ``count`` most severe flagged rows, with their rank in ``position``."""
    check_severe_count(count)
    sort_cols = severity_order()
    most_severe_df = top_k(scored_df.filter(IS_FLAGGED), sort_cols, count)
    return most_severe_df.select(
        F.row_number().over(Window.orderBy(*sort_cols)).alias("position"), "*"
    )


def summarize_flags(scored_df: DataFrame) -> DataFrame:
    """Return a single row with the count, percentage, total payment and mean severity of flagged claims."""
    return scored_df.agg(
        *alias_expressions(
            scored_claims="count(*)",
            flagged_claims=f"count_if({IS_FLAGGED})",
            flagged_pct=percent(f"count_if({IS_FLAGGED})", "count(*)"),
            exposure=sum_amount("clm_pmt_amt", where=IS_FLAGGED),
            avg_severity=f"avg(anomaly_severity) FILTER (WHERE {IS_FLAGGED})",
        )
    )


def summarize_flags_by_provider(scored_df: DataFrame) -> DataFrame:
    """Aggregate scored and flagged claim counts, payments and worst severity by provider."""
    return scored_df.groupBy("prvdr_num").agg(
        *alias_expressions(
            scored_claims="count(*)",
            scored_payment=sum_amount("clm_pmt_amt"),
            flagged_claims=f"count_if({IS_FLAGGED})",
            flagged_payment=sum_amount("clm_pmt_amt", where=IS_FLAGGED),
            worst_severity="min(anomaly_severity)",
        )
    )


def sweep_contamination(scored_df: DataFrame, max_percent: int = 25) -> DataFrame:
    """Compute the exact cutoff, flagged claim count and exposure for each integer contamination percentage.

    Running totals give each distinct severity a range of ranks. The severity whose range contains the
    ceiling of a quantile's rank is the lowest unflagged one, so the preceding totals cover exactly the
    flagged claims. This avoids comparing every row with every cutoff.
    """
    valid_df = scored_df.filter("anomaly_severity IS NOT NULL")
    severity_totals_df = valid_df.groupBy(
        *alias_expressions(severity="anomaly_severity")
    ).agg(*alias_expressions(claims="count(*)", paid=sum_amount("clm_pmt_amt")))
    cumulative_df = with_running_totals(
        severity_totals_df,
        [],
        ["severity"],
        {"through": "claims", "paid_through": "paid"},
    )
    max_rank = valid_df.count() - 1
    # Scale ranks by 100 to use exact integer arithmetic.
    ceil_rank = f"(percent * {max_rank}L + 99) DIV 100"
    matching_percents = f"filter(sequence(1, {max_percent}), percent -> {ceil_rank} BETWEEN before AND through - 1)"
    prev_weight = f"(100 * before - contamination_pct * {max_rank}L) / 100"
    interpolated_cutoff = (
        f"{prev_weight} * previous.severity + (1 - {prev_weight}) * severity"
    )
    return (
        cumulative_df.withColumn("before", F.expr("through - claims"))
        .withColumn("contamination_pct", F.explode(F.expr(matching_percents)))
        .selectExpr(
            "contamination_pct",
            f"IF({prev_weight} > 0, {interpolated_cutoff}, severity) AS cutoff",
            "before AS flagged_claims",
            f"{difference('paid_through', 'paid')} AS exposure",
        )
    )


def relabel_with_approx_cutoff(
    scored_df: DataFrame, contamination: float = CONTAMINATION
) -> DataFrame:
    """Relabel rows with a non-null severity using an approximate ``cutoff``. Takes two scans and no shuffle."""
    check_contamination(contamination)
    valid_df = scored_df.filter("anomaly_severity IS NOT NULL")
    quantiles = valid_df.approxQuantile(
        "anomaly_severity", [contamination], 1 / PERCENTILE_ACCURACY
    )
    cutoff = F.lit(quantiles[0] if quantiles else None).cast("double")
    return add_anomaly_labels(
        valid_df.withColumn("cutoff", cutoff), "anomaly_severity < cutoff"
    )
