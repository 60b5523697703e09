"""Executive reporting of revenue at risk, with fallbacks for feeds that have no denial codes.

The estimate comes from one of three sources. In priority order, these are denied inpatient claims, claims
flagged by the anomaly model, and claims with unusually high line counts.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimforge.functions.columns import alias_expressions
from claimforge.functions.measures import difference, percent, sum_amount
from claimforge.layout import HHA, INPATIENT
from claimforge.operators.claims import denied_claims, filter_by_settings
from claimforge.operators.financial import COMPLEXITY_FACTOR

_SOURCE_PRIORITY = (
    "array_position(array('denials', 'flags', 'complexity'), risk_source)"
)


def _aggregate_exposure(
    df: DataFrame, source: str, claim_count: str = "count(*)"
) -> DataFrame:
    return df.agg(
        *alias_expressions(
            risk_source=f"'{source}'",
            risk_claims=claim_count,
            revenue_at_risk=sum_amount("clm_pmt_amt"),
        )
    )


def denial_exposure(claims: DataFrame) -> DataFrame:
    """Return one row with the count and total payment of denied inpatient claims."""
    return _aggregate_exposure(
        denied_claims(filter_by_settings(claims, INPATIENT)), "denials"
    )


def flag_exposure(flagged: DataFrame) -> DataFrame:
    """Return one row with the count and total payment of the flagged claims."""
    return _aggregate_exposure(flagged, "flags")


def complexity_exposure(
    claims: DataFrame, factor: float = COMPLEXITY_FACTOR
) -> DataFrame:
    """Return one row for inpatient and home health claims above ``factor`` times their combined mean line count."""
    # n lines yield at most about sqrt(2n) distinct line counts, which bounds the unpartitioned window.
    line_count_stats = (
        filter_by_settings(claims, INPATIENT, HHA)
        .groupBy("line_item_count")
        .agg(*alias_expressions(claims="count(*)", clm_pmt_amt="sum(clm_pmt_amt)"))
        .selectExpr(
            "*",
            "sum(claims) OVER () AS all_claims",
            "sum(claims * line_item_count) OVER () AS lines",
        )
    )
    above_threshold_df = line_count_stats.filter(
        f"CAST(line_item_count AS DECIMAL(18,0)) * all_claims > {factor} * lines"
    )
    return _aggregate_exposure(
        above_threshold_df, "complexity", claim_count="coalesce(sum(claims), 0)"
    )


def _select_preferred_exposure(
    exposures: DataFrame, group_by: Sequence[str] = ()
) -> DataFrame:
    candidates = exposures.filter("risk_source <> 'denials' OR revenue_at_risk <> 0")
    preferred_expr = (
        f"min_by(struct(risk_source, risk_claims, revenue_at_risk), {_SOURCE_PRIORITY})"
    )
    return (
        candidates.groupBy(*group_by)
        .agg(*alias_expressions(best=preferred_expr))
        .select(*group_by, "best.*")
    )


def risk_exposure(claims: DataFrame, flagged: DataFrame | None = None) -> DataFrame:
    """Return one exposure row from denials unless they sum to 0, else ``flagged`` if given, else complexity."""
    fallback = (
        complexity_exposure(claims) if flagged is None else flag_exposure(flagged)
    )
    return _select_preferred_exposure(denial_exposure(claims).unionByName(fallback))


def exposure_scenarios(claims: DataFrame, flagged: DataFrame) -> DataFrame:
    """Compute :func:`risk_exposure` with all data, without denial codes, and without denial codes or model flags."""
    source_scenarios = [
        (denial_exposure(claims), ["as_given"]),
        (flag_exposure(flagged), ["as_given", "no_denials"]),
        (
            complexity_exposure(claims),
            ["as_given", "no_denials", "no_denials_no_scores"],
        ),
    ]
    denials, flags, complexity = (
        exposure.withColumn("scenario", F.explode(F.lit(scenarios)))
        for exposure, scenarios in source_scenarios
    )
    return _select_preferred_exposure(
        denials.unionByName(flags).unionByName(complexity), ["scenario"]
    )


def executive_summary(claims: DataFrame, flagged: DataFrame | None = None) -> DataFrame:
    """Build the one-row executive summary. "Billed" means total payments, and "collected" the part not at risk."""
    totals = claims.agg(
        *alias_expressions(
            total_billed=sum_amount("clm_pmt_amt"), total_claims="count(*)"
        )
    )
    # Merge two single-row DataFrames with disjoint columns by unioning them and taking each column's max.
    combined_df = totals.unionByName(
        risk_exposure(claims, flagged), allowMissingColumns=True
    )
    return combined_df.agg(
        *alias_expressions(
            **{column: f"max({column})" for column in combined_df.columns}
        )
    ).selectExpr(
        "total_billed",
        f"greatest({difference('total_billed', 'revenue_at_risk')}, 0) AS total_collected",
        "revenue_at_risk",
        "risk_claims",
        "risk_source",
        f"{percent('revenue_at_risk', 'total_billed')} AS risk_rate_pct",
        "total_claims",
    )
