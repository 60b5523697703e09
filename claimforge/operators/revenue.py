"""Revenue cycle measures from ``functions.measures``, aggregated by care setting, month, denial code and provider.

"Billed" refers to charges, and revenue at risk is the payment amount on denied claims.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimforge.functions.columns import ranking_order, alias_expressions
from claimforge.functions.measures import (
    ADDITIVE_MEASURES,
    CLAIM_MONTH,
    DENIED_CLAIM_COUNT,
    MEASURES,
    REVENUE_AT_RISK,
    TOTAL_COLLECTED,
    get_measure_columns,
    percent_change,
    ratio,
    get_rollup_columns,
)
from claimforge.operators.beneficiaries import latest_patients
from claimforge.operators.claims import denied_claims, filter_has_provider
from claimforge.operators.distributions import monthly_claim_volume
from claimforge.operators.financial import with_complexity
from claimforge.operators.joins import join_lookup
from claimforge.operators.ordering import top_k, top_k_per_group, with_rank

DRILL_THROUGH_COLUMNS = (
    "prvdr_num",
    "claim_type",
    "bene_id",
    "clm_id",
    "clm_from_dt",
    "clm_pmt_amt",
    "clm_tot_chrg_amt",
    "clm_mdcr_non_pmt_rsn_cd",
)
DRILL_THROUGH_DEMOGRAPHICS = ("sex_ident_cd", "age_at_end_ref_yr", "state_code")


def revenue_measures(claims: DataFrame) -> DataFrame:
    """Compute all eight measures at four rollup levels: ``all``, ``setting``, ``year`` and ``setting_year``."""
    setting_year_totals = claims.groupBy(
        "claim_type", *alias_expressions(claim_year="year(clm_from_dt)")
    ).agg(*get_measure_columns(*ADDITIVE_MEASURES))
    rollup_rows = setting_year_totals.selectExpr(
        "stack(4, 'all', NULL, NULL, 'setting', claim_type, NULL, 'year', NULL, claim_year,"
        " 'setting_year', claim_type, claim_year) AS (level, claim_type, claim_year)",
        *ADDITIVE_MEASURES,
    )
    # The placeholder guarantees a grand total row for empty input without affecting any measure.
    total_placeholder = claims.sparkSession.sql("SELECT 'all' AS level")
    return (
        rollup_rows.unionByName(total_placeholder, allowMissingColumns=True)
        .groupBy("level", "claim_type", "claim_year")
        .agg(
            *get_rollup_columns(
                "total_billed_amount",
                "total_revenue_collected",
                "revenue_at_risk",
                "denial_rate_pct",
            ),
            *get_rollup_columns(
                "revenue_gap",
                "denied_claim_count",
                "total_claim_count",
                "avg_payment_per_claim",
            ),
        )
    )


def risk_by_denial_code(claims: DataFrame) -> DataFrame:
    """Compute the denied claim count and revenue at risk for each denial code."""
    by_code = denied_claims(claims).groupBy(
        *alias_expressions(denial_code="clm_mdcr_non_pmt_rsn_cd")
    )
    return by_code.agg(*get_measure_columns("denied_claim_count", "revenue_at_risk"))


def monthly_denial_trend(claims: DataFrame) -> DataFrame:
    """Compute volume and denial rate for each month with claims. Undated claims are grouped under a null month."""
    by_month = claims.groupBy(*alias_expressions(month=CLAIM_MONTH))
    return by_month.agg(
        *alias_expressions(claim_count="count(*)"),
        *get_measure_columns("denial_rate_pct"),
    )


def _risk_by_provider(claims: DataFrame) -> DataFrame:
    return (
        filter_has_provider(claims)
        .groupBy("prvdr_num")
        .agg(*get_measure_columns("revenue_at_risk"))
    )


def top_providers_at_risk(claims: DataFrame, limit: int | None = 10) -> DataFrame:
    """Return the providers with the highest revenue at risk."""
    return top_k(
        _risk_by_provider(claims), ranking_order("revenue_at_risk", "prvdr_num"), limit
    )


def provider_risk_rank(claims: DataFrame) -> DataFrame:
    """Rank all providers by revenue at risk. Ties share a rank and leave a gap."""
    return with_rank(_risk_by_provider(claims), [], "revenue_at_risk", "risk_rank")


def provider_drill_through(
    claims: DataFrame, snapshots: DataFrame, providers: DataFrame
) -> DataFrame:
    """Return all claims whose ``prvdr_num`` is in ``providers``, with the patient's latest demographics."""
    provider_claims = claims.select(*DRILL_THROUGH_COLUMNS).join(
        providers, "prvdr_num", "left_semi"
    )
    return with_demographics(provider_claims, snapshots).select(
        *DRILL_THROUGH_COLUMNS, *DRILL_THROUGH_DEMOGRAPHICS
    )


def with_demographics(claims: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Add the patient's latest sex, age and state. These are null if ``bene_id`` is null or unmatched."""
    return join_lookup(
        claims,
        latest_patients(snapshots).select("bene_id", *DRILL_THROUGH_DEMOGRAPHICS),
        ["bene_id"],
    )


def mom_volume_change(claims: DataFrame) -> DataFrame:
    """Compute monthly claim counts and month-over-month change as a fraction (0 if the prior month has no claims)."""
    # The unpartitioned window is safe because there is only one row per month.
    prior_count = F.lag("claim_count", default=0).over(Window.orderBy("month"))
    return (
        monthly_claim_volume(claims, group_by=())
        .withColumnRenamed("n", "claim_count")
        .withColumn("prior_claim_count", prior_count)
        .withColumn(
            "volume_change",
            F.expr(ratio("claim_count - prior_claim_count", "prior_claim_count")),
        )
    )


def period_variance(claims: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Compute monthly volume and revenue at risk per group, with their month-over-month percent change.

    The change is 0 if the prior calendar month has no claims. Window partitions stay small, at one row per month.
    """
    monthly_totals = (
        claims.filter("clm_from_dt IS NOT NULL")
        .groupBy(*group_by, *alias_expressions(month=CLAIM_MONTH))
        .agg(
            *alias_expressions(claim_count="count(*)", revenue_at_risk=REVENUE_AT_RISK)
        )
    )
    prior_row = F.lag(F.struct("month", "claim_count", "revenue_at_risk"))
    return (
        monthly_totals.withColumn(
            "prior", prior_row.over(Window.partitionBy(*group_by).orderBy("month"))
        )
        .withColumn(
            "prior", F.expr("IF(add_months(prior.month, 1) = month, prior, NULL)")
        )
        .select(
            *monthly_totals.columns,
            *alias_expressions(
                volume_change_pct=percent_change("claim_count", "prior.claim_count"),
                exposure_change_pct=percent_change(
                    "revenue_at_risk", "prior.revenue_at_risk"
                ),
            ),
        )
    )


def denial_code_slices(claims: DataFrame, provider_limit: int = 10) -> DataFrame:
    """Compute the monthly trend and provider ranking shown when filtering by each denial code."""
    slice_metrics = (
        denied_claims(claims)
        .selectExpr(
            "*",
            "clm_mdcr_non_pmt_rsn_cd AS denial_code",
            f"stack(2, 'months', string({CLAIM_MONTH}), 'providers', prvdr_num) AS (visual, label)",
        )
        .groupBy("denial_code", "visual", "label")
        .agg(
            *alias_expressions(claim_count="count(*)"),
            *get_measure_columns("revenue_at_risk", "denial_rate_pct"),
        )
    )
    providers = slice_metrics.filter("visual = 'providers' AND label IS NOT NULL")
    sort_order = ranking_order("revenue_at_risk", "label")
    top_providers = top_k_per_group(
        providers, ["denial_code"], sort_order, provider_limit
    ).drop("position")
    return slice_metrics.filter("visual = 'months'").unionByName(top_providers)


def provider_scorecard(claims: DataFrame) -> DataFrame:
    """Build a risk profile per provider and care setting: volume, revenue gap, denials, complexity and payment rank.

    Scans ``claims`` twice.
    """
    profiles = (
        with_complexity(filter_has_provider(claims))
        .groupBy("prvdr_num", "claim_type")
        .agg(
            *alias_expressions(
                claims="count(*)",
                patients="count(DISTINCT bene_id)",
                total_paid=TOTAL_COLLECTED,
                revenue_gap=MEASURES["revenue_gap"],
                denied_claims=DENIED_CLAIM_COUNT,
                revenue_at_risk=REVENUE_AT_RISK,
                complex_claims="count_if(is_complex)",
            )
        )
    )
    return with_rank(profiles, ["claim_type"], "total_paid", "paid_rank")
