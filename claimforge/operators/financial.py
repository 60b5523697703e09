"""Financial reports on payments by payee, care setting and period.

Each ranking takes a ``limit``; pass None to return all rows.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimforge.functions.columns import ranking_order, alias_expressions
from claimforge.functions.measures import (
    difference,
    mean,
    average_amount,
    percent_change,
    sum_amount,
)
from claimforge.layout import DME
from claimforge.operators.claims import denied_claims, filter_has_provider
from claimforge.operators.ordering import top_k, top_k_per_group

# A claim is complex when its line count exceeds this multiple of the mean.
COMPLEXITY_FACTOR = 5
COMPLEXITY_REASON = "High Line-Item Complexity"

_CLAIMS_AND_PAYMENT = {
    "total_claims": "count(DISTINCT clm_id)",
    "total_payment": "sum(clm_pmt_amt)",
}


def _payee_totals(claims: DataFrame, payee_column: str, payee_alias: str) -> DataFrame:
    agg_exprs = alias_expressions(
        total_claims="count(DISTINCT clm_id)",
        total_payment_received="sum(clm_pmt_amt)",
        average_payment_per_claim=mean("clm_pmt_amt"),
    )
    return (
        claims.filter(f"{payee_column} IS NOT NULL")
        .groupBy(F.col(payee_column).alias(payee_alias))
        .agg(*agg_exprs)
    )


def top_providers(claims: DataFrame, limit: int | None = 10) -> DataFrame:
    """Return the top providers by total payment.

    ``payment_per_claim_check`` divides by the distinct claim ID count, so it differs from the average when
    payments are null or IDs are duplicated.
    """
    payment_per_claim = F.expr(average_amount("total_payment_received", "total_claims"))
    totals = _payee_totals(claims, "prvdr_num", "provider_id").withColumn(
        "payment_per_claim_check", payment_per_claim
    )
    return top_k(totals, ranking_order("total_payment_received", "provider_id"), limit)


def top_suppliers(claims: DataFrame, limit: int | None = 10) -> DataFrame:
    """Return the top suppliers by total payment."""
    totals = _payee_totals(claims, "carr_num", "supplier_id")
    return top_k(totals, ranking_order("total_payment_received", "supplier_id"), limit)


def top_providers_in_setting(claims: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top providers by total payment within each care setting, with their ``position``."""
    by_provider = filter_has_provider(claims).groupBy(
        "claim_type", F.col("prvdr_num").alias("provider_id")
    )
    totals = by_provider.agg(*alias_expressions(total_paid="sum(clm_pmt_amt)"))
    return top_k_per_group(
        totals, ["claim_type"], ranking_order("total_paid", "provider_id"), limit
    )


def payment_by_claim_type(claims: DataFrame) -> DataFrame:
    """Aggregate claim counts, payments and lines per claim by care setting, in descending order of total payment."""
    agg_exprs = alias_expressions(
        **_CLAIMS_AND_PAYMENT,
        avg_payment_per_claim=mean("clm_pmt_amt"),
        avg_line_items_per_claim=mean("line_item_count"),
    )
    return (
        claims.groupBy("claim_type")
        .agg(*agg_exprs)
        .orderBy(ranking_order("total_payment", "claim_type"))
    )


def with_complexity(claims: DataFrame, factor: float = COMPLEXITY_FACTOR) -> DataFrame:
    """Add ``is_complex``, true above ``factor`` times the setting's mean line count. Scans ``claims`` twice."""
    # One row per care setting, so it is safe to broadcast.
    setting_stats = claims.groupBy("claim_type").agg(
        *alias_expressions(_claims="count(*)", _lines="sum(line_item_count)")
    )
    is_complex = F.expr(
        f"CAST(line_item_count AS DECIMAL(18,0)) * _claims > {factor} * _lines"
    )
    return claims.join(F.broadcast(setting_stats), "claim_type").select(
        *claims.columns, is_complex.alias("is_complex")
    )


def high_complexity_claims(
    claims: DataFrame, factor: float = COMPLEXITY_FACTOR, limit: int | None = 25
) -> DataFrame:
    """Return the top complex claims by line count, an indicator of upcoding.

    Claims without a provider are excluded from both the mean and the result.
    """
    flagged = (
        with_complexity(filter_has_provider(claims), factor)
        .filter("is_complex")
        .selectExpr(
            "claim_type",
            "clm_id",
            "prvdr_num AS provider_id",
            "line_item_count",
            "clm_pmt_amt AS claim_payment_amount",
            f"'{COMPLEXITY_REASON}' AS flag_reason",
        )
    )
    order_by = ranking_order(
        "line_item_count", "claim_type", "clm_id", "provider_id", "claim_payment_amount"
    )
    return top_k(flagged, order_by, limit)


def drug_cost_overview(drug_events: DataFrame) -> DataFrame:
    """Return one row with prescription volume, drug costs, and the amounts paid by plans and patients."""
    return drug_events.agg(
        *alias_expressions(
            total_prescriptions="count(DISTINCT pde_id)",
            distinct_beneficiaries="count(DISTINCT bene_id)",
            total_drug_cost="sum(tot_rx_cst_amt)",
            total_plan_paid="sum(cvrd_d_plan_pd_amt)",
            total_patient_paid="sum(ptnt_pay_amt)",
            avg_cost_per_rx=mean("tot_rx_cst_amt"),
        )
    )


def cost_ledger(claims: DataFrame, drug_events: DataFrame) -> DataFrame:
    """Union all patient costs, with one row per institutional claim, DME claim and drug event."""
    claim_costs = claims.selectExpr(
        "bene_id",
        f"IF(claim_type = '{DME.claim_type}', 'DME', 'Institutional') AS source",
        "clm_from_dt AS cost_date",
        "clm_pmt_amt AS total_cost",
    )
    drug_costs = drug_events.selectExpr(
        "bene_id",
        "'PDE' AS source",
        "srvc_dt AS cost_date",
        "tot_rx_cst_amt AS total_cost",
    )
    return claim_costs.unionByName(drug_costs)


def cost_of_care(ledger: DataFrame, limit: int | None = 10) -> DataFrame:
    """Return the top patients by total cost, broken down by source. Null patient IDs are ranked as one group."""
    agg_exprs = alias_expressions(
        total_cost_of_care=sum_amount("total_cost"),
        institutional_cost=sum_amount("total_cost", where="source = 'Institutional'"),
        dme_cost=sum_amount("total_cost", where="source = 'DME'"),
        drug_cost=sum_amount("total_cost", where="source = 'PDE'"),
    )
    return top_k(
        ledger.groupBy("bene_id").agg(*agg_exprs),
        ranking_order("total_cost_of_care", "bene_id"),
        limit,
    )


def yearly_spend(claims: DataFrame) -> DataFrame:
    """Aggregate claim counts and payments by calendar year and care setting; undated claims have a null year."""
    by_year = claims.groupBy(
        *alias_expressions(claim_year="lpad(year(clm_from_dt), 4, '0')"), "claim_type"
    )
    return by_year.agg(*alias_expressions(**_CLAIMS_AND_PAYMENT)).orderBy(
        "claim_year", "claim_type"
    )


def spend_growth(claims: DataFrame) -> DataFrame:
    """Compute each setting's yearly payments and year-over-year growth (null if the prior year had no payments)."""
    dated_claims = claims.filter("clm_from_dt IS NOT NULL")
    yearly_totals = dated_claims.groupBy(
        "claim_type", *alias_expressions(claim_year="year(clm_from_dt)")
    ).agg(*alias_expressions(**_CLAIMS_AND_PAYMENT))
    prior_year_window = (
        Window.partitionBy("claim_type").orderBy("claim_year").rangeBetween(-1, -1)
    )
    return (
        yearly_totals.withColumn(
            "prior_payment", F.max("total_payment").over(prior_year_window)
        )
        .withColumn(
            "growth_pct",
            F.expr(percent_change("total_payment", "prior_payment", otherwise="NULL")),
        )
        .drop("prior_payment")
    )


def provider_revenue_gap(claims: DataFrame, limit: int | None = 25) -> DataFrame:
    """Return the largest gaps between billed and paid amounts by provider and care setting."""
    gaps = claims.groupBy("prvdr_num", "claim_type").agg(
        *alias_expressions(
            claim_count="count(*)",
            total_billed="sum(clm_tot_chrg_amt)",
            total_paid="sum(clm_pmt_amt)",
            revenue_gap=difference("sum(clm_tot_chrg_amt)", "sum(clm_pmt_amt)"),
        )
    )
    return top_k(gaps, ranking_order("revenue_gap", "prvdr_num", "claim_type"), limit)


def top_denial_codes(claims: DataFrame, limit: int | None = 5) -> DataFrame:
    """Return the most frequent denial reason codes."""
    by_code = denied_claims(claims).groupBy(
        *alias_expressions(denial_code="clm_mdcr_non_pmt_rsn_cd")
    )
    return top_k(
        by_code.agg(*alias_expressions(claims="count(*)")),
        ranking_order("claims", "denial_code"),
        limit,
    )
