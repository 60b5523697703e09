"""DuckDB SQL equivalents of the ``plans.streams`` queries whose results differ from the batch queries."""

from claimforge.plans.inputs_sql import (
    AT_RISK,
    BILLED,
    DRUG_EVENTS,
    FACILITY_CLAIMS,
    MONTH,
    PAID,
    share,
)

MONTHLY_REVENUE = f"""
SELECT claim_type, {MONTH} AS month, count(*) AS total_claim_count,
       count(clm_mdcr_non_pmt_rsn_cd) AS denied_claim_count, {BILLED} AS total_billed_amount,
       {PAID} AS total_revenue_collected, {AT_RISK} AS revenue_at_risk, {share(AT_RISK, BILLED)} AS denial_rate_pct
FROM ({FACILITY_CLAIMS}) GROUP BY claim_type, month
"""

MONTHLY_DRUG_COSTS = f"""
SELECT date_trunc('month', srvc_dt)::DATE AS month, brnd_gnrc_cd, count(*) AS event_count,
       sum(tot_rx_cst_amt) AS total_drug_cost, sum(cvrd_d_plan_pd_amt) AS total_plan_paid,
       sum(ptnt_pay_amt) AS total_patient_paid
FROM ({DRUG_EVENTS}) GROUP BY ALL
"""
