"""DuckDB SQL equivalents of the queries in ``plans.revenue``."""

from claimforge.plans.anomalies_sql import MOST_SEVERE_CLAIMS
from claimforge.plans.claims_sql import LATEST_PATIENTS
from claimforge.plans.financial_sql import CLAIMS_WITH_COMPLEXITY, TOP_DENIAL_CODES
from claimforge.plans.inputs_sql import (
    AT_RISK,
    BILLED,
    FACILITY_CLAIMS,
    MONTH,
    PAID,
    STAYS,
    share,
)

REVENUE_MEASURES = f"""
SELECT CASE grouping(claim_type, claim_year) WHEN 0 THEN 'setting_year' WHEN 1 THEN 'setting' WHEN 2 THEN 'year'
            ELSE 'all' END AS level,
       claim_type, claim_year, {BILLED} AS total_billed_amount, {PAID} AS total_revenue_collected,
       {AT_RISK} AS revenue_at_risk, {share(AT_RISK, BILLED)} AS denial_rate_pct, {BILLED} - {PAID} AS revenue_gap,
       count(clm_mdcr_non_pmt_rsn_cd) AS denied_claim_count, count(*) AS total_claim_count,
       {share(PAID, "count(*)", scale=1)} AS avg_payment_per_claim
FROM (SELECT *, year(clm_from_dt)::INTEGER AS claim_year FROM ({FACILITY_CLAIMS}))
GROUP BY CUBE (claim_type, claim_year)
"""

RISK_BY_DENIAL_CODE = f"""
SELECT clm_mdcr_non_pmt_rsn_cd AS denial_code, count(*) AS denied_claim_count, {PAID} AS revenue_at_risk
FROM ({FACILITY_CLAIMS}) WHERE denial_code IS NOT NULL GROUP BY denial_code
"""

MONTHLY_DENIAL_TREND = f"""
SELECT {MONTH} AS month, count(*) AS claim_count, {share(AT_RISK, BILLED)} AS denial_rate_pct
FROM ({FACILITY_CLAIMS}) GROUP BY month
"""

PROVIDER_RISK_RANK = f"""
SELECT prvdr_num, {AT_RISK} AS revenue_at_risk, rank() OVER (ORDER BY revenue_at_risk DESC) AS risk_rank
FROM ({FACILITY_CLAIMS}) WHERE prvdr_num IS NOT NULL GROUP BY prvdr_num
"""

TOP_PROVIDERS_AT_RISK = f"""
SELECT prvdr_num, revenue_at_risk FROM ({PROVIDER_RISK_RANK}) ORDER BY revenue_at_risk DESC, prvdr_num LIMIT 10
"""

PROVIDER_DRILL_THROUGH = f"""
SELECT prvdr_num, claim_type, bene_id, clm_id, clm_from_dt, clm_pmt_amt, clm_tot_chrg_amt,
       clm_mdcr_non_pmt_rsn_cd, sex_ident_cd, age_at_end_ref_yr, state_code
FROM ({FACILITY_CLAIMS}) LEFT JOIN ({LATEST_PATIENTS}) USING (bene_id)
WHERE prvdr_num IN (SELECT prvdr_num FROM ({TOP_PROVIDERS_AT_RISK}))
"""

_IS_OTHER_PROVIDER = f"prvdr_num NOT IN (SELECT prvdr_num FROM ({TOP_PROVIDERS_AT_RISK})) AND prvdr_num IS NOT NULL"
_HAS_TOP_CODE = (
    f"clm_mdcr_non_pmt_rsn_cd IN (SELECT denial_code FROM ({TOP_DENIAL_CODES}))"
)


def _selected_records(name: str, filter_condition: str, at_risk_condition: str) -> str:
    return f"""
    SELECT '{name}' AS selection, claim_type, bene_id, clm_id, prvdr_num, clm_from_dt, clm_pmt_amt, clm_tot_chrg_amt,
           clm_mdcr_non_pmt_rsn_cd, sex_ident_cd, age_at_end_ref_yr, state_code, risk_rank
    FROM (SELECT * FROM ({FACILITY_CLAIMS}) WHERE {filter_condition})
    LEFT JOIN ({LATEST_PATIENTS}) USING (bene_id)
    LEFT JOIN (
        SELECT prvdr_num, rank() OVER (ORDER BY coalesce(sum(clm_pmt_amt) FILTER (counts), 0) DESC) AS risk_rank
        FROM (SELECT *, {at_risk_condition} AS counts FROM ({FACILITY_CLAIMS})) WHERE prvdr_num IS NOT NULL GROUP BY prvdr_num
    ) USING (prvdr_num)
    """


SELECTED_RECORDS = " UNION ALL ".join(
    [
        _selected_records(
            "providers", _IS_OTHER_PROVIDER, "clm_mdcr_non_pmt_rsn_cd IS NOT NULL"
        ),
        _selected_records("codes", _HAS_TOP_CODE, _HAS_TOP_CODE),
        _selected_records(
            "both", f"{_IS_OTHER_PROVIDER} AND {_HAS_TOP_CODE}", _HAS_TOP_CODE
        ),
    ]
)

MOM_VOLUME_CHANGE = f"""
WITH dated AS (
    SELECT {MONTH} AS month, clm_id FROM ({FACILITY_CLAIMS}) WHERE clm_from_dt IS NOT NULL
), calendar AS (
    SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month FROM dated
), volumes AS (
    SELECT month, count(clm_id) AS claim_count, lag(claim_count, 1, 0) OVER (ORDER BY month) AS prior_claim_count
    FROM calendar LEFT JOIN dated USING (month) GROUP BY month
)
SELECT *, {share("claim_count - prior_claim_count", "prior_claim_count", scale=1)} AS volume_change FROM volumes
"""


def _period_variance(claims_sql: str) -> str:
    return f"""
    WITH months AS (
        SELECT prvdr_num, {MONTH} AS month, count(*) AS claim_count, {AT_RISK} AS revenue_at_risk
        FROM ({claims_sql}) WHERE prvdr_num IS NOT NULL AND clm_from_dt IS NOT NULL GROUP BY prvdr_num, month
    )
    SELECT this.*, {share("this.claim_count - earlier.claim_count", "earlier.claim_count")} AS volume_change_pct,
           {share("this.revenue_at_risk - earlier.revenue_at_risk", "earlier.revenue_at_risk")} AS exposure_change_pct
    FROM months AS this
    LEFT JOIN months AS earlier ON earlier.prvdr_num = this.prvdr_num AND earlier.month + INTERVAL 1 MONTH = this.month
    """


PERIOD_VARIANCE = _period_variance(FACILITY_CLAIMS)
_POOLED_CLAIMS = f"SELECT * REPLACE ('everyone' AS prvdr_num) FROM ({FACILITY_CLAIMS})"
OVERALL_PERIOD_VARIANCE = (
    f"SELECT * EXCLUDE (prvdr_num) FROM ({_period_variance(_POOLED_CLAIMS)})"
)

_SLICE_METRICS = f"count(*) AS claim_count, {PAID} AS revenue_at_risk, {share(PAID, BILLED)} AS denial_rate_pct"
DENIAL_CODE_SLICES = f"""
WITH denied AS (
    SELECT *, clm_mdcr_non_pmt_rsn_cd AS denial_code FROM ({FACILITY_CLAIMS}) WHERE denial_code IS NOT NULL
)
SELECT denial_code, 'months' AS visual, {MONTH}::VARCHAR AS label, {_SLICE_METRICS}
FROM denied GROUP BY denial_code, label
UNION ALL
SELECT denial_code, 'providers', prvdr_num, {_SLICE_METRICS}
FROM denied WHERE prvdr_num IS NOT NULL GROUP BY denial_code, prvdr_num
QUALIFY row_number() OVER (PARTITION BY denial_code ORDER BY revenue_at_risk DESC, prvdr_num) <= 10
"""

PROVIDER_SCORECARD = f"""
SELECT prvdr_num, claim_type, count(*) AS claims, count(DISTINCT bene_id) AS patients, {PAID} AS total_paid,
       {BILLED} - {PAID} AS revenue_gap, count(clm_mdcr_non_pmt_rsn_cd) AS denied_claims,
       {AT_RISK} AS revenue_at_risk, count(*) FILTER (is_complex) AS complex_claims,
       rank() OVER (PARTITION BY claim_type ORDER BY total_paid DESC) AS paid_rank
FROM ({CLAIMS_WITH_COMPLEXITY}) GROUP BY prvdr_num, claim_type
"""

RISK_EXPOSURE = f"""
WITH denials AS (
    SELECT 'denials' AS risk_source, count(*) AS risk_claims, {PAID} AS revenue_at_risk
    FROM ({STAYS}) WHERE clm_mdcr_non_pmt_rsn_cd IS NOT NULL
), flags AS (
    SELECT 'flags', count(*), {PAID} FROM ({MOST_SEVERE_CLAIMS})
), complex_claims AS (
    SELECT * FROM ({FACILITY_CLAIMS}) WHERE claim_type IN ('Inpatient', 'HHA')
    QUALIFY line_item_count * count(*) OVER () > 5 * sum(line_item_count) OVER ()
)
SELECT 'as_given' AS scenario, * FROM denials WHERE revenue_at_risk <> 0
UNION ALL SELECT 'as_given', * FROM flags WHERE (SELECT revenue_at_risk FROM denials) = 0
UNION ALL SELECT 'no_denials', * FROM flags
UNION ALL SELECT 'no_denials_no_scores', 'complexity', count(*), {PAID} FROM complex_claims
"""
