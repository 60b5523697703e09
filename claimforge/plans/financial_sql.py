"""DuckDB SQL equivalents of the queries in ``plans.financial``. DuckDB sorts nulls last by default."""

from claimforge.plans.inputs_sql import (
    ALL_TYPES,
    DRUG_EVENTS,
    FACILITY_CLAIMS,
    LEDGER,
    MONTH,
    REPORTED_CLAIMS,
    STAYS,
    claims,
    mean_to_cents,
    share,
    to_cents,
)

TOP_PROVIDERS = f"""
SELECT prvdr_num AS provider_id, count(DISTINCT clm_id) AS total_claims,
       sum(clm_pmt_amt) AS total_payment_received, {mean_to_cents("clm_pmt_amt")} AS average_payment_per_claim,
       {to_cents("sum(clm_pmt_amt)", "count(DISTINCT clm_id)")} AS payment_per_claim_check
FROM ({FACILITY_CLAIMS}) WHERE prvdr_num IS NOT NULL
GROUP BY prvdr_num ORDER BY total_payment_received DESC, provider_id LIMIT 10
"""

PAYMENT_BY_CLAIM_TYPE = f"""
SELECT claim_type, count(DISTINCT clm_id) AS total_claims, sum(clm_pmt_amt) AS total_payment,
       {mean_to_cents("clm_pmt_amt")} AS avg_payment_per_claim,
       {mean_to_cents("line_item_count")} AS avg_line_items_per_claim
FROM ({FACILITY_CLAIMS}) GROUP BY claim_type ORDER BY total_payment DESC, claim_type
"""

CLAIMS_WITH_COMPLEXITY = f"""
SELECT *, line_item_count * count(*) OVER setting > 5 * sum(line_item_count) OVER setting AS is_complex
FROM ({FACILITY_CLAIMS}) WHERE prvdr_num IS NOT NULL WINDOW setting AS (PARTITION BY claim_type)
"""

HIGH_COMPLEXITY_CLAIMS = f"""
SELECT claim_type, clm_id, prvdr_num AS provider_id, line_item_count, clm_pmt_amt AS claim_payment_amount,
       'High Line-Item Complexity' AS flag_reason
FROM ({CLAIMS_WITH_COMPLEXITY}) WHERE is_complex
ORDER BY line_item_count DESC, claim_type, clm_id, provider_id, claim_payment_amount LIMIT 25
"""

TOP_DME_SUPPLIERS = f"""
SELECT carr_num AS supplier_id, count(DISTINCT clm_id) AS total_claims,
       sum(clm_pmt_amt) AS total_payment_received, {mean_to_cents("clm_pmt_amt")} AS average_payment_per_claim
FROM ({claims(("DME",), "carr_num clm_pmt_amt")}) WHERE carr_num IS NOT NULL
GROUP BY carr_num ORDER BY total_payment_received DESC, supplier_id LIMIT 10
"""

DRUG_COST_OVERVIEW = f"""
SELECT count(DISTINCT pde_id) AS total_prescriptions, count(DISTINCT bene_id) AS distinct_beneficiaries,
       sum(tot_rx_cst_amt) AS total_drug_cost, sum(cvrd_d_plan_pd_amt) AS total_plan_paid,
       sum(ptnt_pay_amt) AS total_patient_paid, {mean_to_cents("tot_rx_cst_amt")} AS avg_cost_per_rx
FROM ({DRUG_EVENTS})
"""

COST_OF_CARE = f"""
SELECT bene_id, coalesce(sum(total_cost), 0) AS total_cost_of_care,
       coalesce(sum(total_cost) FILTER (source = 'Institutional'), 0) AS institutional_cost,
       coalesce(sum(total_cost) FILTER (source = 'DME'), 0) AS dme_cost,
       coalesce(sum(total_cost) FILTER (source = 'PDE'), 0) AS drug_cost
FROM ({LEDGER}) GROUP BY bene_id ORDER BY total_cost_of_care DESC, bene_id LIMIT 10
"""

YEARLY_SPEND = f"""
SELECT strftime(clm_from_dt, '%Y') AS claim_year, claim_type, count(DISTINCT clm_id) AS total_claims,
       sum(clm_pmt_amt) AS total_payment
FROM ({REPORTED_CLAIMS}) GROUP BY ALL ORDER BY claim_year NULLS FIRST, claim_type
"""

SPEND_GROWTH = f"""
WITH years AS (
    SELECT claim_type, year(clm_from_dt)::INTEGER AS claim_year, count(DISTINCT clm_id) AS total_claims,
           sum(clm_pmt_amt) AS total_payment
    FROM ({claims(ALL_TYPES, "clm_from_dt clm_pmt_amt")}) WHERE clm_from_dt IS NOT NULL GROUP BY ALL
)
SELECT this.*,
       {share("this.total_payment - earlier.total_payment", "earlier.total_payment", otherwise="NULL")}
           AS growth_pct
FROM years AS this
LEFT JOIN years AS earlier ON earlier.claim_type = this.claim_type AND earlier.claim_year = this.claim_year - 1
"""

PROVIDER_REVENUE_GAP = f"""
SELECT prvdr_num, claim_type, count(*) AS claim_count, sum(clm_tot_chrg_amt) AS total_billed,
       sum(clm_pmt_amt) AS total_paid, total_billed - total_paid AS revenue_gap
FROM ({FACILITY_CLAIMS}) WHERE claim_type IN ('Inpatient', 'SNF')
GROUP BY prvdr_num, claim_type ORDER BY revenue_gap DESC, prvdr_num, claim_type LIMIT 25
"""

TOP_DENIAL_CODES = f"""
SELECT clm_mdcr_non_pmt_rsn_cd AS denial_code, count(*) AS claims
FROM ({STAYS}) WHERE denial_code IS NOT NULL GROUP BY denial_code ORDER BY claims DESC, denial_code LIMIT 5
"""

TOP_PROVIDERS_IN_SETTING = f"""
SELECT claim_type, prvdr_num AS provider_id, sum(clm_pmt_amt) AS total_paid,
       row_number() OVER (PARTITION BY claim_type ORDER BY total_paid DESC, prvdr_num)::INTEGER AS position
FROM ({FACILITY_CLAIMS}) WHERE prvdr_num IS NOT NULL GROUP BY claim_type, prvdr_num QUALIFY position <= 10
"""

PAYMENT_HISTOGRAM = f"""
WITH paid AS (
    SELECT claim_type, (clm_pmt_amt::DECIMAL(28,2) * 100)::HUGEINT AS cents
    FROM ({FACILITY_CLAIMS}) WHERE clm_pmt_amt > 0
), ranges AS (
    SELECT claim_type, min(cents) AS a, max(cents) AS b FROM paid GROUP BY claim_type
), bins AS (
    SELECT *, 40 * a + (bin - 1) * (b - a) AS low, 40 * a + bin * (b - a) AS high
    FROM (SELECT *, unnest(generate_series(1, if(a = b, 1, 40)))::INTEGER AS bin FROM ranges)
)
SELECT claim_type, bin, low / 4000 AS lo, high / 4000 AS hi,
       count(*) FILTER (40 * cents >= low AND (40 * cents < high OR high = 40 * b)) AS n
FROM bins JOIN paid USING (claim_type) GROUP BY claim_type, bin, low, high
"""

PAYMENT_DENSITY = f"""
WITH paid AS (
    SELECT claim_type, clm_pmt_amt::DOUBLE AS p FROM ({FACILITY_CLAIMS}) WHERE clm_pmt_amt > 0
), curves AS (
    SELECT claim_type, count(*) AS n, min(p) AS a, max(p) AS b, stddev_samp(p) * pow(count(*), -0.2) AS h
    FROM paid GROUP BY claim_type HAVING a < b
), grid AS (
    SELECT *, a + i * (b - a) / 199 AS x FROM (SELECT *, unnest(range(200))::INTEGER AS i FROM curves)
)
SELECT claim_type, i, x, avg(exp(-pow((x - p) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS density,
       density * n * (b - a) / 40 AS scaled
FROM grid JOIN paid USING (claim_type) GROUP BY claim_type, i, x, n, a, b
"""

MONTHLY_CLAIM_VOLUME = f"""
WITH dated AS (
    SELECT claim_type, {MONTH} AS month, clm_id FROM ({FACILITY_CLAIMS}) WHERE clm_from_dt IS NOT NULL
), calendar AS (
    SELECT claim_type, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month
    FROM dated GROUP BY claim_type
)
SELECT claim_type, month, count(clm_id) AS n FROM calendar LEFT JOIN dated USING (claim_type, month) GROUP BY ALL
"""
