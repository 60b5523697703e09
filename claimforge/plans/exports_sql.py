"""DuckDB SQL equivalents of the queries in ``plans.exports``."""

from claimforge.plans import clinical_sql, financial_sql, revenue_sql
from claimforge.plans.inputs_sql import FACILITY_CLAIMS, PAID, share

FINANCIAL_REPORT_ROWS = f"""
SELECT 'top_providers' AS report,
       row_number() OVER (ORDER BY total_payment_received DESC, provider_id)::INTEGER AS position,
       provider_id AS label, total_payment_received AS amount
FROM ({financial_sql.TOP_PROVIDERS})
UNION ALL
SELECT 'payment_by_claim_type', row_number() OVER (ORDER BY total_payment DESC, claim_type)::INTEGER,
       claim_type, total_payment
FROM ({financial_sql.PAYMENT_BY_CLAIM_TYPE})
UNION ALL
SELECT 'high_complexity_claims',
       row_number() OVER (ORDER BY line_item_count DESC, claim_type, clm_id, provider_id,
                                   claim_payment_amount)::INTEGER,
       clm_id, claim_payment_amount
FROM ({financial_sql.HIGH_COMPLEXITY_CLAIMS})
UNION ALL
SELECT 'top_dme_suppliers', row_number() OVER (ORDER BY total_payment_received DESC, supplier_id)::INTEGER,
       supplier_id, total_payment_received
FROM ({financial_sql.TOP_DME_SUPPLIERS})
UNION ALL
SELECT 'drug_cost_overview', 1, NULL, total_drug_cost FROM ({financial_sql.DRUG_COST_OVERVIEW})
UNION ALL
SELECT 'cost_of_care', row_number() OVER (ORDER BY total_cost_of_care DESC, bene_id)::INTEGER,
       bene_id, total_cost_of_care
FROM ({financial_sql.COST_OF_CARE})
UNION ALL
SELECT 'yearly_spend', row_number() OVER (ORDER BY claim_year NULLS FIRST, claim_type)::INTEGER,
       claim_type, total_payment
FROM ({financial_sql.YEARLY_SPEND})
"""

CLINICAL_REPORT_ROWS = f"""
SELECT 'patient_admissions' AS report, patient_id AS subject, gender AS item,
       total_hospital_admissions::VARCHAR AS detail, total_cost_of_care AS amount
FROM ({clinical_sql.PATIENT_ADMISSIONS})
UNION ALL
SELECT 'care_transitions', patient_id, inpatient_claim, snf_claim, NULL FROM ({clinical_sql.CARE_TRANSITIONS})
UNION ALL
SELECT 'provider_revenue_gap', prvdr_num, claim_type, claim_count::VARCHAR, revenue_gap
FROM ({financial_sql.PROVIDER_REVENUE_GAP})
UNION ALL
SELECT 'denied_claim_details', bene_id, clm_id, denial_reason_code, payment_amount
FROM ({clinical_sql.DENIED_CLAIM_DETAILS})
"""

CHART_POINTS = f"""
SELECT 'denials' AS chart, denial_code AS label, claims::DOUBLE AS value FROM ({financial_sql.TOP_DENIAL_CODES})
UNION ALL
SELECT 'providers', provider_id, total_paid
FROM ({financial_sql.TOP_PROVIDERS_IN_SETTING}) WHERE claim_type = 'Inpatient'
UNION ALL
SELECT 'histogram', bin::VARCHAR, n FROM ({financial_sql.PAYMENT_HISTOGRAM}) WHERE claim_type = 'Inpatient'
UNION ALL
SELECT 'density', i::VARCHAR, scaled FROM ({financial_sql.PAYMENT_DENSITY}) WHERE claim_type = 'Inpatient'
UNION ALL
SELECT 'months', month::VARCHAR, n FROM ({financial_sql.MONTHLY_CLAIM_VOLUME}) WHERE claim_type = 'Inpatient'
"""

EXECUTIVE_SUMMARY = f"""
SELECT total_billed, greatest(total_billed - revenue_at_risk, 0) AS total_collected, revenue_at_risk, risk_claims,
       risk_source, {share("revenue_at_risk", "total_billed")} AS risk_rate_pct, total_claims
FROM (SELECT {PAID} AS total_billed, count(*) AS total_claims FROM ({FACILITY_CLAIMS}))
POSITIONAL JOIN (SELECT * FROM ({revenue_sql.RISK_EXPOSURE}) WHERE scenario = 'as_given')
"""

REVENUE_DASHBOARD_FIGURES = f"""
SELECT 'cards' AS visual, NULL::VARCHAR AS label,
       unnest(['total_billed_amount', 'total_revenue_collected', 'revenue_at_risk', 'denial_rate_pct'])
           AS measure,
       unnest([total_billed_amount, total_revenue_collected, revenue_at_risk, denial_rate_pct]) AS value
FROM ({revenue_sql.REVENUE_MEASURES}) WHERE level = 'all'
UNION ALL
SELECT 'denial_codes', denial_code, 'revenue_at_risk', revenue_at_risk FROM ({revenue_sql.RISK_BY_DENIAL_CODE})
UNION ALL
SELECT 'months', month::VARCHAR, unnest(['claim_count', 'denial_rate_pct']), unnest([claim_count, denial_rate_pct])
FROM ({revenue_sql.MONTHLY_DENIAL_TREND})
UNION ALL
SELECT 'providers', prvdr_num, 'revenue_at_risk', revenue_at_risk FROM ({revenue_sql.TOP_PROVIDERS_AT_RISK})
"""
