"""DuckDB reference queries for ``plans.clinical``."""

from claimforge.plans.claims_sql import LATEST_PATIENTS, SNF_CLAIMS
from claimforge.plans.inputs_sql import (
    AT_RISK,
    FACILITY_CLAIMS,
    LEDGER,
    PAID,
    PATIENT_YEARS,
    STAYS,
    share,
    to_cents,
)

PATIENT_ADMISSIONS = f"""
SELECT bene_id AS patient_id, sex_ident_cd AS gender, count(*) AS total_hospital_admissions,
       sum(clm_pmt_amt) AS total_cost_of_care
FROM ({STAYS}) JOIN ({LATEST_PATIENTS}) USING (bene_id)
GROUP BY ALL ORDER BY total_hospital_admissions DESC, patient_id LIMIT 20
"""

_STAYS_BY_YEAR = f"SELECT *, year(clm_from_dt) AS file_year FROM ({STAYS})"

DENIED_CLAIM_DETAILS = f"""
SELECT bene_id, sex_ident_cd AS gender, age_at_end_ref_yr AS age, clm_id,
       clm_mdcr_non_pmt_rsn_cd AS denial_reason_code, clm_pmt_amt AS payment_amount,
       clm_from_dt AS claim_start_date
FROM ({_STAYS_BY_YEAR}) JOIN ({PATIENT_YEARS}) USING (bene_id, file_year)
WHERE denial_reason_code IS NOT NULL ORDER BY payment_amount DESC, bene_id, clm_id LIMIT 50
"""

DENIAL_EQUITY_RATES = f"""
WITH grouped AS (
    SELECT clm_pmt_amt, clm_mdcr_non_pmt_rsn_cd, unnest(['sex', 'race', 'state', 'esrd', 'age']) AS dimension,
           unnest([sex_ident_cd, bene_race_cd, state_code, esrd_ind,
                   (floor(age_at_end_ref_yr / 10)::BIGINT * 10)::VARCHAR]) AS group_value
    FROM ({_STAYS_BY_YEAR}) LEFT JOIN ({PATIENT_YEARS}) USING (bene_id, file_year)
)
SELECT dimension, group_value, count(*) AS claims, count(clm_mdcr_non_pmt_rsn_cd) AS denied_claims,
       {share("denied_claims", "claims")} AS denied_pct, {AT_RISK} AS revenue_at_risk
FROM grouped GROUP BY dimension, group_value
"""

COST_PER_ENROLLEE = f"""
WITH costs AS (SELECT bene_id, year(cost_date) AS file_year, source, total_cost AS cost FROM ({LEDGER}))
SELECT enrolled.file_year, state_code, count(DISTINCT bene_id) AS enrollees,
       count(DISTINCT bene_id) FILTER (source IS NOT NULL) AS enrollees_with_care,
       coalesce(sum(cost), 0) AS total_cost, {to_cents("total_cost", "enrollees")} AS cost_per_enrollee
FROM ({PATIENT_YEARS}) AS enrolled LEFT JOIN costs USING (bene_id, file_year)
GROUP BY enrolled.file_year, state_code
"""

_TRANSITION_JOIN_CONDITION = "stay.bene_id = nursing.bene_id AND nursing.clm_from_dt - stay.clm_thru_dt BETWEEN 0 AND 30"

CARE_TRANSITIONS = f"""
SELECT stay.bene_id AS patient_id, stay.clm_id AS inpatient_claim, stay.clm_thru_dt AS hospital_discharge_date,
       nursing.clm_id AS snf_claim, nursing.clm_from_dt AS snf_admission_date
FROM ({STAYS}) AS stay JOIN ({SNF_CLAIMS}) AS nursing ON {_TRANSITION_JOIN_CONDITION}
"""

HOSPITAL_TRANSITION_RATES = f"""
WITH waits AS (
    SELECT stay.prvdr_num, min(nursing.clm_from_dt - stay.clm_thru_dt) AS days
    FROM ({STAYS}) AS stay LEFT JOIN ({SNF_CLAIMS}) AS nursing ON {_TRANSITION_JOIN_CONDITION}
    WHERE stay.prvdr_num IS NOT NULL AND stay.bene_id IS NOT NULL AND stay.clm_thru_dt IS NOT NULL
    GROUP BY stay.prvdr_num, stay.bene_id, stay.clm_id
)
SELECT prvdr_num, count(*) AS discharges, count(days) AS followed_discharges,
       {share("count(days)", "count(*)")} AS followed_pct, avg(days) AS avg_wait_days
FROM waits GROUP BY prvdr_num
"""

REFERRAL_NETWORKS = f"""
WITH RECURSIVE routes AS MATERIALIZED (
    SELECT stay.prvdr_num AS hospital, nursing.prvdr_num AS facility
    FROM ({STAYS}) AS stay JOIN ({SNF_CLAIMS}) AS nursing ON {_TRANSITION_JOIN_CONDITION}
    WHERE hospital <> facility GROUP BY ALL HAVING count(DISTINCT stay.bene_id) >= 2
), links AS MATERIALIZED (
    SELECT DISTINCT unnest([hospital, facility]) AS prvdr_num, unnest([facility, hospital]) AS partner FROM routes
), reached (prvdr_num, origin) AS (
    SELECT prvdr_num, prvdr_num FROM links GROUP BY prvdr_num HAVING prvdr_num < min(partner)
    UNION
    SELECT partner, origin FROM reached JOIN links USING (prvdr_num) WHERE origin < partner
)
SELECT prvdr_num, network_id, count(*) OVER (PARTITION BY network_id) AS network_size, partners
FROM (SELECT prvdr_num, min(origin) AS network_id FROM reached GROUP BY prvdr_num)
JOIN (SELECT prvdr_num, count(*) AS partners FROM links GROUP BY prvdr_num) USING (prvdr_num)
"""

_DATED_CLAIMS = f"SELECT * FROM ({FACILITY_CLAIMS}) WHERE bene_id IS NOT NULL AND clm_from_dt IS NOT NULL"

PATIENT_JOURNEYS = f"""
SELECT bene_id, row_number() OVER journey::INTEGER AS step, claim_type, clm_id, clm_from_dt,
       lag(claim_type) OVER journey AS previous_claim_type,
       (clm_from_dt - lag(clm_from_dt) OVER journey)::INTEGER AS days_since_previous,
       sum(coalesce(clm_pmt_amt, 0)) OVER journey AS running_payment
FROM ({_DATED_CLAIMS}) WINDOW journey AS (PARTITION BY bene_id ORDER BY clm_from_dt, claim_type, clm_id)
"""

CARE_EPISODES = f"""
WITH spans AS (
    SELECT *, if(clm_thru_dt >= clm_from_dt, clm_thru_dt, clm_from_dt) AS last_day FROM ({_DATED_CLAIMS})
), gaps AS (
    SELECT *, clm_from_dt - max(last_day) OVER (PARTITION BY bene_id ORDER BY clm_from_dt, claim_type, clm_id
                                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS gap
    FROM spans
), numbered AS (
    SELECT *, count(*) FILTER (gap > 30) OVER (PARTITION BY bene_id ORDER BY clm_from_dt) AS episode FROM gaps
)
SELECT bene_id, min(clm_from_dt) AS episode_start, max(last_day) AS episode_end, count(*) AS claims,
       count(DISTINCT claim_type) AS settings, {PAID} AS total_payment
FROM numbered GROUP BY bene_id, episode
"""
