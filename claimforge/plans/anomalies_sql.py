"""DuckDB reference queries for the ``plans.anomalies`` results that do not depend on the randomized isolation forest."""

from claimforge.plans.inputs_sql import IS_FLAGGED, SCORED_CLAIMS, STAYS, share

_WITH_BASELINES = f"""
SELECT * REPLACE (provider AS prvdr_num), prvdr_num IS NULL AS is_unnamed,
       count(*) OVER own AS provider_claims, count(*) OVER own < 3 AS low_provider_history,
       CASE WHEN count(*) OVER own >= 3 THEN clm_pmt_amt - avg(clm_pmt_amt) OVER own END
           AS provider_payment_deviation
FROM (SELECT *, coalesce(prvdr_num, 'UNKNOWN_PROVIDER') AS provider FROM ({STAYS}))
WINDOW own AS (PARTITION BY provider)
"""
_IS_SCORABLE = (
    "(provider_payment_deviation IS NOT NULL AND clm_utlztn_day_cnt IS NOT NULL)"
)

PROVIDER_BASELINES = f"""
SELECT bene_id, clm_id, prvdr_num, clm_pmt_amt, provider_claims, low_provider_history, provider_payment_deviation
FROM ({_WITH_BASELINES})
"""

CLAIM_FEATURES = f"""
SELECT bene_id, clm_id, prvdr_num, clm_pmt_amt::DOUBLE AS clm_pmt_amt,
       clm_utlztn_day_cnt::DOUBLE AS clm_utlztn_day_cnt, line_item_count::DOUBLE AS line_item_count,
       provider_payment_deviation
FROM ({_WITH_BASELINES}) WHERE {_IS_SCORABLE}
"""

UNSCORED_CLAIMS = f"""
SELECT bene_id, clm_id, prvdr_num, clm_pmt_amt, provider_claims,
       CASE WHEN low_provider_history THEN 'low_provider_history'
            WHEN clm_pmt_amt IS NULL THEN 'missing_clm_pmt_amt' ELSE 'missing_clm_utlztn_day_cnt' END AS reason
FROM ({_WITH_BASELINES}) WHERE NOT {_IS_SCORABLE}
"""

FEATURE_COVERAGE = f"""
SELECT count(*) AS total_claims,
       count(*) FILTER (is_unnamed) AS no_provider, {share("no_provider", "total_claims")} AS no_provider_pct,
       count(*) FILTER (low_provider_history) AS low_history,
       {share("low_history", "total_claims")} AS low_history_pct,
       count(*) FILTER (NOT {_IS_SCORABLE}) AS missing_features,
       {share("missing_features", "total_claims")} AS missing_features_pct,
       count(*) FILTER ({_IS_SCORABLE}) AS scorable
FROM ({_WITH_BASELINES})
"""


def _z_score(feature: str) -> str:
    return f"coalesce(({feature} - avg({feature}) OVER ()) / nullif(stddev_pop({feature}) OVER (), 0), 0)"


STANDARDIZED_FEATURES = f"""
SELECT bene_id, clm_id, {_z_score("clm_pmt_amt")} AS z_payment, {_z_score("clm_utlztn_day_cnt")} AS z_stay,
       {_z_score("line_item_count")} AS z_lines, {_z_score("provider_payment_deviation")} AS z_deviation
FROM ({CLAIM_FEATURES})
"""

MOST_SEVERE_CLAIMS = f"""
SELECT row_number() OVER (ORDER BY anomaly_severity, clm_id, bene_id, prvdr_num, clm_pmt_amt,
                                   clm_mdcr_non_pmt_rsn_cd)::INTEGER AS position,
       clm_id, bene_id, prvdr_num, clm_pmt_amt, clm_mdcr_non_pmt_rsn_cd, anomaly_severity
FROM ({SCORED_CLAIMS}) WHERE {IS_FLAGGED} QUALIFY position <= 20
"""

FLAG_SUMMARY = f"""
SELECT count(*) AS scored_claims, count(*) FILTER ({IS_FLAGGED}) AS flagged_claims,
       {share("flagged_claims", "scored_claims")} AS flagged_pct,
       coalesce(sum(clm_pmt_amt) FILTER ({IS_FLAGGED}), 0) AS exposure,
       avg(anomaly_severity) FILTER ({IS_FLAGGED}) AS avg_severity
FROM ({SCORED_CLAIMS})
"""

CONTAMINATION_SWEEP = f"""
WITH rated AS (
    SELECT anomaly_severity AS severity, clm_pmt_amt FROM ({SCORED_CLAIMS}) WHERE severity IS NOT NULL
), cutoffs AS (
    SELECT contamination_pct, contamination_pct * (len(sorted) - 1) AS hundredths,
           sorted[hundredths // 100 + 1] AS below, sorted[(hundredths + 99) // 100 + 1] AS above,
           below + (above - below) * (hundredths % 100) / 100 AS cutoff
    FROM (SELECT list(severity ORDER BY severity) AS sorted, unnest(range(1, 26))::INTEGER AS contamination_pct
          FROM rated HAVING count(*) > 0)
)
SELECT contamination_pct, cutoff, count(severity) AS flagged_claims, coalesce(sum(clm_pmt_amt), 0) AS exposure
FROM cutoffs LEFT JOIN rated ON severity < cutoff GROUP BY contamination_pct, cutoff
"""
