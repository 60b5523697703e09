"""DuckDB SQL equivalents of the queries in ``plans.quality``."""

from claimforge.layout import ALL_SETTINGS, CareSetting
from claimforge.plans.ingest_sql import clean_lines
from claimforge.plans.inputs_sql import (
    DRUG_EVENTS,
    FIELD_READERS,
    IS_KEPT_LINE,
    PAID,
    REPORTED_CLAIMS,
    REPORTED_TYPES,
    SNAPSHOTS,
    claims,
    money,
    text,
)


def _cleaning_audit_sql(setting: CareSetting) -> str:
    def count_negatives(column: str) -> str:
        count_expr = (
            f"count(*) FILTER ({text('clm_id')} IS NOT NULL AND {money(column)} < 0)"
        )
        return count_expr if column in setting.columns else "NULL"

    return f"""
    SELECT '{setting.name}' AS setting, count(*) AS rows_in,
           count(*) FILTER ({text("clm_id")} IS NULL) AS missing_id_rows,
           {count_negatives("clm_pmt_amt")} AS negative_payments, {count_negatives("clm_tot_chrg_amt")} AS negative_charges,
           {count_negatives("nch_prmry_pyr_clm_pd_amt")} AS negative_other_payer,
           (SELECT count(*) FROM ({clean_lines(setting)})) AS rows_out
    FROM raw_{setting.name}
    """


CLEANING_AUDIT = f"""
SELECT * EXCLUDE (rows_out), rows_in - missing_id_rows - rows_out AS duplicate_rows, rows_out
FROM ({" UNION ALL ".join(map(_cleaning_audit_sql, ALL_SETTINGS))})
"""

REUSED_CLAIM_IDS = f"""
SELECT clm_id, count(*) AS claims, count(DISTINCT bene_id) AS patients, count(DISTINCT claim_type) AS settings,
       {PAID} AS total_payment
FROM ({REPORTED_CLAIMS}) GROUP BY clm_id HAVING count(*) > 1
"""

_CONSISTENCY_FIELDS = "prvdr_num clm_from_dt clm_thru_dt clm_pmt_amt clm_tot_chrg_amt clm_utlztn_day_cnt clm_mdcr_non_pmt_rsn_cd"
LINE_CONFLICTS = " UNION ALL ".join(
    f"""SELECT {text("bene_id")} AS bene_id, clm_id, '{field}' AS field,
               count(DISTINCT {FIELD_READERS[field](field)}) AS distinct_values, count(*) AS line_item_count
        FROM raw_inpatient WHERE {IS_KEPT_LINE} GROUP BY 1, 2 HAVING distinct_values > 1"""
    for field in _CONSISTENCY_FIELDS.split()
)

_LINE_TOTALS = " UNION ALL ".join(
    f"""SELECT '{claim_type}' AS claim_type, count(*) AS kept_lines,
               coalesce(sum({money("clm_pmt_amt")}), 0) AS line_payment
        FROM raw_{claim_type.lower()} WHERE {IS_KEPT_LINE}"""
    for claim_type in REPORTED_TYPES
)
LINE_OVERCOUNT = f"""
SELECT claim_type, kept_lines, count(*) AS claims, line_payment, {PAID} AS claim_payment,
       line_payment - {PAID} AS overcount, count(*) FILTER (clm_pmt_amt < 0) AS negative_claims
FROM ({REPORTED_CLAIMS}) JOIN ({_LINE_TOTALS}) USING (claim_type)
GROUP BY claim_type, kept_lines, line_payment
"""

_SETTING_COUNTS = " UNION ALL ".join(
    f"""SELECT 'raw_{claim_type.lower()}_rows' AS check_name, count(*) AS value FROM raw_{claim_type.lower()}
        UNION ALL SELECT 'clean_{claim_type.lower()}_claims', count(*) FROM ({claims((claim_type,), "")})"""
    for claim_type in REPORTED_TYPES
)
ROW_COUNTS = f"""
{_SETTING_COUNTS}
UNION ALL SELECT 'clean_pde_events', count(*) FROM ({DRUG_EVENTS})
UNION ALL SELECT 'clean_beneficiary_year_rows', count(*) FROM ({SNAPSHOTS})
"""

NULL_PAYMENTS = " UNION ALL ".join(
    f"""SELECT '{claim_type.lower()}_null_pmt_amt' AS check_name, count(*) AS value
        FROM ({claims((claim_type,), "clm_pmt_amt")}) WHERE clm_pmt_amt IS NULL"""
    for claim_type in REPORTED_TYPES
)
