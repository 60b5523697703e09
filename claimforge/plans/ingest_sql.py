"""DuckDB SQL equivalents of the queries in ``plans.ingest``."""

from claimforge.layout import (
    ALL_SETTINGS,
    BENEFICIARY_COLUMNS,
    INPATIENT,
    OUTPATIENT,
    CareSetting,
)
from claimforge.plans.inputs_sql import (
    DRUG_EVENTS,
    FIELD_READERS,
    IS_KEPT_LINE,
    SCORED_CLAIMS,
    date,
    money,
    text,
)


def _clean_column_expr(column: str, source: str | None = None) -> str:
    source = source or column
    if column.endswith("_amt"):
        return f"greatest(coalesce({money(source)}, 0), 0) AS {column}"
    return f"{(date if column.endswith('_dt') else text)(source)} AS {column}"


def clean_lines(setting: CareSetting) -> str:
    """Build the query that cleans and deduplicates one care setting's claim lines."""
    return f"""SELECT DISTINCT {", ".join(map(_clean_column_expr, setting.columns))}
               FROM raw_{setting.name} AS raw WHERE {text("raw.clm_id")} IS NOT NULL"""


CLEAN_INPATIENT_LINES = clean_lines(INPATIENT)
CLEAN_OUTPATIENT_LINES = clean_lines(OUTPATIENT)

CLEAN_BENEFICIARY_YEARS = f"""
SELECT DISTINCT {_clean_column_expr("bene_id")}, file_year AS ref_year, {", ".join(map(_clean_column_expr, BENEFICIARY_COLUMNS[1:]))}
FROM raw_beneficiary WHERE file_year BETWEEN 2015 AND 2025
"""


def _cleaning_totals(
    output_name: str,
    raw_source: str,
    drop_condition: str,
    cleaned_sql: str,
    payment_expr: str,
) -> str:
    return f"""
    SELECT '{output_name}' AS output_name, rows_in, dropped_rows, rows_in - dropped_rows - rows_out AS duplicate_rows,
           rows_out, payment_sum
    FROM (SELECT count(*) AS rows_in, count(*) FILTER ({drop_condition}) AS dropped_rows FROM {raw_source})
    POSITIONAL JOIN (SELECT count(*) AS rows_out, coalesce(sum({payment_expr}), 0) AS payment_sum FROM ({cleaned_sql}))
    """


CLEANING_TOTALS = " UNION ALL ".join(
    [
        *(
            _cleaning_totals(
                f"clean_{s.name}",
                f"raw_{s.name}",
                f"{text('clm_id')} IS NULL",
                clean_lines(s),
                "clm_pmt_amt",
            )
            for s in ALL_SETTINGS
        ),
        _cleaning_totals(
            "clean_pde",
            "raw_pde",
            f"{text('pde_id')} IS NULL OR {text('srvc_dt')} IS NULL",
            DRUG_EVENTS,
            "0.00",
        ),
        _cleaning_totals(
            "clean_beneficiary_all_years",
            "raw_beneficiary WHERE file_year BETWEEN 2015 AND 2025",
            "false",
            CLEAN_BENEFICIARY_YEARS,
            "0.00",
        ),
        _cleaning_totals(
            "clean_flagged_claims",
            "raw_scored_claims",
            "false",
            SCORED_CLAIMS,
            "clm_pmt_amt",
        ),
    ]
)

_CLAIM_FILE = r"regexp_full_match(file_name, '(inpatient|snf|hha|hospice|dme|outpatient|carrier)\.csv')"
_BENEFICIARY_FILE = (
    r"regexp_full_match(file_name, 'beneficiary_20(1[5-9]|2[0-5])\.csv')"
)

_DELIVERED_LINES_CTE = """
WITH headers AS (
    SELECT delivery_id, file_name, min(line_no) AS header_no,
           [lower(trim(ltrim(name, chr(65279)), ' ')) FOR name IN string_split(arg_min(line_text, line_no), '|')]
               AS names
    FROM delivered_lines GROUP BY delivery_id, file_name
), data_lines AS (
    SELECT delivery_id, file_name, names, string_split(line_text, '|') AS fields
    FROM delivered_lines JOIN headers USING (delivery_id, file_name)
    WHERE line_no > header_no AND trim(line_text, ' ') <> ''
)
"""


def _field_expr(column: str) -> str:
    return f"fields[list_position(names, '{column}')]"


_CLAIM_FILE_COLUMNS = (
    "bene_id clm_id prvdr_num carr_num clm_from_dt clm_thru_dt clm_pmt_amt clm_tot_chrg_amt"
    " clm_mdcr_non_pmt_rsn_cd line_num line_note"
).split()

DELIVERED_CLAIM_LINES = f"""
{_DELIVERED_LINES_CTE}
SELECT delivery_id, replace(file_name, '.csv', '') AS setting,
       {", ".join(f"{text(_field_expr(column))} AS {column}" for column in _CLAIM_FILE_COLUMNS)}
FROM data_lines WHERE {_CLAIM_FILE} AND len(fields) <= len(names)
"""

DELIVERED_BENEFICIARY_YEARS = f"""
{_DELIVERED_LINES_CTE}
SELECT DISTINCT delivery_id, try_cast(file_name[13:16] AS INTEGER) AS ref_year,
       {", ".join(_clean_column_expr(column, _field_expr(column)) for column in (*BENEFICIARY_COLUMNS, "src_sys_cd"))}
FROM data_lines WHERE {_BENEFICIARY_FILE} AND len(fields) <= len(names)
"""

IMPORT_REPORT = f"""
{_DELIVERED_LINES_CTE}, checked AS (
    SELECT delivery_id, file_name,
           CASE WHEN {_CLAIM_FILE} THEN 'clm_id' WHEN file_name = 'pde.csv' THEN 'pde_id'
                WHEN {_BENEFICIARY_FILE} THEN 'bene_id' END AS id_column,
           CASE WHEN id_column IS NULL THEN 'ignored' WHEN list_contains(names, id_column) THEN 'loaded'
                ELSE 'invalid' END AS status
    FROM headers
)
SELECT delivery_id, file_name, status,
       CASE WHEN status = 'loaded' THEN 'raw_' || replace(file_name, '.csv', '') END AS target_table,
       count(*) FILTER (status = 'loaded' AND len(fields) <= len(names)) AS loaded_rows,
       count(*) FILTER (status = 'loaded' AND len(fields) > len(names)) AS rejected_lines
FROM checked LEFT JOIN data_lines USING (delivery_id, file_name)
GROUP BY delivery_id, file_name, status
"""

DUPLICATE_UPLOADS = """
SELECT delivery_id, file_name, len(content) AS line_count,
       nullif(first(file_name) OVER twins, file_name) AS copy_of
FROM (SELECT delivery_id, file_name, list(line_text ORDER BY line_no) AS content FROM delivered_lines GROUP BY ALL)
WINDOW twins AS (PARTITION BY delivery_id, content ORDER BY length(file_name), file_name)
"""

_DELIVERED_FIELDS = "prvdr_num carr_num clm_from_dt clm_thru_dt clm_pmt_amt clm_tot_chrg_amt clm_mdcr_non_pmt_rsn_cd"
DELIVERED_CLAIMS = f"""
SELECT setting, bene_id, clm_id,
       {", ".join(f"max({FIELD_READERS[field](field)}) AS {field}" for field in _DELIVERED_FIELDS.split())},
       count(*) AS line_item_count
FROM ({DELIVERED_CLAIM_LINES}) WHERE {IS_KEPT_LINE} GROUP BY setting, bene_id, clm_id
"""
