"""Aggregate billed lines into claims.

A raw file has one row per billed line and repeats the claim's total payment on each, so lines must be
aggregated to claim grain before amounts are summed.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimforge.functions.columns import hash_prefixed_key, alias_expressions
from claimforge.functions.measures import IS_DENIED
from claimforge.functions.text import (
    all_not_null,
    as_code,
    as_date,
    as_money,
    as_text,
    as_whole_number,
    is_present,
)
from claimforge.layout import ALL_SETTINGS, CareSetting

CLAIM_KEY = ("claim_type", "bene_id", "clm_id")
REQUIRED_FIELDS = ("clm_id", "clm_from_dt")

# Claim-level fields and their parsers.
CLAIM_FIELDS = {
    "carr_num": as_code,
    "prvdr_num": as_code,
    "clm_from_dt": as_date,
    "clm_thru_dt": as_date,
    "clm_pmt_amt": as_money,
    "clm_tot_chrg_amt": as_money,
    "clm_utlztn_day_cnt": as_whole_number,
    "prncpal_dgns_cd": as_code,
    "clm_drg_cd": as_code,
    "ptnt_dschrg_stus_cd": as_code,
    "clm_mdcr_non_pmt_rsn_cd": as_code,
}

# One bit per care setting: bit_count(bit_or(...)) counts distinct settings without an extra shuffle.
SETTING_BIT = "CASE claim_type {} END".format(
    " ".join(
        f"WHEN '{setting.claim_type}' THEN {1 << bit}"
        for bit, setting in enumerate(ALL_SETTINGS)
    )
)


def claim_fields(columns: Iterable[str]) -> list[str]:
    """Return the claim-level fields present in ``columns``."""
    available_columns = set(columns)
    return [field for field in CLAIM_FIELDS if field in available_columns]


def parse_claim_lines(
    lines: DataFrame, required_fields: Iterable[str] = REQUIRED_FIELDS
) -> DataFrame:
    """Parse the claim key and claim-level fields, dropping lines that are missing any of ``required_fields``.

    An unparseable start date is not considered missing, so the line is kept and the date becomes null.
    """
    return lines.filter(all_not_null(*required_fields)).selectExpr(
        "claim_type",
        f"{as_text('bene_id')} AS bene_id",
        "clm_id",
        *(
            f"{CLAIM_FIELDS[field](field)} AS {field}"
            for field in claim_fields(lines.columns)
        ),
    )


def aggregate_claim_lines(
    lines: DataFrame, required_fields: Iterable[str] = REQUIRED_FIELDS
) -> DataFrame:
    """Aggregate raw lines to one row per setting, patient and claim ID. Supports batch and streaming input.

    Each field takes its maximum across the claim's lines, so row order does not matter.
    ``line_item_count`` includes duplicate lines, and a null patient ID is grouped like any other value.
    Partial aggregation runs before the shuffle, so even a very large claim shuffles only one row per task.
    """
    max_exprs = {field: f"max({field})" for field in claim_fields(lines.columns)}
    by_claim = parse_claim_lines(lines, required_fields).groupBy(
        hash_prefixed_key(*CLAIM_KEY)
    )
    return by_claim.agg(
        *alias_expressions(**max_exprs, line_item_count="count(*)")
    ).drop("key_hash")


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that :func:`aggregate_claim_lines` drops, with the rejection reason and raw values."""
    return lines.filter(f"NOT {all_not_null(*REQUIRED_FIELDS)}").selectExpr(
        "claim_type",
        f"IF({is_present('clm_id')}, 'missing_clm_from_dt', 'missing_clm_id') AS reason",
        "bene_id",
        "clm_id",
        "clm_from_dt",
        "clm_pmt_amt",
        "line_num",
    )


def filter_by_settings(claims: DataFrame, *settings: CareSetting) -> DataFrame:
    """Filter claims to the given care settings."""
    return claims.filter(
        F.col("claim_type").isin([setting.claim_type for setting in settings])
    )


def denied_claims(claims: DataFrame, *denial_codes: str) -> DataFrame:
    """Return the claims denied with one of ``denial_codes``, or all denied claims if no codes are given."""
    return claims.filter(
        F.col("clm_mdcr_non_pmt_rsn_cd").isin(*denial_codes)
        if denial_codes
        else IS_DENIED
    )


def filter_has_provider(claims: DataFrame) -> DataFrame:
    """Drop claims with a null provider, which would otherwise be ranked together as one large provider."""
    return claims.filter("prvdr_num IS NOT NULL")
