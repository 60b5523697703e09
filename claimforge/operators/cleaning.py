"""Row-level cleaning for the four raw file types. All columns are preserved, and claims stay at line grain."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from claimforge.functions.columns import alias_expressions, quoted
from claimforge.functions.text import (
    all_not_null,
    as_code,
    as_date,
    as_money,
    as_money_or_zero,
    as_number,
    as_text,
    as_whole_number,
)

# The amount and date columns of the claim files.
AMOUNT_COLUMNS = ("clm_pmt_amt", "clm_tot_chrg_amt", "nch_prmry_pyr_clm_pd_amt")
DATE_COLUMNS = (
    "clm_from_dt",
    "clm_thru_dt",
    "clm_admsn_dt",
    "nch_bene_dschrg_dt",
    "nch_wkly_proc_dt",
    "fi_clm_proc_dt",
)
# Line-level columns. All other columns are repeated on every line of a claim.
LINE_COLUMNS = ("line_num", "rev_cntr", "hcpcs_cd", "line_note")

# A block groups the lines of a claim whose line numbers differ only in the last two digits.
_LINE_BLOCK_KEY = "hash(left({0}, length({0}) - 2))".format(as_text("line_num"))
SKEWED_BLOCK_LINES = 10_000
_SAMPLING_STEP = 500


@dataclass(frozen=True)
class CleaningRules:
    """Cleaning rules for one file type. Columns match case-insensitively, and rules for absent columns are skipped.

    Attributes:
        readers: The parser for each column. Other columns stay strings, with missing-value markers set to null.
        required: Rows missing a value in any of these columns are dropped.
        clipped: Amount columns that are set to 0 when missing, unparseable or negative.
        distinct: Whether to deduplicate rows after cleaning.
    """

    readers: Mapping[str, Callable[[str], str]]
    required: tuple[str, ...] = ()
    clipped: tuple[str, ...] = ()
    distinct: bool = False

    def keeps(self, raw: DataFrame) -> str:
        """Return a SQL predicate matching the rows of ``raw`` that have all required values."""
        return all_not_null(
            *(column for column in raw.columns if column.lower() in self.required)
        )

    def read(self, column: str) -> str:
        """Return a SQL expression that parses a raw column to its target type."""
        return self.readers.get(column.lower(), as_text)(column)

    def clip(self, column: str, value_expr: str) -> str:
        """Apply a lower bound of 0 to ``value_expr`` if ``column`` is a clipped amount."""
        return (
            f"greatest({value_expr}, 0)"
            if column.lower() in self.clipped
            else value_expr
        )


CLAIM_LINE_RULES = CleaningRules(
    readers=dict.fromkeys(AMOUNT_COLUMNS, as_money)
    | dict.fromkeys(DATE_COLUMNS, as_date),
    required=("clm_id",),
    clipped=AMOUNT_COLUMNS,
    distinct=True,
)
DRUG_EVENT_RULES = CleaningRules(
    readers={
        "srvc_dt": as_date,
        "qty_dspnsd_num": as_number,
        "days_suply_num": as_whole_number,
        "tot_rx_cst_amt": as_money,
        "cvrd_d_plan_pd_amt": as_money,
        "ptnt_pay_amt": as_money,
    },
    required=("pde_id", "srvc_dt"),
)
BENEFICIARY_RULES = CleaningRules(
    readers={
        "delivery_id": quoted,
        "ref_year": quoted,
        "bene_birth_dt": as_date,
        "bene_death_dt": as_date,
    },
    distinct=True,
)
SCORED_CLAIM_RULES = CleaningRules(
    readers={
        "clm_from_dt": as_date,
        "clm_thru_dt": as_date,
        "clm_pmt_amt": as_money_or_zero,
        "clm_mdcr_non_pmt_rsn_cd": as_code,
        "anomaly_score": as_whole_number,
        "anomaly_severity": as_number,
    },
)


def clean_rows(raw: DataFrame, rules: CleaningRules) -> DataFrame:
    """Apply the row-level rules: everything except deduplication."""
    cleaned_exprs = (
        f"{rules.clip(column, rules.read(column))} AS {quoted(column)}"
        for column in raw.columns
    )
    return raw.filter(rules.keeps(raw)).selectExpr(*cleaned_exprs)


def clean(raw: DataFrame, rules: CleaningRules) -> DataFrame:
    """Apply all of ``rules``, including deduplication if enabled."""
    cleaned = clean_rows(raw, rules)
    return cleaned.distinct() if rules.distinct else cleaned


def clean_claim_lines(raw: DataFrame) -> DataFrame:
    """Drop lines without a claim ID, parse amounts and dates, clip amounts at 0 and deduplicate."""
    return clean(raw, CLAIM_LINE_RULES)


def clean_drug_events(raw: DataFrame) -> DataFrame:
    """Parse drug events, dropping those missing an ID or service date. Duplicates and negative reversals are kept."""
    return clean(raw, DRUG_EVENT_RULES)


def tag_ref_year(raw_beneficiaries: DataFrame) -> DataFrame:
    """Rename ``file_year`` to ``ref_year``. The file's year takes precedence over the year stated in the row."""
    return raw_beneficiaries.withColumnRenamed("file_year", "ref_year")


def clean_beneficiary_years(raw: DataFrame) -> DataFrame:
    """Parse birth and death dates and deduplicate rows within each year."""
    return clean(tag_ref_year(raw), BENEFICIARY_RULES)


def clean_scored_claims(raw: DataFrame) -> DataFrame:
    """Parse scored claims without filtering or deduplicating. A missing or unparseable payment becomes 0."""
    return clean(raw, SCORED_CLAIM_RULES)


@dataclass(frozen=True)
class CleaningResult:
    """Cleaned rows annotated with the number of raw rows each represents.

    Attributes:
        rows: The cleaned columns plus audit columns. Only rows where ``KEPT`` is true are valid output.
        counters: Aggregates over ``rows``: ``rows_in``, ``dropped_rows``, ``duplicate_rows``, ``rows_out``.
        negatives: For each clipped column in the input, an aggregate counting its negative values.
    """

    KEPT = "_kept"

    rows: DataFrame
    counters: Mapping[str, str]
    negatives: Mapping[str, str]


def clean_with_counts(raw: DataFrame, rules: CleaningRules) -> CleaningResult:
    """Clean ``raw`` and track row counts, reusing the shuffle that deduplication already requires.

    Lines in the same block are shuffled to the same partition. They share most of their values, so both the
    shuffle data and the output compress well. Dropped rows form a separate block per input partition.
    """
    kept_flag = CleaningResult.KEPT
    partition_by_block = rules.distinct and _has_small_blocks(raw, rules)
    # Null out dropped rows so that they add almost no shuffle data and aggregate into rows that only carry counts.
    masked = raw.selectExpr("*", f"{rules.keeps(raw)} AS {kept_flag}").selectExpr(
        f"IF({kept_flag}, {_LINE_BLOCK_KEY if partition_by_block else 0}, NULL) AS _block",
        *(
            f"IF({kept_flag}, {quoted(column)}, NULL) AS {quoted(column)}"
            for column in raw.columns
        ),
    )
    # Parse in a separate projection to keep the generated code for wide files small enough for the JVM to compile.
    parsed = masked.selectExpr(
        f"_block IS NOT NULL AS {kept_flag}",
        "coalesce(_block, spark_partition_id()) AS _block",
        *(f"{rules.read(column)} AS {quoted(column)}" for column in raw.columns),
    )
    clipped_columns = [
        column for column in raw.columns if column.lower() in rules.clipped
    ]
    count_exprs = {"_copies": "1L"} | {
        f"_negative_{c.lower()}": f"IF({quoted(c)} < 0, 1L, 0L)"
        for c in clipped_columns
    }
    cleaned = parsed.selectExpr(
        kept_flag,
        "_block",
        *(
            f"{rules.clip(column, quoted(column))} AS {quoted(column)}"
            for column in raw.columns
        ),
        *(f"{expr} AS {name}" for name, expr in count_exprs.items()),
    )
    if partition_by_block:
        cleaned = cleaned.repartition(
            "_block", *(quoted(c) for c in raw.columns if c.lower() not in LINE_COLUMNS)
        )
    if rules.distinct:
        sum_exprs = {name: f"sum({name})" for name in count_exprs}
        cleaned = cleaned.groupBy(kept_flag, "_block", *map(quoted, raw.columns)).agg(
            *alias_expressions(**sum_exprs)
        )
    counters = {
        "rows_in": "coalesce(sum(_copies), 0)",
        "dropped_rows": f"coalesce(sum(IF({kept_flag}, 0, _copies)), 0)",
        "duplicate_rows": f"coalesce(sum(IF({kept_flag}, _copies - 1, 0)), 0)",
        "rows_out": f"count_if({kept_flag})",
    }
    return CleaningResult(
        cleaned,
        counters,
        {
            c.lower(): f"coalesce(sum(_negative_{c.lower()}), 0)"
            for c in clipped_columns
        },
    )


def _has_small_blocks(raw: DataFrame, rules: CleaningRules) -> bool:
    """Estimate from a sample whether ``raw`` contains numbered claim lines with no skewed block.

    The result only affects the shuffle strategy. Skewed blocks, such as heavily duplicated lines, are better
    pre-aggregated map-side and partitioned by individual line.
    """
    if not {"clm_id", "line_num"} <= {column.lower() for column in raw.columns}:
        return False
    sampled = raw.sample(1 / _SAMPLING_STEP, seed=0).filter(rules.keeps(raw))
    block_sizes = sampled.groupBy(
        "clm_id", *alias_expressions(block=_LINE_BLOCK_KEY)
    ).agg(*alias_expressions(lines=f"count(*) * {_SAMPLING_STEP}"))
    return block_sizes.filter(f"lines > {SKEWED_BLOCK_LINES}").isEmpty()
