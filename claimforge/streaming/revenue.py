"""Streaming revenue metrics by care setting and month.

A late-arriving line can change a claim's payment, denial code or month. Each batch therefore retracts the
previous contribution of its changed claims and adds their current one. Unchanged claims are not re-aggregated.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from claimforge.functions.columns import alias_expressions
from claimforge.functions.frames import union_by_name
from claimforge.functions.measures import (
    ADDITIVE_MEASURES,
    CLAIM_MONTH,
    MONEY_TOTAL,
    get_measure_columns,
    get_rollup_columns,
)
from claimforge.jobs.merging import ClaimStore
from claimforge.layout import CareSetting
from claimforge.sources.keyed import KeyedTable
from claimforge.streaming.feeds import (
    Feed,
    compact_in_background,
    for_each_batch,
    start,
)

_FIELDS = ("clm_from_dt", "clm_pmt_amt", "clm_tot_chrg_amt", "clm_mdcr_non_pmt_rsn_cd")
_REVENUE_KEY = ("claim_type", "month")
_REVENUE_SCHEMA = (
    "claim_type STRING, month DATE, total_claim_count BIGINT, denied_claim_count BIGINT,"
    f" total_billed_amount {MONEY_TOTAL}, total_revenue_collected {MONEY_TOTAL},"
    f" revenue_at_risk {MONEY_TOTAL}, denial_rate_pct DOUBLE"
)


def start_monthly_revenue(
    spark: SparkSession,
    feeds: Mapping[CareSetting, Feed],
    out_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that incrementally updates monthly revenue from each care setting's claim lines."""

    def process_batch(lines: DataFrame, batch_label: str) -> None:
        claim_store = ClaimStore(lines.sparkSession, f"{out_dir}/claims", _FIELDS)
        revenue_table = _revenue_table(lines.sparkSession, out_dir)
        claim_store.merge(lines, batch_label)
        revenue_table.replace(
            _apply_claim_changes(
                revenue_table.read(), claim_store.table.committed(batch_label)
            ),
            batch_label,
        )
        compact_in_background(claim_store.table)

    stream = union_by_name(
        feed.claim_lines(spark, setting) for setting, feed in feeds.items()
    )
    return start(for_each_batch(stream, process_batch), out_dir, interval)


def read_monthly_revenue(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the latest committed monthly revenue metrics."""
    return _revenue_table(spark, out_dir).read()


def _revenue_table(spark: SparkSession, out_dir: str) -> KeyedTable:
    return KeyedTable(
        spark, f"{out_dir}/figures", _REVENUE_KEY, StructType.fromDDL(_REVENUE_SCHEMA)
    )


def _apply_claim_changes(revenue: DataFrame, changed_claims: DataFrame) -> DataFrame:
    def aggregate_claims(claims: DataFrame) -> DataFrame:
        return claims.groupBy("claim_type", *alias_expressions(month=CLAIM_MONTH)).agg(
            *get_measure_columns(*ADDITIVE_MEASURES)
        )

    previous_totals = aggregate_claims(
        changed_claims.filter("previous IS NOT NULL").select("claim_type", "previous.*")
    )
    retractions = previous_totals.selectExpr(
        *_REVENUE_KEY, *(f"-{name} AS {name}" for name in ADDITIVE_MEASURES)
    )
    return (
        union_by_name([revenue, retractions, aggregate_claims(changed_claims)])
        .groupBy(*_REVENUE_KEY)
        .agg(*get_rollup_columns(*ADDITIVE_MEASURES, "denial_rate_pct"))
        .filter("total_claim_count > 0")
    )
