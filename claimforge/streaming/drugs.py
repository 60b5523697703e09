"""Streaming jobs for monthly drug cost aggregation and prescription anomaly scoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from claimforge.anomaly.detection import apply_model
from claimforge.anomaly.forest import Forest
from claimforge.functions.columns import alias_expressions
from claimforge.functions.measures import MONEY_TOTAL
from claimforge.layout import DRUG_EVENT_COLUMNS
from claimforge.operators.cleaning import clean_drug_events
from claimforge.sources import files
from claimforge.sources.keyed import KeyedTable
from claimforge.streaming.feeds import Feed, start, upsert_into

_COST_AGGREGATIONS = {
    "total_drug_cost": "sum(tot_rx_cst_amt)",
    "total_plan_paid": "sum(cvrd_d_plan_pd_amt)",
    "total_patient_paid": "sum(ptnt_pay_amt)",
}


def start_drug_costs(
    spark: SparkSession, feed: Feed, out_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that upserts event counts and cost totals by month and brand/generic code."""
    events_df = clean_drug_events(feed.read(spark, DRUG_EVENT_COLUMNS))
    by_month = events_df.groupBy(
        *alias_expressions(month="trunc(srvc_dt, 'month')"), "brnd_gnrc_cd"
    )
    totals_df = by_month.agg(
        *alias_expressions(event_count="count(*)", **_COST_AGGREGATIONS)
    )
    return start(
        upsert_into(totals_df, _totals_table(spark, out_dir)), out_dir, interval
    )


def read_drug_costs(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the latest committed drug cost totals."""
    return _totals_table(spark, out_dir).read()


def _totals_table(spark: SparkSession, out_dir: str) -> KeyedTable:
    costs_ddl = ", ".join(f"{name} {MONEY_TOTAL}" for name in _COST_AGGREGATIONS)
    schema = StructType.fromDDL(
        f"month DATE, brnd_gnrc_cd STRING, event_count BIGINT, {costs_ddl}"
    )
    return KeyedTable(spark, f"{out_dir}/totals", ("month", "brnd_gnrc_cd"), schema)


def start_drug_scoring(
    spark: SparkSession,
    feed: Feed,
    model_dir: str,
    out_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Score each complete event with a saved, calibrated model and append it with its severity and labels.

    The first run records ``model_dir`` and restarts reuse that path, so an output never mixes
    scores from different models.
    """
    model_ref_path = f"{out_dir}/model_in_use"
    is_resuming = files.has_success_marker(spark, model_ref_path)
    model = Forest.load(
        spark,
        spark.read.text(model_ref_path).first().value if is_resuming else model_dir,
    )
    scored_df = apply_model(
        clean_drug_events(feed.read(spark, DRUG_EVENT_COLUMNS)), model
    )
    if not is_resuming:
        spark.sql("SELECT ? AS value", [model_dir]).write.options(
            **files.SUCCESS_MARKER_OPTIONS
        ).mode("overwrite").text(model_ref_path)
    return start(
        scored_df.writeStream.format("parquet").option("path", f"{out_dir}/events"),
        out_dir,
        interval,
    )


def read_scored_events(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the scored events committed by :func:`start_drug_scoring`."""
    return spark.read.parquet(f"{out_dir}/events")
