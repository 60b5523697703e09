"""Approximate aggregations using mergeable sketches, built in one pass and shuffled instead of the distinct values."""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimforge.functions.columns import alias_expressions, quoted
from claimforge.functions.frames import union_by_name
from claimforge.functions.measures import MONEY_TOTAL
from claimforge.functions.text import is_present

# HyperLogLog with 2^15 registers has a standard error of 0.6% and is nearly exact at low cardinality.
REGISTER_BITS = 15

# Each task emits its own sketches. Pre-aggregate them by partition bucket so that no single task merges them all.
_PARTITION_BUCKET = "spark_partition_id() % 256"

PAYMENT_PERCENTILES = (50, 75, 90, 97, 99)
# The relative rank error is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000


def _hll_sketch_expr(column: str) -> str:
    return f"hll_sketch_agg({column}, {REGISTER_BITS})"


def _hll_estimate_expr(sketch_column: str) -> str:
    # After a union, the estimate uses only the sketch's registers, making it independent of row order.
    merged = f"hll_union_agg({sketch_column})"
    return f"hll_sketch_estimate(hll_union({merged}, {merged}))"


def column_profile(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the row count, missing count and approximate distinct count for each column of the raw tables."""
    summaries = union_by_name(
        _column_summaries(df).withColumn("table_name", F.lit(name))
        for name, df in raw_tables.items()
    )
    # List the columns separately so that empty tables still appear in the result.
    column_metadata = [
        {"table_name": name, "position": position, "column_name": column.lower()}
        for name, df in raw_tables.items()
        for position, column in enumerate(df.columns)
    ]
    return (
        union_by_name(
            [
                summaries.sparkSession.createDataFrame(
                    pa.Table.from_pylist(column_metadata)
                ),
                summaries,
            ]
        )
        .groupBy("table_name", "position")
        .agg(
            *alias_expressions(
                column_name="max(column_name)",
                row_count="coalesce(sum(rows), 0)",
                missing_count="coalesce(sum(rows - present), 0)",
                approx_distinct=_hll_estimate_expr("sketch"),
            )
        )
        .drop("position")
    )


def _column_summaries(df: DataFrame) -> DataFrame:
    """Compute the row count, non-missing count and HLL sketch per partition bucket and column ``position``."""
    hash_exprs = {
        f"hash_{i}": f"IF({is_present(c)}, xxhash64({quoted(c)}), NULL)"
        for i, c in enumerate(df.columns)
    }
    summaries = ", ".join(
        f"struct({position} AS position, count({name}) AS present, {_hll_sketch_expr(name)} AS sketch)"
        for position, name in enumerate(hash_exprs)
    )
    by_bucket = df.select(
        alias_expressions(lane=_PARTITION_BUCKET, **hash_exprs)
    ).groupBy("lane")
    return by_bucket.agg(
        *alias_expressions(rows="count(*)", columns=f"array({summaries})")
    ).selectExpr("rows", "inline(columns)")


def approx_drug_cost_overview(drug_events: DataFrame) -> DataFrame:
    """Compute exact event and cost totals and approximate distinct prescriptions and patients per service year."""
    partial_aggs = drug_events.groupBy(
        *alias_expressions(service_year="year(srvc_dt)", lane=_PARTITION_BUCKET)
    ).agg(
        *alias_expressions(
            events="count(*)",
            cost="sum(tot_rx_cst_amt)",
            ids=_hll_sketch_expr("pde_id"),
            patients=_hll_sketch_expr("bene_id"),
        )
    )
    return partial_aggs.groupBy("service_year").agg(
        *alias_expressions(
            event_count="sum(events)",
            total_drug_cost=f"CAST(sum(cost) AS {MONEY_TOTAL})",
            approx_prescriptions=_hll_estimate_expr("ids"),
            approx_beneficiaries=_hll_estimate_expr("patients"),
        )
    )


def approx_payment_quantiles(
    claims: DataFrame, percentiles: Sequence[int] = PAYMENT_PERCENTILES
) -> DataFrame:
    """Estimate percentiles of positive payments per care setting. Every estimate is an actual payment amount.

    The sketch stores doubles, and at the largest magnitudes up to 200 amounts round to the same double. A second
    pass therefore counts the payments that round to each estimate and selects the one nearest the target rank.
    """
    payments = claims.filter("clm_pmt_amt > 0").selectExpr(
        "claim_type", "clm_pmt_amt", "double(clm_pmt_amt) AS rounded"
    )
    percentiles_expr = f"array({', '.join(map(str, percentiles))})"
    fractions_expr = (
        f"array({', '.join(f'{percentile / 100}D' for percentile in percentiles)})"
    )
    quantiles_by_setting = payments.groupBy("claim_type").agg(
        *alias_expressions(
            claims="count(*)",
            estimates=f"percentile_approx(rounded, {fractions_expr}, {PERCENTILE_ACCURACY})",
        )
    )
    # Explode to one row per care setting and percentile.
    explode_expr = (
        f"inline(arrays_zip({percentiles_expr}, estimates)) AS (percentile, estimate)"
    )
    estimates = F.broadcast(
        quantiles_by_setting.selectExpr("claim_type", "claims", explode_expr)
    )
    group_keys = ["claim_type", "percentile", "claims"]
    payment_counts = (
        payments.join(estimates, "claim_type")
        .filter("rounded <= estimate")
        .groupBy(
            *group_keys,
            *alias_expressions(payment="IF(rounded = estimate, clm_pmt_amt, NULL)"),
        )
        .count()
    )
    cumulative_counts = payment_counts.withColumn(
        "position",
        F.sum("count").over(Window.partitionBy(*group_keys).orderBy("payment")),
    )
    nearest_rank_expr = "coalesce(min(payment) FILTER (WHERE 100 * position >= claims * percentile), max(payment))"
    return cumulative_counts.groupBy(*group_keys).agg(
        *alias_expressions(payment=nearest_rank_expr)
    )
