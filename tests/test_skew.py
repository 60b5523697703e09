"""Check that skew-aware operators match their naive equivalents and distribute hot keys across partitions."""

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from claimforge.operators import networks, transitions
from claimforge.operators.joins import BROADCAST_ROWS_CONFIG_KEY, join_lookup
from claimforge.operators.ordering import exact_quantile, with_rank, with_running_totals
from claimforge.plans import anomalies, clinical, ingest, quality, revenue
from claimforge.session import session_config
from tests.compare import assert_same_rows

ROW_COUNT = 30_000

# Simulate large tables by disabling broadcast joins and shuffle partition coalescing.
LARGE_TABLE_CONFIG = {
    BROADCAST_ROWS_CONFIG_KEY: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}


@pytest.fixture
def skewed(spark):
    """Yield a skewed DataFrame where one ``owner`` value and one ``amount`` value each cover half of the rows."""
    with session_config(spark, LARGE_TABLE_CONFIG):
        yield spark.range(ROW_COUNT).selectExpr(
            "id",
            "IF(id % 2 = 0, 'hot', concat('é', id % 999)) AS owner",
            "date_add(DATE '2020-01-01', int(id % 3)) AS day",
            "CAST(IF(id % 4 < 2, 0, hash(id) % 5000) / 100 AS DECIMAL(18,2)) AS amount",
        )


def max_partition_fraction(df) -> float:
    """Return the fraction of rows in the largest partition of the final stage."""
    partition_ids = [
        row.task for row in df.withColumn("task", F.spark_partition_id()).collect()
    ]
    return np.bincount(partition_ids).max() / len(partition_ids)


@pytest.mark.parametrize("group_by", [["owner"], []])
def test_running_totals(skewed, group_by):
    window = Window.partitionBy(*group_by).orderBy("day", "id")
    expected_df = skewed.select(
        "*", F.sum("amount").over(window), F.lag(F.struct("day", "id")).over(window)
    )
    totals_df = with_running_totals(
        skewed, group_by, ["day", "id"], {"so_far": "amount"}
    )
    assert_same_rows(totals_df, expected_df)
    assert max_partition_fraction(totals_df) < 0.25


@pytest.mark.parametrize("group_by", [["owner"], []])
def test_rank_with_many_tied_rows(skewed, group_by):
    expected_df = skewed.select(
        "*", F.rank().over(Window.partitionBy(*group_by).orderBy(F.desc("amount")))
    )
    ranked_df = with_rank(skewed, group_by, "amount", "rank")
    assert_same_rows(ranked_df, expected_df)
    assert max_partition_fraction(ranked_df) < 0.25


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join(skewed, how):
    df = skewed.replace("é1", None)
    lookup_df = df.filter("owner <> 'é3'").groupBy("owner").count()
    joined_df = join_lookup(df, lookup_df, ["owner"], how)
    assert_same_rows(joined_df, df.join(lookup_df, "owner", how))
    assert max_partition_fraction(joined_df) < 0.25


def test_null_join_keys_are_distributed_across_partitions(skewed):
    df = skewed.replace("hot", None)
    lookup_df = df.dropna().groupBy("owner").count()
    joined_df = join_lookup(df, lookup_df, ["owner"])
    assert_same_rows(joined_df, df.join(lookup_df, "owner", "left"))
    assert max_partition_fraction(joined_df) < 0.25


@pytest.mark.parametrize(
    "pair",
    [
        transitions.care_transitions,
        lambda inpatient_df, snf_df: networks.referral_transfers(
            inpatient_df, snf_df, 2, 30
        ),
    ],
)
def test_join_skewed_on_both_sides_is_distributed_across_partitions(spark, pair):
    claims_df = spark.range(1_600).selectExpr(
        "string(id % 2) AS bene_id",
        "string(id) AS clm_id",
        "string(id div 2) AS prvdr_num",
        "DATE '2020-01-01' AS clm_thru_dt",
        "DATE '2020-01-09' AS clm_from_dt",
    )
    with session_config(spark, LARGE_TABLE_CONFIG):
        partition_sizes = [
            count
            for _, count in pair(claims_df, claims_df)
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        ]
    assert (
        sum(partition_sizes) == 2 * 800 * 800
        and max(partition_sizes) < sum(partition_sizes) / 4
    )


@pytest.mark.parametrize(
    "report", [transitions.care_transitions, transitions.hospital_transition_rates]
)
def test_aqe_skew_join_splits_hot_patient_key_with_single_discharge_date(
    spark, capsys, report
):
    inpatient_df = spark.range(ROW_COUNT, numPartitions=8).selectExpr(
        "IF(id % 2 = 0, '0', string(id)) AS bene_id",
        "md5(string(id)) AS clm_id",
        "md5(string(id)) AS prvdr_num",
        "DATE '2020-01-01' AS clm_thru_dt",
    )
    snf_df = spark.range(100).selectExpr(
        "string(id) AS bene_id", "'N' AS clm_id", "DATE '2020-01-09' AS clm_from_dt"
    )
    low_threshold_config = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50KB",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50KB",
    }
    with session_config(spark, LARGE_TABLE_CONFIG | low_threshold_config):
        result_df = report(inpatient_df, snf_df)
        assert len(result_df.collect()) > ROW_COUNT / 2
        result_df.explain()
    assert "skew=true" in capsys.readouterr().out


@pytest.mark.parametrize("fraction", [0.0, 0.03, 0.5, 1.0])
@pytest.mark.parametrize(
    "value", ["hash(id) / 7", "IF(id % 3 = 0, 0, hash(id))", "id % 2"]
)
def test_quantile_is_exact_above_single_task_row_limit(spark, value, fraction):
    row_count = 300_000
    df = spark.range(row_count).selectExpr(f"double({value}) AS value")
    expected = np.quantile(df.toArrow()["value"], fraction)
    assert exact_quantile(df, "value", fraction, row_count) == pytest.approx(
        expected, rel=1e-12
    )


@pytest.mark.parametrize(
    "query",
    [
        ingest.read_claim_files,
        ingest.duplicate_upload_check,
        anomalies.provider_baselines,
        revenue.provider_drill_through,
        quality.claim_line_conflicts,
        clinical.referral_networks,
    ],
    ids=lambda query: query.__name__,
)
def test_results_match_with_broadcast_joins_disabled(spark, messy_dir, query):
    expected = query(spark, messy_dir).collect()
    with session_config(
        spark,
        {BROADCAST_ROWS_CONFIG_KEY: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        assert_same_rows(query(spark, messy_dir), expected)
