"""Tests for claim line cleaning and aggregation, using synthetic lines with hand-computed results."""

from datetime import date
from decimal import Decimal

from claimforge.functions.columns import alias_expressions
from claimforge.operators.beneficiaries import beneficiary_snapshots, latest_patients
from claimforge.operators.claims import (
    aggregate_claim_lines,
    denied_claims,
    rejected_lines,
)
from claimforge.operators.cleaning import (
    CLAIM_LINE_RULES,
    clean_claim_lines,
    clean_with_counts,
)
from claimforge.operators.quality import claim_line_conflicts, cleaning_audit
from claimforge.plans import ingest
from claimforge.session import session_config
from claimforge.sources.raw import RawFolder
from tests.compare import assert_same_rows
from tests.tables import make_claims_df, make_claim_line, make_raw_lines_df

LINES = [
    make_claim_line("I1", prvdr_num="01A", clm_pmt_amt="1000.00"),
    make_claim_line("I1", prvdr_num="01A", clm_pmt_amt="1e3", clm_from_dt="2020-01-05"),
    make_claim_line("I1", prvdr_num=" ", clm_pmt_amt="900"),
    make_claim_line(
        "I1", bene_id="NA", clm_pmt_amt="7", clm_mdcr_non_pmt_rsn_cd=" D1 "
    ),
    make_claim_line("I1", bene_id=None, clm_pmt_amt="junk"),
    make_claim_line(
        "I2", clm_from_dt="junk", clm_pmt_amt="-50", clm_mdcr_non_pmt_rsn_cd="D2"
    ),
    make_claim_line("", clm_pmt_amt="-70"),
    make_claim_line("I3", clm_from_dt="NULL", clm_pmt_amt="80"),
]


def test_claim_payment_is_counted_once_and_compared_numerically(spark):
    claims = make_claims_df(spark, LINES)
    assert_same_rows(
        claims.select(
            "bene_id",
            "clm_id",
            "prvdr_num",
            "clm_from_dt",
            "clm_pmt_amt",
            "line_item_count",
        ),
        [
            ("P1", "I1", "01A", date(2020, 1, 5), Decimal(1000), 3),
            (None, "I1", None, date(2020, 1, 5), Decimal(7), 2),
            ("P1", "I2", None, None, Decimal(-50), 1),
        ],
    )


def test_rejected_lines_preserve_raw_values(spark):
    assert_same_rows(
        rejected_lines(make_raw_lines_df(spark, LINES)).select(
            "reason", "clm_id", "clm_from_dt"
        ),
        [("missing_clm_id", "", "05-Jan-2020"), ("missing_clm_from_dt", "I3", "NULL")],
    )


def test_denied_claims_can_be_filtered_by_denial_code(spark):
    claims = make_claims_df(spark, LINES)
    assert denied_claims(claims).count() == 2
    assert [claim.clm_id for claim in denied_claims(claims, "D2", "D9").collect()] == [
        "I2"
    ]


def test_cleaning_clips_amounts_and_deduplicates_normalized_lines(spark):
    lines = make_raw_lines_df(spark, LINES)
    assert_same_rows(
        clean_claim_lines(lines).select("clm_pmt_amt"),
        [(1000,), (900,), (7,), (0,), (0,), (80,)],
    )
    audit = cleaning_audit({"stays": lines.drop("clm_tot_chrg_amt")})
    assert_same_rows(audit, [("stays", 8, 1, 1, None, 0, 1, 6)])


def test_partitioning_colocates_small_claims_and_spreads_skewed_and_null_keys(spark):
    claim_id_expr = (
        "CASE WHEN id < 50 THEN 'short' WHEN id % 2 = 0 THEN 'long' END AS clm_id"
    )
    lines = spark.range(0, 20_000, 1, 40).selectExpr(
        claim_id_expr, "string(id) AS line_num"
    )
    with session_config(spark, {"spark.sql.adaptive.enabled": "false"}):
        cleaned = clean_with_counts(lines, CLAIM_LINE_RULES).rows.selectExpr(
            "clm_id", "spark_partition_id() AS task"
        )
        partition_counts = dict(cleaned.distinct().groupBy("clm_id").count().collect())
    assert (
        partition_counts["short"] == 1
        and partition_counts["long"] > 4
        and partition_counts[None] > 4
    )


def test_deduplication_treats_line_number_null_markers_as_equal(spark):
    lines = make_raw_lines_df(
        spark,
        [
            make_claim_line("I1", line_num=marker)
            for marker in (None, "", "NA", "NULL", "   NULL ")
        ],
    )
    result = clean_with_counts(lines, CLAIM_LINE_RULES)
    assert_same_rows(
        result.rows.agg(*alias_expressions(**result.counters)), [(5, 0, 4, 1)]
    )


def test_heavily_duplicated_rows_are_partially_aggregated_before_shuffle(spark, capsys):
    lines = spark.range(100_000).selectExpr(
        "IF(id < 60000, 'copied', string(id)) AS clm_id", "'1' AS line_num"
    )
    result = clean_with_counts(lines, CLAIM_LINE_RULES)
    result.rows.explain()
    assert "partial_sum" in capsys.readouterr().out.partition("Exchange")[2]
    assert_same_rows(
        result.rows.agg(*alias_expressions(**result.counters)),
        [(100_000, 0, 59_999, 40_001)],
    )


def test_conflict_check_ignores_formatting_and_reports_different_amounts(spark):
    assert_same_rows(
        claim_line_conflicts(make_raw_lines_df(spark, LINES)),
        [("Inpatient", "P1", "I1", "clm_pmt_amt", 2, 3)],
    )


def test_cleaning_is_idempotent(spark, messy_dir):
    cleaned = ingest.clean_claim_lines(spark, messy_dir)
    assert_same_rows(clean_claim_lines(cleaned), cleaned)


def test_results_are_independent_of_row_order(spark, messy_tables, messy_dir):
    lines = messy_tables["raw_inpatient"]
    assert_same_rows(
        aggregate_claim_lines(make_raw_lines_df(spark, reversed(lines)).repartition(5)),
        make_claims_df(spark, lines),
    )
    snapshots = beneficiary_snapshots(RawFolder(spark, messy_dir).beneficiaries())
    assert_same_rows(
        latest_patients(snapshots.repartition(5)), latest_patients(snapshots)
    )
