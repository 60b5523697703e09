"""Check sketch-based approximations against exact results."""

from bisect import bisect_left, bisect_right

import pyarrow.parquet as pq
import pytest

from claimforge.operators import sketches
from claimforge.plans import anomalies, financial, inputs, quality
from tests.compare import assert_same_rows
from tests.tables import make_claims_df, make_claim_line


@pytest.fixture(params=["sample_dir", "messy_dir", "empty_dir"])
def raw_dir(request):
    return request.getfixturevalue(request.param)


def test_column_profile(spark, raw_dir):
    profile = quality.raw_column_profile(spark, raw_dir).collect()
    assert (
        len({(row.table_name, row.column_name) for row in profile})
        == len(profile)
        == 117
    )
    for row in profile:
        values = pq.read_table(
            f"{raw_dir}/{row.table_name}.parquet", columns=[row.column_name]
        )[0].to_pylist()
        non_missing = [
            value
            for value in values
            if value is not None and value.strip(" ") not in ("", "NA", "NULL")
        ]
        assert (row.row_count, row.missing_count) == (
            len(values),
            len(values) - len(non_missing),
        )
        assert row.approx_distinct == pytest.approx(len(set(non_missing)), rel=0.03)


def test_approx_drug_cost_overview(spark, raw_dir):
    events = (
        inputs.drug_events(spark, raw_dir)
        .selectExpr("*", "year(srvc_dt) AS year")
        .collect()
    )
    overview = financial.approx_drug_cost_overview(spark, raw_dir).collect()
    assert {row.service_year for row in overview} == {event.year for event in events}
    for row in overview:
        year_events = [event for event in events if event.year == row.service_year]
        assert (row.event_count, row.total_drug_cost) == (
            len(year_events),
            sum(event.tot_rx_cst_amt or 0 for event in year_events),
        )
        assert row.approx_prescriptions == pytest.approx(
            len({event.pde_id for event in year_events}), rel=0.03
        )
        assert row.approx_beneficiaries == pytest.approx(
            len({event.bene_id for event in year_events} - {None}), rel=0.03
        )


def test_distinct_estimates_ignore_duplicates_and_row_order(spark):
    events_df = spark.range(1, 200_000, numPartitions=1).selectExpr(
        "make_date(2000 + int(log2(id)), 1, 1) AS srvc_dt",
        "string(id) AS pde_id",
        "string(id DIV 3) AS bene_id",
        "1.00 AS tot_rx_cst_amt",
    )
    expected_df, actual_df = (
        sketches.approx_drug_cost_overview(df).drop("event_count", "total_drug_cost")
        for df in (events_df, events_df.union(events_df).repartition(5))
    )
    assert_same_rows(actual_df, expected_df)


def test_approx_payment_quantiles(spark, raw_dir):
    paid_claims = (
        inputs.facility_claims(spark, raw_dir).filter("clm_pmt_amt > 0").collect()
    )
    estimates = financial.approx_payment_quantiles(spark, raw_dir).collect()
    assert len(estimates) == 5 * len({claim.claim_type for claim in paid_claims})
    for row in estimates:
        payments = sorted(
            claim.clm_pmt_amt
            for claim in paid_claims
            if claim.claim_type == row.claim_type
        )
        min_rank = bisect_left(payments, row.payment) + 1
        max_rank = bisect_right(payments, row.payment)
        rank_tolerance = len(payments) / 1000 + 1
        assert row.claims == len(payments) and min_rank <= max_rank
        assert (
            min_rank - rank_tolerance
            <= len(payments) * row.percentile / 100
            <= max_rank + rank_tolerance
        )


def test_approx_label_anomalies(spark, raw_dir):
    rows = anomalies.approx_label_anomalies(spark, raw_dir).collect()
    assert (
        len(rows)
        == inputs.scored_claims(spark, raw_dir)
        .dropna(subset="anomaly_severity")
        .count()
    )
    assert len({row.cutoff for row in rows}) <= 1
    assert all(
        (row.anomaly_score == -1) == (row.anomaly_severity < row.cutoff) for row in rows
    )
    assert (
        sum(row.anomaly_severity < row.cutoff for row in rows) <= 0.031 * len(rows) + 1
    )
    assert (
        sum(row.anomaly_severity <= row.cutoff for row in rows) >= 0.029 * len(rows) - 1
    )


def test_payment_percentiles_are_exact_beyond_double_precision(spark):
    payments = [f"1234567890123456.{cents:02d}" for cents in range(1, 99)] + [
        "9999999999999999.99"
    ] * 2
    claims_df = make_claims_df(
        spark,
        [
            make_claim_line(f"C{n}", clm_pmt_amt=payment)
            for n, payment in enumerate(payments)
        ],
    )
    actual = {
        row.percentile: str(row.payment)
        for row in sketches.approx_payment_quantiles(claims_df).collect()
    }
    assert actual == {
        percentile: payments[percentile - 1]
        for percentile in sketches.PAYMENT_PERCENTILES
    }
