"""Edge case tests for report logic, using synthetic claims with hand-computed expected results."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from claimforge.functions.measures import get_measure_columns
from claimforge.layout import SNF
from claimforge.operators import (
    distributions,
    exposure,
    financial,
    journeys,
    revenue,
    transitions,
)
from tests.compare import assert_same_rows
from tests.tables import make_claims_df, make_claim_line


def day(offset: int) -> str:
    return str(date(2020, 1, 1) + timedelta(offset))


def make_claims_with_payments(spark, *payments: str | None):
    return make_claims_df(
        spark,
        [
            make_claim_line(f"C{n}", prvdr_num="H", clm_pmt_amt=payment)
            for n, payment in enumerate(payments)
        ],
    )


def test_computes_all_revenue_measures(spark):
    claims_df = make_claims_df(
        spark,
        [
            make_claim_line("A", clm_pmt_amt="1000", clm_tot_chrg_amt="1500"),
            make_claim_line(
                "B",
                clm_pmt_amt="400",
                clm_tot_chrg_amt="500",
                clm_mdcr_non_pmt_rsn_cd="D1",
            ),
            make_claim_line("C", clm_pmt_amt="-200"),
            make_claim_line("D"),
        ],
    )
    assert claims_df.agg(*get_measure_columns()).first().asDict() == {
        "total_claim_count": 4,
        "denied_claim_count": 1,
        "total_billed_amount": 2000,
        "total_revenue_collected": 1200,
        "revenue_at_risk": 400,
        "denial_rate_pct": 20.0,
        "revenue_gap": 800,
        "avg_payment_per_claim": 300.0,
    }


def test_average_payment_rounds_half_away_from_zero_and_ignores_nulls(spark):
    top_providers_df = financial.top_providers(
        make_claims_with_payments(spark, "-1.00", "-1.01", None)
    )
    assert_same_rows(
        top_providers_df,
        [("H", 3, Decimal("-2.01"), Decimal("-1.01"), Decimal("-0.67"))],
    )


@pytest.mark.parametrize(("lines", "is_complex"), [(9, False), (10, True)])
def test_complex_claim_must_exceed_five_times_mean_line_count(spark, lines, is_complex):
    single_line_claims = [make_claim_line(f"C{n}", prvdr_num="H") for n in range(9)]
    claims_df = make_claims_df(
        spark, single_line_claims + [make_claim_line("LONG", prvdr_num="H")] * lines
    )
    assert financial.high_complexity_claims(claims_df).count() == is_complex
    assert exposure.complexity_exposure(claims_df).first().risk_claims == is_complex


@pytest.mark.parametrize("days", [0, 7, 30])
def test_transition_window_is_inclusive_for_any_discharge_date(spark, days):
    inpatient_df = make_claims_df(
        spark,
        [make_claim_line(str(n), clm_thru_dt=day(n)) for n in range(40)]
        + [make_claim_line("open")],
    )
    snf_df = make_claims_df(
        spark, [make_claim_line(str(n), clm_from_dt=day(n)) for n in range(-2, 75)], SNF
    )
    assert_same_rows(
        transitions.care_transitions(inpatient_df, snf_df, days).select(
            "inpatient_claim", "snf_claim"
        ),
        [
            (str(discharge_day), str(discharge_day + gap_days))
            for discharge_day in range(40)
            for gap_days in range(days + 1)
        ],
    )


def test_long_stay_extends_care_episode(spark):
    intervals = {"A": (0, 100), "B": (10, 12), "C": (130, 120), "D": (161, 162)}
    lines = [
        make_claim_line(clm_id, clm_from_dt=day(start), clm_thru_dt=day(end))
        for clm_id, (start, end) in intervals.items()
    ]
    episodes_df = journeys.care_episodes(make_claims_df(spark, lines))
    assert_same_rows(
        episodes_df.selectExpr(
            "string(episode_start)", "string(episode_end)", "claims"
        ),
        [(day(0), day(130), 3), (day(161), day(162), 1)],
    )


def test_mom_volume_fills_empty_month_and_reports_zero_change_after_it(spark):
    claims_df = make_claims_df(
        spark, [make_claim_line(f"C{n}", clm_from_dt=day(n)) for n in (0, 60, 61, 62)]
    )
    monthly_rows = revenue.mom_volume_change(claims_df).orderBy("month").collect()
    assert [(row.claim_count, row.volume_change) for row in monthly_rows] == [
        (1, 0.0),
        (0, -1.0),
        (3, 0.0),
    ]


def test_monthly_and_yearly_reports_support_full_date_range(spark):
    claims_df = make_claims_df(
        spark,
        [
            make_claim_line("A", clm_from_dt="0001-01-31"),
            make_claim_line("B", clm_from_dt="9999-12-31"),
        ],
    )
    monthly_df = distributions.monthly_claim_volume(claims_df)
    assert monthly_df.selectExpr(
        "count(DISTINCT month)", "sum(n)", "max(day(month))"
    ).first() == (9999 * 12, 2, 1)
    assert [row.claim_year for row in financial.yearly_spend(claims_df).collect()] == [
        "0001",
        "9999",
    ]


def test_histogram_assigns_boundary_payment_to_upper_bin(spark):
    histogram_df = distributions.payment_histogram(
        make_claims_with_payments(spark, "0.1", "0.3", "0.4", "0.5", "0", "-1"), bins=4
    )
    assert [row.n for row in histogram_df.orderBy("bin").collect()] == [1, 0, 1, 2]


def test_identical_payments_produce_single_bin_and_empty_density(spark):
    claims_df = make_claims_with_payments(spark, "5", "5")
    assert_same_rows(
        distributions.payment_histogram(claims_df), [("Inpatient", 1, 5.0, 5.0, 2)]
    )
    assert distributions.payment_density(claims_df).isEmpty()


def test_exposure_falls_back_when_denied_payments_net_to_zero(spark):
    base_lines = [make_claim_line(f"C{n}") for n in range(10)] + [
        make_claim_line("LONG", clm_pmt_amt="70")
    ] * 20
    denied_line = make_claim_line("D1", clm_pmt_amt="5", clm_mdcr_non_pmt_rsn_cd="X")
    reversal_line = make_claim_line("D2", clm_pmt_amt="-5", clm_mdcr_non_pmt_rsn_cd="X")
    flagged_df = make_claims_with_payments(spark, "1", "2")
    net_zero_df = make_claims_df(spark, [*base_lines, denied_line, reversal_line])

    assert exposure.risk_exposure(
        make_claims_df(spark, [*base_lines, denied_line]), flagged_df
    ).first() == ("denials", 1, 5)
    assert exposure.risk_exposure(net_zero_df, flagged_df).first() == ("flags", 2, 3)
    assert exposure.risk_exposure(net_zero_df, flagged_df.limit(0)).first() == (
        "flags",
        0,
        0,
    )
    assert exposure.risk_exposure(net_zero_df).first() == ("complexity", 1, 70)


def test_collected_revenue_is_never_negative(spark):
    summary = exposure.executive_summary(
        make_claims_with_payments(spark, "10"),
        flagged=make_claims_with_payments(spark, "25"),
    ).first()
    assert (summary.total_collected, summary.risk_rate_pct) == (0, 250.0)
