"""Tests for incrementally merging deliveries into staged tables. All delivery data is synthetic."""

from datetime import date

import pytest

from claimforge import cli
from claimforge.jobs import refresh, reports
from claimforge.jobs.refresh import IncrementalRefresh, run_delivery_refresh
from claimforge.layout import SNF
from claimforge.sources.staged import NotStagedError, StagedTables
from tests.compare import assert_same_rows
from tests.tables import write_deliveries

FIRST_BATCH_FILES = {
    ("week 1", "snf.csv"): [
        "CLM_ID|CLM_FROM_DT|CLM_PMT_AMT",
        "C1|2020-01-05|10",
        "|2020-01-05|1",
        "C2|NA",
        "C|||",
        "",
    ],
    ("week 1", "snf-1.csv"): ["CLM_ID|CLM_FROM_DT|CLM_PMT_AMT", "C1|2020-01-05|999"],
    ("week 1", "carrier.csv"): ["ID|CLM_FROM_DT", "C4|2020-01-05"],
    ("week 1", "pde.csv"): [
        "PDE_ID|SRVC_DT|TOT_RX_CST_AMT",
        "E1|2020-01-05|9",
        "E2||9",
    ],
}
SECOND_BATCH_FILES = {
    ("week 1", "carrier.csv"): ["CLM_ID|CLM_FROM_DT", "C4|2020-01-05"],
    ("week 2", "snf.csv"): ["clm_pmt_amt|clm_id|clm_from_dt", "30|C1|4-Jan-2020"],
    ("week 2", "beneficiary_2020.csv"): ["BENE_ID|STATE_CODE", "P1|05"],
}


def test_refresh_loads_each_file_exactly_once_across_failure_and_rerun(
    spark, tmp_path, monkeypatch
):
    landing_dir = tmp_path / "inbox"
    staged_dir = str(tmp_path / "staged")

    def simulate_failure(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(refresh, "_check_lines", simulate_failure)
        run_delivery_refresh(
            spark, write_deliveries(landing_dir, FIRST_BATCH_FILES), staged_dir
        )
    with pytest.raises(NotStagedError, match="not merged completely"):
        StagedTables(spark, staged_dir).claims(SNF)

    report_df = run_delivery_refresh(
        spark, write_deliveries(landing_dir, SECOND_BATCH_FILES), staged_dir
    )
    expected = [(*file_key, "loaded") for file_key in SECOND_BATCH_FILES] + [
        ("week 1", "snf-1.csv", "ignored")
    ]
    assert_same_rows(report_df.select("delivery_id", "file_name", "status"), expected)
    assert (
        cli.main(["refresh", str(landing_dir), staged_dir])
        == cli.main(["compact", "staged", staged_dir])
        == 0
    )

    claims_df = IncrementalRefresh(spark, staged_dir).claims.table.read()
    staged = StagedTables(spark, staged_dir)
    assert_same_rows(
        claims_df.select(
            "claim_type", "clm_id", "clm_from_dt", "clm_pmt_amt", "line_item_count"
        ),
        [
            ("SNF", "C1", date(2020, 1, 5), 30, 2),
            ("Carrier", "C4", date(2020, 1, 5), None, 1),
        ],
    )
    assert_same_rows(
        staged.drug_events().select("pde_id", "tot_rx_cst_amt"), [("E1", 9)]
    )
    assert_same_rows(
        staged.snapshots().select("bene_id", "file_year", "state_code"),
        [("P1", 2020, "05")],
    )
    assert_same_rows(
        spark.read.parquet(f"{staged_dir}/{refresh.QUARANTINE}").select(
            "file_name", "line_text", "reason"
        ),
        [
            ("snf.csv", "|2020-01-05|1", "missing_clm_id"),
            ("snf.csv", "C2|NA", "missing_clm_from_dt"),
            ("snf.csv", "C|||", "overlong"),
            ("pde.csv", "E2||9", "missing_srvc_dt"),
        ],
    )
    outputs = (
        reports.run_financial_reports(spark, staged_dir, str(tmp_path / "out"))
        .raise_failures()
        .written
    )
    assert_same_rows(
        outputs["payment_by_claim_type"]
        .read(spark)
        .select("claim_type", "total_payment"),
        [("SNF", 30)],
    )
