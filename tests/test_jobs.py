"""Tests for batch job outputs and the handling of missing inputs, failures and reruns."""

import gzip
import shutil
from pathlib import Path

import pytest

from claimforge import cli
from claimforge.appeals import Drafter
from claimforge.jobs import charts, cleaning, dashboards, end_to_end, scoring, staging
from claimforge.plans import (
    anomalies,
    clinical,
    exports,
    financial,
    ingest,
    quality,
    revenue,
)
from claimforge.sources.staged import NotStagedError
from tests.compare import assert_same_rows
from tests.tables import HIGH_RISK_LABEL, make_claim_line, write_raw_tables

# Synthetic claim file with a duplicate line, a missing claim ID, a negative payment and two concatenated records.
SNF_FILE = """ bene_id |Clm_Id|CLM_FROM_DT|CLM_PMT_AMT|Line.Note
007|C1|5-jan-2020|10|a, b
007|C1|2020-01-05|10.00|a, b
008|NA|5-jan-2020|20|
009|C2|never|-3|NULL
011|C8|5-jan-2020|20012|C9|5-jan-2020|30|
"""


def read_csv_lines(output_dir) -> list[str]:
    """Return the lines of a CSV output that has exactly one part file."""
    (part_file,) = Path(output_dir).glob("*.csv")
    return part_file.read_text(encoding="utf-8").splitlines()


@pytest.fixture(scope="module")
def staged_dir(spark, messy_dir, tmp_path_factory):
    return staging.stage_tables(
        spark, messy_dir, str(tmp_path_factory.mktemp("staged"))
    ).path


def test_cleaning_reads_delimited_files_skips_missing_inputs_and_is_idempotent(
    spark, tmp_path
):
    (tmp_path / "snf.csv").write_text(SNF_FILE)
    (tmp_path / "dme.csv").touch()
    (tmp_path / "flagged_claims_sample.csv").write_text(
        "clm_id,CLM_PMT_AMT\n-01,-4\n-02,junk\n"
    )
    for _ in range(2):
        result = cleaning.run_cleaning(spark, str(tmp_path), str(tmp_path / "out"))

    header, *rows = read_csv_lines(tmp_path / "out/clean_snf")
    assert header == "BENE_ID,CLM_ID,CLM_FROM_DT,CLM_PMT_AMT,LINE.NOTE"
    assert sorted(rows) == ['007,C1,2020-01-05,10.00,"a, b"', "009,C2,,0.00,"]
    assert_same_rows(
        result.written[cleaning.REPORT].read(spark),
        [
            ("clean_snf", 4, 1, 1, 1, 2, 10, 1),
            ("clean_flagged_claims", 2, 0, 0, 0, 2, -4, 0),
        ],
    )
    assert read_csv_lines(tmp_path / "out/overlong_lines") == [
        "input_name,line_text",
        f"snf,{SNF_FILE.splitlines()[-1]}",
    ]
    assert (
        len(result.skipped) == 8
        and "inpatient.csv" in result.skipped["clean_inpatient"]
    )


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_cleaning_outputs_match_query_results(spark, messy_dir, tmp_path, file_format):
    outputs = cleaning.run_cleaning(
        spark, messy_dir, str(tmp_path), file_format
    ).written
    queries = {
        "clean_inpatient": ingest.clean_claim_lines,
        "clean_pde": ingest.clean_drug_events,
        "clean_beneficiary_all_years": ingest.clean_beneficiary_years,
        "clean_flagged_claims": ingest.read_scored_claims,
    }
    for name, query in queries.items():
        assert_same_rows(outputs[name].read(spark), query(spark, messy_dir))


def test_executive_dashboard_requires_staged_tables(spark, tmp_path):
    with pytest.raises(NotStagedError, match="Run the staging job first"):
        dashboards.run_executive_dashboard(spark, str(tmp_path), str(tmp_path / "out"))


def test_executive_dashboard_falls_back_to_flags_or_complexity_without_denials(
    spark, tmp_path
):
    lines = [
        make_claim_line(f"C{n}", prvdr_num="H1", clm_pmt_amt="1") for n in range(10)
    ] + [make_claim_line("LONG", clm_pmt_amt="90")] * 20
    flags = [{"clm_pmt_amt": "7", "risk_category": HIGH_RISK_LABEL}]
    raw_dir = write_raw_tables(
        tmp_path / "raw", raw_inpatient=lines, raw_scored_claims=flags
    )
    staged = staging.stage_tables(spark, raw_dir, str(tmp_path / "staged"))

    outputs = dashboards.run_executive_dashboard(
        spark, staged.path, str(tmp_path / "out")
    ).written
    assert_same_rows(
        outputs["summary"].read(spark), [(100, 10, 90, 1, "complexity", 90.0, 11)]
    )
    assert_same_rows(outputs["top_hospitals"].read(spark), [("H1", 10, 1)])
    assert outputs["top_denial_codes"].read(spark).isEmpty()

    scored_path = f"{raw_dir}/raw_scored_claims.parquet"
    outputs = dashboards.run_executive_dashboard(
        spark, staged.path, str(tmp_path / "out"), scored_path
    ).written
    assert_same_rows(
        outputs["summary"].read(spark), [(100, 93, 7, 1, "flags", 7.0, 11)]
    )


def test_charts_without_columns_or_data_are_skipped_and_not_left_stale(spark, tmp_path):
    claims_file = tmp_path / "snf.csv"
    out_dir = tmp_path / "out"
    claims_file.write_text(f"{SNF_FILE}010|C3|5-jan-2020|30|\n")
    assert (
        "density"
        in charts.run_chart_data(spark, str(claims_file), "SNF", str(out_dir)).written
    )

    claims_file.write_text(SNF_FILE)
    result = charts.run_chart_data(spark, str(claims_file), "SNF", str(out_dir))

    assert result.skipped == {
        "overlong lines": "1 lines have more fields than the header",
        "denials": "the file lacks CLM_MDCR_NON_PMT_RSN_CD",
        "providers": "the file lacks PRVDR_NUM",
        "density": "there is nothing to plot",
    }
    assert read_csv_lines(out_dir / "months") == [
        "claim_type,month,n",
        "SNF,2020-01-01,1",
    ]
    assert (
        len(read_csv_lines(out_dir / "density")) == 1
        and not (out_dir / "denials").exists()
    )


def test_failed_stage_blocks_downstream_stages_and_resumed_run_matches_full_run(
    spark, messy_dir, tmp_path, monkeypatch
):
    def fail_stage(*_):
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(scoring, "run_anomaly_detection", fail_stage)
        progress = end_to_end.run_end_to_end(spark, messy_dir, str(tmp_path))
    assert (list(progress.failed), progress.blocked) == (
        ["scores"],
        ["executive_dashboard", "appeals"],
    )
    parts_before = set(tmp_path.rglob("part-*"))

    end_to_end.run_end_to_end(spark, messy_dir, str(tmp_path)).raise_failures()

    assert parts_before < set(tmp_path.rglob("part-*"))
    summary = end_to_end.summarize_run(spark, str(tmp_path)).first()
    assert summary == exports.end_to_end_job(spark, messy_dir).first()
    overall = revenue.revenue_measures(spark, messy_dir).filter("level = 'all'").first()
    assert summary.asDict() == {
        "clean_lines": sum(
            audit.rows_out
            for audit in quality.cleaning_audit(spark, messy_dir).collect()
        ),
        "claim_count": overall.total_claim_count,
        "total_payment": overall.total_revenue_collected,
        "revenue_at_risk": overall.revenue_at_risk,
        "transition_count": clinical.care_transitions(spark, messy_dir).count(),
        "scored_claims": anomalies.claim_features(spark, messy_dir).count(),
        "flagged_claims": anomalies.anomaly_detection_job(spark, messy_dir)
        .filter("anomaly_score = -1")
        .count(),
        "appeal_count": 5,
    }


@pytest.mark.parametrize(
    "options, pattern, opened",
    [([], "*.gz", gzip.open), (["--compression=none"], "*.csv", open)],
)
def test_run_all_compresses_cleaned_files_unless_disabled(
    spark, tmp_path, options, pattern, opened
):
    for stage in (
        "staged",
        "financial",
        "clinical",
        "scores",
        "revenue_dashboard",
        "executive_dashboard",
        "appeals",
    ):
        (tmp_path / stage).mkdir()
        (tmp_path / stage / "_SUCCESS").touch()
    (tmp_path / "snf.csv").write_text(SNF_FILE)

    assert cli.main(["run-all", str(tmp_path), str(tmp_path), *options]) == 0

    (part_file,) = (tmp_path / "clean/clean_snf").glob(pattern)
    with opened(part_file, "rt") as file:
        header, *rows = file.read().splitlines()
    assert header == "BENE_ID,CLM_ID,CLM_FROM_DT,CLM_PMT_AMT,LINE.NOTE"
    assert sorted(rows) == ['007,C1,2020-01-05,10.00,"a, b"', "009,C2,,0.00,"]


def test_single_failed_draft_does_not_fail_appeal_stage(spark, tmp_path):
    for stage in (
        "clean",
        "staged",
        "financial",
        "clinical",
        "scores",
        "revenue_dashboard",
        "executive_dashboard",
    ):
        (tmp_path / stage).mkdir()
        (tmp_path / stage / "_SUCCESS").touch()
    flags = "".join(f"C{n},-0.{n},{HIGH_RISK_LABEL}\n" for n in range(1, 6))
    (tmp_path / "scores" / scoring.ALL_SCORES).write_text(
        f"clm_id,anomaly_severity,risk_category\n{flags}"
    )
    drafter = Drafter(lambda request: "" if request.claim_id == "C3" else "a letter")

    end_to_end.run_end_to_end(
        spark, str(tmp_path), str(tmp_path), drafter
    ).raise_failures()

    shutil.copytree(tmp_path / "appeals", tmp_path / "only/appeals")
    assert (
        end_to_end.summarize_run(spark, str(tmp_path / "only")).first().appeal_count
        == 4
    )


def test_cli_writes_results_and_reports_failure(spark, staged_dir, messy_dir, tmp_path):
    query_out_dir = str(tmp_path / "by-name")
    sql_out_dir = str(tmp_path / "by-sql")
    assert (
        cli.main(["query", "top_denial_codes", messy_dir, "--out", query_out_dir]) == 0
    )
    statement = (
        "SELECT clm_mdcr_non_pmt_rsn_cd AS denial_code, count(*) AS claims FROM inpatient_claims"
        " WHERE clm_mdcr_non_pmt_rsn_cd IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 5"
    )
    assert cli.main(["sql", staged_dir, statement, "--out", sql_out_dir]) == 0
    assert read_csv_lines(query_out_dir) == read_csv_lines(sql_out_dir)
    assert (
        cli.main(["clinical", str(tmp_path / "not-staged"), str(tmp_path / "out")]) == 1
    )


def test_drug_model_is_not_saved_without_training_data(spark, empty_dir, tmp_path):
    assert cli.main(["drug-model", empty_dir, str(tmp_path / "model")]) == 1
    assert not (tmp_path / "model").exists()
