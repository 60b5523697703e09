"""Tests for screening new claims with a saved model and for dashboard selections."""

import shutil

import numpy as np

from claimforge import cli
from claimforge.anomaly.features import CLAIM_FEATURES, build_claim_features
from claimforge.jobs.selection import (
    RECORDS,
    DashboardSelection,
    run_dashboard_selection,
)
from claimforge.jobs.staging import stage_tables
from claimforge.layout import INPATIENT
from claimforge.plans import anomalies, inputs
from tests.compare import assert_same_rows
from tests.tables import make_claim_line, write_raw_tables

NEW_CLAIM_DATE = "2023-01-01"


def make_inpatient_claim(
    clm_id,
    provider,
    payment,
    start_date="2020-01-05",
    utilization_days="2",
    **extra_columns,
):
    """Build a synthetic single-line inpatient claim."""
    return make_claim_line(
        clm_id,
        prvdr_num=provider,
        clm_pmt_amt=payment,
        clm_from_dt=start_date,
        clm_utlztn_day_cnt=utilization_days,
        **extra_columns,
    )


def test_skips_scoring_with_fewer_than_two_training_claims(spark, tmp_path, empty_dir):
    inpatient_rows = [
        make_inpatient_claim("A", "H1", "10"),
        make_inpatient_claim("B", "H1", None),
        make_inpatient_claim("C", "H1", None),
        make_inpatient_claim("N", "H1", "25", NEW_CLAIM_DATE),
    ]
    screened_df = anomalies.new_claim_screening_job(
        spark, write_raw_tables(tmp_path, raw_inpatient=inpatient_rows)
    )
    assert_same_rows(screened_df, [("P1", "N", "H1", 25, 2, 1, 3, 15.0, None, None)])
    assert anomalies.new_claim_screening_job(spark, empty_dir).isEmpty()


def test_screening_flags_outliers_but_not_inliers(spark, sample_dir):
    history_df = inputs.claims(spark, sample_dir, INPATIENT).where(
        f"(clm_from_dt >= '{NEW_CLAIM_DATE}') IS NOT TRUE"
    )
    train_pdf = (
        build_claim_features(history_df)
        .select(*CLAIM_FEATURES)
        .toPandas()
        .astype(float)
    )
    scored_pdf = (
        anomalies.new_claim_screening_job(spark, sample_dir)
        .dropna(subset="anomaly_score")
        .toPandas()
    )

    def standardized_distance(pdf):
        return np.linalg.norm(
            (pdf[list(CLAIM_FEATURES)].astype(float) - train_pdf.mean())
            / train_pdf.std(ddof=0),
            axis=1,
        )

    is_flagged = scored_pdf.anomaly_score == -1
    outlier_flags = is_flagged[
        standardized_distance(scored_pdf)
        > np.quantile(standardized_distance(train_pdf), 0.995)
    ]
    assert (
        outlier_flags.sum() >= int(0.8 * len(outlier_flags))
        and is_flagged[
            standardized_distance(scored_pdf)
            < np.median(standardized_distance(train_pdf))
        ].mean()
        <= 0.05
    )


def test_drill_through_supports_any_provider_and_preserves_global_rank(spark, tmp_path):
    inpatient_rows = [
        make_inpatient_claim(
            f"C{n}", f"H{n}", str(100 - n), clm_mdcr_non_pmt_rsn_cd="D1"
        )
        for n in range(12)
    ]
    inpatient_rows += [
        make_inpatient_claim("X", "H11", "1", clm_mdcr_non_pmt_rsn_cd="07"),
        make_inpatient_claim("Y", None, "2", clm_mdcr_non_pmt_rsn_cd="07"),
    ]
    staged = stage_tables(
        spark,
        write_raw_tables(tmp_path / "raw", raw_inpatient=inpatient_rows),
        str(tmp_path / "staged"),
    )
    out_dir = str(tmp_path / "out")

    def read_records():
        return spark.read.parquet(f"{out_dir}/{RECORDS}").select("clm_id", "risk_rank")

    assert (
        cli.main(["select", staged.path, out_dir, "--providers", "H11", "H11", "h1"])
        == 0
    )
    assert_same_rows(read_records(), [("C11", 11), ("X", 11)])
    outputs = run_dashboard_selection(
        spark, staged.path, out_dir, DashboardSelection(denial_codes=["07", "7", None])
    ).written
    assert_same_rows(read_records(), [("X", 1), ("Y", None)])
    assert_same_rows(outputs["top_providers_at_risk"].read(spark), [("H11", 1)])
    outputs = run_dashboard_selection(
        spark, staged.path, out_dir, DashboardSelection([], ["D1"])
    ).written
    assert len(outputs) == 3 and all(
        table.read(spark).isEmpty() for table in outputs.values()
    )
