"""Check that streaming results match batch results regardless of micro-batch boundaries and restarts."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from claimforge.anomaly.detection import detect_anomalies
from claimforge.anomaly.features import DRUG_FEATURES
from claimforge.layout import DRUG_EVENT_COLUMNS, INPATIENT, INSTITUTIONAL, SNF
from claimforge.plans import clinical_sql, inputs, streams_sql
from claimforge.sources.keyed import KeyedTable
from claimforge.streaming import drugs, revenue, transitions
from claimforge.streaming.feeds import Feed
from tests.compare import assert_matches_sql, assert_same_rows
from tests.tables import SCHEMAS, make_claim_line, make_string_table


class StreamHarness:
    """Manages the landing and output directories of a streaming query under test."""

    def __init__(self, base_dir: Path, tables: dict):
        self.folder, self.tables = base_dir, tables
        self.out_dir = str(base_dir / "out")

    def feed(self, name: str) -> Feed:
        """Return a feed that reads one file per micro-batch."""
        return Feed(str(self.folder / name), max_batch_bytes=1)

    def drop(self, name: str, rows: list[dict]) -> None:
        """Write the rows to a new Parquet file in the feed's landing directory."""
        landing_dir = self.folder / name
        landing_dir.mkdir(exist_ok=True)
        path = landing_dir / f"{len(list(landing_dir.iterdir()))}.parquet"
        pq.write_table(make_string_table(rows, SCHEMAS[f"raw_{name}"].names), path)

    def stream_with_a_stop(self, feed_names: list[str], start_query) -> None:
        """Stream the tables in three micro-batches, simulating a crash between the second batch's write and commit."""
        for name in feed_names:
            self.drop(name, self.tables[f"raw_{name}"][0::3])
            self.drop(name, self.tables[f"raw_{name}"][1::3])
        start_query().awaitTermination()
        for commit_file in ("1", ".1.crc"):
            Path(self.out_dir, "checkpoint/commits", commit_file).unlink()
        for name in feed_names:
            self.drop(name, self.tables[f"raw_{name}"][2::3])
        restarted_query = start_query()
        restarted_query.awaitTermination()
        assert [progress["batchId"] for progress in restarted_query.recentProgress] == [
            1,
            2,
        ]


@pytest.fixture
def arrivals(tmp_path, messy_tables):
    return StreamHarness(tmp_path, messy_tables)


def test_monthly_revenue(spark, arrivals, messy_dir):
    feeds = {setting: arrivals.feed(setting.name) for setting in INSTITUTIONAL}
    out_dir = arrivals.out_dir
    feed_names = [setting.name for setting in feeds]
    arrivals.stream_with_a_stop(
        feed_names, lambda: revenue.start_monthly_revenue(spark, feeds, out_dir)
    )
    assert_matches_sql(
        revenue.read_monthly_revenue(spark, out_dir),
        streams_sql.MONTHLY_REVENUE,
        messy_dir,
    )


def test_care_transitions(spark, arrivals, messy_dir):
    feed_names = ["inpatient", "snf"]
    out_dir = arrivals.out_dir
    inpatient_feed, snf_feed = map(arrivals.feed, feed_names)
    arrivals.stream_with_a_stop(
        feed_names,
        lambda: transitions.start_care_transitions(
            spark, inpatient_feed, snf_feed, out_dir
        ),
    )
    assert_matches_sql(
        transitions.read_care_transitions(spark, out_dir),
        clinical_sql.CARE_TRANSITIONS,
        messy_dir,
    )


def test_drug_costs(spark, arrivals, messy_dir):
    feed = arrivals.feed("pde")
    out_dir = arrivals.out_dir
    arrivals.stream_with_a_stop(
        ["pde"], lambda: drugs.start_drug_costs(spark, feed, out_dir)
    )
    assert_matches_sql(
        drugs.read_drug_costs(spark, out_dir), streams_sql.MONTHLY_DRUG_COSTS, messy_dir
    )


def test_drug_scoring_reuses_original_model_after_restart(
    spark, arrivals, messy_dir, tmp_path
):
    feed = arrivals.feed("pde")
    out_dir = arrivals.out_dir
    detection = detect_anomalies(inputs.drug_events(spark, messy_dir), DRUG_FEATURES)
    detection.model.save(spark, str(tmp_path / "model"))
    model_paths = iter([str(tmp_path / "model"), str(tmp_path / "another-model")])
    arrivals.stream_with_a_stop(
        ["pde"],
        lambda: drugs.start_drug_scoring(spark, feed, next(model_paths), out_dir),
    )
    assert_same_rows(drugs.read_scored_events(spark, out_dir), detection.scored)


def test_late_line_updates_claim_month_despite_failure_between_table_writes(
    spark, arrivals, monkeypatch
):
    def run_stream() -> None:
        revenue.start_monthly_revenue(
            spark, {SNF: arrivals.feed("snf")}, arrivals.out_dir
        ).awaitTermination()

    def simulate_failure(*_):
        raise InterruptedError

    arrivals.drop("snf", [make_claim_line("C1", clm_pmt_amt="10")])
    run_stream()
    arrivals.drop(
        "snf",
        [
            make_claim_line(
                "C1",
                clm_pmt_amt="30",
                clm_from_dt="2020-03-09",
                clm_mdcr_non_pmt_rsn_cd="D1",
            )
        ],
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "replace", simulate_failure)
        run_stream()
    run_stream()

    (row,) = revenue.read_monthly_revenue(spark, arrivals.out_dir).collect()
    assert (str(row.month), row.total_claim_count, row.revenue_at_risk) == (
        "2020-03-01",
        1,
        30,
    )


def test_late_line_inserts_updates_and_deletes_transitions(spark, arrivals):
    def run_and_read_transitions():
        inpatient_feed = arrivals.feed("inpatient")
        snf_feed = arrivals.feed("snf")
        transitions.start_care_transitions(
            spark, inpatient_feed, snf_feed, arrivals.out_dir
        ).awaitTermination()
        transitions_df = transitions.read_care_transitions(spark, arrivals.out_dir)
        return transitions_df.selectExpr("snf_claim", "day(hospital_discharge_date)")

    admission_dates = {
        "soon": "2020-01-12",
        "later": "2020-01-25",
        "last": "2020-02-15",
    }
    arrivals.drop(
        "snf",
        [
            make_claim_line(clm_id, clm_from_dt=admission_date)
            for clm_id, admission_date in admission_dates.items()
        ],
    )
    arrivals.drop("inpatient", [make_claim_line("stay", clm_thru_dt="2020-01-10")])
    assert_same_rows(run_and_read_transitions(), [("soon", 10), ("later", 10)])
    arrivals.drop("inpatient", [make_claim_line("stay", clm_thru_dt="2020-01-20")])
    assert_same_rows(run_and_read_transitions(), [("later", 20), ("last", 20)])


def test_csv_feed_fails_on_header_mismatch(spark, tmp_path):
    landing_dir = tmp_path / "inbox"
    out_dir = str(tmp_path / "out")
    landing_dir.mkdir()
    (landing_dir / "first.csv").write_text(
        "|".join(DRUG_EVENT_COLUMNS).upper()
        + "\nE1|P1|2020-01-05|X|1|30|9.99|8|1.99|G\n"
    )
    drugs.start_drug_costs(
        spark, Feed(str(landing_dir), "csv"), out_dir
    ).awaitTermination()

    (landing_dir / "second.csv").write_text(
        "|".join(reversed(DRUG_EVENT_COLUMNS)) + "\nG|1|1|2|30|1|X|2020-01-05|P1|E2\n"
    )
    with pytest.raises(StreamingQueryException):
        drugs.start_drug_costs(
            spark, Feed(str(landing_dir), "csv"), out_dir
        ).awaitTermination()
    assert_same_rows(
        drugs.read_drug_costs(spark, out_dir).select("event_count", "total_plan_paid"),
        [(1, 8)],
    )
