"""Tests for delimited file I/O, delivery imports and the workspace. Edge-case headers and values are synthetic."""

from datetime import date
from decimal import Decimal
from itertools import groupby
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from claimforge import workspace
from claimforge.jobs import deliveries
from claimforge.jobs.deliveries import REJECTED_LINES, run_delivery_import
from claimforge.jobs.scoring import read_scored_file
from claimforge.layout import DME, HHA, SNF
from claimforge.operators.deliveries import duplicate_uploads, parse_claim_files
from claimforge.plans import ingest
from claimforge.session import session_config
from claimforge.sources import delimited
from claimforge.sources.delimited import open_delimited, read_delimited, write_table
from claimforge.sources.deliveries import read_delivery_folder
from claimforge.sources.raw import RawFolder
from tests.compare import assert_same_rows
from tests.tables import (
    HIGH_RISK_LABEL,
    EDGE_CASE_TEXTS,
    make_delivered_lines,
    write_deliveries,
)


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_written_values_round_trip(spark, tmp_path, file_format):
    texts = [
        *EDGE_CASE_TEXTS,
        None,
        "",
        " ",
        '"',
        '""',
        "\\",
        '\\"',
        "a\r\nb",
        "a\rb",
        "\x00",
        "NULL",
        "x" * 30_000,
    ]
    rows = [
        {"text": text, "day": date.min, "amount": Decimal("-0.10"), "score": 1e-7 / 3}
        for text in texts
    ]
    df = spark.createDataFrame(pa.Table.from_pylist([*rows, {}]))
    assert_same_rows(
        write_table(df, str(tmp_path / "out"), file_format).read(spark), df
    )


def test_gzip_output_limits_rows_per_file_and_round_trips(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(delimited, "GZIP_PART_ROWS", 1)
    rows = list(enumerate([*EDGE_CASE_TEXTS, None, "", '"', "a\r\nb"]))
    df = spark.createDataFrame(rows, "number long, text string").coalesce(1)
    assert_same_rows(
        write_table(df, str(tmp_path / "out"), compression="gzip").read(spark), rows
    )
    assert len(list(tmp_path.glob("out/*.csv.gz"))) == len(rows)


def test_delimited_file_is_read_as_strings_with_normalized_column_names(
    spark, tmp_path
):
    path = tmp_path / "snf.csv"
    path.write_text(
        '\ufeffbene_id| Clm_Id |NOTE\r\n007|-1|5" nail\r\n008\r\n"9|"x"|""\r\n',
        encoding="utf-8",
    )
    df = read_delimited(spark, str(path))
    assert df.columns == ["BENE_ID", "CLM_ID", "NOTE"]
    assert_same_rows(
        df, [("007", "-1", '5" nail'), ("008", None, None), ('"9', '"x"', '""')]
    )


@pytest.mark.parametrize("separator", ["|", ","])
def test_rejects_part_files_with_mismatched_headers(spark, tmp_path, separator):
    (tmp_path / "one.csv").write_text("BENE_ID|CLM_ID\nP1|C1\n".replace("|", separator))
    (tmp_path / "two.csv").write_text("CLM_ID|BENE_ID\nC2|P2\n".replace("|", separator))
    with pytest.raises(Exception, match="header does not conform"):
        read_delimited(spark, str(tmp_path), separator).collect()


def test_file_read_directory_read_and_import_return_same_rows(spark, tmp_path):
    concatenated_line = "C2|P2|20|x|C3|P3|30|y"
    lines = [
        "CLM_ID|BENE_ID|CLM_PMT_AMT|clm_id",
        'C1|"P1|10|other',
        concatenated_line,
        "C4|NA",
        " ",
        "C5|P5|50||",
        "C6|||",
    ]
    inbox = write_deliveries(tmp_path / "inbox", {("week", "snf.csv"): lines})
    expected = [("C1", '"P1', "10"), ("C4", None, None), ("C6", None, None)]

    run_delivery_import(spark, inbox, str(tmp_path / "raw"))
    assert_same_rows(RawFolder(spark, str(tmp_path / "raw")).read("snf"), expected)
    for path, marker in (
        ("week/snf.csv", "_unrelated"),
        ("week", "_unrelated"),
        ("week", "_SUCCESS"),
    ):
        (tmp_path / "inbox/week" / marker).touch()
        df, overlong = open_delimited(spark, f"{inbox}/{path}")
        assert df.columns == ["CLM_ID", "BENE_ID", "CLM_PMT_AMT"] and df.count() == 3
        assert_same_rows(df, expected)
        assert_same_rows(overlong, [(concatenated_line,), ("C5|P5|50||",)])


def test_only_first_line_is_header_across_input_splits(spark, tmp_path):
    rows = [
        ("CLM_ID", "NOTE") if n % 7 == 0 else (f"#{n}", '"x') for n in range(1, 2_000)
    ]
    (tmp_path / "snf.csv").write_text(
        "".join(f"{clm_id}|{note}\n" for clm_id, note in [("CLM_ID", "NOTE"), *rows])
    )
    with session_config(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "1000",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        df = read_delimited(spark, str(tmp_path / "snf.csv"))
        assert df.columns == ["CLM_ID", "NOTE"]
        assert_same_rows(df, rows)


def test_parses_quoted_newlines_and_quarantines_records_with_extra_fields(
    spark, tmp_path
):
    path = tmp_path / "scores.csv"
    path.write_text(
        f'clm_id,note,clm_pmt_amt,risk_category,CLM_ID\nC1,"a,\nb",5,{HIGH_RISK_LABEL},x\nC2,",,,,"\nC3,,7,,,,\n'
    )
    scored = read_scored_file(spark, str(path))
    assert_same_rows(
        scored.select("clm_id", "clm_pmt_amt", "risk_category"),
        [("C1", 5, HIGH_RISK_LABEL), ("C2", 0, None)],
    )
    assert scored.count() == 2
    assert_same_rows(open_delimited(spark, str(path), ",").overlong, [("C3,,7,,,,",)])


def test_yearly_files_are_unioned_by_name(spark, tmp_path):
    (tmp_path / "beneficiary_2014.csv").write_text("BENE_ID\nTOO_EARLY\n")
    (tmp_path / "beneficiary_2015.csv").write_text("BENE_ID|STATE_CODE\n01|05\n")
    (tmp_path / "beneficiary_2017.csv").write_text("esrd_ind|bene_id\nY|02\n")
    beneficiaries = RawFolder(spark, str(tmp_path)).beneficiaries()
    assert_same_rows(
        beneficiaries.select("file_year", "bene_id", "state_code", "esrd_ind"),
        [(2015, "01", "05", None), (2017, "02", None, "Y")],
    )


def test_read_scored_file_preserves_ids_as_strings(spark, tmp_path):
    path = tmp_path / "scores.csv"
    path.write_text('Clm_Id,BENE_ID,clm_pmt_amt,anomaly_score\n-01,007,"1,200",-1.0\n')
    scored = read_scored_file(spark, str(path))
    assert_same_rows(
        scored.select(
            "clm_id", "bene_id", "clm_pmt_amt", "anomaly_score", "risk_category"
        ),
        [("-01", "007", 0, -1, None)],
    )


def test_delivered_files_preserve_line_order_across_input_splits(
    spark, tmp_path, messy_tables, messy_dir
):
    by_file = groupby(
        messy_tables["delivered_lines"],
        lambda row: (row["delivery_id"], row["file_name"]),
    )
    folder = write_deliveries(
        tmp_path, {file: [row["line_text"] for row in rows] for file, rows in by_file}
    )
    with session_config(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "2500",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        lines = workspace.materialize(read_delivery_folder(spark, folder))
    lines = lines.withColumn("delivery_id", lines.delivery_id.cast("bigint"))
    assert_same_rows(
        parse_claim_files(lines), ingest.read_claim_files(spark, messy_dir)
    )
    assert_same_rows(
        duplicate_uploads(lines), ingest.duplicate_upload_check(spark, messy_dir)
    )


def test_skipped_deliveries_are_not_opened(spark, tmp_path):
    folder = write_deliveries(
        tmp_path,
        {("old", "broken.csv.gz"): ["not gzip"], ("new", "snf.csv"): ["CLM_ID"]},
    )
    lines = read_delivery_folder(
        spark,
        folder,
        spark.sql("SELECT 'old' AS delivery_id, 'broken.csv.gz' AS file_name"),
    )
    assert_same_rows(lines.select("line_text"), [("CLM_ID",)])
    assert not any("broken" in path for path in lines.inputFiles())


def test_duplicate_upload_requires_same_lines_in_same_order(spark):
    files = {
        (1, "b.csv"): "hxxy",
        (1, "a-1.csv"): "hxxy",
        (1, "moved.csv"): "hxyx",
        (1, "other.csv"): "hzzy",
    }
    lines = spark.createDataFrame(
        pa.Table.from_pylist(make_delivered_lines(files | {(2, "c.csv"): "hxxy"}))
    )
    assert_same_rows(duplicate_uploads(lines).dropna(), [(1, "a-1.csv", 4, "b.csv")])


def test_delivery_import_is_idempotent(spark, tmp_path):
    first_delivery = {
        ("week 1", "snf.csv"): [
            "CLM_ID|BENE_ID",
            "C1|P1",
            "C1|P1",
            "",
            "C2",
            "C3|P3|run together",
        ],
        ("week 1", "hha.csv"): ["BENE_ID", "P9"],
        ("week 1", "notes.txt"): ["not a claim file"],
    }
    second_delivery = {
        ("week: 2", "snf.csv"): [
            " bene_id |It's `new`.|clm_id||${env:HOME}",
            'NA|"x|C4|',
        ]
    }
    inbox = tmp_path / "inbox"
    raw_dir = str(tmp_path / "raw")

    report = run_delivery_import(
        spark, write_deliveries(inbox, first_delivery), raw_dir
    )
    assert (
        run_delivery_import(
            spark, write_deliveries(inbox, second_delivery), raw_dir
        ).count()
        == 3
    )
    assert run_delivery_import(spark, str(inbox), raw_dir, again=True).count() == 4

    assert_same_rows(
        report.drop("delivery_id"),
        [
            ("snf.csv", "loaded", "raw_snf", 3, 1),
            ("hha.csv", "invalid", None, 0, 0),
            ("notes.txt", "ignored", None, 0, 0),
        ],
    )
    raw = RawFolder(spark, raw_dir)
    assert not raw.has("hha")
    assert_same_rows(
        raw.read("snf").select("clm_id", "bene_id", "`it's ``new``.`"),
        [
            ("C1", "P1", None),
            ("C1", "P1", None),
            ("C2", None, None),
            ("C4", None, '"x'),
        ],
    )
    assert raw.claim_lines(SNF).count() == 4
    rejected = spark.read.parquet(f"{raw_dir}/{REJECTED_LINES}")
    assert_same_rows(
        rejected.select("file_name", "line_text"), [("snf.csv", "C3|P3|run together")]
    )


def test_import_isolates_bad_files_and_preserves_source_columns(spark, tmp_path):
    files = {
        ("[1]", "snf.csv"): [
            "CLM_ID|FILE_NAME|DELIVERY_ID|_DELIVERY_ID|CHECKSUM",
            "C1|scan.pdf|7|8|9",
        ],
        ("[1]", "hha.csv"): ["|".join(["CLM_ID", *map(str, range(25_000))])],
        ("[1]", "dme.csv.gz"): ["not gzip"],
    }
    report = run_delivery_import(
        spark, write_deliveries(tmp_path / "inbox", files), str(tmp_path / "raw")
    )
    statuses = {"snf.csv": "loaded", "hha.csv": "invalid", "dme.csv.gz": "ignored"}
    assert_same_rows(report.select("file_name", "status"), statuses.items())
    imported = RawFolder(spark, str(tmp_path / "raw")).read("snf")
    assert imported.columns == [
        "clm_id",
        "file_name",
        "delivery_id",
        "_delivery_id_",
        "checksum",
    ]
    assert_same_rows(imported, [("C1", "scan.pdf", "7", "8", "9")])


def test_corrected_files_overwrite_previously_loaded_rows(spark, tmp_path):
    inbox = tmp_path / "inbox"
    raw = RawFolder(spark, str(tmp_path / "raw"))

    def run_import(files: dict, reimport: bool = False) -> dict:
        folder = write_deliveries(
            inbox, {("week: 1", name): lines for name, lines in files.items()}
        )
        return dict(
            run_delivery_import(spark, folder, raw.path, reimport)
            .select("file_name", "status")
            .collect()
        )

    first = {
        "snf.csv": ["CLM_ID", "C1", "C2|"],
        "hha.csv": ["ID", "C3"],
        "dme.csv": ["CLM_ID"],
        "old/snf.csv": ["x"],
    }
    assert run_import(first) == {
        "snf.csv": "loaded",
        "hha.csv": "invalid",
        "dme.csv": "loaded",
        "old/snf.csv": "ignored",
    }
    assert raw.read("dme").columns == ["clm_id"] and raw.read("dme").isEmpty()

    assert run_import({"hha.csv": ["CLM_ID", "C3"]}) == {
        "hha.csv": "loaded",
        "old/snf.csv": "ignored",
    }
    run_import({"snf.csv": ["CLM_ID"], "dme.csv": ["CLM_ID", "C4"]}, reimport=True)

    assert_same_rows(
        raw.claim_lines(SNF, HHA, DME).select("clm_id"), [("C3",), ("C4",)]
    )
    assert spark.read.parquet(f"{raw.path}/{REJECTED_LINES}").isEmpty()


def test_csv_and_parquet_inputs_do_not_shadow_each_other(spark, tmp_path):
    pq.write_table(
        pa.table({"bene_id": ["stacked"], "file_year": ["2020"]}),
        tmp_path / "raw_beneficiary.parquet",
    )
    pq.write_table(pa.table({"clm_id": ["C1"]}), tmp_path / "raw_snf.parquet")
    (tmp_path / "beneficiary_2021.csv").write_text("BENE_ID\nyearly\n")
    (tmp_path / "snf.csv").write_text("CLM_ID\nC2\n")
    raw = RawFolder(spark, str(tmp_path))

    assert_same_rows(raw.beneficiaries(), [("stacked", 2020), ("yearly", 2021)])
    with pytest.raises(ValueError, match="Found both"):
        raw.read("snf")


def make_stub_session(master: str, conf: dict):
    """Return a SparkSession stub, because a real session's checkpoint directory cannot be unset."""
    dirs = [None]
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: dirs[-1], setCheckpointDir=dirs.append
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_scratch_path_uses_configured_checkpoint_dir():
    session = make_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
    assert workspace.new_scratch_path(session, "staged").startswith(
        "hdfs:///shared/staged-"
    )


def test_cluster_does_not_fall_back_to_local_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(make_stub_session("yarn", {}))
