"""Tests for executor-side dependencies and correctness under task retries."""

import subprocess
import sys

import pytest
from pyspark import TaskContext, cloudpickle

from claimforge.appeals import ChatWriter, Drafter
from claimforge.jobs import cleaning
from claimforge.sources.delimited import write_table
from claimforge.tasks.graphs import label_batches
from claimforge.tasks.repeats import first_of_each
from claimforge.tasks.trees import PackedForest, grow_tree
from claimforge.workspace import materialize_with_count
from tests.compare import assert_same_rows


def fail_first_task_attempt(df):
    """Pass rows through unchanged, failing each task's first attempt after it consumes all its input."""

    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("lost")

    return df.mapInArrow(fail_once, df.schema)


def test_cleaning_report_does_not_double_count_retried_tasks(
    spark, tmp_path, monkeypatch
):
    (tmp_path / "dme.csv").write_text("CLM_ID|CLM_PMT_AMT\nC1|5\nC1|5.0\nC2|-1\n|7\n")
    monkeypatch.setattr(
        cleaning,
        "write_table",
        lambda df, *args: write_table(fail_first_task_attempt(df), *args),
    )
    outputs = cleaning.run_cleaning(spark, str(tmp_path), str(tmp_path / "out")).written
    assert_same_rows(outputs["clean_dme"].read(spark), [("C1", 5), ("C2", 0)])
    assert_same_rows(
        outputs[cleaning.REPORT].read(spark), [("clean_dme", 4, 1, 1, 1, 2, 5, 0)]
    )


def test_materialized_rows_no_longer_depend_on_their_source(spark, tmp_path):
    source = tmp_path / "lines.txt"
    source.write_text("a\nb\n")
    materialized, count = materialize_with_count(
        fail_first_task_attempt(spark.read.text(str(source)))
    )
    source.unlink()
    assert count == 2
    assert_same_rows(materialized, [("a",), ("b",)])


@pytest.mark.parametrize(
    "helper",
    [
        Drafter().draft_batches,
        ChatWriter,
        label_batches,
        first_of_each,
        grow_tree,
        PackedForest,
    ],
    ids=lambda helper: helper.__name__,
)
def test_task_helpers_unpickle_without_library_installed(helper):
    unpickle_script = "import pickle, sys; sys.modules['claimforge'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", unpickle_script],
        input=cloudpickle.dumps(helper),
        check=True,
    )
