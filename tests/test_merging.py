"""Tests for upserts and compaction in the keyed tables that back the claim and patient stores."""

import random
import shutil

import pytest
from pyspark.sql.types import StructType
from claimforge.sources import keyed
from claimforge.sources.keyed import KeyedTable
from claimforge.streaming import feeds
from tests.compare import assert_same_rows
from tests.tables import make_string_table


@pytest.fixture
def table(spark, tmp_path):
    schema = StructType.fromDDL("key STRING, value STRING")
    return KeyedTable(
        spark, str(tmp_path / "table"), ["key"], schema, cluster_by=["key"]
    )


def make_key_value_df(spark, values: dict):
    return spark.createDataFrame(
        make_string_table(
            ({"key": k, "value": v} for k, v in values.items()), ["key", "value"]
        )
    )


def test_upserts_and_deletes_match_dict_semantics_across_compactions(spark, table):
    rng, expected = random.Random(0), {}
    assert table.read().isEmpty()
    for step in range(7):
        changes = {
            key: rng.choice([None, f"v{step}", f"v{step}"])
            for key in rng.sample([None, *"abcd"], 3)
        }
        table.upsert(
            make_key_value_df(spark, changes),
            f"step {step}/7",
            delete_where="value IS NULL",
        )
        if step % 3 == 2:
            table.compact()
        expected = {
            key: value
            for key, value in (expected | changes).items()
            if value is not None
        }
        assert_same_rows(table.read(), expected.items())
    assert len({path.rpartition("/")[0] for path in table.read().inputFiles()}) <= 3


def test_background_compaction_preserves_concurrent_commits(spark, table, monkeypatch):
    original_resolve = KeyedTable._resolve

    def resolve_with_concurrent_commit(self, live_commits):
        monkeypatch.setattr(KeyedTable, "_resolve", original_resolve)
        table.upsert(make_key_value_df(spark, {"a": "meanwhile"}))
        return original_resolve(self, live_commits)

    monkeypatch.setattr(keyed, "COMMITS_PER_SNAPSHOT", 2)
    for key in "abc":
        table.upsert(make_key_value_df(spark, {key: "old"}))
    assert table.needs_compaction()
    monkeypatch.setattr(KeyedTable, "_resolve", resolve_with_concurrent_commit)
    feeds.compact_in_background(table)
    feeds._compaction_threads[table.path].join()

    assert not table.needs_compaction()
    assert_same_rows(table.read(), [("a", "meanwhile"), ("b", "old"), ("c", "old")])


def test_incomplete_commit_is_ignored_and_retry_is_idempotent(spark, table, tmp_path):
    table.upsert(make_key_value_df(spark, {"a": "old"}), "first")
    table.upsert(make_key_value_df(spark, {"a": "half written"}), "second")
    (marker,) = (tmp_path / "table").glob("*-second/_SUCCESS")
    marker.unlink()
    assert_same_rows(table.read(), [("a", "old")])

    table.upsert(make_key_value_df(spark, {"a": "new"}), "second")
    table.upsert(make_key_value_df(spark, {"a": "repeated"}), "second")
    assert_same_rows(table.read(), [("a", "new")])


def test_upsert_succeeds_after_superseded_commits_are_deleted(spark, table, tmp_path):
    for step in range(3):
        table.replace(make_key_value_df(spark, {"a": f"v{step}"}))
    for superseded_dir in sorted((tmp_path / "table").iterdir())[:-1]:
        shutil.rmtree(superseded_dir)
    table.upsert(make_key_value_df(spark, {"b": "new"}))
    assert_same_rows(table.read(), [("a", "v2"), ("b", "new")])
