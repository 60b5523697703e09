"""Streaming file sources and helpers shared by all streaming jobs."""

import logging
import threading
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from claimforge.functions.frames import with_claim_type
from claimforge.layout import CareSetting, build_string_schema
from claimforge.session import session_config
from claimforge.sources import files
from claimforge.sources.delimited import WHOLE_LINE_OPTIONS, line_schema, split_lines
from claimforge.sources.keyed import KeyedTable
from claimforge.sources.raw import RawFolder

log = logging.getLogger(__name__)

# State never expires, so keep it on executor disks and upload only the changelog for each batch.
ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_config_lock = threading.Lock()
_compaction_threads: dict[str, threading.Thread] = {}


@dataclass(frozen=True)
class Feed:
    """A streaming source backed by a landing directory of raw files.

    Attributes:
        file_format: ``parquet`` with string columns, or ``csv`` for pipe-delimited files. A header that does not
            match the declared columns fails the stream rather than being mapped by position. Run files with
            schema drift through the delivery import first. That import also retains lines with too many
            fields, which a feed skips.
        max_batch_bytes: Maximum input size per micro-batch, so that a backlog is processed incrementally.
    """

    path: str
    file_format: str = "parquet"
    max_batch_bytes: int = 64 << 30

    @classmethod
    def of(cls, raw: RawFolder, name: str) -> "Feed":
        """Create a feed for one input of a raw folder, such as a table that the delivery import appends to."""
        path = raw.locate(name)
        return cls(path, file_format=path.rpartition(".")[2])

    def read(self, spark: SparkSession, columns: tuple[str, ...]) -> DataFrame:
        """Read the feed as a streaming DataFrame with the given string columns."""
        options = {
            "maxBytesPerTrigger": self.max_batch_bytes,
            "recursiveFileLookup": True,
            "maxFileAge": "36500d",
        }
        if self.file_format == "csv":
            options |= {**WHOLE_LINE_OPTIONS, "enforceSchema": False}
            lines = spark.readStream.load(
                self._pattern(spark), "csv", line_schema("|".join(columns)), **options
            )
            return split_lines(lines, columns).rows
        return spark.readStream.load(
            self._pattern(spark),
            self.file_format,
            build_string_schema(columns),
            **options,
        )

    def claim_lines(self, spark: SparkSession, setting: CareSetting) -> DataFrame:
        """Read the feed as a stream of claim lines for one care setting."""
        return with_claim_type(self.read(spark, setting.columns), setting.claim_type)

    def _pattern(self, spark: SparkSession) -> str:
        # The file stream source requires a directory or glob, so wrap a single file name in a glob.
        directory, separator, name = self.path.rpartition("/")
        return (
            f"{directory}{separator}{{{name}}}"
            if files.is_file(spark, self.path)
            else self.path
        )


def start(
    writer: DataStreamWriter, out_dir: str, interval: str | None
) -> StreamingQuery:
    """Start a query that triggers every ``interval``. Without an interval, process available data and stop."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{out_dir}/checkpoint")
        .trigger(**trigger)
        .start()
    )


def start_with_rocksdb_state(
    spark: SparkSession, writer: DataStreamWriter, out_dir: str, interval: str | None
) -> StreamingQuery:
    """Call :func:`start` with the RocksDB state store, for queries with unbounded state."""
    # A query copies the session config at startup, so the override is only needed until then.
    with _config_lock, session_config(spark, ROCKSDB_STATE_CONFIG):
        return start(writer, out_dir, interval)


def for_each_batch(
    stream: DataFrame, process_batch: Callable[[DataFrame, str], None]
) -> DataStreamWriter:
    """Call ``process_batch`` with each micro-batch's new or updated rows and a label that is stable on replay."""
    return stream.writeStream.outputMode("update").foreachBatch(
        lambda df, batch_id: process_batch(df, f"batch{batch_id}")
    )


def upsert_into(aggregate_df: DataFrame, table: KeyedTable) -> DataStreamWriter:
    """Return a writer that upserts each micro-batch's updated aggregate rows into ``table``."""

    def upsert_batch(updates_df: DataFrame, batch_label: str) -> None:
        if table.has(batch_label):
            # A replayed batch is already committed, but must still run to advance the aggregation state.
            updates_df.write.format("noop").mode("append").save()
        else:
            table.upsert(updates_df, batch_label)
            compact_in_background(table)

    return for_each_batch(aggregate_df, upsert_batch)


def compact_in_background(*tables: KeyedTable) -> None:
    """Compact tables as needed without blocking the batch. A later call retries an interrupted compaction."""

    def compact(table: KeyedTable) -> None:
        try:
            table.compact()
        except Exception:
            log.exception("Failed to compact %s", table.path)

    for table in tables:
        thread = _compaction_threads.get(table.path)
        if not (thread and thread.is_alive()) and table.needs_compaction():
            _compaction_threads[table.path] = threading.Thread(
                target=compact, args=[table], daemon=True
            )
            _compaction_threads[table.path].start()
