"""Import delivered pipe-delimited files into raw tables of string columns."""

import logging
from collections import defaultdict
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimforge.functions.columns import alias_expressions
from claimforge.functions.frames import union_by_name
from claimforge.operators.deliveries import (
    EXPECTED_FILES,
    FILE_KEY,
    DeliveredFiles,
    filter_by_file_names,
    with_input_name,
)
from claimforge.operators.ordering import top_k_per_group
from claimforge.session import run_all
from claimforge.sources import files
from claimforge.sources.deliveries import read_delivery_folder
from claimforge.sources.partitions import empty_partition, replace_partitions
from claimforge.sources.raw import CHECKSUM_COLUMN, DELIVERY_COLUMN, RawFolder
from claimforge.workspace import materialize, materialize_partitioned

log = logging.getLogger(__name__)

REJECTED_LINES = "rejected_lines"
IMPORT_LOG = "import_log"


def run_delivery_import(
    spark: SparkSession, deliveries_dir: str, raw_dir: str, again: bool = False
) -> DataFrame:
    """Run :func:`import_lines` on the files in ``deliveries_dir/<delivery>/``.

    Previously loaded files are skipped unless ``again`` is set. Invalid files are always retried.
    """
    loaded_files = None
    if not again and files.has_success_marker(spark, f"{raw_dir}/{IMPORT_LOG}"):
        loaded_files = _read_latest_imports(spark, raw_dir).filter("status = 'loaded'")
    return import_lines(
        read_delivery_folder(spark, deliveries_dir, loaded_files, EXPECTED_FILES),
        raw_dir,
    )


def import_lines(lines: DataFrame, raw_dir: str) -> DataFrame:
    """Load delivered lines into the raw tables in ``raw_dir`` and return one report row per file.

    Lines with more fields than their header are written to ``rejected_lines``. Each file has its own partition,
    and unchanged partitions are not rewritten. Rerunning the import, even after an interruption, therefore
    creates no duplicate rows and exposes no new files to streaming readers. A corrected file overwrites its
    partition. The report is appended to ``import_log`` last.
    """
    raw = RawFolder(lines.sparkSession, raw_dir)
    # Materialize the lines once, partitioned by input, so each table's write scans only its own lines.
    delivered = DeliveredFiles.of(
        materialize_partitioned(with_input_name(lines), "input_name")
    )
    report = materialize(delivered.report())
    loaded = delivered.loaded()
    layouts = _infer_column_layouts(loaded)
    changed = materialize(
        _find_unloaded_files(
            raw, list(layouts), loaded.headers.join(report.drop("status"), FILE_KEY)
        )
    )

    def write_raw_table(name: str, columns: list[str]) -> None:
        input_files = replace(
            loaded.of_inputs(name), headers=filter_by_file_names(changed, [name])
        )
        reserved = (DELIVERY_COLUMN, CHECKSUM_COLUMN)
        escaped_names = (
            f"{column}_" if column.rstrip("_") in reserved else column
            for column in columns
        )
        df = input_files.rows(columns, "checksum").toDF(
            *FILE_KEY, "checksum", *map(str, range(len(columns)))
        )
        replace_partitions(
            df.drop("file_name").toDF(*reserved, *escaped_names),
            raw.table_path(name),
            [DELIVERY_COLUMN],
        )

    writes = {
        name: partial(write_raw_table, name, columns)
        for name, columns in layouts.items()
    }
    rejected_df = loaded.data_lines().filter("overlong").select(*lines.columns)
    writes[REJECTED_LINES] = partial(
        replace_partitions, rejected_df, f"{raw_dir}/{REJECTED_LINES}", FILE_KEY
    )
    run_all(raw.spark, writes)

    if files.has_success_marker(raw.spark, f"{raw_dir}/{IMPORT_LOG}"):
        _clear_stale_partitions(raw, report)
    log_df = report.withColumn("imported_at", F.current_timestamp())
    log_df.write.options(**files.SUCCESS_MARKER_OPTIONS).parquet(
        f"{raw_dir}/{IMPORT_LOG}", "append"
    )
    log.info("Checked %d files; see %s/%s", delivered.file_count, raw_dir, IMPORT_LOG)
    return report.drop("checksum")


def _infer_column_layouts(loaded: DeliveredFiles) -> dict[str, list[str]]:
    """Return the union of header columns for each input, ordered by each column's most frequent position."""
    names = loaded.headers.selectExpr(
        "file_name", "posexplode(names) AS (position, name)"
    ).filter("name <> ''")
    positions = names.groupBy("file_name", "name").agg(
        F.mode("position", deterministic=True).alias("position")
    )
    layouts = defaultdict(list)
    for column in sorted(
        positions.collect(), key=lambda column: (column.position, column.name)
    ):
        layouts[column.file_name.removesuffix(".csv")].append(column.name)
    return layouts


def _find_unloaded_files(
    raw: RawFolder, table_names: list[str], validated_files: DataFrame
) -> DataFrame:
    """Return files not fully loaded. Checks the tables because an interrupted run may not have updated the log."""
    existing = [
        name for name in table_names if files.exists(raw.spark, raw.table_path(name))
    ]
    if not existing:
        return validated_files
    reader = raw.spark.read.schema(
        f"{CHECKSUM_COLUMN} BIGINT, {DELIVERY_COLUMN} STRING"
    )
    tables = (
        reader.parquet(raw.table_path(name)).withColumn(
            "file_name", F.lit(f"{name}.csv")
        )
        for name in existing
    )
    delivery_ids = [
        str(row.delivery_id)
        for row in validated_files.select("delivery_id").distinct().collect()
    ]
    stored_files = (
        union_by_name(tables)
        .filter(F.col(DELIVERY_COLUMN).isin(delivery_ids))
        .groupBy(
            "file_name",
            *alias_expressions(delivery_id=DELIVERY_COLUMN, checksum=CHECKSUM_COLUMN),
        )
        .agg(*alias_expressions(loaded_rows="count(*)"))
    )
    return validated_files.join(stored_files, stored_files.columns, "anti")


def _read_latest_imports(spark: SparkSession, raw_dir: str) -> DataFrame:
    return top_k_per_group(
        spark.read.parquet(f"{raw_dir}/{IMPORT_LOG}"),
        FILE_KEY,
        [F.desc("imported_at")],
        1,
    )


def _clear_stale_partitions(raw: RawFolder, report: DataFrame) -> None:
    """Clear partitions that were not overwritten because a corrected file has no rows or no rejected lines."""
    joined_df = report.alias("now").join(
        _read_latest_imports(raw.spark, raw.path).alias("before"), FILE_KEY
    )
    flags = (
        f"now.{count} = 0 AND before.{count} > 0 AS lost_{count}"
        for count in ("loaded_rows", "rejected_lines")
    )
    stale = []
    for file in (
        joined_df.selectExpr(*FILE_KEY, *flags)
        .filter("lost_loaded_rows OR lost_rejected_lines")
        .collect()
    ):
        if file.lost_loaded_rows:
            stale.append(
                (
                    raw.table_path(file.file_name.removesuffix(".csv")),
                    {DELIVERY_COLUMN: file.delivery_id},
                )
            )
        if file.lost_rejected_lines:
            stale.append(
                (
                    f"{raw.path}/{REJECTED_LINES}",
                    {column: file[column] for column in FILE_KEY},
                )
            )
    run_all(
        raw.spark,
        {
            str(partition): partial(empty_partition, raw.spark, *partition)
            for partition in stale
        },
    )
