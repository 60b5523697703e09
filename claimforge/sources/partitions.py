"""Overwrite individual partitions of a Parquet table."""

from collections.abc import Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from claimforge.sources import files

# Spark's directory name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def replace_partitions(rows: DataFrame, path: str, columns: Sequence[str]) -> None:
    """Replace only the partitions present in ``rows``, using dynamic partition overwrite."""
    rows.write.option("partitionOverwriteMode", "dynamic").parquet(
        path, "overwrite", list(columns)
    )
    if not any(files.list_names_descending(rows.sparkSession, path, f"{columns[0]}=*")):
        # Spark needs at least one file to infer the schema, so write an empty partition to keep the table readable.
        placeholder = "".join(f"/{column}={_NULL_PARTITION}" for column in columns)
        rows.drop(*columns).limit(0).write.parquet(path + placeholder)


def empty_partition(
    spark: SparkSession, path: str, values: Mapping[str, object]
) -> None:
    """Truncate the existing partition identified by ``values``."""
    for column, value in values.items():
        partition_dirs = {
            unquote(name): name
            for name in files.list_names_descending(spark, path, f"{column}=*")
        }
        path += "/" + partition_dirs[f"{column}={value}"]
    spark.createDataFrame([], spark.read.parquet(path).schema).limit(0).write.parquet(
        path, "overwrite"
    )
