"""Ingest a directory of deliveries as a table of unparsed text lines."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimforge.sources import files
from claimforge.workspace import materialize

# The lower 33 bits of monotonically_increasing_id() hold the row number within a partition.
_ROWS_PER_TASK = 1 << 33
_LINE_NO_TYPE = "DECIMAL(32,0)"


def read_delivery_folder(
    spark: SparkSession,
    folder: str,
    skip_files_df: DataFrame | None = None,
    expected: Collection[str] | None = None,
) -> DataFrame:
    """Read every line of ``folder/<delivery_id>/<file_name>``, with a ``line_no`` giving its order in the file.

    File names are relative to the delivery and include any subdirectories. Large files are read by many tasks,
    so line numbers are not consecutive: each combines the input split's offset with the line's position in it.
    Materialize the result before reusing it, since a second read could split the files differently.

    Args:
        skip_files_df: The ``delivery_id`` and ``file_name`` of files to skip. They are not opened and appear in no plan.
        expected: File names to read. Any other file is not opened and is represented by one empty placeholder line.
    """
    files.require(spark, folder)
    prefix_pattern = "^[^/]*(//[^/]*)?" + "/[^/]+" * files.depth(spark, folder) + "/"
    relative_path = f"url_decode(replace(regexp_replace(_metadata.file_path, '{prefix_pattern}', ''), '+', '%2B'))"
    delivery_id = f"substring_index({relative_path}, '/', 1)"
    file_key = (
        f"{delivery_id} AS delivery_id",
        f"substr({relative_path}, length({delivery_id}) + 2) AS file_name",
    )

    listing_df = spark.read.load(
        files.escape_glob(folder), "binaryFile", recursiveFileLookup=True
    )
    listing_df = listing_df.selectExpr(*file_key, "path")
    listing_df = materialize(
        listing_df
        if skip_files_df is None
        else listing_df.join(skip_files_df, ["delivery_id", "file_name"], "anti")
    )
    is_expected = (
        F.lit(True) if expected is None else F.col("file_name").isin(*expected)
    )
    placeholders_df = listing_df.filter(~is_expected).selectExpr(
        "delivery_id",
        "file_name",
        f"CAST(0 AS {_LINE_NO_TYPE}) AS line_no",
        "'' AS line_text",
    )
    # Collect only the paths to read in this run, which Spark has to list for the scan anyway.
    paths = [
        files.escape_glob(row.path)
        for row in listing_df.filter(is_expected).select("path").collect()
    ]
    if not paths:
        return placeholders_df
    offset = f"CAST(_metadata.file_block_start AS DECIMAL(20,0)) * {_ROWS_PER_TASK}"
    line_no = f"CAST({offset} + monotonically_increasing_id() % {_ROWS_PER_TASK} AS {_LINE_NO_TYPE}) AS line_no"
    return (
        spark.read.text(paths)
        .selectExpr(*file_key, line_no, "value AS line_text")
        .unionByName(placeholders_df)
    )
