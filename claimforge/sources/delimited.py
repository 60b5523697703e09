"""Read and write delimited files with a header. Types are never inferred, so IDs keep signs and leading zeros."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from claimforge.functions.columns import SQL_VARIABLE_PREFIX
from claimforge.functions.fields import (
    extract_fields,
    has_text,
    parse_header_names,
    has_extra_fields,
)
from claimforge.functions.text import BYTE_ORDER_MARK
from claimforge.sources import files

FILE_FORMATS = ("csv", "parquet")
COMPRESSIONS = ("none", "gzip")
# Gzip files are not splittable, so cap the number of rows per part file.
GZIP_PART_ROWS = 500_000

# Escape quotes by doubling them and preserve whitespace so that values round-trip through any CSV reader.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Empty fields are null regardless of nullValue. A noncharacter sentinel stops a quoted "" from becoming null too.
_READ_BACK_OPTIONS = {
    **CSV_OPTIONS,
    "multiLine": "true",
    "nullValue": "\uffffnull\uffff",
}
# With a noncharacter separator, Spark returns whole lines but still validates and drops each file's header.
WHOLE_LINE_OPTIONS = {**CSV_OPTIONS, "sep": "\uffff\uffff", "quote": "", "escape": ""}
_CORRUPT_RECORD_COLUMN = "_odd_record"


class DelimitedFile(NamedTuple):
    """A file's parsed rows, and the ``line_text`` of lines rejected for having too many fields."""

    rows: DataFrame
    overlong: DataFrame


def read_delimited(spark: SparkSession, path: str, separator: str = "|") -> DataFrame:
    """Return only the parsed rows from :func:`open_delimited`."""
    return open_delimited(spark, path, separator).rows


def open_delimited(
    spark: SparkSession, path: str, separator: str = "|"
) -> DelimitedFile:
    """Read a file or a directory of part files as string columns with upper-case names, keeping the first duplicate.

    The separator selects the dialect. Pipe-delimited fields are never quoted, so those files are splittable.
    Comma-delimited fields may be quoted and span lines, so each such file is read by one task. Short rows are
    padded with nulls. Mismatched part file headers fail the read, as fields would otherwise be mapped by position.
    """
    files.require(spark, path)
    if separator not in ("|", ","):
        raise ValueError(f"separator must be '|' or ',', not {separator!r}")
    parsed_df, overlong_df = (
        _open_pipe_delimited if separator == "|" else _open_quoted_csv
    )(spark, path, files.is_file(spark, path))
    return DelimitedFile(normalize_headers(parsed_df), overlong_df)


def line_schema(header: str) -> StructType:
    """Return the single-column schema for reading files that start with ``header`` using ``WHOLE_LINE_OPTIONS``."""
    return StructType([StructField(header, StringType())])


def split_lines(lines: DataFrame, names: Sequence[str]) -> DelimitedFile:
    """Parse a batch or streaming DataFrame of pipe-delimited data lines into the columns in ``names``."""
    lines = lines.toDF("line_text").filter(has_text("line_text"))
    is_overlong = has_extra_fields("line_text", len(names))
    parsed_df = extract_fields(
        lines.filter(f"NOT ({is_overlong})"), [], range(len(names))
    )
    return DelimitedFile(parsed_df.toDF(*names), lines.filter(is_overlong))


def _open_pipe_delimited(
    spark: SparkSession, path: str, is_file: bool
) -> DelimitedFile:
    header_row = (
        spark.read.text(path)
        .filter(has_text("value"))
        .selectExpr("value", parse_header_names("value"))
        .first()
    )
    if header_row is None:
        raise FileNotFoundError(f"{path} holds no header")
    header, names = header_row
    reader = spark.read.options(**WHOLE_LINE_OPTIONS, enforceSchema=is_file)
    return split_lines(reader.csv(path, line_schema(header)), names)


def _open_quoted_csv(spark: SparkSession, path: str, is_file: bool) -> DelimitedFile:
    options = {**CSV_OPTIONS, "multiLine": True, "enforceSchema": is_file}
    header_row = spark.read.options(**options).csv(path, header=False).first()
    if header_row is None:
        raise FileNotFoundError(f"{path} holds no header")
    names = [name or "" for name in header_row]
    positional_names = [f"_{position}" for position in range(len(names))]
    # Spark validates part file headers against the schema and keeps the raw text of records with the wrong field count.
    schema = StructType(
        [
            StructField(name, StringType())
            for name in (
                *(positional_names if is_file else names),
                _CORRUPT_RECORD_COLUMN,
            )
        ]
    )
    records_df = spark.read.options(**options).csv(
        path, schema, columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN
    )
    # Spark disallows queries that reference only the corrupt record column, so reference the first field too.
    records_df = records_df.toDF(*positional_names, "odd").selectExpr(
        *positional_names, "odd || left(ifnull(_0, ''), 0) AS line_text"
    )
    unquoted_text = (
        r"""regexp_replace(line_text, r'(?<![^,\r\n])"(?:[^"]++|"")*+"', '')"""
    )
    is_overlong = f"(regexp_count({unquoted_text}, ',') >= {len(names)}) IS TRUE"
    overlong_df = records_df.filter(is_overlong).selectExpr(
        r"trim(BOTH '\r\n' FROM line_text) AS line_text"
    )
    return DelimitedFile(
        records_df.filter(f"NOT ({is_overlong})")
        .select(*positional_names)
        .toDF(*names),
        overlong_df,
    )


def normalize_headers(table: DataFrame) -> DataFrame:
    """Trim and upper-case the column names, keeping the first column when normalized names collide."""
    positional_names = [f"_{position}" for position in range(len(table.columns))]
    source_by_name: dict[str, str] = {}
    for positional_name, column in zip(positional_names, table.columns):
        name = (
            column.removeprefix(BYTE_ORDER_MARK)
            .strip()
            .upper()
            .replace(SQL_VARIABLE_PREFIX, "$_{")
        )
        source_by_name.setdefault(name, positional_name)
    return (
        table.toDF(*positional_names)
        .selectExpr(*source_by_name.values())
        .toDF(*source_by_name)
    )


@dataclass(frozen=True)
class WrittenTable:
    """The path, format and schema needed to read back a written table."""

    path: str
    file_format: str
    schema: StructType

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table back with its original schema."""
        options = _READ_BACK_OPTIONS if self.file_format == "csv" else {}
        return spark.read.load(self.path, self.file_format, self.schema, **options)


def compression_options(compression: str) -> dict[str, str]:
    """Return CSV write options for ``none`` or ``gzip`` compression. Readers detect gzip by file extension."""
    if compression not in COMPRESSIONS:
        raise ValueError(
            f"compression must be one of {COMPRESSIONS}, not {compression!r}"
        )
    if compression == "none":
        return {}
    # Higher compression levels are much slower and save little extra space.
    return {
        "compression": compression,
        "zlib.compress.level": "FOUR",
        "maxRecordsPerFile": str(GZIP_PART_ROWS),
    }


def write_table(
    table: DataFrame,
    path: str,
    file_format: str = "csv",
    overwrite: bool = True,
    compression: str = "none",
) -> WrittenTable:
    """Write ``table`` to the directory ``path`` as CSV with a header, or as Parquet.

    ``compression`` applies only to CSV; Parquet uses its own codec.
    """
    if file_format not in FILE_FORMATS:
        raise ValueError(
            f"file_format must be one of {FILE_FORMATS}, not {file_format!r}"
        )
    options = files.SUCCESS_MARKER_OPTIONS | (
        CSV_OPTIONS | compression_options(compression) if file_format == "csv" else {}
    )
    table.write.save(
        path, file_format, "overwrite" if overwrite else "error", **options
    )
    return WrittenTable(path, file_format, table.schema)
