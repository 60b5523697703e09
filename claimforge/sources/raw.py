"""Locate and read raw inputs."""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimforge import layout
from claimforge.functions.frames import align_columns, union_by_name, with_claim_type
from claimforge.layout import CareSetting
from claimforge.session import run_all, run_concurrently
from claimforge.sources import files
from claimforge.sources.delimited import DelimitedFile, open_delimited

# Imported tables are partitioned by delivery, and each row stores the checksum of its source file.
DELIVERY_COLUMN = "_delivery_id"
CHECKSUM_COLUMN = "_file_checksum"


@dataclass(frozen=True)
class RawFolder:
    """A directory of raw, uncleaned inputs.

    Each input is either a Parquet table of string columns (``raw_snf.parquet``) or the delimited file that
    was delivered (``snf.csv``). Beneficiary data comes as one file per year, as a combined table with a
    ``file_year`` column, or both.
    """

    spark: SparkSession
    path: str

    def table_path(self, name: str) -> str:
        """Return the path of the input's Parquet table."""
        return f"{self.path}/raw_{name}.parquet"

    def file_path(self, name: str) -> str:
        """Return the path of the input's delimited file."""
        file_name = (
            layout.SCORED_CLAIMS_FILE if name == layout.SCORED_CLAIMS else f"{name}.csv"
        )
        return f"{self.path}/{file_name}"

    def locate(self, name: str) -> str:
        """Return the input's path. It must exist in exactly one format so that neither shadows the other."""
        existing_paths = self._present_forms(name)
        if not existing_paths:
            raise FileNotFoundError(
                f"Found neither {self.table_path(name)} nor {self.file_path(name)}"
            )
        if len(existing_paths) > 1:
            raise ValueError(
                f"Found both {' and '.join(existing_paths)}; keep only one of them in this folder."
            )
        return existing_paths[0]

    def has(self, name: str) -> bool:
        """Return whether the input exists in either format."""
        return bool(self._present_forms(name))

    def _present_forms(self, name: str) -> list[str]:
        return [
            path
            for path in (self.table_path(name), self.file_path(name))
            if files.exists(self.spark, path)
        ]

    def read(self, name: str, columns: tuple[str, ...] | None = None) -> DataFrame:
        """Read one input with all of its columns, or with exactly ``columns`` if given."""
        return read_raw(self.spark, self.locate(name), columns, _separator(name))

    def overlong_lines(self, names: Iterable[str]) -> DataFrame:
        """Return the ``input_name`` and ``line_text`` of lines in these inputs rejected for having too many fields."""
        csv_names = set(files.list_names_descending(self.spark, self.path, "*.csv"))
        read_actions = {
            name: partial(
                open_delimited, self.spark, self.file_path(name), _separator(name)
            )
            for name in names
            if self.file_path(name).rpartition("/")[2] in csv_names
        }
        overlong_dfs = [
            future.result().overlong.select(
                F.lit(name).alias("input_name"), "line_text"
            )
            for name, future in run_concurrently(self.spark, read_actions).items()
            if not isinstance(future.exception(), FileNotFoundError)
        ]
        return union_by_name(
            overlong_dfs
            or [self.spark.sql("SELECT '' AS input_name, '' AS line_text LIMIT 0")]
        )

    def read_all(self, names: Iterable[str]) -> dict[str, DataFrame]:
        """Read all columns of several inputs concurrently, since discovering each schema triggers a Spark job."""
        return run_all(self.spark, {name: partial(self.read, name) for name in names})

    def claim_lines(self, *settings: CareSetting) -> DataFrame:
        """Union the claim lines of the given care settings, tagged with ``claim_type``."""
        return union_by_name(
            with_claim_type(self.read(s.name, s.columns), s.claim_type)
            for s in settings
        )

    def drug_events(self) -> DataFrame:
        """Read the prescription drug events."""
        return self.read(layout.DRUG_EVENTS, layout.DRUG_EVENT_COLUMNS)

    def beneficiaries(self, years: range = layout.BENEFICIARY_YEARS) -> DataFrame:
        """Read the available beneficiary files for ``years``, with all columns plus ``file_year``.

        Each year is scanned separately because Spark would apply a single header to all files in one scan.
        """
        listing = " ".join(
            files.list_names_descending(
                self.spark, self.path, f"*{layout.BENEFICIARIES}_*"
            )
        )
        beneficiary_dfs = [
            self.read(name).withColumn("file_year", F.lit(year))
            for year in years
            if (name := layout.beneficiary_file(year)) in listing and self.has(name)
        ]
        if self.has(layout.BENEFICIARIES):
            combined_df = self.read(layout.BENEFICIARIES).withColumn(
                "file_year", F.expr("try_cast(file_year AS INT)")
            )
            beneficiary_dfs.append(
                combined_df.filter(f"file_year BETWEEN {years[0]} AND {years[-1]}")
            )
        if not beneficiary_dfs:
            raise FileNotFoundError(
                f"Found no beneficiary file for {years[0]} to {years[-1]} in {self.path}"
            )
        return union_by_name(beneficiary_dfs)

    def delivered_lines(self) -> DataFrame:
        """Read the unparsed text lines of subsequent deliveries."""
        return self.spark.read.parquet(f"{self.path}/delivered_lines.parquet")


def _separator(name: str) -> str:
    return "," if name == layout.SCORED_CLAIMS else "|"


def read_raw(
    spark: SparkSession,
    path: str,
    columns: tuple[str, ...] | None = None,
    separator: str = "|",
) -> DataFrame:
    """Read raw strings from a Parquet table if ``path`` ends in ``.parquet``, otherwise from a delimited file.

    If ``columns`` is given, return exactly those columns, filling missing ones with nulls.
    """
    if not _is_parquet_path(path):
        df = open_delimited(spark, path, separator).rows
        return align_columns(df, columns) if columns else df
    reader = (
        spark.read.schema(layout.build_string_schema(columns))
        if columns
        else spark.read.option("mergeSchema", True)
    )
    return reader.parquet(path).drop(DELIVERY_COLUMN, CHECKSUM_COLUMN)


def open_raw(spark: SparkSession, path: str) -> DelimitedFile:
    """Read a Parquet table or pipe-delimited file like :func:`read_raw`, also returning the rejected lines."""
    if _is_parquet_path(path):
        return DelimitedFile(
            read_raw(spark, path), spark.sql("SELECT '' AS line_text LIMIT 0")
        )
    return open_delimited(spark, path)


def _is_parquet_path(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")
