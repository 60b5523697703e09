"""The staged tables: typed Parquet at claim grain, written once and read by every report."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from claimforge.functions.frames import union_by_name
from claimforge.layout import INSTITUTIONAL, REPORTED_SETTINGS, CareSetting
from claimforge.operators.claims import (
    CLAIM_FIELDS,
    CLAIM_KEY,
    claim_fields,
    filter_by_settings,
)
from claimforge.sources import files
from claimforge.sources.claim_table import claim_table

DRUG_EVENTS = "drug_events"
SNAPSHOTS = "beneficiary_snapshots"
INSTITUTIONAL_VIEW = "institutional_claims"
# When deliveries are merged into a directory, all claims are upserted into one table and other tables are stored by batch.
MERGED_CLAIMS = "claims"
BATCH_COLUMN = "batch"

_READ_BLOCK_MARKER = "_OBJECTION"


def claims_table(setting: CareSetting) -> str:
    """Return the name of the staged claims table for a care setting."""
    return f"{setting.name}_claims"


_CLAIM_TABLES = {claims_table(setting): setting for setting in REPORTED_SETTINGS}
TABLE_NAMES = (*_CLAIM_TABLES, DRUG_EVENTS, SNAPSHOTS)


class NotStagedError(FileNotFoundError):
    """Raised when a required table has not been staged or is blocked from being read."""


def set_read_block(spark: SparkSession, staged_dir: str, reason: str | None) -> None:
    """Block reports from reading ``staged_dir`` and record the reason. Pass None to clear the block."""
    files.write_text_file(spark, f"{staged_dir}/{_READ_BLOCK_MARKER}", reason or "")


class StagedTables:
    """Reader for the output of the staging job or delivery refresh. Only validation checks use ``unchecked``."""

    def __init__(self, spark: SparkSession, path: str, unchecked: bool = False):
        self.spark = spark
        self.path = path
        self.unchecked = unchecked
        self._opened: dict[str, DataFrame] = {}

    def table_path(self, name: str) -> str:
        """Return the directory of the named table."""
        return f"{self.path}/{name}"

    def require(self, names: Iterable[str]) -> None:
        """Raise :class:`NotStagedError` if a named table is incomplete or, unless ``unchecked``, reads are blocked."""
        if not self.unchecked and (
            block_reason := files.read_text_file(
                self.spark, self.table_path(_READ_BLOCK_MARKER)
            )
        ):
            raise NotStagedError(f"{self.path} cannot be used: {block_reason}.")
        unmerged_tables = (name for name in names if not self._is_merged(name))
        missing_tables = [
            name
            for name in unmerged_tables
            if not files.has_success_marker(self.spark, self.table_path(name))
        ]
        if missing_tables:
            raise NotStagedError(
                f"{self.path} lacks {', '.join(missing_tables)}. Run the staging job first."
            )

    def read(self, name: str) -> DataFrame:
        """Read a table, reusing the DataFrame across reports so that its files are listed only once."""
        if name not in self._opened:
            self.require([name])
            self._opened[name] = self._open(name)
        return self._opened[name]

    def _is_merged(self, name: str) -> bool:
        return name in _CLAIM_TABLES and files.exists(
            self.spark, self.table_path(MERGED_CLAIMS)
        )

    def _open(self, name: str) -> DataFrame:
        if not self._is_merged(name):
            return self.spark.read.parquet(self.table_path(name)).drop(BATCH_COLUMN)
        merged_df = claim_table(
            self.spark, self.table_path(MERGED_CLAIMS), tuple(CLAIM_FIELDS)
        ).read()
        setting = _CLAIM_TABLES[name]
        return filter_by_settings(merged_df, setting).select(
            *CLAIM_KEY, *claim_fields(setting.columns), "line_item_count"
        )

    def claims(self, *settings: CareSetting) -> DataFrame:
        """Union the claims of the given care settings."""
        return union_by_name(self.read(claims_table(setting)) for setting in settings)

    def drug_events(self) -> DataFrame:
        """Read the cleaned drug events."""
        return self.read(DRUG_EVENTS)

    def snapshots(self) -> DataFrame:
        """Read the typed yearly beneficiary snapshots."""
        return self.read(SNAPSHOTS)

    def register_views(self) -> list[str]:
        """Create or replace temp views for every table and the institutional claims, and return their names."""
        views = {name: self.read(name) for name in TABLE_NAMES}
        views[INSTITUTIONAL_VIEW] = self.claims(*INSTITUTIONAL)
        for name, df in views.items():
            df.createOrReplaceTempView(name)
        return list(views)
