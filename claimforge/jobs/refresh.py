"""Incrementally refresh the staged tables, processing each delivered file exactly once.

Lines from all new files are first persisted as a numbered batch. Writes to each table are keyed by batch number,
which makes them idempotent, and the batch report is written last. If a run finds a batch without a report, it
completes that batch first, so an interruption never causes a file to be lost or merged again in a later batch.
Once a batch has a report, its lines are never reread and may be expired, provided its directory and success
marker are retained.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimforge import layout
from claimforge.functions.frames import union_by_name
from claimforge.jobs.exports import JobError
from claimforge.jobs.merging import ClaimStore
from claimforge.operators.beneficiaries import beneficiary_snapshots
from claimforge.operators.claims import CLAIM_FIELDS, REQUIRED_FIELDS
from claimforge.operators.cleaning import DRUG_EVENT_RULES, clean_drug_events
from claimforge.operators.deliveries import (
    EXPECTED_FILES,
    FILE_KEY,
    FILE_YEAR,
    DeliveredFiles,
    with_input_name,
)
from claimforge.session import run_all
from claimforge.sources import files, staged
from claimforge.sources.delimited import write_table
from claimforge.sources.deliveries import read_delivery_folder

log = logging.getLogger(__name__)

BATCHES = "delivered_batches"
FILE_REPORTS = "delivered_files"
QUARANTINE = "quarantined_lines"

_BATCH_COLUMNS = {
    "delivery_id": "STRING",
    "file_name": "STRING",
    "line_no": "DECIMAL(32,0)",
    "line_text": "STRING",
    "input_name": "STRING",
}
_CLAIM_TYPE_EXPR = "CASE file_name {} END".format(
    " ".join(
        f"WHEN '{setting.name}.csv' THEN '{setting.claim_type}'"
        for setting in layout.ALL_SETTINGS
    )
)


def run_delivery_refresh(
    spark: SparkSession, deliveries_dir: str, staged_dir: str
) -> DataFrame:
    """Merge files in ``deliveries_dir/<delivery>/`` that are not yet loaded and return one report row per file."""
    read_new_lines = partial(
        read_delivery_folder, spark, deliveries_dir, expected=EXPECTED_FILES
    )
    return IncrementalRefresh(spark, staged_dir).take(read_new_lines)


def refresh_from_lines(lines: DataFrame, staged_dir: str) -> DataFrame:
    """Like :func:`run_delivery_refresh`, but for deliveries already landed as a table of lines."""
    refresh = IncrementalRefresh(lines.sparkSession, staged_dir)
    return refresh.take(
        lambda loaded: lines if loaded is None else lines.join(loaded, FILE_KEY, "anti")
    )


@dataclass(frozen=True)
class IncrementalRefresh:
    """Merges deliveries into a directory of staged tables. Concurrent runs are not supported."""

    spark: SparkSession
    path: str

    @property
    def claims(self) -> ClaimStore:
        """The claim store for all seven care settings."""
        return ClaimStore(
            self.spark, f"{self.path}/{staged.MERGED_CLAIMS}", tuple(CLAIM_FIELDS)
        )

    def take(
        self, read_new_lines: Callable[[DataFrame | None], DataFrame]
    ) -> DataFrame:
        """Merge new lines as one batch. ``read_new_lines`` receives the already loaded files to exclude, or None."""
        if any(files.list_names_descending(self.spark, self.path, "*_claims")):
            raise JobError(
                f"The staging job has written to {self.path}. Merge deliveries into another folder."
            )
        batch_dirs = files.list_names_descending(
            self.spark, f"{self.path}/{BATCHES}", f"{staged.BATCH_COLUMN}=*"
        )
        batch_ids = [int(name.partition("=")[2]) for name in batch_dirs]
        loaded_files = None
        if latest_batch := next(
            (number for number in batch_ids if self._has(BATCHES, number)), None
        ):
            if not self._has(FILE_REPORTS, latest_batch):
                self._merge(latest_batch)
            reports = self.spark.read.parquet(f"{self.path}/{FILE_REPORTS}")
            loaded_files = reports.filter("status = 'loaded'").select(FILE_KEY)

        number = max(batch_ids, default=0) + 1
        casts = (F.col(name).cast(dtype) for name, dtype in _BATCH_COLUMNS.items())
        writer = (
            with_input_name(read_new_lines(loaded_files))
            .select(*casts)
            .write.options(**files.SUCCESS_MARKER_OPTIONS)
        )
        writer.parquet(self._part(BATCHES, number), partitionBy="input_name")
        return self._merge(number)

    def _part(self, table: str, number: int) -> str:
        return f"{self.path}/{table}/{staged.BATCH_COLUMN}={number:010d}"

    def _has(self, table: str, number: int) -> bool:
        return files.has_success_marker(self.spark, self._part(table, number))

    def _merge(self, number: int) -> DataFrame:
        schema = ", ".join(f"{name} {dtype}" for name, dtype in _BATCH_COLUMNS.items())
        delivered = DeliveredFiles.of(
            self.spark.read.schema(schema).parquet(self._part(BATCHES, number))
        )
        loaded = delivered.loaded()
        label = f"batch{number}"
        claim_lines = loaded.of_inputs(*layout.SETTINGS_BY_NAME).rows(
            ("bene_id", "clm_id", *CLAIM_FIELDS), "line_text"
        )
        drug_lines = loaded.of_inputs(layout.DRUG_EVENTS).rows(
            layout.DRUG_EVENT_COLUMNS, "line_text"
        )
        beneficiary_files = loaded.of_inputs(
            *map(layout.beneficiary_file, layout.BENEFICIARY_YEARS)
        )
        beneficiaries = beneficiary_files.rows(layout.BENEFICIARY_COLUMNS).withColumn(
            "file_year", F.expr(FILE_YEAR)
        )
        malformed_df = (
            loaded.data_lines()
            .filter("overlong")
            .selectExpr(*FILE_KEY, "line_text", "'overlong' AS reason")
        )
        incomplete_dfs = [
            _find_incomplete_rows(claim_lines, REQUIRED_FIELDS),
            _find_incomplete_rows(drug_lines, DRUG_EVENT_RULES.required),
        ]
        tables = {
            staged.DRUG_EVENTS: clean_drug_events(
                drug_lines.select(*layout.DRUG_EVENT_COLUMNS)
            ),
            staged.SNAPSHOTS: beneficiary_snapshots(beneficiaries),
            QUARANTINE: union_by_name([malformed_df, *incomplete_dfs]),
        }

        staged.set_read_block(
            self.spark, self.path, "a delivery is not merged completely"
        )
        writes = {
            name: partial(
                write_table, tables[name], self._part(name, number), "parquet"
            )
            for name in tables
        }
        merge_claims = partial(
            self.claims.merge,
            claim_lines.withColumn("claim_type", F.expr(_CLAIM_TYPE_EXPR)),
            label,
        )
        written = run_all(self.spark, {**writes, staged.MERGED_CLAIMS: merge_claims})
        report = delivered.report().drop("checksum")
        _check_lines(
            report,
            self.claims.table.committed(label),
            [written[name].read(self.spark) for name in tables],
        )
        for name in tables:
            files.write_success_marker(self.spark, f"{self.path}/{name}")
        staged.set_read_block(self.spark, self.path, None)
        log.info("Merged batch %d into %s", number, self.path)
        return write_table(report, self._part(FILE_REPORTS, number), "parquet").read(
            self.spark
        )


def _find_incomplete_rows(rows: DataFrame, required: tuple[str, ...]) -> DataFrame:
    when_clauses = " ".join(
        f"WHEN {field} IS NULL THEN 'missing_{field}'" for field in required
    )
    return rows.selectExpr(
        *FILE_KEY, "line_text", f"CASE {when_clauses} END AS reason"
    ).filter("reason IS NOT NULL")


def _check_lines(
    report: DataFrame, changed_claims: DataFrame, line_tables: list[DataFrame]
) -> None:
    """Reconcile the batch's data line count with merged claims and stored rows; raise :class:`JobError` on mismatch."""
    signed_counts = [
        report.selectExpr("loaded_rows + rejected_lines AS lines"),
        changed_claims.selectExpr(
            "coalesce(previous.line_item_count, 0) - line_item_count AS lines"
        ),
        *(table.selectExpr("-count(*) AS lines") for table in line_tables),
    ]
    if discrepancy := union_by_name(signed_counts).agg(F.sum("lines")).first()[0]:
        raise JobError(
            f"The staged tables are unsound: the delivered lines are off by {discrepancy}."
        )
