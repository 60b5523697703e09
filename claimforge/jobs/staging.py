"""Stage raw inputs as typed Parquet at claim grain, so the expensive claim line aggregation runs only once.

Staging reads the raw lines rather than the cleaning job's outputs because reports need the negative amounts and
original line counts that cleaning discards.
"""

import logging
from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from claimforge.functions.frames import union_by_name
from claimforge.jobs.exports import JobError, export_tables
from claimforge.layout import (
    BENEFICIARY_INPUTS,
    DRUG_EVENTS,
    REPORTED_SETTINGS,
    CareSetting,
)
from claimforge.operators import quality
from claimforge.operators.beneficiaries import beneficiary_snapshots
from claimforge.operators.claims import aggregate_claim_lines, rejected_lines
from claimforge.operators.cleaning import clean_drug_events
from claimforge.session import run_all
from claimforge.sources import files, staged
from claimforge.sources.delimited import WrittenTable, write_table
from claimforge.sources.raw import RawFolder
from claimforge.sources.staged import StagedTables

log = logging.getLogger(__name__)

QUARANTINE = "rejected_claim_lines"
MALFORMED_LINES = "overlong_lines"
VERIFICATION = "verification"


def run_staging(spark: SparkSession, raw_dir: str, staged_dir: str) -> WrittenTable:
    """Stage all tables, quarantine rejected lines, verify the result and return the verification table.

    Reports are blocked from reading the directory from the start of this job until its checks pass.
    """
    raw = RawFolder(spark, raw_dir)
    _check_no_merged_deliveries(spark, staged_dir)
    staged.set_read_block(spark, staged_dir, "staging has not been verified")
    malformed_df = raw.overlong_lines(
        [
            *(setting.name for setting in REPORTED_SETTINGS),
            DRUG_EVENTS,
            *BENEFICIARY_INPUTS,
        ]
    )
    outputs = run_all(
        spark,
        {
            "tables": partial(stage_tables, spark, raw_dir, staged_dir),
            QUARANTINE: partial(
                quarantine_lines, spark, raw_dir, f"{staged_dir}/{QUARANTINE}"
            ),
            MALFORMED_LINES: partial(
                write_table, malformed_df, f"{staged_dir}/{MALFORMED_LINES}", "parquet"
            ),
        },
    )
    return verify_staging(
        raw,
        staged_dir,
        outputs[QUARANTINE].read(spark),
        outputs[MALFORMED_LINES].read(spark),
    )


def _check_no_merged_deliveries(spark: SparkSession, staged_dir: str) -> None:
    if files.exists(spark, f"{staged_dir}/{staged.MERGED_CLAIMS}"):
        raise JobError(
            f"Deliveries are merged into {staged_dir}. Stage into another folder."
        )


def stage_tables(
    spark: SparkSession,
    raw_dir: str,
    staged_dir: str,
    names: Iterable[str] = staged.TABLE_NAMES,
) -> StagedTables:
    """Overwrite the named staged tables."""
    _check_no_merged_deliveries(spark, staged_dir)
    raw = RawFolder(spark, raw_dir)

    def build_claims(setting: CareSetting) -> DataFrame:
        return aggregate_claim_lines(raw.claim_lines(setting))

    builders = {
        staged.claims_table(setting): partial(build_claims, setting)
        for setting in REPORTED_SETTINGS
    }
    builders[staged.DRUG_EVENTS] = lambda: clean_drug_events(raw.drug_events())
    builders[staged.SNAPSHOTS] = lambda: beneficiary_snapshots(raw.beneficiaries())
    export_tables(
        spark, {name: builders[name] for name in names}, staged_dir, "parquet"
    ).raise_failures()
    return StagedTables(spark, staged_dir)


def quarantine_lines(spark: SparkSession, raw_dir: str, path: str) -> WrittenTable:
    """Overwrite ``path`` with the claim lines that staging rejects, so none are dropped silently."""
    return write_table(
        rejected_lines(RawFolder(spark, raw_dir).claim_lines(*REPORTED_SETTINGS)),
        path,
        "parquet",
    )


def verify_staging(
    raw: RawFolder, staged_dir: str, rejected_df: DataFrame, malformed_df: DataFrame
) -> WrittenTable:
    """Write the verification table. If line counts do not reconcile, block reports and raise :class:`JobError`.

    Null payments and malformed lines are counted but not treated as errors, since raw files can contain them.
    """
    tables = StagedTables(raw.spark, staged_dir, unchecked=True)
    claims = tables.claims(*REPORTED_SETTINGS)
    lines = raw.claim_lines(*REPORTED_SETTINGS)
    checks = union_by_name(
        [
            quality.row_count_reconciliation(
                lines, claims, tables.drug_events(), tables.snapshots()
            ),
            quality.evaluate_checks(
                claims,
                **quality.counts_per_setting("kept_{}_lines", "sum(line_item_count)"),
            ),
            quality.evaluate_checks(
                rejected_df,
                **quality.counts_per_setting("rejected_{}_lines", "count(*)"),
            ),
            quality.null_payment_check(claims),
            quality.evaluate_checks(malformed_df, overlong_lines="count(*)"),
        ]
    )
    verification_table = write_table(
        checks.repartition(1), tables.table_path(VERIFICATION)
    )
    metrics = dict(verification_table.read(tables.spark).collect())
    log.info("Staging checks: %s", metrics)

    errors = []
    for name in (setting.name for setting in REPORTED_SETTINGS):
        if (
            metrics[f"raw_{name}_rows"]
            != metrics[f"kept_{name}_lines"] + metrics[f"rejected_{name}_lines"]
        ):
            errors.append(f"the {name} lines do not add up")
        elif metrics[f"raw_{name}_rows"] and not metrics[f"kept_{name}_lines"]:
            log.warning(
                "All %s lines were rejected. Does their file have the required columns?",
                name,
            )
    staged.set_read_block(raw.spark, staged_dir, "; ".join(errors))
    if errors:
        raise JobError(
            f"The staged tables are unsound: {'; '.join(errors)}. See {verification_table.path}"
        )
    return verification_table
