"""Draft and save appeal documents."""

import logging
from dataclasses import dataclass, replace

from pyspark.sql import SparkSession

from claimforge.appeals import Drafter
from claimforge.appeals.drafting import AppealStore, draft_documents
from claimforge.appeals.requests import build_appeal_requests, flagged_claims
from claimforge.jobs.exports import Exports, export_tables
from claimforge.jobs.scoring import read_scored_file
from claimforge.layout import INSTITUTIONAL
from claimforge.operators.claims import aggregate_claim_lines, denied_claims
from claimforge.sources.raw import RawFolder
from claimforge.workspace import materialize

log = logging.getLogger(__name__)

BATCH_LIMIT = 5
DOCUMENTS = "appeals"
FAILURES = "failed_appeals"

# Truncate and sanitize long or unsafe claim IDs for use as directory names. A hash suffix keeps them unique.
_FOLDER_NAME_EXPR = r"""IF(
    claim_id RLIKE r'^[A-Za-z0-9-]{1,64}\z',
    claim_id,
    concat(regexp_replace(left(claim_id, 32), '[^A-Za-z0-9-]', '_'), '.', left(sha2(claim_id, 256), 32))
)"""


@dataclass
class AppealBatchResult(Exports):
    """Outputs of an appeal batch, with the number of claims in ``failed_appeals``."""

    failed_claims: int = 0


def run_appeal_batch(
    spark: SparkSession,
    scored_path: str,
    out_dir: str,
    limit: int = BATCH_LIMIT,
    drafter: Drafter = Drafter(),
) -> AppealBatchResult:
    """Draft appeals for the ``limit`` most severe flagged claims in a scored file.

    ``drafter`` configures the text writer, model name and temperature. The job overwrites the ``appeals``
    and ``failed_appeals`` tables and one text file per document under ``letters/claim_id=<id>``.
    If drafting fails for a claim, it is recorded in ``failed_appeals`` and counted in the result. The job
    does not fail or substitute the next claim.
    """
    requests = build_appeal_requests(
        flagged_claims(read_scored_file(spark, scored_path), limit)
    )
    num_tasks = min(
        drafter.tasks or spark.sparkContext.defaultParallelism, max(limit, 1)
    )
    # Materialize the drafts before writing any output, so the writer is called only once per claim.
    drafts = materialize(draft_documents(requests, replace(drafter, tasks=num_tasks)))
    documents = drafts.filter("error IS NULL").drop("error")
    failures = drafts.filter("error IS NOT NULL").drop("documentation")

    builders = {DOCUMENTS: lambda: documents, FAILURES: lambda: failures}
    written = (
        export_tables(spark, builders, out_dir, "parquet").raise_failures().written
    )
    letters = documents.selectExpr(f"{_FOLDER_NAME_EXPR} AS claim_id", "documentation")
    letters.write.save(
        f"{out_dir}/letters",
        "text",
        "overwrite",
        "claim_id",
        partitionOverwriteMode="static",
    )
    if failure_count := failures.count():
        log.error(
            "No appeal for %d claims; %s has their errors",
            failure_count,
            written[FAILURES].path,
        )
    return AppealBatchResult(written, failed_claims=failure_count)


def run_denied_claim_appeals(
    spark: SparkSession, raw_dir: str, store_dir: str, drafter: Drafter = Drafter()
) -> AppealStore:
    """Draft and store an appeal for each denied institutional claim that does not have one yet.

    If drafting fails for a claim, the error is stored and the claim is retried on the next run.
    """
    denied = denied_claims(
        aggregate_claim_lines(RawFolder(spark, raw_dir).claim_lines(*INSTITUTIONAL))
    )
    store = AppealStore(spark, store_dir, key=("claim_type", "bene_id", "claim_id"))
    requests = build_appeal_requests(denied, keep=("claim_type", "bene_id"))
    log.info("Asked for %d appeals", store.draft_missing(requests, drafter))
    return store
