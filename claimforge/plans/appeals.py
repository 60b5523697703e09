"""Queries that generate appeal requests and documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimforge.appeals import drafting, requests
from claimforge.jobs.appeals import run_appeal_batch, run_denied_claim_appeals
from claimforge.plans import inputs
from claimforge.workspace import materialize, new_scratch_path


def appeal_requests(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Build appeal prompts for every flagged or denied claim in the pre-scored input."""
    return requests.build_appeal_requests(
        requests.filter_contested_claims(inputs.scored_claims(spark, raw_dir))
    )


def appeal_batch_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Draft, save and return appeal documents for the five most severe flagged claims."""
    exports = run_appeal_batch(
        spark,
        inputs.scored_claims_path(spark, raw_dir),
        new_scratch_path(spark, "appeals"),
    )
    return exports.written["appeals"].read(spark)


def denied_claim_appeals(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Draft, store and return an appeal document for every denied facility claim."""
    return run_denied_claim_appeals(
        spark, raw_dir, new_scratch_path(spark, "appeal-store")
    ).documents()


def appeal_letter_drafting(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Draft an analysis and a letter for each flagged claim, and check for required sections and facts.

    Uses the language model configured in the session, or the offline template if none is set.
    The ``written_by`` column records which was used.
    """
    drafter = drafting.get_configured_drafter(spark)
    requests_df = requests.build_appeal_requests(
        requests.flagged_claims(inputs.scored_claims(spark, raw_dir))
    )
    drafts = materialize(drafting.draft_documents(requests_df, drafter))
    return drafting.add_omissions(drafts).withColumn(
        "written_by", F.lit(drafter.model_name or "template")
    )
