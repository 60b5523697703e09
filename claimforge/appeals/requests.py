"""Select the claims to appeal and build their prompts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimforge.anomaly.flags import IS_FLAGGED, severity_order
from claimforge.functions.columns import alias_expressions
from claimforge.functions.measures import IS_DENIED
from claimforge.operators.ordering import top_k, top_k_per_group
from claimforge.tasks.writers import ANALYSIS_HEADING, LETTER_HEADING

CLAIM_FACTS = ("claim_id", "provider_id", "denial_code", "billed_amount")

SYSTEM_PROMPT = (
    "You help a provider's billing office contest insurance claims that were denied or held for review. "
    f"Answer in two parts. Under the heading {ANALYSIS_HEADING}, give a root-cause analysis: what most "
    f"probably led to the stated reason, and how to confirm it. Under the heading {LETTER_HEADING}, write a "
    "formal appeal letter that asks the payer to reconsider, quoting the claim, provider, reason and amount "
    "exactly as given. Never invent clinical facts such as diagnoses, treatments or dates. Point out any "
    "missing information, so that the billing office can add it before sending."
)
USER_PROMPT = "Prepare the appeal for this claim.\nClaim: %s\nProvider: %s\nReason given: %s\nAmount in dollars: %s"


def build_appeal_requests(claims_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the ``keep`` columns, ``CLAIM_FACTS`` and the system and user prompts for each claim.

    The ``keep`` columns are passed through and never sent to the writer. The reason is the denial code,
    falling back to the risk category if available.
    """
    reason_cols = [
        column
        for column in ("clm_mdcr_non_pmt_rsn_cd", "risk_category")
        if column in claims_df.columns
    ]
    fact_cols = alias_expressions(
        claim_id="coalesce(clm_id, 'UNKNOWN')",
        provider_id="coalesce(prvdr_num, 'UNKNOWN')",
        denial_code="coalesce({})".format(", ".join([*reason_cols, "'UNSPECIFIED'"])),
        billed_amount="format_number(coalesce(clm_pmt_amt, 0), 2)",
    )
    prompt_cols = {
        "system_prompt": F.lit(SYSTEM_PROMPT),
        "user_prompt": F.format_string(USER_PROMPT, *CLAIM_FACTS),
    }
    return claims_df.select(*keep, *fact_cols).withColumns(prompt_cols)


def filter_contested_claims(scored_df: DataFrame) -> DataFrame:
    """Return rows that are denied, or flagged by either ``risk_category`` or ``anomaly_score``."""
    return scored_df.filter(f"{IS_FLAGGED} OR anomaly_score = -1 OR {IS_DENIED}")


def flagged_claims(scored_df: DataFrame, limit: int | None = None) -> DataFrame:
    """Return the most severe flagged row per claim ID, optionally only for the top ``limit`` claims by severity."""
    sort_cols = severity_order()
    flagged_df = scored_df.filter(f"{IS_FLAGGED} AND clm_id IS NOT NULL")
    deduplicated_df = top_k_per_group(flagged_df, ["clm_id"], sort_cols, 1).drop(
        "position"
    )
    return (
        deduplicated_df if limit is None else top_k(deduplicated_df, sort_cols, limit)
    )
