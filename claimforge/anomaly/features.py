"""Feature engineering for anomaly detection on hospital claims and drug events."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimforge.functions.columns import alias_expressions
from claimforge.functions.measures import percent
from claimforge.operators.joins import join_lookup

CLAIM_FEATURES = (
    "clm_pmt_amt",
    "clm_utlztn_day_cnt",
    "line_item_count",
    "provider_payment_deviation",
)
DRUG_FEATURES = ("tot_rx_cst_amt", "ptnt_pay_amt", "qty_dspnsd_num", "days_suply_num")

UNKNOWN_PROVIDER = "UNKNOWN_PROVIDER"
# With fewer claims, a provider's mean is dominated by the claim being compared against it.
MIN_BASELINE_CLAIMS = 3


def has_features(features: Sequence[str]) -> str:
    """Return a SQL predicate that checks all ``features`` are finite numbers. It never evaluates to null."""
    finite_checks = (
        f"(abs(try_cast({feature} AS DOUBLE)) < double('Infinity')) IS TRUE"
        for feature in features
    )
    return "(" + (" AND ".join(finite_checks) or "true") + ")"


def compute_provider_baselines(claims_df: DataFrame) -> DataFrame:
    """Compute ``provider_claims`` and ``mean_payment`` per provider, treating null providers as one group."""
    by_provider = claims_df.fillna(UNKNOWN_PROVIDER, "prvdr_num").groupBy("prvdr_num")
    # The exact decimal sum makes the mean, and so the model's sample, independent of row order.
    mean_payment = "try_divide(sum(clm_pmt_amt), count(clm_pmt_amt))"
    return by_provider.agg(
        *alias_expressions(provider_claims="count(*)", mean_payment=mean_payment)
    )


def add_baseline_deviation(
    claims_df: DataFrame, baselines_df: DataFrame, min_claims: int = MIN_BASELINE_CLAIMS
) -> DataFrame:
    """Add each claim's payment deviation from its provider's mean, as given by :func:`compute_provider_baselines`.

    If the provider has fewer than ``min_claims`` claims, the deviation is null and ``low_provider_history`` is
    set, because a deviation of 0 would make a new provider look normal.
    """
    joined_df = join_lookup(
        claims_df.fillna(UNKNOWN_PROVIDER, "prvdr_num"), baselines_df, ["prvdr_num"]
    )
    deviation = f"CASE WHEN provider_claims >= {min_claims} THEN double(clm_pmt_amt - mean_payment) END"
    return joined_df.fillna(0, "provider_claims").select(
        *claims_df.columns,
        "provider_claims",
        *alias_expressions(
            low_provider_history=f"provider_claims < {min_claims}",
            provider_payment_deviation=deviation,
        ),
    )


def add_provider_baselines(
    claims_df: DataFrame, min_claims: int = MIN_BASELINE_CLAIMS
) -> DataFrame:
    """Apply :func:`add_baseline_deviation` with baselines computed from ``claims_df``. Scans the input twice."""
    return add_baseline_deviation(
        claims_df, compute_provider_baselines(claims_df), min_claims
    )


def build_claim_features(
    claims_df: DataFrame, features: Sequence[str] = CLAIM_FEATURES
) -> DataFrame:
    """Add provider baselines and return the claims that have all ``features``."""
    return add_provider_baselines(claims_df).filter(has_features(features))


def build_review_queue(
    claims_df: DataFrame,
    features: Sequence[str] = CLAIM_FEATURES,
    otherwise: str | None = None,
) -> DataFrame:
    """Return claims with missing features for manual review, adding a ``reason`` column.

    ``claims_df`` must include provider baselines. If ``otherwise`` is set, complete claims are also
    returned, with that value as their reason.
    """
    is_low_history = (
        f"low_provider_history AND {'provider_payment_deviation' in features}"
    )
    missing_cases = " ".join(
        f"WHEN NOT {has_features([feature])} THEN 'missing_{feature}'"
        for feature in features
    )
    reason = F.expr(
        f"CASE WHEN {is_low_history} THEN 'low_provider_history' {missing_cases} END"
    )
    return claims_df.withColumn("reason", F.coalesce(reason, F.lit(otherwise))).filter(
        "reason IS NOT NULL"
    )


def compute_feature_coverage(
    claims_df: DataFrame,
    features: Sequence[str] = CLAIM_FEATURES,
    min_claims: int = MIN_BASELINE_CLAIMS,
) -> DataFrame:
    """Return a single-row summary of claims with no provider, low provider history or missing ``features``."""
    available_features = [
        feature for feature in features if feature in claims_df.columns
    ]
    provider_counts_df = claims_df.groupBy(
        F.expr(f"coalesce(prvdr_num, '{UNKNOWN_PROVIDER}')")
    ).agg(
        *alias_expressions(
            claims="count(*)",
            unnamed="count_if(prvdr_num IS NULL)",
            complete=f"count_if({has_features(available_features)})",
        )
    )
    required_claims = min_claims if "provider_payment_deviation" in features else 0
    totals_df = provider_counts_df.agg(
        *alias_expressions(
            total_claims="coalesce(sum(claims), 0)",
            no_provider="coalesce(sum(unnamed), 0)",
            low_history=f"coalesce(sum(claims) FILTER (WHERE claims < {min_claims}), 0)",
            scorable=f"coalesce(sum(complete) FILTER (WHERE claims >= {required_claims}), 0)",
        )
    ).withColumn("missing_features", F.expr("total_claims - scorable"))
    metric_exprs = (
        expr
        for metric in ("no_provider", "low_history", "missing_features")
        for expr in (metric, f"{percent(metric, 'total_claims')} AS {metric}_pct")
    )
    return totals_df.selectExpr("total_claims", *metric_exprs, "scorable")
