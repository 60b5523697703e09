"""SQL expressions for monetary arithmetic and revenue-cycle measures over any grouping of claims."""

from pyspark.sql import Column

from claimforge.functions.columns import alias_expressions
from claimforge.functions.text import MONEY

MONEY_TOTAL = "DECIMAL(28,2)"

IS_DENIED = "clm_mdcr_non_pmt_rsn_cd IS NOT NULL"
CLAIM_MONTH = "trunc(clm_from_dt, 'month')"


def sum_amount(amount: str, where: str | None = None) -> str:
    """Sum ``amount``, optionally filtered by ``where``, defaulting to 0 if there are no non-null values."""
    filtered_amount = f"CASE WHEN {where} THEN {amount} END" if where else amount
    return f"CAST(coalesce(sum({filtered_amount}), 0) AS {MONEY_TOTAL})"


def difference(amount: str, deduction: str) -> str:
    """Subtract ``deduction`` from ``amount`` and cast the result to ``MONEY_TOTAL``."""
    return f"CAST({amount} - {deduction} AS {MONEY_TOTAL})"


def average_amount(amount: str, count: str, result_type: str = MONEY_TOTAL) -> str:
    """Divide a decimal total by ``count``, to two decimal places. The result is null if ``count`` is 0."""
    return (
        f"CAST(try_divide(CAST({amount} AS {MONEY_TOTAL}), {count}) AS {result_type})"
    )


def mean(value: str) -> str:
    """Average the non-null values, to two decimal places."""
    return average_amount(f"sum({value})", f"count({value})", MONEY)


def ratio(numerator: str, denominator: str, otherwise: str = "0") -> str:
    """Divide as doubles, falling back to ``otherwise`` if ``denominator`` is 0 or either operand is null."""
    # Adding 0 normalizes negative zero (e.g. from 0 / -5) to positive zero.
    return f"coalesce(try_divide(double({numerator}), double({denominator})) + 0, {otherwise})"


def percent(numerator: str, denominator: str, otherwise: str = "0") -> str:
    """Return :func:`ratio` as a percentage."""
    return ratio(f"100 * ({numerator})", denominator, otherwise)


def percent_change(current: str, prior: str, otherwise: str = "0") -> str:
    """Return the percentage change from ``prior`` to ``current``."""
    return percent(f"{current} - {prior}", prior, otherwise)


TOTAL_BILLED = sum_amount("clm_tot_chrg_amt")
TOTAL_COLLECTED = sum_amount("clm_pmt_amt")
REVENUE_AT_RISK = sum_amount("clm_pmt_amt", where=IS_DENIED)
DENIED_CLAIM_COUNT = f"count_if({IS_DENIED})"

# These measures are additive across groups, so they can be rolled up or updated with a delta.
ADDITIVE_MEASURES = {
    "total_claim_count": "count(*)",
    "denied_claim_count": DENIED_CLAIM_COUNT,
    "total_billed_amount": TOTAL_BILLED,
    "total_revenue_collected": TOTAL_COLLECTED,
    "revenue_at_risk": REVENUE_AT_RISK,
}

# The denial rate is dollar-weighted. The average includes claims without a payment in its denominator.
_DERIVED_MEASURES = {
    "denial_rate_pct": percent("{revenue_at_risk}", "{total_billed_amount}"),
    "revenue_gap": difference("{total_billed_amount}", "{total_revenue_collected}"),
    "avg_payment_per_claim": ratio("{total_revenue_collected}", "{total_claim_count}"),
}


def _add_derived_measures(additive: dict[str, str]) -> dict[str, str]:
    return additive | {
        name: formula.format(**additive) for name, formula in _DERIVED_MEASURES.items()
    }


MEASURES = _add_derived_measures(ADDITIVE_MEASURES)
_ROLLUP_MEASURES = _add_derived_measures(
    {
        name: (
            f"coalesce(sum({name}), 0)" if name.endswith("_count") else sum_amount(name)
        )
        for name in ADDITIVE_MEASURES
    }
)


def get_measure_columns(*names: str) -> list[Column]:
    """Return the named measures (all by default) as aggregate columns for ``claims.groupBy(...).agg``."""
    return alias_expressions(**{name: MEASURES[name] for name in names or MEASURES})


def get_rollup_columns(*names: str) -> list[Column]:
    """Like :func:`get_measure_columns`, but for additive measures pre-aggregated at a finer grain."""
    return alias_expressions(
        **{name: _ROLLUP_MEASURES[name] for name in names or MEASURES}
    )
