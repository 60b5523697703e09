"""SQL expressions for parsing raw strings into typed values.

Each function takes a column name. Missing or malformed values become null and never raise an error,
regardless of the session's ANSI mode, time zone or date parser policy.
"""

from claimforge.functions.columns import quoted

MONEY = "DECIMAL(18,2)"
BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Null sentinels used by the source systems, matched after trimming.
_NULL_MARKERS = "'', 'NA', 'NULL'"
_MONTHS = "JAN,FEB,MAR,APR,MAY,JUN,JUL,AUG,SEP,OCT,NOV,DEC"

# Spark's casts accept values that are invalid in the source files ('NaN', '5d', '2020', non-ASCII digits).
_NAMED_MONTH_DATE = r"\d\d?-[A-Za-z]{3}-(?!0000)\d{4}"
_ISO_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_PLAIN_NUMBER = r"[+-]?(?:\d++\.?\d*+|\.\d++)"
_EXPONENT = r"[eE][+-]?\d+"


def is_present(column: str) -> str:
    """Check that the column is neither null nor a null sentinel. The result is never null."""
    text = quoted(column)
    return f"({text} IS NOT NULL AND trim({text}) NOT IN ({_NULL_MARKERS}))"


def all_not_null(*columns: str) -> str:
    """Check that none of the columns is null or a null sentinel."""
    return "(" + (" AND ".join(map(is_present, columns)) or "true") + ")"


def as_text(column: str) -> str:
    """Convert null sentinels to null, leaving other values untrimmed."""
    text = quoted(column)
    return f"CASE WHEN trim({text}) NOT IN ({_NULL_MARKERS}) THEN {text} END"


def as_code(column: str) -> str:
    """Trim a code and convert null sentinels to null, preserving case and leading zeros."""
    text = f"trim({quoted(column)})"
    return f"CASE WHEN {text} NOT IN ({_NULL_MARKERS}) THEN {text} END"


def as_date(column: str) -> str:
    """Parse a date formatted as ``5-Jan-2020`` (case-insensitive) or ``2020-01-05``."""
    text = f"trim({quoted(column)})"
    month = f"string(find_in_set(upper(substr({text}, -8, 3)), '{_MONTHS}'))"
    year_month_day = (
        f"concat_ws('-', substr({text}, -4), {month}, substring_index({text}, '-', 1))"
    )
    return (
        f"try_cast(CASE WHEN {_matches(column, _NAMED_MONTH_DATE)} THEN {year_month_day}"
        f" WHEN {_matches(column, _ISO_DATE)} THEN {text} END AS DATE)"
    )


def as_money(column: str) -> str:
    """Parse a dollar amount, rounding to cents (HALF_UP). Decimals keep sums independent of partitioning."""
    return _as_decimal(column, MONEY)


def as_money_or_zero(column: str) -> str:
    """Like :func:`as_money`, but default to 0 for missing or malformed amounts."""
    return f"coalesce({as_money(column)}, 0)"


def as_whole_number(column: str) -> str:
    """Parse an integer, truncating any fractional part, so ``3.0`` becomes 3."""
    return (
        f"CASE WHEN {_matches(column, '[0-9]+')} THEN try_cast({quoted(column)} AS INT)"
        f" ELSE try_cast({_as_decimal(column, 'DECIMAL(38,28)')} AS INT) END"
    )


def as_number(column: str) -> str:
    """Parse a finite double."""
    number = f"try_cast({quoted(column)} AS DOUBLE)"
    is_numeric = _matches(column, f"{_PLAIN_NUMBER}(?:{_EXPONENT})?")
    return f"CASE WHEN {is_numeric} AND abs({number}) < double('Infinity') THEN {number} END"


def _as_decimal(column: str, decimal_type: str) -> str:
    text = quoted(column)
    number = f"try_cast({text} AS {decimal_type})"
    # Rescaling a value like 1e-99999999 stalls a task for minutes, so short-circuit tiny values to 0.
    return (
        f"CASE WHEN {_matches(column, _PLAIN_NUMBER)} THEN {number}"
        f" WHEN {_matches(column, _PLAIN_NUMBER + _EXPONENT)}"
        f" THEN IF(abs(try_cast({text} AS DOUBLE)) < 1e-30, 0, {number}) END"
    )


def _matches(column: str, pattern: str) -> str:
    return rf"{quoted(column)} RLIKE r'^ *{pattern} *\z'"
