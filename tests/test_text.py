"""Tests for parsing raw strings into typed values. The malformed inputs are synthetic."""

from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from claimforge.functions.columns import sql_literal
from claimforge.functions.text import (
    as_code,
    as_date,
    as_money,
    as_number,
    as_text,
    as_whole_number,
    is_present,
)
from claimforge.session import session_config
from tests.tables import MISSING_VALUES, make_string_table

INVALID_NUMBERS = (
    "$5",
    "1,200",
    "NaN",
    "Infinity",
    "5d",
    "0x1F",
    ".",
    "-",
    "1e",
    "12..5",
    "\t5",
    "5\n",
    "٣",
    "- 5",
)
INVALID_DATES = (
    *(
        "31-Feb-2020",
        "29-Feb-2019",
        "00-Jan-2020",
        "5-Foo-2020",
        "5-January-2020",
        "005-Jan-2020",
        "12-Mar-19",
    ),
    *(
        "01-Jan-0000",
        "0000-01-01",
        "2020-1-5",
        "2020-13-01",
        "2020",
        "20200105",
        "2020-01-05T00",
        "2020-01-05\n",
    ),
)

CASES = {
    as_text: {" a ": " a ", "na": "na", "null": "null", "\t": "\t", "007": "007"},
    as_code: {" q65  ": "q65", "07": "07", "\tA": "\tA"},
    as_date: {
        "05-Jan-2020": date(2020, 1, 5),
        " 5-dEC-2020 ": date(2020, 12, 5),
        "2020-02-29": date(2020, 2, 29),
        "01-Jan-0001": date.min,
        "31-Dec-9999": date.max,
        "10-Oct-1582": date(1582, 10, 10),
        "30-Dec-2011": date(2011, 12, 30),
        **dict.fromkeys(INVALID_DATES),
    },
    as_money: {
        "5.": Decimal(5),
        " +.5 ": Decimal("0.5"),
        "5E3": Decimal(5000),
        "1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        "-0.004": Decimal(0),
        "0e99": Decimal(0),
        "1e-99999999": Decimal(0),
        "9999999999999999.99": Decimal("9999999999999999.99"),
        **dict.fromkeys(
            (*INVALID_NUMBERS, "9999999999999999.995", "1e16", "1e99999999999")
        ),
    },
    as_whole_number: {
        " 007 ": 7,
        "3.0": 3,
        "3.99": 3,
        "-3.99": -3,
        "25e-1": 2,
        "2147483647": 2147483647,
        **dict.fromkeys((*INVALID_NUMBERS, "2147483648", "-2147483649.0", "1e10")),
    },
    as_number: {
        "2.5": 2.5,
        " -.5e1 ": -5.0,
        "1e-999": 0.0,
        **dict.fromkeys((*INVALID_NUMBERS, "1e999")),
    },
}

SESSION_CONFIGS = {
    "default": {},
    "lenient": {
        "spark.sql.ansi.enabled": "false",
        "spark.sql.legacy.timeParserPolicy": "LEGACY",
        "spark.sql.session.timeZone": "Pacific/Apia",
    },
}


def read(spark, reader, texts) -> dict:
    column = "odd. `name`"
    df = spark.createDataFrame(
        make_string_table(({"text": text} for text in texts), ["text"])
    ).toDF(column)
    return dict(df.selectExpr("*", reader(column)).collect())


@pytest.mark.parametrize("session", SESSION_CONFIGS)
@pytest.mark.parametrize("reader", CASES, ids=lambda reader: reader.__name__)
def test_parses_valid_values_and_returns_null_otherwise(spark, reader, session):
    expected = CASES[reader] | dict.fromkeys(MISSING_VALUES)
    with session_config(spark, SESSION_CONFIGS[session]):
        assert read(spark, reader, expected) == expected


def test_is_present_never_returns_null(spark):
    expected = dict.fromkeys(MISSING_VALUES, False) | {"na": True, "0": True}
    assert read(spark, is_present, expected) == expected


def test_parses_every_leap_year_date_in_both_formats(spark):
    days = [date(2020, 1, 1) + timedelta(offset) for offset in range(366)]
    expected = {
        text: day
        for day in days
        for text in (day.isoformat(), f"{day:%d-%b-%Y}", f"{day.day}-{day:%b-%Y}")
    }
    assert read(spark, as_date, expected) == expected


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.decimals(-(10**12), 10**12, places=4), min_size=50, max_size=100))
def test_as_money_rounds_to_cents_half_away_from_zero(spark, amounts):
    expected = {
        str(amount): amount.quantize(Decimal("0.01"), ROUND_HALF_UP)
        for amount in amounts
    }
    assert read(spark, as_money, expected) == expected


@pytest.mark.parametrize("text", ["it's", "back\\slash\\", "100%", "${env:HOME}"])
def test_sql_literal_preserves_special_characters(spark, text):
    assert spark.range(1).selectExpr(sql_literal(text)).first()[0] == text
