"""Tests for parsing, CSV splitting and rounding. The malformed inputs are synthetic."""

import csv
import itertools
import math
import random
import re
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest

from salesmart.functions import parsing
from salesmart.functions.csv import parse_csv_fields
from salesmart.functions.expressions import literal
from salesmart.functions.folding import fold_text
from salesmart.functions.measures import margin, percent_change
from tests.building import make_df


def evaluate_expression(spark, expression, texts):
    df = make_df(spark, "text string", [(text,) for text in texts])
    return dict(df.selectExpr("text", expression).collect())


@pytest.mark.parametrize(
    ("parse", "readable", "unreadable"),
    [
        (
            parsing.to_integer,
            {" 7 ": 7, "-2": -2, "007": 7, "-2147483648": -(2**31)},
            ["2147483648", "+5", "1.0", "1 2", "5\n", "\t5", "５", "-"],
        ),
        (parsing.to_unsigned_integer, {"0": 0}, ["-0", "-1"]),
        (
            parsing.to_amount,
            {
                "1.005": Decimal("1.01"),
                "-1.005": Decimal("-1.01"),
                "-0.004": 0,
                "12": 12,
            },
            ["9999999999.995", ".5", "5.", "1e3", "1,5", "NaN"],
        ),
        (parsing.to_unsigned_amount, {"2.5": Decimal("2.50")}, ["-0.00"]),
        (
            parsing.to_date,
            {
                "2024-02-29 ": date(2024, 2, 29),
                "0001-01-01": date.min,
                "9999-12-31": date.max,
            },
            ["2021-02-31", "2021-2-3", "2021-02", "0000-01-01", "2021-02-03 04:05"],
        ),
        (
            parsing.to_day_of_timestamp,
            {" 2021-02-03T99": date(2021, 2, 3)},
            ["03/02/2021 04:05"],
        ),
    ],
)
def test_parsers_accept_only_declared_format(spark, parse, readable, unreadable):
    expected = readable | dict.fromkeys([*unreadable, "", "N/A", None])
    assert evaluate_expression(spark, parse("text"), expected) == expected


def test_recognizes_truthy_strings(spark):
    expected = dict.fromkeys(["Y", "1", "true", " Yes "], True)
    expected |= dict.fromkeys(["N", "0", "yep", "", "Y\n", None], False)
    assert evaluate_expression(spark, parsing.is_truthy("text"), expected) == expected


def test_string_literals_escape_quotes_and_backslashes(spark):
    text = "it's a \\' trap\\n"
    assert spark.sql(f"SELECT {literal(text)}").first()[0] == text


def test_csv_parsing_matches_stdlib_for_all_short_lines(spark):
    def reference_split(line):
        unquoted = re.sub(r'(?:^|(?<=,))"(?:[^"]|"")*"(?=,|$)', "", line)
        return (
            next(csv.reader([line]))
            if '"' not in unquoted and unquoted.count(",") == 1
            else None
        )

    lines = [
        "".join(chars)
        for n in range(1, 8)
        for chars in itertools.product('a,"', repeat=n)
    ]
    assert evaluate_expression(spark, parse_csv_fields("text", 2), lines) == {
        line: reference_split(line) for line in lines
    }


def test_long_csv_lines_do_not_overflow_the_stack(spark):
    quoted = '"' + 'x""' * 50_000 + '",é'
    unclosed = '"' + "x" * 200_000
    too_many_fields = "," * 50_000
    assert evaluate_expression(
        spark, parse_csv_fields("text", 2), [quoted, unclosed, too_many_fields]
    ) == {
        quoted: ['x"' * 50_000, "é"],
        unclosed: None,
        too_many_fields: None,
    }


def test_ratios_are_rounded_once_half_away_from_zero(spark):
    rng = random.Random(1)
    cents = [(1, 20_000), (-1, 20_000), (49_999_999, 10**12), (5, 0)]
    cents += [(rng.randint(-(10**9), 10**9), rng.randint(1, 10**9)) for _ in range(200)]
    amounts = [(Decimal(a) / 100, Decimal(b) / 100) for a, b in cents]
    df = make_df(spark, "a decimal(16,2), b decimal(16,2)", amounts)

    def round_ratio(numerator, denominator):
        scaled = Fraction(numerator) / Fraction(denominator) * 10_000
        return (
            Decimal(
                math.floor(abs(scaled) + Fraction(1, 2)) * (1 if scaled > 0 else -1)
            )
            / 10_000
        )

    results = df.selectExpr(
        "a", "b", margin("a", "b"), percent_change("a", "b")
    ).collect()
    for a, b, ratio, pct_change in results:
        assert (ratio, pct_change) == (
            (round_ratio(a, b), round_ratio(a - b, b) * 100) if b else (None, None)
        )


def test_fold_text_normalizes_case_accents_and_unicode_form_but_preserves_distinct_letters(
    spark,
):
    texts = ["Žirin", "ZIRIN", "žirin", "Søby", "Soby", None]
    df = make_df(spark, "text string", [(text,) for text in texts])
    folded = dict(df.select("text", fold_text("text")).collect())
    assert [folded[text] for text in texts] == [
        "zirin",
        "zirin",
        "zirin",
        "søby",
        "soby",
        None,
    ]
