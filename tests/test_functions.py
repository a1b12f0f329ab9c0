"""Tests that validate column expressions against hand-computed values and the Python standard library."""

import csv
import io
import itertools
import math
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, lit, transform, when

from fundtrail.functions import csv_text
from fundtrail.functions.dates import (
    as_date,
    parse_maturity_date,
    utc_date,
    utc_hour,
    weekdays_between,
)
from fundtrail.functions.hashing import fingerprint
from fundtrail.functions.numbers import MISSING_TOKENS, null_if_missing, parse_number
from fundtrail.functions.text import country, lower_ascii, words
from tests.building import day, make_df, hour
from tests.comparing import assert_rows_equal


def evaluate(spark, expression, texts, column="text"):
    return [
        row[0]
        for row in make_df(spark, f"{column} string", [(t,) for t in texts])
        .select(expression)
        .collect()
    ]


def test_parse_number_accepts_decimal_and_scientific_notation(spark):
    cases = {
        "3.": 3.0,
        ".25": 0.25,
        "2E1": 20.0,
        " -1.5e-1 ": -0.15,
        "+007": 7.0,
        "-InFinity": -math.inf,
    }
    assert evaluate(spark, parse_number(col("text")), cases) == list(cases.values())


def test_parse_number_returns_null_for_invalid_input(spark):
    texts = [
        "1,250.00",
        "5%",
        "1d",
        "1f",
        "0x1p3",
        "NAN",
        "-",
        ".",
        "1e",
        "1\n",
        "\t1",
        "1 2",
        None,
    ]
    assert set(
        evaluate(spark, parse_number(col("text")), [*texts, *MISSING_TOKENS])
    ) == {None}


def test_thousands_separators_require_three_digit_groups(spark):
    cases = {
        "1,250.00": 1250.0,
        " -12,345,678 ": -12345678.0,
        "2.5": 2.5,
        "1,5": None,
        "1234,567": None,
    }
    assert evaluate(spark, parse_number(col("text"), thousands=True), cases) == list(
        cases.values()
    )


def test_null_if_missing_requires_exact_token_match(spark):
    non_missing = ["-", " NA", "na", "NONE"]
    assert evaluate(
        spark, null_if_missing(col("text")), ["", "#N/A", *non_missing]
    ) == [None, None, *non_missing]


def test_parse_maturity_date_accepts_only_two_exact_formats(spark):
    valid = {
        "Jan 05, 2030": date(2030, 1, 5),
        "2030-01-05": date(2030, 1, 5),
        "Feb 29, 2032": date(2032, 2, 29),
    }
    invalid = [
        "Feb 30, 2031",
        "JAN 05, 2030",
        "Jan 5, 2030",
        "Foo 05, 2030",
        "2030-1-5",
        "2030-01-05\n",
        None,
    ]
    assert evaluate(spark, parse_maturity_date("text"), valid) == list(valid.values())
    assert set(evaluate(spark, parse_maturity_date("text"), invalid)) == {None}


@pytest.mark.parametrize(
    "text", ["2025-9-1", "20250901", "2025-02-30", "yesterday", ""]
)
def test_as_date_rejects_invalid_strings(text):
    with pytest.raises(ValueError):
        as_date(text)


def test_as_date_accepts_string_date_and_datetime():
    assert (
        as_date("2025-09-01")
        == as_date(day(0))
        == as_date(datetime(2025, 9, 1, 13))
        == day(0)
    )


def test_date_and_hour_truncation_use_utc(spark):
    timestamps_df = make_df(spark, "at timestamp", [(hour(23.9),), (hour(24),)])
    assert_rows_equal(
        timestamps_df.select(utc_date("at"), utc_hour("at")),
        [(day(0), hour(23)), (day(1), hour(24))],
    )


def test_weekdays_between_matches_brute_force_count(spark):
    spans = [
        (start, start + length)
        for start in (*range(7), -30000)
        for length in range(1, 20)
    ]
    spans_df = make_df(spark, "a date, b date", [(day(a), day(b)) for a, b in spans])
    expected = [sum(day(n).weekday() < 5 for n in range(a + 1, b)) for a, b in spans]
    assert [
        row[0]
        for row in spans_df.select(weekdays_between(col("a"), col("b"))).collect()
    ] == expected


def test_text_is_lowercased_tokenized_and_normalized(spark):
    assert evaluate(spark, lower_ascii(col("text")), ["ABC", "CÔTE"]) == ["abc", "cÔte"]
    assert evaluate(spark, words("text"), ["b, côte_7.5% B", "--"]) == [
        ["5", "7", "B", "CÔTE"],
        [],
    ]
    assert evaluate(spark, country(), [" côte ", "-", None], "location") == [
        "CÔTE",
        None,
        None,
    ]


def test_fingerprint_ignores_row_order_but_not_duplicates_or_null_positions(spark):
    x = ("x", None)
    y = ("y", "z")
    swapped = (None, "x")
    groups = [[x, x, y], [y, x, x], [x, y, y], [swapped, x, y]]
    df = make_df(
        spark,
        "n int, a string, b string",
        [(n, *row) for n, rows in enumerate(groups) for row in rows],
    )
    fingerprints = [
        tuple(row[1])
        for row in df.groupBy("n").agg(fingerprint(["a", "b"])).orderBy("n").collect()
    ]
    assert fingerprints[0] == fingerprints[1] and len(set(fingerprints)) == 3


def parse_csv(text):
    def parse_fields(record):
        return transform(csv_text.split_fields(record), csv_text.unquote)

    records = csv_text.split_records(text)
    return when(~csv_text.has_unclosed_quote(records), transform(records, parse_fields))


def test_csv_parsing_matches_stdlib_for_all_short_inputs(spark):
    def parse_with_stdlib(text):
        *records, last = csv.reader(io.StringIO(f"{text}\nend", newline=""))
        return [record for record in records if record] if last == ["end"] else None

    texts = [
        "".join(chars)
        for size in range(7)
        for chars in itertools.product('a",\r\n', repeat=size)
    ]
    assert evaluate(spark, parse_csv("text"), texts) == [
        parse_with_stdlib(text) for text in texts
    ]


def test_csv_parsing_skips_bom_and_blank_lines(spark):
    text = '\N{BYTE ORDER MARK}"a"\n \t\r\n\N{NO-BREAK SPACE}\n" "\n b \n  '
    assert evaluate(spark, parse_csv("text"), [text]) == [
        [["a"], ["\N{NO-BREAK SPACE}"], [" "], [" b "]]
    ]


def test_long_fields_and_records_do_not_cause_stack_overflow(spark):
    texts = ['"' + 'a""' * 100_000 + '"', "," * 100_000, "\n" * 100_000 + "a"]
    assert evaluate(spark, parse_csv("text"), texts) == [
        [['a"' * 100_000]],
        [[""] * 100_001],
        [["a"]],
    ]


def test_quoted_commas_do_not_count_as_extra_fields(spark):
    has_extra_fields = csv_text.has_more_fields_than(col("text"), lit(2))
    assert evaluate(spark, has_extra_fields, ["a", '"a,b",c', "a,b,", 'a"b,c"d,e']) == [
        False,
        False,
        True,
        True,
    ]
