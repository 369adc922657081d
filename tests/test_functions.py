"""Check text, numeric and date expressions against the equivalent Python results."""

from __future__ import annotations

import random
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import col

from stallwise.functions.days import (
    DayRange,
    truncate_to_hour,
    to_epoch_micros,
    shift_month,
    to_date_key,
)
from stallwise.functions.measures import divide_half_up
from stallwise.functions.text import clean_text, format_percent, format_thousands
from tests.support import values

CLEANING_CASES = {
    "Men's Shoe (Blue), 42": "Mens Shoe Blue 42",
    "( \t'\n\v\f\r, Mug ": "Mug ",
    '5" \\ Lamp': '5" \\ Lamp',
    "\N{NO-BREAK SPACE}（x）’": "\N{NO-BREAK SPACE}（x）’",
    "vf\n tn": "vf\n tn",
    "(),'": "",
    None: None,
}


def test_clean_text_removes_only_ascii_punctuation_and_leading_whitespace(frame):
    names_df = frame([(name,) for name in CLEANING_CASES], "name string")
    assert dict(names_df.select("name", clean_text("name")).collect()) == CLEANING_CASES


def test_number_formatting_matches_python(frame):
    rng = random.Random(3)
    near_ties = [
        (10 * rng.randrange(10 ** rng.randrange(17)) + 5) / 1000 for _ in range(2000)
    ]
    numbers = [
        2.675,
        0.125,
        0.005,
        0.00005,
        1e-9,
        1234567.005,
        2.0**45 + 0.125,
        *near_ties,
    ]
    numbers += [-number / scale for number in numbers for scale in (1, 100)]
    df = frame([(number,) for number in numbers], "x double")
    formatted = df.select(format_thousands("x"), format_percent("x")).collect()
    assert formatted == [(f"{number:,.2f}", f"{number:.2%}") for number in numbers]


def test_formatting_normalizes_negative_zero_and_preserves_null(frame):
    df = frame([(-0.0,), (None,)], "x double").select(
        format_thousands("x"), format_percent("x")
    )
    assert df.collect() == [("0.00", "0.00%"), (None, None)]


def test_divide_half_up_rounds_ties_away_from_zero_at_any_magnitude(frame):
    pairs = [(a, b) for a in [*range(-9, 10), 10**24 + 2] for b in (1, 2, 3, 4)]
    df = frame(pairs, "top decimal(38,0), bottom decimal(38,0)")
    quotients_df = df.withColumn("quotient", divide_half_up(col("top"), col("bottom")))
    expected = [(a, b, (Decimal(a) / b).quantize(1, ROUND_HALF_UP)) for a, b in pairs]
    assert values(quotients_df, "top", "bottom", "quotient") == expected


def test_timestamp_in_session_timezone_dst_gap_is_not_shifted(frame):
    df = frame([("2024-03-10 02:30:00.000001",)], "time timestamp_ntz")
    actual = df.select(
        truncate_to_hour("time"), to_date_key("time"), to_epoch_micros("time")
    ).first()
    assert actual == (datetime(2024, 3, 10, 2), "20240310", 1_710_037_800_000_001)


def test_day_ranges():
    window = DayRange.before(date(2024, 3, 15), 120)
    assert (window.first, window.last, len(window)) == (
        date(2023, 11, 16),
        date(2024, 3, 14),
        120,
    )
    assert [month.month for month in window.months()] == [11, 12, 1, 2, 3]
    assert len(DayRange.month(date(2024, 2, 10))) == 29
    assert shift_month(date(2024, 1, 31), -2) == date(2023, 11, 1)
    with pytest.raises(ValueError, match="after its end"):
        DayRange(date(2024, 3, 2), date(2024, 3, 1))
