"""Tests that compare column expressions with plain Python reference results."""

import datetime as dt
import hashlib
import json
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from paddock.functions import parsing
from paddock.functions.labels import band, decode, flag_label
from paddock.functions.times import (
    tokyo_to_instant,
    to_utc_date,
    format_local_timestamp,
)
from paddock.session import create_small_df
from tests.made_up import MALFORMED_VALUES, at


def evaluate(spark, column, values, data_type="string"):
    df = create_small_df(spark, [(value,) for value in values], f"x {data_type}")
    return df.select(column.alias("y")).toArrow()["y"].to_pylist()


def reference_parse_integer(text):
    digits = (text or "").strip(" ")
    return (
        int(digits)
        if re.fullmatch("[+-]?[0-9]+", digits) and -(2**63) <= int(digits) < 2**63
        else None
    )


def reference_parse_decimal(text):
    digits = (text or "").strip(" ")
    try:
        return float(digits) if set(digits) <= set("+-.0123456789") else None
    except ValueError:
        return None


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(st.text("0123456789+-. \t\neFd１", max_size=5), min_size=100, max_size=200)
)
def test_numeric_parsers_accept_only_plain_ascii_numbers(spark, generated_texts):
    texts = [
        *generated_texts,
        *MALFORMED_VALUES,
        str(2**63 - 1),
        str(2**63),
        str(-(2**63)),
        "Infinity",
        "0x10",
    ]
    assert evaluate(spark, parsing.integer("x"), texts) == [
        reference_parse_integer(text) for text in texts
    ]
    assert evaluate(spark, parsing.decimal("x"), texts) == [
        reference_parse_decimal(text) for text in texts
    ]


@pytest.mark.parametrize(
    "reader, cases",
    [
        (parsing.tenths, {"570": 57.0, "0035": 3.5, "-4": -0.4, "": None}),
        (parsing.embedded_integer, {"2回": 2, "52.0": 520, "２回": None, "": None}),
        (
            parsing.embedded_decimal,
            {"52.0*": 52.0, "-12.1F": 12.1, "--.-": None, "1.2.3": None},
        ),
        (
            parsing.race_time_tenths,
            {"1345": 945, "0589": 589, "0000": None, "589": None, "1345\n": None},
        ),
        (parsing.trim_white_space, {"　山 田\t": "山 田", " ": "", None: None}),
        (
            parsing.date,
            {
                "20240229": dt.date(2024, 2, 29),
                "20230229": None,
                "2024017": None,
                " 20240107": None,
            },
        ),
        (
            parsing.date,
            {"00010101": dt.date(1, 1, 1), "00000101": None, "２０２４0107": None},
        ),
        (flag_label, {"1": "はい", "01": "いいえ", None: "いいえ"}),
    ],
)
def test_string_parsers(spark, reader, cases):
    assert evaluate(spark, reader("x"), list(cases)) == list(cases.values())


def test_parse_local_timestamp_accepts_times_in_session_time_zone_dst_gap(spark):
    cases = {
        "2:30": (2, 30),
        "0950": (9, 50),
        "23:59": (23, 59),
        "24:00": None,
        "9:60": None,
        "50": None,
    }
    expected = [time and dt.datetime(2021, 3, 14, *time) for time in cases.values()]
    assert (
        evaluate(spark, parsing.parse_local_timestamp("'20210314'", "x"), list(cases))
        == expected
    )


def test_tokyo_time_conversions_ignore_session_time_zone(spark):
    instant = at("2021-03-14T02:30+09:00")
    assert evaluate(
        spark, format_local_timestamp(col("x")), [instant], "timestamp"
    ) == ["2021-03-14 02:30:00"]
    assert evaluate(spark, to_utc_date("x"), [instant], "timestamp") == [
        dt.date(2021, 3, 13)
    ]
    assert evaluate(
        spark,
        tokyo_to_instant(parsing.parse_local_timestamp("x", "'2:30'")),
        ["20210314"],
    ) == [instant]


def test_decode_escapes_literals_and_optionally_keeps_unmapped_codes(spark):
    labels = {"a'": "it's", "\\": "back\\slash"}
    values = ["a'", "\\", "b", None]
    assert evaluate(spark, decode("x", labels), values) == [
        "it's",
        "back\\slash",
        None,
        None,
    ]
    assert evaluate(spark, decode("x", labels, keep_unlisted=True), values) == [
        "it's",
        "back\\slash",
        "b",
        None,
    ]


def test_band_lower_bounds_are_inclusive(spark):
    band_column = band(col("x"), {10: "low", 20: "high"})
    assert evaluate(spark, band_column, [9, 10, 19, 20, None], "bigint") == [
        None,
        "low",
        "low",
        "high",
        None,
    ]
