"""Tests for column expressions, using explicit cases and Python's parsers as a reference."""

import csv
import io
import random
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, isnotnull, transform

from breachlens.functions.csv_text import csv_cells, split_csv_records
from breachlens.functions.dates import (
    lenient_date,
    lenient_timestamp,
    utc_day,
    utc_hour,
)
from breachlens.functions.numbers import lenient_count
from breachlens.functions.risk import is_mega_breach, is_ransomware, is_yes
from breachlens.functions.text import has_text, letters_and_digits, slug
from breachlens.sources.json_documents import parse_json_document
from tests.support import at, create_df, to_sorted_tuples


@pytest.fixture
def check(spark):
    def assert_outputs(column_fn, expected: dict, input_type: str = "string") -> None:
        df = create_df(spark, {"value": input_type}, [(value,) for value in expected])
        assert (
            dict(to_sorted_tuples(df.select("value", column_fn(col("value")))))
            == expected
        )

    return assert_outputs


def test_lenient_date_parses_only_iso_and_us_formats(check):
    expected_date = date(2024, 1, 5)
    valid = ["2024-01-05", "1/5/2024", "01/05/2024", "  2024-01-05 "]
    valid += ["2024-01-05T23:30:00-05:00", "1/5/2024 8:00"]
    invalid = [
        "2024-1-5",
        "05.01.2024",
        "1/5/24",
        "2023-02-29",
        "0000-01-05",
        "2024-01-05\n",
    ]
    invalid += ["\t2024-01-05", "20240105", "pending", "", None]
    check(lenient_date, dict.fromkeys(valid, expected_date) | dict.fromkeys(invalid))


def test_lenient_date_accepts_custom_formats(check):
    expected = {"05.01.2024": date(2024, 1, 5), "05x01x2024": None, "2024-01-05": None}
    check(lambda text: lenient_date(text, ["dd.MM.yyyy"]), expected)


def test_lenient_timestamp_defaults_to_utc_without_offset(check):
    expected = {
        "2024-01-02T08:00:00.123": at("2024-01-02T08:00:00.123"),
        "2024-01-02T08:00:00Z": at("2024-01-02T08:00"),
        "2024-01-02T08:00:00.000+05:30": at("2024-01-02T02:30"),
        "2024-01-02T23:00-0200": at("2024-01-03T01:00"),
        "2024-01-02": at("2024-01-02"),
    }
    check(
        lenient_timestamp,
        expected | dict.fromkeys(["2024-01-02T25:00:00", "2024", "now", None]),
    )


def test_utc_truncation_handles_pre_epoch_timestamps(check):
    pre_epoch = at("1969-12-31T23:59:59.999999")
    check(
        utc_day,
        {pre_epoch: date(1969, 12, 31), at("2024-03-01"): date(2024, 3, 1)},
        "timestamp",
    )
    check(utc_hour, {pre_epoch: at("1969-12-31T23:00"), None: None}, "timestamp")


def test_lenient_count_truncates_toward_zero_or_returns_null(check):
    expected = {
        " 500 ": 500,
        "12.9": 12,
        "-12.9": -12,
        "1.20e+06": 1_200_000,
        "0.99999999999999999999": 0,
        "9007199254740993.5": 9_007_199_254_740_993,
        "9223372036854775807.9": 2**63 - 1,
        "-9223372036854775808": -(2**63),
        "0e99999999999999999999": 0,
        "7e-99999999999999999999": 0,
    }
    invalid = [
        "9223372036854775808",
        "1e19",
        "1e99999999999",
        "1,200",
        "12d",
        "NaN",
        "5\n",
        ".",
    ]
    check(lenient_count, expected | dict.fromkeys([*invalid, "", None]))


def test_lenient_count_matches_decimal_arithmetic(check):
    rng = random.Random(1)

    def draw_digits() -> str:
        return "".join(rng.choices("0012349", k=rng.randint(1, 22)))

    inputs = [
        f"{rng.choice('+-0')}{draw_digits()}.{draw_digits()}e{rng.randint(-25, 25)}"
        for _ in range(999)
    ]
    exact = {text: int(Decimal(text)) for text in inputs}
    check(
        lenient_count,
        {text: n if -(2**63) <= n < 2**63 else None for text, n in exact.items()},
    )


def test_name_normalization_and_blank_detection(check):
    name = '\t Bay\u00a0 "West",\u2003Inc. É1\n'
    check(slug, {name: 'bay-"west",-inc.-é1', " \u00a0": "", None: None})
    check(letters_and_digits, {name: "baywestincé1", "½ ...": "", None: None})
    check(has_text, {name: True, " \u00a0\t": False, "": False, None: False})


def test_flags_are_never_null(check):
    check(is_ransomware, {"non-RANSOM fraud": True, "Theft": False, None: False})
    check(is_mega_breach, {1_000_000: True, 999_999: False, None: False}, "bigint")
    check(is_yes, {"TRUE": True, "1": True, " yes": False, "Known": False, None: False})
    check(lambda value: is_yes(value, ["known"]), {"Known": True, "Unknown": False})


def test_csv_parsing_round_trips_csv_writer_output(check):
    rng = random.Random(2)

    def draw_cell() -> str:
        return "".join(
            rng.choices(['"', ",", "\n", "\r\n", "\\", " ", "a"], k=rng.randint(0, 4))
        )

    expected = {}
    for _ in range(300):
        records = [
            [draw_cell() for _ in range(rng.randint(1, 4))]
            for _ in range(rng.randint(0, 5))
        ]
        buffer = io.StringIO()
        csv.writer(
            buffer, lineterminator=rng.choice(["\n", "\r\n", "\r\n\n"])
        ).writerows(records)
        expected[rng.choice(["", "\ufeff"]) + buffer.getvalue()] = records
    check(lambda text: transform(split_csv_records(text), csv_cells), expected)


def test_csv_parsing_handles_large_cells_and_records(check):
    expected = {
        '"' + 'a""\n' * 200_000 + '",b': [['a"\n' * 200_000, "b"]],
        '"x",' * 100_000: [["x"] * 100_000 + [""]],
    }
    check(lambda text: transform(split_csv_records(text), csv_cells), expected)


def test_parse_json_document_requires_single_valid_object(spark):
    # Intentionally invalid documents.
    invalid = [
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1}}',
        '{"a": 1}{}',
        '{"a": 1},{}',
        '[{"a": 1}]',
    ]
    invalid += [
        "{'a': 1}",
        '{"a": 1,}',
        '{"b": NaN}',
        '{"b": "\n"}',
        '{"a": 1}]}',
        "null",
        "",
    ]
    expected = {' {"a": 1, "b": [{}]}\n': (True, 1), '{"A": 1}': (True, None)}
    expected |= dict.fromkeys([*invalid, None], (False, None))
    raw_df = create_df(
        spark, {"text": "string", "body": "string"}, [(text, text) for text in expected]
    )
    parsed_df = parse_json_document(raw_df, "body", "a: int")
    result_df = parsed_df.select("text", isnotnull("document"), "document.a")
    assert {
        text: tuple(rest) for text, *rest in to_sorted_tuples(result_df)
    } == expected
