from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest

from duebook.functions.measures import percent
from duebook.functions.validity import parse_raw_columns
from duebook.plans.risk.scoring import high_risk_clients, risk_score
from tests import golden
from tests.support import at, make_dataframe, values


def parse_values(spark, raw_values, data_type, allow_time=False):
    df = make_dataframe(
        spark, [{"raw_value": raw} for raw in raw_values], {"raw_value": "string"}
    )
    return dict(parse_raw_columns(df, {"value": data_type}, allow_time).collect())


def test_percent_rounds_half_up(spark):
    cases = {
        (23, 160): "14.38",
        (1, 3): "33.33",
        (1, 20_000): "0.01",
        (10**13, 10**13): "100.00",
    }
    rows = [{"part": part, "whole": whole} for part, whole in [*cases, (0, 0)]]
    df = make_dataframe(spark, rows, {"part": "bigint", "whole": "bigint"})
    result = [row[0] for row in df.select(percent("part", "whole")).collect()]
    assert result == [*map(Decimal, cases.values()), None]


def test_integers_must_be_whole_and_in_range(spark):
    valid = {
        "2": 2,
        "2.0": 2,
        "-0.0": 0,
        "1e3": 1000,
        "2.5E1": 25,
        "32767": 32767,
        "-32768": -32768,
    }
    invalid = [
        "2.5",
        "2.000001",
        "32768",
        "32768.0",
        "1e999",
        "9" * 50,
        "",
        " 2",
        "2\n",
        "true",
        "٢",
        "2f",
    ]
    assert parse_values(spark, [*valid, *invalid], "smallint") == valid | dict.fromkeys(
        invalid
    )


def test_dates_must_be_valid_yyyy_mm_dd(spark):
    invalid = [
        "2023-02-29",
        "2024-03",
        "2024-3-1",
        "20240301",
        "0000-01-01",
        "2024-03-01T10:00",
        "epoch",
    ]
    valid = {"2024-02-29": date(2024, 2, 29)}
    assert parse_values(spark, [*valid, *invalid], "date") == valid | dict.fromkeys(
        invalid
    )


def test_timestamps_allow_time_but_reject_timezone(spark):
    valid = ["2024-03-01", "2024-03-01T10:30", "2024-03-01 23:59:59.999999"]
    invalid = ["2024-03-01T25:00", "2024-03-01T10:30:00Z", "2024-03-01T10:30:00+03:00"]
    expected = {text: at(text) for text in valid} | dict.fromkeys(invalid)
    assert parse_values(spark, expected, "timestamp_ntz", allow_time=True) == expected


def test_risk_scores_for_golden_clients(spark, golden_dir):
    scores_df = risk_score(spark, golden_dir, as_of=golden.AS_OF)
    assert values(scores_df, "client_id", "age", "risk_points") == [
        (1, 33, 22),
        (2, 23, 55),
        (3, 49, 30),
        (4, 63, 32),
    ]


def test_exactly_thirty_points_is_not_high_risk(spark, golden_dir):
    assert values(
        high_risk_clients(spark, golden_dir, as_of=golden.AS_OF), "client_id"
    ) == [2, 4]


def test_integer_parsing_is_stricter_than_lenient_cast(spark):
    valid = {"007": 7, "-0": 0, str(2**63 - 1): 2**63 - 1, str(-(2**63)): -(2**63)}
    invalid = ["+2", "2 ", "\t2", "-", "2L", str(2**63)]
    assert parse_values(spark, [*valid, *invalid], "bigint") == valid | dict.fromkeys(
        invalid
    )
