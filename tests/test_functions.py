"""Tests for column expressions: casts, metrics, dates and name normalisation."""

from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    VariantType,
)

from squadlake import session
from squadlake.functions import dates, metrics, variants
from squadlake.functions.casts import lenient_cast
from squadlake.functions.text import normalise_name
from tests.support.builders import create_df
from tests.support.comparing import records, to_sorted_tuples

pytestmark = pytest.mark.usefixtures("either_ansi_mode")
VALUE_COLUMN = "value"


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def either_ansi_mode(spark, request):
    with session.overridden(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


def assert_expression_results(spark, expression, data_type: str, cases: dict) -> None:
    input_df = create_df(
        spark, [(value,) for value in cases], f"{VALUE_COLUMN} {data_type}"
    )
    results = records(input_df.select(VALUE_COLUMN, expression.alias("result")))
    assert {row[VALUE_COLUMN]: row["result"] for row in results} == cases


def test_lenient_cast_variant_to_integer(spark):
    cases = {
        **{
            "7": 7,
            '"7"': 7,
            '" 7 "': 7,
            '"+7"': 7,
            "12.7": 12,
            '"12.7"': 12,
            '"-3.9"': -3,
        },
        **{
            "1e2": 100,
            "2147483647.9": 2147483647,
            "2147483648": None,
            '"2147483648"': None,
        },
        **dict.fromkeys(
            ['"1e2"', '"\\t7"', '"n/a"', '""', "false", "null", "[2]", "{}", None]
        ),
    }
    cast = lenient_cast(F.parse_json(VALUE_COLUMN), VariantType(), IntegerType())
    assert_expression_results(spark, cast, "string", cases)


def test_lenient_integer_preserves_long_precision(spark):
    cases = {
        "9007199254740993": 2**53 + 1,
        '"9007199254740993.5"': 2**53 + 1,
        str(2**63): None,
    }
    assert_expression_results(
        spark, variants.lenient_integer(F.parse_json(VALUE_COLUMN)), "string", cases
    )


def test_lenient_cast_variant_to_double(spark):
    cases = {
        "4": 4.0,
        '" 3.5"': 3.5,
        "2e7": 2e7,
        '"€4m"': None,
        '"NaN"': None,
        "true": None,
    }
    cast = lenient_cast(F.parse_json(VALUE_COLUMN), VariantType(), DoubleType())
    assert_expression_results(spark, cast, "string", {**cases, f'"{"9" * 400}"': None})


@pytest.mark.parametrize(
    ("source", "cases"),
    [
        (StringType(), {"12.7": 12, "abc": None, None: None}),
        (DoubleType(), {-2.9: -2, 3e10: None}),
        (LongType(), {5: 5, 2**31: None}),
        (BooleanType(), {True: None}),
    ],
)
def test_lenient_cast_applies_same_rules_to_typed_columns(spark, source, cases):
    cast = lenient_cast(F.col(VALUE_COLUMN), source, IntegerType())
    assert_expression_results(spark, cast, source.simpleString(), cases)


def test_json_types(spark):
    cases = {
        "{}": "object",
        "[]": "array",
        '"7"': "string",
        "7.5": "number",
        "false": "boolean",
    }
    expression = variants.json_type(F.parse_json(VALUE_COLUMN))
    assert_expression_results(
        spark, expression, "string", {**cases, "null": "null", None: None}
    )


def test_per_game_rounds_exact_quotient_half_up(spark):
    goal_counts = [*range(-45, 46), 2**31 - 1, -(2**31)]
    appearance_counts = [*range(41), 200, 2**31 - 1]
    stats_df = create_df(
        spark,
        [(n, d) for n in goal_counts for d in appearance_counts],
        "goals int, appearances int",
    )
    for goals, appearances, rate in to_sorted_tuples(
        stats_df.withColumn("rate", metrics.per_game("goals"))
    ):
        expected = (Decimal(goals) / (appearances or 1)).quantize(
            Decimal("0.01"), ROUND_HALF_UP
        )
        assert rate == float(expected), (goals, appearances)


def test_score_is_null_for_null_assists_and_on_overflow(spark):
    stats_df = create_df(
        spark, [(1, None), (4, -6), (2**31 - 1, 1)], "goals int, assists int"
    )
    scored_df = stats_df.withColumn("score", metrics.performance_score())
    assert to_sorted_tuples(scored_df, "goals", "score") == [
        (1, None),
        (4, -2),
        (2**31 - 1, None),
    ]


def test_tier_bounds_are_inclusive(spark):
    cases = {
        **dict.fromkeys([-1.0, 0.0, 9_999_999.0], "Rotation"),
        **dict.fromkeys([1e7, 49_999_999.0], "Standard"),
        **dict.fromkeys([5e7, 99_999_999.0], "Haut Niveau"),
        1e8: "Classe Mondiale",
    }
    assert_expression_results(spark, metrics.market_tier(VALUE_COLUMN), "double", cases)


def test_season_and_month_boundaries_are_midnight_utc(spark):
    june_end = datetime(2024, 6, 30, 23, 59, 59, 999999, UTC)
    july_start = datetime(2024, 7, 1, tzinfo=UTC)
    assert_expression_results(
        spark,
        dates.season(VALUE_COLUMN),
        "timestamp",
        {june_end: 2023, july_start: 2024},
    )
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 5, UTC)
    months = {
        june_end: date(2024, 6, 1),
        july_start: date(2024, 7, 1),
        before_epoch: date(1969, 12, 1),
    }
    assert_expression_results(spark, dates.utc_month(VALUE_COLUMN), "timestamp", months)


def test_iso_timestamp_round_trip(spark):
    format_cases = {
        datetime(2024, 3, 5, 6, 7, 8, 120000, UTC): "2024-03-05T06:07:08.120000Z",
        datetime(2024, 9, 29, 3, 0, 0, 0, UTC): "2024-09-29T03:00:00Z",
    }
    assert_expression_results(
        spark, dates.format_iso_timestamp(VALUE_COLUMN), "timestamp", format_cases
    )
    invalid_cases = dict.fromkeys(
        ["2024-02-30T00:00:00Z", "2024-03-05 06:07:08", "5 March", None]
    )
    parse_cases = {text: timestamp for timestamp, text in format_cases.items()}
    assert_expression_results(
        spark,
        dates.parse_iso_timestamp(F.col(VALUE_COLUMN)),
        "string",
        {**parse_cases, **invalid_cases},
    )


def test_normalise_name_ignores_accents_case_and_whitespace(spark):
    cases = {
        " Zoë  ÄRT ": "zoe art",
        "Zoe\u0308 art": "zoe art",
        "ЙОН Ø": "ион ø",
        "  ": "",
    }
    assert_expression_results(
        spark, normalise_name(VALUE_COLUMN), "string", {**cases, None: None}
    )
