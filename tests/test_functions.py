"""Check column expressions against expected values from plain Python."""

from datetime import date
from decimal import Decimal
from fractions import Fraction

from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillsight.functions import dates, numbers, text

AMOUNTS_STRATEGY = st.decimals(-(10**10), 10**10, places=3)


def evaluate_expression(spark, schema, inputs, expression):
    rows = [row if isinstance(row, tuple) else (row,) for row in inputs]
    return [
        row[0]
        for row in spark.createDataFrame(rows, schema).select(expression).collect()
    ]


def assert_expression_results(spark, schema, expression, cases):
    assert evaluate_expression(spark, schema, cases, expression) == list(cases.values())


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(st.tuples(AMOUNTS_STRATEGY, AMOUNTS_STRATEGY), min_size=20, max_size=40)
)
@example(
    [(Decimal(numerator), Decimal(8)) for numerator in (1, 3, -1, -3, 0)]
    + [(Decimal(1), Decimal(0))]
)
@example(
    [
        (Decimal("1250000000.001"), Decimal(10**10)),
        (Decimal("1349999999.999"), Decimal(10**10)),
    ]
)
def test_division_rounds_exact_quotient_half_to_even(spark, pairs):
    actual = evaluate_expression(
        spark,
        "a decimal(28,3), b decimal(28,3)",
        pairs,
        numbers.divide_half_even("a", "b", 2),
    )
    assert actual == [
        round(Fraction(a) / Fraction(b), 2) if b else None for a, b in pairs
    ]


def test_percent_of_returns_null_for_zero_denominator_or_null_input(spark):
    assert_expression_results(
        spark,
        "a int, b int",
        numbers.percent_of("a", "b"),
        {(1, 4): 25.0, (1, 0): None, (None, 4): None},
    )


def test_floor_at_zero_preserves_nulls(spark):
    assert_expression_results(
        spark, "a int", numbers.floor_at_zero("a"), {-3: 0, 2: 2, None: None}
    )


def test_median_of_sorted_arrays(spark):
    arrays = [[], [4], [1, 2], [1, 2, 9], [1, 2, 4, 9]]
    assert evaluate_expression(
        spark, "a array<int>", arrays, numbers.sorted_median("a")
    ) == [None, 4, 1.5, 2, 3]


def test_weeks_start_on_monday(spark):
    cases = {
        date(2021, 1, 3): date(2020, 12, 28),
        date(2021, 1, 4): date(2021, 1, 4),
        None: None,
    }
    assert_expression_results(spark, "d date", dates.period_start("d", "week"), cases)


def test_month_index_counts_calendar_months(spark):
    month_index_expr = dates.month_index("d", F.lit(date(2020, 12, 31)))
    assert_expression_results(
        spark,
        "d date",
        month_index_expr,
        {date(2021, 1, 1): 1, date(2020, 12, 1): 0, date(2022, 2, 28): 14},
    )


def test_clean_item_trims_unicode_whitespace(spark):
    long_inner_whitespace = "x" + " " * 50_000 + "y"
    cases = {
        "\u00a0\t A  B\n\u2003": "A  B",
        "": "",
        " ": "",
        None: "UNKNOWN",
        f"{long_inner_whitespace} ": long_inner_whitespace,
    }
    assert_expression_results(spark, "t string", text.clean_item("t"), cases)


def test_code_stem_strips_at_most_two_trailing_letters(spark):
    cases = {
        "101a": "101",
        "101BL": "101",
        "101": "101",
        "SHIP": "SH",
        "AB": "A",
        "A": "A",
        "12-AB": "12-AB",
    }
    assert_expression_results(spark, "t string", text.code_stem("t"), cases)


def test_base_words_ignore_case_order_and_modifiers(spark):
    cases = {
        "pot tea LARGE Pot": ["POT", "TEA"],
        "S/6": ["6"],
        "RED": [],
        "crème_2, 手作り": ["CRÈME_2", "手作り"],
    }
    assert_expression_results(spark, "t string", text.base_words("t"), cases)


def test_normalises_staging_customer_ids(spark):
    cases = {
        "7": "7",
        "7.0": "7",
        " 7.0 ": "7",
        "7.0.0": "7.0",
        "70": "70",
        ".0": None,
        " ": None,
        None: None,
    }
    assert_expression_results(spark, "t string", text.normalise_customer_id("t"), cases)
