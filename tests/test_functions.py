import math
from datetime import date
from decimal import Decimal

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tallyfit.functions.dates import (
    DAY_FIRST_FORMAT,
    MONTH_FIRST_FORMAT,
    epoch_seconds,
    parse_date,
)
from tallyfit.functions.distributions import chi_square_p_value, f_p_value, t_p_value
from tallyfit.functions.numbers import real_sqrt, to_int32, weighted_sum, yes_if_above
from tallyfit.functions.text import substring_between, plain_decimal


@pytest.fixture(scope="module")
def evaluate(spark):
    def evaluate_function(function, values, data_type):
        df = spark.createDataFrame([(value,) for value in values], f"x {data_type}")
        return [row[0] for row in df.select(function(col("x"))).collect()]

    return evaluate_function


@pytest.fixture(scope="module")
def check(evaluate):
    def assert_cases(function, cases, data_type):
        assert dict(zip(cases, evaluate(function, cases, data_type))) == cases

    return assert_cases


def test_parse_date_accepts_only_valid_dates_in_exact_format(check):
    valid = {
        "29-02-2024": date(2024, 2, 29),
        "30-12-2011": date(2011, 12, 30),
        "01-01-0001": date(1, 1, 1),
    }
    invalid = [
        None,
        "",
        "29-02-1900",
        "31-04-2020",
        "1-02-2020",
        "01-02-2020\n",
        "01-01-0000",
        "2020-01-02",
        "01.02.2020",
    ]
    check(
        lambda text: parse_date(text, DAY_FIRST_FORMAT),
        valid | dict.fromkeys(invalid),
        "string",
    )


def test_epoch_seconds_ignores_session_timezone_and_does_not_overflow(check):
    cases = {"01/02/1970": 86_400, "12/31/1969": -86_400, "12/31/9999": 253_402_214_400}
    check(
        lambda text: epoch_seconds(parse_date(text, MONTH_FIRST_FORMAT)),
        cases,
        "string",
    )


@pytest.mark.parametrize("layout", ["d-M-yyyy", "dd-MMM-yyyy", "yyyy-MM"])
def test_rejects_unsupported_date_formats(spark, layout):
    with pytest.raises(ValueError, match="once each"):
        parse_date(col("x"), layout)


def test_to_int32_returns_null_on_overflow_or_invalid_input(check):
    valid = {"2147483647": 2**31 - 1, "-2147483648": -(2**31), "+007": 7}
    check(
        to_int32,
        valid | dict.fromkeys(["2147483648", "9" * 30, "1.5", "", "x", None]),
        "string",
    )


@given(
    st.lists(
        st.floats(allow_nan=False, allow_infinity=False, allow_subnormal=False),
        min_size=20,
        max_size=60,
    )
)
@example(
    [
        0.0,
        -0.0,
        99.0,
        0.001,
        0.00099,
        1e7,
        12345678.0,
        -1.5e-7,
        2e23,
        1e300,
        123456789.125,
    ]
)
def test_plain_decimal_uses_shortest_form_without_exponent(evaluate, numbers):
    for number, formatted in zip(numbers, evaluate(plain_decimal, numbers, "double")):
        assert float(formatted) == number and "E" not in formatted
        shortest = Decimal(repr(number))
        if len(shortest.normalize().as_tuple().digits) <= 15:
            assert (
                formatted in (f"{shortest:f}", f"{shortest:f}.0") and "." in formatted
            )


def test_substring_between_bounds_are_inclusive(check):
    check(
        lambda text: substring_between(text, 2, 4),
        {"abcdef": "bcd", "ab": "b", None: None},
        "string",
    )


def test_yes_if_above_is_strict_and_maps_missing_values_to_no(evaluate):
    assert evaluate(
        lambda x: yes_if_above(x, 20), [20.1, 20.0, None, math.nan], "double"
    ) == ["Yes", "No", "No", "No"]


def test_real_sqrt(check):
    check(real_sqrt, {4.0: 2.0, 0.0: 0.0, -1.0: None}, "double")


def test_weighted_sum_preserves_precision_and_escapes_column_names(spark):
    df = spark.createDataFrame([(3, 0.1)], "`a.b` int, `c ``d` double")
    total = df.select(
        weighted_sum({"a.b": 1 / 3, "c `d": -1e-20}, offset=-1e5)
    ).first()[0]
    assert total == -1e5 + 1 / 3 * 3 + -1e-20 * 0.1


def test_p_values_match_statistical_tables(spark):
    p_values_df = spark.range(1).select(
        t_p_value(lit(-2.228138851986), lit(10)),
        t_p_value(lit(1.959963984540), lit(10**12)),
        chi_square_p_value(lit(3.841458820694), lit(1)),
        chi_square_p_value(lit(124.342113404004), lit(100)),
        f_p_value(lit(3.325834530413), lit(5), lit(10)),
    )
    assert list(p_values_df.first()) == pytest.approx([0.05] * 5, abs=1e-7)


def test_f_p_value_is_accurate_across_degrees_of_freedom(evaluate):
    dofs = [10.0**power for power in range(1, 16)]
    # With two numerator degrees of freedom, the F survival function has a closed form.
    expected = [math.exp(-dof / 2 * math.log1p(6 / dof)) for dof in dofs]
    p_values = evaluate(lambda dof: f_p_value(lit(3.0), lit(2), dof), dofs, "double")
    assert p_values == pytest.approx(expected, abs=1e-9)


def test_p_values_for_extreme_and_null_statistics(check):
    check(lambda t: t_p_value(t, lit(5000)), {0.0: 1.0, 1e6: 0.0, None: None}, "double")
    check(
        lambda x: chi_square_p_value(x, lit(3)),
        {0.0: 1.0, 1e9: 0.0, None: None},
        "double",
    )
