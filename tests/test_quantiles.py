import math

import numpy as np
import pandas as pd
import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from tallyfit.operators import quantiles
from tallyfit.operators.cleaner import Cleaner
from tallyfit.operators.quantiles import (
    approx_group_medians,
    exact_quantiles,
    discrete_quantiles,
)
from tallyfit.sources.local import local_table

PROBABILITIES = (0, 0.1, 0.25, 0.5, 0.75, 0.999, 1)


@pytest.fixture(scope="module")
def hard_columns():
    rng, n = np.random.default_rng(0), 60_000
    return pd.DataFrame(
        {
            "normal": rng.normal(size=n),
            "long tail": rng.standard_cauchy(n) ** 5,
            "one.third.tied": np.where(rng.random(n) < 1 / 3, 0.5, rng.random(n)),
            "neighbouring doubles": 1e9 + rng.integers(0, n, n) * np.spacing(1e9),
            "nested clusters": 1 + 10.0 ** -rng.integers(3, 15, n) * rng.random(n),
        }
    )


@pytest.fixture(scope="module")
def hard_table(spark, hard_columns):
    return local_table(
        spark, hard_columns, ", ".join(f"`{name}` double" for name in hard_columns)
    ).repartition(5)


def test_exact_quantiles_match_numpy_in_bounded_passes(
    hard_table, hard_columns, monkeypatch
):
    count_calls, original_count = [], quantiles._count
    monkeypatch.setattr(
        quantiles,
        "_count",
        lambda *args: count_calls.append(args) or original_count(*args),
    )
    for name, result in exact_quantiles(
        hard_table, list(hard_columns), PROBABILITIES
    ).items():
        assert result.n_values == len(hard_columns)
        assert result.values == pytest.approx(
            np.quantile(hard_columns[name], PROBABILITIES), rel=1e-14, abs=0
        )
    assert len(count_calls) <= 5


def test_inlier_median_and_quartiles_share_passes(
    hard_table, hard_columns, monkeypatch
):
    count_calls, original_count = [], quantiles._count
    monkeypatch.setattr(
        quantiles,
        "_count",
        lambda *args: count_calls.append(args) or original_count(*args),
    )
    cleaner = Cleaner.fit(hard_table, hard_table.columns)
    for name, (lower, upper) in cleaner.fences.items():
        inliers = np.sort(
            [
                value
                for value in hard_columns[name]
                if lower - 1e-9 <= value <= upper + 1e-9
            ]
        )
        assert cleaner.fills[name] == inliers[(len(inliers) - 1) // 2]
    assert len(cleaner.fences) == len(hard_table.columns) and len(count_calls) <= 6


def test_discrete_quantiles_match_numpy_lower_method(hard_table, hard_columns):
    for name, result in discrete_quantiles(
        hard_table, list(hard_columns), PROBABILITIES
    ).items():
        assert (
            list(result.values)
            == np.quantile(hard_columns[name], PROBABILITIES, method="lower").tolist()
        )


def test_approximate_quantiles_are_within_relative_error(hard_table, hard_columns):
    for name, result in discrete_quantiles(
        hard_table, list(hard_columns), PROBABILITIES, relative_error=0.01
    ).items():
        sorted_values = np.sort(hard_columns[name])
        for probability, value in zip(PROBABILITIES, result.values):
            rank_errors = np.flatnonzero(sorted_values == value) - math.floor(
                probability * (len(sorted_values) - 1)
            )
            assert np.abs(rank_errors).min() <= 0.01 * len(sorted_values)


@given(st.lists(st.none() | st.floats(allow_infinity=False), max_size=40))
@example([5e-324, 1e-323, 1.5e-323, -0.0, 0.0, -1.7e308, 1.7e308])
@example([None, math.nan])
@example([-math.inf, 1.0, math.inf, math.inf])
def test_discrete_quantiles_handle_arbitrary_doubles(spark, values):
    df = spark.createDataFrame([(value,) for value in values], "x double")
    ordered = sorted(
        value for value in values if value is not None and not math.isnan(value)
    )
    expected = tuple(
        ordered[math.floor(p * (len(ordered) - 1))] if ordered else None
        for p in PROBABILITIES
    )
    assert discrete_quantiles(df, ["x"], PROBABILITIES) == {
        "x": (len(ordered), expected)
    }


def test_interpolated_and_discrete_medians_differ_for_even_row_count(spark):
    df = local_table(spark, [(1,), (2,), (4,), (4,)], "x int")
    assert exact_quantiles(df, ["x"], [0.5])["x"].values == (3,)
    assert discrete_quantiles(df, ["x"], [0.5])["x"].values == (2,)


def test_rejects_out_of_range_probabilities(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        exact_quantiles(spark.range(3), ["id"], [50])


def test_group_medians_are_within_error_bound_with_skewed_keys(spark):
    df = spark.range(900_000, numPartitions=11).selectExpr(
        "if(id % 3 = 0, -1, id % 7) AS k", "sin(id) AS x"
    )
    groups = df.toArrow().to_pandas().groupby("k").x
    for key, n_values, median in approx_group_medians(df, ["k"], "x").collect():
        assert n_values == len(groups.get_group(key))
        assert (
            abs((groups.get_group(key) <= median).sum() - n_values / 2)
            <= 1e-4 * n_values + 1
        )
