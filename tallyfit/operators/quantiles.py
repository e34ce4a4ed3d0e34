"""Exact and approximate quantiles over a DataFrame, without sorting or shuffling its rows.

The first pass builds a log-scale histogram of each column to locate the bucket containing each target rank. Each
later pass splits only those buckets into thousands of narrower ones, until the rank falls on a bucket boundary or
in a bucket of equal values. Typical data takes two passes, and arbitrary doubles take at most about five.
Tasks emit only bucket aggregates, whose number does not depend on the row count.

Values are compared as doubles, so integers beyond 2**53 lose precision.
"""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Callable, Sequence
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple, TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    floor,
    isnan,
    lit,
    log,
    percentile_approx,
    signum,
)

from tallyfit.functions.columns import lookup_by_index, nan_as_null, quoted
from tallyfit.operators.reshape import unpivot_cells

DEFAULT_RELATIVE_ERROR = 1e-4

# Doubles span fewer than 1,500 powers of e per sign, so a column produces at most 200,000 buckets.
_BUCKETS_PER_POWER_OF_E = 64
_BUCKETS_PER_CUT = 4096

Answer = TypeVar("Answer")


class Quantiles(NamedTuple):
    """A column's non-missing count and one quantile per probability. Quantiles are None if the count is zero."""

    n_values: int
    values: tuple[float | None, ...]


def exact_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, Quantiles]:
    """Compute exact quantiles, linearly interpolated at the zero-based rank ``p * (n - 1)``."""
    return _compute_quantiles(
        df, columns, probabilities, lambda p, n: p * (n - 1), relative_error=0.0
    )


def discrete_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    relative_error: float = 0.0,
) -> dict[str, Quantiles]:
    """Compute discrete quantiles, taking the lower value where ``exact_quantiles`` would interpolate.

    A nonzero ``relative_error`` saves passes by allowing a rank error of up to that fraction of the rows.
    """
    return _compute_quantiles(
        df, columns, probabilities, lambda p, n: math.floor(p * (n - 1)), relative_error
    )


def compute_cut_points(
    df: DataFrame, columns: Sequence[str], n_parts: int
) -> dict[str, Quantiles]:
    """Compute equal-frequency bin boundaries: the values at the one-based ranks ``ceil(k * n / n_parts)``."""
    probabilities = [Fraction(k, n_parts) for k in range(1, n_parts)]
    return _compute_quantiles(
        df,
        columns,
        probabilities,
        lambda p, n: math.ceil(p * n) - 1,
        relative_error=0.0,
    )


def approx_group_medians(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    relative_error: float = DEFAULT_RELATIVE_ERROR,
) -> DataFrame:
    """Return ``n_values`` and a discrete ``median`` per group, with rank error bounded by ``relative_error``.

    Each task aggregates its part of a group into a bounded-size sketch, so a skewed group never lands on one task.
    """
    value = nan_as_null(df, column)
    median = percentile_approx(value, 0.5, math.ceil(1 / relative_error))
    return df.groupBy(*map(quoted, keys)).agg(
        count(value).alias("n_values"), median.alias("median")
    )


class _Bucket(NamedTuple):
    """A histogram bucket: the minimum, maximum and count of its values."""

    low: float
    high: float
    size: int


class ColumnDistribution:
    """A histogram of a column's non-missing values that supports rank queries.

    If a bucket is too coarse for a query, the result is an estimate and the bucket is recorded in ``guessed``.
    """

    def __init__(self, buckets: Sequence[_Bucket]):
        self.buckets = sorted(buckets)
        self.guessed = set()
        self._starts = [0, *accumulate(bucket.size for bucket in self.buckets)]
        self.n_values = self._starts[-1]

    def value_at(self, rank: float, tolerance: float = 0.0) -> float:
        """Return the value at a zero-based rank, within ``tolerance`` ranks. Fractional ranks are interpolated."""
        lower, upper = (
            self._value_near(int_rank, tolerance)
            for int_rank in (math.floor(rank), math.ceil(rank))
        )
        return lower if lower == upper else lower * (1 - rank % 1) + upper * (rank % 1)

    def n_below(self, value: float, or_equal: bool = False) -> int:
        """Count the values less than ``value``, including equal values if ``or_equal`` is set."""
        index = (bisect_right if or_equal else bisect_left)(
            self.buckets, value, key=lambda bucket: bucket.high
        )
        if index == len(self.buckets):
            return self.n_values
        low, high, size = bucket = self.buckets[index]
        if not (low <= value if or_equal else low < value):
            return self._starts[index]
        self.guessed.add(bucket)
        return self._starts[index] + int((value - low) / (high - low) * size)

    def _value_near(self, rank: int, tolerance: float) -> float:
        index = bisect_right(self._starts, rank) - 1
        low, high, size = bucket = self.buckets[index]
        offset = rank - self._starts[index]
        if low == high or offset <= tolerance:
            return low
        if size - 1 - offset <= tolerance:
            return high
        self.guessed.add(bucket)
        return low + (high - low) * (offset / (size - 1))


def compute_order_statistics(
    df: DataFrame,
    columns: Sequence[str],
    statistic_fn: Callable[[ColumnDistribution], Answer],
) -> dict[str, Answer]:
    """Evaluate ``statistic_fn`` exactly on each column's distribution. All columns share each pass.

    The function is re-evaluated, and the buckets it had to estimate from are refined, until no estimates remain.
    If its later lookups depend on earlier ones, all of them are therefore refined in the same passes.
    """
    buckets = dict(zip(columns, _bucket_by_magnitude(df, columns))) if columns else {}
    while True:
        distributions = {
            name: ColumnDistribution(column_buckets)
            for name, column_buckets in buckets.items()
        }
        results = {name: statistic_fn(dist) for name, dist in distributions.items()}
        coarse_buckets = [
            (name, bucket)
            for name, dist in distributions.items()
            for bucket in sorted(dist.guessed)
        ]
        if not coarse_buckets:
            return results
        for (name, bucket), sub_buckets in zip(
            coarse_buckets, _refine_buckets(df, coarse_buckets)
        ):
            if sum(sub_bucket.size for sub_bucket in sub_buckets) != bucket.size:
                raise RuntimeError(
                    f"column {name!r} changed between passes; store or checkpoint the table first"
                )
            buckets[name].remove(bucket)
            buckets[name] += sub_buckets


def _compute_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    rank_fn: Callable[[float, int], float],
    relative_error: float,
) -> dict[str, Quantiles]:
    if not all(0 <= p <= 1 for p in probabilities):
        raise ValueError(
            f"probabilities must lie between 0 and 1, not {list(probabilities)}"
        )

    def get_quantiles(values: ColumnDistribution) -> Quantiles:
        n = values.n_values
        quantiles = (
            values.value_at(rank_fn(p, n), relative_error * n) if n else None
            for p in probabilities
        )
        return Quantiles(n, tuple(quantiles))

    return compute_order_statistics(df, columns, get_quantiles)


def _bucket_by_magnitude(df: DataFrame, columns: Sequence[str]) -> list[list[_Bucket]]:
    value = col("value")
    magnitude = floor(log(F.abs(value)) * _BUCKETS_PER_POWER_OF_E)
    return _count(
        _unpivot_numeric_values(df, columns),
        len(columns),
        signum(value).cast("int"),
        coalesce(magnitude, lit(0)),
    )


def _refine_buckets(
    df: DataFrame, coarse_buckets: Sequence[tuple[str, _Bucket]]
) -> list[list[_Bucket]]:
    # Filter out rows with no value in any of the buckets before unpivoting.
    predicates = (
        f"double({quoted(name)}) BETWEEN {bucket.low!r}D AND {bucket.high!r}D"
        for name, bucket in coarse_buckets
    )
    unpivoted_df = _unpivot_numeric_values(
        df.filter(" OR ".join(predicates)), [name for name, _ in coarse_buckets]
    )
    value = col("value")
    low = lookup_by_index((bucket.low for _, bucket in coarse_buckets), "slot")
    high = lookup_by_index((bucket.high for _, bucket in coarse_buckets), "slot")
    sub_bucket = floor((value - low) / (high - low) * _BUCKETS_PER_CUT)
    return _count(
        unpivoted_df.filter(value.between(low, high)), len(coarse_buckets), sub_bucket
    )


def _unpivot_numeric_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return unpivot_cells(
        df, (expr(f"double({quoted(name)})") for name in columns)
    ).filter(~isnan("value"))


def _count(values: DataFrame, n_slots: int, *bucket: Column) -> list[list[_Bucket]]:
    """Collect the minimum, maximum and count of each bucket, grouped by slot. Buckets must not overlap."""
    buckets_by_slot = defaultdict(list)
    stats_df = values.groupBy("slot", *bucket).agg(
        F.min("value"), F.max("value"), count("*")
    )
    for slot, *_, low, high, size in stats_df.collect():
        buckets_by_slot[slot].append(_Bucket(low, high, size))
    return [buckets_by_slot[slot] for slot in range(n_slots)]
