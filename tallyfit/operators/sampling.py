"""Repeatable samples and splits.

A row's fate is a hash of the seed and its key. Unlike with ``DataFrame.sample``, it does not depend on partitioning,
on row order, on retried tasks or on which other rows exist. Rows that share a key stay together. A table that has
no key gets one from ``with_row_keys``.
"""

import math
from collections.abc import Hashable, Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    concat_ws,
    conv,
    explode,
    isnull,
    least,
    lit,
    md5,
    sequence,
    shiftrightunsigned,
    size,
    substring,
    when,
    xxhash64,
)

from tallyfit.functions.columns import column, quoted

SPLIT_COLUMN = "split_name"
TRAIN, TEST = "train", "test"
# The seed and the shares that every standard job uses.
DEFAULT_SEED = 123
TRAIN_TEST_WEIGHTS = {TRAIN: 0.7, TEST: 0.3}

ROW_KEY = "_row_key"

_N_HASH_BUCKETS = 2**32
# The copies of one row are dealt to tasks in blocks of this many.
_COPIES_PER_BLOCK = 10_000


def with_row_keys(df: DataFrame, n_partitions: int | None = None) -> DataFrame:
    """The table with ``ROW_KEY``, a hash of a row's values and its number among the rows equal to it.

    Equal rows thus get their own draws. Neither the keys nor, given ``n_partitions``, the partition that each row
    lands in depend on how the input was ordered or divided. Equal rows are counted first and spelled out again
    afterwards, so a row with any number of copies is no burden on one task.
    """
    cells = [quoted(name) for name in df.columns]
    # A hash skips nulls, so it must be told where they are.
    content = xxhash64(*cells, *map(isnull, cells))
    blocks = (
        df.groupBy(*cells)
        .agg(F.count("*").alias("_n_copies"))
        .withColumn(
            "_first", explode(sequence(lit(1), "_n_copies", lit(_COPIES_PER_BLOCK)))
        )
    )
    block = xxhash64(content, "_first")
    dealt = (
        blocks.repartition(n_partitions, block)
        if n_partitions
        else blocks.repartition(block)
    )
    copies = explode(
        sequence("_first", least(col("_first") + _COPIES_PER_BLOCK - 1, "_n_copies"))
    )
    return dealt.withColumn("_copy_no", copies).select(
        *cells, xxhash64(content, "_copy_no").alias(ROW_KEY)
    )


def is_sampled(key: str, fraction: float, seed: int = DEFAULT_SEED) -> Column:
    """True for each row independently with the given probability."""
    return _sample_hash(key, seed) < _hash_threshold(fraction)


def is_sampled_by(
    key: str,
    stratum: str,
    fractions: Mapping[Hashable, float],
    seed: int = DEFAULT_SEED,
) -> Column:
    """True for each row with the probability of its stratum, which may be None, and never for an unlisted stratum."""
    limits = [
        when(column(stratum).eqNullSafe(value), _hash_threshold(share))
        for value, share in fractions.items()
    ]
    return _sample_hash(key, seed) < coalesce(*limits, lit(0.0))


def sample(
    df: DataFrame, key: str, fraction: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Keep each row independently with the given probability."""
    return df.filter(is_sampled(key, fraction, seed))


def sample_by(
    df: DataFrame,
    key: str,
    stratum: str,
    fractions: Mapping[Hashable, float],
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Keep each row with the probability of its stratum, which may be None. Unlisted strata are dropped."""
    return df.filter(is_sampled_by(key, stratum, fractions, seed))


def resample(
    df: DataFrame, key: str, fraction: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample with replacement: a row comes a Poisson number of times with this mean, with a ``draw_no`` from 1."""
    if not 0 <= fraction < math.inf:
        raise ValueError(
            f"the mean number of draws must be finite and not negative, not {fraction}"
        )
    luck = (
        shiftrightunsigned(xxhash64(lit(seed), column(key), lit("resample")), 11)
        / 2**53
    )
    n_draws = size(F.filter(lit(_poisson_cdf(fraction)), lambda step: step <= luck))
    return df.withColumn("draw_no", explode(array_remove(sequence(lit(0), n_draws), 0)))


def assign_split(
    df: DataFrame,
    key: str,
    weights: Mapping[str, float] = TRAIN_TEST_WEIGHTS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``split_name``, which puts every row in exactly one of the named parts, in proportion to their weights."""
    total = sum(weights.values())
    if total <= 0 or min(weights.values()) < 0:
        raise ValueError(
            f"split weights must be non-negative with a positive sum, not {dict(weights)}"
        )
    *names, last_name = weights
    ticket = _split_hash(key, seed)
    reached = accumulate(weights.values())
    parts = (
        when(_is_below_threshold(ticket, weight / total), name)
        for name, weight in zip(names, reached)
    )
    return df.withColumn(SPLIT_COLUMN, coalesce(*parts, lit(last_name)))


def split_part(df: DataFrame, name: str) -> DataFrame:
    """The rows that ``assign_split`` put in the named part, without the ``split_name`` column."""
    return df.filter(col(SPLIT_COLUMN) == name).drop(SPLIT_COLUMN)


def split_train_test(
    df: DataFrame, key: str, seed: int = DEFAULT_SEED
) -> tuple[DataFrame, DataFrame]:
    """The table split into 70% training rows and 30% test rows."""
    assigned = assign_split(df, key, seed=seed)
    return split_part(assigned, TRAIN), split_part(assigned, TEST)


def assign_fold(key: str, n_folds: int, seed: int = DEFAULT_SEED) -> Column:
    """A row's cross-validation fold, from 0."""
    return (conv(_split_hash(key, seed), 16, 10).cast("bigint") % n_folds).cast("int")


def _poisson_cdf(mean: float) -> list[float]:
    """The chance of at most 0, 1, 2 and so on draws, up to where a double can no longer tell it from certainty."""
    if not mean:
        return [1.0]
    counts = range(math.ceil(mean + 10 * math.sqrt(mean) + 12))
    return list(
        accumulate(
            math.exp(count * math.log(mean) - mean - math.lgamma(count + 1))
            for count in counts
        )
    )


def _hash_threshold(fraction: float) -> float:
    if not 0 <= fraction <= 1:
        raise ValueError(
            f"a sampling fraction must lie between 0 and 1, not {fraction}"
        )
    return float(fraction) * _N_HASH_BUCKETS


def _split_hash(key: str, seed: int) -> Column:
    """The first eight hex digits of the MD5 of ``<seed>:<key>``, which any other tool can work out again."""
    text = concat_ws(":", lit(str(seed)), column(key).cast("string"))
    return substring(md5(text), 1, 8)


def _is_below_threshold(ticket: Column, share: float) -> Column:
    # Hex digits sort as the numbers they spell, and comparing them is much cheaper than converting them.
    limit = math.ceil(share * _N_HASH_BUCKETS)
    return ticket < f"{limit:08x}" if limit < _N_HASH_BUCKETS else lit(True)


def _sample_hash(key: str, seed: int) -> Column:
    """A different and cheaper hash, so that a sample is independent of a split with the same seed."""
    return shiftrightunsigned(xxhash64(lit(seed), column(key)), 32)
