"""Self-join for near-duplicate search: each pair of entries in a bucket is generated exactly once, in bounded tiles.

A large bucket is split into slices, and each pair of slices forms a tile that any task can process. Pairs exist only
as row indices inside that task, where they are immediately verified and reduced, so they are never shuffled or stored.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    signum,
    struct,
    when,
    xxhash64,
)

from tallyfit.llm.texts import sizes_to_offsets, split_by_size
from tallyfit.sources.storage import checkpoint

SLICE_SIZE = 1024

_TILE_KEYS = ("bucket", "tile")
_PAIRS_PER_BLOCK = 1 << 14

Pairs = tuple[np.ndarray, np.ndarray]


def drop_singleton_buckets(entries_df: DataFrame) -> DataFrame:
    """Keep the (``node``, ``bucket``) entries of buckets with multiple entries, adding the bucket size as ``count``."""
    # Checkpoint the counts so the join reads two plain shuffles and Spark can split a skewed bucket.
    return entries_df.join(
        checkpoint(entries_df.groupBy("bucket").count().filter("count > 1")), "bucket"
    )


def replicate_to_tiles(
    entries_df: DataFrame, slice_size: int = SLICE_SIZE, roots: DataFrame | None = None
) -> DataFrame:
    """Replicate each entry returned by ``drop_singleton_buckets`` to its tiles.

    ``side`` is 0 in a tile that pairs a slice with itself, and -1 or 1 in a tile of two different slices.

    ``roots`` maps nodes already known to be connected to the same ``root``. The largest such set in a bucket is its
    core. Core entries are paired only with non-core entries, so a bucket with only core entries produces no tiles.
    """
    in_core = col("in_core")
    node_hash = xxhash64("node")
    other_slice = col("other_slice")
    n_non_core_slices = ceil(expr("count - n_core") / slice_size)
    n_core_slices = ceil(col("n_core") / slice_size)
    n_slices = n_non_core_slices + n_core_slices
    own_slice = when(
        in_core, n_non_core_slices + pmod(node_hash, n_core_slices)
    ).otherwise(pmod(node_hash, n_non_core_slices))
    return (
        _with_core_flags(entries_df, roots)
        .filter(n_non_core_slices > 0)
        .withColumn(
            "other_slice",
            explode(
                sequence(
                    lit(0), when(in_core, n_non_core_slices).otherwise(n_slices) - 1
                )
            ),
        )
        .withColumn(
            "tile",
            least(own_slice, other_slice) * n_slices + greatest(own_slice, other_slice),
        )
        .withColumn("side", signum(own_slice - other_slice).cast("byte"))
        .drop("count", "in_core", "n_core", "other_slice")
    )


def map_candidate_pairs(
    tiles_df: DataFrame,
    verify: Callable[[pa.Table, Iterator[Pairs]], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Call ``verify`` on Arrow tables of complete tiles, passing the row indices of candidate pairs in small blocks."""

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in rebatch_by_group(batches, _TILE_KEYS):
            yield from verify(table, _candidate_pairs(table))

    return (
        tiles_df.repartition(*_TILE_KEYS)
        .sortWithinPartitions(*_TILE_KEYS, "side")
        .mapInArrow(verify_partition, schema)
    )


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], min_rows: int = 1
) -> Iterator[pa.Table]:
    """Rebatch input that is sorted by ``keys``, so that no group is split across tables."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= min_rows:
            table = pa.Table.from_batches(buffer)
            last_group_start = _group_starts(table, keys)[-1]
            if last_group_start:
                yield table[:last_group_start]
                buffer = table[last_group_start:].to_batches()
    if any(map(len, buffer)):
        yield pa.Table.from_batches(buffer)


def _with_core_flags(entries_df: DataFrame, roots: DataFrame | None) -> DataFrame:
    if roots is None:
        return entries_df.withColumns({"in_core": lit(False), "n_core": lit(0)})
    with_roots_df = entries_df.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    sizes_df = (
        with_roots_df.groupBy("bucket", "root")
        .agg(count("*").alias("size"))
        .filter("size > 1")
    )
    cores_df = checkpoint(
        sizes_df.groupBy("bucket").agg(F.max(struct("size", "root")).alias("core"))
    )
    core_columns = {
        "in_core": expr("root <=> core.root"),
        "n_core": expr("coalesce(core.size, 0)"),
    }
    return (
        with_roots_df.join(cores_df, "bucket", "left")
        .withColumns(core_columns)
        .drop("root", "core")
    )


def _group_starts(table: pa.Table, keys: Sequence[str]) -> np.ndarray:
    columns = [table[key].to_numpy() for key in keys]
    return np.flatnonzero(
        np.append(
            True, np.any([values[1:] != values[:-1] for values in columns], axis=0)
        )
    )


def _group_ends(table: pa.Table, keys: Sequence[str]) -> np.ndarray:
    """Return the exclusive end index of each row's group."""
    bounds = np.append(_group_starts(table, keys), len(table))
    return np.repeat(bounds[1:], np.diff(bounds))


def _candidate_pairs(table: pa.Table) -> Iterator[Pairs]:
    """Pair each row with all later rows in its tile, skipping its own slice if the tile has two slices."""
    row_indices = np.arange(len(table))
    right_starts = np.where(
        table["side"].to_numpy() == 0,
        row_indices + 1,
        _group_ends(table, (*_TILE_KEYS, "side")),
    )
    pair_counts = _group_ends(table, _TILE_KEYS) - right_starts
    for block in split_by_size(pair_counts, _PAIRS_PER_BLOCK):
        counts = pair_counts[block]
        offsets = sizes_to_offsets(counts)
        right_indices = np.arange(offsets[-1]) + np.repeat(
            right_starts[block] - offsets[:-1], counts
        )
        yield np.repeat(row_indices[block], counts), right_indices
