"""Embedding deduplication: generate candidates from E8 lattice cells and verify them by float64 cosine similarity."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_xor,
    bool_or,
    coalesce,
    col,
    count,
    exists,
    expr,
    forall,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import FloatType

from tallyfit.functions.columns import column
from tallyfit.llm.buckets import (
    SLICE_SIZE,
    Pairs,
    drop_singleton_buckets,
    replicate_to_tiles,
    map_candidate_pairs,
)
from tallyfit.llm.components import EDGE_SCHEMA, DisjointSets, with_component_ids
from tallyfit.llm.lattice import LatticeIndex
from tallyfit.sources.storage import checkpoint

MIN_COSINE = 0.98


def find_near_duplicate_vectors(
    vectors_df: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str | None = None,
    min_cosine: float = MIN_COSINE,
    index: LatticeIndex = LatticeIndex(),
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Return each row's id, ``n_links`` (direct matches), ``component_id`` (smallest connected id) and ``kept``.

    Pairs below ``min_cosine`` never match. See ``LatticeIndex`` for the false negative rate above that threshold;
    exact duplicates are never missed. If ``label_col`` is set, only rows with the same label are compared.

    A row has no matches if its label is null, or its vector is null, empty, zero or has a null or non-finite element.
    Vectors of different dimensions are not compared. Duplicate rows match each other and get the same result.
    A row with a null id is never kept. Other columns are not read, and empty input returns an empty result.
    """
    if not 0 < min_cosine < 1:
        raise ValueError("min_cosine must lie strictly between 0 and 1")
    is_single_precision = (
        getattr(vectors_df.schema[vector_col].dataType, "elementType", None)
        == FloatType()
    )
    input_df = vectors_df.select(
        column(id_col).alias("id"),
        (column(label_col) if label_col else lit(0)).alias("label"),
        column(vector_col)
        .cast("array<float>" if is_single_precision else "array<double>")
        .alias("vector"),
    )
    nodes_df = _deduplicate_vectors(input_df, min_cosine, index)

    # Match cells by key only, and join the vectors back just for the cells that have collisions.
    entries_df = nodes_df.select(
        "node", "label", "vector", posexplode("cells").alias("slot", "cell")
    ).select("node", "slot", xxhash64("label", size("vector"), "cell").alias("bucket"))
    tiles_df = replicate_to_tiles(
        _prune_redundant_cells(entries_df, index), slice_size
    ).join(nodes_df.drop("label"), "node")
    verify = partial(_verify_candidate_pairs, min_cosine=min_cosine, index=index)
    matches_df = checkpoint(
        map_candidate_pairs(tiles_df, verify, f"{EDGE_SCHEMA}, n_near long")
    )

    match_counts_df = matches_df.groupBy("node").agg(F.sum("n_near").alias("n_near"))
    node_counts_df = nodes_df.select("node", "n_copies", _content_hash()).join(
        match_counts_df, "node", "left"
    )
    n_links = expr("n_copies - 1 + coalesce(n_near, 0)").alias("n_links")
    row_nodes_df = (
        input_df.select("id", _content_hash())
        .join(node_counts_df, "content", "left")
        .select("id", "node", n_links)
    )
    return with_component_ids(
        row_nodes_df, matches_df.filter("node != root").select("node", "root")
    ).select(
        col("id").alias(id_col),
        coalesce("n_links", lit(0)).alias("n_links"),
        "component_id",
        expr("coalesce(id = component_id, false)").alias("kept"),
    )


def _deduplicate_vectors(
    df: DataFrame, min_cosine: float, index: LatticeIndex
) -> DataFrame:
    """Collapse exact duplicates into one ``node`` with its count and cells, checkpointed to keep node ids stable."""

    @arrow_udf("array<long>")
    def compute_cells(vectors: pa.Array) -> pa.Array:
        keys = index.cells(_normalize_vectors(vectors), min_cosine)
        offsets = (
            np.arange(len(keys) + 1, dtype=np.int32)
            * index.tables
            * index.cells_per_table
        )
        return pa.ListArray.from_arrays(offsets, keys.ravel())

    distinct_df = (
        df.filter(_is_valid_row())
        .groupBy("label", "vector")
        .agg(count("*").alias("n_copies"))
    )
    return checkpoint(
        distinct_df.withColumns(
            {"node": monotonically_increasing_id(), "cells": compute_cells("vector")}
        )
    )


def _is_valid_row() -> Column:
    # Spark orders NaN above infinity, so one comparison excludes both.
    is_finite = forall(
        "vector", lambda value: value.isNotNull() & (F.abs(value) < float("inf"))
    )
    return (
        col("label").isNotNull()
        & is_finite
        & exists("vector", lambda value: value != 0)
    )


def _content_hash() -> Column:
    """Hash a valid row's label and vector to a 128-bit join key, so rows join to nodes without shuffling vectors."""
    halves = (
        xxhash64(lit(half), "label", "vector").alias(half) for half in ("high", "low")
    )
    return when(_is_valid_row(), struct(*halves)).alias("content")


def _prune_redundant_cells(entries_df: DataFrame, index: LatticeIndex) -> DataFrame:
    """Keep only the entries of cells in which two vectors can collide for the first time.

    Near duplicates share most of their cells. A cell is redundant if it is only probed and is no vector's primary
    cell, or if an earlier hash table has a cell with the same vectors in the same primary and probe roles.
    """
    collisions_df = checkpoint(drop_singleton_buckets(entries_df))
    is_primary = col("slot") % index.cells_per_table == 0
    members_hash = struct(
        *(bit_xor(xxhash64(lit(half), "node", is_primary)) for half in ("high", "low"))
    )
    distinct_buckets_df = (
        collisions_df.groupBy("bucket")
        .agg(
            members_hash.alias("members"),
            F.min("slot").alias("slot"),
            bool_or(is_primary).alias("has_host"),
        )
        .filter("has_host")
        .groupBy("members")
        .agg(min_by("bucket", "slot").alias("bucket"))
    )
    return collisions_df.join(distinct_buckets_df, "bucket", "left_semi")


def _normalize_vectors(vectors: pa.ListArray) -> np.ndarray:
    """L2-normalize the vectors, zero-padding them to the largest dimension."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=1)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    # Rescale first to avoid overflow or underflow when squaring very large or small elements.
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _verify_candidate_pairs(
    table: pa.Table, candidates: Iterator[Pairs], min_cosine: float, index: LatticeIndex
) -> list[pa.RecordBatch]:
    """Verify the pairs in a batch of tiles, returning each matched node's local root and number of matching rows."""
    nodes, slots, n_copies = (
        table[name].to_numpy() for name in ("node", "slot", "n_copies")
    )
    cells = (
        table["cells"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, index.tables, index.cells_per_table)
    )
    unit_vectors = _normalize_vectors(table["vector"].combine_chunks())
    union_find = DisjointSets(nodes)
    match_counts = np.zeros(len(union_find.nodes), np.int64)
    for left, right in candidates:
        in_order = nodes[left] < nodes[right]
        low, high = _filter_first_collisions(
            np.where(in_order, left, right),
            np.where(in_order, right, left),
            slots,
            cells,
        )
        is_match = (
            np.einsum("ij,ij->i", unit_vectors[low], unit_vectors[high]) >= min_cosine
        )
        low, high = low[is_match], high[is_match]
        union_find.link(low, high)
        np.add.at(match_counts, union_find.codes[low], n_copies[high])
        np.add.at(match_counts, union_find.codes[high], n_copies[low])
    return [
        pa.record_batch(
            {
                "node": union_find.nodes,
                "root": union_find.roots(),
                "n_near": match_counts,
            }
        ).filter(match_counts > 0)
    ]


def _filter_first_collisions(
    low: np.ndarray, high: np.ndarray, slots: np.ndarray, cells: np.ndarray
) -> Pairs:
    """Keep the pairs whose first collision is in this cell, so that every match is counted exactly once.

    Collisions are ordered by hash table. Within a table, the lower node's primary cell precedes the higher node's.
    """
    table_indices, low_probe = np.divmod(slots[low], cells.shape[2])
    has_primary = (low_probe == 0) | (slots[high] % cells.shape[2] == 0)
    low = low[has_primary]
    high = high[has_primary]
    collision_ranks = (2 * table_indices + (low_probe > 0))[has_primary]
    rank = 0
    while (collision_ranks > rank).any():
        table_index, high_is_primary = divmod(rank, 2)
        primary_rows, probe_rows = (high, low) if high_is_primary else (low, high)
        keep_mask = (collision_ranks <= rank) | (
            cells[probe_rows, table_index] != cells[primary_rows, table_index, :1]
        ).all(axis=1)
        low = low[keep_mask]
        high = high[keep_mask]
        collision_ranks = collision_ranks[keep_mask]
        rank += 1
    return low, high
