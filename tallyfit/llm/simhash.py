"""Near-duplicate text detection using SimHash fingerprints and pigeonhole blocking.

When split into blocks, two fingerprints within Hamming distance ``d`` differ in at most ``d`` blocks. Joining on
every combination of all but ``d`` blocks therefore finds every such pair (Manku et al., "Detecting Near-Duplicates
for Web Crawling", 2007).
"""

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import array, col, explode, lit, row_number, xxhash64

from tallyfit.functions.columns import column
from tallyfit.llm.buckets import (
    SLICE_SIZE,
    Pairs,
    drop_singleton_buckets,
    replicate_to_tiles,
    map_candidate_pairs,
)
from tallyfit.llm.components import (
    EDGE_SCHEMA,
    DisjointSets,
    find_component_roots,
    with_component_ids,
)
from tallyfit.llm.texts import row_key, unique_column_name, with_text_columns
from tallyfit.sources.storage import checkpoint

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_BITS = 64
_SEED = 42
_SHINGLES_PER_BATCH = 1 << 15
_SORTED_NEIGHBOURS = 64


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the signed 64-bit SimHash of a UTF-8 text: the bits set in over half of its shingles' XXH64 hashes.

    A-Z are lower-cased and words are split on ASCII whitespace. A text shorter than ``shingle_words`` forms a single
    shingle, and a text with no words has fingerprint zero.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def with_fingerprints(
    docs: DataFrame, text_col: str = "text", shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Add a ``fingerprint`` column with the SimHash of each text."""

    def hash_batch(texts: pa.Array) -> list[list[int]]:
        return [
            [
                fingerprint(text, shingle_words)
                for text in texts.cast(pa.large_binary()).to_pylist()
            ]
        ]

    return with_text_columns(docs, text_col, "fingerprint long", lambda: hash_batch)


def block_masks(n_fingerprints: int, max_distance: int) -> list[int]:
    """Return bit masks such that any two fingerprints within ``max_distance`` match under at least one mask.

    A larger corpus gets more blocks, and so more and wider masks, until a mask's key space covers the number of
    fingerprints. This keeps random collisions linear in the corpus size and never changes which pairs are found.
    """
    if not 0 <= max_distance <= _BITS // 4:
        raise ValueError(f"max_distance must be between 0 and {_BITS // 4}")
    n_blocks = max_distance + 2
    while 2 ** (_BITS * (n_blocks - max_distance) // n_blocks) < n_fingerprints:
        n_blocks += 1
    blocks = [
        sum(1 << bit for bit in bits.tolist())
        for bits in np.array_split(np.arange(_BITS), n_blocks)
    ]
    masks = [sum(subset) for subset in combinations(blocks, n_blocks - max_distance)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def link_similar_fingerprints(
    fingerprints: DataFrame, max_distance: int, slice_size: int = SLICE_SIZE
) -> DataFrame:
    """Return edges over ``node`` with the same connected components as all pairs within the Hamming distance.

    Large clusters of near-duplicates cause bucket skew. A sorted-neighbourhood pass connects most of each cluster in
    linear time, so only the remaining fingerprints have to be compared with the whole bucket.
    """

    def verify_pairs(
        table: pa.Table | pa.RecordBatch, candidates: Iterator[Pairs]
    ) -> list[pa.RecordBatch]:
        nodes = table["node"].to_numpy()
        union_find = DisjointSets(nodes)
        bits = nodes.view(np.uint64)
        for left, right in candidates:
            is_match = np.bitwise_count(bits[left] ^ bits[right]) <= max_distance
            union_find.link(left[is_match], right[is_match])
        return [union_find.links()]

    def link_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.arange(len(batch))
            yield from verify_pairs(
                batch,
                ((rows[:-lag], rows[lag:]) for lag in range(1, _SORTED_NEIGHBOURS + 1)),
            )

    masks = array(
        *(
            lit(mask).cast("long")
            for mask in block_masks(fingerprints.count(), max_distance)
        )
    )
    bucketed_df = (
        fingerprints.select("node")
        .distinct()
        .withColumn("mask", explode(masks))
        .select(
            "node",
            xxhash64("mask", col("node").bitwiseAND(col("mask"))).alias("bucket"),
        )
    )
    candidates_df = checkpoint(drop_singleton_buckets(bucketed_df))
    skewed_df = candidates_df.filter(col("count") > slice_size)
    if skewed_df.isEmpty():
        return map_candidate_pairs(
            replicate_to_tiles(candidates_df, slice_size), verify_pairs, EDGE_SCHEMA
        )
    roots_df = find_component_roots(
        skewed_df.orderBy("bucket", "node").mapInArrow(link_neighbours, EDGE_SCHEMA)
    )
    return roots_df.unionByName(
        map_candidate_pairs(
            replicate_to_tiles(candidates_df, slice_size, roots_df),
            verify_pairs,
            EDGE_SCHEMA,
        )
    )


def find_near_duplicate_texts(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Null, empty and blank texts all have fingerprint zero and are matched like any other text. Duplicate rows get the
    same result. A row with a null id is still matched but never supplies the component id, which is null only if
    every id in the component is null. Other columns are not read, and empty input gives an empty result.
    """
    return _find_components(docs, id_col, text_col, shingle_words, max_distance).select(
        col("id").alias(id_col), col("node").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each component of ``find_near_duplicate_texts``, with all its columns.

    Duplicate rows are kept once. Distinct texts that tie on the smallest id, or whose component has only null ids,
    are each kept once.
    """
    key_col = unique_column_name(docs, "row_key")
    rank_col = unique_column_name(docs, "place")
    components_df = _find_components(
        docs, id_col, text_col, shingle_words, max_distance
    )
    canonical_keys_df = (
        components_df.filter("id <=> component_id")
        .select(col("row_key").alias(key_col))
        .distinct()
    )
    return (
        docs.withColumn(key_col, row_key(id_col, text_col))
        .withColumn(
            rank_col,
            row_number().over(
                Window.partitionBy(key_col).orderBy(column(text_col).isNull())
            ),
        )
        .filter(col(rank_col) == 1)
        .join(canonical_keys_df, key_col, "left_semi")
        .drop(key_col, rank_col)
    )


def _find_components(
    docs: DataFrame, id_col: str, text_col: str, shingle_words: int, max_distance: int
) -> DataFrame:
    texts_df = docs.select(
        column(id_col).alias("id"),
        row_key(id_col, text_col).alias("row_key"),
        column(text_col).alias("text"),
    )
    hashed_df = with_fingerprints(texts_df, shingle_words=shingle_words)
    nodes_df = checkpoint(
        hashed_df.select("id", "row_key", col("fingerprint").alias("node"))
    )
    return with_component_ids(
        nodes_df, link_similar_fingerprints(nodes_df, max_distance)
    )
