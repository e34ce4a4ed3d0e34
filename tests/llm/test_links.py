"""Tests for the bucket join and connected components used by both near-duplicate operators."""

import random
from itertools import combinations

import pyarrow as pa
import pytest

from tallyfit.llm.buckets import (
    drop_singleton_buckets,
    replicate_to_tiles,
    map_candidate_pairs,
)
from tallyfit.llm.components import EDGE_SCHEMA, find_component_roots
from tallyfit.sources.local import local_table
from tests.helpers import assert_same_rows

pytestmark = pytest.mark.usefixtures("many_tasks")


def make_bucket_entries(spark, buckets):
    rows = [(bucket, node) for bucket, nodes in buckets.items() for node in nodes]
    return drop_singleton_buckets(local_table(spark, rows, "bucket long, node long"))


def get_candidate_pairs(tiles):
    def emit_pairs(table, candidates):
        for left, right in candidates:
            columns = [
                table["bucket"].take(left),
                table["node"].take(left),
                table["node"].take(right),
            ]
            yield from pa.table(columns, ["bucket", "a", "b"]).to_batches()

    pairs = map_candidate_pairs(tiles, emit_pairs, "bucket long, a long, b long")
    return pairs.selectExpr("bucket", "least(a, b)", "greatest(a, b)")


def all_pairs(buckets):
    return [
        (bucket, *pair)
        for bucket, nodes in buckets.items()
        for pair in combinations(nodes, 2)
    ]


def test_each_pair_in_bucket_is_emitted_once_and_tile_size_is_bounded(spark):
    buckets = {1: range(120), 2: range(100, 103), 3: [7]}
    tiles = replicate_to_tiles(make_bucket_entries(spark, buckets), slice_size=10)
    assert_same_rows(get_candidate_pairs(tiles), all_pairs(buckets))
    assert tiles.groupBy("bucket", "tile").count().filter("count > 40").isEmpty()


def test_skips_only_pairs_within_largest_component_of_each_bucket(spark):
    buckets = {1: range(120), 2: range(5, 50), 3: range(200, 203)}
    roots = local_table(
        spark, [*((node, 0) for node in range(1, 95)), (101, 100)], EDGE_SCHEMA
    )
    tiles = replicate_to_tiles(
        make_bucket_entries(spark, buckets), slice_size=10, roots=roots
    )
    assert_same_rows(
        get_candidate_pairs(tiles),
        [(bucket, low, high) for bucket, low, high in all_pairs(buckets) if high >= 95],
    )
    assert tiles.filter("bucket = 2").isEmpty()


def test_long_chain_large_star_and_cycle_each_form_one_component(spark):
    chain = random.Random(0).sample(range(-150, 150), 300)
    star = [(2_000, node) for node in range(1_000, 1_400)]
    edges = [
        *zip(chain, chain[1:]),
        *star,
        (5_000, 5_001),
        (5_001, 5_002),
        (5_002, 5_000),
        (5_002, 5_000),
    ]
    roots = find_component_roots(
        local_table(spark, [(max(edge), min(edge)) for edge in edges], EDGE_SCHEMA)
    )
    expected = [(node, -150) for node in range(-149, 150)] + [
        (node, 1_000) for node in (*range(1_001, 1_400), 2_000)
    ]
    assert_same_rows(roots, [*expected, (5_001, 5_000), (5_002, 5_000)])
