"""Distributed connected components, computed without collecting the graph to the driver.

Iterations alternate the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014). The small-star step is extended to a full union-find over each batch of edges in a task.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    lit,
    pmod,
    struct,
    xxhash64,
)

from tallyfit.llm.buckets import rebatch_by_group
from tallyfit.sources.storage import checkpoint

EDGE_SCHEMA = "node long, root long"

_EDGES_PER_MERGE = 500_000


class DisjointSets:
    """Union-find over the nodes of one bounded table. Rows are linked by index; a node may appear in several rows."""

    def __init__(self, row_nodes: np.ndarray):
        self.nodes, self.codes = np.unique(row_nodes, return_inverse=True)
        self.parents = np.arange(len(self.nodes))

    def link(self, left_rows: np.ndarray, right_rows: np.ndarray) -> None:
        """Union the sets of each pair of rows."""
        left = self.codes[left_rows]
        right = self.codes[right_rows]
        while (is_disjoint := self.parents[left] != self.parents[right]).any():
            left = self.parents[left[is_disjoint]]
            right = self.parents[right[is_disjoint]]
            np.minimum.at(
                self.parents, np.maximum(left, right), np.minimum(left, right)
            )
            while not np.array_equal(
                grandparents := self.parents[self.parents], self.parents
            ):
                self.parents = grandparents

    def roots(self) -> np.ndarray:
        """Return each node's root, which is the smallest node in its set."""
        return self.nodes[self.parents]

    def links(self) -> pa.RecordBatch:
        """Return a spanning forest, with one edge from each non-root node to its root."""
        roots = self.roots()
        return pa.record_batch({"node": self.nodes, "root": roots}).filter(
            roots != self.nodes
        )


def find_component_roots(edges_df: DataFrame) -> DataFrame:
    """Map each non-root node to its component's smallest node, given edges from ``node`` to a smaller ``root``."""
    while True:
        edges_df = checkpoint(_merge_local_components(edges_df))
        unresolved_df = checkpoint(_find_unresolved_nodes(edges_df))
        if not unresolved_df.count():
            return edges_df
        edges_df = edges_df.join(unresolved_df, "root", "left").select(
            "node", coalesce("lower", "root").alias("root")
        )


def with_component_ids(df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Add ``component_id``, the smallest ``id`` in the connected component of each row's ``node``.

    A row with a null node forms its own component.
    """
    n_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    with_roots_df = (
        df.join(find_component_roots(edges_df), "node", "left")
        .withColumn("root", coalesce("root", "node"))
        .withColumn("salt", pmod(xxhash64("id"), lit(n_salts)))
    )
    # Salt the key so a very large component does not skew the aggregation or the join onto a single task.
    min_ids_df = (
        with_roots_df.groupBy("root", "salt")
        .agg(F.min("id").alias("smallest"))
        .withColumn("smallest", F.min("smallest").over(Window.partitionBy("root")))
    )
    labelled_df = with_roots_df.join(min_ids_df, ["root", "salt"], "left")
    return labelled_df.select(
        *df.columns, coalesce("smallest", "id").alias("component_id")
    )


def _merge_local_components(edges_df: DataFrame) -> DataFrame:
    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in rebatch_by_group(batches, ["node"], _EDGES_PER_MERGE):
            union_find = DisjointSets(
                np.concatenate([table["node"].to_numpy(), table["root"].to_numpy()])
            )
            union_find.link(*np.arange(2 * len(table)).reshape(2, -1))
            yield union_find.links()

    return (
        edges_df.repartition("node")
        .sortWithinPartitions("node")
        .mapInArrow(merge_partition, EDGE_SCHEMA)
    )


def _find_unresolved_nodes(edges_df: DataFrame) -> DataFrame:
    """Return nodes with multiple parents, or a parent and children, as ``root``; ``lower`` is the smallest parent."""
    endpoints = array(
        struct(col("node").alias("end"), col("root").alias("lower")),
        struct(col("root").alias("end"), lit(None).cast("long").alias("lower")),
    )
    return (
        edges_df.select(inline(endpoints))
        .groupBy(col("end").alias("root"))
        .agg(F.min("lower").alias("lower"), count("*").alias("n_links"))
        .filter("lower IS NOT NULL AND n_links > 1")
        .drop("n_links")
    )
