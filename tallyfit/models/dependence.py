"""Partial dependence: how a forest's mean prediction changes as one predictor varies and the others are held fixed.

With a predictor set to a grid point, a row reaches a leaf if the point satisfies the path's splits on that predictor
and the row satisfies all other splits. The first condition is independent of the row, and the second of the point.
Counting rows once per leaf and predictor therefore gives the exact mean at every point without rescoring each row.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import try_divide

from tallyfit.concurrency import ensure_min_partitions
from tallyfit.functions.columns import quoted
from tallyfit.models.forest import Forest, encode_predictor
from tallyfit.models.forest_rules import read_trees
from tallyfit.operators.metrics import Label
from tallyfit.operators.quantiles import compute_cut_points
from tallyfit.sources.local import local_table
from tallyfit.sources.storage import Folder


def partial_dependence(
    df: DataFrame, forest: Forest, score_for: Label | None = None, n_parts: int = 10
) -> DataFrame:
    """Return the mean prediction over all complete rows with each ``feature`` set to each grid point (``point_no``).

    Numeric features use the cut points of ``n_parts`` quantile bins (``at_value``), and categorical features use their
    levels in code point order (``at_level``). For a classifier, the prediction is the probability of ``score_for``.
    All points are computed in one pass, whose per-row cost is independent of the grid size. MLlib only exposes a
    forest's leaves in the saved model, so a copy of the forest is written to the shared folder.
    """
    if bool(forest.classes) == (score_for is None):
        raise ValueError(
            "name a class in score_for if the forest is a classifier, and only then"
        )
    design = forest.design
    complete_df = design.complete_rows(df).select(*map(quoted, design.predictors))
    cut_points = compute_cut_points(
        complete_df,
        [name for name in design.predictors if name not in design.levels],
        n_parts,
    )
    # Each grid point is a tuple of (encoded feature value, ``at_value``, ``at_level``).
    grid = {
        name: [(value, value, None) for value in values]
        for name, (_, values) in cut_points.items()
    }
    for name, levels in design.levels.items():
        grid[name] = [
            (level_idx, None, level)
            for level, level_idx in sorted(zip(levels, range(len(levels))))
        ]

    # Deduplicate grid points into variants, so each (feature, value) pair is scored once.
    variants, points = {}, []
    for slot, name in enumerate(design.predictors):
        for point_no, (encoded_value, *display_values) in enumerate(
            grid[name], start=1
        ):
            points.append(
                (
                    variants.setdefault((slot, encoded_value), len(variants)),
                    name,
                    point_no,
                    *display_values,
                )
            )
    slots, encoded_values = zip(*variants)
    trees = _extract_trees(df.sparkSession, forest, score_for)
    sum_partition = partial(
        _sum_tree_predictions, trees, np.array(slots), np.array(encoded_values, float)
    )
    features = (
        encode_predictor(design, name).alias(f"_{slot}")
        for slot, name in enumerate(design.predictors)
    )
    sums_df = (
        ensure_min_partitions(complete_df)
        .select(*features)
        .mapInArrow(sum_partition, "_variant int, total double, n_votes bigint")
    )
    means_df = sums_df.groupBy("_variant").agg(
        try_divide(F.sum("total"), F.sum("n_votes")).alias("mean_prediction")
    )
    schema = (
        "_variant int, feature string, point_no int, at_value double, at_level string"
    )
    return (
        local_table(df.sparkSession, points, schema)
        .join(means_df, "_variant")
        .drop("_variant")
    )


class _Split(NamedTuple):
    """A split on one predictor, by threshold or by a list of level indices. Leaves are stored as their predictions."""

    slot: int
    boundary: float | list[float]
    left: "_Split | float"
    right: "_Split | float"

    def goes_left(self, values: np.ndarray) -> np.ndarray:
        return (
            np.isin(values, self.boundary)
            if isinstance(self.boundary, list)
            else values <= self.boundary
        )


def _extract_trees(
    spark: SparkSession, forest: Forest, score_for: Label | None
) -> list[_Split | float]:
    """Extract the trees whose predictions are averaged to give the forest's output."""

    def get_leaf_prediction(leaf: Row) -> float:
        if score_for in forest.classes:
            return leaf.impurityStats[forest.classes.index(score_for)] / sum(
                leaf.impurityStats
            )
        return 0.0 if forest.classes else leaf.prediction

    def build_tree(nodes: Mapping[int, Row], node_id: int) -> _Split | float:
        node = nodes[node_id]
        if node.leftChild < 0:
            return get_leaf_prediction(node)
        split_values = node.split.leftCategoriesOrThreshold
        boundary = split_values[0] if node.split.numCategories < 0 else split_values
        return _Split(
            node.split.featureIndex,
            boundary,
            build_tree(nodes, node.leftChild),
            build_tree(nodes, node.rightChild),
        )

    folder = Folder.at(spark, None)
    forest.save(folder)
    # Skip classification trees with an empty bootstrap sample, as they do not contribute to the prediction.
    return [
        build_tree(nodes, 0)
        for nodes in read_trees(folder)
        if not forest.classes or any(nodes[0].impurityStats)
    ]


def _sum_tree_predictions(
    trees: Sequence[_Split | float],
    slots: np.ndarray,
    numbers: np.ndarray,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the sum and count of tree predictions for each variant over one partition.

    Variant ``i`` sets the feature at index ``slots[i]`` to the encoded value ``numbers[i]``.
    """
    totals, n_rows = np.zeros(len(slots)), 0
    for batch in batches:
        features = [column.to_numpy() for column in batch.columns]
        totals += sum(
            _sum_single_tree_predictions(tree, slots, numbers, features)
            for tree in trees
        )
        n_rows += batch.num_rows
    if n_rows:
        variants = np.arange(len(slots), dtype=np.int32)
        n_votes = np.full(len(slots), n_rows * len(trees), np.int64)
        yield pa.record_batch(
            [variants, totals, n_votes], names=["_variant", "total", "n_votes"]
        )


def _sum_single_tree_predictions(
    tree: _Split | float,
    slots: np.ndarray,
    numbers: np.ndarray,
    features: Sequence[np.ndarray],
) -> np.ndarray:
    """Sum one tree's predictions over a batch of rows, for each variant.

    The traversal tracks boolean masks of the variants that satisfy the path to a node, the rows that satisfy all of
    its splits and, for each predictor on the path, the rows that match when that predictor's splits are ignored.
    """
    totals = np.zeros(len(slots))
    stack = [(tree, np.ones(len(slots), bool), np.ones(len(features[0]), bool), {})]
    while stack:
        node, variant_mask, row_mask, relaxed_masks = stack.pop()
        if isinstance(node, float):
            row_counts = np.full(len(features), np.count_nonzero(row_mask))
            for slot, mask in relaxed_masks.items():
                row_counts[slot] = np.count_nonzero(mask)
            totals[variant_mask] += node * row_counts[slots[variant_mask]]
            continue
        left_rows = node.goes_left(features[node.slot])
        left_points = node.goes_left(numbers)
        branches = (node.left, left_rows, left_points), (
            node.right,
            ~left_rows,
            ~left_points,
        )
        for child, branch_rows, branch_points in branches:
            child_masks = {
                slot: mask & branch_rows
                for slot, mask in relaxed_masks.items()
                if slot != node.slot
            }
            child_masks[node.slot] = relaxed_masks.get(node.slot, row_mask)
            stack.append(
                (
                    child,
                    variant_mask & (branch_points | (slots != node.slot)),
                    row_mask & branch_rows,
                    child_masks,
                )
            )
    return totals
