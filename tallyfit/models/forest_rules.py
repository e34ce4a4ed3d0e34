"""Extract human-readable decision rules from a saved random forest."""

import json
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame, Row

from tallyfit.models.design import Design
from tallyfit.models.forest import TREES
from tallyfit.operators.metrics import Label
from tallyfit.sources.local import local_table
from tallyfit.sources.storage import Folder

_NODE_SCHEMA = (
    "tree_no int, node_no int, parent_no int, depth int, is_leaf boolean, rule string, split_feature string, "
    "split_condition string, n_rows bigint, impurity double, predicted_value double, predicted_class string"
)


def read_node_table(folder: Folder) -> DataFrame:
    """Read a saved forest into a DataFrame with one row per node.

    ``rule`` is the SQL predicate under which a complete row with known levels reaches the node, and
    ``split_condition`` routes it to the left child. ``n_rows`` is the number of rows in the tree's bootstrap sample
    that reached the node. For classification, ``predicted_value`` is the fraction of them in ``predicted_class``.
    """
    manifest = folder.read_manifest()
    design = Design(**manifest["design"])
    rows = [
        (tree_no, *node_row)
        for tree_no, nodes in enumerate(read_trees(folder), start=1)
        for node_row in _iter_node_rows(nodes, design, manifest["classes"])
    ]
    return local_table(folder.spark, rows, _NODE_SCHEMA)


def read_trees(folder: Folder) -> list[dict[int, Row]]:
    """Read each tree of a saved forest as a mapping from node ID to MLlib node data. The root is node 0."""
    trees = {}
    for tree_id, node in (
        (folder / TREES).read("data").select("treeID", "nodeData").collect()
    ):
        trees.setdefault(tree_id, {})[node.id] = node
    return [nodes for _, nodes in sorted(trees.items())]


def _iter_node_rows(
    nodes: Mapping[int, Row], design: Design, classes: Sequence[Label]
) -> Iterator[tuple]:
    stack = [(nodes[0], None, [])]
    while stack:
        node, parent_no, path = stack.pop()
        is_leaf = node.leftChild < 0
        feature = None
        left_condition = None
        if not is_leaf:
            feature = design.predictors[node.split.featureIndex]
            left_condition, right_condition = _split_conditions(
                design, feature, node.split.leftCategoriesOrThreshold
            )
            stack.append(
                (nodes[node.rightChild], node.id + 1, [*path, right_condition])
            )
            stack.append((nodes[node.leftChild], node.id + 1, [*path, left_condition]))
        node_fields = (
            node.id + 1,
            parent_no,
            len(path),
            is_leaf,
            " AND ".join(path) or "true",
        )
        yield *node_fields, feature, left_condition, node.rawCount, node.impurity, *_prediction(
            node, classes
        )


def _split_conditions(
    design: Design, feature: str, split_values: Sequence[float]
) -> tuple[str, str]:
    name = feature if feature.isidentifier() and feature.isascii() else f"`{feature}`"
    if feature not in design.levels:
        return f"{name} <= {split_values[0]!r}", f"{name} > {split_values[0]!r}"
    levels = ", ".join(
        json.dumps(design.levels[feature][int(idx)], ensure_ascii=False)
        for idx in split_values
    )
    return f"{name} IN ({levels})", f"{name} NOT IN ({levels})"


def _prediction(node: Row, classes: Sequence[Label]) -> tuple[float | None, str | None]:
    if not classes:
        return node.prediction, None
    class_idx = int(node.prediction)
    total_weight = sum(node.impurityStats)
    return node.impurityStats[class_idx] / total_weight if total_weight else None, str(
        classes[class_idx]
    )
