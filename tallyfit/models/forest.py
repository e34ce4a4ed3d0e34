"""MLlib random forest wrapper that preserves the original column names, categorical levels and class labels."""

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import Self

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_position, coalesce, col, expr, lit

from tallyfit.functions.columns import column, lookup_by_index, quoted, text_columns
from tallyfit.models.design import Design, FitError, count_levels, resolve_formula
from tallyfit.operators.metrics import Label
from tallyfit.operators.missing import drop_incomplete
from tallyfit.operators.sampling import DEFAULT_SEED, ROW_KEY, with_row_keys
from tallyfit.sources.local import local_table
from tallyfit.sources.storage import Folder, cached

# In MLlib, a training row takes about 20x its stored size in memory, so a full file block is too large for one task.
ROWS_PER_TASK = 500_000
MIN_TASKS = 8
TREES = "trees"

_MLLIB_COLUMNS = {
    "featuresCol": "_features",
    "labelCol": "_label",
    "predictionCol": "_prediction",
}


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters. ``n_bins`` limits the candidate split thresholds for a numeric predictor."""

    n_trees: int = 30
    max_depth: int = 5
    n_bins: int = 32
    seed: int = DEFAULT_SEED


DEFAULT_SETTINGS = ForestSettings()


@dataclass(frozen=True)
class Forest:
    """A fitted random forest. ``classes`` is empty for regression.

    A string predictor is a single categorical feature, split on subsets of levels, so it has one importance score.
    Training is deterministic for the same rows and seed, regardless of partitioning or core count.
    """

    design: Design
    classes: Sequence[Label]
    n_rows: int
    trees: RandomForestRegressionModel | RandomForestClassificationModel

    @classmethod
    def fit_regression(
        cls, df: DataFrame, formula: str, settings: ForestSettings = DEFAULT_SETTINGS
    ) -> Self:
        """Fit a regressor for a numeric label on the complete rows."""
        design, _, n_rows = _profile_training_data(df, formula, has_classes=False)
        estimator = RandomForestRegressor(**_estimator_params(design, settings))
        target = column(design.label).cast("double").alias("_label")
        return cls(
            design, [], n_rows, _fit_forest(estimator, df, design, n_rows, target)
        )

    @classmethod
    def fit_classification(
        cls, df: DataFrame, formula: str, settings: ForestSettings = DEFAULT_SETTINGS
    ) -> Self:
        """Fit a classifier for a string, integer or boolean label on the complete rows."""
        design, classes, n_rows = _profile_training_data(df, formula, has_classes=True)
        label = column(design.label)
        params = _estimator_params(design, settings)
        estimator = RandomForestClassifier(
            **params, probabilityCol="_chances", rawPredictionCol="_votes"
        )
        metadata = {"ml_attr": {"type": "nominal", "num_vals": max(len(classes), 2)}}
        target = (
            (array_position(lit(classes), label) - 1)
            .cast("double")
            .alias("_label", metadata=metadata)
        )
        return cls(
            design, classes, n_rows, _fit_forest(estimator, df, design, n_rows, target)
        )

    def predict(self, df: DataFrame, score_for: Label | None = None) -> DataFrame:
        """Add a ``prediction`` column and, if ``score_for`` is given, that class's probability as ``score``.

        Every row is scored. Null or unseen levels are imputed with the most frequent level, and missing numeric values
        follow the branch above the split threshold.
        """
        prediction = col("_prediction")
        output_cols = {}
        if score_for in self.classes:
            output_cols["score"] = vector_to_array(col("_chances"))[
                self.classes.index(score_for)
            ]
        elif score_for is not None:
            output_cols["score"] = lit(0.0)
        output_cols["prediction"] = (
            lookup_by_index(self.classes, prediction.cast("int"))
            if self.classes
            else prediction
        )
        scored_df = self.trees.transform(df.select("*", _features(self.design)))
        return scored_df.withColumns(output_cols).drop(
            "_features", "_prediction", "_chances", "_votes"
        )

    def importance_table(self, spark: SparkSession) -> DataFrame:
        """Return each ``feature`` and its ``importance`` (mean normalised impurity decrease), highest first."""
        rows = sorted(
            zip(self.design.predictors, self.trees.featureImportances.toArray()),
            key=lambda row: -row[1],
        )
        return local_table(spark, rows, "feature string, importance double")

    def tree_table(self, spark: SparkSession) -> DataFrame:
        """Summarise each tree, numbered from 1: training data dimensions, weight, depth and node count."""
        rows = [
            (
                tree_no,
                self.n_rows,
                len(self.design.predictors),
                weight,
                tree.depth,
                tree.numNodes,
            )
            for tree_no, (tree, weight) in enumerate(
                zip(self.trees.trees, self.trees.treeWeights), start=1
            )
        ]
        schema = "tree_no int, n_rows bigint, n_predictors int, weight double, depth int, n_nodes int"
        return local_table(spark, rows, schema)

    def save(self, folder: Folder) -> None:
        """Write the trees in MLlib's native format, then a manifest with the design, classes and row count."""
        self.trees.write().overwrite().save(folder.claim(TREES))
        folder.write_manifest(
            {
                "design": asdict(self.design),
                "classes": self.classes,
                "n_rows": self.n_rows,
            }
        )

    @classmethod
    def load(cls, folder: Folder) -> Self:
        """Load a model written by ``save``."""
        saved = folder.read_manifest()
        model_cls = (
            RandomForestClassificationModel
            if saved["classes"]
            else RandomForestRegressionModel
        )
        return cls(
            Design(**saved["design"]),
            saved["classes"],
            saved["n_rows"],
            model_cls.load(folder.path_of(TREES)),
        )


def encode_predictor(design: Design, predictor: str) -> Column:
    """Encode a predictor as the double used in tree splits: its value if numeric, or its level index if categorical."""
    if predictor in design.levels:
        return coalesce(
            design.by_level(predictor, range(len(design.levels[predictor]))), lit(0.0)
        )
    return expr(f"coalesce(double({quoted(predictor)}), double('NaN'))")


def _profile_training_data(
    df: DataFrame, formula: str, has_classes: bool
) -> tuple[Design, list[Label], int]:
    """Compute the design, sorted class labels and number of complete rows in a single scan."""
    label, predictors = resolve_formula(formula, df.columns)
    complete_df = drop_incomplete(df, [label, *predictors])
    counts = count_levels(
        complete_df, text_columns(df, predictors) + ([label] if has_classes else [])
    )
    n_rows = (
        sum(next(iter(counts.values())).values()) if counts else complete_df.count()
    )
    return (
        Design.from_counts(label, predictors, counts),
        sorted(counts.get(label, ())),
        n_rows,
    )


def _fit_forest(
    estimator: Estimator, df: DataFrame, design: Design, n_rows: int, target: Column
) -> Model:
    if not n_rows:
        raise FitError(f"no row is complete in {design.label!r} and its predictors")
    cols = [quoted(name) for name in (design.label, *design.predictors)]
    # Bootstrap weights depend on partitioning and row order, so derive both from row values alone for reproducibility.
    keyed_df = with_row_keys(
        design.complete_rows(df).select(*cols),
        max(math.ceil(n_rows / ROWS_PER_TASK), MIN_TASKS),
    )
    with cached(keyed_df.sortWithinPartitions(ROW_KEY).drop(ROW_KEY)) as sorted_df:
        return estimator.fit(sorted_df.select(target, _features(design)))


def _estimator_params(design: Design, settings: ForestSettings) -> dict:
    return _MLLIB_COLUMNS | {
        "numTrees": settings.n_trees,
        "maxDepth": settings.max_depth,
        "maxBins": max([settings.n_bins, *map(len, design.levels.values())]),
        "seed": settings.seed,
    }


def _features(design: Design) -> Column:
    """Assemble the predictors into an MLlib vector, with metadata marking the categorical features as nominal."""
    cols = []
    attributes = {"numeric": [], "nominal": []}
    for position, name in enumerate(design.predictors):
        cols.append(encode_predictor(design, name))
        if name in design.levels:
            attributes["nominal"].append(
                {"idx": position, "name": name, "num_vals": len(design.levels[name])}
            )
        else:
            attributes["numeric"].append({"idx": position, "name": name})
    metadata = {
        "attrs": {attr_type: attrs for attr_type, attrs in attributes.items() if attrs},
        "num_attrs": len(cols),
    }
    return array_to_vector(array(*cols)).alias(
        "_features", metadata={"ml_attr": metadata}
    )
