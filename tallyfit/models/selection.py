"""Cross-validation and feature selection for linear models in one or two passes over the data."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from tallyfit.functions.columns import column
from tallyfit.models.design import Design
from tallyfit.models.factor import Factor, factorise_groups
from tallyfit.models.linear import LinearModel, factorise_design, terms_and_label
from tallyfit.operators.metrics import mean_errors, r_squared
from tallyfit.operators.sampling import DEFAULT_SEED, assign_fold
from tallyfit.sources.local import local_table

# AIC values within this relative tolerance are treated as tied, to ignore floating-point noise.
_TIE_TOLERANCE = 1e-13


def cross_validate(
    df: DataFrame, formula: str, key: str, n_folds: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Run k-fold cross-validation and return the test metrics for each non-empty fold.

    The first pass factorises every fold, and the second scores each row with the model trained on the other folds.
    Metrics are null where that model has no unique solution.
    """
    design = Design.fit(df, formula)
    folds_df = design.complete_rows(df).withColumn(
        "_fold", assign_fold(key, n_folds, seed)
    )
    fold = col("_fold")
    factors = factorise_groups(folds_df, terms_and_label(design), fold)

    train_sizes = []
    prediction = lit(None).cast("double")
    for fold_id, test_factor in factors.items():
        train_factors = (
            factor for other_id, factor in factors.items() if other_id != fold_id
        )
        solution = sum(train_factors, Factor.empty(len(test_factor.triangle))).regress()
        train_sizes.append((fold_id, solution.n_rows))
        if solution.is_unique:
            prediction = when(
                fold == fold_id, LinearModel(design, solution).prediction()
            ).otherwise(prediction)

    metrics_df = (
        folds_df.select(
            fold.alias("fold"),
            column(design.label).alias("actual"),
            prediction.alias("predicted"),
        )
        .groupBy("fold")
        .agg(*mean_errors("actual", "predicted"), r_squared("actual", "predicted"))
        .withColumnRenamed("n_rows", "n_test")
    )
    return local_table(df.sparkSession, train_sizes, "fold int, n_train bigint").join(
        metrics_df, "fold"
    )


def forward_selection(df: DataFrame, formula: str) -> DataFrame:
    """Starting from the intercept-only model, add the predictor that lowers the AIC most until none improves it.

    Returns a zero-based ``step_no``, the predictor ``added`` and the ``aic``. All models use the complete cases for
    the full formula. Ties go to the earlier predictor, and a categorical predictor is added with all its levels.
    """
    design = Design.fit(df, formula)
    factor = factorise_design(df, design)
    remaining, selected = design.positions, []
    current = factor.regress(selected)
    steps = [(0, None, current.aic if factor.n_rows else None)]
    while True:
        candidates = {
            name: factor.regress([*selected, *positions])
            for name, positions in remaining.items()
        }
        improved = {
            name: fit
            for name, fit in candidates.items()
            if fit.rank > current.rank and fit.aic < current.aic
        }
        if not improved:
            return local_table(
                df.sparkSession, steps, "step_no int, added string, aic double"
            )
        min_aic = min(fit.aic for fit in improved.values())
        added = next(
            name
            for name, fit in improved.items()
            if math.isclose(fit.aic, min_aic, rel_tol=_TIE_TOLERANCE)
        )
        current = improved[added]
        selected += remaining.pop(added)
        steps.append((len(steps), added, current.aic))
