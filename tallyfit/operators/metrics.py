"""Regression and classification metrics, computed over rows that have both an actual and a predicted value.

Summaries return one overall row and, with ``by``, one row per group; ``grain`` identifies the aggregation level.
Division by zero returns null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, try_divide, var_pop, when

from tallyfit.functions.columns import column, nan_as_null
from tallyfit.operators.aggregate import subtotals, has_multiple_values
from tallyfit.operators.missing import drop_incomplete

Label = str | int | bool


def with_residuals(df: DataFrame, actual: str, predicted: str) -> DataFrame:
    """Add the mean actual value ``y_avg``, the residual ``res``, its square ``sq_res`` and ``sq_tot``.

    ``sq_tot`` is the squared deviation of the actual value from the mean.
    """
    y_avg = drop_incomplete(df, [actual, predicted]).agg(avg(column(actual))).scalar()
    y = nan_as_null(df, actual).cast("double")
    residual = y - nan_as_null(df, predicted)
    deviation = y - col("y_avg")
    residual_cols = {
        "res": residual,
        "sq_res": residual * residual,
        "sq_tot": deviation * deviation,
    }
    return df.withColumn("y_avg", y_avg).withColumns(residual_cols)


def mean_errors(actual: str, predicted: str) -> list[Column]:
    """Return aggregates for ``n_rows``, the mean squared error ``mse`` and the mean absolute error ``mae``."""
    error = column(actual).cast("double") - column(predicted)
    return [
        count("*").alias("n_rows"),
        avg(error * error).alias("mse"),
        avg(F.abs(error)).alias("mae"),
    ]


def r_squared(actual: str, predicted: str) -> Column:
    """Return the ``r_squared`` aggregate about the same rows' mean. May be negative; null for constant actuals."""
    y = column(actual).cast("double")
    error = y - column(predicted)
    return when(
        has_multiple_values(y), 1 - try_divide(avg(error * error), var_pop(y))
    ).alias("r_squared")


def regression_summary(
    df: DataFrame, actual: str, predicted: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the MSE, MAE, R squared and mean absolute percentage error of numeric predictions in one scan.

    ``mape`` is a fraction and excludes the ``n_zero_actual`` rows whose actual value is zero.
    """
    y = column(actual).cast("double")
    return subtotals(
        drop_incomplete(df, [actual, predicted]),
        by,
        *mean_errors(actual, predicted),
        r_squared(actual, predicted),
        count_if(y == 0).alias("n_zero_actual"),
        avg(F.abs(try_divide(y - column(predicted), y))).alias("mape"),
    )


def with_confusion_flags(
    df: DataFrame, actual: str, predicted: str, positive: Label
) -> DataFrame:
    """Add the 0/1 flags ``tp``, ``tn``, ``fp`` and ``fn``. All classes other than ``positive`` count as negative."""
    conditions = _confusion_cells(actual, predicted, positive)
    return df.withColumns({name: cond.cast("int") for name, cond in conditions.items()})


def classification_summary(
    df: DataFrame, actual: str, predicted: str, positive: Label, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the confusion matrix, class counts, accuracy, and positive-class precision and recall in one scan."""
    counts = {
        name: count_if(cond)
        for name, cond in _confusion_cells(actual, predicted, positive).items()
    }
    tp, tn, fp, fn = counts.values()
    metrics = counts | {
        "positive": tp + fn,
        "negative": tn + fp,
        "total": tp + tn + fp + fn,
        "precision_yes": try_divide(tp, tp + fp),
        "recall_yes": try_divide(tp, tp + fn),
        "accuracy": try_divide(tp + tn, tp + tn + fp + fn),
    }
    complete_df = drop_incomplete(df, [actual, predicted])
    return subtotals(
        complete_df, by, *(metric.alias(name) for name, metric in metrics.items())
    )


def _confusion_cells(actual: str, predicted: str, positive: Label) -> dict[str, Column]:
    cell_index = 2 * (column(actual) == positive).cast("int") + (
        column(predicted) == positive
    ).cast("int")
    return {
        "tp": cell_index == 3,
        "tn": cell_index == 0,
        "fp": cell_index == 1,
        "fn": cell_index == 2,
    }
