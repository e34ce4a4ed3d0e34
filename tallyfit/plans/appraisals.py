"""Jobs that evaluate third-party appraisers' home value estimates against the values observed later."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyfit.functions.columns import nan_as_null
from tallyfit.functions.numbers import yes_if_above
from tallyfit.operators.metrics import (
    classification_summary,
    regression_summary,
    with_residuals,
)
from tallyfit.operators.missing import drop_incomplete
from tallyfit.operators.separation import (
    compute_roc_auc,
    build_gains_table,
    compute_ks_statistic,
)
from tallyfit.plans.housing import HIGH_VALUE_THRESHOLD
from tallyfit.sources.tables import read_table


def residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each complete appraisal's residual and its observed value's squared deviation from the overall mean."""
    estimates_df = read_table(spark, data_dir, "appraisals").select(
        "appraisal_id", "medv", "estimate"
    )
    return with_residuals(
        drop_incomplete(estimates_df, ["medv", "estimate"]), "medv", "estimate"
    )


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute regression error metrics for the estimates, overall and per appraiser."""
    return regression_summary(
        read_table(spark, data_dir, "appraisals"), "medv", "estimate", by=["appraiser"]
    )


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute classification metrics for high-value verdicts that are exactly Yes or No, overall and per appraiser."""
    verdicts_df = drop_incomplete(read_table(spark, data_dir, "appraisals"), ["medv"])
    labelled_df = verdicts_df.filter(col("verdict").isin("Yes", "No")).withColumn(
        "y", yes_if_above(col("medv"), HIGH_VALUE_THRESHOLD)
    )
    return classification_summary(
        labelled_df, "y", "verdict", positive="Yes", by=["appraiser"]
    )


def ks_statistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the KS statistic and the estimate threshold that best separates high-value tracts from the rest."""
    appraisals_df = read_table(spark, data_dir, "appraisals")
    return compute_ks_statistic(
        appraisals_df,
        "estimate",
        nan_as_null(appraisals_df, "medv") > HIGH_VALUE_THRESHOLD,
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC AUC of the estimate as a score for high-value tracts."""
    appraisals_df = read_table(spark, data_dir, "appraisals")
    return compute_roc_auc(
        appraisals_df,
        "estimate",
        nan_as_null(appraisals_df, "medv") > HIGH_VALUE_THRESHOLD,
    )


def decile_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gains table for high-value tracts by estimate decile, starting with the highest estimates."""
    appraisals_df = read_table(spark, data_dir, "appraisals")
    return build_gains_table(
        appraisals_df,
        "estimate",
        nan_as_null(appraisals_df, "medv") > HIGH_VALUE_THRESHOLD,
    )
