"""Binary class separation metrics, computed exactly over all distinct scores without binning.

Rows are first aggregated by score, so ties are handled together and a very frequent score does not cause skew. Rows
with a missing score or label are excluded.
"""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    floor,
    lit,
    struct,
    try_divide,
    when,
)

from tallyfit.functions.columns import nan_as_null
from tallyfit.operators.ordering import with_running_counts


def compute_ks_statistic(
    df: DataFrame, score_col: str, is_positive: Column
) -> DataFrame:
    """Return one row with the class counts, the Kolmogorov-Smirnov statistic ``ks``, and ``at_score``.

    ``at_score`` is the lowest score at which the CDF gap is largest. It and ``ks`` are null if a class is empty.
    """
    # Cross-multiply to keep the gaps integral, so ties compare exactly.
    gap = F.abs(
        col("no").cast("decimal(19,0)") * col("yes_total")
        - col("yes").cast("decimal(19,0)") * col("no_total")
    )
    max_gap = F.max(struct(gap.alias("gap"), (-col("score")).alias("negated_score")))
    n_yes, n_no = _class_count_aggregates()
    n_pairs = n_yes.cast("double") * n_no
    return _cumulative_counts_by_score(df, score_col, is_positive).agg(
        n_yes.alias("n_yes"),
        n_no.alias("n_no"),
        try_divide(max_gap["gap"].cast("double"), n_pairs).alias("ks"),
        when(n_pairs > 0, -max_gap["negated_score"]).alias("at_score"),
    )


def compute_roc_auc(df: DataFrame, score_col: str, is_positive: Column) -> DataFrame:
    """Return one row with the class counts, the area under the ROC curve ``auc`` (ties count half), and ``gini``."""
    n_yes, n_no = _class_count_aggregates()
    u_statistic = F.sum(col("yes_here") * (col("no") - col("no_here") / 2))
    auc = try_divide(u_statistic, n_yes.cast("double") * n_no)
    return _cumulative_counts_by_score(df, score_col, is_positive).agg(
        n_yes.alias("n_yes"),
        n_no.alias("n_no"),
        auc.alias("auc"),
        (2 * auc - 1).alias("gini"),
    )


def build_gains_table(
    df: DataFrame, score_col: str, is_positive: Column, n_bands: int = 10
) -> DataFrame:
    """Build a cumulative gains table over bands of roughly equal size, numbered by descending score.

    ``yes_captured`` and ``no_captured`` are the fractions of each class in this band or a higher-scoring one, and
    ``lift`` is the band's positive rate divided by the overall rate. Ties share a band, so a band may be absent.
    """

    def compute_capture_rate(label: str) -> Column:
        total = col(f"{label}_total")
        n_below = col(label) - col(f"{label}_here")
        return F.max(try_divide(total - n_below, total)).alias(f"{label}_captured")

    n_rows, n_yes = F.sum("n_here"), F.sum("yes_here")
    return _group_by_score_band(df, score_col, is_positive, n_bands).agg(
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
        n_rows.alias("n_rows"),
        n_yes.alias("n_yes"),
        compute_capture_rate("yes"),
        compute_capture_rate("no"),
        try_divide(n_yes / n_rows, F.max(col("yes_total") / col("n_total"))).alias(
            "lift"
        ),
    )


def build_calibration_table(
    df: DataFrame, probability_col: str, is_positive: Column, n_bands: int = 10
) -> DataFrame:
    """Return observed (``n_yes``) and expected (``expected_yes``) positives for each ``build_gains_table`` band."""
    return _group_by_score_band(df, probability_col, is_positive, n_bands).agg(
        F.sum("n_here").alias("n_rows"),
        F.sum("yes_here").alias("n_yes"),
        F.sum(col("n_here") * col("score")).alias("expected_yes"),
    )


def _group_by_score_band(
    df: DataFrame, score_col: str, is_positive: Column, n_bands: int
) -> GroupedData:
    row_counts = {
        "n_here": col("yes_here") + col("no_here"),
        "n_total": col("yes_total") + col("no_total"),
    }
    n_higher = col("n_total") - col("yes") - col("no")
    band = (floor(n_higher * n_bands / col("n_total")) + 1).cast("int")
    return (
        _cumulative_counts_by_score(df, score_col, is_positive)
        .withColumns(row_counts)
        .groupBy(band.alias("band"))
    )


def _class_count_aggregates() -> tuple[Column, Column]:
    return coalesce(F.sum("yes_here"), lit(0)), coalesce(F.sum("no_here"), lit(0))


def _cumulative_counts_by_score(
    df: DataFrame, score_col: str, is_positive: Column
) -> DataFrame:
    """Return each class's count (``yes_here``), inclusive running count (``yes``) and total (``yes_total``) by score."""
    counts_df = (
        df.select(
            nan_as_null(df, score_col).cast("double").alias("score"),
            is_positive.alias("is_yes"),
        )
        .dropna()
        .groupBy("score")
        .agg(
            count_if("is_yes").alias("yes_here"),
            count_if(~col("is_yes")).alias("no_here"),
        )
    )
    return with_running_counts(
        counts_df, ["score"], {"yes": "yes_here", "no": "no_here"}
    )
