"""Classical significance tests computed from aggregates. Statistics that are undefined for the data are null."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    covar_pop,
    explode,
    greatest,
    isnan,
    lit,
    posexplode,
    rint,
    signum,
    sqrt,
    stddev_pop,
    try_divide,
    var_samp,
    when,
)

from tallyfit.functions.columns import column, lookup_by_index, nan_as_null, quoted
from tallyfit.functions.distributions import chi_square_p_value, f_p_value, t_p_value
from tallyfit.operators.aggregate import has_multiple_values
from tallyfit.operators.frequencies import crosstab
from tallyfit.operators.missing import drop_incomplete
from tallyfit.sources.local import select_constants, local_table

P_VALUE_DECIMALS = 6


def with_rounded_p_value(df: DataFrame) -> DataFrame:
    """Round ``p_value`` to the precision used in reports."""
    return df.withColumn("p_value", F.round("p_value", P_VALUE_DECIMALS))


def chi_square(df: DataFrame, col1: str, col2: str) -> DataFrame:
    """Run Pearson's chi-square test of independence on rows with both values, without continuity correction."""
    observed = col("n_rows")
    row_fraction = observed / col("row_total")
    column_fraction = observed / col("column_total")
    # Fractions sum to 1 within each crosstab row, so their total is the number of rows; likewise for columns.
    dof = (rint(F.sum(row_fraction)) - 1) * (rint(F.sum(column_fraction)) - 1)
    # Empty cells contribute zero to this form of the statistic, so the crosstab can be sparse.
    statistic = when(
        dof > 0,
        F.sum(observed) * greatest(F.sum(row_fraction * column_fraction) - 1, lit(0.0)),
    )
    return (
        crosstab(drop_incomplete(df, [col1, col2]), col1, col2)
        .agg(
            coalesce(F.sum(observed), lit(0)).alias("n_rows"),
            statistic.alias("statistic"),
            coalesce(dof, lit(0)).cast("int").alias("dof"),
        )
        .withColumn("p_value", chi_square_p_value(col("statistic"), col("dof")))
    )


def hosmer_lemeshow(calibration_df: DataFrame) -> DataFrame:
    """Run the Hosmer-Lemeshow test on ``build_calibration_table`` output for a logistic model's training data."""
    n_rows = col("n_rows")
    expected = col("expected_yes")
    chi_square_term = try_divide(
        (col("n_yes") - expected) ** 2, expected * (1 - expected / n_rows)
    )
    dof = greatest(count("*") - 2, lit(0))
    return calibration_df.agg(
        coalesce(F.sum(n_rows), lit(0)).alias("n_rows"),
        when(dof > 0, F.sum(chi_square_term)).alias("statistic"),
        dof.cast("int").alias("dof"),
    ).withColumn("p_value", chi_square_p_value(col("statistic"), col("dof")))


def welch_t(df: DataFrame, columns: Sequence[str], is_positive: Column) -> DataFrame:
    """Run Welch's two-sided t-test per column on the positive group's mean minus the negative group's mean.

    Rows where ``is_positive`` is null are excluded from both groups.
    """
    group_filters = {"pos": col("group"), "neg": ~col("group")}
    pivot_exprs = [
        F.max(when(in_group, col(stat))).alias(f"{stat}_{suffix}")
        for stat in ("n", "mean", "variance")
        for suffix, in_group in group_filters.items()
    ]
    # Union in every column name so that a column with no values still gets an output row.
    names_df = select_constants(
        df.sparkSession, explode(lit(list(columns))).alias("column_name")
    )
    moments_df = _compute_group_moments(df, columns, is_positive).unionByName(
        names_df, allowMissingColumns=True
    )

    n_pos, n_neg = col("n_pos"), col("n_neg")
    se_sq_pos = col("variance_pos") / n_pos
    se_sq_neg = col("variance_neg") / n_neg
    se_sq = se_sq_pos + se_sq_neg
    is_testable = (n_pos > 1) & (n_neg > 1) & (se_sq > 0)
    t_value = when(is_testable, (col("mean_pos") - col("mean_neg")) / sqrt(se_sq))
    dof = when(
        is_testable,
        1
        / (
            (se_sq_pos / se_sq) ** 2 / (n_pos - 1)
            + (se_sq_neg / se_sq) ** 2 / (n_neg - 1)
        ),
    )
    return (
        moments_df.groupBy("column_name")
        .agg(*pivot_exprs)
        .withColumns({"t_value": t_value, "dof": dof})
        .withColumn("p_value", t_p_value(col("t_value"), col("dof")))
        .drop("variance_pos", "variance_neg")
        .fillna(0, ["n_pos", "n_neg"])
    )


def one_way_anova(df: DataFrame, columns: Sequence[str], group_col: str) -> DataFrame:
    """Run a one-way ANOVA F-test per column, comparing means across the non-null groups.

    ``eta_squared`` is the fraction of variance explained by the groups. Every column gets an output row.
    """
    n, mean = col("n"), col("mean")
    ss_within = (n - 1) * col("variance")
    ss_between = n * (mean - col("overall_mean")) ** 2
    moments_df = _compute_group_moments(df, columns, column(group_col))
    # One row per column, so it can be broadcast. Both sides of the join use all the moments and so share one scan.
    overall_df = moments_df.groupBy("column_name").agg(
        (F.sum(n * mean) / F.sum(n)).alias("overall_mean"),
        F.sum(ss_within).alias("within"),
    )
    dof_between = count("*") - 1
    dof_within = F.sum(n) - count("*")
    f_value = try_divide(
        try_divide(F.sum(ss_between), dof_between),
        try_divide(F.max("within"), dof_within),
    )
    has_eta_squared = (dof_between > 0) & (
        has_multiple_values(mean) | (F.max("within") > 0)
    )
    results_df = (
        moments_df.join(broadcast(overall_df), "column_name")
        .groupBy("column_name")
        .agg(
            F.sum(n).alias("n_values"),
            dof_between.alias("dof_between"),
            dof_within.alias("dof_within"),
            when(
                has_eta_squared,
                try_divide(F.sum(ss_between), F.sum(ss_between + ss_within)),
            ).alias("eta_squared"),
            f_value.alias("f_value"),
        )
        .withColumn(
            "p_value", f_p_value(col("f_value"), col("dof_between"), col("dof_within"))
        )
    )
    names_df = local_table(
        df.sparkSession, [(name,) for name in columns], "column_name string"
    )
    return names_df.join(results_df, "column_name", "left").fillna(
        0, ["n_values", "dof_between", "dof_within"]
    )


def correlation_table(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation and two-sided p-value for each column pair, using pairwise-complete rows."""
    pairs = list(combinations(columns, 2))
    if not pairs:
        raise ValueError("a correlation needs two columns")
    structs_sql = ", ".join(
        f"struct(double({quoted(a)}) AS a, double({quoted(b)}) AS b)" for a, b in pairs
    )
    a, b = col("pair.a"), col("pair.b")
    ratio = try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b))
    correlation = when(
        has_multiple_values(a) & has_multiple_values(b),
        when(F.abs(ratio) > 1, signum(ratio)).otherwise(ratio),
    )
    correlations_df = (
        df.selectExpr(f"posexplode(array({structs_sql})) AS (slot, pair)")
        .filter(a.isNotNull() & b.isNotNull() & ~isnan(a) & ~isnan(b))
        .groupBy("slot")
        .agg(count("*").alias("n_rows"), correlation.alias("correlation"))
    )
    indexed_pairs = [(slot, *pair) for slot, pair in enumerate(pairs)]
    names_df = local_table(
        df.sparkSession, indexed_pairs, "slot int, column_a string, column_b string"
    )
    r = col("correlation")
    dof = when(col("n_rows") > 2, col("n_rows") - 2)
    t_test_p_value = t_p_value(r * sqrt(try_divide(dof, 1 - r * r)), dof)
    p_value = when((F.abs(r) == 1) & dof.isNotNull(), 0.0).otherwise(t_test_p_value)
    return (
        names_df.join(correlations_df, "slot", "left")
        .drop("slot")
        .fillna(0, ["n_rows"])
        .withColumn("p_value", p_value)
    )


def _compute_group_moments(
    df: DataFrame, columns: Sequence[str], group: Column
) -> DataFrame:
    """Compute ``n``, ``mean`` and sample ``variance`` per ``column_name`` and non-null ``group`` that has values."""
    value = col("value")
    unpivot_expr = posexplode(
        array(*(nan_as_null(df, name) for name in columns))
    ).alias("slot", "value")
    return (
        df.select(group.alias("group"), unpivot_expr)
        .dropna()
        .groupBy("slot", "group")
        .agg(
            count("*").alias("n"),
            when(has_multiple_values(value), avg(value))
            .otherwise(F.min(value).cast("double"))
            .alias("mean"),
            when(has_multiple_values(value), var_samp(value))
            .otherwise(0.0)
            .alias("variance"),
        )
        .withColumn("column_name", lookup_by_index(columns, "slot"))
    )
