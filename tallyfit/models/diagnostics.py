"""Linear model diagnostics: leverage, influence, multicollinearity and residual tests."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, concat, lit, try_divide, when

from tallyfit.functions.columns import column
from tallyfit.functions.distributions import chi_square_p_value
from tallyfit.functions.numbers import row_sum, weighted_sum
from tallyfit.models.design import Design
from tallyfit.models.factor import Factor, factorise, factorise_groups
from tallyfit.models.linear import LinearModel, factorise_design, terms_and_label
from tallyfit.sources.local import local_table

# Conventional thresholds: twice the mean leverage, and a Cook's distance of 4 / n_rows.
HIGH_LEVERAGE_FACTOR = 2
INFLUENCE_FACTOR = 4
# A row with leverage this close to 1 is fitted exactly regardless of its label, so its Cook's distance is undefined.
FULL_LEVERAGE_TOLERANCE = 1e-9


def with_leverage(df: DataFrame, model: LinearModel) -> DataFrame:
    """Return the complete rows with ``leverage`` (the hat matrix diagonal) and an ``is_high`` flag.

    The hat matrix is never materialised: each entry is a sum of squared linear combinations of that row's terms.
    """
    fit = model.solution
    design = model.design
    features = model.design.features()
    weights = {idx: row for idx, row in zip(fit.kept, fit.whitener) if any(row)}
    # Complete rows have no null terms. Marking them non-nullable avoids null checks that make the generated code
    # too large for the JIT.
    terms = {
        f"_term_{idx}": coalesce(features[idx - 1], lit(0.0)) if idx else lit(1.0)
        for idx in weights
    }
    coordinates = [
        weighted_sum({name: weight for name, weight in zip(terms, axis) if weight})
        for axis in zip(*weights.values())
    ]
    level_leverage = lit(0.0)
    if fit.level_sizes:
        level_leverage = 1 / design.by_level(design.widest_category, fit.level_sizes)
        centres = (
            design.by_level(design.widest_category, axis)
            for axis in zip(*fit.level_centres)
        )
        coordinates = [
            coordinate - centre for coordinate, centre in zip(coordinates, centres)
        ]
    return (
        design.complete_rows(df)
        .withColumns(terms)
        .withColumn(
            "leverage",
            row_sum(
                [level_leverage, *(F.pow(coordinate, 2) for coordinate in coordinates)]
            ),
        )
        .withColumn(
            "is_high", col("leverage") * fit.n_rows > HIGH_LEVERAGE_FACTOR * fit.rank
        )
        .drop(*terms)
    )


def with_cooks_distance(df: DataFrame, model: LinearModel) -> DataFrame:
    """Add fitted values (``fitted``) and Cook's distance (``cooks_d``) to the output of ``with_leverage``."""
    fit, leverage = model.solution, col("leverage")
    deleted_residual = (column(model.design.label) - col("fitted")) / (1 - leverage)
    distance = try_divide(
        F.pow(deleted_residual, 2) * leverage, lit(fit.rank * (fit.dispersion or 0.0))
    )
    return (
        with_leverage(df, model)
        .withColumn("fitted", model.prediction())
        .withColumn("cooks_d", when(1 - leverage > FULL_LEVERAGE_TOLERANCE, distance))
    )


def refit_without_influential(df: DataFrame, model: LinearModel) -> LinearModel:
    """Refit the same design, excluding rows whose Cook's distance exceeds the conventional threshold."""
    design = model.design
    # Grouping by the flag evaluates Cook's distance once per row; a filter would recompute it for every reference.
    is_influential = when(
        col("cooks_d") * model.solution.n_rows > INFLUENCE_FACTOR, 1
    ).otherwise(0)
    factors = factorise_groups(
        with_cooks_distance(df, model), terms_and_label(design), is_influential
    )
    return LinearModel(
        design, factors.get(0, Factor.empty(len(model.terms) + 1)).regress()
    )


def compare_coefficients(
    spark: SparkSession, before: LinearModel, after: LinearModel
) -> DataFrame:
    """Compare the estimates and row counts of two fits of the same terms. A rank-deficient fit has null estimates."""

    def get_estimates(model: LinearModel) -> Sequence[float | None]:
        return (
            model.solution.coefficients
            if model.solution.is_unique
            else [None] * len(model.terms)
        )

    row_counts = (before.solution.n_rows, after.solution.n_rows)
    rows = [
        (*term_row, *row_counts)
        for term_row in zip(before.terms, get_estimates(before), get_estimates(after))
    ]
    schema = "term string, estimate_before double, estimate_after double, n_before bigint, n_after bigint"
    return local_table(spark, rows, schema)


def variance_inflation_factors(df: DataFrame, formula: str) -> DataFrame:
    """Regress each ``term`` on the others and return its ``r_squared`` and variance inflation factor (``vif``).

    ``vif`` is null for a perfectly collinear term, and both values are null for a constant term.
    """
    design = Design.fit(df, formula)
    factor = factorise_design(df, design)
    rows = []
    for position, term in enumerate(design.terms, start=1):
        tss = factor.unexplained(position, [0])
        rss = factor.unexplained(
            position,
            [other for other in range(len(design.terms) + 1) if other != position],
        )
        rows.append((term, 1 - rss / tss if tss else None, tss / rss if rss else None))
    return local_table(
        df.sparkSession, rows, "term string, r_squared double, vif double"
    )


def residual_tests(df: DataFrame, model: LinearModel) -> DataFrame:
    """Test the residuals for normality and heteroscedasticity in one additional pass over the training data.

    ``normality`` is the Jarque-Bera test and ``constant_variance`` is the studentised Breusch-Pagan test. The
    statistic is null when a test is undefined for the data, for example after a perfect fit.
    """
    fit, design = model.solution, model.design
    jarque_bera = breusch_pagan = None
    if fit.dispersion:
        scaled_residual = (column(design.label) - model.prediction()) / math.sqrt(
            fit.dispersion
        )
        resid_df = design.complete_rows(df).withColumn("_residual", scaled_residual)
        residual = col("_residual")
        factor = factorise(
            resid_df,
            concat(design.features(), array(residual, residual**2)),
            len(design.terms) + 2,
        )
        # The cross products of the residuals and their squares are the sums of their second to fourth powers.
        (m2, m3), (_, m4) = (
            factor.triangle[:, -2:].T @ factor.triangle[:, -2:] / fit.n_rows
        )
        jarque_bera = fit.n_rows * (m3**2 / m2**3 / 6 + (m4 / m2**2 - 3) ** 2 / 24)
        auxiliary_fit = factor.regress(fit.kept[1:])
        if fit.rank > 1 and auxiliary_fit.total_ss:
            breusch_pagan = fit.n_rows * max(
                1 - auxiliary_fit.residual_ss / auxiliary_fit.total_ss, 0.0
            )
    tests = [
        ("normality", fit.n_rows, jarque_bera, 2),
        ("constant_variance", fit.n_rows, breusch_pagan, max(fit.rank - 1, 0)),
    ]
    tests_df = local_table(
        df.sparkSession,
        tests,
        "test_name string, n_rows bigint, statistic double, dof int",
    )
    return tests_df.withColumn(
        "p_value", chi_square_p_value(col("statistic"), col("dof"))
    )
