"""Ordinary least squares (OLS) regression with an intercept, equivalent to a Gaussian generalised linear model."""

from dataclasses import asdict, dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, concat, lit, try_divide

from tallyfit.functions.columns import column
from tallyfit.functions.distributions import t_p_value
from tallyfit.models.absorbed import regress_by_level
from tallyfit.models.design import INTERCEPT, Design, FitError
from tallyfit.models.factor import Factor, LeastSquares, factorise
from tallyfit.sources.local import local_table
from tallyfit.sources.storage import Folder


def terms_and_label(design: Design) -> Column:
    """Build an array of a complete row's terms followed by its label, as ``Factor.regress`` expects."""
    return concat(design.features(), array(column(design.label).cast("double")))


def factorise_design(df: DataFrame, design: Design) -> Factor:
    """Compute the R factor of the intercept, terms and label over the complete rows."""
    return factorise(
        design.complete_rows(df), terms_and_label(design), len(design.terms) + 1
    )


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear model. Scoring is a column expression, so it needs no Python worker and supports streaming."""

    design: Design
    solution: LeastSquares

    @classmethod
    def fit(cls, df: DataFrame, formula: str) -> Self:
        """Fit on the complete rows, dropping terms that are linearly dependent on earlier ones.

        The highest-cardinality categorical predictor is absorbed as a fixed effect: it needs one value per row
        regardless of cardinality, and precedes all other terms in the linear dependence check.
        """
        design = Design.fit(df, formula)
        absorbed_col = design.widest_category
        if absorbed_col is None:
            return cls(design, factorise_design(df, design).regress())
        reduced = design.without(absorbed_col)
        indices = design.positions[absorbed_col]
        level = design.by_level(absorbed_col, range(len(indices) + 1))
        train_df = design.complete_rows(df)
        return cls(
            design,
            regress_by_level(
                train_df,
                terms_and_label(reduced),
                len(reduced.terms) + 1,
                level,
                indices,
            ),
        )

    @property
    def terms(self) -> list[str]:
        """The coefficient names, starting with the intercept."""
        return [INTERCEPT, *self.design.terms]

    @property
    def aic(self) -> float | None:
        """The Akaike information criterion, or None for a perfect fit."""
        return self.solution.aic if self.solution.residual_ss else None

    def require_identifiable(self) -> Self:
        """Raise ``FitError`` unless every term has a unique estimate and a standard error."""
        if self.solution.n_rows <= len(self.terms):
            raise FitError(
                f"{self.solution.n_rows} complete rows are too few for {len(self.terms)} terms"
            )
        independent_cols = set(self.solution.kept)
        dependent_terms = [
            term
            for position, term in enumerate(self.terms)
            if position not in independent_cols
        ]
        if dependent_terms:
            raise FitError(
                f"the terms {dependent_terms} are linearly dependent on earlier ones"
            )
        return self

    def prediction(self) -> Column:
        """Return the predicted value, or null for a missing predictor, an unseen level or an empty training set."""
        if not self.solution.n_rows:
            return lit(None).cast("double")
        return self.design.linear_predictor(self.solution.coefficients)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column. The label column is not required."""
        return df.withColumn("prediction", self.prediction())

    def coefficient_table(self, spark: SparkSession) -> DataFrame:
        """Return each term's estimate, standard error, t-value and two-sided p-value; null for dropped terms."""
        fit = self.solution
        independent_cols = set(self.solution.kept)
        std_errors = self.solution.std_errors
        rows = [
            (
                term,
                fit.coefficients[position] if position in independent_cols else None,
                std_errors.get(position),
            )
            for position, term in enumerate(self.terms)
        ]
        return (
            local_table(spark, rows, "term string, estimate double, std_error double")
            .withColumn("t_value", try_divide("estimate", "std_error"))
            .withColumn("p_value", t_p_value(col("t_value"), lit(fit.residual_dof)))
        )

    def goodness_of_fit(self, spark: SparkSession) -> DataFrame:
        """Return one row of training metrics: deviances, dispersion, R-squared and AIC. Undefined metrics are null."""
        fit = self.solution
        deviances = (fit.residual_ss, fit.total_ss) if fit.n_rows else (None, None)
        r2 = 1 - fit.residual_ss / fit.total_ss if fit.total_ss else None
        adj_r2 = (
            1 - fit.dispersion * (fit.n_rows - 1) / fit.total_ss
            if fit.total_ss and fit.residual_dof
            else None
        )
        return local_table(
            spark,
            [(fit.n_rows, fit.rank, *deviances, fit.dispersion, r2, adj_r2, self.aic)],
            "n_rows bigint, n_terms int, deviance double, null_deviance double, dispersion double, "
            "r_squared double, adj_r_squared double, aic double",
        )

    def save(self, folder: Folder) -> None:
        """Write both human-readable summary tables, then the design and solution as a JSON manifest."""
        spark = folder.spark
        folder.write_all(
            coefficients=self.coefficient_table(spark),
            goodness_of_fit=self.goodness_of_fit(spark),
        )
        folder.write_manifest(asdict(self))

    @classmethod
    def load(cls, folder: Folder) -> Self:
        """Load a model written by ``save``. Its predictions and summaries match the original exactly."""
        manifest = folder.read_manifest()
        return cls(Design(**manifest["design"]), LeastSquares(**manifest["solution"]))
