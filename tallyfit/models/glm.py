"""Generalised linear models fitted by maximum likelihood with MLlib."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import NamedTuple, Self

import numpy as np
from pyspark.errors import UnsupportedOperationException
from pyspark.ml.feature import ElementwiseProduct
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionTrainingSummary,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import exp, expm1, lit, try_divide

from tallyfit.functions.columns import column
from tallyfit.models.design import INTERCEPT, Design, FitError
from tallyfit.models.linear import LinearModel, factorise_design
from tallyfit.sources.local import local_table
from tallyfit.sources.storage import Folder, cached

# The fit has converged when every standardised coefficient changes by less than this in one iteration.
CONVERGENCE_TOLERANCE = 1e-8


class _Family(NamedTuple):
    link: str
    max_iterations: int
    # SQL predicate matching predictions that indicate diverging coefficients.
    runaway: str


FAMILIES = {
    "gaussian": _Family("identity", 100, "false"),
    "binomial": _Family("logit", 25, "least(prediction, 1 - prediction) < 1e-9"),
    "poisson": _Family("log", 25, "prediction < 1e-9"),
    "gamma": _Family("inverse", 100, "false"),
}
_INVERSE_LINKS = {
    "identity": lambda eta: eta,
    "log": exp,
    "inverse": lambda eta: try_divide(lit(1.0), eta),
    "sqrt": lambda eta: eta * eta,
    "logit": lambda eta: 1 / (1 + exp(-eta)),
    "cloglog": lambda eta: -expm1(-exp(eta)),
}


@dataclass(frozen=True)
class GeneralisedLinearModel:
    """A converged GLM fit. Coefficient 0 is the intercept, and the deviances are not scaled by the dispersion."""

    design: Design
    family: str
    link: str
    coefficients: Sequence[float]
    std_errors: Sequence[float]
    n_rows: int
    n_iterations: int
    dispersion: float
    deviance: float
    null_deviance: float

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        formula: str,
        family: str,
        link: str | None = None,
        max_iterations: int | None = None,
    ) -> Self:
        """Fit on the complete rows using one of ``FAMILIES``. The link defaults to the family's canonical link.

        Raises ``FitError`` if the likelihood has no unique finite maximum, or if the fit does not converge within
        ``max_iterations``.
        """
        if family not in FAMILIES or link not in (None, *_INVERSE_LINKS):
            raise ValueError(
                f"the family must be one of {list(FAMILIES)} and the link one of {list(_INVERSE_LINKS)}"
            )
        link = link or FAMILIES[family].link
        max_iterations = max_iterations or FAMILIES[family].max_iterations
        design = Design.fit(df, formula)
        factor = factorise_design(df, design)
        LinearModel(design, factor.regress()).require_identifiable()

        # Scale terms to unit variance so that one tolerance applies to every coefficient, regardless of column units.
        scales = np.sqrt(factor.n_rows) / np.linalg.norm(
            factor.centred[:, 1:-1], axis=0
        )
        encoded_df = design.complete_rows(df).select(
            column(design.label).cast("double").alias("label"),
            array_to_vector(design.features()).alias("terms"),
        )
        scaled_df = ElementwiseProduct(
            scalingVec=scales, inputCol="terms", outputCol="features"
        ).transform(encoded_df)
        train_df = scaled_df.select("label", "features").withMetadata(
            "features", {"ml_attr": {"num_attrs": len(scales)}}
        )
        # MLlib stops early only after an update within the tolerance, so allow one extra iteration to distinguish
        # convergence from reaching the iteration limit.
        estimator = GeneralizedLinearRegression(
            family=family,
            link=link,
            maxIter=max_iterations + 1,
            tol=CONVERGENCE_TOLERANCE,
        )
        with cached(train_df):
            model = estimator.fit(train_df)
            summary = model.summary
            *term_errors, intercept_error = _get_standard_errors(
                summary, FAMILIES[family], max_iterations
            )
            fit_stats = (
                summary.numIterations,
                summary.dispersion,
                summary.deviance,
                summary.nullDeviance,
            )
        coefficients = [
            model.intercept,
            *(model.coefficients.toArray() * scales).tolist(),
        ]
        std_errors = [intercept_error, *(np.array(term_errors) * scales).tolist()]
        return cls(
            design, family, link, coefficients, std_errors, factor.n_rows, *fit_stats
        )

    def prediction(self) -> Column:
        """Return the label's expected value, or null for a missing predictor or unseen level."""
        return _INVERSE_LINKS[self.link](
            self.design.linear_predictor(self.coefficients)
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column. The label column is not required."""
        return df.withColumn("prediction", self.prediction())

    def coefficient_table(self, spark: SparkSession) -> DataFrame:
        """Return each term's estimate on the link scale, standard error and z-value."""
        rows = zip([INTERCEPT, *self.design.terms], self.coefficients, self.std_errors)
        coefficients_df = local_table(
            spark, rows, "term string, estimate double, std_error double"
        )
        return coefficients_df.withColumn(
            "z_value", try_divide("estimate", "std_error")
        )

    def save(self, folder: Folder) -> None:
        """Write the model as a JSON manifest."""
        folder.write_manifest(asdict(self))

    @classmethod
    def load(cls, folder: Folder) -> Self:
        """Load a model written by ``save``."""
        manifest = folder.read_manifest()
        return cls(Design(**manifest.pop("design")), **manifest)


class LogisticModel(GeneralisedLinearModel):
    """Logistic regression for a 0/1 label, with coefficients on the log-odds scale."""

    @classmethod
    def fit(
        cls, df: DataFrame, formula: str, max_iterations: int | None = None
    ) -> Self:
        """Fit on the complete rows. Raises ``FitError`` if the terms separate the classes."""
        return super().fit(df, formula, "binomial", "logit", max_iterations)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``probability`` column with the predicted probability of label 1."""
        return df.withColumn("probability", self.prediction())


def _get_standard_errors(
    summary: GeneralizedLinearRegressionTrainingSummary,
    family: _Family,
    max_iterations: int,
) -> list[float]:
    separation_error = FitError(
        "the likelihood has no finite maximum; the terms may separate some labels from the others"
    )
    if summary.numIterations > max_iterations:
        if summary.predictions.filter(family.runaway).isEmpty():
            raise FitError(
                f"the fit was still moving after {max_iterations} iterations; allow more"
            )
        raise separation_error
    try:
        return summary.coefficientStandardErrors
    except UnsupportedOperationException as exc:
        raise separation_error from exc
