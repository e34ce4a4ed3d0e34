"""Single-pass principal component analysis (PCA) of numeric columns."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, lit, nanvl

from tallyfit.functions.columns import quoted
from tallyfit.functions.numbers import weighted_sum
from tallyfit.models.factor import factorise
from tallyfit.operators.missing import drop_incomplete
from tallyfit.sources.local import local_table

# Loadings whose magnitudes differ by less than this are treated as tied.
_TIE_TOLERANCE = 1e-12


class _Standardised(NamedTuple):
    """Summary statistics of the non-constant columns, computed over rows with no missing values."""

    columns: list[str]
    n_rows: int
    means: np.ndarray
    stddevs: np.ndarray
    correlations: np.ndarray


def _standardise(df: DataFrame, columns: Sequence[str]) -> _Standardised:
    values = array(*map(quoted, columns)).cast("array<double>")
    factor = factorise(drop_incomplete(df, columns), values, len(columns))
    non_constant = [
        position
        for position in range(1, len(columns) + 1)
        if factor.unexplained(position, [0])
    ]
    if not non_constant:
        return _Standardised(
            [], factor.n_rows, np.empty(0), np.empty(0), np.empty((0, 0))
        )
    norms = np.linalg.norm(factor.centred[:, non_constant], axis=0)
    unit_vectors = factor.centred[:, non_constant] / norms
    return _Standardised(
        columns=[columns[position - 1] for position in non_constant],
        n_rows=factor.n_rows,
        means=factor.means[non_constant],
        stddevs=norms / np.sqrt(factor.n_rows - 1),
        correlations=np.clip(unit_vectors.T @ unit_vectors, -1, 1),
    )


@dataclass(frozen=True)
class PrincipalComponents:
    """The eigenvectors of the columns' correlation matrix, one per row of ``loadings``, largest eigenvalue first."""

    columns: Sequence[str]
    means: np.ndarray
    stddevs: np.ndarray
    eigenvalues: np.ndarray
    loadings: np.ndarray

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Self:
        """Fit on complete rows, excluding constant columns. Each component's largest loading is made positive."""
        stats = _standardise(df, columns)
        eigenvalues, eigenvectors = np.linalg.eigh(stats.correlations)
        loadings = eigenvectors.T[::-1]
        for component in loadings:
            magnitudes = np.abs(component)
            component *= np.sign(
                component[np.argmax(magnitudes >= magnitudes.max() - _TIE_TOLERANCE)]
            )
        return cls(
            stats.columns,
            stats.means,
            stats.stddevs,
            eigenvalues[::-1].clip(min=0),
            loadings,
        )

    def loading_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per component (numbered from 1) and column, with the component's explained variance ratio."""
        rows = [
            (component_no, name, loading, eigenvalue, eigenvalue / len(self.columns))
            for component_no, (eigenvalue, component) in enumerate(
                zip(self.eigenvalues, self.loadings), start=1
            )
            for name, loading in zip(self.columns, component)
        ]
        schema = "component int, column_name string, loading double, eigenvalue double, explained_share double"
        return local_table(spark, rows, schema)

    def transform(self, df: DataFrame, n_components: int) -> DataFrame:
        """Add scores ``pc1``, ``pc2`` and so on. They are null beyond the last component or if an input is missing."""
        scores = {
            f"pc{number}": lit(None).cast("double")
            for number in range(1, n_components + 1)
        }
        for name, weights in zip(scores, self.loadings / self.stddevs):
            scores[name] = nanvl(
                weighted_sum(dict(zip(self.columns, weights)), -weights @ self.means),
                lit(None),
            )
        return df.withColumns(scores)
