"""Distributed QR factorisation that reduces a DataFrame to a small R factor with the same least-squares solution.

This is the tall-and-skinny QR (TSQR) algorithm (Demmel, Grigori, Hoemmen and Langou, 2012). Each task reduces its
partition to an upper triangular factor, and the factors are merged in the same way. A single pass is enough to fit
a regression on any subset of the columns and to compute their means and correlations.

MLlib's linear models solve the normal equations instead. That loses twice as many digits of precision on nearly
collinear terms, and yields neither the rank nor the matrix needed to compute leverage.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, concat, lit, spark_partition_id

from tallyfit.models.design import FitError

# A column is treated as linearly dependent if its residual norm is at most this fraction of its original norm.
DEPENDENCE_TOLERANCE = 1e-10
# Target number of partitions merged per task at each level of the tree reduction.
FAN_IN = 64

_SCHEMA = "group int, n_rows bigint, cells array<double>"

Compressor = Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]


@dataclass(frozen=True)
class LeastSquares:
    """A least-squares fit. Coefficient 0 is the intercept; columns not in ``kept`` have a zero coefficient."""

    n_rows: int
    coefficients: Sequence[float]
    kept: Sequence[int]
    # Whitening matrix with one row per column in ``kept``. The squared norm of a whitened input row is its leverage.
    whitener: Sequence[Sequence[float]]
    # Standard error for each column in ``kept``, assuming unit error variance.
    unit_errors: Sequence[float]
    residual_ss: float
    total_ss: float
    # Set if a categorical predictor was absorbed: each level's row count and its centre in whitened coordinates.
    level_sizes: Sequence[int] | None = None
    level_centres: Sequence[Sequence[float]] | None = None

    @property
    def rank(self) -> int:
        """The number of independent coefficients."""
        return len(self.kept)

    @property
    def is_unique(self) -> bool:
        """Whether the design matrix has full column rank."""
        return self.rank == len(self.coefficients)

    @property
    def residual_dof(self) -> int:
        """The residual degrees of freedom."""
        return self.n_rows - self.rank

    @property
    def dispersion(self) -> float | None:
        """The estimated error variance."""
        return self.residual_ss / self.residual_dof if self.residual_dof else None

    @property
    def aic(self) -> float:
        """The Akaike information criterion, counting the error variance as a parameter; ``-inf`` for a perfect fit."""
        if not self.residual_ss:
            return -math.inf
        return self.n_rows * (
            math.log(2 * math.pi * self.residual_ss / self.n_rows) + 1
        ) + 2 * (self.rank + 1)

    @property
    def std_errors(self) -> dict[int, float]:
        """The classical standard error of each estimated coefficient, keyed by column index."""
        if self.dispersion is None:
            return {}
        return {
            idx: math.sqrt(self.dispersion) * error
            for idx, error in zip(self.kept, self.unit_errors)
        }


@dataclass(frozen=True)
class Factor:
    """The R factor of a matrix with ``n_rows`` rows whose column 0 is all ones.

    It is square and upper triangular, and has the same Gram matrix as the original data.
    """

    n_rows: int
    triangle: np.ndarray

    @classmethod
    def empty(cls, width: int) -> Self:
        """Return the factor of an empty matrix with ``width`` columns."""
        return cls(0, np.zeros((width, width)))

    def fold_in(self, rows: np.ndarray, n_rows: int) -> Self:
        """Return the factor updated with ``rows``, which represent ``n_rows`` input rows."""
        return Factor(
            self.n_rows + n_rows,
            np.linalg.qr(np.vstack([self.triangle, rows]), mode="r"),
        )

    def __add__(self, other: Self) -> Self:
        return self.fold_in(other.triangle, other.n_rows)

    @property
    def means(self) -> np.ndarray:
        """The mean of each column."""
        return self.triangle[0] / self.triangle[0, 0]

    @property
    def centred(self) -> np.ndarray:
        """A matrix with the same cross products as the mean-centred columns."""
        return self.triangle[1:]

    def independent(self, columns: Iterable[int]) -> list[int]:
        """Return the given column indices, excluding columns that are linearly dependent on earlier ones."""
        independent_cols = []
        basis = np.empty((len(self.triangle), 0))
        for position in columns:
            vector = residual = self.triangle[:, position]
            # Reorthogonalise to remove the rounding error left by the first Gram-Schmidt pass.
            for _ in range(2):
                residual = residual - basis @ (basis.T @ residual)
            if math.hypot(*residual) > DEPENDENCE_TOLERANCE * math.hypot(*vector):
                independent_cols.append(position)
                basis = np.column_stack([basis, residual / math.hypot(*residual)])
        return independent_cols

    def regress(self, columns: Iterable[int] | None = None) -> LeastSquares:
        """Regress the last column on the intercept and the given columns (all other columns by default)."""
        label_idx = len(self.triangle) - 1
        independent_cols = self.independent(
            [0, *(range(1, label_idx) if columns is None else columns)]
        )
        reduced_r = np.linalg.qr(
            self.triangle[:, [*independent_cols, label_idx]], mode="r"
        )
        coefficients = np.zeros(label_idx)
        coefficients[independent_cols] = np.linalg.solve(
            reduced_r[:-1, :-1], reduced_r[:-1, -1]
        )
        whitener = np.linalg.inv(reduced_r[:-1, :-1]).tolist()
        return LeastSquares(
            n_rows=self.n_rows,
            coefficients=coefficients.tolist(),
            kept=independent_cols,
            whitener=whitener,
            unit_errors=[math.hypot(*row) for row in whitener],
            residual_ss=self.unexplained(label_idx, independent_cols),
            total_ss=self.unexplained(label_idx, [0]),
        )

    def unexplained(self, target: int, columns: Iterable[int]) -> float:
        """Return the residual sum of squares of ``target`` on ``columns``; exactly 0 if it is linearly dependent."""
        retained = self.independent([*columns, target])
        return (
            float(np.linalg.qr(self.triangle[:, retained], mode="r")[-1, -1] ** 2)
            if target in retained
            else 0.0
        )


def factorise(df: DataFrame, cells: Column, n_cols: int) -> Factor:
    """Compute the R factor of an intercept column followed by ``cells``, an array of ``n_cols`` non-missing doubles."""
    return factorise_groups(df, cells, lit(0)).get(0, Factor.empty(1 + n_cols))


def factorise_groups(df: DataFrame, cells: Column, group: Column) -> dict[int, Factor]:
    """Compute an R factor for each of a few integer groups, such as folds, in one pass without shuffling input rows."""
    return _fold(compress_table(df, cells, group, _compress))


def compress_table(
    df: DataFrame, cells: Column, group: Column, compressor: Compressor
) -> list[pa.RecordBatch]:
    """Compress each partition, tree-reduce the results on the executors and collect the final partition."""
    input_df = df.select(
        group.cast("int"), lit(1).cast("bigint"), concat(array(lit(1.0)), cells)
    )
    compressed_df = input_df.toDF("group", "n_rows", "cells").mapInArrow(
        compressor, _SCHEMA
    )
    n_partitions = compressed_df.rdd.getNumPartitions()
    while n_partitions > 1:
        n_partitions = math.ceil(n_partitions / FAN_IN)
        # Keep each R factor's rows together in the shuffle: a retried task may produce a different, equivalent factor.
        compressed_df = compressed_df.repartition(
            n_partitions, spark_partition_id()
        ).mapInArrow(compressor, _SCHEMA)
    batches = list(filter(len, compressed_df.toArrow().to_batches()))
    if not all(np.isfinite(unpack(batch)[2]).all() for batch in batches):
        raise FitError("the table holds infinite values")
    return batches


def unpack(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert an Arrow batch to NumPy arrays of group IDs, input row counts and matrix rows."""
    cells = batch["cells"].flatten().to_numpy().reshape(len(batch), -1)
    return batch["group"].to_numpy(), batch["n_rows"].to_numpy(), cells


def pack(
    groups: Sequence[int], counts: Sequence[int], cells: np.ndarray
) -> pa.RecordBatch:
    """Build an Arrow batch from group IDs, input row counts and matrix rows. Inverse of ``unpack``."""
    return pa.record_batch(
        {"group": pa.array(groups, pa.int32()), "n_rows": counts, "cells": list(cells)}
    )


def _fold(batches: Iterable[pa.RecordBatch]) -> dict[int, Factor]:
    factors = {}
    for batch in filter(len, batches):
        groups, counts, rows = unpack(batch)
        for group in np.unique(groups).tolist():
            mask = groups == group
            acc = factors.get(group) or Factor.empty(rows.shape[1])
            factors[group] = acc.fold_in(rows[mask], int(counts[mask].sum()))
    return factors


def _compress(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce a partition to one R factor per group. The schema is preserved, so the output can be reduced again."""
    for group, factor in _fold(batches).items():
        width = len(factor.triangle)
        yield pack(
            [group] * width, [factor.n_rows] + [0] * (width - 1), factor.triangle
        )
