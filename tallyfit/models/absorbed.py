"""Least squares with an absorbed fixed effect of any cardinality, without materializing its indicator columns.

Fitting one intercept per level is equivalent to demeaning all other columns by level (the within transformation).
The level means and a small triangular factor of the demeaned data are therefore sufficient for the whole fit.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from tallyfit.models.factor import Factor, LeastSquares, compress_table, pack, unpack

# Sentinel group id for rows that belong to the triangular factor of the deviations rather than to a level.
_DEVIATIONS_GROUP = -1


class _LevelSummary:
    """Per-level row counts and means, and the triangular factor of the within-level deviations."""

    def __init__(self, batches: Iterable[pa.RecordBatch], n_levels: int, width: int):
        self.sizes = np.zeros(n_levels, np.int64)
        self.means = np.zeros((n_levels, width))
        self.deviations = Factor.empty(width)
        for levels, counts, values in map(unpack, filter(len, batches)):
            is_level_row = levels != _DEVIATIONS_GROUP
            deviations = self._move_means(
                levels[is_level_row], counts[is_level_row], values[is_level_row]
            )
            self.deviations = self.deviations.fold_in(
                np.vstack([values[~is_level_row], deviations]), 0
            )

    def batches(self) -> Iterator[pa.RecordBatch]:
        """Serialize the summary as record batches, from which it can be restored or merged with other summaries."""
        observed_levels = np.flatnonzero(self.sizes)
        r_factor = self.deviations.triangle
        groups = np.append(observed_levels, [_DEVIATIONS_GROUP] * len(r_factor))
        counts = np.append(self.sizes[observed_levels], [0] * len(r_factor))
        yield pack(groups, counts, np.vstack([self.means[observed_levels], r_factor]))

    def _move_means(
        self, levels: np.ndarray, counts: np.ndarray, points: np.ndarray
    ) -> np.ndarray:
        """Merge weighted points into the level counts and means.

        Return the weighted deviations of both the points and the previous means from the updated means.
        """
        batch_levels, group_indices = np.unique(levels, return_inverse=True)
        group_indices, weights = np.append(
            group_indices, np.arange(len(batch_levels))
        ), np.append(counts, self.sizes[batch_levels])
        points = np.vstack([points, self.means[batch_levels]])
        self.sizes[batch_levels] = np.bincount(group_indices, weights)
        sums = np.column_stack(
            [np.bincount(group_indices, weights * values) for values in points.T]
        )
        self.means[batch_levels] = sums / self.sizes[batch_levels, None]
        return np.sqrt(weights)[:, None] * (
            points - self.means[batch_levels[group_indices]]
        )


def regress_by_level(
    df: DataFrame, values: Column, n_values: int, level: Column, indicators: range
) -> LeastSquares:
    """Regress the last of ``values`` on the rest, an intercept and indicators for all but the last level, in one pass.

    ``level`` is each row's zero-based level index, and every level must occur in the data. ``indicators`` gives the
    positions of the indicators in the coefficient vector.
    """
    shape = len(indicators) + 1, n_values + 1
    compressed = compress_table(
        df, values, level, lambda batches: _LevelSummary(batches, *shape).batches()
    )
    summary = _LevelSummary(compressed, *shape)
    sizes = summary.sizes
    means = summary.means
    n_rows = int(summary.sizes.sum())
    between = np.sqrt(sizes)[:, None] * means
    # The intercept absorbs this extra row. It restores the column norms, which the collinearity check is relative to.
    within = summary.deviations.fold_in(
        np.linalg.norm(between, axis=0, keepdims=True), n_rows
    ).regress()

    slopes = np.array(within.coefficients[1:])
    independent_cols = within.kept[1:]
    whitener = np.array(within.whitener)[1:, 1:]
    intercepts = means[:, -1] - means[:, 1:-1] @ slopes
    centres = means[:, independent_cols] @ whitener
    baseline_error = math.sqrt(1 / sizes[-1] + centres[-1] @ centres[-1])
    contrast_errors = np.sqrt(
        1 / sizes[:-1] + 1 / sizes[-1] + ((centres[:-1] - centres[-1]) ** 2).sum(axis=1)
    )

    positions = [
        0,
        *indicators,
        *(
            idx + len(indicators) * (idx >= indicators.start)
            for idx in independent_cols
        ),
    ]
    sort_order = np.argsort(positions)
    return LeastSquares(
        n_rows=n_rows,
        coefficients=np.insert(
            [intercepts[-1], *slopes],
            indicators.start,
            intercepts[:-1] - intercepts[-1],
        ).tolist(),
        kept=sorted(positions),
        whitener=np.vstack([np.zeros_like(centres), whitener])[sort_order].tolist(),
        unit_errors=np.array(
            [baseline_error, *contrast_errors, *within.unit_errors[1:]]
        )[sort_order].tolist(),
        residual_ss=within.residual_ss,
        total_ss=summary.deviations.fold_in(between, n_rows).unexplained(n_values, [0]),
        level_sizes=sizes.tolist(),
        level_centres=centres.tolist(),
    )
