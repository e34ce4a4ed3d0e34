"""Outlier masking and imputation as a single step that is fitted once, saved, and applied to new data."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.sql import DataFrame

from tallyfit.concurrency import run_concurrently
from tallyfit.functions.columns import numeric_columns
from tallyfit.operators.impute import compute_mode_fills, cast_fill_value
from tallyfit.operators.missing import FillValue, fill_missing
from tallyfit.operators.outliers import (
    DEFAULT_IQR_MULTIPLIER,
    BOUNDS_TOLERANCE,
    OutlierBounds,
    apply_outlier_bounds,
)
from tallyfit.operators.quantiles import ColumnDistribution, compute_order_statistics
from tallyfit.sources.storage import Folder


@dataclass(frozen=True)
class Cleaner:
    """Outlier bounds and fill values per column. The transform is a projection, so it also supports streaming."""

    fences: Mapping[str, OutlierBounds]
    fills: Mapping[str, FillValue]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        reach: float = DEFAULT_IQR_MULTIPLIER,
    ) -> Self:
        """Compute outlier bounds and the lower median of inliers for numeric columns, and the mode for strings."""
        numeric_stats, text_fills = run_concurrently(
            df.sparkSession,
            lambda: compute_order_statistics(
                df,
                numeric_columns(df, columns),
                partial(_compute_fences_and_median, reach=reach),
            ),
            lambda: compute_mode_fills(df, columns),
        )
        fences = {name: bounds for name, (bounds, _) in numeric_stats.items() if bounds}
        return cls(
            fences,
            {
                name: cast_fill_value(df, name, median)
                for name, (_, median) in numeric_stats.items()
            }
            | text_fills,
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Impute outliers and missing values. Columns with no fitted statistics are left unchanged."""
        non_null_fills = {
            name: fill for name, fill in self.fills.items() if fill is not None
        }
        return fill_missing(apply_outlier_bounds(df, self.fences), non_null_fills)

    def save(self, folder: Folder) -> None:
        """Write the outlier bounds and fill values to a JSON manifest."""
        fences = {name: bounds._asdict() for name, bounds in self.fences.items()}
        folder.write_manifest({"fences": fences, "fills": self.fills})

    @classmethod
    def load(cls, folder: Folder) -> Self:
        """Load a cleaner from the manifest written by ``save``."""
        manifest = folder.read_manifest()
        return cls(
            {
                name: OutlierBounds(**bounds)
                for name, bounds in manifest["fences"].items()
            },
            manifest["fills"],
        )


def _compute_fences_and_median(
    values: ColumnDistribution, reach: float
) -> tuple[OutlierBounds | None, float | None]:
    """Compute the bounds and inlier median together, so the median is refined in the same passes as the quartiles."""
    if not values.n_values:
        return None, None
    bounds = OutlierBounds.around(
        *(values.value_at(p * (values.n_values - 1)) for p in (0.25, 0.75)), reach
    )
    start = values.n_below(bounds.lower - BOUNDS_TOLERANCE)
    stop = values.n_below(bounds.upper + BOUNDS_TOLERANCE, or_equal=True)
    return bounds, values.value_at((start + stop - 1) // 2) if start < stop else None
