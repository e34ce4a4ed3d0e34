"""Formula parsing and feature encoding for model design matrices."""

import json
import re
import zlib
from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import groupby
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_repeat,
    concat,
    crc32,
    expr,
    from_json,
    get,
    lit,
    nanvl,
)

from tallyfit.functions.columns import column, nan_as_null, quoted, text_columns
from tallyfit.functions.numbers import row_sum, weighted_sum
from tallyfit.operators.missing import drop_incomplete

INTERCEPT = "(Intercept)"

# Target average number of levels per hash bucket, which determines the comparisons per lookup.
_LEVELS_PER_BUCKET = 16

_NAME_PATTERN = r"(`[^`]+`|[\w.]+)"
_FORMULA_PATTERN = re.compile(
    rf"\s*{_NAME_PATTERN}\s*~(\s*{_NAME_PATTERN}(?:\s*[+-]\s*{_NAME_PATTERN})*)\s*"
)


class FitError(ValueError):
    """Raised when the requested model cannot be fitted to the data."""


def resolve_formula(formula: str, columns: Sequence[str]) -> tuple[str, list[str]]:
    """Parse a formula such as ``y ~ a + b`` or ``y ~ . - id`` into its label and predictors.

    A dot expands to all columns except the label, and a minus excludes a column. Names with special characters must
    be quoted with backticks.
    """
    match = _FORMULA_PATTERN.fullmatch(formula)
    if not match:
        raise ValueError(
            f"formula {formula!r} is not of the form 'label ~ a + b' or 'label ~ . - c'"
        )
    label, predictors = match[1].strip("`"), []
    terms = [
        (sign, name.strip("`"))
        for sign, name in re.findall(rf"([+-]?)\s*{_NAME_PATTERN}", match[2])
    ]
    unknown = {label, *(name for _, name in terms if name != ".")} - set(columns)
    if unknown:
        raise ValueError(f"formula {formula!r} names unknown columns {sorted(unknown)}")
    for sign, name in terms:
        term_cols = columns if name == "." else [name]
        if sign == "-":
            predictors = [
                col_name for col_name in predictors if col_name not in term_cols
            ]
        else:
            predictors += [
                col_name
                for col_name in term_cols
                if col_name != label and col_name not in predictors
            ]
    return label, predictors


def count_levels(
    df: DataFrame, col_names: Sequence[str]
) -> dict[str, dict[Hashable, int]]:
    """Count rows per distinct value of each given column in a single scan. The columns must not contain nulls."""
    counts = {name: {} for name in col_names}
    if col_names:
        columns = [column(name) for name in col_names]
        for *values, n_rows in (
            df.groupingSets([[col] for col in columns], *columns).count().collect()
        ):
            for name, value in zip(col_names, values):
                if value is not None:
                    counts[name][value] = n_rows
    return counts


@dataclass(frozen=True)
class Design:
    """A model's label, predictors and categorical levels, with levels ordered by descending frequency.

    A linear model has one term per numeric predictor, and one per level except the last, which is the reference level.
    """

    label: str
    predictors: Sequence[str]
    levels: Mapping[str, Sequence[str]]

    @classmethod
    def fit(cls, df: DataFrame, formula: str) -> Self:
        """Resolve the formula and collect categorical levels from the complete rows, with no cardinality limit."""
        label, predictors = resolve_formula(formula, df.columns)
        counts = count_levels(
            drop_incomplete(df, [label, *predictors]), text_columns(df, predictors)
        )
        return cls.from_counts(label, predictors, counts)

    @classmethod
    def from_counts(
        cls, label: str, predictors: Sequence[str], counts: Mapping[str, Mapping]
    ) -> Self:
        """Build a design with the predictors in ``counts`` as categoricals. Frequency ties are broken by code point."""
        level_counts = {name: counts[name] for name in predictors if name in counts}
        levels = {
            name: sorted(sorted(freqs), key=freqs.get, reverse=True)
            for name, freqs in level_counts.items()
        }
        return cls(label, predictors, levels)

    @property
    def widest_category(self) -> str | None:
        """The first categorical predictor with the highest cardinality, or None if none has at least two levels."""
        categorical_cols = [
            name for name, levels in self.levels.items() if len(levels) > 1
        ]
        return max(
            categorical_cols, key=lambda name: len(self.levels[name]), default=None
        )

    def without(self, predictor: str) -> Self:
        """Return a copy of the design without the given predictor."""
        levels = {
            name: levels for name, levels in self.levels.items() if name != predictor
        }
        return replace(
            self,
            predictors=[name for name in self.predictors if name != predictor],
            levels=levels,
        )

    def terms_of(self, predictor: str) -> list[str]:
        """Return the names of the terms that encode a predictor."""
        if predictor in self.levels:
            return [f"{predictor}_{level}" for level in self.levels[predictor][:-1]]
        return [predictor]

    @property
    def terms(self) -> list[str]:
        """Names of all terms except the intercept, in the order of ``features``."""
        return [
            term for predictor in self.predictors for term in self.terms_of(predictor)
        ]

    @property
    def positions(self) -> dict[str, range]:
        """The range of coefficient indices for each predictor. Index 0 is the intercept."""
        positions, start = {}, 1
        for predictor in self.predictors:
            positions[predictor] = range(start, start + len(self.terms_of(predictor)))
            start = positions[predictor].stop
        return positions

    def complete_rows(self, df: DataFrame) -> DataFrame:
        """Drop rows with a missing label or predictor."""
        return drop_incomplete(df, [self.label, *self.predictors])

    def by_level(self, predictor: str, values: Sequence[float]) -> Column:
        """Look up ``values`` by each row's level index, returning null for a null or unseen level.

        Spark scans map literals linearly, so the levels are hashed into small buckets first.
        """
        n_buckets = len(self.levels[predictor]) // _LEVELS_PER_BUCKET + 1
        key_buckets, value_buckets = ([[] for _ in range(n_buckets)] for _ in range(2))
        for level, value in zip(self.levels[predictor], values):
            bucket_idx = zlib.crc32(level.encode()) % n_buckets
            key_buckets[bucket_idx].append(level)
            value_buckets[bucket_idx].append(float(value))
        bucket_col = (
            (crc32(column(predictor)) % n_buckets).cast("int")
            if n_buckets > 1
            else lit(0)
        )
        keys_col = get(
            from_json(lit(json.dumps(key_buckets)), "array<array<string>>"), bucket_col
        )
        values_col = get(
            from_json(lit(json.dumps(value_buckets)), "array<array<double>>"),
            bucket_col,
        )
        return get(
            values_col, (array_position(keys_col, column(predictor)) - 1).cast("int")
        )

    def features(self) -> Column:
        """Assemble the terms of a complete row into an array of doubles."""
        arrays = []
        for is_categorical, names in groupby(
            self.predictors, key=self.levels.__contains__
        ):
            if is_categorical:
                arrays.extend(map(self._indicators, names))
            else:
                arrays.append(
                    array(*(expr(f"double({quoted(name)})") for name in names))
                )
        return reduce(concat, arrays) if arrays else array().cast("array<double>")

    def encode(self, df: DataFrame) -> DataFrame:
        """Add ``label`` and ``features`` to the complete rows, storing the term names in the ``features`` metadata."""
        encoded = self.complete_rows(df).withColumns(
            {"label": nan_as_null(df, self.label), "features": self.features()}
        )
        return encoded.withMetadata("features", {"terms": self.terms})

    def linear_predictor(self, coefficients: Sequence[float]) -> Column:
        """Return the intercept plus the weighted sum of terms, or null for a missing predictor or unseen level."""
        weights, effects = {}, []
        for predictor, positions in self.positions.items():
            predictor_coefs = [coefficients[position] for position in positions]
            if predictor in self.levels:
                effects.append(self.by_level(predictor, [*predictor_coefs, 0.0]))
            else:
                weights[predictor] = predictor_coefs[0]
        return nanvl(
            row_sum([weighted_sum(weights, coefficients[0]), *effects]), lit(None)
        )

    def _indicators(self, predictor: str) -> Column:
        # One-hot encode by slicing a zero-padded array with a single 1 in the middle, at an offset set by the level.
        width = len(self.terms_of(predictor))
        zeros = array_repeat(lit(0.0), width)
        start = self.by_level(predictor, range(width + 1, 0, -1)).cast("int")
        return F.slice(concat(zeros, array(lit(1.0)), zeros), start, width)
