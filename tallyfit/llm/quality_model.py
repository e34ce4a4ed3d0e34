"""Document quality classifier trained on graded ratings using ordinal regression over hashed text features."""

import string
from dataclasses import dataclass
from functools import partial
from itertools import repeat
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, struct, xxhash64

from tallyfit.functions.columns import column
from tallyfit.llm.ordinal import SparseRows, fit_ordinal, tail_probabilities
from tallyfit.llm.texts import EncodedWords, sizes_to_offsets, with_text_columns

N_FEATURES = 1 << 20
MAX_TRAINING_ROWS = 12_000

_SLICE_BYTES = 8 << 20
_ROWS_PER_STEP = 64
_STEM_LENGTHS = (4, 6)
_PUNCTUATION = pa.array(list(string.punctuation))
# The leading feature columns are reserved for word shapes (3 case classes x trailing punctuation) and diversity bins.
_N_SHAPES = 3 * (len(_PUNCTUATION) + 1)
_N_VARIETIES = 16
_FIRST_WORD_COLUMN = _N_SHAPES + _N_VARIETIES


def extract_text_features(texts: pa.Array, n_features: int) -> SparseRows:
    """Return the square-root relative frequencies of hashed words, stems and word shapes for each full text.

    Words are lowercased and stripped of surrounding punctuation. Stems are prefixes of longer words and let unseen
    words share features with related ones. A shape encodes a word's case and trailing punctuation. One additional
    feature encodes lexical diversity. Relative frequencies normalize for text length. Texts without words have no
    features.
    """
    words = EncodedWords.of(texts)
    n_words = np.diff(words.offsets)
    normalized = pc.utf8_lower(pc.utf8_trim(words.distinct, string.punctuation))
    case_ids = pc.if_else(
        pc.utf8_is_lower(words.distinct),
        0,
        pc.if_else(pc.utf8_is_title(words.distinct), 1, 2),
    )
    punct_ids = pc.index_in(
        pc.utf8_slice_codeunits(words.distinct, -1), _PUNCTUATION
    ).fill_null(len(_PUNCTUATION))
    shape_columns = 3 * punct_ids.to_numpy() + case_ids.to_numpy()

    row_offsets = np.repeat(np.arange(len(texts)) * n_features, n_words)

    def hash_terms(terms: pa.Array, seed: int = 0) -> np.ndarray:
        data = terms.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(map(xxhash.xxh32_intdigest, data, repeat(seed)), np.int64)
        return _FIRST_WORD_COLUMN + hashes % (n_features - _FIRST_WORD_COLUMN)

    def count_features(
        columns: np.ndarray, mask: np.ndarray | slice = slice(None)
    ) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(
            row_offsets[mask] + columns[words.codes[mask]], return_counts=True
        )

    word_indices, word_counts = count_features(hash_terms(normalized))
    nonempty_rows, n_distinct = np.unique(
        word_indices // n_features, return_counts=True
    )
    diversity_bins = (
        np.log1p(n_distinct) / np.log1p(n_words[nonempty_rows]) * (_N_VARIETIES - 1)
    ).astype(np.int64)
    diversity_indices = nonempty_rows * n_features + _N_SHAPES + diversity_bins
    parts = [
        (word_indices, word_counts),
        count_features(shape_columns),
        (diversity_indices, n_words[nonempty_rows]),
    ]
    lengths = pc.utf8_length(normalized).to_numpy()[words.codes]
    for length in _STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(normalized, 0, length).dictionary_encode()
        parts.append(
            count_features(
                hash_terms(stems.dictionary, length)[stems.indices.to_numpy()],
                lengths > length,
            )
        )

    flat_indices, counts = map(np.concatenate, zip(*parts))
    sort_order = np.argsort(flat_indices, kind="stable")
    rows, columns = np.divmod(flat_indices[sort_order], n_features)
    frequencies = counts[sort_order] / n_words[rows]
    return SparseRows(rows, columns, np.sqrt(frequencies), len(texts))


@dataclass(frozen=True)
class QualityModel:
    """Ordinal regression model: training grades in ascending order, the thresholds between them, and shared weights."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        ratings: DataFrame,
        id_col: str = "doc_id",
        text_col: str = "text",
        grade_col: str = "grade",
        max_training_rows: int = MAX_TRAINING_ROWS,
        n_features: int = N_FEATURES,
        l1: float = 0.03,
    ) -> Self:
        """Fit the model on documents that have an integer grade in ``ratings`` (higher is better).

        Up to ``max_training_rows`` documents are sampled by id hash, and only their features are collected to the
        driver. Ratings with no id, grade or matching document are ignored. Duplicate documents and ratings are
        deduplicated by id, keeping the lowest grade.
        """
        texts = docs.select(column(id_col).alias("id"), column(text_col).alias("text"))
        labels = ratings.select(
            column(id_col).alias("id"),
            column(grade_col).try_cast("long").alias("grade"),
        ).dropna()
        matched = (
            labels.groupBy("id")
            .agg(F.min("grade").alias("grade"))
            .join(texts.select("id").distinct(), "id")
        )
        sampled = matched.orderBy(xxhash64("id"), "id").limit(max_training_rows)

        def featurize(texts: pa.Array) -> list[pa.Array]:
            matrix = extract_text_features(texts, n_features)
            offsets = sizes_to_offsets(
                np.bincount(matrix.rows, minlength=matrix.n_rows)
            )
            return [
                pa.ListArray.from_arrays(offsets, values)
                for values in (matrix.columns, matrix.values)
            ]

        schema = "columns array<int>, values array<float>"
        examples = with_text_columns(
            texts.join(broadcast(sampled), "id"), "text", schema, lambda: featurize
        )
        deduplicated = examples.groupBy(xxhash64("id").alias("draw"), "grade").agg(
            F.min(struct("columns", "values")).alias("features")
        )
        train_table = (
            deduplicated.select("draw", "grade", "features.*").toArrow().sort_by("draw")
        )
        grades, ranks = np.unique(train_table["grade"].to_numpy(), return_inverse=True)
        if len(grades) < 2:
            return cls(grades, np.zeros(0), np.zeros(n_features, np.float32))
        batches = [
            (
                _to_sparse_rows(train_table.slice(start, _ROWS_PER_STEP)),
                ranks[start : start + _ROWS_PER_STEP],
            )
            for start in range(0, len(train_table), _ROWS_PER_STEP)
        ]
        weights, thresholds = fit_ordinal(batches, n_features, l1)
        return cls(grades, thresholds, weights.astype(np.float32))

    def with_grades(
        self,
        docs: DataFrame,
        min_grade: int,
        text_col: str = "text",
        min_probability: float = 0.5,
    ) -> DataFrame:
        """Score documents, adding ``expected_grade``, ``tail_probability`` and ``kept`` columns.

        ``tail_probability`` is P(grade >= ``min_grade``), and ``kept`` is true if it is at least ``min_probability``.

        Null or blank texts get the lowest grade with probability 1 and are not kept. A model trained on a single
        grade predicts it for every text. A model trained on no grades returns null scores and keeps all rows.
        """
        score_batch = partial(
            self._grade, min_grade=min_grade, min_probability=min_probability
        )
        schema = "expected_grade double, tail_probability double, kept boolean"
        return with_text_columns(
            docs, text_col, schema, lambda: score_batch, _SLICE_BYTES
        )

    def _grade(self, texts: pa.Array, min_grade: int, min_probability: float) -> tuple:
        if not len(self.grades):
            return [None] * len(texts), [None] * len(texts), [True] * len(texts)
        features = extract_text_features(texts, len(self.weights))
        tail_probs = tail_probabilities(features.times(self.weights), self.thresholds)
        has_words = np.bincount(features.rows, minlength=len(texts)) > 0
        tail_probs[~has_words, 1:] = 0
        expected_grades = tail_probs @ np.diff(self.grades, prepend=0)
        pass_probs = tail_probs[:, self.grades >= min_grade].max(axis=1, initial=0)
        return expected_grades, pass_probs, has_words & (pass_probs >= min_probability)


def _to_sparse_rows(examples: pa.Table) -> SparseRows:
    columns, values = (
        examples[name].combine_chunks() for name in ("columns", "values")
    )
    rows = np.repeat(np.arange(len(examples), dtype=np.int16), columns.value_lengths())
    return SparseRows(
        rows, columns.flatten().to_numpy(), values.flatten().to_numpy(), len(examples)
    )
