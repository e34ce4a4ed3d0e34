"""Language identification using prediction by partial matching (PPM).

Each language is modelled by a byte-level context tree with static counts. The predicted language is the one whose
tree would compress the text into the fewest bits.

Contexts shorter than two bytes form the *trunk*, whose size is bounded by the alphabet. Longer contexts are
partitioned into *branches* by their last two bytes, so encoding a byte needs only the trunk and one branch. This lets
the trees scale with the corpus: the most frequent branches are shipped in the task closure, and the rest are spilled
to a table and looked up with a join.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    broadcast,
    coalesce,
    col,
    count,
    element_at,
    lit,
    md5,
    shiftright,
    unhex,
    when,
    zip_with,
)

from tallyfit.functions.columns import column
from tallyfit.llm.buckets import rebatch_by_group
from tallyfit.llm.context_tree import (
    ALPHABET,
    ContextTree,
    ngram_suffix,
    build_context_trees,
)
from tallyfit.llm.texts import (
    coalesce_batches,
    sizes_to_offsets,
    segment_sums,
    iter_text_slices,
    sanitized_text,
    unique_column_name,
    with_text_columns,
)
from tallyfit.sources.storage import checkpoint

UNDETERMINED = "und"
ORDER = 3
MAX_IN_MEMORY_NGRAMS = 1_000_000

_MAX_ORDER = 6
_N_BRANCHES = ALPHABET**2
_ROWS_PER_LOOKUP = 500_000
_SPACE = ord(" ")
# ASCII digits, punctuation and whitespace carry little language signal, so they are all mapped to a space.
_BYTE_NORMALIZATION_TABLE = np.array(
    [byte if byte > 127 or chr(byte).isalpha() else _SPACE for byte in range(ALPHABET)],
    np.uint8,
)


@dataclass(frozen=True)
class LanguageModel:
    """Per-language PPM trees (trunk and in-memory branches), plus the mask and counts of any spilled branches."""

    trees: dict[str, ContextTree]
    order: int
    trunk_counts: pa.Table
    is_stored: np.ndarray
    stored_counts: DataFrame | None

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        text_col: str = "text",
        lang_col: str = "lang",
        order: int = ORDER,
        resident_grams: int = MAX_IN_MEMORY_NGRAMS,
    ) -> Self:
        """Fit the model by counting contexts of up to ``order`` bytes in a single scan of the labelled texts.

        Counts are never pruned. Branches totalling at most ``resident_grams`` n-grams stay in memory and the rest are
        spilled; this limit does not affect code lengths. Duplicate rows are counted each time they occur.
        """
        if not 0 <= order <= _MAX_ORDER:
            raise ValueError(f"order must be between 0 and {_MAX_ORDER}")
        labelled = docs.select(
            column(lang_col).cast("string").alias("lang"),
            sanitized_text(text_col).alias("text"),
        ).dropna()
        partial_counts = labelled.mapInArrow(
            partial(_count_ngrams, order=order), "lang string, gram long, n long"
        )
        totals = partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
        branch = when(col("gram") >= ALPHABET * _N_BRANCHES, _branch_id("gram"))
        counts = checkpoint(totals.withColumn("branch", branch))

        spilled_branches = _select_spilled_branches(counts, resident_grams)
        spilled_branches_df = broadcast(
            docs.sparkSession.createDataFrame(spilled_branches)
        )
        in_memory_counts = counts.join(
            spilled_branches_df, "branch", "left_anti"
        ).toArrow()
        return cls(
            trees=build_context_trees(in_memory_counts, order),
            order=order,
            trunk_counts=in_memory_counts.filter(
                in_memory_counts["branch"].is_null()
            ).drop_columns("branch"),
            is_stored=np.isin(
                np.arange(_N_BRANCHES), spilled_branches["branch"].to_numpy()
            ),
            stored_counts=(
                counts.join(spilled_branches_df, "branch", "left_semi")
                if len(spilled_branches)
                else None
            ),
        )

    def with_code_lengths(
        self, docs: DataFrame, text_col: str = "text", bits_col: str = "bits"
    ) -> DataFrame:
        """Add each text's code lengths in bits: one entry per language, followed by the uncompressed baseline.

        Null text is treated as empty (zero bits). A shuffle is needed only if the model has spilled branches.
        """
        serializable_model = replace(self, stored_counts=None)
        scored = with_text_columns(
            docs,
            text_col,
            f"{bits_col} array<double>",
            lambda: serializable_model._resident_bits,
        )
        if self.stored_counts is None:
            return scored
        join_key = unique_column_name(scored, "digest")
        spilled_bits_col = unique_column_name(scored, "more_bits")
        total_bits = zip_with(
            bits_col,
            spilled_bits_col,
            lambda in_memory, spilled: in_memory + coalesce(spilled, lit(0.0)),
        )
        return (
            scored.withColumn(join_key, _text_hash(text_col))
            .join(
                self._stored_bits(docs, text_col).toDF(join_key, spilled_bits_col),
                join_key,
                "left",
            )
            .withColumn(bits_col, coalesce(total_bits, bits_col))
            .drop(join_key, spilled_bits_col)
        )

    def with_languages(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``lang_pred``, the language with the shortest code length, and its ``score``. Ties are broken by name.

        The score is the predicted language's probability, normalised over all trained languages and a baseline of
        eight bits per byte, so it is near 0 for text that no tree can compress. The result is ``und`` with a score
        of 0 if the text is null or has no letters, or if the model has no trained languages.
        """
        if not self.trees:
            return docs.withColumns({"lang_pred": lit(UNDETERMINED), "score": lit(0.0)})
        bits_col = unique_column_name(docs, "bits")
        has_letter_col = unique_column_name(docs, "has_letter")
        scored = self.with_code_lengths(
            docs.withColumn(has_letter_col, sanitized_text(text_col).rlike(r"\p{L}")),
            text_col,
            bits_col,
        )
        min_bits = array_min(F.slice(bits_col, 1, len(self.trees)))
        best_lang = element_at(
            lit(list(self.trees)), array_position(bits_col, min_bits).cast("int")
        )
        score = 1 / aggregate(
            bits_col, lit(0.0), lambda acc, bits: acc + F.pow(2.0, min_bits - bits)
        )
        return scored.withColumns(
            {
                "lang_pred": when(col(has_letter_col), best_lang).otherwise(
                    UNDETERMINED
                ),
                "score": when(col(has_letter_col), score).otherwise(0.0),
            }
        ).drop(bits_col, has_letter_col)

    def _resident_bits(self, texts: pa.Array) -> list[list]:
        """Compute each text's per-language code lengths, excluding spilled branches, and append the baseline."""
        windows, offsets = _extract_byte_windows(texts, self.order)
        encoded = pa.array(windows).dictionary_encode()
        unique_windows, rank = np.unique(encoded.dictionary, return_inverse=True)
        inverse = rank[encoded.indices.to_numpy()]
        is_in_memory = ~self._on_stored_branch(unique_windows)
        bits = [
            segment_sums(
                (tree.code_lengths(unique_windows) * is_in_memory)[inverse], offsets
            )
            for tree in self.trees.values()
        ]
        return [np.column_stack([*bits, np.log2(ALPHABET) * np.diff(offsets)]).tolist()]

    def _stored_bits(self, docs: DataFrame, text_col: str) -> DataFrame:
        """Sum the per-language code lengths of bytes on spilled branches, grouped by text hash."""
        serializable_model = replace(self, stored_counts=None)
        texts = docs.select(
            _text_hash(text_col).alias("digest"), sanitized_text(text_col).alias("text")
        )
        window_counts = checkpoint(
            texts.mapInArrow(
                serializable_model._stored_windows, "digest binary, window long, n long"
            ).distinct()
        )
        lookup_keys = (
            window_counts.select("window")
            .distinct()
            .withColumn("branch", _branch_id("window"))
        )
        by_branch = lookup_keys.unionByName(
            self.stored_counts, allowMissingColumns=True
        ).repartition("branch")
        window_bits = by_branch.sortWithinPartitions("branch").mapInArrow(
            serializable_model._code, "window long, bits array<double>"
        )
        totals = (
            F.sum(col("n") * col("bits")[lang_idx])
            for lang_idx in range(len(self.trees))
        )
        return (
            window_counts.join(window_bits, "window")
            .groupBy("digest")
            .agg(array(*totals))
        )

    def _on_stored_branch(self, windows: np.ndarray) -> np.ndarray:
        return self.is_stored[(windows >> 8) % _N_BRANCHES]

    def _stored_windows(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield per-text counts of the byte windows that belong to spilled branches."""
        for batch in batches:
            digests = batch["digest"]
            for texts in iter_text_slices(batch["text"]):
                windows, offsets = _extract_byte_windows(texts, self.order)
                positions = np.flatnonzero(self._on_stored_branch(windows))
                occurrences = pa.table(
                    {
                        "row": np.searchsorted(offsets, positions, "right") - 1,
                        "window": windows[positions],
                    }
                )
                counts = occurrences.group_by(
                    ["row", "window"], use_threads=False
                ).aggregate([([], "count_all")])
                columns = {
                    "digest": digests.take(counts["row"]),
                    "window": counts["window"],
                    "n": counts["count_all"],
                }
                yield from pa.table(columns).to_batches()
                digests = digests[len(texts) :]

    def _code(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each window's per-language code lengths, building trees for a few complete branches at a time.

        The input contains both count rows and window rows, and must be sorted by branch.
        """
        for table in rebatch_by_group(batches, ["branch"], _ROWS_PER_LOOKUP):
            counts = (
                table.select(self.trunk_counts.column_names)
                .drop_null()
                .cast(self.trunk_counts.schema)
            )
            trees = build_context_trees(
                pa.concat_tables([self.trunk_counts, counts]), self.order
            )
            windows = table["window"].drop_null().to_numpy()
            bits = np.column_stack(
                [tree.code_lengths(windows) for tree in trees.values()]
            )
            offsets = np.arange(len(windows) + 1) * len(trees)
            yield pa.record_batch(
                {
                    "window": windows,
                    "bits": pa.ListArray.from_arrays(offsets, bits.ravel()),
                }
            )


def _text_hash(text_col: str) -> Column:
    return unhex(md5(sanitized_text(text_col)))


def _branch_id(col_name: str) -> Column:
    return shiftright(col_name, 8) % _N_BRANCHES


def _extract_byte_windows(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each byte of the normalised texts packed with its ``order`` preceding bytes, and the text offsets.

    Texts are lowercased, runs of non-letter ASCII are collapsed to one space, and each text is left-padded with zeros.
    """
    lowered = pc.utf8_lower(texts)
    offsets = sizes_to_offsets(pc.binary_length(lowered))
    data = _BYTE_NORMALIZATION_TABLE[
        np.frombuffer(lowered.buffers()[2] or b"", np.uint8)[: offsets[-1]]
    ]
    keep_mask = data != _SPACE
    keep_mask[1:] |= keep_mask[:-1].copy()
    keep_mask[offsets[offsets < len(data)]] = True
    offsets -= np.searchsorted(np.flatnonzero(~keep_mask), offsets)

    padded = np.concatenate([np.zeros(8, np.uint8), data[keep_mask]])
    windows = np.ndarray(offsets[-1], ">i8", padded, offset=1, strides=1) & (
        (1 << 8 * (order + 1)) - 1
    )
    for position in range(order):
        windows[offsets[:-1][np.diff(offsets) > position] + position] &= (
            1 << 8 * (position + 1)
        ) - 1
    return windows, offsets


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in coalesce_batches(batches):
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            partial_counts = [
                np.unique(_extract_byte_windows(chunk, order)[0], return_counts=True)
                for chunk in iter_text_slices(texts)
            ]
            windows, counts = _sum_by_key(*map(np.concatenate, zip(*partial_counts)))
            suffixes = np.concatenate(
                [ngram_suffix(windows, length) for length in range(1, order + 2)]
            )
            ngrams, counts = _sum_by_key(suffixes, np.tile(counts, order + 1))
            yield pa.record_batch(
                {"lang": pa.repeat(lang, len(ngrams)), "gram": ngrams, "n": counts}
            )


def _sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    return unique_keys, np.bincount(inverse, counts).astype(np.int64)


def _select_spilled_branches(counts: DataFrame, resident_grams: int) -> pa.Table:
    """Return the branches to spill (at most 65,536) once the most frequent have filled the in-memory budget."""
    branch_stats = (
        counts.dropna(subset="branch")
        .groupBy("branch")
        .agg(count("*").alias("n_grams"), F.sum("n").alias("n"))
    )
    by_frequency = branch_stats.toArrow().sort_by(
        [("n", "descending"), ("branch", "ascending")]
    )
    return by_frequency.select(["branch"]).filter(
        np.cumsum(by_frequency["n_grams"].to_numpy()) > resident_grams
    )
