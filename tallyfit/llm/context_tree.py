"""Byte-level PPM context trees with static counts, used to compute exact code lengths.

Escapes follow method C with exclusion (Moffat, "Implementing the PPM Data Compression Scheme", 1990).

An n-gram (a context followed by one byte) is encoded as an integer: a sentinel byte of 1, then the n-gram's bytes.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ALPHABET = 256


@dataclass(frozen=True)
class ContextLevel:
    """Sorted n-grams and contexts of one order, with each n-gram's code length and each context's escape cost."""

    grams: np.ndarray
    gram_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray


@dataclass(frozen=True)
class ContextTree:
    """Static model of one language, with levels ordered from the empty context to the longest."""

    levels: list[ContextLevel]

    @classmethod
    def from_counts(cls, ngrams: np.ndarray, counts: np.ndarray, order: int) -> Self:
        """Build the tree from n-gram counts of all lengths. The input must include every suffix of every n-gram."""
        sort_indices = np.argsort(ngrams)
        ngrams = ngrams[sort_indices]
        counts = counts[sort_indices].astype(float)
        levels: list[ContextLevel] = []
        for length in range(1, order + 2):
            in_level = ngrams >> (8 * length) == 1
            if not in_level.any():
                break
            contexts, context_indices, n_distinct = np.unique(
                ngrams[in_level] >> 8, return_inverse=True, return_counts=True
            )
            totals = np.bincount(context_indices, counts[in_level]) + n_distinct
            # After an escape, the bytes seen in this context are excluded from the next shorter one. This rescales
            # its remaining probabilities by a constant factor, which is included in the escape cost.
            if levels:
                suffix_indices = np.searchsorted(
                    levels[-1].grams, ngram_suffix(ngrams[in_level], length - 1)
                )
                excluded_mass = np.bincount(
                    context_indices, np.exp2(-levels[-1].gram_bits[suffix_indices])
                )
            else:
                excluded_mass = n_distinct / ALPHABET
            escape_bits = -np.log2(n_distinct / totals / (1 - excluded_mass))
            levels.append(
                ContextLevel(
                    ngrams[in_level],
                    -np.log2(counts[in_level] / totals[context_indices]),
                    contexts,
                    escape_bits,
                )
            )
        return cls(levels)

    def code_lengths(self, windows: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each window's last byte, given the preceding bytes."""
        bits = np.zeros(len(windows))
        pending = np.arange(len(windows))
        for length, level in reversed(list(enumerate(self.levels, start=1))):
            ngrams = ngram_suffix(windows[pending], length)
            found, ngram_bits = _lookup_sorted(ngrams, level.grams, level.gram_bits)
            bits[pending] += ngram_bits
            pending = pending[~found]
            bits[pending] += _lookup_sorted(
                ngrams[~found] >> 8, level.contexts, level.escape_bits
            )[1]
        bits[pending] += np.log2(ALPHABET)
        return bits


def build_context_trees(counts: pa.Table, order: int) -> dict[str, ContextTree]:
    """Build one tree per language, sorted by language name, from a table of (``lang``, ``gram``, ``n``) counts."""
    trees = {}
    for lang in sorted(counts["lang"].unique().to_pylist()):
        lang_counts = counts.filter(pc.equal(counts["lang"], lang))
        trees[lang] = ContextTree.from_counts(
            lang_counts["gram"].to_numpy(), lang_counts["n"].to_numpy(), order
        )
    return trees


def ngram_suffix(values: np.ndarray, length: int) -> np.ndarray:
    """Return the last ``length`` bytes of each window or n-gram as an encoded n-gram."""
    sentinel = 1 << 8 * length
    return values & (sentinel - 1) | sentinel


def _lookup_sorted(
    queries: np.ndarray, keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary search the sorted keys for each query, returning a match mask and the values (zero if not found)."""
    indices = np.searchsorted(keys, queries).clip(max=len(keys) - 1)
    found = keys[indices] == queries
    return found, values[indices] * found
