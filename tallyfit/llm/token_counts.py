"""Count greedy WordPiece tokens in linear time, without materializing them.

Uses the automaton from Song et al., "Fast WordPiece Tokenization" (2021), with each node's list of failure pops
replaced by its length.
"""

from collections import deque
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from sentencepiece import sentencepiece_model_pb2

from tallyfit.llm.piece_normalizer import WORD_BOUNDARY_MARKER
from tallyfit.llm.texts import (
    WORD_SLICE_BYTES,
    TextTransform,
    EncodedWords,
    segment_sums,
    with_text_columns,
)

CONTINUATION_PREFIX = "##"

_PUNCTUATION = r"\p{P}!-/:-@\[-`{-~"
_WORD_PATTERN = regex.compile(rf"[^\p{{White_Space}}{_PUNCTUATION}]+|[{_PUNCTUATION}]")
# Trie roots for word-initial pieces and continuation pieces.
_BEGIN, _CONTINUE = 0, 1


class WordPieceAutomaton:
    """A vocabulary trie with failure links, which are followed when the next character has no transition.

    For each node, ``_pops`` is the number of longest-match pieces emitted on failure, and ``_failure`` is the node
    for the remaining suffix, or None if it cannot be tokenized. Matching never backtracks.
    """

    def __init__(
        self, vocabulary: Iterable[str], continuation_prefix: str = CONTINUATION_PREFIX
    ):
        self._children: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {
            self._insert(piece, continuation_prefix) for piece in vocabulary if piece
        }
        self._failure: list[int | None] = [None] * len(self._children)
        self._pops = [0] * len(self._children)
        queue = deque([_BEGIN, _CONTINUE])
        while queue:
            parent = queue.popleft()
            for character, node in self._children[parent].items():
                queue.append(node)
                if node in terminal_nodes:
                    self._failure[node], self._pops[node] = _CONTINUE, 1
                else:
                    self._failure[node], n_popped = self._advance(
                        self._failure[parent], character
                    )
                    self._pops[node] = self._pops[parent] + n_popped

    def count(self, word: str) -> int:
        """Return the number of pieces in a word's greedy tokenization, or 0 if it cannot be tokenized."""
        children = self._children
        node = _BEGIN
        n_pieces = 0
        for character in word:
            next_node = children[node].get(character)
            if next_node is None:
                next_node, n_popped = self._advance(node, character)
                if next_node is None:
                    return 0
                n_pieces += n_popped
            node = next_node
        while node is not None and node != _CONTINUE:
            node, n_pieces = self._failure[node], n_pieces + self._pops[node]
        return 0 if node is None else n_pieces

    def _insert(self, piece: str, continuation_prefix: str) -> int:
        is_continuation = (
            piece.startswith(continuation_prefix) and piece != continuation_prefix
        )
        node = _CONTINUE if is_continuation else _BEGIN
        for character in (
            piece.removeprefix(continuation_prefix) if is_continuation else piece
        ):
            node = self._children[node].setdefault(character, len(self._children))
            if node == len(self._children):
                self._children.append({})
        return node

    def _advance(self, node: int | None, character: str) -> tuple[int | None, int]:
        """Follow failure links until the character matches. Return the next node (or None) and the pop count."""
        n_popped = 0
        while node is not None and character not in self._children[node]:
            node, n_popped = self._failure[node], n_popped + self._pops[node]
        return (None if node is None else self._children[node][character]), n_popped


def load_wordpiece_vocabulary(model_file: str | Path) -> list[str]:
    """Load a SentencePiece model as a WordPiece vocabulary. Single-character pieces may also start a word."""
    model = sentencepiece_model_pb2.ModelProto.FromString(Path(model_file).read_bytes())
    pieces = [
        piece.piece
        for piece in model.pieces
        if piece.type == piece.NORMAL and piece.piece.strip(WORD_BOUNDARY_MARKER)
    ]
    initial_pieces = {
        piece.removeprefix(WORD_BOUNDARY_MARKER)
        for piece in pieces
        if piece.startswith(WORD_BOUNDARY_MARKER) or len(piece) == 1
    }
    continuation_pieces = {
        CONTINUATION_PREFIX + piece
        for piece in pieces
        if not piece.startswith(WORD_BOUNDARY_MARKER)
    }
    return sorted(initial_pieces | continuation_pieces)


def with_token_counts(
    docs: DataFrame,
    vocabulary: Iterable[str],
    text_col: str = "text",
    continuation_prefix: str = CONTINUATION_PREFIX,
) -> DataFrame:
    """Add ``n_tokens``, ``n_words`` and ``n_unknown`` for each full text. All are zero for null or blank text.

    Words are split on whitespace, and each punctuation mark counts as a word. Case is preserved. Words of any length
    are tokenized longest-match-first; a word that cannot be tokenized counts as one unknown token.
    """
    vocabulary = list(vocabulary)

    def make_transform() -> TextTransform:
        automaton = WordPieceAutomaton(vocabulary, continuation_prefix)

        def count_chunk(chunk: str) -> tuple[int, int, int]:
            counts = (
                [automaton.count(chunk)]
                if chunk.isalnum()
                else list(map(automaton.count, _WORD_PATTERN.findall(chunk)))
            )
            n_unknown = counts.count(0)
            return sum(counts) + n_unknown, len(counts), n_unknown

        def count_batch(texts: pa.Array) -> list[np.ndarray]:
            chunks = EncodedWords.of(texts)
            chunk_counts = np.fromiter(
                map(count_chunk, chunks.distinct.to_pylist()), (np.int32, 3)
            )
            return [
                segment_sums(counts[chunks.codes], chunks.offsets)
                for counts in chunk_counts.T
            ]

        return count_batch

    return with_text_columns(
        docs,
        text_col,
        "n_tokens long, n_words long, n_unknown long",
        make_transform,
        WORD_SLICE_BYTES,
    )
