"""Tokenize documents into chunks of token ids, using a tokenizer file from the ``tokenizers`` library."""

import json
import re
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import DataFrame

from tallyfit.functions.columns import column, quoted
from tallyfit.llm.texts import (
    WORD_SLICE_BYTES,
    EncodedWords,
    coalesce_batches,
    sizes_to_offsets,
    split_by_size,
    iter_text_slices,
    sanitized_text,
)

TOKEN_TYPE = np.dtype("<u4")

# Normaliser and pre-tokenizer of a lower-casing BPE with end-of-word suffixes, where no token spans whitespace.
_WORDWISE_STEPS = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}
# For a run of Latin-1 letters, these steps only lower-case it and split off any following ASCII punctuation or digit.
_STEM_AND_TAIL_PATTERN = r"(?s)^(?P<stem>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<tail>[!-@].*|)$"
_BYTES_PER_CALL = 1 << 15
_WORDS_PER_BLOCK = 1 << 18


class TextEncoder:
    """Encodes texts to the same ids the tokenizer produces for each full text, without adding special tokens.

    If the tokenizer is known to encode words independently, each distinct word is encoded only once, which is many
    times faster. Otherwise, the encoder falls back to tokenizing full texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = tokenizers.Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        word_suffix = config["model"].get("end_of_word_suffix")
        self.is_wordwise = bool(
            word_suffix
            and all(
                config[step] == expected for step, expected in _WORDWISE_STEPS.items()
            )
            and all(
                re.fullmatch(r"<\S+", t["content"]) and not t["single_word"]
                for t in config["added_tokens"]
            )
        )
        if self.is_wordwise:
            pre_tokenizers = tokenizers.pre_tokenizers
            self._bare = tokenizers.Tokenizer(self._tokenizer.model)
            self._bare.pre_tokenizer = pre_tokenizers.Sequence(
                [
                    pre_tokenizers.WhitespaceSplit(),
                    pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
                ]
            )
            vocabulary = config["model"]["vocab"]
            self._word_ends = [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(word_suffix)
            ]

    def encode(self, texts: pa.Array) -> Iterator[pa.LargeListArray]:
        """Yield the token ids of the texts in size-bounded blocks, preserving input order."""
        if not self.is_wordwise:
            yield from map(self._encode_each, iter_text_slices(texts))
            return
        for text_slice in iter_text_slices(texts, WORD_SLICE_BYTES):
            words = EncodedWords.of(text_slice)
            word_ids = self._encode_words(words.distinct)
            for block in split_by_size(np.diff(words.offsets), _WORDS_PER_BLOCK):
                offsets = words.offsets[block.start : block.stop + 1]
                yield _concat_lists(
                    word_ids.take(words.codes[offsets[0] : offsets[-1]]),
                    offsets - offsets[0],
                )

    def _encode_words(self, words: pa.Array) -> pa.LargeListArray:
        stems, tails = pc.extract_regex(words, _STEM_AND_TAIL_PATTERN).flatten()
        stems = pc.utf8_lower(stems).dictionary_encode()
        tails = pc.coalesce(tails, words).dictionary_encode()
        stem_ids = self._encode_stems(stems.dictionary).take(stems.indices)
        tail_ids = self._encode_each(tails.dictionary).take(tails.indices)
        interleaved = np.arange(2 * len(words)).reshape(2, -1).T.ravel()
        return _concat_lists(
            pa.concat_arrays([stem_ids, tail_ids]).take(interleaved),
            2 * np.arange(len(words) + 1),
        )

    def _encode_stems(self, stems: pa.Array) -> pa.LargeListArray:
        """Encode already normalised stems in bulk, splitting the output after each stem's end-of-word token."""
        lines = (
            " ".join(stem_slice.to_pylist())
            for stem_slice in iter_text_slices(stems, _BYTES_PER_CALL)
        )
        ids = np.fromiter(
            chain.from_iterable(self._bare.encode(line).ids for line in lines),
            np.uint32,
        )
        return pa.LargeListArray.from_arrays(
            np.append(0, np.flatnonzero(np.isin(ids, self._word_ends)) + 1), ids
        )

    def _encode_each(self, texts: pa.Array) -> pa.LargeListArray:
        ids = (
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        )
        return pa.array(ids, pa.large_list(pa.uint32()))


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str | Path,
    max_tokens: int,
    eos_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each text, append the EOS id, and split the result into pieces of at most ``max_tokens`` tokens.

    Each output row has the document id, the zero-based ``piece`` index, its ``start`` token offset in the document,
    its ``length``, and its ``tokens`` packed as little-endian uint32. A null or empty text yields one piece with only
    the EOS id. Duplicate rows and null ids are processed like any other row; other columns are not read.
    """
    if max_tokens < 1:
        raise ValueError("max_tokens must be positive")
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in coalesce_batches(batches):
            encoder = encoder or TextEncoder(tokenizer_json)
            row_offset = 0
            for encoded in encoder.encode(batch["text"]):
                row_indices, pieces = _split_into_pieces(encoded, max_tokens, eos_id)
                yield pa.record_batch(
                    {id_col: batch["id"].take(row_offset + row_indices), **pieces}
                )
                row_offset += len(encoded)

    texts_df = docs.select(
        column(id_col).cast("long").alias("id"), sanitized_text(text_col).alias("text")
    )
    return texts_df.mapInArrow(
        tokenize_partition,
        f"{quoted(id_col)} long, piece int, start long, length long, tokens binary",
    )


def _concat_lists(lists: pa.LargeListArray, offsets: np.ndarray) -> pa.LargeListArray:
    """Concatenate the lists between consecutive offsets, without copying their values."""
    return pa.LargeListArray.from_arrays(lists.offsets.take(offsets), lists.values)


def _split_into_pieces(
    encoded: pa.LargeListArray, max_tokens: int, eos_id: int
) -> tuple[np.ndarray, dict]:
    """Append EOS and split each id list into pieces. Return their source row indices and output columns."""
    sizes = encoded.value_lengths().to_numpy()
    ids = np.insert(encoded.flatten().to_numpy(), np.cumsum(sizes), eos_id).astype(
        TOKEN_TYPE, copy=False
    )
    n_pieces = sizes // max_tokens + 1
    row_indices = np.repeat(np.arange(len(sizes)), n_pieces)
    piece_indices = (
        np.arange(len(row_indices)) - sizes_to_offsets(n_pieces)[row_indices]
    )
    lengths = np.minimum(
        sizes[row_indices] + 1 - piece_indices * max_tokens, max_tokens
    )
    byte_offsets = pa.array(sizes_to_offsets(lengths) * TOKEN_TYPE.itemsize, pa.int32())
    tokens = pa.Array.from_buffers(
        pa.binary(),
        len(row_indices),
        [None, byte_offsets.buffers()[1], pa.py_buffer(ids)],
    )
    return row_indices, {
        "piece": piece_indices.astype(np.int32),
        "start": piece_indices * max_tokens,
        "length": lengths,
        "tokens": tokens,
    }
