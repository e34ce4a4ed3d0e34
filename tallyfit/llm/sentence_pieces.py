"""SentencePiece encoding with byte offsets into the original text, and decoding.

Normalisation is done here so that the alignment can be recorded. The ``sentencepiece`` library then only tokenizes
the normalised text, and the token boundaries are mapped back to the original through the alignment.
"""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from sentencepiece import sentencepiece_model_pb2

from tallyfit.functions.columns import column
from tallyfit.llm.piece_normalizer import Normalizer
from tallyfit.llm.texts import TextTransform, sizes_to_offsets, with_text_columns


class PieceEncoder:
    """Encodes one text at a time, producing the same token ids as ``sentencepiece`` with sampling disabled."""

    def __init__(self, serialized_model: bytes):
        self._normalize = Normalizer(
            sentencepiece_model_pb2.ModelProto.FromString(serialized_model)
        )
        model = sentencepiece_model_pb2.ModelProto.FromString(serialized_model)
        model.normalizer_spec.precompiled_charsmap = b""
        model.normalizer_spec.add_dummy_prefix = (
            model.normalizer_spec.remove_extra_whitespaces
        ) = False
        self._splitter = sentencepiece.SentencePieceProcessor(
            model_proto=model.SerializeToString()
        )
        self._sizes = np.array(
            [
                1 if piece.type == piece.BYTE else len(piece.piece.encode())
                for piece in model.pieces
            ]
        )

    def encode(
        self, source: bytes, add_eos: bool
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the token ids of a UTF-8 text and each token's start and end byte offsets in the source."""
        normalized, alignment = self._normalize(source)
        ids = np.array(self._splitter.encode(normalized), np.int32)
        sizes = self._sizes[ids]
        if self._splitter.unk_id() in ids:
            sizes = [
                len(piece.encode())
                for piece in self._splitter.encode(normalized.decode(), out_type=str)
            ]
        offsets = alignment[sizes_to_offsets(sizes)]
        starts, ends = offsets[:-1], offsets[1:]
        if add_eos:
            ids = np.append(ids, self._splitter.eos_id())
            starts = np.append(starts, len(source))
            ends = np.append(ends, len(source))
        return ids.astype(np.int32), starts.astype(np.int32), ends.astype(np.int32)


def with_pieces(
    docs: DataFrame,
    model_file: str | Path,
    text_col: str = "text",
    add_eos: bool = True,
    round_trip: bool = False,
) -> DataFrame:
    """Add each text's token ``ids``, with their ``starts`` and ``ends`` as byte offsets into the original UTF-8.

    Tokens with no source text, such as EOS or all but the last byte-fallback token of a character, have an empty
    span. A null or empty text produces no tokens other than EOS. With ``round_trip``, the ``decoded`` text is added
    in the same pass. The model is read on the driver and serialized with the tasks.
    """
    model = Path(model_file).read_bytes()
    if add_eos and sentencepiece.SentencePieceProcessor(model_proto=model).eos_id() < 0:
        raise ValueError(f"{model_file} has no end id")

    def make_transform() -> TextTransform:
        encoder = PieceEncoder(model)
        decoder = sentencepiece.SentencePieceProcessor(model_proto=model)

        def encode_batch(texts: pa.Array) -> list:
            encoded = (
                encoder.encode(text, add_eos)
                for text in texts.cast(pa.large_binary()).to_pylist()
            )
            columns = list(zip(*encoded))
            return (
                [*columns, [decoder.decode(ids.tolist()) or "" for ids in columns[0]]]
                if round_trip
                else columns
            )

        return encode_batch

    schema = "ids array<int>, starts array<int>, ends array<int>" + (
        ", decoded string" if round_trip else ""
    )
    return with_text_columns(docs, text_col, schema, make_transform)


def with_decoded(
    encoded_df: DataFrame, model_file: str | Path, ids_col: str = "ids"
) -> DataFrame:
    """Add the ``decoded`` text of each id list, or null if the list is null or has a null or out-of-vocabulary id."""
    model = Path(model_file).read_bytes()

    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = sentencepiece.SentencePieceProcessor(model_proto=model)
        valid_ids = frozenset(range(decoder.vocab_size()))

        def decode_ids(ids: list[int] | None) -> str | None:
            return (
                decoder.decode(ids) or ""
                if ids is not None and valid_ids.issuperset(ids)
                else None
            )

        for batch in batches:
            yield pa.array((decode_ids(ids.as_py()) for ids in batch), pa.string())

    return encoded_df.withColumn("decoded", decode(column(ids_col)))
