"""Pack document pieces into training sequences using best-fit decreasing vector bin packing.

A sequence has three capacity limits: tokens, documents and attention cost. Pieces are processed longest first, and
each is assigned to the best-scoring open sequence that satisfies all three (Panigrahy et al., "Heuristics for Vector
Bin Packing", 2011).
"""

import math
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from tallyfit.llm.texts import unique_column_name
from tallyfit.sources.storage import checkpoint

PIECES_PER_GROUP = 8192


@dataclass(frozen=True)
class BestFitPacker:
    """A best-fit packer with configurable sequence capacities and scoring heuristic.

    A piece's attention cost is its length squared, which assumes no cross-document attention. ``attention`` is the
    budget as a fraction of the cost of one full-length piece; values below 1 balance the training steps but produce
    more sequences. ``weights`` sets the relative importance of tokens, documents and attention in the score:
    ``residual_norm`` picks the sequence with the smallest residual capacity, and ``dot_product`` picks the one whose
    load best aligns with the piece's demand.
    """

    max_tokens: int = 2048
    max_documents: int = 256
    attention: float = 1.0
    weights: tuple[float, float, float] = (1.0, 1e-4, 1e-6)
    score: Literal["residual_norm", "dot_product"] = "residual_norm"

    def __post_init__(self) -> None:
        if min(self.max_tokens, self.max_documents, self.attention) <= 0:
            raise ValueError("every capacity must be positive")
        if self.score not in ("residual_norm", "dot_product"):
            raise ValueError(f"unknown score {self.score!r}")

    def place(self, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pack pieces in input order, returning each piece's zero-based sequence id and offset in that sequence.

        A piece that exceeds the attention budget on its own gets a dedicated sequence.
        """
        if not ((lengths >= 1) & (lengths <= self.max_tokens)).all():
            raise ValueError(f"every piece needs a length from 1 to {self.max_tokens}")
        capacity = np.array(
            [
                [self.max_tokens],
                [self.max_documents],
                [self.attention * self.max_tokens**2],
            ],
            float,
        )
        weights = np.array(self.weights) / capacity.ravel() ** 2
        residual = np.repeat(capacity, len(lengths), axis=1)
        sequence_ids, offsets = np.empty((2, len(lengths)), np.int64)
        n_open = 0
        for piece_idx, length in enumerate(lengths.tolist()):
            demand = np.array([[length], [1], [length**2]], float)
            candidates = np.flatnonzero((residual[:, :n_open] >= demand).all(axis=0))
            if not len(candidates):
                sequence_id, n_open = n_open, n_open + 1
            elif self.score == "residual_norm":
                sequence_id = candidates[
                    (weights @ (residual[:, candidates] - demand) ** 2).argmin()
                ]
            else:
                sequence_id = candidates[
                    (weights @ ((capacity - residual[:, candidates]) * demand)).argmax()
                ]
            sequence_ids[piece_idx], offsets[piece_idx] = (
                sequence_id,
                self.max_tokens - residual[0, sequence_id],
            )
            residual[:, sequence_id] -= demand.ravel()
        return sequence_ids, offsets


def assign_sequences(
    pieces: DataFrame,
    packer: BestFitPacker = BestFitPacker(),
    id_col: str = "doc_id",
    pieces_per_group: int = PIECES_PER_GROUP,
) -> DataFrame:
    """Add a ``sequence_id`` and an ``offset`` in that sequence to rows with a ``piece`` index and a ``length``.

    Pieces are randomly partitioned into groups of about ``pieces_per_group``, regardless of id or order. Groups are
    packed independently, leaving about one partially filled sequence each. Ties on length are broken by ascending id
    and piece, with null ids last. Duplicate rows are packed separately, and empty input gives empty output. All
    columns are checkpointed and shuffled once, so drop unneeded ones first.
    """
    # Checkpoint first so that group assignment is deterministic across task retries.
    checkpointed = checkpoint(pieces.drop("sequence_id", "offset"))
    n_groups = max(1, math.ceil(checkpointed.count() / pieces_per_group))
    group_col = unique_column_name(checkpointed, "group")

    def pack_group(key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
        order = pc.sort_indices(
            table,
            [("length", "descending"), (id_col, "ascending"), ("piece", "ascending")],
        )
        sequence_ids, offsets = np.empty((2, len(table)), np.int64)
        sequence_ids[order], offsets[order] = packer.place(
            table["length"].take(order).to_numpy()
        )
        packed = table.drop_columns(group_col).append_column(
            "sequence_id", [sequence_ids * n_groups + key[0].as_py()]
        )
        return packed.append_column("offset", [offsets])

    pieces_with_group = checkpointed.withColumn(
        group_col, pmod(xxhash64(monotonically_increasing_id()), lit(n_groups))
    )
    schema = (
        StructType(list(checkpointed.schema))
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    # Packing is CPU-heavy for its input size, so set the partition count explicitly to prevent AQE coalescing.
    n_partitions = min(
        n_groups, int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    return (
        pieces_with_group.repartition(n_partitions, group_col)
        .groupBy(group_col)
        .applyInArrow(pack_group, schema)
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with concatenated ``tokens`` and the ``lengths`` that mark document boundaries."""
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "tokens")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            aggregate(
                "parts.tokens", lit(b""), lambda acc, tokens: concat(acc, tokens)
            ).alias("tokens"),
            col("parts.length").alias("lengths"),
        )
    )
