"""Deduplicate redelivered rows, regardless of how often or how late they arrive."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def first_deliveries(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate the stream on ``key``. Every key is retained in the state store indefinitely.

    A streaming ``dropDuplicates`` shuffles all duplicates of a row to one task, so a producer stuck in a retry loop
    would cause severe skew. To limit this, each Arrow batch is deduplicated before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(
                batch[key].dictionary_encode("encode").indices, return_index=True
            )
            yield batch.take(first_indices)

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates([key])
