"""Append and upsert sinks for streaming queries.

Each query's checkpoint and state are stored next to its table. If ``every`` is set to a trigger interval such as
``"1 minute"``, the query runs until stopped; otherwise it processes all available data and terminates.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, max_by
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tallyfit.functions.columns import quoted
from tallyfit.sources.local import local_table
from tallyfit.sources.storage import Folder

COMPACTION_INTERVAL = 32

# Without a watermark, state grows with the number of distinct keys, so use RocksDB to keep it off the executor heap.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def append_to_table(
    stream: DataFrame,
    out: Folder,
    name: str,
    partition_by: str | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Append the stream to the named Parquet table with exactly-once semantics."""
    writer = stream.writeStream.format("parquet").option("path", out.path_of(name))
    return _start(
        writer.partitionBy(partition_by) if partition_by else writer, out, name, every
    )


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table with one row per key, used as an upsert sink for streaming aggregations.

    Each micro-batch writes only its changed rows to its own partition, and reads return the latest row per key.
    A retried batch overwrites its partition, so writes are idempotent.

    Compaction is tiered: every ``merge_every`` batches, that many batches are compacted into the current partition,
    and likewise at each higher power of ``merge_every``. A row is thus rewritten once per tier, and a read scans few
    partitions per tier regardless of table size. Partitions compacted into a committed batch may be expired.
    """

    out: Folder
    name: str
    schema: StructType
    keys: Sequence[str]
    merge_every: int = COMPACTION_INTERVAL

    def __post_init__(self) -> None:
        if self.merge_every < 2:
            raise ValueError("merge_every must be at least 2")

    def follow(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start a query that upserts a streaming aggregation into the table. Their schemas must match."""
        return _start(
            stream.writeStream.outputMode("update").foreachBatch(self.upsert),
            self.out,
            self.name,
            every,
        )

    def upsert(self, changes_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch's new and updated rows, compacting earlier batches when due."""
        first_batch_id = self._first_held_by(batch_id)
        if first_batch_id < batch_id:
            current_batch_df = changes_df.withColumn("batch", lit(batch_id))
            changes_df = self._latest(
                self._history(first_batch_id, batch_id - 1).unionByName(
                    current_batch_df
                )
            )
        self._folder.store(f"batch={batch_id}", changes_df)

    def read(self) -> DataFrame:
        """Return a snapshot of the table as of the last fully written batch."""
        batch_ids = [
            int(partition.removeprefix("batch="))
            for partition in self._folder.finished("batch=*")
        ]
        if not batch_ids:
            return local_table(self.out.spark, [], self.schema.toDDL())
        return self._latest(self._history(0, max(batch_ids)))

    @property
    def _folder(self) -> Folder:
        return self.out / self.name

    def _first_held_by(self, batch_id: int) -> int:
        """Return the earliest batch ID covered by this batch's partition. Each tier's first compaction starts at 0."""
        span = 1
        while batch_id and batch_id % (span * self.merge_every) == 0:
            span *= self.merge_every
        return 0 if batch_id == span > 1 else batch_id - span + 1

    def _history(self, first_batch_id: int, last_batch_id: int) -> DataFrame:
        paths = []
        while last_batch_id >= first_batch_id:
            paths.append(self._folder.path_of(f"batch={last_batch_id}"))
            last_batch_id = self._first_held_by(last_batch_id) - 1
        return (
            self.out.spark.read.schema(self.schema)
            .option("basePath", self._folder.path)
            .parquet(*paths)
        )

    def _latest(self, history_df: DataFrame) -> DataFrame:
        aggs = [
            max_by(quoted(name), "batch").alias(name)
            for name in self.schema.names
            if name not in self.keys
        ]
        return (
            history_df.groupBy(*map(quoted, self.keys))
            .agg(*aggs)
            .select(*map(quoted, self.schema.names))
        )


def _start(
    writer: DataStreamWriter, out: Folder, name: str, every: str | None
) -> StreamingQuery:
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    # A query copies the session config when it starts, so the defaults can be unset right afterwards.
    conf = out.spark.conf
    unset_keys = [key for key in _STATE_DEFAULTS if conf.get(key, None) is None]
    for key in unset_keys:
        conf.set(key, _STATE_DEFAULTS[key])
    try:
        return writer.start(checkpointLocation=out.path_of(f"{name}_progress"))
    finally:
        for key in unset_keys:
            conf.unset(key)
