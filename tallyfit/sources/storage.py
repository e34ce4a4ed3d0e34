"""Manage job outputs and intermediate data on storage shared by all executors."""

import hashlib
import json
import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial
from typing import Protocol, Self, TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tallyfit.concurrency import run_concurrently
from tallyfit.sources.local import select_constants

_SUCCESS_MARKER = "_SUCCESS"
# Matches the relative paths of files left by a complete or partial Spark write of a table or model.
_SPARK_FILE = re.compile(
    r"((data|metadata|treesMetadata|[^/]+=[^/]*)/)*"
    r"(_temporary/.*|\.?(_SUCCESS|part-\d{5,}-[0-9a-f-]{36}[-.]c\d{3,}(\.\w+)*)(\.crc)?)"
)
_MANIFEST = "manifest"
# Overwrite and resume depend on these options, so set them regardless of the cluster defaults.
_WRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir`` or, where the session has none, one inside its warehouse."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    return (
        checkpoint_dir
        or f"{spark.conf.get('spark.sql.warehouse.dir')}/tallyfit-scratch"
    )


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists and is a file rather than a directory."""
    return any(status.isFile() for status in _glob(spark, path))


def compute_input_fingerprint(df: DataFrame) -> str:
    """Hash the URI, size and modification time of the DataFrame's input files."""
    jvm = df.sparkSession._jvm
    digest = hashlib.sha256()
    hadoop_conf = _get_hadoop_conf(df.sparkSession)
    for uri in sorted(df.inputFiles()):
        path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(uri))
        status = path.getFileSystem(hadoop_conf).getFileStatus(path)
        digest.update(
            f"{uri} {status.getLen()} {status.getModificationTime()}\n".encode()
        )
    return digest.hexdigest()


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame to the shared directory so its partitions and row order survive executor loss."""
    sc = df.sparkSession.sparkContext
    checkpoint_dir = get_shared_dir(df.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return df.checkpoint()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache the DataFrame for the duration of the ``with`` block. Lost partitions are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


class Saveable(Protocol):
    """A fitted model or transformer. ``save`` writes the manifest last to mark the folder as complete."""

    def save(self, folder: "Folder") -> None: ...

    @classmethod
    def load(cls, folder: "Folder") -> Self: ...


Learned = TypeVar("Learned", bound=Saveable)


@dataclass(frozen=True)
class Folder:
    """A job's output directory, with one subdirectory per named table or model.

    Writing to an existing name overwrites only that output. With ``resume``, outputs completed by a previous run
    are reused instead, so an interrupted job continues where it stopped.
    """

    spark: SparkSession
    path: str
    resume: bool = False

    @classmethod
    def at(cls, spark: SparkSession, path: str | None) -> Self:
        """Return a ``Folder`` for the path, defaulting to a unique path under the shared directory."""
        return cls(
            spark, path or f"{get_shared_dir(spark)}/tallyfit-{uuid.uuid4().hex}"
        )

    def __truediv__(self, name: str) -> Self:
        return replace(self, path=self.path_of(name))

    def path_of(self, name: str) -> str:
        """Return the full path of the named output."""
        return f"{self.path}/{name}"

    def claim(self, name: str) -> str:
        """Return the path to write to, raising ``FileExistsError`` if it contains anything but Spark output."""
        path = self.path_of(name)
        for file in _list_files_recursive(self.spark, path):
            if not _SPARK_FILE.fullmatch(file):
                raise FileExistsError(
                    f"{path}/{file} is not an earlier output, so nothing there will be replaced"
                )
        return path

    def finished(self, pattern: str) -> list[str]:
        """Return the names of outputs that match the glob pattern and have a ``_SUCCESS`` marker."""
        markers = _glob(self.spark, self.path_of(f"{pattern}/{_SUCCESS_MARKER}"))
        return [marker.getPath().getParent().getName() for marker in markers]

    def read(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        """Read the named Parquet output."""
        return self.spark.read.load(self.path_of(name), "parquet", schema)

    def store(
        self, name: str, df: DataFrame, file_format: str = "parquet", **options: object
    ) -> None:
        """Write the named output in any Spark file format, overwriting the previous version."""
        df.write.save(
            self.claim(name), file_format, "overwrite", **_WRITE_OPTIONS, **options
        )

    def write(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Write the DataFrame as Parquet and read it back, truncating its lineage."""
        if not (self.resume and self.finished(name)):
            # Coalesce local DataFrames to avoid writing one small file per core.
            self.store(
                name, df.coalesce(1) if df.isLocal() else df, partitionBy=partition_by
            )
        return self.read(name, df.schema)

    def write_all(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Write several tables concurrently and return the stored copies by name."""
        stored_dfs = run_concurrently(
            self.spark, *(partial(self.write, name, df) for name, df in tables.items())
        )
        return dict(zip(tables, stored_dfs))

    def has_manifest(self) -> bool:
        """Return whether this folder has a fully written manifest."""
        return bool(self.finished(_MANIFEST))

    def read_manifest(self) -> dict:
        """Read the JSON manifest describing this folder's contents."""
        return json.loads(self.spark.read.text(self.path_of(_MANIFEST)).first().value)

    def write_manifest(self, content: dict) -> None:
        """Write a JSON manifest describing this folder's contents."""
        self.store(
            _MANIFEST, select_constants(self.spark, lit(json.dumps(content))), "text"
        )

    def learn(
        self, name: str, model_cls: type[Learned], fit: Callable[[], Learned]
    ) -> Learned:
        """Fit a model or transformer, save it under ``name`` and return the reloaded copy."""
        folder = replace(self / name, resume=False)
        if not (self.resume and folder.has_manifest()):
            fit().save(folder)
        return model_cls.load(folder)


def _get_hadoop_conf(spark: SparkSession):
    """Return the session's Hadoop configuration, needed because PySpark has no API for listing files."""
    return spark._jsparkSession.sessionState().newHadoopConf()


def _glob(spark: SparkSession, pattern: str) -> Sequence:
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    return path.getFileSystem(_get_hadoop_conf(spark)).globStatus(path) or []


def _list_files_recursive(spark: SparkSession, directory: str) -> Iterator[str]:
    """Recursively yield relative file paths. If ``directory`` is itself a file, yield an empty string."""
    path = spark._jvm.org.apache.hadoop.fs.Path(directory)
    file_system = path.getFileSystem(_get_hadoop_conf(spark))
    if file_system.exists(path):
        root = file_system.makeQualified(path).toString()
        files = file_system.listFiles(path, True)
        while files.hasNext():
            yield files.next().getPath().toString().removeprefix(root).lstrip("/")
