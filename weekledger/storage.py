"""Hadoop file system utilities and scratch directories on the cluster's shared storage."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


class FileSystem:
    """Wrapper around the Hadoop file system of ``location``, for operations that DataFrame writers lack."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._settings = spark._jsc.hadoopConfiguration()
        self._path = self._java_class("org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(self._settings)

    def _java_class(self, name: str):
        return getattr(self._jvm, name)

    def address(self, path: str) -> str:
        """Return ``path`` as a fully qualified URI, for readers unaware of Hadoop's default file system."""
        return self._fs.makeQualified(self._path(path)).toUri().toASCIIString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._fs.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        """Return whether ``path`` is an existing file rather than a directory."""
        return self._fs.isFile(self._path(path))

    def make_folder(self, path: str) -> None:
        """Create a directory and its parents if they do not exist."""
        self._fs.mkdirs(self._path(path))

    def names(self, directory: str) -> list[str]:
        """Return the sorted names of a directory's non-hidden entries, or an empty list if it does not exist."""
        path = self._path(directory)
        if not self._fs.exists(path):
            return []
        statuses = self._fs.listStatus(path)
        names = (statuses[index].getPath().getName() for index in range(len(statuses)))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def move(self, source: str, target: str) -> None:
        """Atomically rename ``source``, overwriting any file at ``target``."""
        source_path = self._path(source)
        target_path = self._path(target)
        if not self._fs.rename(source_path, target_path):
            # On HDFS, a rename can overwrite an existing file only through a FileContext.
            rename_enum = self._java_class("org.apache.hadoop.fs.Options$Rename")
            options = SparkSession.active().sparkContext._gateway.new_array(
                rename_enum, 1
            )
            options[0] = rename_enum.OVERWRITE
            file_context = self._java_class("org.apache.hadoop.fs.FileContext")
            file_context.getFileContext(self._fs.getUri(), self._settings).rename(
                source_path, target_path, options
            )

    def read_text(self, path: str) -> str:
        """Read the contents of a small text file."""
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write a small text file atomically, so readers never see a partial write."""
        temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._path(temp_path))
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, path)

    @contextmanager
    def staging_folder(self, parent_dir: str) -> Iterator[str]:
        """Yield a unique hidden staging path under ``parent_dir`` and delete it on exit."""
        staging_dir = f"{parent_dir}/_staging-{uuid.uuid4().hex}"
        try:
            yield staging_dir
        finally:
            self._fs.delete(self._path(staging_dir), True)

    def scratch_folder(self, parent_dir: str) -> str:
        """Create a directory under ``parent_dir`` that is deleted when the application exits."""
        scratch_dir = f"{parent_dir}/scratch-{uuid.uuid4().hex}"
        self.make_folder(scratch_dir)
        self._fs.deleteOnExit(self._path(scratch_dir))
        return scratch_dir


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, named by ``spark.checkpoint.dir``.

    Only a single-machine session may go without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="weekledger-"))
        shared_dir = sc.getCheckpointDir()
    return shared_dir.rstrip("/")


def resolve_output_folder(
    spark: SparkSession, output: str | None, job_name: str
) -> str:
    """Return ``output`` if set, otherwise a unique path for the job on shared storage."""
    return (
        str(output).rstrip("/")
        if output
        else f"{get_shared_folder(spark)}/{job_name}-{uuid.uuid4().hex}"
    )


def scratch_folder(spark: SparkSession) -> str:
    """Create a directory on shared storage for temporary data that need not outlive the application."""
    parent_dir = _scope.get() or get_shared_folder(spark)
    return FileSystem(spark, parent_dir).scratch_folder(parent_dir)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch directories created in the ``with`` block when it exits, instead of at application exit."""
    parent_dir = get_shared_folder(spark)
    with FileSystem(spark, parent_dir).staging_folder(parent_dir) as staging_dir:
        token = _scope.set(staging_dir)
        try:
            yield
        finally:
            _scope.reset(token)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table on shared storage and read it back, so it is computed only once.

    The result survives executor loss and gives downstream joins accurate size statistics.
    """
    spark = rows.sparkSession
    scratch_dir = scratch_folder(spark)
    rows.write.mode("append").parquet(scratch_dir)
    return spark.read.schema(rows.schema).parquet(scratch_dir)


def materialize_with_metrics(
    rows: DataFrame, *metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and compute the named aggregate ``metrics`` in the same pass."""
    observation = Observation()
    materialized = materialize(rows.observe(observation, *metrics))
    return materialized, observation.get


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
