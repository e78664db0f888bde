"""Directory and file utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
CONCURRENT_WRITES = 8

Result = TypeVar("Result")


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory, accessible to all executors.

    The checkpoint directory must be configured unless Spark is running in local mode.
    """
    shared_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if shared_dir:
        return f"{shared_dir.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return f"{tempfile.mkdtemp(prefix='sinkready-')}/{prefix}"


@contextmanager
def staged(rows: DataFrame, *partition_by: str) -> Iterator[DataFrame]:
    """Materialize ``rows`` for reuse as a temporary Parquet table in the shared directory.

    Unlike a cache, the table survives executor loss and supports partition and column pruning.
    It is deleted on exit, so DataFrames that depend on it must be evaluated inside the block.
    """
    spark = rows.sparkSession
    staging_dir = new_shared_path(spark, "staged")
    try:
        rows.write.partitionBy(*partition_by).parquet(staging_dir)
        yield spark.read.schema(rows.schema).parquet(staging_dir)
    finally:
        file_system, path = _get_filesystem_and_path(spark, staging_dir)
        file_system.delete(path, True)


def stored(rows: DataFrame, prefix: str) -> DataFrame:
    """Materialize ``rows`` as a Parquet table in the shared directory, for results that are evaluated later.

    Cleanup is left to that directory's retention policy. Use :func:`staged` for steps that finish within a job.
    """
    table_dir = new_shared_path(rows.sparkSession, prefix)
    rows.write.parquet(table_dir)
    return rows.sparkSession.read.schema(rows.schema).parquet(table_dir)


def run_concurrent_writes(
    spark: SparkSession, writes: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent writes concurrently so that small writes do not leave the cluster idle."""
    with ThreadPoolExecutor(CONCURRENT_WRITES) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(write)) for write in writes
        ]
        return [future.result() for future in futures]


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.exists(path) and file_system.getFileStatus(path).isFile()


def is_complete(spark: SparkSession, directory: str) -> bool:
    """Return whether the directory has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{directory}/_SUCCESS")


def list_folder(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    file_system, path = _get_filesystem_and_path(spark, directory)
    if not file_system.exists(path):
        return []
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


def replace_suffix(
    spark: SparkSession, directory: str, old_suffix: str, new_suffix: str
) -> None:
    """Rename a job's output files so that their extension matches their actual format."""
    file_system, path = _get_filesystem_and_path(spark, directory)
    names = [
        name for name in list_folder(spark, directory) if name.endswith(old_suffix)
    ]

    def rename(name: str) -> None:
        if not file_system.rename(
            path.suffix(f"/{name}"),
            path.suffix(f"/{name.removesuffix(old_suffix)}{new_suffix}"),
        ):
            raise OSError(f"could not rename {directory}/{name}")

    run_concurrent_writes(spark, (partial(rename, name) for name in names))


def size_in_bytes(spark: SparkSession, directory: str) -> int:
    file_system, path = _get_filesystem_and_path(spark, directory)
    return file_system.getContentSummary(path).getLength()


def _get_filesystem_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path
