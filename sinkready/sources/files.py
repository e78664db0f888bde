"""Batch and streaming file readers for nested records."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    from_json,
    get,
    inline,
    lit,
    raise_error,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from sinkready import storage

_BATCH_BYTES_PER_CORE = 2**30
_LINE_HASH = "_line_hash"


def read_parquet(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a Parquet table with the given schema, or infer the schema from its files."""
    return (spark.read.schema(schema) if schema else spark.read).parquet(path)


def read_json_lines(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read one JSON record per non-blank line. Unknown fields are ignored; a malformed line fails the job.

    Spark's JSON source drops any content after a line's first value. To detect this, each line is parsed
    as the first element of an array whose second element must be a sentinel holding the line's hash.
    """
    record_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    pair_type = ArrayType(
        StructType([*record_schema, StructField(_LINE_HASH, LongType())])
    )
    pair = concat(
        lit("["),
        "value",
        lit(f',{{"{_LINE_HASH}":'),
        xxhash64("value").cast("string"),
        lit("}]"),
    )
    lines = spark.read.text(path).filter(col("value").rlike(r"\S"))
    parsed = lines.withColumn(
        "pair",
        from_json(pair, pair_type, {"mode": "FAILFAST", "allowSingleQuotes": "false"}),
    )
    row, sentinel = get("pair", 0), get("pair", 1)
    is_valid = row.isNotNull() & (sentinel[_LINE_HASH] == xxhash64("value"))
    validated = when(is_valid, array(row)).otherwise(
        raise_error(concat(lit("unreadable line: "), "value"))
    )
    return parsed.select(inline(validated)).drop(_LINE_HASH)


def read_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream existing and newly added Parquet files from ``path``.

    A backlog is read in size-limited micro-batches, so only one batch is reprocessed after a failure.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader.option("maxBytesPerTrigger", _batch_bytes(spark))
    if storage.is_file(spark, path):
        path = f"{path[:-1]}[{path[-1]}]"  # The streaming source only accepts a single file as a glob pattern.
    return reader.parquet(path)


def replay(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    min_batches: int,
    staging_dir: str,
) -> DataFrame:
    """Replay a stored topic as a stream of at least ``min_batches`` micro-batches, regardless of its file count.

    File streams advance by whole files, so the topic is split into smaller files under ``staging_dir``.
    The split happens once, so a restarted load finds the files recorded in its checkpoint. For a topic
    that is still growing or already has enough files, use :func:`read_stream` to avoid the copy.
    """
    attempts = storage.list_folder(spark, staging_dir)
    attempt_path = f"{staging_dir}/{attempts[-1]}" if attempts else None
    if not attempt_path or not storage.is_complete(spark, attempt_path):
        attempt_path, topic_df = (
            f"{staging_dir}/attempt-{len(attempts):05}",
            read_parquet(spark, path, schema),
        )
        topic_df.write.option(
            "maxRecordsPerFile", math.ceil(topic_df.count() / min_batches)
        ).parquet(attempt_path)
    num_files = sum(
        name.endswith(".parquet") for name in storage.list_folder(spark, attempt_path)
    )
    min_batches = max(
        min_batches, storage.size_in_bytes(spark, attempt_path) // _batch_bytes(spark)
    )
    return read_stream(spark, attempt_path, schema, max(num_files // min_batches, 1))


def _batch_bytes(spark: SparkSession) -> int:
    return _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
