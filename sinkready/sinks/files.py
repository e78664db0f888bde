"""Parquet and CSV file sinks for flat tables."""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import unhex
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from sinkready import storage
from sinkready.functions.sql import identifier
from sinkready.operators.flatten import require_flat

# RFC 4180. NULL is written as an empty unquoted field, and an empty string as "".
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
_CSV_EXPORT_FILE = re.compile(r"part-.*\.csv|_SUCCESS|_temporary|\..*\.crc")


def write_table(
    rows: DataFrame, path: str, *, partition_by: Sequence[str] = (), mode: str = "error"
) -> DataFrame:
    """Write a flat Parquet table and read it back. With the default save mode, ``path`` must not exist."""
    require_flat(rows).write.partitionBy(*partition_by).mode(mode).parquet(path)
    return read_stored(rows.sparkSession, path, rows.schema)


def write_tables(
    tables: Mapping[str, DataFrame], base_path: str
) -> dict[str, DataFrame]:
    """Write multiple flat tables concurrently, each to ``<base_path>/<name>``."""
    spark = next(iter(tables.values())).sparkSession
    writes = [
        partial(write_table, require_flat(df), f"{base_path}/{name}")
        for name, df in tables.items()
    ]
    return dict(zip(tables, storage.run_concurrent_writes(spark, writes)))


def overwrite_partitions(rows: DataFrame, path: str, *partition_cols: str) -> None:
    """Overwrite only the partitions present in ``rows``, using dynamic partition overwrite."""
    writer = (
        require_flat(rows)
        .write.partitionBy(*partition_cols)
        .option("partitionOverwriteMode", "dynamic")
    )
    writer.mode("overwrite").parquet(path)


def read_stored(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a possibly empty Parquet table, preserving the declared position and type of partition columns."""
    return (
        spark.read.schema(schema).parquet(path).select(*map(identifier, schema.names))
    )


def export_csv(rows: DataFrame, path: str) -> DataFrame:
    """Write a lossless CSV export, overwriting any previous export, and read it back.

    Binary columns are hex-encoded. Raises ``FileExistsError`` if ``path`` contains unrelated files.
    """
    spark = rows.sparkSession
    if len(rows.columns) == 1 and rows.schema[0].nullable:
        raise ValueError(
            "a NULL in the only column would be a blank line, which CSV readers skip; add a column"
        )
    unexpected_files = [
        name
        for name in storage.list_folder(spark, path)
        if not _CSV_EXPORT_FILE.fullmatch(name)
    ]
    if unexpected_files:
        raise FileExistsError(
            f"{path} holds {unexpected_files[0]}, which is not part of a CSV export"
        )
    encoded_df = require_flat(rows).withColumns(
        {c: F.hex(identifier(c)) for c in _get_binary_columns(rows.schema)}
    )
    encoded_df.write.options(**_CSV_OPTIONS).mode("overwrite").csv(path)
    return read_csv(spark, path, rows.schema)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV files written by :func:`export_csv`."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    binary_cols = _get_binary_columns(schema)
    csv_schema = StructType(
        [
            StructField(f.name, StringType()) if f.name in binary_cols else f
            for f in schema
        ]
    )
    # Spark reads a missing value as nullValue, then converts everything equal to nullValue to NULL. The
    # default would also convert empty strings, so use a random sentinel that does not occur in the data.
    df = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, nullValue=uuid.uuid4().hex
    ).csv(path, csv_schema)
    return df.withColumns({c: unhex(identifier(c)) for c in binary_cols})


def _get_binary_columns(schema: StructType) -> list[str]:
    return [field.name for field in schema if isinstance(field.dataType, BinaryType)]
