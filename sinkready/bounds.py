"""Size checks for data that is collected to the driver or broadcast."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast, col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_METADATA_ROWS = 10_000
MAX_BROADCAST_ROWS = 500_000


def collect_if_small(df: DataFrame, limit: int) -> list[Row] | None:
    """Collect all rows, or return None if there are more than ``limit``."""
    rows = df.limit(limit + 1).collect()
    return rows if len(rows) <= limit else None


def collect_metadata(
    df: DataFrame, description: str, limit: int = MAX_METADATA_ROWS
) -> list[Row]:
    """Collect the schemas or settings used to plan a job. Raise instead of truncating if ``limit`` is exceeded."""
    rows = collect_if_small(df, limit)
    if rows is None:
        raise ValueError(
            f"more than {limit} {description}; split the job, for example by topic"
        )
    return rows


def metadata_frame(
    spark: SparkSession, rows: Sequence[tuple], schema_ddl: str
) -> DataFrame:
    """Create a single-partition DataFrame of metadata rows, using Arrow to avoid starting a Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, schema).coalesce(1)


def broadcast_if_small(df: DataFrame, limit: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Add a broadcast hint to avoid a shuffle join if ``df`` has at most ``limit`` rows. Assumes narrow rows."""
    return broadcast(df) if df.limit(limit + 1).count() <= limit else df


def find_hot_keys(df: DataFrame, key_col: str, threshold: int) -> DataFrame:
    """Return non-null keys with more than ``threshold`` rows and their ``count``, scanning only the key column."""
    return (
        df.where(col(key_col).isNotNull())
        .groupBy(key_col)
        .count()
        .where(col("count") > threshold)
    )
