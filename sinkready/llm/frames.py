"""DataFrame helpers shared by all corpus operators: deduplicating by key and adding result columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, max_by, struct, to_json

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def deduplicate_by_key(
    df: DataFrame, key_col: str = "doc_id", order_col: str = "text"
) -> DataFrame:
    """Return one row per ``key_col``, for operators that compare rows and need a unique key.

    Rows with a null key are dropped. Among duplicates, the row with the greatest ``order_col`` is
    kept. If there are no duplicates, only the key column is scanned.
    """
    df = df.filter(col(key_col).isNotNull())
    if not df.groupBy(key_col).count().filter("count > 1").count():
        return df
    struct_df = df.select(key_col, struct("*").alias("row"))
    max_row = max_by("row", struct(col("row")[order_col], to_json("row")))
    return struct_df.groupBy(key_col).agg(max_row.alias("row")).select("row.*")


def unique_column_name(df: DataFrame, name: str = "_step") -> str:
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of ``struct_col`` to ``df`` as a top-level column."""
    temp_col = unique_column_name(df)
    df = df.withColumn(temp_col, struct_col)
    fields = df.schema[temp_col].dataType.names
    return df.drop(*fields).select("*", f"{temp_col}.*").drop(temp_col)


def join_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join ``docs`` to ``results``, which must have at most one row per ``doc_id``."""
    return docs.drop(*results.drop("doc_id").columns).join(results, "doc_id", "left")
