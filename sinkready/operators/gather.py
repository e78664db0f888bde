"""Aggregate child rows into a JSON string column on the parent table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    collect_list,
    concat,
    expr,
    lit,
    sort_array,
    spark_partition_id,
    struct,
)

from sinkready.bounds import broadcast_if_small, find_hot_keys
from sinkready.functions.render import to_text
from sinkready.functions.sql import identifier
from sinkready.settings import Dialect
from sinkready.storage import stored

MAX_AGGREGATED_ROWS = 100_000


def aggregate_children(
    parents: DataFrame,
    children: DataFrame,
    key: str,
    output_column: str,
    hot_key_threshold: int = MAX_AGGREGATED_ROWS,
) -> DataFrame:
    """Add ``output_column``: a plain JSON array of each parent's children, or the string ``null`` if it has none.

    Each child becomes an object of its non-key columns, and the array is sorted ascending by those
    columns. Children without a matching parent are dropped.

    To handle skew, keys with more than ``hot_key_threshold`` children are range-partitioned, so sorting
    and serialization run across many tasks. Only the serialized chunks are combined into the final value.
    """
    child_columns = [identifier(column) for column in children.columns if column != key]
    items_df = children.select(key, struct(*child_columns).alias("_item"))
    hot_keys_df = find_hot_keys(children, key, hot_key_threshold).select(key)
    if hot_keys_df.isEmpty():
        json_df = _aggregate_single_stage(items_df, key)
    else:
        hot_keys_df = broadcast_if_small(stored(hot_keys_df, "crowded-parents"))
        hot_items_df = items_df.join(
            broadcast_if_small(parents.select(key).join(hot_keys_df, key, "left_semi")),
            key,
            "left_semi",
        )
        json_df = _aggregate_single_stage(
            items_df.join(hot_keys_df, key, "left_anti"), key
        ).union(_aggregate_by_range(hot_items_df, key))
    # Use a sort-merge join: the JSON is already partitioned by key and far larger than Spark's size estimate.
    joined_df = parents.join(json_df.hint("merge"), key, "left")
    return joined_df.withColumn(output_column, coalesce("_text", lit("null"))).drop(
        "_text"
    )


def _aggregate_single_stage(items_df: DataFrame, key: str) -> DataFrame:
    # Partial aggregation does not reduce the size of collected lists, so shuffle the rows directly.
    arrays_df = (
        items_df.repartition(key)
        .groupBy(key)
        .agg(sort_array(collect_list("_item")).alias("_text"))
    )
    return arrays_df.select(key, to_text(arrays_df.schema["_text"], Dialect.PLAIN))


def _aggregate_by_range(items_df: DataFrame, key: str) -> DataFrame:
    def concat_sorted(sort_column: str) -> Column:
        return array_join(
            sort_array(collect_list(struct(sort_column, "_text")))["_text"], ","
        )

    # Serialize first, because grouping normalizes -0.0 to 0.0.
    serialized_df = items_df.withColumn(
        "_text", to_text(items_df.schema["_item"], Dialect.PLAIN)
    )
    counts_df = (
        serialized_df.groupBy(key, "_item", "_text")
        .count()
        .repartitionByRange(key, "_item")
    )
    repeated_text = expr("concat(_text, repeat(concat(',', _text), int(count - 1)))")
    return (
        counts_df.select(
            key,
            "_item",
            spark_partition_id().alias("_range"),
            repeated_text.alias("_text"),
        )
        .groupBy(key, "_range")
        .agg(concat_sorted("_item").alias("_text"))
        .groupBy(key)
        .agg(concat(lit("["), concat_sorted("_range"), lit("]")).alias("_text"))
    )
