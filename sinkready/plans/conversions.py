"""Standalone conversion jobs that show which fields are converted and which pass through unchanged."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from sinkready.operators.flatten import flatten_value
from sinkready.operators.stringify import stringify, stringify_key, stringify_value
from sinkready.plans.tables import read_table
from sinkready.settings import PLAIN_JSON, Settings

_POSITION = ("topic", "msg_partition", "msg_offset")


def whole_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each device message as a single record, converting its headers, key and value to strings."""
    return stringify(read_table(spark, data_dir, "keyed_records"))


def with_included_primitives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert three included primitive columns along with the nested one. Unknown column names are ignored."""
    rows = read_table(spark, data_dir, "typed_rows")
    selected = rows.select(
        "row_id", "f_bool", "f_int32", "f_int64", "f_string", "f_date", "l_bool"
    )
    return stringify(selected, include="f_bool,f_int64,f_string,f_missing")


def with_excluded_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exclude two nested fields for a sink that supports their types. ``title``, in both lists, is also excluded."""
    messages = read_table(spark, data_dir, "entity_records").select(
        "msg_partition", "msg_offset", "msg_value"
    )
    return flatten_value(
        messages, Settings(include="id,title", exclude="flags,holder,title")
    )


def value_in_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the fields inside each value. Headers and key stay nested; only the key's ``site`` is returned."""
    converted = stringify_value(
        read_table(spark, data_dir, "keyed_records"), "msg_value"
    )
    key_site = col("msg_key.site").alias("key_site")
    return converted.select(
        *_POSITION,
        "msg_ts",
        "headers",
        key_site,
        _make_fields_nullable(converted, "msg_value"),
    )


def key_in_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the fields inside each key to plain JSON. Headers and value stay nested."""
    converted = stringify_key(
        read_table(spark, data_dir, "keyed_records"), "msg_key", PLAIN_JSON
    )
    return converted.select(
        *_POSITION,
        "msg_ts",
        "headers",
        _make_fields_nullable(converted, "msg_key"),
        "msg_value",
    )


def tombstones_kept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert keys and values, showing that null keys and tombstones (a sink's delete markers) stay NULL."""
    messages = read_table(spark, data_dir, "keyed_records")
    converted = stringify_value(
        stringify_key(messages, "msg_key", PLAIN_JSON), "msg_value", PLAIN_JSON
    )
    return converted.select(
        *_POSITION,
        isnull("msg_key").alias("key_null"),
        isnull("msg_value").alias("value_null"),
        "msg_key.site",
        "msg_value.firmware",
    )


def schemaless_kept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the key and value conversions to schemaless messages, which pass through unchanged."""
    messages = read_table(spark, data_dir, "raw_messages").filter(isnull("schema_id"))
    settings = Settings(include="kind,body")
    return (
        messages.transform(stringify_key, "msg_key", settings, schemaless=True)
        .transform(stringify_value, "payload", settings, schemaless=True)
        .select(*_POSITION, "msg_ts", "msg_key", "payload")
    )


def second_pass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert rows already converted upstream. Included strings are quoted again; the rest are unchanged."""
    rows = read_table(spark, data_dir, "nested_rows").select(
        "row_id", "title", "grid", "by_name"
    )
    return stringify(stringify(rows, PLAIN_JSON), include="by_name")


def _make_fields_nullable(messages: DataFrame, column: str) -> Column:
    """Make a struct column's fields nullable, since Arrow clients reject non-nullable fields in a NULL struct."""
    return col(column).cast(messages.schema[column].dataType.toNullable())
