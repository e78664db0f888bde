"""Change data capture (CDC) sinks: current state, merges, change feeds and history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sinkready.functions.maps import sort_maps
from sinkready.operators.changelog import CurrentState, merge_into_sink_copy
from sinkready.operators.flatten import select_value_fields
from sinkready.operators.history import changed_fields, versions
from sinkready.plans.tables import read_table
from sinkready.settings import PLAIN_JSON
from sinkready.sinks.files import write_table
from sinkready.storage import new_shared_path


def sink_upsert_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert each entity's latest converted record, treating tombstones as deletes."""
    messages = read_table(spark, data_dir, "entity_records")
    changes = messages.select(
        "entity_id", "msg_partition", "msg_offset", "msg_ts", "msg_value"
    )
    state = CurrentState(
        spark, output or new_shared_path(spark, "entities"), changes.schema, "entity_id"
    )
    state.apply(changes)
    return state.read()


def topic_key_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert each device's latest reading, using the converted nested key as the primary key."""
    return _upsert_latest_readings(
        read_table(spark, data_dir, "keyed_records"),
        output or new_shared_path(spark, "devices"),
    )


def canonical_key_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the latest readings with each key's tags sorted, so a device has one row regardless of tag order."""
    messages = read_table(spark, data_dir, "keyed_records")
    canonical = messages.withColumn("msg_key", sort_maps(messages.schema["msg_key"]))
    return _upsert_latest_readings(
        canonical, output or new_shared_path(spark, "devices")
    )


def sink_merge_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the entity topic into a stored copy of the existing sink, and label each row with its origin."""
    sink = read_table(spark, data_dir, "sink_entities")
    messages = read_table(spark, data_dir, "entity_records")
    merged = merge_into_sink_copy(
        sink,
        messages,
        "entity_id",
        output or new_shared_path(spark, "merged"),
        PLAIN_JSON,
    )
    return merged.drop("loaded_at", "msg_partition", "msg_offset")


def changed_fields_feed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write only the messages that change their entity's row, and return their change types and changed fields."""
    feed = changed_fields(
        read_table(spark, data_dir, "entity_records"), "entity_id", PLAIN_JSON
    )
    stored = write_table(feed, output or new_shared_path(spark, "feed"))
    return stored.select(
        "msg_partition", "msg_offset", "entity_id", "change", "changed"
    )


def sink_history_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the SCD Type 2 history of each entity's title, attributes and holder, with an offset range per version."""
    tracked = select_value_fields(
        read_table(spark, data_dir, "entity_records"), "title", "attrs", "holder"
    )
    return write_table(
        versions(tracked, "entity_id", PLAIN_JSON),
        output or new_shared_path(spark, "history"),
    )


def _upsert_latest_readings(messages: DataFrame, output: str) -> DataFrame:
    readings = select_value_fields(messages, "note", "seq").select(
        "topic", "msg_key", "msg_partition", "msg_offset", "msg_value"
    )
    state = CurrentState(messages.sparkSession, output, readings.schema, "msg_key")
    state.apply(readings)
    return state.read()
