"""Apply a changelog topic to a flat sink: upsert the latest message per key and delete on tombstones."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    current_timestamp,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from sinkready import storage
from sinkready.functions.sql import identifier
from sinkready.messages import (
    MESSAGE_ORDER,
    deduplicate_messages,
    latest_per_key,
    message_id_columns,
)
from sinkready.operators.flatten import (
    flatten_key,
    flatten_value,
    get_flattened_column_names,
    build_text_format_columns,
)
from sinkready.operators.stringify import stringify, stringify_value
from sinkready.settings import DEFAULTS, Settings
from sinkready.sinks.tables import KeyedTable, VersionedTable

# Rejected messages are stored in the dialect that preserves their types, so they can be replayed.
_REJECT_SETTINGS = Settings(mode="EXTENDED")


class CurrentState:
    """The current-state table of a topic, stored in ``<output>/table``.

    ``key`` is a flat message column, or ``msg_key`` to use its converted fields as the sink key.
    Keys are scoped by ``topic`` if that column exists. Messages with a NULL key go to
    ``<output>/rejects``. Applying messages is idempotent and order-independent.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        schema: StructType,
        key: str,
        settings: Settings = DEFAULTS,
        buckets: int = 16,
    ):
        self.spark = spark
        self.output = output
        self.key = key
        self.settings = settings
        key_columns = (
            get_flattened_column_names(schema, key) if key == "msg_key" else [key]
        )
        topic_columns = ["topic"] if "topic" in schema.names else []
        self.table = KeyedTable(
            spark, f"{output}/table", [*topic_columns, *key_columns], buckets=buckets
        )

    def apply(self, messages: DataFrame) -> None:
        keyed_df = messages.filter(isnotnull(self.key))
        if self.key == "msg_key":
            keyed_df = flatten_key(keyed_df, self.settings)
        # Deduplicate by key before converting values, since most of them are superseded.
        changes_df = flatten_value(
            latest_per_key(keyed_df, self.table.key),
            self.settings,
            mark_tombstones=True,
        )
        write_rejects = partial(
            reject_keyless, messages, self.key, f"{self.output}/rejects"
        )
        storage.run_concurrent_writes(
            self.spark, [partial(self.table.apply, changes_df), write_rejects]
        )

    def read(self) -> DataFrame:
        return self.table.read()


def reject_keyless(messages: DataFrame, key: str, path: str) -> None:
    """Upsert messages with a NULL key into the rejects table, deduplicated by message ID."""
    keyless_df = deduplicate_messages(messages.filter(isnull(key)))
    KeyedTable(
        messages.sparkSession, path, message_id_columns(messages), buckets=1
    ).apply(stringify(keyless_df, _REJECT_SETTINGS))


def merge_into_sink_copy(
    sink_df: DataFrame,
    messages: DataFrame,
    key: str,
    output: str,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Merge a topic into ``<output>/table``, which is initialized as a copy of a previously loaded sink.

    The merge writes a new table version, so a failure leaves the previous one intact. Messages with
    a NULL key go to ``<output>/rejects``.
    """
    spark = sink_df.sparkSession
    table = VersionedTable(spark, f"{output}/table")
    if not table.exists():
        null_position = {column: lit(None).cast("bigint") for column in MESSAGE_ORDER}
        table.replace(sink_df.withColumns({**null_position, "origin": lit("kept")}))
    write_merged = partial(
        table.replace, merge_changes(table.read(), messages, key, settings)
    )
    storage.run_concurrent_writes(
        spark,
        [write_merged, partial(reject_keyless, messages, key, f"{output}/rejects")],
    )
    return table.read()


def merge_changes(
    sink_df: DataFrame, messages: DataFrame, key: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the rows of a sink copy after applying the latest message for each key.

    Upserted rows record their dialect and message position. ``origin`` is ``inserted``, ``updated``,
    or ``kept`` for rows that no message has modified. A row changes only if the incoming message
    is newer than its stored position, so merging the same topic again is a no-op.
    Fields missing from the sink become new columns. Tombstones are not retained, so successive
    merges must follow topic order; :class:`CurrentState` has no such requirement.
    """
    latest_df = latest_per_key(
        messages.filter(isnotnull(key)).select(key, *MESSAGE_ORDER, "msg_value"), [key]
    )
    changes_df = stringify_value(latest_df, "msg_value", settings).select(
        key, struct(*MESSAGE_ORDER).alias("_position"), col("msg_value").alias("_value")
    )
    value_schema = changes_df.schema["_value"].dataType
    sink_df = sink_df.withColumns(
        {
            f.name: lit(None).cast(f.dataType)
            for f in value_schema
            if f.name not in sink_df.columns
        }
    )
    columns = [column for column in sink_df.columns if column != key]
    target_df = sink_df.select(key, struct(*map(identifier, columns)).alias("_stored"))
    old_row = col("_stored")
    new_value = col("_value")
    position = col("_position")

    upsert_values = {
        **{name: new_value[name] for name in value_schema.names},
        **{name: position[name] for name in MESSAGE_ORDER},
        **build_text_format_columns(settings),
        "loaded_at": current_timestamp(),
        "origin": when(old_row.isNull(), "inserted").otherwise("updated"),
    }
    new_row = struct(
        *(upsert_values.get(name, lit(None)).alias(name) for name in columns)
    )
    is_newer = position > struct(*(old_row[name].alias(name) for name in MESSAGE_ORDER))
    row = when(is_newer, when(new_value.isNotNull(), new_row)).otherwise(old_row)
    keep_row = when(is_newer, new_value.isNotNull()).otherwise(old_row.isNotNull())
    return (
        target_df.join(changes_df, key, "full")
        .filter(keep_row)
        .select(key, row.alias("_row"))
        .select(key, "_row.*")
    )
