"""The message envelope shared by all topic jobs.

A topic is a DataFrame with one row per delivery. ``msg_partition`` and ``msg_offset``, together
with the ``topic`` column if present, identify a message, and ``msg_ts`` is the producer
timestamp. A decoded topic has the structs ``msg_key`` and ``msg_value``; an undecoded one
has ``payload`` and its ``schema_id``. A NULL value or payload is a tombstone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    bitmap_count,
    max_by,
    struct,
)

from sinkready.functions.sql import identifier

# Ordering columns for messages with the same key; the message that sorts highest is the latest.
MESSAGE_ORDER = ("msg_offset", "msg_partition")


def message_id_columns(messages: DataFrame) -> list[str]:
    """Return the columns that identify a message. Duplicates on these columns are redeliveries."""
    return [
        *(["topic"] if "topic" in messages.columns else []),
        "msg_partition",
        "msg_offset",
    ]


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Drop redelivered messages. Deduplication runs map-side first, so heavy redelivery does not cause skew."""
    return messages.dropDuplicates(message_id_columns(messages))


def count_messages(messages: DataFrame, *group_columns: str) -> DataFrame:
    """Return the exact count of distinct ``messages`` per group.

    Offsets are nearly dense, so they are shuffled as bitmaps, at about one bit per message.
    """
    offset_bitmap = bitmap_construct_agg(bitmap_bit_position("msg_offset"))
    partition_columns = [
        column
        for column in message_id_columns(messages)
        if column not in (*group_columns, "msg_offset")
    ]
    return (
        messages.groupBy(
            *group_columns, *partition_columns, bitmap_bucket_number("msg_offset")
        )
        .agg(bitmap_count(offset_bitmap).alias("messages"))
        .groupBy(*group_columns)
        .agg(F.sum("messages").alias("messages"))
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = MESSAGE_ORDER
) -> DataFrame:
    """Return the latest row for each key according to ``order_by``. NULLs in the key compare as equal.

    Partial aggregation shuffles one row per key from each task, so hot keys do not cause skew.
    """
    value_columns = [identifier(column) for column in df.columns if column not in keys]
    latest = max_by(struct(*value_columns), struct(*order_by)).alias("_latest")
    key_columns = [identifier(column) for column in keys]
    latest_rows = df.groupBy(*key_columns).agg(latest).select(*key_columns, "_latest.*")
    return latest_rows.select(*map(identifier, df.columns))
