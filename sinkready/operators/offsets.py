"""Resume a load from committed offsets.

An offsets table has ``msg_partition``, optionally ``topic``, and ``next_offset``: the first offset
of that partition that has not been loaded yet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from sinkready.bounds import broadcast_if_small, collect_if_small
from sinkready.functions import sql
from sinkready.messages import deduplicate_messages
from sinkready.operators.flatten import flatten_value
from sinkready.settings import DEFAULTS, Settings
from sinkready.sinks.tables import AppendTable, VersionedTable

MAX_PUSHED_PARTITIONS = 128


def filter_pending_messages(
    messages: DataFrame,
    offsets: DataFrame,
    max_pushed_partitions: int = MAX_PUSHED_PARTITIONS,
) -> DataFrame:
    """Return the messages at or after their partition's next offset, or all of them if it has no offset.

    For up to ``max_pushed_partitions`` partitions, the offsets are pushed down as a scan predicate,
    which skips row groups that are already loaded. Above that limit, an anti join is used.
    """
    partition_columns = _get_partition_columns(offsets)
    committed_offsets = collect_if_small(offsets, max_pushed_partitions)
    if committed_offsets is not None:
        return messages.filter(
            " AND ".join(
                _build_pending_predicate(row, partition_columns)
                for row in committed_offsets
            )
            or "true"
        )
    join_conditions = [
        messages[column] == offsets[column] for column in partition_columns
    ] + [messages.msg_offset < offsets.next_offset]
    return messages.join(broadcast_if_small(offsets), join_conditions, "left_anti")


def resume_load(
    messages: DataFrame,
    committed_offsets: DataFrame,
    output: str,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Append pending messages to ``<output>/table`` and return the appended rows.

    The load resumes from ``committed_offsets`` or from its own offsets in ``<output>/offsets``,
    whichever is higher. The batch ID is the version of the starting offsets, and the new offsets
    are derived from the stored rows. If a run fails between the two writes, the next run finds
    the existing batch and commits its offsets without appending duplicates.
    """
    spark = messages.sparkSession
    table = AppendTable(spark, f"{output}/table")
    offsets = VersionedTable(spark, f"{output}/offsets")
    start_offsets = (
        _merge_max_offsets(committed_offsets, offsets.read())
        if offsets.exists()
        else committed_offsets
    )
    batch_id = offsets.version()

    table.append(
        flatten_value(
            deduplicate_messages(filter_pending_messages(messages, start_offsets)),
            settings,
            mark_tombstones=True,
        ),
        batch_id,
    )
    appended = table.read(batch_id)
    next_offsets = appended.select(
        *_get_partition_columns(start_offsets),
        (col("msg_offset") + 1).alias("next_offset"),
    )
    offsets.replace(_merge_max_offsets(start_offsets, next_offsets))
    return appended


def _get_partition_columns(offsets: DataFrame) -> list[str]:
    return [
        column for column in ("topic", "msg_partition") if column in offsets.columns
    ]


def _build_pending_predicate(offset_row: Row, partition_columns: list[str]) -> sql.Sql:
    other_partition_conditions = (
        [f"topic != {sql.literal(offset_row.topic)}"]
        if "topic" in partition_columns
        else []
    )
    other_partition_conditions.append(f"msg_partition != {offset_row.msg_partition}")
    return f"({' OR '.join(other_partition_conditions)} OR msg_offset >= {offset_row.next_offset})"


def _merge_max_offsets(left: DataFrame, right: DataFrame) -> DataFrame:
    combined = left.unionByName(right, allowMissingColumns=True)
    return combined.groupBy(_get_partition_columns(left)).agg(
        F.max("next_offset").alias("next_offset")
    )
