"""Monitor streaming conversion volume in hourly event-time windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, when, window
from pyspark.sql.streaming import StreamingQuery

from sinkready.operators.profiles import text_bytes
from sinkready.settings import DEFAULTS, Settings
from sinkready.sinks.tables import KeyedTable
from sinkready.streaming.control import (
    UNTIL_CAUGHT_UP,
    Trigger,
    stream_writer,
    with_state_stores,
)

# Partial aggregation emits one row per hour per task, so a few state stores suffice for any volume.
_STATE_STORES = 4


def hourly_volume(messages: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Aggregate row count, tombstone count and text bytes per UTC hour of ``msg_ts``, for batch or streaming input.

    No watermark is set, so late rows are always counted. The state is one small row per hour.
    """
    flat_df = messages.select(
        col("msg_ts").alias("_ts"),
        isnull("msg_value").alias("_tombstone"),
        "msg_value.*",
    )
    row_bytes = when(col("_tombstone"), 0).otherwise(
        text_bytes(messages.schema["msg_value"].dataType, settings)
    )
    return (
        flat_df.select("_ts", "_tombstone", row_bytes.alias("_size"))
        .groupBy(window("_ts", "1 hour")["start"].alias("hour_start"))
        .agg(
            count("*").alias("row_count"),
            count_if("_tombstone").alias("tombstones"),
            F.sum("_size").alias("text_bytes"),
            F.max("_size").alias("max_row_bytes"),
        )
    )


class VolumeMonitor:
    """Upserts the latest :func:`hourly_volume` metrics into ``<output>/table``."""

    def __init__(self, spark: SparkSession, output: str, settings: Settings = DEFAULTS):
        self.output = output
        self.settings = settings
        # An hour's row_count increases monotonically, so the highest count identifies its latest metrics.
        self.table = KeyedTable(
            spark, f"{output}/table", ["hour_start"], order=["row_count"], buckets=1
        )

    def start(
        self, messages: DataFrame, trigger: Trigger = UNTIL_CAUGHT_UP
    ) -> StreamingQuery:
        volume_df = hourly_volume(
            with_state_stores(messages, _STATE_STORES), self.settings
        )
        writer = stream_writer(volume_df, self.output, trigger).outputMode("update")
        return writer.foreachBatch(
            lambda batch_df, _: self.table.apply(batch_df)
        ).start()

    def read(self) -> DataFrame:
        return self.table.read()
