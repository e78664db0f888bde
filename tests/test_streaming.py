from pathlib import Path

import pytest
from pyspark.sql.functions import lit, nullif, timestamp_seconds, unix_seconds

from sinkready import PLAIN_JSON
from sinkready.sources.files import read_stream, replay
from sinkready.sources.kafka import from_kafka
from sinkready.sources.payloads import decode_avro
from sinkready.streaming.fanout import TopicTables
from sinkready.streaming.volume import VolumeMonitor
from tests.helpers import collect_tuples
from tests.schemas import array, record, make_registry
from tests.topic import topic


@pytest.fixture
def arrive(spark, tmp_path):
    """Return a function that appends messages to a directory and reads it as a stream."""

    def append_and_read_stream(messages):
        messages.write.mode("append").parquet(str(tmp_path / "inbox"))
        return read_stream(spark, str(tmp_path / "inbox"), messages.schema)

    return append_and_read_stream


def test_streams_kafka_avro_records_into_topic_table(spark, arrive, folder):
    kafka_df = spark.sql(
        """SELECT binary(NULL) AS key, X'0000000001020E00' AS value, 'a' AS topic, 0 AS partition, 5L AS offset,
        timestamp_millis(0) AS timestamp"""
    )
    tables = TopicTables(spark, folder, decode=decode_avro)
    registry = make_registry(spark, ("a", record(ids=array("int"))))
    tables.start(from_kafka(arrive(kafka_df)), registry.used_by).awaitTermination()
    assert collect_tuples(tables.table("a"), "msg_offset", "ids") == [
        (5, '{"ids": [7]}')
    ]


def test_hourly_metrics_include_late_data_after_restart(spark, arrive, folder):
    monitor = VolumeMonitor(spark, folder, PLAIN_JSON)
    original_conf = spark.conf.getAll
    for messages in (
        [(1, 0, 10, ("a", [1])), (1, 0, 9_000_000, None)],
        [(1, 0, 3_599, ("a", [1, 2])), (1, 0, -1, None)],
    ):
        event_time = timestamp_seconds(nullif("msg_offset", lit(-1)))
        monitor.start(
            arrive(topic(spark, *messages).withColumn("msg_ts", event_time))
        ).awaitTermination()
    metrics_df = monitor.read().withColumn("hour_start", unix_seconds("hour_start"))
    assert collect_tuples(metrics_df) == [(0, 2, 0, 8, 5), (9_000_000, 1, 1, 0, 0)]
    assert spark.conf.getAll == original_conf
