import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, struct

from sinkready import PLAIN_JSON, storage
from sinkready.operators import history
from sinkready.operators.changelog import CurrentState, merge_into_sink_copy
from sinkready.operators.history import (
    changed_fields,
    compute_slice_boundaries,
    versions,
    with_slices,
)
from sinkready.operators.offsets import filter_pending_messages
from tests.helpers import physical_plan, collect_tuples
from tests.topic import generate_random_messages, topic

SINK_SCHEMA = "entity_id BIGINT, name STRING, tags STRING, text_form STRING, wrapper_name STRING, loaded_at TIMESTAMP"


def test_handles_field_name_collision_between_key_and_value(spark, folder):
    messages_df = topic(spark, (1, 0, 1, ("old", [])), (1, 0, 2, ("new", [])))
    keyed_df = messages_df.withColumn(
        "msg_key", struct(array("entity_id").alias("name"))
    ).drop("entity_id")
    state = CurrentState(spark, folder, keyed_df.schema, "msg_key", PLAIN_JSON)
    state.apply(keyed_df)
    assert collect_tuples(state.read(), "name", "msg_value_name") == [("[1]", "new")]


def test_merge_adds_columns_missing_from_sink(spark, folder):
    sink_df = spark.createDataFrame(
        [(1, "old"), (2, "old")], "entity_id BIGINT, name STRING"
    )
    merged_df = merge_into_sink_copy(
        sink_df, topic(spark, (2, 0, 0, ("new", [1]))), "entity_id", folder, PLAIN_JSON
    )
    assert collect_tuples(merged_df, "entity_id", "name", "tags") == [
        (1, "old", None),
        (2, "new", "[1]"),
    ]


def test_changed_fields_and_versions_for_single_key(spark):
    values = [
        None,
        ("a", [1]),
        ("a", [1]),
        ("a", None),
        (None, []),
        None,
        None,
        (None, []),
        (None, []),
    ]
    messages_df = topic(
        spark, *((1, 0, offset, value) for offset, value in enumerate(values))
    )
    assert collect_tuples(
        changed_fields(messages_df, "entity_id"), "msg_offset", "change", "changed"
    ) == [
        (1, "insert", None),
        (3, "update", "tags"),
        (4, "update", "name,tags"),
        (5, "delete", None),
        (7, "insert", None),
    ]
    assert collect_tuples(versions(messages_df, "entity_id", PLAIN_JSON)) == [
        (1, 1, 1, 3, 2, False, "a", "[1]"),
        (1, 2, 3, 4, 1, False, "a", "null"),
        (1, 3, 4, 5, 1, True, None, "[]"),
        (1, 4, 7, None, 2, False, None, "[]"),
    ]


@pytest.mark.parametrize("operator", [changed_fields, versions])
@pytest.mark.parametrize("count, busy_rows", [(30, 1), (700, 7), (700, 250)])
def test_slicing_hot_keys_preserves_results(spark, operator, count, busy_rows):
    messages_df = topic(spark, *generate_random_messages(count, seed=busy_rows))
    unsliced_df = operator(messages_df, "entity_id")
    sliced_df = operator(messages_df, "entity_id", busy_rows=busy_rows)
    assert "Join" in physical_plan(sliced_df) and "Join" not in physical_plan(
        unsliced_df
    )
    assert sliced_df.dtypes == unsliced_df.dtypes
    assert collect_tuples(sliced_df) == collect_tuples(unsliced_df)


def test_slice_size_is_bounded_with_sparse_offsets_and_over_1000_hot_keys(spark):
    messages_df = spark.range(70_000).selectExpr(
        "IF(id < 400, -1, id % 1200) AS entity_id",
        "0 AS msg_partition",
        "id * id * 1000 AS msg_offset",
    )
    with storage.staged(
        compute_slice_boundaries(messages_df, "entity_id", busy_rows=40, largest=400)
    ) as boundaries_df:
        slices_df = (
            with_slices(messages_df, "entity_id", boundaries_df)
            .groupBy("entity_id", "_slice")
            .count()
        )
        key_stats = (
            slices_df.groupBy("entity_id")
            .agg(F.max("count").alias("rows"), F.count("*").alias("slices"))
            .collect()
        )
    assert len(key_stats) == 1_201 and all(
        stats.rows <= 40 and 1 < stats.slices <= 40 for stats in key_stats
    )


@pytest.mark.parametrize("operator", [changed_fields, versions])
def test_values_are_scanned_once_with_hot_keys(spark, folder, monkeypatch, operator):
    topic(spark, *generate_random_messages(200, seed=1)).write.parquet(folder)
    messages_df = spark.read.parquet(folder)
    written_dfs = []
    monkeypatch.setattr(
        history,
        "stored",
        lambda df, name: written_dfs.append(df) or storage.stored(df, name),
    )
    result_df = operator(messages_df, "entity_id", busy_rows=20)
    (plan,) = map(physical_plan, written_dfs)
    assert (
        sum("msg_value" in line for line in plan.splitlines() if "FileScan" in line)
        == 1
    )
    assert not set(result_df.inputFiles()) & set(messages_df.inputFiles())


@pytest.mark.parametrize("max_pushed", [0, 10], ids=["joined", "pushed"])
def test_filter_pending_messages(spark, folder, max_pushed):
    rows = [
        (name, partition, offset)
        for name in ("a", "it's")
        for partition in (0, 1)
        for offset in (4, 6)
    ]
    spark.createDataFrame(
        rows, "topic STRING, msg_partition BIGINT, msg_offset BIGINT"
    ).write.parquet(folder)
    committed = [("a", 0, 6), ("a", 1, 99), ("it's", 1, 5), ("c", 0, 1)]
    offsets_df = spark.createDataFrame(
        committed, "topic STRING, msg_partition BIGINT, next_offset BIGINT"
    )
    pending_df = filter_pending_messages(
        spark.read.parquet(folder), offsets_df, max_pushed
    )
    assert set(collect_tuples(pending_df)) == {
        ("a", 0, 6),
        ("it's", 0, 4),
        ("it's", 0, 6),
        ("it's", 1, 6),
    }
    assert ("PushedFilters: [Or(" in physical_plan(pending_df)) == bool(max_pushed)
