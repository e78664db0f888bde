import datetime as dt
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import (
    array,
    col,
    get,
    lit,
    timestamp_micros,
    timestamp_seconds,
)

from sinkready import PLAIN_JSON, NotFlatError, storage, stringify
from sinkready.operators.daily import backfill_days, load_days
from sinkready.operators.folders import convert_json_lines
from sinkready.operators.overflow import load_with_overflow
from sinkready.sinks.database import DatabaseTable, default_url
from sinkready.sinks.files import export_csv, write_table
from tests.helpers import assert_same_rows, collect_dicts, collect_tuples
from tests.topic import topic

EDGE_CASE_STRINGS = [
    None,
    "",
    "null",
    " ",
    " a ",
    '"',
    '""',
    "a,b",
    "\\",
    '\\"',
    "\n",
    "\r",
    "a\r\nb",
    "\0",
    "#x",
    "﻿x",
    "é😀" * 40_000,
]


def get_parquet_mtimes(folder):
    return {path: path.stat().st_mtime_ns for path in Path(folder).rglob("*.parquet")}


def make_fake_session(master, **conf):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_rejects_nested_columns_before_writing(spark, folder):
    with pytest.raises(NotFlatError):
        write_table(spark.sql("SELECT array(1) AS a"), folder)
    assert not Path(folder).exists()


def test_csv_round_trips_and_overwrites_previous_export(spark, folder):
    export_csv(spark.range(3), folder)
    df = spark.createDataFrame(
        [(text, text) for text in EDGE_CASE_STRINGS], "a STRING, b STRING"
    )
    assert collect_tuples(export_csv(df, folder)) == collect_tuples(df)


def test_csv_preserves_unconverted_columns(spark, folder):
    df = spark.sql(
        """SELECT raw, timestamp_micros(-1) AS at, TIMESTAMP_NTZ'2024-03-10 02:30:00.000001' AS local,
            DATE'1582-10-10' AS day, double('NaN') AS ratio, 0.1F AS share, CAST(1e-10 AS DECIMAL(38, 10)) AS tiny
        FROM VALUES (X'00FF0A'), (X''), (NULL) t(raw)"""
    )
    assert_same_rows(
        collect_dicts(export_csv(df, folder)), collect_dicts(df), df.columns
    )


def test_single_column_csv_requires_non_nullable_column(spark, folder):
    df = spark.createDataFrame([(text,) for text in EDGE_CASE_STRINGS], "a STRING")
    with pytest.raises(ValueError, match="blank line"):
        export_csv(df, folder)
    assert collect_tuples(export_csv(df.fillna("none"), folder)) == collect_tuples(
        df.fillna("none")
    )


def test_csv_export_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError, match="notes.txt"):
        export_csv(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").exists()


@pytest.mark.parametrize(
    "line",
    [
        '{"id": 1, "tags": [',
        '{"id": "x"}',
        '{"id": 1} and more',
        "[]",
        "7",
        "null",
        "{},{}",
    ],
)
def test_malformed_json_line_fails_job(spark, tmp_path, folder, line):
    (tmp_path / "in.json").write_text(
        '{"id": 0}\n' + line
    )  # The malformed line is synthetic test data
    with pytest.raises(Exception, match="MALFORMED_RECORD|unreadable line"):
        convert_json_lines(
            spark,
            str(tmp_path / "in.json"),
            "id INT, tags ARRAY<INT>",
            PLAIN_JSON,
            folder,
        )


def test_backfill_leaves_other_partitions_unchanged(spark, folder):
    micros_per_day = 86_400_000_000
    timestamps = array(
        *(
            timestamp_micros(lit(micros))
            for micros in (-1, 0, micros_per_day - 1, micros_per_day)
        )
    )
    messages = topic(spark, *((1, 0, offset, ("a", [offset])) for offset in range(5)))
    messages = messages.withColumn(
        "msg_ts", get(timestamps, col("msg_offset").cast("int"))
    )
    load_days(messages, folder)
    other_partition_mtimes = {
        path: mtime
        for path, mtime in get_parquet_mtimes(folder).items()
        if "1970-01-01" not in str(path)
    }

    result_df = backfill_days(
        messages, folder, dt.date(1970, 1, 1), dt.date(1970, 1, 1), PLAIN_JSON
    )
    assert collect_tuples(
        result_df, "msg_offset", col("msg_day").cast("string"), "tags"
    ) == [
        (0, "1969-12-31", '{"tags": [0]}'),
        (1, "1970-01-01", "[1]"),
        (2, "1970-01-01", "[2]"),
        (3, "1970-01-02", '{"tags": [3]}'),
        (4, None, '{"tags": [4]}'),
    ]
    assert other_partition_mtimes.items() <= get_parquet_mtimes(folder).items()


def test_oversized_strings_move_to_overflow_table_without_truncation(spark, folder):
    rows = [
        (0, 1, (["ab"],)),
        (0, 2, (["a😀😀😀😀\nx"],)),
        (0, 2, (["a😀😀😀😀\nx"],)),
        (0, 3, (["abc"],)),
        (0, 4, None),
    ]
    messages = spark.createDataFrame(
        rows, "msg_partition INT, msg_offset INT, msg_value STRUCT<tags: ARRAY<STRING>>"
    )
    tables = load_with_overflow(messages, folder, 6, PLAIN_JSON)
    assert collect_tuples(tables["main"], "msg_offset", "tags") == [
        (1, '["ab"]'),
        (2, None),
        (3, None),
    ]
    assert collect_tuples(tables["overflow"], "msg_offset", "piece_no", "piece") == [
        (2, 1, '["a😀😀😀'),
        (2, 2, '😀\\nx"]'),
        (3, 1, '["abc"'),
        (3, 2, "]"),
    ]


def test_backfill_clears_partitions_with_no_source_messages(spark, folder):
    messages = topic(spark, *((1, 0, day, ("a", [])) for day in range(4)))
    messages = messages.withColumn(
        "msg_ts", timestamp_seconds(col("msg_offset") * 86_400)
    )
    load_days(messages, folder)
    backfill_days(
        messages.filter("msg_offset != 1"),
        folder,
        dt.date(1970, 1, 2),
        dt.date(1970, 1, 3),
        PLAIN_JSON,
    )
    result_df = backfill_days(
        messages.limit(0), folder, dt.date(1970, 1, 4), dt.date(1970, 1, 9)
    )
    assert collect_tuples(result_df, "msg_offset", "tags") == [
        (0, '{"tags": []}'),
        (2, "[]"),
    ]


def test_database_upsert_replaces_by_key_and_is_idempotent(spark):
    table = DatabaseTable(spark, default_url(spark), "things", key=["topic", "order"])
    schema = "topic STRING, order INT, note STRING, tags ARRAY<STRING>"
    initial_df = stringify(
        spark.createDataFrame(
            [("t", i, text, [text]) for i, text in enumerate(EDGE_CASE_STRINGS)], schema
        )
    )
    updates_df = stringify(
        spark.createDataFrame(
            [("t", 0, "replaced", None), ("u", 0, "added", [])], schema
        )
    )
    for df in (initial_df, updates_df, updates_df):
        table.upsert(df)
    assert collect_tuples(table.read()) == collect_tuples(
        initial_df.filter("order > 0").union(updates_df)
    )

    with pytest.raises(Py4JJavaError, match="'tags'  ?cannot accept a NULL"):
        table.upsert(updates_df.withColumn("tags", lit(None).cast("string")))
    assert table.read().count() == len(EDGE_CASE_STRINGS) + 1


def test_database_upsert_deduplicates_rows_staged_by_task_retries(spark):
    table = DatabaseTable(spark, default_url(spark), "things", key=["id"])
    table.upsert(spark.range(50).union(spark.range(20)))
    assert collect_tuples(table.read()) == collect_tuples(spark.range(50))


def test_key_text_type_is_configurable(spark):
    table = DatabaseTable(
        spark, default_url(spark), "things", key=["name"], key_text_type="VARCHAR(1500)"
    )
    table.upsert(spark.sql("SELECT repeat('k', 1500) AS name"))
    assert table.read().first().name == "k" * 1500


def test_cluster_requires_shared_storage_and_explicit_jdbc_url():
    cluster_session = make_fake_session(
        "yarn", **{"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert storage.new_shared_path(cluster_session, "load").startswith(
        "hdfs:///shared/load-"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.new_shared_path(make_fake_session("yarn"), "load")
    with pytest.raises(RuntimeError, match="JDBC URL"):
        default_url(cluster_session)


def test_staged_table_is_deleted_on_context_exit(spark):
    with storage.staged(spark.range(3)) as staged_df:
        assert staged_df.count() == 3
        staged_file = staged_df.inputFiles()[0]
    assert not storage.exists(spark, staged_file)
