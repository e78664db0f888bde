"""Helpers for reading tables and comparing results without Spark's built-in Python type conversions."""

import datetime as dt
from collections import Counter, defaultdict
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql.types import StructType


def load(data_dir, name):
    """Read a Parquet table and return its rows as dicts, along with its Arrow schema."""
    table = pq.read_table(f"{data_dir}/{name}.parquet")
    return table.to_pylist(), table.schema


def collect_dicts(frame):
    """Collect a DataFrame's rows as dicts, with maps as ordered key-value pairs and timestamps in UTC."""
    return frame.toArrow().to_pylist()


def collect_tuples(frame, *columns):
    """Collect a DataFrame's rows as tuples in a deterministic order."""
    return sorted(
        (tuple(row) for row in frame.select(*(columns or "*")).collect()), key=repr
    )


def assert_rows(frame, expected, schema_ddl):
    """Assert that the DataFrame matches ``schema_ddl`` and the expected dicts on those columns, in any row order."""
    schema = StructType.fromDDL(schema_ddl)
    assert frame.schema.simpleString() == schema.simpleString()
    assert_same_rows(collect_dicts(frame), list(expected), schema.names)


def assert_matches_sql(frame, query, data_dir):
    """Assert that the DataFrame's columns and rows match DuckDB's result for ``query`` on the same tables."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        result = conn.sql(query)
        assert frame.columns == result.columns
        assert_same_rows(
            collect_dicts(frame),
            [dict(zip(frame.columns, row)) for row in result.fetchall()],
            frame.columns,
        )


def assert_same_rows(actual, expected, columns):
    actual_counts, expected_counts = (
        Counter(tuple(_comparable(row[name]) for name in columns) for row in rows)
        for rows in (actual, expected)
    )
    unexpected = sorted(actual_counts - expected_counts)
    missing = sorted(expected_counts - actual_counts)
    assert (unexpected[:3], missing[:3]) == (
        [],
        [],
    ), f"{len(unexpected)} surplus and {len(missing)} missing rows"
    assert expected_counts, "the comparison saw no rows"


def physical_plan(frame):
    return frame._jdf.queryExecution().executedPlan().toString()


def distinct(messages):
    return list(
        {
            (m.get("topic"), m["msg_partition"], m["msg_offset"]): m for m in messages
        }.values()
    )


def group_by_key(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def build_timelines(messages, key=lambda message: message["entity_id"]):
    """Deduplicate messages and group them by non-null key, ordered by offset and then partition."""
    sorted_messages = sorted(
        distinct(messages), key=lambda m: (m["msg_offset"], m["msg_partition"])
    )
    return {
        group_key: history
        for group_key, history in group_by_key(sorted_messages, key).items()
        if group_key is not None
    }


def _comparable(value):
    if isinstance(value, dt.datetime) and value.tzinfo:
        value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return repr(value)
