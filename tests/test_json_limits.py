"""Tests for valid JSON that exceeds Spark's parser limits. The malformed inputs are synthetic."""

import json

import pytest
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from sinkready import Dialect, from_text, to_text
from sinkready.bounds import metadata_frame
from sinkready.functions.parse import parse_payload
from sinkready.functions.shell import shell_to_extended
from sinkready.operators.census import profile_json_paths
from tests.helpers import collect_dicts, collect_tuples

LONG_STRING = 'k"\\\n😀' * 15_400


def nested(depth, leaf="1"):
    return '{"a":[' * (depth // 2) + leaf + "]}" * (depth // 2)


def texts(spark, *values):
    return metadata_frame(
        spark,
        [(str(n), value) for n, value in enumerate(values)],
        "id STRING, text STRING",
    )


@pytest.mark.parametrize("dialect", list(Dialect))
def test_very_long_map_keys_round_trip(spark, dialect):
    value = [[("z", LONG_STRING), (LONG_STRING, "first"), (LONG_STRING + "2", None)]]
    df = metadata_frame(spark, [(value,)], "v ARRAY<MAP<STRING, STRING>>")
    serialized_df = df.select(to_text(df.schema["v"], dialect))
    assert collect_dicts(
        serialized_df.select(
            from_text("v", df.schema["v"], dialect)["value"].alias("v")
        )
    ) == [{"v": value}]


def test_oversized_unknown_members_are_ignored_but_must_be_valid(spark):
    valid = [
        nested(1_100),
        nested(2_400, '"]}"'),
        "9" * 1_100,
        f"-0.{'3' * 1_100}",
        json.dumps({LONG_STRING: 1}),
    ]
    malformed = [
        nested(1_100, "1,"),
        nested(1_100)[:-1],
        nested(1_100) + "]",
        "0" * 1_100,
    ]
    malformed += ["[" + '"cut short",' * 100_000, '{"\\x' + "k" * 60_000 + '":1}']
    payloads = [f'{{"extra": {member}, "id": 7}}' for member in valid + malformed] + [
        f'{{"id": {"9" * 1_100}}}'
    ]
    field = StructType.fromDDL("value STRUCT<id: BIGINT>")["value"]
    parsed_df = texts(spark, *payloads).select(
        expr(parse_payload("text", field))["value"]["id"]
    )
    assert [row[0] for row in parsed_df.collect()] == [7] * len(valid) + [None] * (
        len(malformed) + 1
    )


def test_shell_to_extended_handles_very_long_keys(spark):
    rewritten = (
        texts(spark, json.dumps({"v": {LONG_STRING: 1}}))
        .select(shell_to_extended("text"))
        .first()[0]
    )
    assert json.loads(rewritten) == {"v": {LONG_STRING: {"$numberInt": "1"}}}


def test_profile_json_paths_handles_deep_nesting(spark):
    payloads = ["[" * 12_000 + leaf + "]" * 12_000 for leaf in ("true", "NaN")]
    counts_df = (
        profile_json_paths(texts(spark, *payloads, payloads[0][:-1]), "id", "text")
        .groupBy("id", "kind")
        .count()
    )
    assert collect_tuples(counts_df) == [
        ("0", "array", 12_000),
        ("0", "boolean", 1),
        ("1", "not_json", 1),
        ("2", "not_json", 1),
    ]
