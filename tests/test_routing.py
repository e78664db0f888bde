import json
from pathlib import Path

import pytest

from sinkready import PLAIN_JSON, Settings, UnknownModeWarning
from sinkready.bounds import collect_metadata, metadata_frame
from sinkready.operators.connectors import (
    InvalidConnectorWarning,
    extract_converted_texts,
    read_connectors,
    run_connectors,
)
from sinkready.operators.inline_tables import load_inline
from sinkready.operators.republish import RetryingLoad, republish
from sinkready.operators.routing import (
    RecordFormat,
    convert_payloads,
    build_flat_json_sql,
    route,
)
from sinkready.operators.sink_types import column_types
from sinkready.plans.tables import SCHEMAS
from sinkready.sources.inline import collect_inline_schemas, parse_envelopes
from sinkready.sources.registry import Registry
from tests.helpers import physical_plan, collect_tuples
from tests.schemas import array, record, make_registry, make_raw_messages

# The truncated and wrongly typed payloads in this module are synthetic test data.

MESSAGES = [
    ("a", 1, '{"tags": [1], "id": 7, "later": {}}', "converted"),
    ("a", 99, None, "tombstone"),
    ("a", None, " free text ", "schemaless"),
    ("a", 2, '{"id": 8}', "converted"),
    ("a", 1, '{"id": 7}', "malformed"),
    ("a", 99, "{}", "unknown_schema"),
    ("a", 3, "5", "not_struct"),
    ("a", 3, '"5"', "malformed"),
    ("a", 1, "null", "malformed"),
    ("a", 4, '{"id": "x"}', "converted"),
    ("b/c", 4, '{"id": "y"}', "converted"),
]


@pytest.fixture(scope="module")
def schemas(spark):
    return make_registry(
        spark,
        ("a", record(id="int", tags=array("int"))),
        (
            "a",
            record(
                id="long",
                place=["null", record("Place", city="string")],
                topic=["null", "string"],
            ),
        ),
        ("a", "long"),
        ("b/c", record(id="string")),
    )


@pytest.fixture(scope="module")
def messages(spark):
    return make_raw_messages(spark, *(message[:3] for message in MESSAGES))


@pytest.mark.parametrize("schemas_per_pass", [1, 3, 64])
def test_route_assigns_first_matching_outcome(messages, schemas, schemas_per_pass):
    record_format = RecordFormat(
        "STRING", lambda value, schema: build_flat_json_sql(value, schema, PLAIN_JSON)
    )
    routed_df = route(
        messages,
        schemas.versions_of("a", "b/c"),
        record_format,
        schemas_per_pass=schemas_per_pass,
    )
    rows = sorted(routed_df.collect(), key=lambda row: row.msg_offset)
    assert [row.outcome for row in rows] == [message[3] for message in MESSAGES]
    assert [row.record for row in rows[:4]] == [
        '{"id":7,"tags":"[1]"}',
        None,
        None,
        '{"id":8,"place":"null","topic":null}',
    ]
    assert "Python" not in physical_plan(routed_df) and "Exchange" not in physical_plan(
        routed_df
    )


def test_republished_records_match_published_flat_schemas(
    spark, messages, schemas, folder
):
    stored_df = republish(messages, schemas.versions_of("a", "b/c"), f"{folder}/first")
    assert stored_df.count() == len(MESSAGES)
    unconverted_df = stored_df.filter("destination != 'converted'")
    assert all(
        payload == MESSAGES[offset][2]
        for offset, payload in collect_tuples(unconverted_df, "msg_offset", "payload")
    )

    converted_df = stored_df.filter("destination = 'converted'").select(
        *messages.columns
    )
    flat_schemas = Registry(spark.read.parquet(f"{folder}/first/schemas")).versions_of(
        "a", "b/c"
    )
    second_pass_df = republish(converted_df, flat_schemas, f"{folder}/second").filter(
        "destination = 'converted'"
    )
    assert collect_tuples(second_pass_df, *messages.columns) == collect_tuples(
        converted_df
    )


def test_replay_converts_dead_letters_once_and_updates_failure_reasons(spark, folder):
    versions = [("a", record(id="int")), ("a", record(tags=array("int")))]
    input_rows = [
        (1, '{"id": 1}'),
        (2, '{"tags": []}'),
        (2, "{}"),
        (3, "{}"),
        (2, None),
    ]
    messages = make_raw_messages(spark, *(("a", *message) for message in input_rows))
    loader = RetryingLoad(spark, folder, PLAIN_JSON)
    for _ in range(2):
        loader.load(messages.union(messages), make_registry(spark, versions[0]))
        Path(folder, "messages", "batch-0000000002-attempt-00000").mkdir(
            exist_ok=True
        )  # Simulate a failed replay
        loader.replay(make_registry(spark, *versions))
    assert collect_tuples(
        loader.messages(), "msg_offset", "outcome", "run_no", "payload"
    ) == [
        (0, "converted", 1, '{"id":1}'),
        (1, "converted", 2, '{"tags":"[]"}'),
        (2, "malformed", 3, "{}"),
        (3, "unknown_schema", 3, "{}"),
        (4, "tombstone", 1, None),
    ]


def test_converts_200_schemas_in_single_scan(spark, folder):
    versions = make_registry(
        spark,
        *(("a", record(**{f"f{schema_id}": "int"})) for schema_id in range(1, 201)),
    ).versions_of("a")
    make_raw_messages(
        spark,
        *(("a", schema_id, f'{{"f{schema_id}":1}}') for schema_id in (1, 100, 200)),
    ).write.parquet(folder)
    converted_df = convert_payloads(spark.read.parquet(folder), versions, PLAIN_JSON)
    assert physical_plan(converted_df).count("FileScan") == 1
    assert [row.outcome for row in converted_df.collect()] == ["converted"] * 3


def test_runs_valid_connectors_and_reports_invalid_ones(
    spark, messages, schemas, folder
):
    rows = [
        ("007", "a", None, "odd", "w", "id", "tags"),
        ("x=1/y", "a", "mjson", *[None] * 4),
        ("bad", "a", "xml", *[None] * 4),
    ]
    with pytest.warns(UnknownModeWarning, match="007"), pytest.warns(
        InvalidConnectorWarning, match="bad"
    ):
        connectors = read_connectors(
            metadata_frame(spark, rows, SCHEMAS["connector_settings"])
        )
    output_df = run_connectors(connectors, messages, schemas, folder)
    assert collect_tuples(output_df.groupBy("connector", "destination").count()) == [
        (name, destination, count)
        for name in ("007", "x=1/y")
        for destination, count in [
            ("converted", 3),
            ("dead", 5),
            ("passed", 2),
        ]
    ]
    assert collect_tuples(
        extract_converted_texts(output_df).filter("msg_offset = 0"),
        "connector",
        "json_text",
    ) == [
        ("007", '{"w": 7}'),
        ("x=1/y", "[1]"),
    ]
    assert collect_tuples(
        output_df.filter("msg_offset = 0 AND connector = '007'"), "payload"
    ) == [('{"id":"{\\"w\\": 7}","tags":[1]}',)]
    assert collect_tuples(
        spark.read.parquet(f"{folder}/invalid_connectors"), "connector"
    ) == [("bad",)]


def test_inline_logical_types_are_written_as_dates_and_decimals(spark):
    base_types = {
        "Decimal": "bytes",
        "Date": "int32",
        "Time": "int32",
        "Timestamp": "int64",
    }
    fields = [
        {
            "field": name,
            "type": base_type,
            "name": f"org.apache.kafka.connect.data.{name}",
            "parameters": {"scale": "2"},
        }
        for name, base_type in base_types.items()
    ]
    schema = {
        "type": "struct",
        "fields": [{"field": "inner", "type": "struct", "fields": fields}],
    }
    payload = {
        "inner": {
            "Decimal": "AaQ=",
            "Date": 19226,
            "Time": 11655000,
            "Timestamp": 1661138055000,
        }
    }
    envelope = json.dumps({"schema": schema, "payload": payload})
    messages = metadata_frame(
        spark,
        [(0, 0, envelope)],
        "msg_partition BIGINT, msg_offset BIGINT, envelope STRING",
    )
    parsed_df = parse_envelopes(messages)
    converted_payload = (
        convert_payloads(parsed_df, collect_inline_schemas(parsed_df), PLAIN_JSON)
        .first()
        .payload
    )
    assert json.loads(converted_payload) == {
        "inner": '{"Decimal":4.20,"Date":"2022-08-22","Time":"03:14:15","Timestamp":"2022-08-22T03:14:15Z"}'
    }


def test_inline_maps_with_different_key_types_load_in_multiple_passes(spark, folder):
    def make_envelope(key_type, value_schema, entries):
        field = {
            "field": "m",
            "type": "map",
            "keys": {"type": key_type},
            "values": {"optional": True, **value_schema},
        }
        return json.dumps(
            {"schema": {"type": "struct", "fields": [field]}, "payload": {"m": entries}}
        )

    string_schema = {"type": "string"}
    long_key = "é" * 77_000
    envelopes = [
        make_envelope("int32", string_schema, [[2, "[1]"], [-1, None], [0, "null"]]),
        make_envelope(
            "boolean",
            {"type": "map", "keys": string_schema, "values": string_schema},
            [[True, {"b": "1", "a": "2"}]],
        ),
        make_envelope("string", string_schema, {long_key: long_key}),
    ]
    malformed_maps = [
        [[1, "a"], [1, "b"]],
        [[None, "a"]],
        [["1", "a"]],
        [[1]],
        [[1, 2]],
        {},
    ]
    envelopes += [
        make_envelope("int32", string_schema, entries) for entries in malformed_maps
    ]
    schema = "msg_partition BIGINT, msg_offset BIGINT, envelope STRING"
    messages = metadata_frame(
        spark,
        [(0, offset, envelope) for offset, envelope in enumerate(envelopes)],
        schema,
    )
    assert collect_tuples(
        load_inline(messages, folder, PLAIN_JSON, schemas_per_pass=2),
        "msg_offset",
        "field_text",
    ) == [
        (0, '{"2":"[1]","-1":null,"0":"null"}'),
        (1, '{"true":{"b":"1","a":"2"}}'),
        (2, f'{{"{long_key}":"{long_key}"}}'),
    ]
    assert (
        collect_tuples(spark.read.parquet(f"{folder}/dead"), "reason")
        == [("malformed",)] * 6
    )


def test_column_types_respect_include_and_exclude_lists(spark):
    schema = record(
        id="int",
        day=["null", {"type": "int", "logicalType": "date"}],
        tags=array("int"),
        odd={"type": "long", "logicalType": "x"},
        either=["null", "int", "string"],
    )
    types_df = column_types(
        make_registry(spark, ("a", schema), ("a", "long")).table,
        Settings(include="id", exclude="tags"),
    )
    assert collect_tuples(
        types_df, "field_no", "converted", "sink_type", "is_nullable"
    ) == [
        (1, True, "TEXT", False),
        (2, False, "DATE", True),
        (3, False, None, False),
        (4, False, "INT8", False),
        (5, True, "TEXT", False),
    ]


def test_metadata_over_limit_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="more than 3 schemas"):
        collect_metadata(spark.range(4), "schemas", limit=3)
