import datetime as dt
import json

import pytest

from sinkready import PLAIN_JSON, Settings
from sinkready.operators.routing import convert_keys, convert_payloads
from sinkready.sources.avro_schema import SchemaError, resolve, with_string_fields
from sinkready.sources.kafka import from_kafka
from sinkready.sources.payloads import decode_avro
from tests.helpers import collect_tuples
from tests.schemas import array, record, make_registry, make_raw_messages

KAFKA_COLUMNS = "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP"
STAGE_ENUM_SCHEMA = {
    "type": "enum",
    "name": "Stage",
    "namespace": "shop",
    "symbols": ["OPEN", "PAID"],
}


def logical(base_type, logical_type, **attributes):
    return {"type": base_type, "logicalType": logical_type, **attributes}


def encode_with_java_avro(spark, schema, datum):
    """Convert a datum from Avro's JSON encoding to binary using the Java Avro library bundled with Spark."""
    avro = spark._jvm.org.apache.avro
    parsed_schema = avro.Schema.Parser().parse(json.dumps(schema))
    value = avro.generic.GenericDatumReader(parsed_schema).read(
        None, avro.io.DecoderFactory.get().jsonDecoder(parsed_schema, json.dumps(datum))
    )
    output = spark._jvm.java.io.ByteArrayOutputStream()
    encoder = avro.io.EncoderFactory.get().blockingBinaryEncoder(output, None)
    avro.generic.GenericDatumWriter(parsed_schema).write(value, encoder)
    encoder.flush()
    return bytes(output.toByteArray())


def test_keys_and_values_use_separate_schemas_and_settings(spark):
    schemas = make_registry(
        spark, ("t", record(ids=array("int"))), ("t", record(on=array("boolean")))
    ).versions_of("t")
    key = b"\x00\x00\x00\x00\x01" + b"\x02\x0e\x00"
    value = b"\x00\x00\x00\x00\x02" + b"\x02\x01\x00"
    pairs = [(key, value), (key, None), (b"plain key", value)]
    kafka_df = spark.createDataFrame(
        [(*pair, "t", 0, offset, None) for offset, pair in enumerate(pairs)],
        KAFKA_COLUMNS,
    )
    converted_values_df = convert_payloads(
        from_kafka(kafka_df), schemas, Settings(wrapper="v"), decode_avro
    )
    result_df = convert_keys(converted_values_df, schemas, PLAIN_JSON, decode_avro)
    assert collect_tuples(
        result_df, "msg_offset", "key_outcome", "msg_key", "outcome", "payload"
    ) == [
        (0, "converted", b'{"ids":"[7]"}', "converted", b'{"on":"{\\"v\\": [true]}"}'),
        (1, "converted", b'{"ids":"[7]"}', "tombstone", None),
        (2, "schemaless", b"plain key", "converted", b'{"on":"{\\"v\\": [true]}"}'),
    ]


def test_payload_must_be_exactly_one_datum(spark):
    # For each type, the first payload is valid and the rest are deliberately malformed.
    cases = [
        ("int", [b"\x02", b"", b"\x80", b"\x02\x00", b"\x80\x80\x80\x80\x10"]),
        (
            "long",
            [b"\xff" * 9 + b"\x01", b"\xff" * 9 + b"\x02", b"\xff" * 12 + b"\x00"],
        ),
        ("boolean", [b"\x01", b"\x02"]),
        ("double", [bytes(8), bytes(7)]),
        ("string", [b"\x02a", b"\x04a", b"\x01", b"\x02\xff"]),
        (STAGE_ENUM_SCHEMA, [b"\x02", b"\x04", b"\x01"]),
        (["null", "int"], [b"\x00", b"\x04", b"\x01\x02"]),
        (
            array("int"),
            [b"\x02\x02\x01\x02\x04\x00", b"\x02\x02", b"\xfe\xff\xff\xff\x0f\x02"],
        ),
        (array("null"), [b"\x04\x00", b"\xfe\xff\xff\xff\x0f\x00"]),
        (logical("bytes", "decimal", precision=2), [b"\x02\x63", b"\x02\x64", b"\x00"]),
        (
            logical("long", "timestamp-millis"),
            [b"\x02", b"\xfe" + b"\xff" * 8 + b"\x01"],
        ),
    ]
    schemas = make_registry(
        spark, *(("t", record(v=avro_type)) for avro_type, _ in cases)
    ).versions_of("t")
    inputs = [
        (schema_id, payload, i == 0)
        for schema_id, (_, payloads) in enumerate(cases, start=1)
        for i, payload in enumerate(payloads)
    ]
    messages_df = make_raw_messages(
        spark,
        *(("t", schema_id, payload) for schema_id, payload, _ in inputs),
        payload_type="BINARY"
    )
    outcomes = dict(
        collect_tuples(
            convert_payloads(messages_df, schemas, PLAIN_JSON, decode_avro),
            "msg_offset",
            "outcome",
        )
    )
    assert outcomes == {
        offset: "converted" if is_valid else "malformed"
        for offset, (_, _, is_valid) in enumerate(inputs)
    }


def test_rejects_recursive_schema():
    with pytest.raises(SchemaError, match="Node"):
        resolve(json.dumps(record("Node", next=["null", "Node"])))


def test_flat_schema_preserves_named_type_definitions(spark):
    original_schema = record(
        stages=array(STAGE_ENUM_SCHEMA), first="shop.Stage", last=["null", "shop.Stage"]
    )
    flat_schema = with_string_fields(json.dumps(original_schema), ["stages"])
    parsed_schema = spark._jvm.org.apache.avro.Schema.Parser().parse(flat_schema)
    assert [
        field.schema().getType().getName() for field in parsed_schema.getFields()
    ] == ["string", "enum", "union"]


def test_accepts_large_null_arrays_duplicate_keys_and_padded_decimals(spark):
    cases = [
        (
            array("null"),
            b"\x80\x80\xa0\x01\x00",
            ",".join(["null"] * (2**20 + 2**18)).join("[]"),
        ),
        (array(record("Empty")), b"\x04\x00", "[{},{}]"),
        (
            {"type": "map", "values": "int"},
            b"\x06\x02b\x02\x02a\x04\x02b\x06\x00",
            '{"b":3,"a":2}',
        ),
        (
            array(logical("bytes", "decimal", precision=3)),
            b"\x02\x28" + b"\xff" * 19 + b"\x9c\x00",
            "[-100]",
        ),
    ]
    schemas = make_registry(
        spark, *(("t", record(v=avro_type)) for avro_type, _, _ in cases)
    ).versions_of("t")
    messages_df = make_raw_messages(
        spark,
        *(("t", n, case[1]) for n, case in enumerate(cases, start=1)),
        payload_type="BINARY"
    )
    converted = convert_payloads(
        messages_df, schemas, PLAIN_JSON, decode_avro
    ).collect()
    assert [json.loads(row.payload)["v"] for row in converted] == [
        text for _, _, text in cases
    ]
