import datetime as dt
import io
import json
import struct
from collections import Counter, defaultdict
from contextlib import suppress
from decimal import Decimal
from itertools import product

import pyarrow as pa
import pytest

from sinkready.plans import topics
from sinkready.settings import UnknownModeWarning
from tests import model
from tests.helpers import (
    assert_rows,
    assert_same_rows,
    distinct,
    group_by_key,
    load,
    collect_dicts,
)
from tests.plans.expected import (
    POSITION,
    count_json_paths,
    inline_field,
    classify_messages,
    load_registry,
    version_rows,
)

pytestmark = pytest.mark.filterwarnings("ignore:connector")


def read_avro(stream, schema):
    """Decode one Avro datum. Supports only the types used by payments and stock counts."""

    def read_bytes(size):
        data = stream.read(size)
        if len(data) != size:
            raise EOFError
        return data

    def get_choice(choices, index):
        if not 0 <= index < len(choices):
            raise ValueError(index)
        return choices[index]

    def read_long():
        varint_bytes = [read_bytes(1)[0]]
        while varint_bytes[-1] > 127:
            varint_bytes.append(read_bytes(1)[0])
        zigzag = sum((byte % 128) * 128**i for i, byte in enumerate(varint_bytes))
        return -(zigzag + 1) // 2 if zigzag % 2 else zigzag // 2

    def read_items(read_item):
        while count := read_long():
            if count < 0:
                read_long()
            yield from [read_item() for _ in range(abs(count))]

    if isinstance(schema, list):
        return read_avro(stream, get_choice(schema, read_long()))
    schema = {"type": schema} if isinstance(schema, str) else schema
    readers = {
        "null": lambda: None,
        "int": read_long,
        "long": read_long,
        "string": lambda: read_bytes(read_long()).decode(),
        "fixed": lambda: read_bytes(schema["size"]),
        "enum": lambda: get_choice(schema["symbols"], read_long()),
        "boolean": lambda: get_choice([False, True], read_bytes(1)[0]),
        "double": lambda: struct.unpack("<d", read_bytes(8))[0],
        "decimal": lambda: Decimal(
            int.from_bytes(read_bytes(read_long()), "big", signed=True)
        ).scaleb(-schema["scale"]),
        "date": lambda: model.EPOCH.date() + dt.timedelta(days=read_long()),
        "timestamp-millis": lambda: model.EPOCH
        + dt.timedelta(milliseconds=read_long()),
        "record": lambda: {
            field["name"]: read_avro(stream, field["type"])
            for field in schema["fields"]
        },
        "array": lambda: list(read_items(lambda: read_avro(stream, schema["items"]))),
        "map": lambda: list(
            read_items(
                lambda: (
                    read_avro(stream, "string"),
                    read_avro(stream, schema["values"]),
                )
            )
        ),
    }
    return (readers.get(schema.get("logicalType")) or readers[schema["type"]])()


def load_valid_frames(data_dir):
    """Yield messages with a valid ``key`` and ``value``, each either None or (schema, record, bytes per field)."""
    schemas = load_registry(data_dir, ["frame_schemas"])

    def decode_frame(data, side):
        schema = schemas[int.from_bytes(data[1:5], "big")]
        if (
            data[0]
            or len(data) < 5
            or schema["side"] != side
            or not pa.types.is_struct(schema["root"].type)
        ):
            raise ValueError("bad header")
        stream = io.BytesIO(data[5:])
        record = {}
        field_bytes = {}
        for field in json.loads(schema["schema_text"])["fields"]:
            start = stream.tell()
            record[field["name"]] = read_avro(stream, field["type"])
            field_bytes[field["name"]] = data[5 + start : 5 + stream.tell()]
        if stream.read():
            raise ValueError("bytes left over")
        return schema, record, field_bytes

    for message in load(data_dir, "kafka_frames")[0]:
        frames = {side: message[f"{side}_bytes"] for side in ("key", "value")}
        with suppress(EOFError, KeyError, ValueError, OverflowError):
            yield message | {
                side: None if data is None else decode_frame(data, side)
                for side, data in frames.items()
            }


def encode_avro_string(text):
    data, prefix = text.encode(), b""
    zigzag = 2 * len(data)
    while zigzag > 127:
        prefix = prefix + bytes([128 + zigzag % 128])
        zigzag = zigzag // 128
    return prefix + bytes([zigzag]) + data


def drop_nulls(value):
    if isinstance(value, dict):
        return {
            name: drop_nulls(item) for name, item in value.items() if item is not None
        }
    return [drop_nulls(item) for item in value] if isinstance(value, list) else value


def get_model_options(connector):
    """Return a connector's settings as keyword arguments for the reference model, or None if they are invalid."""
    writer = "bson" if connector["writer"] is None else connector["writer"].lower()
    if writer not in ("bson", "mjson"):
        return None
    bson_dialect = {"EXTENDED": "extended", "SHELL": "shell"}.get(
        connector["output_mode"], "relaxed"
    )
    return {
        "dialect": "plain" if writer == "mjson" else bson_dialect,
        "wrapper": connector["wrapper_name"],
        "include": (connector["include_names"] or "").split(","),
        "exclude": (connector["exclude_names"] or "").split(","),
    }


def test_avro_topic_load(result_of, data_dir):
    schemas = {
        key: schema
        for key, schema in load_registry(data_dir).items()
        if schema["topic"] == "payments"
    }
    expected = []
    for message in distinct(load(data_dir, "avro_messages")[0]):
        if (schema := schemas.get(message["schema_id"])) and message[
            "payload"
        ] is not None:
            stream = io.BytesIO(message["payload"])
            try:
                record = read_avro(stream, json.loads(schema["schema_text"]))
            except EOFError:
                continue
            if not stream.read():
                expected.append(
                    {
                        **message,
                        "payer": None,
                        **model.convert(record, schema["root"].type),
                    }
                )
    columns = f"{POSITION}, schema_id bigint, id string, amount decimal(12,2), booked date, made_at timestamp"
    columns += ", seen_micros bigint, stage string, digest binary, legs string, meta string, payer string"
    assert_rows(result_of(topics.avro_topic_load), expected, columns)


def test_kafka_frames_load(result_of, data_dir):
    columns = f"{POSITION}, msg_ts timestamp, key_schema_id bigint, value_schema_id bigint, sku string, depot string"
    columns += ", lots string, caption string, quantity bigint, price decimal(12,2), counted_at timestamp, grade string"
    columns += (
        ", bins string, listed boolean, vendor string, kilos double, counts string"
    )
    expected = [
        defaultdict(lambda: None, message)
        for message in distinct(load_valid_frames(data_dir))
    ]
    for row, side in product(expected, ("key", "value")):
        if row[side]:
            schema, record, _ = row[side]
            row.update(
                model.convert(record, schema["root"].type),
                **{f"{side}_schema_id": schema["schema_id"]},
            )
    assert_rows(result_of(topics.kafka_frames_load), expected, columns)


def test_kafka_frames_republish(spark, data_dir, folder):
    result = collect_dicts(topics.kafka_frames_republish(spark, data_dir, folder))
    expected = list(load_valid_frames(data_dir))
    for row, side in product(expected, ("key", "value")):
        row[f"{side}_datum"] = None
        if row[side]:
            schema, record, field_bytes = row[side]
            flat = model.convert(record, schema["root"].type, "plain")
            fields = (
                (
                    encode_avro_string(flat[f.name])
                    if model.converts(f)
                    else field_bytes[f.name]
                )
                for f in schema["root"].type
            )
            row[f"{side}_datum"] = b"".join(fields)
    assert_same_rows(
        result,
        expected,
        ["msg_partition", "msg_offset", "msg_ts", "key_datum", "value_datum"],
    )
    assert spark.read.parquet(f"{folder}/dead").count() == len(
        load(data_dir, "kafka_frames")[0]
    ) - len(expected)

    entries = spark.read.parquet(f"{folder}/schemas").collect()
    published = {(entry.side, entry.schema_id): entry.schema_text for entry in entries}
    assert len(set(published.values())) == len(published)
    for row, side in product(result, ("key", "value")):
        if row[f"{side}_datum"] is not None:
            stream = io.BytesIO(row[f"{side}_datum"])
            record = read_avro(
                stream, json.loads(published[side, row[f"{side}_schema_id"]])
            )
            assert not stream.read() and not any(
                isinstance(value, (dict, list)) for value in record.values()
            )


def test_schemaless_key_chain_load(result_of, data_dir):
    expected = []
    for m in (
        message
        for message in classify_messages(data_dir)
        if message["topic"] == "accounts"
    ):
        if m["outcome"] in ("tombstone", "schemaless"):
            expected.append(defaultdict(lambda: None, m, raw_payload=m["payload"]))
        elif m["outcome"] == "converted" and m["schema"]["topic"] == "accounts":
            flat = model.convert(m["value"], m["schema"]["root"].type, wrapper="value")
            expected.append(defaultdict(lambda: None, m | flat))
    columns = f"{POSITION}, msg_key string, outcome string, raw_payload string, account bigint, active boolean"
    columns += ", profile string, roles string, limits string"
    assert_rows(result_of(topics.schemaless_key_chain_load), expected, columns)


def test_dead_letter_replay(result_of, data_dir):
    initial_schemas = load_registry(data_dir)
    messages = distinct(classify_messages(data_dir, ["topic_schemas", "late_schemas"]))
    expected = [
        defaultdict(lambda: None, m)
        for m in messages
        if m["outcome"] not in ("tombstone", "schemaless")
    ]
    for row in (row for row in expected if row["outcome"] == "converted"):
        flat = model.convert(row["value"], row["schema"]["root"].type, "plain")
        row["flat_record"] = model.serialize_value(
            flat, pa.map_(pa.string(), pa.string()), "plain"
        )
        row["run_no"] = 1 if row["schema_id"] in initial_schemas else 2
    columns = (
        f"topic string, {POSITION}, outcome string, run_no int, flat_record string"
    )
    assert_rows(result_of(topics.dead_letter_replay), expected, columns)


def test_schema_versions_load(result_of, data_dir):
    expected = version_rows(
        distinct(classify_messages(data_dir)),
        "shipments",
        ["carrier", "priority", "address", "marks"],
    )
    columns = f"{POSITION}, version_no int, id string, carrier string, priority int"
    columns += ", parcels string, address string, marks string"
    assert_rows(result_of(topics.schema_versions_load), expected, columns)


def test_inline_schema_load(result_of, data_dir):
    expected = []
    for message in distinct(load(data_dir, "inline_messages")[0]):
        envelope = model.strict_json(message["envelope"])
        if not isinstance(envelope, dict) or None in (
            envelope["schema"],
            envelope["payload"],
        ):
            continue
        root = inline_field(envelope["schema"])
        if pa.types.is_struct(root.type) and model.fits(envelope["payload"], root):
            flat = model.convert(envelope["payload"], root.type)
            for field_no, field in enumerate(root.type, start=1):
                value = flat[field.name]
                text = json.dumps(value) if isinstance(value, int) else value
                field_info = {
                    "field_no": field_no,
                    "field_name": field.name,
                    "converted": model.converts(field),
                }
                expected.append({**message, **field_info, "field_text": text})
    columns = f"{POSITION}, field_no int, field_name string, converted boolean, field_text string"
    assert_rows(result_of(topics.inline_schema_load), expected, columns)


def test_registry_topic_republish(result_of, data_dir):
    expected = [
        m
        for m in classify_messages(data_dir)
        if m["outcome"] in ("converted", "tombstone", "schemaless")
    ]
    for message in expected:
        if message["outcome"] == "converted":
            flat = model.convert(
                message["value"], message["schema"]["root"].type, "plain"
            )
            message["payload"] = model.serialize_value(
                flat, pa.map_(pa.string(), pa.string()), "plain"
            )
    columns = (
        f"topic string, {POSITION}, msg_ts timestamp, msg_key string, payload string"
    )
    assert_rows(result_of(topics.registry_topic_republish), expected, columns)


def test_dead_letter_split(result_of, data_dir):
    error_outcomes = ("unknown_schema", "malformed", "not_struct")
    messages = distinct(classify_messages(data_dir))
    expected = [
        {**m, "dead_payload": m["payload"] if m["outcome"] in error_outcomes else None}
        for m in messages
    ]
    columns = f"topic string, {POSITION}, schema_id bigint, outcome string, dead_payload string"
    assert_rows(result_of(topics.dead_letter_split), expected, columns)


def test_strict_load_until_failure(result_of, data_dir):
    expected = []
    for messages in group_by_key(
        distinct(classify_messages(data_dir)),
        lambda m: (m["topic"], m["msg_partition"]),
    ).values():
        failed_offsets = [
            m["msg_offset"]
            for m in messages
            if m["outcome"] not in ("converted", "tombstone", "schemaless")
        ]
        halt_offset = min(failed_offsets, default=None)
        loaded_offsets = [
            m["msg_offset"]
            for m in messages
            if halt_offset is None or m["msg_offset"] < halt_offset
        ]
        counts = {
            "loaded": len(loaded_offsets),
            "waiting": len(messages) - len(loaded_offsets),
        }
        expected.append(
            {
                **messages[0],
                **counts,
                "halt_offset": halt_offset,
                "last_loaded": max(loaded_offsets, default=None),
            }
        )
    columns = "topic string, msg_partition bigint, halt_offset bigint, loaded bigint, waiting bigint"
    columns += ", last_loaded bigint"
    assert_rows(result_of(topics.strict_load_until_failure), expected, columns)


def test_configured_connectors_run(result_of, data_dir):
    messages = [
        m for m in distinct(classify_messages(data_dir)) if m["outcome"] == "converted"
    ]
    expected = []
    for connector in load(data_dir, "connector_settings")[0]:
        options = get_model_options(connector)
        for message in messages:
            if options and message["topic"] == connector["topic"]:
                record_type = message["schema"]["root"].type
                flat = model.convert(message["value"], record_type, **options)
                names = [
                    f.name
                    for f in record_type
                    if model.converts(f, options["include"], options["exclude"])
                ]
                expected += [
                    {
                        **connector,
                        **message,
                        "field_name": name,
                        "json_text": flat[name],
                    }
                    for name in names
                ]
    columns = f"connector string, {POSITION}, field_name string, json_text string"
    assert_rows(result_of(topics.configured_connectors_run), expected, columns)


def test_connector_dry_run(spark, data_dir):
    counts = Counter(
        (m["topic"], m["schema_id"])
        for m in distinct(classify_messages(data_dir))
        if m["payload"] is not None
    )
    record_schemas = [
        schema
        for schema in load_registry(data_dir).values()
        if pa.types.is_struct(schema["root"].type)
    ]
    expected = []
    for connector in load(data_dir, "connector_settings")[0]:
        options = get_model_options(connector)
        for schema in [
            schema for schema in record_schemas if schema["topic"] == connector["topic"]
        ] or [None]:
            row = {**connector, "dialect": options["dialect"] if options else "invalid"}
            row.update(
                schema_id=None, converted_fields=None, nested_left=None, messages=0
            )
            if schema:
                row.update(
                    schema_id=schema["schema_id"],
                    messages=counts[schema["topic"], schema["schema_id"]],
                )
            if schema and options:
                record_type, field_filters = schema["root"].type, (
                    options["include"],
                    options["exclude"],
                )
                row["converted_fields"] = ",".join(
                    f.name for f in record_type if model.converts(f, *field_filters)
                )
                row["nested_left"] = ",".join(
                    f.name
                    for f in record_type
                    if model.converts(f) and f.name in field_filters[1]
                )
            expected.append(row)
    with pytest.warns(UnknownModeWarning):
        preview_df = topics.connector_dry_run(spark, data_dir)
    columns = "connector string, schema_id bigint, dialect string, converted_fields string, nested_left string"
    assert_rows(preview_df, expected, columns + ", messages bigint")


def test_sink_column_types(result_of, data_dir):
    rows = collect_dicts(result_of(topics.sink_column_types))
    schemas = load_registry(data_dir)
    record_types = {
        key: schema["root"].type
        for key, schema in schemas.items()
        if pa.types.is_struct(schema["root"].type)
    }
    assert sorted(
        (r["schema_id"], r["field_no"], r["field_name"], r["converted"]) for r in rows
    ) == sorted(
        (schema_id, field_no, field.name, model.converts(field))
        for schema_id, record_type in record_types.items()
        for field_no, field in enumerate(record_type, start=1)
    )
    ledger_columns = {
        r["field_name"]: (r["sink_type"], r["is_nullable"])
        for r in rows
        if schemas[r["schema_id"]]["topic"] == "ledger"
    }
    assert ledger_columns == {
        "nothing": ("NULL", True),
        "share": ("FLOAT4", False),
        "rate": ("FLOAT8", True),
        "scan": ("BYTEA", True),
        "opens": ("TIME", False),
        "closes": ("INT8", False),
        "wall": ("INT8", False),
        "wall_fine": ("INT8", False),
        "term": (None, False),
        "total": ("NUMERIC", False),
        "marks": ("TEXT", False),
        "pages": ("TEXT", False),
    }


def test_schemaless_path_census(result_of, data_dir):
    messages = [
        m for m in distinct(classify_messages(data_dir)) if m["outcome"] == "schemaless"
    ]
    names = ("topic", "path", "kind", "occurrences", "messages")
    expected = [
        dict(zip(names, row))
        for row in count_json_paths((m["topic"], m["value"]) for m in messages)
    ]
    columns = (
        "topic string, path string, kind string, occurrences bigint, messages bigint"
    )
    assert_rows(result_of(topics.schemaless_path_census), expected, columns)


def test_schemaless_adoption_loads_payloads_without_loss_or_quarantines_them(
    spark, data_dir, folder
):
    report = {
        row["topic"]: row
        for row in collect_dicts(topics.schemaless_adoption(spark, data_dir, folder))
    }
    messages = [
        m for m in distinct(classify_messages(data_dir)) if m["outcome"] == "schemaless"
    ]
    assert {
        t: row["loaded"] + row["quarantined"] for t, row in report.items()
    } == Counter(m["topic"] for m in messages)

    notes = {
        (m["msg_partition"], m["msg_offset"]): m["value"]
        for m in messages
        if m["topic"] == "notes"
    }
    notes_df = spark.read.parquet(f"{folder}/tables/of-notes")
    columns = {
        field.name: field.metadata
        for field in notes_df.schema
        if "field" in field.metadata
    }
    for row in collect_dicts(notes_df):
        stored = {
            meta["field"]: json.loads(row[n]) if meta["converted"] else row[n]
            for n, meta in columns.items()
        }
        assert drop_nulls(stored) == drop_nulls(
            notes[row["msg_partition"], row["msg_offset"]]
        )
    assert report["notes"]["loaded"] >= 0.9 * sum(
        isinstance(value, dict) for value in notes.values()
    )
