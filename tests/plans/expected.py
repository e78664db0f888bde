"""Row-by-row reference implementations of logic shared by several jobs."""

import json

import pyarrow as pa

from tests import model
from tests.helpers import load

POSITION = "msg_partition bigint, msg_offset bigint"
ENTITY_FIELDS = "id string, title string, sub_elements string, flags string, attrs string, holder string"
ENTITY_TEXTS = ("sub_elements", "flags", "attrs", "holder")
READING_FIELDS = "note string, seq bigint, counters string, firmware string"

_PRIMITIVE_TYPES = {
    "int": pa.int32(),
    "int32": pa.int32(),
    "long": pa.int64(),
    "int64": pa.int64(),
    "boolean": pa.bool_(),
}


def flat_messages(data_dir, table, dialect, **options):
    """Load all messages of a decoded topic, including redeliveries, and add their converted key and value fields."""
    messages, schema = load(data_dir, table)
    for message in messages:
        message["tombstone"] = message["msg_value"] is None
        for column in {"msg_key", "msg_value"} & set(schema.names):
            message.update(
                model.convert(
                    message[column], schema.field(column).type, dialect, **options
                )
            )
    return messages


def text_bytes(entity):
    return sum(len(entity[name].encode()) for name in ENTITY_TEXTS)


def avro_field(schema, name="item"):
    if isinstance(schema, list):
        return avro_field(
            next(branch for branch in schema if branch != "null"), name
        ).with_nullable(True)
    type_name = schema if isinstance(schema, str) else schema["type"]
    if type_name == "record":
        return pa.field(
            name,
            pa.struct([avro_field(f["type"], f["name"]) for f in schema["fields"]]),
            False,
        )
    if type_name == "array":
        return pa.field(name, pa.list_(avro_field(schema["items"])), False)
    if type_name == "map":
        return pa.field(name, pa.map_(pa.string(), avro_field(schema["values"])), False)
    return pa.field(name, _PRIMITIVE_TYPES.get(type_name, pa.string()), False)


def inline_field(schema):
    type_name = schema["type"]
    if type_name == "struct":
        arrow_type = pa.struct([inline_field(field) for field in schema["fields"]])
    elif type_name == "array":
        arrow_type = pa.list_(inline_field(schema["items"]))
    elif type_name == "map":
        arrow_type = pa.map_(pa.string(), inline_field(schema["values"]))
    else:
        arrow_type = _PRIMITIVE_TYPES.get(type_name, pa.string())
    return pa.field(schema.get("field", "item"), arrow_type, schema["optional"])


def load_registry(data_dir, tables=("topic_schemas",)):
    schemas = [schema for table in tables for schema in load(data_dir, table)[0]]
    return {
        s["schema_id"]: {**s, "root": avro_field(json.loads(s["schema_text"]))}
        for s in schemas
    }


def classify_messages(data_dir, tables=("topic_schemas",)):
    """Return all JSON topic messages, including redeliveries, with outcome, parsed value and registered schema."""
    schemas = load_registry(data_dir, tables)
    messages = load(data_dir, "raw_messages")[0]
    for message in messages:
        schema = message["schema"] = schemas.get(message["schema_id"])
        value = message["value"] = model.strict_json(message["payload"])
        if message["payload"] is None:
            message["outcome"] = "tombstone"
        elif message["schema_id"] is None:
            message["outcome"] = "schemaless"
        elif schema is None:
            message["outcome"] = "unknown_schema"
        elif not model.fits(value, schema["root"]):
            message["outcome"] = "malformed"
        else:
            message["outcome"] = (
                "converted" if pa.types.is_struct(schema["root"].type) else "not_struct"
            )
    return messages


def version_rows(messages, topic, fields):
    """Yield flattened rows for messages that conform to a schema version registered for their topic."""
    for m in messages:
        if m["outcome"] == "converted" and m["topic"] == m["schema"]["topic"] == topic:
            flattened = model.convert(m["value"], m["schema"]["root"].type, "plain")
            yield {
                **m,
                "version_no": m["schema"]["version_no"],
                **dict.fromkeys(fields),
                **flattened,
            }


def count_json_paths(documents, tags=()):
    """Count occurrences and distinct documents per (group, path, JSON type), given (group, parsed value) pairs."""
    json_types = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        int: "number",
        float: "number",
    }

    def visit(value, path):
        if isinstance(value, dict) and len(value) == 1 and next(iter(value)) in tags:
            yield path, next(iter(value)).removeprefix("$").removeprefix(
                "number"
            ).lower()
            return
        yield path, "null" if value is None else json_types.get(type(value), "not_json")
        if isinstance(value, dict):
            for name, item in value.items():
                yield from visit(item, f"{path}.{name}")
        elif isinstance(value, list):
            for item in value:
                yield from visit(item, f"{path}[]")

    occurrences = {}
    for doc_index, (group, value) in enumerate(documents):
        for path, json_type in visit(value, "$"):
            occurrences.setdefault((group, path, json_type), []).append(doc_index)
    return [
        (*key, len(doc_indices), len(set(doc_indices)))
        for key, doc_indices in occurrences.items()
    ]
