"""Parse messages with an inline schema, in an ``envelope`` of the form ``{"schema": S, "payload": P}``."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    ByteType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    NullType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from sinkready.bounds import collect_metadata
from sinkready.functions import sql
from sinkready.functions.json_limits import (
    restore_long_names,
    rewrite_for_parser_limits,
)
from sinkready.functions.json_values import as_object, parse_strict_json
from sinkready.functions.parse import parse_payload
from sinkready.functions.sql import Sql
from sinkready.functions.temporal import TIME_OF_DAY
from sinkready.sources.avro_schema import decimal_type
from sinkready.sources.registry import MessageSchema

# Primitive type names used in inline schemas.
_PRIMITIVES = {
    "boolean": BooleanType(),
    "int8": ByteType(),
    "int16": ShortType(),
    "int32": IntegerType(),
    "int64": LongType(),
    "float": FloatType(),
    "double": DoubleType(),
    "string": StringType(),
    "bytes": BinaryType(),
}

# Kafka Connect schema names that mark a primitive as a logical type.
_DECIMAL = "org.apache.kafka.connect.data.Decimal"
_DATE = "org.apache.kafka.connect.data.Date"
_TIME = "org.apache.kafka.connect.data.Time"
_TIMESTAMP = "org.apache.kafka.connect.data.Timestamp"

# Schemas are collected to the driver to plan a load. Skip any that exceed the typical message size limit.
MAX_SCHEMA_BYTES = 2**20

# Placeholder schema for unparseable envelopes. No payload conforms to it.
_UNPARSED_ENVELOPE_SCHEMA = MessageSchema(0, StructField("value", NullType(), False))


def parse_envelopes(messages: DataFrame) -> DataFrame:
    """Add ``payload``, ``schema_text`` and ``schema_id``, using a hash of the schema text in place of a registry ID."""

    def to_struct(schema_id: Sql, schema: Sql, payload: Sql) -> Sql:
        return sql.named_struct(
            [("schema_id", schema_id), ("schema_text", schema), ("payload", payload)]
        )

    def parse_envelope(envelope: Sql) -> Sql:
        payload = restore_long_names(
            _extract_envelope_field(envelope, "payload"), "envelope"
        )
        parsed = sql.bind(
            _extract_envelope_field(envelope, "schema"),
            lambda text: to_struct(_schema_id(text), text, payload),
        )
        fallback = to_struct(
            f"IF(envelope IS NULL, NULL, {_UNPARSED_ENVELOPE_SCHEMA.schema_id}L)",
            "string(NULL)",
            "envelope",
        )
        return f"IF({as_object(parse_strict_json(envelope))} IS NULL, {fallback}, {parsed})"

    return messages.selectExpr(
        "*",
        f"inline(array({sql.bind(rewrite_for_parser_limits('envelope'), parse_envelope)}))",
    )


def collect_inline_schemas(parsed_df: DataFrame) -> list[MessageSchema]:
    """Collect the distinct schemas of parsed envelopes. Invalid schemas are skipped and so treated as unknown."""
    schemas_df = parsed_df.select("schema_id", "schema_text").filter(
        octet_length("schema_text") <= MAX_SCHEMA_BYTES
    )
    schemas = [_UNPARSED_ENVELOPE_SCHEMA]
    for schema_id, schema_text in collect_metadata(
        schemas_df.distinct(), "inline schemas"
    ):
        try:
            schemas.append(
                MessageSchema(
                    schema_id,
                    _to_field(json.loads(schema_text), "value"),
                    text=schema_text,
                )
            )
        except (KeyError, TypeError, ValueError, RecursionError):
            continue
    return sorted(schemas, key=lambda schema: schema.schema_id)


def decode_inline(
    messages: DataFrame, schemas: Sequence[MessageSchema]
) -> tuple[DataFrame, list[Sql]]:
    """Decode JSON payloads in which maps with non-string keys are encoded as arrays of ``[key, value]`` pairs."""
    return messages, [
        parse_payload("payload", schema.root, pairs=True) for schema in schemas
    ]


def _extract_envelope_field(envelope: Sql, name: str) -> Sql:
    """Extract an envelope field as compact JSON, preserving key order. Return NULL if it is null or missing."""
    # A wildcard path keeps the quotes around a string, so its contents cannot be mistaken for JSON.
    return f"get_json_object({sql.enclose('[', envelope, ']')}, '$[*].{name}')"


def _schema_id(schema_text: Sql) -> Sql:
    return f"bigint(conv(substr(md5({schema_text}), 1, 15), 16, 10))"


def _to_field(schema: dict, name: str) -> StructField:
    metadata = None
    match schema["type"]:
        case "struct":
            data_type = StructType(
                [_to_field(field, str(field["field"])) for field in schema["fields"]]
            )
        case "array":
            item = _to_field(schema["items"], name)
            data_type = ArrayType(item.dataType, item.nullable)
            metadata = item.metadata
        case "map" if schema["keys"]["type"] in _PRIMITIVES:
            key = _to_field(schema["keys"], name)
            item = _to_field(schema["values"], name)
            data_type = MapType(key.dataType, item.dataType, item.nullable)
            metadata = item.metadata
        case "bytes" if schema.get("name") == _DECIMAL:
            data_type = decimal_type(38, int(schema["parameters"]["scale"]))
        case "int32" if schema.get("name") == _DATE:
            data_type = DateType()
        case "int32" if schema.get("name") == _TIME:
            data_type = IntegerType()
            metadata = dict(TIME_OF_DAY)
        case "int64" if schema.get("name") == _TIMESTAMP:
            data_type = TimestampType()
        case primitive:
            data_type = _PRIMITIVES[primitive]
    return StructField(name, data_type, bool(schema.get("optional")), metadata)
