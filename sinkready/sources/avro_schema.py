"""Convert Avro schemas to Spark types."""

from __future__ import annotations

import json
from collections.abc import Collection

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    NullType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from sinkready.functions.temporal import TIME_OF_DAY

_BASE_TYPES = {
    "null": NullType(),
    "boolean": BooleanType(),
    "int": IntegerType(),
    "long": LongType(),
    "float": FloatType(),
    "double": DoubleType(),
    "bytes": BinaryType(),
    "fixed": BinaryType(),
    "string": StringType(),
    "enum": StringType(),
}

_NAMED_TYPES = ("record", "enum", "fixed")

# Other logical types, such as microsecond and local timestamps, keep their underlying numeric type.
_LOGICAL_TYPES = {
    ("int", "date"): DateType(),
    ("long", "timestamp-millis"): TimestampType(),
}


class SchemaError(ValueError):
    """Raised when a schema cannot be parsed or has no equivalent Spark type."""


def resolve(schema_json: str) -> dict:
    """Parse a schema, fully qualifying names and inlining every type as a dict. Unions get the type ``union``."""
    return _resolve(json.loads(schema_json), {}, "")


def to_field(schema: dict, name: str = "value") -> StructField:
    """Convert a resolved schema to a Spark field.

    A union of null and one other type becomes a nullable field of that type. A union of multiple
    non-null types becomes a struct with one field per branch, only one of which is set.
    """
    avro_type = schema["type"]
    if avro_type == "union":
        branches = [branch for branch in schema["branches"] if branch["type"] != "null"]
        nullable = len(branches) < len(schema["branches"])
        if len(branches) > 1:
            field_names = [
                branch.get("name", branch["type"]).rpartition(".")[2]
                for branch in branches
            ]
            fields = [
                _make_nullable(to_field(branch, field_name))
                for branch, field_name in zip(branches, field_names)
            ]
            return StructField(name, StructType(fields), nullable)
        field = to_field(branches[0] if branches else {"type": "null"}, name)
        return _make_nullable(field) if nullable else field
    if avro_type == "record":
        return StructField(
            name,
            StructType([to_field(f["type"], f["name"]) for f in schema["fields"]]),
            False,
        )
    if avro_type == "array":
        item = to_field(schema["items"])
        return StructField(
            name, ArrayType(item.dataType, item.nullable), False, item.metadata
        )
    if avro_type == "map":
        item = to_field(schema["values"])
        return StructField(
            name,
            MapType(StringType(), item.dataType, item.nullable),
            False,
            item.metadata,
        )
    logical_type = schema.get("logicalType")
    metadata = (
        dict(TIME_OF_DAY)
        if (avro_type, logical_type) == ("int", "time-millis")
        else None
    )
    return StructField(name, _leaf_type(schema), avro_type == "null", metadata)


def decimal_type(precision: int, scale: int) -> DecimalType:
    if not 0 <= scale <= precision <= 38:
        raise SchemaError(
            f"Spark has no decimal of precision {precision} and scale {scale}"
        )
    return DecimalType(precision, scale)


def with_string_fields(schema_json: str, field_names: Collection[str]) -> str:
    """Return the record schema as JSON with the given fields changed to required strings."""
    record = json.loads(schema_json)
    defined_names: set[str] = set()

    def to_avro_type(schema: dict) -> object:
        if schema["type"] == "union":
            return [to_avro_type(branch) for branch in schema["branches"]]
        if schema.get("name") in defined_names:
            return schema["name"]
        if "name" in schema:
            defined_names.add(schema["name"])
        return schema["type"] if len(schema) == 1 else schema

    record["fields"] = [
        (
            {"name": field["name"], "type": "string"}
            if field["name"] in field_names
            else {
                **field,
                "type": to_avro_type(field["type"]),
            }
        )
        for field in resolve(schema_json)["fields"]
    ]
    return json.dumps(record)


def _resolve(node: object, named_types: dict[str, dict], namespace: str) -> dict:
    if isinstance(node, list):
        return {
            "type": "union",
            "branches": [_resolve(branch, named_types, namespace) for branch in node],
        }
    schema = {"type": node} if isinstance(node, str) else dict(node)
    avro_type = schema["type"]
    if not isinstance(avro_type, str):
        return _resolve(avro_type, named_types, namespace)
    if avro_type in _NAMED_TYPES:
        schema["name"] = _full_name(schema["name"], schema.pop("namespace", namespace))
        namespace = schema["name"].rpartition(".")[0]
    if avro_type == "record":
        schema["fields"] = [
            {**f, "type": _resolve(f["type"], named_types, namespace)}
            for f in schema["fields"]
        ]
    elif avro_type == "array":
        schema["items"] = _resolve(schema["items"], named_types, namespace)
    elif avro_type == "map":
        schema["values"] = _resolve(schema["values"], named_types, namespace)
    elif avro_type not in _BASE_TYPES:
        definition = named_types.get(
            _full_name(avro_type, namespace)
        ) or named_types.get(avro_type)
        if definition is None:
            raise SchemaError(f"the type {avro_type!r} is undefined or contains itself")
        return definition
    if avro_type in _NAMED_TYPES:
        named_types[schema["name"]] = schema
    return schema


def _full_name(name: str, namespace: str | None) -> str:
    return f"{namespace}.{name}" if namespace and "." not in name else name


def _leaf_type(schema: dict) -> DataType:
    avro_type = schema["type"]
    logical_type = schema.get("logicalType")
    if logical_type == "decimal" and avro_type in ("bytes", "fixed"):
        return decimal_type(schema["precision"], schema.get("scale", 0))
    return _LOGICAL_TYPES.get((avro_type, logical_type), _BASE_TYPES[avro_type])


def _make_nullable(field: StructField) -> StructField:
    return StructField(field.name, field.dataType, True, field.metadata)
