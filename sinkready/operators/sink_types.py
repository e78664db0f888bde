"""Map registered schemas to their relational column types after conversion."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    expr,
    get,
    size,
    struct,
    transform,
    try_variant_get,
    when,
)

from sinkready.functions import sql
from sinkready.functions.json_values import as_array
from sinkready.settings import DEFAULTS, Settings

# The PostgreSQL column type for each Avro logical type and base type. Durations have no mapping.
LOGICAL_SINK_TYPES = {
    "decimal": "NUMERIC",
    "uuid": "TEXT",
    "date": "DATE",
    "time-millis": "TIME",
    "time-micros": "INT8",
    "timestamp-millis": "TIMESTAMP",
    "timestamp-micros": "INT8",
    "local-timestamp-millis": "INT8",
    "local-timestamp-micros": "INT8",
    "duration": None,
}
BASE_SINK_TYPES = {
    "null": "NULL",
    "boolean": "BOOL",
    "int": "INT4",
    "long": "INT8",
    "float": "FLOAT4",
    "double": "FLOAT8",
    "bytes": "BYTEA",
    "string": "TEXT",
    "fixed": "BYTEA",
    "enum": "TEXT",
}


def column_types(registry: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return one row per record schema and top-level field, with its ``sink_type`` and nullability.

    Converted fields are non-nullable ``TEXT``. The type is NULL for fields with no supported column
    type, and for references to named types defined elsewhere.
    """
    fields = registry.selectExpr(
        "schema_id",
        "posexplode(try_variant_get(parse_json(schema_text), '$.fields', 'ARRAY<VARIANT>')) AS (index, field)",
    ).selectExpr(
        "schema_id",
        "index + 1 AS field_no",
        "variant_get(field, '$.name', 'STRING') AS field_name",
        "variant_get(field, '$.type') AS declared",
    )
    fields_with_branches = fields.withColumn(
        "branches",
        transform(
            expr(f"coalesce({as_array('declared')}, array(declared))"),
            _extract_base_and_logical_types,
        ),
    )
    non_null_branches = F.filter("branches", lambda branch: branch["base"] != "null")
    avro_type = coalesce(get(non_null_branches, 0), col("branches")[0])
    is_nested = avro_type["base"].isin("record", "array", "map") | (
        size(non_null_branches) > 1
    )
    name = col("field_name")
    is_converted = (is_nested | name.isin(*settings.include)) & ~name.isin(
        *settings.exclude
    )
    mapped_type = when(
        avro_type["logical"].isin(*LOGICAL_SINK_TYPES),
        _build_type_map(LOGICAL_SINK_TYPES)[avro_type["logical"]],
    )
    mapped_type = mapped_type.otherwise(
        _build_type_map(BASE_SINK_TYPES)[avro_type["base"]]
    )
    return fields_with_branches.select(
        "schema_id",
        "field_no",
        "field_name",
        is_converted.alias("converted"),
        when(is_converted, "TEXT").otherwise(mapped_type).alias("sink_type"),
        (~is_converted & array_contains("branches.base", "null")).alias("is_nullable"),
    )


def _extract_base_and_logical_types(declared: Column) -> Column:
    base_type = coalesce(
        try_variant_get(declared, "$.type", "string"), declared.cast("string")
    )
    return struct(
        base_type.alias("base"),
        try_variant_get(declared, "$.logicalType", "string").alias("logical"),
    )


def _build_type_map(sink_types: dict[str, str | None]) -> Column:
    entries = (
        f"{sql.literal(avro_type)}, {sql.literal(sink_type) if sink_type else 'NULL'}"
        for avro_type, sink_type in sink_types.items()
    )
    return expr(f"map({', '.join(entries)})")
