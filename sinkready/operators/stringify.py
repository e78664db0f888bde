"""Serialize nested fields to JSON strings, across a table or inside a message's key or value.

Each operator is one projection derived from the schema. It needs no shuffle, state or Python
worker, and works the same on batch and streaming DataFrames.
"""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, raise_error, when
from pyspark.sql.types import NullType, StringType, StructField, StructType, VariantType

from sinkready.functions import sql
from sinkready.functions.render import render_text
from sinkready.functions.sql import Sql
from sinkready.functions.temporal import TIME_OF_DAY
from sinkready.settings import DEFAULTS, Settings

# Each withField call nests the previous ones, so a long chain would overflow the stack.
_MAX_FIELD_UPDATES = 32


def stringify(rows: DataFrame, settings: Settings = DEFAULTS, **options) -> DataFrame:
    """Replace each top-level struct, array and map column with its JSON string.

    Converted columns are non-nullable strings: NULL becomes the dialect's null representation. All other
    columns keep their value, type, nullability and metadata. Column names and order are preserved.

    ``options`` override individual attributes of ``settings``, as in ``stringify(df, writer="mjson")``.
    """
    settings = _override_settings(settings, options)
    schema = rows.schema
    needs_rename = sql.needs_positional_names(schema.names)
    if needs_rename:
        rows = rows.toDF(*sql.with_positional_names(schema).names)
    columns = zip(map(sql.identifier, rows.columns), schema)
    converted = rows.selectExpr(
        *(
            f"{_convert_field_value(column, field, settings)} AS {column}"
            for column, field in columns
        )
    )
    return converted.toDF(*schema.names) if needs_rename else converted


def stringify_value(
    messages: DataFrame,
    column: str = "value",
    settings: Settings = DEFAULTS,
    *,
    schemaless: bool = False,
    **options,
) -> DataFrame:
    """Apply :func:`stringify` inside the struct ``column``, leaving all other columns unchanged.

    A tombstone (NULL) stays NULL, while a struct of NULLs is converted like any other. A payload
    without a schema (a variant, or any column declared ``schemaless``) passes through unchanged.
    Any other type raises an error at execution time, on the first non-null payload.
    """
    settings = _override_settings(settings, options)
    data_type = messages.schema[column].dataType
    if schemaless or isinstance(data_type, (VariantType, NullType)):
        return messages
    if sql.has_variables([column]):
        renamed = messages.toDF(*sql.with_positional_names(messages.schema).names)
        converted = stringify_value(
            renamed, renamed.columns[messages.columns.index(column)], settings
        )
        return converted.toDF(*messages.columns)
    if isinstance(data_type, StructType):
        if (
            sql.needs_positional_names(data_type.names)
            or sum(map(settings.converts, data_type)) > _MAX_FIELD_UPDATES
        ):
            return _rebuild_struct(messages, column, data_type, settings)
        return _update_struct(messages, column, data_type, settings)
    payload = col(sql.identifier(column))
    error_message = f"only structs can be converted, but {column} is of type {data_type.simpleString()}"
    return messages.withColumn(
        column, when(payload.isNull(), payload).otherwise(raise_error(error_message))
    )


def stringify_key(
    messages: DataFrame,
    column: str = "key",
    settings: Settings = DEFAULTS,
    *,
    schemaless: bool = False,
    **options,
) -> DataFrame:
    """Apply :func:`stringify_value` to the message key."""
    return stringify_value(messages, column, settings, schemaless=schemaless, **options)


def declare_times(rows: DataFrame, *columns: str) -> DataFrame:
    """Add metadata marking integer columns, or arrays and maps of integers, as milliseconds since midnight."""
    for column in columns:
        rows = rows.withMetadata(
            column, {**rows.schema[column].metadata, **TIME_OF_DAY}
        )
    return rows


def flat_schema(schema: StructType, settings: Settings = DEFAULTS) -> StructType:
    """Return a record's schema after conversion."""
    return StructType(
        [
            (
                StructField(field.name, StringType(), False)
                if settings.converts(field)
                else field
            )
            for field in schema
        ]
    )


def convert_struct_fields(
    value: Sql, schema: StructType, *steps: Settings
) -> list[Sql]:
    """Apply each conversion step to a struct and return its field expressions in :func:`flat_schema` order."""
    return convert_field_values(sql.members(value, schema), schema, *steps)


def convert_field_values(
    members: list[Sql], schema: StructType, *steps: Settings
) -> list[Sql]:
    """Apply each conversion step to field expressions already extracted from a struct."""
    for settings in steps:
        members = [
            _convert_field_value(field_expr, field, settings)
            for field_expr, field in zip(members, schema)
        ]
        schema = flat_schema(schema, settings)
    return members


def _convert_field_value(value: Sql, field: StructField, settings: Settings) -> Sql:
    return (
        render_text(value, field, settings.dialect, settings.wrapper)
        if settings.converts(field)
        else value
    )


def _update_struct(
    messages: DataFrame, column: str, schema: StructType, settings: Settings
) -> DataFrame:
    # withField preserves NULL structs, and allows predicate pushdown and column pruning on the other fields.
    source = sql.identifier(column)
    converted = col(source)
    for field, field_expr in zip(
        schema, convert_struct_fields(source, schema, settings)
    ):
        if settings.converts(field):
            converted = converted.withField(
                sql.identifier(field.name), expr(field_expr)
            )
    return messages.withColumn(column, converted)


def _rebuild_struct(
    messages: DataFrame, column: str, schema: StructType, settings: Settings
) -> DataFrame:
    source = sql.identifier(column)
    positional_schema = sql.with_positional_names(schema)

    def build_struct_sql(value: Sql) -> Sql:
        field_pairs = zip(sql.members(value, positional_schema), schema)
        return sql.named_struct(
            (field.name, _convert_field_value(field_expr, field, settings))
            for field_expr, field in field_pairs
        )

    # Inside the lambda the struct is known not to be NULL, so its non-nullable fields stay non-nullable.
    converted = expr(
        f"get(transform(array_compact(array({source})), {sql.lambda_expr(build_struct_sql)}), 0)"
    )
    renamed = messages.withColumn(column, col(source).cast(positional_schema))
    return renamed.withColumn(column, converted.cast(flat_schema(schema, settings)))


def _override_settings(settings: Settings, options: dict) -> Settings:
    return dataclasses.replace(settings, **options) if options else settings
