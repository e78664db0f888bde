"""Validate and convert each message of a raw topic using its own schema, in one pass.

A Spark query has fixed types, but the schema can vary from message to message. The query therefore
has one branch per schema, and all branches return their record in a common format.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, when
from pyspark.sql.types import StructField

from sinkready.functions import sql
from sinkready.functions.render import render_text
from sinkready.operators.stringify import convert_struct_fields, flat_schema
from sinkready.settings import Dialect, Settings
from sinkready.sources.payloads import Decoder, decode_json
from sinkready.sources.registry import MessageSchema

# Message outcomes, in order of precedence.
TOMBSTONE = "tombstone"
SCHEMALESS = "schemaless"
UNKNOWN_SCHEMA = "unknown_schema"
MALFORMED = "malformed"
NOT_STRUCT = "not_struct"
CONVERTED = "converted"

PASSED = (TOMBSTONE, SCHEMALESS)
FAILED = (UNKNOWN_SCHEMA, MALFORMED, NOT_STRUCT)

SCHEMAS_PER_PASS = 64


class RecordFormat(NamedTuple):
    """The output type of converted records, and the function that converts a decoded record to it."""

    type_name: sql.Sql
    build: Callable[[sql.Sql, MessageSchema], sql.Sql]


def route(
    messages: DataFrame,
    schemas: Sequence[MessageSchema],
    record_format: RecordFormat,
    decode: Decoder = decode_json,
    schemas_per_pass: int = SCHEMAS_PER_PASS,
) -> DataFrame:
    """Add each message's ``outcome`` and, if that is ``converted``, its ``record``.

    Each projection handles at most ``schemas_per_pass`` schemas, to limit expression size. The
    projections are chained in a single scan, each handling messages whose schema is still unmatched.
    """
    passthrough_cases = [
        ("payload IS NULL", _build_result_sql(record_format, TOMBSTONE)),
        ("schema_id IS NULL", _build_result_sql(record_format, SCHEMALESS)),
    ]
    routed = messages
    fallback_sql = sql.case_when(
        passthrough_cases, _build_result_sql(record_format, UNKNOWN_SCHEMA)
    )
    for start in range(0, max(len(schemas), 1), schemas_per_pass):
        schema_group = schemas[start : start + schemas_per_pass]
        prepared, decode_exprs = decode(routed, schema_group)
        branches = [
            _build_schema_branch_sql(record_format, schema, decode_expr)
            for schema, decode_expr in zip(schema_group, decode_exprs)
        ]
        result_sql = f"coalesce({', '.join([*branches, fallback_sql])})"
        # Use a generator so the optimizer cannot duplicate the expression. With a plain projection, it
        # would be copied into each downstream filter on the outcome, decoding the payload again.
        routed = prepared.selectExpr(
            *map(sql.identifier, messages.columns), f"inline(array({result_sql}))"
        )
        fallback_sql = "named_struct('outcome', outcome, 'record', record)"
    return routed


def convert_payloads(
    messages: DataFrame,
    schemas: Sequence[MessageSchema],
    settings: Settings,
    decode: Decoder = decode_json,
) -> DataFrame:
    """Replace each convertible payload with its flat JSON record, leaving the others unchanged.

    ``outcome`` holds the conversion status, and ``destination`` is ``converted``, ``passed`` or ``dead``.
    """
    record_format = RecordFormat(
        "STRING", lambda value, schema: build_flat_json_sql(value, schema, settings)
    )
    routed = route(messages, schemas, record_format, decode)
    payload = coalesce(
        col("record").cast(messages.schema["payload"].dataType), "payload"
    )
    return routed.withColumns({"payload": payload, "destination": destination()}).drop(
        "record"
    )


def convert_keys(
    messages: DataFrame,
    schemas: Sequence[MessageSchema],
    settings: Settings,
    decode: Decoder = decode_json,
) -> DataFrame:
    """Convert ``msg_key`` like a payload, using ``key_schema_id``; add ``key_outcome`` and ``key_destination``."""
    value_to_key_columns = {
        "payload": "msg_key",
        **{name: f"key_{name}" for name in ("schema_id", "outcome", "destination")},
    }
    rename_map = value_to_key_columns | {
        key_column: value_column
        for value_column, key_column in value_to_key_columns.items()
    }

    def swap_key_value_columns(df: DataFrame) -> DataFrame:
        return df.toDF(*(rename_map.get(name, name) for name in df.columns))

    return swap_key_value_columns(
        convert_payloads(swap_key_value_columns(messages), schemas, settings, decode)
    )


def destination() -> Column:
    outcome = col("outcome")
    return (
        when(outcome == CONVERTED, "converted")
        .when(outcome.isin(*PASSED), "passed")
        .otherwise("dead")
    )


def build_flat_json_sql(
    value: sql.Sql, schema: MessageSchema, settings: Settings
) -> sql.Sql:
    """Build SQL that converts a decoded record and serializes all its fields as a compact JSON object."""
    output_schema = flat_schema(schema.record, settings)
    record = sql.named_struct(
        zip(output_schema.names, convert_struct_fields(value, schema.record, settings))
    )
    return sql.bind(
        record,
        lambda bound_record: render_text(
            bound_record, StructField("record", output_schema), Dialect.PLAIN
        ),
    )


def _build_result_sql(
    record_format: RecordFormat, outcome: str, record: sql.Sql = "NULL"
) -> sql.Sql:
    result_type = f"STRUCT<outcome: STRING, record: {record_format.type_name}>"
    return f"named_struct('outcome', '{outcome}', 'record', {record})::{result_type}"


def _build_schema_branch_sql(
    record_format: RecordFormat, schema: MessageSchema, decode_expr: sql.Sql
) -> sql.Sql:
    """Build SQL that returns the result for messages with this schema and a payload, and NULL otherwise."""

    def build_outcome_sql(decoded: sql.Sql) -> sql.Sql:
        value = f"{decoded}.value"
        if schema.record is None:
            non_null_result = _build_result_sql(record_format, NOT_STRUCT)
        else:
            non_null_result = _build_result_sql(
                record_format, CONVERTED, record_format.build(value, schema)
            )
        well_formed_result = f"IF({value} IS NULL, {_build_result_sql(record_format, TOMBSTONE)}, {non_null_result})"
        return f"IF({decoded} IS NULL, {_build_result_sql(record_format, MALFORMED)}, {well_formed_result})"

    return f"IF(schema_id = {schema.schema_id} AND payload IS NOT NULL, {sql.bind(decode_expr, build_outcome_sql)}, NULL)"
