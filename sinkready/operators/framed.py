"""Process topics whose ``key_bytes`` and ``value_bytes`` are Avro in the schema registry wire format.

A side (key or value) is valid if it is NULL, or consists of a header referencing one of that side's
record schemas followed by exactly one datum of that schema. A message with an invalid side goes to
``<output>/dead`` with its original bytes, the first ``failing_side`` and a ``reason``.
"""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, struct, when

from sinkready import storage
from sinkready.bounds import metadata_frame
from sinkready.functions import sql
from sinkready.functions.sql import Sql
from sinkready.messages import deduplicate_messages
from sinkready.operators.flat_tables import DEAD_LETTERS, with_flat_fields
from sinkready.operators.routing import CONVERTED, SCHEMALESS, RecordFormat, route
from sinkready.operators.stringify import convert_struct_fields
from sinkready.settings import DEFAULTS, Settings
from sinkready.sinks.files import write_tables
from sinkready.sources.avro_schema import resolve, with_string_fields
from sinkready.sources.kafka import frame, frame_body, frame_schema_id
from sinkready.sources.payloads import decode_avro
from sinkready.sources.registry import MessageSchema, get_distinct_schemas

NO_HEADER = "no_header"

SchemasBySide = Mapping[str, Sequence[MessageSchema]]


def load_frames(
    messages: DataFrame,
    schemas: SchemasBySide,
    output: str,
    key_settings: Settings = DEFAULTS,
    value_settings: Settings = DEFAULTS,
) -> DataFrame:
    """Deduplicate messages, load them into ``<output>/table`` and return the table.

    ``schemas`` maps ``key`` and ``value`` to their schema versions. The table contains the envelope
    columns, plus each side's schema ID and the converted fields of all its versions. These are NULL
    when the side is NULL or the field is missing from the message's schema version.
    """
    df = deduplicate_messages(messages)
    for side, settings in (("key", key_settings), ("value", value_settings)):
        df = _finalize_side_columns(
            with_flat_fields(
                _unpack_frame(df, side), schemas[side], [settings], decode_avro
            ),
            side,
        )
    columns = df.drop(
        "key_bytes", "value_bytes", "key_outcome", "value_outcome"
    ).columns
    return _write(df, messages, {}, output, columns)


def republish_frames(
    messages: DataFrame,
    schemas: SchemasBySide,
    output: str,
    key_settings: Settings = DEFAULTS,
    value_settings: Settings = DEFAULTS,
) -> DataFrame:
    """Re-encode keys and values as flat, framed Avro records in ``<output>/table`` and return the table.

    Messages are not deduplicated. Converted fields become required strings, and other fields are
    copied byte for byte. ``<output>/schemas`` registers each distinct flat schema once per side,
    under an ID that ``schemas`` does not use.
    """
    used_ids = {schema.schema_id for schema in get_distinct_schemas(schemas)}
    unused_ids = (
        schema_id for schema_id in itertools.count(1) if schema_id not in used_ids
    )
    df = messages
    ids_by_schema = defaultdict(lambda: next(unused_ids))
    registry_rows = {}
    for side, settings in (("key", key_settings), ("value", value_settings)):
        record_schemas = [
            schema
            for schema in schemas[side]
            if resolve(schema.text)["type"] == "record"
        ]
        new_ids = {}
        for schema in record_schemas:
            schema_text = with_string_fields(
                schema.text,
                [field.name for field in schema.record if settings.converts(field)],
            )
            new_id = new_ids[schema.schema_id] = ids_by_schema[schema_text]
            registry_rows.setdefault(
                (side, new_id), (new_id, side, schema.version_no, schema_text)
            )
        known_schemas = [
            *record_schemas,
            *(schema for schema in schemas[side] if schema.record is None),
        ]
        routed_df = route(
            _unpack_frame(df, side),
            known_schemas,
            _build_flat_frame_format(new_ids, settings),
            _decode_with_end_offsets,
        )
        df = _finalize_side_columns(routed_df, side).withColumnRenamed(
            "record", f"flat_{side}_bytes"
        )

    registry_schema = (
        "schema_id BIGINT, side STRING, version_no INT, schema_text STRING"
    )
    extra_tables = {
        "schemas": metadata_frame(
            messages.sparkSession, list(registry_rows.values()), registry_schema
        )
    }
    flat_columns = {
        name: col(f"flat_{name}").alias(name) for name in ("key_bytes", "value_bytes")
    }
    return _write(
        df,
        messages,
        extra_tables,
        output,
        [flat_columns.get(name, name) for name in messages.columns],
    )


def _unpack_frame(df: DataFrame, side: str) -> DataFrame:
    column = f"{side}_bytes"
    return df.selectExpr(
        "*",
        f"{frame_schema_id(column)} AS schema_id",
        f"{frame_body(column)} AS payload",
    )


def _finalize_side_columns(df: DataFrame, side: str) -> DataFrame:
    return df.drop("payload", "version_no").withColumnsRenamed(
        {n: f"{side}_{n}" for n in ("schema_id", "outcome")}
    )


def _write(
    df: DataFrame,
    messages: DataFrame,
    extra_tables: dict[str, DataFrame],
    output: str,
    columns: Sequence[str | Column],
) -> DataFrame:
    """Write and return the valid messages' ``columns``, also writing the dead letters and ``extra_tables``."""

    def build_failure(side: str) -> Column:
        outcome = col(f"{side}_outcome")
        reason = when(outcome == SCHEMALESS, NO_HEADER).otherwise(outcome)
        has_failed = isnotnull(f"{side}_bytes") & (outcome != CONVERTED)
        return when(
            has_failed, struct(lit(side).alias("failing_side"), reason.alias("reason"))
        )

    with storage.staged(
        df.withColumn(
            "_failure", coalesce(build_failure("key"), build_failure("value"))
        )
    ) as staged_df:
        output_columns = (
            sql.identifier(column) if isinstance(column, str) else column
            for column in columns
        )
        outputs = {
            "table": staged_df.filter(isnull("_failure")).select(*output_columns),
            DEAD_LETTERS: staged_df.filter(isnotnull("_failure")).select(
                *messages.columns, "_failure.*"
            ),
        }
        return write_tables(outputs | extra_tables, output)["table"]


def _decode_with_end_offsets(
    messages: DataFrame, schemas: Sequence[MessageSchema]
) -> tuple[DataFrame, list[Sql]]:
    """Decode Avro payloads as ``struct<value, ends>``, where ``ends`` holds each field's end byte offset."""
    decoded_df, datums = decode_avro(messages, schemas)
    return decoded_df, [
        sql.propagate_null(datum, f"named_struct('value', {datum})") for datum in datums
    ]


def _build_flat_frame_format(
    new_ids: Mapping[int, int], settings: Settings
) -> RecordFormat:
    def build_frame(datum: Sql, schema: MessageSchema) -> Sql:
        offsets = [
            "0",
            *(f"{datum}.ends[{index}]" for index in range(len(schema.record))),
        ]
        fields = zip(
            schema.record,
            convert_struct_fields(f"{datum}.value", schema.record, settings),
            offsets,
            offsets[1:],
        )
        encoded_fields = (
            (
                _encode_avro_string(text)
                if settings.converts(field)
                else f"substr(payload, {start} + 1, {end} - {start})"
            )
            for field, text, start, end in fields
        )
        return frame(new_ids[schema.schema_id], *encoded_fields)

    return RecordFormat("BINARY", build_frame)


def _encode_avro_string(text: Sql) -> Sql:
    """Encode an Avro string: its byte length as a zigzag varint, followed by the bytes."""

    def add_length_prefix(data: Sql) -> Sql:
        shifted_lengths = (
            f"shiftright(2L * length({data}), {shift})" for shift in range(0, 35, 7)
        )
        varint_parts = [
            (shifted, f"unhex(hex({shifted} % 128 + IF({shifted} >= 128, 128, 0)))")
            for shifted in shifted_lengths
        ]
        return sql.concat(
            varint_parts[0][1],
            *(f"IF({shifted} > 0, {byte}, X'')" for shifted, byte in varint_parts[1:]),
            data,
        )

    return sql.bind(f"binary({text})", add_length_prefix)
