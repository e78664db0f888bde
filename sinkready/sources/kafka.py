"""Convert batch or streaming records from Spark's Kafka source to raw topic messages."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sinkready.functions.sql import Sql, concat


def from_kafka(records: DataFrame, *, text: bool = False) -> DataFrame:
    """Map Kafka records to the message envelope defined in :mod:`sinkready.messages`.

    The Schema Registry wire format prefixes a key or value with a zero magic byte and a 4-byte schema ID.
    The header is stripped and the ID stored in ``key_schema_id`` or ``schema_id``; a key or value without
    one is schemaless. Keys and payloads stay binary, as Avro requires, unless ``text`` casts them to strings.
    """
    sql_type = "STRING" if text else "BINARY"
    return records.selectExpr(
        "topic",
        "CAST(partition AS BIGINT) AS msg_partition",
        "offset AS msg_offset",
        "timestamp AS msg_ts",
        f"{frame_schema_id('key')} AS key_schema_id",
        f"CAST({frame_body('key')} AS {sql_type}) AS msg_key",
        f"{frame_schema_id('value')} AS schema_id",
        f"CAST({frame_body('value')} AS {sql_type}) AS payload",
    )


def frame_schema_id(side: Sql) -> Sql:
    """Extract the schema ID from a key or value's wire-format header, or NULL if there is no header."""
    return f"IF({_has_header(side)}, CAST(conv(hex(substr({side}, 2, 4)), 16, 10) AS BIGINT), NULL)"


def frame_body(side: Sql) -> Sql:
    return f"IF({_has_header(side)}, substr({side}, 6), {side})"


def frame(schema_id: int, *body_parts: Sql) -> Sql:
    """Concatenate ``body_parts`` and prepend the wire-format header for ``schema_id``."""
    return concat(f"X'00{schema_id.to_bytes(4, 'big').hex()}'", *body_parts)


def _has_header(side: Sql) -> Sql:
    return f"length({side}) >= 5 AND substr({side}, 1, 1) = X'00'"
