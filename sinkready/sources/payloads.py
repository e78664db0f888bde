"""Decoders for the ``payload`` column of a raw topic.

A decoder takes messages and the schemas they may reference. It returns the messages, with any helper
columns it needs, and one expression of type ``struct<value>`` per schema. The expression is NULL
if the payload is not exactly one value of that schema.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from sinkready.functions.parse import MemberPolicy, parse_payload
from sinkready.functions.sql import Sql, type_name
from sinkready.sources import avro_binary
from sinkready.sources.avro_binary import decode_batch
from sinkready.sources.avro_schema import resolve
from sinkready.sources.registry import MessageSchema

cloudpickle.register_pickle_by_value(avro_binary)

Decoder = Callable[[DataFrame, Sequence[MessageSchema]], tuple[DataFrame, list[Sql]]]


def decode_json(
    messages: DataFrame,
    schemas: Sequence[MessageSchema],
    members: MemberPolicy = MemberPolicy.ANY,
) -> tuple[DataFrame, list[Sql]]:
    """Decode plain JSON payloads. By default, optional fields may be missing and unknown fields are ignored."""
    return messages, [
        parse_payload("payload", schema.root, members) for schema in schemas
    ]


def decode_avro(
    messages: DataFrame, schemas: Sequence[MessageSchema]
) -> tuple[DataFrame, list[Sql]]:
    """Decode headerless Avro binary payloads. Only the schema ID and payload are sent to Python workers.

    Each decoded record contains its ``value`` and ``ends``, the end offsets of its fields in the payload.
    """
    if not schemas:
        return messages, []
    resolved_schemas = [(schema.schema_id, resolve(schema.text)) for schema in schemas]
    field_ddls = (
        f"_{i} STRUCT<value: {type_name(s.root.dataType)}, ends: ARRAY<INT>>"
        for i, s in enumerate(schemas)
    )
    result_type = StructType.fromDDL(", ".join(field_ddls))
    arrow_type = to_arrow_type(result_type)

    @arrow_udf(result_type)
    def decode(schema_ids: pa.Array, payloads: pa.Array) -> pa.Array:
        return decode_batch(resolved_schemas, arrow_type, schema_ids, payloads)

    decoded_df = messages.withColumn("_datums", decode("schema_id", "payload"))
    return decoded_df, [f"_datums.{name}" for name in result_type.names]
