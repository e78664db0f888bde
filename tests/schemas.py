"""Test helpers for building schema registries and raw message DataFrames."""

import json

from sinkready.bounds import metadata_frame
from sinkready.sources.registry import Registry


def record(name="Item", /, **fields):
    return {
        "type": "record",
        "name": name,
        "fields": [
            {"name": field, "type": avro_type} for field, avro_type in fields.items()
        ],
    }


def array(items):
    return {"type": "array", "items": items}


def make_registry(spark, *entries):
    """Build a registry from (topic, schema) pairs, numbering schema IDs and versions from 1."""
    rows = [
        (schema_id, topic, schema_id, json.dumps(schema))
        for schema_id, (topic, schema) in enumerate(entries, start=1)
    ]
    return Registry(
        metadata_frame(
            spark,
            rows,
            "schema_id BIGINT, topic STRING, version_no INT, schema_text STRING",
        )
    )


def make_raw_messages(spark, *messages, payload_type="STRING"):
    """Build a DataFrame from (topic, schema_id, payload) tuples, all in Kafka partition 0 with offsets from 0."""
    rows = [
        (topic, 0, offset, schema_id, payload)
        for offset, (topic, schema_id, payload) in enumerate(messages)
    ]
    columns = f"topic STRING, msg_partition BIGINT, msg_offset BIGINT, schema_id BIGINT, payload {payload_type}"
    return metadata_frame(spark, rows, columns)
