"""Schemas and readers for the built-in jobs' input tables, each stored as ``<name>.parquet`` in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sinkready.sources.files import read_parquet, read_stream, replay
from sinkready.sources.registry import Registry

_ENVELOPE = "msg_offset BIGINT, msg_partition BIGINT, msg_ts TIMESTAMP_LTZ"

ENTITY = """
    id STRING, title STRING, sub_elements ARRAY<STRUCT<id: STRING, value: INT>>, flags ARRAY<BOOLEAN>,
    attrs MAP<STRING, STRING>, holder STRUCT<name: STRING, age: TINYINT>
"""
DETAIL = """
    ok BOOLEAN, qty INT, serial BIGINT, ratio DOUBLE, price DECIMAL(12, 2), note STRING, digest BINARY,
    due DATE, seen TIMESTAMP_LTZ
"""

SCHEMAS = {
    "entity_records": f"{_ENVELOPE}, entity_id BIGINT, msg_value STRUCT<{ENTITY}>",
    "keyed_records": f"""
        {_ENVELOPE}, topic STRING, headers ARRAY<STRUCT<tag: STRING, body: STRING>>,
        msg_key STRUCT<device: STRING, site: STRUCT<zone: STRING, rack: INT>, tags: MAP<STRING, STRING>>,
        msg_value STRUCT<
            note: STRING, seq: BIGINT, counters: ARRAY<BIGINT>, firmware: STRUCT<major: INT, build: STRING>
        >
    """,
    "raw_messages": f"{_ENVELOPE}, topic STRING, msg_key STRING, schema_id BIGINT, payload STRING",
    "avro_messages": f"{_ENVELOPE}, schema_id BIGINT, payload BINARY",
    "inline_messages": f"{_ENVELOPE}, envelope STRING",
    "kafka_frames": f"{_ENVELOPE}, key_bytes BINARY, value_bytes BINARY",
    "typed_rows": """
        row_id BIGINT, f_bool BOOLEAN, f_int8 TINYINT, f_int16 SMALLINT, f_int32 INT, f_int64 BIGINT,
        f_float32 FLOAT, f_float64 DOUBLE, f_string STRING, f_bytes BINARY, f_decimal DECIMAL(12, 2),
        f_wide DECIMAL(38, 10), f_date DATE, f_time_ms INT, f_ts TIMESTAMP_LTZ, f_local_ts TIMESTAMP_NTZ,
        f_micros BIGINT, l_bool ARRAY<BOOLEAN>, l_float64 ARRAY<DOUBLE>, l_string ARRAY<STRING>,
        l_bytes ARRAY<BINARY>, l_decimal ARRAY<DECIMAL(12, 2)>, l_date ARRAY<DATE>, l_time_ms ARRAY<INT>,
        l_ts ARRAY<TIMESTAMP_LTZ>
    """,
    "nested_rows": f"""
        row_id BIGINT, title STRING, detail STRUCT<{DETAIL}>,
        tree STRUCT<
            caption: STRING, core: STRUCT<numbers: ARRAY<INT>, digest: BINARY>, slots: MAP<INT, STRUCT<n: INT>>
        >,
        grid ARRAY<ARRAY<INT>>, bundles ARRAY<STRUCT<code: STRING, counts: MAP<STRING, ARRAY<BIGINT>>>>,
        by_name MAP<STRING, STRING>, by_slot MAP<INT, STRUCT<n: INT>>, by_flag MAP<BOOLEAN, INT>,
        by_day MAP<DATE, INT>
    """,
    "sink_entities": """
        entity_id BIGINT, id STRING, title STRING, sub_elements STRING, flags STRING, attrs STRING,
        holder STRING, text_form STRING, wrapper_name STRING, loaded_at TIMESTAMP_LTZ
    """,
    "archived_texts": "text_id BIGINT, field_name STRING, text_form STRING, stored_text STRING",
    "topic_schemas": "schema_id BIGINT, topic STRING, version_no INT, schema_text STRING",
    "late_schemas": "schema_id BIGINT, topic STRING, version_no INT, schema_text STRING",
    "frame_schemas": "schema_id BIGINT, side STRING, version_no INT, schema_text STRING",
    "connector_settings": """
        connector STRING, topic STRING, writer STRING, output_mode STRING, wrapper_name STRING,
        include_names STRING, exclude_names STRING
    """,
    "committed_offsets": "msg_partition BIGINT, next_offset BIGINT",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_parquet(spark, table_path(data_dir, name), SCHEMAS.get(name))


def read_registry(spark: SparkSession, data_dir: str) -> Registry:
    return Registry(read_table(spark, data_dir, "topic_schemas"))


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    output_dir: str,
    num_batches: int | None = None,
) -> DataFrame:
    """Read a stored topic as the streaming source for the load in ``output_dir``.

    If ``num_batches`` is set, replay the table in that many micro-batches. Otherwise, stream it in place.
    """
    if num_batches:
        return replay(
            spark,
            table_path(data_dir, name),
            SCHEMAS[name],
            num_batches,
            f"{output_dir}/replay",
        )
    return read_stream(spark, table_path(data_dir, name), SCHEMAS[name])
