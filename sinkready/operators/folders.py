"""Convert directories of files with nested records into flat tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StructType

from sinkready.messages import message_id_columns
from sinkready.operators.chain import Chain
from sinkready.operators.flat_tables import DEAD_LETTERS, with_flat_fields
from sinkready.operators.flatten import unnest
from sinkready.operators.routing import FAILED, SCHEMALESS
from sinkready.operators.stringify import stringify
from sinkready.settings import Settings
from sinkready.sinks.files import write_table, write_tables
from sinkready.sources.files import read_json_lines, read_parquet
from sinkready.sources.registry import Registry
from sinkready.storage import staged


def convert_json_lines(
    spark: SparkSession,
    source: str,
    schema: StructType | str,
    settings: Settings,
    output: str,
) -> DataFrame:
    """Convert JSON Lines files with a declared schema to flat Parquet files, and return their rows."""
    return write_table(
        stringify(read_json_lines(spark, source, schema), settings), output
    )


def load_with_chain(
    spark: SparkSession,
    source: str,
    output: str,
    settings_file: str | Path,
    types: Mapping[str, str] | None = None,
) -> DataFrame:
    """Apply the configured transforms to a stored topic and write one table of message ID, key and value fields."""
    chain = Chain.from_file(settings_file, types)
    source_df = read_parquet(spark, source)
    side_fields = [
        source_df.schema[name]
        for name in ("msg_key", "msg_value")
        if name in source_df.columns
    ]
    messages = chain.apply(
        source_df.select(
            *message_id_columns(source_df), *(field.name for field in side_fields)
        )
    )
    struct_columns = [
        field.name for field in side_fields if isinstance(field.dataType, StructType)
    ]
    return write_table(reduce(unnest, struct_columns, messages), output)


def load_undecoded_with_chain(
    spark: SparkSession,
    source: str,
    registry: Registry,
    topic: str,
    output: str,
    settings_file: str | Path,
    types: Mapping[str, str] | None = None,
) -> DataFrame:
    """Decode and transform one topic's JSON payloads into ``<output>/table``, without deduplicating.

    ``outcome`` is ``converted``, ``tombstone`` or ``schemaless``; schemaless rows keep the original payload
    in ``raw_payload``. Failed messages go to ``<output>/dead`` with their ``reason``. Raw keys
    have no schema, so a key step fails on them unless the settings declare them schemaless.
    """
    chain = Chain.from_file(settings_file, types)
    source_df = read_parquet(spark, source).filter(col("topic") == topic)
    messages = source_df.select(
        *message_id_columns(source_df), "msg_key", "schema_id", "payload"
    )
    messages = chain.apply_to_side(messages, "key", "msg_key")
    if "value" in chain.schemaless:
        messages = messages.withColumn("schema_id", lit(None).cast("bigint"))
    with staged(
        with_flat_fields(
            messages, registry.versions_of(topic), chain.settings_of("value")
        )
    ) as staged_df:
        has_failed = col("outcome").isin(*FAILED)
        valid_df = staged_df.filter(~has_failed).withColumn(
            "payload", when(col("outcome") == SCHEMALESS, col("payload"))
        )
        outputs = {
            "table": valid_df.withColumnRenamed("payload", "raw_payload"),
            DEAD_LETTERS: staged_df.filter(has_failed).select(
                *messages.columns, col("outcome").alias("reason")
            ),
        }
        return write_tables(outputs, output)["table"]
