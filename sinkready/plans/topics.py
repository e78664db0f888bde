"""Jobs that load raw topics using schemas from the registry or from the messages themselves."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, when

from sinkready.messages import deduplicate_messages
from sinkready.operators.adoption import load_with_inferred_schemas
from sinkready.operators.census import profile_json_paths
from sinkready.operators.chain import SIDES
from sinkready.operators.connectors import (
    extract_converted_texts,
    dry_run,
    read_connectors,
    run_connectors,
)
from sinkready.operators.flat_tables import load_topic
from sinkready.operators.folders import load_undecoded_with_chain
from sinkready.operators.framed import SchemasBySide, load_frames, republish_frames
from sinkready.operators.inline_tables import load_inline
from sinkready.operators.republish import RetryingLoad, load_until_failure, republish
from sinkready.operators.routing import CONVERTED, TOMBSTONE
from sinkready.operators.sink_types import column_types
from sinkready.plans.tables import read_registry, read_table, table_path
from sinkready.settings import DEFAULTS, PLAIN_JSON
from sinkready.sources.kafka import frame_body, frame_schema_id
from sinkready.sources.payloads import decode_avro
from sinkready.sources.registry import Registry, get_distinct_schemas
from sinkready.storage import new_shared_path

ACCOUNTS_SETTINGS = Path(__file__).with_name("accounts.properties")

_POSITION = ("topic", "msg_partition", "msg_offset")


def avro_topic_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Decode the Avro payments topic and load all schema versions into one flat, typed table."""
    messages = read_table(spark, data_dir, "avro_messages").withColumn(
        "topic", lit("payments")
    )
    output = output or new_shared_path(spark, "payments")
    table = load_topic(
        messages,
        read_registry(spark, data_dir),
        "payments",
        output,
        DEFAULTS,
        decode_avro,
        [TOMBSTONE],
    )
    return table.drop("topic", "msg_ts", "version_no")


def schema_versions_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the shipments topic's interleaved schema versions into one table with a merged schema."""
    messages = read_table(spark, data_dir, "raw_messages")
    registry = read_registry(spark, data_dir)
    table = load_topic(
        messages,
        registry,
        "shipments",
        output or new_shared_path(spark, "shipments"),
        PLAIN_JSON,
    )
    fields = ("id", "carrier", "priority", "parcels", "address", "marks")
    return table.select("msg_partition", "msg_offset", "version_no", *fields)


def inline_schema_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load messages with inline schemas into one table per distinct schema and list the stored fields."""
    messages = deduplicate_messages(read_table(spark, data_dir, "inline_messages"))
    return load_inline(messages, output or new_shared_path(spark, "inline"))


def kafka_frames_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load stock counts with Avro keys and values in Schema Registry wire format into one flat table."""
    messages = read_table(spark, data_dir, "kafka_frames")
    schemas = _read_frame_schemas(spark, data_dir)
    return load_frames(
        messages, schemas, output or new_shared_path(spark, "stock")
    ).select(
        *(
            "msg_partition",
            "msg_offset",
            "msg_ts",
            "key_schema_id",
            "value_schema_id",
            "sku",
            "depot",
            "lots",
        ),
        *(
            "caption",
            "quantity",
            "price",
            "counted_at",
            "grade",
            "bins",
            "listed",
            "vendor",
            "kilos",
            "counts",
        ),
    )


def kafka_frames_republish(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Republish stock counts as flat Avro records with new schemas and return each frame's schema ID and body."""
    messages = read_table(spark, data_dir, "kafka_frames")
    schemas = _read_frame_schemas(spark, data_dir)
    frames = republish_frames(
        messages,
        schemas,
        output or new_shared_path(spark, "flat-stock"),
        PLAIN_JSON,
        PLAIN_JSON,
    )
    frame_exprs = (
        f"{extract(f'{side}_bytes')} AS {side}_{suffix}"
        for side in SIDES
        for suffix, extract in (("schema_id", frame_schema_id), ("datum", frame_body))
    )
    return frames.selectExpr("msg_partition", "msg_offset", "msg_ts", *frame_exprs)


def schemaless_key_chain_load(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings_file: str | Path = ACCOUNTS_SETTINGS,
) -> DataFrame:
    """Load the accounts topic using a settings file, passing raw keys and schemaless values through unchanged."""
    source_path = table_path(data_dir, "raw_messages")
    registry = read_registry(spark, data_dir)
    output = output or new_shared_path(spark, "accounts")
    table = load_undecoded_with_chain(
        spark, source_path, registry, "accounts", output, settings_file
    )
    fields = ("account", "active", "profile", "roles", "limits")
    return table.select(
        "msg_partition", "msg_offset", "msg_key", "outcome", "raw_payload", *fields
    )


def registry_topic_republish(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Republish JSON topics as flat records, keeping duplicates. Schemaless messages and tombstones pass through."""
    messages = read_table(spark, data_dir, "raw_messages")
    schemas = get_distinct_schemas(read_registry(spark, data_dir).used_by(messages))
    routed_df = republish(
        messages, schemas, output or new_shared_path(spark, "republished"), PLAIN_JSON
    )
    return routed_df.filter(~col("quarantined")).select(
        *_POSITION, "msg_ts", "msg_key", "payload"
    )


def dead_letter_split(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Convert, pass through or quarantine each message, and return the outcomes and dead-letter payloads."""
    messages = read_table(spark, data_dir, "raw_messages")
    schemas = get_distinct_schemas(read_registry(spark, data_dir).used_by(messages))
    routed_df = republish(
        deduplicate_messages(messages),
        schemas,
        output or new_shared_path(spark, "routed"),
    )
    dead_letter_payload = when(col("quarantined"), col("payload")).alias("dead_payload")
    return routed_df.select(*_POSITION, "schema_id", "outcome", dead_letter_payload)


def dead_letter_replay(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the JSON topics, replay dead letters with newly registered schemas, and return the outcomes."""
    registry = read_registry(spark, data_dir)
    loader = RetryingLoad(
        spark, output or new_shared_path(spark, "retried"), PLAIN_JSON
    )
    loader.load(read_table(spark, data_dir, "raw_messages"), registry)
    loader.replay(
        Registry(
            registry.table.unionByName(read_table(spark, data_dir, "late_schemas"))
        )
    )
    is_converted = col("outcome") == CONVERTED
    run_no, record = (when(is_converted, col(name)) for name in ("run_no", "payload"))
    outcomes_df = loader.messages().filter(col("destination") != "passed")
    return outcomes_df.select(
        *_POSITION, "outcome", run_no.alias("run_no"), record.alias("flat_record")
    )


def strict_load_until_failure(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load each partition up to its first failed message and return per-partition progress."""
    messages = read_table(spark, data_dir, "raw_messages")
    registry = read_registry(spark, data_dir)
    progress = load_until_failure(
        messages, registry, output or new_shared_path(spark, "strict")
    )
    return progress.select(
        "topic", "msg_partition", "halt_offset", "loaded", "waiting", "last_loaded"
    )


def configured_connectors_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run each valid connector on its topic with its own settings and return the serialized field values."""
    connectors = read_connectors(read_table(spark, data_dir, "connector_settings"))
    messages = read_table(spark, data_dir, "raw_messages")
    registry = read_registry(spark, data_dir)
    return extract_converted_texts(
        run_connectors(
            connectors,
            messages,
            registry,
            output or new_shared_path(spark, "connectors"),
        )
    )


def connector_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each connector's dialect, converted fields, remaining nested fields and message count."""
    connectors = read_connectors(read_table(spark, data_dir, "connector_settings"))
    return dry_run(
        connectors,
        read_table(spark, data_dir, "raw_messages"),
        read_registry(spark, data_dir),
    )


def sink_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sink table's database column types for each registered record schema."""
    return column_types(read_table(spark, data_dir, "topic_schemas"))


def schemaless_path_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON paths and types in schemaless payloads as a basis for schema inference."""
    profile_df = profile_json_paths(
        _read_schemaless_messages(spark, data_dir), "topic", "payload"
    )
    return profile_df.select(
        "topic", "path", "kind", "occurrences", col("documents").alias("messages")
    )


def schemaless_adoption(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Infer a schema for each topic's schemaless payloads, load those that conform and quarantine the rest."""
    return load_with_inferred_schemas(
        _read_schemaless_messages(spark, data_dir),
        output or new_shared_path(spark, "adopted"),
    )


def _read_frame_schemas(spark: SparkSession, data_dir: str) -> SchemasBySide:
    registry = Registry(
        read_table(spark, data_dir, "frame_schemas").withColumnRenamed("side", "topic")
    )
    return {side: registry.versions_of(side) for side in SIDES}


def _read_schemaless_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate_messages(
        read_table(spark, data_dir, "raw_messages").filter(isnull("schema_id"))
    )
