"""Jobs that recover, migrate, query and reconcile serialised data written by earlier loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from sinkready.functions.shell import shell_to_extended
from sinkready.operators.census import profile_json_paths
from sinkready.operators.stored_text import (
    child_rows,
    map_key_usage,
    migrate,
    reconcile,
    recover_records,
)
from sinkready.plans.tables import DETAIL, ENTITY, read_table
from sinkready.settings import PLAIN_JSON, Dialect
from sinkready.sinks.files import write_table
from sinkready.storage import new_shared_path


def extended_recover_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover typed detail records from archived extended JSON."""
    details_df = _read_archived_texts(spark, data_dir, Dialect.EXTENDED).filter(
        col("field_name") == "detail"
    )
    return recover_records(
        details_df,
        "text_id",
        "stored_text",
        StructType.fromDDL(DETAIL),
        [Dialect.EXTENDED],
    )


def extended_recover_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of each archived field from its extended JSON type tags."""
    profile_df = profile_json_paths(
        _read_archived_texts(spark, data_dir, Dialect.EXTENDED),
        "field_name",
        "stored_text",
        extended=True,
    )
    return profile_df.select(
        "field_name", "path", "kind", "occurrences", col("documents").alias("texts")
    )


def archived_shell_to_extended(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert archived values from the shell dialect to extended JSON, so JSON parsers can read them."""
    shell_df = _read_archived_texts(spark, data_dir, Dialect.SHELL)
    return shell_df.select(
        "text_id", shell_to_extended("stored_text").alias("extended_text")
    )


def sink_dialect_migration(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Migrate the entity sink, whose rows were written with different settings, to plain JSON."""
    json_fields = [
        field for field in StructType.fromDDL(ENTITY) if PLAIN_JSON.converts(field)
    ]
    sink_df = read_table(spark, data_dir, "sink_entities")
    migrated_df = migrate(
        sink_df,
        "entity_id",
        json_fields,
        output or new_shared_path(spark, "migrated"),
        PLAIN_JSON,
    )
    return migrated_df.drop("text_form", "wrapper_name", "loaded_at")


def sink_child_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Explode the sink's serialised ``sub_elements`` arrays into a relational child table."""
    elements_field = StructType.fromDDL(ENTITY)["sub_elements"]
    children_df = child_rows(
        read_table(spark, data_dir, "sink_entities"), "entity_id", elements_field
    )
    return write_table(children_df, output or new_shared_path(spark, "elements"))


def sink_attr_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the entities, null values and distinct values for each attribute key in the sink."""
    usage_df = map_key_usage(
        read_table(spark, data_dir, "sink_entities"),
        StructType.fromDDL(ENTITY)["attrs"],
    )
    return usage_df.withColumnsRenamed({"key": "attr_key", "rows": "entities"})


def sink_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the entity sink with its topic by comparing parsed values, regardless of each row's dialect."""
    sink_df = read_table(spark, data_dir, "sink_entities")
    messages_df = read_table(spark, data_dir, "entity_records")
    return reconcile(sink_df, messages_df, "entity_id")


def _read_archived_texts(
    spark: SparkSession, data_dir: str, dialect: Dialect
) -> DataFrame:
    return read_table(spark, data_dir, "archived_texts").filter(
        col("text_form") == dialect.value
    )
