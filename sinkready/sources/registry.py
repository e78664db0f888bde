"""Schema registry backed by a table of ``schema_id``, ``topic``, ``version_no`` and Avro ``schema_text``."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col
from pyspark.sql.types import StructField, StructType

from sinkready.bounds import collect_metadata
from sinkready.sources import avro_schema


@dataclass(frozen=True)
class MessageSchema:
    """The expected payload schema for a ``schema_id``."""

    schema_id: int
    root: StructField
    topic: str | None = None
    version_no: int = 1
    text: str = ""

    @property
    def record(self) -> StructType | None:
        """The payload's struct type, or None if it is not a record and cannot be converted to a row."""
        return (
            self.root.dataType if isinstance(self.root.dataType, StructType) else None
        )


class Registry:
    """Fetches only the schemas a job needs, with a limit on how many are collected to the driver."""

    def __init__(self, table: DataFrame):
        self.table = table

    def versions_of(self, *topics: str) -> list[MessageSchema]:
        """Return the schemas registered for the given topics, sorted by topic and ascending version."""
        rows = collect_metadata(
            self.table.filter(col("topic").isin(*topics)), "registered schemas"
        )
        return sorted(map(_parse_schema_row, rows), key=_version_sort_key)

    def used_by(self, messages: DataFrame) -> dict[str, list[MessageSchema]]:
        """Return the registered schemas each topic's messages reference. Scans only ``topic`` and ``schema_id``."""
        used_df = (
            messages.select(col("topic").alias("used_in"), "schema_id")
            .distinct()
            .join(self.table, "schema_id")
        )
        by_topic: dict[str, list[MessageSchema]] = {}
        for row in collect_metadata(used_df, "schemas in use"):
            by_topic.setdefault(row.used_in, []).append(_parse_schema_row(row))
        return {
            topic: sorted(schemas, key=_version_sort_key)
            for topic, schemas in sorted(by_topic.items())
        }


def get_distinct_schemas(
    groups: Mapping[object, Iterable[MessageSchema]],
) -> list[MessageSchema]:
    """Return the schemas from all groups, deduplicated by ``schema_id``."""
    return list(
        {
            schema.schema_id: schema
            for schemas in groups.values()
            for schema in schemas
        }.values()
    )


def _parse_schema_row(row: Row) -> MessageSchema:
    root = avro_schema.to_field(avro_schema.resolve(row.schema_text))
    return MessageSchema(
        row.schema_id, root, row.topic, row.version_no, row.schema_text
    )


def _version_sort_key(schema: MessageSchema) -> tuple:
    return schema.topic, schema.version_no
