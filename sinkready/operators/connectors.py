"""Run or preview the value conversions defined in a connector settings table.

The table has the columns ``connector``, ``topic``, ``writer``, ``output_mode``, ``wrapper_name``,
``include_names`` and ``exclude_names``; NULL means that a setting is unset.
"""

from __future__ import annotations

import json
import warnings
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import coalesce, col, expr, from_json, isnotnull, posexplode

from sinkready import storage
from sinkready.bounds import MAX_BROADCAST_ROWS, collect_metadata, metadata_frame
from sinkready.functions import sql
from sinkready.messages import count_messages, deduplicate_messages
from sinkready.operators.routing import (
    RecordFormat,
    destination,
    build_flat_json_sql,
    route,
)
from sinkready.settings import Settings, SettingsError, is_nested
from sinkready.sinks.files import write_table
from sinkready.sources.registry import MessageSchema, Registry, get_distinct_schemas

_PREVIEW_SCHEMA = """
    connector STRING, topic STRING, schema_id BIGINT, dialect STRING, converted_fields STRING, nested_left STRING
"""


class InvalidConnectorWarning(UserWarning):
    """A connector is skipped because its settings are invalid."""


@dataclass(frozen=True)
class Connector:
    """A named conversion of one topic, with either valid ``settings`` or an error message in ``problem``."""

    name: str
    topic: str
    settings: Settings | None
    problem: str | None = None

    def converted_fields(self, schema: MessageSchema) -> list[str]:
        return [field.name for field in schema.record if self.settings.converts(field)]

    def nested_left(self, schema: MessageSchema) -> list[str]:
        return [
            f.name
            for f in schema.record
            if is_nested(f.dataType) and not self.settings.converts(f)
        ]


def read_connectors(settings_df: DataFrame) -> list[Connector]:
    """Parse and validate all connector settings, reporting each issue as a warning that names the connector."""
    return [
        _parse_connector(row)
        for row in sorted(
            collect_metadata(settings_df, "connectors"), key=lambda row: row.connector
        )
    ]


def run_connectors(
    connectors: Sequence[Connector],
    messages: DataFrame,
    registry: Registry,
    output: str,
) -> DataFrame:
    """Run the valid connectors and return their messages as stored.

    Messages are written to ``<output>/messages/connector=<name>/destination=<converted|passed|dead>``,
    and invalid connectors are reported in ``<output>/invalid_connectors``. Each message is read and
    decoded once, regardless of how many connectors consume its topic.
    """
    spark = messages.sparkSession
    connectors_by_topic: dict[str, list[Connector]] = {}
    for connector in connectors:
        if connector.settings:
            connectors_by_topic.setdefault(connector.topic, []).append(connector)
    consumed_df = messages.filter(col("topic").isin(*connectors_by_topic))
    routed_df = _fan_out_to_connectors(
        deduplicate_messages(consumed_df),
        connectors_by_topic,
        registry.used_by(consumed_df),
    )
    invalid_rows = [(c.name, c.topic, c.problem) for c in connectors if not c.settings]
    invalid_df = metadata_frame(
        spark, invalid_rows, "connector STRING, topic STRING, problem STRING"
    )
    writes = [
        partial(
            write_table,
            routed_df,
            f"{output}/messages",
            partition_by=["connector", "destination"],
        ),
        partial(write_table, invalid_df, f"{output}/invalid_connectors"),
    ]
    return storage.run_concurrent_writes(spark, writes)[0]


def extract_converted_texts(routed_df: DataFrame) -> DataFrame:
    """Explode the output of :func:`run_connectors` into one row per connector, message and converted field."""
    id_columns = ("connector", "msg_partition", "msg_offset")
    records_df = routed_df.filter(col("destination") == "converted").select(
        *id_columns,
        from_json("payload", "MAP<STRING, STRING>").alias("fields"),
        from_json("converted_fields", "ARRAY<STRING>").alias("names"),
    )
    fields_sql = (
        "transform(names, name -> (name AS field_name, fields[name] AS json_text))"
    )
    return records_df.selectExpr(*id_columns, f"inline({fields_sql})")


def dry_run(
    connectors: Sequence[Connector], messages: DataFrame, registry: Registry
) -> DataFrame:
    """Preview each connector's conversions and message count for each record schema of its topic."""
    topics = sorted({connector.topic for connector in connectors})
    record_schemas = [
        schema for schema in registry.versions_of(*topics) if schema.record is not None
    ]
    rows = []
    for connector in connectors:
        dialect = connector.settings.dialect.value if connector.settings else "invalid"
        for schema in [
            schema for schema in record_schemas if schema.topic == connector.topic
        ] or [None]:
            fields = (None, None)
            if schema and connector.settings:
                fields = (
                    ",".join(connector.converted_fields(schema)),
                    ",".join(connector.nested_left(schema)),
                )
            rows.append(
                (
                    connector.name,
                    connector.topic,
                    schema and schema.schema_id,
                    dialect,
                    *fields,
                )
            )
        if len(rows) > MAX_BROADCAST_ROWS:
            raise ValueError(
                f"more than {MAX_BROADCAST_ROWS} pairs of connector and schema; preview fewer at once"
            )
    preview_df = metadata_frame(messages.sparkSession, rows, _PREVIEW_SCHEMA)
    counts_df = count_messages(
        messages.filter(col("topic").isin(topics) & isnotnull("payload")),
        "topic",
        "schema_id",
    )
    joined_df = preview_df.join(counts_df, ["topic", "schema_id"], "left").fillna(
        0, ["messages"]
    )
    return joined_df.select(
        "connector",
        "schema_id",
        "dialect",
        "converted_fields",
        "nested_left",
        "messages",
    )


def _fan_out_to_connectors(
    messages: DataFrame,
    connectors_by_topic: Mapping[str, Sequence[Connector]],
    schemas_by_topic: Mapping[str, Sequence[MessageSchema]],
) -> DataFrame:
    """Return one row per message and consuming connector, using parallel arrays of records and connector names."""

    def build_connector_array(
        topics: Iterable[str], build_element: Callable[[Connector], sql.Sql]
    ) -> sql.Sql:
        return sql.case_when(
            (
                f"topic = {sql.literal(t)}",
                f"array({', '.join(map(build_element, connectors_by_topic[t]))})",
            )
            for t in topics
        )

    def build_records(value: sql.Sql, schema: MessageSchema) -> sql.Sql:
        def build_record(connector: Connector) -> sql.Sql:
            converted = sql.literal(json.dumps(connector.converted_fields(schema)))
            return sql.named_struct(
                [
                    ("json", build_flat_json_sql(value, schema, connector.settings)),
                    ("converted", converted),
                ]
            )

        return build_connector_array(
            [topic for topic in schemas_by_topic if schema in schemas_by_topic[topic]],
            build_record,
        )

    names = expr(
        build_connector_array(
            connectors_by_topic, lambda connector: sql.literal(connector.name)
        )
    ).cast("array<string>")
    record = col("record")[col("_index")]
    return (
        route(
            messages,
            get_distinct_schemas(schemas_by_topic),
            RecordFormat(
                "ARRAY<STRUCT<json: STRING, converted: STRING>>", build_records
            ),
        )
        .select(
            "*",
            destination().alias("destination"),
            posexplode(names).alias("_index", "connector"),
        )
        .withColumns(
            {
                "payload": coalesce(record["json"], "payload"),
                "converted_fields": record["converted"],
            }
        )
        .drop("record", "_index")
    )


def _parse_connector(row: Row) -> Connector:
    try:
        with warnings.catch_warnings(record=True) as caught_warnings:
            warnings.simplefilter("always")
            settings = Settings.with_defaults(
                writer=row.writer,
                mode=row.output_mode,
                wrapper=row.wrapper_name,
                include=row.include_names,
                exclude=row.exclude_names,
            )
    except SettingsError as error:
        warnings.warn(
            f"connector {row.connector}: {error}", InvalidConnectorWarning, stacklevel=3
        )
        return Connector(row.connector, row.topic, None, str(error))
    for warning in caught_warnings:
        warnings.warn(
            f"connector {row.connector}: {warning.message}",
            warning.category,
            stacklevel=3,
        )
    return Connector(row.connector, row.topic, settings)
