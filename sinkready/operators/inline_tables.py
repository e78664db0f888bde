"""Load messages with inline schemas into one flat table per distinct schema, for any number of schemas."""

from __future__ import annotations

from contextlib import nullcontext

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, zeroifnull

from sinkready import storage
from sinkready.operators.flat_tables import (
    DEAD_LETTERS,
    PASSED_ON,
    field_rows,
    split_into_tables,
)
from sinkready.settings import DEFAULTS, Settings
from sinkready.sinks.files import write_tables
from sinkready.sources.inline import (
    collect_inline_schemas,
    decode_inline,
    parse_envelopes,
)

FIELDS = "fields"


def load_inline(
    messages: DataFrame,
    output: str,
    settings: Settings = DEFAULTS,
    schemas_per_pass: int = 48,
) -> DataFrame:
    """Write the tables under ``<output>/tables`` and return their contents as one row per message and field.

    Tombstones and schemaless messages go to ``<output>/passed``, and failed messages to ``<output>/dead``.
    Envelopes are parsed once and partitioned into groups of about ``schemas_per_pass`` schemas. Each
    pass reads one group and collects only that group's schemas.
    """
    with storage.staged(parse_envelopes(messages)) as parsed:
        num_groups = (
            parsed.select("schema_id").distinct().count() // schemas_per_pass + 1
        )
        grouped = parsed.withColumn(
            "_group", pmod(zeroifnull("schema_id"), lit(num_groups))
        )
        staging = (
            storage.staged(grouped.hint("rebalance", "_group"), "_group")
            if num_groups > 1
            else nullcontext(grouped)
        )
        with staging as partitioned:
            for group_id in range(num_groups):
                _load_group(
                    partitioned.filter(col("_group") == group_id).drop("_group"),
                    group_id,
                    output,
                    settings,
                )
    return messages.sparkSession.read.parquet(f"{output}/{FIELDS}").drop("group")


def _load_group(
    parsed: DataFrame, group_id: int, output: str, settings: Settings
) -> None:
    schemas = {schema.schema_id: [schema] for schema in collect_inline_schemas(parsed)}
    with split_into_tables(
        parsed.drop("schema_text"), "schema_id", schemas, settings, decode_inline
    ) as tables:
        shared_tables = {name: tables.pop(name) for name in (PASSED_ON, DEAD_LETTERS)}
        shared_tables[FIELDS] = field_rows(parsed, list(tables.values()))
        write_tables(
            tables
            | {f"{name}/group={group_id}": df for name, df in shared_tables.items()},
            output,
        )
