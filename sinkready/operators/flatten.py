"""Flatten messages into sink rows by converting a key or value and expanding its fields into columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, when
from pyspark.sql.types import StructType

from sinkready.functions.sql import identifier
from sinkready.operators.stringify import stringify_key, stringify_value
from sinkready.settings import DEFAULTS, Settings, is_nested


class NotFlatError(ValueError):
    """Rows with a nested column were sent to a flat sink."""


def flatten_key(messages: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Replace ``msg_key`` with its converted fields, which are all NULL for a NULL key."""
    return unnest(stringify_key(messages, "msg_key", settings), "msg_key")


def flatten_value(
    messages: DataFrame, settings: Settings = DEFAULTS, *, mark_tombstones: bool = False
) -> DataFrame:
    """Replace ``msg_value`` with its converted fields, which are all NULL for a tombstone.

    ``mark_tombstones`` adds a boolean ``tombstone`` column before those fields.
    """
    if mark_tombstones:
        envelope_columns = [
            identifier(column) for column in messages.columns if column != "msg_value"
        ]
        messages = messages.select(
            *envelope_columns, isnull("msg_value").alias("tombstone"), "msg_value"
        )
    return unnest(stringify_value(messages, "msg_value", settings), "msg_value")


def unnest(rows: DataFrame, struct: str) -> DataFrame:
    """Replace a struct column with its fields at the same position, named by :func:`get_flattened_column_names`."""
    index = rows.columns.index(struct)
    before = rows.columns[:index]
    after = rows.columns[index + 1 :]
    flat_df = rows.select(
        *map(identifier, before), f"{identifier(struct)}.*", *map(identifier, after)
    )
    return flat_df.toDF(
        *before, *get_flattened_column_names(rows.schema, struct), *after
    )


def get_flattened_column_names(schema: StructType, struct: str) -> list[str]:
    """Return the field names, prefixed with the struct name on collision (e.g. ``id`` in both key and value)."""
    existing_names = {name.casefold() for name in schema.names}
    return [
        f"{struct}_{name}" if name.casefold() in existing_names else name
        for name in schema[struct].dataType.names
    ]


def select_value_fields(messages: DataFrame, *fields: str) -> DataFrame:
    """Prune ``msg_value`` to the given fields, so that the others are neither read nor shuffled."""
    value = col("msg_value")
    pruned_value = F.struct(*(value[name].alias(name) for name in fields))
    return messages.withColumn("msg_value", when(value.isNotNull(), pruned_value))


def select_non_tombstone_values(
    messages: DataFrame, *envelope_columns: str
) -> DataFrame:
    """Select the given envelope columns and the unconverted value fields of non-tombstone messages."""
    return messages.filter(col("msg_value").isNotNull()).select(
        *envelope_columns, "msg_value.*"
    )


def build_text_format_columns(settings: Settings) -> dict[str, Column]:
    """Build the metadata columns that record a sink row's serialization dialect and wrapper name."""
    wrapper = settings.wrapper if settings.dialect.wrapped else ""
    return {
        "text_form": lit(settings.dialect.value),
        "wrapper_name": lit(wrapper or None).cast("string"),
    }


def require_flat(rows: DataFrame) -> DataFrame:
    """Validate rows before writing, raising :class:`NotFlatError` if any column is nested."""
    nested_columns = [field.name for field in rows.schema if is_nested(field.dataType)]
    if nested_columns:
        raise NotFlatError(
            f"a flat sink cannot take the nested columns {', '.join(nested_columns)}"
        )
    return rows
