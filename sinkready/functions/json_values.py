"""Expressions for inspecting schemaless JSON using Spark's VARIANT type."""

from __future__ import annotations

from sinkready.functions.sql import Sql, bind


def parse_strict_json(text: Sql) -> Sql:
    """Parse ``text`` as a variant, returning NULL unless it is exactly one strict JSON value.

    Spark's parsers ignore trailing content after the first value. To detect it, the text is parsed
    as the first element of a two-element array, followed by its own hash as a sentinel. The sentinel
    is the second element only if there is no trailing content.
    """
    sentinel = f"CAST(xxhash64({text}) AS STRING)"
    elements = as_array(f"try_parse_json(concat('[', {text}, ',', {sentinel}, ']'))")
    return bind(
        elements,
        lambda pair: f"IF(size({pair}) = 2 AND CAST(get({pair}, 1) AS STRING) = {sentinel}, {pair}[0], NULL)",
    )


def as_array(variant: Sql) -> Sql:
    """Cast a variant to an array, or return NULL if it is not a JSON array."""
    return f"try_cast({variant} AS ARRAY<VARIANT>)"


def as_object(variant: Sql) -> Sql:
    """Cast a variant to a map sorted by key, or return NULL if it is not a JSON object."""
    return f"try_cast({variant} AS MAP<STRING, VARIANT>)"


def is_json_kind(variant: Sql, kind: str) -> Sql:
    """Check whether a variant is a JSON string (``STRING``), boolean (``BOOLEAN``) or 64-bit integer (``BIGINT``)."""
    return f"schema_of_variant({variant}) = '{kind}'"
