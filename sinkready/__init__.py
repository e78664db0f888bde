"""Prepare nested tables and message topics for flat sinks by serializing nested fields to JSON strings."""

from sinkready.functions.parse import from_text
from sinkready.functions.render import NoJsonFormError, to_text
from sinkready.operators.chain import Chain
from sinkready.operators.flatten import NotFlatError, flatten_key, flatten_value
from sinkready.operators.stringify import (
    declare_times,
    flat_schema,
    stringify,
    stringify_key,
    stringify_value,
)
from sinkready.settings import (
    PLAIN_JSON,
    Dialect,
    Settings,
    SettingsError,
    UnknownModeWarning,
)

__all__ = [
    "PLAIN_JSON",
    "Chain",
    "Dialect",
    "NoJsonFormError",
    "NotFlatError",
    "Settings",
    "SettingsError",
    "UnknownModeWarning",
    "declare_times",
    "flat_schema",
    "flatten_key",
    "flatten_value",
    "from_text",
    "stringify",
    "stringify_key",
    "stringify_value",
    "to_text",
]
