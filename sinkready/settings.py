"""Conversion settings: which fields are serialized to JSON, and in which dialect."""

from __future__ import annotations

import warnings
from collections.abc import Iterable
from dataclasses import dataclass
from enum import Enum

from pyspark.sql.types import ArrayType, DataType, MapType, StructField, StructType


class SettingsError(ValueError):
    """Raised when the settings are invalid."""


class UnknownModeWarning(UserWarning):
    """Emitted when an unknown output mode falls back to the relaxed dialect."""


class Dialect(Enum):
    """JSON output dialects, with examples for a bigint array named ``n``."""

    PLAIN = "plain"  # [7,8]
    RELAXED = "relaxed"  # {"n": [7, 8]}
    EXTENDED = "extended"  # {"n": [{"$numberLong": "7"}, {"$numberLong": "8"}]}
    SHELL = "shell"  # {"n": [NumberLong(7), NumberLong(8)]}

    @property
    def wrapped(self) -> bool:
        """Whether values are wrapped in a single-key object, with a space after each separator."""
        return self is not Dialect.PLAIN


# Writer and output mode values used in connector configurations.
WRAPPED_WRITER = "bson"
PLAIN_WRITER = "mjson"
MODES = {
    "RELAXED": Dialect.RELAXED,
    "EXTENDED": Dialect.EXTENDED,
    "SHELL": Dialect.SHELL,
}


def is_nested(data_type: DataType) -> bool:
    """Return whether the type is a struct, array or map, which flat sinks do not support."""
    return isinstance(data_type, (StructType, ArrayType, MapType))


@dataclass(frozen=True)
class Settings:
    """Record conversion settings, validated on construction before any data is read.

    Attributes:
        writer: ``bson`` for the wrapped dialects or ``mjson`` for plain JSON (case-insensitive).
        mode: ``RELAXED``, ``EXTENDED`` or ``SHELL`` (case-sensitive). Other values emit a warning and
            fall back to ``RELAXED``. Ignored by the plain writer.
        wrapper: The wrapper object's key; if empty, each field's own name is used. Ignored by the
            plain writer.
        include: Primitive fields to convert in addition to the nested ones.
        exclude: Fields that keep their original type. Takes precedence over ``include``.

    ``include`` and ``exclude`` accept an iterable of names or a comma-separated string. Top-level names
    are matched exactly, including case and whitespace. Dots are literal and unknown names are ignored.
    """

    writer: str = WRAPPED_WRITER
    mode: str = "RELAXED"
    wrapper: str = ""
    include: str | Iterable[str] = ()
    exclude: str | Iterable[str] = ()

    def __post_init__(self) -> None:
        writer = self.writer.lower()
        if writer not in (WRAPPED_WRITER, PLAIN_WRITER):
            raise SettingsError(
                f"unknown writer {self.writer!r}; use {WRAPPED_WRITER!r} or {PLAIN_WRITER!r}"
            )
        if writer == WRAPPED_WRITER and self.mode not in MODES:
            warnings.warn(
                f"unknown output mode {self.mode!r}; writing RELAXED",
                UnknownModeWarning,
                stacklevel=3,
            )
        object.__setattr__(self, "writer", writer)
        object.__setattr__(self, "include", _to_name_set(self.include))
        object.__setattr__(self, "exclude", _to_name_set(self.exclude))

    @classmethod
    def with_defaults(cls, **values: str | None) -> Settings:
        """Create settings, using the default for any value that is ``None``."""
        return cls(
            **{name: value for name, value in values.items() if value is not None}
        )

    @property
    def dialect(self) -> Dialect:
        if self.writer == PLAIN_WRITER:
            return Dialect.PLAIN
        return MODES.get(self.mode, Dialect.RELAXED)

    def converts(self, field: StructField) -> bool:
        """Return whether this top-level field should be serialized to a string."""
        return field.name not in self.exclude and (
            is_nested(field.dataType) or field.name in self.include
        )


def _to_name_set(names: str | Iterable[str]) -> frozenset[str]:
    if isinstance(names, str):
        return frozenset(name for name in names.split(",") if name)
    return frozenset(names)


DEFAULTS = Settings()
PLAIN_JSON = Settings(writer=PLAIN_WRITER)
