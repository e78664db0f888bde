"""A chain of key and value transforms, configured in a settings file.

The file is a connector configuration, as JSON or as ``name=value`` lines::

    transforms=keys,values
    transforms.keys.type=key
    transforms.keys.json.writer=mjson
    transforms.values.type=value
    transforms.values.json.writer.output.mode=EXTENDED

A step's type selects the side it transforms (key or value). ``key.converter.schemas.enable=false``
declares the keys schemaless, and likewise for values; steps pass a schemaless side through unchanged.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import DataFrame

from sinkready.operators.stringify import stringify_value
from sinkready.settings import Settings, SettingsError

# Maps each setting to its property name in a connector configuration.
PROPERTY_NAMES = {
    "writer": "json.writer",
    "mode": "json.writer.output.mode",
    "wrapper": "json.string.field.name",
    "include": "include.field.names",
    "exclude": "exclude.field.names",
}

SIDES = ("key", "value")


class Step(NamedTuple):
    side: str
    settings: Settings


@dataclass(frozen=True)
class Chain:
    """Transform steps applied in order. Spark pipelines them into the stage that reads the messages."""

    steps: tuple[Step, ...]
    schemaless: frozenset[str] = frozenset()

    @classmethod
    def from_file(
        cls, path: str | Path, types: Mapping[str, str] | None = None
    ) -> Chain:
        text = Path(path).read_text(encoding="utf-8")
        if text.lstrip().startswith("{"):
            document = json.loads(text)
            return cls.from_properties(document.get("config", document), types)
        lines = (line.strip() for line in text.splitlines())
        pairs = (
            line.partition("=")
            for line in lines
            if line and not line.startswith(("#", "!"))
        )
        return cls.from_properties(
            {name.strip(): value.strip() for name, _, value in pairs}, types
        )

    @classmethod
    def from_properties(
        cls,
        properties: Mapping[str, str | None],
        types: Mapping[str, str] | None = None,
    ) -> Chain:
        """Parse the steps listed in ``transforms``, using defaults for missing settings.

        ``types`` maps additional step types, such as a connector's class names, to their side.
        An unknown step type or step property raises :class:`SettingsError`.
        """
        aliases = [
            alias.strip()
            for alias in (properties.get("transforms") or "").split(",")
            if alias.strip()
        ]
        if not aliases:
            raise SettingsError("the property 'transforms' must list at least one step")
        steps = tuple(
            _step(properties, f"transforms.{alias}.", types or {}) for alias in aliases
        )
        return cls(
            steps,
            frozenset(side for side in SIDES if not _has_schemas(properties, side)),
        )

    def settings_of(self, side: str) -> list[Settings]:
        return [step.settings for step in self.steps if step.side == side]

    def apply(
        self, messages: DataFrame, key: str = "msg_key", value: str = "msg_value"
    ) -> DataFrame:
        return self.apply_to_side(
            self.apply_to_side(messages, "key", key), "value", value
        )

    def apply_to_side(self, messages: DataFrame, side: str, column: str) -> DataFrame:
        for settings in self.settings_of(side):
            messages = stringify_value(
                messages, column, settings, schemaless=side in self.schemaless
            )
        return messages


def _step(
    properties: Mapping[str, str | None], prefix: str, types: Mapping[str, str]
) -> Step:
    step_config = {
        name.removeprefix(prefix): value
        for name, value in properties.items()
        if name.startswith(prefix)
    }
    step_type = step_config.pop("type", None) or ""
    side = types.get(step_type, step_type.lower())
    if side not in SIDES:
        raise SettingsError(
            f"{prefix}type must be key or value, or be declared as one of them"
        )
    if unknown := sorted(step_config.keys() - PROPERTY_NAMES.values()):
        raise SettingsError(f"{prefix}{unknown[0]} is not a known property")
    return Step(
        side,
        Settings.with_defaults(
            **{
                setting: step_config.get(name)
                for setting, name in PROPERTY_NAMES.items()
            }
        ),
    )


def _has_schemas(properties: Mapping[str, str | None], side: str) -> bool:
    name = f"{side}.converter.schemas.enable"
    value = str(properties.get(name, True)).lower()
    if value not in ("true", "false"):
        raise SettingsError(f"{name} must be true or false")
    return value == "true"
