import json
import warnings

import pytest

from sinkready import Chain, Dialect, Settings, SettingsError, UnknownModeWarning
from sinkready.operators.folders import load_with_chain

PROPERTIES = {
    "transforms": "keys, values",
    "transforms.keys.type": "key",
    "transforms.keys.json.writer": "mjson",
    "transforms.values.type": "org.example.keystone.NestedValueConverter",
    "transforms.values.json.writer.output.mode": "SHELL",
    "transforms.values.json.string.field.name": "a=b",
    "transforms.values.include.field.names": "n, m",
    "transforms.values.exclude.field.names": "tags",
}
TRANSFORM_TYPES = {"org.example.keystone.NestedValueConverter": "value"}
EXPECTED_STEPS = (
    ("key", Settings("mjson")),
    ("value", Settings("bson", "SHELL", "a=b", ["n", " m"], ["tags"])),
)


@pytest.mark.parametrize(
    "options, dialect",
    [
        ({}, Dialect.RELAXED),
        ({"writer": "Bson", "mode": "EXTENDED"}, Dialect.EXTENDED),
        ({"writer": None, "mode": "SHELL"}, Dialect.SHELL),
        ({"writer": "MJSON", "mode": "whatever"}, Dialect.PLAIN),
    ],
)
def test_writer_and_mode_determine_dialect(options, dialect):
    with warnings.catch_warnings():
        warnings.simplefilter("error")
        assert Settings.with_defaults(**options).dialect is dialect


@pytest.mark.parametrize("writer", ["xml", ""])
def test_rejects_unknown_writer(writer):
    with pytest.raises(SettingsError, match="unknown writer"):
        Settings(writer=writer)


def test_unknown_mode_warns_and_falls_back_to_relaxed():
    with pytest.warns(UnknownModeWarning, match="'extended'"):
        assert Settings(mode="extended").dialect is Dialect.RELAXED


@pytest.mark.parametrize(
    "text",
    [
        "# a comment\n\n"
        + "\n".join(f"{name} = {value}" for name, value in PROPERTIES.items()),
        json.dumps(PROPERTIES),
        json.dumps({"name": "readings-sink", "config": PROPERTIES}),
    ],
    ids=["properties", "json", "connector"],
)
def test_loads_chain_from_settings_file(tmp_path, text):
    (tmp_path / "settings").write_text(text)
    assert (
        Chain.from_file(tmp_path / "settings", TRANSFORM_TYPES).steps == EXPECTED_STEPS
    )


@pytest.mark.parametrize(
    "change",
    [
        {"transforms": ""},
        {"transforms": "keys,other"},
        {"transforms.keys.type": "org.example.Mask$Key"},
        {"transforms.values.type": "org.example.MaskValueConverter"},
        {"transforms.keys.predicate": "isOrder"},
        {"transforms.keys.json.writter": "mjson"},
        {"key.converter.schemas.enable": "no"},
    ],
)
def test_rejects_invalid_chain_settings(change):
    with pytest.raises(SettingsError):
        Chain.from_properties({**PROPERTIES, **change}, TRANSFORM_TYPES)


def test_settings_are_validated_before_reading_data(spark, tmp_path, folder):
    (tmp_path / "settings").write_text(
        json.dumps({**PROPERTIES, "transforms.keys.json.writer": "xml"})
    )
    with pytest.raises(SettingsError):
        load_with_chain(
            spark,
            str(tmp_path / "no-such-table"),
            folder,
            tmp_path / "settings",
            TRANSFORM_TYPES,
        )


def test_schemaless_key_passes_through_unchanged(spark):
    messages = spark.sql("SELECT 'raw' AS msg_key, named_struct('n', 1L) AS msg_value")
    chain = Chain.from_properties(
        {**PROPERTIES, "key.converter.schemas.enable": "false"}, TRANSFORM_TYPES
    )
    assert tuple(chain.apply(messages).first()) == ("raw", ('{"a=b": NumberLong(1)}',))
