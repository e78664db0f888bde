import base64
import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql.functions import expr
from pyspark.sql.types import DataType, StructField

from sinkready import Dialect, declare_times, from_text, to_text
from sinkready.functions.parse import MemberPolicy, parse_payload
from sinkready.functions.shell import shell_to_extended
from tests.helpers import collect_dicts

UNREADABLE = "unreadable"

# The malformed and incorrectly typed inputs in this module are synthetic.


def read(spark, texts, type_name, dialect=Dialect.PLAIN, members=None, nullable=True):
    """Map each text to its parsed value or UNREADABLE, via ``parse_payload`` if ``members`` is set, else ``from_text``."""
    field = StructField("v", DataType.fromDDL(type_name), nullable)
    df = spark.createDataFrame([(text,) for text in texts], "text STRING")
    column = (
        expr(parse_payload("text", field, members))
        if members
        else from_text("text", field, dialect)
    )
    parsed = collect_dicts(df.select("text", column.alias("parsed")))
    return {
        row["text"]: row["parsed"]["value"] if row["parsed"] else UNREADABLE
        for row in parsed
    }


def test_requires_exactly_one_strict_json_value(spark):
    malformed = [
        None,
        "",
        " ",
        "[1",
        "[1] x",
        "[1]]",
        "[1],[2]",
        "[1],2]",
        "[1,]",
        "[01]",
        "[+1]",
        "[NaN]",
        "['1']",
        "﻿[1]",
    ]
    expected = {
        " [ 1 ,\n-0 ] ": [1, 0],
        "null": None,
        "[]": [],
        **dict.fromkeys(malformed, UNREADABLE),
    }
    assert read(spark, expected, "array<int>") == expected


@pytest.mark.parametrize(
    "type_name, readable, unreadable",
    [
        (
            "string",
            {'"a\\u00e9\\n"': "aé\n", '""': "", '"null"': "null"},
            ["5", "true", "{}", "[]", '"a\nb"', '"\\x"'],
        ),
        ("boolean", {"false": False}, ["0", '"true"']),
        ("tinyint", {"-128": -128}, ["128"]),
        (
            "int",
            {"2147483647": 2**31 - 1},
            ["2147483648", "1.0", "1e2", '"1"', "true", '""'],
        ),
        ("bigint", {"-9223372036854775808": -(2**63)}, ["9223372036854775808"]),
        (
            "double",
            {"2": 2.0, "2.5E-4": 0.00025, '"Infinity"': float("inf")},
            ['"2.5"', "true", "[]"],
        ),
        ("decimal(4,2)", {"7.3": Decimal("7.30")}, ["7.305", "100", '"7.30"']),
        ("date", {'"2024-03-01"': dt.date(2024, 3, 1)}, ['"soon"', "5"]),
        ("binary", {'"AQI="': b"\x01\x02"}, ['"!"']),
        (
            "array<string>",
            {'[null,"a"]': [None, "a"]},
            ['"a"', '{"a":"b"}', '["a",1]', '""'],
        ),
        (
            "map<string,int>",
            {'{"b":1,"B":null,"":3}': [("b", 1), ("B", None), ("", 3)]},
            ["[]", '{"a":"1"}'],
        ),
        (
            "map<int,int>",
            {'{"2":1,"-1":2}': [(2, 1), (-1, 2)]},
            ['{"a":1}', '{"1":1,"01":2}'],
        ),
        (
            "struct<a:int>",
            {'{"\\u0061":null}': {"a": None}},
            ['[{"a":1}]', '"{\\"a\\":1}"', "{}", '{"A":1}'],
        ),
    ],
)
def test_values_must_match_declared_type(spark, type_name, readable, unreadable):
    expected = {**readable, **dict.fromkeys(unreadable, UNREADABLE)}
    assert read(spark, expected, type_name) == expected


@pytest.mark.parametrize(
    "members, readable",
    [(MemberPolicy.EXACT, 1), (MemberPolicy.KNOWN, 2), (MemberPolicy.ANY, 3)],
)
def test_member_policies(spark, members, readable):
    texts = [
        '{"b":null,"a":1}',
        '{"a":1}',
        '{"a":1,"c":{"d":[]}}',
        '{"b":2}',
        '{"a":null,"b":2}',
        "null",
    ]
    values = read(
        spark, texts, "struct<a: int not null, b: int>", members=members, nullable=False
    )
    assert list(values.values()) == [{"a": 1, "b": None}] * readable + [UNREADABLE] * (
        len(texts) - readable
    )


def test_payload_decimals_are_numbers_or_unscaled_bytes(spark):
    def encode_decimal(unscaled):
        raw = unscaled.to_bytes(unscaled.bit_length() // 8 + 1, "big", signed=True)
        return f'"{base64.b64encode(raw).decode()}"'

    expected = {
        encode_decimal(unscaled): Decimal(f"{unscaled}E-2")
        for unscaled in (0, -1, 128, -129, 10**38 - 1, 1 - 10**38)
    }
    expected |= {
        "7.3": Decimal("7.30"),
        **dict.fromkeys(
            ['""', '"!"', "true", "7.305", encode_decimal(10**38)], UNREADABLE
        ),
    }
    assert read(spark, expected, "decimal(38,2)", members=MemberPolicy.ANY) == expected


def test_extended_json_requires_single_wrapper_member_and_matching_type_tags(spark):
    invalid = [
        "{}",
        "null",
        '{"$numberInt": "7"}',
        '{"a": null, "b": null}',
        '{"v": 7}',
        '{"v": {"$numberLong": "7"}}',
        '{"v": {"$numberInt": 7}}',
        '{"v": {"$numberInt": "7.5"}}',
        '{"v": {"$numberInt": "2147483648"}}',
        '{"v": {"$numberInt": "7", "more": 1}}',
    ]
    expected = {
        '{"any name":{"$numberInt":"7"}}': 7,
        '{"": null}': None,
        **dict.fromkeys(invalid, UNREADABLE),
    }
    assert read(spark, expected, "int", Dialect.EXTENDED) == expected


def test_dates_are_parsed_in_utc_and_must_be_in_range(spark):
    def encode_date(millis):
        return f'{{"v": {{"$date": {{"$numberLong": "{millis}"}}}}}}'

    expected = {
        encode_date(-1): dt.date(1969, 12, 31),
        encode_date(0): dt.date(1970, 1, 1),
        encode_date(2**63 - 1): UNREADABLE,
    }
    assert read(spark, expected, "date", Dialect.EXTENDED) == expected


@pytest.mark.parametrize("dialect", Dialect)
def test_times_of_day_and_ancient_dates_round_trip(spark, dialect):
    df = declare_times(
        spark.sql(
            "SELECT array(0, 11640000, 11655000, 86399999) AS t, DATE'0050-01-01' AS d"
        ),
        "t",
    )
    serialized_df = df.select(*(to_text(field, dialect) for field in df.schema))
    assert (
        serialized_df.select(
            *(from_text(f.name, f, dialect)["value"] for f in df.schema)
        ).first()
        == df.first()
    )


def test_shell_tokens_are_rewritten_outside_strings_only(spark):
    quoted_key = '"NumberLong(7) \\" 5 \\\\"'
    long_string = '"' + '\\"1, ' * 30_000 + '"'
    expected = {
        f"{{{quoted_key} :[ null,true ,-7]}}": f'{{{quoted_key} :[ null,true ,{{"$numberInt": "-7"}}]}}',
        '{"a": [NumberLong(-7), NumberLong("7")]}': '{"a": [{"$numberLong": "-7"}, {"$numberLong": "7"}]}',
        '{"a": [-0.0, 1E7]}': '{"a": [{"$numberDouble": "-0.0"}, {"$numberDouble": "1E7"}]}',
        '{"a": [NaN,-Infinity]}': '{"a": [{"$numberDouble": "NaN"},{"$numberDouble": "-Infinity"}]}',
        '{"a": NumberDecimal("5E-10")}': '{"a": {"$numberDecimal": "5E-10"}}',
        '{"a": new BinData(0, "")}': '{"a": {"$binary": {"base64": "", "subType": "00"}}}',
        '{"a": ISODate("1969-12-31T23:59:59.999Z")}': '{"a": {"$date": {"$numberLong": "-1"}}}',
        f'{{"a": {long_string}}}': f'{{"a": {long_string}}}',
        **dict.fromkeys(
            [
                None,
                "",
                "[1]",
                '{"a": NumberLong(7',
                '{"a": "b',
                '{"a": 1} 2',
                '{"a": ISODate("2024-13-01T00:00:00.000Z")}',
            ]
        ),
    }
    df = spark.createDataFrame([(text,) for text in expected], "text STRING")
    assert dict(df.select("text", shell_to_extended("text")).collect()) == expected


@pytest.mark.parametrize("dialect", [Dialect.PLAIN, Dialect.RELAXED, Dialect.EXTENDED])
def test_single_character_mutations_are_rejected_or_round_trip(spark, dialect):
    df = spark.sql(
        "SELECT array(named_struct('s', 'a', 'm', map('k', array(1L, NULL)), 'n', map(1, true, 2, NULL)), NULL) AS v"
    )
    field = df.schema["v"]
    original = df.select(to_text(field, dialect)).first()[0]
    mutations = {
        original[:i] + char + original[i + 1 :]
        for i in range(len(original))
        for char in ["", *'[]{}",:1 ']
    }
    mutated_df = spark.createDataFrame(
        [(text,) for text in mutations | {original[:i] for i in range(len(original))}],
        "text STRING",
    )
    parsed_df = mutated_df.withColumn("read", from_text("text", field, dialect)).filter(
        "read IS NOT NULL"
    )
    pairs = (
        parsed_df.selectExpr("text", "read.value AS v")
        .select("text", to_text(field, dialect))
        .collect()
    )

    def parse_and_unwrap(text):
        document = json.loads(text)
        return list(document.values()) if dialect.wrapped else document

    assert 1 < len(pairs) < len(mutations) / 4
    assert [parse_and_unwrap(text) for text, _ in pairs] == [
        parse_and_unwrap(rewritten) for _, rewritten in pairs
    ]
