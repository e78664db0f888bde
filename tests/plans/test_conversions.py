import pyarrow as pa

from sinkready.plans import conversions
from tests import model
from tests.helpers import assert_rows, load
from tests.plans.expected import POSITION, flat_messages

ENVELOPE = f"topic string, {POSITION}, msg_ts timestamp"
HEADERS = "headers array<struct<tag:string,body:string>>"


def test_whole_table(result_of, data_dir):
    rows, schema = load(data_dir, "keyed_records")
    columns = "msg_offset bigint, msg_partition bigint, msg_ts timestamp, topic string"
    columns += ", headers string, msg_key string, msg_value string"
    assert_rows(
        result_of(conversions.whole_table),
        [model.convert(row, schema) for row in rows],
        columns,
    )


def test_included_primitives(result_of, data_dir):
    rows, schema = load(data_dir, "typed_rows")
    expected = [
        model.convert(row, schema, include=("f_bool", "f_int64", "f_string"))
        for row in rows
    ]
    columns = "row_id bigint, f_bool string, f_int32 int, f_int64 string, f_string string, f_date date, l_bool string"
    assert_rows(result_of(conversions.with_included_primitives), expected, columns)


def test_excluded_fields(result_of, data_dir):
    expected = flat_messages(
        data_dir,
        "entity_records",
        "relaxed",
        include=["id"],
        exclude=["flags", "holder"],
    )
    columns = f"{POSITION}, id string, title string, sub_elements string, flags array<boolean>, attrs string"
    columns += ", holder struct<name:string,age:tinyint>"
    assert_rows(result_of(conversions.with_excluded_fields), expected, columns)


def test_value_in_place(result_of, data_dir):
    rows, schema = load(data_dir, "keyed_records")
    for row in rows:
        row["key_site"] = row["msg_key"] and row["msg_key"]["site"]
        row["msg_value"] = row["msg_value"] and model.convert(
            row["msg_value"], schema.field("msg_value").type
        )
    columns = f"{ENVELOPE}, {HEADERS}, key_site struct<zone:string,rack:int>"
    columns += (
        ", msg_value struct<note:string,seq:bigint,counters:string,firmware:string>"
    )
    assert_rows(result_of(conversions.value_in_place), rows, columns)


def test_key_in_place(result_of, data_dir):
    rows, schema = load(data_dir, "keyed_records")
    for row in rows:
        row["msg_key"] = row["msg_key"] and model.convert(
            row["msg_key"], schema.field("msg_key").type, "plain"
        )
    columns = (
        f"{ENVELOPE}, {HEADERS}, msg_key struct<device:string,site:string,tags:string>"
    )
    columns += ", msg_value struct<note:string,seq:bigint,counters:array<bigint>,"
    columns += "firmware:struct<major:int,build:string>>"
    assert_rows(result_of(conversions.key_in_place), rows, columns)


def test_preserves_tombstones(result_of, data_dir):
    messages = flat_messages(data_dir, "keyed_records", "plain")
    expected = [
        {**m, "key_null": m["msg_key"] is None, "value_null": m["tombstone"]}
        for m in messages
    ]
    columns = f"topic string, {POSITION}, key_null boolean, value_null boolean, site string, firmware string"
    assert_rows(result_of(conversions.tombstones_kept), expected, columns)


def test_preserves_schemaless_messages(result_of, data_dir):
    expected = [
        row for row in load(data_dir, "raw_messages")[0] if row["schema_id"] is None
    ]
    assert_rows(
        result_of(conversions.schemaless_kept),
        expected,
        f"{ENVELOPE}, msg_key string, payload string",
    )


def test_second_pass(result_of, data_dir):
    rows, schema = load(data_dir, "nested_rows")
    expected = [model.convert(row, schema, "plain") for row in rows]
    for row in expected:
        row["by_name"] = model.serialize_field(
            row["by_name"], pa.field("by_name", pa.string()), "relaxed"
        )
    columns = "row_id bigint, title string, grid string, by_name string"
    assert_rows(result_of(conversions.second_pass), expected, columns)
