import datetime as dt

import pytest

from sinkready.plans import dialects
from tests import model
from tests.helpers import assert_rows, load

NUMBERS = "f_int8 f_int16 f_int32 f_int64 f_float32 f_float64 l_float64"


def load_rows_with_times(data_dir, table):
    def millis_to_time(millis):
        return (
            None
            if millis is None
            else (dt.datetime.min + dt.timedelta(milliseconds=millis)).time()
        )

    rows, schema = load(data_dir, table)
    if table == "typed_rows":
        for row in rows:
            row["f_time_ms"] = millis_to_time(row["f_time_ms"])
            row["l_time_ms"] = row["l_time_ms"] and [
                millis_to_time(millis) for millis in row["l_time_ms"]
            ]
    return rows, schema


@pytest.mark.parametrize(
    "job, table, columns, dialect, wrapper",
    [
        (dialects.json_plain, "nested_rows", "detail", "plain", ""),
        (dialects.json_relaxed, "nested_rows", "detail", "relaxed", ""),
        (dialects.json_extended, "nested_rows", "detail bundles", "extended", ""),
        (dialects.json_shell, "nested_rows", "detail bundles", "shell", ""),
        (
            dialects.json_wrapper_name,
            "nested_rows",
            "title grid bundles by_name",
            "relaxed",
            "value",
        ),
        (dialects.plain_null, "nested_rows", "title grid bundles by_slot", "plain", ""),
        (dialects.plain_struct, "nested_rows", "tree", "plain", ""),
        (dialects.plain_array, "nested_rows", "grid bundles", "plain", ""),
        (
            dialects.plain_map,
            "nested_rows",
            "by_name by_slot by_flag by_day",
            "plain",
            "",
        ),
        (dialects.plain_boolean, "typed_rows", "f_bool l_bool", "plain", ""),
        (dialects.plain_number, "typed_rows", NUMBERS, "plain", ""),
        (dialects.plain_string, "typed_rows", "f_string l_string", "plain", ""),
        (dialects.plain_bytes, "typed_rows", "f_bytes l_bytes", "plain", ""),
        (
            dialects.plain_decimal,
            "typed_rows",
            "f_decimal f_wide l_decimal",
            "plain",
            "",
        ),
        (dialects.plain_date, "typed_rows", "f_date l_date", "plain", ""),
        (dialects.plain_time, "typed_rows", "f_time_ms l_time_ms", "plain", ""),
        (
            dialects.plain_timestamp,
            "typed_rows",
            "f_ts f_local_ts f_micros l_ts",
            "plain",
            "",
        ),
    ],
)
def test_serialized_columns_match_reference(
    result_of, data_dir, job, table, columns, dialect, wrapper
):
    rows, schema = load_rows_with_times(data_dir, table)
    names = columns.split()
    expected = [
        {
            **row,
            **{
                n: model.serialize_field(row[n], schema.field(n), dialect, wrapper)
                for n in names
            },
        }
        for row in rows
    ]
    assert_rows(
        result_of(job),
        expected,
        "row_id bigint, " + ", ".join(f"{name} string" for name in names),
    )


@pytest.mark.parametrize(
    "job, columns",
    [
        (dialects.wrapped_numbers, "f_int8 f_int16 f_int64 f_float32 f_wide"),
        (dialects.wrapped_temporals, "f_date f_time_ms f_ts f_local_ts"),
    ],
)
def test_emits_one_row_per_wrapped_mode(result_of, data_dir, job, columns):
    rows, schema = load_rows_with_times(data_dir, "typed_rows")
    names = columns.split()
    expected = [
        {
            **row,
            "mode": mode,
            **{
                n: model.serialize_field(row[n], schema.field(n), mode.lower())
                for n in names
            },
        }
        for row in rows
        for mode in ("RELAXED", "EXTENDED", "SHELL")
    ]
    assert_rows(
        result_of(job),
        expected,
        "row_id bigint, mode string, " + ", ".join(f"{n} string" for n in names),
    )
