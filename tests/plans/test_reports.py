import math
from collections import Counter

import numpy as np
import pytest

from sinkready.plans import reports
from tests import model
from tests.helpers import assert_rows, distinct, group_by_key, load, collect_dicts
from tests.plans.expected import ENTITY_TEXTS, flat_messages, text_bytes


def entities(data_dir, dialect):
    return [
        message
        for message in flat_messages(data_dir, "entity_records", dialect)
        if not message["tombstone"]
    ]


def test_dialect_size_profile(result_of, data_dir):
    expected = []
    for dialect in ("plain", "relaxed", "extended"):
        rows = entities(data_dir, dialect)
        for name in ENTITY_TEXTS:
            sizes = [len(row[name].encode()) for row in rows]
            metrics = {
                "total_bytes": sum(sizes),
                "max_bytes": max(sizes),
                "max_chars": max(len(row[name]) for row in rows),
            }
            expected.append(
                {"field_name": name, "dialect": dialect, "texts": len(rows), **metrics}
            )
    columns = "field_name string, dialect string, texts bigint, total_bytes bigint, max_bytes bigint, max_chars bigint"
    assert_rows(result_of(reports.dialect_size_profile), expected, columns)


def test_text_size_quantiles(result_of, data_dir):
    rows = entities(data_dir, "relaxed")
    expected = []
    for name in ENTITY_TEXTS:
        sizes = sorted(len(row[name].encode()) for row in rows)
        quantiles = {
            f"p{percent}": sizes[math.ceil(len(sizes) * percent / 100) - 1]
            for percent in (50, 90, 99)
        }
        expected.append({"field_name": name, "texts": len(sizes), **quantiles})
    columns = "field_name string, texts bigint, p50 bigint, p90 bigint, p99 bigint"
    assert_rows(result_of(reports.text_size_quantiles), expected, columns)


def test_distinct_texts_estimate(result_of, data_dir):
    rows_by_day = group_by_key(
        entities(data_dir, "plain"), lambda row: row["msg_ts"] and row["msg_ts"].date()
    )
    estimates = result_of(reports.distinct_texts_estimate)
    assert [type_name for _, type_name in estimates.dtypes] == [
        "date",
        "string",
        "bigint",
        "bigint",
    ]
    assert {
        (r["msg_day"], r["field_name"]): (r["texts"], r["distinct_texts"])
        for r in collect_dicts(estimates)
    } == {
        (day, name): (
            len(rows),
            pytest.approx(len({row[name] for row in rows}), rel=0.03, abs=1),
        )
        for day, rows in rows_by_day.items()
        for name in ENTITY_TEXTS
    }


def test_text_size_model(result_of, data_dir):
    rows = entities(data_dir, "relaxed")
    features = np.array(
        [
            [1, *(len(row["msg_value"][name] or ()) for name in ENTITY_TEXTS[:3])]
            for row in rows
        ]
    )
    coefficients, (squared_error,), _, _ = np.linalg.lstsq(
        features, [text_bytes(row) for row in rows]
    )
    (fit,) = collect_dicts(result_of(reports.text_size_model))
    assert list(fit) == [
        "row_count",
        "intercept",
        "per_element",
        "per_flag",
        "per_attr",
        "rmse",
    ]
    assert list(fit.values()) == pytest.approx(
        [len(rows), *coefficients, math.sqrt(squared_error / len(rows))], rel=1e-9
    )


def test_lossy_value_audit(result_of, data_dir):
    checks = {
        "unsafe_integer": (["f_int64"], lambda value: abs(value) >= 2**53),
        "non_finite": (
            ["f_float32", "f_float64", "l_float64"],
            lambda value: not math.isfinite(value),
        ),
        "sub_millisecond": (
            ["f_ts", "f_local_ts", "l_ts"],
            lambda value: value.microsecond % 1000 != 0,
        ),
        "wide_decimal": (
            ["f_wide"],
            lambda value: len("".join(map(str, value.as_tuple().digits)).strip("0"))
            > 34,
        ),
    }
    expected = []
    for row in load(data_dir, "typed_rows")[0]:
        for risk, (names, is_lossy) in checks.items():
            for name in names:
                values = row[name] if isinstance(row[name], list) else [row[name]]
                if lossy_count := sum(
                    is_lossy(value) for value in values if value is not None
                ):
                    expected.append(
                        {**row, "column_name": name, "risk": risk, "hits": lossy_count}
                    )
    columns = "row_id bigint, column_name string, risk string, hits int"
    assert_rows(result_of(reports.lossy_value_audit), expected, columns)


def test_round_trip_audit_flags_only_sub_millisecond_timestamps(result_of, data_dir):
    rows, schema = load(data_dir, "nested_rows")
    timestamps = [
        row["detail"]["seen"] for row in rows if row["detail"] and row["detail"]["seen"]
    ]
    altered = {
        "detail": sum(timestamp.microsecond % 1000 != 0 for timestamp in timestamps)
    }
    expected = [
        {"column_name": name, "texts": len(rows), "altered": altered.get(name, 0)}
        for name in schema.names[2:]
    ]
    assert_rows(
        result_of(reports.round_trip_audit),
        expected,
        "column_name string, texts bigint, altered bigint",
    )


def test_key_text_split_audit(result_of, data_dir):
    tags_field = load(data_dir, "keyed_records")[1].field("msg_key").type.field("tags")

    def canonicalize_tags(message):
        entries = message["msg_key"]["tags"]
        return model.serialize_field(entries and sorted(entries), tags_field, "plain")

    messages = [
        m
        for m in distinct(flat_messages(data_dir, "keyed_records", "plain"))
        if m["msg_key"]
    ]
    expected = [
        {
            **group[0],
            "tags": key[-1],
            "spellings": variant_count,
            "messages": len(group),
        }
        for key, group in group_by_key(
            messages,
            lambda m: (m["topic"], m["device"], m["site"], canonicalize_tags(m)),
        ).items()
        if (variant_count := len({message["tags"] for message in group})) > 1
    ]
    columns = "topic string, device string, site string, tags string, spellings bigint, messages bigint"
    assert_rows(result_of(reports.key_text_split_audit), expected, columns)


def test_frequent_key_texts(result_of, data_dir):
    key_columns = ("device", "site", "tags")
    write_counts = Counter(
        tuple(m[n] for n in key_columns)
        for m in flat_messages(data_dir, "keyed_records", "plain")
        if m["msg_key"]
    )
    expected = [
        {**dict(zip(key_columns, key)), "writes": count}
        for key, count in write_counts.items()
        if count * 100 >= write_counts.total()
    ]
    columns = "device string, site string, tags string, writes bigint"
    assert_rows(result_of(reports.frequent_key_texts), expected, columns)
