import base64
import datetime as dt
import re
from decimal import Decimal

import pyarrow as pa

from sinkready.plans import stored
from tests import model
from tests.helpers import assert_rows, group_by_key, load, build_timelines
from tests.model import NOT_JSON
from tests.plans.expected import ENTITY_FIELDS, ENTITY_TEXTS, count_json_paths

TAG_DECODERS = {
    "$numberInt": int,
    "$numberLong": int,
    "$numberDouble": float,
    "$numberDecimal": Decimal,
    "$binary": lambda body: base64.b64decode(body["base64"]),
    "$date": lambda body: model.EPOCH
    + dt.timedelta(milliseconds=int(body["$numberLong"])),
}


def unwrapped(text):
    document = model.strict_json(text)
    return (
        next(iter(document.values()))
        if isinstance(document, dict) and len(document) == 1
        else NOT_JSON
    )


def decode_extended_json(value, arrow_type):
    if isinstance(value, list):
        return [decode_extended_json(item, arrow_type.value_type) for item in value]
    if not isinstance(value, dict) or pa.types.is_map(arrow_type):
        return value
    if pa.types.is_struct(arrow_type):
        return {
            field.name: decode_extended_json(value[field.name], field.type)
            for field in arrow_type
        }
    ((tag, body),) = value.items()
    return (
        TAG_DECODERS[tag](body).date()
        if pa.types.is_date(arrow_type)
        else TAG_DECODERS[tag](body)
    )


def load_decoded_sink(data_dir):
    """Return the sink rows with their JSON columns decoded, along with the record's Arrow type."""
    record_type = load(data_dir, "entity_records")[1].field("msg_value").type
    rows = load(data_dir, "sink_entities")[0]
    for row in rows:
        parse = model.strict_json if row["text_form"] == "plain" else unwrapped
        row.update(
            {
                name: decode_extended_json(
                    parse(row[name]), record_type.field(name).type
                )
                for name in ENTITY_TEXTS
            }
        )
    return rows, record_type


def load_archived_texts(data_dir, dialect):
    return [
        row
        for row in load(data_dir, "archived_texts")[0]
        if row["text_form"] == dialect
    ]


def test_extended_recover_records(result_of, data_dir):
    detail_type = load(data_dir, "nested_rows")[1].field("detail").type
    expected = []
    for row in load_archived_texts(data_dir, "extended"):
        if row["field_name"] == "detail":
            value = decode_extended_json(unwrapped(row["stored_text"]), detail_type)
            outcome = (
                "unreadable"
                if value is NOT_JSON
                else "empty" if value is None else "recovered"
            )
            expected.append(
                {
                    **row,
                    "outcome": outcome,
                    **(
                        value
                        if outcome == "recovered"
                        else dict.fromkeys(detail_type.names)
                    ),
                }
            )
    columns = "text_id bigint, outcome string, ok boolean, qty int, serial bigint, ratio double, price decimal(12,2)"
    columns += ", note string, digest binary, due date, seen timestamp"
    assert_rows(result_of(stored.extended_recover_records), expected, columns)


def test_extended_recover_schema(result_of, data_dir):
    documents = [
        (row["field_name"], unwrapped(row["stored_text"]))
        for row in load_archived_texts(data_dir, "extended")
    ]
    names = ("field_name", "path", "kind", "occurrences", "texts")
    expected = [
        dict(zip(names, row))
        for row in count_json_paths(
            [d for d in documents if d[1] is not NOT_JSON], TAG_DECODERS
        )
    ]
    columns = (
        "field_name string, path string, kind string, occurrences bigint, texts bigint"
    )
    assert_rows(result_of(stored.extended_recover_schema), expected, columns)


def test_archived_shell_to_extended(result_of, data_dir):
    def rewrite_token(match):
        token = match[0]
        argument = (match[2] or "").strip('"')
        if token.startswith('"'):
            return token
        if match[1] == "new BinData":
            return f'{{"$binary": {{"base64": {match[2].removeprefix("0, ")}, "subType": "00"}}}}'
        if match[1] == "ISODate":
            return model.format_temporal(
                dt.datetime.fromisoformat(argument.removesuffix("Z")), "extended"
            )
        if match[1]:
            return f'{{"$number{match[1].removeprefix("Number")}": "{argument}"}}'
        return f'{{"$number{"Int" if token.lstrip("-").isdigit() else "Double"}": "{token}"}}'

    token_pattern = r'"(?:[^"\\]|\\.)*"|(NumberLong|NumberDecimal|ISODate|new BinData)\((.*?)\)|NaN|-?Infinity|-?\d[\d.E-]*'
    rows = load_archived_texts(data_dir, "shell")
    for row in rows:
        text = re.sub(token_pattern, rewrite_token, row["stored_text"] or "")
        row["extended_text"] = (
            text if isinstance(model.strict_json(text), dict) else None
        )
    assert_rows(
        result_of(stored.archived_shell_to_extended),
        rows,
        "text_id bigint, extended_text string",
    )


def test_sink_dialect_migration(result_of, data_dir):
    rows, record_type = load_decoded_sink(data_dir)
    for row in rows:
        row["unreadable"] = sum(row[name] is NOT_JSON for name in ENTITY_TEXTS)
        for name in ENTITY_TEXTS:
            row[name] = (
                None
                if row[name] is NOT_JSON
                else model.serialize_field(row[name], record_type.field(name), "plain")
            )
    assert_rows(
        result_of(stored.sink_dialect_migration),
        rows,
        f"entity_id bigint, {ENTITY_FIELDS}, unreadable int",
    )


def test_sink_child_rows(result_of, data_dir):
    expected = [
        {
            **row,
            "element_no": position,
            "is_null": not e,
            "element_id": e and e["id"],
            "element_value": e and e["value"],
        }
        for row in load_decoded_sink(data_dir)[0]
        if isinstance(row["sub_elements"], list)
        for position, e in enumerate(row["sub_elements"], start=1)
    ]
    columns = "entity_id bigint, element_no int, is_null boolean, element_id string, element_value int"
    assert_rows(result_of(stored.sink_child_rows), expected, columns)


def test_sink_attr_counts(result_of, data_dir):
    entries = [
        entry
        for row in load_decoded_sink(data_dir)[0]
        if isinstance(row["attrs"], dict)
        for entry in row["attrs"].items()
    ]
    expected = []
    for key, group in group_by_key(entries, lambda entry: entry[0]).items():
        values = [value for _, value in group]
        counts = {
            "entities": len(values),
            "null_values": values.count(None),
            "distinct_values": len(set(values) - {None}),
        }
        expected.append({"attr_key": key, **counts})
    columns = (
        "attr_key string, entities bigint, null_values bigint, distinct_values bigint"
    )
    assert_rows(result_of(stored.sink_attr_counts), expected, columns)


def test_sink_reconcile(result_of, data_dir):
    sink = {row["entity_id"]: row for row in load_decoded_sink(data_dir)[0]}
    statuses = dict.fromkeys(sink, ("sink_only", None))
    for entity_id, (*_, latest) in build_timelines(
        load(data_dir, "entity_records")[0]
    ).items():
        value, row = latest["msg_value"], sink.get(entity_id)
        if value is None or row is None:
            statuses[entity_id] = (
                "missing" if value else "undeleted" if row else "deleted",
                None,
            )
            continue
        value["attrs"] = None if value["attrs"] is None else dict(value["attrs"])
        mismatched_fields = ",".join(name for name in value if value[name] != row[name])
        statuses[entity_id] = (
            ("differs", mismatched_fields) if mismatched_fields else ("equal", None)
        )
    expected = [
        {"entity_id": entity_id, "verdict": status, "differing": fields}
        for entity_id, (status, fields) in statuses.items()
    ]
    assert_rows(
        result_of(stored.sink_reconcile),
        expected,
        "entity_id bigint, verdict string, differing string",
    )
