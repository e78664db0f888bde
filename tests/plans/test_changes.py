from itertools import groupby

import pytest

from sinkready.plans import changes
from tests import model
from tests.helpers import assert_rows, load, build_timelines
from tests.plans.expected import ENTITY_FIELDS, ENTITY_TEXTS, POSITION, flat_messages


def entity_timelines(data_dir, dialect="plain"):
    return build_timelines(flat_messages(data_dir, "entity_records", dialect))


def test_sink_upsert_load(result_of, data_dir):
    expected = [
        history[-1]
        for history in entity_timelines(data_dir, "relaxed").values()
        if not history[-1]["tombstone"]
    ]
    columns = f"entity_id bigint, {POSITION}, msg_ts timestamp, {ENTITY_FIELDS}"
    assert_rows(result_of(changes.sink_upsert_load), expected, columns)


@pytest.mark.parametrize(
    "job, arrange",
    [(changes.topic_key_upsert, list), (changes.canonical_key_upsert, sorted)],
)
def test_upsert_by_converted_key(result_of, data_dir, job, arrange):
    tags_field = load(data_dir, "keyed_records")[1].field("msg_key").type.field("tags")
    messages = [
        message
        for message in flat_messages(data_dir, "keyed_records", "relaxed")
        if message["msg_key"]
    ]
    for message in messages:
        entries = message["msg_key"]["tags"]
        message["tags"] = model.serialize_field(
            entries and arrange(entries), tags_field, "relaxed"
        )
    history_by_key = build_timelines(
        messages, lambda m: (m["topic"], m["device"], m["site"], m["tags"])
    )
    expected = [
        history[-1]
        for history in history_by_key.values()
        if not history[-1]["tombstone"]
    ]
    columns = f"topic string, device string, site string, tags string, {POSITION}, note string, seq bigint"
    assert_rows(result_of(job), expected, columns)


def test_sink_merge_changes(result_of, data_dir):
    sink = {
        row["entity_id"]: {**row, "origin": "kept"}
        for row in load(data_dir, "sink_entities")[0]
    }
    for entity_id, (*_, latest) in entity_timelines(data_dir).items():
        origin = "updated" if sink.pop(entity_id, None) else "inserted"
        if not latest["tombstone"]:
            sink[entity_id] = {
                **latest,
                "text_form": "plain",
                "wrapper_name": None,
                "origin": origin,
            }
    columns = f"entity_id bigint, {ENTITY_FIELDS}, text_form string, wrapper_name string, origin string"
    assert_rows(result_of(changes.sink_merge_changes), sink.values(), columns)


def test_changed_fields_feed(result_of, data_dir):
    expected = []
    for history in entity_timelines(data_dir).values():
        for previous, message in zip([{"tombstone": True}, *history], history):
            if previous["tombstone"] != message["tombstone"]:
                expected.append(
                    {
                        **message,
                        "change": "delete" if message["tombstone"] else "insert",
                        "changed": None,
                    }
                )
            elif not message["tombstone"]:
                changed = ",".join(
                    name
                    for name in ("id", "title", *ENTITY_TEXTS)
                    if previous[name] != message[name]
                )
                expected += (
                    [{**message, "change": "update", "changed": changed}]
                    if changed
                    else []
                )
    columns = f"{POSITION}, entity_id bigint, change string, changed string"
    assert_rows(result_of(changes.changed_fields_feed), expected, columns)


def test_sink_history_load(result_of, data_dir):
    expected = []
    for history in entity_timelines(data_dir).values():
        runs = [
            list(run)
            for _, run in groupby(
                history, lambda m: (m["title"], m["attrs"], m["holder"])
            )
        ]
        versions = [
            (run, next_run)
            for run, next_run in zip(runs, [*runs[1:], None])
            if not run[0]["tombstone"]
        ]
        for version_no, (run, next_run) in enumerate(versions, start=1):
            offsets = {
                "from_offset": run[0]["msg_offset"],
                "to_offset": next_run and next_run[0]["msg_offset"],
            }
            deleted = bool(next_run and next_run[0]["tombstone"])
            expected.append(
                {
                    **run[0],
                    **offsets,
                    "version_no": version_no,
                    "messages": len(run),
                    "deleted": deleted,
                }
            )
    columns = "entity_id bigint, version_no bigint, from_offset bigint, to_offset bigint, messages bigint"
    columns += ", deleted boolean, title string, attrs string, holder string"
    assert_rows(result_of(changes.sink_history_load), expected, columns)
