"""Check the physical plan properties that the jobs need to scale to large tables."""

import pytest

from sinkready.cli import jobs
from sinkready.plans import reports, stored
from tests.helpers import physical_plan

PROJECTIONS = {
    name: job
    for name, job in jobs().items()
    if name.startswith(("conversions.", "dialects."))
}


@pytest.mark.parametrize("name", PROJECTIONS)
def test_conversion_uses_single_scan_without_shuffle_or_python_workers(
    spark, data_dir, name
):
    plan = physical_plan(PROJECTIONS[name](spark, data_dir))
    assert plan.count("FileScan") == 1
    assert "Exchange" not in plan and "Python" not in plan


@pytest.mark.parametrize(
    "job, parses",
    [
        (stored.extended_recover_records, 1),
        (stored.sink_attr_counts, 3),
        (stored.sink_reconcile, 4 * 3),
    ],
)
def test_stored_json_is_parsed_only_once_per_dialect(spark, data_dir, job, parses):
    assert physical_plan(job(spark, data_dir)).count("from_json(") == parses


def test_reconcile_partially_aggregates_messages_before_single_shuffle(spark, data_dir):
    plan = physical_plan(stored.sink_reconcile(spark, data_dir))
    assert "partial_max_by" in plan
    assert (
        plan.count("Exchange hashpartitioning(entity_id") == plan.count("Exchange") == 2
    )


def test_reconcile_does_not_shuffle_nested_message_values(spark, data_dir):
    lines = physical_plan(stored.sink_reconcile(spark, data_dir)).splitlines()
    (partial_aggregate,) = (line for line in lines if "partial_max_by" in line)
    assert "msg_value" not in partial_aggregate


def test_key_audit_prunes_value_column(spark, data_dir):
    assert "msg_value" not in physical_plan(
        reports.key_text_split_audit(spark, data_dir)
    )
