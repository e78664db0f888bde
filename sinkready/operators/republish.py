"""Republish raw topics as messages with flat record payloads, using one of three error policies."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnull,
    lit,
    max_by,
    min_by,
    when,
)

from sinkready import storage
from sinkready.bounds import broadcast_if_small, metadata_frame
from sinkready.messages import deduplicate_messages
from sinkready.operators.offsets import filter_pending_messages
from sinkready.operators.routing import FAILED, convert_payloads
from sinkready.settings import DEFAULTS, Settings
from sinkready.sinks.files import write_table
from sinkready.sinks.tables import AppendTable, VersionedTable
from sinkready.sources.avro_schema import with_string_fields
from sinkready.sources.registry import MessageSchema, Registry, get_distinct_schemas

_PARTITION_COLUMNS = ["topic", "msg_partition"]


def republish(
    messages: DataFrame,
    schemas: Sequence[MessageSchema],
    output: str,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Convert valid messages, quarantine failures and return all stored messages.

    All messages are stored in a single partitioned write, so none can be lost or duplicated::

        <output>/messages/quarantined=false/topic=<topic>/destination=<converted|passed>
        <output>/messages/quarantined=true/topic=<topic>/destination=dead

    A dead letter's ``outcome`` is its failure reason. ``<output>/schemas`` has the flat records' Avro schemas.
    """
    spark = messages.sparkSession
    routed = convert_payloads(messages, schemas, settings).withColumn(
        "quarantined", col("outcome").isin(*FAILED)
    )
    writes = [
        partial(
            write_table,
            routed,
            f"{output}/messages",
            partition_by=["quarantined", "topic", "destination"],
        ),
        partial(
            write_table,
            build_flat_schema_registry(spark, schemas, settings),
            f"{output}/schemas",
        ),
    ]
    return storage.run_concurrent_writes(spark, writes)[0]


def build_flat_schema_registry(
    spark: SparkSession, schemas: Sequence[MessageSchema], settings: Settings
) -> DataFrame:
    """Build a schema registry table for the converted messages, keeping the original schema IDs."""

    def build_flat_schema_text(schema: MessageSchema) -> str:
        return with_string_fields(
            schema.text,
            [field.name for field in schema.record if settings.converts(field)],
        )

    rows = [
        (s.schema_id, s.topic, s.version_no, build_flat_schema_text(s))
        for s in schemas
        if s.record is not None
    ]
    return metadata_frame(
        spark,
        rows,
        "schema_id BIGINT, topic STRING, version_no INT, schema_text STRING",
    )


def load_until_failure(
    messages: DataFrame, registry: Registry, output: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load each partition into ``<output>/messages``, stopping at its first failing message.

    The result, stored in ``<output>/progress``, has one row per partition: ``halt_offset`` and its
    ``cause``, the ``loaded`` and ``waiting`` message counts, ``last_loaded``, and ``next_offset``.
    A later run with the same ``output`` resumes from ``next_offset``, for example after a missing
    schema is registered. Progress is derived from the stored messages, so if a run fails between
    the two writes, the next run completes it without writing duplicates.
    """
    spark = messages.sparkSession
    table = AppendTable(spark, f"{output}/messages")
    progress = VersionedTable(spark, f"{output}/progress")
    batch_id = progress.version()
    if batch_id:
        messages = filter_pending_messages(messages, progress.read())
    schemas = get_distinct_schemas(registry.used_by(messages))
    offset = col("msg_offset")
    failed_offset = when(col("outcome").isin(*FAILED), col("msg_offset"))
    with storage.staged(
        convert_payloads(deduplicate_messages(messages), schemas, settings)
    ) as converted:
        halt_offsets = converted.groupBy(_PARTITION_COLUMNS).agg(
            F.min(failed_offset).alias("halt_offset")
        )
        with_halt_offsets = converted.join(
            broadcast_if_small(halt_offsets), _PARTITION_COLUMNS
        )
        table.append(
            with_halt_offsets.filter(
                "halt_offset IS NULL OR msg_offset < halt_offset"
            ).select(*converted.columns),
            batch_id,
        )

        last_loaded_offsets = (
            table.read(batch_id)
            .groupBy(_PARTITION_COLUMNS)
            .agg(F.max(offset).alias("last_loaded"))
        )
        is_pending = isnull("last_loaded") | (offset > col("last_loaded"))
        batch_progress = (
            converted.join(
                broadcast_if_small(last_loaded_offsets), _PARTITION_COLUMNS, "left"
            )
            .groupBy(*_PARTITION_COLUMNS, "last_loaded")
            .agg(
                F.min(failed_offset).alias("halt_offset"),
                min_by("outcome", failed_offset).alias("cause"),
                count_if(~is_pending).alias("loaded"),
                count_if(is_pending).alias("waiting"),
                coalesce(F.min(when(is_pending, offset)), F.max(offset) + 1).alias(
                    "next_offset"
                ),
            )
        )
        progress.replace(
            _merge_progress(progress.read(), batch_progress)
            if batch_id
            else batch_progress
        )
    return progress.read()


def _merge_progress(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Return each partition's latest progress, with the ``loaded`` count summed over both runs."""
    combined = previous.withColumn("run", lit(0)).unionByName(
        current.withColumn("run", lit(1))
    )
    latest = (
        max_by(name, "run").alias(name)
        for name in ("halt_offset", "cause", "waiting", "next_offset")
    )
    return combined.groupBy(_PARTITION_COLUMNS).agg(
        F.max("last_loaded").alias("last_loaded"),
        F.sum("loaded").alias("loaded"),
        *latest,
    )


class RetryingLoad:
    """A load whose dead letters can be replayed as new schemas are registered.

    Each run stores the messages it processed, with their ``outcome`` and its ``run_no``, in one
    atomic write. Dead letters are read from the latest run only, so a failed replay changes nothing
    and a repeated replay never reprocesses a converted message.
    """

    def __init__(self, spark: SparkSession, output: str, settings: Settings = DEFAULTS):
        self.runs = AppendTable(spark, f"{output}/messages")
        self.settings = settings

    def load(self, messages: DataFrame, registry: Registry) -> None:
        """Run the initial load on the deduplicated messages. This is a no-op once that load has completed."""
        if self.runs.last_batch() is None:
            self._run(
                deduplicate_messages(messages),
                get_distinct_schemas(registry.used_by(messages)),
                1,
            )

    def replay(self, registry: Registry) -> None:
        """Reprocess only the stored dead letters in a new run."""
        dead_letters = self.dead_letters().drop("outcome", "destination", "run_no")
        self._run(
            dead_letters,
            get_distinct_schemas(registry.used_by(dead_letters)),
            self.runs.last_batch() + 1,
        )

    def dead_letters(self) -> DataFrame:
        """Return the messages that still fail, with their payloads and latest failure reason in ``outcome``."""
        return self.runs.read(self.runs.last_batch()).filter(
            col("destination") == "dead"
        )

    def messages(self) -> DataFrame:
        """Return one row per message with its latest state."""
        return self.runs.read().filter(
            (col("destination") != "dead") | (col("run_no") == self.runs.last_batch())
        )

    def _run(
        self, messages: DataFrame, schemas: Sequence[MessageSchema], run_no: int
    ) -> None:
        routed = convert_payloads(messages, schemas, self.settings).withColumn(
            "run_no", lit(run_no)
        )
        # Cluster dead letters within each file so that a replay can skip the pages of all other messages.
        self.runs.append(routed.sortWithinPartitions("destination"), run_no)
