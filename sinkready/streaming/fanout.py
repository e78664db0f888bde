"""Stream raw topics into one flat table per topic, with schema evolution driven by the registry."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from sinkready import storage
from sinkready.functions.sql import identifier
from sinkready.operators.flat_tables import (
    DEAD_LETTERS,
    PASSED_ON,
    TABLES,
    converted_columns,
    split_into_tables,
    table_name,
)
from sinkready.settings import DEFAULTS, Settings
from sinkready.sinks.tables import AppendTable
from sinkready.sources.payloads import Decoder, decode_json
from sinkready.sources.registry import MessageSchema
from sinkready.streaming.control import UNTIL_CAUGHT_UP, Trigger, for_each_batch

SchemaLookup = Callable[[DataFrame], Mapping[str, Sequence[MessageSchema]]]


class TopicTables:
    """Manages one flat table per topic under ``output``, plus the pass-through and dead-letter tables."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        settings: Settings = DEFAULTS,
        decode: Decoder = decode_json,
    ):
        self.spark = spark
        self.output = output
        self.settings = settings
        self.decode = decode

    def start(
        self,
        messages: DataFrame,
        lookup: SchemaLookup,
        trigger: Trigger = UNTIL_CAUGHT_UP,
    ) -> StreamingQuery:
        """Start the streaming query. ``lookup`` returns a batch's schemas by topic, like ``Registry.used_by``.

        It is called for every micro-batch, so new schema versions add their columns without
        restarting the query or rewriting existing rows.
        """
        return for_each_batch(
            messages,
            lambda batch_df, batch_id: self.append(
                batch_df, batch_id, lookup(batch_df)
            ),
            self.output,
            trigger,
        )

    def append(
        self,
        messages: DataFrame,
        batch_id: int,
        schemas: Mapping[str, Sequence[MessageSchema]],
    ) -> None:
        """Append a micro-batch idempotently. A retry writes only to outputs that are missing the batch."""
        with split_into_tables(
            messages, "topic", schemas, self.settings, self.decode
        ) as outputs:
            writes = [
                partial(self._table(name).append, df, batch_id)
                for name, df in outputs.items()
            ]
            storage.run_concurrent_writes(self.spark, writes)

    def table(self, topic: str) -> DataFrame:
        return self._table(table_name(topic)).read()

    def passed(self) -> DataFrame:
        return self._table(PASSED_ON).read()

    def dead_letters(self) -> DataFrame:
        return self._table(DEAD_LETTERS).read()

    def volumes(self) -> DataFrame:
        """Return the row count and the count and byte size of converted texts per topic and ``destination``."""
        names = storage.list_folder(self.spark, f"{self.output}/{TABLES}")
        outputs = [("table", self._table(f"{TABLES}/{name}").read()) for name in names]
        outputs += [("passed", self.passed()), ("dead", self.dead_letters())]
        metrics_df = reduce(
            DataFrame.union,
            (_select_text_metrics(df, destination) for destination, df in outputs),
        )
        return metrics_df.groupBy("topic", "destination").agg(
            count("*").alias("row_count"),
            F.sum("texts").alias("texts"),
            F.sum("text_bytes").alias("text_bytes"),
        )

    def _table(self, name: str) -> AppendTable:
        return AppendTable(self.spark, f"{self.output}/{name}")


def _select_text_metrics(df: DataFrame, destination: str) -> DataFrame:
    text_columns = [identifier(column) for column in converted_columns(df)]
    return df.selectExpr(
        "topic",
        f"'{destination}' AS destination",
        " + ".join(["0L", *(f"int({column} IS NOT NULL)" for column in text_columns)])
        + " AS texts",
        " + ".join(
            ["0L", *(f"ifnull(octet_length({column}), 0)" for column in text_columns)]
        )
        + " AS text_bytes",
    )
