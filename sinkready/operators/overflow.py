"""Load strings into a sink with limited column widths, using an overflow table to avoid truncation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    inline,
    isnotnull,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    struct,
    when,
)

from sinkready.functions.sql import identifier
from sinkready.messages import deduplicate_messages, message_id_columns
from sinkready.operators.flatten import flatten_value
from sinkready.settings import DEFAULTS, Settings
from sinkready.sinks.files import write_tables
from sinkready.storage import staged


def load_with_overflow(
    messages: DataFrame, output: str, width: int, settings: Settings = DEFAULTS
) -> dict[str, DataFrame]:
    """Write messages with a non-null value to the ``main`` and ``overflow`` tables, and return both."""
    text_columns = [
        field.name
        for field in messages.schema["msg_value"].dataType
        if settings.converts(field)
    ]
    with staged(
        flatten_value(
            deduplicate_messages(messages.filter(isnotnull("msg_value"))), settings
        )
    ) as rows:
        main = nullify_oversize_texts(rows, text_columns, width)
        overflow = split_oversize_texts(
            rows, message_id_columns(rows), text_columns, width
        )
        return write_tables({"main": main, "overflow": overflow}, output)


def nullify_oversize_texts(
    rows: DataFrame, text_columns: Sequence[str], width: int
) -> DataFrame:
    """Replace strings longer than ``width`` code points with NULL.

    A converted string is never NULL otherwise, so NULL indicates that the value is in the overflow table.
    """
    columns = {name: col(identifier(name)) for name in text_columns}
    return rows.withColumns(
        {
            name: when(length(column) <= width, column)
            for name, column in columns.items()
        }
    )


def split_oversize_texts(
    rows: DataFrame, key_columns: Sequence[str], text_columns: Sequence[str], width: int
) -> DataFrame:
    """Split oversize strings into chunks of up to ``width`` code points, to be reassembled in ``piece_no`` order."""
    if width < 1:
        raise ValueError("the width must be at least 1")
    field_structs = (
        struct(lit(name).alias("field_name"), col(identifier(name)).alias("text"))
        for name in text_columns
    )
    # A single regex scan is linear in the string length; one substring call per chunk would be quadratic.
    chunks = regexp_extract_all("text", lit(f"(?s).{{1,{width}}}"), 0)
    return (
        rows.select(*key_columns, inline(array(*field_structs)))
        .filter(length("text") > width)
        .select(
            *key_columns, "field_name", posexplode(chunks).alias("piece_no", "piece")
        )
        .withColumn("piece_no", col("piece_no") + 1)
    )
