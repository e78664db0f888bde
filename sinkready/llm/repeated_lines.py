"""Corpus-wide deduplication of repeated blocks of lines, such as menus, footers and licences."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    array_size,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    flatten,
    get,
    lit,
    sequence,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from sinkready.llm.frames import WORD_PATTERN, deduplicate_by_key, join_results


def remove_repeated_lines(docs: DataFrame, window_lines: int = 3) -> DataFrame:
    """Remove every window of ``window_lines`` consecutive lines that duplicates an earlier window.

    Windows are ordered by document id, then line number, and the first occurrence of each is not
    a duplicate. Lines are split on ``\\n`` and compared exactly, using a 128-bit hash per window.
    Duplicates are detected in the original input, not in the text left after removal.

    Replaces ``text`` and adds ``n_lines``, ``n_removed_lines`` and ``removed_spans``, the merged
    removed ranges as zero-based (start, stop) line numbers. Null text stays null and has no lines.
    Texts shorter than a window are unchanged, and windows with no words are ignored. A text becomes
    empty if all its lines are removed. Null and duplicate ids are handled by ``deduplicate_by_key``.
    """
    docs = deduplicate_by_key(docs)
    windows = _hash_line_windows(docs, window_lines)
    # Pack (doc_id, line) into one number so that min() stays a hash aggregate with a map-side combine.
    position = col("doc_id").cast("decimal(19,0)") * 2**32 + col("line")
    first_seen = (
        windows.groupBy("high", "low")
        .agg(F.min(position).alias("first"), count("*").alias("n"))
        .filter("n > 1")
    )
    duplicates = windows.join(first_seen, ["high", "low"]).filter(
        position > col("first")
    )
    starts = duplicates.groupBy("doc_id").agg(
        array_sort(collect_list("line")).alias("starts")
    )
    spans = starts.select(
        "doc_id", _merge_windows(col("starts"), window_lines).alias("removed_spans")
    )

    removed_spans = col("removed_spans")
    lines = split("text", "\n")
    n_removed = aggregate(
        removed_spans, lit(0), lambda total, span: total + span["stop"] - span["start"]
    )
    return join_results(docs, spans).withColumns(
        {
            "text": when(removed_spans.isNull(), col("text")).otherwise(
                _remove_spans(lines, removed_spans)
            ),
            "n_lines": coalesce(array_size(lines), lit(0)).cast("long"),
            "n_removed_lines": coalesce(n_removed, lit(0)).cast("long"),
            "removed_spans": coalesce(removed_spans, array()),
        }
    )


def _hash_line_windows(docs: DataFrame, window_lines: int) -> DataFrame:
    """Return (doc_id, line, high, low) per window: its start line and the two 64-bit halves of its hash."""
    doc_lines = docs.select("doc_id", split("text", "\n").alias("lines"))
    last_start = F.size("lines") - window_lines
    starts = doc_lines.select(
        "doc_id",
        "lines",
        explode(when(last_start >= 0, sequence(lit(0), last_start))).alias("line"),
    )
    window = concat_ws(
        "\n", *(get("lines", col("line") + offset) for offset in range(window_lines))
    )
    return starts.filter(window.rlike(WORD_PATTERN.removesuffix("+"))).select(
        "doc_id",
        "line",
        xxhash64(window).alias("high"),
        xxhash64(lit(1), window).alias("low"),
    )


def _merge_windows(starts: Column, size: int) -> Column:
    """Merge overlapping or adjacent windows into (start, stop) spans. ``starts`` must be sorted ascending."""
    first_starts = F.filter(
        starts, lambda start, i: coalesce(start - get(starts, i - 1) > size, lit(True))
    )
    last_starts = F.filter(
        starts, lambda start, i: coalesce(get(starts, i + 1) - start > size, lit(True))
    )
    return zip_with(
        first_starts,
        last_starts,
        lambda first, last: struct(first.alias("start"), (last + size).alias("stop")),
    )


def _remove_spans(lines: Column, spans: Column) -> Column:
    """Drop the lines covered by ``spans`` and join the rest with newlines."""

    def get_remaining_lines(all_lines: Column) -> Column:
        starts = array_prepend(spans["stop"], 0)
        stops = array_append(spans["start"], F.size(all_lines))
        return flatten(
            zip_with(
                starts,
                stops,
                lambda start, stop: F.slice(all_lines, start + 1, stop - start),
            )
        )

    # Bind the lines to a lambda argument so the text is split once rather than once per slice.
    return array_join(transform(array(lines), get_remaining_lines)[0], "\n")
