"""Exact substring deduplication of long passages, using a distributed sparse suffix array.

A *window* is a substring of ``min_bytes`` bytes. Its *anchor* is the start of its minimizer, the
64-byte substring with the smallest hash. Equal windows have their anchors at the same offset, so
only suffixes that start at an anchor need sorting. That offset is the window's *lead*.

1. Anchors whose 64 bytes occur only once are filtered out by fingerprint before any text is shuffled.
2. Each task sorts the suffixes at its remaining anchors and emits one front-coded run per bucket.
   Suffixes are hash-partitioned by prefix, so potential matches land in the same bucket.
3. A loser tree merges each bucket's runs, which also yields the longest common prefix (LCP) of
   adjacent suffixes at no extra cost.
4. A window is a duplicate if another suffix matches it both from the anchor onwards and in the
   bytes before the anchor (the left context), which are shuffled with each suffix.

Hashes are only used to select and partition suffixes. Matching compares bytes, so the result is exact.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    flatten,
    isnotnull,
    lit,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from sinkready.bounds import broadcast_if_small
from sinkready.llm.batches import (
    HASH_MULTIPLIER,
    lengths_to_bounds,
    iter_chunks,
    is_repeated,
    run_starts,
)
from sinkready.llm.frames import deduplicate_by_key, unique_column_name, expand_struct
from sinkready.llm.sorted_runs import front_code, merge
from sinkready.storage import stored

_ANCHOR_BYTES = 64
_CROWDED = -1
_WINDOWS_PER_BATCH = 2**16
_COUNT_CHUNK_BYTES = 2**22

_SPANS_DDL = "ARRAY<STRUCT<start: BIGINT, stop: BIGINT>>"
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))

# One row per sorted run. Each suffix has its front coding (shared, remainders), left context (befores) and
# the (doc_id, start, stop) span of its windows (places). settled holds spans already known to be duplicates.
_RUN_SCHEMA = pa.schema(
    {
        "bucket": pa.int64(),
        "shared": pa.list_(pa.int32()),
        "remainders": pa.list_(pa.binary()),
        "befores": pa.list_(pa.binary()),
        "places": pa.binary(),
        "settled": pa.binary(),
    }
)


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = 200, suffixes_per_task: int = 50_000
) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of ``min_bytes`` bytes that occurs more than once.

    Adds ``removed_spans``, the merged removed ranges as (start, stop) byte offsets, and ``kept_bytes``,
    the remaining content. The latter is binary because a span may end mid-character. All occurrences
    are removed, including the first. They may overlap or share a document, but never cross documents.

    Null text is treated as empty, and texts shorter than ``min_bytes`` are unchanged. Texts of any
    length are searched in full. Null and duplicate ids are handled by ``deduplicate_by_key``.
    ``suffixes_per_task`` limits how much a task sorts or merges at once and does not affect the result.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8")
    anchor_bytes = min(_ANCHOR_BYTES, 1 << (min_bytes.bit_length() - 1))
    docs = deduplicate_by_key(docs)
    texts = docs.select("doc_id", "text")

    anchors = stored(_find_repeated_anchors(texts, min_bytes, anchor_bytes), "anchors")
    # A hot anchor would skew its bucket, so each of its windows is partitioned individually.
    hot_anchors = (
        anchors.where(col("occurrences") > suffixes_per_task)
        .select("fingerprint")
        .distinct()
    )
    anchors = anchors.join(
        broadcast_if_small(hot_anchors.withColumn("crowded", lit(True))),
        "fingerprint",
        "left",
    )
    n_suffixes = (
        anchors.select(
            F.sum(when(col("crowded"), col("windows")).otherwise(1))
        ).first()[0]
        or 0
    )
    n_buckets = max(
        n_suffixes // suffixes_per_task + 1,
        docs.sparkSession.sparkContext.defaultParallelism,
    )

    def sort_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _build_sorted_runs(
            _iter_suffixes(batches, min_bytes, anchor_bytes, suffixes_per_task),
            n_buckets,
            suffixes_per_task,
        )

    def merge_runs(runs: pa.Table) -> pa.Table:
        return _find_repeated_spans(runs, min_bytes)

    anchor_fields = array(
        "first", "windows", when(col("crowded"), _CROWDED).otherwise(col("lead"))
    )
    anchors_by_doc = anchors.groupBy("doc_id").agg(
        flatten(collect_list(anchor_fields)).alias("anchors")
    )
    runs = texts.join(anchors_by_doc, "doc_id").mapInArrow(
        sort_runs, from_arrow_schema(_RUN_SCHEMA)
    )
    matches = runs.groupBy("bucket").applyInArrow(
        merge_runs, "doc_id BIGINT, start BIGINT, stop BIGINT"
    )
    return _remove_spans(docs, matches)


def _find_repeated_anchors(
    texts: DataFrame, min_bytes: int, anchor_bytes: int
) -> DataFrame:
    """Return the anchors whose fingerprint occurs more than once.

    Each anchor is shared by ``windows`` consecutive windows. The first starts at offset ``first``,
    ``lead`` bytes before the anchor.

    Counts are pre-aggregated onto one row per fingerprint in each chunk. The other rows are known
    duplicates and are salted, so a passage shared by most documents does not become a hot key.
    """

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, chunk in iter_chunks(batch["text"], _COUNT_CHUNK_BYTES):
                chunk_anchors = [
                    (np.full(len(arrays[0]), doc_id, np.int64), *arrays)
                    for doc_id, data in zip(
                        batch["doc_id"][rows].to_pylist(),
                        chunk.cast(pa.binary()).to_pylist(),
                    )
                    for arrays in _iter_anchors(data, min_bytes, anchor_bytes)
                ]
                if chunk_anchors:
                    doc_ids, fingerprints, *position_arrays = map(
                        np.concatenate, zip(*chunk_anchors)
                    )
                    _, first_indices, counts = np.unique(
                        fingerprints, return_index=True, return_counts=True
                    )
                    weights = np.zeros(len(doc_ids), np.int64)
                    weights[first_indices] = counts
                    yield pa.record_batch(
                        [doc_ids, fingerprints, *position_arrays, weights], column_names
                    )

    column_names = ["doc_id", "fingerprint", "first", "windows", "lead", "weight"]
    anchors = texts.mapInArrow(
        extract_anchors, ", ".join(f"{name} BIGINT" for name in column_names)
    )
    salt = when(col("weight") == 0, col("doc_id"))
    anchor_counts = anchors.withColumn(
        "occurrences", F.sum("weight").over(Window.partitionBy("fingerprint", salt))
    )
    return anchor_counts.where("occurrences != 1").drop("weight")


def _iter_anchors(
    data: bytes, min_bytes: int, anchor_bytes: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the anchors in each chunk of a text as (fingerprint, first, windows, lead) arrays."""
    n_candidates = min_bytes - anchor_bytes + 1
    position_mask = np.uint64(2**32 - 1)
    for offset in range(0, len(data) - min_bytes + 1, _WINDOWS_PER_BATCH):
        chunk = data[offset : offset + _WINDOWS_PER_BATCH + min_bytes - 1]
        hashes = np.ndarray(len(chunk) - 7, "<u8", chunk, strides=1) * HASH_MULTIPLIER
        width = 8
        while width < anchor_bytes:
            left_hashes = hashes[:-width]
            hashes = (
                (left_hashes ^ (left_hashes >> np.uint64(29))) + hashes[width:]
            ) * HASH_MULTIPLIER
            width *= 2
        minimizers = (hashes & ~position_mask) | np.arange(len(hashes), dtype=np.uint64)
        width = 1
        while width < n_candidates:
            step = min(width, n_candidates - width)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            width += step
        first_starts = run_starts(minimizers)
        positions = (minimizers[first_starts] & position_mask).astype(np.int64)
        window_counts = np.append(first_starts[1:], len(minimizers)) - first_starts
        yield hashes[positions].view(
            np.int64
        ), first_starts + offset, window_counts, positions - first_starts


def _iter_suffixes(
    batches: Iterator[pa.RecordBatch],
    min_bytes: int,
    anchor_bytes: int,
    cache_size: int,
) -> Iterator[tuple]:
    """Yield (entry, span, is_known_duplicate), where span is the (doc_id, start, stop) of the entry's windows.

    An entry is a suffix, its left context, and the length of the prefix used as its partition key.
    A hot anchor yields one entry per window until the task has seen the whole passage twice.
    """
    seen_counts = Counter()
    for batch in batches:
        texts = batch["text"].cast(pa.binary())
        for doc_id, text, anchors in zip(
            batch["doc_id"].to_pylist(), texts, batch["anchors"]
        ):
            data = text.as_py()
            for first_start, n_windows, lead in sorted(
                anchors.values.to_numpy().reshape(-1, 3).tolist()
            ):
                stop = first_start + n_windows - 1 + min_bytes
                passage = data[first_start:stop]
                if lead != _CROWDED:
                    yield (passage[lead:], passage[:lead], anchor_bytes), (
                        doc_id,
                        first_start,
                        stop,
                    ), False
                elif seen_counts[passage] == 2:
                    yield (passage, b"", len(passage)), (
                        doc_id,
                        first_start,
                        stop,
                    ), True
                else:
                    seen_counts[passage] += 1
                    for start, end in enumerate(
                        range(first_start + min_bytes, stop + 1), first_start
                    ):
                        yield (data[start:end], b"", min_bytes), (
                            doc_id,
                            start,
                            end,
                        ), False
            if len(seen_counts) > cache_size:
                seen_counts.clear()


def _build_sorted_runs(
    suffixes: Iterator[tuple], n_buckets: int, buffer_size: int
) -> Iterator[pa.RecordBatch]:
    """Sort entries into runs, at most ``buffer_size`` at a time.

    Equal entries in a buffer are emitted once, and their spans are marked as duplicates immediately.
    """
    span_by_entry = {}
    first_occurrences = set()
    duplicate_spans = []
    for entry, span, is_known_duplicate in suffixes:
        first_span = span_by_entry.setdefault(entry, span)
        if is_known_duplicate or first_span is not span:
            first_occurrences.add(first_span)
            doc_id, start, stop = span
            if (
                duplicate_spans
                and duplicate_spans[-1][0] == doc_id
                and start <= duplicate_spans[-1][2]
            ):
                start = duplicate_spans.pop()[1]
            duplicate_spans.append((doc_id, start, stop))
        if len(span_by_entry) + len(duplicate_spans) >= buffer_size:
            yield _encode_runs(
                span_by_entry, [*first_occurrences, *duplicate_spans], n_buckets
            )
            span_by_entry = {}
            first_occurrences = set()
            duplicate_spans = []
    if span_by_entry:
        yield _encode_runs(
            span_by_entry, [*first_occurrences, *duplicate_spans], n_buckets
        )


def _encode_runs(
    span_by_entry: dict[tuple, tuple], duplicate_spans: list[tuple], n_buckets: int
) -> pa.RecordBatch:
    """Encode one front-coded run per bucket, distributing the known duplicate spans round-robin across the runs."""
    entries_by_bucket = defaultdict(list)
    for (suffix, left_context, key_length), span in sorted(span_by_entry.items()):
        entries_by_bucket[
            xxhash.xxh3_64_intdigest(suffix[:key_length]) % n_buckets
        ].append((suffix, left_context, span))
    runs = []
    for i, (bucket, entries) in enumerate(entries_by_bucket.items()):
        suffixes, left_contexts, spans = zip(*entries)
        packed = (
            np.array(part, "<i8").tobytes()
            for part in (spans, duplicate_spans[i :: len(entries_by_bucket)])
        )
        runs.append((bucket, *zip(*front_code(suffixes)), left_contexts, *packed))
    return pa.record_batch(list(zip(*runs)), schema=_RUN_SCHEMA)


def _find_repeated_spans(runs: pa.Table, min_bytes: int) -> pa.Table:
    """Merge one bucket's runs and return the spans covered by duplicate windows."""
    run_lcps = runs["shared"].to_pylist()
    remainders = runs["remainders"].to_pylist()
    cursors = [
        count(start)
        for start in lengths_to_bounds([len(run) for run in run_lcps]).tolist()
    ]
    merged = merge([zip(*run) for run in zip(run_lcps, remainders)])
    order, lcps, lengths = np.array(
        [(next(cursors[run]), lcp, len(suffix)) for run, lcp, suffix in merged]
    ).T

    spans, known_duplicates = (
        np.frombuffer(b"".join(runs[name].to_pylist()), "<i8").reshape(-1, 3)
        for name in ("places", "settled")
    )
    left_contexts = (
        runs["befores"]
        .combine_chunks()
        .flatten()
        .take(order)
        .to_numpy(zero_copy_only=False)
    )
    min_leads, max_leads = _find_repeated_lead_bounds(
        lcps, lengths, left_contexts, min_bytes
    )
    doc_ids = spans[order, 0]
    anchors = spans[order, 2] - lengths
    matches = np.column_stack(
        [doc_ids, anchors - max_leads, anchors - min_leads + min_bytes]
    )[max_leads >= 0]
    return pa.table(
        dict(
            zip(
                ("doc_id", "start", "stop"),
                np.concatenate([matches, known_duplicates]).T,
            )
        )
    )


def _find_repeated_lead_bounds(
    lcps: np.ndarray, lengths: np.ndarray, left_contexts: np.ndarray, min_bytes: int
):
    """Return the minimum and maximum lead of each sorted suffix's duplicate windows; the maximum is -1 if none.

    Two windows that start ``lead`` bytes before their anchors are equal if their suffixes share the
    first ``min_bytes - lead`` bytes and their left contexts share the last ``lead`` bytes.
    """
    n_suffixes = len(left_contexts)
    context_lengths = np.fromiter(map(len, left_contexts), np.int64, n_suffixes)
    width = int(context_lengths.max()) + 1
    reversed_contexts = np.array(
        [context[::-1] for context in left_contexts], f"S{width}"
    )
    order = np.argsort(reversed_contexts)
    rank = np.argsort(order)
    context_bytes = reversed_contexts[order].view(np.uint8).reshape(n_suffixes, width)
    mismatches = context_bytes[1:] != context_bytes[:-1]
    mismatches[:, -1] = True
    context_lcps = np.append(0, mismatches.argmax(axis=1))

    max_lcps = np.maximum(lcps, np.append(lcps[1:], 0))
    min_leads = np.full(n_suffixes, min_bytes)
    max_leads = np.full(n_suffixes, -1)
    for lead in range(width):
        candidates = np.flatnonzero(
            (context_lengths >= lead)
            & (np.minimum(max_lcps, lengths) >= min_bytes - lead)
        )
        group_ids = (
            np.cumsum(lcps < min_bytes - lead)[candidates] * (n_suffixes + 1)
            + np.cumsum(context_lcps < lead)[rank[candidates]]
        )
        duplicates = candidates[is_repeated(group_ids)]
        min_leads[duplicates] = np.minimum(min_leads[duplicates], lead)
        max_leads[duplicates] = lead
    return min_leads, max_leads


def _remove_spans(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Merge and remove each document's matched spans. Text without matches stays in the JVM."""

    @arrow_udf(f"removed_spans {_SPANS_DDL}, kept_bytes BINARY")
    def remove_matches(texts: pa.Array, matched_spans: pa.Array) -> pa.Array:
        removed_spans, kept_bytes = [], []
        for text, spans in zip(texts, matched_spans):
            merged_spans = (
                _merge_spans(spans.values.to_numpy().reshape(-1, 2))
                if spans.is_valid
                else []
            )
            bounds, data = [
                0,
                *(offset for span in merged_spans for offset in span),
                None,
            ], text.as_py()
            removed_spans.append(merged_spans)
            kept_bytes.append(
                data
                and b"".join(
                    data[start:stop] for start, stop in zip(bounds[::2], bounds[1::2])
                )
            )
        return pa.StructArray.from_arrays(
            [pa.array(removed_spans, _SPANS_TYPE), pa.array(kept_bytes, pa.binary())],
            ["removed_spans", "kept_bytes"],
        )

    spans_col = unique_column_name(docs)
    spans_by_doc = matches.groupBy("doc_id").agg(
        flatten(collect_list(array("start", "stop"))).alias(spans_col)
    )
    data = coalesce("text", lit("")).cast("binary")
    result = expand_struct(
        docs.join(spans_by_doc, "doc_id", "left"),
        remove_matches(when(isnotnull(spans_col), data), spans_col),
    )
    return result.withColumn("kept_bytes", coalesce("kept_bytes", data)).drop(spans_col)


def _merge_spans(spans: np.ndarray) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans."""
    starts = np.sort(spans[:, 0])
    stops = np.sort(spans[:, 1])
    gaps = np.flatnonzero(starts[1:] > stops[:-1])
    return list(
        zip(
            starts[np.append(0, gaps + 1)].tolist(), stops[np.append(gaps, -1)].tolist()
        )
    )
