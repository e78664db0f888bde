"""Detect benchmark contamination in documents by approximate string matching with a q-gram filter.

By the q-gram lemma, a passage of m characters and a text within k edits of it share at least
m + 1 - q(k + 1) q-grams, which lie on k + 1 adjacent diagonals. Shared q-grams are therefore counted
in bands of 2(k + 1) diagonals that overlap by half, and only bands that reach this threshold are aligned
(Rasmussen, Stoye and Myers, "Efficient q-Gram Filters for Finding All Epsilon-Matches", 2006).
The filter has no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    explode,
    isnotnull,
    lit,
    pmod,
    xxhash64,
)

from sinkready.bounds import broadcast_if_small
from sinkready.llm.batches import (
    lengths_to_bounds,
    iter_chunks,
    code_points,
    distinct_sorted,
    ngram_hashes,
    concat_ranges,
    run_starts,
)
from sinkready.llm.frames import deduplicate_by_key, join_results
from sinkready.storage import staged, stored

_TABLE_BITS = 22
_CHARS_PER_BATCH = 2**16
_HITS_PER_BATCH = 2**21
_BANDS_PER_BATCH = 2**13

# Normalised text contains no newlines, so this padding never matches it.
_PAD_CHAR = "\n"


@dataclass(frozen=True)
class OverlapConfig:
    """Thresholds for matching benchmark text, applied after lowercasing and collapsing whitespace.

    Each item is split into passages of ``passage_chars`` that overlap by half, so excerpts of long
    items are also detected. A passage matches if the edit distance is at most ``edit_percent`` of its
    length. Items shorter than ``min_chars`` are skipped because they could match by chance.
    """

    passage_chars: int = 100
    edit_percent: int = 10
    min_chars: int = 30
    q: int = 7

    def __post_init__(self):
        lengths = np.arange(self.min_chars, self.passage_chars + 1)
        if not len(lengths) or self.shared_qgrams(lengths).min() < 1:
            raise ValueError(
                "a match need not share any q-gram; lower q or edit_percent, or raise min_chars"
            )

    def edits(self, length):
        return length * self.edit_percent // 100

    def shared_qgrams(self, length):
        return length + 1 - self.q * (self.edits(length) + 1)

    def passages(self, item: str | None) -> list[str]:
        text = normalised(item or "")
        if len(text) < self.min_chars:
            return []
        last_start = max(len(text) - self.passage_chars, 0)
        return [
            text[i : i + self.passage_chars]
            for i in [*range(0, last_start, self.passage_chars // 2), last_start]
        ]


def normalised(text: str) -> str:
    return " ".join(text.lower().split())


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: OverlapConfig = OverlapConfig(),
    passages_per_scan: int = 20_000,
) -> DataFrame:
    """Add ``contaminated``, ``item_ids`` (matched items, ascending) and ``min_edits`` (null if no match).

    ``benchmark`` has an integer ``item_id`` and a ``text``. It is indexed in buckets of about
    ``passages_per_scan`` passages, and each bucket requires one scan of the documents. An item with a
    null id still flags documents but is omitted from ``item_ids``. Null and empty texts never match,
    and long texts are searched in full. Null and duplicate document ids are handled by ``deduplicate_by_key``.
    """
    docs = deduplicate_by_key(docs)
    matches = _find_matches(docs, benchmark, config, passages_per_scan).groupBy(
        "doc_id"
    )
    matches = matches.agg(
        array_sort(collect_set("item_id")).alias("item_ids"),
        F.min("edits").alias("min_edits"),
    )
    return join_results(docs, matches).withColumns(
        {
            "contaminated": isnotnull("min_edits"),
            "item_ids": coalesce("item_ids", array()),
        }
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: OverlapConfig = OverlapConfig(),
    passages_per_scan: int = 20_000,
) -> DataFrame:
    """Drop the documents that ``find_contamination`` would flag, without adding columns."""
    docs = deduplicate_by_key(docs)
    contaminated_ids = _find_matches(docs, benchmark, config, passages_per_scan).select(
        "doc_id"
    )
    return docs.join(broadcast_if_small(contaminated_ids), "doc_id", "left_anti")


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig, passages_per_scan: int
) -> DataFrame:
    """Return (doc_id, item_id, edits) for each passage match."""

    @arrow_udf("array<string>")
    def split_passages(items: pa.Array) -> pa.Array:
        return pa.array(
            [config.passages(item) for item in items.to_pylist()], pa.list_(pa.string())
        )

    texts = docs.select(col("doc_id").cast("long"), "text")
    exploded = benchmark.select(
        col("item_id").cast("long"), explode(split_passages("text")).alias("passage")
    ).distinct()
    with staged(exploded) as passages:
        n_scans = passages.count() // passages_per_scan + 1
        bucket = pmod(xxhash64("item_id", "passage"), lit(n_scans))
        matches = [
            _scan_for_passages(texts, passages.filter(bucket == i).collect(), config)
            for i in range(n_scans)
        ]
    return reduce(DataFrame.union, matches)


def _scan_for_passages(
    texts: DataFrame, passage_rows: list, config: OverlapConfig
) -> DataFrame:
    item_ids = [row.item_id for row in passage_rows]
    passages = [row.passage for row in passage_rows]

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = PassageIndex(passages, config)
        item_id_array = pa.array(item_ids, pa.int64())
        for batch in batches:
            for rows, chunk in iter_chunks(batch["text"]):
                for text_idx, passage_idx, edits in index.search(
                    map(normalised, chunk.to_pylist())
                ):
                    columns = [
                        batch["doc_id"][rows].take(text_idx),
                        item_id_array.take(passage_idx),
                        edits.astype(np.int64),
                    ]
                    yield pa.record_batch(columns, ["doc_id", "item_id", "edits"])

    return stored(
        texts.mapInArrow(
            search_partition, "doc_id BIGINT, item_id BIGINT, edits BIGINT"
        ),
        "contamination",
    )


class PassageIndex:
    """Inverted index of hashed passage q-grams. Hash collisions can only increase a band's hit count."""

    def __init__(self, passages: list[str], config: OverlapConfig):
        self._q = config.q
        self._longest = config.passage_chars
        self._half_band = config.edits(self._longest) + 1
        self._margin = self._longest + 2 * self._half_band
        self._lengths = np.array([len(passage) for passage in passages], np.int64)
        self._budgets, self._bounds = config.edits(self._lengths), config.shared_qgrams(
            self._lengths
        )
        chars = code_points(
            "".join(passage.ljust(self._longest, _PAD_CHAR) for passage in passages)
        )
        self._letters = chars.reshape(-1, self._longest)

        positions = concat_ranges(
            np.arange(len(passages)) * self._longest, self._lengths - self._q + 1
        )
        slots = self._slots(chars)[positions]
        self._passage, self._offset = np.divmod(
            positions[np.argsort(slots)], self._longest
        )
        self._first = lengths_to_bounds(
            np.bincount(slots, minlength=2**_TABLE_BITS)
        ).astype(np.int32)
        self._is_used = np.diff(self._first) > 0

    def search(
        self, texts: Iterable[str]
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield arrays of text indices, passage indices and edit distances, with one entry per matching band."""
        padding = _PAD_CHAR * self._margin
        texts = [padding + text for text in texts]
        chars = code_points("".join([*texts, padding]))
        text_starts = lengths_to_bounds([*map(len, texts)])
        batch_starts = range(0, len(chars), _CHARS_PER_BATCH)
        bands = [
            band
            for start in batch_starts
            for band in self._bands(chars, start, start + _CHARS_PER_BATCH)
        ]
        bands = distinct_sorted(np.concatenate(bands))
        for start in range(0, len(bands), _BANDS_PER_BATCH):
            passage_idx, band_idx = np.divmod(
                bands[start : start + _BANDS_PER_BATCH], 2**32
            )
            edits, ends = self._align(chars, passage_idx, band_idx * self._half_band)
            midpoints = ends - self._lengths[passage_idx] // 2
            is_match = edits <= self._budgets[passage_idx]
            yield np.searchsorted(
                text_starts, midpoints[is_match], "right"
            ) - 1, passage_idx[is_match], edits[is_match]

    def _slots(self, chars: np.ndarray) -> np.ndarray:
        return (ngram_hashes(chars, self._q) >> np.uint64(64 - _TABLE_BITS)).view(
            np.int64
        )

    def _bands(self, chars: np.ndarray, start: int, stop: int) -> Iterator[np.ndarray]:
        """Yield the bands that reach the q-gram threshold for matches starting in [start, stop).

        Each band is encoded as passage index * 2^32 + band index.
        """
        slots = self._slots(chars[start : stop + self._margin])
        positions = np.flatnonzero(self._is_used.take(slots))
        slot_starts = self._first[slots[positions]]
        counts = self._first[slots[positions] + 1] - slot_starts
        if counts.sum() > _HITS_PER_BATCH and stop - start > self._margin:
            yield from self._bands(chars, start, (start + stop) // 2)
            yield from self._bands(chars, (start + stop) // 2, stop)
            return
        hits = concat_ranges(slot_starts, counts)
        diagonals = np.repeat(positions + start, counts) - self._offset[hits]
        half_bands = np.sort(self._passage[hits] * 2**32 + diagonals // self._half_band)
        run_offsets = run_starts(half_bands)
        half_bands, counts = half_bands[run_offsets], np.diff(
            run_offsets, append=len(half_bands)
        )
        band_counts = counts.copy()
        band_counts[:-1] += counts[1:] * (np.diff(half_bands) == 1)
        thresholds = self._bounds[half_bands >> 32]
        yield half_bands[band_counts >= thresholds]
        yield half_bands[counts >= thresholds] - 1

    def _align(
        self, chars: np.ndarray, passage_idx: np.ndarray, diagonal: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the edit distance and end offset of each passage's best substring match within its band."""
        band_width = 2 * self._half_band
        text = chars[diagonal + np.arange(self._margin)[:, None]]
        pattern = self._letters[passage_idx].T
        lengths = self._lengths[passage_idx]
        band_offsets = np.arange(band_width, dtype=np.int16)[:, None]
        costs = np.zeros((band_width, len(passage_idx)), np.int16)
        final_costs = costs.copy()
        for row in range(lengths.max()):
            next_costs = costs + (text[row : row + band_width] != pattern[row])
            np.minimum(next_costs[:-1], costs[1:] + 1, out=next_costs[:-1])
            costs = np.minimum.accumulate(next_costs - band_offsets) + band_offsets
            np.copyto(final_costs, costs, where=lengths == row + 1)
        return final_costs.min(axis=0), diagonal + lengths + final_costs.argmin(axis=0)
