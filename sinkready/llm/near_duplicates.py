"""Detect near-duplicate documents with circulant MinHash, LSH banding and exact Jaccard verification.

Signatures follow Li and Li, "C-MinHash: Rigorously Reducing K Permutations to Two" (2021).
Buckets are never expanded into all pairs, and their size is not capped:

1. Documents with identical shingle sets are deduplicated to their minimum id.
2. Each member of an LSH bucket is verified only against the bucket's leader, its minimum id.
3. Buckets whose non-leader members are now connected cannot merge any more components. The rest go
   through prefix and positional filtering: a match must share one of the rarest shingles of both
   documents, followed by enough more frequent ones (Xiao et al., "Efficient Similarity Joins for Near
   Duplicate Detection", 2008). This loses no matches, and prunes documents that only share a passage.
4. Remaining candidates are verified against the most central document containing the shingle, which
   connects a cluster of near duplicates, and then against any containing it that are still in other components.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    size,
    struct,
    xxhash64,
)

from sinkready.bounds import broadcast_if_small
from sinkready.llm.batches import (
    HASH_MULTIPLIER,
    lengths_to_bounds,
    iter_chunks,
    distinct_sorted,
    ngram_hashes,
    word_hashes,
)
from sinkready.llm.components import connected_components
from sinkready.llm.frames import deduplicate_by_key, join_results
from sinkready.llm.salting import with_key_aggregate
from sinkready.storage import staged, stored

_UNIVERSE_BITS = 21
_SHINGLES_AT_ONCE = 512
_SHINGLES_PER_VERIFIER = 2_000_000
_BUNDLES_PER_VERIFIER = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """MinHash LSH settings. Documents match if their word shingle sets have a Jaccard similarity of at least ``percent``.

    A pair exactly at the threshold shares no band with probability about (1 - J^rows)^bands, which is
    3 in 10 million for the defaults and falls steeply at higher similarities.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 56
    rows: int = 5
    seed: int = 1

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the sorted 64-bit hashes of each text's distinct shingles."""
        for _, chunk in iter_chunks(texts):
            hashes, offsets = word_hashes(pc.ascii_lower(chunk))
            shingles = ngram_hashes(hashes, self.shingle_words)
            for start, stop in pairwise(offsets.tolist()):
                if stop - start >= self.shingle_words:
                    yield distinct_sorted(
                        shingles[start : stop - self.shingle_words + 1]
                    )
                else:
                    yield ngram_hashes(hashes[start:stop], max(stop - start, 1))


class CirculantMinHash:
    """MinHash where hash k of a set is the minimum of ``second[first[x] + k]``, with wraparound indexing.

    All shifts of one element are contiguous in the second permutation, so they take a single read.
    """

    def __init__(self, n_hashes: int, seed: int):
        rng = np.random.default_rng(seed)
        universe = np.arange(2**_UNIVERSE_BITS, dtype=np.uint32)
        self.first = rng.permutation(universe)
        self.second = rng.permutation(universe)
        self._shifts = sliding_window_view(
            np.append(self.second, self.second[: n_hashes - 1]), n_hashes
        )

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        indices = self.first[shingles >> np.uint64(64 - _UNIVERSE_BITS)]
        min_hashes = np.full(self._shifts.shape[1], 2**_UNIVERSE_BITS, np.uint32)
        for start in range(0, len(indices), _SHINGLES_AT_ONCE):
            np.minimum(
                min_hashes,
                self._shifts[indices[start : start + _SHINGLES_AT_ONCE]].min(axis=0),
                out=min_hashes,
            )
        return min_hashes


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the minimum id in the connected component) and ``kept`` (true for that id).

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer words than a shingle
    produces one shingle; a null or blank text produces none and never matches. Long texts are not
    truncated. Null and duplicate ids are handled as in ``deduplicate_by_key``.
    """
    docs = deduplicate_by_key(docs)
    return join_results(
        docs, _cluster_documents(docs.select("doc_id", "text"), similarity)
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the documents that ``find_near_duplicates`` marks as ``kept``, without adding columns."""
    docs = deduplicate_by_key(docs)
    duplicate_ids = (
        _cluster_documents(docs.select("doc_id", "text"), similarity)
        .filter(~col("kept"))
        .select("doc_id")
    )
    return docs.join(broadcast_if_small(duplicate_ids), "doc_id", "left_anti")


def _cluster_documents(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    with ExitStack() as stack:

        def materialise(df: DataFrame) -> DataFrame:
            return stack.enter_context(staged(df))

        def merge_components(
            pairs: DataFrame, docs: DataFrame, *previous_mappings: DataFrame
        ) -> DataFrame:
            """Verify candidate pairs of ``docs`` and merge the components from ``previous_mappings`` that they connect."""
            pairs = materialise(
                _group_pairs(materialise(_filter_pairs_by_size(pairs, similarity)))
            )
            edges = _verified(pairs, docs.select("doc_id", "text"), similarity)
            return connected_components(
                materialise(
                    _relabel_components(
                        _relabel_components(edges, "a", *previous_mappings),
                        "b",
                        *previous_mappings,
                    )
                ),
                stack,
            )

        sketches = materialise(_compute_sketches(texts, similarity))
        representatives = materialise(
            sketches.filter("size > 0")
            .groupBy("digest")
            .agg(
                F.min("doc_id").alias("original"),
                first("size").alias("size"),
                first("buckets").alias("buckets"),
            )
        )
        bucket_members = materialise(_assign_bucket_leaders(representatives, stack))
        first_pass = merge_components(
            _pair_with_leaders(bucket_members, representatives), texts
        )
        unresolved_docs = materialise(
            _with_shingles(
                materialise(_find_unresolved_docs(bucket_members, first_pass)),
                texts,
                similarity,
            )
        )
        prefix_shingles = materialise(
            _select_prefix_shingles(unresolved_docs, similarity, stack)
        )
        postings = materialise(
            _filter_postings(
                prefix_shingles, materialise(_find_shingle_centres(prefix_shingles))
            )
        )
        second_pass = merge_components(
            _pair_with_centres(postings), unresolved_docs, first_pass
        )
        postings = _relabel_components(
            postings.drop("centre"), "component", second_pass
        )
        third_pass = merge_components(
            _pair_across_components(
                postings, materialise(_find_largest_components(postings))
            ),
            unresolved_docs,
            first_pass,
            second_pass,
        )

        clusters = sketches.join(
            representatives.select("digest", "original"), "digest", "left"
        ).select(
            "doc_id",
            col("size").alias("n_shingles"),
            coalesce("original", "doc_id").alias("component_id"),
        )
        clusters = _relabel_components(
            clusters, "component_id", first_pass, second_pass, third_pass
        )
        return stored(
            clusters.withColumn("kept", col("doc_id") == col("component_id")),
            "near-duplicates",
        )


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute the size and 128-bit digest of each document's shingle set, and its LSH bucket in each band."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        minhash = CirculantMinHash(similarity.bands * similarity.rows, similarity.seed)
        for batch in batches:
            sizes, digests, signatures = [], [], []
            for shingles in similarity.shingle_sets(batch["text"]):
                sizes.append(len(shingles))
                digests.append(xxhash.xxh3_128_digest(shingles.tobytes()))
                signatures.append(minhash.signature(shingles))
            bands = np.array(signatures, np.uint32).reshape(-1, similarity.rows)
            buckets = (
                np.tile(np.arange(similarity.bands, dtype=np.uint64), len(batch))
                * HASH_MULTIPLIER
            )
            for band_row in bands.T:
                buckets = (buckets ^ band_row) * HASH_MULTIPLIER
            buckets = pa.ListArray.from_arrays(
                np.arange(len(batch) + 1) * similarity.bands, buckets.view(np.int64)
            )
            columns = [
                batch["doc_id"].cast(pa.int64()),
                pa.array(sizes, pa.int64()),
                pa.array(digests, pa.binary()),
            ]
            yield pa.record_batch(
                [*columns, buckets], ["doc_id", "size", "digest", "buckets"]
            )

    return texts.mapInArrow(
        sketch_batches,
        "doc_id BIGINT, size BIGINT, digest BINARY, buckets ARRAY<BIGINT>",
    )


def _assign_bucket_leaders(representatives: DataFrame, stack: ExitStack) -> DataFrame:
    """Add each bucket's minimum id as its ``leader`` and return the non-leader members."""
    members = representatives.select(
        explode("buckets").alias("bucket"), col("original").alias("doc_id")
    )
    return with_key_aggregate(
        members, "bucket", "leader", F.min("doc_id"), stack
    ).filter("doc_id != leader")


def _pair_with_leaders(
    bucket_members: DataFrame, representatives: DataFrame
) -> DataFrame:
    """Build distinct (leader, member) pairs. Sizes are joined afterwards to avoid shuffling them with every band."""
    sizes = representatives.select("original", "size")
    pairs = bucket_members.select("leader", "doc_id").distinct()
    pairs = pairs.join(sizes.toDF("leader", "leader_size"), "leader").join(
        sizes.toDF("doc_id", "size"), "doc_id"
    )
    return pairs.select("leader", "leader_size", "doc_id", "size")


def _filter_pairs_by_size(pairs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Keep the (id, size, id, size) pairs whose size ratio allows them to meet the similarity threshold."""
    sizes = col("a_size"), col("b_size")
    can_match = 100 * least(*sizes) >= similarity.percent * greatest(*sizes)
    return pairs.toDF("a", "a_size", "b", "b_size").filter(can_match)


def _group_pairs(pairs: DataFrame) -> DataFrame:
    """Assign pairs to bounded-size groups as (group, a, b), co-locating pairs that need the same texts.

    Pairs are bundled by ``anchor``, the minimum id that their document ``b`` is paired with. To limit
    skew, a bundle that exceeds its share of a group is salted by ``b``, and also by ``a`` when
    a single document's pairs exceed that share.
    """
    shingle_count = F.sum(col("a_size") + col("b_size"))
    total_shingles = pairs.select(shingle_count).first()[0]
    if not total_shingles:
        return pairs.select(lit(0).alias("group"), "a", "b").limit(0)
    n_groups = max(
        total_shingles // _SHINGLES_PER_VERIFIER + 1,
        pairs.sparkSession.sparkContext.defaultParallelism,
    )
    max_bundle_load = total_shingles / n_groups / _BUNDLES_PER_VERIFIER

    def compute_salt(column: str, load_column: str) -> Column:
        return pmod(xxhash64(column), ceil(col(load_column) / max_bundle_load))

    anchored = pairs.groupBy("b").agg(
        F.min("a").alias("anchor"), shingle_count.alias("own_load")
    )
    anchor_loads = anchored.groupBy("anchor").agg(
        F.sum("own_load").alias("anchor_load")
    )
    anchored = anchored.join(
        anchor_loads.filter(col("anchor_load") > max_bundle_load), "anchor", "left"
    )
    bundle_key = xxhash64(
        "anchor", compute_salt("b", "anchor_load"), compute_salt("a", "own_load")
    )
    return pairs.join(anchored, "b").select(
        pmod(bundle_key, lit(n_groups)).alias("group"), "a", "b"
    )


def _verified(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the (a, b) pairs whose exact Jaccard similarity meets the threshold. A group receives each required text once."""

    def verify_group(group_pairs: pa.Table, group_texts: pa.Table) -> pa.Table:
        shingle_sets = dict(
            zip(
                group_texts["doc_id"].to_pylist(),
                similarity.shingle_sets(group_texts["text"].combine_chunks()),
            )
        )
        edges = []
        for a, b in zip(group_pairs["a"].to_pylist(), group_pairs["b"].to_pylist()):
            overlap = len(
                np.intersect1d(shingle_sets[a], shingle_sets[b], assume_unique=True)
            )
            if 100 * overlap >= similarity.percent * (
                len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
            ):
                edges.append((a, b))
        return pa.table(dict(zip("ab", np.array(edges, np.int64).reshape(-1, 2).T)))

    if pairs.isEmpty():
        return pairs.select("a", "b").limit(0)
    required_ids = pairs.select(
        col("group").alias("reader"), explode(array("a", "b")).alias("doc_id")
    ).distinct()
    required_texts = broadcast_if_small(required_ids).join(texts, "doc_id")
    return (
        pairs.groupBy("group")
        .cogroup(required_texts.groupBy("reader"))
        .applyInArrow(verify_group, "a BIGINT, b BIGINT")
    )


def _find_unresolved_docs(
    bucket_members: DataFrame, components: DataFrame
) -> DataFrame:
    """Return (doc_id, component) for non-leaders that share a bucket with a non-leader from another component."""
    labelled = bucket_members.select(
        "bucket", "doc_id", col("doc_id").alias("component")
    )
    labelled = _relabel_components(labelled, "component", components)
    mixed_buckets = (
        labelled.groupBy("bucket")
        .agg((F.min("component") != F.max("component")).alias("mixed"))
        .filter("mixed")
    )
    return (
        labelled.join(mixed_buckets, "bucket").select("doc_id", "component").distinct()
    )


def _with_shingles(
    unresolved_docs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Add each document's ``text``, distinct ``shingles`` and shingle count (``size``)."""

    def add_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, chunk in iter_chunks(batch["text"]):
                shingle_sets = list(similarity.shingle_sets(chunk))
                shingle_lists = pa.ListArray.from_arrays(
                    lengths_to_bounds([*map(len, shingle_sets)]),
                    np.concatenate(shingle_sets).view(np.int64),
                )
                yield batch[row_slice].append_column("shingles", shingle_lists)

    unresolved_texts = (
        broadcast_if_small(unresolved_docs)
        .join(texts, "doc_id")
        .select("doc_id", "component", "text")
    )
    shingled = unresolved_texts.mapInArrow(
        add_shingles,
        "doc_id BIGINT, component BIGINT, text STRING, shingles ARRAY<BIGINT>",
    )
    return shingled.withColumn("size", size("shingles").cast("long"))


def _select_prefix_shingles(
    unresolved_docs: DataFrame, similarity: SimilarityConfig, stack: ExitStack
) -> DataFrame:
    """Select each document's prefix: enough of its rarest shingles that any matching document shares at least one.

    Shingles unique to a document count towards its prefix but are not returned. If a shingle is the
    rarest one two documents share, their overlap is at most its rank in either. ``reach`` is the
    largest candidate size for which that overlap still meets the threshold.
    """
    shingles = unresolved_docs.select("doc_id", explode("shingles").alias("shingle"))
    shared = with_key_aggregate(shingles, "shingle", "count", count("*"), stack).filter(
        "count > 1"
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(desc("count"), "shingle")
    ranked = shared.withColumn("rank", row_number().over(frequency_window).cast("long"))
    ranked = ranked.join(
        unresolved_docs.select("doc_id", "component", "size"), "doc_id"
    )
    prefix_shingles = ranked.filter(
        100 * col("rank") >= similarity.percent * col("size")
    )
    max_candidate_size = expr(
        f"rank * {100 + similarity.percent} DIV {similarity.percent} - size"
    )
    return prefix_shingles.withColumn("reach", max_candidate_size).drop("count", "rank")


def _find_shingle_centres(rare: DataFrame) -> DataFrame:
    """For each shingle spanning multiple components, return size bounds and the document with the least unique text."""
    posting = struct(
        (col("reach") / col("size")).alias("centrality"),
        "doc_id",
        "component",
        "size",
        "reach",
    )
    shingle_stats = rare.groupBy("shingle").agg(
        F.max(posting).alias("centre"),
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
        (F.min("component") != F.max("component")).alias("mixed"),
    )
    return shingle_stats.filter("mixed")


def _filter_postings(rare: DataFrame, centres: DataFrame) -> DataFrame:
    """Keep the postings that can match within their shingle's size bounds, and add the shingle's ``centre``."""
    candidates = rare.join(centres, "shingle").filter(
        "reach >= least_size AND size <= most_reach"
    )
    return candidates.select(*rare.columns, "centre")


def _pair_with_centres(postings: DataFrame) -> DataFrame:
    pairs = postings.filter(
        "component != centre.component AND size <= centre.reach AND centre.size <= reach"
    )
    return pairs.select("centre.doc_id", "centre.size", "doc_id", "size").distinct()


def _find_largest_components(postings: DataFrame) -> DataFrame:
    component_sizes = postings.groupBy("shingle", "component").count()
    return component_sizes.groupBy("shingle").agg(
        F.max(struct("count", "component"))["component"].alias("largest")
    )


def _pair_across_components(postings: DataFrame, largest: DataFrame) -> DataFrame:
    """Pair postings across components, excluding each shingle's largest from the left side so it is never self-joined."""
    outside_largest = (
        postings.join(largest, "shingle")
        .filter("component != largest")
        .hint("rebalance")
    )
    pairs = (
        outside_largest.alias("a")
        .join(postings.alias("b"), "shingle")
        .filter("a.size <= b.reach AND b.size <= a.reach")
    )
    pairs = pairs.filter("b.component = a.largest OR b.component < a.component")
    return pairs.select("a.doc_id", "a.size", "b.doc_id", "b.size").distinct()


def _relabel_components(
    rows: DataFrame, column: str, *mappings: DataFrame
) -> DataFrame:
    """Replace each id in ``column`` with its component id, applying the ``mappings`` in order."""
    for components in mappings:
        joined = rows.join(components.toDF(column, "root"), column, "left")
        rows = joined.withColumn(column, coalesce("root", column)).select(*rows.columns)
    return rows
