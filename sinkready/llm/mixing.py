"""Build a training mixture: allocate token budgets by domain, language and source, then sample from seeded epochs."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    create_map,
    explode,
    expr,
    floor,
    least,
    lit,
    regexp_count,
    sequence,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from sinkready.bounds import broadcast_if_small
from sinkready.llm.frames import WORD_PATTERN, deduplicate_by_key, unique_column_name
from sinkready.storage import staged, stored

LEVELS = ("domain", "lang", "source")

_WEIGHT_UNITS = 10**6
_DOCUMENTS_PER_SLICE = 1_000


@dataclass(frozen=True)
class Mixture:
    """Relative sampling weights of sibling nodes at each level of the hierarchy. Unlisted names default to 1.

    ``domains`` maps each source to its domain, and unmapped sources belong to ``other_domain``. A null
    language or source is treated as an empty string. No document is sampled more than ``max_epochs`` times.
    The budget is ``total_tokens``, which defaults to the corpus token count.
    """

    domains: Mapping[str, str] = field(default_factory=dict)
    domain_weights: Mapping[str, float] = field(default_factory=dict)
    lang_weights: Mapping[str, float] = field(default_factory=dict)
    source_weights: Mapping[str, float] = field(default_factory=dict)
    other_domain: str = "other"
    total_tokens: int | None = None
    max_epochs: int = 2
    seed: int = 1

    def __post_init__(self):
        weights = [
            weight for level in LEVELS for weight in self.weights(level).values()
        ]
        if min([self.max_epochs - 1, self.total_tokens or 0, *weights]) < 0:
            raise ValueError(
                "weights and total_tokens must not be negative, and max_epochs must be at least 1"
            )

    def weights(self, level: str) -> Mapping[str, float]:
        return dict(
            zip(LEVELS, (self.domain_weights, self.lang_weights, self.source_weights))
        )[level]


def mix_sources(
    docs: DataFrame, mixture: Mixture, token_count: Column | None = None
) -> DataFrame:
    """Return one row per sampled document and epoch, with ``domain``, ``epoch`` (0-based), ``n_tokens`` and ``n_taken``.

    ``docs`` must have ``lang`` and ``source`` columns. Each node's budget is split among its children by
    weight. Budget a child cannot fill is redistributed to its siblings, and moves up a level only when
    all of them are exhausted. Each leaf then samples its documents epoch by epoch, with a seeded shuffle
    per epoch, until it meets its budget exactly. Only its last document can have ``n_taken`` below
    ``n_tokens``, and that text is not truncated. Ties in the shuffle order go to the smaller id.

    ``token_count`` is the document length and defaults to the word count. Documents with no tokens, such
    as null or empty texts, are skipped. Null and duplicate ids are handled as in ``deduplicate_by_key``.
    """
    docs = deduplicate_by_key(docs)
    n_tokens = (
        regexp_count("text", lit(WORD_PATTERN)) if token_count is None else token_count
    ).cast("long")
    lang, source = (coalesce(name, lit("")) for name in ("lang", "source"))
    domain = _lookup(mixture.domains, source, mixture.other_domain)
    leaf = struct(domain.alias("domain"), lang.alias("lang"), source.alias("source"))

    with staged(
        docs.select("doc_id", leaf.alias("leaf"), n_tokens.alias("n_tokens"))
    ) as doc_sizes:
        doc_sizes = doc_sizes.filter("n_tokens > 0")
        leaves = doc_sizes.groupBy("leaf").agg(
            F.sum("n_tokens").alias("tokens"), count("*").alias("documents")
        )
        with staged(
            compute_leaf_budgets(leaves.select("*", "leaf.*"), mixture)
        ) as budgets:
            cutoffs = stored(_find_cutoffs(doc_sizes, budgets, mixture.seed), "mixture")

    cutoff_column = unique_column_name(docs)
    epoch_column = unique_column_name(docs, "_use")
    cutoff = col(cutoff_column)
    epoch = col(epoch_column)
    docs_with_cutoffs = docs.join(
        broadcast_if_small(cutoffs.select(struct("*").alias(cutoff_column))),
        leaf == cutoff["leaf"],
    )
    rank = _shuffle_rank(mixture.seed, cutoff["last_epoch"])
    last_epoch = cutoff["last_epoch"]
    is_within_cutoff = (rank < cutoff["rank"]) | (
        (rank == cutoff["rank"]) & (col("doc_id") <= cutoff["doc_id"])
    )
    n_epochs = when(col("n_tokens") > 0, last_epoch + is_within_cutoff.cast("int"))
    is_cutoff_row = (epoch == last_epoch) & (col("doc_id") == cutoff["doc_id"])
    return (
        docs_with_cutoffs.withColumns({"domain": domain, "n_tokens": n_tokens})
        .withColumn(
            epoch_column, explode(when(n_epochs > 0, sequence(lit(0), n_epochs - 1)))
        )
        .withColumns(
            {
                "epoch": epoch,
                "n_taken": when(is_cutoff_row, cutoff["n_taken"]).otherwise(
                    col("n_tokens")
                ),
            }
        )
        .drop(cutoff_column, epoch_column)
    )


def compute_leaf_budgets(leaves: DataFrame, mixture: Mixture) -> DataFrame:
    """Add each leaf's ``budget`` to rows of (domain, lang, source, tokens), dropping leaves weighted 0 at any level."""
    total_budget = mixture.total_tokens
    if total_budget is None:
        total_budget = leaves.select(F.sum("tokens")).first()[0] or 0
    for level in LEVELS:
        leaves = leaves.filter(_weight(mixture, level) > 0)
    budgets = None
    for depth, level in enumerate(LEVELS):
        parent_keys = list(LEVELS[:depth])
        nodes = leaves.groupBy(*parent_keys, level).agg(
            (F.sum("tokens") * mixture.max_epochs).alias("capacity")
        )
        nodes = (
            nodes.join(budgets, parent_keys)
            if parent_keys
            else nodes.withColumn("budget", lit(total_budget).cast("long"))
        )
        budgets = _allocate_budget(
            nodes.withColumn("weight", _weight(mixture, level)), parent_keys, level
        )
    return leaves.join(budgets, list(LEVELS))


def _allocate_budget(nodes: DataFrame, parent_keys: list[str], level: str) -> DataFrame:
    """Split each parent's ``budget`` by ``weight`` in whole tokens, capped at each node's ``capacity``.

    Uses water-filling: with siblings sorted by capacity per unit of weight, a node is saturated if its
    share of the remaining budget reaches its capacity. The unsaturated nodes split the remainder.
    """
    sibling_window = Window.partitionBy(*parent_keys).orderBy(
        col("capacity") / col("weight"), level
    )
    cumulative_window = sibling_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = sibling_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    weight, capacity, budget, is_full = map(
        col, ("weight", "capacity", "budget", "is_full")
    )

    remaining_weight = (
        F.sum(weight).over(full_window) - F.sum(weight).over(cumulative_window) + weight
    )
    remaining_budget = budget - F.sum(capacity).over(cumulative_window) + capacity
    nodes = nodes.withColumn(
        "is_full",
        _to_wide_decimal(capacity) * remaining_weight
        <= _to_wide_decimal(remaining_budget) * weight,
    )
    unsaturated_weight = when(~is_full, weight)
    nodes = nodes.withColumns(
        {
            "rest": _to_wide_decimal(
                budget - F.sum(when(is_full, capacity).otherwise(0)).over(full_window)
            ),
            "upto": F.sum(unsaturated_weight).over(cumulative_window),
            "total": F.sum(unsaturated_weight).over(full_window),
        }
    )
    allocation = expr("rest * upto DIV total - rest * (upto - weight) DIV total")
    return nodes.select(
        *parent_keys,
        level,
        when(is_full, capacity).otherwise(least(allocation, capacity)).alias("budget"),
    )


def _find_cutoffs(doc_sizes: DataFrame, budgets: DataFrame, seed: int) -> DataFrame:
    """Return each leaf's budget cutoff: its ``last_epoch`` and the final document's ``rank``, ``doc_id`` and ``n_taken``.

    Token counts for the last epoch are aggregated by rank range, and only the slice containing the cutoff
    is sorted, so a skewed leaf holding most of the corpus is never shuffled to a single task.
    """
    leaf_plans = budgets.filter("budget > 0").select(
        "leaf",
        expr("(budget - 1) DIV tokens").cast("int").alias("last_epoch"),
        ((col("budget") - 1) % col("tokens") + 1).alias("wanted"),
        ceil(col("documents") / _DOCUMENTS_PER_SLICE).alias("slices"),
    )
    ranked = doc_sizes.join(broadcast_if_small(leaf_plans), "leaf").withColumn(
        "rank", _shuffle_rank(seed, col("last_epoch"))
    )
    ranked = ranked.withColumn("slice", floor(col("rank") / 2.0**64 * col("slices")))
    slice_totals = ranked.groupBy("leaf", "slice", "wanted").agg(
        F.sum("n_tokens").alias("n_tokens")
    )
    cutoff_slices = _find_cutoff_rows(slice_totals, "slice").select(
        "leaf", "slice", "wanted"
    )
    cutoff_docs = _find_cutoff_rows(
        ranked.drop("wanted").join(cutoff_slices, ["leaf", "slice"]), "rank", "doc_id"
    )
    return cutoff_docs.select(
        "leaf", "last_epoch", "rank", "doc_id", col("wanted").alias("n_taken")
    )


def _find_cutoff_rows(df: DataFrame, *order_by: str) -> DataFrame:
    """Return the row per leaf where cumulative ``n_tokens`` reaches ``wanted``, with ``wanted`` set to the remainder."""
    cumulative_window = (
        Window.partitionBy("leaf")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    remaining_tokens = (
        col("wanted") - F.sum("n_tokens").over(cumulative_window) + col("n_tokens")
    )
    return df.withColumn("wanted", remaining_tokens).filter(
        "wanted BETWEEN 1 AND n_tokens"
    )


def _shuffle_rank(seed: int, epoch: Column) -> Column:
    return xxhash64(lit(seed), epoch, col("doc_id").cast("long"))


def _weight(mixture: Mixture, level: str) -> Column:
    scaled_weights = {
        name: round(weight * _WEIGHT_UNITS)
        for name, weight in mixture.weights(level).items()
    }
    return _lookup(scaled_weights, col(level), _WEIGHT_UNITS).cast("long")


def _lookup(mapping: Mapping, key: Column, default) -> Column:
    if not mapping:
        return lit(default)
    lookup_map = create_map(*(lit(part) for entry in mapping.items() for part in entry))
    return coalesce(try_element_at(lookup_map, key), lit(default))


def _to_wide_decimal(column: Column) -> Column:
    """Cast to decimal, since token counts multiplied by weights overflow 64 bits on a large corpus."""
    return column.cast("decimal(19,0)")
