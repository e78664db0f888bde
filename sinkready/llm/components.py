"""Connected components of an edge list."""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    greatest,
    isnotnull,
    least,
    when,
)

from sinkready.storage import staged


def connected_components(pairs: DataFrame, exit_stack: ExitStack) -> DataFrame:
    """Return (doc_id, component_id) for each non-root node. A component's root and id is its smallest node id.

    ``pairs`` has two id columns. In each iteration every node picks its smallest neighbour as parent,
    shortcuts to its grandparent, and moves its other edges to the parents, which halves path lengths
    (Liu and Tarjan, "Simple Concurrent Labeling Algorithms for Connected Components", 2019).
    Only ``min`` and joins are used, so a high-degree node's edges are never collected in one task.
    Each iteration is staged as a table in shared storage until ``exit_stack`` closes.
    """
    src, dst = (col(name) for name in pairs.columns)
    edges = pairs.filter(src != dst).select(
        greatest(src, dst).alias("high"), least(src, dst).alias("low")
    )
    if edges.isEmpty():
        return edges.limit(0).toDF(
            "doc_id", "component_id"
        )  # limit(0) lets Spark prune downstream joins
    has_changes = True
    while has_changes:
        parents = edges.groupBy("high").agg(F.min("low").alias("parent"))
        joined = edges.join(parents, "high").join(
            parents.toDF("low", "above"), "low", "left"
        )
        is_parent = col("low") == col("parent")
        new_src = when(is_parent, col("high")).otherwise(col("parent"))
        new_dst = coalesce("above", "low")
        updated_edges = joined.filter(new_src != new_dst).select(
            greatest(new_src, new_dst).alias("high"),
            least(new_src, new_dst).alias("low"),
            (~is_parent | isnotnull("above")).alias("moved"),
        )
        metrics = Observation()
        deduped = updated_edges.groupBy("high", "low").agg(
            bool_or("moved").alias("moved")
        )
        edges = exit_stack.enter_context(
            staged(
                deduped.observe(metrics, bool_or("moved").alias("any")).drop("moved")
            )
        )
        has_changes = metrics.get["any"]
    return edges.toDF("doc_id", "component_id")
