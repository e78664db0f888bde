"""Derive field-level changes and version history for each key of a changelog topic.

Both jobs compare each message with the previous one. A window partitioned only by key would send
all rows of a hot key to one task. To avoid this skew, each hot key is split into slices at its offset
quantiles. Windows run per slice, and one summary row per slice carries state across slice boundaries.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    count_if,
    dense_rank,
    desc,
    expr,
    floor,
    isnotnull,
    lag,
    last,
    lead,
    lit,
    percentile_approx,
    size,
    struct,
    when,
    zeroifnull,
)

from sinkready.bounds import MAX_BROADCAST_ROWS, broadcast_if_small, find_hot_keys
from sinkready.messages import MESSAGE_ORDER
from sinkready.operators.stringify import stringify_value
from sinkready.settings import DEFAULTS, Settings
from sinkready.storage import staged, stored

BUSY_ROWS = 20_000  # Hot key threshold: keys with more rows are split into slices.


def changed_fields(
    messages: DataFrame,
    key: str,
    settings: Settings = DEFAULTS,
    busy_rows: int = BUSY_ROWS,
) -> DataFrame:
    """Return flat rows for the messages that change their key's converted value, skipping no-ops.

    ``change`` is ``insert``, ``update`` or ``delete``. For an update, ``changed`` lists the modified
    fields, comma-separated in schema order.
    """
    value = col("msg_value")
    previous = col("_previous")
    fields = messages.schema["msg_value"].dataType.names
    changed_names = [
        when(~value[name].eqNullSafe(previous[name]), name) for name in fields
    ]
    return (
        _Timeline(messages, key, settings, busy_rows)
        .rows.filter(_is_change())
        .select(
            "msg_partition",
            "msg_offset",
            key,
            when(value.isNull(), "delete")
            .when(previous.isNull(), "insert")
            .otherwise("update")
            .alias("change"),
            when(
                value.isNotNull() & previous.isNotNull(), concat_ws(",", *changed_names)
            ).alias("changed"),
            "msg_value.*",
        )
    )


def versions(
    messages: DataFrame,
    key: str,
    settings: Settings = DEFAULTS,
    busy_rows: int = BUSY_ROWS,
) -> DataFrame:
    """Build an SCD Type 2 table: one flat row per run of consecutive messages with the same converted value.

    ``version_no`` numbers a key's versions from 1, and ``messages`` is the run length. A version is
    valid from ``from_offset`` until ``to_offset``, which is NULL for the current version. ``deleted``
    indicates whether a tombstone closed it.
    """
    timeline = _Timeline(messages, key, settings, busy_rows)
    slice_window = timeline.within
    changes_df = timeline.rows.filter(_is_change()).withColumns(
        {
            "_end": lead(_build_end_marker()).over(slice_window),
            "version_no": F.count("msg_value").over(_cumulative_window(slice_window)),
        }
    )
    if timeline.is_sliced:
        changes_df = changes_df.join(
            _compute_cross_slice_state(timeline), [key, "_slice"], "left"
        ).withColumns(
            {
                "_end": coalesce("_end", "_later_end"),
                "version_no": col("version_no") + zeroifnull("_earlier"),
            }
        )
    end_marker = coalesce("_end", _build_open_end_marker(col("_size")))
    return changes_df.filter(isnotnull("msg_value")).select(
        key,
        "version_no",
        col("msg_offset").alias("from_offset"),
        end_marker["offset"].alias("to_offset"),
        (end_marker["n"] - col("_n")).alias("messages"),
        end_marker["tombstone"].alias("deleted"),
        "msg_value.*",
    )


class _Timeline:
    """Converted messages with a non-NULL key, exposed in ``rows`` along with each one's ``_previous`` value.

    ``_n`` is a message's rank among the ``_size`` messages in its ``_slice``. Only hot keys have nonzero slices.
    Values are read and converted once, whether or not there are hot keys.
    """

    def __init__(
        self, messages: DataFrame, key: str, settings: Settings, busy_rows: int
    ):
        self.key = key
        self.settings = settings
        self.within = Window.partitionBy(key, "_slice").orderBy(*MESSAGE_ORDER)
        self.across = Window.partitionBy(key).orderBy("_slice")

        keyed_df = messages.filter(isnotnull(key)).select(
            key, *MESSAGE_ORDER, "msg_value"
        )
        max_key_rows = (
            find_hot_keys(keyed_df, key, busy_rows).select(F.max("count")).first()[0]
        )
        self.is_sliced = max_key_rows is not None
        if self.is_sliced:
            with staged(
                compute_slice_boundaries(keyed_df, key, busy_rows, max_key_rows)
            ) as boundaries_df:
                # Deduplicate first: duplicates of one message can make a key hot, and slicing cannot split them.
                sliced_df = with_slices(
                    keyed_df.dropDuplicates([key, *MESSAGE_ORDER]), key, boundaries_df
                )
                self.rows = self._joined_up(stored(self._linked(sliced_df), "timeline"))
        else:
            # No deduplication shuffle is needed: redeliveries sort next to the original and count as unchanged.
            self.rows = self._linked(keyed_df.withColumn("_slice", lit(0)))

    def _linked(self, sliced_df: DataFrame) -> DataFrame:
        return (
            stringify_value(sliced_df, "msg_value", self.settings)
            .withColumns(
                {
                    "_previous": lag("msg_value").over(self.within),
                    "_n": dense_rank().over(self.within),
                }
            )
            .withColumn("_size", F.max("_n").over(_unbounded_window(self.within)))
        )

    def _joined_up(self, lagged_df: DataFrame) -> DataFrame:
        """Set ``_previous`` on each slice's first message to the last value of the preceding slice."""
        last_rows_df = lagged_df.filter("_slice > 0 AND _n = _size")
        previous_df = last_rows_df.select(
            self.key, "_slice", lag("msg_value").over(self.across).alias("_previous")
        )
        is_slice_start = expr("_slice > 0 AND _n = 1")
        first_rows_df = (
            lagged_df.filter(is_slice_start)
            .drop("_previous")
            .join(previous_df, [self.key, "_slice"])
        )
        return lagged_df.filter(~is_slice_start).unionByName(first_rows_df)


def compute_slice_boundaries(
    messages: DataFrame, key: str, busy_rows: int, largest: int
) -> DataFrame:
    """Compute ``_starts``, the ascending offsets that split each hot key's distinct messages into even slices.

    The target slice size is half of ``busy_rows`` or the square root of ``largest`` (the hottest key's
    row count), whichever is greater. This keeps both slice size and slice count small for very large keys.
    """
    slice_size = max(busy_rows // 2, math.isqrt(largest))
    num_slices = largest // slice_size + 1
    hot_keys_df = broadcast_if_small(find_hot_keys(messages, key, busy_rows))
    positions_df = (
        messages.select(key, *MESSAGE_ORDER)
        .join(hot_keys_df, key, "left_semi")
        .distinct()
    )
    percentiles = expr(
        f"array({', '.join(f'{index / num_slices}D' for index in range(1, num_slices))})"
    )
    quantiles_df = positions_df.groupBy(key).agg(
        percentile_approx("msg_offset", percentiles, 10 * num_slices).alias("_starts"),
        floor(num_slices * slice_size / F.count("*")).alias("_step"),
    )
    return quantiles_df.select(
        key,
        F.filter("_starts", lambda _, i: (i + 1) % col("_step") == 0).alias("_starts"),
    )


def with_slices(messages: DataFrame, key: str, boundaries_df: DataFrame) -> DataFrame:
    """Add a 1-based ``_slice`` by binary search over the key's boundaries, or 0 for keys not in ``boundaries_df``."""
    max_boundaries, total_slices = boundaries_df.select(
        F.max(size("_starts")), F.sum(size("_starts") + 1)
    ).first()
    df = messages.join(
        (
            broadcast(boundaries_df)
            if total_slices <= MAX_BROADCAST_ROWS
            else boundaries_df
        ),
        key,
        "left",
    )
    df = df.withColumn("_slice", isnotnull("_starts").cast("int"))
    for step in (2**bit for bit in reversed(range(max_boundaries.bit_length()))):
        should_advance = f"get(_starts, _slice + {step - 2}) <= msg_offset"
        df = df.withColumn("_slice", expr(f"_slice + IF({should_advance}, {step}, 0)"))
    return df.drop("_starts")


def _compute_cross_slice_state(timeline: _Timeline) -> DataFrame:
    """For each slice of a hot key, count the versions started in earlier slices and find the first change after it."""
    key = timeline.key
    cross_slice_window = timeline.across
    slices_df = (
        timeline.rows.filter("_slice > 0")
        .groupBy(key, "_slice")
        .agg(
            F.count("*").alias("_size"),
            count_if(_is_change() & isnotnull("msg_value")).alias("_versions"),
            F.min(when(_is_change(), _build_end_marker())).alias("_first"),
        )
        .withColumns(
            {
                "_start": F.sum("_size").over(_cumulative_window(cross_slice_window))
                - col("_size"),
                "_earlier": F.sum("_versions").over(
                    _cumulative_window(cross_slice_window)
                )
                - col("_versions"),
                "_total": F.sum("_size").over(_unbounded_window(cross_slice_window)),
            }
        )
    )
    # Message ranks are slice-relative. Make them key-relative to carry them across slices, then convert back.
    later_slices_window = (
        Window.partitionBy(key)
        .orderBy(desc("_slice"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    first_change = col("_first").withField("n", col("_first.n") + col("_start"))
    ends_df = slices_df.withColumn(
        "_end",
        coalesce(
            last(first_change, ignorenulls=True).over(later_slices_window),
            _build_open_end_marker(col("_total")),
        ),
    )
    later_end = col("_end").withField("n", col("_end.n") - col("_start"))
    return ends_df.select(key, "_slice", "_earlier", later_end.alias("_later_end"))


def _is_change() -> Column:
    return ~col("msg_value").eqNullSafe(col("_previous"))


def _build_end_marker() -> Column:
    """Build a struct that marks the current message as the end of the previous version."""
    return expr(
        "named_struct('n', CAST(_n AS BIGINT), 'offset', msg_offset, 'tombstone', msg_value IS NULL)"
    )


def _build_open_end_marker(count: Column) -> Column:
    """Build the end marker for a version that is still open after the last of ``count`` messages."""
    return struct(
        (count + 1).alias("n"),
        lit(None).cast("bigint").alias("offset"),
        lit(False).alias("tombstone"),
    )


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _unbounded_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
