"""Lag, running aggregates and row numbering for ordered sequences that may be too large for one task.

A plain window sends all rows of a key to one task. These operators first compute within *blocks*, which are
contiguous ranges of the sort order such as an hour or a key prefix, and then combine only one or two
boundary rows per block across blocks.
"""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    lag,
    lead,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from paddock.operators.joins import broadcast_if_small, lookup
from paddock.session import materialize, create_small_df

Order = Sequence[Column | str]

# Keys with more rows than this are treated as hot and split across tasks.
HOT_KEY_ROWS = 50_000


def with_previous(
    rows: DataFrame,
    keys: Sequence[str],
    order: Order,
    blocks: Sequence[Column],
    values: Sequence[str],
    census: DataFrame | None = None,
) -> DataFrame:
    """Add `previous`, a struct of the `values` from the key's preceding row, or null for its first row.

    `order` must be unique within a key, and null keys form their own group. Hot keys are detected by counting
    `rows`, or `census` if given, which should be a cheaper superset of `rows`. Only hot keys are split by
    `blocks`; all other keys use a single plain window.
    """
    hot_keys = (
        (rows if census is None else census)
        .groupBy(*keys)
        .count()
        .filter(col("count") > HOT_KEY_ROWS)
        .select(*keys)
    )
    hot_key_count = hot_keys.count()
    previous = lag(struct(*values)).over(Window.partitionBy(*keys).orderBy(*order))
    if not hot_key_count:
        return rows.withColumn("previous", previous)
    hot_keys = broadcast_if_small(materialize(hot_keys, "hot-keys"), hot_key_count)
    unskewed_df = lookup(rows, hot_keys, keys, "left_anti").withColumn(
        "previous", previous
    )
    return unskewed_df.unionByName(
        _lag_by_blocks(
            lookup(rows, hot_keys, keys, "left_semi"), keys, order, blocks, values
        )
    )


def _lag_by_blocks(
    rows: DataFrame,
    keys: Sequence[str],
    order: Order,
    blocks: Sequence[Column],
    values: Sequence[str],
) -> DataFrame:
    """Compute the lag hierarchically. `blocks` are ordered coarse to fine, each subdividing the previous one.

    Interior rows find their predecessor within the block. Only a block's first and last rows advance to the
    next coarser level, where the first row is matched with the last row of the preceding block.
    """
    rows = rows.withColumns({"_at_edge": lit(True), "previous": lit(None)})
    for depth in range(len(blocks), -1, -1):
        # Resolved rows only need separating from the boundary rows, so a hash of their block is a sufficient salt.
        salt = (
            [when(~col("_at_edge"), xxhash64(*blocks))] if depth < len(blocks) else []
        )
        partition_cols = {
            f"_group{level}": expr
            for level, expr in enumerate([*blocks[:depth], *salt])
        }
        window = Window.partitionBy(*keys, *partition_cols).orderBy(*order)
        lag_lead_cols = {
            "_before": lag(struct(*values)).over(window),
            "_after": lead(lit(True)).over(window),
        }
        updated_cols = {
            "previous": coalesce("previous", "_before"),
            "_at_edge": F.expr("_at_edge AND (_before IS NULL OR _after IS NULL)"),
        }
        rows = (
            rows.withColumns(partition_cols)
            .withColumns(lag_lead_cols)
            .withColumns(updated_cols)
            .drop(*partition_cols, *lag_lead_cols)
        )
    return rows.drop("_at_edge")


def _with_running_aggregate(
    rows: DataFrame,
    keys: Sequence[str],
    order: Order,
    block: Column,
    name: str,
    value: Column,
    agg_fn: Callable[[str], Column],
    combine_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    """Combine each block's running aggregate with that of all earlier blocks, carried on the block's first row."""
    block_window = Window.partitionBy(*keys, "_block").orderBy(*order)
    full_block_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    preceding_blocks_window = (
        Window.partitionBy(*keys, "_stays_in")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        rows.withColumns({"_block": block, "_value": value})
        .withColumns(
            {
                "_block_value": agg_fn("_value").over(full_block_window),
                "_stays_in": when(
                    row_number().over(block_window) > 1, struct("_block")
                ),
            }
        )
        .withColumn("_carried", agg_fn("_block_value").over(preceding_blocks_window))
        .withColumn(
            name,
            combine_fn(
                first("_carried").over(running_window),
                agg_fn("_value").over(running_window),
            ),
        )
        .drop("_block", "_value", "_block_value", "_stays_in", "_carried")
    )


def with_running_total(
    rows: DataFrame,
    keys: Sequence[str],
    order: Order,
    block: Column,
    name: str,
    value: Column,
) -> DataFrame:
    """Add the running sum of `value` per key, including the current row. Nulls count as 0."""
    return _with_running_aggregate(
        rows,
        keys,
        order,
        block,
        name,
        value,
        F.sum,
        lambda a, b: zeroifnull(a) + zeroifnull(b),
    )


def with_running_minimum(
    rows: DataFrame,
    keys: Sequence[str],
    order: Order,
    block: Column,
    name: str,
    value: Column,
) -> DataFrame:
    """Add the running minimum of `value` per key, including the current row. Nulls are ignored."""
    return _with_running_aggregate(rows, keys, order, block, name, value, F.min, least)


def with_row_number(rows: DataFrame, key: str, name: str) -> DataFrame:
    """Add a zero-based global row number ordered by a unique key, without moving all rows to one partition.

    Rows are range-sorted and materialised with their position in each partition, so recomputation cannot change
    the positions. Offsets derived from the partition row counts then convert them to global row numbers.
    """
    position_cols = {
        "_part": spark_partition_id(),
        "_place": monotonically_increasing_id(),
    }
    indexed_df = materialize(rows.orderBy(key).withColumns(position_cols), "numbering")
    partition_stats = sorted(
        indexed_df.groupBy("_part").agg(F.min("_place"), count("*")).collect()
    )
    start_indices = accumulate((size for _, _, size in partition_stats), initial=0)
    offsets = [
        (partition_id, start - min_id)
        for (partition_id, min_id, _), start in zip(partition_stats, start_indices)
    ]
    offsets_df = create_small_df(rows.sparkSession, offsets, "_part int, _shift bigint")
    return (
        indexed_df.join(broadcast_if_small(offsets_df, len(offsets)), "_part")
        .withColumn(name, col("_place") + col("_shift"))
        .drop("_part", "_place", "_shift")
    )
