"""Skew-tolerant joins and helpers for choosing a join strategy."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr

# A broadcast hash table of a million narrow rows takes tens of megabytes.
BROADCAST_ROW_LIMIT = 1_000_000

# Sorting this many narrow rows takes tens of megabytes.
ROWS_PER_TASK = 200_000


def disable_broadcast(table: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that neither side is broadcast. Use for tables that grow with the feeds.

    Spark estimates size from the compressed files and the fraction of columns selected. For a few columns of a
    wide feed the estimate is far too low, and a broadcast would collect millions of rows on the driver.
    """
    return table.hint("merge")


def in_bounded_tasks(rows: DataFrame, row_count: int, *keys: str) -> DataFrame:
    """Repartition by `keys` for a join or window, scaling partitions with `row_count`, an upper bound on the rows.

    Spark sizes tasks by compressed bytes, ignoring how many sorted copies of the rows they hold. It does not split
    the partitions created here, so keys must not be skewed. Inputs that fit the default parallelism are unchanged.
    """
    num_partitions = ceil(row_count / ROWS_PER_TASK)
    return (
        rows.repartition(num_partitions, *keys)
        if num_partitions > rows.sparkSession.sparkContext.defaultParallelism
        else rows
    )


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `rows` to `table`, which must have one row per join key, using null-safe equality.

    Adaptive query execution broadcasts `table` if it turns out to be small, and otherwise splits skewed
    partitions across tasks. Splitting requires both sides to come directly from a shuffle, which is not true of
    a plain join to an aggregate on the same keys. The null-safe comparison partitions by its own expressions,
    which forces a shuffle on both sides. Wrap a potentially large table in `disable_broadcast`.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return rows.join(table.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def broadcast_if_small(
    table: DataFrame, row_count: int, limit: int = BROADCAST_ROW_LIMIT
) -> DataFrame:
    """Broadcast a narrow table if `row_count` is at most `limit`; otherwise hint a sort-merge join."""
    return broadcast(table) if row_count <= limit else disable_broadcast(table)


def estimated_size_expr(table: DataFrame) -> Column:
    """Return the aggregate expression used by `estimate_size_bytes`, for per-group size estimates."""
    string_lengths = [
        f"nvl(octet_length({name}), 0)"
        for name, dtype in table.dtypes
        if dtype == "string"
    ]
    row_bytes = " + ".join([f"{16 * len(table.columns)}L", *string_lengths])
    return expr(f"nvl(sum({row_bytes}), 0)")


def estimate_size_bytes(table: DataFrame) -> int:
    """Estimate the in-memory size of a flat table, for when string columns make row count a poor proxy."""
    return table.select(estimated_size_expr(table)).first()[0]
