"""Sessionisation of a single event sequence that has no partition key.

A burst (session) has the columns `first_at`, `last_at`, `event_count` and `last_{id}`, the maximum id at `last_at`.
Consecutive events belong to the same burst if they are at most `max_gap` apart.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count_if,
    lag,
    max_by,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from paddock.functions.times import time_bucket, to_utc_date


def _aggregate_bursts(
    partial_bursts: DataFrame, last_id_col: str, *group_cols: Column | str
) -> DataFrame:
    bursts = partial_bursts.groupBy(*group_cols).agg(
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("event_count").alias("event_count"),
        max_by(last_id_col, struct("last_at", last_id_col)).alias(last_id_col),
    )
    return bursts.select("first_at", "last_at", "event_count", last_id_col)


def _merge_adjacent_bursts(
    partial_bursts: DataFrame,
    last_id_col: str,
    max_gap: dt.timedelta,
    partition_key: Column,
) -> DataFrame:
    """Merge bursts that share a `partition_key` and are at most `max_gap` apart. Input bursts must not overlap."""
    window = Window.partitionBy("_scope").orderBy("first_at")
    gap_micros = unix_micros("first_at") - unix_micros(lag("last_at").over(window))
    numbered_df = (
        partial_bursts.withColumn("_scope", partition_key)
        .withColumn("_opens", gap_micros > max_gap // dt.timedelta(microseconds=1))
        .withColumn("_burst", count_if("_opens").over(window))
    )
    return _aggregate_bursts(numbered_df, last_id_col, "_scope", "_burst")


def daily_bursts(
    events: DataFrame, time_col: str, id_col: str, max_gap: dt.timedelta
) -> DataFrame:
    """Group events into bursts within each UTC day. `max_gap` must be at least one second.

    Events in the same `max_gap`-wide time bucket always share a burst, so they are pre-aggregated before the
    shuffle. This reduces each day to a few hundred rows, however skewed the events are.
    """
    last_id_col = f"last_{id_col}"
    single_event_bursts = events.selectExpr(
        f"{time_col} AS first_at",
        f"{time_col} AS last_at",
        "1L AS event_count",
        f"{id_col} AS {last_id_col}",
    )
    day = to_utc_date("first_at")
    buckets = _aggregate_bursts(
        single_event_bursts,
        last_id_col,
        day,
        time_bucket("first_at", int(max_gap.total_seconds())),
    )
    return _merge_adjacent_bursts(buckets, last_id_col, max_gap, day)


def merge_bursts_across_midnight(
    bursts: DataFrame, id_col: str, max_gap: dt.timedelta
) -> DataFrame:
    """Merge `daily_bursts` that continue into the next day. Only bursts near midnight share a cross-day partition."""
    max_gap_micros = max_gap // dt.timedelta(microseconds=1)
    earliest_date = to_utc_date(
        timestamp_micros(unix_micros("first_at") - max_gap_micros)
    )
    latest_date = to_utc_date(timestamp_micros(unix_micros("last_at") + max_gap_micros))
    return _merge_adjacent_bursts(
        bursts,
        f"last_{id_col}",
        max_gap,
        when(earliest_date == latest_date, earliest_date),
    )
