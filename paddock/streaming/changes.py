"""Streaming jobs over the warehouse audit log."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import trunc
from pyspark.sql.types import StructType

from paddock.functions.times import to_utc_date
from paddock.operators.bursts import daily_bursts, merge_bursts_across_midnight
from paddock.session import new_scratch_path
from paddock.sources.feeds import Feeds, Source
from paddock.sources.job_log import REBUILD_TRIGGERS, Watch
from paddock.sources.tables import Table
from paddock.streaming.runner import CATCH_UP, Pace, follow

EVENT_SCHEMA = "log_id bigint, logged_at timestamp, job_kind string, table_name string"
BURST_SCHEMA = (
    "first_at timestamp, last_at timestamp, event_count bigint, last_log_id bigint"
)

QUIET_PERIOD = dt.timedelta(seconds=300)


def _monthly_table(
    spark: SparkSession,
    path: str,
    schema_ddl: str,
    timestamp_col: str,
    description: str,
) -> Table:
    """Return a table partitioned by the first day of the UTC month, since the log is much smaller than the feeds."""
    return Table(
        spark,
        path,
        StructType.fromDDL(schema_ddl),
        trunc(to_utc_date(timestamp_col), "month"),
        description,
    )


def _events_table(spark: SparkSession, path: str) -> Table:
    description = "Completed jobs that wrote a watched feed, once each."
    return _monthly_table(spark, path, EVENT_SCHEMA, "logged_at", description)


def _append_new_events(table: Table, events_df: DataFrame) -> list[str]:
    """Append events that are not already stored and return the batch's month partitions.

    Duplicates have the same timestamp, so only those partitions need to be checked.
    """
    months = table.days_of(events_df)
    if months:
        table.append(
            events_df.distinct().join(table.read(months), "log_id", "left_anti")
        )
    return months


def stream_change_events(
    spark: SparkSession,
    source: Source,
    target_dir: str | None = None,
    pace: Pace = CATCH_UP,
    watch: Watch = REBUILD_TRIGGERS,
) -> DataFrame:
    """Append deduplicated events for completed jobs that wrote to a watched table, and return all stored events."""
    output_dir = target_dir or new_scratch_path(spark, "change-events")
    events_table = _events_table(spark, f"{output_dir}/change_events")

    def process_batch(job_log_df: DataFrame, batch_id: int) -> None:
        _append_new_events(events_table, watch.events(job_log_df))

    follow(
        Feeds(spark, source),
        "job_log",
        f"{output_dir}/progress/change_events",
        process_batch,
        pace,
    )
    return events_table.read()


def stream_refresh_bursts(
    spark: SparkSession,
    source: Source,
    target_dir: str | None = None,
    pace: Pace = CATCH_UP,
    watch: Watch = REBUILD_TRIGGERS,
    quiet_period: dt.timedelta = QUIET_PERIOD,
) -> DataFrame:
    """Sessionize feed writes into bursts that each need one rebuild, and return the stored bursts.

    A burst ends after an inactivity gap longer than `quiet_period`. Each micro-batch recomputes the daily bursts
    for the months it touches. Merging them across midnight reads at most one row per quiet period, regardless of
    log volume.
    """
    output_dir = target_dir or new_scratch_path(spark, "refresh-bursts")
    events_table = _events_table(spark, f"{output_dir}/burst_events")
    daily_table = _monthly_table(
        spark,
        f"{output_dir}/daily_bursts",
        BURST_SCHEMA,
        "first_at",
        "Bursts cut at midnight UTC.",
    )
    description = "Bursts of writes to the watched feeds."
    bursts_table = Table(
        spark,
        f"{output_dir}/refresh_bursts",
        StructType.fromDDL(BURST_SCHEMA),
        description=description,
    )

    def process_batch(job_log_df: DataFrame, batch_id: int) -> None:
        months = _append_new_events(events_table, watch.events(job_log_df))
        if months:
            daily_table.replace_days(
                daily_bursts(
                    events_table.read(months), "logged_at", "log_id", quiet_period
                ),
                months,
            )
            bursts_table.replace(
                merge_bursts_across_midnight(daily_table.read(), "log_id", quiet_period)
            )

    follow(
        Feeds(spark, source),
        "job_log",
        f"{output_dir}/progress/refresh_bursts",
        process_batch,
        pace,
    )
    return bursts_table.read()
