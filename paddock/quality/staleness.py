"""Measure how long loads that do not trigger a rebuild take to reach the marts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, desc, expr, substring

from paddock.functions.labels import any_of
from paddock.functions.times import time_bucket, format_local_timestamp
from paddock.operators.sequences import with_running_minimum
from paddock.sources.feeds import Feeds, Source
from paddock.sources.job_log import REBUILD_TRIGGERS, Watch

# Feeds that do not trigger a rebuild, mapped to their datasets.
UNMONITORED_FEEDS = {
    "runner_comments": "racing_feed",
    "forecast_odds": "racing_odds",
    "live_odds": "racing_odds",
}


def unwatched_feed_staleness(
    spark: SparkSession, source: Source, watch: Watch = REBUILD_TRIGGERS
) -> DataFrame:
    """Measure the lag from each write to the next rebuild, per unmonitored feed and month in Tokyo time.

    The job log is a single sequence with no partition key. Events are counted per timestamp, and the next
    trigger time is backfilled using a running minimum computed in hourly buckets.
    """
    write_flags = {
        feed: Watch(dataset, (feed,)).is_written()
        for feed, dataset in UNMONITORED_FEEDS.items()
    }
    flags = {"triggers": watch.is_written(), **write_flags}
    event_counts_df = (
        Feeds(spark, source)["job_log"]
        .withColumns(flags)
        .filter(any_of(map(col, flags)))
        .select("log_id", "logged_at", *flags)
        .distinct()
        .groupBy("logged_at")
        .agg(*(count_if(flag).alias(flag) for flag in flags))
    )
    next_trigger_df = with_running_minimum(
        event_counts_df,
        keys=[],
        order=[desc("logged_at")],
        block=time_bucket("logged_at", 3600),
        name="picked_up_at",
        value=expr("if(triggers > 0, logged_at, NULL)"),
    )
    return (
        next_trigger_df.withColumns(
            {
                "month": substring(format_local_timestamp(col("logged_at")), 1, 7),
                "wait": expr(
                    "(unix_micros(picked_up_at) - unix_micros(logged_at)) DIV 1000000"
                ),
            }
        )
        .unpivot(["month", "wait"], list(write_flags), "table_name", "events")
        .filter("events > 0")
        .groupBy("table_name", "month")
        .agg(
            expr("sum(events) AS writes"),
            expr("sum(if(wait IS NULL, events, 0)) AS still_waiting"),
            expr("max(wait) AS max_wait_seconds"),
            expr(
                "sum(wait * events) / sum(if(wait IS NULL, NULL, events)) AS mean_wait_seconds"
            ),
        )
    )
