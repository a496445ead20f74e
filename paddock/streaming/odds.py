"""Streaming jobs over live odds. Tables are partitioned by race day; each batch writes only changed partitions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, min_by, size, struct, window
from pyspark.sql.types import StructType

from paddock.features import odds
from paddock.features.runs import entries, with_card
from paddock.functions.keys import (
    ODDS_RUNNER_KEY,
    RACE_KEY,
    RUNNER_KEY,
    race_day_of,
    extract_race_key,
)
from paddock.functions.times import time_bucket, tokyo_to_instant
from paddock.operators.joins import lookup
from paddock.session import materialize, new_scratch_path
from paddock.sources.feeds import Feeds, Source
from paddock.sources.tables import Table
from paddock.streaming.runner import CATCH_UP, Pace, follow

QUOTE_SCHEMA = "race_uma_code string, announced_at timestamp, odds double"
SNAPSHOT_SCHEMA = f"{QUOTE_SCHEMA}, popularity bigint"
WINDOW_SCHEMA = """race_code string, window_start timestamp, quotes bigint, runners bigint, low_odds double,
    favourite string, last_quote_at timestamp"""
ALERT_SCHEMA = """race_code_uma string, first_plunge_at timestamp, odds double, forecast_odds double,
    minutes_to_post bigint, low_odds double"""

WINDOW_SECONDS = 600
PLUNGE_FACTOR = 2


def _race_day_table(
    spark: SparkSession, path: str, schema_ddl: str, description: str
) -> Table:
    schema = StructType.fromDDL(schema_ddl)
    return Table(spark, path, schema, race_day_of(schema.names[0]), description)


def stream_latest_odds(
    spark: SparkSession,
    source: Source,
    target_dir: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Upsert each runner's latest odds snapshot and return the table. Late data never overwrites a newer snapshot."""
    output_dir = target_dir or new_scratch_path(spark, "latest-odds")
    latest_table = _race_day_table(
        spark,
        f"{output_dir}/latest_odds",
        SNAPSHOT_SCHEMA,
        "Newest live odds per runner.",
    )

    def process_batch(live_odds_df: DataFrame, batch_id: int) -> None:
        latest_table.merge(
            odds.parse_odds_snapshots(live_odds_df),
            ODDS_RUNNER_KEY,
            odds.latest_snapshots,
        )

    follow(
        Feeds(spark, source),
        "live_odds",
        f"{output_dir}/progress/latest_odds",
        process_batch,
        pace,
    )
    return latest_table.read()


def aggregate_market_windows(quotes_df: DataFrame) -> DataFrame:
    """Compute market activity and the runner with the lowest odds per race and announcement-time window."""
    return (
        quotes_df.groupBy(
            extract_race_key(ODDS_RUNNER_KEY).alias(RACE_KEY),
            window("announced_at", f"{WINDOW_SECONDS} seconds"),
        )
        .agg(
            count("*").alias("quotes"),
            size(collect_set(ODDS_RUNNER_KEY)).alias("runners"),
            F.min("odds").alias("low_odds"),
            min_by(ODDS_RUNNER_KEY, struct("odds", ODDS_RUNNER_KEY)).alias("favourite"),
            F.max("announced_at").alias("last_quote_at"),
        )
        .withColumn("window_start", col("window.start"))
        .drop("window")
    )


def _filter_to_matching_windows(quotes_df: DataFrame, other_df: DataFrame) -> DataFrame:
    """Return the quotes whose race and time window also appear in `other_df`."""
    join_keys = {
        RACE_KEY: extract_race_key(ODDS_RUNNER_KEY),
        "period": time_bucket("announced_at", WINDOW_SECONDS),
    }
    windows_df = other_df.withColumns(join_keys).select(*join_keys).distinct()
    return lookup(
        quotes_df.withColumns(join_keys), windows_df, list(join_keys), "left_semi"
    ).drop(*join_keys)


def stream_odds_windows(
    spark: SparkSession,
    source: Source,
    target_dir: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Maintain and return each race's favourite and market activity in ten-minute tumbling windows.

    Counts cannot be updated incrementally without knowing which quotes they include, so the quotes are stored too.
    Each micro-batch appends quotes that are new or have lower odds, and recomputes only the windows it touches.
    """
    output_dir = target_dir or new_scratch_path(spark, "odds-windows")
    quotes_table = _race_day_table(
        spark,
        f"{output_dir}/quotes",
        QUOTE_SCHEMA,
        "Prices; the least of a time is the quote.",
    )
    windows_table = _race_day_table(
        spark,
        f"{output_dir}/odds_windows",
        WINDOW_SCHEMA,
        "Market per race and window.",
    )

    def process_batch(live_odds_df: DataFrame, batch_id: int) -> None:
        incoming_df = materialize(
            odds.quotes(odds.get_valid_snapshots(live_odds_df)), "quotes"
        )
        days = quotes_table.days_of(incoming_df)
        existing_df = _filter_to_matching_windows(quotes_table.read(days), incoming_df)
        merged_df = odds.quotes(existing_df.union(incoming_df))
        new_df = materialize(merged_df.subtract(existing_df), "quotes")
        if not new_df.isEmpty():
            quotes_table.append(new_df)
        windows_table.update(
            aggregate_market_windows(merged_df), days, RACE_KEY, "window_start"
        )

    follow(
        Feeds(spark, source),
        "live_odds",
        f"{output_dir}/progress/odds_windows",
        process_batch,
        pace,
    )
    return windows_table.read()


def detect_odds_plunges(prices_df: DataFrame, feeds: Feeds) -> DataFrame:
    """Return an alert for each price announced before post time that is at most half the runner's forecast odds."""
    forecasts_df = (
        entries(feeds)
        .transform(odds.with_forecast, feeds)
        .transform(with_card, feeds)
        .select(
            RUNNER_KEY,
            col(odds.FORECAST_ODDS_COL).alias("forecast_odds"),
            tokyo_to_instant(col("post_time")).alias("off_at"),
        )
    )
    return (
        lookup(prices_df, forecasts_df, [RUNNER_KEY], "inner")
        .filter(f"announced_at < off_at AND odds * {PLUNGE_FACTOR} <= forecast_odds")
        .selectExpr(
            RUNNER_KEY,
            "announced_at AS first_plunge_at",
            "odds",
            "forecast_odds",
            "(unix_micros(off_at) - unix_micros(announced_at)) DIV 60000000 AS minutes_to_post",
            "odds AS low_odds",
        )
    )


def earliest_alerts(alerts: DataFrame) -> DataFrame:
    """Return each runner's earliest alert, with the minimum odds across all of that runner's alerts."""
    first_alert = F.min(
        struct("first_plunge_at", "odds", "forecast_odds", "minutes_to_post")
    )
    aggregated_df = alerts.groupBy(RUNNER_KEY).agg(
        first_alert.alias("first"), F.min("low_odds").alias("low_odds")
    )
    return aggregated_df.select(RUNNER_KEY, "first.*", "low_odds")


def stream_odds_plunges(
    spark: SparkSession,
    source: Source,
    target_dir: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Maintain and return one alert per runner whose live odds fell to half its forecast or less before the race.

    Each micro-batch reads entries, race cards and forecasts only for the race days it contains.
    """
    static_feeds = ("race_entries", "race_cards", "forecast_odds")
    feeds = Feeds(spark, source).check(*static_feeds)
    output_dir = target_dir or new_scratch_path(spark, "odds-plunges")
    alerts_table = _race_day_table(
        spark,
        f"{output_dir}/odds_plunges",
        ALERT_SCHEMA,
        "First odds plunge per runner.",
    )

    def process_batch(live_odds_df: DataFrame, batch_id: int) -> None:
        prices_df = odds.get_valid_snapshots(live_odds_df).withColumnRenamed(
            ODDS_RUNNER_KEY, RUNNER_KEY
        )
        plunges_df = detect_odds_plunges(
            prices_df, feeds.on_days(alerts_table.days_of(prices_df), *static_feeds)
        )
        alerts_table.merge(
            materialize(earliest_alerts(plunges_df), "alerts"),
            RUNNER_KEY,
            earliest_alerts,
        )

    follow(
        feeds, "live_odds", f"{output_dir}/progress/odds_plunges", process_batch, pace
    )
    return alerts_table.read()
