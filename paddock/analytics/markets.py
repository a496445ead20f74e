"""Win market analytics: pre-race snapshots, odds drift and calibration."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, rank, timestamp_seconds, unix_seconds

from paddock.features.odds import (
    FORECAST_ODDS_COL,
    final_odds,
    quotes,
    get_valid_snapshots,
    with_forecast,
)
from paddock.features.runs import get_finishers, post_time, race_window
from paddock.functions.keys import (
    ODDS_RUNNER_KEY,
    RACE_KEY,
    RUNNER_KEY,
    extract_race_key,
)
from paddock.functions.times import time_bucket, tokyo_to_instant
from paddock.operators.distributions import value_distribution
from paddock.operators.joins import lookup
from paddock.operators.merge import deduplicate_by_key
from paddock.operators.sequences import with_previous
from paddock.sources.feeds import Feeds, Source

BETTING_LEAD_TIME = dt.timedelta(minutes=10)


def odds_calibration(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the implied probabilities of forecast and final odds with actual win rates, by odds decile.

    Deciles are exact. They are computed from counts per distinct odds value to avoid sorting all finishers.
    """
    feeds = Feeds(spark, source)
    market_window = Window.partitionBy(RACE_KEY, "odds_source")
    runner_odds = (
        with_forecast(get_finishers(feeds), feeds)
        .select(
            RACE_KEY,
            "finish",
            col(FORECAST_ODDS_COL).alias("forecast"),
            final_odds().alias("final"),
        )
        .unpivot([RACE_KEY, "finish"], ["forecast", "final"], "odds_source", "odds")
        .filter("odds >= 1")
        .withColumn(
            "chance", expr("1 / odds") / F.sum(expr("1 / odds")).over(market_window)
        )
    )
    per_value_aggs = [
        expr("count_if(finish = 1) AS wins"),
        expr("sum(chance) AS chances"),
    ]
    return (
        value_distribution(runner_odds, ["odds_source"], "odds", *per_value_aggs)
        .groupBy("odds_source", expr("1 + 10 * smaller DIV total AS decile"))
        .agg(
            expr("sum(equal) AS starts"),
            expr("sum(wins) AS wins"),
            expr("min(odds) AS min_odds"),
            expr("max(odds) AS max_odds"),
            expr("sum(chances) / sum(equal) AS implied_rate"),
            expr("sum(wins) / sum(equal) AS win_rate"),
        )
    )


def market_at_cutoff(
    spark: SparkSession, source: Source, lead_time: dt.timedelta = BETTING_LEAD_TIME
) -> DataFrame:
    """Reconstruct each race's win market as of `lead_time` (ten minutes by default) before post time."""
    feeds = Feeds(spark, source)
    cutoff = timestamp_seconds(
        unix_seconds(tokyo_to_instant(post_time())) - int(lead_time.total_seconds())
    )
    cutoffs = feeds["race_cards"].select(RACE_KEY, cutoff.alias("cutoff"))
    snapshots = (
        get_valid_snapshots(feeds["live_odds"])
        .withColumnRenamed(ODDS_RUNNER_KEY, RUNNER_KEY)
        .withColumn(RACE_KEY, extract_race_key())
    )
    pre_cutoff_snapshots = lookup(snapshots, cutoffs, [RACE_KEY], "inner").filter(
        "announced_at <= cutoff"
    )
    book_total = F.sum(expr("1 / odds")).over(race_window())
    return (
        deduplicate_by_key(
            pre_cutoff_snapshots, [RUNNER_KEY], [desc("announced_at"), "odds"]
        )
        .join(feeds["race_entries"], RUNNER_KEY, "left_semi")
        .select(
            RUNNER_KEY,
            col("announced_at").alias("quoted_at"),
            "odds",
            rank()
            .over(race_window().orderBy("odds"))
            .cast("long")
            .alias("market_rank"),
            book_total.alias("book_total"),
            (expr("1 / odds") / book_total).alias("win_chance"),
        )
    )


def odds_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise how each runner's live odds moved from the first quote to the final price."""
    feeds = Feeds(spark, source)
    time_buckets = [time_bucket("announced_at", 3600), time_bucket("announced_at", 1)]
    final_prices = feeds["runner_results"].select(
        col(RUNNER_KEY).alias(ODDS_RUNNER_KEY), final_odds().alias("final")
    )
    return (
        quotes(get_valid_snapshots(feeds["live_odds"]))
        .transform(
            with_previous,
            [ODDS_RUNNER_KEY],
            ["announced_at"],
            time_buckets,
            ["odds"],
            feeds["live_odds"],
        )
        .groupBy(ODDS_RUNNER_KEY)
        .agg(
            expr("count(*) AS quotes"),
            expr("min_by(odds, announced_at) AS first_odds"),
            expr("max_by(odds, announced_at) AS last_odds"),
            expr("min(odds) AS low_odds"),
            expr("max(odds) AS high_odds"),
            expr("count_if(odds < previous.odds) AS falls"),
            expr("count_if(odds > previous.odds) AS rises"),
            expr("min(odds / previous.odds) AS sharpest_ratio"),
        )
        .join(final_prices.filter("final >= 1"), ODDS_RUNNER_KEY, "left")
        .withColumn("final_ratio", col("final") / col("first_odds"))
        .drop("final")
    )
