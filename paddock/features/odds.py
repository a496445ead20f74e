"""Forecast, live and final win odds. The odds feeds contain duplicate keys, so each is deduplicated before joining."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_last, substring, when

from paddock.features.runs import with_result
from paddock.functions.keys import ODDS_RUNNER_KEY, RUNNER_KEY
from paddock.functions.labels import Columns, named
from paddock.functions.parsing import decimal, integer, tenths
from paddock.functions.times import format_local_timestamp
from paddock.operators.joins import disable_broadcast
from paddock.operators.merge import deduplicate_by_key
from paddock.sources.feeds import Feeds, Source

FORECAST_RANK_COL = "yosou_tansho_ninkijun_num"
FORECAST_ODDS_COL = "yosou_tansho_odds_float"

# Sentinel popularity codes that indicate a withdrawn runner rather than a rank.
WITHDRAWN_CODES = ("34", "35")


def deduplicate_forecasts(feeds: Feeds) -> DataFrame:
    """Return one forecast per runner, preferring the best rank and then the lowest odds."""
    forecasts = feeds["forecast_odds"].select(
        col(ODDS_RUNNER_KEY).alias(RUNNER_KEY),
        integer("yosou_tan_ninki").alias(FORECAST_RANK_COL),
        decimal("yosou_tan_odds").alias(FORECAST_ODDS_COL),
    )
    return deduplicate_by_key(
        forecasts,
        [RUNNER_KEY],
        [asc_nulls_last(FORECAST_RANK_COL), asc_nulls_last(FORECAST_ODDS_COL)],
    )


def with_forecast(runners: DataFrame, feeds: Feeds) -> DataFrame:
    return runners.join(
        disable_broadcast(deduplicate_forecasts(feeds)), RUNNER_KEY, "left"
    )


def parse_odds_snapshots(live_odds: DataFrame) -> DataFrame:
    """Parse live odds into `announced_at`, `odds` and `popularity`. Unparseable values become null."""
    return live_odds.select(
        ODDS_RUNNER_KEY,
        col("happyo_tsukihi_jifun").alias("announced_at"),
        decimal("tansho_odds").alias("odds"),
        integer("tansho_ninkijun").alias("popularity"),
    )


def latest_snapshots(rows: DataFrame) -> DataFrame:
    """Return each runner's latest full row from `parse_odds_snapshots`. Null timestamps sort last."""
    order_by = [
        desc_nulls_last("announced_at"),
        asc_nulls_last("odds"),
        asc_nulls_last("popularity"),
    ]
    return deduplicate_by_key(rows, [ODDS_RUNNER_KEY], order_by)


def get_valid_snapshots(live_odds: DataFrame) -> DataFrame:
    """Return snapshots with a timestamp and odds of at least 1. Rows are not unique per runner and timestamp."""
    return (
        parse_odds_snapshots(live_odds)
        .filter("announced_at IS NOT NULL AND odds >= 1")
        .drop("popularity")
    )


def quotes(valid_snapshots: DataFrame) -> DataFrame:
    """Aggregate the output of `get_valid_snapshots` to the lowest odds per runner and announcement time."""
    return valid_snapshots.groupBy(ODDS_RUNNER_KEY, "announced_at").agg(
        F.min("odds").alias("odds")
    )


def latest_odds_columns() -> Columns:
    """Return the output table columns for a runner's latest snapshot."""
    return {
        "sokuhou_tansho_ninkijun_num": col("popularity"),
        "sokuhou_tansho_odds_float": col("odds"),
        "sokuhou_happyo_tsukihi_jifun": substring(
            format_local_timestamp(col("announced_at")), -8, 5
        ),
    }


def with_latest_odds(runners: DataFrame, feeds: Feeds) -> DataFrame:
    latest_odds = latest_snapshots(parse_odds_snapshots(feeds["live_odds"]))
    latest_odds = latest_odds.select(
        col(ODDS_RUNNER_KEY).alias(RUNNER_KEY), *named(latest_odds_columns())
    )
    return runners.join(disable_broadcast(latest_odds), RUNNER_KEY, "left")


def final_odds() -> Column:
    return tenths("tansho_odds")


def final_odds_columns() -> Columns:
    """Return the final popularity and odds columns from a runner's result. Withdrawn runners get popularity 0."""
    is_withdrawn = col("tansho_ninkijun").isin(*WITHDRAWN_CODES)
    return {
        "kakutei_tansho_ninkijun": when(is_withdrawn, "00").otherwise(
            col("tansho_ninkijun")
        ),
        "kakutei_tansho_ninkijun_num": when(is_withdrawn, 0).otherwise(
            integer("tansho_ninkijun")
        ),
        "kakutei_tansho_odds_float": final_odds(),
    }


def runner_odds(spark: SparkSession, source: Source) -> DataFrame:
    """Join the forecast, latest live and final odds to each entry, returning exactly one row per entry."""
    feeds = Feeds(spark, source)
    runners = feeds["race_entries"].select(RUNNER_KEY).transform(with_forecast, feeds)
    runners = with_latest_odds(runners, feeds)
    return with_result(runners, feeds).select(
        *runners.columns, *named(final_odds_columns())
    )
