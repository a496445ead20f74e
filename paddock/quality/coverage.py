"""Completeness metrics for the source feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from paddock.functions.keys import (
    DAY_KEY_LENGTH,
    HORSE_KEY,
    RACE_KEY,
    RUNNER_KEY,
    key_prefix,
    extract_race_key,
)
from paddock.functions.parsing import integer
from paddock.operators.joins import lookup
from paddock.operators.merge import union_by_name
from paddock.sources.feeds import Feeds, Source
from paddock.sources.schemas import get_key_column

RUNNER_FEEDS = {
    "result": "runner_results",
    "comment": "runner_comments",
    "forecast": "forecast_odds",
    "live_odds": "live_odds",
}
COVERAGE_FEEDS = ("result", "pedigree", "comment", "forecast", "live_odds")


def _feed_flags_per_runner(feeds: Feeds) -> DataFrame:
    """Return one row per runner key in any feed, with a presence flag per feed. One shuffle replaces five joins."""
    pedigrees_df = feeds["pedigrees"].selectExpr(HORSE_KEY, "true AS pedigree")
    entries_df = lookup(
        feeds["race_entries"].selectExpr(RUNNER_KEY, HORSE_KEY, "true AS entry"),
        pedigrees_df,
        [HORSE_KEY],
    )
    presence_dfs = [
        feeds[feed].selectExpr(
            f"{get_key_column(feed)} AS {RUNNER_KEY}", f"true AS {flag}"
        )
        for flag, feed in RUNNER_FEEDS.items()
    ]
    flag_aggs = [
        expr(f"count({flag}) > 0 AS {flag}") for flag in ("entry", *COVERAGE_FEEDS)
    ]
    return (
        union_by_name([entries_df, *presence_dfs]).groupBy(RUNNER_KEY).agg(*flag_aggs)
    )


def feed_coverage_by_day(spark: SparkSession, source: Source) -> DataFrame:
    """Count per race day the cards and entries with a match in each related feed, to detect late-arriving data."""
    feeds = Feeds(spark, source)
    runners_df = (
        _feed_flags_per_runner(feeds)
        .filter("entry OR result")
        .withColumn(RACE_KEY, extract_race_key())
    )
    cards_df = feeds["race_cards"].select(
        RACE_KEY, lit(True).alias("card"), integer("toroku_tosu").alias("declared")
    )
    race_results_df = feeds["race_results"].selectExpr(RACE_KEY, "true AS race_result")
    race_coverage_df = (
        union_by_name([runners_df, cards_df, race_results_df])
        .groupBy(RACE_KEY)
        .agg(
            expr("count(card) > 0 AS card"),
            expr("count(race_result) > 0 AS race_result"),
            expr("max(declared) AS declared"),
            expr("count_if(entry) AS entries"),
            *(expr(f"count_if(entry AND {flag}) AS {flag}") for flag in COVERAGE_FEEDS),
            expr("count_if(NOT entry) AS orphans"),
        )
    )
    return race_coverage_df.groupBy(
        key_prefix(DAY_KEY_LENGTH, RACE_KEY).alias("race_day")
    ).agg(
        expr("count_if(card) AS cards"),
        expr("count_if(card AND race_result) AS cards_with_result"),
        expr("count_if(card AND NOT declared <=> entries) AS field_mismatches"),
        expr("sum(entries) AS entries"),
        expr("sum(if(card, entries, 0)) AS with_card"),
        *(F.sum(flag).alias(f"with_{flag}") for flag in COVERAGE_FEEDS),
        expr("sum(orphans) AS orphan_results"),
    )
