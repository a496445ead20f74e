"""Detect feed rows that would duplicate runners in a join, become orphaned from their race or break an export."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit

from paddock.functions.keys import (
    HORSE_KEY,
    ODDS_RUNNER_KEY,
    RACE_KEY,
    RACE_KEY_LENGTH,
    RUNNER_KEY,
)
from paddock.operators.joins import lookup, disable_broadcast
from paddock.operators.merge import union_by_name
from paddock.quality import rules
from paddock.session import materialize, run_concurrently, new_scratch_path
from paddock.sources.feeds import Feeds, Source
from paddock.sources.schemas import FEEDS, get_key_column
from paddock.sources.tables import Table

ROW_RULES = (
    rules.UNLISTED_VENUE,
    rules.MISSING_POST_TIME,
    rules.MALFORMED_POST_TIME,
    rules.NO_HORSE,
    rules.MALFORMED_FORECAST,
)

# Referential integrity checks, as (feed, rule name, foreign key expression, parent feed).
FOREIGN_KEY_RULES = (
    (
        "race_entries",
        "no_card",
        f"substr({RUNNER_KEY}, 1, {RACE_KEY_LENGTH})",
        "race_cards",
    ),
    ("race_entries", "no_pedigree", HORSE_KEY, "pedigrees"),
    ("race_results", "no_card", RACE_KEY, "race_cards"),
    ("runner_results", "no_entry", RUNNER_KEY, "race_entries"),
    ("runner_comments", "no_entry", RUNNER_KEY, "race_entries"),
    ("forecast_odds", "no_entry", ODDS_RUNNER_KEY, "race_entries"),
    ("live_odds", "no_entry", ODDS_RUNNER_KEY, "race_entries"),
)

# Uniqueness constraints that are not enforced upstream, as (feed, rule name, key column).
UNIQUENESS_RULES = (("forecast_odds", "repeated_key", ODDS_RUNNER_KEY),)


def _find_key_violations(feeds: Feeds) -> DataFrame:
    """Return unmatched foreign keys and duplicate keys as (`feed`, `rule`, `value`). Only key columns are read."""
    violations = []
    for feed, rule_name, foreign_key, parent_feed in FOREIGN_KEY_RULES:
        child_keys_df = (
            feeds[feed].selectExpr(f"{foreign_key} AS value").dropna().distinct()
        )
        parent_keys_df = feeds[parent_feed].selectExpr(
            f"{get_key_column(parent_feed)} AS value"
        )
        violations.append(
            (
                feed,
                rule_name,
                child_keys_df.join(
                    disable_broadcast(parent_keys_df), "value", "left_anti"
                ),
            )
        )
    for feed, rule_name, key_column in UNIQUENESS_RULES:
        violations.append(
            (
                feed,
                rule_name,
                feeds[feed]
                .groupBy(col(key_column).alias("value"))
                .count()
                .filter("count > 1"),
            )
        )
    return union_by_name(
        df.selectExpr(f"'{feed}' AS feed", f"'{rule_name}' AS rule", "value")
        for feed, rule_name, df in violations
    )


def find_invalid_rows(feeds: Feeds) -> dict[str, DataFrame]:
    """Return each feed's invalid rows with all their columns, once per violated `rule`.

    The invalid keys are materialized first so that Spark knows their size, which is usually small, and can
    look up their rows without shuffling the wide feeds.
    """
    violations = [
        (rule.feed, rule.name, feeds[rule.feed].filter(rule.is_broken()))
        for rule in ROW_RULES
    ]
    key_violations_df = materialize(
        _find_key_violations(feeds).hint("rebalance"), "bad-values"
    )
    for feed, rule_name, key_expr, *_ in (*FOREIGN_KEY_RULES, *UNIQUENESS_RULES):
        invalid_keys_df = key_violations_df.filter(
            (col("feed") == feed) & (col("rule") == rule_name)
        ).select("value")
        invalid_df = lookup(
            feeds[feed].withColumn("value", expr(key_expr)),
            invalid_keys_df,
            ["value"],
            "left_semi",
        )
        violations.append((feed, rule_name, invalid_df.drop("value")))
    dfs_by_feed = {}
    for feed, rule_name, invalid_df in violations:
        dfs_by_feed.setdefault(feed, []).append(
            invalid_df.withColumn("rule", lit(rule_name))
        )
    return {feed: union_by_name(dfs) for feed, dfs in dfs_by_feed.items()}


def validate_source_feeds(
    spark: SparkSession, source: Source, target_dir: str | None = None
) -> DataFrame:
    """Validate the eight feeds and return the number of invalid rows per feed, key and rule.

    Raises `SchemaError` if a column is missing. Invalid rows are written in full to `quarantine/FEED`, and
    the totals per feed and rule to `violation_counts`.
    """
    feeds = Feeds(spark, source).check(*FEEDS)
    target_dir = target_dir or new_scratch_path(spark, "validation")

    def quarantine_rows(feed: str, invalid_df: DataFrame) -> DataFrame:
        table = Table(spark, f"{target_dir}/quarantine/{feed}")
        table.replace(invalid_df.hint("rebalance"))
        return table.read().select(
            lit(feed).alias("table_name"),
            col(get_key_column(feed)).alias("row_key"),
            "rule",
        )

    quarantined_dfs = run_concurrently(
        spark,
        [partial(quarantine_rows, *item) for item in find_invalid_rows(feeds).items()],
    )
    violations_df = union_by_name(quarantined_dfs)
    row_count = count("*").alias("row_count")
    totals_df = violations_df.groupBy("table_name", "rule").agg(row_count)
    Table(spark, f"{target_dir}/violation_counts").replace(totals_df)
    return violations_df.groupBy("table_name", "row_key", "rule").agg(row_count)
