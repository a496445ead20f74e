"""Helpers that join entries to race and result data and add the typed columns shared by most jobs.

Jobs apply only the joins they need, and Spark prunes unused columns. Cards and results are left joined,
so a missing match yields nulls instead of dropping the entry.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, expr

from paddock.functions import codes
from paddock.functions.keys import HORSE_KEY, RACE_KEY, RUNNER_KEY, extract_race_key
from paddock.functions.labels import Columns, decode
from paddock.functions.parsing import (
    date,
    integer,
    race_time_tenths,
    parse_local_timestamp,
)
from paddock.operators.joins import in_bounded_tasks, lookup, disable_broadcast
from paddock.sources.feeds import Feeds


def post_time() -> Column:
    """Parse a race card's start as Tokyo local time. Returns null if the date or time is missing or malformed."""
    return parse_local_timestamp("kaisai_nengappi", "hasso_jikoku")


def surface() -> Column:
    return decode("track_code1_dirtsiba", codes.SURFACE)


def finish() -> Column:
    return integer("kakutei_chakujun")


def race_window() -> WindowSpec:
    """Return a window partitioned by race. The key format limits each partition to 100 runners."""
    return Window.partitionBy(RACE_KEY)


def entries(feeds: Feeds) -> DataFrame:
    """Return all entries, whether or not they have run, with `race_code` and `race_day` added."""
    return feeds["race_entries"].withColumns(
        {RACE_KEY: extract_race_key(), "race_day": date("kaisai_nengappi")}
    )


def results(feeds: Feeds) -> DataFrame:
    """Return the runner results with `finish` and `time_tenths` added."""
    typed_columns = {"finish": finish(), "time_tenths": race_time_tenths("soha_time")}
    return feeds["runner_results"].withColumns(typed_columns)


def with_result(runners: DataFrame, feeds: Feeds) -> DataFrame:
    return runners.join(disable_broadcast(results(feeds)), RUNNER_KEY, "left")


def only_finishers(runners: DataFrame, feeds: Feeds) -> DataFrame:
    """Inner join runners to their results, keeping those with an official finish position of 1 or more."""
    return runners.join(
        disable_broadcast(results(feeds).filter("finish >= 1")), RUNNER_KEY
    )


def get_finishers(feeds: Feeds) -> DataFrame:
    return only_finishers(entries(feeds), feeds)


def with_card(runners: DataFrame, feeds: Feeds) -> DataFrame:
    """Add `post_time`, `distance`, `field_size`, `race_class` and `flat_or_jump` from the race card."""
    cards = feeds["race_cards"].select(
        RACE_KEY,
        post_time().alias("post_time"),
        integer("kyori").alias("distance"),
        integer("toroku_tosu").alias("field_size"),
        col("kyoso_joken_kubun").alias("race_class"),
        col("heichi_shogai_kubun").alias("flat_or_jump"),
    )
    return runners.join(disable_broadcast(cards), RACE_KEY, "left")


def with_race_result(
    runners: DataFrame, feeds: Feeds, derived: Columns | None = None
) -> DataFrame:
    """Add the race result with its `surface`. `derived` columns are computed once per race, not per runner."""
    race_results = feeds["race_results"].withColumns(
        {"surface": surface(), **(derived or {})}
    )
    return runners.join(disable_broadcast(race_results), RACE_KEY, "left")


def with_pedigree(runners: DataFrame, feeds: Feeds) -> DataFrame:
    return lookup(runners, disable_broadcast(feeds["pedigrees"]), [HORSE_KEY])


def timed_runs(feeds: Feeds) -> DataFrame:
    """Return finishers with a non-null time, surface and distance."""
    entry_count = feeds["race_entries"].count()
    runs = only_finishers(
        in_bounded_tasks(entries(feeds), entry_count, RUNNER_KEY), feeds
    )
    runs = (
        in_bounded_tasks(runs, entry_count, RACE_KEY)
        .transform(with_card, feeds)
        .transform(with_race_result, feeds)
    )
    return runs.filter(
        "time_tenths IS NOT NULL AND surface IS NOT NULL AND distance IS NOT NULL"
    )


def record_aggregates() -> Columns:
    """Return aggregates that count finishers' starts, wins and top-three finishes. Dead heats count in full."""
    return {
        "starts": expr("count(finish)"),
        "wins": expr("count_if(finish = 1)"),
        "top3": expr("count_if(finish <= 3)"),
    }
