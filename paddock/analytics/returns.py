"""Backtests of race results and flat-stake betting returns by signal.

Returns use the payout matched to each runner. A return of 1 breaks even.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    least,
    lit,
    nullif,
    when,
    year,
)

from paddock.features import partner, tips
from paddock.features.payouts import BET_TYPES, STAKE, with_matched_payouts
from paddock.features.previous import with_previous_entry
from paddock.features.runs import (
    entries,
    get_finishers,
    only_finishers,
    record_aggregates,
    with_card,
    with_result,
)
from paddock.features.workouts import Workout, with_main_workout
from paddock.functions import codes
from paddock.functions.keys import HORSE_KEY, RACE_KEY, RUNNER_KEY
from paddock.functions.labels import decode, first_match, named
from paddock.operators.joins import disable_broadcast
from paddock.sources.feeds import Feeds, Source

NOT_APPLICABLE = "-"
MAX_REST_WEEKS = 9


def record_and_return_aggregates() -> list[Column]:
    """Build result count and betting return aggregates. Requires finishers joined to their matched payouts."""
    returns = {
        f"{bet.name}_return": F.sum(f"matched_{bet.name}") / (count("*") * STAKE)
        for bet in BET_TYPES
    }
    return named(record_aggregates() | returns)


def _fill_not_applicable(value: Column) -> Column:
    return coalesce(nullif(value, lit("")), lit(NOT_APPLICABLE))


def _label_comparison(
    left: Column, right: Column, lt_label: str, eq_label: str, gt_label: str
) -> Column:
    return first_match(
        [(left < right, lt_label), (left == right, eq_label), (left > right, gt_label)]
    )


def tip_mark_returns(spark: SparkSession, source: Source) -> DataFrame:
    """Backtest tip marks by year. Marks are assigned before the race, so a non-finisher's mark is not reassigned."""
    feeds = Feeds(spark, source)
    return (
        with_result(entries(feeds), feeds)
        .transform(tips.with_marks, feeds)
        .filter("finish >= 1 AND race_day IS NOT NULL")
        .transform(with_matched_payouts, feeds)
        .groupBy(
            year("race_day").cast("long").alias("year"),
            _fill_not_applicable(col(tips.MARK_COL)).alias("mark"),
        )
        .agg(count_distinct(RACE_KEY).alias("races"), *record_and_return_aggregates())
    )


def workout_signal_returns(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate results and returns by the main workout's rider, course, effort, trend and finishing pace."""
    feeds = Feeds(spark, source)
    workout = Workout()
    laps = workout.hill_laps()
    signals = {
        "rider": workout.rider_kind(),
        "course": workout.course_label(),
        "effort": decode(workout.name("ashiiro"), codes.EFFORT, keep_unlisted=True),
        "trend": decode(workout.name("yajirushi"), codes.TREND),
        "hill_pace": when(
            workout.hill,
            _label_comparison(
                F.round(laps[1], 1), F.round(laps[2], 1), "faster", "even", "slower"
            ),
        ),
    }
    return (
        with_main_workout(entries(feeds))
        .filter("slot IS NOT NULL")
        .withColumns(
            {signal: _fill_not_applicable(value) for signal, value in signals.items()}
        )
        .transform(only_finishers, feeds)
        .transform(with_matched_payouts, feeds)
        .unpivot(
            ["finish", "matched_win", "matched_place"],
            list(signals),
            "signal",
            "signal_value",
        )
        .groupBy("signal", "signal_value")
        .agg(*record_and_return_aggregates())
    )


def partner_outcome_returns(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate results and returns by the outcome against the workout partner and that partner's class."""
    feeds = Feeds(spark, source)
    partner_class = _fill_not_applicable(col("chokyo_awase_uma_kaku_kubun"))
    return (
        get_finishers(feeds)
        .join(disable_broadcast(partner.get_partner_races(feeds)), RUNNER_KEY, "left")
        .transform(with_matched_payouts, feeds)
        .groupBy(
            partner.outcome().alias("outcome"), partner_class.alias("partner_class")
        )
        .agg(*record_and_return_aggregates())
    )


def condition_change_returns(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate results and returns by distance change, surface change and weeks of rest since the last entry."""
    feeds = Feeds(spark, source)
    comparison_cols = ["race_day", "distance", "surface"]
    surface = col("surface")
    previous_surface = col("previous.surface")
    changes = {
        "distance_change": _label_comparison(
            col("distance"), col("previous.distance"), "shorter", "same", "longer"
        ),
        "surface_change": first_match(
            [
                (surface == previous_surface, "same"),
                (
                    surface != previous_surface,
                    decode("surface", {codes.DIRT: "to_dirt", codes.TURF: "to_turf"}),
                ),
            ]
        ),
    }
    rest_weeks = F.round(datediff("race_day", "previous.race_day") / 7).cast("long")
    return (
        entries(feeds)
        .transform(with_card, feeds)
        .dropna(subset=[HORSE_KEY, "post_time"])
        .transform(with_matched_payouts, feeds)
        .select(
            RUNNER_KEY,
            HORSE_KEY,
            "post_time",
            *comparison_cols,
            "matched_win",
            "matched_place",
        )
        .transform(with_previous_entry, feeds, comparison_cols)
        .filter("previous IS NOT NULL")
        .transform(only_finishers, feeds)
        .groupBy(
            *(
                coalesce(change, lit("unknown")).alias(name)
                for name, change in changes.items()
            ),
            least(rest_weeks, lit(MAX_REST_WEEKS)).alias("rest_weeks"),
        )
        .agg(*record_and_return_aggregates())
    )
