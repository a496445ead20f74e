"""Subtotals, historical backfills and leaderboards for trainers, workout riders and jockeys."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    grouping_id,
    isnotnull,
    max_by,
    rank,
    when,
    year,
)

from paddock.features.payouts import BET_TYPES, STAKE, with_matched_payouts
from paddock.features.runs import entries, only_finishers, record_aggregates
from paddock.features.workouts import Workout, with_main_workout
from paddock.functions.keys import HORSE_KEY, RUNNER_KEY, TRAINER_KEY
from paddock.functions.labels import named
from paddock.operators.joins import in_bounded_tasks
from paddock.plans import scorecard
from paddock.session import materialize
from paddock.sources.feeds import Feeds, Source

LEADERBOARD_SIZE = 20


def scorecard_subtotals(spark: SparkSession, source: Source) -> DataFrame:
    """Precompute results for all eight grouping sets of trainer, rider kind and surface.

    `rolled_up` is the grouping ID bitmask (4, 2 and 1 respectively), which distinguishes a subtotal from a null in
    the data. Finishers are pre-aggregated to one row per horse and cell, so the cube expands far fewer rows.
    """
    feeds = Feeds(spark, source)
    dimensions = [TRAINER_KEY, "rider_kind", "surface"]
    per_horse = (
        with_main_workout(entries(feeds))
        .withColumn("rider_kind", Workout().rider_kind())
        .transform(only_finishers, feeds)
        .transform(with_matched_payouts, feeds)
        .groupBy(*dimensions, HORSE_KEY)
        .agg(
            *named(record_aggregates()),
            *(F.sum(f"matched_{bet.name}").alias(bet.name) for bet in BET_TYPES),
        )
    )
    measures = {
        "horses": count_distinct(HORSE_KEY),
        **{name: F.sum(name) for name in record_aggregates()},
        **{
            f"{bet.name}_return": F.sum(bet.name) / (F.sum("starts") * STAKE)
            for bet in BET_TYPES
        },
    }
    subtotals = per_horse.cube(*dimensions).agg(
        grouping_id().cast("long").alias("rolled_up"), *named(measures)
    )
    return subtotals.select("rolled_up", *dimensions, *measures)


def scorecard_backfill(spark: SparkSession, source: Source) -> DataFrame:
    """Backfill the scorecard as of each past year, alongside each group's actual results in that year.

    The finishers are scanned once. Each year's totals are then exploded across that year and the next three.
    """
    scored_finishers = scorecard.scored(
        scorecard.finishers_from_feeds(Feeds(spark, source))
    )
    yearly_totals = scored_finishers.groupBy(
        *scorecard.GROUP, year("hasso_date").cast("long").alias("year")
    ).agg(*named(record_aggregates()), F.sum("matched_win").alias("win_payout"))
    yearly_totals = materialize(yearly_totals, "yearly-scorecard")
    years_raced = yearly_totals.agg(collect_set("year")).scalar()
    lookback_aggs = [
        expr(f"sum(if(year < as_of_year, {name}, 0)) AS {name}")
        for name in (*record_aggregates(), "win_payout")
    ]
    outcome_aggs = [
        expr(f"sum(if(year = as_of_year, {name}, 0)) AS next_{name}")
        for name in ("starts", "wins", "win_payout")
    ]
    return (
        yearly_totals.withColumn(
            "as_of_year", expr(f"explode(sequence(year, year + {scorecard.YEARS}))")
        )
        .filter(array_contains(years_raced, col("as_of_year")))
        .groupBy("as_of_year", *scorecard.GROUP)
        .agg(*lookback_aggs, *outcome_aggs)
        .filter("starts > 0")
        .withColumnRenamed(scorecard.SURFACE, "surface")
    )


def jockey_leaderboard(
    spark: SparkSession, source: Source, top_n: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Rank each year's top jockeys and count how often they also rode the horse's main workout.

    Spark applies the rank limit within each partition before the shuffle, so no task receives all of a year's jockeys.
    """
    feeds = Feeds(spark, source)
    places = {"firsts": 1, "seconds": 2, "thirds": 3}
    rank_window = Window.partitionBy("year").orderBy(*map(desc, places))
    return (
        with_main_workout(entries(feeds))
        .dropna(subset=["race_day", "kishu_code"])
        .withColumn("rode_workout", Workout().ridden_by_jockey())
        .transform(in_bounded_tasks, feeds["race_entries"].count(), RUNNER_KEY)
        .transform(only_finishers, feeds)
        .groupBy(year("race_day").cast("long").alias("year"), "kishu_code")
        .agg(
            max_by("kishumei", when(isnotnull("kishumei"), col(RUNNER_KEY))).alias(
                "kishumei"
            ),
            count("*").alias("rides"),
            *(
                count_if(col("finish") == place).alias(name)
                for name, place in places.items()
            ),
            count_if("rode_workout").alias("rode_workout"),
        )
        .withColumn("position", rank().over(rank_window))
        .filter(col("position") <= top_n)
        .select(
            "year",
            "kishu_code",
            "kishumei",
            col("position").cast("long"),
            "rides",
            *places,
            "rode_workout",
        )
    )
