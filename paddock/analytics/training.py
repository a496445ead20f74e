"""Training analytics: per-horse workout logs, pre-race training load and same-day time percentiles."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    expr,
    floor,
    lag,
    lit,
    max_by,
    sequence,
    struct,
    unix_date,
    when,
)

from paddock.features.runs import entries
from paddock.features.workouts import Workout, explode_workouts, with_main_workout
from paddock.functions.keys import HORSE_KEY, RUNNER_KEY
from paddock.operators.distributions import value_distribution
from paddock.operators.history import build_daily_history
from paddock.operators.joins import lookup, disable_broadcast
from paddock.session import materialize
from paddock.sources.feeds import Feeds, Source

LOAD_WINDOW_DAYS = 28

WORKOUT_KEYS = [HORSE_KEY, "workout_date", "basho", "course"]


def _extract_workout_records(feeds: Feeds) -> DataFrame:
    """Return one row per workout slot with a horse key and date. Rows with equal `WORKOUT_KEYS` are the same workout."""
    workout = Workout()
    location_columns = {
        field: coalesce(workout[field], lit("")) for field in ("basho", "course")
    }
    return (
        explode_workouts(entries(feeds))
        .dropna(subset=[HORSE_KEY, "workout_date"])
        .withColumns(location_columns)
    )


def distinct_workout_log(spark: SparkSession, source: Source) -> DataFrame:
    """Deduplicate workouts across entries and slots to build a training log for each horse."""
    workout = Workout()
    workout_records = _extract_workout_records(Feeds(spark, source))
    details = struct(
        workout["kijosha"].alias("rider"), workout.seconds(1).alias("last_furlong")
    )
    workout_log = workout_records.groupBy(*WORKOUT_KEYS).agg(
        count("*").alias("mentions"),
        bool_or(workout["flag"].eqNullSafe("1")).alias("ever_flagged"),
        F.min(RUNNER_KEY).alias("first_entry"),
        max_by(details, struct(RUNNER_KEY, "slot")).alias("latest"),
    )
    workout_gaps = build_daily_history(
        workout_records,
        [HORSE_KEY],
        "workout_date",
        {"mentions": count("*")},
        lambda window: {
            "days_since_previous": datediff(
                "workout_date", lag("workout_date").over(window)
            )
        },
    )
    return lookup(workout_log, workout_gaps, [HORSE_KEY, "workout_date"]).select(
        *WORKOUT_KEYS,
        "mentions",
        "ever_flagged",
        "first_entry",
        "latest.*",
        col("days_since_previous").cast("long"),
    )


def workout_load_before_race(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each horse's workout counts and best times in the four weeks before each race.

    Only workouts reported in the horse's entries on or before the race day are included. The range join
    buckets distinct race days and distinct workouts into four-week periods, so each workout matches at most 28 days.
    """
    feeds = Feeds(spark, source)
    workout = Workout()
    runners = entries(feeds).select(RUNNER_KEY, HORSE_KEY, "race_day").dropna()

    def get_best_time(course_filter: Column, furlong_mark: int) -> Column:
        return F.min(
            when(
                course_filter & (workout.seconds(furlong_mark) > 0),
                workout.seconds(furlong_mark),
            )
        )

    reported_workouts = (
        _extract_workout_records(feeds)
        .filter(f"race_day <= workout_date + {LOAD_WINDOW_DAYS}")
        .groupBy(
            *WORKOUT_KEYS, expr("greatest(race_day, workout_date + 1) AS counts_from")
        )
        .agg(
            bool_or(workout.hill.eqNullSafe(True)).alias("hill"),
            bool_or(workout.wood.eqNullSafe(True)).alias("wood"),
            get_best_time(workout.hill, 5).alias("hill_4f"),
            get_best_time(workout.wood, 1).alias("wood_1f"),
        )
        .withColumn("counts_until", date_add("workout_date", LOAD_WINDOW_DAYS))
    )

    def get_bucket(date_col: str) -> Column:
        return floor(unix_date(date_col) / LOAD_WINDOW_DAYS)

    race_days = (
        runners.select(HORSE_KEY, "race_day")
        .distinct()
        .withColumn("period", get_bucket("race_day"))
    )
    count_columns = ["workouts", "hill_workouts", "wood_workouts"]
    training_loads = (
        reported_workouts.withColumn(
            "period",
            explode(sequence(get_bucket("counts_from"), get_bucket("counts_until"))),
        )
        .join(disable_broadcast(race_days), [HORSE_KEY, "period"])
        .filter("race_day BETWEEN counts_from AND counts_until")
        .groupBy(*WORKOUT_KEYS, "race_day", "hill", "wood")
        .agg(F.min("hill_4f").alias("hill_4f"), F.min("wood_1f").alias("wood_1f"))
        .groupBy(HORSE_KEY, "race_day")
        .agg(
            count("*").alias("workouts"),
            count_if("hill").alias("hill_workouts"),
            count_if("wood").alias("wood_workouts"),
            F.min("hill_4f").alias("best_hill_4f"),
            F.min("wood_1f").alias("best_wood_1f"),
            datediff("race_day", F.max("workout_date"))
            .cast("long")
            .alias("days_since_workout"),
        )
    )
    return (
        lookup(runners, disable_broadcast(training_loads), [HORSE_KEY, "race_day"])
        .fillna(0, count_columns)
        .drop(HORSE_KEY, "race_day")
    )


def workout_day_percentile(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the rank and percentile of each main workout's last-furlong time within its course and day."""
    workout = Workout()
    group_keys = [workout.name(field) for field in ("date", "basho", "course")]
    runners = with_main_workout(Feeds(spark, source)["race_entries"])
    workouts = materialize(
        runners.select(
            RUNNER_KEY, *group_keys, workout.seconds(1).alias("last_furlong")
        ),
        "main-workouts",
    )
    timed_workouts = workouts.dropna().filter(~workout.pool & (col("last_furlong") > 0))
    time_distribution = value_distribution(timed_workouts, group_keys, "last_furlong")
    return lookup(
        timed_workouts, time_distribution, [*group_keys, "last_furlong"]
    ).selectExpr(
        RUNNER_KEY,
        "last_furlong",
        "total AS peers",
        "smaller + 1 AS day_rank",
        "100 * (total - smaller) / total AS percentile",
        "median AS day_median",
    )
