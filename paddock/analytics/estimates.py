"""Approximate aggregations using fixed-size sketches: quantiles, distinct counts and heavy hitters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    percentile_approx,
    when,
    xxhash64,
    year,
)

from paddock.features.runs import entries
from paddock.features.workouts import Workout, explode_workouts
from paddock.functions.keys import HORSE_KEY, TRAINER_KEY
from paddock.functions.parsing import is_non_empty
from paddock.session import materialize, new_scratch_path
from paddock.sources.feeds import Feeds, Source
from paddock.sources.tables import Table

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

# A HyperLogLog sketch has 2 ** HLL_PRECISION registers: at most 8 kB, with a standard error of 0.8%.
HLL_PRECISION = 14

MIN_PAIR_SUPPORT = 0.001


def approx_workout_standards(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the p10, p50 and p90 split times for each training course, as a basis for standard times."""
    workout = Workout()
    splits = {
        "1f": workout.seconds(1),
        "5f": workout.seconds(5),
        "6f": when(~workout.hill, workout.seconds(6)),
    }
    course_keys = ["basho", "course"]
    quantiles = percentile_approx(
        "seconds", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        explode_workouts(Feeds(spark, source)["race_entries"])
        .filter(~workout.pool & workout["course"].isNotNull())
        .withColumns({field: workout[field] for field in course_keys} | splits)
        .unpivot(course_keys, list(splits), "split_name", "seconds")
        .filter("seconds > 0")
        .groupBy(*course_keys, "split_name")
        .agg(
            count("*").alias("n"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def approx_distinct_horses(
    spark: SparkSession, source: Source, target_dir: str | None = None
) -> DataFrame:
    """Estimate the distinct horses entered per trainer and year. A null trainer or year marks a total row.

    One HyperLogLog sketch per trainer and year is stored. The totals are unions of the stored sketches, so
    other rollups can be computed later without rescanning the entries.
    """
    output_dir = target_dir or new_scratch_path(spark, "horse-sketches")
    table = Table(
        spark,
        f"{output_dir}/horse_sketches",
        description="Sketch of the horses per trainer and year.",
    )
    # Hash the IDs first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64(HORSE_KEY), HLL_PRECISION)
    table.replace(
        entries(Feeds(spark, source))
        .dropna(subset=["race_day", HORSE_KEY, TRAINER_KEY])
        .groupBy(TRAINER_KEY, year("race_day").cast("long").alias("year"))
        .agg(count("*").alias("entries"), sketch.alias("sketch"))
    )
    horse_count = hll_sketch_estimate(hll_union_agg("sketch"))
    return (
        table.read()
        .cube(TRAINER_KEY, "year")
        .agg(F.sum("entries").alias("entries"), horse_count.alias("horses"))
    )


def approx_frequent_pairs(
    spark: SparkSession, source: Source, min_support: float = MIN_PAIR_SUPPORT
) -> DataFrame:
    """Find the trainer-rider pairs whose share of all workouts is at least `min_support` (0.1% by default).

    The counts are exact: pairs are partially aggregated before the shuffle, and there are so few per trainer
    that an approximate sketch would save nothing.
    """
    workout = Workout()
    pair_counts = (
        explode_workouts(
            Feeds(spark, source)["race_entries"].filter(isnotnull(TRAINER_KEY))
        )
        .filter(
            is_non_empty(workout.name("nengappi"))
            & is_non_empty(workout.name("kijosha"))
        )
        .groupBy(TRAINER_KEY, workout["kijosha"].alias("chokyo_kijosha"))
        .agg(count("*").alias("workouts"))
    )
    pair_counts = materialize(pair_counts, "pair-counts")
    total_workouts = pair_counts.agg(F.sum("workouts")).scalar()
    return pair_counts.withColumn("total", total_workouts).filter(
        col("workouts") / col("total") >= min_support
    )
