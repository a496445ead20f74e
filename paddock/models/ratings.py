"""Iterative models for horse strength ratings and daily track variants.

Both jobs cache their runs with the partitioning that every iteration needs, and each iteration references
the previous estimates only once, so the query plan grows linearly. The estimates are checkpointed every few
iterations to limit recomputation after an executor failure.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, collect_list, count, expr, lit, struct

from paddock.analytics.rivals import collect_race_fields
from paddock.features.runs import timed_runs
from paddock.functions import codes
from paddock.functions.keys import HORSE_KEY, RACE_KEY, VENUE_KEY
from paddock.operators.joins import broadcast_if_small, lookup
from paddock.session import cached, materialize
from paddock.sources.feeds import Feeds, Source

NUM_ITERATIONS = 10
CHECKPOINT_INTERVAL = 5

TRACK_DAY_KEYS = ["race_day", VENUE_KEY, "surface"]


def _refine_estimates(
    estimates: DataFrame,
    update_fn: Callable[[DataFrame], DataFrame],
    num_iterations: int,
) -> DataFrame:
    """Apply `update_fn` repeatedly, broadcasting its input if small enough. It must preserve the row count."""
    estimates = materialize(estimates, "estimates")
    row_count = estimates.count()
    for iteration in range(1, num_iterations + 1):
        estimates = update_fn(broadcast_if_small(estimates, row_count))
        if iteration % CHECKPOINT_INTERVAL == 0 or iteration == num_iterations:
            estimates = materialize(estimates, "estimates")
    return estimates


def horse_strength_ratings(
    spark: SparkSession, source: Source, num_iterations: int = NUM_ITERATIONS
) -> DataFrame:
    """Rate each horse from its head-to-head results, adjusted for opponent strength.

    Fits a Bradley-Terry model by minorisation-maximisation (Hunter 2004), with a prior of one win and one
    loss against a horse of strength 1. Every pair of horses in a race is one comparison. Comparisons are
    aggregated over the race's field array and never exploded into rows.
    """
    score_expr = "aggregate(field, 0D, (sum, rival) -> sum + (1 + sign(rival.finish - own.finish)) / 2) - 0.5D"
    runs = (
        collect_race_fields(Feeds(spark, source))
        .selectExpr(RACE_KEY, "field", "explode(field) AS own")
        .selectExpr(
            RACE_KEY,
            f"own.horse AS {HORSE_KEY}",
            "size(field) - 1L AS duels",
            f"{score_expr} AS score",
        )
    )
    totals = [F.sum("duels").alias("duels"), F.sum("score").alias("score")]
    exposure_expr = "aggregate(rivals, 0D, (sum, rival) -> sum + 1 / (strength + rival)) - 1 / (2 * strength)"

    def update_ratings(ratings: DataFrame) -> DataFrame:
        return (
            lookup(runs, ratings.select(HORSE_KEY, "strength"), [HORSE_KEY], "inner")
            .groupBy(RACE_KEY)
            .agg(
                collect_list(struct(HORSE_KEY, "duels", "score", "strength")).alias(
                    "field"
                )
            )
            .selectExpr("field.strength AS rivals", "inline(field)")
            .withColumn("exposure", expr(exposure_expr))
            .groupBy(HORSE_KEY, "strength")
            .agg(*totals, F.sum("exposure").alias("exposure"))
            .selectExpr(
                HORSE_KEY,
                "duels",
                "score",
                "(score + 1) / (2 / (strength + 1) + exposure) AS strength",
            )
        )

    with cached(runs):
        return _refine_estimates(
            runs.groupBy(HORSE_KEY).agg(*totals, lit(1.0).alias("strength")),
            update_ratings,
            num_iterations,
        )


def track_variants(
    spark: SparkSession, source: Source, num_iterations: int = NUM_ITERATIONS
) -> DataFrame:
    """Estimate each flat track's daily speed variant (above 1 is slow), controlling for horse ability.

    A run's time, relative to the mean for its surface and distance, is modelled as the product of a horse
    factor and a track-day variant. The two are fitted alternately, starting from factors of 1. There are few
    enough track days to broadcast the variants, so each iteration shuffles only their partial sums.
    """
    baseline_keys = ["surface", "distance"]
    runs = timed_runs(Feeds(spark, source)).filter(col("flat_or_jump") == codes.FLAT)
    runs = materialize(
        runs.select(HORSE_KEY, *TRACK_DAY_KEYS, "distance", "time_tenths").dropna(),
        "flat-runs",
    )
    # Aggregate to one row per horse and track day, so the number of track days bounds each window partition.
    horse_days = (
        lookup(
            runs,
            runs.groupBy(*baseline_keys).agg(avg("time_tenths").alias("mean_time")),
            baseline_keys,
        )
        .groupBy(HORSE_KEY, *TRACK_DAY_KEYS)
        .agg(count("*").alias("runs"), expr("sum(time_tenths / mean_time) AS ratios"))
        .repartition(HORSE_KEY)
        .sortWithinPartitions(HORSE_KEY)
    )
    horse_window = Window.partitionBy(HORSE_KEY)

    def compute_variants(factors_df: DataFrame) -> DataFrame:
        return factors_df.groupBy(*TRACK_DAY_KEYS).agg(
            expr("sum(runs) AS runs"),
            expr("sum(ratios) / sum(runs) AS mean_ratio"),
            expr("sum(ratios / factor) / sum(runs) AS variant"),
        )

    def update_variants(variants: DataFrame) -> DataFrame:
        factor = F.sum(expr("ratios / variant")).over(horse_window) / F.sum(
            "runs"
        ).over(horse_window)
        return compute_variants(
            lookup(
                horse_days, variants.select(*TRACK_DAY_KEYS, "variant"), TRACK_DAY_KEYS
            ).withColumn("factor", factor)
        )

    with cached(horse_days):
        return _refine_estimates(
            compute_variants(horse_days.withColumn("factor", lit(1.0))),
            update_variants,
            num_iterations - 1,
        )
