"""Course analytics: draw and pace biases, par times, course records and daily track speed."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    datediff,
    expr,
    lead,
    lit,
    min_by,
    struct,
    try_divide,
)

from paddock.features.runs import (
    get_finishers,
    record_aggregates,
    race_window,
    timed_runs,
    with_card,
    with_race_result,
)
from paddock.functions import codes
from paddock.functions.keys import HORSE_KEY, RUNNER_KEY, VENUE_KEY
from paddock.functions.labels import decode, first_match, named
from paddock.functions.parsing import integer, tenths
from paddock.operators.distributions import value_distribution
from paddock.operators.history import build_daily_history, preceding_days_window
from paddock.operators.joins import lookup
from paddock.session import materialize
from paddock.sources.feeds import Feeds, Source

COURSE_KEYS = [VENUE_KEY, "surface", "distance"]


def draw_bias(spark: SparkSession, source: Source) -> DataFrame:
    """Compare actual and expected wins per course and gate bracket. An `impact` of 1 means no bias."""
    feeds = Feeds(spark, source)
    return (
        get_finishers(feeds)
        .withColumn("fair_share", avg(expr("if(finish = 1, 1, 0)")).over(race_window()))
        .transform(with_card, feeds)
        .transform(with_race_result, feeds)
        .withColumn("wakuban", integer("wakuban"))
        .dropna(subset=[*COURSE_KEYS, "wakuban"])
        .groupBy(*COURSE_KEYS, "wakuban")
        .agg(*named(record_aggregates()), F.sum("fair_share").alias("expected_wins"))
        .withColumn("impact", try_divide("wins", "expected_wins"))
        .drop("top3")
    )


def running_style_by_pace(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate results by venue, surface, pace and last-corner position (lead, or front, middle or back third)."""
    feeds = Feeds(spark, source)
    running_style = first_match(
        [
            (expr("corner = 1"), "lead"),
            (expr("corner <= field DIV 3"), "front"),
            (expr("corner <= 2 * field DIV 3"), "middle"),
        ],
        "back",
    )
    return (
        get_finishers(feeds)
        .withColumns({"corner": integer("corner4_juni"), "last_3f": tenths("kohan_3f")})
        .withColumn("field", count("*").over(race_window()))
        .transform(
            with_race_result,
            feeds,
            {"pace": coalesce(decode("pace", codes.PACE), lit("-"))},
        )
        .filter("corner >= 1 AND surface IS NOT NULL")
        .groupBy(VENUE_KEY, "surface", "pace", running_style.alias("style"))
        .agg(
            *named(record_aggregates()),
            expr("sum(corner - finish) AS places_gained"),
            expr("avg(if(last_3f > 0, last_3f, NULL)) AS mean_last_3f"),
        )
    )


def speed_figures(spark: SparkSession, source: Source) -> DataFrame:
    """Rate each finish time against the median for its course and going, and add the horse's best prior figure.

    A figure of 100 is par and higher is faster.
    """
    par_keys = [*COURSE_KEYS, "flat_or_jump", "babajotai_code"]
    runs = timed_runs(Feeds(spark, source)).select(
        RUNNER_KEY, HORSE_KEY, "race_day", "time_tenths", *par_keys
    )
    runs = materialize(runs, "timed-runs")
    par_times = value_distribution(runs, par_keys, "time_tenths").filter("smaller = 0")
    # Materialize the small par table so Spark knows its size and broadcasts it without shuffling the runs first.
    par_times = materialize(
        par_times.selectExpr(*par_keys, "median AS par_tenths", "total AS par_runs"),
        "pars",
    )
    rated_runs = lookup(runs, par_times, par_keys).withColumn(
        "figure", expr("100 * par_tenths / time_tenths")
    )
    prior_bests = build_daily_history(
        rated_runs,
        [HORSE_KEY],
        "race_day",
        {"figure": F.max("figure")},
        lambda day_window: {
            "best_before": F.max("figure").over(preceding_days_window(day_window))
        },
    )
    return lookup(rated_runs, prior_bests, [HORSE_KEY, "race_day"]).drop(
        HORSE_KEY, "race_day", *par_keys
    )


def course_record_progression(spark: SparkSession, source: Source) -> DataFrame:
    """Return each course's successive record times and how long each stood, based on the fastest run per day."""
    day_window = Window.partitionBy(*COURSE_KEYS).orderBy("race_day")
    return (
        timed_runs(Feeds(spark, source))
        .filter("race_day IS NOT NULL")
        .groupBy(*COURSE_KEYS, "race_day")
        .agg(
            min_by(RUNNER_KEY, struct("time_tenths", RUNNER_KEY)).alias(RUNNER_KEY),
            F.min("time_tenths").alias("time_tenths"),
        )
        .withColumn(
            "gain_tenths",
            F.min("time_tenths").over(preceding_days_window(day_window))
            - col("time_tenths"),
        )
        .filter("gain_tenths IS NULL OR gain_tenths > 0")
        .withColumn(
            "days_stood",
            datediff(lead("race_day").over(day_window), "race_day").cast("long"),
        )
    )
