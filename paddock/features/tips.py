"""Tip marks: score runners on the fastest workouts in their race, then assign marks within each popularity band.

Unless `corrected` is set, the rankings preserve two bugs that downstream consumers depend on. First, null
times sort first, so they outrank every valid time, and unparseable text even earns the point. Second, the
full-run hill ranking uses the `4f` field, which holds the three-furlong time for hill workouts.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    asc_nulls_first,
    asc_nulls_last,
    col,
    desc,
    isnotnull,
    rank,
    when,
)

from paddock.features.odds import FORECAST_ODDS_COL, FORECAST_RANK_COL, with_forecast
from paddock.features.runs import entries
from paddock.features.workouts import Workout, with_main_workout
from paddock.functions.keys import RACE_KEY, RUNNER_KEY
from paddock.functions.labels import decode, first_match, yes_or_null
from paddock.functions.parsing import embedded_decimal
from paddock.sources.feeds import Feeds, Source

# Metric name -> (cohort, segment), where the segment is the full run or the last furlong.
RANKING_METRICS = {
    "hanro_4f": ("hill", "run"),
    "hanro_1f": ("hill", "last"),
    "wood_6f": ("wood", "run"),
    "wood_1f": ("wood", "last"),
}

FAVOURITES = "1～3"
MIDFIELD = "4～6"
OUTSIDERS = "7以上"
OUTSIDER_ODDS_THRESHOLD = 50

# Tip mark -> (popularity band, rank within the band), ordered from strongest to weakest mark.
TIP_MARKS = {
    "◎": (FAVOURITES, 1),
    "○": (MIDFIELD, 1),
    "▲": (MIDFIELD, 2),
    "△": (FAVOURITES, 2),
    "★": (OUTSIDERS, 1),
    "×": (OUTSIDERS, 2),
}

POINTS_COL = "shirushi_point"
BAND_COL = "shirushi_kubun_yosou_tansho_ninkijun"
BAND_RANK_COL = "shirushi_kubun_rank"
MARK_COL = "shirushi_shirushi_label"
MARK_NUMBER_COL = "shirushi_shirushi_num"
RANK_COLUMNS = [f"{metric}_rank" for metric in RANKING_METRICS]
FLAG_COLUMNS = [f"shirushi_{metric}_flag" for metric in RANKING_METRICS]
MARK_COLUMNS = [POINTS_COL, BAND_COL, BAND_RANK_COL, MARK_COL, MARK_NUMBER_COL]


def with_workout_points(runners: DataFrame, corrected: bool = False) -> DataFrame:
    """Add a rank and top-rank flag for each metric, plus total points. `runners` must contain complete races.

    Each runner belongs to at most one cohort, so two windows cover all four metrics. A single repartition by
    race is reused by these windows and by all later windows within a race.
    """
    workout = Workout()
    hill_run_text = workout["5f" if corrected else "4f"]
    runners = (
        with_main_workout(runners)
        .withColumns(
            {
                "cohort": first_match([(workout.hill, "hill"), (workout.wood, "wood")]),
                "run_text": when(workout.hill, hill_run_text).otherwise(workout["6f"]),
                "last_text": workout["1f"],
            }
        )
        .repartition(RACE_KEY)
        .withColumns(
            {
                f"{segment}_time": embedded_decimal(f"{segment}_text")
                for segment in ("run", "last")
            }
        )
    )

    def rank_in_cohort(segment: str) -> Column:
        time_order = (asc_nulls_last if corrected else asc_nulls_first)(
            f"{segment}_time"
        )
        is_eligible = isnotnull(f"{segment}_time" if corrected else f"{segment}_text")
        return when(
            is_eligible,
            rank().over(Window.partitionBy(RACE_KEY, "cohort").orderBy(time_order)),
        )

    metric_ranks = [
        when(col("cohort") == cohort, col(f"{segment}_rank"))
        for cohort, segment in RANKING_METRICS.values()
    ]
    top_rank_flags = [metric_rank.eqNullSafe(1) for metric_rank in metric_ranks]
    return runners.withColumns(
        {
            f"{segment}_rank": rank_in_cohort(segment).cast("long")
            for segment in ("run", "last")
        }
    ).withColumns(
        {
            **dict(zip(RANK_COLUMNS, metric_ranks)),
            **dict(zip(FLAG_COLUMNS, map(yes_or_null, top_rank_flags))),
            POINTS_COL: sum(flag.cast("long") for flag in top_rank_flags),
        }
    )


def with_marks(runners: DataFrame, feeds: Feeds, corrected: bool = False) -> DataFrame:
    """Add the forecast, workout points and tip mark. `runners` must contain complete races. Ties share a mark."""
    return assign_tip_marks(with_forecast(runners, feeds), corrected)


def assign_tip_marks(runners: DataFrame, corrected: bool = False) -> DataFrame:
    """Add workout points and tip marks as in `with_marks`, for runners that already have the forecast columns."""
    forecast_rank = col(FORECAST_RANK_COL)
    forecast_odds = col(FORECAST_ODDS_COL)
    popularity_band = first_match(
        [
            (forecast_rank.between(1, 3), FAVOURITES),
            (forecast_rank.between(4, 6), MIDFIELD),
            (
                (forecast_rank >= 7) | (forecast_odds >= OUTSIDER_ODDS_THRESHOLD),
                OUTSIDERS,
            ),
        ]
    )
    band_window = Window.partitionBy(RACE_KEY, BAND_COL).orderBy(
        desc(POINTS_COL), asc_nulls_first(FORECAST_RANK_COL)
    )
    mark_key_expr = f"concat({BAND_COL}, '/', {BAND_RANK_COL})"
    mark_keys = [
        f"{band_name}/{band_rank}" for band_name, band_rank in TIP_MARKS.values()
    ]
    return (
        with_workout_points(runners, corrected)
        .withColumn(BAND_COL, popularity_band)
        .withColumn(BAND_RANK_COL, rank().over(band_window).cast("long"))
        .withColumns(
            {
                MARK_COL: decode(mark_key_expr, dict(zip(mark_keys, TIP_MARKS))),
                MARK_NUMBER_COL: decode(
                    mark_key_expr,
                    {key: number for number, key in enumerate(mark_keys, 1)},
                ),
            }
        )
    )


def workout_cohort_ranks(spark: SparkSession, source: Source) -> DataFrame:
    """Rank runners by workout time within each race and training course type."""
    runners = with_workout_points(entries(Feeds(spark, source)))
    return runners.select(RUNNER_KEY, *RANK_COLUMNS, *FLAG_COLUMNS, POINTS_COL)


def tip_marks(spark: SparkSession, source: Source) -> DataFrame:
    """Assign the six tip marks in each race based on workout points and forecast popularity."""
    feeds = Feeds(spark, source)
    return with_marks(entries(feeds), feeds).select(RUNNER_KEY, *MARK_COLUMNS)


def tip_marks_corrected(spark: SparkSession, source: Source) -> DataFrame:
    """Assign the tip marks, ranking only valid times and using the actual four-furlong time for hill workouts."""
    feeds = Feeds(spark, source)
    return with_marks(entries(feeds), feeds, corrected=True).select(
        RUNNER_KEY, *MARK_COLUMNS
    )
