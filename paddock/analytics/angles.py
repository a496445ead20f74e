"""Frequent itemset mining of betting angles: combinations of a runner's bands, flags and tip marks."""

import datetime as dt

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    col,
    concat,
    explode,
    expr,
    lit,
    size,
    sort_array,
    split,
    try_divide,
    when,
    year,
)

from paddock.features import partner, profile, tips
from paddock.features.payouts import STAKE, with_matched_payouts
from paddock.features.previous import WEIGHT_BANDS
from paddock.features.races import distance_band
from paddock.features.runs import entries, only_finishers, with_card
from paddock.features.workout_grades import lap_pattern
from paddock.features.workouts import Workout
from paddock.functions import codes
from paddock.functions.keys import VENUE_KEY
from paddock.functions.labels import Columns, band, decode, named
from paddock.functions.parsing import integer
from paddock.operators.joins import broadcast_if_small
from paddock.plans.scorecard import REPORTING_DAY, scored_years
from paddock.session import materialize, create_small_df
from paddock.sources.feeds import Feeds, Source

MIN_STARTS, MIN_PERCENT = 30, 1
MEASURES = {"starts": "1L", "wins": "if(finish = 1, 1L, 0L)", "paid": "matched_win"}


def _build_trait_conditions() -> Columns:
    """Return a `COLUMN=VALUE` expression (null if missing) per trait, in the order used in angle strings."""
    # Race attributes are null for unlisted venues, consistent with the finisher table.
    is_listed_venue = col(VENUE_KEY).isin(*codes.VENUES)
    traits = {
        "keibajo_name": decode(VENUE_KEY, codes.VENUE_NAME),
        "track_code1_dirtsiba_label": when(is_listed_venue, col("surface")),
        "kyori_kubun": when(is_listed_venue, distance_band("distance")),
        "waku_kubun": profile.gate_position(),
        "bataiju_kubun": band(integer("bataiju"), WEIGHT_BANDS),
        "zensou_kankaku": profile.layoff_columns()["zensou_kankaku"],
        "ensei_flag": profile.travel_columns()["ensei_flag"],
        "chokyo_kijosha_kubun": Workout().rider_kind(),
        "chokyo_course_kubun": Workout().course_kind(),
        "chokyo_lap_group": lap_pattern(rounded=False),
        "chokyo_awase_kubun": partner.outcome(),
        tips.MARK_COL: col(tips.MARK_COL),
    }
    return {name: concat(lit(f"{name}="), traits[name]) for name in sorted(traits)}


def _find_frequent_angles(history_df: DataFrame, trait_cols: list[str]) -> DataFrame:
    """Return the angles that meet the minimum support among past finishers, plus the empty angle."""
    row_count = history_df.count()
    empty_angle_df = create_small_df(history_df.sparkSession, [("",)], "angle string")
    min_count = max(MIN_STARTS, -(-row_count * MIN_PERCENT // 100))
    if row_count < min_count:
        return empty_angle_df
    baskets = history_df.select(array_compact(array(*trait_cols)).alias("items"))
    fp_growth = FPGrowth(
        minSupport=(min_count - 0.5) / row_count,
        numPartitions=history_df.sparkSession.sparkContext.defaultParallelism,
    )
    return empty_angle_df.union(
        fp_growth.fit(baskets).freqItemsets.select(array_join(sort_array("items"), "&"))
    )


def mine_betting_angles(
    spark: SparkSession, source: Source, as_of: dt.date = REPORTING_DAY
) -> DataFrame:
    """Mine frequent trait combinations from the last three full years, with in-sample and out-of-sample returns.

    FP-growth finds the angles. Their totals are then aggregated one trait at a time: each group is expanded into
    rows with and without the trait, infrequent angles are pruned, and rows with the same grouping key are summed.
    This avoids exploding each finisher into thousands of trait combinations.
    """
    feeds = Feeds(spark, source)
    years = scored_years(as_of)
    conditions = _build_trait_conditions()
    period_filters = {
        "": f"year(post_time) < {years.stop}",
        "later_": f"year(post_time) >= {years.stop}",
    }
    measures = {
        prefix + name: expr(f"if({predicate}, {value}, 0L)")
        for prefix, predicate in period_filters.items()
        for name, value in MEASURES.items()
    }
    finishers = (
        tips.with_marks(entries(feeds), feeds)
        .transform(with_card, feeds)
        .transform(with_matched_payouts, feeds)
        .transform(only_finishers, feeds)
        .filter(year("post_time") >= years.start)
    )
    angle_totals = materialize(
        finishers.select(lit("").alias("angle"), *named(conditions | measures)),
        "traits",
    )
    trait_cols = list(conditions)
    frequent_angles = materialize(
        _find_frequent_angles(angle_totals.filter("starts > 0"), trait_cols), "angles"
    )
    frequent_angles = broadcast_if_small(frequent_angles, frequent_angles.count())

    while trait_cols:
        trait = trait_cols.pop(0)
        extended_angle = when(col("angle") == "", col(trait)).otherwise(
            concat("angle", lit("&"), trait)
        )
        angle_totals = (
            angle_totals.withColumn("angle", explode(array("angle", extended_angle)))
            .join(frequent_angles, "angle", "left_semi")
            .groupBy("angle", *trait_cols)
            .agg(*(F.sum(name).alias(name) for name in measures))
        )

    def build_period_columns(prefix: str) -> list:
        win_return = try_divide(f"{prefix}paid", STAKE * col(f"{prefix}starts"))
        return [
            f"{prefix}starts",
            f"{prefix}wins",
            win_return.alias(f"{prefix}win_return"),
        ]

    condition_count = size(split("angle", "&")).cast("long").alias("conditions")
    return angle_totals.filter("angle != ''").select(
        "angle",
        condition_count,
        *build_period_columns(""),
        *build_period_columns("later_"),
    )
