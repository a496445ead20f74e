"""Offspring performance by sire.

The data is skewed towards a few sires, so finishers are pre-aggregated per horse before the pedigree join, and
per sire before any window function.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, row_number, try_divide

from paddock.features.races import distance_band
from paddock.features.runs import (
    get_finishers,
    record_aggregates,
    with_card,
    with_race_result,
)
from paddock.functions.keys import HORSE_KEY
from paddock.functions.labels import named
from paddock.functions.parsing import is_non_empty
from paddock.operators.joins import disable_broadcast
from paddock.operators.merge import deduplicate_by_key
from paddock.sources.feeds import Feeds, Source

# Minimum sample size for reporting a sire/damsire cross, and the number of top crosses listed per sire.
CROSS_MIN_STARTS = 10
CROSS_MIN_HORSES = 2
CROSSES_PER_SIRE = 3


def _select_ancestors(feeds: Feeds) -> DataFrame:
    return feeds["pedigrees"].selectExpr(
        HORSE_KEY,
        "ketto1_f_hanshoku_toroku_bango AS sire_id",
        "ketto1_f_bamei AS sire_name",
        "ketto5_mf_hanshoku_toroku_bango AS damsire_id",
    )


def _aggregate_offspring_stats(
    runs: DataFrame, feeds: Feeds, ancestor_cols: list[str], condition_cols: list[str]
) -> DataFrame:
    per_horse = runs.groupBy(HORSE_KEY, *condition_cols).agg(
        *named(record_aggregates())
    )
    return (
        per_horse.join(
            disable_broadcast(_select_ancestors(feeds).dropna(subset=ancestor_cols)),
            HORSE_KEY,
        )
        .groupBy(*ancestor_cols, *condition_cols)
        .agg(
            count("*").alias("horses"),
            *(F.sum(name).alias(name) for name in record_aggregates()),
        )
    )


def sire_aptitude(spark: SparkSession, source: Source) -> DataFrame:
    """Profile each sire by surface and distance band. `lift` is the top-three rate over the sire's overall rate."""
    feeds = Feeds(spark, source)
    condition_cols = ["surface", "distance_band"]
    runs = (
        get_finishers(feeds)
        .transform(with_card, feeds)
        .transform(with_race_result, feeds)
        .dropna(subset=["surface", "distance"])
        .withColumn("distance_band", distance_band("distance"))
    )
    name_counts = (
        _select_ancestors(feeds)
        .filter(is_non_empty("sire_name"))
        .groupBy("sire_id", "sire_name")
        .count()
    )
    sire_names = deduplicate_by_key(
        name_counts, ["sire_id"], [desc("count"), "sire_name"]
    )
    sire_window = Window.partitionBy("sire_id")
    overall_rate = F.sum("top3").over(sire_window) / F.sum("starts").over(sire_window)
    lift = try_divide(col("top3") / col("starts"), overall_rate)
    return (
        _aggregate_offspring_stats(runs, feeds, ["sire_id"], condition_cols)
        .join(sire_names, "sire_id", "left")
        .select(
            "sire_id",
            *condition_cols,
            "sire_name",
            "horses",
            *record_aggregates(),
            lift.alias("lift"),
        )
    )


def sire_damsire_crosses(spark: SparkSession, source: Source) -> DataFrame:
    """Return each sire's three best damsires, ranked by the offspring's top-three finish rate."""
    feeds = Feeds(spark, source)
    rank_window = Window.partitionBy("sire_id").orderBy(
        desc("top3_rate"), desc("starts"), "damsire_id"
    )
    return (
        _aggregate_offspring_stats(
            get_finishers(feeds), feeds, ["sire_id", "damsire_id"], []
        )
        .filter(f"starts >= {CROSS_MIN_STARTS} AND horses >= {CROSS_MIN_HORSES}")
        .withColumn("top3_rate", col("top3") / col("starts"))
        .withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= CROSSES_PER_SIRE)
        .select(
            "sire_id",
            col("position").cast("long"),
            "damsire_id",
            "horses",
            "starts",
            "top3",
            "top3_rate",
        )
    )
