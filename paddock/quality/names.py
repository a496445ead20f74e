"""Detect horse names that map to more than one horse ID."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    collect_list,
    count,
    expr,
    isnotnull,
    row_number,
    sort_array,
)

from paddock.features.partner import partner_name
from paddock.functions.keys import HORSE_KEY
from paddock.functions.parsing import is_non_empty
from paddock.session import materialize
from paddock.sources.feeds import Feeds, Source


def shared_horse_names(spark: SparkSession, source: Source) -> DataFrame:
    """Return the names shared by multiple horses, with the number of ambiguous partner lookups for each.

    Partners are matched by name, so any note after `shared_from`, the day a second horse first used the
    name, may resolve to the wrong horse. Entries are pre-aggregated by name and horse, and notes by name
    and day, before being shuffled by name. Only the horse IDs needed in the output are collected.
    """
    entries_df = Feeds(spark, source)["race_entries"]
    horse_names_df = (
        entries_df.filter(is_non_empty("bamei") & isnotnull(HORSE_KEY))
        .groupBy("bamei", HORSE_KEY)
        .agg(count("*").alias("entries"), F.min("kaisai_nengappi").alias("since"))
    )
    horse_names_df = materialize(horse_names_df, "name-bearers")
    shared_names_df = (
        horse_names_df.withColumn(
            "arrival", row_number().over(Window.partitionBy("bamei").orderBy("since"))
        )
        .filter("arrival = 2")
        .selectExpr("bamei", "since AS shared_from")
    )
    note_counts_df = entries_df.groupBy(
        partner_name().alias("bamei"), "kaisai_nengappi"
    ).count()
    ambiguous_counts_df = (
        shared_names_df.join(note_counts_df, "bamei", "left")
        .groupBy("bamei", "shared_from")
        .agg(
            expr("sum(if(kaisai_nengappi > shared_from, count, 0)) AS ambiguous_notes")
        )
    )
    name_stats_df = horse_names_df.groupBy("bamei").agg(
        count("*").alias("horses"),
        array_join(sort_array(collect_list(HORSE_KEY)), ",").alias("horse_ids"),
        F.sum("entries").alias("entries"),
    )
    return name_stats_df.filter("horses > 1").join(ambiguous_counts_df, "bamei")
