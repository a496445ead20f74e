"""Relationships between horses: head-to-head race records and workout partner groups."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull

from paddock.features.partner import partner_name
from paddock.features.runs import get_finishers
from paddock.functions.keys import HORSE_KEY, RACE_KEY
from paddock.functions.parsing import is_non_empty
from paddock.operators.components import (
    connected_components,
    to_bidirectional_edges,
    to_undirected_edges,
)
from paddock.operators.joins import lookup
from paddock.session import materialize
from paddock.sources.feeds import Feeds, Source

# Each runner later explodes into several pairs, which Spark cannot account for when sizing the shuffle partitions.
RUNNERS_PER_TASK = 100_000


def collect_race_fields(feeds: Feeds) -> DataFrame:
    """Return one row per race with `field`, an array of (`horse`, `finish`) structs sorted by horse ID.

    Null IDs are dropped and duplicate horses keep their best finish. The key format caps a field at 100 runners.
    """
    collect_expr = f"sort_array(collect_list(struct({HORSE_KEY} AS horse, finish)))"
    dedup_expr = "filter(field, (runner, place) -> NOT runner.horse <=> get(field, place - 1).horse)"
    num_partitions = max(
        feeds.spark.sparkContext.defaultParallelism,
        ceil(feeds["runner_results"].count() / RUNNERS_PER_TASK),
    )
    return (
        get_finishers(feeds)
        .filter(isnotnull(HORSE_KEY))
        .repartition(num_partitions, RACE_KEY)
        .groupBy(RACE_KEY)
        .agg(expr(collect_expr).alias("field"))
        .withColumn("field", expr(dedup_expr))
    )


def head_to_head(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the head-to-head record of each pair of horses that finished in the same race more than once.

    Pairs are generated within each race's bounded field rather than across a horse's unbounded career, so the
    cost is linear in the number of finishers.
    """
    return (
        collect_race_fields(Feeds(spark, source))
        .selectExpr(RACE_KEY, "field", "posexplode(field) AS (place, a)")
        .selectExpr(RACE_KEY, "a", "explode(slice(field, place + 2, size(field))) AS b")
        .groupBy(expr("a.horse AS horse_a"), expr("b.horse AS horse_b"))
        .agg(
            expr("count(*) AS meetings"),
            expr("count_if(a.finish < b.finish) AS a_ahead"),
            expr("count_if(a.finish > b.finish) AS b_ahead"),
            expr("count_if(a.finish = b.finish) AS dead_heats"),
            F.min(RACE_KEY).alias("first_race"),
            F.max(RACE_KEY).alias("last_race"),
        )
        .filter("meetings > 1")
    )


def partner_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group horse names by connected component in the workout partner graph."""
    entries = Feeds(spark, source)["race_entries"].filter(is_non_empty("bamei"))
    nodes = entries.selectExpr("bamei AS node").distinct()
    partner_pairs = (
        entries.select(col("bamei").alias("a"), partner_name().alias("b"))
        .dropna()
        .distinct()
    )
    matched_pairs = lookup(
        partner_pairs, nodes.withColumnRenamed("node", "b"), ["b"], "left_semi"
    )
    edges = materialize(to_undirected_edges(matched_pairs), "partner-links")
    components = connected_components(edges)
    groups = components.groupBy("component").agg(
        F.min("node").alias("group_name"), count("*").alias("group_size")
    )
    groups = materialize(groups, "partner-groups")
    degrees = (
        to_bidirectional_edges(edges).groupBy("node").agg(count("*").alias("partners"))
    )
    return (
        nodes.join(lookup(components, groups, ["component"]), "node", "left")
        .join(degrees, "node", "left")
        .selectExpr(
            "node AS bamei",
            "nvl(group_name, node) AS group_name",
            "nvl(group_size, 1) AS group_size",
            "nvl(partners, 0) AS partners",
        )
    )
