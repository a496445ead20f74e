"""Identify rows that downstream consumers should delete. The exports themselves never emit deletes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from paddock.exports.files import deliverable_keys
from paddock.exports.specs import FINISHER_EXPORT, RACE_EXPORT
from paddock.operators.merge import union_by_name
from paddock.sources.feeds import Feeds, Source


def retracted_deliveries(spark: SparkSession, source: Source) -> DataFrame:
    """List the race and finisher keys that are no longer eligible for export once updates are merged.

    This happens when, for example, a runner is disqualified or a race's post time is removed. Consumers would
    otherwise keep the stale row indefinitely. Entry updates never cause a retraction because they preserve the key.
    """
    feeds = Feeds(spark, source)
    merged_feeds = feeds.merged("card_updates", "result_updates")
    return union_by_name(
        deliverable_keys(feeds, export)
        .join(deliverable_keys(merged_feeds, export), export.key, "left_anti")
        .select(
            lit(export.mart.name).alias("table_name"), col(export.key).alias("row_key")
        )
        for export in (RACE_EXPORT, FINISHER_EXPORT)
    )
