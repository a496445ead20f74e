"""Change detection that distinguishes real corrections from redelivered entries before a merge."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, isnull, lit, when

from paddock.functions.fingerprints import differing_columns
from paddock.functions.keys import RUNNER_KEY
from paddock.functions.labels import first_match
from paddock.session import materialize
from paddock.sources.feeds import Feeds, Source, get_latest_updates
from paddock.sources.schemas import AUDIT_COLUMNS


def detect_changed_entries(spark: SparkSession, source: Source) -> DataFrame:
    """Classify each delivered entry as new, changed or unchanged, and list the changed columns."""
    feeds = Feeds(spark, source).on_days_of("entry_updates", "race_entries")
    entries_df = feeds["race_entries"]
    updates_df = feeds["entry_updates"]
    compare_columns = [
        name for name in entries_df.columns if name not in (RUNNER_KEY, *AUDIT_COLUMNS)
    ]
    version_counts_df = updates_df.groupBy(RUNNER_KEY).agg(
        count_distinct("update_id").alias("versions")
    )
    # Materializing gives the keys size statistics, so the semi join usually avoids shuffling the wide feed.
    version_counts_df = materialize(version_counts_df, "delivered-keys")
    existing_df = entries_df.join(
        version_counts_df, RUNNER_KEY, "left_semi"
    ).withColumn("is_stored", lit(True))
    is_new = isnull("is_stored")
    changed_columns = differing_columns("held", "delivered", compare_columns)
    status = first_match(
        [(is_new, "new"), (col("changed_columns") == "", "unchanged")], "changed"
    )
    return (
        get_latest_updates(updates_df, RUNNER_KEY)
        .alias("delivered")
        .join(existing_df.alias("held"), RUNNER_KEY, "left")
        .withColumn("changed_columns", when(is_new, "").otherwise(changed_columns))
        .select(RUNNER_KEY, status.alias("status"), "changed_columns")
        .join(version_counts_df, RUNNER_KEY)
    )
