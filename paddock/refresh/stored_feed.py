"""A persisted copy of a feed, kept up to date by upserts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, lit, struct
from pyspark.sql.types import StructType

from paddock.functions.keys import RUNNER_KEY, race_day_of
from paddock.functions.labels import first_match
from paddock.session import materialize, new_scratch_path
from paddock.sources.feeds import Feeds, Source, supersedes, get_latest_updates
from paddock.sources.schemas import SCHEMAS, UPDATE_TARGET_FEEDS, get_key_column
from paddock.sources.tables import Table, conform_to_schema

# Lineage columns added to the feed's schema: the row's source update, and whether an update inserted its key.
LINEAGE_SCHEMA = "update_id bigint, issued_at timestamp, is_new boolean"


class StoredFeed:
    """A full copy of the target feed of `update_table`, partitioned by race day."""

    def __init__(self, feeds: Feeds, update_table: str, target_dir: str):
        """Open the stored table, initializing it from the feed if it does not exist."""
        feed_name = UPDATE_TARGET_FEEDS[update_table]
        self.update_table = update_table
        self.key = get_key_column(feed_name)
        schema = StructType([*SCHEMAS[feed_name], *StructType.fromDDL(LINEAGE_SCHEMA)])
        description = f"{feed_name} with the newest delivered version of every row."
        self.table = Table(
            feeds.spark,
            f"{target_dir}/{feed_name}",
            schema,
            race_day_of(self.key),
            description,
        )
        if not self.table.exists():
            lineage_defaults = {
                "update_id": lit(None),
                "issued_at": lit(None),
                "is_new": lit(False),
            }
            self.table.replace(feeds[feed_name].withColumns(lineage_defaults))

    def apply(self, updates_df: DataFrame) -> None:
        """Upsert the latest update per key as a full row, unless the stored row is the same version or newer.

        Only affected day partitions are rewritten, so duplicate or stale updates cause no writes.
        """
        updates_df = conform_to_schema(
            updates_df, SCHEMAS[self.update_table], self.update_table
        )
        existing_df = self.table.read(self.table.days_of(updates_df))
        lineage_df = existing_df.select(
            self.key, struct("update_id", "issued_at", "is_new").alias("held")
        )
        changes_df = (
            get_latest_updates(updates_df, self.key)
            .join(lineage_df, self.key, "left")
            .filter(supersedes("held"))
            .withColumn("is_new", expr("nvl(held.is_new, true)"))
        )
        self.table.upsert(
            materialize(changes_df.select(*existing_df.columns), "feed-changes"),
            self.key,
        )


def upsert_entry_updates(
    spark: SparkSession, source: Source, target_dir: str | None = None
) -> DataFrame:
    """Upsert entry updates into a stored copy of the entries and return the merge action for each key."""
    feeds = Feeds(spark, source).check("race_entries", "entry_updates")
    stored_feed = StoredFeed(
        feeds, "entry_updates", target_dir or new_scratch_path(spark, "entries")
    )
    stored_feed.apply(feeds["entry_updates"])
    action = first_match(
        [(isnull("update_id"), "kept"), (col("is_new"), "inserted")], "replaced"
    )
    return stored_feed.table.read().select(
        RUNNER_KEY,
        action.alias("action"),
        "update_id",
        "kishu_code",
        "chokyo2_nengappi",
        "chokyo3_1f",
        "modified",
    )
