"""Readers that load an environment's input tables and enforce their declared schemas."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc_nulls_last, expr

from paddock.functions.keys import race_day_of
from paddock.operators.merge import deduplicate_by_key, upsert
from paddock.sources.schemas import (
    ODDS_FEEDS,
    SCHEMAS,
    UPDATE_TARGET_FEEDS,
    get_key_column,
)
from paddock.sources.tables import (
    NULL_PARTITION,
    conform_to_schema,
    day_partition_value,
)


@dataclass(frozen=True)
class Environment:
    """Input locations. Staging and production have separate feeds but share the odds."""

    feed_dir: str
    odds_dir: str | None = None

    def path(self, table_name: str) -> str:
        shared_dir = self.odds_dir if table_name in ODDS_FEEDS else None
        return f"{shared_dir or self.feed_dir}/{table_name}.parquet"


Source = str | Environment
"""A directory containing every input table as `NAME.parquet`, or an `Environment`."""


def get_latest_updates(updates_df: DataFrame, key: str) -> DataFrame:
    """Return the latest update per key by `issued_at`, then `update_id`, regardless of arrival order."""
    return deduplicate_by_key(
        updates_df, [key], [desc_nulls_last("issued_at"), desc_nulls_last("update_id")]
    )


def supersedes(existing_col: str) -> Column:
    """Check whether an update is newer than the version in struct `existing_col`. Always true for original rows."""
    return expr(
        f"""{existing_col}.update_id IS NULL
        OR issued_at > {existing_col}.issued_at
        OR issued_at = {existing_col}.issued_at AND update_id > {existing_col}.update_id"""
    )


class Feeds:
    """Input tables by name, e.g. `feeds["race_cards"]`. Each is loaded and validated on first access."""

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        tables: Mapping[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self.environment = (
            source if isinstance(source, Environment) else Environment(str(source))
        )
        self._tables = dict(tables or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            raw_df = self.spark.read.parquet(self.environment.path(name))
            self._tables[name] = conform_to_schema(raw_df, SCHEMAS[name], name)
        return self._tables[name]

    def check(self, *names: str) -> "Feeds":
        """Validate the tables eagerly, so that a missing table or column fails before anything is written."""
        for name in names:
            self[name]
        return self

    def replaced(self, **tables: DataFrame) -> "Feeds":
        """Return a copy with the named tables overridden by the given DataFrames."""
        return Feeds(self.spark, self.environment, self._tables | tables)

    def merged(self, *update_tables: str) -> "Feeds":
        """Return a copy with the latest update per key upserted into its target feed as a full row."""
        tables = {}
        for name in update_tables:
            feed = UPDATE_TARGET_FEEDS[name]
            tables[feed] = upsert(
                self[feed],
                get_latest_updates(self[name], get_key_column(feed)),
                [get_key_column(feed)],
            )
        return self.replaced(**tables)

    def on_days(self, days: Collection[str], *names: str) -> "Feeds":
        """Return a copy with the named tables filtered to `days`, given as `Table` partition values.

        Keys are prefixed with the race day, so a key range predicate is pushed down to skip files outside it.
        """
        tables = {}
        for name in names:
            key = col(get_key_column(name))
            predicate = day_partition_value(race_day_of(get_key_column(name))).isin(
                list(days)
            )
            if days and NULL_PARTITION not in days:
                predicate &= (key >= min(days)) & (key < f"{int(max(days)) + 1:08}")
            tables[name] = self[name].filter(predicate)
        return self.replaced(**tables)

    def on_days_of(self, update_table: str, *names: str) -> "Feeds":
        """Apply `on_days` for the race days in an update table. Distinct dates are few enough to collect."""
        day = day_partition_value(
            race_day_of(get_key_column(UPDATE_TARGET_FEEDS[update_table]))
        )
        return self.on_days(
            [row[0] for row in self[update_table].select(day).distinct().collect()],
            *names,
        )

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a stream of its existing and newly added files."""
        self.check(name)
        # Columns declared as strings may be numeric in the files, so read with the file schema and then cast.
        reader = self.spark.readStream.schema(
            self.spark.read.parquet(self.environment.path(name)).schema
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # Use a glob pattern so that the path can be either a single file or a directory.
        parent_dir, _, basename = self.environment.path(name).rpartition("/")
        return conform_to_schema(
            reader.parquet(f"{parent_dir}/{{{basename}}}"), SCHEMAS[name], name
        )
