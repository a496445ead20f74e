"""Versioned Parquet tables with atomic commits, so readers never see a partial write.

Overwriting a Parquet folder deletes the old rows before the new ones exist, and the job cannot read the
data it replaces. Instead, every change is an ordinary Spark write to a new folder, followed by a small
version file (a manifest) that lists the folders now making up the table:

    race/_versions/00000002.json
    race/00000001-5f1c09aa/day=20240106/part-....parquet
    race/00000002-0b7e41d3/day=20240107/part-....parquet

A failed write commits no version file and is invisible to readers. Replaced data is retained until
`remove_unused` is called. A table supports one writer at a time. `catalog.publish` registers its day
folders as partitions in the Spark catalog.
"""

import json
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Iterable, Mapping
from contextlib import AbstractContextManager
from dataclasses import asdict, dataclass, field, replace
from itertools import count
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, lit
from pyspark.sql.types import StringType, StructField, StructType

from paddock.functions.times import format_date
from paddock.operators.joins import BROADCAST_ROW_LIMIT, disable_broadcast
from paddock.session import (
    WIDE_ROW_SETTINGS,
    default_settings,
    delete_materialized,
    create_empty_df,
    materialize,
)
from paddock.sources.files import Folder, OwnedFolder

PARTITION_COLUMN = "day"
NULL_PARTITION = "none"

# Parquet allocates a buffer of this size for every page it compresses or decompresses. At Spark's default of
# 64 kB, that dominates the cost of a small partition in a table with hundreds of columns.
_PARQUET_OPTIONS = {"io.file.buffer.size": "4096"}

# Folders written by this process and not yet deleted, keyed by table path and folder name.
_owned_folders: dict[str, dict[str, OwnedFolder]] = defaultdict(dict)


class SchemaError(ValueError):
    """Raised when a table is missing columns required by its declared schema."""


def conform_to_schema(df: DataFrame, schema: StructType, table_name: str) -> DataFrame:
    """Apply the schema's column order, types and comments. Drop extra columns and raise on missing ones."""
    actual_columns = {column.lower() for column in df.columns}
    missing_columns = [
        column for column in schema.names if column.lower() not in actual_columns
    ]
    if missing_columns:
        raise SchemaError(
            f"{table_name} lacks the column(s) {', '.join(missing_columns)}"
        )
    # Re-aliasing preserves the column comments, which the optimizer would drop from computed columns.
    return df.to(schema).toDF(*schema.names)


def table_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily tune I/O for wide tables with many day partitions, without overriding session settings."""
    settings = {
        # Write even small tables on all cores, rather than in one task that creates each partition sequentially.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        # Run partition discovery with one task per core rather than one per folder.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        ),
        # The vectorized reader allocates a full batch for each of the hundreds of columns in every file it opens.
        "spark.sql.parquet.columnarReaderBatchSize": "512",
        # Join inputs that are co-partitioned by day without another shuffle.
        "spark.sql.requireAllClusterKeysForCoPartition": "false",
        # Snappy, the default, has no entropy coding and compresses keys and free text much less effectively.
        "spark.sql.parquet.compression.codec": "zstd",
        # Keep input splits small: rows expand up to 40x in memory, and a rewrite task sorts all its input by day.
        "spark.sql.files.maxPartitionBytes": "8m",
        "spark.sql.files.openCostInBytes": "256k",
        # Otherwise shuffle files from completed writes remain until the next JVM garbage collection.
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
        **WIDE_ROW_SETTINGS,
    }
    return default_settings(spark, settings)


@dataclass(frozen=True)
class Version:
    """A committed snapshot of a table."""

    number: int
    description: str
    schema: dict[str, Any]
    folders: list[str]
    notes: dict[str, Any] = field(default_factory=dict)

    def days_changed_since(self, previous_folders: Collection[str]) -> list[str]:
        """Return the day partitions written or deleted since the snapshot that listed `previous_folders`."""
        return sorted(
            {
                day_of_folder(folder)
                for folder in set(self.folders).symmetric_difference(previous_folders)
            }
        )


def day_partition_value(day: Column) -> Column:
    """Return the partition value for a date: yyyyMMdd, or `none` if the date is null."""
    return coalesce(format_date(day), lit(NULL_PARTITION))


def _version_file(version_number: int) -> str:
    return f"{version_number:08}.json"


def day_of_folder(folder: str) -> str:
    return folder.partition(f"/{PARTITION_COLUMN}=")[2] or NULL_PARTITION


def batch_days_by_size(
    sizes_by_day: Mapping[str, int], max_batch_size: int
) -> list[list[str]]:
    """Split the sorted days into batches of total size up to `max_batch_size`. An oversized day gets its own batch."""
    batches, remaining_capacity = [], 0
    for day, size in sorted(sizes_by_day.items()):
        if not batches or size > remaining_capacity:
            batches.append([])
            remaining_capacity = max_batch_size
        batches[-1].append(day)
        remaining_capacity -= size
    return batches


class Table:
    """A versioned Parquet table. Readers only need to provide the path.

    `schema` is enforced on every write. `day` is the date expression that partitions the table;
    rows where it is null go to the `none` partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        day: Column | None = None,
        description: str = "",
    ):
        self.spark = spark
        self.path = path
        self._schema = schema
        self.partitioned = day is not None
        self._day = (
            day_partition_value(day) if self.partitioned else lit(NULL_PARTITION)
        )
        self._description = description
        self._versions = Folder(spark, f"{path}/_versions")

    def current(self) -> Version | None:
        """Return the latest version, or None if nothing has been committed."""
        return self.version(self._newest_number())

    def version(self, version_number: int) -> Version | None:
        return (
            Version(**json.loads(self._versions.read(_version_file(version_number))))
            if version_number
            else None
        )

    def exists(self) -> bool:
        return self._versions.has(_version_file(1))

    def days(self) -> list[str]:
        """Return the table's day partitions as yyyyMMdd."""
        version = self.current()
        return (
            sorted({day_of_folder(folder) for folder in version.folders})
            if version
            else []
        )

    def days_of(self, df: DataFrame) -> list[str]:
        """Return the day partitions that the rows of `df` belong to. Distinct dates are few enough to collect."""
        return sorted(row[0] for row in df.select(self._day).distinct().collect())

    def with_day(self, df: DataFrame) -> DataFrame:
        return df.withColumn(PARTITION_COLUMN, self._day)

    def read(
        self, days: Collection[str] | None = None, version: Version | None = None
    ) -> DataFrame:
        """Read the current or given version, optionally pruned to `days`. Later commits do not affect the result.

        A table with a declared schema reads as empty until its first write.
        """
        version = version or self.current()
        if version is None and self._schema is None:
            raise FileNotFoundError(f"no table at {self.path}")
        schema = StructType.fromJson(version.schema) if version else self._schema
        selected_days = None if days is None else set(days)
        folders = version.folders if version else []
        paths = [
            f"{self.path}/{f}"
            for f in folders
            if selected_days is None or day_of_folder(f) in selected_days
        ]
        if not paths:
            return create_empty_df(self.spark, schema)
        with table_settings(self.spark):
            return (
                self.spark.read.options(**_PARQUET_OPTIONS)
                .schema(schema)
                .parquet(*paths)
            )

    def create_if_absent(self) -> None:
        if not self.exists():
            self._commit(Version(1, self._description, self._schema.jsonValue(), []))

    def replace(
        self,
        df: DataFrame,
        grouped: bool = False,
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Overwrite the whole table. The `notes` metadata is committed atomically with the data.

        Rows are shuffled by day, unless `grouped` indicates that each task already holds only a few days.
        """
        self._write([df], lambda day: False, grouped, notes or {})

    def replace_in_parts(self, batches: Iterable[DataFrame]) -> None:
        """Overwrite the table with batches clustered by disjoint days, written sequentially in a single commit."""
        self._write(batches, lambda day: False, True, {})

    def annotate(self, notes: Mapping[str, Any]) -> None:
        """Commit new `notes` metadata without changing the data. Notes persist until the next full overwrite."""
        version = self.current()
        if notes != version.notes:
            self._commit(replace(version, number=version.number + 1, notes=dict(notes)))

    def replace_days(self, df: DataFrame, days: Collection[str]) -> None:
        """Overwrite the `days` partitions with `df`, dropping those with no new rows. Other partitions are kept."""
        overwritten_days = set(days)
        if overwritten_days:
            self._write([df], lambda day: day not in overwritten_days)

    def swap(
        self,
        keys_df: DataFrame,
        df: DataFrame,
        broadcast_limit: int = BROADCAST_ROW_LIMIT,
    ) -> list[str]:
        """Delete the rows matching `keys_df`, insert `df`, and return the rewritten day partitions.

        `keys_df` must have a `day` column covering every day in `df`. Keys are broadcast, in batches of days if needed,
        so retained rows are copied without a shuffle. Only a day with more than `broadcast_limit` keys is shuffled.
        """
        key_counts = dict(keys_df.groupBy(PARTITION_COLUMN).count().collect())

        def merge_batch(days: list[str]) -> DataFrame:
            existing_df = self.with_day(self.read(days))
            day_filter = col(PARTITION_COLUMN).isin(days)
            deletes_df = keys_df.filter(day_filter)
            inserts_df = (
                self.with_day(df).filter(day_filter).select(*existing_df.columns)
            )
            can_broadcast = sum(key_counts[day] for day in days) <= broadcast_limit
            retained_df = existing_df.join(
                (
                    broadcast(deletes_df)
                    if can_broadcast
                    else disable_broadcast(deletes_df)
                ),
                keys_df.columns,
                "left_anti",
            )
            retained_df = retained_df.select(*existing_df.columns)
            merged_df = (
                retained_df.union(inserts_df.hint("rebalance", PARTITION_COLUMN))
                if can_broadcast
                else retained_df.union(inserts_df).hint("rebalance", PARTITION_COLUMN)
            )
            return merged_df.drop(PARTITION_COLUMN)

        if key_counts:
            self._write(
                map(merge_batch, batch_days_by_size(key_counts, broadcast_limit)),
                lambda day: day not in key_counts,
                grouped=True,
            )
        return sorted(key_counts)

    def upsert(self, changes_df: DataFrame, *keys: str) -> None:
        """Upsert rows by `keys`, which must determine the day partition. `changes_df` is evaluated several times."""
        self.swap(self.with_day(changes_df).select(*keys, PARTITION_COLUMN), changes_df)

    def update(self, df: DataFrame, days: Collection[str], *keys: str) -> None:
        """Upsert only new or changed rows, so a rerun writes nothing. All rows of `df` must fall within `days`."""
        if days:
            existing_df = self.read(days)
            changes_df = materialize(
                df.to(existing_df.schema).subtract(existing_df), "changes"
            )
            self.upsert(changes_df, *keys)
            delete_materialized(changes_df)

    def merge(
        self, df: DataFrame, key: str, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Apply `merge_fn` to the union of `df` and the stored rows with matching keys, and upsert the result."""
        days = self.days_of(df)
        matched_df = self.read(days).join(df.select(key).distinct(), key, "left_semi")
        self.update(merge_fn(matched_df.unionByName(df)), days, key)

    def append(self, df: DataFrame, folders_per_day: int = 16) -> None:
        """Append rows, then compact any day partition that has more than `folders_per_day` folders."""
        self._write([df], lambda day: True)
        folder_counts = Counter(map(day_of_folder, self.current().folders))
        days_to_compact = [
            day
            for day, num_folders in folder_counts.items()
            if num_folders > folders_per_day
        ]
        self.replace_days(self.read(days_to_compact), days_to_compact)

    def unused_folders(self) -> list[str]:
        """Return the folders not referenced by the current version, left over from overwrites and failed writes."""
        version = self.current()
        referenced = set(version.folders) if version else set()
        referenced_parents = {
            folder.partition("/")[0] for folder in referenced
        } - referenced
        existing_folders = []
        for name in Folder(self.spark, self.path).names():
            partition_dirs = (
                Folder(self.spark, f"{self.path}/{name}").names()
                if name in referenced_parents
                else []
            )
            existing_folders += [
                f"{name}/{partition_dir}" for partition_dir in partition_dirs
            ] or [name]
        return [
            f"{self.path}/{folder}"
            for folder in existing_folders
            if folder not in referenced
        ]

    def remove_unused(self) -> None:
        """Delete the `unused_folders` written by this process. DataFrames reading an older version will then fail."""
        owned_folders = _owned_folders[self.path]
        for path in self.unused_folders():
            name, _, partition_dir = path.removeprefix(f"{self.path}/").partition("/")
            if name in owned_folders and partition_dir:
                owned_folders[name].remove(partition_dir)
            elif name in owned_folders:
                owned_folders.pop(name).remove()

    def _newest_number(self) -> int:
        """Versions are contiguous, so use a binary search to avoid listing the thousands that a stream commits."""

        def is_missing(version_number: int) -> bool:
            return not self._versions.has(_version_file(version_number))

        upper_bound = next(filter(is_missing, (2**power for power in count())))
        return bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing
        )

    def _write(
        self,
        batches: Iterable[DataFrame],
        should_retain_day: Callable[[str], bool],
        grouped: bool = False,
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        previous = self.current()
        version_number = previous.number + 1 if previous else 1
        schema, new_folders = self._schema, []
        for df in batches:
            schema = schema or df.schema
            new_folders += self._write_folder(df, schema, version_number, grouped)
        retained_folders = (
            [
                folder
                for folder in previous.folders
                if should_retain_day(day_of_folder(folder))
            ]
            if previous
            else []
        )
        notes = previous.notes if previous and notes is None else notes
        self._commit(
            Version(
                version_number,
                self._description,
                schema.jsonValue(),
                retained_folders + new_folders,
                dict(notes or {}),
            )
        )

    def _write_folder(
        self, df: DataFrame, schema: StructType, version_number: int, grouped: bool
    ) -> list[str]:
        """Write `df` to a new folder and return the relative paths to record in the version file."""
        target = OwnedFolder(self.spark, self.path, f"{version_number:08}-")
        _owned_folders[self.path][target.name] = target
        if not self.partitioned:
            conform_to_schema(df, schema, self.path).write.options(
                **_PARQUET_OPTIONS
            ).parquet(target.path)
            return [target.name]
        df = conform_to_schema(
            self.with_day(df),
            StructType([*schema, StructField(PARTITION_COLUMN, StringType())]),
            self.path,
        )
        # Rebalancing writes a small partition as one file and splits a large one across many tasks.
        df = df if grouped else df.hint("rebalance", PARTITION_COLUMN)
        with table_settings(df.sparkSession):
            df.write.options(**_PARQUET_OPTIONS).partitionBy(PARTITION_COLUMN).parquet(
                target.path
            )
        return [f"{target.name}/{partition_dir}" for partition_dir in target.names()]

    def _commit(self, version: Version) -> None:
        self._versions.create(
            _version_file(version.number),
            json.dumps(asdict(version), ensure_ascii=False),
        )
