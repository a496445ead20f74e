"""Definitions of the six mart tables: name, schema, description and partitioning."""

import datetime as dt
import hashlib
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from paddock.functions.keys import race_day_of
from paddock.functions.labels import Columns
from paddock.functions.times import now, today_in_tokyo
from paddock.plans import layouts
from paddock.session import new_scratch_path
from paddock.sources.catalog import publish
from paddock.sources.feeds import Feeds, Source
from paddock.sources.files import Folder
from paddock.sources.schemas import AUDIT_COLUMNS
from paddock.sources.tables import Table


@dataclass(frozen=True)
class Mart:
    name: str
    description: str
    layout: StructType
    day: Callable[[], Column] | None = None

    def table(self, spark: SparkSession, target_dir: str) -> Table:
        partition_day = self.day() if self.day else None
        return Table(
            spark,
            f"{target_dir}/{self.name}",
            self.layout,
            partition_day,
            self.description,
        )

    def stored(self, spark: SparkSession, target_dir: str) -> DataFrame:
        """Read the latest build of the table, raising `FileNotFoundError` if it has never been built."""
        return Table(spark, f"{target_dir}/{self.name}").read()


def _post_day() -> Column:
    return col("hasso_date").cast("date")


SCHEDULE = Mart("schedule", "Calendar of race days.", layouts.SCHEDULE_SCHEMA)
RACES = Mart(
    "race",
    "One row per race card, with its conditions, course and going.",
    layouts.RACE_SCHEMA,
    _post_day,
)
RUNNERS = Mart(
    "race_uma",
    "One row per entry, run or not: profile, workouts, previous start, odds, result and tip mark.",
    layouts.RUNNER_SCHEMA,
    _post_day,
)
WORKOUTS = Mart(
    "race_uma_chokyo",
    "One row per entry and dated workout slot.",
    layouts.WORKOUT_SCHEMA,
    race_day_of,
)
FINISHERS = Mart(
    "race_uma_details",
    "One row per finisher: every runner column and the attributes of its race.",
    layouts.FINISHER_SCHEMA,
    _post_day,
)
SCORECARD = Mart(
    "cross_kijosha_chokyoshi",
    "Payouts and finishes per trainer, workout rider and surface over the last three full years.",
    layouts.SCORECARD_SCHEMA,
)
MARTS = (SCHEDULE, RACES, RUNNERS, WORKOUTS, FINISHERS, SCORECARD)


def register_marts(
    spark: SparkSession,
    target_dir: str,
    namespace: str | None = None,
    cleanup: bool = False,
) -> str:
    """Register the existing marts in the SQL catalog as `namespace.NAME` and return the namespace.

    The default namespace is derived from the target directory, so environments cannot collide. With `cleanup`, data
    written by this process that the catalog no longer references is deleted; use only one namespace per target.
    """
    target_uri = Folder(spark, target_dir).uri
    namespace = (
        namespace or f"paddock_{hashlib.sha256(target_uri.encode()).hexdigest()[:12]}"
    )
    for mart in MARTS:
        table = mart.table(spark, target_dir)
        if table.exists():
            publish(table, namespace, mart.name)
        if cleanup:
            table.remove_unused()
    return namespace


@dataclass(frozen=True)
class Build:
    """Inputs and configuration for one run of the mart builds.

    `corrected` fixes seven known defects that existing consumers may depend on; see `rebuild.REPAIRS`.
    `as_of` is the reference date for the scorecard's year range, and `run_time` populates the audit columns.
    """

    feeds: Feeds
    target_dir: str
    as_of: dt.date = field(default_factory=today_in_tokyo)
    run_time: dt.datetime = field(default_factory=now)
    corrected: bool = False

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        source: Source,
        target_dir: str | None = None,
        **options,
    ) -> "Build":
        """Create a build for `target_dir`, which defaults to a new directory under the shared checkpoint directory."""
        overrides = {
            name: value for name, value in options.items() if value is not None
        }
        return cls(
            Feeds(spark, source),
            target_dir or new_scratch_path(spark, "marts"),
            **overrides,
        )

    @property
    def spark(self) -> SparkSession:
        return self.feeds.spark

    def table(self, mart: Mart) -> Table:
        return mart.table(self.spark, self.target_dir)

    def stamps(self) -> Columns:
        return dict.fromkeys(AUDIT_COLUMNS, lit(self.run_time))
