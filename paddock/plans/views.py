"""Views of the wide tables computed directly from the feeds, for queries that should not wait for a build.

They include every column except the build's audit columns. Spark computes only the features a query selects.
"""

from pyspark.sql import DataFrame, SparkSession

from paddock.plans.finishers import finishers_by_day
from paddock.plans.marts import RUNNERS, Build
from paddock.plans.races import build_race_rows
from paddock.plans.runners import runners_by_day
from paddock.plans.workouts import workout_rows
from paddock.sources.feeds import Feeds, Source
from paddock.sources.schemas import AUDIT_COLUMNS
from paddock.sources.tables import conform_to_schema


def race_view(spark: SparkSession, source: Source) -> DataFrame:
    """Return all 54 non-audit columns of the race table."""
    return build_race_rows(Build.of(spark, source)).drop(*AUDIT_COLUMNS)


def runner_view(
    spark: SparkSession, source: Source, corrected: bool = False
) -> DataFrame:
    """Return all 331 non-audit columns of the runner table."""
    runners_df = runners_by_day(Build.of(spark, source, corrected=corrected))
    return conform_to_schema(runners_df, RUNNERS.layout, RUNNERS.name).drop(
        *AUDIT_COLUMNS
    )


def finisher_view(
    spark: SparkSession, source: Source, corrected: bool = False
) -> DataFrame:
    """Return all 376 non-audit columns of the finisher table."""
    return finishers_by_day(Build.of(spark, source, corrected=corrected)).drop(
        *AUDIT_COLUMNS
    )


def workout_view(
    spark: SparkSession, source: Source, corrected: bool = False
) -> DataFrame:
    """Return all 45 columns of the workout table, whose audit timestamps come from the source entry."""
    return workout_rows(Feeds(spark, source)["race_entries"], corrected)
