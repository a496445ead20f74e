"""Incremental refresh of the stored scorecard counts from late and corrected results."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct, zeroifnull

from paddock.functions.keys import RUNNER_KEY
from paddock.functions.labels import any_of, first_match, named
from paddock.operators.joins import lookup
from paddock.plans import scorecard
from paddock.plans.scorecard import GROUP
from paddock.refresh.corrections import Corrections, race_days_of
from paddock.session import materialize, new_scratch_path
from paddock.sources.feeds import Feeds, Source
from paddock.sources.tables import Table

TOTAL_RACES_COLUMN = "count_total_races"


def counts_table(spark: SparkSession, target_dir: str, as_of: dt.date) -> Table:
    description = f"Finishes per trainer, workout rider and surface in the three years before {as_of.year}."
    return Table(
        spark, f"{target_dir}/scorecard_counts_{as_of.year}", description=description
    )


def _get_eligible_finishers(feeds: Feeds, as_of: dt.date) -> DataFrame:
    return scorecard.in_scored_years(
        scorecard.scored(scorecard.finishers_from_feeds(feeds)), as_of
    )


def _aggregate_finish_counts(finishers_df: DataFrame) -> DataFrame:
    return finishers_df.groupBy(*GROUP).agg(*named(scorecard.finish_counts()))


def compute_count_deltas(corrections: Corrections, as_of: dt.date) -> DataFrame:
    """Return the net count change per group for the corrected runners, reading only their race days."""
    corrected_keys_df = corrections.pending["result_updates"].select(RUNNER_KEY)
    measures = list(scorecard.finish_counts())
    days = race_days_of(corrected_keys_df, RUNNER_KEY)

    def compute_signed_counts(feeds: Feeds, sign: int) -> DataFrame:
        feeds = feeds.on_days(
            days, "race_entries", "race_cards", "race_results", "runner_results"
        )
        feeds = feeds.replaced(
            race_entries=feeds["race_entries"].join(
                corrected_keys_df, RUNNER_KEY, "left_semi"
            )
        )
        return _aggregate_finish_counts(
            _get_eligible_finishers(feeds, as_of)
        ).withColumns({name: sign * col(name) for name in measures})

    signed_counts_df = compute_signed_counts(corrections.after, 1).union(
        compute_signed_counts(corrections.before, -1)
    )
    deltas_df = signed_counts_df.groupBy(*GROUP).agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    return deltas_df.filter(any_of(col(name) != 0 for name in measures))


def refresh_scorecard(
    spark: SparkSession,
    source: Source,
    target_dir: str | None = None,
    as_of: dt.date = scorecard.REPORTING_DAY,
) -> DataFrame:
    """Apply result updates to the stored scorecard counts and return the changed rows.

    The counts are committed atomically with a record of the applied updates, so no delta is applied twice.
    """
    feeds = Feeds(spark, source)
    table = counts_table(
        spark, target_dir or new_scratch_path(spark, "scorecard"), as_of
    )
    if not table.exists():
        table.replace(_aggregate_finish_counts(_get_eligible_finishers(feeds, as_of)))
    existing_df = table.read()
    measures = [name for name in existing_df.columns if name not in GROUP]

    corrections = Corrections(feeds, table, "result_updates")
    action = first_match(
        [(isnull("stored"), "inserted"), (col(TOTAL_RACES_COLUMN) == 0, "deleted")],
        "updated",
    )
    changes_df = (
        lookup(
            compute_count_deltas(corrections, as_of),
            existing_df.select(*GROUP, struct(*measures).alias("stored")),
            GROUP,
        )
        .withColumns(
            {name: col(name) + zeroifnull(f"stored.{name}") for name in measures}
        )
        .select(
            *GROUP,
            action.alias("action"),
            zeroifnull(f"stored.{TOTAL_RACES_COLUMN}").alias("total_before"),
            *measures,
        )
    )
    changes_df = materialize(changes_df, "scorecard-changes")
    if corrections.any:
        unchanged_df = lookup(
            existing_df, changes_df.select(*GROUP), GROUP, "left_anti"
        )
        upserts_df = changes_df.filter(col(TOTAL_RACES_COLUMN) > 0).select(
            *existing_df.columns
        )
        table.replace(unchanged_df.unionByName(upserts_df), notes=corrections.notes)
    return changes_df.withColumnRenamed(scorecard.SURFACE, "surface")
