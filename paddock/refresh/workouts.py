"""Incremental refresh of the stored workout table from entry corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from paddock.functions.keys import RUNNER_KEY
from paddock.functions.labels import first_match
from paddock.operators.joins import disable_broadcast
from paddock.plans.marts import WORKOUTS, Build
from paddock.plans.workouts import workout_rows, write_workouts
from paddock.refresh.corrections import Corrections, sync_rows
from paddock.session import materialize, scratch_scope
from paddock.sources.feeds import Source
from paddock.sources.tables import table_settings


def apply_entry_updates(build: Build) -> None:
    """Replace all workouts of each updated entry with those from its latest update, which may have fewer."""
    table = build.table(WORKOUTS)
    with table_settings(build.spark), scratch_scope():
        corrections = Corrections(build.feeds, table, "entry_updates")
        pending_df = materialize(
            corrections.pending["entry_updates"], "pending-entries"
        )
        sync_rows(
            table,
            pending_df.select(RUNNER_KEY),
            workout_rows(pending_df, build.corrected),
        )
    corrections.mark_applied()


def merge_workout_mart(
    spark: SparkSession, source: Source, target_dir: str | None = None
) -> DataFrame:
    """Apply entry updates to the stored workout table and return the merge action for each workout."""
    build = Build.of(spark, source, target_dir)
    table = build.table(WORKOUTS)
    if not table.exists():
        write_workouts(build)
    slot_expr = "CAST(chokyo_data_kubun AS BIGINT) AS slot"
    output_columns = ["chokyo_nengappi", "chokyo_kijosha", "chokyo_1f_float"]
    before_df = table.read().selectExpr(RUNNER_KEY, slot_expr, "true AS before")
    apply_entry_updates(build)
    after_df = table.read().selectExpr(
        RUNNER_KEY, slot_expr, "true AS after", *output_columns
    )
    updated_keys_df = (
        build.feeds["entry_updates"]
        .selectExpr(RUNNER_KEY, "true AS updated")
        .distinct()
    )
    action = first_match(
        [
            (isnull("before"), "inserted"),
            (isnull("after"), "deleted"),
            (col("updated"), "replaced"),
        ],
        "kept",
    )
    return (
        before_df.join(after_df, [RUNNER_KEY, "slot"], "full")
        .join(disable_broadcast(updated_keys_df), RUNNER_KEY, "left")
        .select(RUNNER_KEY, "slot", action.alias("action"), *output_columns)
    )
