"""Streaming jobs over late-arriving and corrected runner results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct
from pyspark.sql.types import StructType

from paddock.features.runs import entries, finish, get_finishers, results
from paddock.functions.keys import RUNNER_KEY, TRAINER_KEY, race_day_of
from paddock.operators.merge import union_by_name, upsert
from paddock.refresh.stored_feed import StoredFeed
from paddock.session import materialize, new_scratch_path
from paddock.sources.feeds import Feeds, Source, supersedes, get_latest_updates
from paddock.sources.tables import Table
from paddock.streaming.runner import CATCH_UP, Pace, follow

LEDGER_SCHEMA = (
    "race_code_uma string, finish bigint, issued_at timestamp, update_id bigint"
)

# Maps each count column in the standings to the SQL predicate a finisher must satisfy to be counted.
STANDINGS_CONDITIONS = {
    "starts": "true",
    "firsts": "finish = 1",
    "seconds": "finish = 2",
    "thirds": "finish = 3",
    "revised": "NOT finish <=> original_finish",
}


def stream_result_upsert(
    spark: SparkSession,
    source: Source,
    target_dir: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Upsert updates into a stored copy of the runner results, and return each key with its source update."""
    feeds = Feeds(spark, source)
    output_dir = target_dir or new_scratch_path(spark, "results")
    stored_feed = StoredFeed(feeds, "result_updates", output_dir)

    def process_batch(updates_df: DataFrame, batch_id: int) -> None:
        stored_feed.apply(updates_df)

    follow(
        feeds,
        "result_updates",
        f"{output_dir}/progress/runner_results",
        process_batch,
        pace,
    )
    result_cols = ["kakutei_chakujun", "bataiju", "ijo_kubun_code1", "kohan_3f"]
    return stored_feed.table.read().select(
        RUNNER_KEY, "update_id", "is_new", *result_cols
    )


def _compute_standings_deltas(runners_df: DataFrame, sign: int = 1) -> DataFrame:
    """Return each runner's contribution to its trainer's yearly counts. Use `sign=-1` for retractions."""
    valid_df = runners_df.filter(
        f"finish >= 1 AND race_day IS NOT NULL AND {TRAINER_KEY} IS NOT NULL"
    )
    delta_exprs = [
        f"if({condition}, {sign}L, 0L) AS {name}"
        for name, condition in STANDINGS_CONDITIONS.items()
    ]
    return valid_df.selectExpr(
        "CAST(year(race_day) AS BIGINT) AS year", TRAINER_KEY, *delta_exprs
    )


def _aggregate_standings(*count_dfs: DataFrame) -> DataFrame:
    sum_exprs = [F.sum(name).alias(name) for name in STANDINGS_CONDITIONS]
    return (
        union_by_name(count_dfs)
        .groupBy("year", TRAINER_KEY)
        .agg(*sum_exprs)
        .filter("starts > 0")
    )


class TrainerStandings:
    """Incrementally maintained yearly standings. A correction retracts the previous finish and adds the new one.

    A ledger table stores the latest finish of every corrected runner. Deltas must be applied exactly once, so the
    standings are committed first, atomically with their batch ID. After a failure at any step, the replayed batch
    uses either the batch ID or the ledger to skip work that has already been applied.
    """

    def __init__(self, feeds: Feeds, output_dir: str):
        spark = feeds.spark
        self.feeds = feeds
        self.table = Table(
            spark,
            f"{output_dir}/trainer_standings",
            description="Finishes per year and trainer.",
        )
        self.ledger = Table(
            spark,
            f"{output_dir}/corrected_finishes",
            StructType.fromDDL(LEDGER_SCHEMA),
            race_day_of(),
            "Finish of each runner's newest result update.",
        )
        if not self.table.exists():
            self.table.replace(
                _aggregate_standings(
                    _compute_standings_deltas(
                        get_finishers(feeds).withColumn(
                            "original_finish", col("finish")
                        )
                    )
                )
            )

    def apply(self, updates_df: DataFrame, batch_id: int) -> None:
        days = self.ledger.days_of(updates_df)
        ledger_df = self.ledger.read(days)
        existing_df = ledger_df.select(
            RUNNER_KEY, struct("finish", "issued_at", "update_id").alias("held")
        )
        latest_df = get_latest_updates(
            updates_df.withColumn("finish", finish()).select(*ledger_df.columns),
            RUNNER_KEY,
        )
        corrections_df = materialize(
            latest_df.join(existing_df, RUNNER_KEY, "left").filter(supersedes("held")),
            "corrections",
        )
        if self.table.current().notes.get("batch") != batch_id:
            self.table.replace(
                self._adjusted(corrections_df, days), notes={"batch": batch_id}
            )
        self.ledger.replace_days(upsert(ledger_df, corrections_df, [RUNNER_KEY]), days)

    def _adjusted(self, corrections_df: DataFrame, days: list[str]) -> DataFrame:
        feeds = self.feeds.on_days(days, "race_entries", "runner_results")
        original_df = results(feeds).selectExpr(RUNNER_KEY, "finish AS original_finish")
        corrected_df = (
            entries(feeds)
            .join(corrections_df, RUNNER_KEY)
            .join(original_df, RUNNER_KEY, "left")
        )
        retracted_df = corrected_df.withColumn(
            "finish", expr("if(held IS NULL, original_finish, held.finish)")
        )
        return _aggregate_standings(
            self.table.read(),
            _compute_standings_deltas(corrected_df),
            _compute_standings_deltas(retracted_df, sign=-1),
        )


def stream_trainer_standings(
    spark: SparkSession,
    source: Source,
    target_dir: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Maintain and return yearly trainer standings as late results, demotions and disqualifications arrive."""
    feeds = Feeds(spark, source)
    output_dir = target_dir or new_scratch_path(spark, "standings")
    standings = TrainerStandings(feeds, output_dir)
    follow(
        feeds,
        "result_updates",
        f"{output_dir}/progress/trainer_standings",
        standings.apply,
        pace,
    )
    return standings.table.read()
