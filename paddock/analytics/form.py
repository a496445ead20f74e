"""Point-in-time form before each race, and subsequent results."""

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    datediff,
    expr,
    flatten,
    last,
    reverse,
    unix_date,
    when,
    zeroifnull,
)

from paddock.features.runs import entries, get_finishers, record_aggregates, results
from paddock.features.workouts import Workout, with_main_workout
from paddock.functions.keys import (
    HORSE_KEY,
    MEETING_KEY_LENGTH,
    RACE_KEY,
    RUNNER_KEY,
    TRAINER_KEY,
    key_prefix,
)
from paddock.functions.labels import Columns, named
from paddock.operators.history import (
    asof_join,
    build_daily_history,
    preceding_days_window,
)
from paddock.operators.joins import in_bounded_tasks, lookup, disable_broadcast
from paddock.operators.sequences import with_previous, with_running_total
from paddock.session import materialize
from paddock.sources.feeds import Feeds, Source

FORM_WINDOW_DAYS = 365
RECENT_RUN_COUNT = 5


def _with_finish_position(runners: DataFrame, feeds: Feeds) -> DataFrame:
    """Add `finish`, which is null unless the runner finished."""
    return runners.join(
        disable_broadcast(
            results(feeds).filter("finish >= 1").select(RUNNER_KEY, "finish")
        ),
        RUNNER_KEY,
        "left",
    )


def trainer_rider_form(spark: SparkSession, source: Source) -> DataFrame:
    """Return rolling 365-day results for each entry's trainer and its trainer and workout rider pair."""
    feeds = Feeds(spark, source)
    runners = (
        with_main_workout(entries(feeds))
        .select(
            RUNNER_KEY, "race_day", TRAINER_KEY, Workout()["kijosha"].alias("rider")
        )
        .dropna(subset=["race_day", TRAINER_KEY])
    )
    daily_stats = (
        _with_finish_position(runners, feeds)
        .groupBy(TRAINER_KEY, "rider", "race_day")
        .agg(*named(record_aggregates()))
    )
    daily_stats = materialize(daily_stats, "daily-form")
    measures = list(record_aggregates())

    def compute_form(prefix: str, keys: list[str]) -> DataFrame:
        def build_rolling_totals(days: WindowSpec) -> Columns:
            rolling_window = days.orderBy(unix_date("race_day")).rangeBetween(
                -FORM_WINDOW_DAYS, -1
            )
            return {
                f"{prefix}_{name}": zeroifnull(F.sum(name).over(rolling_window))
                for name in measures
            }

        return build_daily_history(
            daily_stats,
            keys,
            "race_day",
            {name: F.sum(name) for name in measures},
            build_rolling_totals,
        )

    return (
        runners.transform(
            lookup, compute_form("trainer", [TRAINER_KEY]), [TRAINER_KEY, "race_day"]
        )
        .transform(
            lookup,
            compute_form("pair", [TRAINER_KEY, "rider"]),
            [TRAINER_KEY, "rider", "race_day"],
        )
        .drop("race_day", TRAINER_KEY, "rider")
    )


def _career_segment_aggregates() -> Columns:
    """Return aggregates that merge consecutive segments of a horse's career, ordered by `until`.

    Each segment holds result counts, its latest finishes (`recent`) and its starts since the last win (`since_win`).
    """
    segments_desc = "sort_array(collect_list(if(starts > 0, struct(until, wins, since_win, recent), NULL)), false)"
    segments_from_last_win = (
        f"filter({segments_desc}, spell -> spell.until >= max(if(wins > 0, until, '')))"
    )
    return {
        **{name: F.sum(name) for name in record_aggregates()},
        "until": F.max("until"),
        "recent": expr(
            f"slice(flatten({segments_desc}.recent), 1, {RECENT_RUN_COUNT})"
        ),
        "since_win": expr(
            f"aggregate({segments_from_last_win}, 0L, (total, spell) -> total + spell.since_win)"
        ),
    }


def _prior_career_columns(days: WindowSpec) -> Columns:
    prior_window = preceding_days_window(days)
    totals = {
        name: zeroifnull(F.sum(name).over(prior_window)) for name in record_aggregates()
    }
    starts_at_win = when(col("wins") > 0, F.sum("starts").over(days) - col("since_win"))
    has_starts = col("starts") > 0
    # Collect recent finishes over a bounded window of days with a start, then forward-fill them to later days.
    recent_window = (
        Window.partitionBy(HORSE_KEY, has_starts)
        .orderBy("race_day")
        .rowsBetween(1 - RECENT_RUN_COUNT, 0)
    )
    recent_finishes = F.slice(
        flatten(reverse(collect_list("recent").over(recent_window))),
        1,
        RECENT_RUN_COUNT,
    )
    prior_finishes = coalesce(
        last(when(has_starts, recent_finishes), ignorenulls=True).over(prior_window),
        array(),
    )
    return {
        **totals,
        "last_five": array_join(prior_finishes, "-"),
        "starts_since_win": totals["starts"]
        - zeroifnull(F.max(starts_at_win).over(prior_window)),
        "days_since_run": datediff(
            "race_day", F.max(when(has_starts, col("race_day"))).over(prior_window)
        ).cast("long"),
    }


def compute_career_stats(feeds: Feeds) -> DataFrame:
    """Return one row per horse and entry date with the horse's career statistics before that date.

    Each run starts as its own segment. Segments are merged per meeting and then per day, so the key format bounds
    the size of every collected list, even for a skewed horse ID shared by many runners.
    """
    entry_count = feeds["race_entries"].count()
    runners = in_bounded_tasks(
        entries(feeds).dropna(subset=[HORSE_KEY, "race_day"]), entry_count, RUNNER_KEY
    )
    segments = _with_finish_position(runners, feeds).selectExpr(
        HORSE_KEY,
        "race_day",
        f"{RUNNER_KEY} AS until",
        "if(finish >= 1, 1L, 0L) AS starts",
        "if(finish = 1, 1L, 0L) AS wins",
        "if(finish <= 3, 1L, 0L) AS top3",
        "if(finish > 1, 1L, 0L) AS since_win",
        "array(CAST(finish AS STRING)) AS recent",
    )
    per_meeting = segments.groupBy(
        HORSE_KEY, "race_day", key_prefix(MEETING_KEY_LENGTH, "until")
    ).agg(*named(_career_segment_aggregates()))
    return build_daily_history(
        per_meeting,
        [HORSE_KEY],
        "race_day",
        _career_segment_aggregates(),
        _prior_career_columns,
        entry_count,
    )


def horse_form_to_date(spark: SparkSession, source: Source) -> DataFrame:
    """Return the horse's career record and last five finishes for each entry, using only earlier race days."""
    feeds = Feeds(spark, source)
    runners = entries(feeds).select(RUNNER_KEY, HORSE_KEY, "race_day").dropna()
    return lookup(runners, compute_career_stats(feeds), [HORSE_KEY, "race_day"]).drop(
        HORSE_KEY, "race_day"
    )


def horse_stable_history(spark: SparkSession, source: Source) -> DataFrame:
    """Build an SCD Type 2 history of each horse's trainers, with one numbered row per stint."""
    feeds = Feeds(spark, source)
    meeting_key = key_prefix(MEETING_KEY_LENGTH)
    runs = (
        _with_finish_position(
            entries(feeds)
            .select(RUNNER_KEY, HORSE_KEY, "race_day", TRAINER_KEY)
            .dropna(),
            feeds,
        )
        .transform(
            with_previous,
            [HORSE_KEY],
            [RUNNER_KEY],
            [meeting_key],
            [TRAINER_KEY],
            feeds["race_entries"],
        )
        .withColumn("opens", expr(f"NOT {TRAINER_KEY} <=> previous.{TRAINER_KEY}"))
        .transform(
            with_running_total,
            [HORSE_KEY],
            [RUNNER_KEY],
            meeting_key,
            "own_stint",
            col("opens").cast("long"),
        )
    )
    # Duplicate each stint's first entry into the previous stint to supply its `valid_to` date.
    stint_rows = runs.withColumn(
        "stint", expr("explode(sequence(own_stint - CAST(opens AS INT), own_stint))")
    )
    return (
        stint_rows.filter("stint > 0")
        .withColumn("own", expr("stint = own_stint"))
        .groupBy(
            HORSE_KEY,
            "stint",
            expr(f"if(own, {TRAINER_KEY}, previous.{TRAINER_KEY}) AS {TRAINER_KEY}"),
        )
        .agg(
            expr("min(race_day) AS valid_from"),
            expr("max(if(own, NULL, race_day)) AS valid_to"),
            expr("count_if(own) AS entries"),
            expr("count_if(own AND finish = 1) AS wins"),
        )
    )


def race_strength_next_out(spark: SparkSession, source: Source) -> DataFrame:
    """Measure each race's strength by its finishers' results in their next completed race."""
    runs = (
        get_finishers(Feeds(spark, source))
        .select(RUNNER_KEY, RACE_KEY, HORSE_KEY, "race_day", "finish")
        .dropna()
    )
    runs = materialize(runs, "finishes")
    return (
        asof_join(
            runs,
            runs,
            [HORSE_KEY],
            "race_day",
            [RUNNER_KEY, "finish"],
            "next",
            forward=True,
        )
        .groupBy(RACE_KEY)
        .agg(
            expr("count(*) AS finishers"),
            expr("count(next.finish) AS ran_again"),
            expr("count_if(next.finish = 1) AS next_wins"),
            expr("count_if(next.finish <= 3) AS next_top3"),
            expr("count_if(next.finish < finish) AS improved"),
            expr("avg(next.finish) AS mean_next_finish"),
        )
    )
