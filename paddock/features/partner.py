"""Workout partner features, parsed from notes such as `NAMEに0.4秒先着` (finished 0.4 seconds ahead of NAME)."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lit,
    regexp_substr,
    when,
    zeroifnull,
)

from paddock.features.runs import entries, with_card
from paddock.features.workouts import Workout, with_main_workout
from paddock.functions import codes
from paddock.functions.keys import RUNNER_KEY, extract_race_key
from paddock.functions.labels import (
    Columns,
    any_of,
    decode,
    first_match,
    named,
    yes_or_null,
)
from paddock.functions.parsing import integer
from paddock.operators.history import asof_join
from paddock.sources.feeds import Feeds, Source

NOTE_COL = "chokyo_awase"

# Regexes that extract the partner's name and the time gap from a note.
NAME_PATTERN = r"^[^\n]+?(?=に)"
GAP_PATTERN = r"(?<=に)[0-9]+\.[0-9]+(?=秒)"

# Outcome labels and their keywords, in order of precedence: tied, behind, ahead.
FINISHED_AHEAD = "先着"
OUTCOME_KEYWORDS = {
    "併せ同入": ("同入", "内併走", "外併走"),
    "併せ遅れ": ("遅れ",),
    "併せ先着": (FINISHED_AHEAD,),
}
SOLO_WORKOUT = "単走"

HIGHER = "格上"
LOWER = "格下"
EQUAL = "同格"


def partner_name() -> Column:
    return regexp_substr(NOTE_COL, lit(NAME_PATTERN))


def outcome() -> Column:
    note = col(NOTE_COL)
    return first_match(
        (
            (any_of(map(note.contains, keywords)), label)
            for label, keywords in OUTCOME_KEYWORDS.items()
        ),
        SOLO_WORKOUT,
    )


def partner_note_columns() -> Columns:
    """Return the columns parsed from the note. Requires `with_main_workout`. Lanes 6 to 9 are the longer, outer lanes."""
    is_outer_lane = integer(Workout().name("ichidori")).between(6, 9)
    return {
        "chokyo_awase_uma_bamei": partner_name(),
        "chokyo_awase_time_sa_float": regexp_substr(NOTE_COL, lit(GAP_PATTERN)).cast(
            "double"
        ),
        "chokyo_awase_kubun": outcome(),
        "chokyo_ichidori_furi_win_flag": yes_or_null(
            col(NOTE_COL).contains(FINISHED_AHEAD) & is_outer_lane
        ),
        "chokyo_awase_flag_label": decode("chokyo_awase_flag", codes.PARTNERED_SLOT),
    }


def partner_lookup_columns() -> Columns:
    """Return the input columns for `with_partner_race`. Requires entries joined to their race card."""
    return {
        "partner_name": partner_name(),
        "was_ahead": col(NOTE_COL).contains(FINISHED_AHEAD),
        "own_day": col("kaisai_nengappi"),
        "own_level": zeroifnull(decode("race_class", codes.CLASS_LEVEL)),
    }


def with_partner_race(runners: DataFrame, feeds: Feeds) -> DataFrame:
    """Replace the `partner_lookup_columns` with the partner's latest entry before this race day and its class.

    The feed identifies partners by name only, so horses with the same name cannot be distinguished.
    """
    asof_columns = {"name": col("bamei"), "own_day": col("kaisai_nengappi")}
    history = with_card(entries(feeds), feeds).withColumns(asof_columns)
    partner_lookups = feeds["race_entries"].withColumns(
        asof_columns | {"name": partner_name()}
    )
    # Many runners have no partner. Use their runner key as the join key to avoid skew on nulls.
    runners = runners.withColumn("name", coalesce("partner_name", RUNNER_KEY))
    joined = asof_join(
        runners,
        history,
        ["name"],
        "own_day",
        [RUNNER_KEY, "race_class"],
        "partner",
        asked=partner_lookups,
    )

    class_level_diff = decode("partner.race_class", codes.CLASS_LEVEL) - col(
        "own_level"
    )
    partner_columns = {
        "bamei": col("partner_name"),
        "race_code_uma": col(f"partner.{RUNNER_KEY}"),
        "race_code": extract_race_key(f"partner.{RUNNER_KEY}"),
        "class": decode("partner.race_class", codes.CLASS),
        "kaku_kubun": first_match(
            [
                (class_level_diff > 0, HIGHER),
                (class_level_diff < 0, LOWER),
                (class_level_diff == 0, EQUAL),
            ]
        ),
        "kakuue_win_flag": when(
            (class_level_diff > 0) & col("was_ahead"), FINISHED_AHEAD
        ),
    }
    return (
        joined.withColumn("partner", when(isnotnull("partner_name"), col("partner")))
        .withColumns(
            {
                f"{NOTE_COL}_uma_{name}": column
                for name, column in partner_columns.items()
            }
        )
        .drop("name", "partner", *partner_lookup_columns())
    )


def get_partner_races(feeds: Feeds) -> DataFrame:
    """Return the runner key and `with_partner_race` columns for entries that have a workout partner."""
    partnered_entries = with_card(
        entries(feeds).filter(partner_name().isNotNull()), feeds
    )
    return with_partner_race(
        partnered_entries.select(RUNNER_KEY, *named(partner_lookup_columns())), feeds
    )


def partner_note_outcome(spark: SparkSession, source: Source) -> DataFrame:
    """Parse the workout partner's name, the time gap and the outcome from each entry's note."""
    return with_main_workout(Feeds(spark, source)["race_entries"]).select(
        RUNNER_KEY, *named(partner_note_columns())
    )


def partner_last_race(spark: SparkSession, source: Source) -> DataFrame:
    """Find the most recent prior race of each entry's workout partner and compare its class with the entry's."""
    return get_partner_races(Feeds(spark, source))
