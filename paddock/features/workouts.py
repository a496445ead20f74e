"""Workout features: select each entry's main workout and interpret workout fields by course type.

The feed uses the same time fields for all courses. Hill workouts are shifted, so that `5f`, `4f` and
`3f` hold the last four, three and two furlongs. For hill and pool workouts, `6f` holds a repeat count.
"""

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    date_format,
    dayofweek,
    explode,
    lit,
    substring,
    when,
)

from paddock.functions import codes
from paddock.functions.keys import RUNNER_KEY
from paddock.functions.labels import (
    Columns,
    any_of,
    decode,
    first_match,
    flag_label,
    named,
    to_yes_no,
)
from paddock.functions.parsing import date, decimal, embedded_integer, trim_white_space
from paddock.sources.feeds import Feeds, Source
from paddock.sources.schemas import WORKOUT_SLOTS

# Raw location and course values used by the feed.
WEST, EAST, POOL = "栗東", "美南", "プール"
HILL = "坂"
WOOD_COURSES = {WEST: "CW", EAST: "Ｗ"}
POLYTRACK = ("Ｐ", "P")

# Rider values that denote a stable staff role. Any other value is a jockey's abbreviated name.
STABLE_ROLES = ("助手", "調教師", "見習", "厩舎")
JOCKEY = "騎手"

WEEKDAYS = "日月火水木金土"

# Furlong marks that have a time field. The feed has no field for the two-furlong mark.
FURLONG_MARKS = (8, 7, 6, 5, 4, 3, 1)

# The footing (track, hill or pool) determines how to interpret the time fields. Some rows are both hill and pool.
ON_TRACK, ON_HILL, IN_POOL = 0, 1, 2
HILL_AT_POOL = ON_HILL + IN_POOL


class Workout:
    """Column expressions for a workout stored in the `{prefix}_{field}` columns."""

    def __init__(self, prefix: str = "workout"):
        self.prefix = prefix
        self.hill = self["course"] == HILL
        self.pool = self["basho"] == POOL

    def name(self, field: str) -> str:
        return f"{self.prefix}_{field}"

    def __getitem__(self, field: str) -> Column:
        return F.expr(self.name(field))

    def at(self, location: str, course: str) -> Column:
        return (self["basho"] == location) & (self["course"] == course)

    @property
    def wood(self) -> Column:
        return any_of(
            self.at(location, course) for location, course in WOOD_COURSES.items()
        )

    def loaded_from(self, field_exprs: Mapping[str, str]) -> Columns:
        """Build the workout columns from a SQL expression per field, parsing the date and times once for reuse."""
        is_hill = f"{field_exprs['course']} = '{HILL}'"
        is_pool = f"{field_exprs['basho']} = '{POOL}'"
        return {
            self.name("footing"): F.expr(
                f"if({is_hill}, {ON_HILL}, 0) | if({is_pool}, {IN_POOL}, 0)"
            ),
            **{self.name(field): F.expr(expr) for field, expr in field_exprs.items()},
            **{
                self.name(f"seconds{mark}"): decimal(field_exprs[f"{mark}f"])
                for mark in FURLONG_MARKS
            },
            self.name("date"): date(field_exprs["nengappi"]),
        }

    def seconds(self, mark: int) -> Column:
        """Return the parsed value of a time field, before any realignment."""
        return self[f"seconds{mark}"]

    def by_footing(self, values: Mapping[int, Column]) -> Column:
        """Return the value mapped to the workout's footing, or null if there is none."""
        return first_match(
            (self._is_on[footing], value) for footing, value in values.items()
        )

    @cached_property
    def _is_on(self) -> dict[int, Column]:
        return {
            footing: self["footing"] == footing
            for footing in (ON_TRACK, ON_HILL, IN_POOL, HILL_AT_POOL)
        }

    def rider_kind(self) -> Column:
        rider = self["kijosha"]
        return when(~rider.isin(*STABLE_ROLES), JOCKEY).otherwise(rider)

    def ridden_by_jockey(self) -> Column:
        return trim_white_space(self.name("kijosha")) == trim_white_space(
            "kishumei_ryakusho"
        )

    def course_label(self) -> Column:
        return concat_ws("", self["basho"], self["course"])

    def course_kind(self) -> Column:
        is_polytrack = self["course"].isin(*POLYTRACK)
        return first_match(
            [
                (self.hill, "坂路"),
                (is_polytrack, "ポリトラック"),
                (self.pool, "プール"),
            ],
            "コース",
        )

    def repeats(self) -> Column:
        return when(self["footing"] != ON_TRACK, embedded_integer(self.name("6f")))

    def at_even_pace(self, start_mark: int, end_mark: int) -> Column:
        """Extrapolate the time from the next mark to the finish, using the pace between the two given marks."""
        return self.seconds(end_mark) - (
            self.seconds(start_mark) - self.seconds(end_mark)
        )

    def hill_laps(self) -> dict[int, Column]:
        """Return the four unrounded lap times of a hill workout, keyed by starting furlong mark."""
        seconds = self.seconds
        return {
            4: seconds(5) - seconds(4),
            3: seconds(4) - seconds(3),
            2: seconds(3) - seconds(1),
            1: seconds(1),
        }


Alignment = Mapping[int, Mapping[int, int]]
"""Maps each footing to `{output mark: source time field}`. Unmapped marks are null for that footing."""

_IDENTITY_ALIGNMENT = {mark: mark for mark in FURLONG_MARKS}

# The main workout corrects the shifted hill times. The slot columns correct only the three-furlong time.
MAIN_ALIGNMENT = {
    ON_TRACK: _IDENTITY_ALIGNMENT,
    ON_HILL: {6: 6, 4: 5, 3: 4, 1: 1},
    IN_POOL: {6: 6},
    HILL_AT_POOL: {6: 6},
}
SLOT_ALIGNMENT = {
    ON_TRACK: _IDENTITY_ALIGNMENT,
    ON_HILL: {5: 5, 4: 4, 3: 4, 1: 1},
    IN_POOL: {},
    HILL_AT_POOL: {3: 4},
}


def main_workout_inputs() -> Columns:
    """Return `slot` and the `Workout()` columns for the first flagged slot. Its fields are null if none is flagged."""
    slot = WORKOUT_SLOTS.first_with("flag", "1")
    return {
        "slot": F.expr(slot),
        **Workout().loaded_from(WORKOUT_SLOTS.fields_at(slot)),
    }


def with_main_workout(runners_df: DataFrame) -> DataFrame:
    return runners_df.withColumns(main_workout_inputs())


def explode_workouts(runners_df: DataFrame) -> DataFrame:
    """Unpivot the three slots in one scan into a row per `slot` with `Workout()` columns, including empty slots."""
    exploded_df = runners_df.withColumn(
        "slot", explode(lit(list(WORKOUT_SLOTS.numbers)))
    )
    return exploded_df.withColumns(
        Workout().loaded_from(WORKOUT_SLOTS.fields_at("slot"))
    )


def _get_workouts_by_slot() -> dict[int, Workout]:
    return {slot: Workout(f"chokyo{slot}") for slot in WORKOUT_SLOTS.numbers}


def wide_slot_inputs() -> Columns:
    """Return the parsed date and time columns for each of the three slots."""
    columns = {}
    for workout in _get_workouts_by_slot().values():
        columns |= workout.loaded_from(
            {field: workout.name(field) for field in WORKOUT_SLOTS.fields}
        )
    return columns


def _prefix_columns(prefix: str, columns: Columns) -> Columns:
    return {f"{prefix}_{name}": column for name, column in columns.items()}


def _workout_description_columns(
    workout: Workout, effort_labels: Mapping[str, str] = codes.EFFORT
) -> Columns:
    return {
        "flag_label": flag_label(workout.name("flag")),
        "nengappi_date": workout["date"],
        "course_kubun": workout.course_kind(),
        "basho_course_label": workout.course_label(),
        "hanro_pool_kaisu_int": workout.repeats(),
        "ichidori_label": decode(
            workout.name("ichidori"), codes.LANE, keep_unlisted=True
        ),
        "ashiiro_label": decode(
            workout.name("ashiiro"), effort_labels, keep_unlisted=True
        ),
        "yajirushi_label": decode(workout.name("yajirushi"), codes.TREND),
    }


def _aligned_time_columns(workout: Workout, alignment: Alignment) -> Columns:
    """Return the realigned `Nf` (string) and `Nf_float` columns for every furlong mark N."""
    columns = {}
    for mark in FURLONG_MARKS:
        sources = {
            footing: fields[mark]
            for footing, fields in alignment.items()
            if mark in fields
        }
        columns[f"{mark}f"] = workout.by_footing(
            {footing: workout[f"{field}f"] for footing, field in sources.items()}
        )
        columns[f"{mark}f_float"] = workout.by_footing(
            {footing: workout.seconds(field) for footing, field in sources.items()}
        )
    return columns


def _slot_time_columns(workout: Workout) -> Columns:
    two_furlong_time = workout.by_footing(
        {ON_TRACK: workout.at_even_pace(4, 3), ON_HILL: workout.at_even_pace(5, 4)}
    )
    return {
        **_aligned_time_columns(workout, SLOT_ALIGNMENT),
        "2f_float": F.round(two_furlong_time, 1),
    }


def _main_time_columns(workout: Workout) -> Columns:
    """Return the realigned times and the lap times between consecutive marks, rounding only the final values."""

    def round_by_footing(track_time: Column, hill_time: Column | None) -> Column:
        return F.round(
            workout.by_footing({ON_TRACK: track_time, ON_HILL: hill_time}), 1
        )

    splits = {mark: workout.seconds(mark) for mark in FURLONG_MARKS} | {
        2: workout.at_even_pace(4, 3)
    }
    hill_laps = workout.hill_laps()
    return {
        **_aligned_time_columns(workout, MAIN_ALIGNMENT),
        "1f": workout["1f"],
        "2f_float": round_by_footing(splits[2], workout.seconds(3)),
        **{
            f"lap_{n}f": round_by_footing(splits[n] - splits[n - 1], hill_laps.get(n))
            for n in range(8, 1, -1)
        },
    }


def main_workout_columns() -> Columns:
    """Return the `chokyo_` columns for the main workout. Requires the columns from `main_workout_inputs`."""
    workout = Workout()
    workout_date = workout["date"]
    weekday = substring(lit(WEEKDAYS), dayofweek(workout_date), 1)
    columns = {
        **{field: workout[field] for field in WORKOUT_SLOTS.fields},
        **_workout_description_columns(workout),
        **_main_time_columns(workout),
        "kijosha_kubun": workout.rider_kind(),
        "kijosha_equal_kishumei_flag": to_yes_no(workout.ridden_by_jockey()),
        "nengappi_label": concat(
            date_format(workout_date, "yyyy年MM月dd日("), weekday, lit(")")
        ),
    }
    return _prefix_columns("chokyo", columns)


def wide_slot_columns(corrected: bool = False) -> Columns:
    """Return normalised columns for all three slots in wide format. Requires the columns from `wide_slot_inputs`.

    Unless `corrected` is set, slot 1 maps the effort 直強目 to 強め, while the other slots map it to 直強め.
    """
    columns = {}
    for slot, workout in _get_workouts_by_slot().items():
        effort_labels = codes.EFFORT | (
            {"直強目": "強め"} if slot == 1 and not corrected else {}
        )
        normalised = (
            _workout_description_columns(workout, effort_labels)
            | _slot_time_columns(workout)
            | {"1f": workout["1f"]}
        )
        columns |= _prefix_columns(workout.prefix, normalised)
    return columns


def long_slot_columns(corrected: bool = False) -> Columns:
    """Return the workout table's normalised columns for the output of `explode_workouts`.

    This table uses shorter labels and maps unknown codes to null. Unless `corrected` is set, trend code 1
    has no label in slot 3.
    """
    workout = Workout()
    trend = decode(workout.name("yajirushi"), codes.TREND_ARROW)
    if not corrected:
        trend = when((col("slot") != 3) | (workout["yajirushi"] != "1"), trend)
    columns = {
        **{field: workout[field] for field in WORKOUT_SLOTS.fields},
        **_workout_description_columns(workout),
        **_slot_time_columns(workout),
        "course_kubun": when(workout.hill, "坂路").otherwise("コース"),
        "ichidori_label": decode(workout.name("ichidori"), codes.LANE),
        "ashiiro_label": decode(workout.name("ashiiro"), codes.EFFORT),
        "yajirushi_label": trend,
    }
    raw_repeat_count = when(workout["footing"] != ON_TRACK, workout["6f"])
    return {**_prefix_columns("chokyo", columns), "hanro_pool_kaisu": raw_repeat_count}


_FLOAT_COLUMNS = [f"{mark}f_float" for mark in range(8, 0, -1)]
_LABEL_COLUMNS = ["ichidori_label", "ashiiro_label", "yajirushi_label"]


def _select_main_workout(
    feeds: Feeds, leading_columns: list[Column | str], fields: list[str]
) -> DataFrame:
    columns = main_workout_columns()
    selected_columns = {
        f"chokyo_{field}": columns[f"chokyo_{field}"] for field in fields
    }
    return with_main_workout(feeds["race_entries"]).select(
        *leading_columns, *named(selected_columns)
    )


def selected_workout(spark: SparkSession, source: Source) -> DataFrame:
    """Select each entry's main workout with its rider, date, course, lane, effort and trend."""
    rider_fields = ["kijosha", "kijosha_kubun", "kijosha_equal_kishumei_flag"]
    date_course_fields = [
        "nengappi_date",
        "nengappi_label",
        "course_kubun",
        "basho_course_label",
    ]
    slot = col("slot").cast("long")
    return _select_main_workout(
        Feeds(spark, source),
        [RUNNER_KEY, slot],
        [*rider_fields, *date_course_fields, *_LABEL_COLUMNS],
    )


def selected_workout_splits(spark: SparkSession, source: Source) -> DataFrame:
    """Realign the main workout's times by course, estimate the two-furlong time and derive the laps."""
    lap_fields = [f"lap_{mark}f" for mark in range(8, 1, -1)]
    return _select_main_workout(
        Feeds(spark, source),
        [RUNNER_KEY],
        ["hanro_pool_kaisu_int", *_FLOAT_COLUMNS, *lap_fields],
    )


def wide_workout_slots(spark: SparkSession, source: Source) -> DataFrame:
    """Normalise all three workout slots in wide format, one row per entry."""
    fields = [
        "nengappi_date",
        "course_kubun",
        "hanro_pool_kaisu_int",
        *_FLOAT_COLUMNS,
        *_LABEL_COLUMNS,
    ]
    columns = wide_slot_columns()
    column_names = [
        f"chokyo{slot}_{field}" for slot in WORKOUT_SLOTS.numbers for field in fields
    ]
    runners_df = Feeds(spark, source)["race_entries"].withColumns(wide_slot_inputs())
    return runners_df.select(
        RUNNER_KEY, *named({name: columns[name] for name in column_names})
    )
