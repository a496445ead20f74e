"""Race-level features: name, distance band, labels and course shape."""

from dataclasses import dataclass
from math import inf

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, concat_ws, expr, lit, when

from paddock.features.runs import surface
from paddock.functions import codes
from paddock.functions.codes import DIRT, INNER, OUTER, TURF
from paddock.functions.keys import RACE_KEY, VENUE_KEY
from paddock.functions.labels import (
    Columns,
    any_of,
    band,
    code_label_columns,
    decode,
    named,
    to_yes_no,
)
from paddock.functions.parsing import integer
from paddock.sources.feeds import Feeds, Source

# Distance band labels, keyed by inclusive lower bound in metres.
DISTANCE_BANDS = {-inf: "短距離", 1400: "マイル", 1700: "中距離", 2100: "長距離"}

# Weight rule codes for set-weight races. Despite its name, `juryo_handicap_flag` flags these races.
SET_WEIGHT_RULES = ("00", "01")

CARD_CODES = {
    "chuo_chiho_kubun": codes.RACING_CIRCUIT,
    "grade_code": codes.GRADE,
    "bettei_barei_handicap_summary_code": codes.WEIGHT_RULE,
    "kyoso_joken_age_limit": codes.AGE_LIMIT,
    "kyoso_joken_kubun": codes.CLASS,
    "heichi_shogai_kubun": codes.FLAT_OR_JUMP,
    "course_kubun": codes.RAIL,
}
RACE_RESULT_CODES = {
    "track_code1_dirtsiba": codes.SURFACE,
    "track_code2_lrs": codes.DIRECTION,
    "track_code3_inout": codes.LOOP,
    "tenko_code": codes.WEATHER,
    "babajotai_code": codes.GOING,
}


@dataclass(frozen=True)
class Course:
    """A filter that matches races by venue and, optionally, by surface, loop and minimum distance."""

    venues: tuple[str, ...]
    surface: str | None = None
    loop: str | None = None
    from_metres: int | None = None

    def holds(self) -> Column:
        condition = col(VENUE_KEY).isin(*self.venues)
        if self.surface:
            condition &= col("surface") == self.surface
        if self.loop:
            condition &= col("loop") == self.loop
        if self.from_metres:
            condition &= col("distance") >= self.from_metres
        return condition


# Course filters by venue code for each flag: four tight turns, four wide turns, short home straight, long home straight.
COURSE_SHAPES = {
    "keibajo_komawari_curve4_flag": [
        Course(("03", "06", "08", "09"), from_metres=1700)
    ],
    "keibajo_omawari_curve4_flag": [
        Course(("04",), from_metres=2100),
        Course(("02",), from_metres=1800),
        Course(("00", "01", "07"), DIRT, from_metres=1800),
        Course(("00", "01", "07"), TURF, from_metres=2000),
    ],
    "keibajo_straight_short_flag": [
        Course(("03", "05", "06", "08", "09")),
        Course(("00", "01", "07"), DIRT),
        Course(("00", "01", "07"), loop=INNER),
    ],
    "keibajo_straight_long_flag": [
        Course(("04",), TURF),
        Course(("01", "07"), TURF, OUTER),
    ],
}


def races(feeds: Feeds) -> DataFrame:
    """Left join race cards to race results and add `distance`, `surface` and `loop`."""
    cards = feeds["race_cards"].withColumnRenamed("pace", "pace_yosou")
    race_results = feeds["race_results"].withColumnRenamed("pace", "pace_kekka")
    return cards.join(race_results, RACE_KEY, "left").withColumns(
        {
            "distance": integer("kyori"),
            "surface": surface(),
            "loop": decode("track_code3_inout", codes.LOOP),
        }
    )


def distance_band(distance_expr: str) -> Column:
    return band(expr(distance_expr), DISTANCE_BANDS)


def race_name() -> Column:
    """Build the race name from the title and grade for open races, otherwise from the conditions, e.g. 障害4歳以上未勝利."""
    grade_suffix = decode(
        "grade_code", {code: f"({label})" for code, label in codes.GRADE.items()}
    )
    name_from_title = concat("kyosomei_15moji", coalesce(grade_suffix, lit("")))
    name_from_conditions = concat_ws(
        "",
        when(col("heichi_shogai_kubun") == codes.JUMP, codes.FLAT_OR_JUMP[codes.JUMP]),
        decode("kyoso_joken_age_limit", codes.AGE_LIMIT),
        decode("kyoso_joken_kubun", codes.CLASS),
    )
    return when(
        col("kyoso_joken_kubun") == codes.OPEN_CLASS, name_from_title
    ).otherwise(name_from_conditions)


def condition_columns() -> Columns:
    """Return the name, label and condition flag columns for the output of `races`."""
    is_graded = col("grade_code").isNotNull()
    return {
        "race_name": race_name(),
        "keibajo_name": decode(VENUE_KEY, codes.VENUE_NAME),
        "kyori": col("distance"),
        "kyori_kubun": distance_band("distance"),
        "toroku_tosu_num": integer("toroku_tosu"),
        "torikeshi_tosu_num": integer("torikeshi_tosu"),
        "jpn_flag_label": when(is_graded, "国際格付けレース(G)").otherwise(
            "それ以外の重賞(Jpn)"
        ),
        "juryo_handicap_flag": to_yes_no(
            col("bettei_barei_handicap_summary_code").isin(*SET_WEIGHT_RULES)
        ),
        **code_label_columns(
            {
                **CARD_CODES,
                **RACE_RESULT_CODES,
                "pace_yosou": codes.PACE,
                "pace_kekka": codes.PACE,
            }
        ),
    }


def course_shape_columns() -> Columns:
    return {
        flag: to_yes_no(any_of(course.holds() for course in courses))
        for flag, courses in COURSE_SHAPES.items()
    }


def course_shape_flags(spark: SparkSession, source: Source) -> DataFrame:
    """Flag each race for tight or wide turns and a short or long home straight, which suit different horses.

    Surface and loop come from the race result, so an upcoming race only matches filters that use neither.
    """
    return races(Feeds(spark, source)).select(RACE_KEY, *named(course_shape_columns()))
