"""Detect feed values that cannot be decoded or parsed and are therefore silently lost in the marts."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, isnull, lit, when

from paddock.features.profile import PROFILE_CODES
from paddock.features.races import CARD_CODES, RACE_RESULT_CODES
from paddock.features.results import RESULT_CODES, finish_seconds
from paddock.features.workouts import FURLONG_MARKS, Workout
from paddock.functions import codes
from paddock.functions.keys import race_day_of
from paddock.functions.labels import NO, YES, decode
from paddock.functions.parsing import (
    date,
    decimal,
    embedded_integer,
    integer,
    parse_local_timestamp,
)
from paddock.operators.merge import union_by_name
from paddock.sources.feeds import Feeds, Source
from paddock.sources.schemas import (
    CORNER_COLUMNS,
    PLACE_SLOTS,
    ROTATION_COLUMNS,
    SPEED_INDEX_COLUMNS,
    WIN_SLOTS,
    WORKOUT_SLOTS,
    get_key_column,
)

Parser = Callable[[str], Column] | Mapping[str, str]
"""A column's parser: either the parsing function used by the marts or a code-to-label mapping."""

# The marts silently treat any other flag value as NO.
FLAG_LABELS = {"0": NO, "1": YES}


def _parse_post_time(column: str) -> Column:
    """Parse a post time using a placeholder date, since an invalid date is reported under its own column."""
    return parse_local_timestamp("'20000101'", column)


def _parse_time_or_repeats(column: str) -> Column:
    """Parse a workout slot's six-furlong field, which holds a repeat count for hill and pool workouts."""
    workout = Workout(column.removesuffix("_6f"))
    return when(workout.hill | workout.pool, embedded_integer(column)).otherwise(
        decimal(column)
    )


def _assign_parser(parser: Parser, *column_groups: str) -> dict[str, Parser]:
    return {column: parser for group in column_groups for column in group.split()}


def _expand_workout_slots(**parsers: Parser) -> dict[str, Parser]:
    return {
        column: parser
        for field, parser in parsers.items()
        for column in WORKOUT_SLOTS.across(field)
    }


_KEY_PART_PARSERS = {
    "kaisai_nengappi": date,
    "keibajo_code": codes.VENUE_NAME,
    "race_num": integer,
}

FEED_PARSERS: dict[str, dict[str, Parser]] = {
    "race_cards": {
        **_KEY_PART_PARSERS,
        **CARD_CODES,
        "hasso_jikoku": _parse_post_time,
        "pace": codes.PACE,
        **_assign_parser(integer, "kyori toroku_tosu torikeshi_tosu"),
    },
    "race_entries": {
        **_KEY_PART_PARSERS,
        **PROFILE_CODES,
        "chokyo_awase_flag": codes.PARTNERED_SLOT,
        "data_sakusei_ymd": date,
        **_assign_parser(
            FLAG_LABELS,
            "blinker_shiyo_kubun kishu_norikawari_kubun",
            *WORKOUT_SLOTS.across("flag"),
        ),
        **_assign_parser(
            integer,
            "umaban wakuban barei chokyo_honsu_course chokyo_honsu_hanro chokyo_honsu_pool",
            *ROTATION_COLUMNS,
        ),
        **_assign_parser(decimal, "futan_juryo rating", *SPEED_INDEX_COLUMNS),
        **_expand_workout_slots(
            nengappi=date,
            ichidori=codes.LANE,
            ashiiro=codes.EFFORT,
            yajirushi=codes.TREND,
        ),
        **_expand_workout_slots(
            **{
                f"{furlong}f": _parse_time_or_repeats if furlong == 6 else decimal
                for furlong in FURLONG_MARKS
            }
        ),
    },
    "race_results": {
        **RACE_RESULT_CODES,
        "pace": codes.PACE,
        **_assign_parser(integer, *WIN_SLOTS.columns, *PLACE_SLOTS.columns),
    },
    "runner_results": {
        **RESULT_CODES,
        "chakusa_code2": codes.MARGIN,
        "record_flag": FLAG_LABELS,
        "soha_time": finish_seconds,
        **_assign_parser(
            integer,
            "kakutei_chakujun nyusen_juni chakusa_code1 record_shisu",
            *CORNER_COLUMNS,
        ),
        **_assign_parser(integer, "bataiju zogen_sa tansho_ninkijun"),
        **_assign_parser(decimal, "tansho_odds time_sa zenhan_3f kohan_3f"),
    },
    "forecast_odds": {"yosou_tan_ninki": integer, "yosou_tan_odds": decimal},
    "live_odds": {"tansho_ninkijun": integer, "tansho_odds": decimal},
}


def _value_if_unparseable(column: str, parser: Parser) -> Column:
    parsed = parser(column) if callable(parser) else decode(column, parser)
    return when(expr(f"trim({column}) != ''") & isnull(parsed), expr(column))


def unreadable_feed_values(spark: SparkSession, source: Source) -> DataFrame:
    """Return each non-blank value that is not a valid code, number or date, with its row count and date range.

    A recent `first_day` indicates that the provider has introduced a code or changed a format.
    """
    unparseable_dfs = []
    feeds = Feeds(spark, source)
    for feed, parsers in FEED_PARSERS.items():
        key_column = get_key_column(feed)
        unparseable_dfs.append(
            feeds[feed]
            .withColumns(
                {
                    column: _value_if_unparseable(column, parser)
                    for column, parser in parsers.items()
                }
            )
            .unpivot(key_column, list(parsers), "column_name", "value")
            .filter("value IS NOT NULL")
            .select(
                lit(feed).alias("table_name"),
                "column_name",
                "value",
                race_day_of(key_column).alias("race_day"),
            )
        )
    date_range_aggs = [
        F.min("race_day").alias("first_day"),
        F.max("race_day").alias("last_day"),
    ]
    return (
        union_by_name(unparseable_dfs)
        .groupBy("table_name", "column_name", "value")
        .agg(count("*").alias("row_count"), *date_range_aggs)
    )
