"""Data dictionary for the marts: the name, order, type and description of every column.

Consumers depend on the column names and order. Each raw field is followed by its derived columns, whose
names and descriptions are generated by the helpers below.
"""

from collections.abc import Iterable

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

Fields = list[StructField]

TEXT = StringType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
WALL_TIME = TimestampNTZType()
INSTANT = TimestampType()


def _field(name: str, description: str, data_type: DataType = TEXT) -> Fields:
    return [StructField(name, data_type, metadata={"comment": description})]


def _coded_fields(name: str, description: str) -> Fields:
    return _field(name, f"{description}, as delivered") + _field(
        f"{name}_label", f"{description}, as a label"
    )


def _whole(name: str, description: str) -> Fields:
    return _field(name, f"{description}, as delivered") + _field(
        f"{name}_num", f"{description}, as a number", LONG
    )


def _numeric_fields(name: str, description: str) -> Fields:
    return _field(name, f"{description}, as delivered") + _field(
        f"{name}_float", f"{description}, as a number", DOUBLE
    )


def _flag(name: str, condition: str, otherwise: str = "いいえ") -> Fields:
    return _field(name, f"はい if {condition}, else {otherwise}")


def _concat_fields(groups: Iterable[Fields]) -> Fields:
    return [field for group in groups for field in group]


def _build_schema(*groups: Fields) -> StructType:
    return StructType(_concat_fields(groups))


_RACE_KEY = _field(
    "race_code", "Race key: day, venue, meeting, day of meeting and race number"
)
_CONVERTED_RACE_KEY = _field(
    "race_code_jvd", "Race key with the converted venue code; null if there is none"
)
_RUNNER_KEYS = (
    _field("race_code_uma", "Runner key: the race key and the runner number")
    + _field(
        "race_code_uma_jvd",
        "Runner key with the converted venue code; null if there is none",
    )
    + _RACE_KEY
    + _CONVERTED_RACE_KEY
)
_VENUE = _field("keibajo_code_jvd", "Converted venue code") + _field(
    "keibajo_code", "Venue code of the feed"
)
_POST_TIME = _field("hasso_date", "Post time on the Tokyo clock", WALL_TIME)
_MEETING = _field("kaiji", "Number of the meeting at this venue")
_RACE_NUMBER = _whole("race_bango", "Race number")
_HORSE_ID = _field("ketto_toroku_bango", "Horse id")
_HORSE_NAME = _field("bamei", "Horse name")
_CREATED = _field("created", "Time of the run that built the row", INSTANT)
_MODIFIED = _field("modified", "Time of the run that built the row", INSTANT)


def _workout_condition_fields(prefix: str, workout_label: str) -> Fields:
    return (
        _field(f"{prefix}_basho", f"Place of {workout_label}")
        + _field(f"{prefix}_course", f"Course of {workout_label}")
        + _field(f"{prefix}_course_kubun", f"Kind of course of {workout_label}")
        + _field(f"{prefix}_basho_course_label", f"Place and course of {workout_label}")
        + _field(f"{prefix}_babajotai", f"Going of {workout_label}")
    )


def _workout_repeat_fields(prefix: str, workout_label: str) -> Fields:
    return _field(
        f"{prefix}_hanro_pool_kaisu_int",
        f"Repeats of {workout_label} on hill or pool",
        LONG,
    )


def _workout_time_fields(prefix: str, workout_label: str) -> Fields:
    def split_time_fields(furlongs: int) -> Fields:
        description = f"Seconds over the last {furlongs} furlong(s) of {workout_label}"
        if furlongs == 2:
            return _field(
                f"{prefix}_2f_float",
                f"{description}, estimated where it is not clocked",
                DOUBLE,
            )
        return _numeric_fields(f"{prefix}_{furlongs}f", description)

    return _concat_fields(map(split_time_fields, range(8, 0, -1)))


def _workout_assessment_fields(prefix: str, workout_label: str) -> Fields:
    return (
        _coded_fields(f"{prefix}_ashiiro", f"Effort in {workout_label}")
        + _coded_fields(f"{prefix}_yajirushi", f"Trend seen in {workout_label}")
        + _field(f"{prefix}_reigai", f"Remark on {workout_label}")
    )


def _workout_slot_fields(
    prefix: str, workout_label: str, repeat_fields: Fields
) -> Fields:
    return (
        _coded_fields(
            f"{prefix}_flag", f"Whether {workout_label} is flagged as the main one"
        )
        + _field(f"{prefix}_kijosha", f"Rider of {workout_label}")
        + _field(f"{prefix}_nengappi", f"Day of {workout_label}, yyyyMMdd")
        + _field(f"{prefix}_nengappi_date", f"Day of {workout_label}", DATE)
        + _workout_condition_fields(prefix, workout_label)
        + repeat_fields
        + _workout_time_fields(prefix, workout_label)
        + _coded_fields(f"{prefix}_ichidori", f"Lane of {workout_label}")
        + _workout_assessment_fields(prefix, workout_label)
    )


RACE_SCHEMA = _build_schema(
    _RACE_KEY,
    _CONVERTED_RACE_KEY,
    _POST_TIME,
    _MEETING,
    _field("nichiji", "Day of the meeting"),
    _RACE_NUMBER,
    _field("race_name", "Title and grade of an open race, else its conditions"),
    _field("kyori_kubun", "Distance band"),
    _VENUE,
    _field("keibajo_name", "Venue name"),
    _coded_fields("chuo_chiho_kubun", "Circuit"),
    _field("kyosomei_15moji", "Title in up to 15 characters"),
    _field("kyosomei_7moji", "Title in up to 7 characters"),
    _coded_fields("grade_code", "Grade"),
    _field("jpn_flag", "Domestic grading flag, as delivered"),
    _field(
        "jpn_flag_label", "International for any race with a grade code, else domestic"
    ),
    _coded_fields("bettei_barei_handicap_summary_code", "Weight rule"),
    _field("bettei_barei_handicap_detail", "Weight rule in full"),
    _coded_fields("kyoso_joken_age_limit", "Age limit"),
    _coded_fields("kyoso_joken_kubun", "Class"),
    _coded_fields("heichi_shogai_kubun", "Flat or jump"),
    _coded_fields("track_code1_dirtsiba", "Surface in the race result"),
    _coded_fields("track_code2_lrs", "Direction of the turns"),
    _coded_fields("track_code3_inout", "Inner or outer loop"),
    _coded_fields("course_kubun", "Rail position"),
    _field("kyori", "Distance in metres", LONG),
    _field("toroku_tosu_num", "Number of runners declared", LONG),
    _field("torikeshi_tosu_num", "Number of runners scratched", LONG),
    _coded_fields("tenko_code", "Weather"),
    _coded_fields("babajotai_code", "Going"),
    _coded_fields("pace_yosou", "Forecast pace"),
    _coded_fields("pace_kekka", "Actual pace"),
    _field("race_tanpyo", "Preview text"),
    _flag("juryo_handicap_flag", "the weight rule is 別定 or 馬齢"),
    _flag("keibajo_komawari_curve4_flag", "the race takes four tight turns"),
    _flag("keibajo_omawari_curve4_flag", "the race takes four wide turns"),
    _flag("keibajo_straight_short_flag", "the home straight is short"),
    _flag("keibajo_straight_long_flag", "the home straight is long"),
    _CREATED,
    _MODIFIED,
)

_ANCESTORS = {"ketto1_f": "sire", "ketto2_m": "dam", "ketto5_mf": "dam's sire"}
_TRAINING_GROUNDS = {
    "course": "on a course",
    "hanro": "on the hill",
    "pool": "in the pool",
}
_RANKING_CATEGORIES = {
    "hanro_4f": "whole run on the hill",
    "hanro_1f": "last furlong on the hill",
    "wood_6f": "six furlongs on woodchip",
    "wood_1f": "last furlong on woodchip",
}
_MAIN_WORKOUT_LABEL = "the main workout"

_PROFILE_FIELDS = _concat_fields(
    [
        _field("wakuban", "Gate bracket"),
        _RACE_NUMBER,
        _whole("umaban", "Runner number"),
        _HORSE_NAME,
        _numeric_fields("rating", "Rating"),
        _coded_fields("seibetsu_code", "Sex"),
        _whole("barei", "Age in years"),
        _numeric_fields("futan_juryo", "Carried weight in kilograms"),
        _coded_fields("blinker_shiyo_kubun", "Whether blinkers are worn"),
        _field("kyuyo_riyu", "Reason for a rest"),
        _field("banushimei", "Owner"),
        _field("banushimei_ryakusho", "Owner's short name"),
        _HORSE_ID,
        *(
            _field(f"{prefix}_hanshoku_toroku_bango", f"Breeding id of the {ancestor}")
            + _field(f"{prefix}_bamei", f"Name of the {ancestor}")
            for prefix, ancestor in _ANCESTORS.items()
        ),
        _field("kishu_code", "Jockey code"),
        _field("kishumei", "Jockey"),
        _field("kishumei_ryakusho", "Jockey's short name"),
        _coded_fields("kishu_tozai_shozoku_code", "Jockey's region"),
        _coded_fields("kishu_minarai_code", "Jockey's weight allowance"),
        _coded_fields("kishu_shozokubasho_code", "Jockey's base"),
        _field(
            "kishu_shozoku_chokyoshi_code", "Code of the trainer who employs the jockey"
        ),
        _coded_fields("kishu_norikawari_kubun", "Whether the jockey has changed"),
        _field("chokyoshi_code", "Trainer code"),
        _field("chokyoshimei", "Trainer"),
        _field("chokyoshimei_ryakusho", "Trainer's short name"),
        _coded_fields("chokyoshi_shozokubasho_code", "Trainer's base"),
        _coded_fields("chokyoshi_tracen_kubun", "Trainer's training centre"),
    ]
)

_MAIN_WORKOUT_FIELDS = _concat_fields(
    [
        _coded_fields("chokyo_flag", "Whether the entry has a main workout"),
        _field("chokyo_kijosha", f"Rider of {_MAIN_WORKOUT_LABEL}"),
        _field("chokyo_kijosha_kubun", f"Role of the rider of {_MAIN_WORKOUT_LABEL}"),
        _flag(
            "chokyo_kijosha_equal_kishumei_flag",
            f"the race jockey rode {_MAIN_WORKOUT_LABEL}",
        ),
        _coded_fields("chokyo_nengappi", f"Day of {_MAIN_WORKOUT_LABEL}"),
        _field("chokyo_nengappi_date", f"Day of {_MAIN_WORKOUT_LABEL}", DATE),
        _workout_condition_fields("chokyo", _MAIN_WORKOUT_LABEL),
        _workout_repeat_fields("chokyo", _MAIN_WORKOUT_LABEL),
        _workout_time_fields("chokyo", _MAIN_WORKOUT_LABEL),
        *(
            _field(
                f"chokyo_lap_{furlong}f",
                f"Seconds from {furlong} to {furlong - 1} furlong(s) out",
                DOUBLE,
            )
            for furlong in range(8, 1, -1)
        ),
        _field("chokyo_lap_group", "Finishing pattern of a hill workout"),
        _flag(
            "chokyo_check_time_1f_flag",
            "the last furlong met the course's standard",
            "null",
        ),
        _flag(
            "chokyo_check_time_4f_6f_flag",
            "the whole run met the course's standard",
            "null",
        ),
        *(
            _field(
                f"chokyo_{n}f_wood_kubun", f"Band of the {n}-furlong time on woodchip"
            )
            for n in (5, 4, 1)
        ),
        _field("chokyo_4f_hanro_kubun", "Band of the 4-furlong time on the hill"),
        _coded_fields("chokyo_ichidori", f"Lane of {_MAIN_WORKOUT_LABEL}"),
        _flag(
            "chokyo_ichidori_furi_win_flag",
            "the horse beat its partner from a wide lane",
            "null",
        ),
        _workout_assessment_fields("chokyo", _MAIN_WORKOUT_LABEL),
    ]
)

_PARTNER_FIELDS = _concat_fields(
    [
        _field("chokyo_awase", "Note on the workout partner"),
        _field("chokyo_awase_uma_bamei", "Partner's name, read from the note"),
        _field(
            "chokyo_awase_uma_race_code_uma",
            "Runner key of the partner's last earlier entry",
        ),
        _field(
            "chokyo_awase_uma_race_code", "Race key of the partner's last earlier entry"
        ),
        _field("chokyo_awase_uma_class", "Class of the partner's last earlier entry"),
        _field(
            "chokyo_awase_uma_kaku_kubun",
            "Partner's class against this race's: higher, lower or equal",
        ),
        _field(
            "chokyo_awase_uma_kakuue_win_flag",
            "先着 if the horse beat a higher-class partner, else null",
        ),
        _field(
            "chokyo_awase_time_sa_float",
            "Gap to the partner in seconds, unsigned",
            DOUBLE,
        ),
        _field(
            "chokyo_awase_kubun",
            "Outcome against the partner: level, behind, ahead or alone",
        ),
        _coded_fields("chokyo_awase_flag", "Which workout had the partner"),
    ]
)

_TRAINING_FIELDS = _concat_fields(
    [
        _field("chokyo_tanpyo", "Remark on the horse's training"),
        *(
            _whole(f"chokyo_honsu_{ground}", f"Workouts {location}")
            for ground, location in _TRAINING_GROUNDS.items()
        ),
        *(
            _workout_slot_fields(
                f"chokyo{n}",
                f"workout {n}",
                _workout_repeat_fields(f"chokyo{n}", f"workout {n}"),
            )
            for n in (1, 2, 3)
        ),
    ]
)

_HISTORY_FIELDS = _concat_fields(
    [
        *(
            _numeric_fields(f"speed_sisu_last_{run}", f"Speed index {run} run(s) ago")
            for run in range(1, 6)
        ),
        *(
            _coded_fields(f"rotation{week}", f"Placing {week} week(s) ago")
            for week in range(1, 9)
        ),
        _field("zensou_kankaku", "Weeks of rest since the last run, up to seven"),
        _field("waku_kubun", "Inside, middle or outside draw"),
        _field("bataiju", "Body weight in kilograms"),
        _field("bataiju_kubun", "Body weight band"),
        _field("bataiju_zensou", "Body weight at the previous entry"),
        _field("bataiju_kubun_zensou", "Body weight band at the previous entry"),
        _flag("umaban_even", "the runner number is even"),
        _field("kyori_kubun_zensou", "Distance band of the previous entry"),
        _flag("kyori_extension_flag", "the race is longer than the previous one"),
        _flag("kyori_shortening_flag", "the race is shorter than the previous one"),
        _flag("ensei_kansai_to_kantou_flag", "a western stable races in the east"),
        _flag("ensei_kantou_to_kansai_flag", "an eastern stable races in the west"),
        _flag("ensei_flag", "the horse travels between east and west"),
        _field("track_code1_label_dirtsiba_zensou", "Surface of the previous entry"),
        _flag("siba_to_dirt_flag", "the horse moves from turf to dirt"),
        _flag("dirt_to_siba_flag", "the horse moves from dirt to turf"),
    ]
)

_RESULT_FIELDS = _concat_fields(
    [
        _whole("record_shisu", "Record index"),
        _whole("zogen_sa", "Change of body weight in kilograms"),
        _whole("tansho_ninkijun", "Popularity in the result"),
        _numeric_fields("tansho_odds", "Win odds in the result"),
        _field(
            "sokuhou_tansho_ninkijun_num",
            "Popularity in the latest live snapshot",
            LONG,
        ),
        _field(
            "sokuhou_tansho_odds_float", "Win odds in the latest live snapshot", DOUBLE
        ),
        _field(
            "sokuhou_happyo_tsukihi_jifun",
            "Tokyo time of the latest live snapshot, HH:mm",
        ),
        _whole("kakutei_tansho_ninkijun", "Final popularity, 0 if withdrawn"),
        _numeric_fields("kakutei_tansho_odds", "Final win odds"),
        _whole("kakutei_chakujun", "Official finish"),
        _whole("tansho_haraimodoshi", "Win payout per 100 yen"),
        _whole("fukusho_haraimodoshi", "Place payout per 100 yen"),
        _coded_fields("ijo_kubun_code1", "Incident"),
        _coded_fields("ijo_kubun_code2", "Kind of withdrawal"),
        _whole("nyusen_juni", "Order past the post"),
        _coded_fields("record_flag", "Whether the time was a record"),
        _coded_fields("soha_time", "Finish time"),
        _field("soha_time_float", "Finish time in seconds", DOUBLE),
        _whole("chakusa_code1", "Whole lengths behind the horse in front"),
        _coded_fields("chakusa_code2", "Rest of the margin"),
        _field("chakusa_label", "Margin in words"),
        _numeric_fields("time_sa", "Time gap in seconds"),
        _numeric_fields("zenhan_3f", "Seconds over the first three furlongs"),
        _numeric_fields("kohan_3f", "Seconds over the last three furlongs"),
        *(
            _coded_fields(f"corner{corner}_juni", f"Position at corner {corner}")
            for corner in range(1, 5)
        ),
        _coded_fields("corner4_ichidori", "Lane at the last corner"),
        _field("comment_kishu_kyusha", "Comment of jockey or stable after the race"),
        _field("comment_next", "Memo for the next start"),
        _field("comment_last", "Comment from the last start"),
    ]
)

_TIP_FIELDS = _concat_fields(
    [
        _field("yosou_tansho_ninkijun_num", "Forecast popularity", LONG),
        _field("yosou_tansho_odds_float", "Forecast win odds", DOUBLE),
        *(
            _flag(
                f"shirushi_{category}_flag",
                f"the horse had the race's fastest {description}",
                "null",
            )
            for category, description in _RANKING_CATEGORIES.items()
        ),
        _field("shirushi_point", "Number of workout contests won", LONG),
        _field("shirushi_kubun_yosou_tansho_ninkijun", "Forecast popularity band"),
        _field(
            "shirushi_kubun_rank",
            "Rank in the band by points, then forecast popularity",
            LONG,
        ),
        _field("shirushi_shirushi_label", "Tip mark"),
        _field("shirushi_shirushi_num", "Tip mark from 1, the strongest, to 6", LONG),
    ]
)

RUNNER_SCHEMA = _build_schema(
    _RUNNER_KEYS,
    _VENUE,
    _POST_TIME,
    _MEETING,
    _field("nichiji", "Day of the meeting in a corrected build, else a copy of kaiji"),
    _PROFILE_FIELDS,
    _MAIN_WORKOUT_FIELDS,
    _PARTNER_FIELDS,
    _TRAINING_FIELDS,
    _HISTORY_FIELDS,
    _RESULT_FIELDS,
    _TIP_FIELDS,
    _CREATED,
    _MODIFIED,
)

RACE_ATTRIBUTE_FIELDS = [
    field for field in RACE_SCHEMA if field.name not in RUNNER_SCHEMA.names
]
FINISHER_SCHEMA = _build_schema(RUNNER_SCHEMA.fields, RACE_ATTRIBUTE_FIELDS)

WORKOUT_SCHEMA = _build_schema(
    _field(
        "race_code_uma_chokyodatakubun",
        "Workout key: the runner key and the slot number",
    ),
    _RUNNER_KEYS,
    _field("chokyo_data_kubun", "Slot number, 1 to 3"),
    _HORSE_ID,
    _HORSE_NAME,
    _field("data_sakusei_ymd", "Day the entry's file was made, yyyyMMdd"),
    _field("data_sakusei_date", "Day the entry's file was made", DATE),
    _workout_slot_fields(
        "chokyo",
        "the workout",
        _field("hanro_pool_kaisu", "Repeats on hill or pool, as delivered"),
    ),
    _field("created", "Time the entry was first loaded", INSTANT),
    _field("modified", "Time the entry was last loaded", INSTANT),
)

SCHEDULE_SCHEMA = _build_schema(
    _field("id", "Race day, yyyyMMdd"),
    _field("year", "Year, yyyy"),
    _field("month_day", "Month and day, MMdd"),
    _field("period1_start", "First second of the day on the Tokyo clock", WALL_TIME),
    _field("period2_end", "Last second of the day on the Tokyo clock", WALL_TIME),
    _MODIFIED,
    _CREATED,
)

SCORECARD_SCHEMA = _build_schema(
    _field("chokyoshi_code", "Trainer code"),
    _field("chokyoshimei", "Trainer, as spelled in the group's latest race"),
    _field("chokyo_kijosha", f"Rider of {_MAIN_WORKOUT_LABEL}"),
    _field("cross_kijosha_kubun", "Role of the rider"),
    _field("track_code1_dirtsiba_label", "Surface"),
    _field("total_tansho_haraimodoshi", "Sum of the win payouts", LONG),
    _field("total_fukusho_haraimodoshi", "Sum of the place payouts", LONG),
    *(
        _field(f"count_{place}chaku", f"Finishes in place {place}", LONG)
        for place in (1, 2, 3)
    ),
    _field("count_4chaku_ika", "Finishes in place 4 or worse", LONG),
    _field("count_total_races", "All finishes", LONG),
)
