"""Tests for feature rules against hand-computed values, in both default and corrected mode."""

import datetime as dt

import pytest

from paddock.plans.views import race_view, runner_view, workout_view
from tests.made_up import (
    card,
    entry,
    race_key,
    result,
    runner_key,
    workout,
    write_feeds,
)

HILL_WORKOUT = workout(
    "栗東", "坂", {6: "1回", 5: "53.0", 4: "38.5", 3: "24.8", 1: "12.2"}
)
WOOD_WORKOUT = workout(
    "栗東", "CW", {6: "82.0", 5: "66.5", 4: "52.0", 3: "37.8", 1: "11.6"}
)
POOL_WORKOUT = workout("プール", None, {6: "3周", 1: "12.0"})
LABELLED_WORKOUT = workout("美南", "P", ashiiro="直強目", yajirushi="1", ichidori="x")

# Each case is (time for the last two furlongs, time for the last furlong, expected lap pattern).
LAP_PATTERNS = [
    ("24.0", "11.8", "A3"),
    ("24.0", "12.2", "B3"),
    ("25.0", "12.5", "C1"),
    ("24.8", "12.2", "A2"),
    ("25.0", "12.7", "B2"),
    ("26.0", "12.6", "A1"),
    ("25.8", "13.2", "B1"),
    ("27.0", "13.5", None),
    (None, "11.8", None),
    ("24.4", "12.4", "B3"),
]
MARGINS = [
    ("01", "3", "1馬身1/2"),
    (None, "2", "クビ"),
    (None, None, None),
    ("", "2", None),
]
DISTANCES = {
    "1399": "短距離",
    "1400": "マイル",
    "1699": "マイル",
    "1700": "中距離",
    "2100": "長距離",
    "x": None,
}
DISTANCE_BY_RACE_DAY = {
    "20240106": "1600",
    "20240113": "2000",
    "20240114": "1800",
    "20240120": None,
}

# Each test scenario uses its own race number.
WORKOUTS, LAPS, CONTEST, MARKS, PAYOUTS = range(1, 6)


def keys(race_number: int, count: int) -> list[str]:
    return [runner_key(number, race=race_number) for number in range(1, count + 1)]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    hill_key, wood_key, pool_key, labelled_key, flags_key = keys(WORKOUTS, 5)
    unflagged_workout = {"flag": "0", "kijosha": "助手", "nengappi": "20240103"}
    place_payouts = {
        f"fukusho{slot}_{field}": value
        for slot, amount in enumerate(["110", "250", "480"], 1)
        for field, value in (("umaban", f"0{slot}"), ("haraimodoshikin", amount))
    }
    return write_feeds(
        tmp_path_factory.mktemp("features"),
        race_cards=[
            card(
                race_key(number=WORKOUTS),
                kyoso_joken_kubun="00004",
                kyosomei_15moji="テスト杯",
                grade_code="2",
            ),
            card(
                race_key(venue="99"),
                kyoso_joken_kubun="00003",
                heichi_shogai_kubun="1",
                kyoso_joken_age_limit="6",
            ),
            *(
                card(race_key("20230107", "03", n), kyori=metres)
                for n, metres in enumerate(DISTANCES)
            ),
            *(
                card(race_key(day), kyori=metres, kyoso_joken_kubun="16000")
                for day, metres in DISTANCE_BY_RACE_DAY.items()
            ),
            card(race_key("20240114", number=1), kyoso_joken_kubun="05000"),
        ],
        race_entries=[
            entry(hill_key, HILL_WORKOUT, rotation3="05"),
            entry(wood_key, WOOD_WORKOUT),
            entry(pool_key, POOL_WORKOUT),
            entry(labelled_key, LABELLED_WORKOUT, LABELLED_WORKOUT, LABELLED_WORKOUT),
            entry(
                flags_key,
                unflagged_workout,
                {"flag": "1", "nengappi": ""},
                {"flag": "1", "kijosha": "見習"},
            ),
            *map(
                entry,
                keys(LAPS, 10),
                [
                    workout("美南", "坂", {3: time_2f, 1: time_1f})
                    for time_2f, time_1f, _ in LAP_PATTERNS
                ],
            ),
            entry(
                runner_key(1, race=CONTEST),
                workout("栗東", "坂", {5: "52.0", 4: "39.0", 1: None}),
            ),
            entry(
                runner_key(2, race=CONTEST),
                workout("栗東", "坂", {5: "53.0", 4: "38.0", 1: "12.1"}),
            ),
            entry(
                runner_key(3, race=CONTEST),
                workout("美南", "坂", {5: "54.0", 4: "40.0", 1: "12.1*"}),
            ),
            *(
                entry(key, *([HILL_WORKOUT] if key.endswith("2") else []))
                for key in keys(MARKS, 8)
            ),
            *(entry(key) for key in keys(PAYOUTS, 4)),
            *(
                entry(runner_key(day=day), bamei="アルファ", ketto_toroku_bango="H1")
                for day in DISTANCE_BY_RACE_DAY
            ),
            entry(
                runner_key(day="20240114", race=1),
                {"flag": "1", "ichidori": "7"},
                chokyo_awase="アルファに0.4秒先着",
            ),
        ],
        race_results=[{"race_code": race_key(number=PAYOUTS), **place_payouts}],
        runner_results=[
            result(
                key,
                key[-2:],
                soha_time="1345",
                chakusa_code1=lengths,
                chakusa_code2=margin_code,
            )
            for key, (lengths, margin_code, _) in zip(keys(PAYOUTS, 4), MARGINS)
        ],
        forecast_odds=[
            {"race_uma_code": key, "yosou_tan_ninki": key[-1]}
            for key in keys(MARKS, 8) * 2
        ],
    )


def collect_by_first_column(df) -> dict[str, dict]:
    return {next(iter(row.values())): row for row in df.toArrow().to_pylist()}


@pytest.fixture(scope="module")
def runners(spark, folder):
    return collect_by_first_column(runner_view(spark, folder))


@pytest.fixture(scope="module")
def corrected(spark, folder):
    return collect_by_first_column(runner_view(spark, folder, corrected=True))


@pytest.fixture(scope="module")
def workouts(spark, folder):
    return collect_by_first_column(workout_view(spark, folder))


def values(row: dict, names: str, column_template: str = "{}") -> list:
    return [row[column_template.format(name)] for name in names.split()]


def get_race_values(rows_by_key: dict, race_number: int, column: str) -> list:
    return [
        row[column]
        for key, row in sorted(rows_by_key.items())
        if key.startswith(race_key(number=race_number))
    ]


def test_race_view_derives_keys_names_and_distance_bands(spark, folder):
    races = collect_by_first_column(race_view(spark, folder))
    columns = "race_code_jvd race_name nichiji hasso_date"
    post_time = dt.datetime(2024, 1, 7, 15, 45)
    assert values(races[race_key(number=WORKOUTS)], columns) == [
        "2024010706010201",
        "テスト杯(GⅢ)",
        "02",
        post_time,
    ]
    assert values(races[race_key(venue="99")], columns) == [
        None,
        "障害4歳以上未勝利",
        "02",
        post_time,
    ]
    distance_races = [
        races[race_key("20230107", "03", number)] for number in range(len(DISTANCES))
    ]
    assert [race["kyori_kubun"] for race in distance_races] == list(DISTANCES.values())
    assert [race["keibajo_komawari_curve4_flag"] for race in distance_races] == [
        "いいえ"
    ] * 3 + ["はい"] * 2 + ["いいえ"]


def test_hill_splits_are_realigned_for_selected_workout_but_not_for_slots(
    runners, workouts
):
    key = runner_key(1, race=WORKOUTS)
    assert values(runners[key], "5 4 3 2 1", "chokyo_{}f_float") == [
        None,
        53.0,
        38.5,
        24.8,
        12.2,
    ]
    assert values(runners[key], "5 4 3 2", "chokyo_lap_{}f") == [None, 14.5, 13.7, 12.6]
    assert values(runners[key], "hanro_pool_kaisu_int 4f_hanro_kubun", "chokyo_{}") == [
        1,
        "52.0～53.9",
    ]
    assert values(runners[key], "5 4 3 2", "chokyo1_{}f_float") == [
        53.0,
        38.5,
        38.5,
        24.0,
    ]
    assert values(workouts[f"{key}1"], "5 4 3 2", "chokyo_{}f_float") == [
        53.0,
        38.5,
        38.5,
        24.0,
    ]


def test_wood_workout_has_estimated_2f_split(runners):
    row = runners[runner_key(2, race=WORKOUTS)]
    assert values(row, "6 5 4 3 2", "chokyo_lap_{}f") == [15.5, 14.5, 14.2, 14.2, 12.0]
    assert values(row, "2f_float lap_group 5f_wood_kubun", "chokyo_{}") == [
        23.6,
        None,
        "66.0～67.9",
    ]
    assert values(row, "1f 4f_6f", "chokyo_check_time_{}_flag") == ["はい", "はい"]


def test_pool_workout_has_no_split_times(runners, workouts):
    key = runner_key(3, race=WORKOUTS)
    assert values(runners[key], "course_kubun 1f 1f_float", "chokyo_{}") == [
        "プール",
        "12.0",
        None,
    ]
    assert values(
        workouts[f"{key}1"], "chokyo_course_kubun chokyo_1f hanro_pool_kaisu"
    ) == ["コース", None, "3周"]


def test_selects_all_fields_from_first_flagged_slot_and_workout_view_drops_undated_slots(
    runners, workouts
):
    key = runner_key(5, race=WORKOUTS)
    assert values(runners[key], "chokyo_flag chokyo_kijosha chokyo_nengappi") == [
        "1",
        None,
        "",
    ]
    assert [workout_key for workout_key in workouts if workout_key.startswith(key)] == [
        f"{key}1"
    ]


def test_lap_patterns_compare_unrounded_doubles_unless_corrected(runners, corrected):
    expected = [pattern for _, _, pattern in LAP_PATTERNS]
    assert [
        label and label[:2]
        for label in get_race_values(runners, LAPS, "chokyo_lap_group")
    ] == expected
    assert [
        label and label[:2]
        for label in get_race_values(corrected, LAPS, "chokyo_lap_group")
    ] == [*expected[:-1], "B2"]


def test_null_time_in_race_suppresses_fastest_flag_unless_corrected(runners, corrected):
    assert get_race_values(runners, CONTEST, "shirushi_hanro_1f_flag") == [
        None,
        None,
        None,
    ]
    assert get_race_values(corrected, CONTEST, "shirushi_hanro_1f_flag") == [
        None,
        "はい",
        "はい",
    ]


def test_hill_4f_flag_ranks_by_3f_time_unless_corrected(runners, corrected):
    assert get_race_values(runners, CONTEST, "shirushi_hanro_4f_flag") == [
        None,
        "はい",
        None,
    ]
    assert get_race_values(corrected, CONTEST, "shirushi_hanro_4f_flag") == [
        "はい",
        None,
        None,
    ]


def test_tip_marks_rank_by_points_before_popularity_within_band(runners):
    assert get_race_values(runners, MARKS, "shirushi_shirushi_label") == [
        "△",
        "◎",
        None,
        "○",
        "▲",
        None,
        "★",
        "×",
    ]
    assert get_race_values(runners, MARKS, "shirushi_shirushi_num") == [
        4,
        1,
        None,
        2,
        3,
        None,
        5,
        6,
    ]


def test_all_placed_runners_get_last_payout_unless_corrected(runners, corrected):
    assert get_race_values(runners, PAYOUTS, "fukusho_haraimodoshi_num") == [
        480,
        480,
        480,
        0,
    ]
    assert get_race_values(corrected, PAYOUTS, "fukusho_haraimodoshi_num") == [
        110,
        250,
        480,
        0,
    ]


def test_meeting_day_and_two_workout_labels_are_wrong_unless_corrected(
    spark, folder, runners, corrected, workouts
):
    key = runner_key(4, race=WORKOUTS)
    columns = (
        "nichiji chokyo1_ashiiro_label chokyo2_ashiiro_label chokyo_ichidori_label"
    )
    assert values(runners[key], columns) == ["01", "強め", "直強め", "x"]
    assert values(corrected[key], columns) == ["02", "直強め", "直強め", "x"]
    corrected_workouts = collect_by_first_column(
        workout_view(spark, folder, corrected=True)
    )
    assert [workouts[key + slot]["chokyo_yajirushi_label"] for slot in "123"] == [
        "↑",
        "↑",
        None,
    ]
    assert [
        corrected_workouts[key + slot]["chokyo_yajirushi_label"] for slot in "123"
    ] == ["↑", "↑", "↑"]


def test_workout_partner_lookup_uses_latest_entry_strictly_before_race_day(runners):
    row = runners[runner_key(day="20240114", race=1)]
    assert row["chokyo_awase_uma_race_code_uma"] == runner_key(day="20240113")
    assert values(row, "uma_bamei time_sa_float kubun", "chokyo_awase_{}") == [
        "アルファ",
        0.4,
        "併せ先着",
    ]
    assert values(row, "class kaku_kubun kakuue_win_flag", "chokyo_awase_uma_{}") == [
        "3勝クラス",
        "格上",
        "先着",
    ]
    assert row["chokyo_ichidori_furi_win_flag"] == "はい"


def test_distance_change_flags_compare_with_previous_race(runners):
    flags = [
        values(runners[runner_key(day=day)], "extension shortening", "kyori_{}_flag")
        for day in DISTANCE_BY_RACE_DAY
    ]
    assert flags == [
        ["いいえ", "いいえ"],
        ["はい", "いいえ"],
        ["いいえ", "はい"],
        ["いいえ", "いいえ"],
    ]


def test_formats_finish_times_margins_and_rest_intervals(runners):
    assert get_race_values(runners, PAYOUTS, "chakusa_label") == [
        label for _, _, label in MARGINS
    ]
    assert values(
        runners[runner_key(race=PAYOUTS)], "soha_time_float soha_time_label"
    ) == [94.5, "1分34.5秒"]
    assert values(
        runners[runner_key(race=WORKOUTS)], "rotation3_label zensou_kankaku"
    ) == ["5", "中2週"]
