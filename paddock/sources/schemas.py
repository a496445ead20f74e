"""Input table schemas. Codes and numbers arrive as strings, and leading zeros are significant."""

from pyspark.sql.types import (
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from paddock.functions.slots import SlotColumns

WORKOUT_SLOTS = SlotColumns(
    "chokyo",
    3,
    """flag kijosha nengappi basho course babajotai 8f 7f 6f 5f 4f 3f 1f
    ichidori ashiiro yajirushi reigai""".split(),
)
WIN_SLOTS = SlotColumns("tansho", 3, ("umaban", "haraimodoshikin"))
PLACE_SLOTS = SlotColumns("fukusho", 5, ("umaban", "haraimodoshikin"))
SPEED_INDEX_COLUMNS = [f"speed_shisu{run}" for run in range(1, 6)]
ROTATION_COLUMNS = [f"rotation{week}" for week in range(1, 9)]
CORNER_COLUMNS = [f"corner{corner}_juni" for corner in range(1, 5)]
AUDIT_COLUMNS = ("created", "modified")


def _fields(data_type: DataType, *name_groups: str) -> list[StructField]:
    return [
        StructField(name, data_type) for group in name_groups for name in group.split()
    ]


def _text(*name_groups: str) -> list[StructField]:
    return _fields(StringType(), *name_groups)


_KEY_PART_COLUMNS = "kaisai_nengappi keibajo_code kaisai_kaiji kaisai_nichiji race_num"

_CARD_FIELDS = _text(
    "race_code",
    _KEY_PART_COLUMNS,
    "hasso_jikoku kyosomei_15moji kyosomei_7moji grade_code jpn_flag chuo_chiho_kubun heichi_shogai_kubun",
    "kyoso_joken_kubun kyoso_joken_age_limit bettei_barei_handicap_summary_code bettei_barei_handicap_detail",
    "course_kubun kyori toroku_tosu torikeshi_tosu pace race_tanpyo",
)
_ENTRY_FIELDS = _text(
    "race_code_uma",
    _KEY_PART_COLUMNS,
    "umaban wakuban ketto_toroku_bango bamei seibetsu_code barei futan_juryo blinker_shiyo_kubun rating",
    "banushimei banushimei_ryakusho kyuyo_riyu",
    "kishu_code kishumei kishumei_ryakusho kishu_tozai_shozoku_code kishu_minarai_code",
    "kishu_norikawari_kubun kishu_shozokubasho_code kishu_shozoku_chokyoshi_code",
    "chokyoshi_code chokyoshimei chokyoshimei_ryakusho chokyoshi_shozokubasho_code chokyoshi_tracen_kubun",
    *SPEED_INDEX_COLUMNS,
    *ROTATION_COLUMNS,
    *WORKOUT_SLOTS.columns,
    "chokyo_awase chokyo_awase_flag chokyo_tanpyo chokyo_honsu_course chokyo_honsu_hanro chokyo_honsu_pool",
    "data_sakusei_ymd",
) + _fields(TimestampType(), *AUDIT_COLUMNS)
_RACE_RESULT_FIELDS = _text(
    "race_code track_code1_dirtsiba track_code2_lrs track_code3_inout tenko_code babajotai_code pace",
    *WIN_SLOTS.columns,
    *PLACE_SLOTS.columns,
)
_RUNNER_RESULT_FIELDS = _text(
    "race_code_uma record_shisu bataiju zogen_sa tansho_ninkijun tansho_odds kakutei_chakujun nyusen_juni",
    "ijo_kubun_code1 ijo_kubun_code2 record_flag soha_time time_sa zenhan_3f kohan_3f",
    "chakusa_code1 chakusa_code2",
    *CORNER_COLUMNS,
    "corner4_ichidori",
)
_PEDIGREE_FIELDS = _text(
    "ketto_toroku_bango",
    "ketto1_f_hanshoku_toroku_bango ketto1_f_bamei",
    "ketto2_m_hanshoku_toroku_bango ketto2_m_bamei",
    "ketto5_mf_hanshoku_toroku_bango ketto5_mf_bamei",
)
_LIVE_ODDS_FIELDS = _text("race_uma_code tansho_ninkijun tansho_odds") + _fields(
    TimestampType(), "happyo_tsukihi_jifun"
)
_DELIVERY_FIELDS = _fields(LongType(), "update_id") + _fields(
    TimestampType(), "issued_at received_at"
)
_JOB_LOG_FIELDS = (
    _fields(LongType(), "log_id")
    + _fields(TimestampType(), "logged_at received_at")
    + _text("resource_type method_name")
    + _fields(StructType(_text("dataset_id table_id")), "load_target query_target")
    + _fields(LongType(), "load_output_bytes")
)

SCHEMAS = {
    "race_cards": StructType(_CARD_FIELDS),
    "race_entries": StructType(_ENTRY_FIELDS),
    "race_results": StructType(_RACE_RESULT_FIELDS),
    "runner_results": StructType(_RUNNER_RESULT_FIELDS),
    "pedigrees": StructType(_PEDIGREE_FIELDS),
    "runner_comments": StructType(
        _text("race_code_uma comment_kishu_kyusha comment_next comment_last")
    ),
    "forecast_odds": StructType(_text("race_uma_code yosou_tan_ninki yosou_tan_odds")),
    "live_odds": StructType(_LIVE_ODDS_FIELDS),
    "card_updates": StructType(_DELIVERY_FIELDS + _CARD_FIELDS),
    "entry_updates": StructType(_DELIVERY_FIELDS + _ENTRY_FIELDS),
    "result_updates": StructType(_DELIVERY_FIELDS + _RUNNER_RESULT_FIELDS),
    "job_log": StructType(_JOB_LOG_FIELDS),
}

# The odds come from another system and have duplicate keys; in the other feeds the first column is a unique key.
ODDS_FEEDS = ("forecast_odds", "live_odds")
FEEDS = (
    "race_cards",
    "race_entries",
    "race_results",
    "runner_results",
    "pedigrees",
    "runner_comments",
    *ODDS_FEEDS,
)
UPDATE_TARGET_FEEDS = {
    "card_updates": "race_cards",
    "entry_updates": "race_entries",
    "result_updates": "runner_results",
}


def get_key_column(feed: str) -> str:
    return SCHEMAS[feed].names[0]
