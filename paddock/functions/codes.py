"""Lookup tables for racing feed codes. All are sensitive to character width: `W` and `Ｗ` are different values."""


def _enumerate_labels(start: int, *labels: str) -> dict[str, str]:
    return {str(code): label for code, label in enumerate(labels, start)}


# Feed venue code -> (venue code used in converted keys, venue name).
VENUES = {
    "08": ("01", "札幌"),
    "09": ("02", "函館"),
    "06": ("03", "福島"),
    "07": ("04", "新潟"),
    "04": ("05", "東京"),
    "05": ("06", "中山"),
    "02": ("07", "中京"),
    "00": ("08", "京都"),
    "01": ("09", "阪神"),
    "03": ("10", "小倉"),
}
CONVERTED_VENUE = {code: converted for code, (converted, _) in VENUES.items()}
VENUE_NAME = {code: name for code, (_, name) in VENUES.items()}

# Race class code -> (label, level). Levels range from maiden (1) to open class (5).
CLASSES = {
    "00001": ("新馬", 1),
    "00002": ("未出走", 1),
    "00003": ("未勝利", 1),
    "00004": ("オープン", 5),
    "05000": ("1勝クラス", 2),
    "10000": ("2勝クラス", 3),
    "16000": ("3勝クラス", 4),
}
CLASS = {code: label for code, (label, _) in CLASSES.items()}
CLASS_LEVEL = {code: level for code, (_, level) in CLASSES.items()}
OPEN_CLASS = "00004"

# Labels for race card codes.
RACING_CIRCUIT = _enumerate_labels(0, "中央", "南関東", "その他の公営", "道営", "外国")
GRADE = _enumerate_labels(0, "GⅠ", "GⅡ", "GⅢ", "JGⅠ", "JGⅡ", "JGⅢ")
WEIGHT_RULE = {
    "00": "別定",
    "01": "馬齢",
    "02": "ハンデ",
    "03": "定量",
    "90": "規定(道営のみ)",
}
AGE_LIMIT = _enumerate_labels(
    0, "2歳", "3歳", "4歳", "3,4,5歳", "4,5,6歳", "3歳以上", "4歳以上", "3,4歳", "4,5歳"
)
FLAT, JUMP = "0", "1"
FLAT_OR_JUMP = {FLAT: "平地", JUMP: "障害"}
RAIL = _enumerate_labels(0, "A", "B", "C", "D", "A1", "A2", "E")
PACE = _enumerate_labels(0, "H", "M", "S")

# Labels for race result codes.
DIRT, TURF = "ダ", "芝"
SURFACE = _enumerate_labels(0, DIRT, TURF)
DIRECTION = _enumerate_labels(0, "右", "左", "直線")
INNER, OUTER = "内", "外"
LOOP = _enumerate_labels(
    0, INNER, OUTER, "外→内", "タスキ", "大障害", "内２週", "内→外"
)
WEATHER = _enumerate_labels(0, "晴", "曇", "雨", "小雨", "雪", "風", "小雪")
GOING = _enumerate_labels(0, "良", "稍", "重", "不良")

# Labels for an entry's horse, jockey and trainer codes.
SEX = _enumerate_labels(0, "牡", "牝", "せん")
REGION = _enumerate_labels(1, "西", "東", "招待")
WEIGHT_ALLOWANCE = _enumerate_labels(1, "1kg減", "2kg減", "3kg減", "4kg減", "女性2kg減")
STABLE_LOCATION = {"001": "栗東", "002": "美浦南", "003": "美浦北"}
TRAINING_CENTRE = _enumerate_labels(1, "栗東", "美浦南", "美浦北")

# Labels for workout codes.
LANE = _enumerate_labels(1, "①", "②", "③", "④", "⑤", "⑥", "⑦", "⑧", "⑨")
TREND = _enumerate_labels(
    1, "一変(↑)", "平行(→)", "下降(↓)", "良化(／)", "下降気味(＼)"
)
TREND_ARROW = _enumerate_labels(1, "↑", "→", "↓", "／", "＼")
PARTNERED_SLOT = _enumerate_labels(1, "調教2の併せ", "調教3の併せ")

# Canonical effort label -> known spelling variants in the feed.
EFFORT_SPELLINGS = {
    "馬なり": ("馬なり", "馬ナリ"),
    "一杯": ("一 杯", "一杯"),
    "強め": ("強 め", "強め", "強目"),
    "末強め": ("末強め", "末強目"),
    "直強め": ("直強め", "直強目"),
    "叩一杯": ("叩一杯",),
    "稍一杯": ("稍一杯",),
    "末一杯": ("末一杯",),
    "直一杯": ("直一杯",),
    "バテる": ("バテる",),
    "不明": ("不明", "不　明", "不 明"),
    "G前追": ("Ｇ前追",),
    "楽走": ("楽 走",),
    "向正面": ("向正面",),
    "ササる": ("ササる",),
    "稍強め": ("稍強め",),
    "止める": ("止める",),
    "バカ付": ("バカ付",),
    "引掛る": ("引掛る",),
    "末抑え": ("末抑え",),
    "直抑え": ("直抑え",),
    "外逃げ": ("外逃げ",),
    "ヨレる": ("ヨレる",),
}
EFFORT = {
    spelling: label
    for label, spellings in EFFORT_SPELLINGS.items()
    for spelling in spellings
}

# Labels for runner result codes.
INCIDENT = _enumerate_labels(
    1, "落馬", "失格", "中止", "取消", "除外", "降着", "繰上げ"
)
WITHDRAWAL = {
    "01": "出走取消",
    "02": "出走除外",
    "03": "競走除外",
    "04": "競走中止",
    "05": "放馬",
    "06": "発走除外",
}
MARGIN = {
    "0": "ハナ",
    "1": "アタマ",
    "2": "クビ",
    "3": "1/2",
    "4": "1/4",
    "5": "3/4",
    "7": "大差",
    "8": "同着",
}
FINAL_TURN_LANE = _enumerate_labels(1, "最内", "内", "中", "外", "大外")
