"""Synthetic feed rows for tests. Many of the text values are deliberately malformed."""

import datetime as dt
import random
import uuid
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from paddock.functions import codes
from paddock.sources.schemas import (
    CORNER_COLUMNS,
    ROTATION_COLUMNS,
    SCHEMAS,
    SPEED_INDEX_COLUMNS,
)

Row = dict[str, object]


def at(text: str) -> dt.datetime:
    """Parse an ISO 8601 timestamp, defaulting to UTC if it has no offset."""
    timestamp = dt.datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=dt.UTC)


def race_key(day: str = "20240107", venue: str = "05", number: int = 11) -> str:
    return f"{day}{venue}0102{number:02}"


def runner_key(
    number: int = 1, day: str = "20240107", venue: str = "05", race: int = 11
) -> str:
    return f"{race_key(day, venue, race)}{number:02}"


def _split_key(key: str) -> Row:
    columns = (
        "kaisai_nengappi",
        "keibajo_code",
        "kaisai_kaiji",
        "kaisai_nichiji",
        "race_num",
    )
    return dict(zip(columns, (key[:8], key[8:10], key[10:12], key[12:14], key[14:16])))


def card(key: str, **fields) -> Row:
    return {"race_code": key, **_split_key(key), "hasso_jikoku": "15:45", **fields}


def entry(key: str, *workouts: Row, **fields) -> Row:
    workout_fields = {
        f"chokyo{slot}_{name}": value
        for slot, workout_row in enumerate(workouts, 1)
        for name, value in workout_row.items()
    }
    return {
        "race_code_uma": key,
        **_split_key(key),
        "umaban": key[16:],
        **workout_fields,
        **fields,
    }


def workout(
    location: str | None,
    course: str | None,
    times: dict[int, str | None] | None = None,
    **fields,
) -> Row:
    time_fields = {f"{furlong}f": value for furlong, value in (times or {}).items()}
    return {
        "flag": "1",
        "nengappi": "20240103",
        "basho": location,
        "course": course,
        **time_fields,
        **fields,
    }


def result(key: str, finish: str | None, **fields) -> Row:
    return {"race_code_uma": key, "kakutei_chakujun": finish, **fields}


def update(number: int, issued_at: str, row: Row) -> Row:
    return {
        "update_id": number,
        "issued_at": at(issued_at),
        "received_at": at("2024-07-07T00:00"),
        **row,
    }


def make_load_event(
    number: int, logged_at: dt.datetime, table: str = "race_cards", **fields
) -> Row:
    return {
        "log_id": number,
        "logged_at": logged_at,
        "received_at": logged_at,
        "resource_type": "bigquery_resource",
        "method_name": "jobservice.jobcompleted",
        "load_target": {"dataset_id": "racing_feed", "table_id": table},
        "load_output_bytes": 1,
        **fields,
    }


def append_file(data_dir: Path | str, table_name: str, rows: list[Row]) -> None:
    """Append rows to a table as a new Parquet file."""
    unknown_columns = {column for row in rows for column in row} - set(
        SCHEMAS[table_name].names
    )
    assert not unknown_columns, f"{table_name} has no {unknown_columns}"
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table_name]))
    pq.write_table(arrow_table, table_dir / f"{uuid.uuid4().hex}.parquet")


def write_feeds(data_dir: Path, **tables: list[Row]) -> str:
    for table_name in SCHEMAS:
        append_file(data_dir, table_name, tables.get(table_name, []))
    return str(data_dir)


MALFORMED_VALUES = (
    None,
    None,
    "",
    " ",
    "計不",
    "12.1F",
    "52.0*",
    "１２",
    "NaN",
    "1e2",
    "\t5",
    "5\n",
    "1.2.3",
    ".",
    "-",
    "9" * 20,
)
TEXTS = (
    None,
    "",
    " 先行 ",
    'a "b", c',
    "\\",
    '"',
    "一行目\r\n二行目",
    "\r",
    "x\n",
    "#🐎",
    "null",
    '\\"',
)

# Covers dates up to a week apart, the scorecard's year boundaries, a daylight-saving gap and an invalid date.
DAYS = """20191229 20201231 20210101 20210102 20210109 20210130 20210314 20220101 20220102 20230230 20231231
    20240101 20240106""".split()
POST_TIMES = (
    "15:45",
    "15:45",
    "9:50",
    "0950",
    "2:30",
    "0:00",
    "23:59",
    "1:0:5",
    "24:00",
    "12:60",
    " 9:50",
    "",
    None,
)
COURSES = (
    *[("栗東", "坂"), ("美南", "坂"), ("栗東", "CW"), ("美南", "Ｗ")] * 3,
    *[
        ("プール", None),
        ("プール", "坂"),
        ("プール", "Ｐ"),
        ("美南", "P"),
        ("美南", "W"),
        ("新美南", "坂"),
    ],
    *[(None, "坂"), ("", "坂"), ("栗東", None), ("栗東", ""), (None, None)],
)
RIDERS = (
    "助手",
    "助手",
    "助手",
    "調教師",
    "見習",
    "厩舎",
    "山田",
    "山田　",
    " 川口",
    "",
    None,
)
NOTES = (
    *(
        "{}に0.4秒先着",
        "{}に1.25秒遅れ",
        "{}に同入",
        "{}に先着、僚馬に0.2秒遅れ",
        "{}にクビ先着",
        "{}の外併走",
    ),
    *("に{}に先着", "\n{}に先着", "{}\rに０.４秒先着", ""),
)


class _MessyDataGenerator:
    """Generate rows from small value pools so that ties, duplicates, hot keys and malformed values are common."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.horses = (
            ["H00"] * 8
            + [None] * 3
            + [""]
            + [f"H{number:02}" for number in range(1, 25)]
        )
        self.names = (
            ["人気馬"] * 5
            + [None, "", "に", "🐎", "ｱ"]
            + [f"馬{number}" for number in range(60)]
        )

    def one_of(self, *values):
        return self.random.choice(values)

    def sometimes(self, probability: float) -> bool:
        return self.random.random() < probability

    def dirty(self, text: str) -> str | None:
        if self.sometimes(0.85):
            return text
        return self.one_of(
            *MALFORMED_VALUES,
            f" {text}",
            f"{text} ",
            f"+{text}",
            f"-{text}",
            f"0{text}",
            f"{text}.",
            "0",
        )

    def code(self, values) -> str | None:
        return self.dirty(self.one_of(*values))

    def whole(self, low: int, high: int, width: int = 1) -> str | None:
        return self.dirty(f"{self.random.randint(low, high):0{width}}")

    def tenths(self, low: float, high: float) -> str | None:
        return self.dirty(f"{self.random.uniform(low, high):.1f}")

    def card(self, key: str) -> Row:
        values_by_column = {
            "grade_code": codes.GRADE,
            "jpn_flag": "01",
            "chuo_chiho_kubun": codes.RACING_CIRCUIT,
            "heichi_shogai_kubun": "0001",
            "kyoso_joken_kubun": [*codes.CLASS, codes.OPEN_CLASS],
            "kyoso_joken_age_limit": codes.AGE_LIMIT,
            "bettei_barei_handicap_summary_code": codes.WEIGHT_RULE,
            "course_kubun": codes.RAIL,
            "pace": codes.PACE,
            "kyori": [
                "1399",
                "1400",
                "1699",
                "1700",
                "1800",
                "1800",
                "1800",
                "1800",
                "2000",
                "2099",
                "2100",
            ],
        }
        text_columns = (
            "kyosomei_15moji",
            "kyosomei_7moji",
            "bettei_barei_handicap_detail",
            "race_tanpyo",
        )
        return card(
            key,
            hasso_jikoku=self.one_of(*POST_TIMES[:7], *POST_TIMES),
            toroku_tosu=self.whole(7, 10),
            torikeshi_tosu=self.whole(0, 2),
            **{name: self.code(values) for name, values in values_by_column.items()},
            **{name: self.one_of(*TEXTS) for name in text_columns},
        )

    def race_result(self, key: str) -> Row:
        values_by_column = {
            "track_code1_dirtsiba": codes.SURFACE,
            "track_code2_lrs": codes.DIRECTION,
            "track_code3_inout": [*codes.LOOP, "0", "1", "1"],
            "tenko_code": codes.WEATHER,
            "babajotai_code": "00000123",
            "pace": codes.PACE,
        }
        row = {
            "race_code": key,
            **{name: self.code(values) for name, values in values_by_column.items()},
        }
        for bet_type, n_slots in (
            ("tansho", self.one_of(0, 1, 1, 1, 2, 3)),
            ("fukusho", self.one_of(0, 3, 3, 4, 5)),
        ):
            for slot in range(1, n_slots + 1):
                row[f"{bet_type}{slot}_umaban"] = self.whole(1, 7, self.one_of(1, 2))
                row[f"{bet_type}{slot}_haraimodoshikin"] = self.code(
                    ["110", "350", "480"]
                )
        return row

    def workout(self, race_day: str) -> Row:
        if self.sometimes(0.1):
            return {}
        first_of_month = dt.date(int(race_day[:4]), int(race_day[4:6]), 1)
        day = first_of_month + dt.timedelta(
            int(race_day[6:]) - 1 - self.one_of(-2, 0, 1, 3, 3, 3, 4, 21, 28, 29)
        )
        times = {
            8: self.tenths(110, 112),
            7: self.tenths(96, 98),
            6: self.one_of(
                "2回", "１回", self.tenths(82.7, 84.1), self.tenths(82.7, 84.1)
            ),
            5: self.one_of(self.tenths(49.5, 58.5), self.tenths(63.5, 70.5)),
            4: self.one_of(self.tenths(37, 40), self.tenths(49.5, 56.5)),
            3: self.tenths(23.6, 26.4),
            1: self.one_of(self.tenths(10.9, 13.4), self.tenths(12.2, 12.5)),
        }
        if self.sometimes(0.05):
            times |= {3: "24.4", 1: "12.4"}
        return workout(
            *self.one_of(*COURSES),
            times,
            flag=self.code("011"),
            nengappi=self.one_of(*[self.dirty(f"{day:%Y%m%d}")] * 9, "20230229"),
            kijosha=self.one_of(*RIDERS),
            babajotai=self.one_of("良", None),
            ichidori=self.code(codes.LANE),
            ashiiro=self.code([*codes.EFFORT, "直強目", "G前追", "楽走"]),
            yajirushi=self.code(codes.TREND),
            reigai=self.one_of(*TEXTS),
        )

    def entry(self, key: str) -> Row:
        values_by_column = {
            "wakuban": "1248",
            "seibetsu_code": codes.SEX,
            "blinker_shiyo_kubun": "01",
            "kishu_tozai_shozoku_code": codes.REGION,
            "kishu_minarai_code": codes.WEIGHT_ALLOWANCE,
            "kishu_norikawari_kubun": "01",
            "kishu_shozokubasho_code": codes.STABLE_LOCATION,
            "chokyoshi_shozokubasho_code": codes.STABLE_LOCATION,
            "chokyoshi_tracen_kubun": codes.TRAINING_CENTRE,
            "chokyo_awase_flag": codes.PARTNERED_SLOT,
            "data_sakusei_ymd": [key[:8]],
        }
        count_columns = [
            "barei",
            "chokyo_honsu_course",
            "chokyo_honsu_hanro",
            "chokyo_honsu_pool",
        ]
        text_columns = [
            "banushimei",
            "banushimei_ryakusho",
            "kyuyo_riyu",
            "chokyo_tanpyo",
            "chokyoshimei_ryakusho",
        ]
        note = self.one_of(*NOTES).format(self.one_of(*self.names, "未登録"))
        return entry(
            key,
            *(self.workout(key[:8]) for _ in range(3)),
            ketto_toroku_bango=self.one_of(*self.horses),
            bamei=self.one_of(*self.names),
            kishu_code=self.one_of(None, *(f"J{number}" for number in range(28))),
            kishumei=self.one_of("山田太郎", "山田 太郎", None),
            kishumei_ryakusho=self.one_of("山田", "　山田", "川口\t", " ", None),
            kishu_shozoku_chokyoshi_code=self.one_of("T1", None),
            chokyoshi_code=self.one_of("T1", "T1", "T1", "T2", "T3", "", None),
            chokyoshimei=self.one_of("高橋", "髙橋", "高橋", "", None),
            chokyo_awase=note if self.sometimes(0.4) else None,
            created=at("2020-01-01T00:00"),
            modified=at("2020-01-01T00:00")
            + dt.timedelta(microseconds=self.random.randrange(10**9)),
            **{name: self.code(values) for name, values in values_by_column.items()},
            **{name: self.whole(0, 9) for name in count_columns},
            **{
                name: self.whole(480, 990)
                for name in ("futan_juryo", "rating", *SPEED_INDEX_COLUMNS)
            },
            **{
                name: self.whole(1, 12, 2)
                for name in ROTATION_COLUMNS
                if self.sometimes(0.2)
            },
            **{name: self.one_of(*TEXTS) for name in text_columns},
        )

    def result(self, key: str) -> Row:
        values_by_column = {
            "tansho_ninkijun": ["01", "07", "34", "35"],
            "tansho_odds": ["0009", "0010", "0011", "0035", "0048", "0520"],
            "bataiju": ["439", "440", "459", "460", "480", "499", "500"],
            "zogen_sa": ["+4", "-2", "0"],
            "ijo_kubun_code1": codes.INCIDENT,
            "ijo_kubun_code2": codes.WITHDRAWAL,
            "record_flag": "01",
            "soha_time": [
                "1345",
                "1346",
                "1402",
                "1477",
                "1599",
                "2003",
                "0589",
                "589",
                "0000",
            ],
            "chakusa_code2": codes.MARGIN,
            "corner4_ichidori": codes.FINAL_TURN_LANE,
        }
        return result(
            key,
            self.whole(0, 6, self.one_of(2, 2, 2, 1)),
            **{name: self.code(values) for name, values in values_by_column.items()},
            **{
                name: self.whole(1, 12)
                for name in ("nyusen_juni", "chakusa_code1", "time_sa", *CORNER_COLUMNS)
            },
            **{
                name: self.whole(330, 400)
                for name in ("record_shisu", "zenhan_3f", "kohan_3f")
            },
        )

    def pedigree(self, horse_id: str) -> Row:
        return {
            "ketto_toroku_bango": horse_id,
            "ketto1_f_hanshoku_toroku_bango": self.one_of(
                "S1", "S1", "S1", "S1", "S2", None
            ),
            "ketto1_f_bamei": self.one_of("父", "父 ", "チチ", "", None),
            "ketto2_m_hanshoku_toroku_bango": f"D{horse_id}",
            "ketto2_m_bamei": self.one_of("母", None),
            "ketto5_mf_hanshoku_toroku_bango": self.one_of(
                "M1", "M2", "M3", "M4", None
            ),
            "ketto5_mf_bamei": self.one_of("母父", None),
        }

    def snapshot(self, key: str) -> Row:
        """Generate a live odds snapshot timed around a 15:45 post time and the cutoff ten minutes earlier."""
        first_of_month = at(f"{key[:4]}-{key[4:6]}-01T15:45+09:00")
        seconds_before_post = self.one_of(
            7200, 1201, 1200, 600.000001, 600, 599.999999, 61, 0.5, 0, -60
        )
        snapshot_time = first_of_month + dt.timedelta(
            days=int(key[6:8]) - 1, seconds=-seconds_before_post
        )
        return {
            "race_uma_code": key,
            "tansho_ninkijun": self.whole(1, 3),
            "tansho_odds": self.code(
                ["0.0", "0.9", "1.0", "1.75", "2.5", "2.5", "3.5", "25", "----"]
            ),
            "happyo_tsukihi_jifun": snapshot_time if self.sometimes(0.9) else None,
        }

    def forecast(self, key: str) -> Row:
        odds = self.code(["0.5", "1.0", "3.5", "5.", "12.3", "49.9", "50.0"])
        return {
            "race_uma_code": key,
            "yosou_tan_ninki": self.whole(0, 8),
            "yosou_tan_odds": odds,
        }

    def comment(self, key: str) -> Row:
        return {
            "race_code_uma": key,
            **{
                name: self.one_of(*TEXTS)
                for name in SCHEMAS["runner_comments"].names[1:]
            },
        }

    def updates(
        self, rows: list[Row], keys: list[str], make_row, key_column: str
    ) -> list[Row]:
        """Generate new rows, unchanged resends and single-field corrections, with multiple versions and duplicates."""
        rows_by_key = {row[key_column]: row for row in rows}
        versions = []
        for key in self.random.sample(keys, max(len(keys) // 8, 12)):
            for _ in range(self.one_of(1, 1, 2, 3)):
                new_row = make_row(key)
                field = self.one_of(*new_row)
                base_row = rows_by_key.get(key, new_row)
                versions.append(
                    self.one_of(new_row, base_row, {**base_row, field: new_row[field]})
                )
        self.random.shuffle(versions)
        issue_times = (
            "2024-07-01T00:00",
            "2024-07-01T00:00:00.000001",
            "2024-07-02T00:00",
        )
        return self.with_repeats(
            [
                update(n, self.one_of(*issue_times), row)
                for n, row in enumerate(versions)
            ]
        )

    def job_log(self) -> list[Row]:
        def random_target():
            table = self.one_of(*list(SCHEMAS)[:8], "Race_Cards", None)
            dataset = self.one_of(
                "racing_feed", "racing_feed", "racing_feed", "racing_odds", None
            )
            return self.one_of({"dataset_id": dataset, "table_id": table}, None)

        events = []
        start_times = (
            "2021-03-14T06:00",
            "2022-10-31T14:00",
            "2022-12-31T22:30",
            "2023-05-31T23:00",
            "2023-06-09T23:50",
        )
        for start_time in start_times:
            event_time = at(start_time)
            for _ in range(90):
                event_time += dt.timedelta(
                    seconds=self.one_of(0, 0, 0, 0.25, 20, 100, 150, 300, 300.000001)
                )
                fields = {
                    "load_target": random_target() or random_target(),
                    "query_target": random_target(),
                    "load_output_bytes": self.one_of(10, 10, 10, 0, -1, None),
                }
                if self.sometimes(0.1):
                    fields[self.one_of("resource_type", "method_name")] = self.one_of(
                        "other", None
                    )
                events.append((event_time, fields))
        self.random.shuffle(events)
        return self.with_repeats(
            [
                make_load_event(n, event_time, **fields)
                for n, (event_time, fields) in enumerate(events)
            ]
        )

    def with_repeats(self, rows: list[Row]) -> list[Row]:
        rows = rows + self.random.sample(rows, len(rows) // 6)
        self.random.shuffle(rows)
        return rows

    def most(self, keys: list[str], make_row, fraction: float = 0.9) -> list[Row]:
        return [make_row(key) for key in keys if self.sometimes(fraction)]


def generate_messy_tables(seed: int) -> dict[str, list[Row]]:
    """Generate all twelve tables for about sixty races, with no guarantee of referential integrity between them."""
    generator = _MessyDataGenerator(seed)
    venues = [*codes.VENUES, "05", "05", "05", "05", "01", "99"]
    race_keys = sorted(
        {
            race_key(day, generator.one_of(*venues), generator.one_of(1, 2, 11))
            for day in DAYS
            for _ in range(5)
        }
    )
    runner_numbers = [*(f"{number:02}" for number in range(1, 10)), " 1", "AB"]
    runner_keys = [
        race + number
        for race in race_keys
        for number in runner_numbers[: generator.one_of(0, 1, 8, 9, 9, 9, 10, 11)]
    ]
    cards = generator.most(race_keys, generator.card)
    entries = generator.most(runner_keys, generator.entry, 0.95)
    results = generator.most(runner_keys, generator.result)
    return {
        "race_cards": cards,
        "race_entries": entries,
        "race_results": generator.most(race_keys, generator.race_result),
        "runner_results": results,
        "pedigrees": generator.most(
            sorted(set(generator.horses) - {None}), generator.pedigree
        ),
        "runner_comments": generator.most(runner_keys, generator.comment, 0.6),
        "forecast_odds": generator.with_repeats(
            generator.most(runner_keys * 2, generator.forecast, 0.6)
        ),
        "live_odds": generator.with_repeats(
            generator.most(runner_keys[-150:] * 8, generator.snapshot, 0.6)
        ),
        "card_updates": generator.updates(
            cards, [*race_keys, race_key("20240113")], generator.card, "race_code"
        ),
        "entry_updates": generator.updates(
            entries, runner_keys, generator.entry, "race_code_uma"
        ),
        "result_updates": generator.updates(
            results, runner_keys, generator.result, "race_code_uma"
        ),
        "job_log": generator.job_log(),
    }
