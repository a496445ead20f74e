"""Tests for analytics and data quality jobs on a synthetic three-race season, with hand-computed expected rows.

The first race has a dead heat and a scratched horse. The second is 365 days later and 28 days after a workout.
The third is one day after the second, and its winner has no horse ID or trainer.
"""

import datetime as dt
from collections import Counter
from itertools import combinations

import pytest

from paddock.jobs import discover_jobs
from tests.made_up import (
    at,
    card,
    entry,
    make_load_event,
    race_key,
    result,
    runner_key,
    update,
    workout,
    write_feeds,
)

JOBS = discover_jobs()

DAY1 = dt.date(2022, 1, 8)
DAY2 = dt.date(2023, 1, 8)
DAY3 = dt.date(2023, 1, 9)
RACE1, RACE2, RACE3 = (race_key(f"{day:%Y%m%d}") for day in (DAY1, DAY2, DAY3))
A1, B1, C1, D1 = (f"{RACE1}0{horse_number}" for horse_number in range(1, 5))
A2 = f"{RACE2}01"
B2 = f"{RACE2}02"
A3 = f"{RACE3}01"
UNKNOWN3 = f"{RACE3}02"
EARLY = at("2022-01-08T15:00+09:00")
CUTOFF = at("2022-01-08T15:35+09:00")
ISSUED_AT = "2024-07-01T00:00"


def make_runner_entry(key, horse, trainer, gate, *workouts, **fields):
    trainer_jockey_fields = {
        "chokyoshi_code": trainer,
        "chokyoshimei": trainer,
        "kishu_code": f"J{horse}",
    }
    return entry(
        key,
        *workouts,
        ketto_toroku_bango=horse,
        bamei=f"馬{horse}",
        wakuban=gate,
        **trainer_jockey_fields,
        **fields,
    )


def race_result(key, surface, win_payouts, place_payouts, **fields):
    for bet_type, payouts in (("tansho", win_payouts), ("fukusho", place_payouts)):
        for slot, (horse_number, amount) in enumerate(payouts.items(), 1):
            fields |= {
                f"{bet_type}{slot}_umaban": str(horse_number),
                f"{bet_type}{slot}_haraimodoshikin": str(amount),
            }
    return {"race_code": key, "track_code1_dirtsiba": surface, **fields}


def pedigree(horse, sire, sire_name=None, damsire=None):
    ancestors = {
        "ketto1_f_hanshoku_toroku_bango": sire,
        "ketto5_mf_hanshoku_toroku_bango": damsire,
    }
    return {"ketto_toroku_bango": horse, "ketto1_f_bamei": sire_name, **ancestors}


@pytest.fixture(scope="module")
def season(tmp_path_factory):
    def make_hill_workout(total_time, last_3f, last_1f, **fields):
        return workout(
            "栗東",
            "坂",
            {5: total_time, 4: last_3f, 3: "25.0", 1: last_1f},
            nengappi="20220105",
            **fields,
        )

    def make_woodchip_workout(last_1f):
        return workout(
            "栗東", "CW", {6: "83.0", 1: last_1f}, nengappi="20221211", kijosha="助手"
        )

    quotes = [
        (A1, EARLY, "4.0"),
        (A1, CUTOFF, "2.0"),
        (A1, CUTOFF, "3.0"),
        (A1, CUTOFF + dt.timedelta.resolution, "5"),
    ]
    quotes += [(B1, EARLY, "4.0"), (B1, CUTOFF, "----"), (B1, None, "1.5")]
    return write_feeds(
        tmp_path_factory.mktemp("season"),
        race_cards=[
            card(
                key,
                kyori=distance,
                kyoso_joken_kubun=race_class,
                heichi_shogai_kubun="0",
                toroku_tosu="4",
            )
            for key, distance, race_class in [
                (RACE1, "1600", "05000"),
                (RACE2, "1600", "00003"),
                (RACE3, "1800", "05000"),
            ]
        ],
        race_entries=[
            make_runner_entry(
                A1,
                "A",
                "T1",
                "1",
                make_hill_workout(
                    "52.0", "38.0", "12.0", kijosha="助手", ashiiro="馬ナリ"
                ),
            ),
            make_runner_entry(
                B1,
                "B",
                "T1",
                "1",
                make_hill_workout("54.0", "39.0", "12.5", kijosha="山田"),
                kishumei_ryakusho="山田　",
            ),
            make_runner_entry(C1, "C", "T2", "2", chokyo_awase="馬Bに遅れ"),
            make_runner_entry(D1, "D", "T2", "2"),
            make_runner_entry(
                A2,
                "A",
                "T1",
                "1",
                make_woodchip_workout("11.8"),
                chokyo_awase="馬Bに0.2秒先着",
            ),
            make_runner_entry(B2, "B", "T2", "2"),
            make_runner_entry(A3, "A", "T1", "1", make_woodchip_workout("11.9")),
            entry(UNKNOWN3),
        ],
        race_results=[
            race_result(
                RACE1, "1", {1: 120, 2: 200}, {1: 110, 2: 130, 3: 150}, pace="0"
            ),
            race_result(RACE2, "1", {2: 300}, {2: 140}),
            race_result(RACE3, "0", {7: 100}, {1: 100}),
        ],
        runner_results=[
            result(
                A1,
                "01",
                soha_time="1345",
                tansho_odds="20",
                corner4_juni="1",
                kohan_3f="340",
            ),
            result(
                B1,
                "01",
                soha_time="1345",
                tansho_odds="40",
                corner4_juni="3",
                kohan_3f="350",
            ),
            result(C1, "03", soha_time="1350", tansho_odds="40", corner4_juni="2"),
            result(D1, "00"),
            result(A2, "02", soha_time="1345", tansho_odds="20"),
            result(B2, "01", soha_time="1340", tansho_odds="20"),
            result(A3, "04", soha_time="1500", tansho_odds="80"),
            result(UNKNOWN3, "01"),
            result(f"{RACE3}09", "05"),
        ],
        pedigrees=[
            pedigree("A", "S1", "父"),
            pedigree("B", "S1", "チチ"),
            pedigree("C", "S2", ""),
        ],
        forecast_odds=[
            {"race_uma_code": key, "yosou_tan_ninki": rank, "yosou_tan_odds": odds}
            for key, rank, odds in [
                (A1, "1", "2.0"),
                (A1, "1", "2.0"),
                (B1, "2", "2.0"),
                (D1, "4", "9"),
                (C1, "5", ""),
            ]
        ],
        live_odds=[
            {"race_uma_code": k, "happyo_tsukihi_jifun": time, "tansho_odds": odds}
            for k, time, odds in quotes
        ],
    )


EXPECTED = {
    "tip_mark_returns": [
        (2022, "◎", 1, 1, 1, 1, 1.2, 1.1),
        (2022, "△", 1, 1, 1, 1, 2.0, 1.3),
        (2022, "▲", 1, 1, 0, 1, 0.0, 1.5),
        (2023, "-", 2, 4, 2, 3, 0.75, 0.6),
    ],
    "workout_signal_returns": [
        ("hill_pace", "faster", 1, 1, 1, 1.2, 1.1),
        ("hill_pace", "even", 1, 1, 1, 2.0, 1.3),
        ("hill_pace", "-", 2, 0, 1, 0.0, 0.5),
        ("effort", "馬なり", 1, 1, 1, 1.2, 1.1),
        ("effort", "-", 3, 1, 2, 2 / 3, 2.3 / 3),
        ("course", "栗東坂", 2, 2, 2, 1.6, 1.2),
        ("course", "栗東CW", 2, 0, 1, 0.0, 0.5),
        ("rider", "助手", 3, 1, 2, 0.4, 0.7),
        ("rider", "騎手", 1, 1, 1, 2.0, 1.3),
        ("trend", "-", 4, 2, 3, 0.8, 0.85),
    ],
    "partner_outcome_returns": [
        ("併せ先着", "格上", 1, 0, 1, 0.0, 0.0),
        ("併せ遅れ", "-", 1, 0, 1, 0.0, 1.5),
        ("単走", "-", 5, 4, 4, 1.24, 0.96),
    ],
    "condition_change_returns": [
        ("same", "same", 9, 2, 1, 2, 1.5, 0.7),
        ("longer", "to_dirt", 0, 1, 0, 0, 0.0, 1.0),
    ],
    "draw_bias": [
        ("05", "芝", 1600, 1, 3, 2, 11 / 6, 12 / 11),
        ("05", "芝", 1600, 2, 2, 1, 7 / 6, 6 / 7),
        ("05", "ダ", 1800, 1, 1, 0, 0.5, 0.0),
    ],
    "sire_aptitude": [
        ("S1", "芝", "マイル", "チチ", 2, 4, 3, 4, 1.25),
        ("S1", "ダ", "中距離", "チチ", 1, 1, 0, 0, 0.0),
        ("S2", "芝", "マイル", None, 1, 1, 0, 1, 1.0),
    ],
    "jockey_leaderboard": [
        (2022, "JA", None, 1, 1, 1, 0, 0, 0),
        (2022, "JB", None, 1, 1, 1, 0, 0, 1),
        (2022, "JC", None, 3, 1, 0, 0, 1, 0),
        (2023, "JB", None, 1, 1, 1, 0, 0, 0),
        (2023, "JA", None, 2, 2, 0, 1, 0, 0),
    ],
    "odds_calibration": [
        ("forecast", 1, 2, 2, 2.0, 2.0, 0.5, 1.0),
        ("final", 1, 3, 2, 2.0, 2.0, 0.5, 2 / 3),
        ("final", 6, 2, 1, 4.0, 4.0, 0.25, 0.5),
        ("final", 9, 1, 0, 8.0, 8.0, 1.0, 0.0),
    ],
    "running_style_by_pace": [
        ("05", "芝", "H", "lead", 1, 1, 1, 0, 34.0),
        ("05", "芝", "H", "middle", 1, 0, 1, -1, None),
        ("05", "芝", "H", "back", 1, 1, 1, 2, 35.0),
    ],
    "scorecard_backfill": [
        (2023, "T1", "助手", "芝", 1, 1, 1, 120, 1, 0, 0),
        (2023, "T1", "山田", "芝", 1, 1, 1, 200, 0, 0, 0),
    ],
    "trainer_rider_form": [
        *((key, 0, 0, 0, 0, 0, 0) for key in (A1, B1)),
        *((key, 0, 0, 0, None, None, None) for key in (C1, D1)),
        (A2, 2, 2, 2, 1, 1, 1),
        (B2, 1, 0, 1, None, None, None),
        (A3, 1, 0, 1, 1, 0, 1),
    ],
    "horse_form_to_date": [
        *((key, 0, 0, 0, "", 0, None) for key in (A1, B1, C1, D1)),
        *((key, 1, 1, 1, "1", 0, 365) for key in (A2, B2)),
        (A3, 2, 1, 2, "2-1", 1, 1),
    ],
    "horse_stable_history": [
        ("A", 1, "T1", DAY1, None, 3, 1),
        ("B", 1, "T1", DAY1, DAY2, 1, 1),
        ("B", 2, "T2", DAY2, None, 1, 1),
        *((horse, 1, "T2", DAY1, None, 1, 0) for horse in "CD"),
    ],
    "distinct_workout_log": [
        ("A", dt.date(2022, 1, 5), "栗東", "坂", 1, True, A1, "助手", 12.0, None),
        ("A", dt.date(2022, 12, 11), "栗東", "CW", 2, True, A2, "助手", 11.9, 340),
        ("B", dt.date(2022, 1, 5), "栗東", "坂", 1, True, B1, "山田", 12.5, None),
    ],
    "workout_load_before_race": [
        (A1, 1, 1, 0, 52.0, None, 3),
        (B1, 1, 1, 0, 54.0, None, 3),
        (A2, 1, 0, 1, None, 11.8, 28),
        *((key, 0, 0, 0, None, None, None) for key in (C1, D1, B2, A3)),
    ],
    "workout_day_percentile": [
        (A1, 12.0, 2, 1, 100.0, 12.25),
        (B1, 12.5, 2, 2, 50.0, 12.25),
        (A2, 11.8, 2, 1, 100.0, 11.85),
        (A3, 11.9, 2, 2, 50.0, 11.85),
    ],
    "speed_figures": [
        *((key, 945, 945.0, 5, 100.0, None) for key in (A1, B1)),
        (C1, 950, 945.0, 5, 94500 / 950, None),
        (A2, 945, 945.0, 5, 100.0, 100.0),
        (B2, 940, 945.0, 5, 94500 / 940, 100.0),
        (A3, 1100, 1100.0, 1, 100.0, 100.0),
    ],
    "course_record_progression": [
        ("05", "芝", 1600, DAY1, A1, 945, None, 365),
        ("05", "芝", 1600, DAY2, B2, 940, 5, None),
        ("05", "ダ", 1800, DAY3, A3, 1100, None, None),
    ],
    "head_to_head": [("A", "B", 2, 0, 1, 1, RACE1, RACE2)],
    "race_strength_next_out": [
        (RACE1, 3, 2, 1, 2, 0, 1.5),
        (RACE2, 2, 1, 0, 0, 0, 4.0),
        (RACE3, 1, 0, 0, 0, 0, None),
    ],
    "market_at_cutoff": [
        (A1, CUTOFF, 2.0, 1, 0.75, 2 / 3),
        (B1, EARLY, 4.0, 2, 0.75, 1 / 3),
    ],
    "odds_drift": [
        (A1, 3, 4.0, 5.0, 2.0, 5.0, 1, 1, 0.5, 0.5),
        (B1, 1, 4.0, 4.0, 4.0, 4.0, 0, 0, None, 1.0),
    ],
    "partner_groups": [
        ("馬A", "馬A", 3, 1),
        ("馬B", "馬A", 3, 2),
        ("馬C", "馬A", 3, 1),
        ("馬D", "馬D", 1, 0),
    ],
    "feed_coverage_by_day": [
        ("20220108", 1, 1, 0, 4, 4, 4, 3, 0, 4, 2, 0),
        ("20230108", 1, 1, 1, 2, 2, 2, 2, 0, 0, 0, 0),
        ("20230109", 1, 1, 1, 2, 2, 2, 1, 0, 0, 0, 1),
    ],
    "payout_reconciliation": [
        (RACE2, "win", 2, "odds_mismatch", 300),
        (RACE3, "win", 7, "no_result", 100),
        (RACE3, "place", 1, "wrong_finish", 100),
        *((RACE3, bet_type, 2, "unpaid", None) for bet_type in ("win", "place")),
    ],
}


def assert_rows(df, expected) -> None:
    def to_multiset(rows):
        return Counter(
            tuple(
                round(value, 9) if isinstance(value, float) else value for value in row
            )
            for row in rows
        )

    assert to_multiset(row.values() for row in df.toArrow().to_pylist()) == to_multiset(
        expected
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_job_output_matches_expected_rows(spark, season, name):
    assert_rows(JOBS[name](spark, season), EXPECTED[name])


def test_subtotals_distinguish_null_trainer_from_grand_total(spark, season):
    expected = [
        (3, "T1", None, None, 2, 4, 2, 3, 0.8, 0.85),
        (3, "T2", None, None, 2, 2, 1, 2, 1.5, 1.45),
        (3, None, None, None, 0, 1, 1, 1, 0.0, 0.0),
        (7, None, None, None, 3, 7, 4, 6, 6.2 / 7, 0.9),
    ]
    assert_rows(
        JOBS["scorecard_subtotals"](spark, season).filter("rolled_up IN (3, 7)"),
        expected,
    )


@pytest.mark.parametrize("broadcast", [True, False])
def test_ratings_after_first_iteration(spark, season, monkeypatch, broadcast):
    if not broadcast:
        monkeypatch.setattr(
            "paddock.models.ratings.broadcast_if_small",
            lambda table, count: table.hint("merge"),
        )
    expected_strengths = [("A", 3, 1.5, 1.0), ("B", 3, 2.5, 1.4), ("C", 2, 0.0, 0.5)]
    assert_rows(
        JOBS["horse_strength_ratings"](spark, season, passes=1), expected_strengths
    )
    expected_variants = [
        (DAY1, "05", "芝", 3, 2840 / 2835),
        (DAY2, "05", "芝", 2, 1885 / 1890),
        (DAY3, "05", "ダ", 1, 1.0),
    ]
    assert_rows(
        JOBS["track_variants"](spark, season, passes=1),
        [(*row, row[-1]) for row in expected_variants],
    )


def test_horse_form_handles_thousands_of_entries_per_horse(spark, feeds_in):
    keys = [
        runner_key(day=f"{dt.date(2010, 1, 1) + dt.timedelta(offset):%Y%m%d}")
        for offset in range(4000)
    ]
    source = feeds_in(
        race_entries=[entry(key, ketto_toroku_bango="A") for key in keys],
        runner_results=[
            result(key, str(index % 7 + 1)) for index, key in enumerate(keys[::10])
        ],
    )
    latest_form_df = JOBS["horse_form_to_date"](spark, source).filter(
        f"race_code_uma = '{keys[-1]}'"
    )
    assert_rows(latest_form_df, [(keys[-1], 400, 58, 172, "1-7-6-5-4", 0, 9)])


def test_sire_damsire_cross_requires_ten_starts_and_two_horses(spark, feeds_in):
    starts = "AAAAABBBBB" + "CCCCCDDDD" + "EEEEEEEEEE" + "FFFFFGGGGG"
    source = feeds_in(
        race_entries=[
            entry(runner_key(n), ketto_toroku_bango=horse)
            for n, horse in enumerate(starts)
        ],
        runner_results=[
            result(runner_key(n), "03" if horse in "ACEF" else "04")
            for n, horse in enumerate(starts)
        ],
        pedigrees=[
            pedigree(horse, "S", damsire=damsire)
            for horse, damsire in zip("ABCDEFG", "4422311")
        ],
    )
    expected = [("S", 1, "1", 2, 10, 5, 0.5), ("S", 2, "4", 2, 10, 5, 0.5)]
    assert_rows(JOBS["sire_damsire_crosses"](spark, source), expected)


def test_shared_name_is_ambiguous_only_after_second_horse_appears(spark, feeds_in):
    horse_by_runner = {A1: "B", B1: None, A2: "A", A3: "B"}
    entries = [
        entry(key, ketto_toroku_bango=horse, bamei="同名", chokyo_awase="同名に同入")
        for key, horse in horse_by_runner.items()
    ]
    assert_rows(
        JOBS["shared_horse_names"](spark, feeds_in(race_entries=entries)),
        [("同名", 2, "A,B", 3, "20230108", 1)],
    )


def test_unwatched_feed_staleness_is_measured_until_next_rebuild(spark, feeds_in):
    rebuild_time = at("2024-02-01T00:00+09:00")
    load_times = [
        rebuild_time + dt.timedelta(seconds=seconds) for seconds in (-90.9, 0, 1)
    ]
    comment_loads = [
        make_load_event(event_id, time, "runner_comments")
        for event_id, time in enumerate(load_times)
    ]
    expected = [
        ("runner_comments", "2024-01", 1, 0, 90, 90.0),
        ("runner_comments", "2024-02", 2, 1, 0, 0.0),
    ]
    source = feeds_in(
        job_log=[make_load_event(9, rebuild_time), *comment_loads, *comment_loads]
    )
    assert_rows(JOBS["unwatched_feed_staleness"](spark, source), expected)


def test_change_detection_distinguishes_corrections_from_resends(spark, feeds_in):
    versions = [
        entry(A1, bamei="old"),
        entry(A1, modified=EARLY),
        entry(B1, barei="", rating="3"),
        entry(C1),
    ]
    source = feeds_in(
        race_entries=[entry(A1), entry(B1, wakuban="3")],
        entry_updates=[
            update(update_id, ISSUED_AT, row) for update_id, row in enumerate(versions)
        ]
        * 2,
    )
    expected = [
        (A1, "unchanged", "", 2),
        (B1, "changed", "barei,rating,wakuban", 1),
        (C1, "new", "", 1),
    ]
    assert_rows(JOBS["detect_changed_entries"](spark, source), expected)


def test_betting_angles_match_brute_force_frequent_itemsets(spark, messy_dir):
    feature_cols = """keibajo_name track_code1_dirtsiba_label kyori_kubun waku_kubun bataiju_kubun zensou_kankaku ensei_flag
        chokyo_kijosha_kubun chokyo_course_kubun chokyo_lap_group chokyo_awase_kubun shirushi_shirushi_label""".split()
    win_payouts = dict(
        JOBS["runner_payouts"](spark, messy_dir)
        .select("race_code_uma", "matched_win")
        .collect()
    )
    finishers_df = JOBS["finisher_view"](spark, messy_dir).filter(
        "year(hasso_date) >= 2021"
    )
    runs_by_itemset = {}
    for row in finishers_df.select(
        "race_code_uma", "kakutei_chakujun_num", *feature_cols
    ).collect():
        items = sorted(
            f"{name}={row[name]}" for name in feature_cols if row[name] is not None
        )
        for itemset in (
            itemset
            for size in range(len(items))
            for itemset in combinations(items, size + 1)
        ):
            runs_by_itemset.setdefault(itemset, ([], []))[row[0] >= "2024"].append(
                (row[1] == 1, win_payouts[row[0]])
            )

    def summarize_runs(runs):
        stake = 100 * len(runs)
        return (
            len(runs),
            sum(won for won, _ in runs),
            sum(payout for _, payout in runs) / stake if stake else None,
        )

    frequent_itemsets = {
        itemset: splits
        for itemset, splits in runs_by_itemset.items()
        if len(splits[0]) >= 30
    }
    expected = [
        ("&".join(items), len(items), *summarize_runs(train), *summarize_runs(holdout))
        for items, (train, holdout) in frequent_itemsets.items()
    ]
    assert max(map(len, frequent_itemsets)) >= 3
    assert_rows(JOBS["mine_betting_angles"](spark, messy_dir), expected)
