"""Race and runner keys.

A race key concatenates the fixed-width fields date (8), venue (2), meeting (2), day of meeting (2) and race
number (2). A runner key appends the runner number (2). Jobs rely on two properties of this format. First,
keys sort by race date. Second, runner keys are unique, so grouping by a key prefix gives bounded groups at
any data volume: a race has at most 100 runners, so a window partitioned by race is always small.
"""

from pyspark.sql import Column
from pyspark.sql.functions import concat, expr

from paddock.functions import codes
from paddock.functions.labels import Columns, decode
from paddock.functions.parsing import date

RACE_KEY = "race_code"
RUNNER_KEY = "race_code_uma"
ODDS_RUNNER_KEY = "race_uma_code"
HORSE_KEY = "ketto_toroku_bango"
TRAINER_KEY = "chokyoshi_code"
VENUE_KEY = "keibajo_code"

DAY_KEY_LENGTH = 8
MEETING_KEY_LENGTH = 12
RACE_KEY_LENGTH = 16


def key_prefix(length: int, key: str = RUNNER_KEY) -> Column:
    return expr(f"substr({key}, 1, {length})")


def extract_race_key(key: str = RUNNER_KEY) -> Column:
    return key_prefix(RACE_KEY_LENGTH, key)


def race_day_of(key: str = RUNNER_KEY) -> Column:
    """Extract the date from a race or runner key, or return null if the date is invalid."""
    return date(f"substr({key}, 1, {DAY_KEY_LENGTH})")


def converted_race_keys() -> Columns:
    """Return the venue code and race key in the export code system. Both are null for an unknown venue."""
    venue_code = decode(VENUE_KEY, codes.CONVERTED_VENUE)
    return {
        "keibajo_code_jvd": venue_code,
        "race_code_jvd": concat(
            "kaisai_nengappi", venue_code, "kaisai_kaiji", "kaisai_nichiji", "race_num"
        ),
    }


def converted_runner_keys() -> Columns:
    race_keys = converted_race_keys()
    return {
        **race_keys,
        "race_code_uma_jvd": concat(race_keys["race_code_jvd"], "umaban"),
    }
