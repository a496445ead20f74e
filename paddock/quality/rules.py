"""Row-level validation rules for the feeds, and the violation reports written during builds."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, isnotnull, isnull

from paddock.features.runs import post_time
from paddock.functions import codes
from paddock.functions.keys import HORSE_KEY, VENUE_KEY
from paddock.functions.parsing import date, decimal, integer
from paddock.sources.feeds import Feeds
from paddock.sources.tables import Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RowRule:
    feed: str
    name: str
    is_broken: Callable[[], Column]


def _is_unparseable(column: str, parsed: Column) -> Column:
    return isnotnull(column) & isnull(parsed)


def _is_malformed_forecast() -> Column:
    rank_column = "yosou_tan_ninki"
    odds_column = "yosou_tan_odds"
    return _is_unparseable(rank_column, integer(rank_column)) | _is_unparseable(
        odds_column, decimal(odds_column)
    )


UNLISTED_VENUE = RowRule(
    "race_cards", "unlisted_venue", lambda: ~col(VENUE_KEY).isin(*codes.VENUES)
)
MALFORMED_RACE_DAY = RowRule(
    "race_cards", "malformed_race_day", lambda: isnull(date("kaisai_nengappi"))
)
MISSING_POST_TIME = RowRule(
    "race_cards", "missing_post_time", lambda: isnull("hasso_jikoku")
)
MALFORMED_POST_TIME = RowRule(
    "race_cards",
    "malformed_post_time",
    lambda: _is_unparseable("hasso_jikoku", post_time()),
)
NO_HORSE = RowRule("race_entries", "no_horse", lambda: isnull(HORSE_KEY))
MALFORMED_FORECAST = RowRule(
    "forecast_odds", "malformed_number", _is_malformed_forecast
)


def report_table(feeds: Feeds, rule: RowRule, target_dir: str) -> Table:
    return Table(feeds.spark, f"{target_dir}/reports/{rule.feed}_{rule.name}")


def report_violations(feeds: Feeds, rule: RowRule, target_dir: str) -> int:
    """Write the rows that violate the rule to its report table, warn if there are any, and return their count."""
    table = report_table(feeds, rule, target_dir)
    table.replace(feeds[rule.feed].filter(rule.is_broken()).hint("rebalance"))
    violation_count = table.read().count()
    if violation_count:
        log.warning(
            "%d row(s) of %s break the rule %s; see %s",
            violation_count,
            rule.feed,
            rule.name,
            table.path,
        )
    return violation_count
