"""Win and place payouts, in yen per 100 staked, attributed to runners in two ways.

A race result stores payouts in slots of runner number and amount. The *matched* payout comes from the slot
with the runner's number. The *listed* payout, which the tables use unless built with `corrected`, assigns
the amount in the race's last populated slot to every runner in a paying position, regardless of runner number.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    expr,
    get,
    isnotnull,
    when,
    zeroifnull,
)

from paddock.features.runs import entries, with_race_result, with_result
from paddock.functions.keys import RUNNER_KEY
from paddock.functions.labels import Columns, any_of, first_match
from paddock.functions.parsing import integer
from paddock.functions.slots import SlotColumns
from paddock.sources.feeds import Feeds, Source
from paddock.sources.schemas import PLACE_SLOTS, WIN_SLOTS

STAKE = 100


@dataclass(frozen=True)
class BetType:
    name: str
    slots: SlotColumns
    paying_places: int

    def race_columns(self) -> Columns:
        """Return the payout slots as arrays, a flag for whether any is populated, and the last populated slot's amount."""
        number_columns = self.slots.across("umaban")
        amount_columns = self.slots.across("haraimodoshikin")
        slot_cases = [
            (isnotnull(number), expr(amount))
            for number, amount in zip(number_columns, amount_columns)
        ]
        return {
            f"{self.name}_numbers": array(*map(integer, number_columns)),
            f"{self.name}_amounts": array(*map(integer, amount_columns)),
            f"{self.name}_is_filled": any_of(
                is_populated for is_populated, _ in slot_cases
            ),
            f"{self.name}_last_amount": first_match(reversed(slot_cases)),
        }

    def matched(self) -> Column:
        slot_position = array_position(f"{self.name}_numbers", integer("umaban"))
        return zeroifnull(get(f"{self.name}_amounts", slot_position.cast("int") - 1))

    def listed(self) -> Column:
        paying_positions = [f"{place:02}" for place in range(1, self.paying_places + 1)]
        has_payout = col("kakutei_chakujun").isin(paying_positions) & col(
            f"{self.name}_is_filled"
        )
        return when(has_payout, col(f"{self.name}_last_amount")).otherwise("0")

    @property
    def column(self) -> str:
        """Name of the string payout column in the output tables."""
        return f"{self.slots.stem}_haraimodoshi"


WIN = BetType("win", WIN_SLOTS, paying_places=1)
PLACE = BetType("place", PLACE_SLOTS, paying_places=3)
BET_TYPES = (WIN, PLACE)


def with_matched_payouts(runners: DataFrame, feeds: Feeds) -> DataFrame:
    """Add the race result, `matched_win` and `matched_place`. Payouts default to 0 when no slot matches the runner."""
    runners = with_race_result(
        runners, feeds, WIN.race_columns() | PLACE.race_columns()
    )
    return runners.withColumns(
        {f"matched_{bet.name}": bet.matched() for bet in BET_TYPES}
    )


def with_table_payouts(
    runners: DataFrame, feeds: Feeds, corrected: bool = False
) -> DataFrame:
    """Apply `with_matched_payouts` and add the output tables' payout columns. Requires runners joined to their results."""
    string_columns = {
        bet.column: (
            col(f"matched_{bet.name}").cast("string") if corrected else bet.listed()
        )
        for bet in BET_TYPES
    }
    numeric_columns = {f"{bet.column}_num": integer(bet.column) for bet in BET_TYPES}
    return (
        with_matched_payouts(runners, feeds)
        .withColumns(string_columns)
        .withColumns(numeric_columns)
    )


def runner_payouts(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each entry's listed and matched payouts and flag mismatches."""
    feeds = Feeds(spark, source)
    runners = (
        entries(feeds)
        .transform(with_result, feeds)
        .transform(with_table_payouts, feeds)
    )
    match_condition = " AND ".join(
        f"{bet.column}_num <=> matched_{bet.name}" for bet in BET_TYPES
    )
    return runners.selectExpr(
        RUNNER_KEY,
        *(f"{bet.column}_num" for bet in BET_TYPES),
        *(f"matched_{bet.name}" for bet in BET_TYPES),
        f"NOT ({match_condition}) AS differs",
    )
