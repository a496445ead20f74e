"""Reconcile race payouts against runner results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    expr,
    forall,
    inline,
    isnull,
    lit,
    size,
    struct,
    try_multiply,
)

from paddock.features.payouts import BET_TYPES, STAKE, WIN, BetType
from paddock.features.runs import results
from paddock.functions.keys import (
    RACE_KEY,
    RACE_KEY_LENGTH,
    RUNNER_KEY,
    extract_race_key,
)
from paddock.functions.labels import first_match
from paddock.functions.parsing import integer
from paddock.sources.feeds import Feeds, Source


def _payout_check_candidates(bet: BetType) -> Column:
    """Build a struct of a bet's payout slots and the runners to check: those listed in a slot, plus the winners."""
    slot_numbers = col(f"{bet.name}_numbers")
    listed_numbers = array_distinct(F.filter(slot_numbers, lambda number: number >= 1))
    winner_numbers = F.filter("runners", lambda runner: runner["finish"] == 1)["number"]
    return struct(
        lit(bet.name).alias("bet"),
        lit(bet.paying_places).alias("paying_places"),
        slot_numbers.alias("numbers"),
        col(f"{bet.name}_amounts").alias("amounts"),
        size(listed_numbers).alias("used_slots"),
        array_union(listed_numbers, winner_numbers).alias("to_check"),
    )


def payout_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Return payout slots that conflict with the runners' finishes or odds, and winners with no payout.

    A slot is reported if its runner has no result (`no_result`) or finished outside the paying places
    (`wrong_finish`), if its amount is missing or unparseable (`bad_amount`), or if it is the race's only
    win slot and does not match the final odds (`odds_mismatch`). Each race's runners are collected into
    one small array, so the job needs only one join.
    """
    feeds = Feeds(spark, source)
    runner_struct = struct(
        integer(f"substr({RUNNER_KEY}, {RACE_KEY_LENGTH + 1})").alias("number"),
        "finish",
        try_multiply(integer("tansho_odds"), lit(STAKE // 10)).alias("due"),
    )
    race_runners_df = (
        results(feeds)
        .groupBy(extract_race_key().alias(RACE_KEY))
        .agg(collect_list(runner_struct).alias("runners"))
    )
    slot_columns = {
        name: column for bet in BET_TYPES for name, column in bet.race_columns().items()
    }
    candidates_df = (
        feeds["race_results"]
        .withColumns(slot_columns)
        .join(race_runners_df, RACE_KEY, "left")
        .withColumn("runners", coalesce("runners", array()))
        .select(
            RACE_KEY,
            "runners",
            inline(array(*map(_payout_check_candidates, BET_TYPES))),
        )
        .withColumn("umaban", explode("to_check"))
        .withColumn(
            "slot",
            expr("if(umaban >= 1, CAST(array_position(numbers, umaban) AS INT), 0)"),
        )
        .withColumn("amount", expr("get(amounts, slot - 1)"))
        .withColumn(
            "named",
            F.filter("runners", lambda runner: runner["number"] == col("umaban")),
        )
    )

    def is_in_paying_place(runner: Column) -> Column:
        return runner["finish"].between(1, col("paying_places")).eqNullSafe(True)

    is_only_win_slot = (col("bet") == WIN.name) & (col("used_slots") == 1)
    problem = first_match(
        [
            (col("slot") == 0, "unpaid"),
            (size("named") == 0, "no_result"),
            (~forall("named", is_in_paying_place), "wrong_finish"),
            (isnull("amount"), "bad_amount"),
            (
                is_only_win_slot
                & exists("named", lambda runner: runner["due"] != col("amount")),
                "odds_mismatch",
            ),
        ]
    )
    return candidates_df.select(
        RACE_KEY, "bet", "umaban", problem.alias("problem"), "amount"
    ).filter("problem IS NOT NULL")
