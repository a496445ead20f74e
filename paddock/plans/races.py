"""Build the race master table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from paddock.features.races import condition_columns, course_shape_columns, races
from paddock.features.runs import post_time
from paddock.functions.keys import converted_race_keys
from paddock.functions.labels import Columns
from paddock.functions.parsing import integer
from paddock.plans.marts import RACES, Build
from paddock.quality.rules import MALFORMED_POST_TIME, report_violations
from paddock.sources.feeds import Source
from paddock.sources.tables import conform_to_schema

OVERVIEW_COLUMNS = """
    race_code race_code_jvd hasso_date race_name kyori kyori_kubun keibajo_name toroku_tosu_num
    torikeshi_tosu_num chuo_chiho_kubun_label grade_code_label jpn_flag_label
    bettei_barei_handicap_summary_code_label kyoso_joken_age_limit_label kyoso_joken_kubun_label
    heichi_shogai_kubun_label course_kubun_label track_code1_dirtsiba_label track_code2_lrs_label
    track_code3_inout_label tenko_code_label babajotai_code_label pace_yosou_label pace_kekka_label
    juryo_handicap_flag
""".split()


def meeting_columns() -> Columns:
    """Return the meeting number, meeting day and race number columns for a race card or entry."""
    return {
        "kaiji": col("kaisai_kaiji"),
        "nichiji": col("kaisai_nichiji"),
        "race_bango": col("race_num"),
        "race_bango_num": integer("race_num"),
    }


def build_race_rows(build: Build) -> DataFrame:
    """Return one row per race card, with or without a race result, conformed to the `race` table schema."""
    columns = {
        "hasso_date": post_time(),
        **converted_race_keys(),
        **meeting_columns(),
        **condition_columns(),
        **course_shape_columns(),
        **build.stamps(),
    }
    return conform_to_schema(
        races(build.feeds).withColumns(columns), RACES.layout, RACES.name
    )


def write_races(build: Build) -> None:
    races_df = build_race_rows(build)
    report_violations(build.feeds, MALFORMED_POST_TIME, build.target_dir)
    build.table(RACES).replace(races_df)


def build_race_mart(
    spark: SparkSession, source: Source, target_dir: str | None = None
) -> DataFrame:
    """Rebuild the `race` table and read back its key, name and label columns.

    A malformed post time does not fail the build: the race card is reported and written with a null post time.
    """
    build = Build.of(spark, source, target_dir)
    write_races(build)
    return build.table(RACES).read().select(*OVERVIEW_COLUMNS)
