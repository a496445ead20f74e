"""Tests for the command-line interface."""

import pytest

from paddock.cli import main
from paddock.jobs import discover_jobs
from tests.made_up import at, card, make_load_event, race_key

pytestmark = pytest.mark.usefixtures("spark")


def test_jobs_command_lists_every_job_with_description(capsys):
    assert main(["jobs"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.partition(":")[0] for line in lines] == list(discover_jobs())
    assert all(line.endswith(".") for line in lines)


def test_watch_sql_and_export_commands_on_minimal_feeds(feeds_in, tmp_path, capsys):
    source = feeds_in(
        race_cards=[card(race_key())],
        job_log=[make_load_event(1, at("2024-01-07T00:00"))],
    )
    target_args = ["--target", str(tmp_path / "marts")]
    export_args = ["--export-dir", str(tmp_path / "out")]
    assert (
        main(
            [
                "watch",
                "--source",
                source,
                *target_args,
                *export_args,
                "--tables",
                "schedule",
            ]
        )
        == 0
    )
    assert main(["sql", "SELECT keibajo_name FROM race", *target_args]) == 0
    assert (
        main(
            [
                "export",
                *target_args,
                *export_args,
                "--tables",
                "schedule",
                "race",
                "race_uma_details",
            ]
        )
        == 0
    )
    stdout = capsys.readouterr().out
    assert (
        "中山" in stdout
        and "schedule: 0 row(s)" in stdout
        and "race: 1 row(s) in 1 file(s)" in stdout
    )
    exported_files = sorted(path.name for path in (tmp_path / "out").rglob("*.csv"))
    assert exported_files == [
        "race_20240107_20240107.csv",
        "schedule_20240107_20240107.csv",
    ]


def test_run_command_writes_job_output(spark, feeds_in, tmp_path):
    source = feeds_in(race_cards=[card(race_key())])
    output = str(tmp_path / "flags")
    assert (
        main(["run", "course_shape_flags", "--source", source, "--output", output]) == 0
    )
    assert spark.read.parquet(output).first().keibajo_straight_short_flag == "はい"


def test_failures_return_exit_code_1(spark, feeds_in, tmp_path):
    source = feeds_in()
    missing_dir = str(tmp_path / "nothing")
    assert main(["export", "--target", missing_dir, "--export-dir", missing_dir]) == 1
    assert main(["run", "draw_bias", "--source", source, "--target", missing_dir]) == 1
    spark.range(1).write.mode("overwrite").parquet(f"{source}/pedigrees.parquet")
    assert main(["rebuild", "--source", source, "--target", missing_dir]) == 1
