"""Tests for the command-line interface."""

from datetime import date

import pytest

from marketloom import cli
from marketloom.jobs import JOBS
from tests.support.tables import stored, read_json_documents


@pytest.fixture
def run(spark, awkward_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda _: spark)
    return lambda *args: cli.main(
        [*args, "--input", awkward_dir, "--output", str(tmp_path)]
    )


def test_list_and_describe_cover_all_jobs(capsys):
    cli.main(["list"])
    assert [
        line.split(":")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(JOBS)
    for job in JOBS:
        cli.main(["describe", job])
    assert '--set as_of="2024-12-31"' in capsys.readouterr().out


@pytest.mark.parametrize("symbols", ['["flat"]', "flat,0E71"])
def test_run_applies_parameters_and_writes_output(spark, run, tmp_path, symbols):
    run(
        "run",
        "price_history_daily",
        "--set",
        f"symbols={symbols}",
        "--set",
        "period=0d",
        "--set",
        "as_of=2024-11-29",
    )
    assert [
        row[:2] for row in stored(spark, tmp_path, "price_history_daily").collect()
    ] == [("FLAT", date(2024, 11, 29))]


def test_answer_runs_only_selected_tool(spark, run, tmp_path, capsys):
    run("answer", "--tools", "summary")
    assert "blocked" in capsys.readouterr().out
    assert [folder.name for folder in tmp_path.iterdir()] == ["summary"]
    assert read_json_documents(spark, tmp_path, "summary")


def test_refresh_loads_only_selected_source(run, tmp_path, capsys):
    run("refresh", "--sources", "price_bars")
    assert "delivered_count" in capsys.readouterr().out
    output_tables = {folder.name for folder in tmp_path.iterdir()}
    assert output_tables == {
        "daily_bars",
        "price_bars_quarantine",
        "price_bars_records",
        "price_bars_files",
    }


def test_error_names_missing_input_table(run, tmp_path, capsys):
    with pytest.raises(SystemExit, match="2"):
        cli.main(
            [
                "run",
                "magic_formula",
                "--input",
                str(tmp_path),
                "--output",
                str(tmp_path),
            ]
        )
    assert "companies.parquet" in capsys.readouterr().err
