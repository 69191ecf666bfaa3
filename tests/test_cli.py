"""End-to-end CLI tests, from input files to a submission."""

import pandas as pd
import pytest

from demandgrid import cli
from tests.support import CSV_HEADER, csv_line, get_data_dir, make_dataframe, reading


@pytest.fixture
def run(spark, capsys):
    def run_command(*args, status=0):
        assert cli.main([str(arg) for arg in args]) == status
        return "".join(capsys.readouterr())

    return run_command


def test_scoring_needs_only_the_saved_model_package(run, tmp_path, monkeypatch):
    linear_grid = cli.grids.Grid(
        cli.grids.expand_grid("linear"), folds=2, fast_mode=True
    )
    monkeypatch.setitem(cli.grids.GRIDS, "linear", linear_grid)
    csv_path = tmp_path / "train.csv"
    model_dir = tmp_path / "model"
    output_dir = tmp_path / "out"
    csv_path.write_text("\n".join([CSV_HEADER, *map(csv_line, range(40))]))
    assert "intercept" in run(
        "train", "--input", csv_path, "--output", model_dir, "--grid", "linear"
    )

    score_args = (
        "score",
        "--package",
        model_dir / "package",
        "--output",
        output_dir,
        "--input",
    )
    run(*score_args, csv_path, "--per-file")
    submission = pd.concat(
        map(pd.read_csv, sorted(output_dir.glob("submission/file_id=train.csv/*.csv")))
    )
    assert list(submission.Index) == list(range(40))
    assert list(submission.demand) == pytest.approx([0.25] * 40)

    table_path = f"{get_data_dir('sf0.001')}/scoring_rows.parquet"
    run(*score_args, table_path)
    submission = pd.concat(map(pd.read_csv, output_dir.glob("submission/*.csv")))
    assert sorted(submission.Index) == sorted(pd.read_parquet(table_path).row_id)
    assert "linear|" in run(
        "ask", "--package", model_dir / "package", "--geohash", "u33dc0"
    )


def test_ask_falls_back_to_rule_without_model_package(run):
    output = run("ask", "--road-type", "Highway", "--lanes", 3, "--time-of-day", "8:0")
    assert "0.205|high|" in output


def test_missing_inputs_exit_with_clear_error(run, tmp_path):
    path_args = ("--input", tmp_path / "none.csv", "--output", tmp_path)
    assert "Input not found" in run("train", *path_args, status=1)
    assert "CSV input not found" in run("ingest", "labelled", *path_args, status=1)
    assert "package not found" in run(
        "score", *path_args, "--package", tmp_path, status=1
    )


def test_train_rejects_unlabelled_table(run, tmp_path):
    table_path = f"{get_data_dir('sf0.001')}/scoring_rows.parquet"
    assert "lacks obs_id, demand" in run(
        "train", "--input", table_path, "--output", tmp_path, status=1
    )


def test_runs_job_by_name(run, tmp_path):
    run(
        "run",
        "temperature_trend",
        "--data",
        get_data_dir("sf0.001"),
        "--output",
        tmp_path,
    )
    assert len(pd.read_parquet(tmp_path / "temperature_trend")) == 1


def test_streaming_job_processes_existing_landing_files(run, spark, tmp_path):
    make_dataframe(spark, [reading(1, 0.5)]).write.parquet(f"{tmp_path}/landing")
    output = run(
        "stream",
        "latest",
        "--input",
        tmp_path / "landing",
        "--output",
        tmp_path / "job",
    )
    assert "u33dc0" in output and "high" in output
