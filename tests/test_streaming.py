"""Streaming jobs give the result of the whole table, wherever they are stopped."""

import itertools
import threading
import time

import pytest
from pyspark.errors import StreamingQueryException

from demandgrid.models.package import ModelPackage
from demandgrid.plans import forecasting, forecasting_sql, live, live_sql
from demandgrid.schema import TABLE_SCHEMAS
from demandgrid.sources.commits import Commits
from demandgrid.sources.tables import read_table
from demandgrid.streaming import errors, feeds, readings, requests
from demandgrid.streaming.deliveries import DeliveryLoader
from tests.support import (
    CSV_HEADER,
    assert_same_rows,
    csv_line,
    make_dataframe,
    open_database,
    reading,
    run_cases_concurrently,
    get_selected_cases,
)


@pytest.fixture(scope="module")
def stop_and_resume(spark, awkward_folder, tmp_path_factory):
    """Runs a job that dies once its second batch is in ``table`` but not yet in the checkpoint."""
    add, commits_so_far = Commits.add, {}

    def add_then_stop(self, *arguments):
        folder = add(self, *arguments)
        if self.path in commits_so_far and next(commits_so_far[self.path]) == 2:
            raise OSError("power cut")
        return folder

    def run(job, table):
        folder = root / f"{job.__name__}-{table}"
        commits_so_far[str(folder / table)] = itertools.count(1)
        with pytest.raises(StreamingQueryException, match="power cut"):
            job(spark, awkward_folder, folder)
        result = job(spark, awkward_folder, folder)
        assert len(list(folder.glob("checkpoint/commits/[0-9]"))) >= 3
        return result

    root = tmp_path_factory.mktemp("stopped")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Commits, "add", add_then_stop)
        yield run


@pytest.fixture(scope="module")
def resumed(request, stop_and_resume):
    cases = get_selected_cases(
        request, test_a_stopped_job_resumes_exactly, "job", "table"
    )
    return run_cases_concurrently(stop_and_resume, cases)


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (live.stream_csv_ingest, "observations"),
        (live.stream_csv_ingest, "file_accounts"),
        (live.stream_observation_store, "history"),
        (live.stream_hourly_demand, "hourly_demand"),
        (live.stream_target_encoding, "location_totals"),
        (live.stream_latest_cell_demand, "latest_cell_demand"),
        (live.stream_request_windows, "counted_requests"),
        (live.stream_request_windows, "request_windows"),
        (live.stream_forecast_error, "true_demand"),
        (live.stream_forecast_error, "error_sums"),
    ],
)
def test_a_stopped_job_resumes_exactly(resumed, awkward_folder, job, table):
    expected = open_database(awkward_folder).sql(
        getattr(live_sql, job.__name__.upper())
    )
    assert_same_rows(resumed[job, table].result(), expected.to_arrow_table())


def test_without_a_package_each_request_gets_the_rule_once(
    stop_and_resume, awkward_folder
):
    def without_package(spark, data_dir, folder):
        return live.stream_scenario_forecast(
            spark, data_dir, folder, folder / "no package"
        )

    answers = stop_and_resume(without_package, "answers").drop("requested_at")
    expected = open_database(awkward_folder).sql(forecasting_sql.SCENARIO_RULE_FORECAST)
    assert_same_rows(answers, expected.to_arrow_table())


@pytest.fixture(scope="module")
def healthy_package(spark, awkward_folder):
    """A package's path, and its answers to all requests at once."""
    path = forecasting.try_save_starter_package(spark, awkward_folder)
    answers = forecasting.scenario_forecast(spark, awkward_folder, package=path)
    assert answers.filter("is_fallback").isEmpty()
    return path, answers.select("request_id", "demand", "band", "is_fallback")


def test_an_error_after_the_commit_neither_doubles_nor_falls_back(
    stop_and_resume, healthy_package
):
    def with_package(spark, data_dir, folder):
        return live.stream_scenario_forecast(
            spark, data_dir, folder, healthy_package[0]
        )

    answers = stop_and_resume(with_package, "answers")
    assert_same_rows(answers.drop("requested_at"), healthy_package[1])


def test_stopping_in_the_middle_of_a_write_leaves_no_rule_answers(
    spark, awkward_folder, healthy_package, tmp_path, monkeypatch
):
    job = requests.ScenarioForecasts(spark, tmp_path, healthy_package[0])
    stream = feeds.backfill_table(spark, awkward_folder, "scenario_requests", tmp_path)
    score = ModelPackage.score
    batches = itertools.count(1)
    under_way = threading.Event()

    def slow_second_time(*arguments):
        if next(batches) != 2:
            return score(*arguments)
        under_way.set()
        return score(*arguments).filter(
            "java_method('java.lang.Thread', 'sleep', 9000L) <> ''"
        )

    monkeypatch.setattr(ModelPackage, "score", slow_second_time)
    query = job.start(stream, availableNow=True)
    assert under_way.wait(120)
    time.sleep(2)
    query.stop()
    assert len(list(tmp_path.glob("answers/*/_COMMITTED"))) == 1
    resumed = requests.ScenarioForecasts(spark, tmp_path, healthy_package[0]).catch_up(
        stream
    )
    assert_same_rows(resumed.drop("requested_at"), healthy_package[1])


def test_a_table_of_many_files_is_streamed_in_place_and_may_come_twice(
    spark, awkward_folder, tmp_path
):
    table = read_table(spark, awkward_folder, "observations")
    job = readings.ObservationStore(spark, tmp_path / "job")
    for _ in range(2):
        table.repartition(3).write.parquet(
            f"{tmp_path}/observations.parquet", mode="append"
        )
        history = job.catch_up(
            feeds.backfill_table(spark, tmp_path, "observations", job.folder)
        )
        assert_same_rows(history, table.distinct())
    assert not (tmp_path / "job" / "backfill").exists()
    assert list(tmp_path.glob("job/history/*/day_no=48"))


def test_errors_are_current_whichever_side_comes_first(spark, tmp_path):
    def deliver(forecast_ids, reading_ids):
        landed = {
            "outside_forecasts": [
                dict(obs_id=n, run_id=1, raw_forecast=2) for n in forecast_ids
            ],
            "observations": [reading(n, n / 4) for n in reading_ids],
        }
        for name, rows in landed.items():
            make_dataframe(spark, rows, name).write.parquet(
                f"{tmp_path}/{name}", mode="append"
            )
        sides = [
            feeds.read_parquet_stream(spark, tmp_path / name, TABLE_SCHEMAS[name], 9)
            for name in landed
        ]
        job = errors.ForecastErrors(spark, tmp_path / "job")
        return (
            job.catch_up(errors.union_forecasts_and_actuals(*sides))
            .select("n_pairs", "bias")
            .collect()
        )

    assert deliver([1], [2]) == []
    assert deliver([], [1]) == [(1, 0.75)]
    assert deliver([1, 2, 3], [1, 2, 3]) == [(3, 0.5)]


def test_csv_files_are_loaded_once_as_they_land(spark, tmp_path):
    landing = tmp_path / "landing place"
    landing.mkdir()

    def land(files):
        for name, lines in files.items():
            (landing / name).write_text("\n".join(lines))
        loader = DeliveryLoader.for_folder(spark, tmp_path / "job", landing)
        loader.catch_up(feeds.stream_file_paths(spark, landing, files_per_batch=2))
        return loader

    # The cut lines are made up for the test.
    land({"a.csv": [CSV_HEADER, csv_line(1), "", "2,u33"]})
    loader = land(
        {"b [1].csv": [CSV_HEADER, csv_line(3)], "c.csv": ["Index,day", "4,48"]}
    )
    assert sorted(loader.result().collect()) == [
        ("a.csv", True, 1, 1, 1, 0.25),
        ("b [1].csv", True, 1, 0, 0, 0.25),
        ("c.csv", False, 0, 1, 0, 0.0),
    ]
    assert sorted(row.obs_id for row in loader.accepted().collect()) == [1, 3]
    assert sorted(row.line_text for row in loader.quarantine().collect()) == [
        "2,u33",
        "4,48",
    ]
