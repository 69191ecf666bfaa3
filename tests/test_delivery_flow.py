"""Tests for step ordering in the CSV-to-submission pipeline."""

import threading

import pytest

from demandgrid.models import grids
from demandgrid.models.training import fit_package, package_path
from demandgrid.plans import forecasting, ingest
from tests.support import CSV_HEADER, csv_line, write_data_dir


def test_parses_scoring_files_concurrently_with_training(spark, tmp_path, monkeypatch):
    parsing_started = threading.Event()

    def ingest_spy(*args):
        parsing_started.set()
        return ingest.ingest_scoring_csv(*args)

    def fake_train(readings, grid, output_dir):
        assert parsing_started.wait(30)
        fit_package(readings, grids.DEFAULT_CONFIGS[grids.LINEAR]).save(
            package_path(output_dir)
        )

    monkeypatch.setattr(forecasting, "ingest_scoring_csv", ingest_spy)
    monkeypatch.setattr(forecasting, "train", fake_train)
    texts = [CSV_HEADER, csv_line(7), csv_line(8)]
    lines = [
        dict(file_id=1, line_no=line_no, line_text=text)
        for line_no, text in enumerate(texts, 1)
    ]
    data_dir = write_data_dir(
        tmp_path / "data", labelled_csv_lines=lines, scoring_csv_lines=lines
    )
    predictions = (
        forecasting.csv_to_submission(spark, data_dir)
        .select("row_id", "demand")
        .collect()
    )
    assert dict(predictions) == pytest.approx({7: 0.25, 8: 0.25})
