"""Tests for reading CSV files from disk. The malformed lines are synthetic test data."""

import gzip

import pytest

from demandgrid.plans.profiling import first_readings
from demandgrid.sources import csv_files
from tests.support import CSV_HEADER, csv_line


@pytest.fixture
def small_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_preserves_line_numbers_across_file_splits(spark, tmp_path, small_splits):
    lines = [f"line {line_no}" if line_no % 7 else "" for line_no in range(1, 5_001)]
    (tmp_path / "more").mkdir()
    (tmp_path / "a.csv").write_text("\n".join(lines))
    (tmp_path / "more" / "a.csv").write_bytes("\r\n".join(lines).encode("utf-8-sig"))
    (tmp_path / "b.csv.gz").write_bytes(gzip.compress("\n".join(lines).encode()))
    assert sorted(csv_files.read_lines(spark, tmp_path).collect()) == [
        (name, line_no, text)
        for name in ("a.csv", "b.csv.gz", "more/a.csv")
        for line_no, text in enumerate(lines, start=1)
    ]


def test_quarantines_invalid_lines_with_reason_and_is_idempotent(spark, tmp_path):
    errors_by_line = {
        csv_line(2) + '"': "malformed quotes",
        csv_line(3) + ",": "field count differs from the header",
        csv_line("NA"): "Index is missing",
        csv_line(4).replace("20.5", "21.5C"): "Temperature is not a valid number",
    }
    input_dir = tmp_path / "a delivery"
    output_dir = tmp_path / "tables"
    input_dir.mkdir()
    (input_dir / "a.csv").write_text(
        "\n".join([CSV_HEADER, *errors_by_line, "", csv_line(1)])
    )
    (input_dir / "b.csv").write_text(
        CSV_HEADER.replace("day", "Day") + "\n" + csv_line(5)
    )

    for _ in range(2):
        valid_df = csv_files.read_input(
            spark, input_dir, csv_files.LABELLED_LAYOUT, output_dir
        )
    assert valid_df.select("file_id", "line_no", "obs_id").collect() == [
        ("a.csv", 7, 1)
    ]
    quarantine_df = csv_files.select_quarantined_lines(
        spark.read.parquet(f"{output_dir}/observations")
    )
    assert sorted(quarantine_df.collect()) == [
        *[
            ("a.csv", line_no, errors_by_line[line], line)
            for line_no, line in enumerate(errors_by_line, start=2)
        ],
        ("b.csv", 2, "header lacks day", csv_line(5)),
    ]
    assert [row.obs_id for row in first_readings(spark, output_dir).collect()] == [1]


def test_generates_missing_ids_from_non_empty_line_position(spark, tmp_path):
    header, line = (text.partition(",")[2] for text in (CSV_HEADER, csv_line(0)))
    (tmp_path / "a.csv").write_text("\n".join([header, line, "", "cut", line]))
    df = csv_files.read_input(
        spark, tmp_path / "a.csv", csv_files.SCORING_LAYOUT, tmp_path / "tables"
    )
    assert sorted(df.select("line_no", "row_id").collect()) == [(2, 0), (5, 2)]


def test_missing_input_error_includes_file_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nowhere.csv"):
        csv_files.read_input(
            spark, tmp_path / "nowhere.csv", csv_files.LABELLED_LAYOUT, tmp_path
        )
