"""Test that outputs and stored state are replaced atomically and survive failed runs."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from demandgrid.operators import current_forecasts
from demandgrid.operators.current_forecasts import CurrentForecasts
from demandgrid.plans.evaluation_sql import CURRENT_FORECAST_UPSERT
from demandgrid.sources import commits, storage
from demandgrid.sources.commits import (
    AppendTable,
    Commits,
    ShardedHistoryTable,
    SnapshotTable,
    sum_by_key,
)
from demandgrid.sources.tables import read_table, write_table
from tests.support import assert_same_rows, open_database


def inject_failure(df):
    return df.filter(F.raise_error(F.lit("stopped")).isNull())


def ids(df):
    return sorted(row.id for row in df.collect())


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    root = spark.conf.get("spark.checkpoint.dir")
    assert storage.new_work_dir(spark, "trial").startswith(root)
    existing_checkpoints = set(Path(root).glob("*/rdd-*"))
    storage.materialize(spark.range(3))
    assert set(Path(root).glob("*/rdd-*")) - existing_checkpoints


def test_cluster_requires_shared_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_root(cluster_session)


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="Table observations not found"):
        read_table(spark, tmp_path, "observations")


def test_overwrite_is_atomic_and_archives_previous_output(spark, tmp_path):
    write_table(spark.range(2), tmp_path, "result")
    with pytest.raises(Exception, match="stopped"):
        write_table(inject_failure(spark.range(5)), tmp_path, "result")
    assert ids(spark.read.parquet(f"{tmp_path}/result")) == [0, 1]

    assert ids(write_table(spark.range(7, 9), tmp_path, "result")) == [7, 8]
    [archived_dir] = (tmp_path / "_replaced").iterdir()
    assert ids(spark.read.parquet(str(archived_dir))) == [0, 1]


def test_snapshot_table_expires_only_versions_it_wrote(spark, tmp_path):
    SnapshotTable(spark, tmp_path, "id long").replace(spark.range(1))
    table = SnapshotTable(spark, tmp_path, "id long")
    for size in range(2, 7):
        table.replace(spark.range(size))
    assert table.read().count() == 6
    assert sorted(int(commit_dir.name[7:16]) for commit_dir in tmp_path.iterdir()) == [
        0,
        3,
        4,
        5,
    ]


def test_partition_overwrite_preserves_other_partitions(spark, tmp_path):
    table = SnapshotTable(spark, tmp_path, "id long, tens long", partition_by="tens")
    for start, end in ((8, 12), (12, 13), (13, 14), (14, 15), (15, 17)):
        table.replace(spark.range(start, end).selectExpr("id", "id DIV 10 AS tens"))
    assert ids(table.read()) == [8, 9, 15, 16]
    assert sorted(int(commit_dir.name[7:16]) for commit_dir in tmp_path.iterdir()) == [
        0,
        2,
        3,
        4,
    ]


def test_failed_append_adds_no_rows(spark, tmp_path):
    table = ShardedHistoryTable(spark, tmp_path / "a table", "id long", ["id"])
    table.append(spark.range(2))
    with pytest.raises(Exception, match="stopped"):
        table.append(inject_failure(spark.range(4)))
    spark.range(9).write.parquet(f"{tmp_path}/a table/commit=000000001-unmarked")
    assert ids(table.append_unseen(spark.range(4).union(spark.range(4)))) == [2, 3]
    assert ids(table.read()) == [0, 1, 2, 3]


@pytest.mark.parametrize("broadcasts", [True, False])
def test_late_arriving_row_scans_only_its_own_shard(
    spark, request, tmp_path, broadcasts
):
    if not broadcasts:
        request.getfixturevalue("without_broadcasts")
    history = ShardedHistoryTable(spark, tmp_path, "id long", ["id"])
    shard_size = 2**20
    for start in (0, 3):
        history.append_unseen(
            spark.range(start * shard_size, (start + 3) * shard_size, shard_size // 2)
        )
    batch_df = spark.range(2).union(spark.range(5 * shard_size, 5 * shard_size + 2))
    scanned_shards = {
        Path(file).parent.name for file in history.near(batch_df).inputFiles()
    }
    assert scanned_shards == {"shard=0", "shard=5"}
    assert ids(history.append_unseen(batch_df)) == [1, 5 * shard_size + 1]


def test_append_writes_only_batch_keys_and_compacts_commits(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(commits, "_COMPACT_AT", 3)
    table = AppendTable(spark, tmp_path, "id long, n long", merge=sum_by_key("id"))
    for batch_id in range(20):
        batch_df = spark.range(batch_id, batch_id + 2, numPartitions=1).selectExpr(
            "id", "1L AS n"
        )
        assert ids(table.append(batch_df, batch_id)) == [batch_id, batch_id + 1]
        table.append(batch_df, batch_id)
        assert len(list(tmp_path.iterdir())) <= 10
    commit_ranges = [commit[:2] for commit in Commits(spark, tmp_path).live()]
    assert commit_ranges == [(0, 8), (9, 17), (18, 18), (19, 19)]
    assert [row.n for row in sorted(table.read().collect())] == [1, *[2] * 19, 1]
    with pytest.raises(ValueError, match="ahead of the stream"):
        table.append(batch_df, 3)


def test_upsert_rewrites_only_affected_shards(spark, awkward_folder, tmp_path):
    runs_df = read_table(spark, awkward_folder, "forecast_runs")
    current = CurrentForecasts(spark, tmp_path)
    run_id = runs_df.first().run_id
    for start in (0, 200_000):
        obs_ids = spark.range(start, 250_000, 10_000).toDF("obs_id")
        current.merge(
            runs_df,
            obs_ids.selectExpr("*", f"{run_id}L AS run_id", "0.5D AS raw_forecast"),
        )
    assert [
        len(list(commit.glob("shard=*"))) for commit in sorted(tmp_path.iterdir())
    ] == [4, 1]
    assert current.read().count() == 25


def test_upsert_is_order_independent_idempotent_and_recovers_from_failure(
    spark, awkward_folder, tmp_path, monkeypatch
):
    runs_df = read_table(spark, awkward_folder, "forecast_runs")
    runs = [
        runs_df.filter(F.col("run_id") == run.run_id)
        for run in sorted(runs_df.collect())
    ]
    forecasts_df = read_table(spark, awkward_folder, "outside_forecasts")
    current = CurrentForecasts(spark, tmp_path)
    current.merge(runs[2], forecasts_df)
    before_failure = current.read().toArrow()
    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(
            current_forecasts, "newest_per_key", lambda df, *_: inject_failure(df)
        )
        current.merge(runs[1], forecasts_df)

    current = CurrentForecasts(spark, tmp_path)
    assert_same_rows(current.read(), before_failure)
    for run_index in (1, 3, 0, 2, 1):
        current.merge(runs[run_index], forecasts_df)
    expected = (
        open_database(awkward_folder).sql(CURRENT_FORECAST_UPSERT).to_arrow_table()
    )
    assert_same_rows(current.read(), expected)
