import pytest
from pyspark.sql import functions as F

from demandgrid.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import get_physical_plan


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows share the same text."""
    unique_text = F.concat(
        F.col("id"), F.repeat(F.lit("é"), (F.col("id") * 7919 % 50).cast("int"))
    )
    text = F.when(F.col("id") % 3 == 0, "x" * 80).otherwise(unique_text)
    return spark.range(30_000).select(F.col("id").alias("doc_id"), text.alias("text"))


def assert_contiguous_slots(assignments):
    for _, slots in assignments.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))


def test_balances_shard_bytes_under_skew_with_one_shuffle(skewed):
    sharded_df = assign_shards(skewed, 5)
    assert get_physical_plan(sharded_df).count("- Exchange") == 1
    assignments = sharded_df.toPandas()
    assert sorted(assignments.doc_id) == list(range(30_000))
    assert (
        assignments["size"] == assignments.text.str.encode("utf-8").str.len() + 16
    ).all()
    shard_sizes = assignments.groupby("shard")["size"].sum()
    assert list(shard_sizes.index) == list(range(5))
    assert (shard_sizes / shard_sizes.mean() - 1).abs().max() <= 0.002
    assert_contiguous_slots(assignments)


def test_zero_tolerance_picks_boundaries_nearest_to_even_split(skewed):
    assignments = assign_shards(
        skewed, 3, tolerance=0, order=15_000 - F.col("doc_id")
    ).toPandas()
    assignments = assignments.sort_values(["shard", "slot"], ignore_index=True)
    assert assignments.doc_id.is_monotonic_decreasing
    cumulative_bytes = assignments["size"].cumsum()
    for shard in (1, 2):
        boundary_idx = (
            (cumulative_bytes - cumulative_bytes.iloc[-1] * shard / 3).abs().idxmin()
        )
        assert list(assignments.shard[boundary_idx : boundary_idx + 2]) == [
            shard - 1,
            shard,
        ]


def test_assignments_are_independent_of_partitioning(spark, skewed):
    expected = sorted(assign_shards(skewed, 4).collect())
    spark.conf.set("spark.sql.shuffle.partitions", 37)
    try:
        assert sorted(assign_shards(skewed.repartition(3), 4).collect()) == expected
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 8)


@pytest.mark.parametrize("repeated_id", [7, None])
def test_splits_heavily_duplicated_rows_across_shards(skewed, repeated_id):
    doc_id = F.when(F.col("doc_id") % 3 == 0, repeated_id).otherwise(F.col("doc_id"))
    docs_df = skewed.select(
        doc_id.alias("doc_id"), "text", F.col("doc_id").alias("row_no")
    )
    assignments = assign_shards(docs_df, 5).orderBy("shard", "slot").toPandas()
    assert sorted(assignments.row_no) == list(range(30_000))
    shard_sizes = assignments.groupby("shard")["size"].sum()
    assert (
        len(shard_sizes) == 5
        and (shard_sizes / shard_sizes.mean() - 1).abs().max() <= 0.002
    )
    assert_contiguous_slots(assignments)

    repartitioned = (
        assign_shards(docs_df.repartition(3), 5).orderBy("shard", "slot").toPandas()
    )
    assert repartitioned.drop(columns="row_no").equals(
        assignments.drop(columns="row_no")
    )


@pytest.mark.parametrize("shards", [1, 40])
def test_assigns_slots_to_all_edge_case_rows(spark, tmp_path, shards):
    texts = [*EDGE_CASE_TEXTS, "x" * 1_000_000]
    docs_df = with_conflicting_columns(
        documents(spark, texts * 2, [None, *range(len(texts) - 1)] * 2)
    )
    assignments = write_shards(docs_df, str(tmp_path), shards).toPandas()
    assert len(assignments) == 2 * len(texts) and set(assignments.key) == {"mine"}
    assert set(assignments[assignments.text.isna()]["size"]) == {16}
    assert assignments.shard.between(0, shards - 1).all()
    assert_contiguous_slots(assignments)
    assert not assign_shards(docs_df.limit(0), shards).collect()
