"""Tests for the corpus jobs and pipeline on the generated tables."""

import hashlib
import zlib

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark import TaskContext
from tokenizers import Tokenizer

import corpus_pipeline
from demandgrid.llm import __main__ as command_line
from demandgrid.llm import queries, queries_sql
from demandgrid.llm.jaccard_join import near_duplicate_groups
from demandgrid.llm.line_dedup import drop_common_lines
from demandgrid.llm.sharding import assign_shards
from demandgrid.sources.tables import stage
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    shingle_set,
    with_conflicting_columns,
)
from tests.llm.test_bpe import load_tiktoken_encoding
from tests.support import assert_same_rows, get_data_dir


def table(name, scale="sf0.01"):
    return pd.read_parquet(f"{get_data_dir(scale)}/{name}.parquet")


def run_reference_sql(statement, **tables):
    conn = duckdb.connect()
    for name, df in tables.items():
        conn.register(name, df)
    return conn.sql(statement).to_arrow_table()


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    "job", ["common_line_removal", "near_duplicate_documents", "url_verdicts"]
)
def test_jobs_match_reference_sql(spark, job):
    statement = getattr(queries_sql, job.upper())
    expected = run_reference_sql(
        statement, documents=table("documents"), pages=table("pages")
    )
    assert_same_rows(getattr(queries, job)(spark, get_data_dir("sf0.01")), expected)


@pytest.mark.parametrize(
    "job, label", [("toxicity_scores", "toxic"), ("quality_scores", "quality")]
)
def test_classifier_accuracy_on_held_out_documents(spark, job, label):
    scores = getattr(queries, job)(spark, get_data_dir("sf0.1")).toPandas()
    assert sorted(scores.doc_id) == sorted(table("documents", "sf0.1").doc_id)
    assert scores.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in scores.doc_id
    ]
    held_out = scores[scores.held_out].merge(table("labels", "sf0.1"))
    is_correct = held_out.predicted == held_out[label]
    assert is_correct.mean() > 0.98
    # Exclude corrupted texts labelled toxic: some no longer contain an insult to detect.
    is_detectable = (held_out.quality == 1) | (held_out[label] == 0)
    assert is_correct[is_detectable].groupby(held_out[label]).mean().min() > 0.95


def test_byte_pair_digests(spark):
    encoding = load_tiktoken_encoding(
        queries.resolve_vocabulary_path(queries.BYTE_PAIR_RANKS)
    )
    actual = queries.byte_pair_round_trip(spark, get_data_dir("sf0.01")).collect()
    expected = [
        (
            doc.doc_id,
            len(token_ids),
            sha256(",".join(map(str, token_ids))),
            sha256(doc.text),
        )
        for doc in table("documents").itertuples()
        for token_ids in [encoding.encode_ordinary(doc.text)]
    ]
    assert sorted(actual) == sorted(expected)


def test_shard_checksums_and_sizes(spark):
    df = queries.document_shards(spark, get_data_dir("sf0.01")).toPandas()
    df = df.merge(table("documents"))
    assert df.text_crc32.tolist() == [zlib.crc32(text.encode()) for text in df.text]
    shard_sizes = df.groupby("shard")["size"].sum()
    assert (
        len(shard_sizes) == 40
        and (shard_sizes - shard_sizes.mean()).abs().max() <= df["size"].max()
    )


def test_cli_writes_job_output(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda master: spark)
    path_args = ["--data", get_data_dir("sf0.01"), "--output", str(tmp_path)]
    command_line.main(["document_fingerprints", *path_args])
    df = pd.read_parquet(tmp_path / "document_fingerprints").merge(table("documents"))
    errors = df.n_shingles / df.text.map(shingle_set).map(len) - 1
    assert (
        len(df) == len(table("documents"))
        and abs(errors.mean()) < 0.01
        and errors.std() < 0.1
    )


@pytest.mark.parametrize(
    "operator",
    [
        queries.pack,
        drop_common_lines,
        near_duplicate_groups,
        lambda df: assign_shards(df, 3),
    ],
)
def test_task_retries_do_not_change_results(spark, operator):
    def fail_once(batches):
        yield from batches
        task = TaskContext.get()
        if task.partitionId() == 1 and task.attemptNumber() == 0:
            raise OSError("lost")

    docs_df = queries.read(spark, get_data_dir("sf0.001"), "documents").repartition(
        3, "doc_id"
    )
    assert_same_rows(
        operator(docs_df.mapInArrow(fail_once, docs_df.schema)), operator(docs_df)
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    labels = table("labels")
    held_out = [zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in labels.doc_id]
    labels.loc[held_out, ["toxic", "quality"]] ^= 1
    labels.to_parquet(tmp_path / "labels.parquet")
    table("documents").to_parquet(tmp_path / "documents.parquet")
    for fit in (queries.toxicity_model, queries.quality_model):
        assert fit(spark, str(tmp_path)) == fit(spark, get_data_dir("sf0.01"))


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    segments_df = corpus_pipeline.run(
        spark, get_data_dir("sf0.01"), str(tmp_path)
    ).toPandas()
    input_df = table("documents")
    labels = table("labels")
    non_toxic_df, high_quality_df, cleaned_df, deduped_df = (
        pd.read_parquet(tmp_path / name) for name, _ in corpus_pipeline.STAGES[:-1]
    )
    assert all(
        df.dtypes.equals(input_df.dtypes)
        for df in (non_toxic_df, high_quality_df, cleaned_df, deduped_df)
    )

    retention = labels.doc_id.isin(non_toxic_df.doc_id).groupby(labels.toxic).mean()
    assert retention[0] > 0.98 and retention[1] < 0.15
    labels = labels[labels.doc_id.isin(non_toxic_df.doc_id)]
    retention = (
        labels.doc_id.isin(high_quality_df.doc_id).groupby(labels.quality).mean()
    )
    assert (
        retention[1] > 0.98
        and retention[0] < 0.05
        and set(high_quality_df.doc_id) < set(non_toxic_df.doc_id)
    )

    lines = run_reference_sql(
        queries_sql.COMMON_LINE_REMOVAL, documents=high_quality_df
    ).to_pandas()
    lines = lines[lines.kept_sha256 != sha256("")]
    assert dict(zip(lines.doc_id, lines.kept_sha256)) == dict(
        zip(cleaned_df.doc_id, cleaned_df.text.map(sha256))
    )
    assert cleaned_df.n_chars.equals(cleaned_df.text.str.len())
    groups = run_reference_sql(
        queries_sql.NEAR_DUPLICATE_DOCUMENTS, documents=cleaned_df
    ).to_pandas()
    assert sorted(deduped_df.doc_id) == sorted(set(groups.component_id)) and len(
        deduped_df
    ) < len(cleaned_df)

    tokenizer = Tokenizer.from_file(
        queries.resolve_vocabulary_path(queries.PACKING_TOKENIZER)
    )
    token_ids = {
        doc.doc_id: [*tokenizer.encode(doc.text).ids, 1]
        for doc in deduped_df.itertuples()
    }
    assert segments_df.groupby("doc_id").length.sum().to_dict() == {
        doc_id: len(token_ids[doc_id]) for doc_id in token_ids
    }
    for segment in segments_df.itertuples():
        segment_tokens = np.array(
            token_ids[segment.doc_id][segment.start : segment.start + segment.length],
            "<u4",
        )
        assert segment.ids_crc32 == zlib.crc32(segment_tokens)


@pytest.mark.parametrize("name, step", corpus_pipeline.STAGES)
def test_stages_handle_edge_case_rows_and_empty_input(spark, name, step):
    clean_texts = (
        table("documents")
        .merge(table("labels"))
        .query("toxic == 0 and quality == 1")
        .text
    )
    texts = [clean_texts.iloc[0], *EDGE_CASE_TEXTS, "\n".join(clean_texts)] * 2
    doc_ids = [*range(len(texts) // 2 - 1), None] * 2
    nulls = [None] * len(texts)
    docs_df = documents(spark, texts, doc_ids, lang=nulls, source=nulls)
    docs_df = with_conflicting_columns(
        docs_df.selectExpr("*", "CAST(NULL AS long) AS n_chars")
    )
    result_df = stage(step(spark, docs_df, get_data_dir("sf0.01")), name)
    assert result_df.where("doc_id = 0").count() >= 1
    if name != "packing":
        assert result_df.dtypes == docs_df.dtypes
        assert {value for row in result_df.collect() for value in row[5:]} == {"mine"}
    assert not step(spark, docs_df.limit(0), get_data_dir("sf0.01")).collect()
