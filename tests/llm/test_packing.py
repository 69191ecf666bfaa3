import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from demandgrid.llm import packing
from demandgrid.llm.queries import resolve_vocabulary_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_sentences,
    with_conflicting_columns,
)
from tests.support import get_physical_plan

WORD_VOCABULARY = "word_bpe_49k.json"


def reference_window_loads(lengths, n_windows):
    partitions = [[0] * (n_windows - 1) + [length] for length in lengths]
    while len(partitions) > 1:
        partitions.sort(key=lambda loads: loads[-1] - loads[0])
        left, right = partitions.pop(), partitions.pop()
        partitions.append(sorted(a + b for a, b in zip(left, reversed(right))))
    return partitions[0]


@pytest.mark.parametrize("windows", [1, 2, 3, 17, 60])
def test_differencing_matches_reference_loads(windows):
    lengths = random.Random(windows).sample(range(1, 10**9), 60)
    assignments, max_load = packing.partition_by_differencing(lengths, windows)
    expected = reference_window_loads(lengths, windows)
    assert (
        sorted(np.bincount(assignments, lengths)) == expected
        and max_load == expected[-1]
    )


def test_window_count_increases_when_capacity_is_exceeded():
    # The differencing heuristic gives a 16/14 split, although 15/15 is possible.
    assert packing.pack_windows([8, 7, 6, 5, 4], 16).max() == 1
    assert packing.pack_windows([8, 7, 6, 5, 4], 15).max() == 2
    assert np.bincount(packing.pack_windows([35] * 100, 100)).tolist() == [2] * 50


@pytest.mark.parametrize(
    "vocabulary, by_word",
    [(WORD_VOCABULARY, True), (WORD_VOCABULARY, False), ("byte_bpe_50k.json", False)],
)
def test_chunks_contain_each_token_once_and_fill_sequences_without_gaps(
    spark, vocabulary, by_word
):
    texts = [*EDGE_CASE_TEXTS, generate_sentences(30_000, 0), "a " * 127, "a " * 128]
    texts += [generate_sentences(seed % 40, seed) for seed in range(900)]
    docs_df = with_conflicting_columns(documents(spark, texts)).coalesce(2)
    packed_df = packing.pack_documents(
        docs_df, resolve_vocabulary_path(vocabulary), 1, 128, by_word
    )
    assert "Exchange" not in get_physical_plan(packed_df)
    chunks = packed_df.collect()

    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(vocabulary))
    tokenizer.encode_special_tokens = True
    expected = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for text in texts
    ]
    tokens_by_doc = defaultdict(list)
    for chunk in sorted(chunks):
        assert (chunk.start, chunk.length) == (
            len(tokens_by_doc[chunk.doc_id]),
            len(chunk.ids) / 4,
        )
        assert chunk.doc_tokens == len(expected[chunk.doc_id])
        assert chunk.length == chunk.doc_tokens or chunk.doc_tokens > 128
        tokens_by_doc[chunk.doc_id] += np.frombuffer(chunk.ids, "<u4").tolist()
    assert list(tokens_by_doc.values()) == expected

    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert (
        max(sequence_lengths.values()) == 128
        and np.mean(list(sequence_lengths.values())) > 0.98 * 128
    )


@pytest.mark.parametrize(
    "lengths",
    [[5] * 60_000, [1_100] * 20 + [2_048] * 1_000 + [940] * 20],
    ids=["tiny", "apart"],
)
def test_packs_equal_length_runs_with_non_adjacent_documents(spark, lengths):
    docs_df = documents(spark, ["a " * (length - 1) for length in lengths]).coalesce(1)
    packed_df = packing.pack_documents(
        docs_df, resolve_vocabulary_path(WORD_VOCABULARY), 1, by_word=True
    )
    chunks = packed_df.drop("ids").toPandas().sort_values("doc_id")
    assert list(zip(chunks.doc_id, chunks.length)) == list(enumerate(lengths))
    sequence_lengths = chunks.groupby("sequence_id").length.sum()
    assert (
        sequence_lengths.max() <= 2_048
        and len(sequence_lengths) < sum(lengths) / 2_048 + 2
    )


def test_underfilled_windows_are_filled_from_next_block(spark):
    # The first block ends with the 60-token documents; the 40-token ones are in the next block.
    lengths = [99] * 117 + [60] * 20 + [40] * 20
    docs_df = documents(spark, ["a " * (length - 1) for length in lengths]).coalesce(1)
    chunks = packing.pack_documents(
        docs_df, resolve_vocabulary_path(WORD_VOCABULARY), 1, 100
    ).toPandas()
    assert sorted(chunks.groupby("sequence_id").length.sum()) == [99] * 117 + [100] * 20


def test_packing_is_independent_of_row_order_within_partition(spark):
    rows = [(seed, generate_sentences(seed % 7, seed)) for seed in range(200)]

    def pack_rows(rows):
        docs_df = documents(
            spark, [text for _, text in rows], [doc_id for doc_id, _ in rows]
        ).coalesce(1)
        return packing.pack_documents(
            docs_df, resolve_vocabulary_path(WORD_VOCABULARY), 1, 64
        ).collect()

    assert pack_rows(rows) == pack_rows(rows[::-1])


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    docs_df = documents(spark, ["a b", "a b", None], [7, 7, None]).coalesce(1)
    packed_df = packing.pack_documents(
        docs_df, resolve_vocabulary_path(WORD_VOCABULARY), 1, 8, by_word=True
    )
    (sequence,) = packing.assemble_sequences(packed_df, 8, pad_id=9).collect()
    assert np.frombuffer(sequence.ids, "<u4").tolist() == [
        1,
        320,
        321,
        1,
        320,
        321,
        1,
        9,
    ]
    assert (sequence.doc_ids, sequence.offsets, sequence.n_tokens) == (
        [None, 7, 7],
        [0, 1, 4],
        7,
    )
    assert not packing.pack_documents(
        docs_df.limit(0), resolve_vocabulary_path(WORD_VOCABULARY), 1
    ).collect()
