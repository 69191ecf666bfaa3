import base64
import random
from pathlib import Path

import pytest
import tiktoken

from demandgrid.llm.bpe import SPLIT_PATTERN, BytePairCodec
from demandgrid.llm.queries import BYTE_PAIR_RANKS, resolve_vocabulary_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_sentences,
    with_conflicting_columns,
)
from tests.support import get_physical_plan


def load_tiktoken_encoding(path):
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "t", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def random_text(alphabet, length, seed):
    """Generate random text to exercise pre-tokens of varying length and many tied merge ranks."""
    return "".join(random.Random(seed).choices(alphabet, k=length))


@pytest.mark.parametrize("ranks", [BYTE_PAIR_RANKS, "byte_bpe_50k.tiktoken"])
def test_encoding_matches_tiktoken_and_round_trips(spark, ranks):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_sentences(20_000, 1),
        "a" * 20_001,
        random_text("ab", 20_000, 2),
        random_text("aaaaaaaabbbbeeeennnn ", 100_000, 3),
        random_text("aé漢🙂1 \n\t's.!", 50_000, 4),
        "".join(map(chr, range(0x700))),
        " ".join("=" * length for length in range(1, 300)),
    ]
    codec = BytePairCodec(spark, resolve_vocabulary_path(ranks))
    docs_df = with_conflicting_columns(documents(spark, texts * 2))
    round_trip_df = docs_df.select("text", codec.round_trip("text").alias("coded"))
    assert "Exchange" not in get_physical_plan(round_trip_df)
    reference_encoding = load_tiktoken_encoding(resolve_vocabulary_path(ranks))
    rows = round_trip_df.collect()
    assert len(rows) == 2 * len(texts)
    for text, (token_ids, decoded) in rows:
        assert token_ids == reference_encoding.encode_ordinary(text or "")
        assert decoded == (text or "").encode()


def test_long_pretoken_avoids_quadratic_runtime(spark):
    codec = BytePairCodec(spark, resolve_vocabulary_path(BYTE_PAIR_RANKS))
    text = random_text("aetn", 300_000, 5)
    encoded_df = documents(spark, [text]).select(codec.encode("text").alias("ids"))
    assert encoded_df.select(codec.decode("ids")).first()[0] == text.encode()


def test_handles_unknown_token_ids_and_empty_input(spark):
    codec = BytePairCodec(spark, resolve_vocabulary_path(BYTE_PAIR_RANKS))
    token_id_lists = [[64, 65], None, [], [64, 50_256], [-1], [None]]
    encoded_df = spark.createDataFrame(
        [(ids,) for ids in token_id_lists], "ids array<int>"
    )
    decoded = [row[0] for row in encoded_df.select(codec.decode("ids")).collect()]
    assert decoded == [b"ab", b"", b"", None, None, None]
    assert not documents(spark, []).select(codec.encode("text")).collect()


def test_rejects_vocabulary_with_missing_bytes(spark, tmp_path):
    (tmp_path / "ranks").write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="every byte"):
        BytePairCodec(spark, str(tmp_path / "ranks"))
