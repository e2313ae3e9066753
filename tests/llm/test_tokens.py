import random
from base64 import b64decode
from hashlib import sha256

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer, decoders, models, pre_tokenizers

from stallbook.llm import byte_bpe, jobs
from stallbook.llm.corpus import read_table
from stallbook.llm.perfect_hash import PerfectHash
from stallbook.llm.pretokens import SPLIT_PATTERN, vocabulary_path
from stallbook.llm.token_counts import TokenCounter, with_token_counts
from stallbook.llm.workers import Memo
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    make_edge_case_rows,
    make_documents_df,
)
from tests.support import TINY_DATA_DIR

TOKENIZER_FILE = vocabulary_path(jobs.TOKENIZER_FILE)
RANK_FILE = vocabulary_path(jobs.RANK_FILE)


def build_tiktoken_encoding(ranks: dict[bytes, int] | str) -> tiktoken.Encoding:
    if isinstance(ranks, str):
        with open(ranks, "rb") as lines:
            ranks = {
                b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
            }
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def unpack_token_ids(packed: bytes) -> list[int]:
    return np.frombuffer(packed, byte_bpe.ID_TYPE).tolist()


@pytest.fixture(scope="module")
def counter():
    return TokenCounter(TOKENIZER_FILE)


@pytest.fixture(scope="module")
def vocabulary():
    return byte_bpe.Vocabulary.from_file(RANK_FILE)


@pytest.fixture(scope="module")
def true_count():
    tokenizer = Tokenizer.from_file(TOKENIZER_FILE)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.fixture(scope="module")
def true_ids():
    encoding = build_tiktoken_encoding(RANK_FILE)
    return lambda text: encoding.encode_ordinary(text or "")


@settings(max_examples=300, deadline=None)
@given(text=st.text() | st.text("ab 'stl\n\t1.é"))
def test_tokenization_matches_reference_libraries(
    counter, vocabulary, true_count, true_ids, text
):
    assert counter.count(text) == true_count(text)
    assert unpack_token_ids(vocabulary.encode(text)) == true_ids(text)


def test_vocab_entry_unreachable_by_merges_is_not_counted_as_one_token(tmp_path):
    entries = [*pre_tokenizers.ByteLevel.alphabet(), "bc", "ab", "abc"]
    merges = [("b", "c"), ("a", "b"), ("ab", "c")]
    tokenizer = Tokenizer(
        models.BPE({entry: n for n, entry in enumerate(entries)}, merges)
    )
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    tokenizer.decoder = decoders.ByteLevel()
    tokenizer.save(str(tmp_path / "tokenizer.json"))

    counter = TokenCounter(str(tmp_path / "tokenizer.json"))
    assert "ab" in counter.whole_tokens and "abc" not in counter.whole_tokens
    assert counter.count("abc") == len(tokenizer.encode("abc")) == 2


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        TokenCounter(vocabulary_path("word_bpe_49k.json"))


@pytest.mark.parametrize("size", [1, 2, 7, 3000])
def test_perfect_hash_is_minimal_and_collision_free(size):
    keys = [str(n).encode() for n in range(size)]
    assert sorted(map(PerfectHash(keys).slot, keys)) == list(range(size))


def test_encoding_with_shuffled_ranks_matches_tiktoken():
    rng = random.Random(1)
    tokens = sorted(
        {bytes(rng.choices(b"abc", k=rng.randint(2, 5))) for _ in range(80)}
    )
    rng.shuffle(tokens)
    ranks = {
        token: n for n, token in enumerate([*(bytes([b]) for b in range(256)), *tokens])
    }
    text = "\n".join(
        "".join(rng.choices("abc", k=rng.randint(1, 40))) for _ in range(500)
    )
    actual = unpack_token_ids(byte_bpe.Vocabulary(ranks).encode(text))
    assert actual == build_tiktoken_encoding(ranks).encode_ordinary(text)


def test_encoding_with_alternate_rank_file_matches_tiktoken():
    path = vocabulary_path("byte_bpe_multi_50k.tiktoken")
    text = " ".join(EDGE_CASE_TEXTS[1:9])
    actual = unpack_token_ids(byte_bpe.Vocabulary.from_file(path).encode(text))
    assert actual == build_tiktoken_encoding(path).encode_ordinary(text)


def test_bounded_cache_resets_when_full():
    cache = Memo(len, capacity=3)
    assert [cache["x" * n] for n in range(50)] == list(range(50))
    assert len(cache) <= 3


def test_counts_tokens_in_edge_case_rows(spark, true_count):
    docs = make_documents_df(spark, make_edge_case_rows(), clashing=True).withColumn(
        "n_tokens", F.lit("stale")
    )
    rows = with_token_counts(docs, TOKENIZER_FILE).collect()
    assert [(row.doc_id, row.n_bytes, row.n_tokens) for row in rows] == [
        (doc_id, len((text or "").encode()), true_count(text))
        for doc_id, text in make_edge_case_rows()
    ]
    assert_extra_columns_preserved(rows)


def test_edge_case_rows_round_trip(spark, vocabulary, true_ids):
    tokens = byte_bpe.with_token_ids(
        make_documents_df(spark, make_edge_case_rows(), clashing=True), vocabulary
    )
    rows = byte_bpe.decoded(tokens, vocabulary).collect()
    assert [
        (row.doc_id, unpack_token_ids(row.token_ids), row.decoded.decode())
        for row in rows
    ] == [
        (doc_id, true_ids(text), text or "") for doc_id, text in make_edge_case_rows()
    ]
    assert_extra_columns_preserved(rows)


def test_invalid_utf8_bytes_are_replaced(spark, vocabulary):
    docs = spark.sql("SELECT 1L AS doc_id, CAST(X'61FF62' AS string) AS text")
    row = byte_bpe.decoded(
        byte_bpe.with_token_ids(docs, vocabulary).drop("text"), vocabulary
    ).first()
    assert row.decoded.decode() == "a\ufffdb"


def test_out_of_vocabulary_ids_decode_to_null(spark, vocabulary):
    packed = [(b"\x00\x00\x00\x00",), (b"\xff\xff\xff\xff",), (b"\x00",), (None,)]
    decoded_df = byte_bpe.decoded(
        spark.createDataFrame(packed, "token_ids binary"), vocabulary
    )
    assert [row.decoded for row in decoded_df.collect()] == [b"!", None, None, b""]


def test_jobs_match_reference_libraries_on_sample_data(spark, true_count, true_ids):
    texts = dict(
        read_table(spark, TINY_DATA_DIR, "documents").select("doc_id", "text").collect()
    )
    assert {
        row[0]: row[1:] for row in jobs.token_counts(spark, TINY_DATA_DIR).collect()
    } == {
        doc_id: (len(text.encode()), true_count(text), true_count(text) > 1024)
        for doc_id, text in texts.items()
    }
    assert {
        row[0]: row[1:] for row in jobs.bpe_round_trip(spark, TINY_DATA_DIR).collect()
    } == {
        doc_id: (
            len(true_ids(text)),
            sha256(np.array(true_ids(text), "<u4").tobytes()).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for doc_id, text in texts.items()
    }
