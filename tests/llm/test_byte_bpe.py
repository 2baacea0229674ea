"""Tests that the backtracking BPE encoder matches tiktoken and that decoding round-trips."""

import hashlib
import os
import random
import tracemalloc
import weakref

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallycast.llm import byte_bpe, jobs
from tallycast.llm.byte_bpe import ID_TYPE, SPLIT_PATTERN, Vocabulary, read_ranks
from tests.compare import rows_of
from tests.llm.corpus import assert_colliding_columns_preserved, documents, prose

RANKS = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], jobs.RANK_FILE))
VOCABULARY = Vocabulary(RANKS)
TEXT_FRAGMENTS = [
    *" \t\n\r\x0b\x1c\x85\xa0\u2003\u200b'.!7٣²sé語😀\0",
    "  ",
    "'ll",
    "the",
    "<|endoftext|>",
]


def build_reference_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


REFERENCE_ENCODING = build_reference_encoding(RANKS)


def ids_of(packed: bytes) -> list[int]:
    return np.frombuffer(packed, ID_TYPE).tolist()


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join))
def test_token_ids_match_reference(text):
    assert ids_of(VOCABULARY.encode(text)) == REFERENCE_ENCODING.encode_ordinary(text)


def test_unicode_code_points_match_reference():
    characters = [chr(code) for code in range(0x40000) if not 0xD800 <= code < 0xE000]
    text = "".join(f"{character}'s" for character in characters)
    assert ids_of(VOCABULARY.encode(text)) == REFERENCE_ENCODING.encode_ordinary(text)


@pytest.mark.parametrize("seed", range(20))
def test_random_ranks_with_unreachable_tokens_match_reference(seed):
    rng = random.Random(seed)
    tokens = [bytes(rng.choices(b"ab", k=rng.randint(2, 6))) for _ in range(30)]
    unique_tokens = dict.fromkeys([*(bytes([byte]) for byte in range(256)), *tokens])
    ranks = {token: rank for rank, token in enumerate(unique_tokens)}
    text = "".join(rng.choices("ab\n", [10, 10, 1], k=2_000))
    assert ids_of(Vocabulary(ranks).encode(text)) == build_reference_encoding(
        ranks
    ).encode_ordinary(text)


def test_batch_texts_are_encoded_independently_when_caches_overflow(monkeypatch):
    monkeypatch.setattr(byte_bpe, "_MEMO_BYTES", 5_000)
    rng = random.Random(0)
    vocabulary = Vocabulary(RANKS)
    for batch_size in (0, 1, 3_000, 3_000):
        texts = [
            "".join(rng.choices(TEXT_FRAGMENTS, k=n % 12))
            for n in range(batch_size + 1)
        ]
        encoded = vocabulary.encode_batch(pa.array(texts)[1:])
        assert [*map(ids_of, encoded.to_pylist())] == [
            *map(REFERENCE_ENCODING.encode_ordinary, texts[1:])
        ]
        assert vocabulary.decode(encoded).cast(pa.string()).to_pylist() == texts[1:]


def test_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(byte_bpe, "_MEMO_BYTES", 1_500)
    text = prose(1, 2_000)
    assert ids_of(Vocabulary(RANKS).encode(text)) == REFERENCE_ENCODING.encode_ordinary(
        text
    )


def test_cache_memory_is_bounded_for_long_multibyte_words(monkeypatch):
    monkeypatch.setattr(byte_bpe, "_MEMO_BYTES", 50_000)
    rng = random.Random(0)
    vocabulary = Vocabulary(RANKS)
    cjk_chars = [chr(code) for code in range(0x4E00, 0x4E40)]
    text = " ".join("".join(rng.choices(cjk_chars, k=60)) for _ in range(600))
    vocabulary.encode(text[:200])
    arrow_bytes_before = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        vocabulary.encode(text)
        retained_bytes, _ = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert retained_bytes + pa.total_allocated_bytes() - arrow_bytes_before < 150_000


def test_unreferenced_vocabulary_and_caches_are_freed_immediately():
    vocabulary = Vocabulary(RANKS)
    vocabulary.encode(prose(1, 200))
    vocabulary_ref = weakref.ref(vocabulary)
    del vocabulary
    assert vocabulary_ref() is None


def test_rejects_unknown_ids_and_invalid_vocabularies():
    with pytest.raises(ValueError, match="not in the vocabulary"):
        VOCABULARY.decode(pa.array([np.array([1, 60_000], ID_TYPE).tobytes()]))
    with pytest.raises(ValueError, match="256 bytes"):
        Vocabulary({b"a": 0})
    with pytest.raises(ValueError, match="share one"):
        Vocabulary(RANKS | {b"a": RANKS[b"b"]})


def test_edge_case_rows_round_trip(spark):
    texts = [None, "", "twice", "twice", "a" * 200_000, " " * 50_000 + "x"]
    docs_df = documents(
        spark, ((None, text, None, None) for text in texts), "token_ids", "decoded"
    )
    tokenizer = jobs.default_tokenizer(spark)
    rows = tokenizer.decode(tokenizer.encode(docs_df)).collect()
    assert [row.decoded.decode() for row in rows] == [text or "" for text in texts]
    assert [row.n_tokens for row in rows[:2]] == [0, 0]
    assert_colliding_columns_preserved(rows)
    assert tokenizer.round_trip(docs_df).collect() == rows
    assert (
        tokenizer.decode(docs_df.withColumn("token_ids", F.lit(None))).first().decoded
        == b""
    )
    assert tokenizer.decode(tokenizer.encode(documents(spark, []))).isEmpty()


def test_tokenize_job_returns_token_count_and_hashes_per_document(spark, corpus_dir):
    expected = []
    for row in pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist():
        token_ids = np.array(REFERENCE_ENCODING.encode_ordinary(row["text"]), ID_TYPE)
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (token_ids, row["text"].encode())
        )
        expected.append((row["doc_id"], len(token_ids), *digests))
    assert rows_of(jobs.tokenize_documents(spark, corpus_dir)) == sorted(expected)
