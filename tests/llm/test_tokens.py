"""BPE encoding and token counts against the tokenizer libraries."""

from __future__ import annotations

import functools
import hashlib

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lodestream.llm import bpe, token_counts
from lodestream.llm.pieces import PIECES, SPLIT_PATTERN, load_ranks, sure_units, tokenizer_file
from tests.llm.rows import ODD_TEXTS, documents

RANKS = tokenizer_file("byte_bpe_50k.tiktoken")
VOCABULARY = tokenizer_file("byte_bpe_50k.json")
MIXED = st.text(st.sampled_from("ab's reltvdm \n\t12.,!é東\x1c "), max_size=40)


@pytest.fixture(scope="module")
def encoding():
    return tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=load_ranks(RANKS), special_tokens={})


@functools.cache
def library_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(VOCABULARY)


@pytest.fixture(scope="module")
def tokenizer():
    return library_tokenizer()


@settings(max_examples=400, deadline=None)
@given(MIXED)
def test_units_encode_alike_alone(text):
    assert [p for u in sure_units(text) for p in PIECES.findall(u)] == PIECES.findall(text)


@settings(max_examples=150, deadline=None)
@given(MIXED)
def test_every_prefix_has_its_exact_count(text):
    library = library_tokenizer()
    own = token_counts.counter(VOCABULARY)
    wanted = [len(library.encode(text[:i], add_special_tokens=False)) for i in range(len(text) + 1)]
    assert own.prefixes(text).tolist() == wanted
    assert own.total(text) == wanted[-1]


def test_encoding_matches_the_library_and_decodes_back(spark, encoding):
    long = " ".join(f"word{i} it's" for i in range(6000))
    texts = [*ODD_TEXTS, long, long, "y" * 45_000]
    got = bpe.encode_documents(documents(spark, texts), RANKS, chunk=4000, overlap=200).collect()
    assert sorted(r["doc_id"] for r in got) == list(range(len(texts)))
    for row in got:
        wanted = encoding.encode_ordinary(texts[row["doc_id"]] or "")
        assert np.frombuffer(row["ids"], "<u4").tolist() == wanted
    raw = {r["doc_id"]: bytes(r["raw"]) for r in bpe.decode_documents(
        spark.createDataFrame(got), RANKS).collect()}
    assert raw == {i: (t or "").encode() for i, t in enumerate(texts)}


@settings(max_examples=60, deadline=None)
@given(st.lists(st.sampled_from(["word it's ", "a b", "x" * 37, " \n \t ", "  ", "'s", "é東 1", "."]), min_size=12, max_size=60))
def test_own_parts_of_chunks_join_to_the_whole(pieces):
    text, size, overlap = "".join(pieces), 40, 12
    last = max(0, (len(text) - overlap - 1) // size)
    end = 0
    for at in range(last + 1):
        first, stop = bpe.own_part(text[at * size:at * size + size + overlap], size, overlap, at == 0, at == last)
        assert (first is None) == (end is None)
        if first is not None:
            assert at * size + first == end
        end = None if stop is None else at * size + stop
        if end not in (None, len(text)):
            assert PIECES.findall(text[:end]) + PIECES.findall(text[end:]) == PIECES.findall(text)
    assert end == len(text)


def test_encoding_keeps_large_ids_and_long_texts_without_blanks(spark, encoding):
    texts = ["x1" * 30_000, "some words " * 3000 + "z" * 9000 + " more words" * 3000, "a \n  " * 9000]
    docs = spark.createDataFrame([*((2**60 + 1 + i, t) for i, t in enumerate(texts)), (None, "no id")], "doc_id long, text string")
    rows = {r["doc_id"]: r["ids"] for r in bpe.encode_documents(docs, RANKS, chunk=4000, overlap=100).collect()}
    assert set(rows) == {None, 2**60 + 1, 2**60 + 2, 2**60 + 3}
    for i, text in enumerate(texts):
        assert np.frombuffer(rows[2**60 + 1 + i], "<u4").tolist() == encoding.encode_ordinary(text)


def test_repeated_long_rows_keep_their_number(spark):
    long = documents(spark, ["some words " * 900])
    assert bpe.encode_documents(long.union(long).union(long), RANKS, chunk=3000, overlap=100).count() == 3


def test_digests(spark, encoding):
    rows = bpe.digest_encoding(documents(spark, ["two words", None]), RANKS).orderBy("doc_id").collect()
    ids = np.array(encoding.encode_ordinary("two words"), "<u4")
    assert (rows[0]["n_tokens"], rows[0]["ids_sha256"]) == (len(ids), hashlib.sha256(ids.tobytes()).hexdigest())
    assert rows[0]["decoded_sha256"] == hashlib.sha256(b"two words").hexdigest()
    assert (rows[1]["n_tokens"], rows[1]["ids_sha256"]) == (0, hashlib.sha256(b"").hexdigest())


def test_counts_answer_truncation_and_budget_questions(spark, tokenizer):
    texts = [t for t in ODD_TEXTS if t is None or len(t) < 100]
    counted = token_counts.count_tokens(documents(spark, texts), VOCABULARY, with_prefixes=True)
    rows = counted.select("doc_id", "n_bytes", "n_tokens", token_counts.tokens_before(F.col("prefix_tokens"), 5).alias("cut"),
                          token_counts.longest_prefix(F.col("prefix_tokens"), 3).alias("fits")).collect()
    size = lambda text: len(tokenizer.encode(text, add_special_tokens=False))
    for row in rows:
        text = texts[row["doc_id"]] or ""
        assert (row["n_bytes"], row["n_tokens"], row["cut"]) == (len(text.encode()), size(text), size(text[:5]))
        assert row["fits"] == max(i for i in range(len(text) + 1) if size(text[:i]) <= 3)


def test_counts_match_the_library_on_documents(spark, sf, tokenizer):
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{sf}/documents.parquet").collect()}
    for row in token_counts.run_token_counts(spark, sf).collect():
        assert row["n_tokens"] == len(tokenizer.encode(texts[row["doc_id"]] or "", add_special_tokens=False))
        assert row["over_limit"] == (row["n_tokens"] > 1024)


def test_empty_table(spark):
    none = documents(spark, ["x"]).limit(0)
    assert bpe.digest_encoding(none, RANKS).count() == token_counts.count_tokens(none, VOCABULARY).count() == 0
