"""Repeated strings against brute-force counts of every window."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lodestream.llm import repeats, suffix_arrays
from tests.llm.rows import ODD_TEXTS, documents

WINDOW = repeats.WINDOW


def plain_version(texts: list[str | None]) -> list[tuple[int, int, int, str]]:
    raw = [(t or "").encode() for t in texts]
    seen = Counter(r[i:i + WINDOW] for r in raw for i in range(len(r) - WINDOW + 1))
    out = []
    for r in raw:
        removed = np.zeros(len(r) + 1, dtype=bool)
        for i in range(len(r) - WINDOW + 1):
            if seen[r[i:i + WINDOW]] > 1:
                removed[i:i + WINDOW] = True
        kept = bytes(b for b, gone in zip(r, removed, strict=False) if not gone)
        spans = int((np.diff(removed.astype(int), prepend=0) == 1).sum())
        out.append((len(r), int(removed.sum()), spans, hashlib.sha256(kept).hexdigest()))
    return out


def corpus() -> list[str | None]:
    """Made-up texts: copies, near copies, shared passages of about a window's length, runs of
    one letter or phrase, and odd ones."""
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefgéß", k=rng.randint(1, 9))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    passage, common = prose(60), prose(12)[:70]
    near = prose(200).split(" ")
    texts = [*ODD_TEXTS, prose(300), "y" * 900, "ab" * 400, "one phrase again " * 40, "\0" * 450]
    texts += [prose(rng.randint(0, 60)) + " " + passage[i:] + " " + prose(30) for i in range(0, 200, 23)]
    texts += [prose(30) + common + prose(40) for _ in range(30)]
    for _ in range(20):
        near[rng.randrange(200)] = prose(1)
        texts.append(" ".join(near))
    return [*texts, texts[12], texts[12], prose(10) + passage[:repeats.WINDOW], prose(10) + passage[:repeats.WINDOW - 1]]


@pytest.mark.parametrize("max_stretches", [repeats.MAX_STRETCHES, 3])
def test_removed_bytes(spark, monkeypatch, max_stretches):
    monkeypatch.setattr(repeats, "SHARD_BYTES", 20_000)
    texts = corpus()
    rows = repeats.remove_repeats(documents(spark, texts), max_stretches).collect()
    wanted = plain_version(texts)
    assert sorted(r["doc_id"] for r in rows) == list(range(len(texts)))
    for row in rows:
        removed = sum(s["end"] - s["start"] for s in row["spans"])
        assert (row["n_bytes"], removed, len(row["spans"]), hashlib.sha256(row["kept"]).hexdigest()) == wanted[row["doc_id"]]


def test_long_texts_are_searched_in_segments(monkeypatch):
    """Cut into segments or not, a text has the same windows under the same cores."""
    raw = np.frombuffer(" ".join(map(str, range(2000))).encode(), dtype=np.uint8)
    one = {}
    for at, size, times, core, _ in repeats.find_stretches(raw).T:
        one.update(dict.fromkeys(range(at, at + size * times), core))
    cut = {}
    for start in range(0, len(raw) - WINDOW + 1, 1000):
        for at, size, times, core, _ in repeats.find_stretches(raw[start:start + 1000 + WINDOW - 1]).T:
            cut.update(dict.fromkeys(range(start + at, start + at + size * times), core))
    assert cut == one and len(one) == len(raw) - WINDOW + 1


def test_repeated_rows_and_large_ids(spark):
    text = "".join(map(str, range(200)))
    docs = spark.createDataFrame([(2**60 + 1, text), (2**60 + 1, text), (None, "short"), (None, None)], "doc_id long, text string")
    rows = repeats.remove_repeats(docs).collect()
    assert sorted((str(r["doc_id"]), r["kept"]) for r in rows) == [
        (str(2**60 + 1), b""), (str(2**60 + 1), b""), ("None", b""), ("None", b"short")]
    assert repeats.remove_repeats(docs.limit(0)).count() == 0


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(0, 3), max_size=60), st.integers(1, 4), st.sampled_from([(3, 0), (3, 10), (1024, 0)]))
def test_suffix_arrays(letters, copies, limits):
    before = suffix_arrays.MAX_LETTERS, suffix_arrays.FEW_NAMES
    suffix_arrays.MAX_LETTERS, suffix_arrays.FEW_NAMES = limits
    try:
        text = letters * copies
        order = suffix_arrays.suffix_array(np.array(text, dtype=np.uint16))
    finally:
        suffix_arrays.MAX_LETTERS, suffix_arrays.FEW_NAMES = before
    assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
    previous, shared = suffix_arrays.common_prefixes(np.array(text), order)
    for a, b in zip(order, order[1:], strict=False):
        length = next((k for k, (x, y) in enumerate(zip(text[a:], text[b:], strict=False)) if x != y), min(len(text) - a, len(text) - b))
        assert (previous[b], shared[b]) == (a, length)
