"""Mixing by weighted fair queueing: targets, totals and limits."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest

from lodestream.llm import mixing
from tests.llm.rows import ODD_TEXTS, documents


def fill_levels(sizes: dict, share: float = 1.5, repeats: float = 2.0) -> dict:
    """Targets by handing out the rest of the budget until no source is above its cap."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    capped: set = set()
    while True:
        rest = share * sum(sizes.values()) - sum(repeats * sizes[s] for s in capped)
        open_ = [s for s in order if s not in capped]
        level = rest / max(sum(weight[s] for s in open_), 1e-9)
        above = [s for s in open_ if level * weight[s] > repeats * sizes[s]]
        if not above:
            return {s: repeats * sizes[s] if s in capped else level * weight[s] for s in order}
        capped.update(above)


def check(rows, texts, sources, tolerance):
    size = [len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for t in texts]
    total = defaultdict(int)
    for s, n in zip(sources, size, strict=True):
        total[s] += n
    wanted, taken = fill_levels(total), defaultdict(int)
    for r in rows:
        source = sources[r["doc_id"]]
        assert r["size"] == size[r["doc_id"]] and r["source_size"] == total[source]
        assert r["target"] == pytest.approx(wanted[source])
        assert r["taken"] in (0, r["size"], 2 * r["size"])
        taken[source] += r["taken"]
    assert sum(taken.values()) <= 1.5 * sum(size) + 1e-6
    for s in total:
        assert abs(taken[s] - wanted[s]) <= tolerance


def test_sources_come_near_their_targets(spark):
    sources = [("hot" if i % 3 else f"s{i % 7}") if i % 11 else None for i in range(900)]
    texts = [" ".join(["word"] * (1 + i * 7 % 40)) for i in range(900)]
    docs = documents(spark, texts, source=sources)
    rows = mixing.mix_sizes(docs).collect()
    assert len(rows) == 900
    check(rows, texts, sources, tolerance=80)
    assert sorted(rows) == sorted(mixing.mix_sizes(docs.repartition(5)).collect())


def test_odd_rows(spark):
    sources = [None if i % 4 == 0 else f"s{i % 3}" for i in range(len(ODD_TEXTS))]
    rows = mixing.mix_sizes(documents(spark, ODD_TEXTS, source=sources)).collect()
    check(rows, ODD_TEXTS, sources, tolerance=10)


def test_mixed_documents_repeat_as_counted(spark):
    texts = [f"{i} some words here" for i in range(60)]
    docs = documents(spark, texts, source=["a" if i < 50 else "b" for i in range(60)])
    counts = {r["doc_id"]: r["taken"] // 4 for r in mixing.mix_sizes(docs).collect()}
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    got = {r["doc_id"]: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    assert got == {i: n for i, n in counts.items() if n}


def test_nothing_to_mix(spark):
    docs = documents(spark, [None, ""], source=["a", None])
    assert [r["taken"] for r in mixing.mix_sizes(docs).collect()] == [0, 0]
    assert mixing.mix_sizes(docs.limit(0)).count() == mixing.mix_documents(docs.limit(0)).count() == 0
