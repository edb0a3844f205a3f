"""The shingle join against comparing every pair."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from lodestream.llm import prefix_tree, shingle_join, tasks
from lodestream.llm.graph import connected_components
from tests.llm.rows import ODD_TEXTS, documents


def shingles(text: str | None) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def components(sets: list[set]) -> list[int]:
    groups = prefix_tree.Groups(len(sets))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                groups.union(max(groups.find(i), groups.find(j)), min(groups.find(i), groups.find(j)))
    return [min(j for j in range(len(sets)) if groups.find(j) == groups.find(i)) for i in range(len(sets))]


def near_copies(seed: int, count: int = 150) -> list[str]:
    rng = random.Random(seed)
    passage = " ".join(f"p{i}" for i in range(60))
    texts = []
    for _ in range(count):
        if texts and rng.random() < 0.6:
            words = rng.choice(texts).split()
            for _ in range(rng.randint(0, 1 + len(words) // 60)):
                words[rng.randrange(len(words))] = f"new{rng.random()}"
        else:
            words = [f"w{rng.randint(0, 900)}" for _ in range(rng.randint(1, 200))] + passage.split() * (rng.random() < 0.5)
        texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize("max_part", [4000, 15])
def test_every_link_is_found(spark, monkeypatch, max_part):
    monkeypatch.setattr(tasks, "MAX_PART", max_part)
    texts = [*near_copies(max_part), *ODD_TEXTS, "A b C d", "a B c d"]
    sets = [shingles(t) for t in texts]
    rows = sorted(shingle_join.link_documents(documents(spark, texts)).collect(), key=lambda r: r["doc_id"])
    assert [r["n_shingles"] for r in rows] == [len(s) for s in sets]
    assert [r["component_id"] for r in rows] == components(sets)


def test_prefix_tree_joins_what_pairs_join():
    rng = np.random.default_rng(1)
    for split in (None, 20):
        sets = [np.unique(rng.integers(0, 25, 18)).astype(np.uint64) for _ in range(60)]
        groups = prefix_tree.Groups(60)
        for a, b in prefix_tree.linked_sets(sets, 80, split):
            groups.union(a, b)
        wanted = prefix_tree.Groups(60)
        for i in range(60):
            for j in range(i):
                across = split is None or (j < split <= i)
                if across and 100 * len(np.intersect1d(sets[i], sets[j])) >= 80 * len(np.union1d(sets[i], sets[j])):
                    wanted.union(i, j)
        same = lambda g: [[g.find(i) == g.find(j) for j in range(60)] for i in range(60)]
        assert same(groups) == same(wanted)


def test_one_document_of_each_group_stays(spark):
    texts = ["the same few words in here", "The same few words in here", None, "", "other words"]
    docs = documents(spark, texts).withColumn("row_key", F.lit("own"))
    kept = shingle_join.keep_one_per_group(docs.union(docs))
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"], r["row_key"]) for r in kept.collect()) == [(i, "own") for i in (0, 2, 3, 4)]


def test_one_document_stays_where_ids_repeat_or_are_missing(spark):
    words = [" ".join(f"{group}{i}" for i in range(80)) for group in "abc"]
    rows = [(7, words[0]), (7, f"{words[0]} more"), (8, f"{words[0]} end"), (None, words[1]), (None, f"{words[1]} more"),
            (7, words[2]), (None, f"{words[2]} more")]
    kept = shingle_join.keep_one_per_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["text"][0], r["doc_id"]) for r in kept) == [("a", 7), ("b", None), ("c", 7)]


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    rows = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert rows == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 160), 100)}


def test_empty_table(spark):
    assert shingle_join.link_documents(documents(spark, ["x"]).limit(0)).count() == 0
