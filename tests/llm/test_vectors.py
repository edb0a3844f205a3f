"""Near-duplicate vectors against all cosines."""

from __future__ import annotations

import numpy as np
import pytest

from lodestream.llm import tasks, vectors
from lodestream.llm.prefix_tree import Groups


def brute_force(rows: list) -> dict:
    good = [v is not None and len(v) and all(x is not None and np.isfinite(x) for x in v) and any(v) for _, v in rows]
    unit = [np.array(v, float) / np.linalg.norm(v) if g else None for (_, v), g in zip(rows, good, strict=True)]
    groups, links = Groups(len(rows)), [0] * len(rows)
    for i in range(len(rows)):
        for j in range(i):
            if good[i] and good[j] and len(unit[i]) == len(unit[j]) and unit[i] @ unit[j] >= 0.9:
                groups.union(i, j)
                links[i] += 1
                links[j] += 1
    least = {}
    for i, (vec_id, _) in enumerate(rows):
        least[groups.find(i)] = min(vec_id, least.get(groups.find(i), vec_id))
    return {vec_id: (links[i], least[groups.find(i)]) for i, (vec_id, _) in enumerate(rows)}


@pytest.mark.parametrize("max_part", [4000, 25])
def test_links_and_groups(spark, monkeypatch, max_part):
    monkeypatch.setattr(tasks, "MAX_PART", max_part)
    rng = np.random.default_rng(3)
    base = rng.normal(size=(120, 32))
    near = np.concatenate([base[:40] + rng.normal(scale=s, size=(40, 32)) for s in (0.05, 0.2, 0.45)])
    hot = base[50] + rng.normal(scale=0.1, size=(60, 32))
    values = [list(map(float, np.float32(v))) for v in (*base, *near, *hot, base[7], base[7], 3 * base[8])]
    values += [None, [], [0.0] * 32, [float("nan")] * 32, [None] * 32, [1.0, 2.0], [2.0, 4.0]]
    rows = list(enumerate(values))
    docs = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<float>, key int")
    got = {r["vec_id"]: r for r in vectors.link_vectors(docs).collect()}
    wanted = brute_force(rows)
    assert len(got) == len(wanted)
    same = sum((got[i]["n_links"], got[i]["component_id"]) == wanted[i] for i in wanted)
    assert same >= 0.97 * len(wanted)
    assert sum(r["n_links"] for r in got.values()) >= 0.98 * sum(n for n, _ in wanted.values())
    assert all(got[i]["n_links"] <= wanted[i][0] and got[i]["kept"] == (got[i]["component_id"] == i) for i in wanted)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert vectors.link_vectors(docs).count() == 0
