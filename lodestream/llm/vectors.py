"""Near-duplicate embeddings by counting collisions on one-dimensional projections.

All vectors are projected on many random lines and sorted along each. At both ends of a line
vectors are sparse, so only there is a collision telling: two vectors collide where both lie
beyond the same mark and within a window of each other. Pairs that collide as often as pairs
at the limit nearly always do are verified by their exact cosine.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestream.llm.common import cut_lineage
from lodestream.llm.graph import connected_components
from lodestream.llm.prefix_tree import Groups
from lodestream.llm.tasks import compare_groups
from lodestream.plans.tables import read_table

COSINE = 0.9
# Ends of lines that a vector lies in on average, and vectors in each such end.
ENDS_PER_VECTOR, VECTORS_PER_END = 20, 128
RECALL = 0.995
FOLD = 256
BLOCK = 1024


def plan_lines(vectors: int) -> tuple[int, float, float, int]:
    """Number of lines, the mark, the window and the collisions that a pair must have.

    A projection of a unit vector on a random line is standard normal. For two vectors at the
    limit the joint tail gives the mean number of shared ends, and a Poisson law the count
    that the wanted recall allows.
    """
    normal = NormalDist()
    share = min(0.02, max(VECTORS_PER_END / max(vectors, 1), 0.0005))
    lines, mark = math.ceil(ENDS_PER_VECTOR / (2 * share)), normal.inv_cdf(1 - share)
    spread = math.sqrt(1 - COSINE ** 2)
    steps = np.linspace(mark, mark + 6, 600)
    density = np.array([normal.pdf(x) * (1 - normal.cdf((mark - COSINE * x) / spread)) for x in steps])
    mean = 2 * lines * float(density.sum() * (steps[1] - steps[0]))
    least, missed = 0, math.exp(-mean)
    while missed <= 1 - RECALL:
        least += 1
        missed += math.exp(-mean) * mean ** least / math.factorial(least)
    return lines, mark, 4 * math.sqrt(2 - 2 * COSINE), max(1, least)


def _units(column: pd.Series) -> np.ndarray:
    raw = np.stack([np.frombuffer(v, dtype="<f4") for v in column]).astype(np.float64)
    raw /= np.abs(raw).max(axis=1, keepdims=True)
    return raw / np.linalg.norm(raw, axis=1, keepdims=True)


def distinct_vectors(embeddings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All rows with the key of their vector (null: not usable), and the usable vectors once
    each with their number of ``copies``."""
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            packed = []
            for vector in batch["embedding"]:
                values = None if vector is None else np.array(vector, dtype=np.float64).astype("<f4") + np.float32(0)
                good = values is not None and len(values) and np.isfinite(values).all() and values.any()
                packed.append(values.tobytes() if good else None)
            yield pd.DataFrame({"vec_id": batch["vec_id"], "vector": packed})

    # As text, ids stay exact in pandas when one is null.
    rows = cut_lineage(embeddings.select(F.col("vec_id").cast("long").cast("string"), "embedding")
                       .mapInPandas(pack, "vec_id string, vector binary").withColumn("vec_id", F.col("vec_id").cast("long"))
                       .withColumn("key", F.when(F.col("vector").isNotNull(), F.xxhash64("vector"))))
    once = cut_lineage(rows.where("key IS NOT NULL").groupBy("key").agg(
        F.first("vector").alias("vector"), F.count("*").alias("copies")))
    return rows.drop("vector"), once


def find_links(once: DataFrame) -> DataFrame:
    """Links ``a, b`` between keys that connect the vectors found to be near each other."""
    lines, mark, window, least = plan_lines(once.count())

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[int, np.ndarray] = {}
        for batch in batches:
            for size, same in batch.groupby(batch["vector"].map(len)):
                if size not in known:
                    known[size] = np.random.default_rng(size).standard_normal((size // 4, lines)).astype(np.float32)
                for start in range(0, len(same), 512):
                    rows = same.iloc[start:start + 512]
                    values = _units(rows["vector"]).astype(np.float32) @ known[size]
                    owner, line = np.nonzero(np.abs(values) > mark)
                    value = values[owner, line]
                    end = (2 * line + (value > 0)) * 1_000_000 + size // 4
                    marks = np.zeros((len(rows), FOLD), dtype=np.uint8)
                    np.add.at(marks, (owner, end // 1_000_000 % FOLD), 1)
                    yield pd.DataFrame({"end": end, "at": np.abs(value), "key": rows["key"].to_numpy()[owner],
                                        "vector": rows["vector"].to_numpy()[owner],
                                        "marks": [marks[i].tobytes() for i in owner]})

    def collide(rows: pd.DataFrame, split: int | None) -> pd.DataFrame:
        units, at, keys = _units(rows["vector"]), rows["at"].to_numpy(), rows["key"].to_numpy()
        # Shared ends of two vectors, counted in folded form: never fewer than there are.
        marks = np.stack([np.frombuffer(m, dtype=np.uint8) for m in rows["marks"]]).astype(np.float32)
        groups, links = Groups(len(rows)), []
        for i in range(0, len(rows), BLOCK):
            for j in range(0, i + BLOCK, BLOCK):
                passed = marks[i:i + BLOCK] @ marks[j:j + BLOCK].T >= least
                passed &= np.abs(at[i:i + BLOCK, None] - at[None, j:j + BLOCK]) <= window
                passed &= units[i:i + BLOCK] @ units[j:j + BLOCK].T >= COSINE
                for a, b in zip(*np.nonzero(np.tril(passed, -1) if i == j else passed), strict=True):
                    a, b = groups.find(i + int(a)), groups.find(j + int(b))
                    if a != b:
                        groups.parent[a] = b
                        links.append((keys[a], keys[b]))
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    ends = cut_lineage(once.mapInPandas(project, "end long, at float, key long, vector binary, marks binary"))
    sizes = ends.groupBy("end").agg(F.count("*").alias("members")).where("members > 1")
    return compare_groups(ends, sizes, "end", "key", collide, "a long, b long")


def count_links(once: DataFrame, joined: DataFrame) -> DataFrame:
    """``key, others`` for linked vectors: how many rows of other vectors are linked to it.

    Links never leave a component, so comparing within components finds all of them.
    """
    def count(rows: pd.DataFrame, split: int | None) -> pd.DataFrame:
        units, copies = _units(rows["vector"]), rows["copies"].to_numpy()
        others = np.zeros(len(rows), dtype=np.int64)
        second = np.arange(len(rows)) >= (split or 0)
        for i in range(0, len(rows), BLOCK):
            for j in range(0, len(rows), BLOCK):
                near = units[i:i + BLOCK] @ units[j:j + BLOCK].T >= COSINE
                if split is not None:
                    near &= second[i:i + BLOCK, None] != second[None, j:j + BLOCK]
                elif i == j:
                    np.fill_diagonal(near, False)
                others[i:i + BLOCK] += near @ copies[j:j + BLOCK]
        return pd.DataFrame({"key": rows["key"], "others": others})

    members = once.join(joined, "key")
    sizes = joined.groupBy("component").agg(F.count("*").alias("members"))
    return (compare_groups(members, sizes, "component", "key", count, "key long, others long")
            .groupBy("key").agg(F.sum("others").alias("others")))


def link_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id, embedding`` -> ``vec_id, n_links, component_id, kept`` for every row.

    Linked are vectors with a cosine of 0.9 or more, in double precision, equal ones too.
    Null, empty and zero vectors and those with null or non-finite components are linked with
    nothing; vectors of different lengths neither. ``kept`` marks the smallest id of each
    component. Other columns are ignored.
    """
    rows, once = distinct_vectors(embeddings)
    joined = connected_components(find_links(once)).toDF("key", "component")
    counted = count_links(once, joined)
    known = cut_lineage(once.drop("vector").join(joined, "key", "left").join(counted, "key", "left").select(
        "key", F.coalesce("component", "key").alias("component"),
        (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    usable = rows.where("key IS NOT NULL").join(known, "key")
    least = usable.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    linked = usable.join(least, "component").select("vec_id", "n_links", "component_id")
    alone = rows.where("key IS NULL").select("vec_id", F.lit(0).cast("long").alias("n_links"),
                                             F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def run_near_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Links and groups of near-equal embeddings."""
    return link_vectors(read_table(spark, tables, "embeddings"))
