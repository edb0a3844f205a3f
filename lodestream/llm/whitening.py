"""Whitening of embeddings: uncorrelated leading components of unit variance.

Tasks add up sums and centred products of their own vectors, so only matrices of the size of
one covariance leave them. The components of that matrix are found on the driver and sent to
all tasks, which project their vectors on them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestream.llm.common import cut_lineage
from lodestream.llm.eigen import leading_components
from lodestream.plans.tables import read_table

COMPONENTS = 16
# Steps of the grid per unit, and the grid value of zero.
STEPS, ORIGIN = 64, 1_000_000
# Components with less than this share of the total variance have none but rounding errors.
LEAST_SHARE = 1e-12
# Vectors turned into one matrix at a time.
BLOCK = 4096
WHITENED = "vec_id long, deviation decimal(38,0), whitened array<double>"


def grid_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id, embedding`` -> ``vec_id, x``: entries as whole steps of a grid.

    Left out are vectors that are null, empty or hold null or non-finite entries, and those of
    another length than most (of equally frequent lengths the longest counts).
    """
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    usable = embeddings.where((F.size("embedding") > 0) & finite)
    length = usable.groupBy(F.size("embedding").alias("length")).count().agg(
        F.max_by("length", F.struct("count", "length"))).first()[0]
    return usable.where(F.size("embedding") == (length or 0)).select(
        F.col("vec_id").cast("long"),
        F.transform("embedding", lambda c: F.floor(c.cast("double") * STEPS) + ORIGIN).alias("x"))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for start in range(0, len(batch), BLOCK):
            part = batch.slice(start, BLOCK)
            yield part, part["x"].flatten().to_numpy().reshape(len(part), -1)


def add_up(vectors: DataFrame, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum of ``measure(block)`` over all blocks of ``x``: each task adds up its own, and the
    tasks' sums are added entry by entry."""
    def measure_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for _, block in _blocks(batches):
            found = measure(block).ravel()
            total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_pydict({"at": np.arange(len(total)), "value": total})

    rows = vectors.select("x").mapInArrow(measure_task, f"at long, value {kind}").groupBy("at").agg(F.sum("value"))
    return np.array([value for _, value in sorted(map(tuple, rows.collect()))])


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> tuple[DataFrame, dict]:
    """``vec_id, x`` (whole numbers) -> ``vec_id, deviation, whitened`` for every row.

    Fitted on each distinct vector once. ``deviation`` is the exact sum of (n*x - S)^2 over the
    dimensions, n being the number of distinct vectors and S their sum; ``whitened`` has one
    value for each of the leading ``components``, null where a component has no variance. Also
    returned: ``n``, the ``explained`` share of each component, and ``identity_error``, the
    largest difference between the whitened vectors' covariance and the identity. Repeated
    rows come out one by one; an empty table gives no rows.
    """
    once = cut_lineage(vectors.select("x").distinct())
    n = once.count()
    if not n:
        return vectors.select("vec_id").mapInArrow(lambda batches: iter(()), WHITENED), {
            "n": 0, "explained": [], "identity_error": None}
    sums = add_up(once, lambda x: x.sum(axis=0), "long")
    size = len(sums)

    def centred(x: np.ndarray) -> np.ndarray:
        return (n * x - sums) / n

    products = add_up(once, lambda x: centred(x).T @ centred(x), "double").reshape(size, size)
    covariance = (products + products.T) / (2 * n)
    variances, axes = leading_components(covariance, min(components, size))
    trace = float(covariance.trace())
    varied = variances > LEAST_SHARE * trace
    projection = axes[:, varied] / np.sqrt(variances[varied])

    def gram(x: np.ndarray) -> np.ndarray:
        values = centred(x) @ projection
        return values.T @ values

    error = None
    if varied.any():
        found = add_up(once, gram, "double").reshape(len(projection.T), -1) / n
        error = float(np.abs(found - np.eye(len(found))).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, x in _blocks(batches):
            steps = n * x - sums
            # Beyond 64 bits the squares are added as Python's own whole numbers.
            if np.abs(steps).max() >= (2**63 / size) ** 0.5:
                steps = steps.astype(object)
            values = np.full((len(x), len(variances)), np.nan)
            values[:, varied] = centred(x) @ projection
            flat = pa.array(values.ravel(), from_pandas=True)
            yield pa.RecordBatch.from_pydict({
                "vec_id": part["vec_id"],
                "deviation": pa.array([Decimal(int(d)) for d in (steps * steps).sum(axis=1)], pa.decimal128(38, 0)),
                "whitened": pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * len(variances), flat)})

    return vectors.select("vec_id", "x").mapInArrow(project, WHITENED), {
        "n": n, "explained": [float(v) / trace if trace else 0.0 for v in variances], "identity_error": error}


def run_whitening(spark: SparkSession, tables: str) -> DataFrame:
    """Whitened embeddings, one row per vector and component."""
    rows, fit = whiten(grid_vectors(read_table(spark, tables, "embeddings")))
    explained = F.array(*map(F.lit, fit["explained"])).cast("array<double>")
    # A deviation that a long cannot hold is null.
    return (rows.select("vec_id", F.expr("try_cast(deviation AS long)").alias("deviation"), F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(fit["n"]).cast("long").alias("n"), "deviation", "whitened",
                    F.get(explained, F.col("at")).alias("explained"),
                    F.lit(fit["identity_error"]).cast("double").alias("identity_error")))
