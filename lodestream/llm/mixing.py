"""Mix sources to target weights by weighted fair queueing.

Every source is a queue of its documents in shuffled order. A document finishes at the
virtual time ``words of its source so far / target of its source``; a second pass over a
source follows the first. Taking all copies in order of finish time until the total budget
is spent serves every source in proportion to its target.

Running sums are built from slices: sums per slice first, then sums within a slice, so a
source that holds most rows is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestream.llm.common import WORD_CLASS, cut_lineage
from lodestream.plans.tables import read_table

WEIGHTS = (3.0, 1.0, 2.0)
ROWS_PER_SLICE = 20_000
# A table of sources up to this many rows (under 10 MB) is sent to all executors.
MAX_BROADCAST_SOURCES = 50_000


def word_count(text: Column) -> Column:
    """Words between white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(f"{WORD_CLASS}+")), F.lit(0)).cast("long")


def shuffle_key() -> Column:
    """A document's fixed place in its source's shuffled order."""
    return F.xxhash64(F.lit("mix"), "doc_id", "text")


def source_targets(sources: DataFrame, *, weights: tuple[float, ...] = WEIGHTS, budget_share: float = 1.5,
                   max_repeats: float = 2.0) -> DataFrame:
    """``source, source_size`` -> the same with ``target``.

    Sources in code-point order, null last, take the weights in turn and share
    ``budget_share`` of all words. No target exceeds ``max_repeats`` times its source; the
    excess goes to the others by weight. In order of cap per weight the sources that reach
    their cap come first, so one running sum finds the common level of the rest.
    """
    everything = Window.partitionBy()
    place = F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    by_cap = Window.orderBy("cap_per_weight", F.col("source").asc_nulls_last())
    return (
        sources.withColumn("weight", weight)
        .withColumn("cap", F.col("source_size") * F.lit(float(max_repeats)))
        .withColumn("cap_per_weight", F.col("cap") / F.col("weight"))
        .withColumn("capped", F.sum("cap").over(by_cap.rowsBetween(Window.unboundedPreceding, 0)) - F.col("cap"))
        .withColumn("open_weight", F.sum("weight").over(by_cap.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("budget", F.sum("source_size").over(everything) * F.lit(float(budget_share)))
        .withColumn("level", (F.col("budget") - F.col("capped")) / F.col("open_weight"))
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("cap_per_weight"), F.col("level"))).over(everything))
        .withColumn("target", F.least(F.col("cap"), F.col("level") * F.col("weight")))
        .select("source", "source_size", "target")
    )


def _running_sum(rows: DataFrame, keys: list[str], slice_: Column, order: list[str], value: str,
                 name: str) -> DataFrame:
    """Add the running sum of ``value`` in ``order`` per ``keys``; ties share one sum.
    ``slice_`` must rise with ``order``."""
    rows = rows.withColumn("slice", slice_)
    sums = rows.groupBy(*keys, "slice").agg(F.sum(value).alias("slice_sum"))
    before = Window.partitionBy(*keys).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(*[F.col(k).alias(f"sum_{k}") for k in [*keys, "slice"]],
                       F.coalesce(F.sum("slice_sum").over(before), F.lit(0)).alias("before"))
    same = [F.col(k).eqNullSafe(F.col(f"sum_{k}")) for k in [*keys, "slice"]]
    within = F.sum(value).over(Window.partitionBy(*keys, "slice").orderBy(*order))
    return (rows.withColumn("within", within).join(sums, same)
            .withColumn(name, F.col("before") + F.col("within"))
            .drop("slice", "within", "before", *[f"sum_{k}" for k in [*keys, "slice"]]))


def plan_mix(sizes: DataFrame, **options: float) -> DataFrame:
    """``source, size, place`` per document -> per source its size, target, and the last
    ``place`` that the mix takes on the first and on the second pass (null: none)."""
    rows = sizes.count()
    slices = max(2, rows // ROWS_PER_SLICE)
    targets = source_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), **options)
    queues = _running_sum(sizes.where("size > 0"), ["source"], F.shiftright("place", 64 - slices.bit_length()),
                          ["place"], "size", "so_far")
    per_source = targets.withColumnRenamed("source", "target_source")
    queues = cut_lineage(
        queues.join(per_source, F.col("source").eqNullSafe(F.col("target_source")))
        .select("source", "size", "place", (F.col("so_far") / F.col("target")).alias("first"),
                ((F.col("so_far") + F.col("source_size")) / F.col("target")).alias("second")))
    copies = queues.select("size", F.explode(F.array("first", "second")).alias("finish"))
    # Nearly all of the budget is spent by time 1; later times are packed ever closer.
    packed = F.when(F.col("finish") <= 1, F.col("finish")).otherwise(1 + F.log("finish"))
    ordered = _running_sum(copies, [], F.floor(packed * slices), ["finish"], "size", "spent")
    budget = targets.agg(F.sum("target")).first()[0] or 0.0
    last = ordered.where(F.col("spent") <= budget * (1 + 1e-12)).agg(F.max("finish")).first()[0] or 0.0
    ends = queues.groupBy(F.col("source").alias("end_source")).agg(
        F.max(F.when(F.col("first") <= last, F.col("place"))).alias("first_end"),
        F.max(F.when(F.col("second") <= last, F.col("place"))).alias("second_end"))
    return cut_lineage(targets.join(ends, F.col("source").eqNullSafe(F.col("end_source")), "left")
                       .drop("end_source"))


def with_copies(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` (0, 1 or 2) to rows that have
    ``source`` and ``place``."""
    plan = plan.withColumnRenamed("source", "plan_source")
    if plan.count() <= MAX_BROADCAST_SOURCES:
        plan = F.broadcast(plan)
    taken = [F.coalesce(F.col("place") <= F.col(end), F.lit(False)).cast("int") for end in ("first_end", "second_end")]
    return (rows.join(plan, F.col("source").eqNullSafe(F.col("plan_source")))
            .withColumn("copies", taken[0] + taken[1])
            .drop("plan_source", "first_end", "second_end"))


def measure_sizes(docs: DataFrame) -> DataFrame:
    """Id, source, words and shuffled place of every document, stored once."""
    return cut_lineage(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                                   shuffle_key().alias("place")))


def mix_sizes(docs: DataFrame, **options: float) -> DataFrame:
    """``doc_id, text, source`` -> per row its words, its source's words and target, and the
    words that the mix takes (``taken``: 0, 1 or 2 times its size).

    Null and empty texts have size 0 and are never taken. Rows that agree in id and text are
    taken together. A null source is a source of its own. An empty table gives an empty one.
    The same documents always give the same mix.
    """
    sizes = measure_sizes(docs)
    return with_copies(sizes, plan_mix(sizes, **options)).select(
        "doc_id", "size", "source_size", F.coalesce("target", F.lit(0.0)).alias("target"),
        F.when(F.col("size") > 0, F.col("size") * F.col("copies")).otherwise(F.lit(0)).cast("long").alias("taken"))


def mix_documents(docs: DataFrame, **options: float) -> DataFrame:
    """The mixed documents themselves: each row of ``docs`` as often as the mix takes it,
    with its own columns. Only the plan per source is joined, so no text is shuffled."""
    plan = plan_mix(measure_sizes(docs), **options)
    placed = docs.select(F.struct(*docs.columns).alias("row"), "source", shuffle_key().alias("place"))
    return (with_copies(placed, plan).where("copies > 0")
            .select("row", F.explode(F.expr("sequence(1, copies)")).alias("copy")).select("row.*"))


def run_mix(spark: SparkSession, tables: str) -> DataFrame:
    """What a mix of one and a half times the corpus takes of every document."""
    return mix_sizes(read_table(spark, tables, "documents"))
