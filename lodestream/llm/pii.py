"""Personal data by bootstrapped contextual extraction, in Spark's own functions.

Emails, IP addresses, card and phone numbers of a known form are the seeds. The words in
front of them are patterns; a pattern that nearly always announces one kind is trusted, and
numbers of unknown form behind trusted patterns are found as new identifiers of that kind,
which in turn strengthen further patterns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestream.llm.arrays import bind, cut, running, text_blocks
from lodestream.llm.common import cut_lineage
from lodestream.plans.tables import read_table

KINDS = ("email", "ip", "card", "phone")
# Each form starts only where a run of its characters starts, and lengths are fixed by
# look-around, so no text makes the search slow or deep.
EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
IP_PARTS = r"^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(\.0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$"
CARD = r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){12,18}(?![ -]?[0-9])"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
# Numbers of six characters or more in any grouping: what a trusted pattern may announce.
NUMBER = r"\(?[0-9][ ().0-9-]{4,}[0-9]"

CONTEXT_WORDS = 2
MIN_INSTANCES, MIN_CONFIDENCE, ROUNDS = 8, 0.9, 2
SPANS = "array<struct<start:int,end:int,value:string,context:string>>"
# A table of row keys up to this many rows (about 30 MB) is sent to all executors.
MAX_BROADCAST_ROWS = 1_000_000


def locate(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches: start, end (code points), value and the words before."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    # The stretches between matches give their places and contexts.
    pairs = F.filter(F.arrays_zip(F.split(text, pattern).alias("gap"), found.alias("value")), lambda x: x["value"].isNotNull())
    ends = lambda pairs: running(F.transform(pairs, lambda x: (F.length(x["gap"]) + F.length(x["value"])).cast("long")),
                                 lambda a, b: a + b)
    spans = bind(pairs, lambda pairs: F.zip_with(pairs, ends(pairs), lambda x, end: F.struct(
        (end - F.length(x["value"])).cast("int").alias("start"), end.cast("int").alias("end"), x["value"].alias("value"),
        F.lower(F.substring_index(F.rtrim(x["gap"]), " ", -CONTEXT_WORDS)).alias("context"))))
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast(SPANS))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def known_forms(text: Column) -> dict[str, Column]:
    """Spans of each kind whose form and check digits are right."""
    size = lambda x: F.length(_digits(x["value"]))
    return {
        "email": F.when(F.contains(text, F.lit("@")), locate(text, EMAIL)).otherwise(F.array().cast(SPANS)),
        "ip": F.filter(locate(text, IP), lambda x: x["value"].rlike(IP_PARTS)),
        "card": F.filter(locate(text, CARD), lambda x: F.call_function("luhn_check", _digits(x["value"]))),
        "phone": F.when(F.contains(text, F.lit("+")), F.filter(locate(text, PHONE), lambda x: size(x).between(9, 15)))
        .otherwise(F.array().cast(SPANS)),
    }


def without_overlaps(spans: Column, taken: Column) -> Column:
    """The ``spans`` that share no character with one of ``taken``, in order.

    In one sorted sweep: a span is free if all taken ones that start before its end also end
    before its start.
    """
    none = F.lit(None).cast(SPANS[6:-1])
    marks = F.sort_array(F.concat(
        F.transform(taken, lambda t: F.struct(t["start"].alias("at"), F.lit(1).alias("turn"), t["end"].cast("long").alias("reach"),
                                              none.alias("span"))),
        F.transform(spans, lambda s: F.struct(s["end"].alias("at"), F.lit(0).alias("turn"), F.lit(0).cast("long").alias("reach"),
                                              s.alias("span")))))
    swept = bind(marks, lambda marks: F.zip_with(marks, running(marks["reach"], F.greatest), lambda m, reach: F.when(
        reach <= m["span"]["start"], m["span"])))
    return F.when((F.size(spans) > 0) & (F.size(taken) > 0), F.filter(swept, lambda s: s.isNotNull())).otherwise(spans)


def find_forms(docs: DataFrame) -> DataFrame:
    """Per row its key, the spans of each kind, and all other long numbers; without the text."""
    text = F.coalesce("text", F.lit(""))
    forms = known_forms(text)
    numbers = F.when(text.rlike("[0-9]"), locate(text, NUMBER)).otherwise(F.array().cast(SPANS))
    rows = cut_lineage(docs.select(F.xxhash64("doc_id", "text").alias("row_key"), "doc_id",
                                   *[forms[k].alias(k) for k in KINDS], numbers.alias("number")))
    return rows.withColumn("number", without_overlaps(F.col("number"), F.concat(*KINDS)))


def _trusted_patterns(known: DataFrame) -> DataFrame:
    """``context, kind, confidence`` of the patterns that announce one kind.

    Confidence is the share of that kind among all that speaks for or against it. Other kinds
    speak against it, and so do numbers that mostly follow patterns without a kind, such as
    round amounts. Other numbers of no kind yet do not: they are what the pattern is to explain.
    """
    total = F.sum("instances").over(Window.partitionBy("context"))
    likely = (known.where("kind IS NOT NULL").groupBy("context", "kind").agg(F.count("*").alias("instances"))
              .withColumn("total", total)
              .where((F.col("instances") >= MIN_INSTANCES) & (F.col("instances") >= MIN_CONFIDENCE * F.col("total"))))
    unknown = known.where("kind IS NULL").select("context", "value")
    behind = unknown.join(likely.select("context"), "context")
    strays = (behind.groupBy("value").agg(F.count("*").alias("likely"))
              .join(unknown.groupBy("value").agg(F.count("*").alias("patterns")), "value")
              .where("patterns > 2 * likely").select("value"))
    against = behind.join(strays, "value").groupBy("context").agg(F.count("*").alias("against"))
    confidence = F.col("instances") / (F.col("total") + F.coalesce("against", F.lit(0)))
    return (likely.join(against, "context", "left").select("context", "kind", confidence.alias("confidence"))
            .where(F.col("confidence") >= MIN_CONFIDENCE))


def discover(forms: DataFrame) -> DataFrame:
    """``value, kind`` of numbers that trusted patterns announce.

    A number follows several patterns and takes the kind that they support best.
    """
    def tagged(kind: str) -> Column:
        name = F.lit(kind if kind in KINDS else None).cast("string")
        return F.transform(kind, lambda x: F.struct(name.alias("kind"), x["context"].alias("context"), x["value"].alias("value")))

    seen = cut_lineage(forms.select(F.explode(F.concat(*map(tagged, [*KINDS, "number"]))).alias("x")).select("x.*")
                       .where("context <> ''").groupBy("kind", "context", "value").count())
    found = seen.where("kind IS NULL").select("value", F.lit("").alias("new_kind")).limit(0)
    for _ in range(ROUNDS):
        known = seen.join(found, "value", "left").select(
            "context", "value", F.coalesce("kind", "new_kind").alias("kind"), F.col("kind").isNull().alias("open"))
        trusted = _trusted_patterns(known)
        support = (known.where("open").select("context", "value").join(trusted, "context")
                   .groupBy("value", "kind").agg((1 - F.exp(F.sum(F.log(1.0001 - F.col("confidence"))))).alias("score")))
        found = cut_lineage(support.groupBy("value").agg(F.max_by("kind", F.struct("score", "kind")).alias("new_kind")))
    return found.withColumnRenamed("new_kind", "kind")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id, text`` -> ``row_key, doc_id``, the spans of each kind, and ``added`` spans.

    Null and empty texts have none. Repeated rows are searched one by one and share their
    added spans; other columns are ignored.
    """
    forms = find_forms(docs)
    found = discover(forms)
    added = (forms.select("row_key", F.explode("number").alias("x")).select("row_key", "x.*").join(found, "value")
             .groupBy("row_key").agg(F.array_sort(F.collect_set(F.struct("kind", "start", "end"))).alias("added")))
    return (forms.join(added, "row_key", "left")
            .withColumn("added", F.coalesce("added", F.array().cast("array<struct<kind:string,start:int,end:int>>"))))


def _labelled(kind: str) -> Column:
    return F.transform(kind, lambda x: F.struct(F.lit(KINDS.index(kind)).alias("place"), x["start"].alias("start"),
                                                x["end"].alias("end")))


def _written(spans: Column) -> Column:
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.array_sort(spans), lambda x: F.concat_ws(
        ":", F.get(kinds, x["place"]), x["start"], x["end"])), ",")


def _all_spans() -> Column:
    place = lambda kind: F.array_position(F.array(*map(F.lit, KINDS)), kind).cast("int") - 1
    return F.concat(*map(_labelled, KINDS), F.transform("added", lambda x: F.struct(
        place(x["kind"]).alias("place"), x["start"].alias("start"), x["end"].alias("end"))))


def _masked(text: Column, spans: Column) -> Column:
    """The text with the name of its kind for each span; where two overlap, the first covers both."""
    names = F.array(*[F.lit(f"[{k}]") for k in KINDS])
    ordered = F.sort_array(F.transform(spans, lambda x: F.struct(x["start"], x["end"], x["place"])))

    def hide(spans: Column, reach: Column, blocks: Column) -> Column:
        def piece(x: Column, i: Column) -> Column:
            before = F.coalesce(F.get(reach, i - 1), F.lit(0))
            return F.when(x["start"] < before, "").otherwise(
                F.concat(cut(blocks, before, x["start"]), F.get(names, x["place"])))

        rest = F.substr(text, (F.get(reach, F.size(reach) - 1) + 1).cast("int"))
        return F.concat(F.array_join(F.transform(spans, piece), ""), rest)

    return bind(ordered, lambda spans: bind(
        running(F.transform(spans, lambda x: x["end"].cast("long")), F.greatest),
        lambda reach: bind(text_blocks(text), lambda blocks: hide(spans, reach, blocks))))


def mask_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with each span of their text replaced by its kind in brackets."""
    spans = (find_personal_data(docs).select("row_key", _all_spans().alias("spans")).where(F.size("spans") > 0)
             .dropDuplicates(["row_key"]))
    spans = cut_lineage(spans)
    if spans.count() <= MAX_BROADCAST_ROWS:
        spans = F.broadcast(spans)
    rows = (docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("row_key"))
            .join(spans, "row_key", "left"))
    masked = F.when(F.col("spans").isNotNull(), _masked(F.col("row.text"), F.col("spans"))).otherwise(F.col("row.text"))
    return rows.select(*[(masked if c == "text" else F.col("row")[c]).alias(c) for c in docs.columns])


def run_pii(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data of every document: counts by kind and all spans."""
    base = F.concat(*map(_labelled, KINDS))
    return find_personal_data(read_table(spark, tables, "documents")).select(
        "doc_id", *[F.size(k).cast("long").alias(f"n_{k}") for k in KINDS],
        F.sha2(_written(base), 256).alias("base_sha256"), _written(_all_spans()).alias("spans"))
