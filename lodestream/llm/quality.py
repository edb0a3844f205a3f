"""Line-first quality rules, in Spark's own functions.

Every line is judged by itself: lines of symbols, shouting, navigation, boilerplate and
repeated lines fail. They are removed, and a document that loses too much of its text with
them is rejected, as is one that is very short or made of repeated phrases.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestream.llm.common import WORD_CLASS
from lodestream.plans.tables import read_table

SYMBOLS = r"[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# A document must keep this share of its characters.
MIN_KEPT_PERCENT = 60
# One symbol for so many words at most.
WORDS_PER_SYMBOL = 4
# One boilerplate phrase fails a line of up to so many words.
WORDS_PER_PHRASE = 20
NAVIGATION = (r"(?i)^[^\p{L}]*(home|menu|log ?in|sign (in|up)|register|search|next|previous|back to top|share( this)?|"
              r"read more|click here|subscribe|follow us|skip to content)[^\p{L}]*$")
BOILERPLATE = (r"(?i)lorem ipsum|enable javascript|javascript is (disabled|required)|cookie policy|privacy policy|"
               r"terms of (use|service)|all rights reserved|accept (all )?cookies")


def _words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(f"{WORD_CLASS}+"), F.lit(0))


def repeated_words(words: Column) -> Column:
    """Words inside three-word windows that occur twice or more, first occurrences included.

    The windows are sorted by hash, so equal ones are neighbours.
    """
    window = F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.struct(
        F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("hash"), i.alias("at")))
    return F.when(F.size(words) >= 4, F.array_sort(window))


def _covered(sorted_windows: Column) -> Column:
    """Positions covered by the windows that have an equal neighbour."""
    same = lambda x, y: F.coalesce(x["hash"] == y["hash"], F.lit(False))
    repeated = F.filter(sorted_windows, lambda x, i: same(x, F.get(sorted_windows, i + 1)) | (
        (i > 0) & same(x, F.get(sorted_windows, F.greatest(i - 1, F.lit(0))))))
    starts = F.array_sort(F.transform(repeated, lambda x: x["at"]))
    seen = F.aggregate(starts, F.struct(F.lit(0).alias("words"), F.lit(-3).alias("last")), lambda seen, at: F.struct(
        (seen["words"] + F.least(F.lit(3), at - seen["last"])).alias("words"), at.alias("last")))
    return F.coalesce(seen["words"], F.lit(0)).cast("long")


def line_passes(line: Column) -> Column:
    """True for a line of running text."""
    words = F.regexp_count(line, F.lit(f"{WORD_CLASS}+"))
    symbols = F.regexp_count(line, F.lit(SYMBOLS))
    shouted = F.regexp_count(line, F.lit(r"\p{Lu}{2,}[^\p{L}\s]*!"))
    return ((symbols * WORDS_PER_SYMBOL <= words) & (shouted * 2 <= words)
            & ~line.rlike(NAVIGATION) & (~line.rlike(BOILERPLATE) | (F.regexp_count(line, F.lit(BOILERPLATE)) * WORDS_PER_PHRASE < words)))


def judge_documents(docs: DataFrame) -> DataFrame:
    """``doc_id, text`` -> word and line counts, ``base_failed``, ``kept`` and ``clean_text``.

    ``clean_text`` has the lines that pass, once each. Null and empty texts have no words and
    are rejected. Repeated rows are judged one by one; other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    read = docs.select("doc_id", _words(text).alias("words"), F.regexp_count(text, F.lit(SYMBOLS)).alias("symbols"),
                       F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_CLASS)).alias("lines"))
    counted = read.select(
        "doc_id", F.size("words").cast("long").alias("n_words"), F.length(F.array_join("words", "")).alias("word_chars"),
        "symbols", "lines", F.array_distinct("lines").alias("once"), repeated_words(F.col("words")).alias("windows"))
    cleaned = counted.select(
        "doc_id", "n_words", F.col("word_chars").cast("long"), F.col("symbols").cast("long").alias("n_symbols"),
        (F.size("lines") - F.size("once")).cast("long").alias("n_dup_lines"), _covered(F.col("windows")).alias("n_repeat_words"),
        F.length(F.array_join("lines", "")).alias("chars"), F.filter("once", line_passes).alias("clean"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    enough = 100 * F.length(F.array_join("clean", "")) >= MIN_KEPT_PERCENT * F.col("chars")
    return cleaned.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        (~failed & enough).alias("kept"), F.array_join("clean", "\n").alias("clean_text"))


def run_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return judge_documents(read_table(spark, tables, "documents")).drop("clean_text")
