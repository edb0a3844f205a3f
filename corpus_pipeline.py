"""From raw documents to training tokens in five stages, each written as Parquet and read
again by the next:

1. language - drop documents whose language cannot be determined;
2. near_duplicates - keep one document of each group of near copies;
3. personal_data - mask personal data;
4. mix - repeat or drop documents so that sources meet their target weights;
5. tokens - encode the texts as token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestream.llm import bpe, language, mixing, pii, shingle_join
from lodestream.llm.pieces import tokenizer_file
from lodestream.plans.tables import read_table
from lodestream.session import new_work_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents with a language; those without a letter go. A missing ``lang`` is filled in."""
    return language.keep_known_languages(docs, language.fit_language_model(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group linked by near-equal word shingles: the smallest id."""
    return shingle_join.keep_one_per_group(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents with personal data replaced by the name of its kind."""
    return pii.mask_documents(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Each document as often as the source mix takes it."""
    return mixing.mix_documents(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token ids of every document (little-endian unsigned 32-bit) and their number."""
    encoded = bpe.encode_documents(docs, tokenizer_file("byte_bpe_50k.tiktoken"))
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", mask_personal_data),
    ("mix", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the ``documents`` table below ``tables``."""
    docs = read_table(spark, tables, "documents")
    folder = new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, tables).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
