"""Helpers shared by the text operators."""

from __future__ import annotations

import tempfile
import uuid

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# White space that separates words: blank, tab, newline, vertical tab, form feed, return.
SPACE_CLASS = r"[\x20\x09-\x0D]"
WORD_CLASS = r"[^\x20\x09-\x0D]"


def release_memory() -> None:
    """Give back what Arrow keeps of past batches; tasks call it between large ones, as a
    worker process lives on and would hold the most it ever needed."""
    pa.default_memory_pool().release_unused()


def shared_folder(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names, which all executors share. Only a local
    session without one gets a scratch folder."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder is None:
        if not context.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder that all executors share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        folder = context.getCheckpointDir()
    return folder.rstrip("/")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` as a table in the shared folder and continue from there.

    Each row is computed once, a lost executor costs nothing, and the planner knows the true
    size of what it joins next. The table is deleted when the application ends.
    """
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/step-{uuid.uuid4().hex}"
    df.write.parquet(path)
    made = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    made.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(made)
    return spark.read.schema(df.schema).parquet(path)


def id_remainder(column: str, parts: int) -> Column:
    """crc32 of the id written as text, modulo ``parts``: a fixed split into folds."""
    return F.coalesce(F.crc32(F.col(column).cast("string").cast("binary")) % parts, F.lit(-1))


def sample_rows(df: DataFrame, share: float, seed: str) -> DataFrame:
    """The rows whose hashed ``doc_id`` falls into a share of the hash range: every run, and
    every retry of a task, picks the same rows."""
    slots = 1 << 20
    slot = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(slots))
    return df.where(slot < int(min(1.0, share) * slots + 1))
