"""File writers: Avro, XML, Parquet, ORC, JSON Lines and text."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestream.session import new_work_dir, path_exists
from lodestream.sinks.batches import publish_folder
from lodestream.sources.files import AVRO, CSV_OPTIONS


def _one_writer(df: DataFrame) -> DataFrame:
    """One output file: a shuffle into a single partition. Unlike ``coalesce(1)`` it
    keeps the upstream read and transformations parallel; only the write is one task."""
    return df.repartition(1)


def write_avro(df: DataFrame, path: str, single_file: bool = False, mode: str = "errorifexists") -> None:
    """Write Avro; an existing path is an error by default. ``single_file`` writes
    exactly one file, through one writer task."""
    (_one_writer(df) if single_file else df).write.format(AVRO).mode(mode).save(path)


def write_xml(df: DataFrame, path: str, root_tag: str, row_tag: str, single_file: bool = False,
              mode: str = "overwrite") -> None:
    """Write XML under root and row tags, overwriting the path by default."""
    out = _one_writer(df) if single_file else df
    (out.write.format("xml").option("rootTag", root_tag).option("rowTag", row_tag)
     .mode(mode).save(path))


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists",
                  partition_by: list[str] | None = None) -> None:
    """Write Parquet files under ``path``."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_orc(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ORC files under ``path``."""
    df.write.mode(mode).orc(path)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists", single_file: bool = False) -> None:
    """Headerless CSV under standard double-quote rules; null as an empty field, the
    empty string as ``""``, and blanks around values kept (Spark trims them by default)."""
    out = _one_writer(df) if single_file else df
    out.write.mode(mode).options(**CSV_OPTIONS, nullValue="", emptyValue='""', dateFormat="yyyy-MM-dd",
                                 ignoreLeadingWhiteSpace="false",
                                 ignoreTrailingWhiteSpace="false").csv(path)


def write_json_lines(df: DataFrame, path: str, mode: str = "errorifexists",
                     max_records_per_file: int | None = None) -> None:
    """One JSON object per line."""
    writer = df.write.mode(mode)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", str(max_records_per_file))
    writer.json(path)


def write_text(df: DataFrame, path: str, mode: str = "errorifexists",
               max_records_per_file: int | None = None) -> None:
    """One line per row of a single string column."""
    writer = df.write.mode(mode)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", str(max_records_per_file))
    writer.text(path)


def write_even_files(df: DataFrame, path: str, order: list[str], files: int, fmt: str = AVRO) -> None:
    """Write exactly ``files`` files, ``<path>/file_no=1`` and on, each in one folder.

    Read one after another they hold all rows in the order of the columns ``order`` (nulls
    last), and they differ by one row at most. Equal rows may run on into the next file. An
    existing path is an error. The rows are sorted once, in parallel; only their number per
    sorted part is collected.
    """
    spark = df.sparkSession
    if path_exists(spark, path):
        raise FileExistsError(path)
    keys = [F.col(c).asc_nulls_last() for c in order]
    work = new_work_dir(spark, "sorted")
    # The low 33 bits count the rows of a part.
    at = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    (df.repartitionByRange(*keys).sortWithinPartitions(*keys)
     .select(F.struct(*df.columns).alias("row"), F.spark_partition_id().alias("part"), at.alias("at")).write.parquet(work))
    parts = spark.read.parquet(work)
    sizes = sorted(map(tuple, parts.groupBy("part").count().collect()))
    total = sum(n for _, n in sizes)
    starts = dict(zip((p for p, _ in sizes), accumulate((n for _, n in sizes), initial=0), strict=False))
    offsets = spark.createDataFrame(list(starts.items()) or [(0, 0)], "part int, start long")
    numbered = parts.join(F.broadcast(offsets), "part").withColumn("position", F.col("start") + F.col("at") + 1)
    numbered = numbered.select("row.*", F.expr(f"int((position * {files} + {total} - 1) div {max(total, 1)})").alias("file_no"), "position")
    if total:
        (numbered.repartitionById(files, F.col("file_no") - 1).sortWithinPartitions("file_no", "position").drop("position")
         .write.partitionBy("file_no").format(fmt).save(path))
    # With fewer rows than files some stay empty; each is written by itself.
    filled = {-(-p * files // total) for p in range(1, total + 1)} if total < files else {*range(1, files + 1)}
    for empty in {*range(1, files + 1)} - filled:
        df.limit(0).coalesce(1).write.format(fmt).save(f"{path}/file_no={empty}")


BATCH = "_batch"


def write_batch(df: DataFrame, path: str, batch_id: int, fmt: str = "parquet", **options: str) -> None:
    """Write one batch as its own folder ``_batch=<id>``; a replay changes nothing."""
    publish_folder(df, path, f"{BATCH}={batch_id}", fmt, **options)


def read_batches(spark: SparkSession, path: str, fmt: str = "parquet", schema=None) -> DataFrame:
    """Everything written by ``write_batch`` under ``path`` (with the ``_batch`` column)."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)
