"""Stream sinks and the per-batch writers used inside ``foreachBatch``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from lodestream.sinks.batches import append_batch, publish_batch, stream_batch, unseen_rows
from lodestream.sinks.files import write_batch
from lodestream.sinks.keyed import KeyedTable
from lodestream.sinks.ledger import post_batch
from lodestream.streaming.runner import micro_batch


def check_table_columns(spark: SparkSession, table: str, columns: list[str]) -> None:
    """Fail when ``table`` exists with a column list other than ``columns``."""
    if spark.catalog.tableExists(table):
        existing = [f.name for f in spark.table(table).schema.fields]
        if existing != columns:
            raise ValueError(f"table {table} has columns {existing}, the stream has {columns}")


def table_folder(spark: SparkSession, table: str, schema: StructType, fmt: str) -> str:
    """Folder of the managed ``table``, which is created if it is absent. A table that exists
    with another column list is an error. The table is set to read folders within its own, as
    each batch of a stream is one."""
    check_table_columns(spark, table, schema.fieldNames())
    if not spark.catalog.tableExists(table):
        spark.catalog.createTable(table, source=fmt, schema=schema, recursiveFileLookup="true")
    described = dict(spark.sql(f"DESCRIBE EXTENDED {table}").select("col_name", "data_type").collect())
    if "recursiveFileLookup=true" not in described.get("Storage Properties", ""):
        spark.sql(f"ALTER TABLE {table} SET SERDEPROPERTIES ('recursiveFileLookup'='true')")
    return described["Location"]


def append_table(stream: DataFrame, table: str, checkpoint: str, fmt: str = "orc",
                 trigger: str | None = None, key: str | None = None) -> StreamingQuery:
    """Append each micro-batch to a managed catalog table, exactly once and all at once.

    The table stays an ordinary one: batch jobs and other streams may append to it too. A
    table that exists with another column list is an error. With a ``key``, rows whose key the
    table has are left out: a source may then offer rows again, also to a stream that has lost
    its checkpoint and starts anew.
    """
    spark = stream.sparkSession
    folder = table_folder(spark, table, stream.schema, fmt)

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = unseen_rows(batch, spark.table(table), key) if key else batch
        publish_batch(rows, folder, stream_batch(spark, checkpoint, batch_id), fmt)
        spark.catalog.refreshTable(table)

    return micro_batch(stream, write, checkpoint, trigger)


def append_files(stream: DataFrame, path: str, checkpoint: str, fmt: str = "parquet",
                 trigger: str | None = None, partition_by: list[str] | None = None,
                 options: dict[str, str] | None = None) -> StreamingQuery:
    """Append each micro-batch as files under ``path``, exactly once; others may add files too."""

    def write(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch, path, stream_batch(batch.sparkSession, checkpoint, batch_id), fmt, partition_by, **(options or {}))

    return micro_batch(stream, write, checkpoint, trigger)


def append_jdbc(stream: DataFrame, url: str, table: str, properties: dict[str, str], checkpoint: str,
                trigger: str | None = None, rejects: tuple[Callable[[DataFrame], DataFrame], str] | None = None,
                transform: Callable[[DataFrame], DataFrame] | None = None,
                max_connections: int | None = None) -> StreamingQuery:
    """Append each micro-batch to a SQL table, exactly once (see ``sinks.ledger``).

    ``transform`` maps the batch to the rows to write; ``rejects`` is an optional
    (selector, path) pair whose rows go to an idempotent per-batch folder;
    ``max_connections`` caps the writing tasks per batch.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        number = stream_batch(batch.sparkSession, checkpoint, batch_id)
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if rejects is not None:
                select_rejects, path = rejects
                write_batch(select_rejects(batch), path, number)
            rows = transform(batch) if transform else batch
            post_batch(rows, url, table, properties, number, max_connections=max_connections)
        finally:
            batch.unpersist()

    return micro_batch(stream, write, checkpoint, trigger)


def upsert_stream(stream: DataFrame, table: KeyedTable, order: list[Column | str], checkpoint: str,
                  trigger: str | None = None,
                  transform: Callable[[DataFrame], DataFrame] | None = None,
                  rejects: tuple[Callable[[DataFrame], DataFrame], str] | None = None,
                  guard: Callable[[DataFrame], DataFrame] | None = None) -> StreamingQuery:
    """Upsert each micro-batch into a keyed table, as a batch of this stream's own.

    A replayed micro-batch changes nothing, and a stream with a new checkpoint adds to what
    earlier streams and loads have written.
    """
    table.ensure()

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if rejects is not None:
                select_rejects, path = rejects
                write_batch(select_rejects(batch), path, stream_batch(batch.sparkSession, checkpoint, batch_id))
            rows = transform(batch) if transform else batch
            table.upsert(rows, order, batch_id=stream_batch(batch.sparkSession, checkpoint, batch_id), guard=guard)
        finally:
            batch.unpersist()

    return micro_batch(stream, write, checkpoint, trigger)


def batches_to_files(stream: DataFrame, path: str, checkpoint: str,
                     compute: Callable[[DataFrame, int], DataFrame], trigger: str | None = None,
                     skip_empty: bool = False, fmt: str = "parquet", **options: str) -> StreamingQuery:
    """Compute a result per micro-batch and write it to that batch's own folder."""

    def write(batch: DataFrame, batch_id: int) -> None:
        if skip_empty and batch.isEmpty():
            return
        write_batch(compute(batch, batch_id), path, stream_batch(batch.sparkSession, checkpoint, batch_id), fmt, **options)

    return micro_batch(stream, write, checkpoint, trigger)


def split_sinks(stream: DataFrame, route: Column, sinks: dict[int, str], checkpoint: str,
                trigger: str | None = None) -> StreamingQuery:
    """Drain one stream into several sinks; ``route`` gives each row's sink number, so
    every row reaches exactly one sink (rows routed elsewhere fail the batch)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        routed = batch.withColumn("_sink", route).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            known = list(sinks)
            stray = routed.where(~F.coalesce(F.col("_sink").isin(known), F.lit(False))).limit(1).count()
            if stray:
                raise ValueError("route gave a sink number with no sink")
            for n, path in sinks.items():
                write_batch(routed.where(F.col("_sink") == n).drop("_sink"), path, stream_batch(batch.sparkSession, checkpoint, batch_id))
        finally:
            routed.unpersist()

    return micro_batch(stream, write, checkpoint, trigger)
