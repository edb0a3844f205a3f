"""Writes that happen once: replays, failures, and several writers of one target."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from lodestream.sinks.batches import Folder, append_batch, stream_batch
from lodestream.sinks.keyed import KeyedTable, bounded_guard
from lodestream.streaming import sinks
from lodestream.streaming.runner import finish


def landed(spark, path, start):
    spark.range(start, start + 3).selectExpr("id AS k", "concat('v', id) AS v").write.parquet(path)
    return spark.readStream.schema("k long, v string").parquet(path)


def test_table_keeps_batch_rows_and_those_of_every_stream(spark, tmp):
    spark.sql(f"CREATE DATABASE IF NOT EXISTS t_append LOCATION '{tmp}/wh'")
    keys = lambda: sorted(r.k for r in spark.table("t_append.kv").collect())
    spark.createDataFrame([(100, "b")], "k long, v string").write.format("orc").saveAsTable("t_append.kv")
    for n in range(2):
        stream = landed(spark, f"{tmp}/in{n}", 10 * n)
        finish(sinks.append_table(stream, "t_append.kv", f"{tmp}/cp{n}"))
    assert keys() == [0, 1, 2, 10, 11, 12, 100]
    spark.createDataFrame([(101, "b")], "k long, v string").write.insertInto("t_append.kv")
    assert keys() == [0, 1, 2, 10, 11, 12, 100, 101]


def test_keyed_table_keeps_the_rows_of_every_stream(spark, tmp):
    stream = landed(spark, f"{tmp}/in0", 0)
    table = KeyedTable(spark, f"{tmp}/t", stream.schema, "k", stream.select("k").schema)
    finish(sinks.upsert_stream(stream, table, ["k"], f"{tmp}/cp0"))
    finish(sinks.upsert_stream(landed(spark, f"{tmp}/in1", 2), table, ["k"], f"{tmp}/cp1"))
    assert sorted(r.k for r in table.read().collect()) == [0, 1, 2, 3, 4]
    assert table.next_batch_id() == 0


def test_failed_replay_changes_nothing(spark, tmp):
    rows = spark.createDataFrame([(1, "short")], "k long, v string")
    table = KeyedTable(spark, f"{tmp}/t", rows.schema, "k", rows.select("k").schema)
    table.upsert(rows, ["k"], batch_id=0, guard=bounded_guard("k", 10))
    with pytest.raises(Exception, match="longer than 10"):
        table.upsert(rows.withColumn("v", F.repeat("v", 9)), ["k"], batch_id=0, guard=bounded_guard("k", 10))
    assert [tuple(r) for r in table.read().collect()] == [(1, "short")]


def test_appended_batch_is_there_once(spark, tmp):
    rows = spark.range(5).withColumn("part", F.col("id") % 2)
    for name in ("cp", "other"):
        Folder(spark, f"{tmp}/{name}").put("metadata", f'{{"id": "made-up-{name}"}}')
    for path in (f"{tmp}/cp", f"file:{tmp}/cp/"):
        append_batch(rows, f"{tmp}/out", stream_batch(spark, path, 0), partition_by=["part"])
    append_batch(rows, f"{tmp}/out", stream_batch(spark, f"{tmp}/other", 0), partition_by=["part"])
    assert sorted(r.id for r in spark.read.parquet(f"{tmp}/out").collect()) == sorted([*range(5)] * 2)


def test_stream_that_lost_its_checkpoint_keeps_all_rows(spark, tmp):
    spark.sql(f"CREATE DATABASE IF NOT EXISTS t_lost LOCATION '{tmp}/wh'")
    keys = lambda name: sorted(r.k for r in spark.table(f"t_lost.{name}").collect())
    for n, name in enumerate(["cp", "emptied"]):
        # The second run has the same folder for its checkpoint, which is empty again.
        stream = landed(spark, f"{tmp}/in{n}", 2 * n)
        finish(sinks.append_table(stream, "t_lost.plain", f"{tmp}/{n}/../cp", key=None))
        finish(sinks.append_table(stream, "t_lost.keyed", f"{tmp}/{n}/../cp-keyed", key="k"))
        os.rename(f"{tmp}/cp", f"{tmp}/{name}-old")
        os.rename(f"{tmp}/cp-keyed", f"{tmp}/{name}-keyed-old")
    assert keys("plain") == [0, 1, 2, 2, 3, 4]
    assert keys("keyed") == [0, 1, 2, 3, 4]


def test_two_loads_at_once_keep_all_rows(spark, tmp):
    rows = lambda n: spark.range(10 * n, 10 * n + 10).selectExpr("id", "id AS v")
    table = KeyedTable(spark, f"{tmp}/t", rows(0).schema, "id", rows(0).select("id").schema).ensure()
    with ThreadPoolExecutor(6) as pool:
        numbers = list(pool.map(lambda n: table.upsert(rows(n), ["id"]), range(6)))
    assert sorted(numbers) == table.batch_ids() == list(range(6))
    assert sorted(r.id for r in table.read().collect()) == list(range(60))


def test_compaction_under_a_running_stream(spark, tmp):
    schema = spark.createDataFrame([], "k long, v string").schema
    table = KeyedTable(spark, f"{tmp}/t", schema, "k", spark.createDataFrame([], "k long").schema)
    os.makedirs(f"{tmp}/in")
    query = sinks.upsert_stream(spark.readStream.schema(schema).parquet(f"{tmp}/in"), table, ["k"], f"{tmp}/cp", "100 milliseconds")
    try:
        for n in range(4):
            spark.range(n, n + 3).selectExpr("id AS k", f"'{n}' AS v").write.mode("append").parquet(f"{tmp}/in")
            query.processAllAvailable()
            table.compact()
            assert table.live_batches() == []
            assert sorted(tuple(r) for r in table.read().collect()) == [*((k, str(k)) for k in range(n)), *((k, str(n)) for k in range(n, n + 3))]
    finally:
        query.stop()
    table.upsert(spark.createDataFrame([(9, "five")], schema), ["k"], batch_id=5)
    table.compact()
    table.upsert(spark.createDataFrame([(8, "three")], schema), ["k"], batch_id=3)
    assert table.live_batches() == [3]
    assert {r.v for r in table.read().where("k > 7").collect()} == {"five", "three"}
