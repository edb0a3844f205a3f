"""Keyed table: later writes win, newer nulls replace values, replays change nothing."""

from __future__ import annotations

import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.types import LongType, StringType, StructField, StructType

from lodestream.sinks.keyed import KeyedTable

SCHEMA = StructType([StructField("k", LongType()), StructField("v", StringType())])
ORDER = StructType([StructField("seq", LongType())])


def table(spark, path):
    return KeyedTable(spark, path, SCHEMA, "k", ORDER)


def test_later_batch_wins_and_null_replaces(spark, tmp):
    t = table(spark, f"{tmp}/t").ensure()
    assert t.read().count() == 0
    first = spark.createDataFrame([(1, "a", 1), (2, "b", 1)], "k long, v string, seq long")
    second = spark.createDataFrame([(1, None, 2)], "k long, v string, seq long")
    t.upsert(first, ["seq"], batch_id=0)
    t.upsert(second, ["seq"], batch_id=1)
    assert sorted(tuple(r) for r in t.read().collect()) == [(1, None), (2, "b")]
    t.upsert(second, ["seq"], batch_id=1)  # replay of the same batch
    assert sorted(tuple(r) for r in t.read().collect()) == [(1, None), (2, "b")]
    assert t.batch_ids() == [0, 1]


def test_ensure_rejects_another_definition(spark, tmp):
    table(spark, f"{tmp}/t").ensure()
    other = StructType([StructField("k", LongType()), StructField("v", LongType())])
    try:
        KeyedTable(spark, f"{tmp}/t", other, "k", ORDER).ensure()
    except ValueError:
        pass
    else:
        raise AssertionError("a different definition must be rejected")


def test_within_batch_greatest_order_wins(spark, tmp):
    t = table(spark, f"{tmp}/t")
    rows = spark.createDataFrame([(1, "old", 1), (1, "new", 5), (1, "mid", 3)], "k long, v string, seq long")
    t.upsert(rows, ["seq"])
    assert [tuple(r) for r in t.read().collect()] == [(1, "new")]


def test_compact_keeps_state(spark, tmp):
    t = table(spark, f"{tmp}/t")
    t.upsert(spark.createDataFrame([(1, "a", 1)], "k long, v string, seq long"), ["seq"])
    t.upsert(spark.createDataFrame([(1, "b", 2), (3, "c", 2)], "k long, v string, seq long"), ["seq"])
    compacted = t.compact(f"{tmp}/c")
    assert sorted(tuple(r) for r in compacted.read().collect()) == sorted(tuple(r) for r in t.read().collect())


batches = st.lists(st.lists(st.tuples(st.integers(0, 5), st.sampled_from(["a", "b", None]),
                                      st.integers(0, 20)), max_size=6), min_size=1, max_size=3)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(batches)
def test_upsert_matches_model_and_replay_is_idempotent(spark, data):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/t"
    t = table(spark, path)
    model: dict[int, tuple] = {}
    for i, rows in enumerate(data):
        t.upsert(spark.createDataFrame(rows, "k long, v string, seq long"), ["seq"], batch_id=i)
        for k, v, seq in rows:
            cand = (seq, i)
            if k not in model or cand > model[k][0]:
                model[k] = (cand, {v})
            elif cand == model[k][0]:
                model[k][1].add(v)  # equal order: any of the tied values may win
    got = sorted(tuple(r) for r in t.read().collect())
    assert [k for k, _ in got] == sorted(model)
    assert all(v in model[k][1] for k, v in got)
    expected = got
    t.upsert(spark.createDataFrame(data[-1], "k long, v string, seq long"), ["seq"], batch_id=len(data) - 1)
    assert sorted(tuple(r) for r in t.read().collect()) == expected


def test_register_view_and_register_again(spark, tmp):
    t = table(spark, f"{tmp}/t")
    t.upsert(spark.createDataFrame([(1, "a", 1)], "k long, v string, seq long"), ["seq"])
    t.register_view("keyed_view_test")
    assert spark.sql("SELECT v FROM keyed_view_test WHERE k = 1").first().v == "a"
    t.upsert(spark.createDataFrame([(1, "b", 2)], "k long, v string, seq long"), ["seq"])
    t.register_view("keyed_view_test")
    assert spark.sql("SELECT v FROM keyed_view_test WHERE k = 1").first().v == "b"
