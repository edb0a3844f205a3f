"""Transaction totals, phrase trends, customer spending and host load."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import numpy as np
import pytest

from lodestream.operators.mentions import mention_rank
from lodestream.operators.purchases import customer_spending
from lodestream.plans import reports
from lodestream.schemas import ENVELOPES, POSTS, TOPIC_MESSAGE
from lodestream.streaming import jobs
from lodestream.streaming.runner import finish
from lodestream.streaming.sources import read_topic
from tests.conftest import assert_same, duck_for


def test_transactions_are_summed_exactly_or_quarantined(spark, tmp):
    # Made-up event bodies, some damaged on purpose.
    bodies = [b"0.10,2026-03-01,HIGH", b"0.2,2026-03-01,HIGH", b"7,2026-03-01,high", b"", b"1.00,2026-03-01",
              b"1.234,2026-03-01,LOW", b"1,2026-02-30,LOW", b"1,2026-03-01,", b"\xff1,2026-03-01,LOW",
              b" 1,2026-03-01,LOW", b"1,2026-03-01,LOW,", b"12345678901234567890.01,2026-03-02,LOW"]
    rows = [(i, {"topic": "transactions"}, body) for i, body in enumerate(bodies)]
    rows += [rows[0], (99, {"topic": "weblog"}, bodies[0]), (98, {}, bodies[0])]
    spark.createDataFrame(rows, ENVELOPES).write.parquet(f"{tmp}/envelopes.parquet")
    day = dt.date(2026, 3, 1)
    assert_same(reports.run_transaction_totals(spark, tmp, f"{tmp}/out"), [
        (day, "HIGH", 2, Decimal("0.30")), (day, "high", 1, Decimal("7.00")),
        (dt.date(2026, 3, 2), "LOW", 1, Decimal("12345678901234567890.01"))])
    assert_same(spark.read.parquet(f"{tmp}/out/quarantine"), [(i, bodies[i]) for i in range(3, 11)])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_spending_matches_sql(spark, data_dir, scale):
    folder = str(data_dir / scale)
    got = sorted(tuple(r) for r in reports.run_customer_spending(spark, folder).collect())
    expected = sorted(duck_for(folder).execute(reports.CUSTOMER_SPENDING_SQL).fetchall())
    assert [r[:6] for r in got] == [r[:6] for r in expected]
    for mine, other in zip(got, expected, strict=True):
        assert mine[6:] == pytest.approx(other[6:])


def test_spending_carries_over_months(spark):
    customers = spark.createDataFrame([(1, None)], "c_custkey long, c_name string")
    months = [1, 1, 2, 4, 4, 4, 5]
    orders = spark.createDataFrame([(i, 1, dt.datetime(2026, m, 1), float(10 ** i)) for i, m in enumerate(months)]
                                   + [(90, 1, None, 5.0), (91, 1, dt.datetime(2026, 1, 1), None), (92, 7, dt.datetime(2026, 1, 1), 5.0)],
                                   "o_orderkey long, o_custkey long, o_orderdate timestamp, o_totalprice double")
    got = [tuple(r)[4:] for r in customer_spending(customers, orders).orderBy("o_orderkey").collect()]
    assert got == [(1.0, None, 1.0, 1.0), (10.0, 1.0, 11.0, 5.5), (100.0, 10.0, 111.0, 37.0),
                   (1e3, 100.0, 1111.0, 370.0), (1e4, 1e3, 11111.0, 3700.0), (1e5, 1e4, 111111.0, 37000.0),
                   (1e6, 1e5, 1111111.0, 370000.0)]


def test_host_load_counts_late_and_repeated_messages_once(spark, tmp):
    def message(seq, hour, r, free, idle, width=17):
        values = [r, "0", "0", free] + ["0"] * 10 + [idle] + ["0"] * (width - 15)
        at = dt.datetime(2026, 3, 1, hour, 30, tzinfo=dt.timezone.utc)
        return "vmstat" if width == 17 else "vmstat-legacy", 0, seq, at, "web1", " ".join(values)

    first = [message(1, 5, "2", "900", "90"), message(2, 9, "10", "1000", "50")]
    late = [message(3, 5, "10", "x", "80", 16), message(1, 5, "2", "900", "90"),
            ("vmstat", 0, 4, first[0][3], "web1", "r b swpd free buff"), ("vmstat", 0, 5, first[0][3], "web1", "1 2 3")]
    table = jobs.host_readings_table(spark, f"{tmp}/table")
    for rows in (first, late):
        spark.createDataFrame(rows, TOPIC_MESSAGE).write.mode("append").parquet(f"{tmp}/in")
        messages = read_topic(spark, "vmstat,vmstat-legacy", source="files", path=f"{tmp}/in")
        finish(*jobs.host_readings_to_keyed(messages, table, f"{tmp}/cp"))
    five, nine = dt.datetime(2026, 3, 1, 5), dt.datetime(2026, 3, 1, 9)
    assert_same(jobs.host_load(table.read()), [("web1", five, 2, 85.0, 10, 900), ("web1", nine, 1, 50.0, 10, 1000)])


def test_mention_rank_solves_its_equation(spark, tmp):
    # Made-up posts: a circle, a self-mention, mail addresses, repeats, letters of other scripts.
    texts = [("Ann", "@bo hi @BO and @Ann, @x1 @x2"), ("ann", "ask @x_3."), ("bo", "@@ann x@cy_1 a_@ann"), ("bo", "@x1,@x2"),
             ("cy_1", "(@Ann)@bo"), ("dee", None), ("dee", ""), ("Eé", "@ @Bo@cy_1 @żółw!"), ("bo", "@x1,@x2")]
    now = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    posts = spark.createDataFrame([(i, now, who, None, text, now) for i, (who, text) in enumerate(texts)], POSTS)
    links = {"ann": ["bo", "x1", "x2", "x_3"], "bo": ["ann", "x1", "x2"], "cy_1": ["ann", "bo"], "eé": ["bo", "żółw"],
             "dee": [], "żółw": [], "x1": [], "x2": [], "x_3": []}
    users = list(links)
    flow = np.array([[(b in links[a]) / len(links[a]) if links[a] else 1 / len(users) for a in users] for b in users])
    ranks = np.linalg.solve(np.eye(len(users)) - 0.85 * flow, np.full(len(users), 0.15 / len(users)))
    got = {r["user_name"]: r for r in mention_rank(posts, f"{tmp}/steps").collect()}
    assert set(got) == set(users)
    for user, rank in zip(users, ranks, strict=True):
        assert got[user]["rank"] == pytest.approx(rank, rel=1e-9)
        assert got[user]["mentioned_by"] == sum(user in named for named in links.values())
    assert mention_rank(posts.limit(0), f"{tmp}/none").isEmpty()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_mention_rank_matches_sql(spark, data_dir, scale):
    folder = str(data_dir / scale)
    got = sorted(tuple(r) for r in reports.run_mention_rank(spark, folder).collect())
    expected = sorted(duck_for(folder).execute(reports.MENTION_RANK_SQL).fetchall())
    assert [r[:2] for r in got] == [r[:2] for r in expected]
    assert [r[2] for r in got] == pytest.approx([r[2] for r in expected], rel=1e-9)
