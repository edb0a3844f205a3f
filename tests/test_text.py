"""Word counts, body decoding and web log field parsing against plain-Python versions
over the whole envelopes and posts tables."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lodestream.plans import streams_batch
from tests.brute import jvm_space_split
from tests.conftest import assert_same, duck_for


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return str(data_dir / request.param)


def envelopes(folder):
    return duck_for(folder).execute("SELECT event_id, headers, body FROM envelopes").fetchall()


def test_decode_body(spark, folder):
    expected = [(e, h.get("topic"), bytes(b).decode("utf-8", "replace")) for e, h, b in envelopes(folder)]
    assert_same(streams_batch.run_decode_body(spark, folder), expected)


def test_word_count_and_row_count(spark, folder):
    lines = [bytes(b).decode("utf-8", "replace") for _e, h, b in envelopes(folder) if h.get("topic") == "applog"]
    counts = Counter(t for line in lines if "the" in line for t in jvm_space_split(line))
    assert_same(streams_batch.run_word_count(spark, folder), list(counts.items()))
    assert streams_batch.run_row_count(spark, folder).first().n == len(lines)
    _words, total = streams_batch.count_words_and_lines(streams_batch.applog_lines(spark, folder), "the")
    assert total == len(lines)


def test_weblog_fields(spark, folder):
    web = [(e, bytes(b).decode("utf-8", "replace")) for e, h, b in envelopes(folder) if h.get("topic") == "weblog"]

    def fields(text):
        if text == "":
            return [""]
        if set(text) == {","}:
            return []
        return text.rstrip(",").split(",")

    def first_two(text):
        f = fields(text)
        return (f[0] if f else None, f[1] if len(f) > 1 else None)

    split = [(e, *first_two(t)) for e, t in web]
    assert_same(streams_batch.run_split_fields(spark, folder), split)
    stripped = [(e, fields(t.replace('"', ""))) for e, t in web]
    assert_same(streams_batch.run_strip_quotes(spark, folder), stripped)

    def to_long(s):
        if s is None or not re.fullmatch(r"[+-]?[0-9]+", s.strip(" ")):
            return None
        v = int(s.strip(" "))
        return v if -2**63 <= v < 2**63 else None

    assert_same(streams_batch.run_convert_numbers(spark, folder), [(e, to_long(i)) for e, i, _n in split])


def test_tokens_and_udf(spark, folder):
    posts = duck_for(folder).execute("SELECT tweet_id, received_at, text FROM posts").fetchall()
    upper = [(i, r, None if t is None else t.upper()) for i, r, t in posts]
    from lodestream.plans import hr
    assert_same(hr.run_udf_column(spark, folder), upper)


def test_udf_sql_last_names(spark, folder):
    people = duck_for(folder).execute("SELECT emp_no, last_name FROM employees").fetchall()
    from lodestream.plans import hr
    assert_same(hr.run_udf_sql(spark, folder), [(e, None if n is None else n.upper()) for e, n in people])


def test_preview_is_a_sample_of_the_input(spark, folder):
    rows = [tuple(r) for r in streams_batch.run_preview(spark, folder).collect()]
    assert len(rows) == 5
    seqs = {r[0] for r in duck_for(folder).execute("SELECT seq FROM metric_lines").fetchall()}
    assert all(r[0] in seqs for r in rows)
    assert streams_batch.run_preview(spark, folder).columns == ["seq", "topic", "host", "arrived_at", "line"]


lines_strategy = st.lists(st.tuples(st.integers(0, 3), st.text(alphabet=" ab\t\r", max_size=8)), max_size=25)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines_strategy)
def test_batch_counts_add_up_to_token_counts(spark, rows):
    # made-up lines of blanks, tabs and carriage returns for the test
    from lodestream.operators.text import count_tokens
    df = spark.createDataFrame(rows, "batch int, value string")
    got = Counter()
    for r in count_tokens(df, "value", ["batch"]).collect():
        got[(r.batch, r.word)] += r["count"]
    expected = Counter((b, t) for b, line in rows for t in jvm_space_split(line))
    assert got == expected
