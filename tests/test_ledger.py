"""SQL appends that survive retries, exports of even files, and silences of hosts."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from lodestream.streaming import jobs

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def test_host_outages(spark):
    at = lambda minutes: dt.datetime(2026, 3, 1, 10, 30) + dt.timedelta(minutes=minutes)
    times = {"a": [0, 60, 121, 200, 200, 400], "b": [0, 340], "c": [0, 339], "d": [400]}
    rows = [(host, at(m).replace(minute=0), at(m), at(m)) for host, minutes in times.items() for m in reversed(minutes)]
    found = jobs.host_outages(spark.createDataFrame(rows, "host string, hour timestamp, first timestamp, last timestamp"))
    assert sorted(map(tuple, found.collect()), key=str) == sorted([
        ("a", at(60), at(121)), ("a", at(121), at(200)), ("a", at(200), at(400)), ("b", at(0), at(340)), ("c", at(0), at(339)),
        ("c", at(339), None)], key=str)
