"""Time-based joins against brute force over small built tables."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from langsieve.operators.joins import join_as_of

START = dt.datetime(2022, 1, 1)


def test_join_as_of(spark):
    rng = random.Random(1)
    time = lambda: rng.choice([None, *(START + dt.timedelta(hours=rng.randint(0, 200)) for _ in range(9))])
    key = lambda: rng.choice([None, 1, 1, 1, 2, 3])
    rows = [(i, key(), time()) for i in range(300)]
    rows += rows[:5]
    events = [(i, key(), time(), rng.choice(["x", None])) for i in range(60)]
    events += events[:3]
    left = spark.createDataFrame(rows, "id int, k int, t timestamp")
    right = spark.createDataFrame(events, "n int, k int, since timestamp, v string")

    expected = []
    for row in rows:
        before = [e for e in events if e[1] == row[1] is not None and row[2] and e[2] and e[2] <= row[2]]
        expected.append((*row, *(max(before, key=lambda e: (e[2], e[0]))[i] if before else None for i in (0, 3))))
    for slot in ("1 hour", "1 day", "30 days"):
        found = join_as_of(left, right, "k", "t", "since", ["n"], slot).select("id", "k", "t", "event.n", "event.v")
        assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, expected))
    assert join_as_of(left, right.limit(0), "k", "t", "since", ["n"]).where(F.col("event").isNotNull()).count() == 0
    assert join_as_of(left.limit(0), right, "k", "t", "since", ["n"]).count() == 0
