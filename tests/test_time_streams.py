"""Crawl bursts and the label join equal brute force however their streams are cut."""

from __future__ import annotations

import datetime as dt
import random

from langsieve.sources.schemas import DOC_LANGS_SCHEMA, INCOMING_SCHEMA
from langsieve.streaming import crawl_bursts, label_join

T0 = dt.datetime(2022, 1, 1)
MINUTE, HOUR, DAY = dt.timedelta(minutes=1), dt.timedelta(hours=1), dt.timedelta(days=1)


def write_parts(spark, rows, schema, folder, parts, start=0):
    size = -(-len(rows) // parts)
    for i in range(parts):
        spark.createDataFrame(rows[i * size : (i + 1) * size], schema).coalesce(1).write.parquet(f"{folder}/p{start + i:03d}")


def random_pages(n, days, seed):
    """Made-up deliveries in arrival order: some late, some repeated, some without a crawl time."""
    rng = random.Random(seed)
    rows = []
    for msg in range(n):
        crawled = T0 + rng.randint(0, days * 24 * 60) * MINUTE
        arrived = crawled + rng.choice([1, 5, 20, 300, 360, 361, 3000]) * MINUTE
        text = rng.choice(["bu bir deneme", "this is english", None])
        row = (msg, rng.randint(1, n // 2), rng.choice(["a.example", "a.example", "b.example", None]), rng.choice([crawled] * 20 + [None]), arrived, text)
        rows.append(row)
        if rng.random() < 0.1:
            rows.append((*row[:4], arrived + rng.randint(1, 2000) * MINUTE, text))
    return sorted(rows, key=lambda r: r[4])


def first_deliveries(rows):
    first = {}
    for row in rows:
        first.setdefault(row[0], row)
    return list(first.values())


def expected_bursts(rows):
    counted = [r for r in first_deliveries(rows) if r[3] and r[4] <= r[3] + 6 * HOUR]
    found = []
    for row in sorted(counted, key=lambda r: (str(r[2]), r[3])):
        is_foreign = int(row[5] != "bu bir deneme")
        if found and found[-1][0] == row[2] and row[3] - found[-1][2] <= HOUR:
            host, start, _, n, f = found.pop()
            found.append((host, start, row[3], n + 1, f + is_foreign))
        else:
            found.append((row[2], row[3], row[3], 1, is_foreign))
    return found


def test_bursts_do_not_depend_on_batches_or_restarts(spark, tmp_path):
    # made-up sample text for two languages
    samples = spark.createDataFrame(
        [(1, "tr", "bu bir deneme cümlesi ve çok güzel bir gün"), (2, "en", "this is an english sentence and a fine day")],
        "sample_id long, lang string, text string",
    )
    rows = random_pages(250, 6, seed=1)
    expected = sorted(expected_bursts(rows), key=str)
    assert 20 < len(expected) < 150
    for name, cuts in (("one", [1]), ("many", [3, 2])):
        folder = f"{tmp_path}/{name}"
        done, share = 0, -(-len(rows) // len(cuts))
        for i, parts in enumerate(cuts):
            write_parts(spark, rows[i * share : (i + 1) * share], INCOMING_SCHEMA, f"{folder}/in", parts, done)
            done += parts
            out = crawl_bursts.crawl_bursts(
                spark, f"{folder}/in/*", samples, f"{folder}/sink", f"{folder}/clock", f"{folder}/checkpoint", files_per_batch=1
            )
        assert sorted(map(tuple, out.collect()), key=str) == expected
    log = spark.read.parquet(f"{folder}/sink")
    assert log.where("batch = 4 and open").count() < len(expected) / 4  # old bursts are left behind


def test_each_page_is_worked_through_once(spark, tmp_path, monkeypatch):
    page_bursts, plans = crawl_bursts.page_bursts, []

    def seen(pages, *settings):
        plans.append(pages._jdf.queryExecution().withCachedData().toString())
        return page_bursts(pages, *settings)

    monkeypatch.setattr(crawl_bursts, "page_bursts", seen)
    # made-up pages: one comes twice, one has no text, one no host, one no crawl time, and one arrives too late
    rows = [(1, 1, "a", T0, T0 + HOUR, "bir gün"), (1, 1, "a", T0, T0 + 2 * HOUR, "bir gün"), (2, 2, "a", T0 + MINUTE, T0 + HOUR, None)]
    rows += [(3, 3, None, T0, T0, "bir gün"), (4, 4, "a", None, T0, "bir gün"), (5, 5, "a", T0, T0 + 7 * HOUR, "bir gün")]
    write_parts(spark, rows, INCOMING_SCHEMA, f"{tmp_path}/in", 1)
    samples = spark.createDataFrame([(1, "tr", "bu bir gün")], "sample_id long, lang string, text string")
    out = crawl_bursts.crawl_bursts(spark, f"{tmp_path}/in/*", samples, f"{tmp_path}/sink", f"{tmp_path}/clock", f"{tmp_path}/checkpoint")
    assert sorted(map(tuple, out.collect()), key=str) == [("a", T0, T0 + MINUTE, 2, 1), (None, T0, T0, 1, 0)]
    newest = spark.read.parquet(f"{tmp_path}/clock").first()
    assert newest.newest_arrival == T0 + 7 * HOUR
    assert plans and all("InMemoryRelation" in plan for plan in plans)  # what the clock was read from is used again


def test_late_page_joins_two_bursts(spark):
    single = [("a", T0 + m * MINUTE, "tr") for m in (0, 100, 50, 161)]
    found = crawl_bursts.page_bursts(spark.createDataFrame(single, "host string, event_ts timestamp, lang string")).collect()
    assert sorted(map(tuple, found)) == [("a", T0, T0 + 100 * MINUTE, 3, 0), ("a", T0 + 161 * MINUTE, T0 + 161 * MINUTE, 1, 0)]


def expected_labels(pages, labels, wait):
    out = []
    for msg, doc, _, crawled, _, _ in first_deliveries(pages):
        fits = [x for x in labels if crawled and x[1] == doc and crawled < x[5] <= crawled + wait]
        best = min(fits, key=lambda x: (x[5], -x[0]), default=None)
        out.append((msg, doc, crawled, (best[2] or "unk").strip().lower() if best else None, best[5] if best else None))
    return out


def test_label_join_equals_the_finished_tables_and_forgets(spark, tmp_path):
    rng = random.Random(2)
    pages = random_pages(300, 200, seed=3)
    labels = [
        (i, rng.randint(1, 150), rng.choice(["tr", " EN", None]), 0.5, "det", T0 + rng.randint(0, 230 * 4) * 6 * HOUR) for i in range(500)
    ]
    labels = sorted(labels + labels[:20], key=lambda x: x[5])
    expected = sorted(expected_labels(pages, labels, 30 * DAY), key=str)
    assert 50 < sum(r[3] is not None for r in expected) < 290

    write_parts(spark, pages, INCOMING_SCHEMA, f"{tmp_path}/pages", 5)
    for name, cuts in (("labels-late", [1, 1]), ("together", [5])):
        folder, done = f"{tmp_path}/{name}", 0
        share = -(-len(labels) // len(cuts))
        for i, parts in enumerate(cuts):
            write_parts(spark, labels[i * share : (i + 1) * share], DOC_LANGS_SCHEMA, f"{folder}-in", parts, done)
            done += parts
            out = label_join.join_labels(spark, f"{tmp_path}/pages/*", f"{folder}-in/*", folder, files_per_batch=1)
        assert sorted(map(tuple, out.collect()), key=str) == expected
    for side, n_rows in (("left", len(pages)), ("right", len(labels))):
        state = spark.read.format("statestore").option("joinSide", side).load(f"{tmp_path}/together/matches-checkpoint")
        assert state.count() < n_rows / 2
