"""Joins of per-row data with per-key statistics when a few keys are huge.

A plain shuffle join sends every row of a key to one task, so a key held by
a third of the rows (one text copied across a host, one boilerplate page)
becomes one task holding a third of the data. Here keys whose statistics
count more than ``hot_rows`` rows are split off. There can be at most
``total_rows / hot_rows`` of them, so their statistics are broadcast with a
proven size bound, and their rows join map-side without moving. Every other
key is joined by the usual shuffle, in which no key holds more than
``hot_rows`` rows. Both branches read the same upstream shuffles, which Spark
plans once and reuses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOT_ROWS = 1_000_000


def split_hot_join(rows: DataFrame, stats: DataFrame, key: str, count_col: str, hot_rows: int = HOT_ROWS) -> DataFrame:
    """Inner join of ``rows`` with one-row-per-key ``stats`` on ``key``, hot keys map-side."""
    hot = stats.where(F.col(count_col) > F.lit(hot_rows))
    cold = stats.where(F.col(count_col) <= F.lit(hot_rows))
    hot_b = F.broadcast(hot)
    hot_part = rows.join(hot_b, key, "inner")
    cold_rows = rows.join(hot_b, key, "left_anti")
    cold_part = cold_rows.join(cold, key, "inner")
    return hot_part.unionByName(cold_part)


def join_as_of(rows: DataFrame, events: DataFrame, key: str, at: str, since: str, order: list[str], slot: str = "1 day") -> DataFrame:
    """``rows`` with ``event``: of the key's ``events``, the last one not later than the row.

    ``at`` is the rows' time and ``since`` the events'; of events at one time, the
    greatest by ``order`` counts. ``event`` is a struct of the event's columns but the key,
    null where no event came before, or where key or time is null. Every row is kept, as
    often as it occurs.

    Both tables are merged in time order and the last event is carried forward, so no row
    meets more than one event. This happens within time slots; what was in force when a
    slot began is worked out from one row per key and slot. So a key with very many rows
    is spread over as many tasks as it has slots.
    """
    columns = [since, *order, *[c for c in events.columns if c not in (key, since, *order)]]
    time = lambda column: F.window(column, slot)["start"].alias("slot")
    events = events.where(F.col(since).isNotNull() & F.col(key).isNotNull()).select(
        key, F.col(since).alias("at"), F.lit(None).cast(rows.schema).alias("row"), F.struct(*columns).alias("event")
    )
    rows = rows.select(key, F.col(at).alias("at"), F.struct("*").alias("row"), F.lit(None).cast(events.schema["event"].dataType).alias("event"))
    # Rows without a time belong to no slot; windows would drop them.
    dated = rows.where(F.col("at").isNotNull() & F.col(key).isNotNull()).unionByName(events)
    merged = dated.select("*", time("at"))

    earlier = Window.partitionBy(key).orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = merged.groupBy(key, "slot").agg(F.max("event").alias("last"))  # structs compare by time first
    carried = slots.select(key, "slot", F.max("last").over(earlier).alias("carried"))
    so_far = Window.partitionBy(key, "slot").orderBy("at", F.col("row").isNotNull(), "event")
    in_force = F.coalesce(F.last("event", ignorenulls=True).over(so_far.rowsBetween(Window.unboundedPreceding, 0)), "carried")
    found = merged.join(carried, [key, "slot"]).select("row", in_force.alias("event")).where("row is not null")
    return found.unionByName(rows.where(F.col("at").isNull() | F.col(key).isNull()).select("row", "event")).select("row.*", "event")
