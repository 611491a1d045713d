"""Sessions: runs of a user's events with no gap longer than a threshold.

Events are grouped into time slots exactly as wide as the gap.  Two events
in the same slot are less than a gap apart, so a session can only start at
the first event of a slot.  Everything is therefore computed from per-slot
aggregates, which are combined map-side before any shuffle:

1. per user and slot: first and last event time and the event count;
2. per user, slots in time order (one row per active slot): a slot starts a
   session when the previous active slot ended more than a gap earlier; the
   session start of every slot is the first time of the latest starting slot;
3. sessions are the slots grouped by user and session start.

No step holds a user's events in one task, however active the user is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordertrail.session import shared_dir


def sessions(events: DataFrame, user: str, ts: str, gap_seconds: int, item: str | None = None) -> DataFrame:
    """``user, start, end, events[, items]``: one row per session.

    A new session starts when an event comes more than ``gap_seconds`` after
    the previous event of the same user; events at equal times share a
    session.  With ``item`` the distinct items of each session are counted.
    """
    slotted = events.withColumn("_slot", F.floor(F.unix_micros(ts) / (gap_seconds * 1_000_000)))
    if item is None:
        slots = _slots(slotted, user, ts, gap_seconds, F.count(F.lit(1)).alias("_n"))
        return slots.groupBy(user, "start").agg(F.max("_last").alias("end"), F.sum("_n").alias("events"))
    # The events are read once; slots and items both follow from their number per user, slot and item.
    shared_dir(events.sparkSession)
    held = slotted.groupBy(user, "_slot", item).agg(
        F.min(ts).alias("_first"), F.max(ts).alias("_last"), F.count(F.lit(1)).alias("_n")).checkpoint()
    slots = _started(held.groupBy(user, "_slot").agg(
        F.min("_first").alias("_first"), F.max("_last").alias("_last"), F.sum("_n").alias("_n")), user, gap_seconds)
    items = held.select(user, "_slot", item).join(slots.select(user, "_slot", "start"), [user, "_slot"])
    counted = items.groupBy(user, "start").agg(F.countDistinct(item).alias("items"))
    out = slots.groupBy(user, "start").agg(F.max("_last").alias("end"), F.sum("_n").alias("events"))
    return out.join(counted, [user, "start"], "left").withColumn("items", F.coalesce("items", F.lit(0)))


def session_ends(events: DataFrame, user: str, ts: str, gap_seconds: int, item: str,
                 then_by: Sequence[str] = ()) -> DataFrame:
    """``user, start, first_item, last_item, one_item``: the item of each session's first and last event.

    ``one_item`` tells that no event of the session has any other item.

    Sessions are those of ``sessions``; events at equal times are put in the
    order of ``then_by``.
    """
    slotted = events.withColumn("_slot", F.floor(F.unix_micros(ts) / (gap_seconds * 1_000_000)))
    place = F.struct(ts, *then_by)
    slots = _slots(slotted, user, ts, gap_seconds, F.min_by(item, place).alias("_from"), F.max_by(item, place).alias("_to"),
                   F.min(item).alias("_low"), F.max(item).alias("_high"))
    return slots.groupBy(user, "start").agg(
        F.min_by("_from", "_slot").alias("first_item"), F.max_by("_to", "_slot").alias("last_item"),
        (F.min("_low") == F.max("_high")).alias("one_item"))


def session_starts(events: DataFrame, user: str, ts: str, gap_seconds: int) -> DataFrame:
    """Add ``start``, the start of its session, to every event."""
    slotted = events.withColumn("_slot", F.floor(F.unix_micros(ts) / (gap_seconds * 1_000_000)))
    slots = _slots(slotted, user, ts, gap_seconds).select(user, "_slot", "start")
    return slotted.join(slots, [user, "_slot"]).drop("_slot")


def _slots(slotted: DataFrame, user: str, ts: str, gap_seconds: int, *values: Column) -> DataFrame:
    """One row per user and active slot: ``values`` and the start of the slot's session."""
    per_slot = slotted.groupBy(user, "_slot").agg(F.min(ts).alias("_first"), F.max(ts).alias("_last"), *values)
    return _started(per_slot, user, gap_seconds)


def _started(per_slot: DataFrame, user: str, gap_seconds: int) -> DataFrame:
    """Add the start of its session to every slot."""
    gap_us = gap_seconds * 1_000_000
    in_time = Window.partitionBy(user).orderBy("_slot")
    prev_last = F.lag("_last").over(in_time)
    starts = per_slot.withColumn(
        "_starts",
        prev_last.isNull() | ((F.unix_micros("_first") - F.unix_micros(prev_last)) > gap_us))
    upto = in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return starts.withColumn(
        "start", F.last(F.when(F.col("_starts"), F.col("_first")), ignorenulls=True).over(upto))
