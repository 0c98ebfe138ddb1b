"""Click aggregates shared by batch and streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitlens.functions.clicks import accepted, decode_messages, floor_millis

FIVE_SECONDS_MS = 5_000
MINUTE_MS = 60_000


def click_totals(events: DataFrame) -> DataFrame:
    """Sum of click counts per uid (zero totals kept)."""
    return events.groupBy("uid").agg(F.sum("click_count").cast("bigint").alias("clicks"))


def arrival_batch(ts_col: str = "timestamp") -> F.Column:
    """Arrival time floored to a five-second boundary from the Unix epoch."""
    return floor_millis(F.unix_millis(F.col(ts_col)), FIVE_SECONDS_MS)


def batch_deltas(events: DataFrame, ts_col: str = "timestamp") -> DataFrame:
    """Click sums per (five-second arrival batch, uid)."""
    return (events.groupBy(arrival_batch(ts_col).alias("batch_start"), "uid")
            .agg(F.sum("click_count").cast("bigint").alias("clicks")))


def timely_messages(messages: DataFrame, most_ms: int) -> DataFrame:
    """The accepted ``messages`` whose event time is at most ``most_ms`` behind the largest one that arrived before them.

    Arrival order is ``timestamp``, then ``offset``. The largest earlier event
    time is that of the same arrival minute or of a minute before, so each
    task sorts single minutes and only a summary of one row per minute is
    put in order as a whole. Columns are those of ``messages``.
    """
    timed = accepted(decode_messages(messages, keep=("offset", "topic", "partition", "timestamp", "key"))).where(
        "event_time IS NOT NULL").withColumn("minute", F.floor(F.unix_millis("timestamp") / MINUTE_MS))
    before = (Window.unboundedPreceding, -1)
    minutes = timed.groupBy("minute").agg(F.max("event_time").alias("largest")).select(
        "minute", F.max("largest").over(Window.orderBy("minute").rowsBetween(*before)).alias("in_minutes_before"))
    in_minute = F.max("event_time").over(Window.partitionBy("minute").orderBy("timestamp", "offset").rowsBetween(*before))
    largest = F.greatest("in_minute", "in_minutes_before")
    return (timed.withColumn("in_minute", in_minute).join(minutes, "minute")
            .where(largest.isNull() | (F.col("event_time") >= largest - most_ms)).select(*messages.columns))
