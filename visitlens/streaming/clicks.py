"""Streaming click jobs: running totals, per-batch deltas, store upserts, event-time windows.

Input is a stream of Kafka-shaped messages whose ``value`` is a JSON click.
Decoding and acceptance are the same as in the batch jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from visitlens.functions import clicks as fc
from visitlens.operators import clicks as oc
from visitlens.streaming.batch_log import BatchLog
from visitlens.streaming.runner import LIVE, open_state, start
from visitlens.streaming.stores import ParquetKeyedStore

WATERMARK = "10 minutes"


def _decoded(messages: DataFrame) -> DataFrame:
    return fc.decode_messages(messages, keep=("offset", "topic", "timestamp"))


def start_click_totals(messages: DataFrame, store, checkpoint: str, rejects_path: str,
                       trigger: str = LIVE, conf: dict[str, str] | None = None) -> list[StreamingQuery]:
    """Keep each uid's running click total in ``store``; quarantine rejects.

    The running sums are Spark state in the checkpoint (update mode). Each
    micro-batch hands the changed uids' absolute totals to ``store.put``,
    which replaces old values, so a replayed batch writes the same values.
    Rejected messages are appended, exactly once, to ``rejects_path``.
    """
    decoded = _decoded(messages)
    totals = oc.click_totals(fc.accepted(decoded))
    q_totals = start(totals.writeStream.outputMode("update").foreachBatch(
        lambda batch, batch_id: store.put(batch, batch_id)), checkpoint + "/totals", trigger, conf)
    rejects = fc.rejected(decoded).select("offset", "topic", "timestamp", "value", "reason")
    q_rejects = start(rejects.writeStream.outputMode("append").format("parquet").option("path", rejects_path),
                      checkpoint + "/rejects", trigger)
    return [q_totals, q_rejects]


def start_click_deltas(messages: DataFrame, folder: str, checkpoint: str,
                       trigger: str = LIVE) -> StreamingQuery:
    """Write each micro-batch's click sums per (five-second arrival batch, uid).

    Each micro-batch has its own folder under ``folder``, and a batch that is
    replayed after a failure is found there and adds nothing. With the live
    five-second trigger a micro-batch is one arrival batch;
    :func:`read_deltas` also merges an arrival batch split across
    micro-batches.
    """
    accepted = fc.accepted(_decoded(messages))
    log = BatchLog(messages.sparkSession, folder, DELTA_SCHEMA)
    return start(accepted.writeStream.foreachBatch(lambda batch, batch_id: log.append(oc.batch_deltas(batch), batch_id)),
                 checkpoint, trigger)


DELTA_SCHEMA = "batch_start timestamp, uid string, clicks bigint"


def read_deltas(spark: SparkSession, folder: str) -> DataFrame:
    """``batch_start, uid, clicks`` from the delta folders."""
    rows = BatchLog(spark, folder, DELTA_SCHEMA).rows()
    return rows.groupBy("batch_start", "uid").agg(F.sum("clicks").cast("bigint").alias("clicks"))


def totals_from_deltas(deltas: DataFrame) -> DataFrame:
    """Per uid: the summed clicks of all delta batches and the number of arrival batches."""
    return deltas.groupBy("uid").agg(F.sum("clicks").cast("bigint").alias("clicks"),
                                     F.count_distinct("batch_start").alias("n_batches"))


def opening_balances(opening: DataFrame) -> DataFrame:
    """One balance per uid: a store export that lists a uid twice has its balances summed."""
    return opening.groupBy("uid").agg(F.sum("clicks").cast("bigint").alias("clicks"))


def start_store_upsert(messages: DataFrame, opening: DataFrame, store: ParquetKeyedStore,
                       checkpoint: str, trigger: str = LIVE,
                       conf: dict[str, str] | None = None) -> StreamingQuery:
    """Merge the stream's running sums into a totals store that has opening balances.

    The opening balances go into the store once, as batch -1. Each
    micro-batch writes balance + running sum for the uids it changed, an
    absolute value, so replays and restarts are idempotent and uids only in
    the opening store keep their balance.
    """
    sums = oc.click_totals(fc.accepted(_decoded(messages)))
    balances = opening_balances(opening).select("uid", F.col("clicks").alias("opening"))

    def write(batch: DataFrame, batch_id: int) -> None:
        merged = batch.join(balances, "uid", "left").select(
            "uid", (F.coalesce("opening", F.lit(0)) + F.col("clicks")).cast("bigint").alias("clicks"))
        store.put(merged, batch_id)

    return start(sums.writeStream.outputMode("update").foreachBatch(write), checkpoint, trigger, conf)


def _timed(messages: DataFrame, watermark: str = WATERMARK) -> DataFrame:
    """Accepted events with an event time, behind an event-time watermark.

    Only accepted messages move the event-time clock, so a malformed
    message with a wild event time cannot close windows early.
    """
    d = fc.accepted(_decoded(messages)).where(F.col("event_time").isNotNull())
    return d.withColumn("event_ts", F.timestamp_millis("event_time")).withWatermark("event_ts", watermark)


def start_clicks_per_minute(messages: DataFrame, sink: str, checkpoint: str,
                            trigger: str = LIVE, conf: dict[str, str] | None = None) -> StreamingQuery:
    """Append messages and clicks per one-minute event-time window once it closes."""
    agg = (_timed(messages).groupBy(F.window("event_ts", "1 minute"))
           .agg(F.count(F.lit(1)).alias("messages"), F.sum("click_count").alias("clicks")))
    out = agg.select(F.col("window.start").alias("window_start"), "messages",
                     F.col("clicks").cast("bigint").alias("clicks"))
    return start(out.writeStream.outputMode("append").format("parquet").option("path", sink), checkpoint,
                 trigger, conf)


def clicks_per_minute_result(spark: SparkSession, sink: str, checkpoint: str) -> DataFrame:
    """Closed windows from the sink plus windows still open in state."""
    closed = spark.read.schema("window_start timestamp, messages bigint, clicks bigint").parquet(sink)
    st = open_state(spark, checkpoint)
    open_rows = st.select(F.col("key.window.start").alias("window_start"),
                          F.col("value.count").cast("bigint").alias("messages"),
                          F.col("value.sum").cast("bigint").alias("clicks"))
    return closed.unionByName(open_rows)


# Session gap: a session continues while the next click is at most five
# minutes after the previous one (Spark merges session windows that touch).
SESSION_GAP = "5 minutes"


def start_click_sessions(messages: DataFrame, sink: str, checkpoint: str,
                         trigger: str = LIVE, conf: dict[str, str] | None = None) -> StreamingQuery:
    """Append per-uid click sessions (five-minute inactivity gap) once closed."""
    agg = (_timed(messages).groupBy("uid", F.session_window("event_ts", SESSION_GAP))
           .agg(F.count(F.lit(1)).alias("messages"), F.sum("click_count").alias("clicks")))
    out = agg.select("uid", F.col("session_window.start").alias("session_start"),
                     F.col("session_window.end").alias("session_end"), "messages",
                     F.col("clicks").cast("bigint").alias("clicks"))
    return start(out.writeStream.outputMode("append").format("parquet").option("path", sink), checkpoint,
                 trigger, conf)


def click_sessions_result(spark: SparkSession, sink: str, checkpoint: str) -> DataFrame:
    """Closed sessions plus sessions still open in state; end = last click + 5 minutes."""
    closed = spark.read.schema("uid string, session_start timestamp, session_end timestamp, "
                               "messages bigint, clicks bigint").parquet(sink)
    st = open_state(spark, checkpoint)
    open_rows = st.select(F.col("value.uid").alias("uid"),
                          F.col("value.session_window.start").alias("session_start"),
                          F.col("value.session_window.end").alias("session_end"),
                          F.col("value.count").cast("bigint").alias("messages"),
                          F.col("value.sum").cast("bigint").alias("clicks"))
    return closed.unionByName(open_rows)


def start_hourly_users_approx(messages: DataFrame, sink: str, checkpoint: str,
                              trigger: str = LIVE, conf: dict[str, str] | None = None) -> StreamingQuery:
    """Append an HLL distinct-user estimate per event-time hour once the hour closes.

    A window aggregate only drops a late event when its whole window has
    closed, which for hour windows would keep events an hour late. So
    events first pass a deduplication on (uid, event time) under the
    watermark, which drops each late event on its own event time, and the
    hourly sketch aggregates what passes. State per hour is one HLL sketch
    (2^14 registers, about 0.8% relative error) whatever the user count;
    the deduplication state holds only the last 10 minutes of events.
    """
    # Deduplication also drops events exactly at the watermark.
    timely = _timed(messages, WATERMARK + " 1 millisecond").dropDuplicates(["uid", "event_ts"])
    agg = timely.groupBy(F.window("event_ts", "1 hour")).agg(F.hll_sketch_agg("uid", 14).alias("sk"))
    out = agg.select(F.col("window.start").alias("hour_start"),
                     F.hll_sketch_estimate("sk").cast("double").alias("users_estimate"))
    return start(out.writeStream.outputMode("append").format("parquet").option("path", sink), checkpoint,
                 trigger, conf)


def hourly_users_result(spark: SparkSession, sink: str, checkpoint: str) -> DataFrame:
    """Closed hours from the sink plus hours still open, estimated from their state sketches.

    The hourly aggregate is the query's stateful operator other than the
    deduplication.
    """
    closed = spark.read.schema("hour_start timestamp, users_estimate double").parquet(sink)
    ops = spark.read.format("state-metadata").load(checkpoint).collect()
    agg_op = [r["operatorId"] for r in ops if "Dedup" not in r["operatorName"]][0]
    st = spark.read.format("statestore").option("operatorId", agg_op).load(checkpoint)
    open_rows = st.select(F.col("key.window.start").alias("hour_start"),
                          F.hll_sketch_estimate(F.col("value.buf")).cast("double").alias("users_estimate"))
    return closed.unionByName(open_rows)


SILENCE = "24 hours"


def start_silence_alerts(messages: DataFrame, sink: str, checkpoint: str,
                         trigger: str = LIVE, conf: dict[str, str] | None = None) -> StreamingQuery:
    """Append an alert once a user has sent no clicks for 24 hours.

    A user's messages up to a silence are one session of arrival time. It
    closes when an accepted message of anyone arrives 24 hours after its last
    one, so the alert doesn't wait for the user's return. State is one row for
    each user who isn't silent.
    """
    arrivals = fc.accepted(_decoded(messages)).withWatermark("timestamp", "0 seconds")
    spells = arrivals.groupBy("uid", F.session_window("timestamp", SILENCE)).agg(
        F.max("timestamp").alias("last_seen"), F.sum("click_count").cast("bigint").alias("clicks"))
    return start(spells.select("uid", "last_seen", "clicks").writeStream.outputMode("append").format("parquet")
                 .option("path", sink), checkpoint, trigger, conf)


def silence_alerts(spark: SparkSession, sink: str) -> DataFrame:
    """All alerts so far: ``uid, last_seen, clicks``, the clicks counted from the user's first message on."""
    alerts = spark.read.schema("uid string, last_seen timestamp, clicks bigint").parquet(sink)
    so_far = Window.partitionBy("uid").orderBy("last_seen")
    return alerts.withColumn("clicks", F.sum("clicks").over(so_far))


SWITCH_MINUTES = 5


def start_topic_switches(one: DataFrame, other: DataFrame, sink: str, checkpoint: str,
                         trigger: str = LIVE, conf: dict[str, str] | None = None) -> StreamingQuery:
    """Append pairs of messages that a user sent to two topics within five minutes.

    Each topic is a stream with a watermark of its own, so either may run
    ahead, and messages that can have no partner any more leave the state.
    Partners are sought by user and stretch of five minutes: a busy user's
    messages are spread over many tasks.
    """
    def side(messages: DataFrame, name: str, stretches: list[int]) -> DataFrame:
        stretch = F.floor(F.unix_seconds("timestamp") / (60 * SWITCH_MINUTES))
        return (fc.accepted(_decoded(messages)).withWatermark("timestamp", WATERMARK)
                .select("uid", F.explode(F.array(*[stretch + k for k in stretches])).alias("stretch"),
                        F.col("timestamp").alias(f"{name}_arrival"), F.col("offset").alias(f"{name}_offset"),
                        F.col("topic").alias(f"{name}_topic")))

    near = F.expr(f"a_arrival >= b_arrival - INTERVAL {SWITCH_MINUTES} MINUTES AND "
                  f"a_arrival <= b_arrival + INTERVAL {SWITCH_MINUTES} MINUTES")
    a, b = side(one, "a", [0]), side(other, "b", [-1, 0, 1])
    met = a.join(b.withColumnsRenamed({"uid": "b_uid", "stretch": "b_stretch"}),
                 (F.col("uid") == F.col("b_uid")) & (F.col("stretch") == F.col("b_stretch")) & near)
    message = lambda x: F.struct(*[F.col(f"{x}_{n}").alias(n) for n in ("arrival", "offset", "topic")])
    pairs = met.select("uid", F.greatest(message("a"), message("b")).alias("later"), F.least(message("a"), message("b")).alias("earlier"))
    out = pairs.select("later.offset", "uid", "later.topic", "later.arrival", F.col("earlier.offset").alias("previous_offset"),
                       F.col("earlier.arrival").alias("previous_arrival"))
    return start(out.writeStream.outputMode("append").format("parquet").option("path", sink), checkpoint, trigger, conf)


def topic_switches(spark: SparkSession, sink: str) -> DataFrame:
    """Each message that follows one in the other topic, with the last such one before it."""
    pairs = spark.read.schema("offset bigint, uid string, topic string, arrival timestamp, "
                              "previous_offset bigint, previous_arrival timestamp").parquet(sink)
    last = F.max(F.struct("previous_arrival", "previous_offset")).alias("last")
    return pairs.groupBy("offset", "uid", "topic", "arrival").agg(last).select(
        "offset", "uid", "topic", "arrival", "last.previous_offset", "last.previous_arrival")


def start_load_click_table(messages: DataFrame, table: str, checkpoint: str,
                           trigger: str = LIVE) -> StreamingQuery:
    """Append accepted messages to the click table (partitioned by dt), merging on id.

    Each micro-batch reads only the dt partitions it touches, drops ids
    already there, and appends the rest; the checkpoint resumes from the
    last loaded offset, and a rerun from scratch adds nothing.
    """
    rows = fc.accepted(_decoded(messages)).select(
        F.col("offset").alias("id"), "uid", F.timestamp_millis("event_time").alias("event_time"),
        "os_type", "click_count", fc.utc_day(F.col("event_time")).alias("dt"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.dropDuplicates(["id"]).persist()
        try:
            days = [r["dt"] for r in batch.select("dt").distinct().collect()]
            fresh = batch
            existing = _existing_ids(spark, table, days)
            if existing is not None:
                fresh = batch.join(existing, "id", "left_anti")
            fresh.write.mode("append").partitionBy("dt").parquet(table)
        finally:
            batch.unpersist()

    return start(rows.writeStream.foreachBatch(merge), checkpoint, trigger)


def _existing_ids(spark: SparkSession, table: str, days: list) -> DataFrame | None:
    jpath = spark._jvm.org.apache.hadoop.fs.Path(table)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(jpath):
        return None
    current = spark.read.schema(CLICK_TABLE_SCHEMA).parquet(table)
    wanted = F.col("dt").isin([d for d in days if d is not None])
    if None in days:
        wanted = wanted | F.col("dt").isNull()
    return current.where(wanted).select("id")


CLICK_TABLE_SCHEMA = ("id bigint, uid string, event_time timestamp, os_type string, "
                      "click_count bigint, dt string")
