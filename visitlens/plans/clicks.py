"""Batch jobs over the click-message topic archive and the warehouse click table.

``click_messages`` holds messages as read from the topic (offset, topic,
partition, timestamp, key, value); ``value`` is a JSON click event that may
be malformed. ``t_click`` is the warehouse history; ``click_hash`` the
per-user totals store before the topic's span.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitlens.functions import clicks as fc
from visitlens.operators import clicks as oc
from visitlens.session import materialize, run_folder
from visitlens.sources.tables import read_table, write_table
from visitlens.sources.topics import write_message_files


# Expected results in SQL, building block (DuckDB over a view named click_messages):
# every message with its decoded fields and reject reason.
DECODED_SQL = """
m AS (SELECT *, CASE WHEN json_valid(value) THEN value END AS j FROM click_messages),
t AS (SELECT *, json_type(j) AS jt, json_type(j, '$.uid') AS ut, json_type(j, '$.click_count') AS ct,
             json_type(j, '$.event_time') AS et, json_type(j, '$.os_type') AS ot FROM m),
c AS (SELECT *,
        CASE WHEN ct IN ('UBIGINT', 'BIGINT', 'DOUBLE')
               THEN try_cast(trunc(CAST(json_extract(j, '$.click_count') AS DECIMAL(38, 10))) AS BIGINT)
             WHEN ct = 'VARCHAR'
               THEN try_cast(trunc(try_cast(trim(json_extract_string(j, '$.click_count')) AS DECIMAL(38, 10))) AS BIGINT)
        END AS cnt FROM t),
d AS (SELECT "offset", topic, "partition", "timestamp", "key", value,
        CASE WHEN ut = 'VARCHAR' THEN json_extract_string(j, '$.uid') END AS uid,
        cnt AS click_count,
        CASE WHEN et IN ('UBIGINT', 'BIGINT', 'DOUBLE')
             THEN try_cast(trunc(CAST(json_extract(j, '$.event_time') AS DECIMAL(38, 10))) AS BIGINT) END AS event_time,
        CASE WHEN ot = 'VARCHAR' THEN json_extract_string(j, '$.os_type') END AS os_type,
        CASE WHEN value IS NULL THEN 'null_value'
             WHEN j IS NULL OR jt <> 'OBJECT' THEN 'bad_json'
             WHEN ut IS NULL OR ut <> 'VARCHAR' THEN 'no_uid'
             WHEN ct IS NULL OR ct = 'NULL' THEN 'no_count'
             WHEN cnt IS NULL THEN 'bad_count' END AS reason
      FROM c),
a AS (SELECT * FROM d WHERE reason IS NULL)
"""


def _decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    return fc.decode_messages(read_table(spark, data_dir, "click_messages"),
                              keep=("offset", "topic", "partition", "timestamp", "key"))


def _accepted(spark: SparkSession, data_dir: str) -> DataFrame:
    return fc.accepted(_decoded(spark, data_dir))


DECODE_CLICK_MESSAGES_SQL = f"""
WITH {DECODED_SQL}
SELECT "offset", topic, "timestamp" AS arrival, uid, event_time, os_type, click_count FROM a
"""


def decode_click_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed click events of every accepted message, with offset, topic and arrival time."""
    return _accepted(spark, data_dir).select(
        "offset", "topic", F.col("timestamp").alias("arrival"), "uid", "event_time", "os_type", "click_count")


CLICK_MESSAGE_REJECTS_SQL = f"""
WITH {DECODED_SQL}
SELECT "offset", value, reason FROM d WHERE reason IS NOT NULL
"""


def click_message_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that cannot be counted, with the first failing reason, written to their own table."""
    rejects = fc.rejected(_decoded(spark, data_dir)).select("offset", "value", "reason")
    return write_table(rejects, run_folder(spark, "click_message_rejects"))


CLICK_TOTALS_BATCH_SQL = f"""
WITH {DECODED_SQL}
SELECT uid, CAST(sum(click_count) AS BIGINT) AS clicks FROM a GROUP BY uid
"""


def click_totals_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click totals per uid over all stored messages in one batch."""
    return oc.click_totals(_accepted(spark, data_dir))


CLICK_COUNT_HISTOGRAM_SQL = f"""
WITH {DECODED_SQL}
SELECT CASE WHEN reason IS NULL THEN click_count END AS click_count, count(*) AS messages FROM d GROUP BY 1
"""


def click_count_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per coerced click count, plus one NULL row counting every reject."""
    d = _decoded(spark, data_dir)
    key = F.when(F.col("reason").isNull(), F.col("click_count"))
    return d.groupBy(key.alias("click_count")).agg(F.count(F.lit(1)).alias("messages"))


LATE_CLICK_REPORT_SQL = f"""
WITH {DECODED_SQL}, l AS (SELECT *, epoch_us("timestamp") // 1000 - event_time AS lag FROM a)
SELECT make_timestamp((epoch_us("timestamp") // 3600000000) * 3600000000) AS arrival_hour,
       count(*) FILTER (WHERE event_time IS NOT NULL) AS messages,
       count(*) FILTER (WHERE event_time IS NOT NULL AND lag > 60000) AS late,
       max(lag) AS max_lag_ms,
       count(*) FILTER (WHERE event_time IS NULL) AS missing_time
FROM l GROUP BY 1
"""


def late_click_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival hour: accepted messages with event time, late ones, largest lag, missing times."""
    a = _accepted(spark, data_dir)
    lag = F.unix_millis("timestamp") - F.col("event_time")
    has_time = F.col("event_time").isNotNull()
    return (a.groupBy(fc.floor_millis(F.unix_millis("timestamp"), 3_600_000).alias("arrival_hour"))
            .agg(F.count(F.when(has_time, 1)).alias("messages"),
                 F.count(F.when(has_time & (lag > 60_000), 1)).alias("late"),
                 F.max(F.when(has_time, lag)).alias("max_lag_ms"),
                 F.count(F.when(~has_time, 1)).alias("missing_time")))


SLIDING_USER_CLICKS_SQL = f"""
WITH {DECODED_SQL},
w AS (SELECT uid, click_count, (event_time // 900000 - k) * 900000 AS ws
      FROM a, range(4) r(k) WHERE event_time IS NOT NULL)
SELECT make_timestamp(ws * 1000) AS window_start, uid, count(*) AS messages,
       CAST(sum(click_count) AS BIGINT) AS clicks
FROM w GROUP BY ws, uid
"""


def sliding_user_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks and events per uid in one-hour event-time windows sliding every 15 minutes."""
    a = _accepted(spark, data_dir).where(F.col("event_time").isNotNull())
    ts = F.timestamp_millis("event_time")
    return (a.groupBy(F.window(ts, "1 hour", "15 minutes").alias("w"), "uid")
            .agg(F.count(F.lit(1)).alias("messages"), F.sum("click_count").cast("bigint").alias("clicks"))
            .select(F.col("w.start").alias("window_start"), "uid", "messages", "clicks"))


BUSIEST_CLICK_BATCHES_SQL = f"""
WITH {DECODED_SQL},
b AS (SELECT (epoch_us("timestamp") // 5000000) * 5000000 AS bs, count(*) AS messages,
             count(DISTINCT uid) AS users, CAST(sum(click_count) AS BIGINT) AS clicks FROM a GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY messages DESC, bs) AS INTEGER) AS rank, make_timestamp(bs) AS batch_start,
       messages, users, clicks
FROM b QUALIFY rank <= 20
"""


def busiest_click_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 five-second arrival batches with most accepted messages."""
    per = (_accepted(spark, data_dir).groupBy(oc.arrival_batch().alias("batch_start"))
           .agg(F.count(F.lit(1)).alias("messages"), F.count_distinct("uid").alias("users"),
                F.sum("click_count").cast("bigint").alias("clicks")))
    order = [F.desc("messages"), F.asc("batch_start")]
    top = per.orderBy(*order).limit(20)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "batch_start", "messages", "users", "clicks")


TOPIC_PARTITION_HEALTH_SQL = f"""
WITH {DECODED_SQL}
SELECT topic, "partition", count(*) AS messages, count(*) FILTER (WHERE reason IS NULL) AS accepted,
       count(*) FILTER (WHERE reason IS NOT NULL) AS rejected, min("offset") AS first_offset,
       max("offset") AS last_offset, max("timestamp") AS last_arrival, count("key") AS keyed
FROM d GROUP BY 1, 2
"""


def topic_partition_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: messages, accepted, rejected, offset range, last arrival, keyed."""
    d = _decoded(spark, data_dir)
    return (d.groupBy("topic", "partition")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count(F.when(F.col("reason").isNull(), 1)).alias("accepted"),
                 F.count(F.when(F.col("reason").isNotNull(), 1)).alias("rejected"),
                 F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
                 F.max("timestamp").alias("last_arrival"),
                 F.count("key").alias("keyed")))


def _daily_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """``day, uid`` for warehouse rows with a uid and accepted messages with an event time."""
    hist = read_table(spark, data_dir, "t_click").where(F.col("uid").isNotNull()).select(
        F.col("dt").alias("day"), "uid")
    live = (_accepted(spark, data_dir).where(F.col("event_time").isNotNull())
            .select(fc.utc_day(F.col("event_time")).alias("day"), "uid"))
    return hist.unionByName(live)


DAILY_ACTIVE_CLICK_USERS_SQL = f"""
WITH {DECODED_SQL},
e AS (SELECT dt AS day, uid FROM t_click WHERE uid IS NOT NULL
      UNION ALL SELECT strftime(make_timestamp(event_time * 1000), '%Y-%m-%d'), uid FROM a
      WHERE event_time IS NOT NULL)
SELECT day, count(DISTINCT uid) AS users, count(*) AS events FROM e GROUP BY day
"""


def daily_active_click_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct clicking users and events per UTC day, history and stream together."""
    return (_daily_events(spark, data_dir).groupBy("day")
            .agg(F.count_distinct("uid").alias("users"), F.count(F.lit(1)).alias("events")))


def approx_daily_click_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ distinct users (1% standard error) and exact events per UTC day."""
    return (_daily_events(spark, data_dir).groupBy("day")
            .agg(F.approx_count_distinct("uid", 0.01).cast("double").alias("users_estimate"),
                 F.count(F.lit(1)).alias("events")))


LIFETIME_CLICK_TOTALS_SQL = f"""
WITH {DECODED_SQL},
e AS (SELECT uid, coalesce(click_count, 0) AS h, 0 AS s FROM t_click WHERE uid IS NOT NULL
      UNION ALL SELECT uid, 0, click_count FROM a)
SELECT uid, CAST(sum(h) AS BIGINT) AS history_clicks, CAST(sum(s) AS BIGINT) AS stream_clicks,
       CAST(sum(h) + sum(s) AS BIGINT) AS total
FROM e GROUP BY uid
"""


def lifetime_click_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """History clicks, stream clicks and their sum per uid (one union, one aggregate)."""
    hist = read_table(spark, data_dir, "t_click").where(F.col("uid").isNotNull()).select(
        "uid", F.coalesce("click_count", F.lit(0)).cast("bigint").alias("h"), F.lit(0).cast("bigint").alias("s"))
    live = _accepted(spark, data_dir).select("uid", F.lit(0).cast("bigint").alias("h"),
                                            F.col("click_count").cast("bigint").alias("s"))
    t = hist.unionByName(live).groupBy("uid").agg(F.sum("h").cast("bigint").alias("history_clicks"),
                                                  F.sum("s").cast("bigint").alias("stream_clicks"))
    return t.withColumn("total", F.col("history_clicks") + F.col("stream_clicks"))


TOP_CLICKERS_SQL = f"""
WITH {DECODED_SQL}, tot AS (SELECT uid, CAST(sum(click_count) AS BIGINT) AS clicks FROM a GROUP BY uid)
SELECT CAST(row_number() OVER (ORDER BY clicks DESC, uid) AS INTEGER) AS rank, uid, clicks
FROM tot QUALIFY rank <= 20
"""


def top_clickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 uids with most stream clicks (ties by uid)."""
    order = [F.desc("clicks"), F.asc("uid")]
    top = oc.click_totals(_accepted(spark, data_dir)).orderBy(*order).limit(20)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "uid", "clicks")


UID_CASE_COLLISIONS_SQL = f"""
WITH {DECODED_SQL}, p AS (SELECT uid, lower(trim(uid)) AS norm, count(*) AS messages FROM a GROUP BY uid)
SELECT norm, uid, messages FROM p
WHERE norm IN (SELECT norm FROM p GROUP BY norm HAVING count(*) >= 2)
"""


def uid_case_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uids that differ only in case or surrounding spaces, with messages per spelling.

    Messages are first counted per exact uid; the per-spelling window then
    holds only the few spellings of one normalised id.
    """
    per = _accepted(spark, data_dir).groupBy("uid").agg(F.count(F.lit(1)).alias("messages"))
    per = per.withColumn("norm", F.lower(F.trim("uid")))
    w = Window.partitionBy("norm")
    return (per.withColumn("n", F.count(F.lit(1)).over(w)).where("n >= 2")
            .select("norm", "uid", "messages"))


PUBLISH_CLICKS_SQL = """
SELECT uid, epoch_us(event_time) // 1000 AS event_time, os_type, click_count FROM t_click
"""

# Message layout as published: what a consumer decodes.
PUBLISHED_SCHEMA = "uid string, event_time bigint, os_type string, click_count bigint"


def publish_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish warehouse click rows as keyless JSON messages, read them back and decode.

    Each row becomes ``{"uid", "event_time" (epoch ms), "os_type",
    "click_count"}`` with NULL fields left out; the messages go to a
    message folder standing in for the topic (``write_messages`` sends the
    same column to Kafka), and the returned rows are the decoded messages.
    """
    rows = read_table(spark, data_dir, "t_click").select(
        "uid", fc.epoch_millis(F.col("event_time")).alias("event_time"), "os_type", "click_count")
    published = write_message_files(fc.encode_clicks(rows), run_folder(spark, "publish_clicks"))
    decoded = published.select(F.from_json("value", PUBLISHED_SCHEMA).alias("m"))
    return decoded.select("m.uid", "m.event_time", "m.os_type", "m.click_count")


def click_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each user's accepted clicks in the hour after the message history ends.

    Hourly click counts per uid come from the warehouse history and the
    accepted messages (by event hour). The forecast averages two simple
    predictors: the user's mean clicks at the same hour of day over the
    days observed, and the user's mean clicks per hour over the last 24
    hours. Users silent in both get 0.
    """
    hist = read_table(spark, data_dir, "t_click").where(F.col("uid").isNotNull()).select(
        "uid", F.unix_millis("event_time").alias("ms"), F.coalesce("click_count", F.lit(0)).alias("c"))
    accepted = _accepted(spark, data_dir)
    live = accepted.where(F.col("event_time").isNotNull()).select(
        "uid", F.col("event_time").alias("ms"), F.col("click_count").alias("c"))
    # The forecast hour follows the last arrival hour: one scalar for the Spark driver.
    arrival = F.floor(F.unix_millis("timestamp") / 3_600_000)
    first, last = accepted.agg(F.min(arrival), F.max(arrival)).first()
    if last is None:
        return spark.createDataFrame([], "uid string, hour_start timestamp, forecast_clicks double")
    earliest = hist.agg(F.min(F.floor(F.col("ms") / 3_600_000))).first()[0]
    first = min(first, last if earliest is None else earliest)
    hourly = hist.unionByName(live).groupBy("uid", F.floor(F.col("ms") / 3_600_000).alias("h")).agg(
        F.sum("c").alias("clicks"))
    next_hod = (last + 1) % 24
    per_user = hourly.groupBy("uid").agg(
        F.sum(F.when((F.col("h") % 24 == next_hod) & F.col("h").between(first, last), F.col("clicks"))).alias("same_hod_clicks"),
        F.sum(F.when((F.col("h") > last - 24) & (F.col("h") <= last), F.col("clicks"))).alias("recent_clicks"))
    # How often the forecast's hour of day lies between the first and the last observed hour.
    days = max(1, sum(1 for h in range(last + 1 - 24, first - 1, -24)))
    hod_mean = F.coalesce(F.col("same_hod_clicks"), F.lit(0)) / days
    recent_mean = F.coalesce(F.col("recent_clicks"), F.lit(0)) / 24.0
    return per_user.select(
        "uid", F.timestamp_millis(F.lit((last + 1) * 3_600_000)).alias("hour_start"),
        (0.5 * hod_mean + 0.5 * recent_mean).cast("double").alias("forecast_clicks"))


CLICK_USER_RETENTION_SQL = f"""
WITH {DECODED_SQL},
e AS (SELECT uid, CAST(event_time AS DATE) AS day FROM t_click WHERE uid IS NOT NULL
      UNION SELECT uid, CAST("timestamp" AS DATE) FROM a),
u AS (SELECT uid, day, min(day) OVER (PARTITION BY uid) AS cohort FROM e),
n AS (SELECT cohort, day - cohort AS day_number, count(*) AS users FROM u GROUP BY ALL)
SELECT strftime(cohort, '%Y-%m-%d') AS cohort_day, CAST(day_number AS INT) AS day_number, users,
       max(users) OVER (PARTITION BY cohort) AS cohort_users, users / max(users) OVER (PARTITION BY cohort) AS share
FROM n
"""


def click_user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many users who first clicked on a day were active on each later day, over history and stream.

    Repeated clicks of a user and day are dropped before anything is
    shuffled, and a user's days are gathered as one small set of numbers.
    """
    day = F.floor(F.unix_millis("at") / 86_400_000).cast("int")
    hist = read_table(spark, data_dir, "t_click").where(F.col("uid").isNotNull()).select("uid", F.col("event_time").alias("at"))
    events = hist.union(_accepted(spark, data_dir).select("uid", F.col("timestamp").alias("at")))
    days = events.groupBy("uid").agg(F.collect_set(day).alias("days")).select(F.array_min("days").alias("first"), F.explode("days").alias("day"))
    active = days.groupBy("first", (F.col("day") - F.col("first")).alias("day_number")).agg(F.count(F.lit(1)).alias("users"))
    everyone = F.max("users").over(Window.partitionBy("first"))
    return active.select(F.date_from_unix_date("first").cast("string").alias("cohort_day"), "day_number", "users",
                         everyone.alias("cohort_users"), (F.col("users") / everyone).alias("share"))


SPACE = "' \t\n\r' || chr(11) || chr(12)"
CLICK_OS_SWITCHES_SQL = f"""
WITH {DECODED_SQL},
msg AS (SELECT "offset", uid, lower(trim(os_type, {SPACE})) AS os, make_timestamp(event_time * 1000) AS at FROM a WHERE event_time IS NOT NULL),
l AS (SELECT msg."offset", max(ROW(k.event_time, k.id, lower(trim(k.os_type, {SPACE})))) AS last
      FROM msg JOIN t_click k ON k.uid = msg.uid AND k.os_type IS NOT NULL AND k.event_time < msg.at GROUP BY 1)
SELECT msg."offset", uid, os, last[3] AS last_os, last[1] AS last_click_time, os <> last[3] AS switched
FROM msg LEFT JOIN l ON l."offset" = msg."offset"
"""


def click_os_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each message's operating system beside that of the user's last warehouse click before it.

    Clicks and messages are laid in one order and the last click is carried
    forward: within each hour of a user, and from hour to hour by one row for
    each, so a busy user's events are spread over many tasks.
    """
    def hour(at):
        return F.floor(at / 3_600_000_000).alias("hour")

    os_type = F.lower(F.regexp_replace("os_type", r"^\s+|\s+$", ""))
    clicks = read_table(spark, data_dir, "t_click").where("os_type IS NOT NULL AND uid IS NOT NULL").withColumn(
        "at", F.unix_micros("event_time"))
    click = F.struct("at", "id", os_type.alias("os"))
    clicks = clicks.select("uid", hour(F.col("at")), "at", F.lit(None).cast("bigint").alias("offset"),
                           F.lit(None).cast("string").alias("os"), click.alias("click"))
    messages = _accepted(spark, data_dir).where("event_time IS NOT NULL").withColumn("at", F.col("event_time") * 1000)
    messages = messages.select("uid", hour(F.col("at")), "at", "offset", os_type.alias("os"),
                               F.lit(None).cast(clicks.schema["click"].dataType).alias("click"))
    events = clicks.union(messages)
    by_hour = events.groupBy("uid", "hour").agg(F.max("click").alias("latest"))
    earlier = Window.partitionBy("uid").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = by_hour.select("uid", "hour", F.max("latest").over(earlier).alias("carried"))
    before = Window.partitionBy("uid", "hour").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    found = events.withColumn("last", F.max("click").over(before)).where("offset IS NOT NULL").join(carried, ["uid", "hour"])
    last = F.coalesce("last", "carried")
    return found.select("offset", "uid", "os", last["os"].alias("last_os"), F.timestamp_micros(last["at"]).alias("last_click_time"),
                        (F.col("os") != last["os"]).alias("switched"))


def suspicious_click_users(spark: SparkSession, data_dir: str, threshold: float = 6.0) -> DataFrame:
    """Score users by how machine-like they click, and flag those above ``threshold``.

    Three habits are measured over history and stream. ``hours_a_day``: hours
    with clicks on an active day; people sleep. ``same_second``: share of
    events in the user's commonest second of the minute, as timers leave it.
    ``same_count``: share of the commonest click count. Shares are taken of
    the events plus 20, so that a few events prove nothing.

    A habit scores by its distance above the median of all users, in robust
    standard deviations: quartiles from KLL sketches, which tasks fill on
    their own and merge. The number of clicks does not count, so busy people
    are not suspicious for being busy. ``score`` is the sum.
    """
    hist = read_table(spark, data_dir, "t_click").where(F.col("uid").isNotNull()).select(
        "uid", F.unix_seconds("event_time").alias("at"), "click_count")
    live = _accepted(spark, data_dir).where("event_time IS NOT NULL").select(
        "uid", F.floor(F.col("event_time") / 1000).alias("at"), "click_count")
    values = {"hour": F.floor(F.col("at") / 3600), "second": F.pmod("at", F.lit(60)), "count": F.coalesce("click_count", F.lit(-1))}
    habits = F.array(*[F.struct(F.lit(k).alias("habit"), v.cast("bigint").alias("value")) for k, v in values.items()])
    counts = (hist.union(live).select("uid", F.inline(habits)).groupBy("uid", "habit", "value").agg(F.count(F.lit(1)).alias("n")))

    def of(habit, column):
        return F.when(F.col("habit") == habit, column)

    users = materialize(counts.groupBy("uid").agg(
        F.sum(of("hour", F.col("n"))).alias("events"),
        (F.count(of("hour", F.col("n"))) / F.size(F.collect_set(of("hour", F.floor(F.col("value") / 24))))).alias("hours_a_day"),
        F.max(of("second", F.col("n"))).alias("second"), F.max(of("count", F.col("n"))).alias("count"),
    ).select("uid", "events", "hours_a_day", (F.col("second") / (F.col("events") + 20)).alias("same_second"),
             (F.col("count") / (F.col("events") + 20)).alias("same_count")))
    names = ["hours_a_day", "same_second", "same_count"]
    quartiles = users.agg(*[F.kll_sketch_agg_double(n).alias(n) for n in names]).select(
        *[F.when(F.kll_sketch_get_n_double(n) > 0, F.kll_sketch_get_quantile_double(n, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))))
          .alias(n) for n in names]).first()
    score = F.lit(0.0)
    for n in names:
        low, middle, high = quartiles[n] or (0.0, 0.0, 0.0)
        score += F.greatest(F.lit(0.0), (F.col(n) - middle) / max((high - low) / 1.349, 0.01))
    return users.withColumn("score", score).withColumn("suspicious", F.col("score") > threshold)


CLICK_RETRY_OVERCOUNT_SQL = f"""
WITH {DECODED_SQL},
v AS (SELECT value, uid, click_count, count(*) AS n FROM a GROUP BY ALL)
SELECT uid, CAST(sum(n - 1) AS BIGINT) AS repeats, CAST(sum((n - 1) * click_count) AS BIGINT) AS extra_clicks,
       CAST(sum(n * click_count) AS BIGINT) AS total_clicks
FROM v GROUP BY uid HAVING max(n) > 1
"""


def click_retry_overcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each user's click total is inflated by messages that were sent more than once.

    Messages with exactly the same value are one event. Users without repeats give no row.
    """
    events = _accepted(spark, data_dir).groupBy("value", "uid", "click_count").agg(F.count(F.lit(1)).alias("n"))
    again = F.col("n") - 1
    return (events.groupBy("uid").agg(F.sum(again).alias("repeats"), F.sum(again * F.col("click_count")).alias("extra_clicks"),
                                      F.sum(F.col("n") * F.col("click_count")).alias("total_clicks"))
            .where("repeats > 0"))


CLICK_SESSIONS_BY_OS_SQL = f"""
WITH {DECODED_SQL},
o AS (SELECT uid, lower(trim(os_type, {SPACE})) AS os, event_time, click_count FROM a WHERE event_time IS NOT NULL),
g AS (SELECT *, event_time - lag(event_time) OVER w > 300000 AS gap FROM o WINDOW w AS (PARTITION BY uid, os ORDER BY event_time)),
n AS (SELECT *, sum(CASE WHEN gap THEN 1 ELSE 0 END) OVER (PARTITION BY uid, os ORDER BY event_time) AS session FROM g),
s AS (SELECT uid, os, count(*) AS messages, sum(click_count) AS clicks, max(event_time) - min(event_time) AS length
      FROM n GROUP BY uid, os, session)
SELECT os, count(*) AS sessions, count(DISTINCT uid) AS users, CAST(sum(messages) AS BIGINT) AS messages,
       CAST(sum(clicks) AS BIGINT) AS clicks, avg(length) AS mean_session_ms
FROM s GROUP BY os
"""


def click_sessions_by_os(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click sessions per operating system: how many, by how many users, and how long; gaps are over 5 minutes.

    Events of one minute always share a session, so they are summed up
    first, and ordering a busy user's events takes one row a minute.
    """
    events = _accepted(spark, data_dir).where("event_time IS NOT NULL")
    os_name = F.lower(F.regexp_replace("os_type", r"^\s+|\s+$", ""))
    minutes = events.groupBy("uid", os_name.alias("os"), F.floor(F.col("event_time") / 60_000).alias("minute")).agg(
        F.min("event_time").alias("first"), F.max("event_time").alias("last"), F.count(F.lit(1)).alias("messages"),
        F.sum("click_count").alias("clicks"))
    w = Window.partitionBy("uid", "os").orderBy("minute")
    starts = minutes.withColumn("new", (F.col("first") - F.lag("last").over(w) > 300_000).cast("int"))
    sessions = (starts.withColumn("session", F.coalesce(F.sum("new").over(w), F.lit(0))).groupBy("uid", "os", "session")
                .agg(F.sum("messages").alias("messages"), F.sum("clicks").alias("clicks"), (F.max("last") - F.min("first")).alias("length")))
    return sessions.groupBy("os").agg(
        F.count(F.lit(1)).alias("sessions"), F.count_distinct("uid").alias("users"), F.sum("messages").alias("messages"),
        F.sum("clicks").alias("clicks"), F.avg("length").alias("mean_session_ms"))
