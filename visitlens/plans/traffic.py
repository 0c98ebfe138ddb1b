"""Traffic jobs over the raw search log (``search_lines``: ``line_id, value``).

The log is one text line per search: ``HH:mm:ss<TAB>uid<TAB>[query]<TAB>rank
order<TAB>url``. Lines are dirty (short times, junk, repeats), and one
visitor can hold a large share of all lines, so every job here aggregates
with partial (map-side) combining, and any per-visitor ordering first
collapses to a bounded key space.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitlens.functions.text import (fields, normalized_query, seconds_of_day,
                                      terms, url_host, valid_hh_mm, valid_hh_mm_ss)
from visitlens.operators import sketches, traffic
from visitlens.session import materialize, run_folder
from visitlens.sources.tables import (format_lines, read_table, write_table,
                                      write_text_lines)


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "search_lines")


def _split(spark: SparkSession, data_dir: str) -> DataFrame:
    """``line_id, value, f`` with ``f`` the tab fields without trailing empties."""
    return _lines(spark, data_dir).select("line_id", "value", fields("value").alias("f"))


# Expected result in SQL (DuckDB over a view named search_lines): the parsed log.
SEARCH_LOG_SQL = """
WITH s AS (SELECT line_id, string_split(regexp_replace(value, '\\t+$', ''), chr(9)) AS f
           FROM search_lines)
SELECT line_id,
       CASE WHEN length(f[1]) >= 5 THEN substr(f[1], 1, 5) END AS "time",
       CASE WHEN length(f[1]) >= 5 THEN f[2] END AS uid,
       CASE WHEN length(f[1]) >= 5 THEN f[3] END AS content,
       CASE WHEN length(f[1]) >= 5 THEN f[4] END AS count_order,
       CASE WHEN length(f[1]) >= 5 THEN f[5] END AS count_click,
       CASE WHEN length(f[1]) >= 5 THEN f[6] END AS url,
       CAST(len(f) AS INTEGER) AS n_fields
FROM s
"""


def search_log_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every log line into the typed six-column log and write it as a table.

    Overwrite mode makes a rerun produce the same table, never duplicates.
    """
    log = traffic.parse_search_log(_lines(spark, data_dir))
    return write_table(log, run_folder(spark, "search_log") + "/log")


# Expected result in SQL: lines that cannot give a minute of day.
SEARCH_LOG_REJECTS_SQL = """
SELECT line_id, value, 'short_time' AS reason FROM search_lines
WHERE length(split_part(value, chr(9), 1)) < 5
"""


def search_log_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine lines whose first field is shorter than five characters."""
    rejects = traffic.search_log_rejects(_lines(spark, data_dir))
    return write_table(rejects, run_folder(spark, "search_log") + "/rejects")


# Expected result in SQL: lenient page views and exact unique visitors per minute.
PV_UV_PER_MINUTE_SQL = f"""
SELECT "time", count(*) AS pv, count(DISTINCT uid) AS uv FROM ({SEARCH_LOG_SQL}) GROUP BY 1
"""


def pv_uv_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """PV and exact UV per minute of day, every line counted, in one scan.

    The log is read with the fixed six-field string schema; the result is
    written as a table and returned.
    """
    log = traffic.parse_search_log(_lines(spark, data_dir))
    return write_table(traffic.pv_uv(log), run_folder(spark, "pv_uv_per_minute"))


# Expected result in SQL: the older job, where only five-field lines give visitors.
PV_UV_PER_MINUTE_STRICT_SQL = f"""
WITH log AS ({SEARCH_LOG_SQL})
SELECT "time", pv, uv
FROM (SELECT "time", count(*) AS pv FROM log WHERE "time" IS NOT NULL GROUP BY 1) p
JOIN (SELECT "time", count(DISTINCT uid) AS uv FROM log WHERE "time" IS NOT NULL AND n_fields = 5
      GROUP BY 1) u USING ("time")
"""


def pv_uv_per_minute_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """PV per minute with UV from five-field lines only; short-time lines set apart.

    Rejected lines are written to their own table with their ``line_id``;
    the result is written as a table and returned.
    """
    lines = _lines(spark, data_dir)
    out = run_folder(spark, "pv_uv_per_minute_strict")
    write_table(traffic.search_log_rejects(lines), out + "/rejects")
    log = traffic.parse_search_log(lines)
    return write_table(traffic.pv_uv_strict(log), out + "/result")


# Expected result in SQL: lines per minute of day.
PAGE_VIEWS_PER_MINUTE_SQL = f"""
SELECT "time", count(*) AS pv FROM ({SEARCH_LOG_SQL}) GROUP BY 1
"""


def page_views_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count log lines per minute of day, NULL time included."""
    log = traffic.time_and_uid(_lines(spark, data_dir))
    return traffic.page_views(log)


# Expected result in SQL: distinct (minute, visitor) pairs.
VISITOR_MINUTES_SQL = f"""
SELECT DISTINCT "time", uid FROM ({SEARCH_LOG_SQL}) WHERE "time" IS NOT NULL AND uid IS NOT NULL
"""


def visitor_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (minute, visitor) pairs of the log."""
    return traffic.visitors(traffic.time_and_uid(_lines(spark, data_dir)))


# Expected result in SQL: exact distinct visitors per minute.
UNIQUE_VISITORS_PER_MINUTE_SQL = f"""
SELECT "time", count(DISTINCT uid) AS uv FROM ({SEARCH_LOG_SQL})
WHERE "time" IS NOT NULL AND uid IS NOT NULL GROUP BY 1
"""


def unique_visitors_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of distinct visitors per minute of day."""
    return traffic.unique_visitors(traffic.time_and_uid(_lines(spark, data_dir)))


# Expected result in SQL: well-formed five-field lines.
FIVE_FIELD_LINES_SQL = f"""
SELECT line_id, "time", uid, content, count_order, count_click FROM ({SEARCH_LOG_SQL})
WHERE n_fields = 5 AND "time" IS NOT NULL
"""


def five_field_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only lines with exactly five fields and a minute of day."""
    log = traffic.parse_search_log(_lines(spark, data_dir))
    return traffic.well_formed(log).drop("url", "n_fields")


# Expected result in SQL: the lenient result as text lines time,pv,uv.
PV_UV_REPORT_LINES_SQL = f"""
SELECT coalesce("time", '') || ',' || pv || ',' || uv AS value FROM ({PV_UV_PER_MINUTE_SQL})
"""


def pv_uv_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the per-minute traffic as ``time,pv,uv`` text lines and read them back."""
    log = traffic.time_and_uid(_lines(spark, data_dir))
    lines = format_lines(traffic.pv_uv(log), ",", "time", "pv", "uv")
    return write_text_lines(lines, run_folder(spark, "pv_uv_report_lines"))


# Expected result in SQL: minute, hour and day levels together.
PV_UV_HOURLY_ROLLUP_SQL = f"""
WITH log AS (SELECT "time", uid, substr("time", 1, 2) AS hour FROM ({SEARCH_LOG_SQL}))
SELECT 'minute' AS level, hour, "time", count(*) AS pv, count(DISTINCT uid) AS uv
FROM log WHERE "time" IS NOT NULL GROUP BY hour, "time"
UNION ALL
SELECT 'hour', hour, NULL, count(*), count(DISTINCT uid) FROM log WHERE "time" IS NOT NULL GROUP BY hour
UNION ALL
SELECT 'day', NULL, NULL, count(*), count(DISTINCT uid) FROM log
"""


def pv_uv_hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic at minute, hour and whole-day level in one result."""
    return traffic.hourly_rollup(traffic.time_and_uid(_lines(spark, data_dir)))


# ---------------------------------------------------------------- queries

def _queries(spark: SparkSession, data_dir: str, min_fields: int = 3) -> DataFrame:
    """``line_id, f, uid, query`` for lines with at least ``min_fields`` fields."""
    s = _split(spark, data_dir).where(F.size("f") >= min_fields)
    return s.select("line_id", "f", F.get("f", 1).alias("uid"),
                    normalized_query(F.get("f", 2)).alias("query"))


def top_queries_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most searched normalised queries in each hour of the day.

    The row-number filter lets Spark insert a per-partition group limit
    before the shuffle, so each hour ships at most ten rows per task.
    """
    q = _queries(spark, data_dir).where(F.get("f", 0).rlike("^([01][0-9]|2[0-3]):"))
    counts = (q.where(F.col("query").isNotNull())
              .groupBy(F.substring(F.get("f", 0), 1, 2).alias("hour"), "query")
              .agg(F.count(F.lit(1)).alias("searches")))
    w = Window.partitionBy("hour").orderBy(F.desc("searches"), F.asc("query"))
    return (counts.withColumn("rank", F.row_number().over(w)).where("rank <= 10")
            .select("hour", F.col("rank").cast("int"), "query", "searches"))


def query_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Searches and distinct visitors of each normalised query."""
    q = _queries(spark, data_dir).where(F.col("query").isNotNull())
    nonempty_uid = F.when(F.length("uid") > 0, F.col("uid"))
    return q.groupBy("query").agg(F.count(F.lit(1)).alias("searches"),
                                  F.count_distinct(nonempty_uid).alias("users"))


def query_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each white-space separated query term, and lines holding it.

    Each line contributes its distinct terms once with their in-line count,
    so both measures come from one aggregate.
    """
    q = _queries(spark, data_dir).where(F.col("query").isNotNull())
    t = q.select(terms(F.col("query")).alias("t"))
    per_line = t.select(F.explode(F.array_distinct("t")).alias("term"), "t")
    per_line = per_line.select("term", F.size(F.filter("t", lambda x: x == F.col("term"))).alias("n"))
    return per_line.groupBy("term").agg(F.sum("n").cast("bigint").alias("occurrences"),
                                        F.count(F.lit(1)).alias("lines"))


def _timed_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines with a valid ``HH:mm:ss`` first field and a non-empty uid."""
    s = _split(spark, data_dir).where(F.size("f") >= 2)
    return s.where(valid_hh_mm_ss(F.get("f", 0)) & (F.length(F.get("f", 1)) > 0))


def searches_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, distinct queries and first/last time of each visitor."""
    v = _timed_visits(spark, data_dir)
    v = v.select(F.get("f", 0).alias("t"), F.get("f", 1).alias("uid"),
                 normalized_query(F.get("f", 2)).alias("query"))
    return v.groupBy("uid").agg(F.count(F.lit(1)).alias("lines"),
                                F.count_distinct("query").alias("queries"),
                                F.min("t").alias("first_time"), F.max("t").alias("last_time"))


def user_search_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each visitor's searches into sessions at gaps over 30 minutes.

    Lines first collapse to (visitor, second of day) with a count; a day has
    86,400 seconds, so the per-visitor ordering step holds at most that many
    rows even for the busiest visitor, whatever the log size.
    """
    v = _timed_visits(spark, data_dir)
    per_second = (v.groupBy(F.get("f", 1).alias("uid"), F.get("f", 0).alias("t"))
                  .agg(F.count(F.lit(1)).alias("n"))
                  .withColumn("sec", seconds_of_day(F.col("t"))))
    w = Window.partitionBy("uid").orderBy("sec")
    gap = F.col("sec") - F.lag("sec").over(w)
    flagged = per_second.withColumn("new", F.when(gap.isNull() | (gap > 1800), 1).otherwise(0))
    sessions = flagged.withColumn("session", F.sum("new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return (sessions.groupBy("uid", "session")
            .agg(F.min_by("t", "sec").alias("session_start"), F.max_by("t", "sec").alias("session_end"),
                 F.sum("n").cast("bigint").alias("lines"))
            .drop("session"))


def _minute_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    first = F.substring_index(F.col("value"), "\t", 1)
    return (_lines(spark, data_dir).where(valid_hh_mm(first))
            .groupBy(F.substring(first, 1, 5).alias("time"))
            .agg(F.count(F.lit(1)).alias("pv")))


# Expected result in SQL: page views with a trailing five-minute total.
PV_MOVING_5MIN_SQL = """
WITH m AS (SELECT substr(value, 1, 5) AS "time", count(*) AS pv FROM search_lines
           WHERE regexp_matches(value, '^([01][0-9]|2[0-3]):[0-5][0-9]') GROUP BY 1),
     k AS (SELECT "time", pv, CAST(substr("time", 1, 2) AS INT) * 60 + CAST(substr("time", 4, 2) AS INT) AS mi FROM m)
SELECT a."time", a.pv, CAST(sum(b.pv) AS BIGINT) AS pv_5min
FROM k a JOIN k b ON b.mi BETWEEN a.mi - 4 AND a.mi GROUP BY a."time", a.pv
"""


def pv_moving_5min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views per minute and the trailing five-minute total.

    The moving sum runs after aggregation over at most 1,440 minute rows,
    so its single ordered window is bounded whatever the log size.
    """
    m = _minute_counts(spark, data_dir)
    m = m.withColumn("mi", F.substring("time", 1, 2).cast("int") * 60 + F.substring("time", 4, 2).cast("int"))
    w = Window.orderBy("mi").rangeBetween(-4, 0)
    return m.select("time", "pv", F.sum("pv").over(w).cast("bigint").alias("pv_5min"))


# Expected result in SQL: the busiest minute of each hour.
BUSIEST_MINUTE_PER_HOUR_SQL = """
WITH m AS (SELECT substr(value, 1, 5) AS "time", substr(value, 1, 2) AS hour, count(*) AS pv
           FROM search_lines WHERE regexp_matches(value, '^([01][0-9]|2[0-3]):[0-5][0-9]') GROUP BY 1, 2)
SELECT hour, arg_min("time", (-pv, "time")) AS "time", max(pv) AS pv, max(pv) / sum(pv) AS share
FROM m GROUP BY hour
"""


def busiest_minute_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """The minute with most page views in each hour (earliest on ties) and its share."""
    m = _minute_counts(spark, data_dir).withColumn("hour", F.substring("time", 1, 2))
    best = F.min(F.struct((-F.col("pv")).alias("neg"), F.col("time").alias("time")))
    agg = m.groupBy("hour").agg(best.alias("b"), F.sum("pv").alias("total"))
    return agg.select("hour", F.col("b.time").alias("time"), (-F.col("b.neg")).alias("pv"),
                      ((-F.col("b.neg")) / F.col("total")).cast("double").alias("share"))


def repeat_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors who searched the same normalised query at least twice."""
    q = _queries(spark, data_dir).where((F.length("uid") > 0) & F.col("query").isNotNull())
    return (q.groupBy("uid", "query").agg(F.count(F.lit(1)).alias("times"))
            .where("times >= 2"))


# Expected result in SQL: traffic per clicked result host.
URL_HOST_COUNTS_SQL = """
WITH s AS (SELECT string_split(regexp_replace(value, '\\t+$', ''), chr(9)) AS f FROM search_lines),
     u AS (SELECT f[2] AS uid, f[len(f)] AS url FROM s WHERE len(f) >= 5)
SELECT lower(regexp_extract(url, '^https?://([^/]*)', 1)) AS host, count(*) AS lines,
       count(DISTINCT CASE WHEN length(uid) > 0 THEN uid END) AS users
FROM u WHERE regexp_matches(url, '^https?://') GROUP BY 1
"""


def url_host_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and distinct visitors per clicked result host."""
    s = _split(spark, data_dir).where(F.size("f") >= 5)
    u = s.select(F.get("f", 1).alias("uid"), url_host(F.element_at("f", -1)).alias("host"))
    nonempty_uid = F.when(F.length("uid") > 0, F.col("uid"))
    return (u.where(F.col("host").isNotNull()).groupBy("host")
            .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct(nonempty_uid).alias("users")))


# Expected result in SQL: lines shipped more than once.
DUPLICATE_SEARCH_LINES_SQL = """
SELECT value, count(*) AS copies, min(line_id) AS first_line_id FROM search_lines
GROUP BY value HAVING count(*) >= 2
"""


def duplicate_search_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log lines that occur more than once, with copies and first line id."""
    return (_lines(spark, data_dir).groupBy("value")
            .agg(F.count(F.lit(1)).alias("copies"), F.min("line_id").alias("first_line_id"))
            .where("copies >= 2"))


def approx_uv_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact PV and HyperLogLog++ UV estimate per minute (1% standard error)."""
    log = traffic.time_and_uid(_lines(spark, data_dir))
    return log.groupBy("time").agg(F.count(F.lit(1)).alias("pv"),
                                   F.approx_count_distinct("uid", 0.01).cast("double").alias("uv_estimate"))


def approx_top_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heavy-hitter queries (at least 0.5% of searches) from mergeable summaries.

    Each task keeps a Misra-Gries summary of bounded size; summaries are
    summed per query, which keeps every estimate within N/(k+1) below the
    true count, and queries clear a threshold that admits every 0.5% hitter
    and no query under 0.25%.
    """
    s = _split(spark, data_dir).where(F.size("f") >= 3)
    return sketches.heavy_hitters(s.select(F.get("f", 2).alias("raw")), "raw",
                                  share=0.005, error=0.00025)


def approx_lines_per_user_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of lines per visitor."""
    s = _split(spark, data_dir).where((F.size("f") >= 2) & (F.length(F.get("f", 1)) > 0))
    per_user = s.groupBy(F.get("f", 1).alias("uid")).agg(F.count(F.lit(1)).alias("n"))
    p = F.percentile_approx("n", [0.5, 0.9, 0.99], 10000)
    return per_user.agg(p.alias("p")).select(
        F.col("p")[0].cast("double").alias("p50"), F.col("p")[1].cast("double").alias("p90"),
        F.col("p")[2].cast("double").alias("p99"))


def user_activity_clusters(spark: SparkSession, data_dir: str, k: int = 6, seed: int = 7) -> DataFrame:
    """Group visitors into behaviour clusters by their hour-of-day activity profile.

    Each visitor (non-empty uid on a line with a valid ``HH:`` hour) gets a
    24-value profile: the share of its lines in each hour of the day. Spark
    ML k-means (k-means|| initialisation, distributed Lloyd rounds) groups
    the profiles. Returns uid, cluster, lines and the visitor's peak hour;
    visitors with identical profiles always share a cluster.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    s = _split(spark, data_dir).where((F.size("f") >= 2) & (F.length(F.get("f", 1)) > 0)
                                      & F.get("f", 0).rlike("^([01][0-9]|2[0-3]):"))
    hours = [f"{h:02d}" for h in range(24)]
    counts = (s.select(F.get("f", 1).alias("uid"), F.substring(F.get("f", 0), 1, 2).alias("hour"))
              .groupBy("uid").pivot("hour", hours).count().na.fill(0))
    total = sum(F.col(h) for h in hours)
    profile = counts.select("uid", total.alias("lines"),
                            F.array(*[(F.col(h) / total).cast("double") for h in hours]).alias("shares"))
    peak = F.array_position("shares", F.array_max("shares")) - 1
    profile = materialize(profile.withColumn("features", array_to_vector("shares")))
    if profile.isEmpty():
        return profile.select("uid", F.lit(0).alias("cluster"), "lines", F.lit("").alias("peak_hour"))
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(profile)
    out = model.transform(profile).select(
        "uid", F.col("cluster").cast("int"), F.col("lines").cast("bigint"),
        F.lpad(peak.cast("string"), 2, "0").alias("peak_hour"))
    return out


# Expected result in SQL: new and returning visitors per hour of day.
NEW_VISITORS_PER_HOUR_SQL = """
WITH s AS (SELECT string_split(regexp_replace(value, '\\t+$', ''), chr(9)) AS f FROM search_lines),
     v AS (SELECT f[2] AS uid, f[1] AS t FROM s
           WHERE len(f) >= 2 AND length(f[2]) > 0
             AND regexp_full_match(f[1], '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')),
     first_seen AS (SELECT uid, substr(min(t), 1, 2) AS first_hour FROM v GROUP BY uid),
     seen AS (SELECT DISTINCT substr(t, 1, 2) AS hour, uid FROM v)
SELECT hour, count(*) AS visitors,
       count(*) FILTER (WHERE hour = first_hour) AS new_visitors,
       count(*) FILTER (WHERE hour <> first_hour) AS returning_visitors
FROM seen JOIN first_seen USING (uid) GROUP BY hour
"""


def new_visitors_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors per hour of day, split into first-time (that day) and returning ones.

    Uses lines with a valid ``HH:mm:ss`` time and a non-empty uid. A
    visitor is new in the hour of its earliest line and returning in every
    later hour it searches in. Each visitor's first hour is one partial
    aggregate; (hour, visitor) pairs are at most 24 per visitor.
    """
    v = _timed_visits(spark, data_dir).select(F.get("f", 1).alias("uid"), F.get("f", 0).alias("t"))
    first = v.groupBy("uid").agg(F.substring(F.min("t"), 1, 2).alias("first_hour"))
    seen = v.select(F.substring("t", 1, 2).alias("hour"), "uid").distinct()
    joined = seen.join(first, "uid")
    return joined.groupBy("hour").agg(
        F.count(F.lit(1)).alias("visitors"),
        F.count(F.when(F.col("hour") == F.col("first_hour"), 1)).alias("new_visitors"),
        F.count(F.when(F.col("hour") != F.col("first_hour"), 1)).alias("returning_visitors"))


def next_query_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five queries that most visitors searched next, within half an hour, for each query.

    A visitor's lines are put in order in two steps, so that nobody's whole
    history is sorted at once: lines of the same second, then the first and
    last query of each second, of which a day has 86,400.
    """
    v = _timed_visits(spark, data_dir).where(F.size("f") >= 3)
    v = v.select(F.get("f", 1).alias("uid"), seconds_of_day(F.get("f", 0)).alias("sec"), "line_id",
                 normalized_query(F.get("f", 2)).alias("query")).where(F.col("query").isNotNull())
    v = materialize(v)
    before = F.lag("query").over(Window.partitionBy("uid", "sec").orderBy("line_id"))
    within = v.select("uid", before.alias("query"), F.col("query").alias("next_query"))
    seconds = v.groupBy("uid", "sec").agg(F.min_by("query", "line_id").alias("first"), F.max_by("query", "line_id").alias("last"))
    w = Window.partitionBy("uid").orderBy("sec")
    across = (seconds.select("uid", F.lag("last").over(w).alias("query"), F.col("first").alias("next_query"),
                             (F.col("sec") - F.lag("sec").over(w)).alias("gap"))
              .where("gap <= 1800").drop("gap"))
    steps = within.union(across).where("query != next_query").distinct()
    users = steps.groupBy("query", "next_query").agg(F.count(F.lit(1)).alias("users"))
    order = Window.partitionBy("query").orderBy(F.desc("users"), "next_query")
    return (users.withColumn("rank", F.row_number().over(order)).where("rank <= 5")
            .select("query", "rank", "next_query", "users"))


def visitor_hour_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated visitors that any two hours of the day have in common, from one sketch per hour.

    Theta sketches of 2^16 values can be intersected, with an error of about
    0.4 % of the visitors of both hours. After the single scan, only 24 rows are left.
    """
    s = _split(spark, data_dir).where(F.get("f", 0).rlike("^([01][0-9]|2[0-3]):") & (F.length(F.get("f", 1)) > 0))
    hours = s.groupBy(F.substring(F.get("f", 0), 1, 2).alias("hour")).agg(F.theta_sketch_agg(F.get("f", 1), 16).alias("visitors"))
    all_hours = hours.agg(F.sort_array(F.collect_list(F.struct("hour", "visitors"))).alias("h"))
    pairs = all_hours.select("h", F.posexplode("h").alias("k", "a")).select(
        "a", F.explode(F.slice("h", F.col("k") + 2, F.size("h"))).alias("b"))
    shared = F.theta_sketch_estimate(F.theta_intersection("a.visitors", "b.visitors"))
    return pairs.select(F.col("a.hour").alias("hour_a"), F.col("b.hour").alias("hour_b"), shared.cast("double").alias("overlap_estimate"))
