"""Jobs over the warehouse click table ``t_click`` (id, uid, event_time, os_type, click_count, dt)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.operators import warehouse as w
from visitlens.sources.tables import read_catalog_table, read_jdbc, read_table


def _clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "t_click")


def register_click_table(spark: SparkSession, data_dir: str, name: str = "t_click") -> str:
    """Register the click table in the session catalog under ``name``."""
    _clicks(spark, data_dir).createOrReplaceTempView(name)
    return name


# Expected result in SQL (DuckDB over a view named t_click).
TABLE_ROW_COUNT_SQL = "SELECT count(*) AS n FROM t_click"


def table_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of the click table, read through the catalog."""
    return w.row_count(read_catalog_table(spark, register_click_table(spark, data_dir)))


def remote_row_count(spark: SparkSession, url: str, table: str, **options: str) -> DataFrame:
    """Row count of ``table`` on a remote SQL database, computed by that server.

    Only the one-row result travels back; it is renamed and cast to a
    64-bit ``n`` because servers report counts in their own types.
    """
    df = read_jdbc(spark, url, f"SELECT COUNT(*) AS n FROM {table}", **options)
    return df.select(F.col(df.columns[0]).cast("bigint").alias("n"))


PAGE_CLICKS_SQL = "SELECT * FROM t_click ORDER BY id LIMIT 12 OFFSET 100"


def page_clicks(spark: SparkSession, data_dir: str, offset: int = 100, size: int = 12) -> DataFrame:
    """One page of the click table in id order: rows 101 to 112 by default."""
    return w.page(_clicks(spark, data_dir), "id", offset, size)


PREVIEW_CLICKS_SQL = "SELECT * FROM t_click ORDER BY id LIMIT 20"


def preview_clicks(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` rows with the smallest id."""
    return w.page(_clicks(spark, data_dir), "id", 0, n)


ROWS_PER_PARTITION_SQL = """
SELECT dt, count(*) AS n, CAST(coalesce(sum(click_count), 0) AS BIGINT) AS clicks,
       count(*) - count(click_count) AS null_counts
FROM t_click GROUP BY dt
"""


def rows_per_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, clicks and NULL counts per date partition."""
    return (_clicks(spark, data_dir).groupBy("dt")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.coalesce(F.sum("click_count"), F.lit(0)).cast("bigint").alias("clicks"),
                 F.count(F.when(F.col("click_count").isNull(), 1)).alias("null_counts")))


DAILY_USER_CLICKS_SQL = """
SELECT dt, uid, count(*) AS events, CAST(coalesce(sum(click_count), 0) AS BIGINT) AS clicks
FROM t_click WHERE uid IS NOT NULL GROUP BY dt, uid
"""


def daily_user_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and clicks per (day, uid)."""
    return (_clicks(spark, data_dir).where(F.col("uid").isNotNull()).groupBy("dt", "uid")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.coalesce(F.sum("click_count"), F.lit(0)).cast("bigint").alias("clicks")))


CLICKS_BY_OS_SQL = """
SELECT lower(trim(os_type, ' \t\n\r' || chr(11) || chr(12))) AS os, count(*) AS events,
       CAST(coalesce(sum(click_count), 0) AS BIGINT) AS clicks, count(DISTINCT uid) AS users
FROM t_click GROUP BY 1
"""


def clicks_by_os(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events, clicks and users per operating system, spelling variants merged."""
    os_name = F.lower(F.regexp_replace("os_type", r"^\s+|\s+$", ""))
    return (_clicks(spark, data_dir).groupBy(os_name.alias("os"))
            .agg(F.count(F.lit(1)).alias("events"),
                 F.coalesce(F.sum("click_count"), F.lit(0)).cast("bigint").alias("clicks"),
                 F.count_distinct("uid").alias("users")))
