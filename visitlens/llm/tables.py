"""Intermediate tables in the shared work folder."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitlens.session import run_folder, session_conf

# Shuffled rows are deleted as soon as the table that needed them is written.
_CLEAN = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet under the shared folder, and read back.

    What was computed survives lost executors, is computed once however often
    it is read, and has a known size, so Spark can choose joins by it.
    """
    return _written(df, run_folder(df.sparkSession, name))


@contextmanager
def briefly_stored(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """Like :func:`stored`, for a table that only the block below reads: its folder is deleted afterwards."""
    path = run_folder(df.sparkSession, name)
    try:
        yield _written(df, path)
    finally:
        _delete(df, path)


def _delete(df: DataFrame, path: str) -> None:
    folder = df.sparkSession._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(df.sparkSession._jsc.hadoopConfiguration()).delete(folder, True)


def _written(df: DataFrame, path: str) -> DataFrame:
    with session_conf(df.sparkSession, _CLEAN):
        df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(docs: DataFrame, name: str) -> DataFrame:
    """``row, doc``: each row of ``docs`` as a struct under a stored number of its own.

    Tells repeated rows and NULL or repeated ids apart, and keeps the names
    of ``docs`` out of the way of the caller's own columns.
    """
    return stored(with_numbers(docs), name)


def with_numbers(docs: DataFrame) -> DataFrame:
    """``row, doc`` as in :func:`numbered`, not stored yet: each time it is computed the numbers may differ."""
    return docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc"))


def in_buckets(rows: DataFrame, name: str, *columns: Column | str) -> DataFrame:
    """``columns`` of ``rows``, or all, stored in buckets by their column ``row``.

    The rows are shuffled once, before ``columns`` are computed: in joins on
    ``row`` they stay where they are and only the other side moves.
    """
    return _bucketed(rows, run_folder(rows.sparkSession, name), *columns)


@contextmanager
def briefly_in_buckets(rows: DataFrame, name: str, *columns: Column | str) -> Iterator[DataFrame]:
    """Like :func:`in_buckets`, for a table that only the block below reads: its folder is deleted afterwards."""
    path = run_folder(rows.sparkSession, name)
    try:
        yield _bucketed(rows, path, *columns)
    finally:
        _delete(rows, path)


def _bucketed(rows: DataFrame, path: str, *columns: Column | str) -> DataFrame:
    spark = rows.sparkSession
    buckets, table = int(spark.conf.get("spark.sql.shuffle.partitions")), f"buckets_{uuid.uuid4().hex}"
    with session_conf(spark, _CLEAN):
        (rows.repartition(buckets, "row").select(*columns or "*").write.option("compression", "zstd")
         .bucketBy(buckets, "row").option("path", path).saveAsTable(table))
    kept = spark.table(table)
    spark.sql(f"DROP TABLE {table}")  # the name only: files outside the warehouse stay
    return kept


def plain_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character as it is."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    ascii_only = F.char_length(text) == F.octet_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, upper, upper.lower()))


def given(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once although ``body`` may use it for every element of an array."""
    return F.get(F.transform(F.array(value), body), F.lit(0))
