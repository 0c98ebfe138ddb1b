"""Batch sources and sinks.

Every reader returns a DataFrame and leaves projection and filtering to the
caller, so Catalyst pushes them into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as one row per line, column ``value``."""
    return spark.read.text(path)


def read_csv(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """Read CSV files with a header as all-string columns (no type inference)."""
    return spark.read.option("header", header).option("inferSchema", False).csv(path)


def read_delimited(spark: SparkSession, path: str, columns: list[str], sep: str = ",") -> DataFrame:
    """Read text lines as positional fields: no quoting, no trimming, extra fields ignored.

    Missing trailing fields are NULL; an empty field stays the empty string.
    """
    f = F.split(F.col("value"), sep, -1)
    return spark.read.text(path).select(*[F.get(f, i).alias(c) for i, c in enumerate(columns)])


def first_line(spark: SparkSession, path: str) -> str | None:
    """The first line of a single text file (a header check); None when empty."""
    row = spark.read.text(path).first()
    return row["value"] if row is not None else None


def read_catalog_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a table registered in the session catalog (Hive metastore or views)."""
    return spark.table(name)


def read_jdbc(spark: SparkSession, url: str, query: str, **options: str) -> DataFrame:
    """Run ``query`` on a remote SQL database and read back its result.

    The query text is sent as-is, so aggregates in it run on the server and
    only their result rows travel. Credentials and the JDBC driver class go in ``options``
    (``user``, ``password``, ``driver``).
    """
    reader = spark.read.format("jdbc").option("url", url).option("query", query)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load()


def register_views(spark: SparkSession, **views: DataFrame) -> None:
    """Register DataFrames as temporary views under the given names."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)


def sql(spark: SparkSession, text: str, **views: DataFrame) -> DataFrame:
    """Register ``views`` and run ``text`` through Spark SQL."""
    register_views(spark, **views)
    return spark.sql(text)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as Parquet at a new ``path`` and return the written table.

    By default an existing path is an error, never replaced: jobs write
    each run to a fresh folder, so a rerun cannot hold the same rows twice
    and nothing already there is removed.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_text_lines(lines: DataFrame, path: str) -> DataFrame:
    """Write a one-column ``value`` DataFrame as a new text folder and read it back."""
    lines.select("value").write.mode("errorifexists").text(path)
    return lines.sparkSession.read.text(path)


def format_lines(df: DataFrame, sep: str, *cols: str) -> DataFrame:
    """Join ``cols`` into one text line per row; NULLs become empty strings.

    ``concat_ws`` alone would skip NULLs and shift fields, so each column is
    coalesced first.
    """
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols]
    return df.select(F.concat_ws(sep, *parts).alias("value"))


def preview(df: DataFrame, n: int = 20) -> None:
    """Print the first ``n`` rows as a table."""
    df.show(n, truncate=False)


def print_schema(df: DataFrame) -> None:
    """Print the schema tree of ``df``."""
    df.printSchema()
