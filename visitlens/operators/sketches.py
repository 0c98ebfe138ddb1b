"""Bounded-memory summaries that merge across tasks."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlens.session import materialize

# Functions here run inside Python workers; ship them with the task so
# executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _normalize(text: str) -> str:
    return unicodedata.normalize("NFKC", text).strip().lower()


def _strip_brackets(text: str) -> str:
    if text.startswith("["):
        text = text[1:]
    if text.endswith("]"):
        text = text[:-1]
    return text


def _misra_gries(batches: Iterator[pd.DataFrame], column: str, k: int) -> Iterator[pd.DataFrame]:
    """Misra-Gries summary of one partition; also emits the partition's item count.

    Each Arrow batch is first counted exactly, merged into the summary, and
    the summary is cut back to ``k`` counters by subtracting the (k+1)-th
    largest count, which keeps every undercount within n/(k+1).
    """
    summary = pd.Series(dtype="int64")
    total = 0
    for pdf in batches:
        queries = pdf[column].dropna().map(lambda t: _normalize(_strip_brackets(t)))
        queries = queries[queries.str.len() > 0]
        total += len(queries)
        summary = summary.add(queries.value_counts(), fill_value=0).astype("int64")
        if len(summary) > k:
            cut = summary.nlargest(k + 1).iloc[-1]
            summary = summary - cut
            summary = summary[summary > 0]
    out = pd.DataFrame({"item": summary.index.astype(object), "count": summary.values.astype("int64")})
    yield pd.concat([out, pd.DataFrame({"item": [None], "count": [total]})], ignore_index=True)


def heavy_hitters(df: DataFrame, column: str, share: float, error: float) -> DataFrame:
    """Items of ``column`` (raw bracketed queries) holding at least ``share`` of all items.

    ``error`` is the largest allowed undercount as a share of all items; it
    sets the summary size k = 1/error per task. Per-task summaries are
    summed per item (error adds up to at most ``error`` of the total), and
    an item is kept when its estimate reaches ``share - error``.
    """
    k = int(1.0 / error)
    summaries = df.select(column).mapInPandas(
        lambda it: _misra_gries(it, column, k), "item string, count bigint")
    # At most k+1 rows per task; saved once so the total and the result share one pass.
    merged = materialize(summaries.groupBy("item").agg(F.sum("count").alias("est")))
    total = merged.where(F.col("item").isNull()).first()
    n = int(total["est"]) if total is not None and total["est"] is not None else 0
    return (merged.where(F.col("item").isNotNull() & (F.col("est") >= (share - error) * n))
            .select(F.col("item").alias("query"), F.col("est").cast("bigint").alias("est_searches")))
