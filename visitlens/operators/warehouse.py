"""Warehouse-table operators: counting and paging."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def row_count(df: DataFrame) -> DataFrame:
    """One row ``n``: the number of rows (0 for an empty table)."""
    return df.agg(F.count(F.lit(1)).alias("n"))


def page(df: DataFrame, order_by: str, offset: int, limit: int) -> DataFrame:
    """Rows ``offset+1 .. offset+limit`` in ``order_by`` order (a unique key).

    Planned as a per-partition top-(offset+limit) and one merge, never a
    full sort.
    """
    return df.orderBy(order_by).offset(offset).limit(limit)
