"""Warehouse jobs on tiny tables: empty counts and short pages."""

from __future__ import annotations

import datetime as dt

from visitlens.plans import warehouse

SCHEMA = "id bigint, uid string, event_time timestamp, os_type string, click_count bigint, dt string"
T0 = dt.datetime(2026, 2, 16, tzinfo=dt.timezone.utc)


def _rows(n):
    # Invented warehouse rows with ids in reverse order.
    return [(n - 1 - i, f"u{i % 3}", T0, " iOS" if i % 2 else None, i % 10 if i % 4 else None, "2026-02-16")
            for i in range(n)]


def test_empty_table_counts_zero(spark, table_dir):
    d = table_dir(t_click=([], SCHEMA))
    assert [tuple(r) for r in warehouse.table_row_count(spark, d).collect()] == [(0,)]
    assert warehouse.page_clicks(spark, d).count() == 0


def test_pages_end_with_the_table(spark, table_dir):
    d = table_dir(t_click=(_rows(105), SCHEMA))
    assert [r.id for r in warehouse.page_clicks(spark, d).collect()] == [100, 101, 102, 103, 104]
    assert [r.id for r in warehouse.preview_clicks(spark, d).collect()] == list(range(20))
    d = table_dir(t_click=(_rows(100), SCHEMA))
    assert warehouse.page_clicks(spark, d).count() == 0
    per_dt = warehouse.rows_per_partition(spark, d).collect()
    assert [(r.dt, r.n, r.null_counts) for r in per_dt] == [("2026-02-16", 100, 25)]
