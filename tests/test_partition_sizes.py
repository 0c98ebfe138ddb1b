"""Partitions of iterative and streaming jobs grow with what a task has to hold; the inputs are made up for the tests."""

from __future__ import annotations

import pytest
from visitlens.plans import graph


class _Started(Exception):
    """Ends a job where it would start its work."""


def test_ranks_of_many_links_use_many_partitions(spark, tmp_path, monkeypatch):
    lines = spark.range(130_000).selectExpr("id AS line_id", "concat('m', id, ',x,f', id, ',y,t', id) AS value")
    lines.write.parquet(str(tmp_path / "follow_lines.parquet"))

    def pagerank(spark, edges, partitions):
        assert edges.count() == 260_000 and partitions == 3
        raise _Started

    monkeypatch.setattr(graph.iterative, "pagerank", pagerank)
    with pytest.raises(_Started):
        graph.follow_pagerank(spark, str(tmp_path))
