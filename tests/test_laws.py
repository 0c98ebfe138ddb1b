"""Laws the jobs must keep on the shipped tables, and a property test of field splitting."""

from __future__ import annotations


from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from visitlens.functions.text import fields
from visitlens.plans import graph, traffic
from visitlens.session import session_conf
from visitlens.sources.tables import read_table


def test_traffic_laws(spark, small_dir):
    n = read_table(spark, small_dir, "search_lines").count()
    lenient = {r.time: (r.pv, r.uv) for r in traffic.pv_uv_per_minute(spark, small_dir).collect()}
    strict = {r.time: (r.pv, r.uv) for r in traffic.pv_uv_per_minute_strict(spark, small_dir).collect()}
    assert sum(pv for pv, _ in lenient.values()) == n
    assert all(0 <= uv <= pv for pv, uv in lenient.values())
    for t, (pv, uv) in strict.items():
        assert 1 <= uv <= pv and uv <= lenient[t][1] and pv == lenient[t][0]


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    runs = []
    for parts in ("1", "7"):
        with session_conf(spark, {"spark.sql.shuffle.partitions": parts,
                                  "spark.sql.adaptive.enabled": "false"}):
            runs.append((sorted(map(tuple, traffic.unique_visitors_per_minute(spark, small_dir).collect())),
                         sorted(map(tuple, graph.follow_lists_by_id(spark, small_dir).collect()))))
    assert runs[0] == runs[1]


def test_graph_laws(spark, small_dir):
    lines = read_table(spark, small_dir, "follow_lines")
    f = F.split("value", ",", -1)
    accepted = lines.where((F.get(f, 0) != "id") & (F.size(f) >= 5) & (F.length(F.get(f, 0)) > 0)
                           & (F.length(F.get(f, 2)) > 0) & (F.length(F.get(f, 4)) > 0)).count()
    assert graph.follow_edges_by_id(spark, small_dir).count() == 2 * accepted
    counts = graph.follower_counts(spark, small_dir).collect()
    assert sum(r.followers for r in counts) == sum(r.following for r in counts)
    dist = graph.follow_degree_distribution(spark, small_dir).collect()
    assert sum(r.accounts for r in dist) == len(counts)


def _python_fields(line: str) -> list[str]:
    parts = line.split("\t")
    while len(parts) > 1 and parts[-1] == "":
        parts.pop()
    return parts


@settings(max_examples=8, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(["\t", "a", " ", "ｂ", "0", ":"]), max_size=12),
                min_size=1, max_size=40))
def test_fields_match_python(spark, lines):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "i int, v string")
    got = {r.i: list(r.f) for r in df.select("i", fields("v").alias("f")).collect()}
    for i, line in enumerate(lines):
        assert got[i] == _python_fields(line), line
