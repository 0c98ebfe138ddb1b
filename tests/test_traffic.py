"""Traffic jobs on small hand-built logs with known answers."""

from __future__ import annotations
from visitlens.plans import traffic
from visitlens.sources.tables import read_table

LINES = "line_id bigint, value string"

# Invented log lines: repeat visitors, a six-field line, an empty last field,
# a time-only line, a trailing tab, junk, an empty line, a short time.
SAMPLE = [
    "00:00:01\tu1\t[spark]\t1 1\ta.example/1",
    "00:00:20\tu1\t[spark]\t2 2\ta.example/2",
    "00:00:59\tu2\t[天气]\t1 1\tb.example/",
    "00:00:30\tu3\t[sql]\t3\t1\tc.example/",
    "00:01:00\tu1\t[join]\t1 1\ta.example/3",
    "00:01:10\tu4\t[join]\t1 1\t",
    "00:02:00",
    "00:03:20\tu5\t[join]\t1 1\td.example/\t",
    "bad",
    "",
    "7:5\tu9\t[x]\t1 1\te.example/",
    "00:03:21\t\t[ join ]\t1 1\thttps://D.Example/p",
]


def _dir(table_dir):
    return table_dir(search_lines=([(i, v) for i, v in enumerate(SAMPLE)], LINES))


def _as_dict(df, key, *vals):
    return {r[key]: tuple(r[v] for v in vals) for r in df.collect()}


def test_lenient_and_strict(spark, table_dir):
    d = _dir(table_dir)
    lenient = _as_dict(traffic.pv_uv_per_minute(spark, d), "time", "pv", "uv")
    assert lenient == {"00:00": (4, 3), "00:01": (2, 2), "00:02": (1, 0), "00:03": (2, 2), None: (3, 0)}
    assert sum(pv for pv, _ in lenient.values()) == len(SAMPLE)
    strict = _as_dict(traffic.pv_uv_per_minute_strict(spark, d), "time", "pv", "uv")
    assert strict == {"00:00": (4, 2), "00:01": (2, 1), "00:03": (2, 2)}
    for t, (pv, uv) in strict.items():
        assert 1 <= uv <= pv and uv <= lenient[t][1]


def test_parse_keeps_every_line(spark, table_dir):
    log = traffic.search_log_load(spark, _dir(table_dir))
    rows = {r.line_id: r for r in log.collect()}
    assert len(rows) == len(SAMPLE)
    assert rows[3].n_fields == 6 and rows[3].url == "c.example/"
    assert rows[5].n_fields == 4 and rows[5].count_click is None
    assert rows[6].n_fields == 1 and rows[6].time == "00:02" and rows[6].uid is None
    assert rows[7].n_fields == 5
    assert rows[9].n_fields == 1 and rows[9].time is None
    assert rows[10].time is None and rows[10].uid is None and rows[10].n_fields == 5
    assert rows[11].uid == ""
    rejects = traffic.search_log_rejects(spark, _dir(table_dir))
    assert sorted(r.line_id for r in rejects.collect()) == [8, 9, 10]


def test_rollup_laws(spark, table_dir):
    r = traffic.pv_uv_hourly_rollup(spark, _dir(table_dir)).collect()
    day = [x for x in r if x.level == "day"][0]
    assert day.pv == len(SAMPLE)
    hour = [x for x in r if x.level == "hour"][0]
    minutes = [x for x in r if x.level == "minute"]
    assert hour.pv == sum(m.pv for m in minutes)
    assert max(m.uv for m in minutes) <= hour.uv <= sum(m.uv for m in minutes)


def test_query_normalisation(spark, table_dir):
    d = _dir(table_dir)
    freq = _as_dict(traffic.query_frequency(spark, d), "query", "searches", "users")
    # "[join]" three times, "[ join ]" once with an empty uid: case and spaces do not matter.
    assert freq["join"] == (4, 3)
    assert freq["天气"] == (1, 1)
    hosts = _as_dict(traffic.url_host_counts(spark, d), "host", "lines", "users")
    assert hosts == {"d.example": (1, 0)}


def test_sessions_split_on_gaps(spark, table_dir):
    # Invented log lines: a 29:59 gap, a 30:01 gap, a repeat, another visitor, an invalid hour.
    rows = [(0, "10:00:00\tu\t[a]"), (1, "10:29:59\tu\t[b]"), (2, "11:00:00\tu\t[c]"),
            (3, "11:00:00\tu\t[c]"), (4, "23:59:59\tv\t[d]"), (5, "25:00:00\tu\t[e]")]
    d = table_dir(search_lines=(rows, LINES))
    s = sorted(tuple(r) for r in traffic.user_search_sessions(spark, d).collect())
    assert s == [("u", "10:00:00", "10:29:59", 2), ("u", "11:00:00", "11:00:00", 2), ("v", "23:59:59", "23:59:59", 1)]


def test_heavy_hitters_against_exact_counts(spark, table_dir):
    # Invented log: one query in a fifth of the lines, one rare, many others spread thin.
    rows = []
    for i in range(4000):
        q = "[hot]" if i % 5 == 0 else ("[warm]" if i % 97 == 0 else f"[q{i % 700}]")
        rows.append((i, f"00:00:00\tu{i % 13}\t{q}\t1 1\thttp://x/"))
    d = table_dir(search_lines=(rows, LINES))
    got = _as_dict(traffic.approx_top_queries(spark, d), "query", "est_searches")
    n = len(rows)
    exact = {}
    for _, v in rows:
        q = v.split("\t")[2].strip("[]").lower()
        exact[q] = exact.get(q, 0) + 1
    for q, c in exact.items():
        if c >= 0.005 * n:
            assert q in got and abs(got[q][0] - c) <= 0.0005 * n
        if c < 0.0025 * n:
            assert q not in got


def test_quantiles_are_observed_counts(spark, table_dir):
    # Invented log: fifty visitors with 18 lines each and one visitor with 100.
    rows = [(i, f"00:00:00\tu{i % 50 if i < 900 else 'hot'}\t[q]") for i in range(1000)]
    d = table_dir(search_lines=(rows, LINES))
    r = traffic.approx_lines_per_user_quantiles(spark, d).collect()[0]
    counts = sorted([18] * 50 + [100])
    assert r.p50 in counts and r.p90 in counts and r.p99 in counts
    assert r.p50 == 18.0
