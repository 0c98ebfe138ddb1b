"""Jobs without expected-result SQL, checked against plain-Python computations over the same tables."""

from __future__ import annotations

import os
import re
import unicodedata
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from visitlens.plans import clicks, traffic

FOLDERS = ["sf0.001", "odd"]


def _lines(data_dir):
    t = pq.read_table(os.path.join(data_dir, "search_lines.parquet")).to_pydict()
    return list(zip(t["line_id"], t["value"]))


def _fields(line):
    parts = line.split("\t")
    while len(parts) > 1 and parts[-1] == "":
        parts.pop()
    return parts


def _query(raw):
    if raw.startswith("["):
        raw = raw[1:]
    if raw.endswith("]"):
        raw = raw[:-1]
    q = unicodedata.normalize("NFKC", raw).strip().lower()
    return q or None


def _dir(data_root, folder):
    d = os.path.join(data_root, folder)
    if not os.path.isdir(d):
        pytest.skip(f"no {folder} tables")
    return d


@pytest.mark.parametrize("folder", FOLDERS)
def test_query_jobs(spark, data_root, folder):
    d = _dir(data_root, folder)
    per_hour, freq, users, terms, term_lines, repeats = Counter(), Counter(), defaultdict(set), Counter(), \
        Counter(), Counter()
    for _, line in _lines(d):
        f = _fields(line)
        if len(f) < 3:
            continue
        q = _query(f[2])
        if q is None:
            continue
        freq[q] += 1
        if f[1]:
            users[q].add(f[1])
            repeats[(f[1], q)] += 1
        if re.match(r"^([01][0-9]|2[0-3]):", f[0]):
            per_hour[(f[0][:2], q)] += 1
        words = [w for w in re.split(r"\s+", q) if w]
        terms.update(words)
        term_lines.update(set(words))
    got = {r.query: (r.searches, r.users) for r in traffic.query_frequency(spark, d).collect()}
    assert got == {q: (n, len(users[q])) for q, n in freq.items()}
    got_terms = {r.term: (r.occurrences, r.lines) for r in traffic.query_term_counts(spark, d).collect()}
    assert got_terms == {t: (n, term_lines[t]) for t, n in terms.items()}
    got_rep = {(r.uid, r.query): r.times for r in traffic.repeat_searches(spark, d).collect()}
    assert got_rep == {k: n for k, n in repeats.items() if n >= 2}
    by_hour = defaultdict(list)
    for (h, q), n in per_hour.items():
        by_hour[h].append((-n, q))
    want = {(h, i + 1): (q, -n) for h, lst in by_hour.items() for i, (n, q) in enumerate(sorted(lst)[:10])}
    got_top = {(r.hour, r.rank): (r.query, r.searches) for r in traffic.top_queries_per_hour(spark, d).collect()}
    assert got_top == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_searches_per_user(spark, data_root, folder):
    d = _dir(data_root, folder)
    stats = {}
    for _, line in _lines(d):
        f = _fields(line)
        if len(f) < 2 or not f[1] or not re.fullmatch(r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]", f[0]):
            continue
        s = stats.setdefault(f[1], [0, set(), f[0], f[0]])
        s[0] += 1
        q = _query(f[2]) if len(f) >= 3 else None
        if q is not None:
            s[1].add(q)
        s[2], s[3] = min(s[2], f[0]), max(s[3], f[0])
    got = {r.uid: (r.lines, r.queries, r.first_time, r.last_time)
           for r in traffic.searches_per_user(spark, d).collect()}
    assert got == {u: (s[0], len(s[1]), s[2], s[3]) for u, s in stats.items()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_uv_within_bounds(spark, data_root, folder):
    d = _dir(data_root, folder)
    exact = defaultdict(set)
    for _, line in _lines(d):
        f = _fields(line)
        t = f[0][:5] if len(f[0]) >= 5 else None
        if t is not None and len(f) >= 2:
            exact[t].add(f[1])
        else:
            exact.setdefault(t, set())
    for r in traffic.approx_uv_per_minute(spark, d).collect():
        true = len(exact[r.time])
        assert abs(r.uv_estimate - true) <= (1 if true < 20 else 0.05 * true)


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_daily_users_within_bounds(spark, data_root, folder):
    d = _dir(data_root, folder)
    exact = {r.day: (r.users, r.events) for r in clicks.daily_active_click_users(spark, d).collect()}
    approx = {r.day: (r.users_estimate, r.events) for r in clicks.approx_daily_click_users(spark, d).collect()}
    assert set(exact) == set(approx)
    for day, (users, events) in exact.items():
        est, ev = approx[day]
        assert ev == events and abs(est - users) <= (1 if users < 20 else 0.03 * users)


def test_activity_clusters_cover_visitors(spark, small_dir):
    rows = traffic.user_activity_clusters(spark, small_dir).collect()
    visitors = set()
    profiles = defaultdict(Counter)
    for _, line in _lines(small_dir):
        f = _fields(line)
        if len(f) >= 2 and f[1] and re.match(r"^([01][0-9]|2[0-3]):", f[0]):
            visitors.add(f[1])
            profiles[f[1]][f[0][:2]] += 1
    assert {r.uid for r in rows} == visitors
    by_profile = defaultdict(set)
    for r in rows:
        p = profiles[r.uid]
        total = sum(p.values())
        assert r.lines == total
        assert p[r.peak_hour] == max(p.values())
        by_profile[tuple(sorted((h, c / total) for h, c in p.items()))].add(r.cluster)
    assert all(len(c) == 1 for c in by_profile.values())


def test_forecast_is_non_negative_per_user(spark, small_dir):
    rows = clicks.click_volume_forecast(spark, small_dir).collect()
    assert rows and all(r.forecast_clicks >= 0 for r in rows)
    assert len({r.hour_start for r in rows}) == 1
    assert len({r.uid for r in rows}) == len(rows)


@pytest.mark.parametrize("folder", FOLDERS)
def test_next_query_suggestions(spark, data_root, folder):
    d = _dir(data_root, folder)
    by_user = defaultdict(list)
    for line_id, value in _lines(d):
        f = _fields(value)
        if len(f) >= 3 and re.fullmatch("([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]", f[0]) and f[1] and _query(f[2]):
            h, m, s = map(int, f[0].split(":"))
            by_user[f[1]].append((h * 3600 + m * 60 + s, line_id, _query(f[2])))
    steps = {(a[2], b[2], uid) for uid, rows in by_user.items() for a, b in zip(sorted(rows), sorted(rows)[1:])
             if a[2] != b[2] and b[0] - a[0] <= 1800}
    following = defaultdict(list)
    for (query, after), n in Counter((a, b) for a, b, _ in steps).items():
        following[query].append((-n, after))
    want = sorted((q, k + 1, after, -n) for q, rows in following.items() for k, (n, after) in enumerate(sorted(rows)[:5]))
    assert sorted(map(tuple, traffic.next_query_suggestions(spark, d).collect())) == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_visitor_hour_overlap(spark, data_root, folder):
    d = _dir(data_root, folder)
    visitors = defaultdict(set)
    for _, value in _lines(d):
        f = _fields(value)
        if len(f) >= 2 and re.match("([01][0-9]|2[0-3]):", f[0]) and f[1]:
            visitors[f[0][:2]].add(f[1])
    got = {(r.hour_a, r.hour_b): r.overlap_estimate for r in traffic.visitor_hour_overlap(spark, d).collect()}
    assert set(got) == {(a, b) for a in visitors for b in visitors if a < b}
    for (a, b), estimate in got.items():
        shared, either = len(visitors[a] & visitors[b]), len(visitors[a] | visitors[b])
        assert estimate >= 0 and abs(estimate - shared) <= max(0.05 * shared, 0.01 * either, 1)
