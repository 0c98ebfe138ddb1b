"""Click decoding and click reports on hand-built messages with known answers."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from visitlens.functions.clicks import decode_messages
from visitlens.functions.text import fields
from visitlens.operators.graph import csv_paths
from visitlens.plans import clicks

MESSAGES = "offset bigint, topic string, partition int, timestamp timestamp, key string, value string"
T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)

# Invented click messages covering every acceptance rule.
VALUES = [
    '{"uid":"a","event_time":1704067200000,"os_type":"Android","click_count":3}',
    '{"uid":"a","click_count":4.0}',
    '{"uid":"b","click_count":0}',
    '{"uid":"a","event_time":0,"click_count":"2"}',
    '{"uid":"A","click_count":5}',
    '{"uid":"c"}',
    '{"click_count":1}',
    'not json',
    None,
    '{"uid":"d","click_count":3.5,"app_ver":"1"}',
    '{"uid":"d","click_count":"x"}',
    '{"uid":7,"click_count":1}',
    '{"uid":"e","click_count":null}',
    '[1, 2]',
    '{"click_count":"-2.7","uid":" d"}',
    '{"uid":"f","click_count":true}',
]


def _dir(table_dir):
    rows = [(i, "user_click", i % 2, T0 + dt.timedelta(seconds=3 * i), None, v) for i, v in enumerate(VALUES)]
    return table_dir(click_messages=(rows, MESSAGES))


def test_reasons_and_coercion(spark, table_dir):
    d = _dir(table_dir)
    rejects = {r.offset: r.reason for r in clicks.click_message_rejects(spark, d).collect()}
    assert rejects == {5: "no_count", 6: "no_uid", 7: "bad_json", 8: "null_value", 10: "bad_count",
                       11: "no_uid", 12: "no_count", 13: "bad_json", 15: "bad_count"}
    events = {r.offset: r for r in clicks.decode_click_messages(spark, d).collect()}
    assert set(events) | set(rejects) == set(range(len(VALUES)))
    assert events[1].click_count == 4 and events[3].click_count == 2 and events[9].click_count == 3
    assert events[14].click_count == -2 and events[14].uid == " d"
    assert events[0].event_time == 1704067200000 and events[0].os_type == "Android"
    assert events[3].event_time == 0 and events[1].event_time is None


def test_totals_and_histogram(spark, table_dir):
    d = _dir(table_dir)
    totals = {r.uid: r.clicks for r in clicks.click_totals_batch(spark, d).collect()}
    assert totals == {"a": 9, "b": 0, "A": 5, "d": 3, " d": -2}
    hist = {r.click_count: r.messages for r in clicks.click_count_histogram(spark, d).collect()}
    assert hist[None] == 9 and sum(hist.values()) == len(VALUES)
    collisions = {(r.norm, r.uid): r.messages for r in clicks.uid_case_collisions(spark, d).collect()}
    assert collisions == {("a", "a"): 3, ("a", "A"): 1, ("d", "d"): 1, ("d", " d"): 1}


def test_publish_round_trip(spark, table_dir):
    rows = [(1, "Ab ", T0, " iOS", 3, "2026-03-02"), (2, None, T0 + dt.timedelta(milliseconds=1999), None, None,
                                                       "2026-03-02"),
            (3, "Ab ", T0, " iOS", 3, "2026-03-02")]
    d = table_dir(t_click=(rows, "id bigint, uid string, event_time timestamp, os_type string, "
                                 "click_count bigint, dt string"))
    got = sorted((tuple(r) for r in clicks.publish_clicks(spark, d).collect()), key=repr)
    ms = int(T0.timestamp() * 1000)
    assert got == sorted([("Ab ", ms, " iOS", 3), (None, ms + 1999, None, None), ("Ab ", ms, " iOS", 3)], key=repr)


def test_only_one_json_object_and_exact_truncation(spark):
    """Messages made up for the test: text after the object, long fractions, clocks in nanoseconds."""
    values = ['{"uid":"a","click_count":1} junk', '{"uid":"a","click_count":1}}', ' {"uid":"a","click_count":1}\n',
              '{"uid":"a","click_count":3.99999999999}', '{"uid":"a","click_count":"3.9999999999999999999999"}',
              '{"uid":"a","click_count":-2.9}', '{"uid":"a","click_count":1,"event_time":1700000000000000000}', '[1]', '']
    messages = spark.createDataFrame([(k, v) for k, v in enumerate(values)], "offset long, value string")
    got = {r.offset: (r.reason, r.click_count, r.event_time) for r in decode_messages(messages, keep=("offset",)).collect()}
    assert [got[k][0] for k in (0, 1, 7, 8)] == ["bad_json"] * 4
    assert [got[k][:2] for k in range(2, 7)] == [(None, 1), (None, 3), (None, 3), (None, -2), (None, 1)]
    assert got[6][2] is None


def test_csv_quotes_backslashes_and_carriage_returns(spark):
    """Lines made up for the test."""
    lines = spark.createDataFrame(enumerate(['1,"a\\",2,c,3', '1,a"b,2,c"d,3', '1,"a ""b""",2,c,3', '1,"a,b",2,c', '1,a,2,c,3,4']),
                                  "line_id long, value string")
    got = {r.line_id: r for r in csv_paths(lines).collect()}
    assert [got[k].broken is None for k in range(5)] == [True, True, True, False, False]
    assert (got[0].follower, got[1].follower, got[1].followee, got[2].follower) == ("a\\", 'a"b', 'c"d', 'a "b"')
    log = spark.createDataFrame([("t\tu\tq\t1\tx\t\r",), ("t\t\t",)], "value string").select(F.size(fields("value"))).collect()
    assert [r[0] for r in log] == [6, 1]


def test_machines_are_more_suspicious_than_busy_people(spark, table_dir):
    # Made-up clicks of two days: 60 people, 3 of them very busy, and 2 machines that click on a timer.
    rng = random.Random(6)
    start = dt.datetime(2026, 2, 20, tzinfo=dt.timezone.utc)
    rows = []
    for k in range(60):
        for _ in range(600 if k < 3 else rng.randint(1, 40)):
            at = start + dt.timedelta(days=rng.randrange(2), hours=8 + int(rng.triangular(0, 14, 10)), seconds=rng.randrange(3600))
            rows.append((f"person{k}", at, rng.randrange(10)))
    rows += [(f"machine{k}", start + dt.timedelta(minutes=15 * n, seconds=7), 1) for k in range(2) for n in range(192)]
    data_dir = table_dir(
        t_click=([(i, u, t, "Android", n, None) for i, (u, t, n) in enumerate(rows)],
                 "id bigint, uid string, event_time timestamp, os_type string, click_count bigint, dt string"),
        click_messages=([], "offset bigint, topic string, partition int, timestamp timestamp, key string, value string"))
    scored = clicks.suspicious_click_users(spark, data_dir).orderBy(F.desc("score")).collect()
    assert {r.uid for r in scored[:2]} == {"machine0", "machine1"} and scored[1].score > 2 * scored[2].score
    assert {r.uid for r in scored if r.suspicious} == {"machine0", "machine1"}
    assert len(scored) == 62
    assert clicks.suspicious_click_users(spark, table_dir(t_click=([], "uid string, event_time timestamp, click_count bigint"))).count() == 0
