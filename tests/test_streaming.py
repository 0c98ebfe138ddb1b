"""Streaming jobs: batch-split invariance, restarts, replays and lateness."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from visitlens.functions.clicks import decode_messages
from visitlens.operators.clicks import timely_messages
from visitlens.sources.tables import read_table

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)

# Invented click messages, staged as two topic files.
BATCH0 = ['{"uid":"a","event_time":1704067200000,"os_type":"Android","click_count":3}',
          '{"uid":"a","click_count":4.0}', '{"uid":"b","click_count":0}']
BATCH1 = ['{"uid":"a","event_time":0,"click_count":"2"}', '{"uid":"A","click_count":5}', '{"uid":"c"}',
          '{"click_count":1}', 'not json']


def _forget_commit(checkpoint, batch_id):
    """Remove a batch's commit record (and its checksum), as if the run died before committing."""
    commits = os.path.join(checkpoint, "commits")
    for name in (str(batch_id), f".{batch_id}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_timely_messages_by_brute_force(spark, data_root, folder):
    if not os.path.isdir(os.path.join(data_root, folder)):
        pytest.skip("no such tables")
    messages = read_table(spark, os.path.join(data_root, folder), "click_messages")
    decoded = decode_messages(messages).where("reason IS NULL AND event_time IS NOT NULL").orderBy("timestamp", "offset")
    largest, want = None, []
    for r in decoded.collect():
        if largest is None or r.event_time >= largest - 600_000:
            want.append(r.offset)
        largest = max(r.event_time, largest or 0)
    got = timely_messages(messages, 600_000)
    assert got.columns == messages.columns
    assert sorted(r.offset for r in got.collect()) == sorted(want)


def _clicks(seen):
    """Invented clicks, one for each ``(hours after the start, user, topic)``."""
    return [(n, topic, 0, T0 + dt.timedelta(hours=h), None, f'{{"uid":"{uid}","click_count":{n + 1}}}')
            for n, (h, uid, topic) in enumerate(seen)]
