"""Sessions and silences of streamed events against a plain pass over the same events, with a stop in between."""

import datetime as dt
import os
import random

import pyarrow as pa
import pyarrow.parquet as pq

from meterline.streaming import users

START = dt.datetime(2024, 1, 1)
HOUR = dt.timedelta(hours=1)
SCHEMA = pa.schema([("event_id", pa.int64()), ("ts", pa.timestamp("us")), ("user_id", pa.int64())])


def deliver(folder, number, rows):
    """One file, newer than those before it."""
    path = os.path.join(folder, f"{number:03}.parquet")
    pq.write_table(pa.Table.from_pylist([{"event_id": k, "ts": ts, "user_id": user} for k, (ts, user) in enumerate(rows)], SCHEMA), path)
    os.utime(path, (1_700_000_000 + number,) * 2)


def run_in_two_parts(spark, job, deliveries, scratch):
    """The job's result when it is stopped after half of the deliveries, and again after a run without new ones."""
    source, out = os.path.join(scratch, "source"), os.path.join(scratch, "out")
    os.mkdir(source)
    for number, rows in enumerate(deliveries):
        deliver(source, number, rows)
        if number == len(deliveries) // 2:
            job(spark, source, out)
    first = sorted(tuple(r) for r in job(spark, source, out).collect())
    assert sorted(tuple(r) for r in job(spark, source, out).collect()) == first
    return first, out


def test_sessions_from_events_out_of_order(spark, scratch_dir):
    pick = random.Random(6)
    deliveries = []
    for day in range(7):
        rows = [(START + 24 * HOUR * day + HOUR * pick.choice([0, 1, 3, 6, 6.5, 12, 20, 23, -14, -30, -45]), pick.randrange(6)) for _ in range(14)]
        deliveries.append(rows + rows[:2] + [(None, 1), (START, None)][:day])
    deliveries[3] += [(max(ts for d in deliveries[:3] for ts, u in d if ts and u is not None) - 36 * HOUR, 3)]  # just in time
    newest, by_user, late = None, {}, []
    for rows in deliveries:
        known = [(ts, user) for ts, user in rows if ts is not None and user is not None]
        for ts, user in known:
            if newest and ts < newest - 36 * HOUR:
                late.append((ts, user))
            else:
                by_user.setdefault(user, []).append(ts)
        newest = max([newest or START, *[ts for ts, _ in known]])
    want = []
    for user, times in by_user.items():
        sessions = []
        for ts in sorted(times):
            if not sessions or ts >= sessions[-1][-1] + 6 * HOUR:
                sessions.append([])
            sessions[-1].append(ts)
        want += [(user, s[0], s[-1], len(s)) for s in sessions]
    got, out = run_in_two_parts(spark, users.streaming_user_sessions, deliveries, scratch_dir)
    assert got == sorted(want)
    assert late and sorted((r.ts, r.user_id) for r in users.late_events(spark, out).collect()) == sorted(late)
    assert users.remembered(spark, out, f"{users.SESSIONS}, newest timestamp_ntz").count() < len(want)  # finished ones are forgotten


def test_each_silence_is_reported_once(spark, scratch_dir):
    pick = random.Random(4)
    rows = sorted((START + HOUR * pick.randrange(24 * 20), pick.randrange(9)) for _ in range(60))
    rows += [(rows[-1][0] + 48 * HOUR, rows[-1][1]), (rows[-1][0] + 48 * HOUR, rows[-1][1])]  # exactly 48 hours are no silence
    want, newest = [], rows[-1][0]
    for user in {u for _, u in rows}:
        count, times = 0, [ts for ts, u in rows if u == user]
        for ts, following in zip(times, [*times[1:], newest]):
            count += 1
            if following > ts + 48 * HOUR:
                want.append((user, ts, count))
                count = 0
    cuts = [0, 1, 20, 33, 61, 62]
    got, _ = run_in_two_parts(spark, users.streaming_silent_users, [rows[a:b] for a, b in zip(cuts, cuts[1:])], scratch_dir)
    assert got == sorted(want)
