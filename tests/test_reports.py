"""Request and impression reports against brute-force Python over made-up rows.

Each test writes a small folder of tables -- with repeated rows, null and
empty ids, unknown products and users, equal times and exact-boundary
gaps -- runs the query on it and compares with a plain loop over the same
rows.
"""

import datetime as dt
import os
import random
import statistics
import tempfile

import pytest

from pickwise.plans import serving
from pickwise.rules import PRODUCTS, SURFACES

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 4, 7, 9, 0, tzinfo=UTC)
MIN = dt.timedelta(minutes=1)

REQUEST_SCHEMA = ("request_id bigint, user_id string, surface string, ts timestamp, "
                  "received_at timestamp")
IMPRESSION_SCHEMA = ("impression_id bigint, request_id bigint, user_id string, product string, "
                     "surface string, ts timestamp")
RECORD_SCHEMA = ("user_id string, health_tier string, computed_at string, "
                 "candidates array<struct<product:string,propensity_score:double,"
                 "pre_surface_score:double,health_tier:string,reason_tokens:array<string>>>, "
                 "fatigue array<struct<product:string,shown_count:int,shown_at:string,"
                 "converted:boolean>>, line_no bigint")


def req(rid, user, surface, ts, late=dt.timedelta(0)):
    return (rid, user, surface, ts, ts + late)


# Made-up requests: sessions split by gaps, a repeated retry, null and empty users.
REQUESTS = [
    req(1, "u1", "HOME_BANNER", T0),
    req(2, "u1", "post_upi", T0 + 10 * MIN),
    req(2, "u1", "post_upi", T0 + 10 * MIN),          # retry, an identical copy
    req(3, "u1", "NOWHERE", T0 + 40 * MIN),           # exactly 30 minutes: same session
    req(4, "u1", "HOME_BANNER", T0 + 71 * MIN),       # 31 minutes: a new session
    req(5, "u1", "HOME_BANNER", T0 + 71 * MIN),       # same time as the one before
    req(6, "u2", None, T0 + 5 * MIN),                 # bad request: no surface
    req(7, "u2", " HOME_BANNER", T0 + 6 * MIN),       # white space: invalid surface
    req(8, None, "HOME_BANNER", T0),
    req(9, "", "HOME_BANNER", T0),
    req(10, "u3", "REWARDS_HISTORY", T0 + dt.timedelta(days=1)),
    req(11, "u3", "REWARDS_HISTORY", T0 + dt.timedelta(days=1, minutes=30, microseconds=1)),
    req(12, "u4", "HOME_BANNER", T0 - dt.timedelta(hours=3)),
]


def record(user, computed_at, line_no):
    return (user, "HEALTHY", computed_at, [], [], line_no)


# Made-up stored record lines: several versions per user, equal times, bad times.
RECORDS = [
    record("u1", "2026-04-07T08:00:00Z", 0),
    record("u1", "2026-04-07T09:10:00.000Z", 1),      # exactly the time of request 2
    record("u1", "2026-04-07T09:10:00Z", 2),          # same instant, later line
    record("u1", "2026-04-07T12:00:00+02:00", 3),     # 10:00 UTC: after every u1 request
    record("u1", "not a time", 4),
    record("u1", None, 5),
    record("u2", "2026-04-07T09:06:00.5Z", 6),        # half a second after request 7
    record("u3", "2026-04-06T23:00:00Z", 7),
    record("U1", "2026-04-07T08:30:00Z", 8),          # another user: ids are exact
    record("u9", "2026-04-07T08:00:00Z", 9),
]


def parse_instant(text):
    if text is None:
        return None
    try:
        t = dt.datetime.fromisoformat(text)
    except ValueError:
        return None
    return t if t.tzinfo else None


def distinct_by_id(rows):
    seen = {}
    for r in rows:
        seen.setdefault(r[0], r)
    return list(seen.values())


def write_folder(spark, tables):
    folder = tempfile.mkdtemp(prefix="pickwise-reports-")
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


@pytest.fixture(scope="module")
def request_folder(spark):
    return write_folder(spark, {"surface_requests": (REQUESTS, REQUEST_SCHEMA),
                                "reco_records": (RECORDS, RECORD_SCHEMA)})


def test_request_sessions(spark, request_folder):
    rows = sorted((r for r in distinct_by_id(REQUESTS) if r[1]), key=lambda r: (r[1], r[3], r[0]))
    expected, cur = [], None
    for rid, user, surface, ts, _ in rows:
        valid = surface is not None and surface.upper() in SURFACES
        if cur is None or cur["user"] != user or ts - cur["end"] > dt.timedelta(minutes=30):
            cur = {"user": user, "start": ts, "end": ts, "n": 0, "s": set()}
            expected.append(cur)
        cur["end"], cur["n"] = ts, cur["n"] + 1
        if valid:
            cur["s"].add(surface.upper())
    want = sorted((c["user"], c["start"], c["end"], c["n"], len(c["s"])) for c in expected)
    got = sorted((r["user_id"], r["session_start"].replace(tzinfo=UTC),
                  r["session_end"].replace(tzinfo=UTC), r["requests"], r["surfaces"])
                 for r in serving.request_sessions(spark, request_folder).collect())
    assert got == want
    assert ("u1", T0, T0 + 40 * MIN, 3, 2) in got


def test_request_record_asof(spark, request_folder):
    want = {}
    for rid, user, _, ts, _ in distinct_by_id(REQUESTS):
        if user is None:
            continue
        best = None
        for u, _, text, _, _, line_no in RECORDS:
            t = parse_instant(text)
            if u == user and t is not None and t <= ts:
                if best is None or (t, line_no) > (best[0], best[1]):
                    best = (t, line_no, text)
        want[rid] = (user, best[1] if best else None, best[2] if best else None)
    got = {r["request_id"]: (r["user_id"], r["line_no"], r["computed_at"])
           for r in serving.request_record_asof(spark, request_folder).collect()}
    assert got == want
    assert got[2] == ("u1", 2, "2026-04-07T09:10:00Z")
    assert got[7] == ("u2", None, None)


def imp(iid, user, product, ts, surface="HOME_BANNER"):
    return (iid, 1000 + iid, user, product, surface, ts)


# Made-up impressions: repeats of one product with equal times, odd and even gap
# counts, a repeated row, an unknown user and a product in the wrong case.
IMPRESSIONS = [
    imp(1, "u1", "RECHARGES", T0),
    imp(2, "u1", "RECHARGES", T0 + 60 * MIN / 60),
    imp(3, "u1", "RECHARGES", T0 + 60 * MIN / 60),
    imp(3, "u1", "RECHARGES", T0 + 60 * MIN / 60),
    imp(4, "u1", "RECHARGES", T0 + 5 * MIN),
    imp(5, "u1", "REFERRALS", T0),
    imp(6, "u1", "REFERRALS", T0 + 90 * MIN),
    imp(7, "u1", "FLIGHTS", T0),
    imp(8, "u2", "PERSONAL_LOAN", T0),
    imp(9, "u2", "PERSONAL_LOAN", T0 + 1 * MIN),
    imp(10, "u2", "PERSONAL_LOAN", T0 + 4 * MIN),
    imp(11, "u2", "PERSONAL_LOAN", T0 + 10 * MIN),
    imp(12, "u2", "PERSONAL_LOAN", T0 + 20 * MIN),
    imp(13, "u2", "personal_loan", T0 + 21 * MIN),
    imp(14, "nobody", "PERSONAL_LOAN", T0),
    imp(15, "nobody", "PERSONAL_LOAN", T0 + MIN),
    imp(16, None, "PERSONAL_LOAN", T0 + MIN),
]


def test_repeat_impression_intervals(spark):
    records = [record("u1", "2026-04-07T08:00:00Z", 0), record("u2", "2026-04-07T08:00:00Z", 1)]
    folder = write_folder(spark, {"impressions": (IMPRESSIONS, IMPRESSION_SCHEMA),
                                  "reco_records": (records, RECORD_SCHEMA)})
    known = {r[0] for r in records}
    groups = {}
    for iid, _, user, product, _, ts in distinct_by_id(IMPRESSIONS):
        if user in known and product in PRODUCTS:
            groups.setdefault((user, product), []).append((ts, iid))
    want = {}
    for key, rows in groups.items():
        if len(rows) < 2:
            continue
        times = [t for t, _ in sorted(rows)]
        gaps = [(b - a).total_seconds() for a, b in zip(times, times[1:])]
        want[key] = (len(rows), min(gaps), statistics.median(gaps))
    got = {(r["user_id"], r["product"]): (r["impressions"], r["min_gap_seconds"],
                                          r["median_gap_seconds"])
           for r in serving.repeat_impression_intervals(spark, folder).collect()}
    assert got == want
    assert got[("u1", "RECHARGES")] == (4, 0.0, 60.0)
    assert got[("u2", "PERSONAL_LOAN")] == (5, 60.0, 270.0)


def test_approx_daily_reach_within_two_percent(spark):
    rng = random.Random(7)
    rows, iid = [], 0
    # Made-up impressions: a few thousand users over two days and surfaces, with
    # repeats, null users and times on both sides of midnight UTC.
    midnight = dt.datetime(2026, 4, 8, tzinfo=UTC)
    for n_users, surface in ((3000, "HOME_BANNER"), (40, "POST_UPI"), (1200, "REWARDS_HISTORY")):
        for _ in range(n_users * 3):
            iid += 1
            user = None if rng.random() < 0.01 else f"C{rng.randrange(n_users):08d}"
            ts = midnight + dt.timedelta(seconds=rng.randrange(-7200, 7200))
            rows.append(imp(iid, user, "RECHARGES", ts, surface))
    rows += rows[:50]
    folder = write_folder(spark, {"impressions": (rows, IMPRESSION_SCHEMA)})
    exact = {}
    for iid, _, user, _, surface, ts in distinct_by_id(rows):
        e = exact.setdefault((ts.astimezone(UTC).date(), surface), [0, set()])
        e[0] += 1
        if user is not None:
            e[1].add(user)
    got = {(r["day"], r["surface"]): (r["impressions"], r["reach"])
           for r in serving.approx_daily_reach(spark, folder).collect()}
    assert set(got) == set(exact)
    for key, (count, users) in exact.items():
        assert got[key][0] == count
        assert abs(got[key][1] - len(users)) <= 0.02 * len(users)
