"""The bucketed running value equals one running window over the whole key."""

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from pickwise.operators.ordered import carry_last, gap_sessions

T0 = dt.datetime(2026, 4, 7, 9, 0, tzinfo=dt.timezone.utc)


def random_rows(seed: int, n: int = 400):
    """Made-up rows: a hot key, null keys, null times, null values, equal times."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = rnd.choice(["hot"] * 6 + ["a", "b", None])
        ts = None if rnd.random() < 0.05 else T0 + dt.timedelta(seconds=rnd.randrange(0, 1800, 7))
        value = None if rnd.random() < 0.4 else rnd.randrange(100)
        rows.append((key, ts, i, value))
    return rows


def whole_key_window(df, inclusive: bool):
    end = Window.currentRow if inclusive else -1
    w = Window.partitionBy("k").orderBy("ts", "i").rowsBetween(Window.unboundedPreceding, end)
    return df.withColumn("want", F.last("v", ignorenulls=True).over(w))


def test_carry_last_matches_one_window(spark):
    for seed, inclusive in [(1, True), (2, False), (3, True)]:
        df = spark.createDataFrame(random_rows(seed), "k string, ts timestamp, i int, v int")
        # One-minute buckets, so a key spans many buckets with empty ones between.
        got = carry_last(df, ["k"], "ts", ["i"], F.col("v"), "got",
                         inclusive=inclusive, bucket_us=60_000_000)
        want = whole_key_window(df, inclusive)
        g = {r["i"]: r["got"] for r in got.collect()}
        w = {r["i"]: r["want"] for r in want.collect()}
        assert len(g) == df.count()
        assert g == w


def test_carry_last_keeps_every_row(spark):
    rows = random_rows(4, 200)
    df = spark.createDataFrame(rows + rows, "k string, ts timestamp, i int, v int")
    got = carry_last(df, ["k"], "ts", ["i"], F.col("v"), "got", bucket_us=60_000_000)
    assert got.count() == 2 * len(rows)
    assert set(got.columns) == {"k", "ts", "i", "v", "got"}


def brute_sessions(rows, gap_s: int):
    """Each row's session start (ts, i), walking every key's rows in order."""
    out, by_key = {}, {}
    for k, ts, i, _ in rows:
        by_key.setdefault(k, []).append((ts, i))
    for items in by_key.values():
        # Null times sort first, as in a window.
        items.sort(key=lambda t: (t[0] is not None, t[0] or T0, t[1]))
        start, prev = None, None
        for ts, i in items:
            if (start is None or ts is None or prev is None
                    or (ts - prev).total_seconds() > gap_s):
                start = (ts, i)
            out[i], prev = start, ts
    return out


def test_gap_sessions_match_a_walk(spark):
    for seed, gap_s in [(5, 60), (6, 7 * 20), (7, 600)]:
        # Keys must be non-null: null keys are dropped before sessions are formed.
        rows = [r for r in random_rows(seed) if r[0] is not None]
        df = spark.createDataFrame(rows, "k string, ts timestamp, i int, v int")
        got = gap_sessions(df, ["k"], "ts", ["i"], gap_s * 1_000_000, "s", bucket_us=120_000_000)
        g = {}
        for r in got.collect():
            ts = r["s"]["ts"]
            g[r["i"]] = (ts.replace(tzinfo=dt.timezone.utc) if ts else None, r["s"]["i"])
        assert len(g) == len(rows) == got.count()
        assert g == brute_sessions(rows, gap_s)
