"""Outcomes of impressions settled from streams, against a plain loop.  All events are made up."""

import datetime as dt
import random

import pytest

from pickwise.plans.streams import impression_outcome_stream
from pickwise.streaming.outcomes import CLICK_SCHEMA, OutcomeLog
from pickwise.streaming.impressions import IMPRESSION_SCHEMA

START = dt.datetime(2026, 4, 1)


@pytest.fixture(scope="module")
def events():
    rng = random.Random(6)
    at = lambda hours: START + dt.timedelta(hours=hours)
    shown = [(k, None, f"u{k % 7}", rng.choice(["FLIGHTS", None]), "HOME_BANNER", at(rng.uniform(0, 240))) for k in range(120)]
    clicks = []
    for k, *_, ts in shown + shown[:40]:
        delays = [rng.choice([None, -0.1, -1 / 6, -0.2, 0.5, 20, 48, 48.01, 70]) for _ in range(2)]
        clicks.append((k, *(d if d is None else ts + dt.timedelta(hours=d) for d in delays)))
    clicks += [(10**6, at(5), None), *clicks[:20]]
    return sorted(shown + shown[:30], key=lambda r: r[-1]), sorted(clicks, key=lambda r: min((t for t in r[1:] if t), default=START))


def expected(shown, clicks):
    out = set()
    for k, _, user, product, surface, ts in shown:
        inside = [[r[c] for r in clicks if r[0] == k and r[c] and ts - dt.timedelta(minutes=10) <= r[c] <= ts + dt.timedelta(days=2)] for c in (1, 2)]
        clicked, converted = (min(times, default=None) for times in inside)
        out.add((k, user, product, surface, ts, clicked, converted, "CONVERTED" if converted else "CLICKED" if clicked else "NONE"))
    return sorted(out, key=str)


def land(spark, folder, shown, clicks, until, since=START - dt.timedelta(days=9)):
    """Add the events of a span of time as one file for each table."""
    for name, rows, schema in (("impressions", shown, IMPRESSION_SCHEMA), ("impression_clicks", clicks, CLICK_SCHEMA)):
        part = [r for r in rows if since <= min((t for t in r[1:] if isinstance(t, dt.datetime)), default=START) < until]
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")


def test_outcomes_do_not_depend_on_batches_or_restarts(spark, events, tmp_path):
    whole, parts, work = str(tmp_path / "whole"), str(tmp_path / "parts"), str(tmp_path / "work")
    end = START + dt.timedelta(days=30)
    land(spark, whole, *events, end)
    want = expected(*events)
    assert {r[-1] for r in want} == {"CONVERTED", "CLICKED", "NONE"}
    assert sorted(map(tuple, impression_outcome_stream(spark, whole).collect()), key=str) == want

    since = START - dt.timedelta(days=9)
    for days in (3, 6, 30):
        until = START + dt.timedelta(days=days)
        land(spark, parts, *events, until, since)
        found = impression_outcome_stream(spark, parts, work, max_files_per_trigger=1).collect()
        since = until
    assert sorted(map(tuple, found), key=str) == want

    log = OutcomeLog(spark, f"{work}/outcomes")
    batches = log._batches()
    assert len(batches) >= 3 and log.settled().count() > 60
    assert log._read("clicks", CLICK_SCHEMA, batches[-1:]).count() < len(events[1]) / 2
    assert log.settled().count() + log.waiting().count() == len(want)
