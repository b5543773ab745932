"""Drift of scoring inputs and the response to repeated showings, against plain loops.

The values of the first test are made up.
"""

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from pickwise.operators.drift import daily_drift
from pickwise.plans import batch, serving
from pickwise.sources.tables import read_rules


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


def greatest_gap(a, b):
    if not a or not b:
        return None
    return max(abs(sum(v <= x for v in a) / len(a) - sum(v <= x for v in b) / len(b)) for x in {*a, *b})


def test_drift_equals_a_plain_comparison(spark):
    rng = random.Random(4)
    days = [dt.date(2026, 4, d) for d in (1, 2, 5, 6)]
    rows = [(d, "moving", rng.choice([None, rng.gauss(k, 1), 0.0, -0.0])) for k, d in enumerate(days) for _ in range(60 + k)]
    rows += [(d, "steady", float(v)) for d in days for v in range(5)] + [(d, "gone", None if d == days[2] else 1.0) for d in days]
    values = defaultdict(list)
    for d, name, value in rows:
        values[name, d].append(value)
    want = {}
    for name in ("moving", "steady", "gone"):
        for before, now in zip(days, days[1:]):
            old, new = values[name, before], values[name, now]
            known = [[v for v in vs if v is not None] for vs in (new, old)]
            want[name, now] = (len(new), new.count(None) / len(new), old.count(None) / len(old), greatest_gap(*known))
    found = {(r["input"], r["date_processed"]): tuple(r)[2:] for r in daily_drift(spark.createDataFrame(rows, "date_processed date, input string, value double")).collect()}
    assert found.keys() == want.keys()
    assert all(found[k] == pytest.approx(want[k]) for k in want)


def test_drift_covers_every_input_and_day(spark, folder):
    found = batch.scoring_input_drift(spark, folder).collect()
    features = spark.read.parquet(f"{folder}/user_features.parquet")
    days = features.select("date_processed").distinct().count()
    assert len(found) == (days - 1) * len(read_rules(spark, folder).inputs())
    assert all(r["distance"] is None or 0 <= r["distance"] <= 1 for r in found)


def test_response_to_repeated_showings(spark, folder):
    caps = {p.product: p.max_impressions for p in read_rules(spark, folder).policies}
    state = {(r["user_id"], r["product"]): r for r in serving.fatigue_state_compaction(spark, folder).withColumn("us", F.unix_micros("shown_at")).collect()}
    clicks = spark.read.parquet(f"{folder}/impression_clicks.parquet").collect()
    acted = [{r["impression_id"] for r in clicks if r[c] is not None} for c in ("clicked_at", "converted_at")]
    shown = defaultdict(list)
    for r in serving.clean_impressions(spark, folder).where("valid").withColumn("us", F.unix_micros("ts")).collect():
        shown[r["user_id"], r["product"]].append((r["us"], r["impression_id"]))
    want = defaultdict(lambda: [0, 0, 0])
    for pair, impressions in shown.items():
        count, last = (state[pair]["shown_count"], state[pair]["us"]) if pair in state else (0, None)
        for at, impression in sorted(impressions):
            group = want[pair[1], min(count, caps[pair[1]]), last is not None and last > at - 86_400_000_000]
            for k, hit in enumerate((True, impression in acted[0], impression in acted[1])):
                group[k] += hit
            count, last = count + 1, at
    found = {tuple(r)[:3]: list(r)[3:6] for r in serving.fatigue_response(spark, folder).collect()}
    assert found == want and len(found) > 20
