"""Reports on clicks and conversions against plain loops over the same rows, and a signal from outside the rule set."""

import datetime as dt
import hashlib
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from pickwise.operators.scoring import ScoringParams
from pickwise.plans import batch, serving


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


def acted(spark, folder):
    """Impression ids with a click, and with a conversion."""
    rows = spark.read.parquet(f"{folder}/impression_clicks.parquet").collect()
    return [{r["impression_id"] for r in rows if r[c] is not None} for c in ("clicked_at", "converted_at")]


def test_rates_by_stored_propensity(spark, folder):
    versions = defaultdict(list)
    for r in spark.read.parquet(f"{folder}/reco_records.parquet").where("user_id is not null").collect():
        versions[r["user_id"]].append((dt.datetime.fromisoformat(r["computed_at"]), r["line_no"], r["candidates"] or []))
    clicked, converted = acted(spark, folder)
    want = defaultdict(lambda: [0, 0, 0])
    for r in serving.clean_impressions(spark, folder).where("valid").withColumn("us", F.unix_micros("ts")).collect():
        at = dt.datetime.fromtimestamp(0, dt.timezone.utc) + dt.timedelta(microseconds=r["us"])
        current = max((v for v in versions[r["user_id"]] if v[0] <= at), key=lambda v: v[:2], default=(0, 0, []))
        score = next((c["propensity_score"] for c in current[2] if c["product"] == r["product"]), None)
        if score is not None and math.isfinite(score):
            group = want[r["product"], math.floor(score / 10) * 10]
            for k, hit in enumerate((True, r["impression_id"] in clicked, r["impression_id"] in converted)):
                group[k] += hit
    found = {(r["product"], r["band"]): [r["impressions"], r["clicked"], r["converted"]] for r in serving.propensity_calibration(spark, folder).collect()}
    assert found == want and len(found) > 5


def test_experiment_arms(spark, folder):
    users = defaultdict(lambda: [0, 0, 0])
    hits = acted(spark, folder)
    for r in spark.read.parquet(f"{folder}/impressions.parquet").dropDuplicates(["impression_id"]).collect():
        arm = hashlib.sha256(f"rules_b:{r['user_id']}".encode()).hexdigest()[0] in "89abcdef"
        row = users[r["surface"], arm, r["user_id"]]
        for k, hit in enumerate((True, r["impression_id"] in hits[0], r["impression_id"] in hits[1])):
            row[k] += hit
    rows = serving.rule_experiment_readout(spark, folder).collect()
    assert len(rows) == 2 * len({s for s, _, _ in users})
    for r in rows:
        variance, rates = 0, []
        for arm, name in ((False, "a"), (True, "b")):
            pairs = [(v[0], v[1 + (r["outcome"] == "conversion")]) for (s, a, _), v in users.items() if (s, a) == (r["surface"], arm)]
            n, shown = len(pairs), sum(m for m, _ in pairs)
            rates.append(sum(y for _, y in pairs) / shown)
            assert (r[f"users_{name}"], r[f"impressions_{name}"]) == (n, shown) and r[f"rate_{name}"] == pytest.approx(rates[-1])
            variance += n / (n - 1) * sum((y - rates[-1] * m) ** 2 for m, y in pairs) / shown**2
        assert r["difference"] == pytest.approx(rates[1] - rates[0]) and r["std_error"] == pytest.approx(math.sqrt(variance))


def test_an_arm_without_users(spark, tmp_path):
    at = dt.datetime(2026, 4, 9, tzinfo=dt.timezone.utc)
    spark.createDataFrame([(1, "u", "POST_UPI", at)], "impression_id long, user_id string, surface string, ts timestamp").write.parquet(f"{tmp_path}/impressions.parquet")
    spark.createDataFrame([(1, at, None), (1, at, None)], "impression_id long, clicked_at timestamp, converted_at timestamp").write.parquet(f"{tmp_path}/impression_clicks.parquet")
    rows = {r["outcome"]: r for r in serving.rule_experiment_readout(spark, str(tmp_path)).collect()}
    assert {rows["click"]["rate_a"], rows["click"]["rate_b"]} == {None, 1.0}
    assert all(r["difference"] is None and r["std_error"] is None and {r["users_a"], r["users_b"]} == {0, 1} for r in rows.values())


def test_own_signal(spark, folder):
    own = {(r["user_id"], r["product"]): r for r in batch.recommend_top5_own_signal(spark, folder).collect()}
    plain = batch._flat_ranked(batch.ranked(spark, folder, params=ScoringParams(as_of="2026-04-15")), "rank", batch.TOP5_FIELDS)
    before = {(r["user_id"], r["product"]): r for r in plain.collect()}
    clicks = spark.read.parquet(f"{folder}/impression_clicks.parquet").where("clicked_at < timestamp'2026-04-15T00:00:00Z'")
    shown = spark.read.parquet(f"{folder}/impressions.parquet").join(clicks, "impression_id", "left_semi")
    clicked = {(r["user_id"], r["product"]) for r in shown.collect()}
    clickers = {user for user, _ in clicked}
    assert {k: r for k, r in own.items() if k[0] not in clickers} == {k: r for k, r in before.items() if k[0] not in clickers}
    raised = [k for k in own.keys() & before.keys() & clicked if own[k]["propensity_score"] > before[k]["propensity_score"]]
    assert raised and all("clicked_before" in own[k]["reason_tokens"] for k in raised)
    assert all(("clicked_before" in r["reason_tokens"]) == (k in clicked) for k, r in own.items())
    assert all(own[k]["propensity_score"] >= before[k]["propensity_score"] for k in own.keys() & before.keys())
    with pytest.raises(ValueError, match="invalid rule set"):
        batch.recommend_top5_own_signal(spark, folder, weight=-1000.0)
    with pytest.raises(ValueError, match="exist already"):
        batch.ranked(spark, folder, params=ScoringParams(own_signals={"digital_savviness": F.lit(1)}))
