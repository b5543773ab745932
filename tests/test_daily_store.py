"""The store that jobs hand on from day to day, late features and changed rules.

Feature rows and changed rules are made up for these tests.
"""

import datetime as dt
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from pickwise.plans import batch, daily, feed, serving
from pickwise.sources.snapshots import SnapshotStore
from tests.conftest import feature_rows

UTC = dt.timezone.utc


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


def counts(store):
    """Impressions by user and product, as the records carry them."""
    return {(r["user_id"], r["product"]): r["shown_count"] or 0 for r in serving.carried_fatigue(store).collect()}


def test_a_day_hands_its_store_to_the_next(spark, folder, tmp_path, monkeypatch):
    out = str(tmp_path)
    store = SnapshotStore(spark, f"{out}/store")
    responses = daily.daily_store_cycle(spark, folder, out).collect()
    assert len(responses) == spark.read.parquet(f"{folder}/surface_requests.parquet").select("request_id").distinct().count()
    assert all(r["product"] is None and r["health_tier"] is None and r["shown_count_after"] is None for r in responses if r["error"])
    before, after = counts(serving.serving_store_load(spark, folder)), counts(store.load())
    wins = Counter((r["user_id"], r["product"]) for r in responses if not r["error"])
    assert wins and after == {k: before.get(k, 0) + wins[k] for k in before.keys() | wins.keys()}

    scored = {r["user_id"]: r for r in feed.incremental_scoring_run(spark, folder).collect()}
    kept = {r["user_id"]: r for r in store.load().collect()}
    assert all(kept[u]["candidates"] == r["candidates"] for u, r in scored.items())
    answers = [(scored[r["user_id"]], r["product"]) for r in responses if not r["error"] and r["user_id"] in scored]
    assert answers and all(product in [c["product"] for c in r["candidates"]] for r, product in answers)

    first = store.current()
    with monkeypatch.context() as patch:
        patch.setattr(daily, "count_impressions", lambda _: (_ for _ in ()).throw(OSError("storage lost")))
        with pytest.raises(OSError, match="storage lost"):
            daily.daily_store_cycle(spark, folder, out)
    assert store.current() == first
    daily.daily_store_cycle(spark, folder, out)
    assert store.current()["version"] == 2 and store.current()["mark"] == first["mark"]
    assert sum(counts(store.load()).values()) == sum(after.values()) + sum(wins.values())


def test_absent_blank_and_malformed_stores(spark, folder, tmp_path):
    store = SnapshotStore(spark, str(tmp_path / "none"))
    assert store.current() is None and store.load().count() == 0
    records = serving.serving_store_load(spark, folder).drop("line_no").limit(3)
    assert store.replace(records).count() == 3
    lines = next(Path(tmp_path, "none", "snapshots", store.current()["snapshot"]).glob("part-*"))
    text = lines.read_text()
    for copy, added in (("blank", "\n  \n"), ("bad", '{"user_id": \n')):
        other = SnapshotStore(spark, str(tmp_path / copy))
        other.commit("by-hand")
        target = Path(tmp_path, copy, "snapshots", "by-hand")
        target.mkdir(parents=True)
        (target / "lines.json").write_text(text + added)
    assert SnapshotStore(spark, str(tmp_path / "blank")).load().count() == 3
    with pytest.raises(Exception, match="(?i)malformed"):
        SnapshotStore(spark, str(tmp_path / "bad")).load().collect()


def test_late_features_are_made_up_for_once(spark, folder, tmp_path):
    early, late = dt.datetime(2026, 4, 2, tzinfo=UTC), dt.datetime(2026, 4, 6, tzinfo=UTC)

    def rows(users, date, loaded):
        return feature_rows(spark, [{"customer_id": u, "date_processed": date, "loaded_at": loaded} for u in users])

    table = str(tmp_path / "user_features.parquet")
    in_time = rows(["in time", "newer row", "late", "older row is late"], "2026-04-02", early)
    missed = rows(["late", "newer row", "new"], "2026-04-03", late).union(rows(["older row is late"], "2026-04-01", late))
    in_time.union(missed).union(missed).union(rows(["newer row"], "2026-04-05", late)).write.parquet(table)
    for name in ("scorecard_signals", "product_policies"):
        spark.read.parquet(f"{folder}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    out = str(tmp_path / "runs")
    found = feed.late_feature_catchup(spark, str(tmp_path), out=out).collect()
    assert sorted((r["user_id"], str(r["date_processed"])) for r in found) == [("late", "2026-04-03"), ("new", "2026-04-03")]
    assert all(r["candidates"] is not None for r in found)
    assert feed.late_feature_catchup(spark, str(tmp_path), out=out).count() == 0
    assert feed.read_mark(spark, f"{out}/marks") == feed.DEFAULT_MARK

    assert {r["user_id"] for r in feed.incremental_scoring_run(spark, str(tmp_path), out=out).collect()} == {"newer row"}
    assert feed.late_feature_catchup(spark, str(tmp_path), out=out).count() == 0
    after_the_run = dt.datetime.now(UTC) + dt.timedelta(hours=1)
    rows(["later still"], "2026-04-04", after_the_run).write.mode("append").parquet(table)
    assert [r["user_id"] for r in feed.late_feature_catchup(spark, str(tmp_path), out=out).collect()] == ["later still"]


def test_late_features_exclude_the_incremental_run(spark, folder):
    late = feed.late_feature_catchup(spark, folder).select("user_id")
    assert late.join(feed.incremental_scoring_run(spark, folder), "user_id").count() == 0


def test_rule_change_equals_two_runs(spark, folder, tmp_path):
    same = batch.rule_change_impact(spark, folder, {}, {}).collect()
    assert len(same) == 11 and all(r["gained"] == r["lost"] == 0 and r["top5_before"] == r["top5_after"] for r in same)
    priorities, weights = {"PERSONAL_LOAN": 0.1, "FLIGHTS": 1.0}, {("REFERRALS", "digital_savviness"): 1.0}
    spark.read.parquet(f"{folder}/user_features.parquet").write.parquet(f"{tmp_path}/user_features.parquet")
    signals, policies = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("scorecard_signals", "product_policies"))
    changed = F.col("product").eqNullSafe("REFERRALS") & (F.col("signal") == "digital_savviness")
    signals.withColumn("weight", F.when(changed, 1.0).otherwise(F.col("weight"))).write.parquet(f"{tmp_path}/scorecard_signals.parquet")
    priority = F.expr("case product when 'PERSONAL_LOAN' then 0.1D when 'FLIGHTS' then 1.0D else priority end")
    policies.withColumn("priority", priority).write.parquet(f"{tmp_path}/product_policies.parquet")
    now, then = ({(r["user_id"], r["product"]): r["rank"] for r in batch.recommend_top5(spark, f).collect()} for f in (folder, str(tmp_path)))
    for r in batch.rule_change_impact(spark, folder, priorities, weights).collect():
        had, has = ({u: rank for (u, p), rank in run.items() if p == r["product"]} for run in (now, then))
        firsts = [sum(rank == 1 for rank in run.values()) for run in (had, has)]
        assert tuple(r)[1:] == (len(had), len(has), len(has.keys() - had.keys()), len(had.keys() - has.keys()), *firsts)
    with pytest.raises(ValueError, match="invalid rule set"):
        batch.rule_change_impact(spark, folder, {"FLIGHTS": -5.0}, {})
