"""The click model: held-out loss, nothing learned from the future, and odd inputs."""

import math
import os

from pyspark.sql import functions as F

from pickwise.plans.clicks import SPLIT, click_probability_model

LOG_LOSS = "avg(-ln(CASE WHEN clicked THEN {0} ELSE 1 - {0} END))"


def test_predictions_are_as_good_as_each_surfaces_own_rate(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    rows = click_probability_model(spark, folder).cache()
    shown = spark.read.parquet(f"{folder}/impressions.parquet").dropDuplicates(["impression_id"])
    split = F.lit(SPLIT).cast("timestamp")
    early = spark.read.parquet(f"{folder}/impression_clicks.parquet").where(F.col("clicked_at") < split).select("impression_id").distinct()
    rates = (shown.where(F.col("ts") < split).join(early.withColumn("hit", F.lit(1.0)), "impression_id", "left")
             .groupBy("surface").agg(F.avg(F.coalesce("hit", F.lit(0.0))).alias("rate")))
    later = shown.where(F.col("ts") >= split).select("impression_id", "surface")
    assert rows.count() == later.count()
    losses = rows.join(later, "impression_id").join(rates, "surface").agg(
        F.expr(LOG_LOSS.format("click_probability")), F.expr(LOG_LOSS.format("rate"))).first()
    assert losses[0] <= 1.01 * losses[1]
    rows.unpersist()


def _folder(spark, data_dir, tmp_path, name, impressions, clicks, features=None):
    folder = str(tmp_path / name)
    base = f"{data_dir}/sf0.001"
    impressions.write.parquet(f"{folder}/impressions.parquet")
    clicks.write.parquet(f"{folder}/impression_clicks.parquet")
    (features if features is not None else spark.read.parquet(f"{base}/user_features.parquet")).write.parquet(f"{folder}/user_features.parquet")
    return folder


def test_what_happens_after_the_split_changes_no_prediction(spark, data_dir, tmp_path):
    base = f"{data_dir}/sf0.001"
    tables = {n: spark.read.parquet(f"{base}/{n}.parquet") for n in ("impressions", "impression_clicks", "user_features")}
    split = F.lit(SPLIT).cast("timestamp")
    # Made-up changes: every later impression is clicked, and every customer gets a new feature row that lands too late.
    all_clicked = tables["impressions"].select("impression_id", split.alias("clicked_at"), F.lit(None).cast("timestamp").alias("converted_at"))
    late = tables["user_features"].withColumns({"loaded_at": split, "fis_affordability_v1": F.lit(1000.0)})
    changed = _folder(spark, data_dir, tmp_path, "changed", tables["impressions"],
                      tables["impression_clicks"].unionByName(all_clicked), tables["user_features"].unionByName(late))
    before = {r[0]: r for r in click_probability_model(spark, base).collect()}
    after = {r[0]: r for r in click_probability_model(spark, changed).collect()}
    assert before.keys() == after.keys() and before
    assert all(math.isclose(before[k][1], after[k][1], rel_tol=1e-6) for k in before)
    assert all(r.clicked for r in after.values())


def test_nothing_to_learn_from_still_gives_a_prediction(spark, data_dir, tmp_path):
    # Made-up impressions: all after the split, one of an unknown customer, one without a product.
    rows = [(1, None, "nobody", "FLIGHTS", "POST_UPI"), (2, None, "nobody", None, "HOME_BANNER"), (2, None, "nobody", None, "HOME_BANNER")]
    shown = spark.createDataFrame(rows, "impression_id long, request_id long, user_id string, product string, surface string").withColumn("ts", F.lit(SPLIT).cast("timestamp"))
    clicks = spark.createDataFrame([(1, None, None)], "impression_id long, clicked_at timestamp, converted_at timestamp")
    out = str(tmp_path / "kept")
    got = click_probability_model(spark, _folder(spark, data_dir, tmp_path, "empty", shown, clicks), out=out).collect()
    assert sorted((r.impression_id, r.clicked) for r in got) == [(1, False), (2, False)]
    assert all(0 < r.click_probability < 1 for r in got)
    assert os.path.isdir(f"{out}/model")
