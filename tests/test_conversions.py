"""Clicks, conversions, held products and store versions, over made-up or small given tables."""

import datetime as dt

from pyspark.sql import functions as F

from pickwise.operators.serving import diff_stores
from pickwise.plans import batch, serving


def test_clicks_and_conversions(spark, tmp_path):
    day = dt.datetime(2026, 4, 7, 23, 59, tzinfo=dt.timezone.utc)
    late = day + dt.timedelta(days=3)
    tables = {
        "impressions": ([(1, 1, "a", "FLIGHTS", "HOME_BANNER", day), (1, 1, "a", "FLIGHTS", "HOME_BANNER", day), (2, 2, "a", "REFERRALS", "HOME_BANNER", day),
                         (3, 3, "nobody", "FLIGHTS", "POST_UPI", day)],
                        "impression_id long, request_id long, user_id string, product string, surface string, ts timestamp"),
        "impression_clicks": ([(1, late, None), (1, late, None), (1, None, late), (3, None, late), (9, late, late)],
                              "impression_id long, clicked_at timestamp, converted_at timestamp"),
        "fatigue_state": ([("a", "REFERRALS", 1, day, True), ("nobody", "FLIGHTS", 2, day, False)],
                          "user_id string, product string, shown_count int, shown_at timestamp, converted boolean"),
        "reco_records": ([(1, "a", "HEALTHY", "2026-04-07T00:00:00Z", [], [])],
                         "line_no long, user_id string, health_tier string, computed_at string, candidates array<string>, fatigue array<string>"),
    }
    for name, (rows, schema) in tables.items():
        df = spark.createDataFrame(rows, schema)
        if name == "reco_records":
            df = df.withColumn("candidates", F.expr(serving.sv.EMPTY_CANDIDATES)).withColumn("fatigue", F.expr(serving.sv.EMPTY_FATIGUE))
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    rates = {r["surface"]: tuple(r)[2:] for r in serving.surface_ctr_daily(spark, str(tmp_path)).collect()}
    assert rates == {"HOME_BANNER": (2, 1, 1, 0.5, 0.5), "POST_UPI": (1, 0, 1, 0.0, 1.0)}
    state = serving.conversion_fatigue_update(spark, str(tmp_path)).collect()
    assert {(r["user_id"], r["product"]): (r["shown_count"], r["converted"]) for r in state} == {
        ("a", "FLIGHTS"): (1, True), ("a", "REFERRALS"): (2, True), ("nobody", "FLIGHTS"): (2, False)}


def test_held_products_are_left_out(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    top, held = batch.recommend_top5_unheld(spark, folder).cache(), batch.held_products(spark, folder).cache()
    assert top.join(held, ["user_id", "product"]).count() == 0
    free = lambda df: sorted(map(str, df.join(held, "user_id", "left_anti").collect()))
    assert free(top) == free(batch.recommend_top5_with_fatigue(spark, folder)) != []


def test_store_versions(spark):
    schema = "user_id string, candidates array<struct<product:string>>"
    old = spark.createDataFrame([("a", [("X",), ("Y",), (None,), ("Z",)]), ("same", [("X",)])], schema)
    new = spark.createDataFrame([("a", [("Y",), ("Y",), ("W",), ("Z",)]), ("same", [("X",)]), ("b", [None, ("X",)])], schema)
    want = [("a", "W", "ADDED", None, 3), ("a", "X", "DROPPED", 1, None), ("a", "Y", "MOVED", 2, 1), ("b", "X", "ADDED", None, 2)]
    assert sorted(tuple(r) for r in diff_stores(old, new).collect()) == want
    assert diff_stores(new, new).count() == 0
