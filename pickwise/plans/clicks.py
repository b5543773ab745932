"""Predicting clicks from the logs of impressions and clicks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pickwise.operators.click_model import customers_before, learn_clicks, predict_clicks
from pickwise.operators.outcomes import with_outcome
from pickwise.session import new_work_dir
from pickwise.sources.tables import read_table

SPLIT = "2026-04-13T00:00:00Z"


def click_probability_model(spark: SparkSession, folder: str, split: str = SPLIT, out: str | None = None) -> DataFrame:
    """The probability of a click for every impression from ``split`` on, learned from what was known before it.

    The fitted model is saved to ``<out>/model``; ``out`` is a new folder below the
    checkpoint folder unless given.  ``clicked`` tells what really happened.
    """
    path = f"{out or new_work_dir(spark, 'click-model')}/model"
    moment = F.lit(split).cast("timestamp")
    shown = read_table(spark, folder, "impressions").select("impression_id", "user_id", "surface", "product", "ts").dropDuplicates(["impression_id"])
    clicks = read_table(spark, folder, "impression_clicks")
    customers = customers_before(read_table(spark, folder, "user_features"), split)
    learn_clicks(with_outcome(shown.where(F.col("ts") < moment), clicks.where(F.col("clicked_at") < moment)), customers, path)
    predicted = predict_clicks(with_outcome(shown.where(F.col("ts") >= moment), clicks), customers, path)
    return predicted.select("impression_id", "click_probability", "clicked")
