"""How likely a customer is to click a product on a surface, learned from logged clicks.

A logistic regression over the surface, the product and a few features of the
customer.  Examples that agree in customer, surface, product and outcome are counted
before customers are looked up, so a very active account is a few weighted rows.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pickwise.functions.features import derived_sql, latest_users, with_health
from pickwise.operators.spread import join_spread
from pickwise.rules import PRODUCTS, SURFACES

#: Strength of the penalty on large weights, per example of average weight.
PENALTY = 1e-3
#: Predictions keep this distance from 0 and 1.
MARGIN = 1e-6

_CUSTOMER = {
    "known": "1.0D",
    "health": "health_score / 100.0D",
    "debt": f"least({derived_sql()['dti_ratio']}, 2.0D)",
    "surplus": f"signum({derived_sql()['surplus_cash']}) * log1p(abs({derived_sql()['surplus_cash']})) / 10.0D",
    "payments": "log1p(greatest(coalesce(cnt_total_txn_upi_3m, 0), 0)) / 5.0D",
    "card": "CAST(coalesce(cnt_cc_acc >= 1, false) AS DOUBLE)",
}


def customers_before(features: DataFrame, moment: str) -> DataFrame:
    """Each customer's inputs to the model, from feature rows of days before ``moment`` that had landed by then.

    ``moment`` is an ISO instant in UTC.
    """
    landed = features.where((F.col("loaded_at") < F.lit(moment).cast("timestamp")) & (F.col("date_processed") < F.lit(moment[:10]).cast("date")))
    users = with_health(latest_users(landed))
    return users.select("user_id", F.array(*(F.expr(sql) for sql in _CUSTOMER.values())).alias("customer"))


def _inputs() -> Column:
    """Surface and product as one 0/1 number for each known name, then the customer's inputs, 0 for an unknown one."""
    names = [F.coalesce(F.upper(F.trim(c)) == name, F.lit(False)).cast("double") for c, known in (("surface", SURFACES), ("product", PRODUCTS)) for name in known]
    customer = F.coalesce("customer", F.array_repeat(F.lit(0.0), len(_CUSTOMER)))
    return array_to_vector(F.concat(F.array(*names), customer))


def learn_clicks(impressions: DataFrame, customers: DataFrame, path: str) -> None:
    """Fit the model to ``impressions`` (user_id, surface, product, clicked) and save it at ``path``.

    Half an example of either outcome is added, so the fit is defined without any click, and without any impression.
    """
    counted = impressions.groupBy("user_id", "surface", "product", "clicked").agg(F.count(F.lit(1)).cast("double").alias("weight"))
    examples = counted.join(customers, "user_id", "left").select(_inputs().alias("inputs"), F.col("clicked").cast("double").alias("label"), "weight")
    nothing = array_to_vector(F.array_repeat(F.lit(0.0), len(SURFACES) + len(PRODUCTS) + len(_CUSTOMER)))
    added = impressions.sparkSession.range(2).select(nothing.alias("inputs"), F.col("id").cast("double").alias("label"), F.lit(0.5).alias("weight"))
    fit = LogisticRegression(featuresCol="inputs", labelCol="label", weightCol="weight", regParam=PENALTY)
    fit.fit(examples.unionByName(added)).save(path)


def predict_clicks(impressions: DataFrame, customers: DataFrame, path: str) -> DataFrame:
    """``impressions`` with click_probability, by the model saved at ``path``."""
    model = LogisticRegressionModel.load(path).setFeaturesCol("inputs").setProbabilityCol("chances")
    known = join_spread(impressions, customers, "user_id", "impression_id").withColumn("inputs", _inputs())
    chance = F.least(F.greatest(vector_to_array("chances")[1], F.lit(MARGIN)), F.lit(1 - MARGIN))
    return model.transform(known).select(*impressions.columns, chance.alias("click_probability"))
