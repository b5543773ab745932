"""What became of impressions: clicks and conversions, and their rates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_outcome(impressions: DataFrame, clicks: DataFrame) -> DataFrame:
    """Each impression with ``clicked`` and ``converted``: whether any click or conversion was ever reported for it."""
    acted = clicks.groupBy("impression_id").agg(
        F.max("clicked_at").isNotNull().alias("clicked"), F.max("converted_at").isNotNull().alias("converted"))
    return impressions.join(acted, "impression_id", "left").na.fill(False, ["clicked", "converted"])


def outcome_rates(impressions: DataFrame, clicks: DataFrame, *by: str | Column) -> DataFrame:
    """Impressions, clicked and converted ones, and both rates, per group."""
    return (with_outcome(impressions, clicks).groupBy(*by)
            .agg(F.count(F.lit(1)).alias("impressions"), F.count_if("clicked").alias("clicked"),
                 F.count_if("converted").alias("converted"))
            .withColumns({"ctr": F.col("clicked") / F.col("impressions"),
                          "conversion_rate": F.col("converted") / F.col("impressions")}))


def compare_arms(impressions: DataFrame, clicks: DataFrame, in_b: Column) -> DataFrame:
    """Click and conversion rates of two groups of users per surface, with the standard error of their difference.

    ``in_b`` tells from user_id whether a user is in arm B.  Users, not impressions, are the
    independent units: the impressions of a very active one are alike, and
    counting them singly would make chance look like an effect.  Rows are
    first counted per user, so such a user is one row from then on.
    """
    users = with_outcome(impressions, clicks).groupBy("surface", "user_id").agg(
        F.count(F.lit(1)).alias("m"), F.count_if("clicked").alias("click"), F.count_if("converted").alias("conversion"))
    counts = users.select("surface", "m", F.when(in_b, "b").otherwise("a").alias("arm"), F.expr("stack(2, 'click', click, 'conversion', conversion) AS (outcome, y)"))
    sums = {"users": F.lit(1), "impressions": F.col("m"), "hits": F.col("y")}
    sums |= {name: F.col(p).cast("double") * F.col(q) for name, p, q in (("mm", "m", "m"), ("my", "m", "y"), ("yy", "y", "y"))}
    arms = counts.groupBy("surface", "outcome").agg(*(
        F.coalesce(F.sum(F.when(F.col("arm") == arm, value)), F.lit(0)).alias(f"{name}_{arm}") for arm in "ab" for name, value in sums.items()))
    rates = arms.withColumns({f"rate_{arm}": F.try_divide(f"hits_{arm}", f"impressions_{arm}") for arm in "ab"})
    # The sum of (y - rate * m)^2 over users, from sums that combine before the shuffle.
    spread = {arm: f"greatest(yy_{arm} - 2 * rate_{arm} * my_{arm} + rate_{arm} * rate_{arm} * mm_{arm}, 0D)" for arm in "ab"}
    variance = [f"users_{arm} / (users_{arm} - 1) * {spread[arm]} / power(impressions_{arm}, 2)" for arm in "ab"]
    return rates.selectExpr(
        "surface", "outcome", "users_a", "users_b", "impressions_a", "impressions_b", "rate_a", "rate_b", "rate_b - rate_a AS difference",
        f"CASE WHEN least(users_a, users_b) > 1 THEN sqrt({variance[0]} + {variance[1]}) END AS std_error")
