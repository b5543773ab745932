"""How far the distribution of a value moved from one day to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pickwise.session import new_work_dir
from pickwise.sources.store import write_table


def daily_drift(values: DataFrame) -> DataFrame:
    """Each day's values against those of the day before it that occurs, per input.

    ``values`` has one row per customer: date_processed, input, value.  ``distance`` is the
    greatest difference, over all numbers x, between both days' shares of known
    values up to x; null if a day has none.

    Shares add up over all customers of a day, too many for one task.  So equal
    values are counted first, the counts are dealt to tasks in order, and each
    task goes on from the sums of those before it.
    """
    day = ["input", "date_processed"]
    in_time = Window.partitionBy("input").orderBy("date_processed")
    sizes = values.groupBy(*day).agg(F.count(F.lit(1)).alias("customers"), F.count("value").alias("known"))
    days = write_table(sizes.select("*", *(F.lag(c).over(in_time).alias(f"previous_{c}") for c in ("date_processed", "customers", "known"))),
                       new_work_dir(values.sparkSession, "drift-days"))
    compared = days.where("previous_date_processed IS NOT NULL")

    # One row per day and input, so it fits every task.
    following = F.broadcast(compared.select("input", F.col("date_processed").alias("next_day"), F.col("previous_date_processed").alias("date_processed")))
    counts = values.where("value IS NOT NULL").groupBy(*day, "value").agg(F.count(F.lit(1)).alias("n")).join(following, day, "left")
    both = counts.selectExpr("input", "value", "stack(2, date_processed, n, 0L, next_day, 0L, n) AS (date_processed, now, before)")
    sums = [F.sum(c).alias(c) for c in ("now", "before")]
    dealt = both.where("date_processed IS NOT NULL").groupBy(*day, "value").agg(*sums).repartitionByRange(*day, "value")
    steps = write_table(dealt.withColumn("slice", F.spark_partition_id()), new_work_dir(values.sparkSession, "drift"))

    earlier = Window.partitionBy(*day).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = steps.groupBy(*day, "slice").agg(*sums).select(
        *day, "slice", *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_start") for c in ("now", "before")))
    up_to = Window.partitionBy(*day, "slice").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    running = steps.select(*day, "slice", *(F.sum(c).over(up_to).alias(c) for c in ("now", "before")))
    gap = F.abs(F.try_divide(F.col("now") + F.col("now_start"), "known") - F.try_divide(F.col("before") + F.col("before_start"), "previous_known"))
    distance = running.join(starts.join(compared, day), [*day, "slice"]).groupBy(*day).agg(F.max(gap).alias("distance"))
    null_share = {p: (1 - F.col(f"{p}known") / F.col(f"{p}customers")).alias(f"{p}null_share") for p in ("", "previous_")}
    return compared.join(distance, day, "left").select("date_processed", "input", "customers", *null_share.values(), "distance")
