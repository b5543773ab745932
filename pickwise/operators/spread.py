"""Joins in which a few keys hold a large part of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of one key that go to one task.
ROWS_PER_SHARE = 1_000_000


def join_spread(rows: DataFrame, records: DataFrame, key: str, deal_by: str,
                rows_per_share: int = ROWS_PER_SHARE) -> DataFrame:
    """Left join of ``rows`` with one record per ``key``, heavy keys spread over tasks.

    A key with more than ``rows_per_share`` rows is dealt into shares by a hash
    of ``deal_by``, and its one record is repeated for each share.  Adaptive
    execution can't do that here when the records end in an aggregation or a
    window, whose partitioning it must keep.
    """
    heavy = (rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
             .where(F.col("_rows") > rows_per_share)
             .select(F.col(key).alias("_heavy"), F.ceil(F.col("_rows") / rows_per_share).cast("int").alias("_shares")))
    heavy = F.broadcast(heavy)  # at most one key for every rows_per_share rows
    share = F.when(F.col("_shares").isNotNull(), F.pmod(F.xxhash64(deal_by), F.col("_shares")).cast("int")).otherwise(0)
    dealt = rows.join(heavy, F.col(key) == F.col("_heavy"), "left").withColumn("_share", share).drop("_heavy", "_shares")
    repeated = (records.join(heavy, F.col(key) == F.col("_heavy"), "left")
                .withColumn("_share", F.explode(F.sequence(F.lit(0), F.coalesce("_shares", F.lit(1)) - 1)))
                .drop("_heavy", "_shares"))
    return dealt.join(repeated, [key, "_share"], "left").drop("_share")
