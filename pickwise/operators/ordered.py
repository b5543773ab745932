"""Running values in time order per key, with each key split into time buckets.

A window partitioned by user sends all of one account's rows to one task;
when one account holds a large share of the rows, that task sets the run
time of the whole job.  ``carry_last`` computes "the last non-null value at
or before this row, in time order" without such a window:

* rows are partitioned by (key, time bucket), so one account's rows spread
  over as many tasks as it has busy buckets, and the running value is
  computed inside each bucket;
* a summary with one row per (key, bucket) -- the bucket's last value --
  is carried forward across the key's earlier buckets by a window over the
  summary alone, which is small (at most one row per key and bucket);
* the carried value fills the rows that have no value earlier in their own
  bucket.

The result is exact: the same as one running window over the whole key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR_US = 3600 * 1_000_000


def carry_last(df: DataFrame, keys: list[str], time_col: str, order: list[str],
               value: Column, out: str, inclusive: bool = True,
               bucket_us: int = HOUR_US, null_keys: bool = True) -> DataFrame:
    """Add ``out``: the last non-null ``value`` before (or at) each row per key.

    Rows are ordered by ``time_col`` then ``order`` (which must make the order
    total within a key).  With ``inclusive`` the row's own value counts.
    When no key is null, ``null_keys=False`` saves a shuffle of all rows.
    """
    bucket = "_carry_bucket"
    # Null times form the key's first bucket, as nulls sort first in a window.
    d = (df.withColumn(bucket, F.coalesce(F.floor(F.unix_micros(F.col(time_col)) / F.lit(bucket_us)),
                                          F.lit(-(2 ** 62)).cast("bigint")))
         .withColumn("_carry_v", value))
    sort = [F.col(time_col)] + [F.col(c) for c in order]
    end = Window.currentRow if inclusive else -1
    inside = (Window.partitionBy(*keys, bucket).orderBy(*sort)
              .rowsBetween(Window.unboundedPreceding, end))
    d = d.withColumn("_carry_in", F.last("_carry_v", ignorenulls=True).over(inside))

    # The last value of each bucket: the greatest (time, order) among rows with a value.
    last_of_bucket = F.max(F.when(F.col("_carry_v").isNotNull(),
                                  F.struct(*sort, F.col("_carry_v").alias("v"))))
    summary = d.groupBy(*keys, bucket).agg(last_of_bucket.alias("_carry_last"))
    earlier = (Window.partitionBy(*keys).orderBy(bucket)
               .rowsBetween(Window.unboundedPreceding, -1))
    summary = summary.select(
        *keys, bucket,
        F.last(F.col("_carry_last.v"), ignorenulls=True).over(earlier).alias("_carry_prev"))
    summary = summary.select(*[F.col(c).alias(f"_carry_k{i}") for i, c in enumerate(keys)],
                             F.col(bucket).alias("_carry_kb"), "_carry_prev")
    # A null-safe join can't keep the partitioning of the window pass; a plain one does.
    on = [d[c].eqNullSafe(summary[f"_carry_k{i}"]) if null_keys else d[c] == summary[f"_carry_k{i}"]
          for i, c in enumerate(keys)]
    on.append(d[bucket] == summary["_carry_kb"])
    return (d.join(summary, on, "left")
            .withColumn(out, F.coalesce(F.col("_carry_in"), F.col("_carry_prev")))
            .drop(bucket, "_carry_v", "_carry_in", "_carry_prev", "_carry_kb",
                  *[f"_carry_k{i}" for i in range(len(keys))]))


def gap_sessions(df: DataFrame, keys: list[str], time_col: str, order: list[str],
                 gap_us: int, out: str, bucket_us: int = HOUR_US) -> DataFrame:
    """Add ``out``: the first row, as a struct of (time, order...), of each row's session.

    A key's rows, in time order, start a new session at the first row and
    whenever the time since the previous row exceeds ``gap_us`` (an equal gap
    stays in the session; a null time starts a session of its own).  Keys
    must be non-null.

    One window pass per (key, time bucket) finds the sessions that start
    inside a bucket.  Whether a bucket's first row starts a session depends
    only on the last time of the key's previous busy bucket, and the session
    still open when a bucket begins is the last start of earlier buckets; both
    come from a summary with one row per (key, bucket).  The join back is on
    (key, bucket), the partitioning of the window pass, so the rows are not
    shuffled again.
    """
    bucket = "_sess_bucket"
    sort = [F.col(time_col)] + [F.col(c) for c in order]
    start_of = F.struct(*sort)
    # Null times form the key's first bucket, as nulls sort first in a window.
    d = df.withColumn(bucket, F.coalesce(F.floor(F.unix_micros(F.col(time_col)) / F.lit(bucket_us)),
                                         F.lit(-(2 ** 62)).cast("bigint")))
    inside = Window.partitionBy(*keys, bucket).orderBy(*sort)
    gap = F.unix_micros(F.col(time_col)) - F.unix_micros(F.lag(time_col).over(inside))
    d = (d.withColumn("_sess_pos", F.row_number().over(inside))
         .withColumn("_sess_inner", F.when((F.col("_sess_pos") > 1)
                                           & (gap.isNull() | (gap > gap_us)), start_of))
         .withColumn("_sess_run", F.last("_sess_inner", ignorenulls=True).over(
             inside.rowsBetween(Window.unboundedPreceding, Window.currentRow))))

    summary = d.groupBy(*keys, bucket).agg(
        F.min(start_of).alias("_sess_first"), F.max(time_col).alias("_sess_last_t"),
        F.max("_sess_inner").alias("_sess_last_inner"))
    by_key = Window.partitionBy(*keys).orderBy(bucket)
    prev_t = F.lag("_sess_last_t").over(by_key)
    first_gap = F.unix_micros(F.col("_sess_first")[time_col]) - F.unix_micros(prev_t)
    summary = summary.withColumn(
        "_sess_first_start", F.when(first_gap.isNull() | (first_gap > gap_us), F.col("_sess_first")))
    summary = summary.select(
        *[F.col(c).alias(f"_sess_k{i}") for i, c in enumerate(keys)],
        F.col(bucket).alias("_sess_kb"), "_sess_first_start",
        F.last(F.coalesce("_sess_last_inner", "_sess_first_start"), ignorenulls=True)
        .over(by_key.rowsBetween(Window.unboundedPreceding, -1)).alias("_sess_carried"))
    on = [d[c] == summary[f"_sess_k{i}"] for i, c in enumerate(keys)]
    on.append(d[bucket] == summary["_sess_kb"])
    return (d.join(summary, on, "left")
            .withColumn(out, F.coalesce("_sess_run", "_sess_first_start", "_sess_carried"))
            .drop(bucket, "_sess_pos", "_sess_inner", "_sess_run", "_sess_first_start",
                  "_sess_carried", "_sess_kb", *[f"_sess_k{i}" for i in range(len(keys))]))
