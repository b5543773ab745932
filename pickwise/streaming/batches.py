"""What a stream's batches leave behind: state by key, and result rows.

A batch may be tried again after a stop.  Nothing is ever overwritten: each try
adds files, and readers count every batch once.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pickwise.sources.snapshots import read_if_present

# Batches whose changes are merged into one snapshot of the state.
MERGE_EVERY = 20


class RunningTable:
    """State rows by key that every batch changes in part.

    A batch adds only the rows it changed.  Every ``merge_every`` batches they are merged
    with the last snapshot, so a reader meets one snapshot and the changes of
    at most that many batches, however long the stream has run.
    """

    def __init__(self, spark: SparkSession, root: str, keys: tuple[str, ...], merge_every: int = MERGE_EVERY):
        self.spark, self.root, self.keys, self.merge_every = spark, root, keys, merge_every

    def begin(self, rows: DataFrame) -> None:
        """The state before the first batch; does nothing once there is one."""
        if read_if_present(self.spark, f"{self.root}/merges") is None:
            self._snapshot(rows.withColumn("batch_id", F.lit(-1).cast("bigint")), -1)

    def before(self, batch_id: int | None = None) -> DataFrame | None:
        """The state that ``batch_id`` starts from, or the latest one; None if no batch has left any."""
        merges = read_if_present(self.spark, f"{self.root}/merges")
        last = None if merges is None else merges.orderBy(F.desc("span"), F.desc("merged_at")).first()
        parts = [] if last is None else [self.spark.read.parquet(f"{self.root}/snapshots/{last['snapshot']}")]
        span = 0 if last is None else last["span"] + 1
        while (changes := read_if_present(self.spark, f"{self.root}/changes/span={span}")) is not None:
            parts.append(changes if batch_id is None else changes.where(F.col("batch_id") < batch_id))
            span += 1
        if not parts:
            return None
        rows = parts[0]
        for part in parts[1:]:
            rows = rows.unionByName(part)
        values = [c for c in rows.columns if c not in (*self.keys, "batch_id")]
        latest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*values, "batch_id"), "batch_id").alias("latest"))
        return latest.select(*self.keys, "latest.*")

    def add(self, batch_id: int, changed: DataFrame) -> None:
        """Add the rows that a batch changed, in their new state."""
        span = batch_id // self.merge_every
        if span and batch_id % self.merge_every == 0:
            self._snapshot(self.before(batch_id), span - 1)
        changed.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(f"{self.root}/changes/span={span}")

    def _snapshot(self, rows: DataFrame, span: int) -> None:
        name = uuid4().hex
        rows.write.parquet(f"{self.root}/snapshots/{name}")
        done = self.spark.range(1).select(F.lit(span).alias("span"), F.lit(name).alias("snapshot"), F.current_timestamp().alias("merged_at"))
        done.coalesce(1).write.mode("append").parquet(f"{self.root}/merges")


class BatchResults:
    """Result rows of a stream, each batch in a folder of its own that counts once it is complete."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def stage(self, rows: DataFrame) -> tuple[str, DataFrame]:
        """Write a batch's rows: the folder's name, and the rows as read back from it."""
        name = uuid4().hex
        rows.write.parquet(f"{self.root}/rows/{name}")
        return name, self.spark.read.schema(rows.schema).parquet(f"{self.root}/rows/{name}")

    def commit(self, batch_id: int, name: str) -> None:
        done = self.spark.range(1).select(F.lit(batch_id).cast("bigint").alias("batch_id"), F.lit(name).alias("folder"), F.current_timestamp().alias("done_at"))
        done.coalesce(1).write.mode("append").parquet(f"{self.root}/batches")

    def load(self, schema: str) -> DataFrame:
        """The rows of all complete batches."""
        done = read_if_present(self.spark, f"{self.root}/batches")
        if done is None:
            return self.spark.createDataFrame([], schema)
        folders = done.groupBy("batch_id").agg(F.max_by("folder", "done_at").alias("folder")).collect()
        return self.spark.read.schema(schema).parquet(*(f"{self.root}/rows/{r['folder']}" for r in folders))
