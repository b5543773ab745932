"""A store of result records in which the next job finds the latest complete snapshot.

Every snapshot is a new folder of JSON lines.  A small table of commits says which
one counts, so readers never see a half-written store and a job that stops midway
changes nothing for them.  Older snapshots stay until their owner removes them.
"""

from __future__ import annotations

import datetime as dt
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from pickwise.sources.store import RECORD_SCHEMA, read_records, write_records

COMMIT_SCHEMA = "version bigint, snapshot string, mark date, committed_at timestamp"


def read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """A Parquet table that earlier runs may have written; None if none has."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


class SnapshotStore:
    """Snapshots below ``root``: ``snapshots/<name>`` and the table ``commits``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def current(self) -> Row | None:
        """The latest commit (version, snapshot, mark, committed_at); None for a store without any."""
        commits = read_if_present(self.spark, f"{self.root}/commits")
        return None if commits is None else commits.orderBy(F.desc("version"), F.desc("committed_at"), "snapshot").first()

    def load(self) -> DataFrame:
        """The current records; a store that was never written is empty.  A malformed line fails the read."""
        now = self.current()
        if now is None:
            return self.spark.createDataFrame([], RECORD_SCHEMA)
        return read_records(self.spark, f"{self.root}/snapshots/{now['snapshot']}")

    def stage(self, records: DataFrame) -> tuple[str, DataFrame]:
        """Write a snapshot that doesn't count yet: its name, and the records as read back from it."""
        name = uuid4().hex
        return name, write_records(records, f"{self.root}/snapshots/{name}")

    def commit(self, name: str, mark: dt.date | None = None) -> None:
        """Make a staged snapshot the current one; ``mark`` says up to which date it covers the features."""
        now = self.current()
        row = (1 if now is None else now["version"] + 1, name, mark, dt.datetime.now(dt.timezone.utc))
        self.spark.createDataFrame([row], COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.root}/commits")

    def replace(self, records: DataFrame) -> DataFrame:
        """Write ``records`` and make them the current ones once they are complete."""
        name, written = self.stage(records)
        self.commit(name)
        return written
