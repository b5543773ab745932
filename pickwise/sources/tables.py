"""Reading the input tables of a data folder.

Each table is one Parquet dataset named ``<folder>/<name>.parquet``.  Reads
are lazy: Catalyst prunes unread columns and pushes filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from pickwise.rules import RuleSet, load_rules, require_valid_rules


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def stream_path(folder: str, name: str) -> str:
    """A pattern that matches exactly one table, be it a file or a folder of files.

    A streaming source lists what a pattern matches, and takes a plain path for a folder.
    """
    return os.path.join(folder, f"{name}.parque[t]")


def read_rules(spark: SparkSession, folder: str) -> RuleSet:
    """The rule set of a data folder, as its two small rule tables stand now.

    Fails with every violation named if the tables break a rule check, so no
    job scores with invalid rules.
    """
    signals, policies = (read_table(spark, folder, t) for t in ("scorecard_signals", "product_policies"))
    require_valid_rules(signals, policies)
    return load_rules(signals, policies)
