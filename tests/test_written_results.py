"""Jobs that keep their results: what they write, where, and what a stopped run leaves.

All lines, users and events are made up for these tests.
"""

import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from pickwise.plans import feed, serving
from pickwise.rules import PRODUCTS
from pickwise.sources import feature_csv as csv
from pickwise.sources.snapshots import SnapshotStore

LINES = [
    (1, "customer_id,fis_affordability_v1"),
    (2, "a,500,NaN,1e3,7.0,2147483648"),
    (3, "  \t "),
    (4, " ,900"),
    (5, " a ,250"),
    (6, "b" + "," * 69),
    (7, "customer_id,again"),
    (8, "Customer_id,1"),
]


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame([(i, "drop.csv", line) for i, line in LINES], "line_id long, file_name string, line string")


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


def test_csv_lines(lines):
    scanned = csv.scan_lines(lines)
    assert [(r["line_id"], r["n_fields"], len(r["fields"])) for r in scanned.orderBy("line_id").collect()] == [
        (2, 6, 69), (4, 2, 69), (5, 2, 69), (6, 70, 69), (8, 2, 69)]
    assert sorted(tuple(r)[:1] + tuple(r)[2:] for r in csv.parse_errors(scanned).collect()) == [
        (2, "_field_count", "6"), (2, "auto_debit_bounce_m0", "2147483648"), (2, "bounce_flag", "7.0"),
        (2, "total_income_m0", "NaN"), (4, "_field_count", "2"), (5, "_field_count", "2"), (6, "_field_count", "70"),
        (8, "_field_count", "2")]
    assert [tuple(r) for r in csv.duplicate_customers(scanned).collect()] == [("a", 2, [2, 5], 5)]
    users = {r["user_id"]: r["fis_affordability_v1"] for r in csv.users_from_lines(scanned).collect()}
    assert users == {"a": 0.25, "b": None, "Customer_id": 0.001}


def test_csv_batch_writes_records_and_lines_set_aside(spark, lines, folder, tmp_path):
    tables, out = tmp_path / "tables", tmp_path / "out"
    lines.write.parquet(f"{tables}/feature_lines.parquet")
    for name in ("scorecard_signals", "product_policies"):
        spark.read.parquet(f"{folder}/{name}.parquet").write.parquet(f"{tables}/{name}.parquet")
    result = feed.csv_batch_recommendation(spark, str(tables), out=str(out))
    assert {r["user_id"] for r in result.collect()} == {"a", "b", "Customer_id"}
    assert [r["line_id"] for r in spark.read.option("recursiveFileLookup", True).parquet(f"{out}/set_aside").collect()] == [4]
    written = [json.loads(t) for f in Path(out, "records", "snapshots").rglob("part-*") for t in f.read_text().splitlines()]
    assert len(written) == 3 and all(set(r) == set(result.columns) for r in written)
    spark.createDataFrame([(1, "drop.csv", "z,1")], lines.schema).write.mode("overwrite").parquet(f"{tables}/feature_lines.parquet")
    feed.csv_batch_recommendation(spark, str(tables), out=str(out))
    assert [r["user_id"] for r in SnapshotStore(spark, f"{out}/records").load().collect()] == ["z"]


def test_mark_moves_only_after_the_results_are_written(spark, folder, tmp_path, monkeypatch):
    out = str(tmp_path / "runs")

    def lost(*_):
        raise OSError("storage lost")

    with monkeypatch.context() as patch:
        patch.setattr(feed, "write_table", lost)
        with pytest.raises(OSError, match="storage lost"):
            feed.incremental_scoring_run(spark, folder, out=out)
    assert feed.read_mark(spark, f"{out}/marks") == feed.DEFAULT_MARK
    first = feed.incremental_scoring_run(spark, folder, out=out)
    newest = spark.read.parquet(f"{folder}/user_features.parquet").agg(F.max("date_processed")).first()[0]
    assert first.count() > 0 and feed.read_mark(spark, f"{out}/marks") == str(newest)
    assert feed.incremental_scoring_run(spark, folder, out=out).count() == 0


def test_quarantine_tables(spark, folder, tmp_path):
    serving.clean_impressions(spark, folder, out=str(tmp_path / "impressions"))
    known = {r["user_id"] for r in spark.read.parquet(f"{folder}/reco_records.parquet").select("user_id").collect()}
    logged = {r["impression_id"]: r for r in spark.read.parquet(f"{folder}/impressions.parquet").collect()}
    bad = {i: "UNKNOWN_PRODUCT" if r["product"] not in PRODUCTS else "UNKNOWN_USER"
           for i, r in logged.items() if r["product"] not in PRODUCTS or r["user_id"] not in known}
    assert {r["impression_id"]: r["reason"] for r in spark.read.parquet(f"{tmp_path}/impressions/valid=false").collect()} == bad and bad
    serving.stored_record_validation(spark, folder, out=str(tmp_path / "records"))
    empty = {r["line_no"] for r in spark.read.parquet(f"{folder}/reco_records.parquet").collect() if not r["candidates"]}
    flagged = spark.read.parquet(str(tmp_path / "records")).where(F.array_contains("problems", "NO_CANDIDATES"))
    assert {r["line_no"] for r in flagged.collect()} == empty and empty


def test_final_state_counts_every_success(spark, folder, tmp_path):
    responses = serving.serve_requests_with_feedback(spark, folder, out=str(tmp_path / "run"))
    wins = responses.where("error IS NULL").groupBy("user_id", "product").agg(F.count("*").alias("wins"), F.max("shown_count_after").alias("last"))
    start = serving.fatigue_state_compaction(spark, folder).select("user_id", "product", F.col("shown_count").alias("before"))
    final = spark.read.parquet(f"{tmp_path}/run/fatigue_state")
    joined = final.join(start, ["user_id", "product"], "left").join(wins, ["user_id", "product"], "left")
    assert joined.where("shown_count <> coalesce(before, 0) + coalesce(wins, 0) OR shown_count <> coalesce(last, shown_count)").count() == 0
    assert final.count() >= start.count() and wins.count() > 0
