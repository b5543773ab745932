"""Cases that once broke a job: folder tables as streams, null products, large counts, heavy keys."""

import pytest
from pyspark.sql import functions as F

from pickwise.functions.signals import derived_signals
from pickwise.operators.spread import join_spread
from pickwise.plans import serving, streams
from pickwise.plans.feed import read_mark
from pickwise.sources.tables import read_rules


def copy_tables(spark, source, target, changed=None, files=1):
    """The tables of a folder, each in ``files`` files, some of them replaced."""
    for name in ("surface_requests", "impressions", "reco_records", "fatigue_state", "scorecard_signals", "product_policies"):
        table = (changed or {}).get(name)
        table = table if table is not None else spark.read.parquet(f"{source}/{name}.parquet")
        table.repartition(files).write.parquet(f"{target}/{name}.parquet")
    return str(target)


def test_streams_read_every_file_of_a_folder_table(spark, data_dir, tmp_path):
    source = f"{data_dir}/sf0.001"
    folder = copy_tables(spark, source, tmp_path, files=3)
    spark.range(3).write.parquet(f"{folder}/surface_requests_old.parquet")  # a neighbour that isn't part of the table
    served = streams.serve_request_stream(spark, folder, max_files_per_trigger=2)
    requests = spark.read.parquet(f"{source}/surface_requests.parquet")
    assert served.count() == requests.select("request_id").distinct().count()
    state = streams.impression_fatigue_stream(spark, folder).select("user_id", "product", "shown_count")
    batch = serving.impression_fatigue_update(spark, source).select("user_id", "product", "shown_count")
    assert sorted(state.collect()) == sorted(batch.collect())


def test_null_product_keeps_earlier_fatigue_entries(spark, data_dir, tmp_path):
    records = spark.read.parquet(f"{data_dir}/sf0.001/reco_records.parquet")
    entries = "array(named_struct('product', 'FLIGHTS', 'shown_count', 2, 'shown_at', null, 'converted', false), named_struct('product', null, 'shown_count', 1, 'shown_at', null, 'converted', false))"
    one = records.limit(1).withColumn("fatigue", F.expr(entries).cast(records.schema["fatigue"].dataType)).withColumn("user_id", F.lit("U1"))
    folder = copy_tables(spark, f"{data_dir}/sf0.001", tmp_path, {"reco_records": one})
    assert [r["product"] for r in serving.fatigue_unnest(spark, folder).collect()] == ["FLIGHTS"]


def test_recharge_count_of_large_numbers(spark):
    row = spark.createDataFrame([(2**31 - 1, 5, None)], ", ".join(f"cnt_paytm_wallet_recharge_m{i} int" for i in (1, 2, 3)))
    assert row.select(F.expr(derived_signals("2026-04-08")["recharge_count_3m"])).first()[0] == 2.0**31 + 4


def test_rules_are_read_as_they_stand_and_checked(spark, data_dir, tmp_path):
    folder = copy_tables(spark, f"{data_dir}/sf0.001", tmp_path)
    first = read_rules(spark, folder)
    policies = spark.createDataFrame(spark.read.parquet(f"{folder}/product_policies.parquet").collect())
    policies.withColumn("priority", F.col("priority") / 2).write.mode("overwrite").parquet(f"{folder}/product_policies.parquet")
    assert read_rules(spark, folder).policies[0].priority == first.policies[0].priority / 2
    policies.withColumn("max_impressions", F.lit(-1)).write.mode("overwrite").parquet(f"{folder}/product_policies.parquet")
    with pytest.raises(ValueError, match="invalid rule set"):
        read_rules(spark, folder)


def test_mark_is_default_only_when_none_was_written(spark, tmp_path):
    assert read_mark(spark, str(tmp_path / "none"), "2026-01-01") == "2026-01-01"
    spark.range(1).write.parquet(str(tmp_path / "other"))
    with pytest.raises(Exception, match="mark"):
        read_mark(spark, str(tmp_path / "other"))


def test_heavy_keys_are_spread_and_lose_nothing(spark):
    rows = spark.createDataFrame([(n, "hot" if n % 10 else None if n % 20 else f"u{n}") for n in range(1000)], "n long, user_id string")
    records = spark.createDataFrame([("hot", 1), ("u0", 2)], "user_id string, record int").groupBy("user_id").agg(F.max("record").alias("record"))
    spread = join_spread(rows, records, "user_id", "n", rows_per_share=100)
    assert sorted(map(str, spread.select("n", "user_id", "record").collect())) == sorted(map(str, rows.join(records, "user_id", "left").select("n", "user_id", "record").collect()))
    before = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
        spark.conf.set("spark.sql.adaptive.enabled", False)
        tasks = join_spread(rows, records, "user_id", "n", rows_per_share=100).where("user_id = 'hot'").select(F.spark_partition_id())
        assert tasks.distinct().count() > 2
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
