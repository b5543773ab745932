"""Spark queries against their reference SQL run by DuckDB over the same tables."""

import datetime as dt
import math
import os

import duckdb
import pytest

from pickwise.plans import reference_sql as ref
from pickwise.plans import batch, serving

TABLES = ("surface_requests", "impressions", "fatigue_state", "reco_records",
          "product_policies", "scorecard_signals", "user_features", "feature_lines")

CASES = {
    "request_validation": (ref.REQUEST_VALIDATION_SQL, serving.request_validation),
    "late_request_report": (ref.LATE_REQUEST_REPORT_SQL, serving.late_request_report),
    "top_requesting_users": (ref.TOP_REQUESTING_USERS_SQL, serving.top_requesting_users),
    "impressions_without_request": (ref.IMPRESSIONS_WITHOUT_REQUEST_SQL,
                                    serving.impressions_without_request),
    "fatigue_state_compaction": (ref.FATIGUE_STATE_COMPACTION_SQL,
                                 serving.fatigue_state_compaction),
    "conversion_rate_by_product": (ref.CONVERSION_RATE_BY_PRODUCT_SQL,
                                   serving.conversion_rate_by_product),
    "fatigue_saturation": (ref.FATIGUE_SATURATION_SQL, serving.fatigue_saturation),
    "serving_store_load": (ref.SERVING_STORE_LOAD_SQL, serving.serving_store_load),
    "clean_impressions": (ref.CLEAN_IMPRESSIONS_SQL, serving.clean_impressions),
    "impressions_daily": (ref.IMPRESSIONS_DAILY_SQL, serving.impressions_daily),
    "derived_features": (ref.DERIVED_FEATURES_SQL, batch.derived_features),
    "health_scores": (ref.HEALTH_SCORES_SQL, batch.health_scores),
    "held_products": (ref.HELD_PRODUCTS_SQL, batch.held_products),
    "bill_subproduct": (ref.BILL_SUBPRODUCT_SQL, batch.bill_subproduct),
}


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple((k, norm(x)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple((k, norm(x)) for k, x in v.asDict().items())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_key(rows):
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    """The sf0.01 tables, and the small copy with nulls, repeated rows and keys."""
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(name, spark, duck, folder):
    sql, fn = CASES[name]
    df = fn(spark, folder)
    cur = duck.execute(sql)
    cols = [d[0] for d in cur.description]
    assert cols == df.columns
    expected = rows_key(cur.fetchall())
    got = rows_key(df.collect())
    assert len(got) == len(expected)
    assert got == expected


def test_latest_snapshot_breaks_load_ties_by_values(spark):
    """Two different rows of one customer loaded at the same moment.

    The values are made up for the test.  The row with a value where the
    other has a null wins; the result is the same in both input orders.
    """
    from tests.conftest import feature_rows
    from pickwise.functions.features import derived_columns, latest_users

    full = {"customer_id": "C1", "acc0_amt_debits_p30": 6000.0, "acc0_amt_debits_c30": 6000.0,
            "acc0_amt_debits_c60": 12000.0, "acc0_vintage": 100}
    gap = dict(full, acc0_amt_debits_p30=None)
    older = dict(full, date_processed="2026-04-06", acc0_amt_debits_p30=1.0)
    for rows in ([full, gap, older], [older, gap, full]):
        users = latest_users(feature_rows(spark, rows))
        got = users.select("user_id", "acc0_amt_debits_p30").collect()
        assert [(r[0], r[1]) for r in got] == [("C1", 6000.0)]
        flags = users.select(*derived_columns()).select("large_recurring_debit").collect()
        assert [r[0] for r in flags] == [True]
