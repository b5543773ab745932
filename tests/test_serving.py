"""Serving on small made-up requests, stored records and fatigue rows."""

import datetime as dt

import pytest

from pickwise.operators import serving as sv

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 4, 8, 12, 0, tzinfo=UTC)

STORE_SCHEMA = ("user_id string, health_tier string, computed_at string, "
                "candidates array<struct<product:string,propensity_score:double,"
                "pre_surface_score:double,health_tier:string,reason_tokens:array<string>>>, "
                "fatigue array<struct<product:string,shown_count:int,shown_at:string,"
                "converted:boolean>>, line_no bigint")
FATIGUE_SCHEMA = ("user_id string, product string, shown_count int, shown_at timestamp, "
                  "converted boolean")
REQUEST_SCHEMA = "request_id bigint, user_id string, surface string, ts timestamp"


def cand(product, pre):
    return (product, pre, pre, "HEALTHY", ["r"])


@pytest.fixture(scope="module")
def store(spark):
    rows = [
        # The loan scores higher, but the activation product is pinned.
        ("u_pin", "HEALTHY", "2026-04-08T02:00:00.000Z",
         [cand("PERSONAL_LOAN", 60.0), cand("UPI_ACTIVATION", 40.0)], [], 1),
        # Equal pre-surface scores: the surface affinity decides.
        ("u_aff", "HEALTHY", "2026-04-08T02:00:00.000Z",
         [cand("PERSONAL_LOAN", 70.0), cand("REFERRALS", 70.0)], [], 2),
        # Equal final scores: the earlier stored candidate wins.
        ("u_tie", "HEALTHY", "2026-04-08T02:00:00.000Z",
         [cand("RECHARGES", 50.0), cand("REFERRALS", 50.0 * 0.8 / 0.8)], [], 3),
        ("u_empty", "NEUTRAL", "2026-04-08T02:00:00.000Z", [], [], 4),
        ("u_fat", "HEALTHY", "2026-04-08T02:00:00.000Z",
         [cand("PERSONAL_LOAN", 63.115385), cand("RENT_PAYMENT", 51.916667)], [], 5),
    ]
    return spark.createDataFrame(rows, STORE_SCHEMA)


@pytest.fixture(scope="module")
def fatigue(spark):
    rows = [
        # Converted: the pinned product loses its pin.
        ("u_conv", "UPI_ACTIVATION", 1, T0 - dt.timedelta(days=3), True),
    ]
    return spark.createDataFrame(rows, FATIGUE_SCHEMA)


def serve_rows(spark, rules, store, fatigue, requests, strict=False):
    reqs = spark.createDataFrame(requests, REQUEST_SCHEMA)
    out = sv.serve(reqs, store, fatigue, rules, strict=strict)
    return {r["request_id"]: r for r in out.collect()}


def test_errors_in_order(spark, rules, store, fatigue):
    got = serve_rows(spark, rules, store, fatigue, [
        (1, None, "HOME_BANNER", T0),        # missing user
        (2, "u_pin", None, T0),              # missing surface
        (3, "u_pin", " HOME_BANNER", T0),    # white space is not trimmed
        (4, "nobody", "HOME_BANNER", T0),    # unknown user
        (5, "u_empty", "home_banner", T0),   # no candidates; case does not matter
        (6, "", "HOME_BANNER", T0),          # the empty id names no user
        (7, "u_pin", "SPLASH", None),        # unknown surface beats the user check
    ])
    assert [got[i]["error"] for i in range(1, 8)] == [
        "BAD_REQUEST", "BAD_REQUEST", "INVALID_SURFACE", "NO_RECOMMENDATION",
        "NO_RECOMMENDATION", "NO_RECOMMENDATION", "INVALID_SURFACE"]
    assert got[1]["product"] is None and got[1]["computed_at"] is None


def test_pin_affinity_and_ties(spark, rules, store, fatigue):
    got = serve_rows(spark, rules, store, fatigue, [
        (1, "u_pin", "CASHBACK_REDEEMED", T0),
        (2, "u_aff", "HOME_BANNER", T0),
        (3, "u_aff", "POST_UPI", T0),
        (4, "u_tie", "POST_UPI", T0),
    ])
    assert got[1]["product"] == "UPI_ACTIVATION"
    assert got[1]["final_score"] == pytest.approx(40.0 * 0.5)
    assert got[1]["creative_variant"] == "upi_v1"
    # Loan 70 x 0.8 = 56 beats referrals 70 x 0.6 on the banner; referrals win post-UPI.
    assert got[2]["product"] == "PERSONAL_LOAN"
    assert got[3]["product"] == "REFERRALS"
    # Recharges and referrals both have post-UPI affinity 0.8: the first stored wins.
    assert got[4]["product"] == "RECHARGES"


def test_converted_pinned_product_loses_pin(spark, rules):
    store = spark.createDataFrame([
        ("u_conv", "HEALTHY", "2026-04-08T02:00:00.000Z",
         [cand("UPI_ACTIVATION", 40.0), cand("REFERRALS", 30.0)], [], 1)], STORE_SCHEMA)
    fatigue = spark.createDataFrame(
        [("u_conv", "UPI_ACTIVATION", 1, T0 - dt.timedelta(days=3), True)], FATIGUE_SCHEMA)
    reqs = [(1, "u_conv", "HOME_BANNER", T0)]
    plain = serve_rows(spark, rules, store, fatigue, reqs)
    assert plain[1]["product"] == "REFERRALS"
    only_converted = spark.createDataFrame([
        ("u_conv", "HEALTHY", "2026-04-08T02:00:00.000Z", [cand("UPI_ACTIVATION", 40.0)], [], 1)],
        STORE_SCHEMA)
    assert serve_rows(spark, rules, only_converted, fatigue, reqs)[1]["product"] == "UPI_ACTIVATION"
    strict = serve_rows(spark, rules, only_converted, fatigue, reqs, strict=True)
    assert strict[1]["error"] == "NO_RECOMMENDATION"
