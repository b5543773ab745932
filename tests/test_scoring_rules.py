"""Boosts, lifts, fatigue and arbitration against values worked out by hand.

All users and candidates are made up for these tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pickwise.functions.features import clean_typed, with_health
from pickwise.functions.signals import eligibility_predicates, trigger_boost_sql
from pickwise.operators.fatigue import penalty_sql
from pickwise.operators.ranking import rank_candidates
from pickwise.operators.scoring import ScoringParams, score_candidates
from tests.conftest import feature_rows

AS_OF = "2026-04-08"

BOOSTS = [
    ({}, {}),
    ({"salary_date_m1_v3": "2026-04-05"}, {"FIXED_DEPOSIT": 15, "RENT_PAYMENT": 15, "CC_BILL_PAYMENT": 15}),
    ({"salary_date_m1_v3": "2026-04-11"}, {"FIXED_DEPOSIT": 15, "RENT_PAYMENT": 15, "CC_BILL_PAYMENT": 15}),
    ({"salary_date_m1_v3": "2026-04-04"}, {}),
    ({"total_avg_bal_30": 4999.99}, {"PERSONAL_LOAN": 12}),
    ({"total_avg_bal_30": None}, {}),
    ({"max_dpd_dth": 30}, {"BILL_PAYMENTS": 20}),
    ({"max_dpd_dth": 29}, {}),
    ({"cnt_postpaid_bill_overdue_c180": 1}, {"BILL_PAYMENTS": 20}),
    ({"cc_bill_m0": 1.0, "cc_bill_latest_date": "2026-03-16"}, {"CC_BILL_PAYMENT": 20, "PERSONAL_LOAN": 15}),
    ({"cc_bill_m0": 1.0, "cc_bill_latest_date": "2026-03-17"}, {}),
    ({"cc_bill_m0": 0.0, "cc_bill_latest_date": "2026-03-01"}, {}),
    ({"cnt_cc_applications_c30": 1}, {"PERSONAL_LOAN": 10, "UNSECURED_CARD": 10}),
    ({"cnt_loan_applications_c30": 2, "total_avg_bal_30": 0.0, "cc_bill_m0": 9.0, "cc_bill_latest_date": "2026-03-01",
      "salary_date_m1_v3": "2026-04-08"},
     {"PERSONAL_LOAN": 37, "UNSECURED_CARD": 10, "CC_BILL_PAYMENT": 35, "FIXED_DEPOSIT": 15, "RENT_PAYMENT": 15}),
]


def test_trigger_boosts(spark):
    users = [{"customer_id": str(i), "total_avg_bal_30": 5000.0} | u for i, (u, _) in enumerate(BOOSTS)]
    sql = trigger_boost_sql(AS_OF)
    rows = clean_typed(feature_rows(spark, users)).select("user_id", *[F.expr(e).alias(p) for p, e in sql.items()])
    for row in rows.collect():
        got = {p: row[p] for p in sql if row[p]}
        assert got == BOOSTS[int(row["user_id"])][1], BOOSTS[int(row["user_id"])][0]


def test_card_bill_lifts_the_loan_up_to_100(spark, rules):
    # Full marks on every loan signal give 100; without income above the floor 75 of 100 remain.
    best = {"fis_affordability_v1": 1000.0, "calculated_income_amount_v4": 150000.0, "cnt_loan_applications_c30": 5,
            "acc0_vintage": 730}
    due = {"cc_bill_m0": 1.0, "cc_bill_latest_date": "2026-03-01"}
    users = [best | due | {"customer_id": "full"}, best | due | {"customer_id": "lifted", "calculated_income_amount_v4": 20000.0},
             best | {"customer_id": "plain", "calculated_income_amount_v4": 20000.0}]
    scored = score_candidates(with_health(clean_typed(feature_rows(spark, users))), rules, ScoringParams(as_of=AS_OF))
    rows = scored.select("user_id", F.inline("cands")).where("product = 'PERSONAL_LOAN'").collect()
    assert {r["user_id"]: (round(r["propensity_raw"], 9), round(r["propensity"], 9)) for r in rows} == {
        "full": (100.0, 100.0), "lifted": (75.0, 90.0), "plain": (75.0, 75.0)}


@pytest.mark.parametrize("product, user, change", [
    ("CC_BILL_PAYMENT", {"fis_affordability_v1": 900.0, "cnt_cc_acc": 1, "cc_bill_m0": 10.0}, {"cc_bill_m0": 0.0}),
    ("CC_BILL_PAYMENT", {"fis_affordability_v1": 900.0, "credit_card_user_flag": 1, "cc_bill_m0": 10.0}, {"fis_affordability_v1": 100.0}),
    ("SECURED_CARD", {"fis_affordability_v1": 900.0, "fd_flag": 1, "calculated_income_amount_v4": 15000.0}, {"bounce_flag": 1}),
    ("SECURED_CARD", {"fis_affordability_v1": 900.0, "fd_flag": 1, "calculated_income_amount_v4": 15000.0}, {"cnt_cc_acc": 1}),
    ("RECHARGES", {"prepaid_flag": 1, "upi_user_flag": 1}, {"upi_user_flag": 0}),
    ("RECHARGES", {"prepaid_flag": 1, "upi_user_flag": 1}, {"prepaid_flag": None}),
])
def test_eligibility_turns_on_one_condition(spark, product, user, change):
    users = with_health(clean_typed(feature_rows(spark, [{"customer_id": "a"} | user, {"customer_id": "b"} | user | change])))
    rows = users.select("user_id", eligibility_predicates()[product].alias("ok")).collect()
    assert {r["user_id"]: r["ok"] for r in rows} == {"a": True, "b": False}


def test_fatigue_penalty_curve(spark):
    now = dt.datetime(2026, 4, 8, tzinfo=dt.timezone.utc)
    day, old = now - dt.timedelta(hours=24), now - dt.timedelta(days=9)
    cases = [((0, old, False), 0.0), ((1, old, False), 10.0), ((2, old, False), 25.0), ((3, old, False), 36.25),
             ((5, old, False), 58.75), ((6, old, False), 70.0), ((60, None, False), 70.0), ((1, day, False), 10.0),
             ((1, day + dt.timedelta(microseconds=1), False), 30.0), ((0, now + dt.timedelta(days=1), False), 20.0),
             ((3, now, True), 999.0), (None, 0.0)]
    rows = spark.createDataFrame([(i, s) for i, (s, _) in enumerate(cases)], "i int, s struct<shown_count:int,shown_at:timestamp,converted:boolean>")
    got = rows.selectExpr("i", penalty_sql("s", 6, "timestamp'2026-04-08T00:00:00Z'") + " AS penalty").collect()
    assert {r["i"]: r["penalty"] for r in got} == {i: want for i, (_, want) in enumerate(cases)}


@pytest.mark.parametrize("candidates, order", [
    # The pinned product comes first although another scores higher.
    ([("FLIGHTS", 90.0), ("UPI_ACTIVATION", 10.0)], ["UPI_ACTIVATION", "FLIGHTS"]),
    # A converted product is dropped, the pinned one too.
    ([("FLIGHTS", 90.0), ("UPI_ACTIVATION", 10.0, 999.0)], ["FLIGHTS"]),
    # A deposit within five points of flights moves before them, past the product between.
    ([("FLIGHTS", 50.0), ("RENT_PAYMENT", 48.0), ("FIXED_DEPOSIT", 45.0)], ["FIXED_DEPOSIT", "FLIGHTS", "RENT_PAYMENT"]),
    ([("FLIGHTS", 50.0), ("RENT_PAYMENT", 48.0), ("FIXED_DEPOSIT", 44.5)], ["FLIGHTS", "RENT_PAYMENT", "FIXED_DEPOSIT"]),
    # One credit product stays, the best; equal scores go by the product's name.
    ([("SECURED_CARD", 50.0), ("PERSONAL_LOAN", 60.0), ("REFERRALS", 40.0), ("RECHARGES", 40.0)], ["PERSONAL_LOAN", "RECHARGES", "REFERRALS"]),
    ([(p, 10.0) for p in ("FLIGHTS", "RECHARGES", "REFERRALS", "RENT_PAYMENT", "BILL_PAYMENTS", "OTHER")], ["BILL_PAYMENTS", "FLIGHTS", "OTHER", "RECHARGES", "REFERRALS"]),
])
def test_arbitration(spark, candidates, order):
    rows = [(c[0], 0.5, c[0] in ("SECURED_CARD", "PERSONAL_LOAN"), c[2] if len(c) > 2 else 0.0, c[1]) for c in candidates]
    df = spark.createDataFrame([(rows,)], "cands array<struct<product:string,priority:double,is_credit:boolean,penalty:double,pre_surface_score:double>>")
    assert [c["product"] for c in rank_candidates(df).first()["ranked"]] == order
