"""Hand-worked scores of three profiles, computed by hand from the scoring rules.

Unnamed numbers are 0, the boolean false, both dates null; every user has an
account number.  The batch date is 2026-04-08 and no fatigue applies.
"""

import pytest

from pickwise.functions.features import clean_typed, with_health
from pickwise.operators.ranking import rank_candidates, ranked_rows
from pickwise.operators.scoring import ScoringParams, score_candidates
from tests.conftest import feature_rows


def profile(uid, afford, income, emi, bounce, autob, delinq, conf, salary, loan_apps, cc_apps,
            bal, debits, vintage, upi, txns, upi_debits, broadband, elec, dpd_bb, sav, nb,
            phonepe, paytm, app_vintage, app_recency, fps):
    return {
        "customer_id": uid, "fis_affordability_v1": afford, "total_income_m0": income,
        "calculated_income_amount_v4": income, "total_emi_loan_all_acc_m0": emi,
        "bounce_flag": bounce, "auto_debit_bounce_m0": autob, "cnt_delinquncy_loan_c90": delinq,
        "calculated_income_confidence_v4": conf, "salary_m1_v4": salary, "salary_m2_v4": salary,
        "salary_m3_v4": salary, "cnt_loan_applications_c30": loan_apps,
        "cnt_cc_applications_c30": cc_apps, "total_avg_bal_30": bal,
        "acc0_amt_debits_p30": debits, "acc0_amt_debits_c30": debits,
        "acc0_amt_debits_c60": 2 * debits, "acc0_vintage": vintage, "upi_user_flag": upi,
        "cnt_total_txn_upi_3m": txns, "amt_total_debits_upi_3m": upi_debits,
        "broadband_flag": broadband, "electricity_flag": elec, "max_dpd_broadband": dpd_bb,
        "digital_savviness": sav, "net_banking_flag": nb, "phonepe_user_flag": phonepe,
        "paytm_user_flag": paytm, "vintage_apps_genre_finance": app_vintage,
        "recency_apps_genre_finance": app_recency, "fps_investment_v1_probability": fps,
        "acc0_acc_number": "XXXXXXXX1234",
    }


USERS = [
    profile("u001", 750.0, 120000.0, 15000.0, 0, 0, 0, "HIGH", 120000.0, 2, 1, 80000.0, 20000.0,
            730, 1, 80, 250000.0, 1, 0, 0, 8, 1, 1, 1, 300, 10, 0.30),
    profile("u002", 700.0, 85000.0, 0.0, 0, 0, 0, "HIGH", 85000.0, 0, 0, 60000.0, 18000.0,
            540, 0, 0, 0.0, 1, 0, 0, 7, 1, 1, 0, 200, 15, 0.20),
    profile("u003", 320.0, 25000.0, 20000.0, 1, 2, 2, "LOW", 0.0, 0, 0, 15000.0, 8000.0,
            200, 1, 15, 15000.0, 1, 1, 5, 3, 0, 0, 1, 60, 45, 0.05),
]

# (user, rank, product, propensity_score, pre_surface_score)
EXPECTED = [
    ("u001", 1, "PERSONAL_LOAN", 76.730769, 63.115385),
    ("u001", 2, "RENT_PAYMENT", 71.333333, 51.916667),
    ("u001", 3, "REFERRALS", 70.662100, 47.831050),
    ("u001", 4, "FIXED_DEPOSIT", 63.0, 41.5),
    ("u001", 5, "BILL_PAYMENTS", 20.0, 25.0),
    ("u002", 1, "UPI_ACTIVATION", 90.166667, 70.083333),
    ("u002", 2, "PERSONAL_LOAN", 59.897260, 53.698630),
    ("u002", 3, "FIXED_DEPOSIT", 56.821429, 38.410714),
    ("u002", 4, "FLIGHTS", 13.766667, 14.383333),
    ("u003", 1, "BILL_PAYMENTS", 40.833333, 35.416667),
    ("u003", 2, "RENT_PAYMENT", 29.196078, 30.848039),
    ("u003", 3, "FIXED_DEPOSIT", 32.107143, 26.053571),
]


@pytest.fixture(scope="module")
def ranked(spark, rules):
    users = with_health(clean_typed(feature_rows(spark, USERS)))
    scored = score_candidates(users, rules, ScoringParams(as_of="2026-04-08"))
    return rank_candidates(scored)


def test_health_scores(spark):
    users = with_health(clean_typed(feature_rows(spark, USERS)))
    got = {r["user_id"]: (r["health_score"], r["health_tier"])
           for r in users.select("user_id", "health_score", "health_tier").collect()}
    assert got["u001"][0] == pytest.approx(75.0)
    assert got["u001"][1] == "HEALTHY"
    assert got["u002"] == (70.0, "HEALTHY")
    assert got["u003"] == (0.0, "STRESSED")


def test_top5_matches_hand_worked_scores(ranked):
    rows = ranked_rows(ranked, fields=("product", "propensity_score", "pre_surface_score"))
    got = sorted(tuple(r) for r in rows.collect())
    assert [g[:3] for g in got] == [e[:3] for e in EXPECTED]
    for g, e in zip(got, EXPECTED):
        assert g[3] == pytest.approx(e[3], abs=1e-5)
        assert g[4] == pytest.approx(e[4], abs=1e-5)


def test_reason_tokens_in_scorecard_order(ranked):
    rows = {(r["user_id"], r["product"]): r["reason_tokens"] for r in
            ranked_rows(ranked).collect()}
    # u002's activation: account 40/40, savviness 7/10 (0.7 >= 0.6), net banking 20/20,
    # app recency 1 - 15/180 = 0.9167.
    assert rows[("u002", "UPI_ACTIVATION")] == [
        "account_linkability", "digital_savviness", "net_banking_enabled", "finance_app_recency"]


def test_laws(ranked):
    rows = ranked.select("user_id", "health_tier", "ranked").collect()
    for r in rows:
        products = [c["product"] for c in r["ranked"]]
        assert len(products) <= 5
        credit = [p for p in products
                  if p in ("PERSONAL_LOAN", "UNSECURED_CARD", "SECURED_CARD", "CC_BILL_PAYMENT")]
        assert len(credit) <= 1
        if r["health_tier"] == "STRESSED":
            assert not credit
        if "UPI_ACTIVATION" in products:
            assert products[0] == "UPI_ACTIVATION"
