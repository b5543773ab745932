"""Scoring signals, eligibility predicates and trigger boosts.

All three are row-local expressions over one user row (typed features plus
derived features), written as Spark SQL text so they stay inside whole-stage
generated code and cost one call each to plan.  The batch date ``as_of`` is
always an argument, never the wall clock: a ``yyyy-MM-dd`` string, or SQL
text for a per-row date (such as ``date_add(date_processed, 1)``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from pickwise.functions.features import TYPED_FEATURES, derived_sql
from pickwise.functions.sqltext import date_lit, dbl, flag, z

# Raw inputs whose null stays null (the signal then drops out of the mean);
# every other raw input reads null as 0.
NULLABLE_INPUTS = (
    "calculated_income_amount_v4", "amt_total_debits_upi_3m", "amt_fd_accounts_c180",
    "cc_bill_m0", "cc_utilisation", "acc0_amt_debits_p30", "avg_postpaid_bill_3m",
    "total_avg_bal_30", "fps_investment_v1_probability",
)

BILL_FLAGS = ("broadband_flag", "dth_flag", "electricity_flag", "postpaid_flag", "lpg_flag")
PAYMENT_APP_FLAGS = ("phonepe_user_flag", "paytm_user_flag", "mobikwik_user_flag")

ISO_DATE_RE = "^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def iso_date_sql(col: str) -> str:
    """A real calendar date written exactly yyyy-MM-dd, else null."""
    return f"CASE WHEN {col} RLIKE '{ISO_DATE_RE}' THEN try_to_date({col}, 'yyyy-MM-dd') END"


def count_equal_one(cols) -> str:
    return "(" + " + ".join(f"CASE WHEN {c} = 1 THEN 1 ELSE 0 END" for c in cols) + ")"


def days_since_cc_bill(as_of) -> str:
    """Signed days from the last card bill date to as_of; null unless a valid yyyy-MM-dd."""
    return f"datediff({date_lit(as_of)}, {iso_date_sql('cc_bill_latest_date')})"


def _one_or_half(cond: str) -> str:
    return f"CASE WHEN {flag(cond)} THEN 1.0D ELSE 0.5D END"


def _one_or_zero(cond: str) -> str:
    return f"CASE WHEN {cond} THEN 1.0D ELSE 0.0D END"


def derived_signals(as_of) -> dict[str, str]:
    """Signals computed from several columns, by name, as double-valued SQL."""
    d = derived_sql()
    return {
        "surplus_cash": d["surplus_cash"],
        "dti_ratio": d["dti_ratio"],
        "avg_upi_ticket": d["avg_upi_ticket"],
        "bill_urgency": d["bill_urgency"],
        "has_account": "CASE WHEN acc0_acc_number IS NOT NULL THEN 1.0D ELSE 0.0D END",
        "clean_loan_history": _one_or_zero(
            f"{z('cnt_delinquncy_loan_c90')} = 0 AND {z('auto_debit_bounce_m0')} = 0"),
        "clean_card_history": _one_or_zero(
            f"{z('max_dpd_acc1')} = 0 AND {z('cnt_delinquncy_cc_c90')} = 0"),
        "clean_secured_history": _one_or_zero(
            f"{z('bounce_flag')} = 0 AND {z('cnt_delinquncy_loan_c90')} = 0"),
        "salary_regular": _one_or_half("salary_m1_v4 > 0 AND salary_m2_v4 > 0 AND salary_m3_v4 > 0"),
        "rupay_upgrade": _one_or_half("rupay_cc_profile"),
        "income_confidence": _one_or_half("upper(calculated_income_confidence_v4) = 'HIGH'"),
        "days_since_cc_bill": f"CAST({days_since_cc_bill(as_of)} AS DOUBLE)",
        "recharge_count_3m": " + ".join(
            f"CAST({z(f'cnt_paytm_wallet_recharge_m{i}')} AS DOUBLE)" for i in (1, 2, 3)),
        "recharge_avg_3m": "(" + " + ".join(
            z(f"sum_amt_topup_m{i}") for i in (1, 2, 3)) + ") / 3.0D",
        "active_bill_types": f"CAST({count_equal_one(BILL_FLAGS)} AS DOUBLE)",
        "payment_app_count": f"CAST({count_equal_one(PAYMENT_APP_FLAGS)} AS DOUBLE)",
        "credit_applications": (f"CAST({z('cnt_loan_applications_c30')} AS DOUBLE) + "
                                f"CAST({z('cnt_cc_applications_c30')} AS DOUBLE)"),
    }


_NUMERIC_RAW = {n for n, t in TYPED_FEATURES if t in ("d", "i")}


def signal_sql(name: str, as_of) -> str:
    """Double-valued SQL of one named signal input.

    A name that is neither a derived signal nor a numeric feature column is
    an error when the plan is built, not a silently skipped signal.
    """
    derived = derived_signals(as_of)
    if name in derived:
        return derived[name]
    if name in NULLABLE_INPUTS:
        return f"CAST({name} AS DOUBLE)"
    if name in _NUMERIC_RAW:
        return f"CAST({z(name)} AS DOUBLE)"
    raise ValueError(f"unknown signal input: {name}")


def signal_value(name: str, as_of) -> Column:
    return F.expr(signal_sql(name, as_of))


def known_input(name: str) -> bool:
    return name in _NUMERIC_RAW or name in derived_signals("2000-01-01")


# ---------------------------------------------------------------------------
# Eligibility predicates


@dataclass(frozen=True)
class EligibilityThresholds:
    """Thresholds of the eleven eligibility predicates (shipped defaults)."""

    upi_dormant_days: int = 90
    loan_min_income: float = 20000.0
    loan_max_dti: float = 0.50
    loan_max_active_accounts: int = 3
    unsecured_min_income: float = 25000.0
    unsecured_max_dpd: int = 30
    secured_min_income: float = 15000.0
    rent_min_income: float = 15000.0
    referral_min_savviness: int = 5
    fd_min_balance: float = 10000.0
    flights_min_income: float = 50000.0
    flights_min_savviness: int = 6


# An account number counts when it has a character other than white space.
HAS_ACCOUNT_NUMBER = r"acc0_acc_number RLIKE '\\S'"


def eligibility_sql(t: EligibilityThresholds = EligibilityThresholds()) -> dict[str, str]:
    """Product -> eligibility predicate as SQL; never null.

    Numbers read null as 0 and booleans read null as false.  ``not STRESSED``
    is null-safe: a user without a tier is not stressed.
    """
    income = z("calculated_income_amount_v4")
    ok = "NOT (health_tier <=> 'STRESSED')"
    upi = z("upi_user_flag")
    rupay = flag("rupay_cc_profile")
    dti = derived_sql()["dti_ratio"]
    rent = derived_sql()["large_recurring_debit"]
    preds = {
        "UPI_ACTIVATION": f"({upi} = 0 OR {z('upi_recency')} > {t.upi_dormant_days}) "
                          f"AND {flag(HAS_ACCOUNT_NUMBER)}",
        "PERSONAL_LOAN": f"{ok} AND {income} >= {dbl(t.loan_min_income)} "
                         f"AND {z('cnt_delinquncy_loan_c90')} = 0 AND {dti} < {dbl(t.loan_max_dti)} "
                         f"AND {z('cnt_active_loan_accounts_m1')} < {t.loan_max_active_accounts}",
        "UNSECURED_CARD": f"{ok} AND {income} >= {dbl(t.unsecured_min_income)} "
                          f"AND {z('cnt_delinquncy_loan_c90')} = 0 "
                          f"AND {z('cnt_delinquncy_cc_c90')} = 0 "
                          f"AND {z('max_dpd_acc1')} < {t.unsecured_max_dpd} "
                          f"AND ({z('cnt_cc_acc')} < 1 "
                          f"OR ({rupay} AND {z('count_active_cc_cards')} <= 1))",
        "SECURED_CARD": f"{ok} AND {z('fd_flag')} = 1 AND {z('cnt_cc_acc')} = 0 "
                        f"AND {income} >= {dbl(t.secured_min_income)} AND {z('bounce_flag')} = 0",
        "CC_BILL_PAYMENT": f"{ok} AND ({z('credit_card_user_flag')} = 1 OR {z('cnt_cc_acc')} > 0) "
                           f"AND {z('cc_bill_m0')} > 0",
        "RENT_PAYMENT": f"{upi} = 1 AND {income} >= {dbl(t.rent_min_income)} AND {rent}",
        "BILL_PAYMENTS": f"{upi} = 1 AND {count_equal_one(BILL_FLAGS)} >= 1",
        "RECHARGES": f"{z('prepaid_flag')} = 1 AND {upi} = 1",
        "REFERRALS": f"{upi} = 1 AND {z('digital_savviness')} >= {t.referral_min_savviness}",
        "FIXED_DEPOSIT": f"{z('fd_flag')} = 0 AND {z('cnt_fd_accounts')} = 0 "
                         f"AND {z('total_avg_bal_30')} >= {dbl(t.fd_min_balance)}",
        "FLIGHTS": f"{income} >= {dbl(t.flights_min_income)} "
                   f"AND {z('digital_savviness')} >= {t.flights_min_savviness}",
    }
    return {p: flag(c) for p, c in preds.items()}


def eligibility_predicates(t: EligibilityThresholds = EligibilityThresholds()) -> dict[str, Column]:
    return {p: F.expr(s) for p, s in eligibility_sql(t).items()}


# ---------------------------------------------------------------------------
# Trigger boosts


def trigger_boost_sql(as_of) -> dict[str, str]:
    """Product -> event-driven boost as double SQL (0 when nothing applies).

    salary within 3 days of as_of: +15 to FIXED_DEPOSIT, RENT_PAYMENT and
    CC_BILL_PAYMENT; low balance: +12 to PERSONAL_LOAN; urgent bills: +20 to
    BILL_PAYMENTS; card bill due: +20 to CC_BILL_PAYMENT and +15 to
    PERSONAL_LOAN; credit intent: +10 to PERSONAL_LOAN and UNSECURED_CARD.
    """
    salary_near = flag(
        f"abs(datediff({iso_date_sql('salary_date_m1_v3')}, {date_lit(as_of)})) <= 3")
    low_balance = flag("total_avg_bal_30 < 5000")
    bills_urgent = flag(f"{derived_sql()['bill_urgency']} >= 30")
    card_bill_due = flag(f"cc_bill_m0 > 0 AND {days_since_cc_bill(as_of)} >= 23")
    credit_intent = (f"({flag('cnt_loan_applications_c30 > 0')} "
                     f"OR {flag('cnt_cc_applications_c30 > 0')})")

    def amount(cond: str, value: float) -> str:
        return f"CASE WHEN {cond} THEN {dbl(value)} ELSE 0.0D END"

    return {
        "FIXED_DEPOSIT": amount(salary_near, 15),
        "RENT_PAYMENT": amount(salary_near, 15),
        "CC_BILL_PAYMENT": f"{amount(salary_near, 15)} + {amount(card_bill_due, 20)}",
        "PERSONAL_LOAN": (f"{amount(low_balance, 12)} + {amount(card_bill_due, 15)} "
                          f"+ {amount(credit_intent, 10)}"),
        "BILL_PAYMENTS": amount(bills_urgent, 20),
        "UNSECURED_CARD": amount(credit_intent, 10),
    }


def cross_sell_lift_sql(as_of) -> dict[str, str]:
    """Propensity lift before the 100 cap: +15 to PERSONAL_LOAN when a card bill is due."""
    due = flag(f"cc_bill_m0 > 0 AND {days_since_cc_bill(as_of)} >= 23")
    return {"PERSONAL_LOAN": f"CASE WHEN {due} THEN 15.0D ELSE 0.0D END"}
