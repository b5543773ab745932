"""User features: the positional schema, snapshot selection, derived features
and the financial health score.

A user row holds the 69 positional feature fields (``customer_id`` plus 68
typed features).  Everything in this module is a column expression or a
narrow DataFrame transformation, except ``latest_snapshot`` which needs one
exchange by customer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# The 69 positional fields of the feature feed, in file order, with their
# types: s = string, d = double, i = 32-bit int, b = boolean.
FEATURE_FIELDS = (
    ("customer_id", "s"), ("fis_affordability_v1", "d"), ("total_income_m0", "d"),
    ("total_emi_loan_all_acc_m0", "d"), ("bounce_flag", "i"), ("auto_debit_bounce_m0", "i"),
    ("cnt_delinquncy_loan_c90", "i"), ("cnt_delinquncy_cc_c90", "i"),
    ("calculated_income_amount_v4", "d"), ("calculated_income_confidence_v4", "s"),
    ("salary_m1_v4", "d"), ("salary_m2_v4", "d"), ("salary_m3_v4", "d"),
    ("salary_date_m1_v3", "s"), ("cnt_active_loan_accounts_m1", "i"),
    ("cnt_loan_applications_c30", "i"), ("loan_acc1", "s"), ("max_dpd_acc1", "i"),
    ("cnt_cc_acc", "i"), ("count_active_cc_cards", "i"), ("rupay_cc_profile", "b"),
    ("cnt_cc_applications_c30", "i"), ("cc_bill_m0", "d"), ("cc_bill_latest_date", "s"),
    ("credit_card_user_flag", "i"), ("cc_utilisation", "d"), ("fd_flag", "i"),
    ("cnt_fd_accounts", "i"), ("amt_fd_accounts_c180", "d"), ("total_avg_bal_30", "d"),
    ("acc0_acc_number", "s"), ("acc0_amt_debits_p30", "d"), ("acc0_amt_debits_c30", "d"),
    ("acc0_amt_debits_c60", "d"), ("acc0_vintage", "i"), ("upi_user_flag", "i"),
    ("upi_recency", "i"), ("cnt_total_txn_upi_3m", "i"), ("amt_total_txn_upi_3m", "d"),
    ("amt_total_debits_upi_3m", "d"), ("broadband_flag", "i"), ("dth_flag", "i"),
    ("electricity_flag", "i"), ("postpaid_flag", "i"), ("lpg_flag", "i"), ("prepaid_flag", "i"),
    ("max_dpd_broadband", "i"), ("max_dpd_dth", "i"), ("max_dpd_electric", "i"),
    ("cnt_postpaid_bill_overdue_c180", "i"), ("broadband_recency", "i"), ("dth_recency", "i"),
    ("electricity_recency", "i"), ("lpg_recency", "i"), ("avg_postpaid_bill_3m", "d"),
    ("cnt_paytm_wallet_recharge_m1", "i"), ("cnt_paytm_wallet_recharge_m2", "i"),
    ("cnt_paytm_wallet_recharge_m3", "i"), ("sum_amt_topup_m1", "d"), ("sum_amt_topup_m2", "d"),
    ("sum_amt_topup_m3", "d"), ("digital_savviness", "i"), ("phonepe_user_flag", "i"),
    ("paytm_user_flag", "i"), ("mobikwik_user_flag", "i"), ("vintage_apps_genre_finance", "i"),
    ("recency_apps_genre_finance", "i"), ("net_banking_flag", "i"),
    ("fps_investment_v1_probability", "d"),
)

SPARK_TYPES = {"s": "string", "d": "double", "i": "int", "b": "boolean"}

FEATURE_NAMES = tuple(n for n, _ in FEATURE_FIELDS)
TYPED_FEATURES = FEATURE_FIELDS[1:]
DOUBLE_FEATURES = tuple(n for n, t in FEATURE_FIELDS if t == "d")

# The affordability score arrives on a 0..1000 scale and is used on 0..1.
AFFORDABILITY_SCALE = 1000.0


def z(c: Column | str) -> Column:
    """The value, with null read as 0."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col, F.lit(0))


def clean_typed(df: DataFrame, keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Feature rows as scoring reads them: affordability on 0..1, non-finite doubles null.

    ``customer_id`` becomes ``user_id``.  Columns named in ``keep`` (such as
    ``date_processed``) are carried along.
    """
    cols = ["customer_id AS user_id"]
    for name, kind in TYPED_FEATURES:
        if kind == "d":
            c = f"CASE WHEN isnan({name}) OR abs({name}) = double('inf') THEN NULL ELSE {name} END"
            if name == "fis_affordability_v1":
                c = f"({c}) / {AFFORDABILITY_SCALE!r}D"
            cols.append(f"{c} AS {name}")
        else:
            cols.append(name)
    return df.selectExpr(*cols, *keep)


def latest_snapshot(features: DataFrame, per_day: bool = False) -> DataFrame:
    """One feature row per customer: the greatest date_processed, then loaded_at.

    With ``per_day`` the result has one row per (customer, date_processed)
    instead.  Exact repeats are interchangeable.  Two different rows loaded
    at the same moment are told apart by their feature values, compared in
    table order, the greater first and a null after any value, so the choice
    is deterministic and can be stated in plain SQL.

    Plan: ``row_number() == 1`` over a window becomes a partial window-group
    limit before the exchange and a final one after it, so each map task
    forwards at most one row per customer (or customer-day) however many
    snapshots a hot customer has.  The extra sort keys are only compared
    between rows of one customer that tie on both times.
    """
    keys = ["customer_id", "date_processed"] if per_day else ["customer_id"]
    order = [F.col("loaded_at").desc()] + [F.col(n).desc_nulls_last() for n in FEATURE_NAMES[1:]]
    if not per_day:
        order.insert(0, F.col("date_processed").desc())
    w = Window.partitionBy(*keys).orderBy(*order)
    cols = list(FEATURE_NAMES) + ["date_processed", "loaded_at"]
    return (features.select(*cols)
            .withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1)
            .drop("_rn"))


def latest_users(features: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Latest snapshot per customer, cleaned for scoring (``user_id`` key)."""
    return clean_typed(latest_snapshot(features), keep)


# ---------------------------------------------------------------------------
# Derived features


def derived_sql() -> dict[str, str]:
    """The derived features as SQL text over a user row; none is ever null."""
    return {
        "surplus_cash": f"{zs('total_income_m0')} - {zs('total_emi_loan_all_acc_m0')}",
        "dti_ratio": (f"{zs('total_emi_loan_all_acc_m0')} / "
                      f"greatest({zs('total_income_m0')}, 1.0D)"),
        "avg_upi_ticket": (f"{zs('amt_total_txn_upi_3m')} / "
                           f"CAST(greatest({zs('cnt_total_txn_upi_3m')}, 1) AS DOUBLE)"),
        "bill_urgency": ("CAST(greatest(coalesce(max_dpd_broadband, 0), coalesce(max_dpd_dth, 0), "
                         "coalesce(max_dpd_electric, 0), "
                         "CASE WHEN cnt_postpaid_bill_overdue_c180 > 0 THEN 30 ELSE 0 END) "
                         "AS DOUBLE)"),
        # Rent proxy: steady large debits from a seasoned account; any null is false.
        "large_recurring_debit": ("coalesce(acc0_amt_debits_p30 >= 5000 AND "
                                  "acc0_amt_debits_c30 >= 5000 AND acc0_amt_debits_c60 >= 10000 "
                                  "AND acc0_vintage >= 60, false)"),
    }


def zs(col: str) -> str:
    return f"coalesce({col}, 0)"


def derived_columns() -> list[Column]:
    return [F.expr(sql).alias(name) for name, sql in derived_sql().items()]


def dti_ratio() -> Column:
    return F.expr(derived_sql()["dti_ratio"])


# ---------------------------------------------------------------------------
# Health score and tier

HEALTHY_AT = 70.0
NEUTRAL_AT = 40.0


def health_score_sql() -> str:
    """clamp(base - loan - cc - bounce - debt, 0, 100), in that operation order.

    base = affordability (0..1) x 100; loan and card delinquencies cost up
    to 15 and 10; a bounce flag 10 and an auto-debit bounce 5; debt
    beyond 30% of income up to 30.
    """
    base = "coalesce(fis_affordability_v1, 0) * 100.0D"
    loan = "CAST(least(coalesce(cnt_delinquncy_loan_c90, 0), 3) AS DOUBLE) / 3.0D * 15.0D"
    cc = "CAST(least(coalesce(cnt_delinquncy_cc_c90, 0), 3) AS DOUBLE) / 3.0D * 10.0D"
    bounce = ("(CASE WHEN bounce_flag = 1 THEN 10.0D ELSE 0.0D END + "
              "CASE WHEN auto_debit_bounce_m0 > 0 THEN 5.0D ELSE 0.0D END)")
    debt = f"greatest(0.0D, least(30.0D, ({derived_sql()['dti_ratio']} - 0.30D) * 50.0D))"
    return f"greatest(0.0D, least(100.0D, {base} - {loan} - {cc} - {bounce} - {debt}))"


def health_score() -> Column:
    return F.expr(health_score_sql())


def health_tier(score: Column) -> Column:
    return (F.when(score >= HEALTHY_AT, F.lit("HEALTHY"))
            .when(score >= NEUTRAL_AT, F.lit("NEUTRAL"))
            .otherwise(F.lit("STRESSED")))


def with_health(users: DataFrame) -> DataFrame:
    """Add health_score and health_tier."""
    return (users.withColumn("health_score", health_score())
            .withColumn("health_tier", health_tier(F.col("health_score"))))
