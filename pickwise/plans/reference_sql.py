"""Reference SQL (DuckDB dialect) for queries whose result plain SQL can state.

Each constant computes one query's result over the input tables registered
as views under their own names.  They are independent restatements of the
rules, used to test the Spark plans; times are read in UTC whatever the
session's zone.
"""

from pickwise.functions.features import FEATURE_NAMES
from pickwise.rules import PRODUCTS, SURFACES

_PRODUCTS = ", ".join(f"'{p}'" for p in PRODUCTS)
_SURFACES = ", ".join(f"'{s}'" for s in SURFACES)

# One row per request id, with its status and normalised surface.
REQUEST_VALIDATION_SQL = f"""
WITH r AS (SELECT DISTINCT ON (request_id) * FROM surface_requests ORDER BY request_id)
SELECT request_id, user_id, surface,
       CASE WHEN surface IS NULL OR user_id IS NULL THEN 'BAD_REQUEST'
            WHEN upper(surface) IN ({_SURFACES}) THEN 'VALID'
            ELSE 'INVALID_SURFACE' END AS status,
       CASE WHEN surface IS NOT NULL AND user_id IS NOT NULL AND upper(surface) IN ({_SURFACES})
            THEN upper(surface) END AS surface_norm
FROM r
"""

# Requests per UTC day of ts and surface as sent, with late ones and the largest delay.
LATE_REQUEST_REPORT_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) * FROM surface_requests ORDER BY request_id)
SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, surface,
       count(*) AS requests,
       count(*) FILTER (WHERE (epoch_us(received_at) - epoch_us(ts)) / 1e6 > 3600) AS late,
       max((epoch_us(received_at) - epoch_us(ts)) / 1e6) AS max_delay_seconds
FROM r GROUP BY ALL
"""

# The ten heaviest named requesters of each UTC day, ties by user id.
TOP_REQUESTING_USERS_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) * FROM surface_requests ORDER BY request_id),
c AS (SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, user_id, count(*) AS requests
      FROM r WHERE user_id IS NOT NULL AND user_id <> '' GROUP BY ALL),
k AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY requests DESC, user_id) AS rank
      FROM c)
SELECT day, CAST(rank AS INTEGER) AS rank, user_id, requests FROM k WHERE rank <= 10
"""

# Impressions per UTC day and how many name a logged request.
IMPRESSIONS_WITHOUT_REQUEST_SQL = """
WITH i AS (SELECT DISTINCT ON (impression_id) * FROM impressions ORDER BY impression_id),
ids AS (SELECT DISTINCT request_id FROM surface_requests)
SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS impressions,
       count(ids.request_id) AS with_request,
       count(*) - count(ids.request_id) AS orphans
FROM i LEFT JOIN ids ON i.request_id = ids.request_id
GROUP BY ALL
"""

# One clean fatigue row per user and known product.
FATIGUE_STATE_COMPACTION_SQL = f"""
SELECT user_id, product, CAST(max(coalesce(shown_count, 0)) AS INTEGER) AS shown_count,
       max(shown_at) AS shown_at, coalesce(bool_or(converted), false) AS converted
FROM fatigue_state WHERE product IN ({_PRODUCTS})
GROUP BY user_id, product
"""

# Conversion rate per product among shown pairs of the compacted state.
CONVERSION_RATE_BY_PRODUCT_SQL = f"""
WITH c AS ({FATIGUE_STATE_COMPACTION_SQL})
SELECT product, count(*) AS shown, count(*) FILTER (WHERE converted) AS converted,
       count(*) FILTER (WHERE converted) / count(*) AS conversion_rate
FROM c WHERE shown_count >= 1 GROUP BY product
"""

# Pairs at or above the product's impression cap, per product.
FATIGUE_SATURATION_SQL = f"""
WITH c AS ({FATIGUE_STATE_COMPACTION_SQL})
SELECT c.product, count(*) AS pairs, count(*) FILTER (WHERE c.shown_count >= p.max_impressions)
       AS at_cap,
       count(*) FILTER (WHERE c.shown_count >= p.max_impressions) / count(*) AS share_at_cap
FROM c LEFT JOIN product_policies p ON c.product = p.product GROUP BY c.product
"""

# The serving store: last line per non-null user id, null lists as empty.
SERVING_STORE_LOAD_SQL = """
SELECT user_id, health_tier, computed_at, coalesce(candidates, []) AS candidates,
       coalesce(fatigue, []) AS fatigue, line_no
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY line_no DESC) AS rn
      FROM reco_records WHERE user_id IS NOT NULL)
WHERE rn = 1
"""

# Deduplicated impressions, each valid or quarantined with its reason.
CLEAN_IMPRESSIONS_SQL = f"""
WITH i AS (SELECT DISTINCT ON (impression_id) * FROM impressions ORDER BY impression_id),
s AS (SELECT DISTINCT user_id FROM reco_records WHERE user_id IS NOT NULL),
j AS (SELECT i.*, s.user_id AS known FROM i LEFT JOIN s ON i.user_id = s.user_id),
r AS (SELECT *, CASE WHEN product IS NULL OR product NOT IN ({_PRODUCTS}) THEN 'UNKNOWN_PRODUCT'
                     WHEN known IS NULL THEN 'UNKNOWN_USER' END AS reason FROM j)
SELECT impression_id, request_id, user_id, product, surface, ts, reason IS NULL AS valid, reason
FROM r
"""

# Daily impression volume and distinct users per surface and product (valid only).
IMPRESSIONS_DAILY_SQL = f"""
WITH c AS ({CLEAN_IMPRESSIONS_SQL})
SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, surface, product,
       count(*) AS impressions, count(DISTINCT user_id) AS users
FROM c WHERE valid GROUP BY ALL
"""

_DOUBLES = ("fis_affordability_v1", "total_income_m0", "total_emi_loan_all_acc_m0",
            "calculated_income_amount_v4", "total_avg_bal_30", "acc0_amt_debits_p30",
            "acc0_amt_debits_c30", "acc0_amt_debits_c60", "amt_total_txn_upi_3m", "salary_m1_v4",
            "salary_m2_v4", "salary_m3_v4", "cc_bill_m0")


def _finite(c: str) -> str:
    scaled = " / 1000.0" if c == "fis_affordability_v1" else ""
    return f"CASE WHEN isnan({c}) OR isinf({c}) THEN NULL ELSE {c}{scaled} END AS {c}"


# Different rows loaded at the same moment: feature values in table order,
# the greater first, nulls after values.
_TIE_ORDER = ", ".join(f"{n} DESC NULLS LAST" for n in FEATURE_NAMES[1:])

# The latest snapshot per customer, with the doubles the queries below read made finite.
LATEST_USERS_SQL = f"""
SELECT * REPLACE ({", ".join(_finite(c) for c in _DOUBLES)}), customer_id AS user_id
FROM (SELECT *, row_number() OVER (PARTITION BY customer_id
                                   ORDER BY date_processed DESC, loaded_at DESC,
                                            {_TIE_ORDER}) AS rn
      FROM user_features) WHERE rn = 1
"""

_DTI = ("coalesce(total_emi_loan_all_acc_m0, 0) / greatest(coalesce(total_income_m0, 0), 1.0)")

# Surplus cash, debt-to-income, average UPI ticket, bill urgency and the rent proxy.
DERIVED_FEATURES_SQL = f"""
WITH u AS ({LATEST_USERS_SQL})
SELECT user_id,
       coalesce(total_income_m0, 0) - coalesce(total_emi_loan_all_acc_m0, 0) AS surplus_cash,
       {_DTI} AS dti_ratio,
       coalesce(amt_total_txn_upi_3m, 0) / greatest(coalesce(cnt_total_txn_upi_3m, 0), 1)
           AS avg_upi_ticket,
       CAST(greatest(coalesce(max_dpd_broadband, 0), coalesce(max_dpd_dth, 0),
                     coalesce(max_dpd_electric, 0),
                     CASE WHEN cnt_postpaid_bill_overdue_c180 > 0 THEN 30 ELSE 0 END)
            AS DOUBLE) AS bill_urgency,
       coalesce(acc0_amt_debits_p30 >= 5000 AND acc0_amt_debits_c30 >= 5000
                AND acc0_amt_debits_c60 >= 10000 AND acc0_vintage >= 60, false)
           AS large_recurring_debit
FROM u
"""

# Health score (clamped 0..100) and tier per user.
HEALTH_SCORES_SQL = f"""
WITH u AS ({LATEST_USERS_SQL}),
s AS (SELECT user_id, greatest(0.0, least(100.0,
        coalesce(fis_affordability_v1, 0) * 100.0
        - least(coalesce(cnt_delinquncy_loan_c90, 0), 3) / 3.0 * 15.0
        - least(coalesce(cnt_delinquncy_cc_c90, 0), 3) / 3.0 * 10.0
        - (CASE WHEN bounce_flag = 1 THEN 10.0 ELSE 0.0 END
           + CASE WHEN auto_debit_bounce_m0 > 0 THEN 5.0 ELSE 0.0 END)
        - greatest(0.0, least(30.0, ({_DTI} - 0.30) * 50.0)))) AS health_score FROM u)
SELECT user_id, health_score,
       CASE WHEN health_score >= 70 THEN 'HEALTHY' WHEN health_score >= 40 THEN 'NEUTRAL'
            ELSE 'STRESSED' END AS health_tier
FROM s
"""

# Products each user already holds, one row per (user, product).
HELD_PRODUCTS_SQL = f"""
WITH u AS ({LATEST_USERS_SQL})
SELECT user_id, 'UPI_ACTIVATION' AS product FROM u WHERE upi_user_flag = 1 AND upi_recency <= 30
UNION ALL SELECT user_id, 'PERSONAL_LOAN' FROM u
    WHERE cnt_active_loan_accounts_m1 >= 1 OR loan_acc1 IS NOT NULL
UNION ALL SELECT user_id, 'UNSECURED_CARD' FROM u WHERE cnt_cc_acc >= 1 AND NOT rupay_cc_profile
UNION ALL SELECT user_id, 'SECURED_CARD' FROM u WHERE cnt_cc_acc >= 1
UNION ALL SELECT user_id, 'FIXED_DEPOSIT' FROM u WHERE fd_flag = 1 OR cnt_fd_accounts >= 1
"""

# The active bill type with the lowest recency per user (postpaid only when alone).
BILL_SUBPRODUCT_SQL = f"""
WITH u AS ({LATEST_USERS_SQL}),
t AS (SELECT user_id, 'BROADBAND' AS bill_type, broadband_recency AS r, 0 AS ord FROM u
          WHERE broadband_flag = 1
      UNION ALL SELECT user_id, 'DTH', dth_recency, 1 FROM u WHERE dth_flag = 1
      UNION ALL SELECT user_id, 'ELECTRICITY', electricity_recency, 2 FROM u
          WHERE electricity_flag = 1
      UNION ALL SELECT user_id, 'LPG', lpg_recency, 3 FROM u WHERE lpg_flag = 1
      UNION ALL SELECT user_id, 'POSTPAID', NULL, 4 FROM u WHERE postpaid_flag = 1),
k AS (SELECT *, row_number() OVER (PARTITION BY user_id
          ORDER BY (bill_type = 'POSTPAID'), r IS NULL, r, ord) AS rn FROM t)
SELECT user_id, bill_type, CAST(r AS INTEGER) AS recency_days FROM k WHERE rn = 1
"""
