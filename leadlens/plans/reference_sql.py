"""Reference SQL (DuckDB dialect) for the queries whose result plain SQL can state.

Each entry computes a query of ``catalog`` from the six input tables,
registered as views under their own names. They are written independently of
the Spark plans (window functions and whole-table sorts are fine here) and
serve as exact oracles in the tests. Regular expressions are RE2, whose ``\\b``
and ``\\d`` are ASCII-only; on ASCII narrations they agree with the
Unicode-aware Spark patterns.
"""

from __future__ import annotations

# White space trimmed from codes: Unicode spaces plus the ASCII separators.
_WS = r"[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _strip(col: str) -> str:
    return f"regexp_replace({col}, '^{_WS}+|{_WS}+$', '', 'g')"


def _code(col: str) -> str:
    return f"NULLIF(lower({_strip(col)}), '')"


CLEAN_CUSTOMERS = f"""
clean_customers AS (
  SELECT customer_id, age, {_code('occupation_type')} AS occupation_type, employment_tenure_months,
         {_code('city_tier')} AS city_tier, declared_annual_income, existing_loan_count, existing_loan_types,
         {_code('residence_type')} AS residence_type, relationship_tenure_years, bureau_score_proxy, updated_at
  FROM (SELECT DISTINCT ON (customer_id) * FROM customer_master ORDER BY customer_id)
)"""

LEDGER = """
ledger AS (
  SELECT DISTINCT ON (transaction_id) * FROM transaction_ledger ORDER BY transaction_id, ingested_at
)"""

CATEGORISED = """
categorised AS (
  SELECT *, CASE
    WHEN regexp_matches(narration_raw, '(?i)RETURN|INSUFFICIENT|BOUNCE|ECS.?RETURN') THEN 'bounce'
    WHEN regexp_matches(narration_raw, '(?i)\\bEMI\\b|LOAN\\d+|ECS-EMI') THEN 'emi'
    WHEN regexp_matches(narration_raw, '(?i)\\bRENT\\b|LANDLORD') THEN 'rent'
    WHEN regexp_matches(narration_raw, '(?i)\\bSAL(ARY)?\\b|SALARY CREDIT') THEN 'salary'
    WHEN regexp_matches(narration_raw, '(?i)TRANSFER-IN') THEN 'window_dressing'
    WHEN regexp_matches(narration_raw, '(?i)CLIENTPAY|BUSINESS RECEIPT') THEN 'business_income'
    ELSE 'discretionary' END AS predicted_category
  FROM ledger
)"""

EVENTS = f"""
events AS (
  SELECT event_id, customer_id, "timestamp", lower({_strip('event_type')}) AS event_type,
         lower({_strip('product_viewed')}) AS product_viewed, session_duration_seconds, received_at,
         CAST(floor((epoch_us(TIMESTAMP '2025-06-30 00:00:00') - epoch_us("timestamp")) / 86400000000.0) AS BIGINT)
           AS days_before_end
  FROM (SELECT DISTINCT ON (event_id) * FROM behavioral_log ORDER BY event_id)
)"""

MONTHLY = f"""
monthly AS (
  SELECT customer_id, CAST(date_trunc('month', date) AS DATE) AS month,
         sum(amount) AS monthly_credit, count(*) AS n_credits
  FROM ledger
  WHERE lower({_strip('direction')}) = 'credit' AND customer_id IS NOT NULL AND amount IS NOT NULL
  GROUP BY 1, 2
)"""

STABILITY = """
stability AS (
  SELECT customer_id, avg_monthly_credit, std_monthly_credit, n_active_months,
         CASE WHEN avg_monthly_credit = 0 THEN 0.0 ELSE std_monthly_credit / avg_monthly_credit END AS income_cv,
         1.0 / (1.0 + CASE WHEN avg_monthly_credit = 0 THEN 0.0
                          ELSE std_monthly_credit / avg_monthly_credit END) AS income_stability_index
  FROM (SELECT customer_id, avg(monthly_credit) AS avg_monthly_credit,
               coalesce(stddev_samp(monthly_credit), 0.0) AS std_monthly_credit, count(*) AS n_active_months
        FROM monthly GROUP BY 1)
)"""

_CATS = ("salary", "business_income", "emi", "rent", "discretionary", "bounce", "window_dressing")

TOTALS = "\ntotals AS (\n  SELECT customer_id,\n" + ",\n".join(
    [f"    coalesce(sum(amount) FILTER (WHERE predicted_category = '{c}'), 0.0) AS total_{c}" for c in _CATS]
    + [f"    count(*) FILTER (WHERE predicted_category = '{c}') AS count_{c}" for c in _CATS]) + """
  FROM categorised WHERE customer_id IS NOT NULL AND amount IS NOT NULL GROUP BY 1
)"""

ACTIVITY = """
activity AS (
  SELECT customer_id, count(amount) AS total_txn_count, avg(abs(amount)) AS avg_txn_amount
  FROM ledger WHERE customer_id IS NOT NULL GROUP BY 1
)"""


def _ratio(total: str) -> str:
    credit = "(s.avg_monthly_credit * s.n_active_months)"
    return f"CASE WHEN coalesce({credit}, 0) = 0 THEN 0.0 ELSE abs({total}) / {credit} END"


RATIOS = f"""
ratios AS (
  SELECT t.customer_id, {_ratio('t.total_emi')} AS emi_to_income_ratio,
         {_ratio('t.total_rent')} AS rent_to_income_ratio,
         {_ratio('t.total_discretionary')} AS discretionary_to_income_ratio
  FROM totals t LEFT JOIN stability s USING (customer_id)
)"""

AFFORD = """
afford AS (
  SELECT c.customer_id,
         coalesce(f.avg_monthly_credit, 0.0) AS avg_monthly_credit, coalesce(f.income_cv, 0.0) AS income_cv,
         coalesce(f.income_stability_index, 0.0) AS income_stability_index,
         coalesce(f.emi_to_income_ratio, 0.0) AS emi_to_income_ratio,
         coalesce(f.rent_to_income_ratio, 0.0) AS rent_to_income_ratio,
         coalesce(f.discretionary_to_income_ratio, 0.0) AS discretionary_to_income_ratio,
         coalesce(f.bounce_count, 0) AS bounce_count, coalesce(f.window_dressing_flag, 0) AS window_dressing_flag,
         coalesce(f.total_txn_count, 0) AS total_txn_count, coalesce(f.avg_txn_amount, 0.0) AS avg_txn_amount,
         coalesce(f.count_salary, 0) AS count_salary, coalesce(f.count_business_income, 0) AS count_business_income
  FROM clean_customers c LEFT JOIN (
    SELECT s.customer_id, s.avg_monthly_credit, s.income_cv, s.income_stability_index,
           r.emi_to_income_ratio, r.rent_to_income_ratio, r.discretionary_to_income_ratio,
           t.count_bounce AS bounce_count, CAST(t.count_window_dressing > 0 AS INTEGER) AS window_dressing_flag,
           a.total_txn_count, a.avg_txn_amount, t.count_salary, t.count_business_income
    FROM stability s JOIN totals t USING (customer_id) JOIN ratios r USING (customer_id)
    JOIN activity a USING (customer_id)
  ) f USING (customer_id)
)"""

_INTENT = "('loan_calculator_used', 'product_page_view')"

BEHAVIOUR = f"""
counts AS (
  SELECT customer_id,
    count(*) FILTER (WHERE event_type = 'app_login') AS login_count,
    count(*) FILTER (WHERE event_type = 'loan_calculator_used' AND days_before_end <= 30) AS calculator_use_count_30d,
    count(*) FILTER (WHERE event_type = 'loan_calculator_used') AS calculator_use_count_total,
    count(*) FILTER (WHERE event_type = 'product_page_view' AND days_before_end <= 30) AS product_page_view_count_30d,
    count(*) FILTER (WHERE event_type = 'product_page_view') AS product_page_view_count_total,
    count(*) FILTER (WHERE event_type = 'customer_care_chat') AS customer_care_chat_count,
    count(*) FILTER (WHERE event_type = 'sms_click') AS sms_click_count,
    count(*) FILTER (WHERE event_type IN {_INTENT}) AS n_intent,
    coalesce(min(days_before_end) FILTER (WHERE event_type IN {_INTENT}), 999) AS days_since_last_intent_event,
    avg(session_duration_seconds) AS avg_session_duration
  FROM events GROUP BY 1
),
product_counts AS (
  SELECT customer_id, product_viewed, count(*) AS n FROM events
  WHERE event_type IN {_INTENT} AND product_viewed IS NOT NULL GROUP BY 1, 2
),
preference AS (
  SELECT c.customer_id, coalesce(p.product_viewed, 'none') AS preferred_product,
         CASE WHEN p.n IS NULL THEN 0.0 ELSE p.n * 1.0 / c.n_intent END AS product_view_concentration
  FROM counts c LEFT JOIN (
    SELECT customer_id, product_viewed, n,
           row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, product_viewed) AS r
    FROM product_counts) p ON p.customer_id = c.customer_id AND p.r = 1
)"""

INTENT_FEATURES = """
intent_f AS (
  SELECT c.customer_id,
    coalesce(k.login_count, 0) AS login_count,
    coalesce(k.calculator_use_count_30d, 0) AS calculator_use_count_30d,
    coalesce(k.calculator_use_count_total, 0) AS calculator_use_count_total,
    coalesce(k.product_page_view_count_30d, 0) AS product_page_view_count_30d,
    coalesce(k.product_page_view_count_total, 0) AS product_page_view_count_total,
    coalesce(k.customer_care_chat_count, 0) AS customer_care_chat_count,
    coalesce(k.sms_click_count, 0) AS sms_click_count,
    coalesce(p.preferred_product, 'none') AS preferred_product,
    coalesce(p.product_view_concentration, 0.0) AS product_view_concentration,
    CASE WHEN coalesce(k.days_since_last_intent_event, 999) = 0 THEN 999
         ELSE coalesce(k.days_since_last_intent_event, 999) END AS days_since_last_intent_event,
    coalesce(k.avg_session_duration, 0.0) AS avg_session_duration,
    c.age, c.occupation_type, c.city_tier, c.existing_loan_count, c.residence_type,
    c.relationship_tenure_years, c.bureau_score_proxy,
    coalesce(k.n_intent, 0) AS n_intent
  FROM clean_customers c LEFT JOIN counts k USING (customer_id) LEFT JOIN preference p USING (customer_id)
)"""

LEADS = """
leads AS (
  SELECT c.customer_id, c.occupation_type, c.declared_annual_income / 12 AS declared_monthly_income,
         f.avg_monthly_credit AS estimated_monthly_income,
         least(95, 10 + 15 * i.n_intent) / 100.0 AS intent_probability, i.preferred_product,
         f.emi_to_income_ratio, f.rent_to_income_ratio, c.existing_loan_count, o.applied_flag, o.converted_flag
  FROM clean_customers c LEFT JOIN afford f USING (customer_id) LEFT JOIN intent_f i USING (customer_id)
  LEFT JOIN loan_outcomes o USING (customer_id)
),
raw AS (
  SELECT *, estimated_monthly_income * (1 - least(greatest(emi_to_income_ratio, 0.0), 1.0)) AS affordability_raw
  FROM leads
),
scored AS (
  SELECT *, intent_probability * affordability_score * product_fit_multiplier AS lead_priority_score FROM (
    SELECT r.*, CASE WHEN m.hi > m.lo THEN (r.affordability_raw - m.lo) / (m.hi - m.lo) END AS affordability_score,
           CASE WHEN r.preferred_product = 'home' AND r.rent_to_income_ratio > 0.15 THEN 1.15
                WHEN r.preferred_product = 'personal' AND r.existing_loan_count = 0 THEN 1.05
                WHEN r.preferred_product = 'mortgage' AND r.estimated_monthly_income > 100000 THEN 1.10
                ELSE 1.0 END AS product_fit_multiplier
    FROM raw r, (SELECT min(affordability_raw) AS lo, max(affordability_raw) AS hi FROM raw) m)
),
ranked AS (
  SELECT customer_id, rank, (1 - rank * 1.0 / n) * 100 AS percentile, lead_priority_score, intent_probability,
         affordability_score, estimated_monthly_income, preferred_product, product_fit_multiplier,
         occupation_type, applied_flag, converted_flag
  FROM (SELECT *, row_number() OVER (ORDER BY lead_priority_score DESC NULLS LAST, customer_id) AS rank,
               count(*) OVER () AS n FROM scored)
)"""

SPLIT = """
holdout AS (
  SELECT customer_id, r <= ceil(0.2 * n) AS is_test FROM (
    SELECT customer_id, row_number() OVER (ORDER BY md5('42:' || customer_id), customer_id) AS r,
           count(*) OVER () AS n
    FROM clean_customers WHERE occupation_type = 'salaried' AND declared_annual_income IS NOT NULL)
),
strat AS (
  SELECT customer_id, applied_flag, r <= ceil(0.2 * n) AS is_test FROM (
    SELECT c.customer_id, o.applied_flag,
           row_number() OVER (PARTITION BY o.applied_flag ORDER BY md5('42:' || c.customer_id), c.customer_id) AS r,
           count(*) OVER (PARTITION BY o.applied_flag) AS n
    FROM clean_customers c JOIN loan_outcomes o USING (customer_id))
)"""


def _with(*parts: str) -> str:
    return "WITH" + ",".join(parts) + "\n"


_BASE = (CLEAN_CUSTOMERS, LEDGER, CATEGORISED, EVENTS, MONTHLY, STABILITY, TOTALS, ACTIVITY, RATIOS, AFFORD,
         BEHAVIOUR, INTENT_FEATURES, LEADS, SPLIT)
_ALL = _with(*_BASE)

_AFF_COLS = ("customer_id, avg_monthly_credit, income_cv, income_stability_index, emi_to_income_ratio, "
             "rent_to_income_ratio, discretionary_to_income_ratio, bounce_count, window_dressing_flag, "
             "total_txn_count, avg_txn_amount, count_salary, count_business_income")
_INTENT_COLS = ("customer_id, login_count, calculator_use_count_30d, calculator_use_count_total, "
                "product_page_view_count_30d, product_page_view_count_total, customer_care_chat_count, "
                "sms_click_count, preferred_product, product_view_concentration, days_since_last_intent_event, "
                "avg_session_duration, age, occupation_type, city_tier, existing_loan_count, residence_type, "
                "relationship_tenure_years, bureau_score_proxy")
_TOP = "(SELECT count(*) FROM ranked)"

# Reference SQL of each query, named for the result it computes.

CUSTOMER_MASTER_LOAD_SQL = _ALL + "SELECT * FROM clean_customers"

LEDGER_DEDUP_SQL = _ALL + "SELECT * FROM ledger"

CATEGORISE_TRANSACTIONS_SQL = (_ALL + "SELECT transaction_id, customer_id, predicted_category, true_category "
                                      "FROM categorised")

CATEGORISER_ACCURACY_SQL = (_ALL + "SELECT count(*) AS n_rows, count(*) FILTER (WHERE true_category = "
                                   "predicted_category) AS n_correct, count(*) FILTER (WHERE true_category = "
                                   "predicted_category) * 1.0 / count(*) AS accuracy FROM categorised")

CATEGORISER_CONFUSION_MATRIX_SQL = _ALL + """
SELECT t.true_category, p.predicted_category, count(c.transaction_id) AS n
FROM (SELECT unnest(['salary','business_income','emi','rent','discretionary','bounce','window_dressing'])
        AS true_category UNION SELECT DISTINCT true_category FROM categorised) t
CROSS JOIN (SELECT unnest(['salary','business_income','emi','rent','discretionary','bounce','window_dressing'])
        AS predicted_category) p
LEFT JOIN categorised c ON c.true_category = t.true_category AND c.predicted_category = p.predicted_category
GROUP BY 1, 2"""

CATEGORISER_CLASS_RECALL_SQL = (_ALL + "SELECT true_category, count(*) AS n, count(*) FILTER (WHERE "
                                       "predicted_category = true_category) AS n_correct, count(*) FILTER (WHERE "
                                       "predicted_category = true_category) * 1.0 / count(*) AS recall "
                                       "FROM categorised GROUP BY 1")

MONTHLY_CREDITS_SQL = _ALL + "SELECT * FROM monthly"

INCOME_STABILITY_SQL = _ALL + "SELECT * FROM stability"

CATEGORY_TOTALS_SQL = _ALL + "SELECT * FROM totals"

OBLIGATION_RATIOS_SQL = _ALL + "SELECT * FROM ratios"

RISK_FLAGS_SQL = (_ALL + "SELECT customer_id, count_bounce AS bounce_count, "
                         "CAST(count_window_dressing > 0 AS INTEGER) AS window_dressing_flag FROM totals")

TRANSACTION_ACTIVITY_SQL = _ALL + "SELECT * FROM activity"

AFFORDABILITY_FEATURES_SQL = _ALL + f"SELECT {_AFF_COLS} FROM afford"

EVENT_RECENCY_SQL = _ALL + "SELECT event_id, customer_id, event_type, days_before_end FROM events"

EVENT_COUNTS_SQL = (_ALL + "SELECT customer_id, login_count, calculator_use_count_30d, calculator_use_count_total, "
                           "product_page_view_count_30d, product_page_view_count_total, customer_care_chat_count, "
                           "sms_click_count FROM counts")

PRODUCT_PREFERENCE_SQL = _ALL + "SELECT * FROM preference"

INTENT_RECENCY_SQL = _ALL + "SELECT customer_id, days_since_last_intent_event FROM counts"

SESSION_ENGAGEMENT_SQL = _ALL + "SELECT customer_id, avg_session_duration FROM counts"

INTENT_FEATURES_SQL = _ALL + f"SELECT {_INTENT_COLS} FROM intent_f"

INCOME_FRAME_SQL = (_ALL + "SELECT customer_id, occupation_type, declared_annual_income / 12 AS "
                           "declared_monthly_income, coalesce(occupation_type = 'salaried', false) AS is_salaried "
                           "FROM clean_customers")

HOLDOUT_SPLIT_SQL = _ALL + "SELECT * FROM holdout"

STRATIFIED_SPLIT_SQL = _ALL + "SELECT * FROM strat"

ASSEMBLE_LEADS_SQL = _ALL + "SELECT * FROM leads"

AFFORDABILITY_SCORE_SQL = _ALL + "SELECT customer_id, affordability_raw, affordability_score FROM scored"

PRODUCT_FIT_SQL = _ALL + "SELECT customer_id, preferred_product, product_fit_multiplier FROM scored"

PRIORITY_SCORE_SQL = _ALL + "SELECT customer_id, lead_priority_score FROM scored"

RANK_LEADS_SQL = _ALL + "SELECT * FROM ranked"

INCOME_GAP_SQL = _ALL + """
SELECT c.customer_id, c.declared_annual_income / 12 AS declared_monthly_income,
       f.avg_monthly_credit AS estimated_monthly_income,
       CASE WHEN c.declared_annual_income / 12 <> 0
            THEN (f.avg_monthly_credit - c.declared_annual_income / 12) / (c.declared_annual_income / 12) * 100 END
         AS income_gap_pct
FROM clean_customers c LEFT JOIN afford f USING (customer_id)
WHERE NOT coalesce(c.occupation_type = 'salaried', false)"""

INCOME_REGRESSION_METRICS_SQL = _ALL + """
SELECT count(*) AS n, avg(abs(l - p)) AS mae,
       CASE WHEN var_pop(l) <> 0 THEN 1 - avg((l - p) * (l - p)) / var_pop(l) END AS r2,
       100 * avg(CASE WHEN l <> 0 THEN abs(l - p) / abs(l) END) AS mape
FROM (SELECT c.declared_annual_income / 12 AS l, f.avg_monthly_credit AS p
      FROM holdout h JOIN clean_customers c USING (customer_id) JOIN afford f USING (customer_id)
      WHERE h.is_test)"""

INTENT_ROC_AUC_SQL = _ALL + """
SELECT count(*) FILTER (WHERE applied_flag = 1) AS n_pos, count(*) FILTER (WHERE applied_flag <> 1) AS n_neg,
       CASE WHEN count(*) FILTER (WHERE applied_flag = 1) > 0 AND count(*) FILTER (WHERE applied_flag <> 1) > 0
            THEN (sum(rk) FILTER (WHERE applied_flag = 1)
                  - count(*) FILTER (WHERE applied_flag = 1) * (count(*) FILTER (WHERE applied_flag = 1) + 1) / 2.0)
                 / (count(*) FILTER (WHERE applied_flag = 1) * 1.0 * count(*) FILTER (WHERE applied_flag <> 1))
       END AS auc
FROM (SELECT applied_flag, avg(r) OVER (PARTITION BY intent_probability) AS rk FROM (
        SELECT applied_flag, intent_probability, row_number() OVER (ORDER BY intent_probability) AS r
        FROM leads WHERE applied_flag IS NOT NULL))"""

INTENT_THRESHOLD_METRICS_SQL = _ALL + """
SELECT CASE WHEN count(*) FILTER (WHERE intent_probability >= 0.5) > 0
            THEN count(*) FILTER (WHERE intent_probability >= 0.5 AND applied_flag = 1) * 1.0
                 / count(*) FILTER (WHERE intent_probability >= 0.5) ELSE 0.0 END AS precision,
       CASE WHEN count(*) FILTER (WHERE applied_flag = 1) > 0
            THEN count(*) FILTER (WHERE intent_probability >= 0.5 AND applied_flag = 1) * 1.0
                 / count(*) FILTER (WHERE applied_flag = 1) ELSE 0.0 END AS recall
FROM leads WHERE applied_flag IS NOT NULL"""

INTENT_PRECISION_AT_K_SQL = _ALL + """
SELECT k.k, CAST(floor(n * k.k) AS BIGINT) AS n_top,
       avg(CAST(applied_flag AS DOUBLE)) FILTER (WHERE r <= floor(n * k.k)) AS precision,
       avg(CAST(applied_flag AS DOUBLE)) AS base_rate
FROM (SELECT applied_flag, row_number() OVER (ORDER BY intent_probability DESC, customer_id) AS r,
             count(*) OVER () AS n FROM leads WHERE applied_flag IS NOT NULL) x,
     (SELECT unnest([0.1, 0.2, 0.3]) AS k) k
GROUP BY k.k, n"""

LEAD_BACKTEST_SQL = _ALL + f"""
SELECT k.k, CAST(floor({_TOP} * k.k) AS BIGINT) AS n_leads,
       avg(CAST(converted_flag AS DOUBLE)) FILTER (WHERE rank <= floor({_TOP} * k.k)) AS conversion_rate,
       avg(CAST(applied_flag AS DOUBLE)) FILTER (WHERE rank <= floor({_TOP} * k.k)) AS application_rate
FROM ranked, (SELECT unnest([0.05, 0.1, 0.2, 0.3]) AS k) k GROUP BY k.k"""

LEAD_LIFT_SQL = _ALL + f"""
SELECT top_conversion, overall_conversion,
       CASE WHEN overall_conversion <> 0 THEN (top_conversion / overall_conversion - 1) * 100 END AS lift_pct
FROM (SELECT avg(CAST(converted_flag AS DOUBLE)) FILTER (WHERE rank <= floor({_TOP} * 0.2)) AS top_conversion,
             avg(CAST(converted_flag AS DOUBLE)) AS overall_conversion FROM ranked)"""

SCORE_BANDS_SQL = _ALL + """
SELECT customer_id,
  CASE WHEN coalesce(intent_probability, 0) >= 0.65 THEN 'high'
       WHEN coalesce(intent_probability, 0) >= 0.4 THEN 'mid' ELSE 'low' END AS intent_band,
  CASE WHEN coalesce(affordability_score, 0) >= 0.65 THEN 'high'
       WHEN coalesce(affordability_score, 0) >= 0.4 THEN 'mid' ELSE 'low' END AS affordability_band,
  CASE WHEN 2 * coalesce(lead_priority_score, 0) >= 0.65 THEN 'high'
       WHEN 2 * coalesce(lead_priority_score, 0) >= 0.4 THEN 'mid' ELSE 'low' END AS priority_band
FROM ranked"""

NEXT_BEST_ACTION_SQL = _ALL + """
SELECT customer_id, CASE
  WHEN coalesce(intent_probability, 0) > 0.75 AND coalesce(affordability_score, 0) > 0.6
    THEN 'Contact within 24 hours with a pre-approved loan offer.'
  WHEN coalesce(intent_probability, 0) > 0.6 THEN 'Share personalized offer and schedule RM callback.'
  ELSE 'Continue digital nurturing before outbound call.' END AS action
FROM ranked"""

OUTCOME_MIX_SQL = _ALL + """
SELECT 'converted' AS outcome, count(*) FILTER (WHERE converted_flag = 1) AS n FROM ranked
UNION ALL SELECT 'applied', count(*) FILTER (WHERE applied_flag = 1) FROM ranked
UNION ALL SELECT 'cold', count(*) - count(*) FILTER (WHERE applied_flag = 1) FROM ranked"""

SEGMENT_MIX_SQL = _ALL + """
SELECT 'product' AS dimension, CASE WHEN preferred_product IS NULL OR preferred_product = '' THEN 'unknown'
       ELSE preferred_product END AS value, count(*) AS n FROM ranked GROUP BY 1, 2
UNION ALL
SELECT 'occupation', CASE WHEN occupation_type IS NULL OR occupation_type = '' THEN 'unknown'
       ELSE occupation_type END, count(*) FROM ranked GROUP BY 1, 2"""

TOP_LEADS_SQL = _ALL + """
SELECT rank, customer_id, lead_priority_score, intent_probability, affordability_score, estimated_monthly_income,
       preferred_product, occupation_type, converted_flag FROM ranked WHERE rank <= 10"""

PORTFOLIO_KPIS_SQL = _ALL + f"""
SELECT {_TOP} AS n_leads, greatest(1, CAST(round(0.2 * {_TOP}) AS BIGINT)) AS top20_count,
       count(*) FILTER (WHERE converted_flag = 1 AND rank <= greatest(1, round(0.2 * {_TOP}))) * 1.0
         / greatest(1, round(0.2 * {_TOP})) AS top20_conversion,
       count(*) FILTER (WHERE converted_flag = 1) * 1.0 / count(*) AS baseline_conversion,
       median(estimated_monthly_income) AS median_income, avg(intent_probability) AS mean_intent
FROM ranked"""

LEDGER_VALIDATION_SQL = _ALL + f"""
SELECT transaction_id, reason FROM (
  SELECT l.transaction_id, CASE
    WHEN l.customer_id IS NULL THEN 'missing_customer'
    WHEN l.customer_id NOT IN (SELECT customer_id FROM customer_master WHERE customer_id IS NOT NULL)
      THEN 'unknown_customer'
    WHEN l.amount IS NULL THEN 'missing_amount'
    WHEN lower({_strip('l.direction')}) IS NULL OR lower({_strip('l.direction')}) NOT IN ('credit', 'debit')
      OR (lower({_strip('l.direction')}) = 'credit' AND l.amount < 0)
      OR (lower({_strip('l.direction')}) = 'debit' AND l.amount > 0) THEN 'bad_direction'
    WHEN l.date > DATE '2025-06-30' THEN 'after_cutoff' END AS reason
  FROM ledger l) WHERE reason IS NOT NULL"""

EVENT_VALIDATION_SQL = _ALL + """
SELECT event_id, reason FROM (
  SELECT event_id, CASE
    WHEN customer_id NOT IN (SELECT customer_id FROM customer_master WHERE customer_id IS NOT NULL)
      THEN 'unknown_customer'
    WHEN event_type IS NULL OR event_type NOT IN ('app_login', 'loan_calculator_used', 'product_page_view',
                                                  'customer_care_chat', 'sms_click') THEN 'bad_event_type'
    WHEN session_duration_seconds < 0 OR session_duration_seconds > 86400 THEN 'bad_duration' END AS reason
  FROM events) WHERE reason IS NOT NULL"""

BOUNCE_TREND_SQL = _ALL + """
SELECT customer_id, month, rank, bounce_count,
       bounce_count - lag(bounce_count) OVER w AS bounce_change, window_dressing_count,
       window_dressing_count - lag(window_dressing_count) OVER w AS window_dressing_change
FROM (
  SELECT r.customer_id, m.month, any_value(r.rank) AS rank,
         count(*) FILTER (WHERE t.predicted_category = 'bounce') AS bounce_count,
         count(*) FILTER (WHERE t.predicted_category = 'window_dressing') AS window_dressing_count
  FROM ranked r CROSS JOIN (
    SELECT CAST(unnest(generate_series(date_trunc('month', min(date)), DATE '2025-06-01', INTERVAL 1 MONTH)) AS DATE)
           AS month FROM ledger) m
  LEFT JOIN categorised t ON t.customer_id = r.customer_id AND date_trunc('month', t.date) = m.month
                          AND t.amount IS NOT NULL
  GROUP BY ALL)
WINDOW w AS (PARTITION BY customer_id ORDER BY month)"""

PRODUCT_RULE_REVIEW_SQL = _ALL + """
SELECT s.preferred_product, s.product_fit_multiplier > 1 AS boosted, count(*) AS n_leads,
       count(*) FILTER (WHERE o.applied_flag = 1) AS n_applied, avg(o.applied_flag) AS application_rate,
       avg(o.converted_flag) AS conversion_rate,
       count(*) FILTER (WHERE o.applied_flag = 1 AND lower(trim(o.loan_type)) = s.preferred_product)
         / nullif(count(*) FILTER (WHERE o.applied_flag = 1), 0) AS same_product_rate
FROM scored s LEFT JOIN loan_outcomes o USING (customer_id) GROUP BY ALL"""


def _ranked_as_of(day: str) -> str:
    """Ranked leads from the ledger rows and events that had arrived before ``day``."""
    arrived = tuple(f"""
{table} AS (SELECT * FROM main.{table} WHERE {arrival} < TIMESTAMPTZ '{day} 00:00:00+00')"""
                    for table, arrival in (("transaction_ledger", "ingested_at"), ("behavioral_log", "received_at")))
    return "(" + _with(*arrived, *_BASE) + "SELECT * FROM ranked)"


LEAD_RANK_DRIFT_SQL = f"""
SELECT customer_id, p.rank AS previous_rank, c.rank AS current_rank, p.rank - c.rank AS rank_change,
       CASE WHEN p.rank <= n // 5 AND c.rank <= n // 5 THEN 'stayed' WHEN c.rank <= n // 5 THEN 'entered'
            WHEN p.rank <= n // 5 THEN 'left' ELSE 'outside' END AS top20_change
FROM {_ranked_as_of('2025-06-01')} p
JOIN (SELECT *, count(*) OVER () AS n FROM ({_ALL} SELECT * FROM ranked)) c USING (customer_id)"""

LEAD_RUN_BACKFILL_SQL = "\nUNION ALL\n".join(
    f"SELECT DATE '{day}' AS run_date, * EXCLUDE (applied_flag, converted_flag) FROM {_ranked_as_of(day)}"
    for day in ("2025-02-01", "2025-03-01", "2025-04-01", "2025-05-01", "2025-06-01", "2025-07-01"))

ORACLE_SQL: dict[str, str] = {
    "bounce_trend": BOUNCE_TREND_SQL,
    "product_rule_review": PRODUCT_RULE_REVIEW_SQL,
    "lead_rank_drift": LEAD_RANK_DRIFT_SQL,
    "lead_run_backfill": LEAD_RUN_BACKFILL_SQL,
    "customer_master_load": CUSTOMER_MASTER_LOAD_SQL,
    "ledger_dedup": LEDGER_DEDUP_SQL,
    "categorise_transactions": CATEGORISE_TRANSACTIONS_SQL,
    "categoriser_accuracy": CATEGORISER_ACCURACY_SQL,
    "categoriser_confusion_matrix": CATEGORISER_CONFUSION_MATRIX_SQL,
    "categoriser_class_recall": CATEGORISER_CLASS_RECALL_SQL,
    "monthly_credits": MONTHLY_CREDITS_SQL,
    "income_stability": INCOME_STABILITY_SQL,
    "category_totals": CATEGORY_TOTALS_SQL,
    "obligation_ratios": OBLIGATION_RATIOS_SQL,
    "risk_flags": RISK_FLAGS_SQL,
    "transaction_activity": TRANSACTION_ACTIVITY_SQL,
    "affordability_features": AFFORDABILITY_FEATURES_SQL,
    "event_recency": EVENT_RECENCY_SQL,
    "event_counts": EVENT_COUNTS_SQL,
    "product_preference": PRODUCT_PREFERENCE_SQL,
    "intent_recency": INTENT_RECENCY_SQL,
    "session_engagement": SESSION_ENGAGEMENT_SQL,
    "intent_features": INTENT_FEATURES_SQL,
    "income_frame": INCOME_FRAME_SQL,
    "holdout_split": HOLDOUT_SPLIT_SQL,
    "stratified_split": STRATIFIED_SPLIT_SQL,
    "assemble_leads": ASSEMBLE_LEADS_SQL,
    "affordability_score": AFFORDABILITY_SCORE_SQL,
    "product_fit": PRODUCT_FIT_SQL,
    "priority_score": PRIORITY_SCORE_SQL,
    "rank_leads": RANK_LEADS_SQL,
    "income_gap": INCOME_GAP_SQL,
    "income_regression_metrics": INCOME_REGRESSION_METRICS_SQL,
    "intent_roc_auc": INTENT_ROC_AUC_SQL,
    "intent_threshold_metrics": INTENT_THRESHOLD_METRICS_SQL,
    "intent_precision_at_k": INTENT_PRECISION_AT_K_SQL,
    "lead_backtest": LEAD_BACKTEST_SQL,
    "lead_lift": LEAD_LIFT_SQL,
    "score_bands": SCORE_BANDS_SQL,
    "next_best_action": NEXT_BEST_ACTION_SQL,
    "outcome_mix": OUTCOME_MIX_SQL,
    "segment_mix": SEGMENT_MIX_SQL,
    "top_leads": TOP_LEADS_SQL,
    "portfolio_kpis": PORTFOLIO_KPIS_SQL,
    "ledger_validation": LEDGER_VALIDATION_SQL,
    "event_validation": EVENT_VALIDATION_SQL,
}

# Key columns of each result, for comparing rows.
ORACLE_KEYS: dict[str, tuple[str, ...]] = {
    "bounce_trend": ("customer_id", "month"), "product_rule_review": ("preferred_product", "boosted"),
    "lead_rank_drift": ("customer_id",), "lead_run_backfill": ("run_date", "customer_id"),
    "customer_master_load": ("customer_id",), "ledger_dedup": ("transaction_id",),
    "categorise_transactions": ("transaction_id",), "categoriser_accuracy": (),
    "categoriser_confusion_matrix": ("true_category", "predicted_category"),
    "categoriser_class_recall": ("true_category",), "monthly_credits": ("customer_id", "month"),
    "income_stability": ("customer_id",), "category_totals": ("customer_id",),
    "obligation_ratios": ("customer_id",), "risk_flags": ("customer_id",),
    "transaction_activity": ("customer_id",), "affordability_features": ("customer_id",),
    "event_recency": ("event_id",), "event_counts": ("customer_id",), "product_preference": ("customer_id",),
    "intent_recency": ("customer_id",), "session_engagement": ("customer_id",),
    "intent_features": ("customer_id",), "income_frame": ("customer_id",), "holdout_split": ("customer_id",),
    "stratified_split": ("customer_id",), "assemble_leads": ("customer_id",),
    "affordability_score": ("customer_id",), "product_fit": ("customer_id",), "priority_score": ("customer_id",),
    "rank_leads": ("customer_id",), "income_gap": ("customer_id",), "income_regression_metrics": (),
    "intent_roc_auc": (), "intent_threshold_metrics": (), "intent_precision_at_k": ("k",),
    "lead_backtest": ("k",), "lead_lift": (), "score_bands": ("customer_id",),
    "next_best_action": ("customer_id",), "outcome_mix": ("outcome",), "segment_mix": ("dimension", "value"),
    "top_leads": ("rank",), "portfolio_kpis": (), "ledger_validation": ("transaction_id",),
    "event_validation": ("event_id",),
}
