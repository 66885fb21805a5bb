"""Declared schemas of the input tables and of the stage tables.

Inputs are always read with these schemas, never inferred, so a malformed file
fails at the scan instead of silently changing column types downstream.
"""

from __future__ import annotations

from pyspark.sql import types as T

CUSTOMER_MASTER = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("occupation_type", T.StringType()),
    T.StructField("employment_tenure_months", T.IntegerType()),
    T.StructField("city_tier", T.StringType()),
    T.StructField("declared_annual_income", T.DoubleType()),
    T.StructField("existing_loan_count", T.IntegerType()),
    T.StructField("existing_loan_types", T.StringType()),
    T.StructField("residence_type", T.StringType()),
    T.StructField("relationship_tenure_years", T.DoubleType()),
    T.StructField("bureau_score_proxy", T.IntegerType()),
    T.StructField("updated_at", T.TimestampType()),
])

TRANSACTION_LEDGER = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("direction", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("narration_raw", T.StringType()),
    T.StructField("true_category", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
])

BEHAVIORAL_LOG = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("product_viewed", T.StringType()),
    T.StructField("session_duration_seconds", T.IntegerType()),
    T.StructField("received_at", T.TimestampType()),
])

LOAN_OUTCOMES = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("applied_flag", T.IntegerType()),
    T.StructField("converted_flag", T.IntegerType()),
    T.StructField("loan_type", T.StringType()),
    T.StructField("application_amount", T.DoubleType()),
])

LEAD_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("rm_code", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("embedding", T.ArrayType(T.DoubleType())),
    T.StructField("submitted_at", T.TimestampType()),
])

LABEL_PROTOTYPES = T.StructType([
    T.StructField("prototype_id", T.LongType()),
    T.StructField("label_group", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("phrase", T.StringType()),
    T.StructField("embedding", T.ArrayType(T.DoubleType())),
])

INPUT_SCHEMAS = {
    "customer_master": CUSTOMER_MASTER,
    "transaction_ledger": TRANSACTION_LEDGER,
    "behavioral_log": BEHAVIORAL_LOG,
    "loan_outcomes": LOAN_OUTCOMES,
    "lead_requests": LEAD_REQUESTS,
    "label_prototypes": LABEL_PROTOTYPES,
}

AFFORDABILITY_FEATURES = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("avg_monthly_credit", T.DoubleType()),
    T.StructField("income_cv", T.DoubleType()),
    T.StructField("income_stability_index", T.DoubleType()),
    T.StructField("emi_to_income_ratio", T.DoubleType()),
    T.StructField("rent_to_income_ratio", T.DoubleType()),
    T.StructField("discretionary_to_income_ratio", T.DoubleType()),
    T.StructField("bounce_count", T.LongType()),
    T.StructField("window_dressing_flag", T.IntegerType()),
    T.StructField("total_txn_count", T.LongType()),
    T.StructField("avg_txn_amount", T.DoubleType()),
    T.StructField("count_salary", T.LongType()),
    T.StructField("count_business_income", T.LongType()),
])

RANKED_LEADS = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("rank", T.LongType()),
    T.StructField("percentile", T.DoubleType()),
    T.StructField("lead_priority_score", T.DoubleType()),
    T.StructField("intent_probability", T.DoubleType()),
    T.StructField("affordability_score", T.DoubleType()),
    T.StructField("estimated_monthly_income", T.DoubleType()),
    T.StructField("preferred_product", T.StringType()),
    T.StructField("product_fit_multiplier", T.DoubleType()),
    T.StructField("occupation_type", T.StringType()),
    T.StructField("applied_flag", T.IntegerType()),
    T.StructField("converted_flag", T.IntegerType()),
])

DRIVER = T.StructType([
    T.StructField("feature", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("shap", T.DoubleType()),
    T.StructField("direction", T.StringType()),
])

EXPLANATIONS = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("affordability_drivers", T.ArrayType(DRIVER)),
    T.StructField("intent_drivers", T.ArrayType(DRIVER)),
])
