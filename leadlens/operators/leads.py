"""Lead assembly, affordability score, product fit, priority score and ranking.

    lead_priority_score = intent_probability x affordability_score x product_fit_multiplier

All inputs are customer-grain tables keyed by customer_id, so the joins meet
tables that are already hash-partitioned on that key; AQE broadcasts a side
when its measured size is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlens.functions.order import number_rows

# Product-fit rules, tried in order: (product, condition, multiplier).
# Conditions are SQL so the business can edit them without retraining.
PRODUCT_FIT_RULES: tuple[tuple[str, str, float], ...] = (
    ("home", "rent_to_income_ratio > 0.15", 1.15),
    ("personal", "existing_loan_count = 0", 1.05),
    ("mortgage", "estimated_monthly_income > 100000", 1.10),
)
DEFAULT_FIT = 1.0

RANKED_COLUMNS = (
    "customer_id", "rank", "percentile", "lead_priority_score", "intent_probability",
    "affordability_score", "estimated_monthly_income", "preferred_product",
    "product_fit_multiplier", "occupation_type", "applied_flag", "converted_flag",
)


def stand_in_intent(n_intent: Column) -> Column:
    """A fixed intent score from the intent-event count: least(95, 10 + 15 n) / 100."""
    return F.least(F.lit(95), F.lit(10) + F.lit(15) * n_intent) / F.lit(100.0)


def assemble_leads(income: DataFrame, intent: DataFrame, features: DataFrame,
                   customers: DataFrame, outcomes: DataFrame) -> DataFrame:
    """One lead row per customer of ``income`` with everything scoring needs.

    ``income``: customer_id, occupation_type, declared_monthly_income,
    estimated_monthly_income. ``intent``: customer_id, intent_probability,
    preferred_product. ``features``: affordability features. Outcome flags are
    null for customers without an outcome row.
    """
    return (income.select("customer_id", "occupation_type", "declared_monthly_income",
                          "estimated_monthly_income")
            .join(intent.select("customer_id", "intent_probability", "preferred_product"), "customer_id", "left")
            .join(features.select("customer_id", "emi_to_income_ratio", "rent_to_income_ratio"),
                  "customer_id", "left")
            .join(customers.select("customer_id", "existing_loan_count"), "customer_id", "left")
            .join(outcomes.select("customer_id", "applied_flag", "converted_flag"), "customer_id", "left"))


def affordability_score(leads: DataFrame) -> DataFrame:
    """Adds ``affordability_raw`` and its min-max scaling over all leads.

    raw = estimated income x (1 - EMI ratio clipped to [0, 1]). The score is
    null when the raw value is null or every raw value is equal. Min and max
    come from one scalar subquery: a partial aggregate returning two numbers.
    """
    e = F.col("emi_to_income_ratio")
    clipped = F.when(e.isNotNull(), F.least(F.greatest(e, F.lit(0.0)), F.lit(1.0)))
    with_raw = leads.withColumn("affordability_raw", F.col("estimated_monthly_income") * (F.lit(1.0) - clipped))
    bounds = with_raw.agg(F.struct(F.min("affordability_raw").alias("lo"),
                                   F.max("affordability_raw").alias("hi"))).scalar()
    lo, hi = bounds["lo"], bounds["hi"]
    score = F.when(hi > lo, F.try_divide(F.col("affordability_raw") - lo, hi - lo))
    return with_raw.withColumn("affordability_score", score)


def product_fit_expr(rules=PRODUCT_FIT_RULES, default: float = DEFAULT_FIT) -> Column:
    expr = None
    for product, condition, multiplier in rules:
        cond = (F.col("preferred_product") == product) & F.coalesce(F.expr(condition), F.lit(False))
        expr = F.when(cond, F.lit(multiplier)) if expr is None else expr.when(cond, F.lit(multiplier))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def product_fit(leads: DataFrame, rules=PRODUCT_FIT_RULES) -> DataFrame:
    """Adds ``product_fit_multiplier`` from the first rule whose product and condition hold."""
    return leads.withColumn("product_fit_multiplier", product_fit_expr(rules))


def priority_score(leads: DataFrame) -> DataFrame:
    """Adds ``lead_priority_score`` = intent x affordability x fit (null without affordability)."""
    return leads.withColumn("lead_priority_score",
                            F.col("intent_probability") * F.col("affordability_score")
                            * F.col("product_fit_multiplier"))


def rank_leads(scored: DataFrame) -> DataFrame:
    """Rank by score descending (nulls last), then customer_id; keep the ranked columns.

    ``percentile`` = (1 - rank / N) x 100, so the last lead gets 0.
    """
    numbered = number_rows(scored, [F.col("lead_priority_score").desc_nulls_last(),
                                    F.col("customer_id").asc()], name="rank", size_name="_n")
    return numbered.withColumn(
        "percentile", (F.lit(1.0) - F.col("rank") / F.col("_n")) * F.lit(100.0)).select(*RANKED_COLUMNS)


def score_leads(leads: DataFrame, rules=PRODUCT_FIT_RULES) -> DataFrame:
    """Affordability, fit and priority for assembled leads, then the ranked table.

    The assembled leads are checkpointed first: the min/max subquery and the
    range partitioning of the ranking each read them, and they sit on top of
    the full ledger and event aggregations.
    """
    assembled = leads.checkpoint(eager=True)
    return rank_leads(priority_score(product_fit(affordability_score(assembled), rules)))
