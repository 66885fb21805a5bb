"""Relationship-manager guidance columns for every ranked lead.

Each function adds columns to the ranked lead table with CASE WHEN chains and
string templates, so the whole console table is one projection over the leads.
Below, p = intent_probability and a = affordability_score; a null score
counts as 0. The comparison operators (> versus >=) are part of the rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlens.functions.text import indian_count, rupees


def _p() -> Column:
    return F.coalesce(F.col("intent_probability"), F.lit(0.0))


def _a() -> Column:
    return F.coalesce(F.col("affordability_score"), F.lit(0.0))


def _band(v: Column) -> Column:
    return F.when(v >= 0.65, "high").when(v >= 0.4, "mid").otherwise("low")


def score_bands(leads: DataFrame) -> DataFrame:
    """intent_band, affordability_band and priority_band (on 2 x the priority score)."""
    priority = F.lit(2.0) * F.coalesce(F.col("lead_priority_score"), F.lit(0.0))
    return leads.withColumns({"intent_band": _band(_p()), "affordability_band": _band(_a()),
                              "priority_band": _band(priority)})


def explanation_note(leads: DataFrame, n_leads: Column | None = None) -> DataFrame:
    """'Ranked #r of N — driven by ...' from intent, affordability and product fit.

    N is the real number of leads (a scalar subquery unless given).
    """
    if n_leads is None:
        n_leads = leads.agg(F.count(F.lit(1))).scalar()
    intent = (F.when(_p() >= 0.6, "strong recent product-research behavior")
              .when(_p() >= 0.4, "moderate digital engagement")
              .otherwise("limited behavioral signal"))
    capacity = (F.when(_a() >= 0.6, "high estimated repayment capacity")
                .when(_a() >= 0.35, "adequate estimated repayment capacity")
                .otherwise("constrained estimated repayment capacity"))
    fit = F.when(F.col("product_fit_multiplier") > 1,
                 F.concat(F.lit("a behavior-verified fit for "), F.col("preferred_product"), F.lit(" loan")))
    note = F.concat(F.lit("Ranked #"), F.col("rank").cast("string"), F.lit(" of "), indian_count(n_leads),
                    F.lit(" — driven by "), F.concat_ws(", ", intent, capacity, fit), F.lit("."))
    return leads.withColumn("note", note)


def positive_drivers(leads: DataFrame) -> DataFrame:
    """Ordered list of strengths; may be empty."""
    items = F.array(
        F.when(_p() >= 0.8, "Very strong recent digital engagement")
         .when(_p() >= 0.6, "Consistent loan research activity"),
        F.when(_a() >= 0.7, "Excellent repayment capacity")
         .when(_a() >= 0.5, "Healthy repayment capacity"),
        F.when(F.col("estimated_monthly_income") >= 200000, "High monthly income"),
        F.when(F.col("product_fit_multiplier") > 1.1, "Strong affinity with recommended product"))
    return leads.withColumn("drivers", F.array_compact(items))


def risk_factors(leads: DataFrame) -> DataFrame:
    """Ordered list of risks, or exactly ['No major risks identified']."""
    items = F.array_compact(F.array(
        F.when(_p() < 0.4, "Low recent purchase intent"),
        F.when(_a() < 0.4, "Affordability is below average"),
        F.when(F.col("estimated_monthly_income") < 120000, "Income may limit eligibility")))
    return leads.withColumn("risks", F.when(F.size(items) == 0, F.array(F.lit("No major risks identified")))
                            .otherwise(items))


def lead_brief(leads: DataFrame) -> DataFrame:
    """Templated ``summary`` and conversation ``opener``."""
    summary = F.concat(
        F.col("customer_id"), F.lit(" demonstrates "),
        F.when(_p() > 0.7, "strong").otherwise("moderate"), F.lit(" purchase intent with "),
        F.when(_a() > 0.6, "healthy").otherwise("moderate"),
        F.lit(" repayment capacity. The customer appears suitable for a "), F.col("preferred_product"),
        F.lit(" loan and is expected to respond well to timely engagement."))
    opener = F.concat(
        F.lit("Hello! We noticed your recent interest in "), F.col("preferred_product"),
        F.lit(" loans. Based on your banking relationship, we'd like to discuss financing options "
              "that may suit your requirements."))
    return leads.withColumns({"summary": summary, "opener": opener})


def next_best_action(leads: DataFrame) -> DataFrame:
    action = (F.when((_p() > 0.75) & (_a() > 0.6), "Contact within 24 hours with a pre-approved loan offer.")
              .when(_p() > 0.6, "Share personalized offer and schedule RM callback.")
              .otherwise("Continue digital nurturing before outbound call."))
    return leads.withColumn("action", action)


def call_decision(leads: DataFrame) -> DataFrame:
    decision = (F.when((_p() > 0.7) & (_a() > 0.5), "\U0001F4DE CALL TODAY")
                .when(_p() > 0.45, "\U0001F4C5 FOLLOW UP THIS WEEK")
                .otherwise("\U0001F331 KEEP NURTURING"))
    return leads.withColumn("decision", decision)


# Display names of the occupation codes: (code, label).
OCCUPATION_LABELS = (("salaried", "Salaried"), ("self_employed", "Self-employed"),
                     ("business_owner", "Business owner"))


def _pct(v: Column) -> Column:
    return F.concat(F.round(F.lit(100.0) * v, 0).cast("long").cast("string"), F.lit("%"))


def report_columns(leads: DataFrame) -> DataFrame:
    """Outcome, occupation label, percentages, score text and income in rupees."""
    outcome = (F.when(F.col("converted_flag") == 1, "Converted")
               .when(F.col("applied_flag") == 1, "Applied").otherwise("—"))
    occ = None
    for code, label in OCCUPATION_LABELS:
        cond = F.col("occupation_type") == code
        occ = F.when(cond, label) if occ is None else occ.when(cond, label)
    occ = occ.otherwise(F.col("occupation_type"))
    score = F.format_string("%.3f", F.round(F.col("lead_priority_score"), 3))
    return leads.withColumns({
        "outcome": outcome, "occupation_label": occ,
        "intent_pct": _pct(_p()), "affordability_pct": _pct(_a()),
        "score_text": F.when(F.col("lead_priority_score").isNotNull(), score),
        "income_text": rupees(F.col("estimated_monthly_income"))})


CONSOLE_COLUMNS = (
    "customer_id", "rank", "intent_band", "affordability_band", "priority_band", "note", "drivers",
    "risks", "summary", "opener", "action", "decision", "outcome", "occupation_label", "intent_pct",
    "affordability_pct", "score_text", "income_text",
)


def console_records(leads: DataFrame) -> DataFrame:
    """Every guidance column for every lead, in one projection."""
    out = leads
    for step in (score_bands, explanation_note, positive_drivers, risk_factors, lead_brief,
                 next_best_action, call_decision, report_columns):
        out = step(out)
    return out.select(*CONSOLE_COLUMNS)
