"""Reviews of ranked leads: early risk signals, rank movement and the product-fit rules."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadlens.functions.text import norm_text

LAST_MONTH = dt.date(2025, 6, 1)
TREND_CATEGORIES = ("bounce", "window_dressing")


def bounce_trend(ranked: DataFrame, categorised: DataFrame, last_month: dt.date = LAST_MONTH) -> DataFrame:
    """Monthly bounces and window dressing of every ranked lead, with the change from the month before.

    Every lead has a row for each month from the ledger's earliest to ``last_month``,
    zero-filled. Transactions without an amount don't count. The first month has no change.
    """
    month = F.trunc("date", "month")
    counts = (categorised.where(F.col("amount").isNotNull() & F.col("predicted_category").isin(*TREND_CATEGORIES))
              .groupBy("customer_id", month.alias("month"))
              .agg(*[F.count_if(F.col("predicted_category") == c).alias(f"{c}_count") for c in TREND_CATEGORIES]))
    last = F.lit(last_month)
    # One list of calendar months, null for a ledger without any up to the last.
    calendar = categorised.agg(F.min(month).alias("first")).select(
        F.when(F.col("first") <= last, F.sequence("first", last, F.expr("interval 1 month")))).scalar()
    grid = ranked.select("customer_id", "rank", F.explode(calendar).alias("month"))
    filled = grid.join(counts, ["customer_id", "month"], "left").na.fill(0, [f"{c}_count" for c in TREND_CATEGORIES])
    in_order = Window.partitionBy("customer_id").orderBy("month")
    changes = [x for c in TREND_CATEGORIES for x in (
        F.col(f"{c}_count"), (F.col(f"{c}_count") - F.lag(f"{c}_count").over(in_order)).alias(f"{c}_change"))]
    return filled.select("customer_id", "month", F.col("rank").cast("long"), *changes)


def rank_drift(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Rank movement of each customer between two scoring runs of the same customers.

    ``rank_change`` is positive for a climb. ``top20_change`` tells who entered, left
    or stayed in the top 20 % of ranks.
    """
    top = F.floor(current.agg(F.count(F.lit(1))).scalar() / 5)
    both = (previous.select("customer_id", F.col("rank").cast("long").alias("previous_rank"))
            .join(current.select("customer_id", F.col("rank").cast("long").alias("current_rank")), "customer_id"))
    was, now = F.col("previous_rank") <= top, F.col("current_rank") <= top
    return both.select("customer_id", "previous_rank", "current_rank",
                       (F.col("previous_rank") - F.col("current_rank")).alias("rank_change"),
                       F.when(was & now, "stayed").when(now, "entered").when(was, "left").otherwise("outside")
                       .alias("top20_change"))


def product_rule_review(leads: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Application and conversion per researched product, with and without the product-fit boost.

    ``leads`` are assembled leads with ``product_fit_multiplier``. Leads without an
    outcome count in ``n_leads`` only; a rate over no leads is null.
    """
    applied = F.col("applied_flag") == 1
    same = F.coalesce(norm_text("loan_type") == F.col("preferred_product"), F.lit(False))
    return (leads.join(outcomes.select("customer_id", "loan_type"), "customer_id", "left")
            .groupBy("preferred_product", (F.col("product_fit_multiplier") > 1).alias("boosted"))
            .agg(F.count(F.lit(1)).alias("n_leads"), F.count_if(applied).alias("n_applied"),
                 F.avg("applied_flag").alias("application_rate"), F.avg("converted_flag").alias("conversion_rate"),
                 F.avg(F.when(applied, same.cast("int"))).alias("same_product_rate")))
