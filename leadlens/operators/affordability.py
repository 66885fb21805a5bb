"""Affordability features from the categorised ledger.

The single-purpose operators (``monthly_credits``, ``income_stability``,
``category_totals``, ...) each state one feature family. ``affordability_features``
computes all twelve columns in one pass over the ledger instead: a first
aggregate at (customer, month) grain carries every conditional sum and count,
and a second, much smaller aggregate folds the months into one customer row.
Both levels are algebraic, so Spark combines rows inside each map task before
shuffling and a customer holding a large share of the ledger costs one partial
row per task and month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlens.functions.text import norm_text
from leadlens.operators.categorize import CATEGORIES

FEATURE_COLUMNS = (
    "avg_monthly_credit", "income_cv", "income_stability_index",
    "emi_to_income_ratio", "rent_to_income_ratio", "discretionary_to_income_ratio",
    "bounce_count", "window_dressing_flag", "total_txn_count", "avg_txn_amount",
    "count_salary", "count_business_income",
)


def _is_credit() -> Column:
    return norm_text("direction") == "credit"


def _month() -> Column:
    return F.trunc("date", "month").alias("month")


def monthly_credits(ledger: DataFrame) -> DataFrame:
    """Credited total and count per (customer_id, calendar month).

    A credit is a row whose trimmed, lower-cased direction is 'credit'; rows
    without customer or amount are ignored. Months without a credit are absent.
    """
    credits = ledger.where(_is_credit() & F.col("customer_id").isNotNull() & F.col("amount").isNotNull())
    return (credits.groupBy("customer_id", _month())
            .agg(F.sum("amount").alias("monthly_credit"), F.count(F.lit(1)).alias("n_credits")))


def _stability(mean: Column, std: Column) -> tuple[Column, Column]:
    cv = F.when(mean == 0, F.lit(0.0)).otherwise(F.try_divide(std, mean))
    return cv, F.try_divide(F.lit(1.0), F.lit(1.0) + cv)


def income_stability(monthly: DataFrame) -> DataFrame:
    """Mean, sample spread and stability of monthly credits per customer.

    One month gives a spread of 0, a cv of 0 and a stability index of 1.
    """
    agg = (monthly.groupBy("customer_id")
           .agg(F.avg("monthly_credit").alias("avg_monthly_credit"),
                F.coalesce(F.stddev_samp("monthly_credit"), F.lit(0.0)).alias("std_monthly_credit"),
                F.count(F.lit(1)).alias("n_active_months")))
    cv, index = _stability(F.col("avg_monthly_credit"), F.col("std_monthly_credit"))
    return agg.withColumn("income_cv", cv).withColumn("income_stability_index", index)


def category_totals(categorised: DataFrame, categories=CATEGORIES) -> DataFrame:
    """Signed total and count per customer for each predicted category, zero-filled."""
    rows = categorised.where(F.col("customer_id").isNotNull() & F.col("amount").isNotNull())
    pred = F.col("predicted_category")
    aggs = [F.coalesce(F.sum(F.when(pred == c, F.col("amount"))), F.lit(0.0)).alias(f"total_{c}")
            for c in categories]
    aggs += [F.count_if(pred == c).alias(f"count_{c}") for c in categories]
    return rows.groupBy("customer_id").agg(*aggs)


def _ratio(total: Column, credit: Column) -> Column:
    return F.when(credit == 0, F.lit(0.0)).otherwise(F.coalesce(F.try_divide(F.abs(total), credit), F.lit(0.0)))


def obligation_ratios(stability: DataFrame, totals: DataFrame) -> DataFrame:
    """EMI, rent and discretionary totals as shares of total credited income.

    Total credit = mean monthly credit x active months (0 without a credit
    month); a ratio is 0 when that total is 0.
    """
    joined = totals.join(stability.select("customer_id", "avg_monthly_credit", "n_active_months"),
                         "customer_id", "left")
    credit = F.coalesce(F.col("avg_monthly_credit") * F.col("n_active_months"), F.lit(0.0))
    return joined.select("customer_id",
                         _ratio(F.col("total_emi"), credit).alias("emi_to_income_ratio"),
                         _ratio(F.col("total_rent"), credit).alias("rent_to_income_ratio"),
                         _ratio(F.col("total_discretionary"), credit).alias("discretionary_to_income_ratio"))


def risk_flags(totals: DataFrame) -> DataFrame:
    """Bounce count over the whole history and a window-dressing flag."""
    return totals.select("customer_id", F.col("count_bounce").alias("bounce_count"),
                         (F.col("count_window_dressing") > 0).cast("int").alias("window_dressing_flag"))


def transaction_activity(ledger: DataFrame) -> DataFrame:
    """Number of transactions with an amount and their mean absolute size."""
    return (ledger.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
            .agg(F.count("amount").alias("total_txn_count"),
                 F.avg(F.abs("amount")).alias("avg_txn_amount")))


_MONTH_TOTALS = ("t_emi", "t_rent", "t_discretionary", "credit_sum", "amount_sum", "abs_sum", "credit_n", "n_amount",
                 "n_bounce", "n_window_dressing", "n_salary", "n_business_income")


def month_totals(categorised: DataFrame, *apart: Column) -> DataFrame:
    """One row per (customer, month) with every sum and count that the features need.

    Rows that differ in the columns ``apart`` are kept apart; ``merge_months`` puts
    them together again.
    """
    amount, pred = F.col("amount"), F.col("predicted_category")
    has_amount = amount.isNotNull()
    credit = _is_credit() & has_amount
    return (categorised.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id", _month(), *apart)
            .agg(F.sum(F.when(credit, amount)).alias("credit_sum"),
                 F.count_if(credit).alias("credit_n"),
                 F.count(amount).alias("n_amount"),
                 F.sum(amount).alias("amount_sum"),
                 F.sum(F.abs(amount)).alias("abs_sum"),
                 *[F.sum(F.when(pred == c, amount)).alias(f"t_{c}") for c in ("emi", "rent", "discretionary")],
                 *[F.count_if((pred == c) & has_amount).alias(f"n_{c}")
                   for c in ("bounce", "window_dressing", "salary", "business_income")]))


def merge_months(totals: DataFrame) -> DataFrame:
    """One row per (customer, month) again, from totals that were kept apart or taken at different times."""
    return totals.groupBy("customer_id", "month").agg(*[F.sum(c).alias(c) for c in _MONTH_TOTALS])


def affordability_features(categorised: DataFrame, customers: DataFrame) -> DataFrame:
    """The twelve affordability features for every customer of ``customers``.

    Customers without a credit month (no ledger rows, or debits only) get 0
    in every column. Ledger customers missing from ``customers`` are left out.
    """
    return features_of_months(month_totals(categorised), customers)


def features_of_months(monthly: DataFrame, customers: DataFrame) -> DataFrame:
    """``affordability_features`` from the totals of each customer and month."""
    month_credit = F.when(F.col("credit_n") > 0, F.col("credit_sum"))
    per_customer = (monthly.groupBy("customer_id")
                    .agg(F.avg(month_credit).alias("mean"),
                         F.coalesce(F.stddev_samp(month_credit), F.lit(0.0)).alias("std"),
                         F.count(month_credit).alias("months"),
                         F.sum("n_amount").alias("total_txn_count"),
                         F.sum("abs_sum").alias("abs_sum"),
                         *[F.coalesce(F.sum(f"t_{c}"), F.lit(0.0)).alias(f"t_{c}")
                           for c in ("emi", "rent", "discretionary")],
                         *[F.sum(f"n_{c}").alias(f"n_{c}")
                           for c in ("bounce", "window_dressing", "salary", "business_income")])
                    .where(F.col("months") > 0))
    cv, index = _stability(F.col("mean"), F.col("std"))
    total_credit = F.col("mean") * F.col("months")
    features = per_customer.select(
        "customer_id",
        F.col("mean").alias("avg_monthly_credit"),
        cv.alias("income_cv"),
        index.alias("income_stability_index"),
        _ratio(F.col("t_emi"), total_credit).alias("emi_to_income_ratio"),
        _ratio(F.col("t_rent"), total_credit).alias("rent_to_income_ratio"),
        _ratio(F.col("t_discretionary"), total_credit).alias("discretionary_to_income_ratio"),
        F.col("n_bounce").alias("bounce_count"),
        (F.col("n_window_dressing") > 0).cast("int").alias("window_dressing_flag"),
        F.col("total_txn_count"),
        F.try_divide(F.col("abs_sum"), F.col("total_txn_count")).alias("avg_txn_amount"),
        F.col("n_salary").alias("count_salary"),
        F.col("n_business_income").alias("count_business_income"),
    )
    joined = customers.select("customer_id").join(features, "customer_id", "left")
    zero = {"bounce_count": 0, "window_dressing_flag": 0, "total_txn_count": 0,
            "count_salary": 0, "count_business_income": 0}
    return joined.select("customer_id", *[
        F.coalesce(F.col(c), F.lit(zero.get(c, 0.0))).cast(
            "long" if c in ("bounce_count", "total_txn_count", "count_salary", "count_business_income")
            else "int" if c == "window_dressing_flag" else "double").alias(c)
        for c in FEATURE_COLUMNS])
