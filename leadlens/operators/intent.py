"""Intent features from the app event log.

``events`` below are de-duplicated events (``cleaning.dedup_events``) with
normalised types. ``intent_features`` computes every behavioural column in one
pass: a first aggregate at (customer, product) grain holds the conditional
counts, the least intent recency and the session sums, and a second aggregate
folds the products into one row per customer and picks the preferred product.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

AS_OF = dt.datetime(2025, 6, 30)  # observation end, 30 June 2025 00:00, no time zone
WINDOW_DAYS = 30
NO_INTENT_RECENCY = 999
INTENT_EVENTS = ("loan_calculator_used", "product_page_view")
_DAY_MICROS = 86_400_000_000

COUNT_COLUMNS = (
    "login_count", "calculator_use_count_30d", "calculator_use_count_total",
    "product_page_view_count_30d", "product_page_view_count_total",
    "customer_care_chat_count", "sms_click_count",
)
BEHAVIOUR_COLUMNS = COUNT_COLUMNS + (
    "preferred_product", "product_view_concentration",
    "days_since_last_intent_event", "avg_session_duration",
)
PROFILE_COLUMNS = (
    "age", "occupation_type", "city_tier", "existing_loan_count",
    "residence_type", "relationship_tenure_years", "bureau_score_proxy",
)


def _as_of_lit(as_of: dt.datetime) -> Column:
    return F.lit(as_of.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def days_before_end(ts: Column, as_of: dt.datetime = AS_OF) -> Column:
    """Whole days from ``ts`` back to ``as_of``: floor(elapsed / 24 h), exact to the microsecond.

    An event 10 hours before the end is day 0; one 9 hours after it is day -1.
    """
    micros = F.timestamp_diff("MICROSECOND", ts, _as_of_lit(as_of))
    return F.floor(micros / F.lit(_DAY_MICROS)).cast("long")


def event_recency(events: DataFrame, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Per event: customer_id, event_type and days_before_end."""
    return events.select("event_id", "customer_id", "event_type",
                         days_before_end(F.col("timestamp"), as_of).alias("days_before_end"))


def _is(t: str) -> Column:
    return F.col("event_type") == t


def _recent(window_days: int) -> Column:
    return F.col("days_before_end") <= window_days


def _is_intent() -> Column:
    return F.col("event_type").isin(*INTENT_EVENTS)


def _count_aggs(window_days: int) -> list[Column]:
    return [
        F.count_if(_is("app_login")).alias("login_count"),
        F.count_if(_is("loan_calculator_used") & _recent(window_days)).alias("calculator_use_count_30d"),
        F.count_if(_is("loan_calculator_used")).alias("calculator_use_count_total"),
        F.count_if(_is("product_page_view") & _recent(window_days)).alias("product_page_view_count_30d"),
        F.count_if(_is("product_page_view")).alias("product_page_view_count_total"),
        F.count_if(_is("customer_care_chat")).alias("customer_care_chat_count"),
        F.count_if(_is("sms_click")).alias("sms_click_count"),
    ]


def event_counts(recency: DataFrame, window_days: int = WINDOW_DAYS) -> DataFrame:
    """Per customer: the seven event counts (``recency`` is ``event_recency`` output)."""
    return recency.groupBy("customer_id").agg(*_count_aggs(window_days))


def product_preference(events: DataFrame) -> DataFrame:
    """Most researched product among intent events and its share of them.

    Ties go to the lowest product name; events with a null product count in
    the share's divisor but cannot win. No intent product: 'none' and 0.
    """
    per_product = (events.groupBy("customer_id", "product_viewed")
                   .agg(F.count_if(_is_intent()).alias("n")))
    return _fold_products(per_product.groupBy("customer_id"), "n", "product_viewed").select(
        "customer_id", "preferred_product", "product_view_concentration")


def _fold_products(grouped, n_col: str, product_col: str, *extra: Column) -> DataFrame:
    best = F.min(F.when((F.col(n_col) > 0) & F.col(product_col).isNotNull(),
                        F.struct((-F.col(n_col)).alias("neg"), F.col(product_col).alias("p"))))
    folded = grouped.agg(best.alias("_best"), F.sum(n_col).alias("_intent"), *extra)
    return (folded
            .withColumn("preferred_product", F.coalesce(F.col("_best.p"), F.lit("none")))
            .withColumn("product_view_concentration",
                        F.coalesce(F.try_divide((-F.col("_best.neg")).cast("double"), F.col("_intent")),
                                   F.lit(0.0)))
            .drop("_best", "_intent"))


def intent_recency(recency: DataFrame) -> DataFrame:
    """Least days_before_end among a customer's intent events, else 999."""
    return (recency.groupBy("customer_id")
            .agg(F.coalesce(F.min(F.when(_is_intent(), F.col("days_before_end"))),
                            F.lit(NO_INTENT_RECENCY)).cast("long").alias("days_since_last_intent_event")))


def session_engagement(events: DataFrame) -> DataFrame:
    """Mean non-null session duration over events of every type."""
    return events.groupBy("customer_id").agg(
        F.avg("session_duration_seconds").alias("avg_session_duration"))


def product_totals(events: DataFrame, *apart: Column, as_of: dt.datetime = AS_OF,
                   window_days: int = WINDOW_DAYS) -> DataFrame:
    """One row per (customer, product) with every count and sum that the features need.

    Rows that differ in the columns ``apart`` are kept apart; ``merge_products`` puts
    them together again.
    """
    e = events.withColumn("days_before_end", days_before_end(F.col("timestamp"), as_of))
    dur = F.col("session_duration_seconds")
    return (e.groupBy("customer_id", "product_viewed", *apart)
            .agg(*_count_aggs(window_days),
                 F.count_if(_is_intent()).alias("n_intent"),
                 F.min(F.when(_is_intent(), F.col("days_before_end"))).alias("recency"),
                 F.sum(dur.cast("long")).alias("dur_sum"),
                 F.count(dur).alias("dur_n")))


def merge_products(totals: DataFrame) -> DataFrame:
    """One row per (customer, product) again, from totals that were kept apart."""
    return totals.groupBy("customer_id", "product_viewed").agg(
        F.min("recency").alias("recency"), *[F.sum(c).alias(c) for c in (*COUNT_COLUMNS, "n_intent", "dur_sum", "dur_n")])


def _behaviour(totals: DataFrame) -> DataFrame:
    """The eleven behavioural columns of every customer in ``totals``."""
    folded = _fold_products(totals.groupBy("customer_id"), "n_intent", "product_viewed",
                            *[F.sum(c).alias(c) for c in COUNT_COLUMNS],
                            F.min("recency").alias("recency"),
                            F.sum("dur_sum").alias("dur_sum"), F.sum("dur_n").alias("dur_n"))
    return folded.select(
        "customer_id", *COUNT_COLUMNS, "preferred_product", "product_view_concentration",
        F.coalesce(F.col("recency"), F.lit(NO_INTENT_RECENCY)).cast("long").alias("days_since_last_intent_event"),
        F.try_divide(F.col("dur_sum").cast("double"), F.col("dur_n")).alias("avg_session_duration"))


def intent_features(events: DataFrame, customers: DataFrame, as_of: dt.datetime = AS_OF,
                    window_days: int = WINDOW_DAYS, keep_zero_recency: bool = False) -> DataFrame:
    """The eighteen intent features for every customer of ``customers``.

    Customers without events get zero counts, 'none', 0, 999 and 0. A recency
    of exactly 0 is reported as 999 as well, unless ``keep_zero_recency``: the
    original fill rule cannot tell "no intent event" from "today". Negative
    recencies (events after ``as_of``) stay.
    """
    return features_of_products(product_totals(events, as_of=as_of, window_days=window_days), customers, keep_zero_recency)


def features_of_products(totals: DataFrame, customers: DataFrame, keep_zero_recency: bool = False) -> DataFrame:
    """``intent_features`` from the totals of each customer and product."""
    behaviour = _behaviour(totals)
    joined = customers.select("customer_id", *PROFILE_COLUMNS).join(behaviour, "customer_id", "left")
    recency = F.coalesce(F.col("days_since_last_intent_event"), F.lit(NO_INTENT_RECENCY))
    if not keep_zero_recency:
        recency = F.when(recency == 0, F.lit(NO_INTENT_RECENCY)).otherwise(recency)
    return joined.select(
        "customer_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in COUNT_COLUMNS],
        F.coalesce(F.col("preferred_product"), F.lit("none")).alias("preferred_product"),
        F.coalesce(F.col("product_view_concentration"), F.lit(0.0)).alias("product_view_concentration"),
        recency.cast("long").alias("days_since_last_intent_event"),
        F.coalesce(F.col("avg_session_duration"), F.lit(0.0)).alias("avg_session_duration"),
        *PROFILE_COLUMNS)
