"""Streaming jobs on small ledger and event files that the tests write."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from leadlens.session import new_run_folder
from leadlens.sources.schemas import BEHAVIORAL_LOG, TRANSACTION_LEDGER
from leadlens.streaming import alerts, events


def _rows(spark, rows):
    names = TRANSACTION_LEDGER.fieldNames()
    made = [{"customer_id": "C1", "direction": "credit", "date": dt.date(2024, 1, 20), **r} for r in rows]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in made], TRANSACTION_LEDGER)


def test_event_counts_add_up_over_batches_and_count_copies_once(spark):
    folder, names = new_run_folder(spark, "count-stream-test"), BEHAVIORAL_LOG.fieldNames()

    def event(event_id, kind, day, customer="A"):
        return {"customer_id": customer, "event_id": event_id, "event_type": kind, "timestamp": day, "received_at": day}
    april, june = dt.datetime(2025, 4, 1), dt.datetime(2025, 6, 20)
    login = event("e1", "App_Login ", april)
    deliveries = [[login, login, event("e2", "loan_calculator_used", april)],
                  [event("e3", "loan_calculator_used", june), login, event("e4", None, june, "B")],
                  [login, event("e2", "loan_calculator_used", april)]]  # nothing new
    for rows in deliveries:
        made = spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], BEHAVIORAL_LOG)
        made.coalesce(1).write.mode("append").parquet(f"{folder}/landing")
        events.intent_count_stream(spark, f"{folder}/landing", f"{folder}/sink", f"{folder}/checkpoint").awaitTermination()
    got = {r["customer_id"]: (r["login_count"], r["calculator_use_count_30d"], r["calculator_use_count_total"])
           for r in events.current_counts(spark, f"{folder}/sink").collect()}
    assert got == {"A": (1, 1, 2), "B": (0, 0, 0)}


def test_one_alert_on_the_fifth_distinct_intent_event(spark):
    folder, names = new_run_folder(spark, "alert-stream-test"), BEHAVIORAL_LOG.fieldNames()

    def event(customer, event_id, minute, product=None, kind=" Product_Page_View"):
        return {"customer_id": customer, "event_id": event_id, "event_type": kind, "product_viewed": product,
                "timestamp": dt.datetime(2025, 1, 1), "received_at": dt.datetime(2025, 6, 1, 0, minute)}
    deliveries = [
        [event("A", "a1", 1, "home"), event("A", "a2", 2, " AUTO"), event("A", "a2", 2, "auto"),
         event("A", "a0", 0, kind="app_login"), event("B", "b1", 1), event("stranger", "s1", 1)],
        # a1 and a2 come again; the fifth event is in the middle of this delivery, whose rows are in no order.
        [event("A", "a7", 19, "personal"), event("A", "a5", 15, "home"), event("A", "a1", 11, "home"), event("A", "a6", 16, "personal"),
         event("A", "a2", 12, "auto"), event("A", "a3", 13, None), event("A", "a4", 14, "auto"), event("A", "a5", 18, "home")]
        + [event("stranger", f"s{k}", k) for k in range(2, 9)] + [event("B", f"b{k}", 20, None) for k in range(2, 5)],
        [event("A", f"x{k}", 30 + k, "mortgage") for k in range(6)] + [event("B", "b5", 31), event("B", "b5", 31)],
    ]
    known = spark.createDataFrame([("A",), ("B",), ("B",), ("C",), (None,)], "customer_id string")
    for rows in deliveries:
        made = spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], BEHAVIORAL_LOG)
        made.coalesce(1).write.mode("append").parquet(f"{folder}/landing")
        # Each delivery restarts the stopped query.
        alerts.hot_lead_alert_stream(spark, f"{folder}/landing", known, f"{folder}/sink", f"{folder}/checkpoint").awaitTermination()
    got = {tuple(r) for r in spark.read.parquet(f"{folder}/sink").collect()}
    assert got == {("A", dt.datetime(2025, 6, 1, 0, 15), "auto"), ("B", dt.datetime(2025, 6, 1, 0, 31), "none")}
