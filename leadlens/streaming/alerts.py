"""Alerts for relationship managers, sent once per customer when arriving events show strong purchase intent.

Intent is strong from the fifth intent event on (calculator use or product page view).
The state of a customer is small: the events met so far, at most four, or only the mark
that the alert is out. It also tells repeated deliveries apart, so no other event id has
to be remembered.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from leadlens.functions.text import norm_text
from leadlens.operators.intent import INTENT_EVENTS
from leadlens.sources.schemas import BEHAVIORAL_LOG

EVENTS_TO_ALERT = 5


def preferred_of(products: list[str | None]) -> str:
    """The most frequent product, the lowest name on a tie; 'none' if no event names one."""
    named = [p for p in products if p is not None]
    return min(named, key=lambda p: (-named.count(p), p), default="none")


def _first_alert(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    alerted, ids, products = state.get if state.exists else (False, [], [])
    ids, products = list(ids), list(products)
    # Chunks come in any order; only the earliest new events are kept while reading them.
    earliest: list[tuple] = []
    if not alerted:
        for chunk in chunks:
            rows = [row for row in zip(chunk["arrived"], chunk["event_id"], chunk["product"]) if row[1] not in ids]
            first: dict[str, tuple] = {}
            for row in sorted(earliest + rows, key=lambda row: row[:2]):
                first.setdefault(row[1], row)
            earliest = list(first.values())[:EVENTS_TO_ALERT - len(ids)]
    ids += [row[1] for row in earliest]
    products += [row[2] for row in earliest]
    if alerted or len(ids) < EVENTS_TO_ALERT:
        state.update((alerted, ids, products))
    else:
        state.update((True, [], []))
        yield pd.DataFrame({"customer_id": [key[0]], "arrived": [earliest[-1][0]], "product": [preferred_of(products)]})


def hot_lead_alerts(events: DataFrame, customers: DataFrame) -> DataFrame:
    """(customer_id, alerted_at, product) once for each of ``customers`` whose fifth intent event arrives.

    ``events`` is a stream of raw app events. Micro-batches count in turn, and within one
    the order is ``received_at``, then ``event_id``; the time of the event itself doesn't
    matter. A repeated event id counts once. ``product`` is the one that most of the five
    events name. Later events never change or repeat an alert.
    """
    known = customers.where("customer_id is not null").select("customer_id").distinct()
    intent = events.select("customer_id", "event_id", F.unix_micros("received_at").alias("arrived"),
                           norm_text("product_viewed").alias("product"), norm_text("event_type").alias("event_type"))
    alerts = (intent.where(F.col("event_type").isin(*INTENT_EVENTS)).drop("event_type")
              .join(known, "customer_id", "left_semi").groupBy("customer_id")
              .applyInPandasWithState(_first_alert, "customer_id string, arrived long, product string",
                                      "alerted boolean, event_ids array<string>, products array<string>",
                                      "append", GroupStateTimeout.NoTimeout))
    return alerts.select("customer_id", F.timestamp_micros("arrived").alias("alerted_at"), "product")


def hot_lead_alert_stream(spark: SparkSession, source_dir: str, customers: DataFrame, sink_dir: str, checkpoint_dir: str,
                          files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """Append ``hot_lead_alerts`` of arriving event files to a Parquet table at ``sink_dir``.

    State and progress are kept in ``checkpoint_dir``, and the file sink commits each
    batch once, so a restart neither loses nor repeats an alert.
    """
    events = (spark.readStream.schema(BEHAVIORAL_LOG)
              .option("maxFilesPerTrigger", files_per_batch).parquet(source_dir))
    writer = (hot_lead_alerts(events, customers).writeStream.format("parquet").outputMode("append")
              .option("path", sink_dir).option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
