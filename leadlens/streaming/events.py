"""Streaming intent counts over a folder of arriving app-event files.

The counts are the batch ``event_counts``. Each batch stores the events that no
earlier batch stored (``arrivals``), so a copy that arrives at any later time counts
once, and then their counts per customer. The current table is the sum of these
counts. A batch that runs again replaces its own events and counts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from leadlens.operators.cleaning import dedup_events
from leadlens.operators.intent import AS_OF, COUNT_COLUMNS, WINDOW_DAYS, days_before_end, event_counts
from leadlens.sources.schemas import BEHAVIORAL_LOG
from leadlens.streaming.arrivals import earlier_rows, store_rows, stored_keys

_ARRIVED = "event_id string, customer_id string, event_type string, timestamp timestamp_ntz, month date, batch long"


def intent_count_stream(spark: SparkSession, source_dir: str, sink_dir: str, checkpoint_dir: str,
                        as_of: dt.datetime = AS_OF, window_days: int = WINDOW_DAYS,
                        files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    stream = (spark.readStream.schema(BEHAVIORAL_LOG)
              .option("maxFilesPerTrigger", files_per_batch).parquet(source_dir))

    def count_new(batch: DataFrame, batch_id: int) -> None:
        stored = stored_keys(batch, "event_id", "timestamp", f"{sink_dir}/events", _ARRIVED, batch_id)
        events = dedup_events(batch, stored).select("event_id", "customer_id", "event_type", "timestamp")
        store_rows(events, "timestamp", f"{sink_dir}/events", batch_id)
        new = earlier_rows(spark, f"{sink_dir}/events", _ARRIVED, batch_id + 1).where(F.col("batch") == batch_id)
        counts = event_counts(new.withColumn("days_before_end", days_before_end(F.col("timestamp"), as_of)), window_days)
        counts.write.mode("overwrite").parquet(f"{sink_dir}/counts/batch={batch_id}")

    writer = stream.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(count_new)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_counts(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The counts of every customer seen so far."""
    return spark.read.parquet(f"{sink_dir}/counts").groupBy("customer_id").agg(*[F.sum(c).alias(c) for c in COUNT_COLUMNS])
