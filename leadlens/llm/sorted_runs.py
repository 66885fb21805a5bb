"""Exact places and running totals of all rows, by parallel sorting with regular sampling.

Every partition is sorted by itself (a run) and gives keys at regular distances. Evenly
spaced ones of these keys split the whole order into segments of about equal length. Each
row goes to the task of its segment, which merges what the runs sent. The row counts of
the segments before it then turn a place in the segment into a place among all rows.

Splitters only balance the tasks: whatever they are, places and totals are exact, so a
task that runs again after a lost executor gives the same rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from leadlens.session import work_root

KEYS_PER_SEGMENT = 32
_SIGN = np.uint64(1 << 63)


def _sortable(columns: list[pa.Array]) -> np.ndarray:
    """One byte string per row; they compare as the rows do by the given long and double columns."""
    out = []
    for column in columns:
        values = column.to_numpy(zero_copy_only=False)
        if values.dtype.kind == "f":
            bits = (values + 0.0).view(np.uint64)
            out.append(np.where(bits & _SIGN, ~bits, bits | _SIGN))
        else:
            out.append(values.astype(np.int64).view(np.uint64) ^ _SIGN)
    table = np.stack(out, axis=1).astype(">u8")
    return np.ascontiguousarray(table).view(f"S{8 * len(columns)}").ravel()


def place_rows(rows: DataFrame, keys: list[str], sums: tuple[str, ...] = ()) -> tuple[DataFrame, dict[str, int]]:
    """``rows`` with their ``place`` (1, 2, ... by ascending ``keys``), and the totals of ``sums``.

    ``keys`` are long or double columns without nulls; rows equal in all of them follow
    one another in any order. Each long column of ``sums`` adds ``<column>_before``, its
    total over all earlier rows. There are as many segments as
    ``spark.sql.shuffle.partitions``. The driver gets about 32 keys and one row of
    totals for each.
    """
    spark = rows.sparkSession
    work_root(spark)
    segments = int(spark.conf.get("spark.sql.shuffle.partitions"))
    runs = rows.sortWithinPartitions(*keys).checkpoint()

    stride = max(1, runs.count() // (KEYS_PER_SEGMENT * segments))
    # Runs start at different offsets, so their rounding doesn't add up.
    in_run = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) + F.spark_partition_id() * 7919
    sample = runs.withColumn("_at", in_run).where(F.col("_at") % stride == 0).select(*keys).toArrow().combine_chunks()
    found = np.sort(_sortable([c.combine_chunks() for c in sample.columns])) if len(sample) else np.zeros(0, "S8")
    splitters = found[np.arange(1, segments) * len(found) // segments] if len(found) else found

    @F.arrow_udf("int")
    def segment_of(*columns: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(splitters, _sortable(list(columns)), "right").astype(np.int32))

    dealt = runs.withColumn("_segment", segment_of(*keys))
    counted = (dealt.groupBy("_segment").agg(F.count(F.lit(1)), *[F.sum(c) for c in sums])
               .orderBy("_segment").collect())
    sizes = np.array([[x or 0 for x in r[1:]] for r in counted], np.int64).reshape(len(counted), 1 + len(sums))
    starts = dict(zip((r["_segment"] for r in counted), np.cumsum(sizes, axis=0) - sizes))

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for batch in batches:
            if not len(batch):
                continue
            if before is None:
                before = starts[batch.column("_segment")[0].as_py()].copy()
            added = [np.arange(1, len(batch) + 1) + before[0]]
            before[0] += len(batch)
            for k, name in enumerate(sums, 1):
                values = batch.column(name).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
                running = np.cumsum(values)
                added.append(running - values + before[k])
                before[k] += running[-1]
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in names[:width]] + [pa.array(a, pa.int64()) for a in added], names)

    width = len(rows.columns)
    names = [*rows.columns, "place", *[f"{c}_before" for c in sums]]
    schema = StructType(list(rows.schema.fields))
    for name in names[width:]:
        schema = schema.add(name, LongType())
    placed = (dealt.repartitionById(segments, "_segment").sortWithinPartitions("_segment", *keys)
              .mapInArrow(number, schema))
    return placed, dict(zip(sums, sizes.sum(axis=0).tolist()[1:]))
