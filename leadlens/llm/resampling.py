"""Importance resampling: draws the documents that look most like a target collection.

A text is seen as its words and pairs of neighbouring words, dealt into hash buckets.
Two arrays of bucket counts, one of the whole corpus and one of the target, give every
bucket a gain: the logarithm of how much more usual it is in the target. A document's
weight is its mean gain. Adding Gumbel noise to the weights and keeping the highest
scores draws documents without replacement, in proportion to their importance.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.llm.sorted_runs import place_rows
from leadlens.llm.words import ALPHANUMERIC, text_slices, word_spans

BUCKETS = 10_000
GAIN_UNIT = 1000  # weights and scores are whole thousandths of a natural logarithm
_STEPS = 64  # bytes of a word that are read for all words together; the few longer ones go on alone

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
# CRC-32 (reflected polynomial 0xEDB88320) of each single byte.
_CRC_BYTE = np.arange(256, dtype=np.uint32)
for _ in range(8):
    _CRC_BYTE = np.where(_CRC_BYTE & 1, (_CRC_BYTE >> 1) ^ np.uint32(0xEDB88320), _CRC_BYTE >> 1)


def _read_on(register: np.ndarray, raw: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """CRC-32 registers after reading ``sizes`` more bytes from each start."""
    order = np.argsort(-sizes, kind="stable")
    state, at, left = register[order], starts[order], sizes[order]
    longer = len(left) - np.cumsum(np.bincount(np.minimum(left, _STEPS), minlength=_STEPS + 1))
    for k in range(_STEPS):
        n = longer[k]
        if not n:
            break
        old = state[:n]
        state[:n] = _CRC_BYTE[(old ^ raw[at[:n] + k]) & np.uint32(255)] ^ (old >> np.uint32(8))
    for i in np.flatnonzero(left > _STEPS):
        rest = raw[at[i] + _STEPS:at[i] + left[i]].tobytes()
        state[i] = zlib.crc32(rest, int(state[i]) ^ 0xFFFFFFFF) ^ 0xFFFFFFFF
    out = np.empty_like(state)
    out[order] = state
    return out


def feature_buckets(raw: np.ndarray, offsets: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket of every word, bucket of every word pair by its first word, and n + 1 offsets of each text's words.

    The bucket is the CRC-32 of the feature's bytes modulo ``buckets``, A-Z read as
    a-z and the words of a pair parted by one space. The last word of a text begins no
    pair: -1.
    """
    starts, ends, bounds = word_spans(raw, offsets, ALPHANUMERIC)
    raw, sizes = _LOWER[raw], ends - starts
    words = _read_on(np.full(len(starts), 0xFFFFFFFF, np.uint32), raw, starts, sizes)
    pairs = np.full(len(starts), -1, np.int64)
    first = np.ones(len(starts), bool)
    first[bounds[1:][np.diff(bounds) > 0] - 1] = False
    first = np.flatnonzero(first)
    spaced = _CRC_BYTE[(words[first] ^ np.uint32(32)) & np.uint32(255)] ^ (words[first] >> np.uint32(8))
    pairs[first] = ~_read_on(spaced, raw, starts[first + 1], sizes[first + 1]) % np.uint32(buckets)
    return (~words % np.uint32(buckets)).astype(np.int64), pairs, bounds


def _bucket_counts(texts: DataFrame, text_col: str, buckets: int) -> np.ndarray:
    """How often each bucket is met in all texts; the driver gets one row per bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, raw, offsets in text_slices(batch.column(0)):
                words, pairs, _ = feature_buckets(raw, offsets, buckets)
                total += np.bincount(words, minlength=buckets) + np.bincount(pairs[pairs >= 0], minlength=buckets)
        met = np.flatnonzero(total)
        yield pa.record_batch({"bucket": pa.array(met, pa.int64()), "n": pa.array(total[met], pa.int64())})

    counts = np.zeros(buckets, np.int64)
    for row in texts.select(text_col).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target to its share in the corpus, one added to every count."""
    all_corpus, all_target = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    return np.array([math.floor(GAIN_UNIT * math.log((t + 1.0) * all_corpus / ((s + 1.0) * all_target)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def resample(documents: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7,
             buckets: int = BUCKETS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id_col, n_features, weight, score, rank) of every document; ``rank`` is null where it isn't drawn.

    Of the documents with ``least_words`` words or more, ``percent`` in a hundred are
    drawn (rounded down), highest scores first, ties by the smaller id. A null text
    holds no words and weighs 0, as does an empty one. The noise hangs on ``seed`` and
    the id alone, so a later run draws alike; rows that repeat an id share its noise
    and are drawn each by itself. A null id sorts last. Other columns are not read.
    """
    gains = bucket_gains(_bucket_counts(documents, text_col, buckets), _bucket_counts(target, text_col, buckets))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, raw, offsets in text_slices(batch.column(1)):
                words, pairs, bounds = feature_buckets(raw, offsets, buckets)
                gain = gains[words] + np.where(pairs >= 0, gains[pairs], 0)
                sums = np.concatenate([np.zeros(1, np.int64), np.cumsum(gain)])[bounds]
                n_words = np.diff(bounds)
                n_features = n_words + np.maximum(n_words - 1, 0)
                yield pa.record_batch({
                    "id": batch.column(0).slice(row, len(n_words)), "n_words": pa.array(n_words, pa.int64()),
                    "n_features": pa.array(n_features, pa.int64()),
                    "weight": pa.array(np.diff(sums) // np.maximum(n_features, 1), pa.int64())})

    weighed = documents.select(F.col(id_col).cast("long").alias("id"), text_col).mapInArrow(
        weigh, "id long, n_words long, n_features long, weight long")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    noise = F.floor(-F.lit(float(GAIN_UNIT)) * F.log(-F.log(uniform))).cast("long")
    scored = weighed.select(
        "id", "n_features", "weight", (F.col("weight") + noise).alias("score"),
        (F.col("n_words") >= least_words).cast("long").alias("open"),
        (-F.col("open")).alias("closed_last"), (-F.col("score")).alias("highest_first"),
        F.coalesce("id", F.lit(2**63 - 1)).alias("id_order"))
    placed, totals = place_rows(scored, ["closed_last", "highest_first", "id_order"], sums=("open",))
    drawn = percent * totals["open"] // 100
    return placed.select(F.col("id").alias(id_col), "n_features", "weight", "score",
                         F.when(F.col("place") <= drawn, F.col("place")).alias("rank"))
