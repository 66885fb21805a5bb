"""Language-model scores of documents by stupid backoff over word pairs.

The model is the corpus itself: the counts of all its words and word pairs. A document
never vouches for itself: its own occurrences are taken off all counts it is scored with.

Documents are dealt to blocks of bounded size. A block sends each of its distinct words
and pairs once, with its count there, however many of its documents hold it, and gets the
count of the whole corpus back for each. Words and pairs travel as sorted hashes, so the
counts that come back need no keys: the block knows their order. A word that stands in
every document is one entry a block, so no task gets more than others for its sake.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.llm.words import ALPHANUMERIC, group_ids, run_hashes, text_slices, word_spans, words_of

BACKOFF = 0.4
BLOCK_WORDS = 1_000_000  # words a block, and so about what a task holds at a time


def _grams(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words and, behind them, of all pairs; the place of each pair's second word; bounds of the texts."""
    words, bounds = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
    for _, raw, offsets in text_slices(texts):
        found, stops = words_of(raw, offsets)
        words.append(found)
        bounds.append(bounds[-1][-1] + stops[1:])
    words, bounds = np.concatenate(words), np.concatenate(bounds)
    follows = np.ones(len(words), bool)
    follows[bounds[:-1][bounds[:-1] < len(words)]] = False
    second = np.flatnonzero(follows)
    return np.concatenate([words, run_hashes(words, 2)[second - 1]]), second, bounds


def _packed(numbers: np.ndarray) -> bytes:
    """Whole numbers as bytes: the lowest byte of all, then the next one of all, and so on.

    Small numbers leave long runs of zeros this way, which take hardly any room in a compressed shuffle.
    """
    return numbers.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(column: pa.ChunkedArray) -> list[np.ndarray]:
    return [np.ascontiguousarray(np.frombuffer(b, np.uint8).reshape(8, -1).T).view("<i8").ravel() for b in column.to_pylist()]


def backoff_scores(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", frequent: int | None = None,
                   backoff: float = BACKOFF, block_words: int = BLOCK_WORDS) -> DataFrame:
    """(id_col, n_words, log_score, score) per document.

    ``log_score`` is the sum over the words of the natural logarithm of
    c(previous word, word) / c(previous word) where other documents hold that
    pair, and of ``backoff`` * c(word) / all words where they don't. The first
    word has no previous one and backs off. Counts of 0 are read as 1. ``score``
    is the mean per word. A null or empty text has no words, a ``log_score`` of 0
    and a null ``score``. Rows with a null id are counted but not scored; rows
    that share an id are summed. Other columns are not read. ``block_words`` sets
    what a task holds at a time, not the scores. ``frequent`` is accepted for older
    callers and has no effect: no word is treated apart any more.
    """
    source = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = sum(len(word_spans(raw, offsets, ALPHANUMERIC)[0]) for _, raw, offsets in text_slices(batch.column("text")))
            yield pa.record_batch({"n": pa.array([n], pa.int64())})

    n_total = source.mapInArrow(count_words, "n long").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    # As many ranges of hashes as blocks, so that a range holds no more than a block does.
    n_blocks = 1 + n_total // block_words
    range_starts = np.array([(k << 64) // n_blocks for k in range(n_blocks)], np.uint64)

    def count_block(key: tuple, rows: pa.Table) -> pa.Table:
        """The block's distinct words and pairs with their counts, one row per range of hashes."""
        grams, counts = np.unique(_grams(rows["text"])[0], return_counts=True)
        bounds = np.append(np.searchsorted(grams, range_starts), len(grams))
        held = np.flatnonzero(np.diff(bounds))
        parts = [slice(bounds[k], bounds[k + 1]) for k in held]
        return pa.table({"block": pa.array([key[0].as_py()] * len(held), pa.int64()), "range": pa.array(held, pa.int64()),
                         # Hashes are sorted, so the steps between them are smaller than they are.
                         "steps": pa.array([_packed(np.diff(grams[p], prepend=np.uint64(0))) for p in parts], pa.binary()),
                         "counts": pa.array([_packed(counts[p]) for p in parts], pa.binary())})

    def add_up(rows: pa.Table) -> pa.Table:
        """For each block, the counts of its words and pairs in all blocks, in the order of their hashes."""
        grams, counts = [np.cumsum(steps) for steps in _unpacked(rows["steps"])], _unpacked(rows["counts"])
        _, place = np.unique(np.concatenate(grams), return_inverse=True)
        totals = np.bincount(place, np.concatenate(counts))[place]
        parts = np.split(totals, np.cumsum([len(c) for c in counts])[:-1])
        return pa.table({"block": rows["block"], "range": rows["range"],
                         "totals": pa.array([_packed(part) for part in parts], pa.binary())})

    def score_block(rows: pa.Table, totals: pa.Table) -> pa.Table:
        grams, second, bounds = _grams(rows["text"])
        doc, n_words = group_ids(bounds), np.diff(bounds)
        _, place = np.unique(grams, return_inverse=True)
        in_corpus = np.concatenate([np.zeros(0, np.int64), *_unpacked(totals.sort_by("range")["totals"])])[place]
        _, again, own = np.unique(np.concatenate([doc, doc[second]]) << 32 | place, return_inverse=True, return_counts=True)
        others = in_corpus - own[again]
        words, pairs = np.maximum(others[:len(doc)], 1), others[len(doc):]
        gains = np.log(backoff * words / np.maximum(n_total - n_words, 1)[doc])
        shared = second[pairs > 0]
        gains[shared] = np.log(pairs[pairs > 0] / words[shared - 1])
        return pa.table({"id": rows["id"], "words": pa.array(n_words, pa.int64()),
                         "gain": pa.array(np.bincount(doc, gains, len(n_words)), pa.float64())})

    blocks = source.withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(n_blocks))).groupBy("block")
    counted = blocks.applyInArrow(count_block, "block long, range long, steps binary, counts binary")
    totals = counted.groupBy("range").applyInArrow(add_up, "block long, range long, totals binary")
    summed = (blocks.cogroup(totals.groupBy("block")).applyInArrow(score_block, "id long, words long, gain double")
              .where("id is not null").groupBy("id").agg(F.sum("words").alias("n_words"), F.sum("gain").alias("log_score")))
    return summed.select(F.col("id").alias(id_col), "n_words", "log_score",
                         F.when(F.col("n_words") > 0, F.col("log_score") / F.col("n_words")).alias("score"))
