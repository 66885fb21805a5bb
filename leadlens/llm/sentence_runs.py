"""Removes passages that repeat across documents, found as runs of consecutive sentences.

Every run of a few consecutive sentences is hashed, and the hashes are matched over
the whole corpus. The first place of a repeated run is kept; at all others, the
sentences that the run covers are taken out. A longer passage is covered by its
overlapping runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.llm.words import ALPHANUMERIC, group_ids, mix, stretch_hashes, text_slices, words_of
from leadlens.session import work_root

SENTENCES = 3
MIN_WORDS = 12
LONG_WORDS = 30
SPREAD = 10_000
_END = np.zeros(256, bool)
_END[[33, 44, 46, 58, 59, 63]] = True  # ! , . : ; ?
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 11, 12, 13]] = True


def sentence_bounds(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of all sentences of a slice, and n + 1 offsets of each text's sentences.

    A sentence ends after ``.``, ``!`` or ``?`` and one white-space character, or
    after a line break. Clauses parted by ``,``, ``;`` or ``:`` count as sentences
    too, or a passage of a few long sentences with one changed word would have no
    equal run. Sentences cover the whole text, so their bytes join to it.
    """
    ends = raw == 10
    ends[1:] |= _END[raw[:-1]] & _SPACE[raw[1:]]
    bounds = np.union1d(np.flatnonzero(ends) + 1, offsets)
    return bounds, np.searchsorted(bounds, offsets)


def sentence_hashes(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Sentence bounds, each text's sentences, and hash and word count of each sentence."""
    bounds, sentences = sentence_bounds(raw, offsets)
    words, word_bounds = words_of(raw, bounds, ALPHANUMERIC)
    counts = np.diff(word_bounds)
    # Position in the sentence enters each word's share of the sum, so word order counts.
    at = np.arange(len(words)) - np.repeat(word_bounds[:-1], counts)
    shares = mix(words + at.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    hashes = np.zeros(len(counts), np.uint64)
    filled = np.flatnonzero(counts)
    if len(filled):
        hashes[filled] = np.add.reduceat(shares, word_bounds[filled])
    return bounds, sentences, hashes, counts


def drop_repeated_passages(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           sentences: int = SENTENCES, min_words: int = MIN_WORDS,
                           long_words: int = LONG_WORDS) -> DataFrame:
    """``documents`` without the passages that stand earlier in the corpus, plus ``removed_sentences``.

    A run is ``sentences`` consecutive sentences that hold words, or as many more
    as it takes to reach ``min_words`` words. A text too short for that is one run, and so
    is a single sentence of ``long_words`` words. Runs are equal if their words are, case and
    punctuation aside. The first place is the smallest id, then the smallest
    position, so a text repeated as a whole survives once and is empty elsewhere.
    Null and empty texts stay as they are. Rows with a null id keep their text.
    Rows that share an id count as one document, from which the same positions go.
    A column ``removed_sentences`` that is already there is replaced.
    """
    work_root(documents.sparkSession)
    documents = documents.drop("removed_sentences")

    def hash_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, raw, offsets in text_slices(batch.column("text")):
                _, parts, hashes, counts = sentence_hashes(raw, offsets)
                spoken = np.flatnonzero(counts)  # sentences without words neither count nor break a run
                doc = group_ids(parts)[spoken]
                total = np.concatenate([[0], np.cumsum(counts[spoken])])
                at = np.arange(len(spoken))
                stops = np.maximum(at + sentences, np.searchsorted(total, total[:-1] + min_words))
                begin, end = np.searchsorted(doc, doc, "left"), np.searchsorted(doc, doc, "right")
                whole = (at == begin) & (stops > end)
                inside = (stops <= end) | whole
                alone = np.flatnonzero((counts[spoken] >= long_words) & ~(whole & (end - at == 1)))
                at, stops = np.append(at[inside], alone), np.append(np.minimum(stops, end)[inside], alone + 1)
                runs = stretch_hashes(hashes[spoken], at, stops)
                first, last, start = spoken[at], spoken[stops - 1], parts[doc[at]]
                yield pa.record_batch({
                    "run": pa.array(runs.view(np.int64)), "id": batch.column("id").take(pa.array(row + doc[at])),
                    "first": pa.array(first - start, pa.int32()), "last": pa.array(last - start, pa.int32())})

    source = documents.where(F.col(id_col).isNotNull())
    runs = (source.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(hash_runs, "run long, id long, first int, last int"))
    place = F.struct("id", "first")
    repeated = (runs.groupBy("run").agg(F.min(place).alias("kept"), F.max(place).alias("other"), F.count(F.lit(1)).alias("n"))
                .where("kept <> other").select("run", "kept", "n").checkpoint())
    # The places of a very common run are dealt to several pieces, each with its own copy of the first place.
    # No more than SPREAD runs can hold over 1 / SPREAD of all places each, so their list is small.
    share = repeated.agg(F.sum("n") / SPREAD).scalar()
    common = repeated.select("run", F.ceil(F.col("n") / share).alias("pieces")).where("pieces > 1")
    dealt = (repeated.join(F.broadcast(common), "run", "left")
             .select("run", "kept", F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("pieces", F.lit(1)) - 1)).alias("piece")))
    spread = (runs.join(F.broadcast(common), "run", "left")
              .withColumn("piece", F.coalesce(F.pmod(F.xxhash64("id", "first"), "pieces"), F.lit(0).cast("long"))))
    covered = (spread.join(dealt, ["run", "piece"]).where(place != F.col("kept"))
               .groupBy(F.col("id").alias("_id")).agg(F.collect_set(F.struct("first", "last")).alias("_runs")))

    names = documents.columns
    joined = documents.join(covered, documents[id_col] == covered["_id"], "left").select(
        F.struct(*[documents[c] for c in names]).alias("row"), documents[text_col].alias("text"), covered["_runs"].alias("runs"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, raw, offsets in text_slices(batch.column("text")):
                part = batch.slice(row, len(offsets) - 1)
                bounds, parts = sentence_bounds(raw, offsets)
                texts, removed = part.column("text").to_pylist(), []
                for i, found in enumerate(part.column("runs").to_pylist()):
                    drop = np.zeros(parts[i + 1] - parts[i], bool)
                    for r in found or []:
                        drop[r["first"]:r["last"] + 1] = True
                    removed.append(int(drop.sum()))
                    if removed[-1]:
                        keep = np.flatnonzero(~drop) + parts[i]
                        texts[i] = b"".join(raw[bounds[k]:bounds[k + 1]].tobytes() for k in keep).decode()
                yield pa.record_batch({"row": part.column("row"), "text": pa.array(texts, pa.string()),
                                       "removed_sentences": pa.array(removed, pa.int64())})

    row_type = joined.schema["row"].dataType.simpleString()
    done = joined.mapInArrow(cut, f"row {row_type}, text string, removed_sentences long")
    return done.select(*[(F.col("text") if c == text_col else F.col("row")[c]).alias(c) for c in names], "removed_sentences")
