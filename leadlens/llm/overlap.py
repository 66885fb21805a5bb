"""Finds benchmark passages in training documents, substitutions included.

Every window of twelve words is read through twenty fixed masks, each ignoring
three of its six two-word blocks. Any three changed words leave the hash of some
mask untouched. Every run of twelve words or more with up to a fifth of them changed
has a window with no more than three changes, or with four in a row that fill two
blocks, so it meets its source. Window hashes of the documents are joined with those of the
benchmark. Each hit says how document and item lie to each other, and they are then
compared word by word.

An item of fewer than twelve words has no such window and is looked for whole, word for
word. One of fewer than five words, such as a single name, stands in many texts that have
nothing to do with the benchmark, so it counts only where it is the whole document.

Most document windows occur in no benchmark item. A bitmap of the benchmark's
hashes, sized by their number, drops them before the shuffle; hashes that pass it
by chance find no partner in the join.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.llm.words import mix, run_hashes, text_slices, words_of
from leadlens.session import new_run_folder

BLOCK = 2
BLOCKS = 6
IGNORED = 3  # blocks that each mask ignores
WINDOW = BLOCK * BLOCKS
MASKS = list(combinations(range(BLOCKS), BLOCKS - IGNORED))  # the blocks that each mask reads
LEAST_PASSAGE = 5  # words; shorter items must be the whole document
BITS_PER_HASH = 32
BITMAP_BITS = (24, 28)  # least and most, as powers of two; with too few bits more windows pass by chance
_SHIFTS = (0, 12, 24, 36)  # where in a hash its bitmap positions begin
_FACTORS = mix(np.arange(1, BLOCKS + 1, dtype=np.uint64)) | np.uint64(1)
_SALTS = mix(np.arange(100, 100 + len(MASKS), dtype=np.uint64))


def masked_hashes(words: np.ndarray) -> np.ndarray:
    """One row per mask, one hash per window start."""
    blocks = run_hashes(words, BLOCK)
    n = max(0, len(words) - WINDOW + 1)
    terms = [blocks[BLOCK * k:BLOCK * k + n] * _FACTORS[k] for k in range(BLOCKS)]
    out = np.empty((len(MASKS), n), np.uint64)
    for row, mask, salt in zip(out, MASKS, _SALTS):
        row[:] = salt
        for k in mask:
            row += terms[k]
    return out


def _hashed_runs(words: np.ndarray, short: Iterable[int]) -> Iterator[tuple[int, np.ndarray]]:
    """(length, one hash per start) of the runs that find long items, then of those with each length in ``short``."""
    for hashes in masked_hashes(words):
        yield WINDOW, hashes
    for length in short:
        yield length, run_hashes(words, length)


def longest_overlap(same: np.ndarray, max_share: float = 0.2) -> tuple[int, int, int]:
    """(start, length, substitutions) of the longest run of aligned words of which at most ``max_share`` differ.

    ``same`` tells which words are equal. The run begins and ends with an equal
    word, unless it is the whole of ``same``.
    """
    changed = np.concatenate([[0], np.cumsum(~same)])
    if changed[-1] <= max_share * len(same):
        return 0, len(same), int(changed[-1])
    # A run keeps to the share where this height is no lower at its end than at its start.
    height = max_share * np.arange(len(same) + 1) - changed
    starts = np.flatnonzero(same)
    if not len(starts):
        return 0, 0, 0
    ends = starts + 1
    highest_after = np.maximum.accumulate(height[ends][::-1])[::-1]
    last = np.searchsorted(-highest_after, 1e-9 - height[starts], "right") - 1
    lengths = ends[last] - starts
    best = int(np.argmax(lengths))
    start, stop = int(starts[best]), int(ends[last[best]])
    return start, stop - start, int(changed[stop] - changed[start])


def _texts(table: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return (table.where(F.col(id_col).isNotNull())
            .select(F.col(id_col).cast("long").alias("id"), F.lower(text_col).alias("text")))


def _item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, raw, offsets in text_slices(batch.column("text")):
            words, bounds = words_of(raw, offsets)
            yield pa.record_batch({"item": batch.column("id").slice(row, len(bounds) - 1),
                                   "item_words": pa.array([words[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary())})


def _windows(batches: Iterator[pa.RecordBatch], short: Iterable[int], least: int,
             bits: np.ndarray | None = None) -> Iterator[pa.RecordBatch]:
    """(id, hash, at) of every run that ``_hashed_runs`` tells, or of those whose bits are all set.

    Runs of fewer than ``least`` words count only where they are the whole text.
    """
    for batch in batches:
        for row, raw, offsets in text_slices(batch.column("text")):
            words, bounds = words_of(raw, offsets)
            sizes = np.diff(bounds)
            for length, hashes in _hashed_runs(words, short):
                at = np.arange(len(hashes))
                for shift in _SHIFTS if bits is not None else ():
                    place = (hashes[at] >> np.uint64(shift)) & np.uint64(32 * len(bits) - 1)
                    at = at[(bits[place >> np.uint64(5)] >> (place & np.uint64(31)).astype(np.uint32)) & np.uint32(1) == 1]
                doc = np.searchsorted(bounds, at, "right") - 1
                inside = at + length <= bounds[doc + 1]
                if length < least:
                    inside &= sizes[doc] == length
                at, doc = at[inside], doc[inside]
                if len(at):
                    yield pa.record_batch({"id": batch.column("id").take(pa.array(row + doc)),
                                           "hash": pa.array(hashes[at].view(np.int64)), "at": pa.array(at - bounds[doc], pa.int64())})


def _bitmap(hashes: DataFrame) -> np.ndarray:
    """Bits of all positions of every hash; at most one row per 32 bits reaches the driver."""
    least, most = BITMAP_BITS
    size = min(max((BITS_PER_HASH * hashes.count()).bit_length(), least), most)
    bit = F.explode(F.array(*[F.shiftrightunsigned("hash", s).bitwiseAND(F.lit((1 << size) - 1)) for s in _SHIFTS]))
    groups = (hashes.select(bit.alias("bit")).groupBy(F.shiftright("bit", 5).alias("place"))
              .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit & 31 as int))")).alias("bits")))
    out = np.zeros((1 << size) // 32, np.uint32)
    found = groups.toPandas()
    out[found["place"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64).astype(np.uint32)
    return out


def find_overlaps(documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_id_col: str = "item_id", item_text_col: str = "text", min_words: int = 13,
                  max_share: float = 0.2) -> DataFrame:
    """(id_col, item_id_col, first_word, n_words, substitutions): the longest overlap of each document with each item.

    An overlap is a run of at least ``min_words`` aligned words, or a whole item
    of at least twelve words, of which at most ``max_share`` differ. Shorter items
    are found whole and unchanged, those of fewer than five words only as a whole
    document. Words are letters and digits, lower-cased. ``first_word`` counts the
    document's words from 0. Documents without an overlap don't appear. Rows without
    an id or a word find nothing; repeated rows give one result.
    """
    spark = documents.sparkSession
    items, texts = _texts(benchmark, item_id_col, item_text_col), _texts(documents, id_col, text_col)
    words = items.mapInArrow(_item_words, "item long, item_words binary").distinct()
    n_words = (F.octet_length("item_words") / 8).cast("int")
    short = sorted(r["n"] for r in words.select(n_words.alias("n")).where(F.col("n").between(1, WINDOW - 1)).distinct().collect())
    # A short item is one run, itself; its own shorter runs don't count.
    windows = items.mapInArrow(lambda batches: _windows(batches, short, WINDOW), "id long, hash long, at long").select(
        F.col("id").alias("item"), "hash", F.col("at").alias("item_at")).distinct()
    bitmap = spark.sparkContext.broadcast(_bitmap(windows.select("hash").distinct()))
    hits = texts.mapInArrow(lambda batches: _windows(batches, short, LEAST_PASSAGE, bitmap.value), "id long, hash long, at long")
    # All hits with the same shift belong to one alignment of a document and an item.
    shifts = hits.join(windows, "hash").select("id", "item", (F.col("at") - F.col("item_at")).alias("shift")).distinct()
    # Written first, so that the join with the texts knows how few there are.
    folder = new_run_folder(spark, "overlaps")
    (shifts.join(words, "item").groupBy(F.col("id").alias("_id"))
     .agg(F.collect_list(F.struct("item", "shift", "item_words")).alias("found")).write.parquet(folder))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, raw, offsets in text_slices(batch.column("text")):
                words, bounds = words_of(raw, offsets)
                ids = batch.column("id").slice(row, len(bounds) - 1).to_pylist()
                rows = []
                for i, found in enumerate(batch.column("found").slice(row, len(bounds) - 1).to_pylist()):
                    own = words[bounds[i]:bounds[i + 1]]
                    for f in found:
                        item, shift = np.frombuffer(f["item_words"], np.uint64), f["shift"]
                        first = max(shift, 0)
                        mine, other = own[first:shift + len(item)], item[first - shift:]
                        n = min(len(mine), len(other))
                        start, length, changed = longest_overlap(mine[:n] == other[:n], max_share)
                        if length >= min_words or length == len(item) and (len(item) >= WINDOW or not changed):
                            rows.append((ids[i], f["item"], first + start, length, changed))
                yield pa.record_batch([pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [[]] * 5)],
                                      ["id", "item", "first_word", "n_words", "substitutions"])

    found = spark.read.parquet(folder)
    overlaps = texts.join(found, texts["id"] == found["_id"]).select("id", "text", "found").mapInArrow(
        align, "id long, item long, first_word long, n_words long, substitutions long")
    best = overlaps.groupBy("id", "item").agg(F.max_by(
        F.struct("first_word", "n_words", "substitutions"),
        F.struct("n_words", -F.col("substitutions"), -F.col("first_word"))).alias("best"))
    return best.select(F.col("id").alias(id_col), F.col("item").alias(item_id_col), "best.*")


def without_overlaps(documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """``documents`` without the rows in which ``find_overlaps`` finds a benchmark passage."""
    found = find_overlaps(documents, benchmark, id_col=id_col, **options).select(F.col(id_col).alias("_found")).distinct()
    return documents.join(found, documents[id_col] == found["_found"], "left_anti")
