"""Document quality scores from boosted trees over text statistics.

One pass over the texts computes some twenty statistics per document. Gradient
boosted trees learn from labelled documents; Spark's learner bins every statistic
and picks splits from the bins' histograms. The fitted trees are flattened into
arrays, and whole batches of documents then walk all trees level by level with
array indexing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.llm.words import (ALPHANUMERIC, NON_SPACE, distinct_runs, group_ids, run_hashes, span_hashes, text_slices,
                                word_spans)
from leadlens.session import work_root

STATISTICS = (
    "log_bytes", "log_words", "log_lines", "mean_word_bytes", "letters", "capitals", "digits", "spaces", "symbols",
    "non_ascii", "sentence_ends", "words_per_line", "distinct_words", "distinct_pairs", "repeated_next_word",
    "repeated_second_word", "distinct_lines", "words_ending_in_symbol", "long_words", "bare_symbol_words",
)
MAX_TRAINING_ROWS = 20_000
TREES = 40
DEPTH = 4


def _kind(*codes: int) -> np.ndarray:
    out = np.zeros(256, np.uint8)
    out[list(codes)] = 1
    return out


_LETTERS = _kind(*range(65, 91), *range(97, 123), *range(128, 256))
_CAPITALS = _kind(*range(65, 91))
_DIGITS = _kind(*range(48, 58))
_SPACES = _kind(32, *range(9, 14))
_NON_ASCII = _kind(*range(128, 256))
_ENDS = _kind(33, 46, 63)
_SYMBOLS = _kind(*(c for c in range(33, 127) if not chr(c).isalnum() and chr(c) not in ".,'?;:-\"()"))
_NEWLINE = _kind(10)
_NOT_NEWLINE = _NEWLINE == 0


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between each pair of neighbouring bounds, 0 for empty stretches."""
    out = np.zeros(len(bounds) - 1)
    filled = np.flatnonzero(np.diff(bounds))
    if len(filled):
        out[filled] = np.add.reduceat(values, bounds[filled], dtype=np.int64)
    return out


def text_statistics(raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of ``STATISTICS`` per text of a slice; an empty text has zeros."""
    n_bytes = np.diff(offsets).astype(float)
    starts, ends, words = word_spans(raw, offsets, NON_SPACE)
    n_words = np.diff(words).astype(float)
    hashes, doc = span_hashes(raw, starts, ends), group_ids(words)
    line_starts, line_ends, lines = word_spans(raw, offsets, _NOT_NEWLINE)
    n_lines = np.diff(lines).astype(float)
    per_byte, per_word, per_line = (np.maximum(x, 1) for x in (n_bytes, n_words, n_lines))
    kinds = {k: segment_sums(k_bytes[raw], offsets) for k, k_bytes in (
        ("letters", _LETTERS), ("capitals", _CAPITALS), ("digits", _DIGITS), ("spaces", _SPACES),
        ("symbols", _SYMBOLS), ("non_ascii", _NON_ASCII), ("ends", _ENDS))}

    def repeats(step: int) -> np.ndarray:
        same = np.zeros(len(hashes), bool)
        if len(hashes) > step:
            same[step:] = (hashes[step:] == hashes[:-step]) & (doc[step:] == doc[:-step])
        return segment_sums(same, words)

    lengths = ends - starts
    distinct = [np.diff(distinct_runs(values, bounds, size)[1]) for values, bounds, size in (
        (hashes, words, 1), (hashes, words, 2), (span_hashes(raw, line_starts, line_ends), lines, 1))]
    bare = segment_sums(~ALPHANUMERIC[raw[starts]] & (lengths <= 3), words)
    return np.column_stack([
        np.log1p(n_bytes), np.log1p(n_words), np.log1p(n_lines), segment_sums(lengths, words) / per_word,
        kinds["letters"] / per_byte, kinds["capitals"] / np.maximum(kinds["letters"], 1), kinds["digits"] / per_byte,
        kinds["spaces"] / per_byte, kinds["symbols"] / per_byte, kinds["non_ascii"] / per_byte,
        kinds["ends"] / per_word, n_words / per_line, distinct[0] / per_word, distinct[1] / per_word,
        repeats(1) / per_word, repeats(2) / per_word, distinct[2] / per_line,
        segment_sums(_SYMBOLS[raw[ends - 1]], words) / per_word, segment_sums(lengths > 20, words) / per_word,
        bare / per_word])


def with_statistics(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, x) per document, where x holds ``STATISTICS`` of the whole text; a null text reads as empty."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, raw, offsets in text_slices(batch.column("text")):
                x = text_statistics(raw, offsets)
                yield pa.record_batch({
                    "id": batch.column("id").slice(row, len(x)),
                    "x": pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * x.shape[1], pa.int32()),
                                                  pa.array(x.ravel()))})

    source = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return source.mapInArrow(describe, "id long, x array<double>")


class FlatTrees:
    """Boosted trees as arrays: split statistic, threshold, children and weighted prediction of every node."""

    def __init__(self, model: GBTClassificationModel):
        rows, roots = [], []
        for tree, weight in zip(model.trees, model.treeWeights):
            roots.append(len(rows))
            todo = [(tree._call_java("rootNode"), None)]
            while todo:
                node, slot = todo.pop()
                here = len(rows)
                if slot:
                    rows[slot[0]][slot[1]] = here
                if node.getClass().getSimpleName() == "InternalNode":
                    split = node.split()
                    rows.append([split.featureIndex(), split.threshold(), here, here, 0.0])
                    todo += [(node.leftChild(), (here, 2)), (node.rightChild(), (here, 3))]
                else:
                    rows.append([0, np.inf, here, here, node.prediction() * weight])
        table = np.array(rows, float)
        self.roots, self.statistic, self.threshold = np.array(roots), table[:, 0].astype(int), table[:, 1]
        self.left, self.right, self.value = table[:, 2].astype(int), table[:, 3].astype(int), table[:, 4]
        self.depth = max(t.depth for t in model.trees)

    def probability(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of ``x``."""
        node = np.broadcast_to(self.roots, (len(x), len(self.roots)))
        rows = np.arange(len(x))[:, None]
        for _ in range(self.depth):
            node = np.where(x[rows, self.statistic[node]] <= self.threshold[node], self.left[node], self.right[node])
        return 1 / (1 + np.exp(-2 * self.value[node].sum(axis=1)))


def fit_trees(examples: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> FlatTrees | float:
    """Fit trees on (id, x, label); with one label only, or none, return the constant score instead.

    At most about ``max_rows`` examples are used, chosen by a hash of the id.
    """
    examples = examples.where("label in (0, 1)").checkpoint()
    counts = {r["label"]: r["count"] for r in examples.groupBy("label").count().collect()}
    if len(counts) < 2:
        return float(next(iter(counts), 0.5))
    share = min(1.0, max_rows / sum(counts.values()))
    chosen = examples.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(share * 1_000_000))
    rows = chosen.select(array_to_vector("x").alias("features"), F.col("label").cast("double").alias("label"))
    learner = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, maxBins=64, stepSize=0.2, minInstancesPerNode=5, seed=7)
    return FlatTrees(learner.fit(rows.coalesce(4)))


def score_quality(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", max_rows: int = MAX_TRAINING_ROWS) -> DataFrame:
    """(id, score) per document: the probability, 0 to 1, that its text is of good quality.

    ``labels`` has ``id_col`` and ``label_col`` (1 good, 0 bad; other values and
    null are ignored). Only statistics of the text enter the score, so equal
    texts score alike; null and empty texts are scored as empty. Other columns
    are not read.
    """
    work_root(documents.sparkSession)
    described = with_statistics(documents, id_col, text_col).checkpoint()
    known = labels.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("int").alias("label"))
    trees = fit_trees(described.join(known, "id"), max_rows)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column("x").flatten().to_numpy().reshape(-1, len(STATISTICS))
            p = np.full(len(x), trees) if isinstance(trees, float) else trees.probability(x)
            yield pa.record_batch({id_col: batch.column("id"), "score": pa.array(p, pa.float64())})

    return described.mapInArrow(score, f"`{id_col}` long, score double")
