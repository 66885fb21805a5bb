"""Exact similarity join of documents on their sets of word shingles.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold. The join is size-aware:

* **Light sets** differ from a partner by at most one shingle, so each
  enumerates the fixed-size subsets that leave out one shingle; partners share
  one of those subsets.
* **Heavy sets** are posted in inverted lists. The hash range is cut into more
  parts than two partners can have differing shingles, so at least one part
  holds the same shingles in both. A list collects the sets that agree in one
  part. There are more parts than need be, so each set leaves its most frequent
  ones out: documents that merely share a common passage seldom meet.
* The threshold fixes the boundary: the largest size at which partners differ by
  at most one shingle (``light_limit``).

Lists are never expanded into pairs. Each member is tied to the smallest id in
its list; the tied families are then searched exactly, range of sizes by range of
sizes, with inverted lists over their rarest shingles first, and only links that
join two groups are kept. A range too large for one task is cut into blocks, and
each pair of blocks is searched by itself.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from leadlens.llm.components import connected_components
from leadlens.llm.words import NON_SPACE, distinct_runs, group_ids, mix, text_slices, words_of
from leadlens.session import work_root

BLOCK_ELEMENTS = 2_000_000  # shingles that one search task holds, 16 MB
PASSAGE_SHARE = 0.2  # of a set: a common passage of this size should not tie documents


def differing(size: int, percent: int) -> int:
    """Most shingles by which a set of ``size`` and a partner at least as large can differ."""
    return size * (100 - percent) // percent


def light_limit(percent: int) -> int:
    """Largest set size at which partners differ by at most one shingle."""
    size = 0
    while differing(size + 1, percent) <= 1:
        size += 1
    return size


def size_classes(percent: int, largest: int) -> np.ndarray:
    """Lower bounds of the heavy size classes; a set's partners lie in its own class or the next."""
    bounds = [light_limit(percent) + 1]
    while bounds[-1] <= largest:
        bounds.append(bounds[-1] * 100 // percent + 1)
    return np.array(bounds + [bounds[-1] * 100 // percent + 1])


def parts_of(edges: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """For each size class, the number of parts and how many of them are spare.

    Partners agree in more parts than there are spare ones, so in any order of all
    parts they still share one after each has left out its last ``spare`` ones. Empty
    parts come last, before them the most frequent. There are enough spare parts for
    those that are empty or hold shingles of one common passage only.
    """
    parts, spare = [], []
    for low, high in zip(edges, edges[1:]):
        least = differing(int(high) - 1, percent) + 1
        extra = np.arange(1, least + 2)
        useless = (least + extra) * np.exp(-low * (1 - PASSAGE_SHARE) / (least + extra))
        enough = extra >= useless + 3 * np.sqrt(useless)
        extra = int(extra[np.argmax(enough)])  # 1 where no number is enough, as for small sets
        parts.append(least + extra)
        spare.append(extra)
    return np.array(parts), np.array(spare)


def _list_keys(hashes: np.ndarray, bounds: np.ndarray, members: np.ndarray, classes: np.ndarray,
               edges: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(document, key, spare keys of the document) for each part of each member set, cut as its class says."""
    if not len(members):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64)
    parts, spare = (x[classes] for x in parts_of(edges, percent))
    sizes = np.diff(bounds)[members]
    owner = np.repeat(np.arange(len(members)), sizes)
    within = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    own = hashes[bounds[members][owner] + within]
    # Hashes are sorted in each set and parts follow the hash order, so a part is one stretch.
    part = ((own >> np.uint64(32)) * parts[owner].astype(np.uint64)) >> np.uint64(32)
    new = np.ones(len(own), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (part[1:] != part[:-1])
    starts = np.flatnonzero(new)
    sums = np.add.reduceat(mix(own), starts)
    docs, part = owner[starts], part[starts]
    # Empty parts are left out first. Only a set with more of them than spare ones posts the rest.
    filled = np.bincount(docs, minlength=len(members))
    extra_docs, extra_parts = [], []
    for m in np.flatnonzero(parts - filled > spare):
        empty = np.setdiff1d(np.arange(parts[m], dtype=np.uint64), part[docs == m])[:parts[m] - filled[m] - spare[m]]
        extra_docs.append(np.full(len(empty), m))
        extra_parts.append(empty)
    if extra_docs:
        docs = np.concatenate([docs, *extra_docs])
        part = np.concatenate([part, *extra_parts])
        sums = np.concatenate([sums, np.zeros(len(docs) - len(sums), np.uint64)])
    keys = mix(sums + mix(part * np.uint64(0x9E3779B97F4A7C15) + classes[docs].astype(np.uint64) + np.uint64(1)))
    return members[docs], keys, np.maximum(spare - (parts - filled), 0)[docs]


def candidate_keys(hashes: np.ndarray, bounds: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(set, key, family of keys) under which each set meets its possible partners.

    A set may leave out the ``family // 2`` most frequent keys of each of its families.
    """
    sizes = np.diff(bounds)
    limit = light_limit(percent)
    totals = np.zeros(len(sizes), np.uint64)
    filled = np.flatnonzero(sizes)
    if len(filled):
        totals[filled] = np.add.reduceat(mix(hashes), bounds[filled])
    docs, keys, kinds = [], [], []
    light = np.flatnonzero((sizes > 0) & (sizes <= limit * 100 // percent))
    docs.append(light)
    keys.append(mix(totals[light]))
    doc = group_ids(bounds)
    some = np.flatnonzero((sizes[doc] > 1) & (sizes[doc] <= limit * 100 // percent))
    docs.append(doc[some])
    keys.append(mix(totals[doc[some]] - mix(hashes[some])))
    kinds.append(np.zeros(len(light) + len(some), np.int64))
    edges = size_classes(percent, int(sizes.max(initial=0)))
    heavy = np.flatnonzero(sizes > limit)
    classes = np.searchsorted(edges, sizes[heavy], "right") - 1
    for lower, members, cls in ((0, heavy, classes), (1, heavy[classes > 0], classes[classes > 0] - 1)):
        d, k, spare = _list_keys(hashes, bounds, members, cls, edges, percent)
        docs.append(d)
        keys.append(k)
        kinds.append(2 * spare + lower)
    return np.concatenate(docs), np.concatenate(keys), np.concatenate(kinds)


def spanning_links(hashes: np.ndarray, bounds: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links (i, j) that connect exactly the sets that all links of these sets connect."""
    sizes = np.diff(bounds)
    _, element, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    rarity = np.empty(len(counts), np.int64)
    rarity[np.argsort(counts, kind="stable")] = np.arange(len(counts))
    element = rarity[element]
    by_size = np.argsort(sizes, kind="stable")
    # Partners share one of their rarest shingles: post only those.
    prefixes = []
    for i in by_size:
        own = np.sort(element[bounds[i]:bounds[i + 1]])
        prefixes.append(own[:len(own) - (percent * len(own) + 99) // 100 + 1])
    posted = np.concatenate(prefixes) if prefixes else np.zeros(0, np.int64)
    sets = np.repeat(by_size, [len(p) for p in prefixes])
    order = np.argsort(posted, kind="stable")
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    listed, lists = sets[order], np.searchsorted(posted[order], np.arange(len(counts) + 1))
    group, mark, links, at = np.arange(len(sizes)), np.zeros(len(counts), bool), [], 0
    for i, prefix in zip(by_size, prefixes):
        mine = place[at:at + len(prefix)]
        at += len(prefix)
        first = lists[prefix]
        shared = first < mine  # lists with earlier members
        if not shared.any():
            continue
        near = np.unique(np.concatenate([listed[a:b] for a, b in zip(first[shared], mine[shared])]))
        near = near[(group[near] != group[i]) & (sizes[near] * 100 >= percent * sizes[i])]
        own = element[bounds[i]:bounds[i + 1]]
        mark[own] = True
        while len(near):
            j, near = near[0], near[1:]
            both = np.count_nonzero(mark[element[bounds[j]:bounds[j + 1]]])
            if 100 * both >= percent * (sizes[i] + sizes[j] - both):
                links.append((int(i), int(j)))
                group[group == group[i]] = group[j]
                near = near[group[near] != group[j]]
        mark[own] = False
    return links


def _sets(column: pa.Array, words: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for row, raw, offsets in text_slices(column):
        values, bounds = words_of(raw, offsets, NON_SPACE)
        yield row, *distinct_runs(values, bounds, words)


def shingle_components(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       words: int = 5, percent: int = 80, keep: tuple[str, ...] = ()) -> DataFrame:
    """(id, n_shingles, component_id, n_words) for every row of ``documents``, then its columns ``keep``.

    Words are runs of non-space characters with A-Z lower-cased. Documents link
    when 100 * intersection >= ``percent`` * union of their sets of distinct
    ``words``-word shingles; a shorter text is one shingle, and a null or empty
    text has none and links with nothing. ``component_id`` is the smallest id
    reachable by links, the document itself included. Rows with a null id are
    returned with a null component. Columns besides those are not read.
    """
    work_root(documents.sparkSession)
    source = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    kept = F.struct(*[F.col(c) for c in keep]) if keep else F.struct(F.lit(0).alias("none"))

    def contents(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """One number per set that equal sets share."""
        total, filled = np.zeros(len(bounds) - 1, np.uint64), np.flatnonzero(np.diff(bounds))
        if len(filled):
            total[filled] = np.add.reduceat(mix(hashes), bounds[filled])
        return total.view(np.int64)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, raw, offsets in text_slices(batch.column("text")):
                values, word_bounds = words_of(raw, offsets, NON_SPACE)
                hashes, bounds = distinct_runs(values, word_bounds, words)
                yield pa.record_batch({
                    "id": batch.column("id").slice(row, len(bounds) - 1), "n": pa.array(np.diff(bounds), pa.int64()),
                    "content": pa.array(contents(hashes, bounds)), "n_words": pa.array(np.diff(word_bounds), pa.int64()),
                    "kept": batch.column("kept").slice(row, len(bounds) - 1)})

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Keys of the sets; of equal sets that are read together, only the one with the smallest id is posted."""
        for batch in batches:
            for row, hashes, bounds in _sets(batch.column("text"), words):
                ids = batch.column("id").slice(row, len(bounds) - 1).to_numpy()
                order = np.argsort(ids, kind="stable")
                posted = np.zeros(len(ids), bool)
                posted[order[np.unique(contents(hashes, bounds)[order], return_index=True)[1]]] = True
                doc, keys, kinds = candidate_keys(hashes, bounds, percent)
                doc, keys, kinds = (x[posted[doc]] for x in (doc, keys, kinds))
                yield pa.record_batch({"id": pa.array(ids[doc]), "key": pa.array(keys.view(np.int64)),
                                       "family": pa.array(kinds.astype(np.int32))})

    described = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), kept.alias("kept"))
    described = described.mapInArrow(describe, StructType([
        *[StructField(c, LongType()) for c in ("id", "n", "content", "n_words")], described.schema["kept"]])).checkpoint()
    # Equal sets count as one: the smallest id stands for them.
    equal = (described.where("n > 0 and id is not null").groupBy("n", "content").agg(F.min("id").alias("first_id")))

    keyed = source.where("id is not null").mapInArrow(post, "id long, key long, family int")
    frequent_first = Window.partitionBy("id", "family").orderBy(F.desc("sets"), F.desc("key"))
    same_key = Window.partitionBy("key")
    met = (keyed.withColumn("sets", F.count(F.lit(1)).over(same_key)).withColumn("first", F.min("id").over(same_key))
           .where("sets > 1").withColumn("place", F.row_number().over(frequent_first)).where("place > family div 2"))
    ties = met.where("id <> first").select(F.col("id").alias("a"), F.col("first").alias("b"))
    families = connected_components(ties)

    sizes = described.select("id", "n").join(equal.select(F.col("first_id").alias("id")).distinct(), "id", "left_semi")
    members = families.join(sizes, "id").groupBy("id", "component").agg(F.max("n").alias("n"))
    # Partners differ little in size, so a family is searched in overlapping ranges of sizes.
    # The ranges are a little wider than need be, against rounding.
    span = F.floor(F.log("n") / math.log(101 / percent)).cast("int")
    ranged = members.withColumn("range", F.explode(F.array(span, span - 1)))
    totals = ranged.groupBy("component", "range").agg(F.sum("n").alias("shingles"), F.count(F.lit(1)).alias("sets"))
    blocks = F.when(F.col("shingles") <= BLOCK_ELEMENTS, 1).otherwise(F.ceil(F.col("shingles") / (BLOCK_ELEMENTS // 2)))
    places = (ranged.join(totals.where("sets > 1"), ["component", "range"]).withColumn("blocks", blocks.cast("int"))
              .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
              .groupBy("id", "component").agg(F.collect_list(F.struct("range", "blocks", "block")).alias("places")))

    def collect_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, hashes, bounds in _sets(batch.column("text"), words):
                part = batch.slice(row, len(bounds) - 1)
                yield pa.record_batch({
                    **{c: part.column(c) for c in ("id", "component", "places")},
                    "shingles": pa.array([hashes[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary())})

    place = "struct<range:int,blocks:int,block:int>"
    sets = (source.join(places, "id").mapInArrow(
        collect_sets, f"id long, component long, places array<{place}>, shingles binary")
        .select("id", "component", "shingles", F.explode("places").alias("at"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("at.blocks") - 1)))
        .select("id", "component", "at.range", F.least("at.block", "other").alias("one"),
                F.greatest("at.block", "other").alias("two"), "shingles"))

    def search(table: pa.Table) -> pa.Table:
        ids = table.column("id").to_numpy()
        found = [np.frombuffer(x, np.uint64) for x in table.column("shingles").to_pylist()]
        bounds = np.concatenate([[0], np.cumsum([len(x) for x in found])])
        links = spanning_links(np.concatenate(found), bounds, percent)
        ends = ids[np.array(links, np.int64).reshape(-1, 2)]
        return pa.table({"a": pa.array(ends[:, 0], pa.int64()), "b": pa.array(ends[:, 1], pa.int64())})

    links = sets.groupBy("component", "range", "one", "two").applyInArrow(search, "a long, b long")
    linked = connected_components(links).select(F.col("id").alias("first_id"), "component")
    classes = equal.join(linked, "first_id", "left").select("n", "content", F.coalesce("component", "first_id").alias("c"))
    return (described.join(classes, ["n", "content"], "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                    F.when(F.col("id").isNotNull(), F.coalesce("c", "id")).alias("component_id"), "n_words",
                    *[F.col("kept")[c].alias(c) for c in keep]))
