"""Packs documents into fixed-size training sequences, keeping conflicting documents apart.

Best-fit decreasing: documents are placed from the longest to the shortest, each
into the fullest bin that still has room. Bins are ordered by the room they have
left and carry bitmaps of their sources and duplicate clusters. If the tightest
bin holds a conflicting document, the search goes on to the next larger room until
a compatible bin is found, or a new one is opened.

Documents are dealt into shards by a hash, so a source or a cluster with a third of
all rows spreads over all shards, and each shard packs on its own.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CAPACITY = 2048
SHARD_ROWS = 10_000
MAX_PER_SOURCE = 4


class Bins:
    """Open bins of one shard, in order of the room they have left."""

    def __init__(self, capacity: int, max_per_source: int):
        self.capacity, self.levels = capacity, max_per_source
        self.rooms: list[int] = []  # distinct rooms with open bins, ascending
        self.by_room: dict[int, list[int]] = {}
        self.sources: list[list[int]] = []  # per bin: bitmap k holds the sources met more than k times
        self.clusters: list[int] = []

    def _put(self, number: int, room: int) -> None:
        if room:
            if room not in self.by_room:
                self.by_room[room] = []
                insort(self.rooms, room)
            self.by_room[room].append(number)

    def place(self, size: int, source: int, cluster: int) -> tuple[int, int]:
        """Bin number and start for a piece; ``source`` and ``cluster`` are single bits, 0 for none."""
        for at in range(bisect_left(self.rooms, size), len(self.rooms)):
            room = self.rooms[at]
            for k, number in enumerate(self.by_room[room]):
                if not (self.sources[number][-1] & source or self.clusters[number] & cluster):
                    del self.by_room[room][k]
                    if not self.by_room[room]:
                        del self.by_room[room]
                        del self.rooms[at]
                    break
            else:
                continue
            break
        else:
            number, room = len(self.clusters), self.capacity
            self.sources.append([0] * self.levels)
            self.clusters.append(0)
        for k, met in enumerate(self.sources[number]):
            self.sources[number][k] = met | source
            source &= met
        self.clusters[number] |= cluster
        self._put(number, room - size)
        return number, self.capacity - room


def pack_documents(documents: DataFrame, length_col: str, id_col: str = "doc_id", source_col: str = "source",
                   cluster_col: str | None = None, capacity: int = CAPACITY, max_per_source: int = MAX_PER_SOURCE,
                   shard_rows: int = SHARD_ROWS) -> DataFrame:
    """(bin_id, id_col, piece, bin_start, length): where each piece of each document lies.

    A document longer than ``capacity`` is cut into full pieces, numbered from
    0, and a rest; full pieces fill bins of their own. No bin exceeds
    ``capacity``, holds two documents of one cluster, or more than
    ``max_per_source`` pieces of one source. A null source or cluster conflicts
    with nothing. Documents with null or no length take no place and don't
    appear; repeated rows are packed each by itself.
    """
    cluster = F.col(cluster_col) if cluster_col else F.lit(None)
    rows = documents.select(F.col(id_col).cast("long").alias("id"), F.col(length_col).cast("long").alias("size"),
                            F.xxhash64(source_col).alias("source"), F.col(source_col).isNull().alias("no_source"),
                            F.xxhash64(cluster).alias("cluster"), cluster.isNull().alias("no_cluster")).where("size > 0")
    shards = F.greatest(F.ceil(rows.agg(F.count(F.lit(1)).alias("n")).scalar() / shard_rows), F.lit(1))
    # The id alone decides the shard, so a re-run task deals the same rows alike.
    rows = rows.withColumn("shard", F.pmod(F.xxhash64("id", "size"), shards).cast("long"))

    def pack(table: pa.Table) -> pa.Table:
        shard = table.column("shard")[0].as_py()
        ids, sizes, source, no_source, cluster, no_cluster = (
            table.column(c).to_numpy() for c in ("id", "size", "source", "no_source", "cluster", "no_cluster"))

        def bits(values: np.ndarray, missing: np.ndarray, least: int) -> list[int]:
            _, code, counts = np.unique(values, return_inverse=True, return_counts=True)
            bit = np.full(len(counts), -1)
            bit[counts >= least] = np.arange(np.count_nonzero(counts >= least))
            return [0 if b < 0 or m else 1 << int(b) for b, m in zip(bit[code], missing)]

        sources, clusters = bits(source, no_source, max_per_source + 1), bits(cluster, no_cluster, 2)
        bins, out, full = Bins(capacity, max_per_source), [], 0
        for i in np.lexsort((cluster, ids, -(sizes % capacity))):
            whole, rest = divmod(int(sizes[i]), capacity)
            for piece in range(whole):
                full += 1
                out.append((-full, ids[i], piece, 0, capacity))
            if rest:
                number, start = bins.place(rest, sources[i], clusters[i])
                out.append((number, ids[i], whole, start, rest))
        number, doc, piece, start, length = np.array(out, np.int64).T
        # Full bins are numbered after the shared ones.
        number = np.where(number < 0, len(bins.clusters) - 1 - number, number)
        return pa.table({"bin_id": (shard << 32) + number, id_col: doc, "piece": piece, "bin_start": start, "length": length})

    return rows.groupBy("shard").applyInArrow(
        pack, f"bin_id long, `{id_col}` long, piece long, bin_start long, length long")
