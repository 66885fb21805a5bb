"""Approximate nearest neighbours with a permutation index.

Some vectors serve as pivots, about the square root of their number, and every vector
is represented by the order in which it sees the nearest ones. It is posted in the
inverted files of its first few pivots. A query reads the files of many more of its
own, ranks what it finds by the footrule distance between the two orders, and measures
the true distance to the better half only. Files grow more slowly than the table, so
the share of all vectors that a query meets falls as the table grows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadlens.session import work_root

MAX_PIVOTS = 30_000  # every task holds the pivots; an order is stored in 16-bit numbers
POSTINGS = 4
READ = 3.0
RERANKED = 0.5
MIN_RERANKED = 200
FILE_ROWS = 20_000
FILE_QUERIES = 2_000
ORDER_CELLS = 4_000_000


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id",
                       vector_col: str = "embedding", pivots: int | None = None, postings: int = POSTINGS,
                       read: float = READ, reranked: float = RERANKED) -> DataFrame:
    """(query_id, rank, id_col, score): the ``k`` nearest vectors found for every query, itself aside.

    ``score`` is the Euclidean distance in double precision; ranks count from 1,
    ties go to the smaller id, and with fewer candidates all are returned.
    ``pivots`` vectors are drawn by a hash of the id; by default the square root of
    their number, 30,000 at most. A vector is posted in ``postings`` files, and a query
    reads ``read`` times the square root of ``pivots`` and measures the ``reranked``
    share of what it meets in each (at least 200 vectors). Null or zero vectors and
    those that hold a null or non-finite component take no part, nor do vectors of
    another length than most, or rows with a null id. Rows repeated in full count once.
    """
    spark = vectors.sparkSession
    work_root(spark)

    def usable(table: DataFrame) -> DataFrame:
        v = F.col(vector_col).cast("array<double>")
        finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return (table.select(F.col(id_col).cast("long").alias("id"), v.alias("v"))
                .where(F.col("id").isNotNull() & finite & F.exists(v, lambda x: x != 0)).distinct())

    known = usable(vectors)
    length = known.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").select("n").limit(1).scalar()
    # Of equal vectors, the smallest ids come first everywhere: more than k + 1 of them can't be needed.
    copies = Window.partitionBy("v").orderBy("id")
    known = (known.where(F.size("v") == length).withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1)
             .select("id", "v").checkpoint())
    pivots = pivots or min(MAX_PIVOTS, math.isqrt(known.count()))
    chosen = np.array([r["v"] for r in known.orderBy(F.xxhash64("id"), "id").select("v").limit(pivots).collect()])
    if not len(chosen):
        return spark.createDataFrame([], f"query_id long, rank int, `{id_col}` long, score double")
    pivots = len(chosen)
    n_read = min(pivots, math.ceil(read * math.sqrt(pivots)))
    postings = min(postings, n_read)

    def order_pivots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Every vector with its ``n_read`` nearest pivots, nearest first."""
        norms, rows = (chosen ** 2).sum(axis=1), max(1, ORDER_CELLS // pivots)
        for batch in batches:
            for start in range(0, len(batch), rows):
                part = batch.slice(start, rows)
                v = part.column("v").flatten().to_numpy().reshape(len(part), -1)
                order = np.argsort(norms - 2 * v @ chosen.T, axis=1, kind="stable")[:, :n_read].astype(np.uint16)
                yield pa.record_batch({
                    "id": part.column("id"), "v": pa.array([x.tobytes() for x in v], pa.binary()),
                    "seen": pa.array([x.tobytes() for x in order], pa.binary()),
                    "files": pa.array(list(order.astype(np.int32)), pa.list_(pa.int32()))})

    def posted(table: DataFrame, files: int) -> DataFrame:
        ordered = table.mapInArrow(order_pivots, "id long, v binary, seen binary, files array<int>").checkpoint()
        return ordered.select("id", "v", "seen", F.posexplode(F.slice("files", 1, files)).alias("place", "pivot"))

    filed, asked = posted(known, postings), posted(usable(queries).where(F.size("v") == length), n_read)
    # Long files are cut into pieces and their queries into parts; every part reads each piece.
    cuts = lambda table, rows, name: table.groupBy("pivot").agg(F.ceil(F.count(F.lit(1)) / rows).cast("int").alias(name))
    sizes = F.broadcast(cuts(filed, FILE_ROWS, "pieces").join(cuts(asked, FILE_QUERIES, "parts"), "pivot").checkpoint())
    own = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    filed = filed.join(sizes, "pivot").withColumn("piece", own("pieces")).withColumn("part", every("parts"))
    asked = asked.join(sizes, "pivot").withColumn("part", own("parts")).withColumn("piece", every("pieces"))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        out = []
        if len(left) and len(right):
            ids, own = left.column("id").to_numpy(), right.column("id").to_numpy()
            v, q = (np.frombuffer(b"".join(t.column("v").to_pylist())).reshape(len(t), -1) for t in (left, right))
            seen, order = (np.frombuffer(b"".join(t.column("seen").to_pylist()), np.uint16).reshape(len(t), -1)
                           for t in (left, right))
            places = np.arange(n_read)
            for i, place in enumerate(right.column("place").to_pylist()):
                rank = np.full(pivots, n_read)  # pivots that an order leaves out share the place after its last
                rank[order[i]] = places
                # A vector posted under a nearer pivot of the query, too, is met there.
                at = np.flatnonzero((rank[seen[:, :postings]].min(axis=1) == place) & (ids != own[i]))
                n = max(MIN_RERANKED, int(reranked * len(at)))
                if len(at) > n:
                    shared = rank[seen[at]]
                    footrule = np.abs(shared - places).sum(axis=1) - (n_read - shared).sum(axis=1)
                    at = at[np.lexsort((ids[at], footrule))[:n]]
                distance = np.sqrt(((v[at] - q[i]) ** 2).sum(axis=1))
                best = np.lexsort((ids[at], distance))[:k]
                out += [(own[i], ids[at[b]], distance[b]) for b in best]
        query, found, score = zip(*out) if out else ([], [], [])
        return pa.table({"query_id": pa.array(query, pa.int64()), "id": pa.array(found, pa.int64()),
                         "score": pa.array(score, pa.float64())})

    met = (filed.select("pivot", "piece", "part", "id", "v", "seen").groupBy("pivot", "piece", "part")
           .cogroup(asked.select("pivot", "piece", "part", "id", "v", "seen", "place").groupBy("pivot", "piece", "part"))
           .applyInArrow(search, "query_id long, id long, score double"))
    nearest = Window.partitionBy("query_id").orderBy("score", "id")
    return (met.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))
