"""Compresses vectors to short codes: product quantisation trained by member-resident Lloyd rounds.

A vector is cut into equal parts, and each part position has a codebook of entries. The
parts live with the entry that they are nearest to: members of one (position, entry,
salt) share a partition. In a round, every owner sums up its resident members to renew
its entry, and then only the parts that another entry now suits better move to its owner.
The codes come from a last pass over the vectors with the finished codebooks, which needs
no shuffle.

Spark's DataFrames can't keep rows where they are while a few of them move, so the members
are an RDD with a fixed partitioner. Its records are blocks of thousands of parts, not
single ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.session import work_root

PARTS = 16
ENTRIES = 64
ROUNDS = 2
STEPS_PER_UNIT = 256
_STEP_ROWS = 4096
# Whole numbers up to this size keep squared distances within 64 bits.
_LARGEST = 1 << 26


def whole_vectors(vectors: DataFrame, id_col: str, vector_col: str, steps: int = STEPS_PER_UNIT) -> DataFrame:
    """(id, v) with every component x as floor(steps * x), of the rows whose vector can be used."""
    v = F.col(vector_col).cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(v, lambda x: F.floor(F.greatest(F.least(x * float(steps), F.lit(float(_LARGEST))),
                                                        F.lit(-float(_LARGEST)))).cast("int"))
    usable = vectors.where(v.isNotNull() & (F.size(v) > 0) & finite)
    length = usable.groupBy(F.size(v).alias("n")).count().orderBy(F.desc("count"), "n").select("n").limit(1).scalar()
    return usable.where(F.size(v) == length).withColumn("_v", whole)


def _split(column: pa.Array, parts: int) -> np.ndarray:
    """Rows x parts x width; a length that parts don't divide is filled up with zeros."""
    rows = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
    return np.pad(rows, ((0, 0), (0, -rows.shape[1] % parts))).reshape(len(rows), parts, -1)


def nearest_entries(members: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest entry of every member, the lower one on a tie, and the squared distance to it."""
    near, far = np.empty(len(members), np.int64), np.empty(len(members), np.int64)
    for at in range(0, len(members), _STEP_ROWS):
        some = members[at:at + _STEP_ROWS].astype(np.int64)
        distance = np.zeros((len(some), len(entries)), np.int64)
        for k in range(members.shape[1]):
            distance += (some[:, k, None] - entries[None, :, k]) ** 2
        near[at:at + len(some)] = distance.argmin(axis=1)
        far[at:at + len(some)] = distance.min(axis=1)
    return near, far


def _blocks(members: np.ndarray, keys: np.ndarray) -> Iterator[tuple[int, bytes]]:
    """(key, members) for every distinct key."""
    order = np.argsort(keys, kind="stable")
    found, first = np.unique(keys[order], return_index=True)
    for key, block in zip(found.tolist(), np.split(members[order], first[1:])):
        yield key, block.astype(np.int32).tobytes()


class _Owners:
    """Numbering of (position, entry, salt) and where each one lives.

    With one salt for every ``parts``-th partition, even an entry that suits every
    vector spreads over enough owners to be no larger than an average partition.
    """

    def __init__(self, parts: int, entries: int, partitions: int):
        self.entries, self.partitions, self.salts = entries, partitions, -(-partitions // parts)

    def key(self, position, entry, salt):
        return (position * self.entries + entry) * self.salts + salt

    def position_entry_salt(self, key: int) -> tuple[int, int, int]:
        position, entry = divmod(key // self.salts, self.entries)
        return position, entry, key % self.salts


def _renewed(books: np.ndarray, resident: RDD, owners: _Owners) -> np.ndarray:
    """The codebooks with every entry that has members replaced by their mean, rounded down."""
    width = books.shape[2]

    def sums(record: tuple[int, bytes]) -> tuple[tuple[int, int], np.ndarray]:
        members = np.frombuffer(record[1], np.int32).reshape(-1, width)
        return owners.position_entry_salt(record[0])[:2], np.append(members.sum(axis=0, dtype=np.int64), len(members))

    books = books.copy()
    # One row per entry comes back, whatever the number of vectors.
    for (position, entry), total in resident.map(sums).reduceByKey(np.add).collect():
        books[position, entry] = total[:-1] // total[-1]
    return books


def _moved(resident: RDD, books: np.ndarray, owners: _Owners) -> RDD:
    """The members after each went to its nearest entry; those that stay are not shuffled."""
    width = books.shape[2]

    def part(blocks: Iterator[tuple[int, bytes]]) -> Iterator[tuple[int, tuple[bytes, list[tuple[int, bytes]]]]]:
        for key, block in blocks:
            members = np.frombuffer(block, np.int32).reshape(-1, width)
            position, entry, salt = owners.position_entry_salt(key)
            near, _ = nearest_entries(members, books[position])
            leave = near != entry
            yield key, (members[~leave].tobytes(), list(_blocks(members[leave], owners.key(position, near[leave], salt))))

    parted = resident.mapPartitions(part, preservesPartitioning=True).persist(StorageLevel.DISK_ONLY)
    parted.checkpoint()
    parted.count()
    parted.unpersist()
    stay = parted.mapValues(lambda x: x[0]).filter(lambda x: x[1])
    leave = parted.flatMap(lambda x: x[1][1]).partitionBy(owners.partitions, int)
    return stay.union(leave)


def train_codebooks(vectors: DataFrame, first: np.ndarray, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks (parts x entries x width) after ``rounds`` Lloyd rounds over the column ``_v``, from ``first`` on."""
    spark, (parts, entries, width) = vectors.sparkSession, first.shape
    work_root(spark)
    owners = _Owners(parts, entries, int(spark.conf.get("spark.sql.shuffle.partitions")))

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for turn, batch in enumerate(batches):
            if len(batch):
                split = _split(batch.column(0), parts)
                salt = (TaskContext.get().partitionId() + turn) % owners.salts
                found = [b for p in range(parts)
                         for b in _blocks(split[:, p], owners.key(p, nearest_entries(split[:, p], first[p])[0], salt))]
                yield pa.record_batch({"key": pa.array([k for k, _ in found], pa.int64()),
                                       "members": pa.array([m for _, m in found], pa.binary())})

    books = first
    resident = (vectors.select("_v").mapInArrow(settle, "key long, members binary").rdd
                .map(lambda r: (r[0], bytes(r[1]))).partitionBy(owners.partitions, int))
    for turn in range(rounds):
        if turn:
            resident = _moved(resident, books, owners)
        books = _renewed(books, resident, owners)
    return books


def encode_vectors(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """``vectors`` with ``code``, the entry of each part as two hex digits, and ``error``, the squared distance to them."""
    columns = [c for c in vectors.columns if c != "_v"]
    schema = vectors.select(*columns).schema.add("code", "string").add("error", "long")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                split = _split(batch.column("_v"), len(books))
                near, far = zip(*[nearest_entries(split[:, p], books[p]) for p in range(len(books))])
                digits = [row.tobytes().hex() for row in np.stack(near, axis=1).astype(np.uint8)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(c) for c in columns] + [pa.array(digits, pa.string()), pa.array(sum(far), pa.int64())],
                    [*columns, "code", "error"])

    return vectors.select(*columns, "_v").mapInArrow(encode, schema)


def compress_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", parts: int = PARTS,
                     entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """The rows of ``vectors`` with ``code`` and ``error`` in place of the vector, and the codebooks.

    Components become whole numbers, floor(256 * x). The codebooks (at most 256
    ``entries`` each) start from the vectors with the smallest ids, null ids last; with
    fewer vectors there are fewer entries. An entry without members stays as it is.
    Rows whose vector is null, empty or of another length than most, or holds a null or
    non-finite component, are left out. Components beyond 2**26 count as 2**26. Rows
    that repeat an id are encoded each by itself. A column named ``code`` or ``error``
    is replaced.
    """
    whole = whole_vectors(vectors.drop("code", "error"), id_col, vector_col).drop(vector_col)
    seeds = whole.orderBy(F.col(id_col).asc_nulls_last(), "_v").select("_v").limit(entries).collect()
    if not seeds:
        return encode_vectors(whole, np.zeros((parts, 0, 1), np.int64)), np.zeros((parts, 0, 0), np.int64)
    first = _split(pa.array([r[0] for r in seeds], pa.list_(pa.int32())), parts).astype(np.int64)
    books = train_codebooks(whole, first.transpose(1, 0, 2).copy(), rounds)
    return encode_vectors(whole, books), books
