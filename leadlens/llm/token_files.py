"""Token counts of documents in flat token files.

A flat file holds the token ids of many documents one after another, each followed
by a separator, and nothing else: no index says where a document begins. The files
are read in blocks of fixed size, spread over all tasks. Each block is searched for
separators with one array comparison. A document may span blocks, so a running
maximum and a running sum over the blocks of a file (a prefix scan over one small
row per block) tell every block where its first document began and which it is.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadlens.session import work_root

TOKEN_TYPE = "<u2"
BLOCK_TOKENS = 2_000_000
_SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=1)
def _encoding(ranks: bytes):
    import tiktoken
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=_SPLIT_PATTERN, mergeable_ranks=merges, special_tokens={})


def write_token_files(documents: DataFrame, folder: str, ranks_file: str, separator: int,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenise ``documents`` into flat files under ``folder``; returns (file, place, id_col).

    ``ranks_file`` lists a byte-level vocabulary, one base64 token and its rank a
    line. Each task writes one file, under its own name first and renamed when
    whole, so a repeated task leaves the same files. ``place`` is the document's
    number in its file, from 0. Null texts are written as empty documents.
    """
    work_root(documents.sparkSession)
    with open(ranks_file, "rb") as f:
        ranks = documents.sparkSession.sparkContext.broadcast(f.read())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, task = _encoding(ranks.value), TaskContext.get()
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        name = f"{task.partitionId():06d}.tokens"
        part, place = f"{root}/_{name}-{task.taskAttemptId()}", 0
        with store.open_output_stream(part) as out:
            for batch in batches:
                for text in batch.column("text"):
                    tokens = encoding.encode_ordinary(text.as_py() or "")
                    out.write(np.array([*tokens, separator], TOKEN_TYPE).tobytes())
                yield pa.record_batch({
                    "file": pa.array([name] * len(batch), pa.string()),
                    "place": pa.array(np.arange(place, place + len(batch)), pa.int64()), "id": batch.column("id")})
                place += len(batch)
        store.move(part, f"{root}/{name}")

    source = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return source.mapInArrow(write, "file string, place long, id long").checkpoint().withColumnRenamed("id", id_col)


def count_tokens(spark: SparkSession, folder: str, separator: int, token_type: str = TOKEN_TYPE,
                 block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """(file, place, first_token, n_tokens) for every document in the ``.tokens`` files of ``folder``.

    ``n_tokens`` leaves out the separator. Tokens after a file's last separator
    are a document too; an empty file has none, nor has a folder that no task wrote to.
    """
    store, root = fs.FileSystem.from_uri(folder)
    files = [(f.base_name, f.size) for f in store.get_file_info(fs.FileSelector(root, allow_not_found=True)) if f.base_name.endswith(".tokens")]
    width = np.dtype(token_type).itemsize
    blocks = (spark.createDataFrame(files, "file string, size long").where(F.col("size") > 0)
              .withColumn("tokens", F.floor(F.col("size") / width))
              .select("file", "tokens", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tokens") - 1, F.lit(block_tokens).cast("long"))).alias("start"))
              .repartition(F.col("file"), F.col("start")))

    def read(file: str, start: int) -> np.ndarray:
        own, top = fs.FileSystem.from_uri(folder)
        with own.open_input_file(f"{top}/{file}") as f:
            return np.frombuffer(f.read_at(block_tokens * width, start * width), token_type)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row per block, with the positions of its separators."""
        for batch in batches:
            for r in batch.to_pylist():
                found = np.flatnonzero(read(r["file"], r["start"]) == separator) + r["start"]
                if r["start"] + block_tokens >= r["tokens"] and (not len(found) or found[-1] != r["tokens"] - 1):
                    found = np.append(found, r["tokens"])  # the file's end closes its last document
                yield pa.record_batch({"file": pa.array([r["file"]]), "start": pa.array([r["start"]]),
                                       "separators": pa.array([found.tolist()], pa.list_(pa.int64()))})

    found = blocks.mapInArrow(search, "file string, start long, separators array<long>").checkpoint()
    earlier = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    marks = found.select("file", "start", F.size("separators").alias("n"), F.array_max("separators").alias("last"))
    carried = marks.select("file", "start", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("places"),
                           F.coalesce(F.max("last").over(earlier), F.lit(-1).cast("long")).alias("before"))
    ends = F.posexplode(F.arrays_zip(F.col("separators").alias("end"), F.concat(
        F.array("before"), F.slice("separators", 1, F.greatest(F.size("separators") - 1, F.lit(0)))).alias("previous")))
    return (found.where(F.size("separators") > 0).join(carried, ["file", "start"]).select("file", "places", ends.alias("k", "at"))
            .select("file", (F.col("places") + F.col("k")).alias("place"), (F.col("at.previous") + 1).alias("first_token"),
                    (F.col("at.end") - F.col("at.previous") - 1).alias("n_tokens")))
