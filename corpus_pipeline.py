"""From raw documents to packed training sequences, stage by stage.

Every stage works on all that its predecessor kept and is written as Parquet before
the next one starts. A run that names its folder can be stopped and started again; it
goes on after the last finished stage:

    from corpus_pipeline import run
    sequences = run(spark, "/data/tables", "/data/runs/may")   # tables: documents, labels and benchmark
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.llm.jobs import GOOD_SCORE
from leadlens.llm.mixing import sized_documents
from leadlens.llm.overlap import without_overlaps
from leadlens.llm.packing import pack_documents
from leadlens.llm.quality import score_quality
from leadlens.llm.set_join import shingle_components
from leadlens.llm.site_lines import drop_boilerplate_lines
from leadlens.session import new_run_folder
from leadlens.sources.tables import path_exists


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; it learns from the table ``labels``."""
    scores = score_quality(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return docs.join(scores.where(F.col("score") >= GOOD_SCORE).select("doc_id"), "doc_id", "left_semi")


def drop_site_boilerplate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the lines that are boilerplate of their source."""
    cleaned = drop_boilerplate_lines(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast("long"))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of every group of near copies."""
    classes = shingle_components(docs, words=5, percent=80)
    return docs.join(classes.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi")


def drop_benchmark_overlaps(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no passage of the table ``benchmark``."""
    return without_overlaps(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Places of all documents in training sequences of equal length."""
    return pack_documents(sized_documents(docs).checkpoint(), "size")


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", drop_site_boilerplate),
    ("near-copy removal", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_overlaps),
    ("sequence packing", pack_sequences),
]


def _stage_table(spark: SparkSession, folder: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The table of a stage, built unless an earlier attempt finished it; what a stopped attempt left stays unread."""
    for attempt in itertools.count(1):
        path = f"{folder}/attempt-{attempt}"
        if path_exists(spark, f"{path}/_SUCCESS"):
            return spark.read.parquet(path)
        if not path_exists(spark, path):
            build().write.parquet(path)
            return spark.read.parquet(path)


def run(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Apply all stages to the table ``documents``.

    The stages' tables stay in ``folder``, by default a new one in the work folder. Stages
    that are complete there are not run again, so a folder belongs to one set of tables.
    """
    folder = folder or new_run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = _stage_table(spark, f"{folder}/{number}-{stage.__name__}", functools.partial(stage, spark, docs, tables_dir))
    return docs
