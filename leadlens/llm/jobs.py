"""Whole-table jobs: each applies one operator of this package to its table with production settings."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.llm.backoff import backoff_scores
from leadlens.llm.licences import scan_licences
from leadlens.llm.mixing import mix_sources
from leadlens.llm.overlap import find_overlaps
from leadlens.llm.packing import pack_documents
from leadlens.llm.pivot_index import nearest_neighbours
from leadlens.llm.quality import score_quality
from leadlens.llm.resampling import resample
from leadlens.llm.sentence_runs import drop_repeated_passages
from leadlens.llm.set_join import shingle_components
from leadlens.llm.site_lines import drop_boilerplate_lines
from leadlens.llm.token_files import count_tokens, write_token_files
from leadlens.llm.vector_codes import compress_vectors
from leadlens.session import new_run_folder

GOOD_SCORE = 0.7
END_OF_DOCUMENT = 50256


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class of near copies of every document: three-word shingle sets at 90 % similarity or more."""
    return shingle_components(_table(spark, tables_dir, "documents"), words=3, percent=90).drop("n_words")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from three quarters of the labelled ones.

    Documents whose id hashes into the held-out quarter never train the trees,
    so their labels measure the scores.
    """
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    labels = _table(spark, tables_dir, "labels").where(~held_out)
    scores = score_quality(_table(spark, tables_dir, "documents"), labels)
    return scores.select("doc_id", held_out.alias("held_out"), "score",
                         F.when(F.col("score") >= GOOD_SCORE, 1).otherwise(0).alias("predicted"))


def site_line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that are boilerplate of its source."""
    return drop_boilerplate_lines(_table(spark, tables_dir, "documents"))


def benchmark_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages found in the documents, one row per document and benchmark item."""
    return find_overlaps(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places of all documents in training sequences of 2,048 words; near copies never share a sequence."""
    documents = shingle_components(_table(spark, tables_dir, "documents"), words=5, percent=80, keep=("source",)).checkpoint()
    # Rows that share an id count as linked, so each id has one class.
    classes = documents.groupBy("doc_id").agg(F.min("component_id").alias("copy_of"))
    return pack_documents(documents.join(classes, "doc_id", "left"), "n_words", cluster_col="copy_of")


def licence_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and notices of every document, with the labels they prove."""
    scanned = scan_licences(_table(spark, tables_dir, "documents"))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    notices = F.array_distinct("notices.label")
    return scanned.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.first_word").alias("first_word"), F.array_max("phrases.first_word").alias("last_word"),
        joined(F.col("phrases.label")).alias("base_labels"),
        joined(F.concat("phrases.label", "notices.label", "openings.label")).alias("labels"),
        # A whole notice is proof; a phrase only names a licence, and after an opening the terms may differ.
        F.when(F.size(notices) > 0, 1.0).when(F.size("phrases") + F.size("openings") > 0, 0.5).otherwise(0.0).alias("score"))


def repeated_passage_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that an earlier document already holds."""
    return drop_repeated_passages(_table(spark, tables_dir, "documents"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well the rest of the corpus predicts each document's words."""
    return backoff_scores(_table(spark, tables_dir, "documents"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, counted in flat token files written from the texts.

    The vocabulary is ``byte_bpe_50k.tiktoken`` in the folder that the environment
    variable TOKENIZER_DIR names.
    """
    folder = new_run_folder(spark, "tokens")
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    places = write_token_files(_table(spark, tables_dir, "documents"), folder, ranks, END_OF_DOCUMENT)
    return places.join(count_tokens(spark, folder, END_OF_DOCUMENT), ["file", "place"]).select("doc_id", "n_tokens")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    vectors = _table(spark, tables_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))


def vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A code of 16 bytes for every embedding, with its error, that of all vectors of its label, and a digest of the codebooks."""
    codes, books = compress_vectors(_table(spark, tables_dir, "embeddings").select("vec_id", "label", "embedding"))
    codes = codes.checkpoint()
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    of_label = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(of_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarter of the documents that reads most like the benchmark, drawn by importance."""
    return resample(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a training mix of one and a half times the corpus takes from each document, with sources weighing 3, 1, 2 in turn."""
    return mix_sources(_table(spark, tables_dir, "documents"))
