"""The corpus pipeline on a small table: what each stage keeps, and a run that stops and goes on."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.conftest import tables


def test_a_stopped_run_goes_on_after_its_last_finished_stage(spark, monkeypatch, tmp_path):
    stages, calls, failing = list(corpus_pipeline.STAGES), [], {corpus_pipeline.STAGES[2][1].__name__}

    def watched(function):
        def stage(spark, docs, tables_dir):
            calls.append(function.__name__)
            done = function(spark, docs, tables_dir)
            if function.__name__ in failing:  # breaks off while the stage is being written
                return done.withColumn("n_chars", F.raise_error(F.lit("stopped")).cast("long"))
            return done
        stage.__name__ = function.__name__
        return stage
    monkeypatch.setattr(corpus_pipeline, "STAGES", [(name, watched(f)) for name, f in stages])
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run(spark, tables("sf0.001"), str(tmp_path))
    failing.clear()
    packed = corpus_pipeline.run(spark, tables("sf0.001"), str(tmp_path))
    names = [f.__name__ for _, f in stages]
    assert calls == [*names[:3], *names[2:]]

    before = documents = spark.read.parquet(f"{tables('sf0.001')}/documents.parquet")
    for number, name in enumerate(names[:-1], 1):
        found = spark.read.option("recursiveFileLookup", True).parquet(f"{tmp_path}/{number}-{name}")
        assert found.columns == documents.columns
        assert 0 < found.count() <= before.count() and found.join(before, "doc_id", "left_anti").count() == 0
        before = found
    words = before.select("doc_id", F.size(F.regexp_extract_all("text", F.lit(r"([^\x20\x09-\x0D]+)"), 1)).alias("n")).where("n > 0")
    placed = packed.groupBy("doc_id").agg(F.sum("length").alias("n"))
    assert sorted(map(tuple, placed.collect())) == sorted(map(tuple, words.collect()))
