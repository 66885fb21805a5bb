"""CSV files keep every value, and a table's fingerprint follows its files.

The CSV rows are made up to hold each awkward character.
"""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from leadlens.plans.artifacts import source_key
from leadlens.sources.schemas import TRANSACTION_LEDGER
from leadlens.sources.tables import read_table, write_table


def test_csv_keeps_texts_times_and_amounts(spark):
    texts = ["a,b", 'say "hi"', "back\\slash", 'end\\"', "two\nlines", "carriage\rreturn", "both\r\nends", "  spaces  ",
             "", None, "नमस्ते", '"', "\ttab", "#note", "\\"]
    when = dt.datetime(2025, 5, 4, 3, 2, 1, 123456, dt.timezone.utc)
    rows = [(str(i), None, dt.date(2025, 1, 2), 0.1 + i / 3, "credit", t, t, None, when) for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, TRANSACTION_LEDGER)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Columns are found by name, so their order in the file doesn't matter.
    write_table(table.select(*reversed(table.columns)), f"{folder}/t", fmt="csv")
    back = read_table(spark, f"{folder}/t", TRANSACTION_LEDGER, fmt="csv")
    assert back.columns == table.columns
    order = F.col("transaction_id").cast("int")
    assert back.orderBy(order).collect() == table.orderBy(order).collect()


def test_the_fingerprint_of_a_table_changes_with_its_files(spark, tmp_path):
    spark.range(100).repartition(3).write.parquet(f"{tmp_path}/a.parquet")
    before = source_key(spark, str(tmp_path), ["a"])
    assert before == source_key(spark, f"{tmp_path}/", ["a"])
    spark.range(1).write.mode("append").parquet(f"{tmp_path}/a.parquet")
    assert before != source_key(spark, str(tmp_path), ["a"])
