"""Mixes sources to target weights: how many copies of each document a training mix takes.

Every source gets a budget of words by its weight, at most twice the words it has. If the
budget holds the whole source once or twice, every document is taken that often for
certain. The rest is drawn by Pareto order sampling: each document has a chance of one
more copy in proportion to its length, documents are ordered by random odds divided by
the odds of that chance, and the first ones are taken until the rest of the budget is
used up. Long documents tend to come first, so the last one taken is short and the words
end close to the budget.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadlens.functions.order import number_rows, prefix_sums
from leadlens.llm.sorted_runs import place_rows
from leadlens.llm.words import NON_SPACE, text_slices, word_spans
from leadlens.session import work_root

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_COPIES = 2


def sized_documents(documents: DataFrame, id_col: str = "doc_id", source_col: str = "source",
                    text_col: str = "text") -> DataFrame:
    """(id_col, source_col, size) with the number of words, parted by white space, of every document."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, raw, offsets in text_slices(batch.column(2)):
                words = np.diff(word_spans(raw, offsets, NON_SPACE)[2])
                yield pa.record_batch({id_col: batch.column(0).slice(row, len(words)),
                                       source_col: batch.column(1).slice(row, len(words)),
                                       "size": pa.array(words, pa.int64())})

    return documents.select(F.col(id_col).cast("long"), F.col(source_col).cast("string"), text_col).mapInArrow(
        count, f"`{id_col}` long, `{source_col}` string, size long")


def source_targets(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                   most: float = MOST_COPIES) -> DataFrame:
    """``sources`` (source, source_size) with ``number``, their place by name, and ``target``, their words in the mix.

    Weights are given to the names in order, again and again, a null name last.
    Together the targets are ``share`` times all sizes. A target that would exceed
    ``most`` times its source's size stops there, and what is over goes to the other
    sources by weight.
    """
    numbered = number_rows(sources, [F.col("source").asc_nulls_last()], name="number")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          F.pmod(F.col("number") - 1, F.lit(len(weights))).cast("int") + 1)
    weighed = numbered.withColumn("weight", weight).withColumn("most", F.col("source_size") * float(most)).checkpoint()
    budget = share * (weighed.agg(F.sum("source_size")).first()[0] or 0)
    # Each turn fixes the targets that reach their bound; it ends when no further one does.
    unit, full = 0.0, -1
    while True:
        bounded = F.col("weight") * unit >= F.col("most")
        row = weighed.agg(F.count_if(bounded), F.sum(F.when(bounded, F.col("most"))),
                          F.sum(F.when(~bounded, F.col("weight")))).first()
        if row[0] == full or not row[2]:
            break
        full, unit = row[0], (budget - (row[1] or 0.0)) / row[2]
    return weighed.select("source", "source_size", "number", F.least(F.col("weight") * unit, "most").alias("target"))


def mix_sources(documents: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                most: int = MOST_COPIES, seed: int = 7, id_col: str = "doc_id", source_col: str = "source",
                text_col: str = "text") -> DataFrame:
    """(id_col, size, source_size, target, taken) of every document: words it has and words that the mix takes.

    ``taken`` is ``size`` times a whole number of copies, at most ``most``. The words
    taken of a source differ from its ``target`` by half of one document at most.
    Documents without words, null texts among them, take nothing. A null source is a
    source of its own. The draw hangs on ``seed`` and the id alone, so a later run
    agrees; rows that repeat an id count each by itself. Other columns are not read.
    """
    work_root(documents.sparkSession)
    sized = sized_documents(documents, id_col, source_col, text_col).toDF("id", "source", "size").checkpoint()
    lengths = sized.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    targets = source_targets(lengths.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size")),
                             weights, share, most)
    copies = F.least(F.floor(F.try_divide("target", "source_size")), F.lit(most))
    plans = (targets.withColumn("copies", F.coalesce(copies, F.lit(0)).cast("long"))
             .withColumn("rest", F.greatest(F.col("target") - F.col("copies") * F.col("source_size"), F.lit(0.0))))

    # A chance of rate x size reaches 1 for the longest documents. Those are certain and leave
    # less for the others, which is settled per source on its distinct lengths.
    source = F.coalesce("source", F.lit("")).alias("name"), F.col("source").isNull().alias("unnamed")
    longer = Window.partitionBy("name", "unnamed").orderBy(F.desc("size")).rowsBetween(Window.unboundedPreceding, -1)
    up_to = Window.partitionBy("name", "unnamed").orderBy("size")
    rate = ((F.col("rest") - F.coalesce(F.sum(F.col("size") * F.col("n")).over(longer), F.lit(0)))
            / F.sum(F.col("size").cast("double") * F.col("size") * F.col("n")).over(up_to))
    plans = plans.select(*source, "number", "source_size", "target", "copies", "rest")
    rates = (lengths.where("size > 0").select(*source, "size", "n").join(plans, ["name", "unnamed"])
             .withColumn("rate", rate).where(F.col("rate") * F.col("size") <= 1)
             .groupBy("name", "unnamed").agg(F.max_by("rate", "size").alias("rate")))
    starts = prefix_sums(plans, "number", ["source_size"]).withColumnRenamed("source_size_before", "start")
    plans = starts.join(rates, ["name", "unnamed"], "left").checkpoint()

    bits = F.pmod(F.xxhash64(F.lit(seed), F.coalesce("id", F.lit(-1))), F.lit(1 << 52))
    random = (bits + 0.5) / float(1 << 52)
    chance = F.least(F.coalesce(F.col("rate") * F.col("size"), F.lit(1.0)), F.lit(1.0))
    # With a chance of 0 the quotient is infinite, with 1 it is 0.
    drawn = (sized.select("id", "size", *source).join(plans, ["name", "unnamed"])
             .withColumn("chance", chance)
             .withColumn("quotient", F.when(F.col("chance") <= 0, float("inf"))
                         .otherwise(random / (1 - random) * (1 - F.col("chance")) / F.col("chance")))
             .select("id", "size", "number", "source_size", "target", "copies", "rest", "start", "quotient",
                     F.coalesce("id", F.lit(2**63 - 1)).alias("id_order")))
    placed, _ = place_rows(drawn, ["number", "quotient", "id_order"], sums=("size",))
    # One more document is taken if that brings the words closer to the budget.
    more = F.col("size_before") - F.col("start") + F.col("size") / 2 <= F.col("rest")
    taken = F.col("size") * F.least(F.col("copies") + more.cast("long"), F.lit(most))
    return placed.select(F.col("id").alias(id_col), "size", "source_size", "target", taken.alias("taken"))
