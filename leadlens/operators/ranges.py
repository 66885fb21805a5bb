"""For many value ranges at once: how many rows lie in each, and the best of them.

Rows are sorted by group and value once, and every range becomes a stretch of positions
between two bounds that are sorted along with them. Its length is the count. For the best
rows, positions are cut into blocks of 64, 1,024, 16,384, ... that keep only their best
few rows. A stretch consists of few whole blocks of each size and two cut ones at its
ends, whatever its length. So the work grows with rows plus ranges, not with their product.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from leadlens.functions.order import prefix_sums

BLOCK_BITS = 6
FAN_BITS = 4


def _point(group: Column, missing: Column, value: Column, side: int, tie: Column) -> Column:
    """Sort key of rows and bounds: rows without a value close their group, and bounds stand on either side of equal values."""
    return F.struct(group.alias("group"), missing.alias("missing"), value.alias("value"), F.lit(side).alias("side"), tie.alias("tie"))


def _stretches(ranges: DataFrame, levels: int) -> DataFrame:
    """One row per block that a range needs: level -1 for the blocks that its ends cut, then whole blocks by size."""
    size = lambda level: float(1 << (BLOCK_BITS + FAN_BITS * level))
    first = lambda level: F.ceil(F.col("from") / size(level))
    after = lambda level: F.floor(F.col("until") / size(level))
    of_level = lambda level: lambda at: F.struct(F.lit(level).alias("level"), at.cast("long").alias("block"))
    run = lambda start, stop: F.when(start < stop, F.sequence(start, stop - 1)).otherwise(F.array().cast("array<bigint>"))
    cut = F.filter(F.array_distinct(F.array(F.floor(F.col("from") / size(0)), F.floor((F.col("until") - 1) / size(0)))),
                   lambda b: (b * size(0) < F.col("from")) | ((b + 1) * size(0) > F.col("until")))
    found = [F.transform(cut, of_level(-1))]
    for level in range(levels):
        whole = run(first(level), after(level))
        if level + 1 < levels:
            # Blocks inside a whole larger one are left to it.
            low, high = first(level + 1) * (1 << FAN_BITS), after(level + 1) * (1 << FAN_BITS)
            whole = F.when(low < high, F.concat(run(first(level), low), run(high, after(level)))).otherwise(whole)
        found.append(F.transform(whole, of_level(level)))
    return ranges.where("until > from").select("*", F.explode(F.concat(*found)).alias("_part")).select(
        *ranges.columns, "_part.*")


def best_in_ranges(rows: DataFrame, ranges: DataFrame, order: list[str], key: str) -> tuple[DataFrame, DataFrame]:
    """(best rows of every range, number of rows of every range).

    ``rows``: ``group``, ``value`` (double), the unique ``key`` and the ascending sort
    columns ``order``. ``ranges``: ``range`` (any id), ``group``, ``low`` and ``high``
    (inclusive; null for open) and ``best``, the number of rows wanted. A row without a
    value lies only in ranges that are open on both sides. The first result holds
    ``range``, ``position`` from 1 on, and the rows' ``key`` and ``order``; the second
    ``range`` and ``n``, and leaves out ranges without rows.
    """
    edge, nan = F.lit("").alias("tie"), F.lit(float("nan"))
    value, free = F.col("value"), F.col("low").isNull() & F.col("high").isNull()
    asked = ranges.checkpoint()
    payload = F.struct(F.col(key).alias("key"), *order)
    points = reduce(DataFrame.unionByName, [
        rows.select(_point(F.col("group"), value.isNull(), F.coalesce(value, F.lit(0.0)), 1, F.col(key).cast("string")).alias("point"),
                    F.lit(1).alias("n"), payload.alias("row"), F.lit(None).cast(asked.schema["range"].dataType).alias("range")),
        *[asked.select(point.alias("point"), F.lit(0).alias("n"), F.lit(None).alias("row"), "range") for point in (
            _point(F.col("group"), F.lit(False), F.coalesce("low", F.lit(float("-inf"))), 0, edge),
            _point(F.col("group"), free, F.coalesce("high", nan), 2, edge))]])
    placed = prefix_sums(points.join(asked.select("group").distinct().select(F.struct("group").alias("_asked")),
                                     F.col("point.group") == F.col("_asked.group"), "left_semi"), "point", ["n"]).checkpoint()

    bound = lambda side: F.max(F.when(F.col("point.side") == side, F.col("n_before"))).cast("long")
    ends = placed.where("n = 0").groupBy("range").agg(bound(0).alias("from"), bound(2).alias("until"))
    ranged = ends.join(asked.select("range", "best"), "range").checkpoint()
    counts = ranged.where("until > from").select("range", (F.col("until") - F.col("from")).alias("n"))

    n_rows, most = placed.agg(F.sum("n")).first()[0] or 0, asked.agg(F.max("best")).first()[0] or 0
    levels = 1
    while n_rows >> (BLOCK_BITS + FAN_BITS * levels):
        levels += 1
    listed = placed.where("n = 1").select(F.col("n_before").cast("long").alias("at"), "row.*")
    blocks = [listed.withColumn("level", F.lit(-1)).withColumn("block", F.shiftright("at", BLOCK_BITS))]
    for level in range(levels):
        # The best of a block are among the best of the smaller blocks in it.
        inner = (blocks[-1] if level else listed).withColumn("level", F.lit(level)).withColumn(
            "block", F.shiftright("at", BLOCK_BITS + FAN_BITS * level))
        best = Window.partitionBy("block").orderBy(*order)
        blocks.append(inner.withColumn("_r", F.row_number().over(best)).where(F.col("_r") <= most).drop("_r"))
    met = (_stretches(ranged, levels).join(reduce(DataFrame.unionByName, blocks), ["level", "block"])
           .where((F.col("at") >= F.col("from")) & (F.col("at") < F.col("until"))))
    position = F.row_number().over(Window.partitionBy("range").orderBy(*order))
    top = met.withColumn("position", position).where("position <= best").select(
        "range", "position", F.col("key").alias(key), *order)
    return top, counts
