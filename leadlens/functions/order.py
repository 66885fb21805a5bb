"""Global row numbers, running totals and exact medians without a single-task window.

``Window.orderBy`` with no partition moves every row into one task. Here the
rows are range-partitioned on the sort key instead (Spark samples the key to
pick balanced boundaries), sorted inside each partition and numbered locally;
each partition then adds the row count of the partitions before it. Only one
small count per partition is combined, in a table of that size.

Range boundaries come from sampling, so the tagged rows are checkpointed to the
shared checkpoint folder before the counts are taken: counts and local
positions then describe the same materialised partitioning even if an executor
is lost and a stage re-runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from leadlens.session import work_root

_POS_MASK = (1 << 33) - 1  # monotonically_increasing_id keeps the row index in its low 33 bits


def _range_tagged(df: DataFrame, keys: list[Column], num_partitions: int | None) -> DataFrame:
    work_root(df.sparkSession)  # checkpoint() needs the shared folder
    # Materialise the input once: range partitioning reads it twice (a sample
    # for the boundaries, then the shuffle), and its plan may hold subqueries.
    df = df.checkpoint(eager=True)
    ranged = df.repartitionByRange(num_partitions, *keys) if num_partitions else df.repartitionByRange(*keys)
    return (ranged.sortWithinPartitions(*keys)
            .withColumn("_ord_pid", F.spark_partition_id())
            .withColumn("_ord_pos", F.monotonically_increasing_id().bitwiseAND(F.lit(_POS_MASK)))
            .checkpoint(eager=True))


def number_rows(df: DataFrame, order: list[Column], name: str = "rank",
                group: str | None = None, size_name: str | None = None,
                num_partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1, 2, ... in ``order`` (restarting in each ``group``).

    ``order`` must be a total order (end it with a unique key): that keeps the
    numbers reproducible and lets the range partitioner split runs of equal
    scores. ``size_name`` adds the number of rows of the group (or frame).
    ``group`` must have few distinct values (a flag or a label): groups are
    laid out one after another in the range order, so a group holding most
    rows is still spread over many partitions.
    """
    grp = [group] if group else []
    keys = [F.col(g).asc_nulls_first() for g in grp] + list(order)
    tagged = _range_tagged(df, keys, num_partitions)

    # One row per (partition, group): at most partitions + groups rows.
    # Inside a partition the rows of a group are contiguous; _first is the
    # local position of the group's first row there.
    counts = tagged.groupBy("_ord_pid", *grp).agg(F.count(F.lit(1)).alias("_n"), F.min("_ord_pos").alias("_first"))
    before = Window.partitionBy(*grp).orderBy("_ord_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        F.col("_ord_pid").alias("_ord_opid"),
        *[F.col(g).alias(f"_og{i}") for i, g in enumerate(grp)],
        "_first",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"),
        F.sum("_n").over(Window.partitionBy(*grp)).alias("_size"))
    cond = F.col("_ord_pid") == F.col("_ord_opid")
    for i, g in enumerate(grp):
        cond = cond & F.col(g).eqNullSafe(F.col(f"_og{i}"))
    out = tagged.join(F.broadcast(offsets), cond, "inner")
    cols = [F.col(c) for c in df.columns]
    cols.append((F.col("_start") + F.col("_ord_pos") - F.col("_first") + 1).cast("long").alias(name))
    if size_name:
        cols.append(F.col("_size").cast("long").alias(size_name))
    return out.select(*cols)


def prefix_sums(df: DataFrame, order_col: str, sum_cols: list[str],
                num_partitions: int | None = None) -> DataFrame:
    """Add ``<c>_before`` = total of ``c`` over all rows earlier in ``order_col``.

    ``order_col`` must be unique (for example the distinct values of a
    pre-aggregated table), so every range partition holds a slice of keys.
    """
    tagged = _range_tagged(df, [F.col(order_col).asc()], num_partitions)
    part = tagged.groupBy("_ord_pid").agg(*[F.sum(c).alias(f"_p_{c}") for c in sum_cols])
    before_p = Window.orderBy("_ord_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = part.select(F.col("_ord_pid").alias("_ord_opid"),
                          *[F.coalesce(F.sum(f"_p_{c}").over(before_p), F.lit(0)).alias(f"_o_{c}")
                            for c in sum_cols])
    # Running totals inside a partition: rows are already grouped by _pid.
    local = Window.partitionBy("_ord_pid").orderBy("_ord_pos").rowsBetween(Window.unboundedPreceding, -1)
    with_local = tagged.select("*", *[F.coalesce(F.sum(c).over(local), F.lit(0)).alias(f"_l_{c}")
                                      for c in sum_cols])
    out = with_local.join(F.broadcast(offsets), F.col("_ord_pid") == F.col("_ord_opid"))
    return out.select(*[F.col(c) for c in df.columns],
                      *[(F.col(f"_o_{c}") + F.col(f"_l_{c}")).alias(f"{c}_before") for c in sum_cols])


def exact_median_frame(df: DataFrame, value: str) -> DataFrame:
    """One-row frame with the exact median of the non-null values of ``value``.

    The middle value, or the mean of the two middle values for an even count;
    null when there is no value. Equal values are first counted together, so
    a value repeated in a third of the rows is one row of the sorted table.
    """
    counted = (df.where(F.col(value).isNotNull())
               .groupBy(F.col(value).alias("_v")).agg(F.count(F.lit(1)).alias("_c")))
    placed = prefix_sums(counted, "_v", ["_c"])
    total = counted.agg(F.sum("_c")).scalar()
    lo = F.floor((total + 1) / 2)
    hi = F.ceil((total + 1) / 2)
    start = F.col("_c_before") + 1
    end = F.col("_c_before") + F.col("_c")
    covers = ((start <= lo) & (lo <= end)) | ((start <= hi) & (hi <= end))
    return placed.where(covers).agg(F.avg("_v").alias("median"))


def exact_median(df: DataFrame, value: str) -> Column:
    """The exact median of ``value`` as a scalar subquery column."""
    return exact_median_frame(df, value).scalar()
