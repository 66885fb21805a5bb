"""Income frame and seeded, reproducible train/test splits.

A split orders rows by the MD5 of ``"<seed>:<key>"`` (then the key) and puts
the first ``ceil(fraction x n)`` rows in the test set, within each class for
the stratified split. Unlike ``randomSplit`` the result does not depend on
partitioning or input order; the ordering is numbered with the distributed
``number_rows``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlens.functions.order import number_rows

TEST_FRACTION = 0.2
SEED = 42
FOLDS = 5


def income_frame(customers: DataFrame) -> DataFrame:
    """Declared monthly income and whether the declared figure is a trusted label.

    Only salaried customers are trusted; a null occupation is not salaried,
    so its income is re-estimated like the self-employed.
    """
    return customers.select(
        "customer_id", "occupation_type",
        (F.col("declared_annual_income") / 12).alias("declared_monthly_income"),
        F.col("occupation_type").eqNullSafe("salaried").alias("is_salaried"))


def split_order(key: str, seed: int = SEED) -> list[Column]:
    return [F.md5(F.concat(F.lit(f"{seed}:"), F.col(key))).asc(), F.col(key).asc()]


def _split(df: DataFrame, key: str, fraction: float, seed: int, group: str | None) -> DataFrame:
    numbered = number_rows(df, split_order(key, seed), name="_r", group=group, size_name="_size")
    is_test = F.col("_r") <= F.ceil(F.lit(fraction) * F.col("_size"))
    return numbered.withColumn("is_test", is_test).drop("_r", "_size")


def holdout_split(df: DataFrame, key: str = "customer_id", fraction: float = TEST_FRACTION,
                  seed: int = SEED) -> DataFrame:
    """Adds ``is_test`` for a seeded holdout of ``fraction`` of the rows."""
    return _split(df, key, fraction, seed, None)


def stratified_split(df: DataFrame, label: str, key: str = "customer_id",
                     fraction: float = TEST_FRACTION, seed: int = SEED) -> DataFrame:
    """Adds ``is_test``: the holdout rule applied within each ``label`` value."""
    return _split(df, key, fraction, seed, label)


def fold_split(df: DataFrame, label: str, key: str = "customer_id", folds: int = FOLDS, seed: int = SEED) -> DataFrame:
    """Adds ``fold``, 0 to ``folds`` - 1, each with its share of every ``label`` value.

    Rows are in the order of ``stratified_split``, so with five folds the first one is
    that split's holdout.
    """
    numbered = number_rows(df, split_order(key, seed), name="_r", group=label, size_name="_size")
    fold = F.floor(folds * (F.col("_r") - 1) / F.col("_size")).cast("int")
    return numbered.withColumn("fold", fold).drop("_r", "_size")


def income_training_rows(frame: DataFrame) -> DataFrame:
    """Salaried customers with a declared income: the income model's labelled rows."""
    return frame.where(F.col("is_salaried") & F.col("declared_monthly_income").isNotNull())
