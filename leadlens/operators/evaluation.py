"""Model evaluation and ranking backtests.

Top-k figures use a global rank from ``number_rows`` (or the rank already on
the ranked lead table) and one conditional aggregate per cut-off, so no
cut-off needs its own sort. The area under the ROC curve is exact: scores are
first counted per distinct value, then placed with running totals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlens.functions.order import number_rows, prefix_sums

PRECISION_KS = (0.1, 0.2, 0.3)
BACKTEST_KS = (0.05, 0.1, 0.2, 0.3)
LIFT_K = 0.2


def regression_metrics(df: DataFrame, label: str, pred: str) -> DataFrame:
    """n, MAE, R-squared (1 - MSE / population variance) and MAPE in percent."""
    err = F.col(label) - F.col(pred)
    var = F.var_pop(label)
    return df.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(err)).alias("mae"),
        F.when(var != 0, F.lit(1.0) - F.try_divide(F.avg(err * err), var)).alias("r2"),
        (F.lit(100.0) * F.avg(F.when(F.col(label) != 0, F.abs(err) / F.abs(F.col(label))))).alias("mape"))


def roc_auc(df: DataFrame, label: str, score: str) -> DataFrame:
    """Exact AUC: share of (positive, negative) pairs ranked correctly, ties count half.

    Rows are counted per distinct score (a partial aggregate), so a score
    shared by many rows is one row of the sorted table; each score then needs
    the number of negatives below it.
    """
    pos = F.col(label) == 1
    per_score = (df.where(F.col(score).isNotNull() & F.col(label).isNotNull())
                 .groupBy(F.col(score).alias("_s"))
                 .agg(F.count_if(pos).alias("_pos"), F.count_if(~pos).alias("_neg")))
    placed = prefix_sums(per_score, "_s", ["_neg"])
    wins = F.col("_pos") * (F.col("_neg_before") + F.lit(0.5) * F.col("_neg"))
    agg = placed.agg(F.sum("_pos").alias("n_pos"), F.sum("_neg").alias("n_neg"), F.sum(wins).alias("_w"))
    return agg.select(
        F.coalesce("n_pos", F.lit(0)).cast("long").alias("n_pos"),
        F.coalesce("n_neg", F.lit(0)).cast("long").alias("n_neg"),
        F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
               F.col("_w") / (F.col("n_pos") * F.col("n_neg"))).alias("auc"))


def threshold_metrics(df: DataFrame, label: str, score: str, threshold: float = 0.5) -> DataFrame:
    """Precision and recall of predicting positive when score >= threshold (0 on a 0 divisor)."""
    pred = F.col(score) >= threshold
    actual = F.col(label) == 1
    agg = df.agg(F.count_if(pred & actual).alias("tp"), F.count_if(pred).alias("pp"),
                 F.count_if(actual).alias("ap"))
    return agg.select(
        F.when(F.col("pp") > 0, F.col("tp") / F.col("pp")).otherwise(F.lit(0.0)).alias("precision"),
        F.when(F.col("ap") > 0, F.col("tp") / F.col("ap")).otherwise(F.lit(0.0)).alias("recall"))


CALIBRATION_BINS = 10


def calibration(df: DataFrame, label: str, score: str, bins: int = CALIBRATION_BINS) -> DataFrame:
    """Reliability table: per equal-width score bin, mean score against observed positive rate.

    Bin ``b`` holds scores in [b / bins, (b + 1) / bins); a score of exactly 1
    falls in the top bin. Rows with a null score or label are left out. Only
    non-empty bins appear. One partial aggregate, no sort.
    """
    rows = df.where(F.col(score).isNotNull() & F.col(label).isNotNull())
    b = F.least(F.floor(F.col(score) * bins), F.lit(bins - 1)).cast("int")
    agg = rows.groupBy(b.alias("bin")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(score).alias("mean_score"),
        F.avg((F.col(label) == 1).cast("double")).alias("observed_rate"))
    return agg.select("bin", (F.col("bin") / bins).alias("bin_low"), ((F.col("bin") + 1) / bins).alias("bin_high"),
                      "n", "mean_score", "observed_rate",
                      (F.col("observed_rate") - F.col("mean_score")).alias("gap"))


def _top_n(n: Column, k: float) -> Column:
    return F.floor(n.cast("double") * F.lit(k)).cast("long")


def precision_at_k(df: DataFrame, label: str, score: str, key: str = "customer_id",
                   ks=PRECISION_KS) -> DataFrame:
    """Positive rate among the top k of rows by score (then key), beside the base rate."""
    ranked = number_rows(df, [F.col(score).desc_nulls_last(), F.col(key).asc()], name="_r", size_name="_n")
    aggs = [F.count(F.lit(1)).alias("_cnt"), F.avg(F.col(label).cast("double")).alias("base_rate")]
    for i, k in enumerate(ks):
        top = F.col("_r") <= _top_n(F.col("_n"), k)
        aggs.append(F.avg(F.when(top, F.col(label).cast("double"))).alias(f"_p{i}"))
    wide = ranked.agg(*aggs)
    rows = [F.struct(F.lit(float(k)).alias("k"), _top_n(F.col("_cnt"), k).alias("n_top"),
                     F.col(f"_p{i}").alias("precision")) for i, k in enumerate(ks)]
    return (wide.select(F.explode(F.array(*rows)).alias("r"), "base_rate")
            .select("r.k", "r.n_top", "r.precision", "base_rate"))


def backtest(ranked: DataFrame, ks=BACKTEST_KS, rank_col: str = "rank") -> DataFrame:
    """Conversion and application rates among the leads with rank <= floor(N x k).

    Rates are over the non-null flags of those leads; null if there are none.
    """
    aggs = [F.count(F.lit(1)).alias("_n")]
    # N fixes the cut-offs, so it is counted first (one number).
    n = F.lit(ranked.count())
    for i, k in enumerate(ks):
        top = F.col(rank_col) <= _top_n(n, k)
        aggs.append(F.avg(F.when(top, F.col("converted_flag").cast("double"))).alias(f"_c{i}"))
        aggs.append(F.avg(F.when(top, F.col("applied_flag").cast("double"))).alias(f"_a{i}"))
    wide = ranked.agg(*aggs)
    rows = [F.struct(F.lit(float(k)).alias("k"), _top_n(F.col("_n"), k).alias("n_leads"),
                     F.col(f"_c{i}").alias("conversion_rate"), F.col(f"_a{i}").alias("application_rate"))
            for i, k in enumerate(ks)]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def lift(ranked: DataFrame, k: float = LIFT_K, rank_col: str = "rank") -> DataFrame:
    """(top-k conversion / overall conversion - 1) x 100, over non-null flags."""
    n = F.lit(ranked.count())
    conv = F.col("converted_flag").cast("double")
    agg = ranked.agg(F.avg(F.when(F.col(rank_col) <= _top_n(n, k), conv)).alias("top_conversion"),
                     F.avg(conv).alias("overall_conversion"))
    return agg.withColumn("lift_pct", F.when(
        F.col("overall_conversion") != 0,
        (F.col("top_conversion") / F.col("overall_conversion") - F.lit(1.0)) * F.lit(100.0)))


def rerank(ranked: DataFrame, rank_col: str = "rank") -> DataFrame:
    """Renumber a subset of ranked leads 1..M in their existing rank order."""
    renumbered = number_rows(ranked.withColumnRenamed(rank_col, "_old"), [F.col("_old").asc()], name=rank_col)
    return renumbered.drop("_old")
