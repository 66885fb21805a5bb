"""Per-customer explanations of the boosted-tree models.

Contributions are exact path-dependent tree Shapley values (Lundberg, Erion and
Lee, arXiv:1802.03888): the value of a feature subset S is the tree's expected
output when the features in S follow the row and the others are averaged over
both branches in proportion to the training counts at each split.

For one leaf with value v whose path tests the distinct features P (d = |P|),
let z_j be the product of the count fractions along j's splits and o_j = 1 if
the row passes all of j's tests. Feature i then gains

    v (o_i - z_i) sum_{S subset P-{i}} |S|! (d-|S|-1)! / d!  prod_{j in S} o_j  prod_{j not in S, j != i} z_j

Because the o_j are 0 or 1 there are at most 2^d patterns per leaf, so every
leaf's contributions are tabulated once on the driver (the tables are bounded
by the model, not the data) and broadcast. Each Arrow batch then only tests
the splits and looks up its pattern per leaf, vectorised over the rows.

The trees come from the model's own saved node table, which carries the
split thresholds and the (weighted) training counts of every node.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Display labels of the model features: (feature, label). Labels are used in
# the driver lists; a feature missing here shows its own name.
FEATURE_LABELS: tuple[tuple[str, str], ...] = (
    ("avg_monthly_credit", "Average monthly credits"),
    ("income_cv", "Income variability"),
    ("income_stability_index", "Income stability"),
    ("emi_to_income_ratio", "EMI burden"),
    ("rent_to_income_ratio", "Rent burden"),
    ("discretionary_to_income_ratio", "Discretionary spending"),
    ("bounce_count", "Bounced payments"),
    ("window_dressing_flag", "Large credit just before review"),
    ("total_txn_count", "Number of transactions"),
    ("avg_txn_amount", "Average transaction size"),
    ("count_salary", "Salary credits"),
    ("count_business_income", "Business receipts"),
    ("login_count", "App logins"),
    ("calculator_use_count_30d", "Loan calculator use, last 30 days"),
    ("calculator_use_count_total", "Loan calculator use"),
    ("product_page_view_count_30d", "Product page views, last 30 days"),
    ("product_page_view_count_total", "Product page views"),
    ("customer_care_chat_count", "Customer care chats"),
    ("sms_click_count", "SMS offer clicks"),
    ("product_view_concentration", "Focus on one product"),
    ("days_since_last_intent_event", "Days since last product research"),
    ("avg_session_duration", "Average session length"),
    ("age", "Age"),
    ("existing_loan_count", "Existing loans"),
    ("relationship_tenure_years", "Years with the bank"),
    ("bureau_score_proxy", "Credit score"),
    ("preferred_product_enc", "Preferred product"),
    ("occupation_type_enc", "Occupation"),
    ("city_tier_enc", "City tier"),
    ("residence_type_enc", "Residence type"),
)
TOP_N = 4


@dataclass
class Leaf:
    features: np.ndarray            # (d,) distinct feature indices on the path
    tests: list                     # [(node_id, go_left, slot)]
    table: np.ndarray               # (2^d, d) contribution per pattern and slot


@dataclass
class Tree:
    splits: dict                    # node_id -> (feature_index, threshold)
    leaves: list


def _pattern_table(v: float, z: np.ndarray) -> np.ndarray:
    """Contributions of one leaf for every pattern of o (rows) and path feature (columns).

    For slot i the sum over subsets is sum_s w(s) e_s, where e_s is the
    coefficient of t^s in prod_{j != i} (z_j + o_j t); the polynomial is built
    for all 2^d patterns at once.
    """
    d = len(z)
    weights = np.array([math.factorial(s) * math.factorial(d - s - 1) / math.factorial(d) for s in range(d)])
    patterns = np.arange(1 << d)
    o = ((patterns[:, None] >> np.arange(d)[None, :]) & 1).astype(float)      # (2^d, d)
    table = np.zeros((1 << d, d))
    for i in range(d):
        poly = np.ones((1 << d, 1))
        for j in range(d):
            if j == i:
                continue
            grown = np.zeros((1 << d, poly.shape[1] + 1))
            grown[:, :-1] += poly * z[j]
            grown[:, 1:] += poly * o[:, j:j + 1]
            poly = grown
        table[:, i] = v * (o[:, i] - z[i]) * (poly @ weights[:poly.shape[1]])
    return table


def build_trees(node_rows, tree_weights, scale: float = 1.0) -> tuple[list, float]:
    """Contribution tables for an ensemble and its expected output (base value).

    ``node_rows``: (tree_id, node_id, prediction, count, left, right,
    feature_index, threshold) with left/right = -1 at leaves. Each tree's
    output is multiplied by its weight and ``scale``.
    """
    by_tree: dict[int, dict[int, tuple]] = {}
    for r in node_rows:
        by_tree.setdefault(int(r[0]), {})[int(r[1])] = r
    trees, base = [], 0.0
    for tid in sorted(by_tree):
        nodes = by_tree[tid]
        w = float(tree_weights[tid]) * scale
        root = min(nodes) if 0 not in nodes else 0
        splits, leaves = {}, []
        stack = [(root, [])]
        while stack:
            nid, path = stack.pop()
            _, _, pred, count, left, right, feat, thr = nodes[nid]
            if left is None or int(left) < 0:
                feats: list[int] = []
                z: list[float] = []
                tests = []
                for (pid, f, go_left, frac) in path:
                    if f not in feats:
                        feats.append(f)
                        z.append(1.0)
                    slot = feats.index(f)
                    z[slot] *= frac
                    tests.append((pid, go_left, slot))
                v = float(pred) * w
                base += v * float(np.prod(z)) if z else v
                table = _pattern_table(v, np.array(z)) if feats else np.zeros((1, 0))
                leaves.append(Leaf(np.array(feats, dtype=int), tests, table))
                continue
            splits[nid] = (int(feat), float(thr))
            parent = float(count) if count else 0.0
            for child, go_left in ((int(left), True), (int(right), False)):
                c = float(nodes[child][3] or 0.0)
                frac = c / parent if parent > 0 else 0.5
                stack.append((child, path + [(nid, int(feat), go_left, frac)]))
        trees.append(Tree(splits, leaves))
    return trees, base


def shap_matrix(trees: list, x: np.ndarray) -> np.ndarray:
    """Contributions (rows x features) of a batch ``x`` for the tabulated trees."""
    n, m = x.shape
    out = np.zeros((n, m))
    for tree in trees:
        passed = {nid: x[:, f] <= thr for nid, (f, thr) in tree.splits.items()}
        for leaf in tree.leaves:
            d = len(leaf.features)
            if d == 0:
                continue
            ok = np.ones((n, d), dtype=bool)
            for nid, go_left, slot in leaf.tests:
                ok[:, slot] &= passed[nid] if go_left else ~passed[nid]
            pattern = (ok * (1 << np.arange(d))).sum(axis=1)
            out[:, leaf.features] += leaf.table[pattern]
    return out


def tree_tables(spark, gbt_model, model_path: str, is_classifier: bool) -> tuple[list, float]:
    """Read the saved node table of a boosted-tree stage and tabulate it.

    ``model_path`` is the folder of the saved ``PipelineModel``. The classifier's
    probability is the logistic of twice its margin, so its contributions are
    doubled to be in log-odds.
    """
    nodes = spark.read.parquet(f"{model_path}/stages/*GBT*/data")
    rows = nodes.select(
        "treeID", "nodeData.id", "nodeData.prediction",
        F.coalesce(F.try_element_at("nodeData.impurityStats", F.lit(1)), F.col("nodeData.rawCount").cast("double")),
        "nodeData.leftChild", "nodeData.rightChild", "nodeData.split.featureIndex",
        F.try_element_at("nodeData.split.leftCategoriesOrThreshold", F.lit(1))).collect()
    return build_trees([tuple(r) for r in rows], list(gbt_model.treeWeights), 2.0 if is_classifier else 1.0)


def contributions(spark, vectors: DataFrame, trees: list, base: float,
                  batch_rows: int = 4096) -> DataFrame:
    """customer_id, ``contribution`` array (feature order) and ``base_value`` per row.

    ``vectors`` holds customer_id and ``x`` (the model's input vector as an
    array). Runs in Python workers on Arrow batches; nothing is collected.
    """
    shared = spark.sparkContext.broadcast(trees)

    def run(batches):
        tables = shared.value
        for pdf in batches:
            if len(pdf) == 0:
                continue
            for start in range(0, len(pdf), batch_rows):
                part = pdf.iloc[start:start + batch_rows]
                x = np.vstack(part["x"].to_numpy()).astype(float)
                phi = shap_matrix(tables, x)
                yield pd.DataFrame({"customer_id": part["customer_id"].to_numpy(),
                                    "contribution": list(phi),
                                    "base_value": np.full(len(part), base)})

    schema = T.StructType([T.StructField("customer_id", T.StringType()),
                           T.StructField("contribution", T.ArrayType(T.DoubleType())),
                           T.StructField("base_value", T.DoubleType())])
    tasks = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return vectors.select("customer_id", "x").repartition(tasks, "customer_id").mapInPandas(run, schema)


def standardised_contributions(features: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Model-free stand-in contributions: per-feature z-scores over all rows.

    (value - mean) / population standard deviation, 0 when the deviation is 0
    or the value is null. The means and deviations are one aggregate row.
    """
    stats = features.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(columns)],
                         *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(columns)]).first()
    parts = []
    for i, c in enumerate(columns):
        mean, std = stats[f"m{i}"], stats[f"s{i}"]
        if std is None or std == 0 or mean is None:
            parts.append(F.lit(0.0))
        else:
            parts.append(F.coalesce((F.col(c) - F.lit(mean)) / F.lit(std), F.lit(0.0)))
    return features.select("customer_id", F.array(*parts).alias("contribution"))


def _label_lookup() -> Column:
    return F.create_map(*[x for pair in FEATURE_LABELS for x in (F.lit(pair[0]), F.lit(pair[1]))])


def driver_lists(contribs: DataFrame, feature_names: tuple[str, ...], n: int = TOP_N,
                 out_col: str = "drivers") -> DataFrame:
    """customer_id and the ``n`` largest contributions by magnitude as driver structs.

    Ties are broken by feature position; ``shap`` is rounded to 4 decimals half
    to even, and ``direction`` uses the unrounded sign (0 counts as positive).
    """
    names = F.array(*[F.lit(f) for f in feature_names])
    keyed = F.transform("contribution", lambda v, i: F.struct((-F.abs(v)).alias("k"), i.alias("i"), v.alias("v")))
    top = F.slice(F.array_sort(keyed), 1, n)
    labels = _label_lookup()

    def as_driver(e):
        feature = F.element_at(names, e["i"] + 1)
        return F.struct(feature.alias("feature"),
                        F.coalesce(F.element_at(labels, feature), feature).alias("label"),
                        F.bround(e["v"], 4).alias("shap"),
                        F.when(e["v"] >= 0, F.lit("positive")).otherwise(F.lit("negative")).alias("direction"))

    return contribs.select("customer_id", F.transform(top, as_driver).alias(out_col))


def explode_drivers(lists: DataFrame, model: str, col: str = "drivers") -> DataFrame:
    """One row per (customer_id, model, position) from driver lists."""
    return lists.select("customer_id", F.lit(model).alias("model"),
                        F.posexplode(col).alias("pos", "d")).select(
        "customer_id", "model", (F.col("pos") + 1).cast("int").alias("position"),
        "d.feature", "d.label", "d.shap", "d.direction")


def merge_explanations(income_lists: DataFrame, intent_lists: DataFrame) -> DataFrame:
    """Both driver lists per customer over the union of keys; a missing side is []."""
    empty = F.array().cast(T.ArrayType(T.StructType([
        T.StructField("feature", T.StringType()), T.StructField("label", T.StringType()),
        T.StructField("shap", T.DoubleType()), T.StructField("direction", T.StringType())])))
    a = income_lists.select("customer_id", F.col("drivers").alias("affordability_drivers"))
    b = intent_lists.select("customer_id", F.col("drivers").alias("intent_drivers"))
    return a.join(b, "customer_id", "full_outer").select(
        "customer_id", F.coalesce("affordability_drivers", empty).alias("affordability_drivers"),
        F.coalesce("intent_drivers", empty).alias("intent_drivers"))


def importance_sample(customers: DataFrame, sample: int = 500, seed: int = 42) -> DataFrame:
    """The first ``sample`` rows by MD5 of ``"<seed>:<customer_id>"``: a bounded top-k, taken per partition and merged."""
    return customers.orderBy(F.md5(F.concat(F.lit(f"{seed}:"), F.col("customer_id"))), "customer_id").limit(sample)


def global_importance(contribs: DataFrame, feature_names: tuple[str, ...], model: str,
                      sample: int = 500, seed: int = 42) -> DataFrame:
    """Mean |contribution| per feature over a fixed sample of at most ``sample`` rows.

    The sample is ``importance_sample``; contributions of that sample alone give
    the same result. Rank 1 is the largest; ties go by feature position.
    """
    from pyspark.sql.window import Window
    picked = importance_sample(contribs, sample, seed)
    long = picked.select(F.posexplode("contribution").alias("i", "v"))
    names = F.array(*[F.lit(f) for f in feature_names])
    agg = long.groupBy("i").agg(F.avg(F.abs("v")).alias("mean_abs_shap"))
    # One row per feature: a tiny window.
    w = Window.orderBy(F.col("mean_abs_shap").desc(), F.col("i").asc())
    return agg.select(F.lit(model).alias("model"), F.element_at(names, F.col("i") + 1).alias("feature"),
                      "mean_abs_shap", F.row_number().over(w).cast("int").alias("rank"))


def driver_weights(ranked: DataFrame, explanations: DataFrame) -> DataFrame:
    """Signed bar weights per driver: |shap| / max(largest |shap| in its list, 0.0001) x 50."""
    joined = ranked.select("customer_id").join(explanations, "customer_id")
    sides = joined.select("customer_id", F.explode(F.array(
        F.struct(F.lit("affordability").alias("side"), F.col("affordability_drivers").alias("d")),
        F.struct(F.lit("intent").alias("side"), F.col("intent_drivers").alias("d")))).alias("s"))
    with_max = sides.select("customer_id", "s.side", "s.d",
                            F.array_max(F.transform("s.d", lambda e: F.abs(e["shap"]))).alias("_m"))
    rows = with_max.select("customer_id", "side", "_m", F.posexplode("d").alias("pos", "e"))
    weight = F.abs(F.col("e.shap")) / F.greatest(F.col("_m"), F.lit(0.0001)) * F.lit(50.0)
    return rows.select("customer_id", "side", (F.col("pos") + 1).cast("int").alias("position"),
                       F.col("e.feature").alias("feature"), F.col("e.shap").alias("shap"),
                       (F.signum(F.col("e.shap")) * weight).alias("weight"))
