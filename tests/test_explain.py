"""Tree contributions: exact against brute-force Shapley values, additive on real models."""

from __future__ import annotations

import itertools
import math
import tempfile

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from leadlens.operators import explain


def _random_tree(rng, n_features, depth):
    """Node rows (tree, id, prediction, count, left, right, feature, threshold) of a random tree."""
    rows, next_id = [], [0]

    def grow(count, level):
        nid = next_id[0]
        next_id[0] += 1
        if level == depth or count < 2:
            rows.append([0, nid, float(rng.normal()), float(count), -1, -1, -1, None])
            return nid
        idx = len(rows)
        rows.append(None)
        left_n = int(rng.integers(1, count))
        left = grow(left_n, level + 1)
        right = grow(count - left_n, level + 1)
        rows[idx] = [0, nid, 0.0, float(count), left, right, int(rng.integers(0, n_features)), float(rng.normal())]
        return nid

    grow(int(rng.integers(20, 200)), 0)
    return [tuple(r) for r in rows]


def _expected(nodes, x, subset, nid=0):
    r = nodes[nid]
    if r[4] < 0:
        return r[2]
    f, thr = r[6], r[7]
    left, right = nodes[r[4]], nodes[r[5]]
    if f in subset:
        return _expected(nodes, x, subset, r[4] if x[f] <= thr else r[5])
    return (left[3] * _expected(nodes, x, subset, r[4]) + right[3] * _expected(nodes, x, subset, r[5])) / r[3]


def _brute_force(nodes, x, n_features):
    phi = np.zeros(n_features)
    for i in range(n_features):
        others = [j for j in range(n_features) if j != i]
        for size in range(len(others) + 1):
            w = math.factorial(size) * math.factorial(n_features - size - 1) / math.factorial(n_features)
            for s in itertools.combinations(others, size):
                phi[i] += w * (_expected(nodes, x, set(s) | {i}) - _expected(nodes, x, set(s)))
    return phi


@pytest.mark.parametrize("seed", range(8))
def test_contributions_equal_brute_force_shapley(seed):
    rng = np.random.default_rng(seed)
    n_features = 4
    rows = _random_tree(rng, n_features, depth=4)
    nodes = {r[1]: r for r in rows}
    trees, base = explain.build_trees(rows, [1.0])
    x = rng.normal(size=(6, n_features))
    got = explain.shap_matrix(trees, x)
    for k in range(len(x)):
        np.testing.assert_allclose(got[k], _brute_force(nodes, x[k], n_features), atol=1e-10)
        assert base + got[k].sum() == pytest.approx(_expected(nodes, x[k], set(range(n_features))), abs=1e-10)


def _toy(spark):
    df = spark.range(400).select(
        (F.col("id") % 17).cast("double").alias("a"), (F.col("id") % 5).cast("double").alias("b"),
        F.lit(3.0).alias("unused"), ((F.col("id") % 17) * 10 + (F.col("id") % 5)).cast("double").alias("y"))
    return VectorAssembler(inputCols=["a", "b", "unused"], outputCol="features").transform(df)


def test_regressor_contributions_add_up(spark):
    data = _toy(spark)
    model = Pipeline(stages=[GBTRegressor(labelCol="y", maxIter=15, maxDepth=3, seed=1)]).fit(data)
    path = tempfile.mkdtemp(prefix="run-model-", dir="/tmp")
    model.write().overwrite().save(path)
    trees, base = explain.tree_tables(spark, model.stages[-1], path, is_classifier=False)
    pdf = model.transform(data).select(vector_to_array("features").alias("x"), "prediction").toPandas()
    x = np.vstack(pdf["x"].to_numpy())
    phi = explain.shap_matrix(trees, x)
    np.testing.assert_allclose(base + phi.sum(axis=1), pdf["prediction"].to_numpy(), rtol=1e-9, atol=1e-6)
    assert np.all(phi[:, 2] == 0.0)  # no tree splits on a constant feature


def test_classifier_contributions_are_log_odds(spark):
    data = _toy(spark).withColumn("label", (F.col("y") > 80).cast("double"))
    model = Pipeline(stages=[GBTClassifier(maxIter=10, maxDepth=3, seed=1)]).fit(data)
    path = tempfile.mkdtemp(prefix="run-model-", dir="/tmp")
    model.write().overwrite().save(path)
    trees, base = explain.tree_tables(spark, model.stages[-1], path, is_classifier=True)
    pdf = model.transform(data).select(vector_to_array("features").alias("x"),
                                       vector_to_array("probability")[1].alias("p")).toPandas()
    phi = explain.shap_matrix(trees, np.vstack(pdf["x"].to_numpy()))
    p = pdf["p"].to_numpy().clip(1e-12, 1 - 1e-12)
    np.testing.assert_allclose(base + phi.sum(axis=1), np.log(p / (1 - p)), rtol=1e-7, atol=1e-6)


def test_driver_lists_sort_by_magnitude_then_position(spark):
    df = spark.createDataFrame([("A", [0.5, -2.0, 0.5, 0.0, 1.23456])], "customer_id string, contribution array<double>")
    got = explain.driver_lists(df, ("f0", "f1", "f2", "f3", "f4")).first()["drivers"]
    assert [d["feature"] for d in got] == ["f1", "f4", "f0", "f2"]
    assert [d["shap"] for d in got] == [-2.0, 1.2346, 0.5, 0.5]
    assert [d["direction"] for d in got] == ["negative", "positive", "positive", "positive"]
