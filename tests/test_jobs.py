"""Jobs and model-based queries on the sf0.01 tables: laws, round trips and restarts."""

from __future__ import annotations

import math
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from leadlens.operators import explain
from leadlens.operators.affordability import FEATURE_COLUMNS as INCOME_FEATURES
from leadlens.operators.affordability import affordability_features
from leadlens.operators.categorize import categorize
from leadlens.operators.models import BoostingParams, estimate_income
from leadlens.plans import catalog, jobs, modelling
from leadlens.plans import stages as S
from leadlens.plans.together import run_together
from tests.conftest import tables

SF = "sf0.01"


@pytest.fixture(scope="module")
def folder():
    return tables(SF)


def _scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_income_model_beats_the_mean(spark, folder):
    r = catalog.income_model_fit(spark, folder).first()
    assert r["n_train"] > 0 and r["n_test"] > 0
    assert r["mae"] < r["baseline_mae"]


def test_intent_model_fit_reports_holdout(spark, folder):
    r = catalog.intent_model_fit(spark, folder).first()
    assert r["n_train"] + r["n_test"] == S.stratified(S.Inputs(spark, folder)).count()


def test_intent_model_tells_applicants_from_others(spark):
    """On the larger tables, as the small ones hold too few holdout customers to judge by."""
    assert catalog.intent_model_fit(spark, tables("sf0.1")).first()["holdout_auc"] > 0.5


def test_intent_scores_are_probabilities_without_outcomes(spark, folder):
    scores = catalog.intent_scores(spark, folder)
    stats = scores.agg(F.count("*"), F.count("intent_probability"), F.min("intent_probability"),
                       F.max("intent_probability")).first()
    assert stats[0] == stats[1] == S.customers(S.Inputs(spark, folder)).count()
    assert 0.0 <= stats[2] <= stats[3] <= 1.0


def test_reloaded_models_score_identically(spark, folder):
    rows = catalog.model_persistence_roundtrip(spark, folder).collect()
    assert rows
    assert all(r["income_before"] == r["income_after"] and r["intent_before"] == r["intent_after"] for r in rows)


def test_contributions_add_up_to_model_output(spark, folder):
    contribs = catalog.shap_contributions(spark, folder)
    sums = contribs.groupBy("customer_id", "model").agg(F.sum("contribution").alias("s"),
                                                         F.first("base_value").alias("b"))
    income = catalog.income_estimates(spark, folder).select("customer_id", "estimated_monthly_income")
    intent = catalog.intent_scores(spark, folder).select("customer_id", "intent_probability")
    pdf = (sums.join(income, "customer_id").join(intent, "customer_id")).toPandas()
    for r in pdf.itertuples():
        p = min(max(r.intent_probability, 1e-12), 1 - 1e-12)
        target = r.estimated_monthly_income if r.model == "income" else math.log(p / (1 - p))
        assert r.b + r.s == pytest.approx(target, rel=1e-6, abs=1e-6)


def test_explanations_have_four_distinct_ordered_drivers(spark, folder):
    rows = catalog.explanation_job(spark, folder).collect()
    assert len(rows) == S.customers(S.Inputs(spark, folder)).count()
    for r in rows:
        for side in ("affordability_drivers", "intent_drivers"):
            ds = r[side]
            assert len(ds) == 4 and len({d["feature"] for d in ds}) == 4
            mags = [abs(d["shap"]) for d in ds]
            assert mags == sorted(mags, reverse=True)
            assert all(round(d["shap"], 4) == d["shap"] for d in ds)


def test_json_and_csv_round_trips_are_exact(spark, folder):
    ranked = catalog.rank_leads(spark, folder)
    back = catalog.lead_json_roundtrip(spark, folder)
    assert ranked.exceptAll(back).count() == 0 and back.exceptAll(ranked).count() == 0
    feats = catalog.affordability_features(spark, folder)
    csv = catalog.feature_csv_roundtrip(spark, folder)
    assert feats.exceptAll(csv).count() == 0 and csv.exceptAll(feats).count() == 0


def test_stopped_run_resumes_to_the_same_tables(spark, folder):
    out_a, out_b = _scratch(), _scratch()
    whole = jobs.end_to_end_lead_run(spark, folder, out_a)
    assert jobs.end_to_end_lead_run(spark, folder, out_b, stop_after="intent_features") is None
    resumed = jobs.end_to_end_lead_run(spark, folder, out_b)
    assert whole.exceptAll(resumed).count() == 0 and resumed.exceptAll(whole).count() == 0
    ex_a = spark.read.parquet(f"{out_a}/explanations")
    ex_b = spark.read.parquet(f"{out_b}/explanations")
    assert ex_a.exceptAll(ex_b).count() == 0


FEW_TREES = {"income": BoostingParams(n_trees=8, seed=1), "intent": BoostingParams(n_trees=8, max_depth=5, row_sample=1.0, seed=1)}


def test_a_resumed_run_explains_the_model_that_made_its_scores(spark, folder):
    out = _scratch()
    few = {f"{kind}_params": params for kind, params in FEW_TREES.items()}
    assert jobs.end_to_end_lead_run(spark, folder, out, stop_after="intent_scores", **few) is None
    # Another job trains a newer model of the same tables before the run goes on.
    newer = modelling.income_stage(S.Inputs(spark, folder), params=BoostingParams(n_trees=3), train=True)
    jobs.end_to_end_lead_run(spark, folder, out, **few)
    used = spark.read.parquet(f"{out}/income_model_path").first()["path"]
    contribs = modelling.income_contributions(spark, modelling.income_stage(S.Inputs(spark, folder), stored=used))
    want = explain.driver_lists(contribs, INCOME_FEATURES).select("customer_id", "drivers")
    got = spark.read.parquet(f"{out}/explanations").select("customer_id", F.col("affordability_drivers").alias("drivers"))
    assert used != newer.path and got.count() and got.exceptAll(want).count() == 0


def test_jobs_run_together_and_stop_together(spark):
    assert run_together(spark, {k: spark.range(k).count for k in range(1, 4)}) == {1: 1, 2: 2, 3: 3}
    assert run_together(spark, {}) == {}

    def fails():
        raise ValueError("no such table")

    def endless():
        while True:
            spark.range(10**9).selectExpr("sum(hash(id))").collect()
    with pytest.raises(ValueError, match="no such table"):
        run_together(spark, {"long": endless, "failing": fails})


def test_out_of_fold_scores_come_from_models_that_never_saw_the_customer(spark, folder):
    inp, out = S.Inputs(spark, folder), _scratch()
    params = FEW_TREES["intent"]
    rows = jobs.out_of_fold_intent_job(spark, folder, out, params).toPandas().set_index("customer_id")
    split = S.stratified(inp).toPandas().set_index("customer_id")
    assert len(rows) == len(split) and rows["intent_probability"].between(0, 1).all()
    assert set(rows.index[rows["fold"] == 0]) == set(split.index[split["is_test"]])
    assert rows.groupby("applied_flag")["fold"].value_counts().unstack().apply(lambda n: n.max() - n.min(), axis=1).max() <= 1
    # Fold 0 is the holdout of the intent model with the same settings, trained on the same customers.
    model = modelling.intent_scores(modelling.intent_stage(inp, params=params)).toPandas().set_index("customer_id")
    held = rows.index[rows["fold"] == 0]
    assert (model.loc[held, "intent_probability"] - rows.loc[held, "intent_probability"]).abs().max() < 1e-9
    assert spark.read.parquet(f"{out}/out_of_fold_auc").first()["n_pos"] == rows["applied_flag"].sum()
    assert spark.read.parquet(f"{out}/out_of_fold_precision_at_k").count() == 3


def test_spike_check_changes_only_the_ledger(spark, folder):
    inp, params = S.Inputs(spark, folder), FEW_TREES["income"]
    rows = modelling.income_spike_check(inp, params).toPandas().set_index("customer_id")
    stage = modelling.income_stage(inp, params=params)
    whole = modelling.income_estimates(stage).toPandas().set_index("customer_id")["estimated_monthly_income"]
    spikes = S.ledger(inp).where("true_category = 'window_dressing' and amount is not null")
    bare = affordability_features(categorize(S.ledger(inp).where("not (true_category = 'window_dressing' and amount is not null)")),
                                  S.customers(inp))
    without = estimate_income(stage.model, bare).join(bare, "customer_id").toPandas().set_index("customer_id")
    amounts = spikes.groupBy("customer_id").agg(F.sum("amount").alias("n")).toPandas().set_index("customer_id")["n"]
    assert set(rows.index) == set(amounts.index) & set(whole.index) and len(rows)
    for r in rows.itertuples():
        assert r.spike_amount == pytest.approx(amounts[r.Index])
        assert r.estimated_monthly_income == pytest.approx(whole[r.Index])
        assert r.estimated_monthly_income_without == pytest.approx(without.loc[r.Index, "estimated_monthly_income"])
        assert r.avg_monthly_credit_without == pytest.approx(without.loc[r.Index, "avg_monthly_credit"])
        assert r.estimate_change_pct == pytest.approx(100 * r.estimated_monthly_income / r.estimated_monthly_income_without - 100)


def test_saved_searches_match_a_direct_filter(spark, folder):
    matched = catalog.match_requests(spark, folder).toPandas()
    answers = catalog.saved_search_job(spark, folder).toPandas()
    ranked = catalog.rank_leads(spark, folder).toPandas()
    for a in answers.itertuples():
        m = ranked
        if a.product is not None:
            m = m[m.preferred_product == a.product]
        if a.occupation is not None:
            m = m[m.occupation_type == a.occupation]
        if not pd.isna(a.min_income):
            m = m[m.estimated_monthly_income >= a.min_income]
        if not pd.isna(a.max_income):
            m = m[m.estimated_monthly_income <= a.max_income]
        for flag, col in ((a.converted, "converted_flag"), (a.applied, "applied_flag")):
            if not pd.isna(flag):
                m = m[m[col] == flag]
        limit = int(a.limit_n) if not pd.isna(a.limit_n) and a.limit_n > 0 else 10
        want = list(m.sort_values("rank")["customer_id"][:limit])
        assert a.n_matches == len(m)
        assert list(a.top_customer_ids) == want
        got = matched[matched.request_id == a.request_id].sort_values("position")
        assert list(got.customer_id) == want
