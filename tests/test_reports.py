"""Reports and searches over ranked leads, recomputed plainly in pandas from the same inputs."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pandas as pd
import pytest

from leadlens.operators import affordability as aff
from leadlens.operators import models
from leadlens.plans import catalog
from leadlens.plans import stages as S
from tests.conftest import tables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return tables(request.param)


@pytest.fixture(scope="module")
def inputs(spark, folder):
    return S.Inputs(spark, folder)


@pytest.fixture(scope="module")
def ranked(inputs):
    return S.stand_in_ranked(inputs).toPandas().sort_values("rank")


def test_unmatched_patterns(spark, folder, inputs):
    rows = S.categorised(inputs).select("narration_raw", "predicted_category").toPandas()
    texts = rows[rows.predicted_category == "discretionary"].narration_raw.dropna()
    shapes = texts.map(lambda t: re.sub(r"\s+", " ", re.sub(r"\d+", "#", t.strip().upper())))
    counts = shapes[shapes != ""].value_counts()
    want = sorted(counts.items(), key=lambda x: (-x[1], x[0]))[:20]
    got = catalog.unmatched_narration_patterns(spark, folder).toPandas().sort_values("rank")
    assert list(zip(got.pattern, got.n)) == want
    assert list(got["rank"]) == list(range(1, len(want) + 1))


def test_active_customers_are_close_to_the_exact_count(spark, folder, inputs):
    got = catalog.approx_active_customers_per_month(spark, folder).toPandas()
    exact = {}
    for source, table, day in (("app", inputs.behavioral_log, "timestamp"), ("ledger", inputs.transaction_ledger, "date")):
        rows = table.select("customer_id", day).toPandas().dropna()
        month = pd.to_datetime(rows[day]).dt.strftime("%Y-%m-01")
        exact |= {(source, m): n for m, n in rows.groupby(month).customer_id.nunique().items()}
    assert {(r.source, str(r.month)[:10]) for r in got.itertuples()} == set(exact)
    assert all(abs(r.active_customers / exact[r.source, str(r.month)[:10]] - 1) <= 0.05 for r in got.itertuples())


def test_category_codes_follow_the_sorted_values(spark, folder, inputs):
    features = S.intent_features(inputs).toPandas()
    want = {(c, v): i for c in ("preferred_product", "occupation_type", "city_tier", "residence_type")
            for i, v in enumerate(sorted(set(features[c].where(features[c].notna(), "nan"))))}
    got = catalog.category_encoding(spark, folder).toPandas()
    assert {(r.feature, r.value): r.code for r in got.itertuples()} == want


def test_holdout_backtest_ranks_holdout_leads_among_themselves(spark, folder, inputs, ranked):
    split = S.stratified(inputs).toPandas()
    held = ranked[ranked.customer_id.isin(split[split.is_test].customer_id)]
    for r in catalog.holdout_backtest(spark, folder).collect():
        top = held.head(int(len(held) * r["k"] + 1e-9))
        assert r["n_leads"] == len(top)
        if len(top):
            assert r["conversion_rate"] == pytest.approx(top.converted_flag.mean())
            assert r["application_rate"] == pytest.approx(top.applied_flag.mean())


def test_filter_and_search(spark, folder, ranked):
    kept = ranked[(ranked.preferred_product == "home") & (ranked.occupation_type == "self_employed")
                  & ranked.customer_id.str.contains("CUST00100001", regex=False)]
    got = catalog.filter_leads(spark, folder).toPandas().sort_values("rank")
    assert list(got.customer_id) == list(kept.customer_id)
    assert (got.n_shown == len(kept)).all() and (got.n_total == len(ranked)).all()
    hits = ranked[(ranked.preferred_product == "personal") & (ranked.applied_flag == 0)
                  & ranked.estimated_monthly_income.between(50_000, 200_000)]
    got = catalog.search_leads(spark, folder).toPandas().sort_values("position")
    assert list(got.customer_id) == list(hits.customer_id[:10]) and (got.n_matches == len(hits)).all()


def test_approximate_medians_are_middle_values(spark, folder, inputs):
    leads = S.stand_in_leads(inputs).toPandas()
    leads["occupation_type"] = leads.occupation_type.where(leads.occupation_type.notna(), "unknown")
    got = catalog.approx_income_medians(spark, folder).toPandas().set_index("occupation_type")
    assert set(got.index) == {*leads.occupation_type, "all"}
    for group, row in got.iterrows():
        members = leads if group == "all" else leads[leads.occupation_type == group]
        assert row.n == len(members)
        for short in ("declared", "estimated"):
            values = np.sort(members[f"{short}_monthly_income"].dropna())
            value = row[f"approx_median_{short}"]
            if not len(values):
                assert pd.isna(value)
                continue
            assert value in values
            low, high = np.searchsorted(values, value, "left") + 1, np.searchsorted(values, value, "right")
            middle, slack = (len(values) + 1) / 2, max(0.5, 0.01 * len(values))
            assert low - slack <= middle <= high + slack


def test_driver_weights_scale_to_the_largest_driver(spark, folder, ranked):
    got = catalog.driver_weights(spark, folder).toPandas()
    assert set(got.customer_id) <= set(ranked.customer_id)
    largest = got.groupby(["customer_id", "side"]).shap.transform(lambda x: max(x.abs().max(), 0.0001))
    assert np.allclose(got.weight, got.shap / largest * 50)


def test_global_importance_averages_a_fixed_sample(spark, folder, inputs):
    got = catalog.global_feature_importance(spark, folder).toPandas()
    for model, table, names in (("income", S.affordability_features(inputs), aff.FEATURE_COLUMNS),
                                ("intent", S.intent_features(inputs), models.INTENT_NUMERIC)):
        x = table.toPandas().set_index("customer_id")[list(names)].astype(float)
        scaled = ((x - x.mean()) / x.std(ddof=0).replace(0, np.nan)).fillna(0)
        sample = sorted(x.index, key=lambda c: (hashlib.md5(f"42:{c}".encode()).hexdigest(), c))[:500]
        want = scaled.loc[sample].abs().mean()
        mine = got[got.model == model].set_index("feature")
        assert set(mine.index) == set(names) and sorted(mine["rank"]) == list(range(1, len(names) + 1))
        assert np.allclose(mine.mean_abs_shap, want[mine.index])


def test_portfolio_report_returns_the_kpis(spark, folder):
    assert catalog.portfolio_report_job(spark, folder).collect() == catalog.portfolio_kpis(spark, folder).collect()


def test_feature_build_joins_both_feature_tables(spark, folder, inputs):
    got = catalog.feature_build_job(spark, folder)
    want = S.affordability_features(inputs).join(S.intent_features(inputs), "customer_id")
    assert got.columns == want.columns and got.count() == S.customers(inputs).count()
