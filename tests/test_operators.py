"""Edge cases of the operators on small hand-built tables."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from leadlens.functions.order import exact_median_frame, number_rows
from leadlens.functions.text import grouped_amount, indian_count, norm_code, rupees
from leadlens.operators import affordability as aff
from leadlens.operators import categorize as cat
from leadlens.operators import cleaning, evaluation, guidance, intent, leads, search
from leadlens.operators.ranges import best_in_ranges
from leadlens.plans import stages as S
from leadlens.sources import schemas
from tests.conftest import tables


def test_narration_rules(spark):
    cases = [
        ("ECS RETURN EMI", "bounce"), ("TAX RETURN REFUND", "bounce"), ("loan4471 instalment", "emi"),
        ("SALARY TO LANDLORD", "rent"), ("NEFT-SAL-ACME", "salary"), ("IMPS TRANSFER-IN", "window_dressing"),
        ("BUSINESS RECEIPT 12", "business_income"), ("PREMIUM", "discretionary"), ("CURRENT", "discretionary"),
        ("SALE", "discretionary"), ("EMI_12", "discretionary"), ("", "discretionary"), (None, "discretionary"),
        ("  upi/landlord/rent  ", "rent"), ("RENTALS", "discretionary"), ("Salary Credit", "salary"),
    ]
    df = spark.createDataFrame(cases, "narration_raw string, expected string")
    got = cat.categorize(df).collect()
    assert [(r["narration_raw"], r["predicted_category"]) for r in got] == [(t, e) for t, e in cases]


def _ledger(spark, rows):
    data = [Row(transaction_id=f"T{i}", customer_id=c, date=d, amount=a, direction=dirn, channel="UPI",
                narration_raw=n, true_category="x", ingested_at=dt.datetime(2025, 7, 1))
            for i, (c, d, a, dirn, n) in enumerate(rows)]
    return spark.createDataFrame(data, schemas.TRANSACTION_LEDGER)


def _customers(spark, ids):
    return spark.createDataFrame([Row(customer_id=i, age=30, occupation_type="salaried", employment_tenure_months=1,
                                      city_tier="metro", declared_annual_income=1.0, existing_loan_count=0,
                                      existing_loan_types="", residence_type="owned",
                                      relationship_tenure_years=1.0, bureau_score_proxy=700,
                                      updated_at=dt.datetime(2025, 1, 1)) for i in ids], schemas.CUSTOMER_MASTER)


def test_affordability_worked_example(spark):
    d = dt.date
    ledger = _ledger(spark, [
        ("A", d(2024, 1, 5), 100.0, "credit", "NEFT-SAL-X"),
        ("A", d(2024, 3, 5), 300.0, "CREDIT ", "NEFT-SAL-X"),
        ("A", d(2024, 2, 5), -40.0, "debit", "ECS-EMI-LOAN1"),
        ("B", d(2024, 2, 5), 50.0, "credit", "MISC"),
        ("C", d(2024, 2, 5), -500.0, "debit", "ECS RETURN EMI"),
    ])
    feats = {r["customer_id"]: r for r in
             aff.affordability_features(cat.categorize(ledger), _customers(spark, ["A", "B", "C", "D"])).collect()}
    a = feats["A"]
    assert a["avg_monthly_credit"] == pytest.approx(200.0)
    assert a["income_cv"] == pytest.approx(0.707107, abs=1e-6)
    assert a["income_stability_index"] == pytest.approx(0.585786, abs=1e-6)
    assert a["emi_to_income_ratio"] == pytest.approx(0.1)
    assert a["total_txn_count"] == 3 and a["avg_txn_amount"] == pytest.approx(146.666667, abs=1e-6)
    assert a["count_salary"] == 2
    b = feats["B"]
    assert (b["income_cv"], b["income_stability_index"]) == (0.0, 1.0)
    for c in ("C", "D"):  # debit only, and no ledger rows at all
        assert all(feats[c][k] == 0 for k in aff.FEATURE_COLUMNS)


def test_affordability_fused_pass_matches_single_operators(spark):
    d = dt.date
    ledger = _ledger(spark, [
        ("A", d(2024, 1, 5), 100.0, "credit", "UPI-CLIENTPAY-1"), ("A", d(2024, 1, 9), None, "credit", "x"),
        ("A", d(2024, 2, 5), -40.0, "debit", "upi/landlord/rent"), ("A", d(2024, 2, 6), 10.0, "debit", "RENT"),
        ("A", d(2024, 2, 7), 1000.0, "credit", "NEFT-TRANSFER-IN"), (None, d(2024, 2, 7), 5.0, "credit", "x"),
    ])
    c = cat.categorize(ledger)
    stability = aff.income_stability(aff.monthly_credits(ledger))
    totals = aff.category_totals(c)
    ratios = aff.obligation_ratios(stability, totals).first()
    fused = aff.affordability_features(c, _customers(spark, ["A"])).first()
    assert fused["rent_to_income_ratio"] == pytest.approx(ratios["rent_to_income_ratio"])
    assert fused["window_dressing_flag"] == aff.risk_flags(totals).first()["window_dressing_flag"] == 1
    assert fused["avg_monthly_credit"] == pytest.approx(stability.where("customer_id = 'A'").first()["avg_monthly_credit"])


def _events(spark, rows):
    data = [Row(event_id=f"E{i}", customer_id=c, timestamp=ts, event_type=t, product_viewed=p,
                session_duration_seconds=60, received_at=dt.datetime(2025, 7, 1)) for i, (c, ts, t, p) in enumerate(rows)]
    return spark.createDataFrame(data, schemas.BEHAVIORAL_LOG)


def test_recency_floors_elapsed_time(spark):
    ts = [dt.datetime(2025, 5, 30, 0), dt.datetime(2025, 5, 30, 19), dt.datetime(2025, 6, 29, 14),
          dt.datetime(2025, 6, 30, 9)]
    ev = _events(spark, [("A", t, "app_login", "none") for t in ts])
    got = [r["days_before_end"] for r in intent.event_recency(ev).orderBy("event_id").collect()]
    assert got == [31, 30, 0, -1]


def test_zero_recency_fill_rule(spark):
    ev = _events(spark, [("A", dt.datetime(2025, 6, 29, 14), "product_page_view", "home")])
    cust = _customers(spark, ["A"])
    assert intent.intent_features(ev, cust).first()["days_since_last_intent_event"] == 999
    assert intent.intent_features(ev, cust, keep_zero_recency=True).first()["days_since_last_intent_event"] == 0


def test_preferred_product_ties_and_chats(spark):
    t = dt.datetime(2025, 6, 1)
    ev = _events(spark, [("A", t, "product_page_view", "home"), ("A", t, "loan_calculator_used", "auto"),
                         ("A", t, "customer_care_chat", "home"), ("B", t, "app_login", "none"),
                         ("C", t, "product_page_view", None)])
    got = {r["customer_id"]: (r["preferred_product"], r["product_view_concentration"])
           for r in intent.product_preference(ev).collect()}
    assert got == {"A": ("auto", 0.5), "B": ("none", 0.0), "C": ("none", 0.0)}


def _lead_rows(spark, rows):
    schema = ("customer_id string, occupation_type string, declared_monthly_income double, "
              "estimated_monthly_income double, intent_probability double, preferred_product string, "
              "emi_to_income_ratio double, rent_to_income_ratio double, existing_loan_count int, "
              "applied_flag int, converted_flag int")
    return spark.createDataFrame(rows, schema)


def test_affordability_scaling_and_fit_boundaries(spark):
    df = _lead_rows(spark, [
        ("A", "salaried", 1.0, 100.0, 0.5, "home", 1.5, 0.15, 0, 1, 1),
        ("B", "salaried", 1.0, 200.0, 0.5, "mortgage", 0.5, 0.0, 1, 0, 0),
        ("C", "salaried", 1.0, 300.0, 0.5, "personal", 0.0, 0.0, 0, 0, 0),
    ])
    scored = {r["customer_id"]: r for r in leads.product_fit(leads.affordability_score(df)).collect()}
    assert [scored[k]["affordability_score"] for k in "ABC"] == pytest.approx([0.0, 1 / 3, 1.0])
    assert scored["A"]["product_fit_multiplier"] == 1.0      # rent ratio exactly 0.15 is not above it
    assert scored["B"]["product_fit_multiplier"] == 1.0      # income not above 100,000
    assert scored["C"]["product_fit_multiplier"] == 1.05


def test_constant_raw_affordability_is_null(spark):
    df = _lead_rows(spark, [("A", None, 1.0, 100.0, 0.5, None, 0.0, 0.0, 0, None, None),
                            ("B", None, 1.0, 100.0, 0.5, None, 0.0, 0.0, 0, None, None)])
    assert [r["affordability_score"] for r in leads.affordability_score(df).collect()] == [None, None]


def _ranked(spark, n):
    rows = [(f"C{i}", 0.5, 0.5, 1.0, float(n - i), "home", "salaried", 1, 1 if i == 0 else 0) for i in range(n)]
    df = spark.createDataFrame(rows, "customer_id string, intent_probability double, affordability_score double, "
                                     "product_fit_multiplier double, lead_priority_score double, "
                                     "preferred_product string, occupation_type string, applied_flag int, "
                                     "converted_flag int")
    return leads.rank_leads(df.withColumn("estimated_monthly_income", F.lit(1000.0)))


def test_guidance_thresholds(spark):
    df = spark.createDataFrame(
        [("A", 1, 0.7, 0.6, 0.42, 1.10, "mortgage", 150000.0, None, None, "self_employed")],
        "customer_id string, rank long, intent_probability double, affordability_score double, "
        "lead_priority_score double, product_fit_multiplier double, preferred_product string, "
        "estimated_monthly_income double, applied_flag int, converted_flag int, occupation_type string")
    r = guidance.console_records(df).first()
    assert r["decision"] == "\U0001F4C5 FOLLOW UP THIS WEEK"
    assert r["action"] == "Share personalized offer and schedule RM callback."
    assert " moderate purchase intent with moderate repayment capacity." in r["summary"]
    assert r["note"] == ("Ranked #1 of 1 — driven by strong recent product-research behavior, "
                         "high estimated repayment capacity, a behavior-verified fit for mortgage loan.")
    assert r["drivers"] == ["Consistent loan research activity", "Healthy repayment capacity"]
    assert r["risks"] == ["No major risks identified"]
    assert (r["intent_band"], r["affordability_band"], r["priority_band"]) == ("high", "mid", "high")
    assert (r["outcome"], r["occupation_label"], r["intent_pct"]) == ("—", "Self-employed", "70%")
    assert (r["score_text"], r["income_text"]) == ("0.420", "₹1,50,000")


LEAD_SCHEMA = ("customer_id string, rank long, intent_probability double, affordability_score double, lead_priority_score double, "
               "product_fit_multiplier double, preferred_product string, estimated_monthly_income double, applied_flag int, "
               "converted_flag int, occupation_type string")


def _guided(spark, column, **leads):
    """``column`` of the console record of leads that differ from a middling one in the given values."""
    base = {"rank": 7, "intent_probability": 0.5, "affordability_score": 0.45, "lead_priority_score": 0.1, "product_fit_multiplier": 1.0,
            "preferred_product": "home", "estimated_monthly_income": 150000.0, "applied_flag": 0, "converted_flag": 0, "occupation_type": "salaried"}
    rows = [{"customer_id": f"C{i:02}", **base, **dict(zip(leads, values))} for i, values in enumerate(zip(*leads.values()))]
    df = spark.createDataFrame([tuple(r.values()) for r in rows], LEAD_SCHEMA)
    return [r[column] for r in guidance.console_records(df).orderBy("customer_id").collect()]


def test_strengths_at_every_threshold(spark):
    strong, steady = "Very strong recent digital engagement", "Consistent loan research activity"
    assert _guided(spark, "drivers", intent_probability=[0.8, 0.79, 0.6, 0.59, None]) == [[strong], [steady], [steady], [], []]
    best, good = "Excellent repayment capacity", "Healthy repayment capacity"
    assert _guided(spark, "drivers", affordability_score=[0.7, 0.69, 0.5, 0.49, None]) == [[best], [good], [good], [], []]
    assert _guided(spark, "drivers", estimated_monthly_income=[200000.0, 199999.0, None]) == [["High monthly income"], [], []]
    assert _guided(spark, "drivers", product_fit_multiplier=[1.1, 1.15, None]) == [[], ["Strong affinity with recommended product"], []]
    assert _guided(spark, "drivers", intent_probability=[0.9], affordability_score=[0.9], estimated_monthly_income=[3e5],
                   product_fit_multiplier=[1.2]) == [[strong, best, "High monthly income", "Strong affinity with recommended product"]]


def test_risks_at_every_threshold(spark):
    none = ["No major risks identified"]
    assert _guided(spark, "risks", intent_probability=[0.4, 0.39, None]) == [none, *[["Low recent purchase intent"]] * 2]
    assert _guided(spark, "risks", affordability_score=[0.4, 0.39, None]) == [none, *[["Affordability is below average"]] * 2]
    assert _guided(spark, "risks", estimated_monthly_income=[120000.0, 119999.0, None]) == [none, ["Income may limit eligibility"], none]
    assert _guided(spark, "risks", intent_probability=[0.1], affordability_score=[0.1], estimated_monthly_income=[1.0]) == [
        ["Low recent purchase intent", "Affordability is below average", "Income may limit eligibility"]]


def test_call_decisions_at_every_threshold(spark):
    call, follow, nurture = "\U0001F4DE CALL TODAY", "\U0001F4C5 FOLLOW UP THIS WEEK", "\U0001F331 KEEP NURTURING"
    assert _guided(spark, "decision", intent_probability=[0.71, 0.7, 0.71, 0.46, 0.45, None],
                   affordability_score=[0.51, 0.9, 0.5, 0.9, 0.9, 0.9]) == [call, follow, follow, follow, nurture, nurture]


def test_notes_name_each_level(spark):
    start = "Ranked #7 of {} — driven by "
    intent = ["strong recent product-research behavior", "moderate digital engagement", "moderate digital engagement",
              "limited behavioral signal", "limited behavioral signal"]
    assert _guided(spark, "note", intent_probability=[0.6, 0.59, 0.4, 0.39, None]) == [
        f"{start.format(5)}{text}, adequate estimated repayment capacity." for text in intent]
    capacity = ["high", "adequate", "adequate", "constrained", "constrained"]
    assert _guided(spark, "note", affordability_score=[0.6, 0.59, 0.35, 0.34, None]) == [
        f"{start.format(5)}moderate digital engagement, {text} estimated repayment capacity." for text in capacity]
    plain = start.format(2) + "moderate digital engagement, adequate estimated repayment capacity"
    assert _guided(spark, "note", product_fit_multiplier=[1.0, 1.05]) == [f"{plain}.", f"{plain}, a behavior-verified fit for home loan."]


def test_briefs_name_strength_and_product(spark):
    text = ("C{:02} demonstrates {} purchase intent with {} repayment capacity. The customer appears suitable for a home loan "
            "and is expected to respond well to timely engagement.")
    assert _guided(spark, "summary", intent_probability=[0.71, 0.7, None], affordability_score=[0.6, 0.61, None]) == [
        text.format(0, "strong", "moderate"), text.format(1, "moderate", "healthy"), text.format(2, "moderate", "moderate")]
    assert _guided(spark, "opener", preferred_product=["auto"]) == [
        "Hello! We noticed your recent interest in auto loans. Based on your banking relationship, we'd like to discuss "
        "financing options that may suit your requirements."]


def test_report_columns_cover_every_case(spark):
    assert _guided(spark, "outcome", converted_flag=[1, 0, None, None], applied_flag=[0, 1, 1, None]) == ["Converted", "Applied", "Applied", "—"]
    assert _guided(spark, "occupation_label", occupation_type=["salaried", "self_employed", "business_owner", "farmer", None]) == [
        "Salaried", "Self-employed", "Business owner", "farmer", None]
    assert _guided(spark, "intent_pct", intent_probability=[0.625, 0.0, 1.0, None]) == ["63%", "0%", "100%", "0%"]
    assert _guided(spark, "affordability_pct", affordability_score=[0.125, None]) == ["13%", "0%"]
    assert _guided(spark, "score_text", lead_priority_score=[0.0625, 1.0, None]) == ["0.063", "1.000", None]
    assert _guided(spark, "income_text", estimated_monthly_income=[-2243787.5, 99999.5, None]) == ["₹-22,43,788", "₹1,00,000", None]


def test_indian_grouping(spark):
    df = spark.createDataFrame([(243787.4,), (12345.5,), (-2243787.0,), (999.0,), (None,)], "v double")
    got = [r[0] for r in df.select(rupees(F.col("v"))).collect()]
    assert got == ["₹2,43,787", "₹12,346", "₹-22,43,787", "₹999", None]
    counts = list(spark.range(1).select(indian_count(F.lit(123456)), grouped_amount(F.lit(150000.5)),
                                        grouped_amount(F.lit(1.25))).first())
    assert counts == ["1,23,456", "1,50,000.5", "1.25"]


def test_request_parsing(spark):
    texts = [(1, "top 5 housing loan leads for salaried"),
             (2, "personal loan, income above 1.5 lakh, not applied"),
             (3, "first 3 car loan freelancer income under 80k converted"),
             (4, "mortgage income over 1,20,000 not converted"),
             (5, "top 0 self-employed not yet converted"),
             (6, None)]
    df = spark.createDataFrame(texts, "request_id long, text string")
    got = {r["request_id"]: r for r in search.extract_constraints(df).collect()}
    assert (got[1]["limit_n"], got[1]["min_income"]) == (5, None)
    assert (got[2]["min_income"], got[2]["applied"], got[2]["limit_n"]) == (150000.0, 0, None)
    assert (got[3]["limit_n"], got[3]["max_income"], got[3]["converted"]) == (3, 80000.0, 1)
    assert (got[4]["min_income"], got[4]["converted"]) == (120000.0, 0)
    assert (got[5]["limit_n"], got[5]["converted"]) == (0, 1)
    assert all(got[6][c] is None for c in ("limit_n", "min_income", "max_income", "converted", "applied"))


def test_phrase_tags_prefer_vocabulary_order(spark):
    vocab = [Row(prototype_id=1, label_group="product", label="home", phrase="home loan", embedding=[1.0, 0.0]),
             Row(prototype_id=2, label_group="product", label="home", phrase="housing loan", embedding=[1.0, 0.0]),
             Row(prototype_id=3, label_group="product", label="auto", phrase="car loan", embedding=[0.0, 1.0]),
             Row(prototype_id=4, label_group="occupation", label="self_employed", phrase="self employed",
                 embedding=[0.6, 0.8]),
             Row(prototype_id=5, label_group="occupation", label="salaried", phrase="salaried",
                 embedding=[0.6, 0.8])]
    df = spark.createDataFrame([(1, "Top 5 HOUSING loan or car loan", [0.0, 1.0]),
                                (2, "self-employed", [0.6, 0.8]), (3, "nothing", [1.0, 1.0])],
                               "request_id long, text string, embedding array<double>")
    # A vocabulary of many more phrases, none of which occurs, changes nothing.
    vocab = spark.createDataFrame(vocab).unionByName(spark.range(10, 12_010).select(
        F.col("id").alias("prototype_id"), F.lit("product").alias("label_group"), F.lit("gold").alias("label"),
        F.concat(F.lit("car no "), F.col("id")).alias("phrase"), F.array(F.lit(-1.0), F.lit(0.0)).alias("embedding")))
    tagged = search.tag_by_phrase(df, vocab)
    near = search.nearest_label(tagged, vocab, "occupation")
    got = {r["request_id"]: r for r in near.collect()}
    assert got[1]["product_label"] == "home"
    assert got[2]["occupation_label"] is None          # a hyphen is not a space
    assert got[2]["occupation_nearest"] == "self_employed"  # equal cosine: lowest prototype id wins
    assert got[3]["occupation_best_cosine"] == pytest.approx(1.4 / (2 ** 0.5 + 1e-8))


def test_nearest_labels_equal_a_comparison_with_every_prototype(spark):
    """Made-up vectors around a few directions, with ties, opposite, tiny, zero and broken ones."""
    rng = random.Random(12)
    middles = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(9)]
    near = lambda spread: [x + rng.gauss(0, spread) for x in rng.choice(middles)]
    protos = [near(0.2) for _ in range(300)]
    protos += protos[:20] + [[0.0] * 6, [1.0, 2.0], None]
    wanted = [near(0.4) for _ in range(80)] + protos[:5] + [[-x for x in middles[0]], [0.0] * 6, [1e-6 * x for x in middles[1]]]
    vocab = spark.createDataFrame([(i, "product", f"label {i}", v) for i, v in enumerate(protos)],
                                  "prototype_id long, label_group string, label string, embedding array<double>")
    asked = spark.createDataFrame([*enumerate(wanted), (900, None), (901, [None, 1.0])], "request_id long, embedding array<double>")
    got = {r["request_id"]: (r["product_best_cosine"], r["product_nearest"]) for r in search.nearest_label(asked, vocab, "product").collect()}

    def cosine(a, b):
        dot = lambda p, q: sum(x * y for x, y in zip(p, q))
        return dot(a, b) / (dot(a, a) ** 0.5 * dot(b, b) ** 0.5 + 1e-8)
    for i, v in enumerate(wanted):
        best, first = max((cosine(v, p), -k) for k, p in enumerate(protos) if p and len(p) == 6)
        assert got[i] == (pytest.approx(best, abs=1e-12), f"label {-first}" if best > 0.45 else None)
    assert got[900] == got[901] == (None, None)
    assert search.nearest_label(asked, vocab.limit(0), "product").where("product_best_cosine is not null").count() == 0


def test_number_rows_matches_a_global_window(spark):
    df = spark.range(5000).select(F.col("id").cast("string").alias("k"), (F.col("id") % 7).alias("score"),
                                  (F.col("id") % 2).alias("g")).repartition(9)
    order = [F.col("score").desc(), F.col("k").asc()]
    got = number_rows(df, order, name="r", size_name="n").collect()
    want = df.withColumn("r", F.row_number().over(Window.orderBy(*order))).collect()
    assert {(x["k"], x["r"]) for x in got} == {(x["k"], x["r"]) for x in want}
    assert {x["n"] for x in got} == {5000}
    grouped = number_rows(df, order, name="r", group="g", size_name="n").collect()
    want_g = df.withColumn("r", F.row_number().over(Window.partitionBy("g").orderBy(*order))).collect()
    assert {(x["k"], x["r"]) for x in grouped} == {(x["k"], x["r"]) for x in want_g}


@pytest.mark.parametrize("values,expected", [([3.0, 1.0, 2.0], 2.0), ([4.0, 1.0, 2.0, 3.0], 2.5),
                                             ([5.0, 5.0, 5.0, 1.0], 5.0), ([None], None)])
def test_exact_median(spark, values, expected):
    df = spark.createDataFrame([(v,) for v in values], "v double")
    assert exact_median_frame(df, "v").first()["median"] == expected


def test_roc_auc_counts_ties_half(spark):
    rows = [(1, 0.9), (0, 0.9), (1, 0.5), (0, 0.1), (0, 0.5), (1, 0.7)]
    df = spark.createDataFrame(rows, "y int, s double")
    pos = [s for y, s in rows if y == 1]
    neg = [s for y, s in rows if y == 0]
    brute = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg) / (len(pos) * len(neg))
    r = evaluation.roc_auc(df, "y", "s").first()
    assert (r["n_pos"], r["n_neg"]) == (3, 3)
    assert r["auc"] == pytest.approx(brute)


def test_code_normalisation(spark):
    df = spark.createDataFrame([("  Salaried ",), ("",), (None,), ("TIER2",)], "v string")
    assert [r[0] for r in df.select(norm_code(F.col("v"))).collect()] == ["salaried", None, None, "tier2"]


def test_calibration_bins_match_brute_force(spark):
    # Made-up scores: bin edges, a score of exactly 1, nulls and an empty middle.
    rows = [(0.0, 0), (0.05, 1), (0.1, 0), (0.19, 1), (0.19, 0), (0.95, 1), (1.0, 1), (1.0, 0),
            (None, 1), (0.5, None), (0.55, 1)]
    df = spark.createDataFrame(rows, "p double, y int")
    got = {r["bin"]: r for r in evaluation.calibration(df, "y", "p").collect()}
    want = {}
    for p, y in rows:
        if p is None or y is None:
            continue
        want.setdefault(min(int(p * 10), 9), []).append((p, y))
    assert set(got) == set(want)
    for b, items in want.items():
        r = got[b]
        assert r["n"] == len(items)
        assert r["mean_score"] == pytest.approx(sum(p for p, _ in items) / len(items))
        assert r["observed_rate"] == pytest.approx(sum(y for _, y in items) / len(items))
        assert (r["bin_low"], r["bin_high"]) == pytest.approx((b / 10, (b + 1) / 10))


def test_features_without_the_only_credit_are_zero(spark):
    """One customer's only credit is left out; another keeps a month in which one of two credits is."""
    rows = [("A", "2025-06-25", 9000.0, "credit", True), ("A", "2025-06-02", -50.0, "debit", False),
            ("B", "2025-06-25", 500.0, "credit", True), ("B", "2025-06-01", 100.0, "credit", False),
            ("B", "2025-05-01", 300.0, "credit", False)]
    ledger = spark.createDataFrame([(c, dt.date.fromisoformat(d), a, k, "salary", s) for c, d, a, k, s in rows],
                                   "customer_id string, date date, amount double, direction string, predicted_category string, chosen boolean")
    customers = spark.createDataFrame([("A",), ("B",)], "customer_id string")
    totals = aff.month_totals(ledger, F.col("chosen"))
    both = aff.features_of_months(aff.merge_months(totals), customers)
    assert both.exceptAll(aff.affordability_features(ledger, customers)).count() == 0
    bare = {r["customer_id"]: r for r in aff.features_of_months(totals.where("not chosen"), customers).collect()}
    assert set(tuple(bare["A"])[1:]) == {0}
    assert bare["B"]["avg_monthly_credit"] == 200.0 and bare["B"]["count_salary"] == 2


@pytest.mark.parametrize("n_rows", [0, 60, 6000])
def test_best_rows_of_ranges_match_brute_force(spark, n_rows):
    """Sizes below one block and of several levels; equal and missing values, open, empty and reversed ranges."""
    rng = random.Random(n_rows)
    rows = [(f"id{i}", rng.choice("aaaab"), rng.choice([None, float(rng.randint(0, 900))]) if i % 9 == 0 else float(rng.randint(0, 900)),
             rng.randint(0, 30), i) for i in range(n_rows)]
    bound = lambda: rng.choice([None, float(rng.randint(-50, 950))])
    ranges = [(i, rng.choice("aabc"), bound(), bound(), rng.choice([1, 3, 80])) for i in range(150)]
    best, counts = best_in_ranges(
        spark.createDataFrame(rows, "id string, group string, value double, score long, rank long"),
        spark.createDataFrame(ranges, "range long, group string, low double, high double, best long"), ["score", "rank"], "id")
    got, found = {}, {r["range"]: r["n"] for r in counts.collect()}
    for r in sorted(best.collect(), key=lambda r: r["position"]):
        got.setdefault(r["range"], []).append(r["id"])
    for number, group, low, high, wanted in ranges:
        inside = [r for r in rows if r[1] == group and (low is None or (r[2] is not None and r[2] >= low))
                  and (high is None or (r[2] is not None and r[2] <= high))]
        inside.sort(key=lambda r: r[3:])
        assert found.get(number, 0) == len(inside)
        assert got.get(number, []) == [r[0] for r in inside[:wanted]]


def test_single_ledger_rows_are_not_sorted_to_drop_copies(spark, capsys):
    """Only rows with a repeated id are grouped; the others flow from the scan into the monthly totals."""
    ledger = cleaning.dedup_ledger(S.Inputs(spark, tables("sf0.01")).transaction_ledger.repartition(8))
    aff.monthly_credits(ledger).explain()
    single = capsys.readouterr().out.split("Union")[1].split("LeftSemi")[0].split("SortAggregate")[0]
    assert "LeftAnti" in single and "Sort" not in single


def test_copies_keep_the_earliest_arrival_and_equal_hashes_stay_apart(spark, monkeypatch):
    at = lambda day: dt.datetime(2025, 1, day)
    rows = [("a", "C1", at(3)), ("a", "C1", at(2)), ("b", "C2", at(5)), ("c", None, at(4)), ("c", None, at(4)), (None, "C3", at(1))]
    df = spark.createDataFrame(rows, "transaction_id string, customer_id string, ingested_at timestamp")
    want = {("a", "C1", at(2)), ("b", "C2", at(5)), ("c", None, at(4)), (None, "C3", at(1))}
    assert sorted(map(str, cleaning.dedup_ledger(df).collect())) == sorted(map(str, spark.createDataFrame(list(want), df.schema).collect()))
    monkeypatch.setattr(cleaning.F, "xxhash64", lambda *_: F.lit(1).cast("long"))
    assert {tuple(r) for r in cleaning.dedup_ledger(df).collect()} == want


@pytest.mark.parametrize("drop_copies, table", [(cleaning.dedup_ledger, "transaction_ledger"),
                                                (cleaning.dedup_events, "behavioral_log")])
def test_tables_of_any_size_stay_in_place_to_drop_copies(spark, capsys, drop_copies, table):
    """Without Spark's size limit for broadcasts, which large tables exceed, single rows still aren't shuffled."""
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        drop_copies(S.Inputs(spark, tables("sf0.001")).table(table).repartition(8)).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan


def test_single_rows_that_share_a_bit_with_copies_stay(spark, monkeypatch):
    monkeypatch.setattr(cleaning, "REPEAT_BITS", 128)
    rows = [(f"t{i}", f"C{i}", dt.datetime(2025, 1, day)) for i in range(300) for day in ((1, 2) if i % 3 == 0 else (1,))]
    df = spark.createDataFrame(rows, "transaction_id string, customer_id string, ingested_at timestamp")
    got = cleaning.dedup_ledger(df).collect()
    assert len(got) == 300 and {tuple(r) for r in got} == {r for r in rows if r[2].day == 1}


def test_new_rows_are_told_from_stored_ones_in_place(spark, capsys, monkeypatch):
    """Only candidates for a repeat are shuffled, whether the first copy is in the batch or in the stored table."""
    rows = [(f"t{i}", f"C{i}", dt.datetime(2025, 1, day)) for i in range(300) for day in ((2, 1) if i % 3 == 0 else (1,))]
    batch = spark.createDataFrame(rows, "transaction_id string, customer_id string, ingested_at timestamp")
    stored = spark.createDataFrame([(f"t{i}",) for i in range(0, 900, 2)], "transaction_id string")
    want = {r for r in rows if r[2].day == 1 and int(r[0][1:]) % 2}
    new = cleaning.dedup_ledger(batch, stored)
    new.explain()
    single = capsys.readouterr().out.split("Union")[1].split("LeftSemi")[0].split("BroadcastExchange")[0]
    assert "LeftAnti" in single and "Exchange" not in single
    assert sorted(map(tuple, new.collect())) == sorted(want)
    monkeypatch.setattr(cleaning, "REPEAT_BITS", 128)
    assert sorted(map(tuple, cleaning.dedup_ledger(batch, stored).collect())) == sorted(want)


def test_looking_for_words_first_changes_no_category(spark, monkeypatch):
    # Made-up narrations; the dotless and dotted i and the long s equal ASCII letters when case is ignored.
    texts = ["ecs return", "Ecs-Emi 12", "loan77", "LOAN", "RENTALS", "rent", "Landlord x", "sal", "SALAD", "ſalary credit",
             "EMİ", "emı", "transfer-in", "clientpay", "business receipt 1", "किराया RENT", "", None, "POS SHOP"]
    df = spark.createDataFrame([(t,) for t in texts], "narration_raw string")
    assert cat.PATTERN_WORDS.keys() == {pattern for _, pattern in cat.RULES}
    got = cat.categorize(df).collect()
    monkeypatch.setattr(cat, "PATTERN_WORDS", {})
    assert got == cat.categorize(df).collect()
    assert {r["narration_raw"]: r["predicted_category"] for r in got}["EMİ"] == "emi"
