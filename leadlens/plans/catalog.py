"""Named results, each computed from a folder of input tables.

Every function takes ``(spark, tables_dir)`` and returns a DataFrame. Jobs
that write tables put them in a fresh folder under the session's shared work
folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.operators import affordability as aff
from leadlens.operators import categorize as cat
from leadlens.operators import cleaning, evaluation, explain, guidance, intent, leads, models, reports, search, trends
from leadlens.plans import artifacts, jobs, modelling
from leadlens.plans import stages as S
from leadlens.session import new_run_folder
from leadlens.sources import schemas
from leadlens.sources.tables import read_table, write_table

NUMERIC_INTENT = models.INTENT_NUMERIC


def _inp(spark, tables_dir) -> S.Inputs:
    return S.Inputs(spark, tables_dir)


# --- inputs and cleaning ------------------------------------------------------

def customer_master_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.customer_master_load_job(spark, tables_dir, new_run_folder(spark, "customer-master-load"))


def ledger_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.ledger(_inp(spark, tables_dir))


def ledger_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = jobs.ledger_validation_job(spark, tables_dir, new_run_folder(spark, "ledger-validation"))
    return out.select("transaction_id", "reason")


def event_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = jobs.event_validation_job(spark, tables_dir, new_run_folder(spark, "event-validation"))
    return out.select("event_id", "reason")


# --- categorisation -------------------------------------------------------------

def categorise_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.categorised(_inp(spark, tables_dir)).select(
        "transaction_id", "customer_id", "predicted_category", "true_category")


def ledger_categorisation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.ledger_categorisation_job(spark, tables_dir, new_run_folder(spark, "ledger-categorisation"))


def categoriser_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.accuracy(S.categorised(_inp(spark, tables_dir)))


def categoriser_confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.confusion_matrix(S.categorised(_inp(spark, tables_dir)))


def categoriser_class_recall(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.class_recall(S.categorised(_inp(spark, tables_dir)))


def unmatched_narration_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.unmatched_patterns(S.categorised(_inp(spark, tables_dir))).select(
        "pattern", "n", F.col("rank").cast("int"))


# --- affordability --------------------------------------------------------------

def monthly_credits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aff.monthly_credits(S.ledger(_inp(spark, tables_dir)))


def income_stability(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aff.income_stability(aff.monthly_credits(S.ledger(_inp(spark, tables_dir))))


def category_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aff.category_totals(S.categorised(_inp(spark, tables_dir)))


def obligation_ratios(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = _inp(spark, tables_dir)
    stability = aff.income_stability(aff.monthly_credits(S.ledger(inp)))
    return aff.obligation_ratios(stability, aff.category_totals(S.categorised(inp)))


def risk_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aff.risk_flags(aff.category_totals(S.categorised(_inp(spark, tables_dir))))


def transaction_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aff.transaction_activity(S.ledger(_inp(spark, tables_dir)))


def affordability_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs._write(S.affordability_features(_inp(spark, tables_dir)), new_run_folder(spark, "affordability-features"))


def feature_csv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = new_run_folder(spark, "feature-csv")
    write_table(S.affordability_features(_inp(spark, tables_dir)), folder, fmt="csv")
    return read_table(spark, folder, schemas.AFFORDABILITY_FEATURES, fmt="csv")


# --- intent ---------------------------------------------------------------------

def event_recency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return intent.event_recency(S.events(_inp(spark, tables_dir)))


def event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return intent.event_counts(intent.event_recency(S.events(_inp(spark, tables_dir))))


def product_preference(spark: SparkSession, tables_dir: str) -> DataFrame:
    return intent.product_preference(S.events(_inp(spark, tables_dir)))


def intent_recency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return intent.intent_recency(intent.event_recency(S.events(_inp(spark, tables_dir))))


def session_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return intent.session_engagement(S.events(_inp(spark, tables_dir)))


def intent_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs._write(S.intent_features(_inp(spark, tables_dir)), new_run_folder(spark, "intent-features"))


def feature_build_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.feature_build_job(spark, tables_dir, new_run_folder(spark, "feature-build"))


def approx_active_customers_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = _inp(spark, tables_dir)
    return reports.active_customers_per_month(inp.behavioral_log, inp.transaction_ledger)


# --- splits and models ------------------------------------------------------------

def income_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.income_frame(_inp(spark, tables_dir))


def holdout_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.holdout(_inp(spark, tables_dir))


def stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.stratified(_inp(spark, tables_dir)).select("customer_id", "applied_flag", "is_test")


def category_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.encoding_table(S.intent_features(_inp(spark, tables_dir)))


def income_model_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    st = modelling.income_stage(_inp(spark, tables_dir), train=True)
    est = models.estimate_income(st.model, st.features)
    labelled = (st.frame.join(st.split, "customer_id").join(est, "customer_id")
                .select("is_test", F.col("declared_monthly_income").alias("label"), "estimated_monthly_income"))
    mean_train = F.lit(labelled.where(~F.col("is_test")).agg(F.avg("label")).first()[0])
    return labelled.agg(
        F.count_if(~F.col("is_test")).alias("n_train"),
        F.count_if(F.col("is_test")).alias("n_test"),
        F.avg(F.when(F.col("is_test"), F.abs(F.col("label") - F.col("estimated_monthly_income")))).alias("mae"),
        F.avg(F.when(F.col("is_test"), F.abs(F.col("label") - mean_train))).alias("baseline_mae"))


def income_estimates(spark: SparkSession, tables_dir: str) -> DataFrame:
    estimates = modelling.income_estimates(modelling.income_stage(_inp(spark, tables_dir)))
    return jobs._write(estimates, new_run_folder(spark, "income-estimates"))


def income_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = _inp(spark, tables_dir)
    stand_in = S.affordability_features(inp).select(
        "customer_id", F.col("avg_monthly_credit").alias("estimated_monthly_income"))
    return jobs._write(reports.income_gap(S.income_frame(inp), stand_in), new_run_folder(spark, "income-reestimation"))


def income_gap_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.income_gap_summary(income_gap(spark, tables_dir))


def income_gap_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model-estimated income gap of non-salaried customers per occupation, city tier and residence."""
    inp = _inp(spark, tables_dir)
    st = modelling.income_stage(inp)
    gaps = reports.income_gap(st.frame, models.estimate_income(st.model, st.features))
    return reports.income_gap_by_segment(gaps, S.customers(inp))


def income_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.income_model_job(spark, tables_dir, new_run_folder(spark, "income-model"))


def income_spike_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs._write(modelling.income_spike_check(_inp(spark, tables_dir)), new_run_folder(spark, "income-spikes"))


def intent_model_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = _inp(spark, tables_dir)
    st = modelling.intent_stage(inp, train=True)
    scores = modelling.intent_scores(st)
    rows = st.split.join(scores, "customer_id")
    test = rows.where(F.col("is_test"))
    auc = evaluation.roc_auc(test, "applied_flag", "intent_probability")
    counts = rows.agg(F.count_if(~F.col("is_test")).alias("n_train"),
                      F.count_if(F.col("is_test")).alias("n_test"),
                      F.avg(F.when(F.col("is_test"), F.col("applied_flag").cast("double"))).alias("test_base_rate"))
    return counts.select("n_train", "n_test", "test_base_rate", auc.select("auc").scalar().alias("holdout_auc"))


def intent_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    scores = modelling.intent_scores(modelling.intent_stage(_inp(spark, tables_dir)))
    return jobs._write(scores, new_run_folder(spark, "intent-scores"))


def intent_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.intent_model_job(spark, tables_dir, new_run_folder(spark, "intent-model"))


def out_of_fold_intent_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.out_of_fold_intent_job(spark, tables_dir, new_run_folder(spark, "out-of-fold"))


def model_persistence_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score with the fitted models, save them, reload them in a new session and score again."""
    from pyspark.ml import PipelineModel
    inp = _inp(spark, tables_dir)
    inc, itt = modelling.income_stage(inp, train=True), modelling.intent_stage(inp, train=True)
    folder = new_run_folder(spark, "model-roundtrip")
    inc.model.write().overwrite().save(f"{folder}/income")
    itt.model.write().overwrite().save(f"{folder}/intent")
    jobs._write(inc.features, f"{folder}/income_features")
    jobs._write(itt.features, f"{folder}/intent_features")
    before = (models.estimate_income(inc.model, inc.features).withColumnRenamed("estimated_monthly_income",
                                                                                "income_before")
              .join(models.score_intent(itt.model, itt.features).select(
                  "customer_id", F.col("intent_probability").alias("intent_before")), "customer_id", "left"))

    # A new session reads the stored features and models and scores again.
    fresh = spark.newSession()
    inc_after = models.estimate_income(PipelineModel.load(f"{folder}/income"),
                                       fresh.read.parquet(f"{folder}/income_features"))
    itt_after = models.score_intent(PipelineModel.load(f"{folder}/intent"),
                                    fresh.read.parquet(f"{folder}/intent_features"))
    (inc_after.withColumnRenamed("estimated_monthly_income", "income_after")
     .join(itt_after.select("customer_id", F.col("intent_probability").alias("intent_after")), "customer_id", "left")
     .write.mode("overwrite").parquet(f"{folder}/after"))
    after = spark.read.parquet(f"{folder}/after")
    return before.join(after, "customer_id", "left").select(
        "customer_id", "income_before", "income_after", "intent_before", "intent_after")


# --- leads (stand-in scores) ---------------------------------------------------------

def assemble_leads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.stand_in_leads(_inp(spark, tables_dir))


def affordability_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return leads.affordability_score(S.stand_in_leads(_inp(spark, tables_dir))).select(
        "customer_id", "affordability_raw", "affordability_score")


def product_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return leads.product_fit(S.stand_in_leads(_inp(spark, tables_dir))).select(
        "customer_id", "preferred_product", "product_fit_multiplier")


def priority_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    scored = leads.priority_score(leads.product_fit(leads.affordability_score(S.stand_in_leads(_inp(spark, tables_dir)))))
    return scored.select("customer_id", "lead_priority_score")


def _ranked(spark, tables_dir) -> DataFrame:
    return S.stand_in_ranked(_inp(spark, tables_dir))


def rank_leads(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = new_run_folder(spark, "rank-leads")
    ranked = jobs._write(_ranked(spark, tables_dir), f"{folder}/ranked_leads")
    jobs.write_json_lines(ranked, f"{folder}/ranked_leads_json")
    return ranked


def lead_json_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.lead_json_roundtrip(_ranked(spark, tables_dir), new_run_folder(spark, "lead-json"))


def _scored_rows(spark, tables_dir) -> DataFrame:
    return S.stand_in_leads(_inp(spark, tables_dir)).where(F.col("applied_flag").isNotNull())


def intent_roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.roc_auc(_scored_rows(spark, tables_dir), "applied_flag", "intent_probability")


def intent_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reliability of the intent model on holdout customers: predicted against observed application rate."""
    st = modelling.intent_stage(_inp(spark, tables_dir))
    rows = st.split.where(F.col("is_test")).join(modelling.intent_scores(st), "customer_id")
    return evaluation.calibration(rows, "applied_flag", "intent_probability")


def intent_threshold_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.threshold_metrics(_scored_rows(spark, tables_dir), "applied_flag", "intent_probability")


def intent_precision_at_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.precision_at_k(_scored_rows(spark, tables_dir), "applied_flag", "intent_probability")


def income_regression_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = _inp(spark, tables_dir)
    test = S.holdout(inp).where(F.col("is_test")).select("customer_id")
    rows = (test.join(S.income_frame(inp), "customer_id")
            .join(S.affordability_features(inp).select("customer_id", "avg_monthly_credit"), "customer_id"))
    return evaluation.regression_metrics(rows, "declared_monthly_income", "avg_monthly_credit")


def lead_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.backtest(_ranked(spark, tables_dir))


def lead_lift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.lift(_ranked(spark, tables_dir))


def holdout_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = _inp(spark, tables_dir)
    test = S.stratified(inp).where(F.col("is_test")).select("customer_id")
    held = S.stand_in_ranked(inp).join(test, "customer_id")
    return evaluation.backtest(evaluation.rerank(held))


def lead_scoring_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.lead_scoring_job(spark, tables_dir, new_run_folder(spark, "lead-scoring"))


def end_to_end_lead_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages from the raw tables; a run that was stopped goes on in its own folder while the tables are unchanged."""
    key = artifacts.source_key(spark, tables_dir, ["transaction_ledger", "behavioral_log", "customer_master", "loan_outcomes"])
    folder = artifacts.newest(spark, "lead-run", key)
    if folder is None or artifacts.stage_done(spark, f"{folder}/explanations_json"):
        folder = new_run_folder(spark, "end-to-end")
        artifacts.enter(spark, "lead-run", key, folder)
    return jobs.end_to_end_lead_run(spark, tables_dir, folder)


def bounce_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly bounces and window dressing of every ranked lead, as an early risk signal."""
    inp = _inp(spark, tables_dir)
    return trends.bounce_trend(S.stand_in_ranked(inp), S.categorised(inp))


def lead_rank_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank movement between the run of the first of June 2025 and the current one."""
    folder = new_run_folder(spark, "rank-drift")
    previous, current = (jobs._write(ranked, f"{folder}/{day}") for day, ranked in S.ranked_as_of(
        _inp(spark, tables_dir), [dt.date(2025, 6, 1), dt.date.max]))
    return trends.rank_drift(previous, current)


def lead_run_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranked leads as of each month start from February to July 2025."""
    return jobs.lead_run_backfill(spark, tables_dir, new_run_folder(spark, "lead-backfill"),
                                  [dt.date(2025, month, 1) for month in range(2, 8)])


def product_rule_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcomes per researched product with and without the product-fit boost."""
    inp = _inp(spark, tables_dir)
    return trends.product_rule_review(leads.product_fit(S.stand_in_leads(inp)), inp.loan_outcomes)


# --- explanations ---------------------------------------------------------------------

def _stand_in_features(inp: S.Inputs) -> tuple[DataFrame, DataFrame]:
    """Affordability and intent features, kept: their means, their rows and the lead table all read them."""
    return S.affordability_features(inp).checkpoint(), S.intent_features(inp).checkpoint()


def _stand_in_contributions(feats: DataFrame, intents: DataFrame) -> tuple[DataFrame, DataFrame]:
    return (explain.standardised_contributions(feats, aff.FEATURE_COLUMNS),
            explain.standardised_contributions(intents, NUMERIC_INTENT))


def global_feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    inc, itt = _stand_in_contributions(*_stand_in_features(_inp(spark, tables_dir)))
    folder = new_run_folder(spark, "importance")
    a = jobs._write(explain.global_importance(inc, aff.FEATURE_COLUMNS, "income"), f"{folder}/income")
    b = jobs._write(explain.global_importance(itt, NUMERIC_INTENT, "intent"), f"{folder}/intent")
    return a.unionByName(b)


def top_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    inc, itt = _stand_in_contributions(*_stand_in_features(_inp(spark, tables_dir)))
    return explain.explode_drivers(explain.driver_lists(inc, aff.FEATURE_COLUMNS), "income").unionByName(
        explain.explode_drivers(explain.driver_lists(itt, NUMERIC_INTENT), "intent"))


def _stand_in_explanations(feats: DataFrame, intents: DataFrame) -> DataFrame:
    inc, itt = _stand_in_contributions(feats, intents)
    return explain.merge_explanations(explain.driver_lists(inc, aff.FEATURE_COLUMNS),
                                      explain.driver_lists(itt, NUMERIC_INTENT))


def merge_explanations(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = new_run_folder(spark, "explanations")
    merged = jobs._write(_stand_in_explanations(*_stand_in_features(_inp(spark, tables_dir))), f"{folder}/explanations")
    jobs.write_json_lines(merged, f"{folder}/explanations_json")
    return merged


def driver_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = _inp(spark, tables_dir)
    feats, intents = _stand_in_features(inp)
    ranked = leads.score_leads(S.stand_in_leads(inp, feats, intents))
    return explain.driver_weights(ranked, _stand_in_explanations(feats, intents))


def shap_contributions(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = _inp(spark, tables_dir)
    inc, itt = modelling.income_stage(inp), modelling.intent_stage(inp)

    def long(contribs, names, model):
        arr = F.array(*[F.lit(n) for n in names])
        return contribs.select("customer_id", F.lit(model).alias("model"), "base_value",
                               F.posexplode("contribution").alias("i", "contribution")).select(
            "customer_id", "model", F.element_at(arr, F.col("i") + 1).alias("feature"), "contribution", "base_value")

    return long(modelling.income_contributions(spark, inc), models.INCOME_FEATURES, "income").unionByName(
        long(modelling.intent_contributions(spark, itt), models.INTENT_FEATURES, "intent"))


def explanation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.explanation_job(spark, tables_dir, new_run_folder(spark, "explanation"))


# --- guidance -------------------------------------------------------------------------

def _guided(spark, tables_dir, step, cols):
    return step(_ranked(spark, tables_dir)).select("customer_id", *cols)


def score_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _guided(spark, tables_dir, guidance.score_bands, ["intent_band", "affordability_band", "priority_band"])


def explanation_note(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _guided(spark, tables_dir, guidance.explanation_note, ["note"])


def positive_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _guided(spark, tables_dir, guidance.positive_drivers, ["drivers"])


def risk_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _guided(spark, tables_dir, guidance.risk_factors, ["risks"])


def lead_brief(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _guided(spark, tables_dir, guidance.lead_brief, ["summary", "opener"])


def next_best_action(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _guided(spark, tables_dir, guidance.next_best_action, ["action"])


def call_decision(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _guided(spark, tables_dir, guidance.call_decision, ["decision"])


def report_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _guided(spark, tables_dir, guidance.report_columns,
                   ["outcome", "occupation_label", "intent_pct", "affordability_pct", "score_text", "income_text"])


def rm_console_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.rm_console_job(spark, _ranked(spark, tables_dir), new_run_folder(spark, "rm-console"))


# --- search ---------------------------------------------------------------------------

def tag_requests_by_phrase(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = _inp(spark, tables_dir)
    return search.tag_by_phrase(inp.lead_requests, inp.label_prototypes).select("request_id", "product_label", "occupation_label")


def nearest_prototype_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = _inp(spark, tables_dir)
    tagged = search.tag_by_phrase(inp.lead_requests, inp.label_prototypes)
    parts = []
    for g in search.GROUPS:
        near = search.nearest_label(tagged, inp.label_prototypes, g)
        parts.append(near.where(F.col(f"{g}_label").isNull() & F.col("embedding").isNotNull()).select(
            "request_id", F.lit(g).alias("label_group"), F.col(f"{g}_nearest").alias("label"),
            F.col(f"{g}_best_cosine").alias("best_cosine")))
    return parts[0].unionByName(parts[1])


def extract_request_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search.extract_constraints(_inp(spark, tables_dir).lead_requests).select(
        "request_id", "limit_n", "min_income", "max_income", "converted", "applied")


def match_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = _inp(spark, tables_dir)
    top, counts = search.match_requests(search.interpret_requests(inp.lead_requests, inp.label_prototypes), _ranked(spark, tables_dir))
    return top.join(counts, "request_id").select("request_id", "position", "customer_id", "rank", "n_matches")


def saved_search_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = _inp(spark, tables_dir)
    return jobs.saved_search_job(spark, inp.lead_requests, inp.label_prototypes, _ranked(spark, tables_dir),
                                 new_run_folder(spark, "saved-search"))


def filter_leads(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = search.filter_leads(_ranked(spark, tables_dir), product="home", occupation="self_employed",
                              id_contains=" cust00100001 ")
    return out.select("customer_id", "rank", "n_shown", "n_total")


def search_leads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search.search_leads(_ranked(spark, tables_dir), limit=10, product="personal",
                               min_income=50_000, max_income=200_000, applied=0)


# --- reports --------------------------------------------------------------------------

def portfolio_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.portfolio_kpis(_ranked(spark, tables_dir))


def segment_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.segment_mix(_ranked(spark, tables_dir))


def outcome_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.outcome_mix(_ranked(spark, tables_dir))


def top_leads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_leads(_ranked(spark, tables_dir))


def portfolio_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.portfolio_report_job(spark, _ranked(spark, tables_dir), new_run_folder(spark, "portfolio"))


def approx_income_medians(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_income_medians(S.stand_in_leads(_inp(spark, tables_dir)))


# --- incremental ledger ---------------------------------------------------------------

def daily_ledger_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    from leadlens.plans import upsert
    folder = new_run_folder(spark, "ledger-upsert")
    return upsert.daily_ledger_upsert(spark, _inp(spark, tables_dir).transaction_ledger, folder)
