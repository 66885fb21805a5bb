"""Batch jobs: chain operators from the raw tables and write every stage table.

Each job takes the folder of input tables and an output folder, writes its
tables as Parquet (plus JSON Lines where a console reads them) and returns its
main table read back from storage, so later work starts from the written data
rather than re-running the lineage.
"""

from __future__ import annotations

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.operators import affordability as aff
from leadlens.operators import categorize as cat
from leadlens.operators import cleaning, evaluation, explain, guidance, leads, models, reports, search
from leadlens.plans import artifacts, modelling
from leadlens.plans import stages as S
from leadlens.plans.together import run_together
from leadlens.sources import schemas
from leadlens.sources.tables import read_json_lines, write_json_lines

LEDGER_COLUMNS = ("transaction_id", "customer_id", "date", "amount", "direction", "channel",
                  "narration_raw", "predicted_category")


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def _stage(spark: SparkSession, path: str, build) -> DataFrame:
    """Write ``build()`` to ``path`` once; later runs read the finished table."""
    if not artifacts.stage_done(spark, path):
        build().write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def customer_master_load_job(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Read the customer master with its declared schema and write the clean customer table."""
    return _write(S.customers(S.Inputs(spark, tables_dir)), f"{out_dir}/clean_customers")


def ledger_categorisation_job(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """De-duplicate and categorise the ledger; write it and the categoriser's evaluation."""
    categorised = S.categorised(S.Inputs(spark, tables_dir))
    table = _write(categorised.select(*LEDGER_COLUMNS, "true_category"), f"{out_dir}/_categorised_eval")
    _write(cat.accuracy(table), f"{out_dir}/categoriser_accuracy")
    _write(cat.confusion_matrix(table), f"{out_dir}/categoriser_confusion_matrix")
    _write(cat.class_recall(table), f"{out_dir}/categoriser_class_recall")
    return _write(table.select(*LEDGER_COLUMNS), f"{out_dir}/categorised_ledger")


def ledger_validation_job(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Split the ledger into a validated table and a quarantine with reasons."""
    inp = S.Inputs(spark, tables_dir)
    checked = _write(cleaning.ledger_checks(S.ledger(inp), inp.customer_master), f"{out_dir}/_ledger_checked")
    _write(checked.where(F.col("reason").isNull()).drop("reason"), f"{out_dir}/validated_ledger")
    return _write(checked.where(F.col("reason").isNotNull()), f"{out_dir}/ledger_quarantine")


def event_validation_job(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Split the event log into validated events and a quarantine with reasons."""
    inp = S.Inputs(spark, tables_dir)
    checked = _write(cleaning.event_checks(S.events(inp), inp.customer_master), f"{out_dir}/_events_checked")
    _write(checked.where(F.col("reason").isNull()).drop("reason"), f"{out_dir}/validated_events")
    return _write(checked.where(F.col("reason").isNotNull()), f"{out_dir}/event_quarantine")


def feature_build_job(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Write the affordability and intent feature tables; return them side by side."""
    inp = S.Inputs(spark, tables_dir)
    afford = _write(S.affordability_features(inp), f"{out_dir}/affordability_features")
    intent_f = _write(S.intent_features(inp), f"{out_dir}/intent_features")
    return afford.join(intent_f, "customer_id")


def _income_outputs(spark, st: modelling.IncomeStage, out_dir: str) -> DataFrame:
    estimates = _write(modelling.income_estimates(st), f"{out_dir}/income_estimates")
    gaps = _write(reports.income_gap(st.frame, estimates), f"{out_dir}/income_reestimation")
    test = (estimates.join(st.split.where(F.col("is_test")).select("customer_id"), "customer_id"))
    _write(evaluation.regression_metrics(test, "declared_monthly_income", "estimated_monthly_income"),
           f"{out_dir}/income_holdout_metrics")
    _write(reports.income_gap_summary(gaps), f"{out_dir}/income_gap_summary")
    contribs = modelling.income_contributions(spark, st, explain.importance_sample(test.select("customer_id")))
    _write(explain.global_importance(contribs, models.INCOME_FEATURES, "income"),
           f"{out_dir}/income_feature_importance")
    st.model.write().overwrite().save(f"{out_dir}/models/income")
    return gaps


def income_model_job(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Train and evaluate the income model, estimate every income, write the re-estimation."""
    st = modelling.income_stage(S.Inputs(spark, tables_dir), train=True)
    return _income_outputs(spark, st, out_dir)


def _intent_outputs(spark, st: modelling.IntentStage, inp: S.Inputs, out_dir: str) -> DataFrame:
    scores = _write(modelling.intent_scores(st), f"{out_dir}/intent_scores")
    test = (scores.join(st.split.where(F.col("is_test")).select("customer_id", "applied_flag"), "customer_id"))
    auc = evaluation.roc_auc(test, "applied_flag", "intent_probability")
    thr = evaluation.threshold_metrics(test, "applied_flag", "intent_probability")
    _write(auc, f"{out_dir}/intent_holdout_auc")
    _write(thr, f"{out_dir}/intent_holdout_precision_recall")
    _write(evaluation.precision_at_k(test, "applied_flag", "intent_probability"),
           f"{out_dir}/intent_holdout_precision_at_k")
    contribs = modelling.intent_contributions(spark, st, explain.importance_sample(test.select("customer_id")))
    _write(explain.global_importance(contribs, models.INTENT_FEATURES, "intent"),
           f"{out_dir}/intent_feature_importance")
    st.model.write().overwrite().save(f"{out_dir}/models/intent")
    return scores


def intent_model_job(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Train and evaluate the propensity model and write every customer's probability."""
    inp = S.Inputs(spark, tables_dir)
    return _intent_outputs(spark, modelling.intent_stage(inp, train=True), inp, out_dir)


def out_of_fold_intent_job(spark: SparkSession, tables_dir: str, out_dir: str,
                           params: models.BoostingParams = models.INTENT_PARAMS) -> DataFrame:
    """Score every customer with an outcome by a model that never saw them, and write the evaluation over all of them.

    Scores of the customers a model was trained on flatter it; these don't, and they
    cover the whole portfolio instead of one holdout.
    """
    scores = _write(modelling.out_of_fold_intent(S.Inputs(spark, tables_dir), params), f"{out_dir}/out_of_fold_scores")
    _write(evaluation.roc_auc(scores, "applied_flag", "intent_probability"), f"{out_dir}/out_of_fold_auc")
    _write(evaluation.precision_at_k(scores, "applied_flag", "intent_probability"), f"{out_dir}/out_of_fold_precision_at_k")
    return scores


def _ranked_from_models(inp: S.Inputs, income: modelling.IncomeStage, intent_st: modelling.IntentStage) -> DataFrame:
    estimates = modelling.income_estimates(income)
    scores = modelling.intent_scores(intent_st)
    assembled = leads.assemble_leads(estimates, scores, income.features, S.customers(inp), inp.loan_outcomes)
    return leads.score_leads(assembled)


def _lead_outputs(ranked: DataFrame, out_dir: str) -> DataFrame:
    stored = _write(ranked, f"{out_dir}/ranked_leads")
    write_json_lines(stored, f"{out_dir}/ranked_leads_json")
    _write(evaluation.backtest(stored), f"{out_dir}/lead_backtest")
    _write(evaluation.lift(stored), f"{out_dir}/lead_lift")
    return stored


def lead_scoring_job(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Rank every customer from the two models' outputs; backtest and export the lead list."""
    inp = S.Inputs(spark, tables_dir)
    ranked = _ranked_from_models(inp, modelling.income_stage(inp), modelling.intent_stage(inp))
    return _lead_outputs(ranked, out_dir)


def _explanations(spark, income: modelling.IncomeStage, intent_st: modelling.IntentStage,
                  out_dir: str) -> DataFrame:
    inc = _write(modelling.income_contributions(spark, income), f"{out_dir}/income_contributions")
    itt = _write(modelling.intent_contributions(spark, intent_st), f"{out_dir}/intent_contributions")
    _write(explain.global_importance(inc, models.INCOME_FEATURES, "income"), f"{out_dir}/income_feature_importance")
    _write(explain.global_importance(itt, models.INTENT_FEATURES, "intent"), f"{out_dir}/intent_feature_importance")
    merged = explain.merge_explanations(explain.driver_lists(inc, models.INCOME_FEATURES),
                                        explain.driver_lists(itt, models.INTENT_FEATURES))
    stored = _write(merged, f"{out_dir}/explanations")
    write_json_lines(stored, f"{out_dir}/explanations_json")
    return stored


def explanation_job(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Explain both models for every customer as four signed drivers each; export as JSON Lines."""
    inp = S.Inputs(spark, tables_dir)
    return _explanations(spark, modelling.income_stage(inp), modelling.intent_stage(inp), out_dir)


def rm_console_job(spark: SparkSession, ranked: DataFrame, out_dir: str) -> DataFrame:
    """One console-ready record per ranked lead; written as Parquet and JSON Lines."""
    stored = _write(guidance.console_records(ranked), f"{out_dir}/console_leads")
    write_json_lines(stored, f"{out_dir}/console_leads_json")
    return stored


ANSWER_COLUMNS = ("request_id", "rm_code", "product", "occupation", "limit_n", "min_income",
                  "max_income", "converted", "applied", "n_matches", "top_customer_ids", "description")


def answer_requests(requests: DataFrame, prototypes: DataFrame, ranked: DataFrame) -> DataFrame:
    """One answer record per saved search with non-blank text."""
    interpreted = search.interpret_requests(requests, prototypes)
    top, counts = search.match_requests(interpreted, ranked)
    # A request's shown leads are at most its own limit, so this group is bounded.
    shown = top.groupBy("request_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("position", "customer_id"))),
                    lambda e: e["customer_id"]).alias("top_customer_ids"))
    desc = search.describe_request(F.col("product"), F.col("occupation"), F.col("min_income"),
                                   F.col("max_income"), F.col("converted"), F.col("applied"))
    return (interpreted.join(counts, "request_id", "left").join(shown, "request_id", "left")
            .select("request_id", "rm_code", "product", "occupation", "limit_n", "min_income", "max_income",
                    "converted", "applied", F.coalesce("n_matches", F.lit(0)).cast("long").alias("n_matches"),
                    F.coalesce("top_customer_ids", F.array().cast("array<string>")).alias("top_customer_ids"),
                    desc.alias("description")))


def saved_search_job(spark: SparkSession, requests: DataFrame, prototypes: DataFrame,
                     ranked: DataFrame, out_dir: str) -> DataFrame:
    """Interpret every saved lead search, run it against the ranked leads, write the answers."""
    return _write(answer_requests(requests, prototypes, ranked), f"{out_dir}/saved_search_answers")


def portfolio_report_job(spark: SparkSession, ranked: DataFrame, out_dir: str) -> DataFrame:
    """Portfolio figures plus segment mix, outcome mix and top-ten side tables."""
    _write(reports.segment_mix(ranked), f"{out_dir}/segment_mix")
    _write(reports.outcome_mix(ranked), f"{out_dir}/outcome_mix")
    _write(reports.top_leads(ranked), f"{out_dir}/top_leads")
    return _write(reports.portfolio_kpis(ranked), f"{out_dir}/portfolio_kpis")


STAGES = ("categorised_ledger", "affordability_features", "intent_features", "income_estimates",
          "intent_scores", "ranked_leads", "explanations")


def end_to_end_lead_run(spark: SparkSession, tables_dir: str, out_dir: str,
                        stop_after: str | None = None,
                        income_params: models.BoostingParams = models.INCOME_PARAMS,
                        intent_params: models.BoostingParams = models.INTENT_PARAMS) -> DataFrame | None:
    """Run every stage from the raw tables to ranked leads with explanations.

    Each stage table is written once under ``out_dir``; a re-run skips the
    stages whose table is complete, so a stopped run resumes from the last
    finished stage. ``stop_after`` ends the run after the named stage.
    """
    inp = S.Inputs(spark, tables_dir)

    def step(name, build):
        table = _stage(spark, f"{out_dir}/{name}", build)
        return table, name == stop_after

    categorised, stop = step("categorised_ledger", lambda: S.categorised(inp).drop("true_category", "ingested_at"))
    if stop:
        return None
    afford, stop = step("affordability_features", lambda: aff.affordability_features(categorised, S.customers(inp)))
    if stop:
        return None
    intent_f, stop = step("intent_features", lambda: S.intent_features(inp))
    if stop:
        return None
    # Both models are fitted side by side. The run keeps in mind which ones made its scores, as
    # another job may train newer ones before this run explains them.
    def income_build():
        stage = modelling.income_stage(inp, afford, income_params, train=True)
        keep_path("income", stage.path)
        return modelling.income_estimates(stage)

    def intent_build():
        stage = modelling.intent_stage(inp, intent_f, intent_params, train=True)
        keep_path("intent", stage.path)
        return modelling.intent_scores(stage)

    def keep_path(kind, path):
        spark.createDataFrame([(path,)], "path string").write.mode("overwrite").parquet(f"{out_dir}/{kind}_model_path")

    def kept_path(kind):
        return spark.read.parquet(f"{out_dir}/{kind}_model_path").first()["path"]

    scored = {"income_estimates": income_build, "intent_scores": intent_build}
    if stop_after == "income_estimates":
        del scored["intent_scores"]
    scored = run_together(spark, {name: partial(_stage, spark, f"{out_dir}/{name}", build) for name, build in scored.items()})
    if stop_after in scored:
        return None
    estimates, scores = scored["income_estimates"], scored["intent_scores"]

    def ranked_build():
        assembled = leads.assemble_leads(estimates, scores, afford, S.customers(inp), inp.loan_outcomes)
        return leads.score_leads(assembled)

    ranked, stop = step("ranked_leads", ranked_build)
    if not artifacts.stage_done(spark, f"{out_dir}/ranked_leads_json"):
        write_json_lines(ranked, f"{out_dir}/ranked_leads_json")
    if stop:
        return None

    def explain_build():
        inc = modelling.income_contributions(spark, modelling.income_stage(inp, afford, stored=kept_path("income")))
        itt = modelling.intent_contributions(spark, modelling.intent_stage(inp, intent_f, stored=kept_path("intent")))
        return explain.merge_explanations(explain.driver_lists(inc, models.INCOME_FEATURES),
                                          explain.driver_lists(itt, models.INTENT_FEATURES))

    explanations, _ = step("explanations", explain_build)
    if not artifacts.stage_done(spark, f"{out_dir}/explanations_json"):
        write_json_lines(explanations, f"{out_dir}/explanations_json")
    return ranked


def lead_json_roundtrip(ranked: DataFrame, folder: str) -> DataFrame:
    """Write ranked leads as JSON Lines and read them back with the declared schema."""
    write_json_lines(ranked.select(*leads.RANKED_COLUMNS), folder)
    return read_json_lines(ranked.sparkSession, folder, schemas.RANKED_LEADS)


def lead_run_backfill(spark: SparkSession, tables_dir: str, out_dir: str, run_dates: list[dt.date]) -> DataFrame:
    """Rank all leads as of each run date, from only the data that had arrived by then.

    Runs are stored under their run date; repeating one replaces that run alone.
    """
    path = f"{out_dir}/lead_runs"
    for day, ranked in S.ranked_as_of(S.Inputs(spark, tables_dir), run_dates):
        ranked.drop("applied_flag", "converted_flag").write.mode("overwrite").parquet(f"{path}/run_date={day}")
    runs = spark.read.parquet(path)
    return runs.select(F.col("run_date").cast("date"), *[c for c in runs.columns if c != "run_date"])


def csv_lead_run(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Write the ranked lead table from input tables that come as headed CSV (``<tables_dir>/<name>.csv``)."""
    return _write(S.stand_in_ranked(S.Inputs(spark, tables_dir, fmt="csv")), f"{out_dir}/ranked_leads")
