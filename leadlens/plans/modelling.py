"""Training sets, fitted models and model outputs for the income and intent stages."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.operators import affordability as aff
from leadlens.operators import explain, models, splits
from leadlens.plans import artifacts
from leadlens.plans import stages as S
from leadlens.plans.together import run_together


@dataclass
class IncomeStage:
    features: DataFrame      # affordability features of every clean customer
    frame: DataFrame         # income frame
    split: DataFrame         # salaried holdout split
    model: PipelineModel
    path: str


@dataclass
class IntentStage:
    features: DataFrame      # intent features of every clean customer
    split: DataFrame         # stratified split of customers with an outcome
    model: PipelineModel
    path: str


def income_stage(inp: S.Inputs, features: DataFrame | None = None,
                 params: models.BoostingParams = models.INCOME_PARAMS, train: bool = False,
                 stored: str | None = None) -> IncomeStage:
    """The income model of the salaried training rows: fitted anew if ``train`` is set or none is stored."""
    feats = (features if features is not None else S.affordability_features(inp)).checkpoint()
    frame = S.income_frame(inp).checkpoint()
    split = S.holdout(inp).checkpoint()

    def fit():
        rows = models.income_training_frame(feats, frame).join(
            split.where(~F.col("is_test")).select("customer_id"), "customer_id")
        return models.fit_income_model(rows.checkpoint(), params)

    sources = artifacts.source_key(inp.spark, inp.tables_dir, ["transaction_ledger", "customer_master"])
    model, path = artifacts.fitted(inp.spark, "income", f"{params.key()}|{sources}", fit, train, stored)
    return IncomeStage(feats, frame, split, model, path)


def intent_stage(inp: S.Inputs, features: DataFrame | None = None,
                 params: models.BoostingParams = models.INTENT_PARAMS, train: bool = False,
                 stored: str | None = None) -> IntentStage:
    """Encoders over all customers and the intent model: fitted anew if ``train`` is set or none is stored."""
    feats = (features if features is not None else S.intent_features(inp)).checkpoint()
    split = S.stratified(inp).checkpoint()

    def fit():
        rows = feats.join(split.where(~F.col("is_test")).select("customer_id", "applied_flag"), "customer_id")
        return models.fit_intent_model(rows.checkpoint(), models.fit_encoders(feats), params)

    sources = artifacts.source_key(inp.spark, inp.tables_dir, ["behavioral_log", "customer_master", "loan_outcomes"])
    model, path = artifacts.fitted(inp.spark, "intent", f"{params.key()}|{sources}", fit, train, stored)
    return IntentStage(feats, split, model, path)


def out_of_fold_intent(inp: S.Inputs, params: models.BoostingParams = models.INTENT_PARAMS,
                       folds: int = splits.FOLDS) -> DataFrame:
    """(customer_id, fold, applied_flag, intent_probability): customers with an outcome, scored by a model that never saw them.

    One model per fold is trained on all other folds, with the features and settings of
    the intent model; all are fitted at the same time.
    """
    feats = S.intent_features(inp).checkpoint()
    dealt = splits.fold_split(S.known_outcomes(inp), "applied_flag", folds=folds)
    rows = feats.join(dealt, "customer_id").checkpoint()
    encoders = models.fit_encoders(feats)

    def unseen(fold: int) -> DataFrame:
        model = models.fit_intent_model(rows.where(F.col("fold") != fold), encoders, params)
        held = rows.where(F.col("fold") == fold)
        return held.select("customer_id", "fold", "applied_flag").join(models.score_intent(model, held), "customer_id")

    present = [r["fold"] for r in rows.select("fold").distinct().orderBy("fold").collect()]
    scored = run_together(inp.spark, {fold: partial(unseen, fold) for fold in present})
    columns = ["customer_id", "fold", "applied_flag", "intent_probability"]
    none = rows.where(F.lit(False)).select(*columns[:3], F.lit(0.0).alias(columns[3]))
    return reduce(DataFrame.unionByName, [scored[fold].select(*columns) for fold in present], none)


def income_spike_check(inp: S.Inputs, params: models.BoostingParams = models.INCOME_PARAMS) -> DataFrame:
    """Income estimates of the customers with window dressing, with and without those credits.

    Shows how far one large credit just before the cut-off moves the income model. What
    counts as such a credit is the ledger's ``true_category``, as this judges the model.
    One pass over the ledger keeps the totals of these credits apart; both feature rows
    of a customer come from them and go through the same model.
    """
    spike = F.col("true_category").eqNullSafe("window_dressing") & F.col("amount").isNotNull()
    totals = aff.month_totals(S.categorised(inp), spike.alias("is_spike")).checkpoint()
    customers = S.customers(inp)
    spikes = totals.where("is_spike").groupBy("customer_id").agg(F.sum("amount_sum").alias("spike_amount"))
    affected = customers.select("customer_id").join(spikes, "customer_id").checkpoint()

    stage = income_stage(inp, aff.features_of_months(aff.merge_months(totals), customers), params)
    bare = aff.features_of_months(totals.where("not is_spike"), affected).checkpoint()

    def estimated(features: DataFrame, suffix: str) -> DataFrame:
        rows = features.join(affected.select("customer_id"), "customer_id")
        return (rows.join(models.estimate_income(stage.model, rows), "customer_id")
                .select("customer_id", F.col("avg_monthly_credit").alias(f"avg_monthly_credit{suffix}"),
                        F.col("estimated_monthly_income").alias(f"estimated_monthly_income{suffix}")))

    change = F.try_divide("estimated_monthly_income", "estimated_monthly_income_without") - 1
    return (affected.join(estimated(stage.features, ""), "customer_id").join(estimated(bare, "_without"), "customer_id")
            .select("customer_id", "spike_amount", "avg_monthly_credit", "avg_monthly_credit_without",
                    "estimated_monthly_income", "estimated_monthly_income_without",
                    (change * 100).alias("estimate_change_pct")))


def income_estimates(st: IncomeStage) -> DataFrame:
    """Every clean customer: occupation, declared and model-estimated monthly income."""
    est = models.estimate_income(st.model, st.features)
    return st.frame.select("customer_id", "occupation_type", "declared_monthly_income").join(
        est, "customer_id", "left")


def intent_scores(st: IntentStage) -> DataFrame:
    return models.score_intent(st.model, st.features)


def _of(features: DataFrame, customers: DataFrame | None) -> DataFrame:
    return features if customers is None else features.join(customers.select("customer_id"), "customer_id")


def income_contributions(spark, st: IncomeStage, customers: DataFrame | None = None) -> DataFrame:
    """Contributions to the income estimate of every customer, or of ``customers`` only."""
    trees, base = explain.tree_tables(spark, models.trees_of(st.model), st.path, is_classifier=False)
    vectors = models.feature_vectors(st.model, _of(st.features, customers))
    return explain.contributions(spark, vectors, trees, base)


def intent_contributions(spark, st: IntentStage, customers: DataFrame | None = None) -> DataFrame:
    """Contributions to the intent score of every customer, or of ``customers`` only."""
    trees, base = explain.tree_tables(spark, models.trees_of(st.model), st.path, is_classifier=True)
    vectors = models.feature_vectors(st.model, _of(st.features, customers))
    return explain.contributions(spark, vectors, trees, base)
