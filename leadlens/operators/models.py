"""Income and intent models: boosted trees as Spark ML pipelines.

Both models are ``PipelineModel``s, so encoders, imputers and trees are saved
and loaded together and scoring stays in the JVM.

Learner notes. MLlib boosts on first-order gradients without leaf
regularisation. Its squared-error gradient is twice the residual, and its
log-loss works on half log-odds with a gradient four times the residual, so a
reference learning rate ``lr`` maps to ``stepSize = lr / 2`` in both cases.
Trees cannot extrapolate: income estimates for non-salaried customers stay
within the range of the salaried incomes the model was trained on.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import Imputer, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.operators.affordability import FEATURE_COLUMNS as INCOME_FEATURES

INTENT_NUMERIC = (
    "login_count", "calculator_use_count_30d", "calculator_use_count_total",
    "product_page_view_count_30d", "product_page_view_count_total",
    "customer_care_chat_count", "sms_click_count", "product_view_concentration",
    "days_since_last_intent_event", "avg_session_duration",
    "age", "existing_loan_count", "relationship_tenure_years", "bureau_score_proxy",
)
INTENT_CATEGORICAL = ("preferred_product", "occupation_type", "city_tier", "residence_type")
INTENT_FEATURES = INTENT_NUMERIC + tuple(f"{c}_enc" for c in INTENT_CATEGORICAL)
MISSING_TEXT = "nan"  # how a missing categorical value is spelled before encoding
UNSEEN_CODE = -1
_IMPUTED = ("age", "bureau_score_proxy")  # nullable profile columns, filled with the training median


@dataclass(frozen=True)
class BoostingParams:
    """Gradient-boosting settings in the reference learner's terms."""
    n_trees: int = 300
    max_depth: int = 4
    learning_rate: float = 0.05
    row_sample: float = 0.8
    feature_sample: float = 0.8
    seed: int = 42
    max_bins: int = 128

    def key(self) -> str:
        return (f"t{self.n_trees}-d{self.max_depth}-lr{self.learning_rate}-r{self.row_sample}"
                f"-f{self.feature_sample}-s{self.seed}-b{self.max_bins}")


INCOME_PARAMS = BoostingParams(max_depth=4, row_sample=0.8)
# The reference classifier ignores row sampling (no bagging frequency is set).
INTENT_PARAMS = BoostingParams(max_depth=5, row_sample=1.0)


def _gbt_kwargs(p: BoostingParams) -> dict:
    return dict(maxIter=p.n_trees, maxDepth=p.max_depth, stepSize=p.learning_rate / 2,
                subsamplingRate=p.row_sample, featureSubsetStrategy=str(p.feature_sample),
                seed=p.seed, maxBins=p.max_bins, checkpointInterval=10)


# --- income -----------------------------------------------------------------

def income_training_frame(features: DataFrame, frame: DataFrame) -> DataFrame:
    """Features of the salaried training customers with ``label`` = declared monthly income."""
    return (features.join(frame.select("customer_id", "declared_monthly_income"), "customer_id")
            .select("customer_id", *INCOME_FEATURES, F.col("declared_monthly_income").alias("label")))


def fit_income_model(train: DataFrame, params: BoostingParams = INCOME_PARAMS) -> PipelineModel:
    """Boosted regression trees from the 12 affordability features to monthly income."""
    assembler = VectorAssembler(inputCols=list(INCOME_FEATURES), outputCol="features")
    gbt = GBTRegressor(featuresCol="features", labelCol="label",
                       predictionCol="estimated_monthly_income", **_gbt_kwargs(params))
    return Pipeline(stages=[assembler, gbt]).fit(train)


def estimate_income(model: PipelineModel, features: DataFrame) -> DataFrame:
    """customer_id and ``estimated_monthly_income`` for every row of ``features``."""
    return model.transform(features.select("customer_id", *INCOME_FEATURES)).select(
        "customer_id", "estimated_monthly_income")


# --- intent -----------------------------------------------------------------

def _prep_stage() -> SQLTransformer:
    cats = ", ".join(f"COALESCE(CAST({c} AS STRING), '{MISSING_TEXT}') AS _s_{c}" for c in INTENT_CATEGORICAL)
    nums = ", ".join(f"CAST({c} AS DOUBLE) AS _d_{c}" for c in INTENT_NUMERIC)
    return SQLTransformer(statement=f"SELECT *, {cats}, {nums} FROM __THIS__")


def _unseen_stage(indexer) -> SQLTransformer:
    # StringIndexer puts unseen values in an extra bucket numbered len(labels);
    # that bucket becomes -1. The CASE also drops the nominal metadata, so the
    # trees treat the codes as plain numbers, as the reference does.
    parts = [f"CASE WHEN _i_{c} >= {len(labels)} THEN {UNSEEN_CODE}.0 ELSE _i_{c} END AS {c}_enc"
             for c, labels in zip(INTENT_CATEGORICAL, indexer.labelsArray)]
    return SQLTransformer(statement=f"SELECT *, {', '.join(parts)} FROM __THIS__")


def _assembled_inputs() -> list[str]:
    return [f"_f_{c}" if c in _IMPUTED else f"_d_{c}" for c in INTENT_NUMERIC] + \
        [f"{c}_enc" for c in INTENT_CATEGORICAL]


def fit_encoders(all_features: DataFrame) -> PipelineModel:
    """Category codes fitted over every customer: sorted values, missing as 'nan', unseen -1."""
    prep = _prep_stage()
    indexer = StringIndexer(inputCols=[f"_s_{c}" for c in INTENT_CATEGORICAL],
                            outputCols=[f"_i_{c}" for c in INTENT_CATEGORICAL],
                            stringOrderType="alphabetAsc", handleInvalid="keep")
    fitted = Pipeline(stages=[prep, indexer]).fit(all_features)
    index_model = fitted.stages[1]
    return PipelineModel(stages=[prep, index_model, _unseen_stage(index_model)])


def fit_intent_model(train: DataFrame, encoders: PipelineModel,
                     params: BoostingParams = INTENT_PARAMS) -> PipelineModel:
    """Boosted classifier of ``applied_flag`` on 14 numeric and 4 encoded features.

    ``train`` holds intent features and ``applied_flag`` of the training
    customers. Outcomes never enter the feature vector.
    """
    encoded = encoders.transform(train.withColumn("label", F.col("applied_flag").cast("double")))
    imputer = Imputer(inputCols=[f"_d_{c}" for c in _IMPUTED], outputCols=[f"_f_{c}" for c in _IMPUTED],
                      strategy="median")
    assembler = VectorAssembler(inputCols=_assembled_inputs(), outputCol="features")
    gbt = GBTClassifier(featuresCol="features", labelCol="label", **_gbt_kwargs(params))
    head = Pipeline(stages=[imputer, assembler, gbt]).fit(encoded)
    return PipelineModel(stages=list(encoders.stages) + list(head.stages))


def score_intent(model: PipelineModel, features: DataFrame) -> DataFrame:
    """customer_id, ``intent_probability`` (positive class) and preferred_product."""
    scored = model.transform(features)
    return scored.select("customer_id",
                         vector_to_array("probability")[1].alias("intent_probability"),
                         "preferred_product")


def feature_vectors(model: PipelineModel, features: DataFrame) -> DataFrame:
    """customer_id and the exact input vector the trees see, as ``array<double>``."""
    head = PipelineModel(stages=model.stages[:-1])
    return head.transform(features).select("customer_id", vector_to_array("features").alias("x"))


def trees_of(model: PipelineModel):
    """The boosted-tree stage of a fitted pipeline."""
    return model.stages[-1]


def encoding_table(all_features: DataFrame) -> DataFrame:
    """(feature, value, code) for the four categorical features, as the encoders code them.

    Values are the distinct texts with null spelled 'nan', sorted in
    code-point order and numbered from 0. Only distinct values are numbered.
    """
    from pyspark.sql.window import Window
    stacked = all_features.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.coalesce(F.col(c).cast("string"), F.lit(MISSING_TEXT)).alias("value"))
        for c in INTENT_CATEGORICAL])).alias("r")).select("r.*").distinct()
    w = Window.partitionBy("feature").orderBy("value")
    return stacked.withColumn("code", (F.row_number().over(w) - 1).cast("int"))
