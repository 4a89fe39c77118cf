"""Predict which deals are likely to take a payment holiday."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.models.training import (
    repartition_deterministically,
    is_held_out,
    save_and_reload,
)
from tallyhouse.operators.joins import lookup_join, materialize_unless_small
from tallyhouse.operators.versions import keep_first
from tallyhouse.sources.scratch import materialize, observe_metrics
from tallyhouse.sources.warehouse import Warehouse

MODEL_NAME = "holiday_uptake"
_NUMERIC_FEATURES = {
    "log_sum": "ln(1 + abs(CAST(deal_sum AS DOUBLE)))",
    "start_year": "unix_date(deal_start_date) / 365.25D",
}
_CATEGORICAL_FEATURES = {
    "product": "product_rk",
    "department": "department_rk",
    "deal_type": "upper(trim(deal_type_cd))",
}
# Feature hashing keeps the model size fixed regardless of product and department cardinality.
_NUM_HASHED_FEATURES = 4096
# Regularisation strength as a number of deals: coefficients of much rarer categories are shrunk towards zero.
_PRIOR_DEALS = 10.0


def score_holiday_uptake(
    warehouse: Warehouse, deals: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Fit a logistic regression on the first version of each training deal and predict every deal's ``probability``.

    Writes the held-out ROC AUC to ``logs.holiday_uptake_quality``, along with that of a baseline that predicts each
    product's uptake rate.
    """
    with warehouse.audit.run(MODEL_NAME, "Train and score"):
        is_train = ~F.col("held_out")
        means = {
            name: F.avg(F.when(is_train, F.col(name)))
            for name in (*_NUMERIC_FEATURES, "label")
        }
        examples, observation = observe_metrics(
            _build_examples(deals, holidays), deals=F.count_if(is_train), **means
        )
        examples = materialize(examples)
        train_stats = observation.get

        if train_stats["label"] in (None, 0.0, 1.0):
            scored = examples.withColumn(
                "probability",
                F.lit(0.5 if train_stats["label"] is None else train_stats["label"]),
            )
        else:
            scored = materialize(_fit_and_score(warehouse, examples, train_stats))
        warehouse.publish(
            "logs",
            f"{MODEL_NAME}_quality",
            _quality(scored, train_stats["label"] or 0.0),
        )
    return scored.select("deal_rk", "held_out", "took_holiday", "probability")


def _build_examples(deals: DataFrame, holidays: DataFrame) -> DataFrame:
    order = [
        "effective_from_date",
        "deal_sum",
        "product_rk",
        "department_rk",
        "deal_type_cd",
        "deal_start_date",
    ]
    first_versions = keep_first(
        deals.dropna(subset="deal_rk"),
        ["deal_rk"],
        [F.asc_nulls_last(name) for name in order],
    )
    holiday_deals = (
        holidays.select("deal_rk").distinct().withColumn("deferred", F.lit(1.0))
    )
    return first_versions.join(holiday_deals, "deal_rk", "left").select(
        "deal_rk",
        "product_rk",
        is_held_out("deal_rk").alias("held_out"),
        F.isnotnull("deferred").alias("took_holiday"),
        F.coalesce("deferred", F.lit(0.0)).alias("label"),
        *(F.expr(expr).alias(name) for name, expr in _NUMERIC_FEATURES.items()),
        *(
            F.expr(expr).cast("string").alias(name)
            for name, expr in _CATEGORICAL_FEATURES.items()
        ),
    )


def _fit_and_score(
    warehouse: Warehouse, examples: DataFrame, train_stats: dict
) -> DataFrame:
    # FeatureHasher treats null as 0, so centring imputes missing values with the training mean.
    centred = ", ".join(
        f"{name} - {train_stats[name] or 0.0:.6f}D AS centred_{name}"
        for name in _NUMERIC_FEATURES
    )
    feature_cols = [
        *(f"centred_{name}" for name in _NUMERIC_FEATURES),
        *_CATEGORICAL_FEATURES,
    ]
    stages = [
        SQLTransformer(statement=f"SELECT *, {centred} FROM __THIS__"),
        FeatureHasher(
            inputCols=feature_cols,
            outputCol="features",
            numFeatures=_NUM_HASHED_FEATURES,
        ),
        LogisticRegression(
            regParam=_PRIOR_DEALS / train_stats["deals"],
            standardization=False,
            maxIter=40,
            tol=1e-4,
        ),
    ]
    train_df = repartition_deterministically(
        examples.where("NOT held_out"), "deal_rk", train_stats["deals"]
    )
    model = save_and_reload(
        warehouse, MODEL_NAME, Pipeline(stages=stages).fit(train_df)
    )
    return model.transform(examples).select(
        *examples.columns, vector_to_array("probability")[1].alias("probability")
    )


def _quality(scored: DataFrame, overall_rate: float) -> DataFrame:
    product_rates = (
        scored.where("NOT held_out")
        .groupBy("product_rk")
        .agg(F.avg("label").alias("baseline"))
    )
    held_out = lookup_join(
        scored.where("held_out"),
        materialize_unless_small(product_rates),
        ["product_rk"],
        "left",
    )
    held_out = held_out.fillna({"baseline": overall_rate})
    num_deals, num_classes = held_out.agg(
        F.count("*"), F.count_distinct("label")
    ).first()

    def compute_auc(column: str) -> float | None:
        return (
            BinaryClassificationEvaluator(rawPredictionCol=column).evaluate(held_out)
            if num_classes == 2
            else None
        )

    metrics = {
        "deals": num_deals,
        "model": compute_auc("probability"),
        "baseline": compute_auc("baseline"),
    }
    return scored.sparkSession.sql(
        "SELECT BIGINT(:deals) AS held_out_deals, DOUBLE(:model) AS model_auc, DOUBLE(:baseline) AS baseline_auc",
        metrics,
    )
