"""Predict an account's section in the chart of accounts from its posting activity."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.marts.dimensions import get_latest_accounts, get_latest_chart
from tallyhouse.models.training import (
    repartition_deterministically,
    is_held_out,
    save_and_reload,
)
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.scratch import Scratch
from tallyhouse.sources.warehouse import Warehouse

MODEL_NAME = "account_section"
_TRAINING_FILTER = "NOT held_out AND known_section IS NOT NULL"


def build_posting_features(postings: DataFrame) -> DataFrame:
    """Build frequency, amount and weekend features for each account's debits and credits, filling nulls with -1.

    The larger of a posting's two amounts is a proxy for its ruble value, and their ratio is a proxy for the currency.
    """
    log_amounts = postings.selectExpr(
        "*",
        "ln(1 + abs(DOUBLE(debet_amount))) AS debit_size",
        "ln(1 + abs(DOUBLE(credit_amount))) AS credit_size",
    )
    legs = log_amounts.selectExpr(
        "stack(2, debet_account_rk, true, debit_size, credit_size, credit_account_rk, false, credit_size, debit_size) "
        "AS (account_rk, is_debit, size, other_size)",
        "INT(weekday(oper_date) >= 5) AS at_weekend",
    )

    def build_side_features(side: str, is_side: Column) -> list[Column]:
        def mask_to_side(value: Column) -> Column:
            return F.when(is_side, value)

        max_log_amount = F.greatest("size", "other_size")
        return [
            F.log1p(F.count_if(is_side)).alias(f"{side}_legs"),
            F.avg(mask_to_side(F.col("size"))).alias(f"{side}_size"),
            F.avg(mask_to_side(max_log_amount)).alias(f"{side}_larger_size"),
            F.stddev_pop(mask_to_side(max_log_amount)).alias(f"{side}_spread"),
            F.avg(mask_to_side(F.col("at_weekend"))).alias(f"{side}_weekend_share"),
        ]

    features = legs.groupBy("account_rk").agg(
        F.avg(F.col("is_debit").cast("int")).alias("debit_share"),
        F.avg(F.col("size") - F.col("other_size")).alias("size_ratio"),
        *build_side_features("debit", F.col("is_debit")),
        *build_side_features("credit", ~F.col("is_debit")),
    )
    # Round to suppress nondeterminism from floating-point summation order.
    return features.withColumns(
        {
            name: F.coalesce(F.round(name, 6), F.lit(-1.0))
            for name in features.columns[1:]
        }
    )


def predict_sections(
    warehouse: Warehouse, postings: DataFrame, accounts: DataFrame, chart: DataFrame
) -> DataFrame:
    """Train a random forest on the labelled training accounts and predict a section for every account with postings.

    Holdout accuracy is written to ``logs.account_section_quality``, along with a majority-class baseline.
    """
    with warehouse.audit.run(MODEL_NAME, "Train and score"), Scratch(
        warehouse.spark
    ) as scratch:
        features = build_posting_features(postings)
        sections = get_latest_chart(chart, "section_number").toDF(
            "ledger_account", "known_section"
        )
        labels = lookup_join(
            get_latest_accounts(accounts, "ledger_account"),
            sections,
            ["ledger_account"],
        )
        labelled = features.join(labels, "account_rk", "left")
        examples = scratch.keep(
            labelled.withColumn("held_out", is_held_out("account_rk"))
        )
        class_counts = dict(
            examples.where(_TRAINING_FILTER).groupBy("known_section").count().collect()
        )

        if class_counts:
            scored = _fit_and_score(
                warehouse, examples, features.columns[1:], sum(class_counts.values())
            )
        else:
            scored = examples.withColumns(
                {"predicted_section": F.lit(None).cast("int"), "confidence": F.lit(0.0)}
            )
        predictions = scored.select(
            "account_rk", "held_out", "known_section", "predicted_section", "confidence"
        )
        predictions = warehouse.publish("dm", "suggested_sections", predictions)
        majority_class = max(sorted(class_counts), key=class_counts.get, default=None)
        warehouse.publish(
            "logs", f"{MODEL_NAME}_quality", _quality(predictions, majority_class)
        )
    return predictions


def _fit_and_score(
    warehouse: Warehouse,
    examples: DataFrame,
    feature_columns: list[str],
    training_size: int,
) -> DataFrame:
    stages = [
        StringIndexer(inputCol="known_section", outputCol="label"),
        VectorAssembler(inputCols=feature_columns, outputCol="features"),
        RandomForestClassifier(
            numTrees=16,
            maxDepth=8,
            minInstancesPerNode=5,
            featureSubsetStrategy="0.5",
            seed=1,
        ),
    ]
    training = repartition_deterministically(
        examples.where(_TRAINING_FILTER), "account_rk", training_size
    )
    indexer, assembler, forest = save_and_reload(
        warehouse, MODEL_NAME, Pipeline(stages=stages).fit(training)
    ).stages
    prediction_columns = {
        "predicted_section": F.get(
            F.lit(indexer.labels), F.col("prediction").cast("int")
        ).cast("int"),
        "confidence": F.array_max(vector_to_array("probability")),
    }
    return forest.transform(assembler.transform(examples)).withColumns(
        prediction_columns
    )


def _quality(predictions: DataFrame, majority_class: int | None) -> DataFrame:
    def accuracy(prediction: Column) -> Column:
        return F.avg((prediction == F.col("known_section")).cast("int"))

    return predictions.where("held_out AND known_section IS NOT NULL").agg(
        F.count("*").alias("held_out_accounts"),
        accuracy(F.col("predicted_section")).alias("model_accuracy"),
        accuracy(F.lit(majority_class)).alias("baseline_accuracy"),
    )
