"""Segment accounts by posting behaviour."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.marts.legs import CREDIT, DEBIT, explode_posting_legs
from tallyhouse.models.training import repartition_deterministically
from tallyhouse.sources.scratch import Scratch
from tallyhouse.sources.warehouse import Warehouse

FEATURES = ("log_debits", "log_credits", "log_partners", "log_amount")


def build_behaviour_features(postings: DataFrame) -> DataFrame:
    """Compute log1p of each account's debit, credit and distinct counterparty counts and mean absolute amount."""
    counterparty = F.when(
        F.col("other_account_rk") != F.col("account_rk"), F.col("other_account_rk")
    )
    mean_amount = F.try_divide(F.sum(F.abs("amount")).cast("double"), F.count("amount"))
    aggregates = [
        F.count_if(F.col("side") == DEBIT),
        F.count_if(F.col("side") == CREDIT),
        F.count_distinct(counterparty),
        F.coalesce(mean_amount, F.lit(0.0)),
    ]
    features = (
        F.log1p(aggregate).alias(name) for name, aggregate in zip(FEATURES, aggregates)
    )
    return explode_posting_legs(postings).groupBy("account_rk").agg(*features)


def segment_accounts(
    warehouse: Warehouse, postings: DataFrame, num_segments: int
) -> DataFrame:
    """Cluster the standardised features with k-means. Sizes and mean features go to ``dm.segment_profiles``."""
    with warehouse.audit.run(
        "account_segments", f"Form {num_segments} segments"
    ), Scratch(warehouse.spark) as scratch:
        features = scratch.keep(build_behaviour_features(postings))
        stddevs = (
            F.when(F.min(name) < F.max(name), F.stddev_pop(name)) for name in FEATURES
        )
        num_accounts, *stddevs = features.agg(F.count("*"), *stddevs).first()
        scaled = [
            F.col(name) / float(f"{stddev:.6g}")
            for name, stddev in zip(FEATURES, stddevs)
            if stddev
        ]

        if scaled:
            vectors = features.withColumn("features", array_to_vector(F.array(*scaled)))
            train_df = repartition_deterministically(
                vectors, "account_rk", num_accounts
            )
            model = KMeans(
                k=num_segments, seed=1, maxIter=100, tol=0.01, predictionCol="segment"
            ).fit(train_df)
            assignments = model.transform(vectors).drop("features")
        else:
            assignments = features.withColumn("segment", F.lit(0))

        assignments = warehouse.publish("dm", "account_segments", assignments)
        means = (F.avg(name).alias(name) for name in FEATURES)
        profiles = assignments.groupBy("segment").agg(
            F.count("*").alias("accounts"), *means
        )
        warehouse.publish("dm", "segment_profiles", profiles)
    return assignments
