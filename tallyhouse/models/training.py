"""Shared helpers for the train/holdout split, reproducible training and model persistence."""

import uuid

from pyspark.ml import Model
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.sources.warehouse import Warehouse

_HOLDOUT_MODULUS = 5
_ROWS_PER_TASK = 1_000_000
_MIN_TASKS = 8


def is_held_out(key: str) -> Column:
    """Flag every fifth key to be scored but excluded from training. Splitting by key is stable across runs."""
    return F.col(key) % _HOLDOUT_MODULUS == 0


def repartition_deterministically(df: DataFrame, key: str, num_rows: int) -> DataFrame:
    """Repartition and sort by a unique key. Estimators sample by row position, so this makes training reproducible."""
    return df.repartition(
        max(_MIN_TASKS, num_rows // _ROWS_PER_TASK), key
    ).sortWithinPartitions(key)


def save_and_reload(warehouse: Warehouse, name: str, model: Model) -> Model:
    """Save a new model version and return the reloaded copy, so scores match those downstream consumers will get."""
    path = f"{warehouse.root}/models/{name}/{uuid.uuid4().hex}"
    model.save(path)
    warehouse.progress.record(f"models/{name}", path)
    return load_model(warehouse, name, type(model))


def load_model(warehouse: Warehouse, name: str, model_type: type[Model]) -> Model:
    """Load the latest saved version of a model."""
    return model_type.load(warehouse.progress.get(f"models/{name}"))
