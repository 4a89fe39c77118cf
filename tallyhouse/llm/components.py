"""Connected components of the document graph, each identified by its minimum document id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.steps import StepMaterializer
from tallyhouse.operators.graphs import connected_components
from tallyhouse.operators.joins import lookup_join


def find_min_reachable_ids(
    edges: DataFrame, materializer: StepMaterializer
) -> DataFrame:
    """Map each ``doc_id`` in ``edges`` to a ``component_id``, the minimum id in its connected component.

    ``edges`` has ``source`` and ``target`` columns. Self-loops are ignored.
    """
    labels = connected_components(edges)
    component_ids = materializer.keep(
        labels.groupBy("component").agg(F.min("node").alias("component_id"))
    )
    return materializer.keep(
        lookup_join(labels, component_ids, ["component"]).selectExpr(
            "node AS doc_id", "component_id"
        )
    )
