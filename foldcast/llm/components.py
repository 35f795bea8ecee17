"""Connected components by iterative graph contraction, using only joins and aggregations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldcast.sources.scratch import checkpoint_df


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` with the minimum node id in its `component`.

    `edges` has endpoints `a` and `b`; self-loops are ignored. Each iteration relabels every node
    with the minimum id in its neighbourhood and merges nodes with the same label, until no edges
    remain. The graph shrinks in every iteration, and with randomly ordered node ids the number of
    iterations is logarithmic in a component's diameter.
    """
    label_history = []
    while (edges := checkpoint_df(_normalise_edges(edges))).count():
        endpoints = edges.selectExpr("explode(array(a, b)) AS node", "a AS lower")
        labels = checkpoint_df(
            endpoints.groupBy("node").agg(F.min("lower").alias("component"))
        )
        label_history.append(labels)
        edges = map_to_components(map_to_components(edges, "a", labels), "b", labels)
    components = (
        label_history.pop() if label_history else edges.toDF("node", "component")
    )
    for labels in reversed(label_history):
        components = map_to_components(labels, "component", components)
    return components


def map_to_components(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace each node id in `column` with its component id, leaving unmatched ids unchanged."""
    labels = components.select(
        F.col("node").alias(column), F.col("component").alias("_name")
    )
    joined = df.join(labels, column, "left")
    return joined.withColumn(column, F.coalesce("_name", column)).select(*df.columns)


def _normalise_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.where("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
