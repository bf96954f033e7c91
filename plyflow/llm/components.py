"""Distributed connected components over an edge list, without collecting any component on a single worker."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    greatest,
    least,
    when,
)

from plyflow.llm.frames import materialize, materialize_with_metrics


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for a two-column edge list, labelling each component by its smallest node.

    The smallest node of each component is omitted from the result.

    Edges are directed from the larger node to the smaller. Each iteration attaches a node and its smaller neighbours
    to the smallest of them, or to that node's parent if it has one (pointer jumping), until every component is a
    star. The edge count never grows, and a chain of length n converges in about log(n) iterations.
    """
    node = col("node")
    component = col("component")
    parent = col("parent")
    edges = edges.select(
        greatest(*edges.columns).alias("node"), least(*edges.columns).alias("component")
    )
    edges = edges.filter(node != component)
    while True:
        parents = materialize(
            edges.groupBy("node").agg(F.min("component").alias("parent"))
        )
        updated_edges = (
            edges.join(parents, "node")
            .join(parents.toDF("parent", "grandparent"), "parent", "left")
            .groupBy(
                when(component == parent, node).otherwise(component).alias("node"),
                coalesce("grandparent", "parent").alias("component"),
            )
            .agg(
                bool_or((component != parent) | col("grandparent").isNotNull()).alias(
                    "moved"
                )
            )
        )
        updated_edges, metrics = materialize_with_metrics(
            updated_edges, moved=count_if("moved")
        )
        edges = updated_edges.drop("moved")
        if not metrics["moved"]:
            return edges
