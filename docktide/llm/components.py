"""Connected components by hooking and pointer jumping, using joins and partial aggregates."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def find_component_roots(
    edges: DataFrame, checkpoint: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` has the same two columns, with ``root < node``. Each iteration hooks both endpoints of
    an edge to the smallest node that either points to, until every component is a star. Path
    lengths halve on each iteration, and no task collects an entire component. ``checkpoint``
    materialises each iteration to truncate its lineage.
    """
    while True:
        parents = edges.groupBy("node").agg(F.min("root").alias("parent"))
        # Spark splits a skewed root key across tasks only if the other join side is reshuffled too.
        grandparents = parents.toDF("root", "above").hint("rebalance")
        new_root = F.least("parent", "above")
        updated_edges = checkpoint(
            edges.join(parents, "node")
            .join(grandparents, "root", "left")
            .select(
                F.explode(F.array("node", "root")).alias("node"),
                new_root.alias("root"),
                (new_root != F.col("root")).alias("moved"),
            )
            .filter("node != root")
            .groupBy("node", "root")
            .agg(F.max("moved").alias("moved"))
        )
        edges = updated_edges.drop("moved")
        if updated_edges.filter("moved").isEmpty():
            return edges
