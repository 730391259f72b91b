"""Connected components of linked stations, by randomised contraction.

Follows Bögeholz, Brand and Todor, "In-database connected component analysis" (2020).
In each iteration, every station merges into the neighbour with the smallest hash. This removes a
constant fraction of the graph in expectation, so even a long chain takes only O(log n) iterations,
and no task ever holds a whole component.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docktide.session import materialize
from docktide.sources.schemas import STATION_KEY


def connected_components(links: DataFrame) -> DataFrame:
    """Label each linked station with ``component``, the id of a representative station.

    ``links`` has ``network_id``, ``station_id`` and ``other_id``, in either or both directions.
    Stations with only self-loops are omitted.
    """
    pairs = links.filter("station_id != other_id").select(*STATION_KEY, "other_id")
    edges = pairs.union(pairs.select("network_id", "other_id", "station_id"))
    mappings = []
    while not mappings or not edges.isEmpty():
        mapping = materialize(_find_merge_targets(edges, seed=len(mappings)))
        mappings.append(mapping)
        edges = materialize(_contract_edges(edges, mapping))

    labels = mappings.pop()
    for mapping in reversed(mappings):
        later_labels = labels.toDF("network_id", "component", "later")
        labels = mapping.join(later_labels, ["network_id", "component"], "left").select(
            *STATION_KEY, F.coalesce("later", "component").alias("component")
        )
    return labels


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each station to itself or a neighbour, whichever has the smallest hash for ``seed``."""
    own_hash, other_hash = (
        F.xxhash64(F.lit(seed), column) for column in ("station_id", "other_id")
    )
    target = F.when(own_hash <= F.min(other_hash), F.col("station_id")).otherwise(
        F.min_by("other_id", other_hash)
    )
    return edges.groupBy(STATION_KEY).agg(target.alias("component"))


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    return (
        edges.join(mapping, STATION_KEY)
        .join(
            mapping.toDF("network_id", "other_id", "other_component"),
            ["network_id", "other_id"],
        )
        .filter("component != other_component")
        .selectExpr(
            "network_id", "component AS station_id", "other_component AS other_id"
        )
        .distinct()
    )
