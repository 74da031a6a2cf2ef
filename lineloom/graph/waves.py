"""Topologically sort objects into rebuild waves."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, isnull, lit, some, when

from lineloom.graph.links import dependency_links
from lineloom.graph.passes import UnionAccumulator, materialize_with_subset
from lineloom.scaling.joins import lookup_join


def assign_rebuild_waves(dependencies: DataFrame) -> DataFrame:
    """Assign each object to the earliest ``wave`` in which all its sources exist.

    Each iteration resolves the links whose source has no pending dependencies. Links that are
    never resolved are in or downstream of a cycle, and their targets are marked ``blocked``.
    """
    ids = array("referenced_object_id", "referencing_object_id")
    objects = dependencies.select(
        explode(ids).alias("dst"), lit(0).alias("wave")
    ).dropna()
    candidate_waves = UnionAccumulator(objects)
    pending_links = dependency_links(dependencies)
    for wave in count(1):
        pending_nodes = pending_links.select(
            col("dst").alias("src"), lit(True).alias("held")
        ).distinct()
        flagged_links, resolved_links = materialize_with_subset(
            lookup_join(pending_links, pending_nodes, ["src"], "left"), isnull("held")
        )
        if resolved_links.is_empty:
            break
        candidate_waves.add(resolved_links.rows.select("dst", lit(wave).alias("wave")))
        pending_links = flagged_links.rows.filter("held").drop("held")
    is_blocked = some(isnull("wave"))
    return (
        candidate_waves.rows.unionByName(
            pending_links.select("dst"), allowMissingColumns=True
        )
        .groupBy(col("dst").alias("object_id"))
        .agg(
            when(~is_blocked, F.max("wave")).alias("wave"), is_blocked.alias("blocked")
        )
    )
