"""Graph builders. Each graph is a list of distinct ``src`` to ``dst`` links without self-loops."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    monotonically_increasing_id,
    struct,
)

from lineloom.functions.identity import dotted_endpoint_names
from lineloom.graph.merging import relabel
from lineloom.operators.catalog_health import explode_process_endpoints
from lineloom.scaling.joins import Sized, estimate_row_bytes
from lineloom.schemas import ENTITY_KEY, FLOW_COLUMNS
from lineloom.scratch import materialize, materialize_measured


def build_links(df: DataFrame, src: Column | str, dst: Column | str) -> DataFrame:
    """Return distinct links without self-loops or null endpoints, materialised for reuse."""
    pairs = df.select(src, dst).toDF("src", "dst")
    return materialize(pairs.filter(col("src") != col("dst")).distinct())


def view_links(edges: DataFrame) -> DataFrame:
    """Build links between dotted object names from the lineage view."""
    return build_links(edges, *dotted_endpoint_names())


def flow_links(history: DataFrame) -> DataFrame:
    """Build links between object names from all flows in the access log."""
    return build_links(history, *FLOW_COLUMNS)


def dependency_links(dependencies: DataFrame) -> DataFrame:
    """Build links between object IDs from declared dependencies."""
    return build_links(dependencies, "referenced_object_id", "referencing_object_id")


def catalog_bipartite_links(catalog: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the catalog's links from input key to process GUID and from GUID to output key.

    Keeping the process as a node avoids a cross join of its inputs and outputs.
    """
    endpoints = materialize(
        explode_process_endpoints(catalog)
        .select("process_guid", "side", "end.type_name", "end.qualified_name")
        .dropna()
        .distinct()
        .select("process_guid", "side", struct(*ENTITY_KEY).alias("key"))
    )
    input_links = endpoints.filter(col("side") == "input").select("key", "process_guid")
    output_links = endpoints.filter(col("side") == "output").select(
        "process_guid", "key"
    )
    return input_links.toDF("src", "dst"), output_links.toDF("src", "dst")


def reverse(links: DataFrame) -> DataFrame:
    """Reverse the direction of every link."""
    return links.withColumns({"src": col("dst"), "dst": col("src")})


def symmetrize(links: DataFrame) -> DataFrame:
    """Return every link in both directions."""
    return links.unionByName(reverse(links))


def distinct_nodes(links: DataFrame) -> DataFrame:
    """Return the distinct link endpoints in a ``node`` column."""
    return links.select(explode(array("src", "dst")).alias("node")).distinct()


@dataclass(frozen=True)
class NumberedGraph:
    """A graph with numeric IDs in place of node names, for shuffle-heavy algorithms."""

    names: Sized
    node_count: int
    links: DataFrame

    @classmethod
    def of(cls, links: DataFrame) -> "NumberedGraph":
        """Assign node IDs. They are non-deterministic, so they are materialised before use."""
        node_ids = distinct_nodes(links).toDF("object_name")
        node_ids = node_ids.withColumn("node", monotonically_increasing_id())
        materialized, metrics = materialize_measured(
            node_ids, size=F.sum(estimate_row_bytes(node_ids)), nodes=count("*")
        )
        names = Sized(materialized, metrics["size"] or 0)
        return cls(names, metrics["nodes"], materialize(relabel(links, names)))

    def named(self, values: DataFrame) -> DataFrame:
        """Return every ``object_name`` with the values of its ``node``, or nulls if it has none."""
        return self.names.rows.join(values, "node", "left").drop("node")

    def named_links(self, links: DataFrame) -> DataFrame:
        """Replace the node IDs in ``src`` and ``dst`` with names."""
        return relabel(
            links, self.names.bounding(self.names.rows.select("node", "object_name"))
        )
