"""Find the weakly connected components of the lineage graph by randomized contraction.

Each iteration merges every node into a pseudo-randomly chosen member of its neighbourhood. The
graph shrinks by a constant factor per iteration regardless of topology, so even long chains
converge quickly (Bögeholz et al., "In-database connected component analysis", ICDE 2020).
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from lineloom.graph.links import symmetrize
from lineloom.graph.merging import compose_merges, label_groups, relabel
from lineloom.graph.passes import materialize_compacted
from lineloom.scaling.joins import Sized


def components(links: DataFrame) -> DataFrame:
    """Label each object with its component's smallest name and size."""
    groups = compose_merges(compute_component_merges(links))
    return label_groups(groups.toDF("object_name", "group"), "component")


def compute_component_merges(links: DataFrame) -> list[Sized]:
    """Compute the sequence of merges that contracts every component to a single node."""
    remaining_links = links
    merges = []
    for seed in count():
        merges.append(materialize_compacted(_choose_groups(remaining_links, seed)))
        contracted = materialize_compacted(_contract(remaining_links, merges[-1]))
        if contracted.is_empty:
            return merges
        remaining_links = contracted.rows


def _choose_groups(links: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest hash among itself and its neighbours."""
    candidates = symmetrize(links).select(
        col("src").alias("node"), explode(array("src", "dst")).alias("choice")
    )
    representative = min_by("choice", xxhash64("choice", lit(seed)))
    return candidates.groupBy("node").agg(representative.alias("group"))


def _contract(links: DataFrame, groups: Sized) -> DataFrame:
    """Contract each group to one node, dropping self-loops and duplicate edges."""
    cross_group_links = relabel(links, groups).filter(col("src") != col("dst"))
    canonical_links = cross_group_links.select(
        least("src", "dst"), greatest("src", "dst")
    )
    return canonical_links.toDF("src", "dst").distinct()
