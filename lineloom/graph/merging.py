"""Graph contraction helpers. A merge is a table mapping each ``node`` to its ``group``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count

from lineloom.scaling.joins import Sized, lookup_join
from lineloom.scratch import materialize


def relabel(links: DataFrame, labels: Sized) -> DataFrame:
    """Relabel both endpoints of each link using a two-column (old, new) lookup table."""
    columns = links.columns
    for endpoint in ("src", "dst"):
        labelled = lookup_join(
            links, labels.for_join().toDF(endpoint, "label"), [endpoint]
        )
        links = labelled.drop(endpoint).withColumnRenamed("label", endpoint)
    return links.select(*columns)


def compose_merges(merges: list[Sized]) -> DataFrame:
    """Map each original node to its final group. Composing in reverse keeps the joins small."""
    composed = merges[-1]
    for merge in reversed(merges[:-1]):
        joined = lookup_join(
            merge.rows, composed.for_join().toDF("group", "later"), ["group"], "left"
        )
        composed = merge.bounding(
            joined.select("node", coalesce("later", "group").alias("group"))
        )
    return composed.rows


def label_groups(members: DataFrame, prefix: str) -> DataFrame:
    """Replace each object's arbitrary ``group`` ID with the group's smallest name and its size."""
    members = materialize(members)
    groups = members.groupBy("group").agg(
        F.min("object_name").alias(f"{prefix}_name"), count("*").alias(f"{prefix}_size")
    )
    return lookup_join(members, groups, ["group"]).drop("group")
