"""The lineage view: the union of declared and observed edges."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, every, lit, some, when

from lineloom.functions.text import matches
from lineloom.operators.declared import build_raw_declared_edges
from lineloom.operators.observed import build_raw_observed_edges
from lineloom.rules import DEFAULT_RULES, LineageRules
from lineloom.scaling.joins import lookup_join
from lineloom.scaling.ordered import running_total
from lineloom.schemas import HOST_COLUMN, LINK_COLUMNS, SOURCE_NAME_COLUMNS
from lineloom.scratch import materialize


def build_lineage_edges(
    dependencies: DataFrame,
    stages: DataFrame,
    history: DataFrame,
    rules: LineageRules = DEFAULT_RULES,
) -> DataFrame:
    """Union and deduplicate the declared and observed edges.

    A link that is both declared and observed keeps two rows, since their URLs differ.
    """
    declared_edges = build_raw_declared_edges(dependencies, stages, rules)
    return declared_edges.unionByName(
        build_raw_observed_edges(history, rules)
    ).distinct()


def publish_view(edges: DataFrame, name: str) -> DataFrame:
    """Create or replace the temporary view ``name`` from the edges and return it as a DataFrame."""
    edges.createOrReplaceTempView(name)
    return edges.sparkSession.table(name)


def filter_by_object_name(edges: DataFrame, pattern: str | None) -> DataFrame:
    """Keep edges whose unqualified source or target name matches ``pattern``, or all if None."""
    if pattern is None:
        return edges
    return edges.filter(
        matches(col("referenced_object_name"), pattern)
        | matches(col("referencing_object_name"), pattern)
    )


def attach_host(edges: DataFrame, host: str) -> DataFrame:
    """Add a column with the host of the source warehouse."""
    return edges.withColumn(HOST_COLUMN, lit(host))


def classify_link_provenance(
    declared_edges: DataFrame, observed_edges: DataFrame
) -> DataFrame:
    """Classify each (source, target) pair as declared, observed or both."""
    tagged_edges = declared_edges.withColumn("is_declared", lit(True)).unionByName(
        observed_edges.withColumn("is_declared", lit(False))
    )
    provenance = (
        when(every("is_declared"), "declared")
        .when(some("is_declared"), "both")
        .otherwise("observed")
    )
    return tagged_edges.groupBy(*LINK_COLUMNS).agg(
        provenance.alias("provenance"), count("*").alias("edge_rows")
    )


def sort_by_source(edges: DataFrame) -> DataFrame:
    """Sort edges by source, then by target so that a skewed source key can span partitions."""
    return edges.orderBy(*LINK_COLUMNS)


def rank_by_source(edges: DataFrame) -> DataFrame:
    """Add ``source_rank``: 1 plus the number of edges whose source sorts strictly earlier."""
    edges = materialize(edges)
    source_counts = edges.groupBy(*SOURCE_NAME_COLUMNS).count()
    ranks = running_total(
        source_counts, [], SOURCE_NAME_COLUMNS, col("count"), "through"
    ).select(
        *SOURCE_NAME_COLUMNS, (col("through") - col("count") + 1).alias("source_rank")
    )
    return lookup_join(edges, ranks, SOURCE_NAME_COLUMNS)
