"""Plans that derive lineage edges."""

from pyspark.sql import DataFrame, SparkSession

from lineloom.functions.times import utc_day
from lineloom.jobs.sync import derive_edges
from lineloom.operators import declared, observed, statements, view
from lineloom.schemas import LINK_COLUMNS
from lineloom.scratch import new_scratch_path, materialize_as_parquet
from lineloom.sinks.tables import DailyTable
from lineloom.sources.tables import read_table


def declared_edges(spark: SparkSession, tables: str) -> DataFrame:
    """Build edges from declared dependencies, resolving storage integrations to stages."""
    dependencies = read_table(spark, tables, "object_dependencies")
    return declared.declared_edges(
        dependencies, read_table(spark, tables, "storage_stages")
    )


def access_edges(spark: SparkSession, tables: str) -> DataFrame:
    """Build table edges from the access log, excluding temporary, tracking and quoted objects."""
    return observed.build_observed_edges(read_table(spark, tables, "access_history"))


def lineage_view(
    spark: SparkSession, tables: str, name: str = "lineage_edges"
) -> DataFrame:
    """Return all declared and observed edges and register them as a temporary view."""
    return view.publish_view(derive_edges(spark, tables), name)


def sorted_access_edges(
    spark: SparkSession, tables: str, folder: str | None = None
) -> DataFrame:
    """Rank observed edges by source and write them to Parquet files named in that sort order."""
    ranked_edges = view.rank_by_source(
        access_edges(spark, tables).select(*LINK_COLUMNS)
    )
    return materialize_as_parquet(view.sort_by_source(ranked_edges), folder)


def edge_provenance(spark: SparkSession, tables: str) -> DataFrame:
    """Classify each (source, target) pair as declared, observed or both."""
    return view.classify_link_provenance(
        declared_edges(spark, tables), access_edges(spark, tables)
    )


def access_filter_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Report how much of the access log each scope and deny rule excludes from the lineage."""
    return observed.audit_filters(read_table(spark, tables, "access_history"))


def stage_name_collisions(spark: SparkSession, tables: str) -> DataFrame:
    """Find objects that get a false edge by sharing an unqualified name with an unrelated stage."""
    dependencies = read_table(spark, tables, "object_dependencies")
    return declared.find_stage_name_collisions(
        dependencies, read_table(spark, tables, "storage_stages")
    )


def flatten_statements(
    spark: SparkSession, tables: str, store: str | None = None
) -> DataFrame:
    """Store the statement log as read/write pairs, overwriting the affected daily partitions."""
    flat_log = DailyTable(
        spark,
        store or new_scratch_path(spark, "flat_log"),
        statements.FLAT_RECORD_SCHEMA,
    )
    records = statements.flatten(read_table(spark, tables, "access_statements"))
    flat_log.replace_days(
        records.withColumn(flat_log.DAY_COLUMN, utc_day("query_start_time"))
    )
    return flat_log.read().drop(flat_log.DAY_COLUMN)


def column_lineage(spark: SparkSession, tables: str) -> DataFrame:
    """Extract column-level lineage edges from the nested statement log."""
    return statements.extract_column_lineage(
        read_table(spark, tables, "access_statements")
    )
