"""Upsert column-level lineage into the catalog replica."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    inline,
    isnotnull,
    lit,
    sort_array,
    struct,
    when,
)

from lineloom.errors import require_settings
from lineloom.functions import identity
from lineloom.operators.observed import extract_lineage_records
from lineloom.operators.processes import build_processes, catalog_key
from lineloom.operators.reconcile import (
    filter_both_endpoints_known,
    filter_new_processes,
    get_object_keys,
)
from lineloom.operators.statements import (
    extract_column_lineage,
    explode_read_write_pairs,
)
from lineloom.operators.view import attach_host
from lineloom.rules import DEFAULT_RULES, LineageRules
from lineloom.scaling.joins import lookup_join
from lineloom.schemas import ENTITY_KEY, FLOW_COLUMNS
from lineloom.scratch import materialize
from lineloom.sinks.batches import Sender, deliver_processes
from lineloom.sinks.catalog import CatalogReplica


def publish_mappings(
    catalog: CatalogReplica,
    statements: DataFrame,
    host: str,
    rules: LineageRules = DEFAULT_RULES,
    destination: str | Sender | None = None,
) -> DataFrame:
    """Upsert source-to-target column mappings for processes whose endpoints are in the catalog.

    Existing processes have only their mapping updated. New ones are delivered to ``destination``
    as in a sync, then inserted. Returns every upserted column pair with its ``merge_result``.
    """
    require_settings(host=host)
    entities, version = catalog.current()
    object_keys = get_object_keys(entities)
    uploaded, other_entities = _split_off_uploaded(entities, host)
    edges = materialize(
        filter_both_endpoints_known(_mapped_edges(statements, host, rules), object_keys)
    )
    mappings = (
        edges.select(*catalog_key("process").values(), explode("entries"))
        .toDF(*ENTITY_KEY, "entry")
        .groupBy(*ENTITY_KEY)
        .agg(sort_array(collect_set("entry")).alias("mapping"))
    )
    inserts = materialize(filter_new_processes(build_processes(edges), uploaded))
    if destination is not None:
        deliver_processes(inserts, destination)
    processes = uploaded.withColumn("merge_result", lit("updated")).unionByName(
        inserts.withColumn("merge_result", lit("inserted")), allowMissingColumns=True
    )
    merged = lookup_join(processes, mappings, ENTITY_KEY, "left").withColumns(
        {
            "column_mapping": coalesce("mapping", "column_mapping"),
            "merge_result": when(isnotnull("mapping"), col("merge_result")),
        }
    )
    all_entities = merged.drop("mapping").unionByName(
        other_entities, allowMissingColumns=True
    )
    stored = catalog.entities.replace(all_entities, version).rows
    column_pairs = stored.select(*ENTITY_KEY, inline("column_mapping"), "merge_result")
    # Deduplicate updates only, since only existing keys can be stored under multiple GUIDs.
    updated = column_pairs.filter(col("merge_result") == "updated").distinct()
    return updated.union(column_pairs.filter(col("merge_result") == "inserted"))


def _split_off_uploaded(entities: DataFrame, host: str) -> tuple[DataFrame, DataFrame]:
    """Split the host's uploaded processes from all other entities, which cannot match an edge."""
    is_process = col("type_name").isin(identity.PROCESS_TYPES)
    has_host_prefix = col("qualified_name").startswith(
        identity.uploaded_process_prefix(host)
    )
    is_uploaded = is_process & has_host_prefix
    return entities.filter(is_uploaded), entities.filter(~is_uploaded.eqNullSafe(True))


def _mapped_edges(statements: DataFrame, host: str, rules: LineageRules) -> DataFrame:
    """Return the observed edges that have column mapping ``entries``, using the log's domains."""
    column_mappings = (
        extract_column_lineage(statements)
        .groupBy("source_object", "target_object")
        .agg(collect_list(struct("source_column", "target_column")))
        .toDF(*FLOW_COLUMNS, "entries")
    )
    pairs = explode_read_write_pairs(statements).join(column_mappings, FLOW_COLUMNS)
    return attach_host(extract_lineage_records(pairs, rules).drop(*FLOW_COLUMNS), host)
