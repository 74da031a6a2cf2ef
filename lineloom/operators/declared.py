"""Build lineage edges from the dependencies declared in the warehouse.

Logically, this is a cross join of in-scope dependencies and in-scope stages. A stage whose name
matches the dependency's target becomes its source. Any other stage only fills in the source's null
database or schema. The two cases are computed separately to avoid the full Cartesian product.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    every,
    grouping,
    isnotnull,
    lit,
    when,
)

from lineloom.functions.names import in_scope
from lineloom.functions.text import matches
from lineloom.rules import DEFAULT_RULES, LineageRules
from lineloom.scaling.joins import Sized, broadcast_or_tiled_join, tiled_join
from lineloom.schemas import EDGE_COLUMNS, SOURCE_COLUMNS, TARGET_COLUMNS

DEPENDENCY_COLUMNS = [*SOURCE_COLUMNS, *TARGET_COLUMNS, "dependency_type"]
STAGE_COLUMNS = ["stage_catalog", "stage_schema", "stage_name", "stage_url"]
TARGET_OBJECT_NAME_COLUMN = "referencing_object_name"


def declared_edges(
    dependencies: DataFrame, stages: DataFrame, rules: LineageRules = DEFAULT_RULES
) -> DataFrame:
    """Return the distinct declared edges. The result is empty if no stage is in scope."""
    return build_raw_declared_edges(dependencies, stages, rules).distinct()


def build_raw_declared_edges(
    dependencies: DataFrame, stages: DataFrame, rules: LineageRules
) -> DataFrame:
    """Build declared edges, including duplicates, for callers that deduplicate downstream."""
    dependencies = remap_domains(filter_production_dependencies(dependencies, rules))
    sized_stages = get_sized_stages(stages, rules)
    resolved = resolve_stages(dependencies, sized_stages)
    unresolved = backfill_locations(dependencies, sized_stages)
    return drop_storage_integrations(resolved.unionByName(unresolved), rules)


def filter_production_dependencies(
    dependencies: DataFrame, rules: LineageRules = DEFAULT_RULES
) -> DataFrame:
    """Keep dependencies whose target is in a production database."""
    scoped = dependencies.filter(in_scope(col("referencing_database"), rules))
    return scoped.select(*DEPENDENCY_COLUMNS)


def filter_production_stages(
    stages: DataFrame, rules: LineageRules = DEFAULT_RULES
) -> DataFrame:
    """Keep stages in a production database, including dropped stages."""
    return stages.filter(in_scope(col("stage_catalog"), rules))


def get_sized_stages(stages: DataFrame, rules: LineageRules = DEFAULT_RULES) -> Sized:
    """Select the required columns of in-scope stages and measure them to pick a join strategy."""
    return Sized.of(filter_production_stages(stages, rules).select(*STAGE_COLUMNS))


def remap_domains(dependencies: DataFrame) -> DataFrame:
    """Remap source domain INTEGRATION to STAGE and target domain STAGE to TABLE.

    A stage's dependency on an integration represents a stage loading a table.
    """
    return dependencies.replace(
        "INTEGRATION", "STAGE", "referenced_object_domain"
    ).replace("STAGE", "TABLE", "referencing_object_domain")


def resolve_stages(dependencies: DataFrame, stages: Sized) -> DataFrame:
    """Build an edge from each stage that matches the unqualified name of a dependency's target.

    Both sides are deduplicated on the output columns before the join to limit fan-out on hot
    keys. The remaining pairs are distributed across all tasks.
    """
    targets = dependencies.drop("referenced_object_name").distinct()
    keyed_stages = stages.rows.distinct().withColumn(
        TARGET_OBJECT_NAME_COLUMN, col("stage_name")
    )
    return (
        broadcast_or_tiled_join(
            targets, stages.bounding(keyed_stages), [TARGET_OBJECT_NAME_COLUMN]
        )
        .withColumns(
            {**_coalesce_location(), "referenced_object_name": col("stage_name")}
        )
        .select(*EDGE_COLUMNS)
    )


def backfill_locations(dependencies: DataFrame, stages: Sized) -> DataFrame:
    """Build edges by pairing each dependency with the stages that do not match its target name.

    A source with both a database and a schema produces one edge. If either is null, it produces
    one edge per distinct set of values that those stages can fill in.
    """
    join_keys = ["lacks_database", "lacks_schema"]
    flagged_dependencies = dependencies.withColumns(
        {
            "lacks_database": col("referenced_database").isNull(),
            "lacks_schema": col("referenced_schema").isNull(),
        }
    )
    # Each stage yields at most four candidates, so skip measuring if that upper bound is small.
    candidates = Sized(_get_location_candidates(stages.rows), 4 * stages.size_bytes)
    if not candidates.is_small:
        candidates = Sized.of(candidates.rows)
    if candidates.is_small:
        joined = flagged_dependencies.join(candidates.for_join(), join_keys)
    else:
        joined = tiled_join(flagged_dependencies, candidates.rows, join_keys)
    return (
        joined.filter(
            ~col("only_stage_name").eqNullSafe(col(TARGET_OBJECT_NAME_COLUMN))
        )
        .withColumns({**_coalesce_location(), "stage_url": lit(None).cast("string")})
        .select(*EDGE_COLUMNS)
    )


def drop_storage_integrations(
    edges: DataFrame, rules: LineageRules = DEFAULT_RULES
) -> DataFrame:
    """Drop edges whose source is still a storage integration or has a null name."""
    return edges.filter(
        ~matches(col("referenced_object_name"), rules.storage_integration_pattern)
    )


def find_stage_name_collisions(
    dependencies: DataFrame, stages: DataFrame, rules: LineageRules = DEFAULT_RULES
) -> DataFrame:
    """Find targets that get a spurious edge from an unrelated same-name stage, with the cause."""
    targets = (
        filter_production_dependencies(dependencies, rules)
        .select(*TARGET_COLUMNS)
        .distinct()
    )
    same_database = col("stage_catalog").eqNullSafe(col("referencing_database"))
    same_schema = col("stage_schema").eqNullSafe(col("referencing_schema"))
    cause = (
        when(col("referencing_object_domain") != "STAGE", "not_a_stage")
        .when(~(same_database & same_schema), "other_location")
        .when(col("deleted").isNotNull(), "dropped_stage")
    )
    keyed_stages = filter_production_stages(stages, rules).withColumnRenamed(
        "stage_name", TARGET_OBJECT_NAME_COLUMN
    )
    return (
        broadcast_or_tiled_join(
            targets,
            Sized.of(keyed_stages.drop("stage_url", "created")),
            [TARGET_OBJECT_NAME_COLUMN],
        )
        .select("stage_id", *TARGET_COLUMNS, cause.alias("cause"))
        .filter(col("cause").isNotNull())
    )


def _get_location_candidates(stages: DataFrame) -> DataFrame:
    """Return the distinct fill values for a source missing its database, schema, both or neither.

    ``only_stage_name`` is set if all stages contributing to a candidate have the same name. The
    candidate does not apply to a target with that name, since no non-matching stage provides it.
    """
    has_single_name = (F.min("stage_name") == F.max("stage_name")) & every(
        isnotnull("stage_name")
    )
    return (
        stages.cube("stage_catalog", "stage_schema")
        .agg(
            (grouping("stage_catalog") == 0).alias("lacks_database"),
            (grouping("stage_schema") == 0).alias("lacks_schema"),
            when(has_single_name, F.min("stage_name")).alias("only_stage_name"),
            count("*").alias("stages"),
        )
        .filter(col("stages") > 0)
    )


def _coalesce_location() -> dict[str, Column]:
    return {
        "referenced_database": coalesce("referenced_database", "stage_catalog"),
        "referenced_schema": coalesce("referenced_schema", "stage_schema"),
    }
