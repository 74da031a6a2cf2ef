"""Build catalog entities from edges: endpoint objects and the processes that connect them."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, get, inline, lit, struct

from lineloom.functions import identity
from lineloom.schemas import ENTITY_KEY, HOST_COLUMN, SOURCE_COLUMNS, TARGET_COLUMNS

OBJECT_COLUMNS = [
    HOST_COLUMN,
    "object_database",
    "object_schema",
    "object_name",
    "object_domain",
]


def get_distinct_endpoints(edges: DataFrame) -> DataFrame:
    """Return the distinct objects that are the source or target of an edge."""
    endpoints = [
        struct(
            *[
                col(old).alias(new)
                for old, new in zip(columns, OBJECT_COLUMNS[1:], strict=True)
            ]
        )
        for columns in (SOURCE_COLUMNS, TARGET_COLUMNS)
    ]
    return edges.select(HOST_COLUMN, inline(array(*endpoints))).distinct()


def build_object_identities(edges: DataFrame) -> DataFrame:
    """Return each endpoint object with its catalog type, qualified name and display name."""
    obj = identity.ObjectColumns.named(*OBJECT_COLUMNS)
    return get_distinct_endpoints(edges).select(
        *OBJECT_COLUMNS,
        identity.type_name(obj).alias("type_name"),
        identity.qualified_name(obj).alias("qualified_name"),
        identity.display_name(obj).alias("display_name"),
    )


def catalog_key(role: str) -> dict[str, Column]:
    """Return the two named catalog key columns of an edge's ``source``, ``target`` or ``process``."""
    endpoints = {"source": identity.source_object(), "target": identity.target_object()}
    if role == "process":
        key = identity.process_type(**endpoints), identity.process_qualified_name(
            **endpoints
        )
    else:
        key = identity.type_name(endpoints[role]), identity.qualified_name(
            endpoints[role]
        )
    return {
        f"{role}_{name}": value for name, value in zip(ENTITY_KEY, key, strict=True)
    }


def build_processes(
    edges: DataFrame, run_time: datetime | None = None, first_by: Sequence[str] = ()
) -> DataFrame:
    """Build one catalog row per distinct process, with one input and one output.

    Edges with the same process key are deduplicated by keeping the first in ``first_by`` order.
    The ``first_by`` columns are included in the output. ``run_time`` defaults to now.
    """
    run_time = run_time or datetime.now(UTC)
    source = identity.source_object()
    target = identity.target_object()
    edge = struct(*first_by, HOST_COLUMN, *SOURCE_COLUMNS, *TARGET_COLUMNS)
    return (
        edges.groupBy(
            identity.process_type(source, target).alias("type_name"),
            identity.process_qualified_name(source, target).alias("qualified_name"),
        )
        .agg(F.min(edge).alias("edge"))
        .select(*ENTITY_KEY, "edge.*")
        .select(
            identity.placeholder_guid(*map(col, ENTITY_KEY)).alias("guid"),
            *ENTITY_KEY,
            identity.process_name(source, target).alias("name"),
            array(identity.process_endpoint(source, run_time)).alias("inputs"),
            array(identity.process_endpoint(target, run_time)).alias("outputs"),
            lit(None).cast("array<string>").alias("classifications"),
            lit(run_time).alias("updated_at"),
            *first_by,
        )
    )


def endpoint_columns(*fields: str) -> list[Column]:
    """Return fields of a process's first input and first output as ``input_*`` and ``output_*``."""
    return [
        get(f"{side}s", 0)[field].alias(f"{side}_{field}")
        for side in ("input", "output")
        for field in fields
    ]


def flatten_processes(processes: DataFrame) -> DataFrame:
    """Flatten processes, replacing the input and output arrays with endpoint key columns."""
    return processes.select(*ENTITY_KEY, "name", *endpoint_columns(*ENTITY_KEY), "guid")
