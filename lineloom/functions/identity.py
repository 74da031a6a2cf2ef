"""Catalog identifiers for warehouse objects and lineage processes."""

from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    left,
    length,
    lit,
    lower,
    md5,
    replace,
    split,
    struct,
    substr,
    upper,
    when,
)

from lineloom.functions.text import format_template
from lineloom.schemas import (
    HOST_COLUMN,
    SOURCE_COLUMNS,
    SOURCE_NAME_COLUMNS,
    TARGET_COLUMNS,
    TARGET_NAME_COLUMNS,
)

# Catalog naming formats for objects and processes. Lookups use exact matches, so do not change them.
WAREHOUSE_URL = "snowflake://{host}"
SCHEMA_URL = "snowflake://{host}/databases/{database}/schemas/{schema}/"
OBJECT_URL = "snowflake://{host}/databases/{database}/schemas/{schema}/{kind}s/{name}"
OBJECT_TYPE_PREFIX = "snowflake_"
DOTTED_NAME = "{database}.{schema}.{name}"
NULL_NAME_PART = "None"
STAGE_MARKER = "@"
PROCESS_NAME = "Snowflake custom ingestion from {source} to {target}"
PROCESS_QUALIFIED_NAME = "snowflake_query_from_{source}_to_{target}"
PLAIN_PROCESS = "Process"
STAGE_LOAD_PROCESS = "SnowflakeStageLoadProcess"
STAGE_LOAD_SUPERTYPES = ["DataSet", "Process"]

PROCESS_TYPES = [PLAIN_PROCESS, STAGE_LOAD_PROCESS]


class ObjectColumns(NamedTuple):
    """The five columns that identify a warehouse object."""

    host: Column
    database: Column
    schema: Column
    name: Column
    domain: Column

    @classmethod
    def named(cls, *column_names: str) -> "ObjectColumns":
        """Create an instance from five column names."""
        return cls(*map(col, column_names))


def source_object() -> ObjectColumns:
    """Return the columns that identify an edge's upstream object."""
    return ObjectColumns.named(HOST_COLUMN, *SOURCE_COLUMNS)


def target_object() -> ObjectColumns:
    """Return the columns that identify an edge's downstream object."""
    return ObjectColumns.named(HOST_COLUMN, *TARGET_COLUMNS)


def dotted_name(database: Column, schema: Column, name: Column) -> Column:
    """Build ``DATABASE.SCHEMA.NAME``, preserving case and rendering null parts as ``"None"``."""
    return format_template(
        DOTTED_NAME,
        database=_fill_null_part(database),
        schema=_fill_null_part(schema),
        name=_fill_null_part(name),
    )


def dotted_endpoint_names() -> list[Column]:
    """Return the dotted source and target names of an edge or dependency."""
    return [
        dotted_name(*map(col, columns))
        for columns in (SOURCE_NAME_COLUMNS, TARGET_NAME_COLUMNS)
    ]


def display_name(obj: ObjectColumns) -> Column:
    """Return the lowercase dotted name used for display."""
    return lower(dotted_name(obj.database, obj.schema, obj.name))


def qualified_name(obj: ObjectColumns) -> Column:
    """Build the object's catalog URL. The kind segment keeps spaces: ``materialized views``."""
    return format_template(
        OBJECT_URL,
        host=obj.host,
        database=_fill_null_part(obj.database),
        schema=_fill_null_part(obj.schema),
        kind=lower(obj.domain),
        name=concat(when(_is_stage(obj), STAGE_MARKER).otherwise(""), obj.name),
    )


def parse_qualified_name(url: Column) -> ObjectColumns:
    """Parse a qualified name into object columns, assuming domains are uppercase."""
    segments = split(url, "/", 9)
    host, database, schema, kind, basename = (
        get(segments, index) for index in (2, 4, 6, 7, 8)
    )
    name = when(
        kind == "stages", substr(basename, lit(len(STAGE_MARKER) + 1))
    ).otherwise(basename)
    domain = upper(left(kind, length(kind) - 1))
    return ObjectColumns(host, database, schema, name, domain)


def type_name(obj: ObjectColumns) -> Column:
    """Return the object's catalog type. The catalog treats materialized views as regular views."""
    raw_type = lower(concat(lit(OBJECT_TYPE_PREFIX), obj.domain))
    return replace(replace(raw_type, lit(" "), lit("_")), lit("materialized_"))


def process_type(source: ObjectColumns, target: ObjectColumns) -> Column:
    """Return the stage-load type if either endpoint is a stage, else the plain process type."""
    is_stage_load = _is_stage(source) | _is_stage(target)
    return when(is_stage_load, STAGE_LOAD_PROCESS).otherwise(PLAIN_PROCESS)


def process_name(source: ObjectColumns, target: ObjectColumns) -> Column:
    """Build the display name of the process between two objects."""
    return format_template(
        PROCESS_NAME, source=display_name(source), target=display_name(target)
    )


def process_qualified_name(source: ObjectColumns, target: ObjectColumns) -> Column:
    """Build the qualified name of the process between two objects."""
    return format_template(
        PROCESS_QUALIFIED_NAME,
        source=qualified_name(source),
        target=qualified_name(target),
    )


def uploaded_process_prefix(host: str) -> str:
    """Return the qualified name prefix shared by all processes uploaded for a warehouse."""
    prefix = PROCESS_QUALIFIED_NAME.partition("{")[0]
    return f"{prefix}{WAREHOUSE_URL.format(host=host)}/"


def placeholder_guid(entity_type: Column, entity_name: Column) -> Column:
    """Derive a ``-``-prefixed temporary GUID from the entity key, so it is stable across retries."""
    return concat(lit("-"), md5(concat_ws(":", entity_type, entity_name)))


def is_placeholder(guid: Column) -> Column:
    """Check whether a GUID came from ``placeholder_guid`` and is thus unknown to the catalog."""
    return guid.startswith("-") & guid.rlike(r"^-[0-9a-f]{32}\z")


def process_endpoint(obj: ObjectColumns, run_time: datetime) -> Column:
    """Build a process input or output reference, which the catalog resolves by key."""
    create_time = (
        run_time.astimezone(UTC).replace(tzinfo=None).isoformat(timespec="microseconds")
    )
    return struct(
        lit(None).cast("string").alias("guid"),
        type_name(obj).alias("type_name"),
        qualified_name(obj).alias("qualified_name"),
        obj.name.alias("name"),
        lit(create_time).alias("create_time"),
    )


def _is_stage(obj: ObjectColumns) -> Column:
    return obj.domain == "STAGE"


def _fill_null_part(part: Column) -> Column:
    return coalesce(part, lit(NULL_NAME_PART))
