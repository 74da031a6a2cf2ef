"""Column lists and schema definitions.

In an edge, ``referenced`` is the upstream source and ``referencing`` the downstream target.
"""

SOURCE_NAME_COLUMNS = [
    "referenced_database",
    "referenced_schema",
    "referenced_object_name",
]
TARGET_NAME_COLUMNS = [
    "referencing_database",
    "referencing_schema",
    "referencing_object_name",
]
LINK_COLUMNS = [*SOURCE_NAME_COLUMNS, *TARGET_NAME_COLUMNS]
SOURCE_COLUMNS = [*SOURCE_NAME_COLUMNS, "referenced_object_domain"]
TARGET_COLUMNS = [*TARGET_NAME_COLUMNS, "referencing_object_domain"]
EDGE_COLUMNS = [*SOURCE_COLUMNS, *TARGET_COLUMNS, "stage_url", "dependency_type"]
HOST_COLUMN = "snowflake_host"
EXPORT_COLUMNS = ["extract_id", "extracted_at", HOST_COLUMN, *EDGE_COLUMNS]

NULLABLE_EDGE_COLUMNS = ["referenced_database", "referenced_schema", "stage_url"]
OPTIONAL_EDGE_COLUMNS = ["stage_url"]
REQUIRED_EDGE_COLUMNS = [
    name for name in [HOST_COLUMN, *EDGE_COLUMNS] if name not in NULLABLE_EDGE_COLUMNS
]

FLOW_COLUMNS = ["source_object_name", "modified_object_name"]
ENTITY_KEY = ["type_name", "qualified_name"]


def string_fields_ddl(names: list[str]) -> str:
    """Build a DDL schema string that declares each name as a string column."""
    return ", ".join(f"{name} string" for name in names)


ACCESS_HISTORY_SCHEMA = """
    query_id string, query_start_time timestamp, user_name string,
    source_object_name string, modified_object_name string, loaded_at timestamp
"""

ACCESS_STATEMENTS_SCHEMA = """
    query_id string, query_start_time timestamp, user_name string,
    objects_read array<struct<
        object_name: string, object_domain: string, column_names: array<string>>>,
    objects_modified array<struct<
        object_name: string, object_domain: string,
        written_columns: array<struct<
            column_name: string,
            sources: array<struct<object_name: string, column_name: string>>>>>>
"""

OBJECT_DEPENDENCIES_SCHEMA = f"""
    {string_fields_ddl(SOURCE_NAME_COLUMNS)},
    referenced_object_id bigint, referenced_object_domain string,
    {string_fields_ddl(TARGET_NAME_COLUMNS)},
    referencing_object_id bigint, referencing_object_domain string,
    dependency_type string
"""

STORAGE_STAGES_SCHEMA = """
    stage_id bigint, stage_catalog string, stage_schema string, stage_name string,
    stage_url string, created timestamp, deleted timestamp
"""

EDGE_EXTRACTS_SCHEMA = f"""
    extract_id bigint, extracted_at timestamp, {string_fields_ddl([HOST_COLUMN, *EDGE_COLUMNS])}
"""

PROCESS_ENDPOINT_SCHEMA = """struct<
    guid: string, type_name: string, qualified_name: string, name: string, create_time: string>
"""

CATALOG_ENTITIES_SCHEMA = f"""
    guid string, type_name string, qualified_name string, name string,
    inputs array<{PROCESS_ENDPOINT_SCHEMA}>, outputs array<{PROCESS_ENDPOINT_SCHEMA}>,
    classifications array<string>, updated_at timestamp
"""

# The replica also stores each process's column mappings and whether its GUID came from the feed.
CATALOG_REPLICA = f"""
    {CATALOG_ENTITIES_SCHEMA},
    column_mapping array<struct<source_column: string, target_column: string>>, announced boolean
"""

CATALOG_CHANGES = """
    change_id bigint, guid string, change_type string, changed_at timestamp,
    type_name string, qualified_name string, name string
"""

SEARCH_PAGES = "page_id bigint, keywords string, fetched_at timestamp, body string"
OBJECT_REVIEWS = (
    "review_id bigint, object_name string, is_noise boolean, reviewed_at timestamp"
)
SOURCE_HOSTS = "host_url string, source_kind string, retired_at timestamp"
ENTITY_TYPES = "type_name string, super_types array<string>"

TABLES = {
    "access_history": ACCESS_HISTORY_SCHEMA,
    "access_statements": ACCESS_STATEMENTS_SCHEMA,
    "object_dependencies": OBJECT_DEPENDENCIES_SCHEMA,
    "storage_stages": STORAGE_STAGES_SCHEMA,
    "edge_extracts": EDGE_EXTRACTS_SCHEMA,
    "catalog_entities": CATALOG_ENTITIES_SCHEMA,
    "catalog_changes": CATALOG_CHANGES,
    "search_pages": SEARCH_PAGES,
    "object_reviews": OBJECT_REVIEWS,
    "source_hosts": SOURCE_HOSTS,
    "entity_types": ENTITY_TYPES,
}
