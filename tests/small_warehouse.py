"""Warehouse test data small enough to verify every result by hand. Each row exercises one rule."""

from lineloom.schemas import SOURCE_COLUMNS, TARGET_COLUMNS
from tests.support import START, make_access_record, make_entity

HOST = "wh.example"
BASE = f"snowflake://{HOST}/databases"

SALES = f"{BASE}/PRD_RAW/schemas/LAND/tables/SALES"
SALES_STAGE = f"{BASE}/PRD_RAW/schemas/LAND/stages/@SALES"
ORDERS = f"{BASE}/PRD_INT/schemas/CORE/tables/ORDERS"
KPI = f"{BASE}/PRD_PDT/schemas/MART/views/V_KPI"


def make_process_name(source: str, target: str) -> str:
    return f"snowflake_query_from_{source}_to_{target}"


def end(full_name: str, domain: str) -> tuple:
    """Build a (database, schema, name, domain) edge endpoint, parsing ``-`` name parts as null."""
    return *[None if part == "-" else part for part in full_name.split(".")], domain


def dependency(
    source, source_domain, target, target_domain, dependency_type="BY_NAME"
) -> dict:
    endpoints = end(source, source_domain) + end(target, target_domain)
    return dict(
        zip(SOURCE_COLUMNS + TARGET_COLUMNS, endpoints), dependency_type=dependency_type
    )


def stage(stage_id, full_name, url) -> tuple:
    return stage_id, *full_name.split("."), url, START


TABLES = {
    "storage_stages": [
        stage(1, "PRD_RAW.LAND.SALES", "blob://lake/sales"),
        stage(2, "PRD_INT.EXT.V_KPI", "blob://lake/kpi"),
        stage(3, "DEV_RAW.LAND.SALES", "blob://dev/sales"),
    ],
    "object_dependencies": [
        dependency(
            "PRD_RAW.LAND.SALES", "TABLE", "PRD_INT.CORE.MV_SALES", "MATERIALIZED VIEW"
        ),
        dependency("-.-.LAKE_SI_STORAGE", "INTEGRATION", "PRD_RAW.LAND.SALES", "STAGE"),
        dependency("PRD_INT.CORE.ORDERS", "TABLE", "PRD_PDT.MART.V_KPI", "VIEW"),
        dependency("-.-.LEGACY", "INTEGRATION", "PRD_RAW.LAND.OLD", "STAGE"),
        dependency("PRD_RAW.LAND.SALES", "TABLE", "DEV_RAW.X.V", "VIEW"),
        dependency("PRD_RAW.LAND.SALES", "TABLE", "PRD_INT.CORE.ORDERS", "TABLE"),
    ],
    "access_history": [
        make_access_record("PRD_RAW.LAND.SALES", "PRD_INT.CORE.ORDERS"),
        make_access_record("PRD_RAW.LAND.SALES", "PRD_INT.CORE.ORDERS"),
        make_access_record("PRD_RAW.LAND.SALES", "PRD_RAW.LAND.SALES"),
        make_access_record("PRD_RAW.LAND.SALES", None),
        make_access_record("DEV_RAW.X.COPY", "PRD_INT.CORE.ORDERS"),
        make_access_record("PRD_INT.CORE.ORDERS", "DEV_RAW.X.COPY"),
        make_access_record("PRD_RAW.LAND.TEMPLATE", "PRD_INT.CORE.ORDERS"),
        make_access_record("PRD_RAW.LAND.WEB_EVENTS", "PRD_INT.CORE.ORDERS"),
        make_access_record("PRD_RAW.EVENTS.T", "PRD_INT.CORE.ORDERS"),
        make_access_record('PRD_RAW.LAND."x"', "PRD_INT.CORE.ORDERS"),
        make_access_record("PRDX.T", "A.B.C.D"),
        make_access_record("PRD_RAW.LAND.SALES", "PRD_INT.CORE.X_VISITS_1"),
        make_access_record("PRD_RAW.LAND.X_AVSESSIONS_1", "PRD_INT.CORE.ORDERS"),
    ],
    "catalog_entities": [
        make_entity("sales", "snowflake_table", SALES),
        make_entity("sales-again", "snowflake_table", SALES),
        make_entity("stage", "snowflake_stage", SALES_STAGE),
        make_entity("orders", "snowflake_table", ORDERS),
        make_entity("kpi", "snowflake_view", KPI),
        make_entity(
            "mv", "snowflake_view", f"{BASE}/PRD_INT/schemas/CORE/views/MV_SALES"
        ),
        make_entity("earlier", "Process", make_process_name(ORDERS, KPI)),
        make_entity("outdated", "Process", make_process_name(KPI, SALES)),
        make_entity("report", "bi_report", "https://bi.example/reports/1"),
    ],
    "entity_types": [
        ("Process", ["Asset"]),
        ("SnowflakeStageLoadProcess", ["Process"]),
    ],
}

# (source, source domain, target, target domain, stage URL), grouped by expected sync outcome.
EDGES_BY_OUTCOME = {
    "new": [
        (
            "PRD_RAW.LAND.SALES",
            "STAGE",
            "PRD_RAW.LAND.SALES",
            "TABLE",
            "blob://lake/sales",
        ),
        ("PRD_RAW.LAND.SALES", "TABLE", "PRD_INT.CORE.ORDERS", "TABLE", None),
        ("PRD_RAW.LAND.SALES", "TABLE", "PRD_INT.CORE.ORDERS", "TABLE", "NULL"),
    ],
    "already_exists": [
        ("PRD_INT.CORE.ORDERS", "TABLE", "PRD_PDT.MART.V_KPI", "VIEW", None)
    ],
    "missing_source": [
        (
            "PRD_INT.CORE.V_KPI",
            "TABLE",
            "PRD_PDT.MART.V_KPI",
            "VIEW",
            "blob://lake/kpi",
        ),
        ("PRD_RAW.LAND.LEGACY", "STAGE", "PRD_RAW.LAND.OLD", "TABLE", None),
        ("PRD_INT.EXT.LEGACY", "STAGE", "PRD_RAW.LAND.OLD", "TABLE", None),
        ("PRD_RAW.LAND.WEB_EVENTS", "TABLE", "PRD_INT.CORE.ORDERS", "TABLE", "NULL"),
        ("PRDX.T.", "TABLE", "A.B.C", "TABLE", "NULL"),
    ],
    "missing_target": [
        (
            "PRD_RAW.LAND.SALES",
            "TABLE",
            "PRD_INT.CORE.MV_SALES",
            "MATERIALIZED VIEW",
            None,
        ),
        ("PRD_INT.CORE.ORDERS", "TABLE", "DEV_RAW.X.COPY", "TABLE", "NULL"),
    ],
}
EDGES = [
    (*edge, outcome) for outcome, edges in EDGES_BY_OUTCOME.items() for edge in edges
]

NEW_PROCESSES = [
    make_process_name(SALES_STAGE, SALES),
    make_process_name(SALES, ORDERS),
]
