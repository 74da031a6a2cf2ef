"""Test reports against hand-computed results on small inputs with nulls, ties and boundary values."""

from collections import Counter

import pytest

from lineloom.plans import catalog, edges, exports, graph, sync, usage
from tests.small_warehouse import (
    BASE,
    ORDERS,
    SALES,
    dependency,
    make_process_name,
    stage,
)
from tests.support import (
    make_access_record,
    timestamp_at,
    collect_multiset,
    make_entity,
    write_tables,
)


@pytest.fixture
def report(spark, tmp_path):
    """Run a plan on the given tables and return a multiset of the selected columns (default: all)."""
    return lambda plan, *columns, **tables: collect_multiset(
        plan(spark, write_tables(tmp_path, **tables)), *columns
    )


def end(type_name, qualified_name):
    return {"guid": "ignored", "type_name": type_name, "qualified_name": qualified_name}


def make_edge_extract(extract_id, day, source_name, host="h", url=None):
    source = (None, None, source_name, "TABLE")
    target = ("D", "S", "T", "TABLE")
    return extract_id, timestamp_at(days=day), host, *source, *target, url, "BY_ID"


def make_lineage_statement(query_id, day, *column_edges):
    """Build a statement from (source object, source column, target object, target column) edges."""
    modified_objects = [
        (name, None, [(column, [tuple(source), None])])
        for *source, name, column in column_edges
    ]
    return query_id, timestamp_at(days=day), None, None, [*modified_objects, None]


def test_filter_audit_attributes_each_record_to_first_excluding_rule(report):
    pairs = [
        (None, None),
        (None, None),
        (None, "A"),
        ("dev", None),
        ("dev", "dev"),
        ("PRD", "A"),
    ]
    pairs += [
        ('PRD_"', "TEMP_"),
        ("PRD_EVENTS.", "X_VISITS_"),
        ("PRDX", "XAVSESSIONSX"),
    ]
    pairs += [
        ("PRDX", "XVISITSX"),
        ("PRDX", "TEMPO"),
        ("PRDX", "TEMP"),
        ("PRDX", "temp_"),
    ]
    single_match_rules = (
        "no_target self_loop source_prefix quoted events avsessions visits temp".split()
    )
    expected = [
        ("no_source", 3, 2),
        *[(rule, 1, 1) for rule in single_match_rules],
        ("kept", 2, 2),
    ]
    history = [make_access_record(*pair) for pair in pairs]
    assert report(edges.access_filter_audit, access_history=history) == Counter(
        expected
    )


def test_edge_provenance_is_declared_observed_or_both_regardless_of_domain(report):
    sources = [
        ("PRD_RAW.S.A", "TABLE"),
        ("PRD_RAW.S.A", "VIEW"),
        ("PRD_RAW.S.a", "TABLE"),
    ]
    tables = {
        "object_dependencies": [
            dependency(*source, "PRD_INT.S.B", "VIEW") for source in sources
        ],
        "storage_stages": [stage(1, "PRD_RAW.S.OTHER", None)],
        "access_history": [
            make_access_record(f"PRD_RAW.S.{n}", "PRD_INT.S.B")
            for n in ("A", "A.X", "C")
        ],
    }
    columns = "referenced_object_name", "provenance", "edge_rows"
    actual = report(edges.edge_provenance, *columns, **tables)
    assert actual == Counter(
        [("A", "both", 3), ("a", "declared", 1), ("C", "observed", 1)]
    )


def test_stage_name_collision_reports_first_matching_cause(report):
    stages = [
        (1, "PRD_RAW", "S", "N", None, timestamp_at(), None),
        (2, "PRD_RAW", "S", "N", None, timestamp_at(), timestamp_at()),
        (3, " PRD_RAW", "S", "N", None, timestamp_at(), timestamp_at()),
        (4, "PRD_RAW", None, "N", None, timestamp_at(), None),
        (5, "\tPRD_RAW", "S", "N", None, timestamp_at(), None),
        (6, "PRD_INT", "S", "V", None, timestamp_at(), timestamp_at()),
    ]
    targets = [
        ("PRD_RAW.S.N", "STAGE"),
        ("PRD_RAW.S.N", "STAGE"),
        ("PRD_RAW.S.V", "VIEW"),
    ]
    dependencies = [dependency("-.-.I", "INTEGRATION", *target) for target in targets]
    tables = {"storage_stages": stages, "object_dependencies": dependencies}
    assert report(
        edges.stage_name_collisions, "stage_id", "cause", **tables
    ) == Counter(
        [
            (2, "dropped_stage"),
            (3, "other_location"),
            (4, "other_location"),
            (6, "not_a_stage"),
        ]
    )


STATEMENTS = [
    *[make_lineage_statement("q1", 1, "AxBy", "AxBy", "ByCz", "SsSs")] * 2,
    make_lineage_statement(
        "q2", 2, "AxBy", "AwCz", (None, "x", "C", "z"), ("A", "x", "C", None)
    ),
]


def test_column_lineage_counts_distinct_statements_and_keeps_self_loops(report):
    single_statement_edges = [
        (*edge, 1, timestamp_at(days=day))
        for edge, day in [("ByCz", 1), ("SsSs", 1), ("AwCz", 2)]
    ]
    expected = Counter([(*"AxBy", 2, timestamp_at(days=2)), *single_statement_edges])
    assert report(edges.column_lineage, access_statements=STATEMENTS) == expected


def test_column_origins_resolve_to_root_columns(report):
    expected = Counter([(*"ByAx", 1), (*"CzAx", 2), (*"CzAw", 1)])
    assert report(graph.column_origins, access_statements=STATEMENTS) == expected


def test_duplicate_edges_are_counted_separately_but_map_to_one_process(
    spark, warehouse
):
    assert set(collect_multiset(sync.reconcile_report(spark, warehouse))) == {
        ("STAGE", "TABLE", "new", 1, 1),
        ("TABLE", "TABLE", "new", 2, 1),
        ("TABLE", "VIEW", "already_exists", 1, 1),
        ("TABLE", "VIEW", "missing_source", 1, 1),
        ("STAGE", "TABLE", "missing_source", 2, 2),
        ("TABLE", "TABLE", "missing_source", 2, 2),
        ("TABLE", "MATERIALIZED VIEW", "missing_target", 1, 1),
        ("TABLE", "TABLE", "missing_target", 1, 1),
    }


def test_missing_endpoint_is_sole_blocker_only_if_other_endpoint_exists(report):
    flows = [("SALES", "A"), ("A", "SALES"), ("A", "B")]
    history = [
        make_access_record(*(f"PRD_RAW.LAND.{name}" for name in flow)) for flow in flows
    ]
    a, b = (SALES.replace("SALES", name) for name in "AB")
    entities = [
        make_entity("1", "snowflake_table", SALES),
        make_entity("2", "snowflake_view", b),
    ]
    actual = report(
        sync.missing_endpoints, access_history=history, catalog_entities=entities
    )
    assert actual == Counter(
        [("snowflake_table", a, 2, 1, 2), ("snowflake_table", b, 0, 1, 0)]
    )


def test_near_miss_cause_precedence_is_type_then_case_then_folder(report):
    view_qualified_name = SALES.replace("tables", "views")
    entities = [
        make_entity("1", "snowflake_view", view_qualified_name.lower()),
        make_entity("2", "snowflake_table", SALES.lower()),
        make_entity("3", "snowflake_table", view_qualified_name.lower()),
        make_entity("4", "snowflake_table", f"{SALES}/"),
    ]
    tables = {
        "access_history": [make_access_record("PRD_RAW.LAND.SALES", "X")],
        "catalog_entities": entities,
    }
    actual = report(sync.near_miss_endpoints, "catalog_guid", "cause", **tables)
    assert actual == Counter([("1", "type"), ("2", "case"), ("3", "folder")])


def test_catalog_lookup_counts_exact_matches_and_returns_min_guid(report):
    endpoints = (
        "PRD_RAW",
        "LAND",
        "SALES",
        "TABLE",
        "PRD_INT",
        "CORE",
        "ORDERS",
        "TABLE",
    )
    entities = [make_entity(guid, "snowflake_table", SALES) for guid in "aB"]
    tables = {
        "edge_extracts": [(1, timestamp_at(), "wh.example", *endpoints, None, "BY_ID")]
        * 2,
        "catalog_entities": [*entities, make_entity("c", "snowflake_view", ORDERS)],
    }
    assert set(report(exports.catalog_lookup, **tables)) == {
        ("snowflake_table", SALES, "object", True, 2, "B"),
        ("snowflake_table", ORDERS, "object", False, 0, None),
        ("Process", make_process_name(SALES, ORDERS), "process", False, 0, None),
    }


def test_catalog_search_classifies_host_lookalike_and_embedded_matches(report):
    match_kinds = {
        "https://bi.example": "host",
        "https://bi.example/https://bi.example": "host",
        "https://BI.example/r": "lookalike",
        "https://bi.example:1/r": "lookalike",
        " https://bi.example": "embedded",
    }
    names = [*match_kinds, "https://bixexample", "https://bİ.example"]
    entities = [
        make_entity(name, "t", name, name="https://bi.example") for name in names
    ]
    actual = report(
        catalog.catalog_search,
        "qualified_name",
        "match_kind",
        catalog_entities=entities,
    )
    assert actual == Counter(match_kinds.items())


def test_extract_diff_compares_latest_two_valid_snapshots(report):
    rows = [
        make_edge_extract(1, 1, "ancient"),
        make_edge_extract(2, 2, "stays"),
        make_edge_extract(2, 2, "url"),
    ]
    rows += [
        make_edge_extract(3, 3, "stays"),
        make_edge_extract(4, 3, "url", url="NULL"),
    ]
    rows += [
        make_edge_extract(5, 4, "spoiled"),
        make_edge_extract(5, 4, None),
        make_edge_extract(6, 3, "x", host="once"),
    ]
    columns = (
        "referenced_object_name",
        "stage_url",
        "edge_change",
        "previous_at",
        "current_at",
    )
    snapshot_times = timestamp_at(days=2), timestamp_at(days=3)
    expected = [
        ("url", None, "removed", *snapshot_times),
        ("url", "NULL", "added", *snapshot_times),
    ]
    assert report(exports.extract_diff, *columns, edge_extracts=rows) == Counter(
        expected
    )


def test_validation_counts_nulls_but_not_blank_strings(report):
    rows = [
        make_edge_extract(1, 0, ""),
        make_edge_extract(1, 0, "NULL"),
        *[make_edge_extract(2, 0, None)] * 2,
    ]
    actual = report(
        exports.validate_edges,
        edge_extracts=[*rows, make_edge_extract(2, 0, None, host=None)],
    )
    assert Counter((row[0], row[2], row[4]) for row in actual) == {
        (1, 2, True): 8,
        (2, 3, False): 8,
    }
    null_counts = {(row[0], row[1], row[3]) for row in actual if row[3]}
    assert null_counts == {(2, "referenced_object_name", 3), (2, "snowflake_host", 1)}


def test_null_and_duplicate_dangling_endpoints_are_reported_per_position(report):
    inputs = [end("t", "x"), None, end("T", "x"), end("T", "x")]
    outputs = [end(None, "x")]
    entities = [
        make_entity("x", "t", "x"),
        make_entity("p", "P", "p", inputs=inputs, outputs=outputs),
    ]
    assert set(report(catalog.dangling_processes, catalog_entities=entities)) == {
        ("p", "input", 2, None, None),
        ("p", "input", 3, "T", "x"),
        ("p", "input", 4, "T", "x"),
        ("p", "output", 1, None, "x"),
    }


def test_catalog_inventory_preserves_case_and_ports_and_groups_null_hosts(report):
    names = ["a://h/1", "a://h/1", "a://h", "A://h:1/", "s3://h/1", "job_a://h"]
    entities = [
        make_entity(str(n), "t", name, updated_at=timestamp_at(days=n))
        for n, name in enumerate(names)
    ]
    tables = {
        "catalog_entities": entities,
        "source_hosts": [("a://h", "kind"), ("b://idle", "other")],
    }
    columns = "host_url", "source_kind", "entities", "distinct_names", "last_updated"
    assert set(report(catalog.catalog_inventory, *columns, **tables)) == {
        ("a://h", "kind", 3, 2, timestamp_at(days=2)),
        ("A://h:1", None, 1, 1, timestamp_at(days=3)),
        (None, None, 2, 2, timestamp_at(days=5)),
    }


def test_lineage_coverage_counts_each_object_once(report):
    a, b, c, d = (f"{BASE}/D/schemas/S/tables/{name}" for name in "abcd")
    names = [a, a, b, c, d, f"{BASE}//schemas/S/x"]
    entities = [make_entity(str(n), "t", name) for n, name in enumerate(names)]
    inputs = [end("t", a), end("t", b), end("t", b)]
    outputs = [end("t", a), end("T", c), None]
    entities.append(make_entity("p", "Process", "p", inputs=inputs, outputs=outputs))
    actual = report(catalog.lineage_coverage, catalog_entities=entities)
    assert actual == {("wh.example", "D", "S", 4, 1, 2, 0.5): 1}


def test_entity_is_counted_once_per_supertype_with_diamond_and_cyclic_inheritance(
    report,
):
    stage_load_type = "SnowflakeStageLoadProcess"
    types = [
        (stage_load_type, ["Old"]),
        ("DataSet", ["Asset", None]),
        ("Process", ["Asset"]),
    ]
    types += [("Asset", ["Process"]), ("idle", None)]
    entities = [
        make_entity(str(n), type_name, "x")
        for n, type_name in enumerate(
            [stage_load_type, stage_load_type, "Asset", "stray"]
        )
    ]
    tables = {"entity_types": types, "catalog_entities": entities}
    assert set(report(catalog.entities_by_supertype, **tables)) == {
        (stage_load_type, 2, 2),
        ("DataSet", 0, 2),
        ("Process", 0, 3),
        ("Asset", 1, 3),
        ("stray", 1, 1),
        ("idle", 0, 0),
    }


def test_storage_links_use_longest_prefix_match_and_break_ties_by_min_guid(report):
    urls = ["b://l/in//", "b://l/inbound", "b://L/in", None]
    stages = [stage(n, "DEV.S.N", url) for n, url in enumerate(urls)]
    paths = {"root": "b://l////", "b": "b://l/in", "a": "b://l/in/"}
    entities = [make_entity(guid, "storage_path", path) for guid, path in paths.items()]
    tables = {
        "storage_stages": [*stages, (*stage(9, "DEV.S.N", "b://l"), timestamp_at())],
        "catalog_entities": [*entities, make_entity("0", "other", "b://l/inbound")],
    }
    columns = "stage_id", "path_guid", "path_qualified_name"
    actual = report(catalog.stage_storage_links, *columns, **tables)
    assert actual == Counter(
        [(0, "a", "b://l/in/"), (1, "root", "b://l////"), (2, None, None)]
    )


def test_flow_matrix_counts_distinct_statements_per_cell_and_total(report):
    flows = [
        ("A.x", "B.x", "q1"),
        ("A.x", "B.x", "q2"),
        ("A.y", "b", "q1"),
        ("A.x", "A.x", "q3"),
    ]
    history = [make_access_record(*flow) for flow in flows]
    assert set(report(usage.database_flow_matrix, access_history=history)) == {
        ("pair", "A", "B", 1, 2),
        ("pair", "A", "b", 1, 1),
        ("source", "A", None, 2, 2),
        ("target", None, "B", 1, 2),
        ("target", None, "b", 1, 1),
        ("total", None, None, 2, 2),
    }


def test_production_outflow_reports_min_user_at_latest_timestamp(report):
    quoted_name = '" prd_raw".T'
    history = [
        make_access_record(quoted_name, "DEV.T", "q2", user, days=1)
        for user in ("ann", "Zoe", None)
    ]
    history += [
        make_access_record(quoted_name, "DEV.T", "q1", "Al"),
        make_access_record(quoted_name, "prd_int"),
        make_access_record("D", "B"),
    ]
    history += [
        make_access_record("PRD_PDT", "\tPRD_RAW"),
        make_access_record("PRD_PDT", "\tPRD_RAW", user=None, days=1),
    ]
    assert set(report(usage.production_outflows, access_history=history)) == {
        (quoted_name, "DEV.T", 2, 3, timestamp_at(days=1), "Zoe"),
        ("PRD_PDT", "\tPRD_RAW", 1, 1, timestamp_at(days=1), None),
    }


def test_top_ten_sources_break_ties_by_code_point(report):
    history = [make_access_record(f"D.{name}", "T") for name in "aJIHGFEDCBAz"] * 2
    history += [
        make_access_record("D.z", "U"),
        make_access_record("D.a", "D.a"),
        make_access_record("d", "T"),
    ]
    tied_sources = [
        ("D", rank, f"D.{name}", 1) for rank, name in enumerate("ABCDEFGHI", start=2)
    ]
    columns = "source_database", "source_rank", "source_object_name", "targets"
    expected = Counter([("D", 1, "D.z", 2), *tied_sources, ("d", 1, "d", 1)])
    assert report(usage.top_sources, *columns, access_history=history) == expected


def test_target_is_stale_only_when_lag_exceeds_seven_days(report):
    history = [
        make_access_record("S", "late"),
        make_access_record("S", "just"),
        make_access_record("never written", "late"),
    ]
    history += [
        make_access_record(None, "just", minutes=30),
        make_access_record("S", "S", days=7, minutes=30),
    ]
    expected = {
        ("S", "late", timestamp_at(days=7, minutes=30), timestamp_at(), 168.5): 1
    }
    assert report(usage.stale_targets, access_history=history) == expected


def test_unused_tables_excludes_tables_read_at_cutoff_or_with_dependents(report):
    names = ["read", "before", "needed", "longer", "written"]
    history = [
        make_access_record('"D".S.read', None, days=26),
        make_access_record("D.S.before", None, days=26, microseconds=-1),
        make_access_record("D.S.longer.x", "D.S.written", days=30),
    ]
    entities = [
        make_entity(name, "snowflake_table", f"{BASE}/D/schemas/S/tables/{name}")
        for name in names
    ]
    tables = {
        "catalog_entities": entities,
        "access_history": history,
        "object_dependencies": [dependency("D.S.needed", "VIEW", "X.Y.Z", "VIEW")],
    }
    assert set(
        report(usage.unused_tables, "guid", "last_read", "last_written", **tables)
    ) == {
        ("before", timestamp_at(days=26, microseconds=-1), None),
        ("longer", None, None),
        ("written", None, timestamp_at(days=30)),
    }


def test_read_provenance_uses_latest_strictly_earlier_write(report):
    history = [
        make_access_record(None, "T", "B"),
        make_access_record(None, "T", "a"),
        make_access_record("T", "U", "at once"),
    ]
    history += [
        make_access_record("T", "T", "loop", days=1),
        make_access_record("T", None, "only reads", days=2),
    ] * 2
    assert report(usage.read_provenance, access_history=history) == Counter(
        [
            ("at once", timestamp_at(), "T", None, None),
            ("loop", timestamp_at(days=1), "T", "a", timestamp_at()),
        ]
    )


def test_object_importance_runs_exactly_twenty_pagerank_iterations(report):
    history = [
        make_access_record("S", "T"),
        make_access_record("S", "T", "again"),
        make_access_record("X", "X"),
    ]
    scores = dict(report(graph.object_importance, access_history=history).keys())
    # Each iteration updates the target's score t to 0.075 + 0.425 * (1 - t), starting from 0.5.
    target_score = 0.5 / 1.425 + (0.5 - 0.5 / 1.425) * 0.425**20
    assert scores == pytest.approx(
        {"S": 1 - target_score, "T": target_score}, abs=1e-12
    )
