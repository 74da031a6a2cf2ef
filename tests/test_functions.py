from datetime import UTC, date, datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import array, lit

from lineloom.functions import identity, names, text, times, urls
from lineloom.rules import DEFAULT_RULES


@pytest.fixture
def value_of(spark):
    return lambda column: spark.range(1).select(column).first()[0]


def make_object_columns(database, schema, name, domain):
    parts = ("h", database, schema, name, domain)
    return identity.ObjectColumns(*[lit(part).cast("string") for part in parts])


@pytest.mark.parametrize(
    ("name", "pattern", "expected"),
    [
        ("PRDX.T", "PRD_%", True),
        ("PRD", "PRD_%", False),
        ("prd_raw", "PRD_%", False),
        ("A.B.TEMPLATE", "%TEMP_%", True),
        ("A.EVENTS.T", "%_EVENTS_%", True),
        ("A.B.WEB_EVENTS", "%_EVENTS_%", False),
        ("A\nB", "A_B", True),
        ("A😀B", "A_B", True),
        ("A\\xB", "A\\_B", True),
        ("A_B", "A\\_B", False),
        ("", "%", True),
    ],
)
def test_patterns_support_like_wildcards_without_escaping(
    value_of, name, pattern, expected
):
    assert value_of(text.matches(lit(name), pattern)) is expected


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("A.B.C", ["A", "B", "C"]),
        ("A.B.C.D", ["A", "B", "C"]),
        ("A", ["A", "", ""]),
        ("..C", ["", "", "C"]),
        ("", ["", "", ""]),
    ],
)
def test_split_name_returns_three_parts(value_of, name, expected):
    assert value_of(array(*names.split_name(lit(name)))) == expected


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ('" prd_raw ".S.T', True),
        ("PRD_INT", True),
        ("\tPRD_INT.S", False),
        ("PRD_İNT.S", False),
    ],
)
def test_production_check_ignores_only_quotes_spaces_and_ascii_case(
    value_of, name, expected
):
    assert value_of(names.in_production(lit(name), DEFAULT_RULES)) is expected


def test_materialized_view_has_view_type_but_distinct_path_segment(value_of):
    view = make_object_columns("D", "S", "Mv", "MATERIALIZED VIEW")
    assert value_of(identity.type_name(view)) == "snowflake_view"
    assert value_of(identity.qualified_name(view)).endswith(
        "/schemas/S/materialized views/Mv"
    )


def test_null_database_and_schema_are_rendered_as_none(value_of):
    stage = make_object_columns(None, None, "ÉX", "STAGE")
    expected = "snowflake://h/databases/None/schemas/None/stages/@ÉX"
    assert value_of(identity.qualified_name(stage)) == expected
    assert value_of(identity.display_name(stage)) == "none.none.éx"


def test_process_type_is_stage_load_when_either_endpoint_is_a_stage(value_of):
    table = make_object_columns("D", "S", "T", "TABLE")
    stage = make_object_columns("D", "S", "T", "STAGE")
    assert value_of(identity.process_type(table, stage)) == "SnowflakeStageLoadProcess"
    assert (
        value_of(
            identity.process_type(table, make_object_columns("D", "S", "T", "stage"))
        )
        == "Process"
    )


def test_process_endpoint_records_run_time_in_utc(value_of):
    local_run_time = datetime(2025, 3, 3, 12, tzinfo=timezone(timedelta(hours=2)))
    endpoint = value_of(
        identity.process_endpoint(
            make_object_columns("D", "S", "T", "TABLE"), local_run_time
        )
    )
    assert (endpoint.guid, endpoint.name, endpoint.create_time) == (
        None,
        "T",
        "2025-03-03T10:00:00.000000",
    )


@pytest.mark.parametrize(
    ("name", "expected"),
    [("s://H/d/D/s/S/views/A/B", "s://h/d/d/s/s/a/b"), ("s://h/d/D/s/S/views", None)],
)
def test_normalize_qualified_name_lowercases_and_drops_type_segment(
    value_of, name, expected
):
    assert value_of(urls.normalize_qualified_name(lit(name))) == expected


@pytest.mark.parametrize("day", [date(2025, 1, 6), date(1969, 12, 31)])
def test_utc_day_truncates_timestamp_to_utc_date(value_of, day):
    end_of_day = datetime.combine(day, datetime.max.time(), UTC)
    assert value_of(times.utc_day(lit(end_of_day))) == day
