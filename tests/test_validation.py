import pytest
from pyspark.sql.functions import lit

from lineloom.errors import ValidationError
from lineloom.operators.validation import validated
from lineloom.plans.exports import validate_edges
from tests.support import START, collect_multiset, make_df

ROW = (
    1,
    START,
    "h",
    None,
    None,
    "",
    "TABLE",
    "D",
    " ",
    "NULL",
    "anything",
    None,
    "BY_ID",
)


@pytest.fixture
def edges(spark):
    return make_df(spark, [ROW, ROW], "edge_extracts")


def test_accepts_blank_strings_null_locations_and_extra_columns(edges):
    assert collect_multiset(validated(edges)) == {ROW: 2}


def test_stage_url_column_is_optional(edges):
    assert collect_multiset(validated(edges.drop("stage_url")), "stage_url") == {
        (None,): 2
    }


def test_error_lists_all_required_columns_with_nulls(edges):
    null = lit(None).cast("string")
    with pytest.raises(
        ValidationError, match="snowflake_host is null in 2.*referencing_schema"
    ):
        validated(
            edges.withColumns({"referencing_schema": null, "snowflake_host": null})
        )


def test_rejects_numeric_column_instead_of_casting_to_string(edges):
    with pytest.raises(ValidationError, match="referenced_object_name is int"):
        validated(edges.withColumn("referenced_object_name", lit(1)))


def test_absent_parquet_column_is_reported_as_missing_not_null(spark, edges, tmp_path):
    edges.drop("dependency_type").write.parquet(str(tmp_path / "edge_extracts.parquet"))
    with pytest.raises(ValidationError, match="dependency_type is missing"):
        validate_edges(spark, str(tmp_path))
