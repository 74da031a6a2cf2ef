"""Edge schema validation: required columns, string types and not-null constraints."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat_ws,
    count_if,
    every,
    inline,
    isnotnull,
    isnull,
    lit,
    nullif,
    struct,
    when,
)
from pyspark.sql.types import StringType

from lineloom.errors import ValidationError
from lineloom.schemas import (
    EDGE_COLUMNS,
    HOST_COLUMN,
    OPTIONAL_EDGE_COLUMNS,
    REQUIRED_EDGE_COLUMNS,
)
from lineloom.scratch import materialize_measured


def check_columns(edges: DataFrame) -> DataFrame:
    """Raise on missing or non-string edge columns, but add missing optional columns as nulls.

    Existing columns are not cast, and extra columns are passed through.
    """
    column_types = {field.name.lower(): field.dataType for field in edges.schema}
    errors = []
    for name in [*EDGE_COLUMNS, HOST_COLUMN]:
        if name in column_types and not isinstance(column_types[name], StringType):
            errors.append(f"{name} is {column_types[name].simpleString()}, not string")
        elif name not in column_types and name not in OPTIONAL_EDGE_COLUMNS:
            errors.append(f"{name} is missing")
    if errors:
        raise ValidationError("; ".join(errors))
    missing_optional = [
        name for name in OPTIONAL_EDGE_COLUMNS if name not in column_types
    ]
    return edges.select(
        "*", *[lit(None).cast("string").alias(name) for name in missing_optional]
    )


def validated(edges: DataFrame) -> DataFrame:
    """Materialize and return the edges, raising ``ValidationError`` on any schema violation.

    Nulls are counted during the write, so the source is read only once and the caller gets
    exactly the rows that were validated.
    """
    materialized_edges, null_counts = materialize_measured(
        check_columns(edges), **_null_counts()
    )
    errors = [
        f"{name} is null in {count} rows"
        for name, count in null_counts.items()
        if count
    ]
    if errors:
        raise ValidationError("; ".join(errors))
    return materialized_edges


def is_valid() -> Column:
    """Return a predicate that is true when all required edge columns are non-null."""
    return reduce(operator.and_, map(isnotnull, REQUIRED_EDGE_COLUMNS))


def null_columns(column_names: list[str]) -> Column:
    """Return a comma-separated list of the given columns that are null, or null if none are."""
    null_column_names = concat_ws(
        ",", *[when(isnull(name), name) for name in column_names]
    )
    return nullif(null_column_names, lit(""))


def build_violation_report(exports: DataFrame) -> DataFrame:
    """Count nulls per required column and export in a single pass."""
    null_counts = _null_counts()
    null_count_structs = [
        struct(lit(name).alias("column_name"), count.alias("null_count"))
        for name, count in null_counts.items()
    ]
    return (
        check_columns(exports)
        .groupBy("extract_id")
        .agg(
            F.count("*").alias("row_count"),
            every(is_valid()).alias("extract_valid"),
            array(*null_count_structs).alias("findings"),
        )
        .select("*", inline("findings"))
        .select("extract_id", "column_name", "row_count", "null_count", "extract_valid")
    )


def _null_counts() -> dict[str, Column]:
    return {name: count_if(isnull(name)) for name in REQUIRED_EDGE_COLUMNS}
