"""Parse and filter the ``DATABASE.SCHEMA.OBJECT`` names used in the access log."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, replace, substring_index, trim

from lineloom.functions.text import ascii_lower, matches_any
from lineloom.rules import LineageRules


def split_name(name: Column) -> list[Column]:
    """Split into database, schema and object. Missing parts are empty; extra parts are dropped."""
    padded = concat(name, lit(".."))
    prefixes = [substring_index(padded, ".", count) for count in (1, 2, 3)]
    return [substring_index(prefix, ".", -1) for prefix in prefixes]


def extract_database(name: Column) -> Column:
    """Return the text before the first dot, or the whole name if it has no dot."""
    return substring_index(name, ".", 1)


def schema_path(name: Column) -> Column:
    """Return the ``DATABASE.SCHEMA`` prefix before the second dot."""
    return substring_index(name, ".", 2)


def strip_quotes(name: Column) -> Column:
    """Remove all double quotes from a name."""
    return replace(name, lit('"'))


def in_scope(database: Column, rules: LineageRules) -> Column:
    """Check whether the trimmed database name exactly matches a production database."""
    return trim(database).isin(*rules.databases)


def in_production(name: Column, rules: LineageRules) -> Column:
    """Check whether a full name is in a production database, ignoring quotes, padding and case."""
    database = ascii_lower(trim(strip_quotes(extract_database(name))))
    return database.isin(*[ascii_lower(lit(prod_db)) for prod_db in rules.databases])


def is_denied(name: Column, rules: LineageRules) -> Column:
    """Check whether a full name matches a deny pattern."""
    return matches_any(name, (pattern for _, pattern in rules.deny_patterns))
