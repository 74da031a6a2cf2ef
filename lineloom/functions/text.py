"""Pattern matching and templating for string columns."""

import operator
import re
import string
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, translate


def matches(text: Column, pattern: str) -> Column:
    """Check whether ``text`` matches a LIKE pattern in which only ``%`` and ``_`` are special."""
    return may_match(text, pattern) & text.like(pattern.replace("\\", "\\\\"))


def may_match(text: Column, pattern: str) -> Column:
    """Prefilter ``text`` on a literal substring that every match of the pattern must contain.

    A pattern with ``_`` is evaluated as a regular expression, which cannot be pushed down. This
    weaker predicate is cheap and can be pushed down to Parquet and JDBC scans.
    """
    literals = re.split("[%_]", pattern)
    return (
        text.startswith(literals[0])
        if literals[0]
        else text.contains(max(literals, key=len))
    )


def matches_any(text: Column, patterns: Iterable[str]) -> Column:
    """Check whether ``text`` matches at least one of the patterns."""
    return reduce(
        operator.or_, (matches(text, pattern) for pattern in patterns), lit(False)
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase only A to Z, so that non-ASCII letters never map to ASCII ones."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def format_template(template: str, **fields: Column) -> Column:
    """Substitute columns for ``{field}`` placeholders, returning null if any of them is null."""
    parts = []
    for literal, field, _, _ in string.Formatter().parse(template):
        if literal:
            parts.append(lit(literal))
        if field:
            parts.append(fields[field])
    return concat(*parts)
