"""Parse and match qualified names as URLs: hosts, parent paths and basenames."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    get,
    left,
    length,
    lit,
    lower,
    nullif,
    regexp_extract,
    rtrim,
    size,
    split,
    substring_index,
    when,
)

from lineloom.functions.text import ascii_lower


def is_under_url(name: Column, url: str) -> Column:
    """Check whether a name is the URL or a subpath. Hosts that only share a prefix do not match."""
    return (name == url) | name.startswith(f"{url}/")


def contains_ignore_case(name: Column, term: str) -> Column:
    """Check whether a name contains the term, ignoring ASCII case."""
    return ascii_lower(name).contains(ascii_lower(lit(term)))


def host_url(name: Column) -> Column:
    """Extract the scheme, host and port, or return null if the name has no leading scheme."""
    return nullif(regexp_extract(name, "^[A-Za-z]+://[^/]*", 0), lit(""))


def strip_trailing_slashes(url: Column) -> Column:
    """Remove all trailing slashes from a URL."""
    return rtrim(url, lit("/"))


def url_basename(name: Column) -> Column:
    """Return the segment after the last slash."""
    return substring_index(name, "/", -1)


def url_parent(name: Column) -> Column:
    """Return the prefix up to and including the last slash."""
    return left(name, length(name) - length(url_basename(name)))


def normalize_qualified_name(name: Column) -> Column:
    """Lowercase an object's qualified name and drop its kind segment, such as ``views``.

    The kind is the eighth slash-separated segment. Returns null if no segment follows it.
    """
    segments = split(lower(name), "/", 9)
    return when(
        size(segments) == 9, concat_ws("/", F.slice(segments, 1, 7), get(segments, 8))
    )
