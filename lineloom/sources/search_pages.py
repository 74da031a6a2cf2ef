"""Parse raw JSON responses from the catalog search service."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    regexp_replace,
    struct,
    when,
    zip_with,
)

from lineloom.schemas import string_fields_ddl

PAGE_SCHEMA = "value: array<string>"
HIT_FIELDS = {
    "guid": "id",
    "type_name": "entityType",
    "qualified_name": "qualifiedName",
    "name": "name",
}
HIT_SCHEMA = string_fields_ddl(list(HIT_FIELDS.values()))
QUOTE_ESCAPE_PATTERN = r'\\(\\|"|u0022)'
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unparsed",
}


def parse_page_items(pages: DataFrame) -> DataFrame:
    """Explode pages into one row per item, with a single row for each malformed page.

    ``problem`` is null for a valid hit. Otherwise it is ``unreadable_page`` or ``hit_without_id``,
    and ``raw`` contains the rejected text.
    """
    is_parsed = isnotnull("items")
    hit = when(
        col("item.is_object"), from_json("item.text", HIT_SCHEMA, STRICT_JSON_OPTIONS)
    )
    problem = when(~col("readable"), "unreadable_page").when(
        isnull("guid"), "hit_without_id"
    )
    raw_text = when(isnotnull("problem"), coalesce("unreadable_body", "item.text"))
    return (
        pages.withColumn("items", _parse_items(col("body")))
        .withColumns(
            {"readable": is_parsed, "unreadable_body": when(~is_parsed, col("body"))}
        )
        .select("*", posexplode_outer("items").alias("position", "item"))
        .filter(~col("readable") | isnotnull("position"))
        .withColumn("hit", hit)
        .withColumns(
            {column: col("hit")[field] for column, field in HIT_FIELDS.items()}
        )
        .withColumn("problem", problem)
        .select(
            "page_id",
            "fetched_at",
            "position",
            *HIT_FIELDS,
            "problem",
            raw_text.alias("raw"),
        )
    )


def select_hits(items: DataFrame) -> DataFrame:
    """Return the valid hits: items that are JSON objects with an ID."""
    return items.filter(isnull("problem")).drop("problem", "raw")


def select_rejects(items: DataFrame) -> DataFrame:
    """Return malformed pages and items without an ID."""
    return items.filter(isnotnull("problem")).select(
        "page_id", "position", "problem", "raw"
    )


def get_latest_hits(items: DataFrame) -> DataFrame:
    """Return the latest hit and the total hit count for each entity."""
    value_columns = ["type_name", "qualified_name", "name"]
    latest = F.max(struct("fetched_at", "page_id", "position", *value_columns))
    return (
        select_hits(items)
        .groupBy("guid")
        .agg(
            *[latest[name].alias(name) for name in value_columns],
            latest["fetched_at"].alias("last_seen"),
            count("*").alias("sightings"),
        )
    )


def _parse_items(body: Column) -> Column:
    """Parse a page into ``(text, is_object)`` structs, or return null if it is malformed.

    Items are parsed as strings so that one bad item cannot invalidate its page. A string item can
    then look like an object, but its quotes are always escaped in the body. After masking escaped
    quotes, only real objects with fields still contain any, and these are flagged ``is_object``.
    """

    def build_item(text: Column, masked_text: Column) -> Column:
        is_object = masked_text.startswith("{") & masked_text.contains('"')
        return struct(text.alias("text"), is_object.alias("is_object"))

    masked_body = regexp_replace(body, QUOTE_ESCAPE_PATTERN, "_")
    return zip_with(
        _extract_raw_items(body), _extract_raw_items(masked_body), build_item
    )


def _extract_raw_items(body: Column) -> Column:
    """Return the ``value`` array if the body is exactly one well-formed JSON object, else null.

    Spark's parser stops after the first value and ignores trailing content. To detect that, the
    body is wrapped in an array, followed by a sentinel that must parse as the second element.
    The array and sentinel use a random key so that the body cannot collide with them.
    """
    sentinel = f"k{uuid.uuid4().hex}"
    wrapped = concat(lit(f'{{"{sentinel}":['), body, lit(f',{{"{sentinel}":true}}]}}'))
    schema = (
        f"{sentinel} array<struct<{PAGE_SCHEMA}, {sentinel}: boolean>>, unparsed string"
    )
    parsed = array(from_json(wrapped, schema, STRICT_JSON_OPTIONS))
    valid = F.filter(
        parsed, lambda x: x["unparsed"].isNull() & get(x[sentinel], 1)[sentinel]
    )
    return get(get(valid, 0)[sentinel], 0)["value"]
