"""Table-to-table edges observed in the access log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct, when

from lineloom.functions.names import is_denied, split_name
from lineloom.functions.text import matches, may_match
from lineloom.operators.flows import get_distinct_flows, filter_flow_records
from lineloom.rules import DEFAULT_RULES, LineageRules
from lineloom.schemas import EDGE_COLUMNS, FLOW_COLUMNS, LINK_COLUMNS

# Constant values for all observed edges. The URL is the literal string "NULL", not a SQL null.
OBSERVED_EDGE_DEFAULTS = {
    "referenced_object_domain": "TABLE",
    "referencing_object_domain": "TABLE",
    "stage_url": "NULL",
    "dependency_type": "BY_NAME",
}


def build_observed_edges(
    history: DataFrame, rules: LineageRules = DEFAULT_RULES
) -> DataFrame:
    """Build the distinct edges observed in the access log."""
    return build_raw_observed_edges(history, rules).distinct()


def build_raw_observed_edges(history: DataFrame, rules: LineageRules) -> DataFrame:
    """Build one edge per flow that passes the lineage rules.

    Flows that differ only in discarded name parts produce duplicate edges.

    The log is by far the largest input and repeats the same flows daily. It is scanned once, with
    a two-column projection and a prefix filter, and deduplicated map-side. Pattern matching and
    name splitting run only on the distinct flows.
    """
    prefiltered = history.filter(
        may_match(col("source_object_name"), rules.source_pattern)
    )
    # Exploding a single-element array acts as an optimizer barrier: it prevents the later steps
    # from being pushed down below the deduplication.
    flows = get_distinct_flows(prefiltered).select(inline(array(struct(*FLOW_COLUMNS))))
    return tag_observed(extract_lineage_records(flows, rules))


def extract_lineage_records(
    history: DataFrame, rules: LineageRules = DEFAULT_RULES
) -> DataFrame:
    """Filter records by the lineage rules and split their names. Supports batch and streaming."""
    return split_names(
        drop_denied_records(
            filter_allowed_sources(filter_flow_records(history), rules), rules
        )
    )


def filter_allowed_sources(
    history: DataFrame, rules: LineageRules = DEFAULT_RULES
) -> DataFrame:
    """Keep records that read a production object, regardless of the target."""
    return history.filter(matches(col("source_object_name"), rules.source_pattern))


def drop_denied_records(
    history: DataFrame, rules: LineageRules = DEFAULT_RULES
) -> DataFrame:
    """Drop records whose source or target name matches a deny pattern."""
    source, target = map(col, FLOW_COLUMNS)
    return history.filter(~is_denied(source, rules) & ~is_denied(target, rules))


def split_names(history: DataFrame) -> DataFrame:
    """Split the source and target names into database, schema and object columns."""
    name_parts = [part for name in FLOW_COLUMNS for part in split_name(col(name))]
    return history.withColumns(dict(zip(LINK_COLUMNS, name_parts, strict=True)))


def tag_observed(links: DataFrame) -> DataFrame:
    """Extend the six name columns to the edge schema using the observed edge defaults.

    The log has no domains, so both endpoints are treated as tables.
    """
    default_columns = {
        name: lit(value) for name, value in OBSERVED_EDGE_DEFAULTS.items()
    }
    return links.withColumns(default_columns).select(*EDGE_COLUMNS)


def audit_filters(history: DataFrame, rules: LineageRules = DEFAULT_RULES) -> DataFrame:
    """Count records and name pairs by the first rule that drops them, or ``kept`` if none does.

    The rules are evaluated once per distinct pair of names rather than once per record.
    """
    source, target = map(col, FLOW_COLUMNS)
    reason = (
        when(source.isNull(), "no_source")
        .when(target.isNull(), "no_target")
        .when(source == target, "self_loop")
        .when(~matches(source, rules.source_pattern), "source_prefix")
    )
    for label, pattern in rules.deny_patterns:
        reason = reason.when(matches(source, pattern) | matches(target, pattern), label)
    return (
        history.groupBy(*FLOW_COLUMNS)
        .count()
        .groupBy(reason.otherwise("kept").alias("reason"))
        .agg(F.sum("count").alias("records"), count("*").alias("name_pairs"))
    )
