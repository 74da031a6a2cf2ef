"""Apply the catalog change feed, handling late, duplicate and out-of-order events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, when

CHANGE_TYPES = ["CREATE", "UPDATE", "DELETE"]
CHANGE_VALUE_COLUMNS = ["type_name", "qualified_name", "name"]


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change per entity by timestamp, then id. Supports batch and streaming."""
    change = struct(
        "changed_at",
        "change_id",
        (col("change_type") == "DELETE").alias("is_deleted"),
        *CHANGE_VALUE_COLUMNS,
    )
    return (
        changes.filter(col("change_type").isin(CHANGE_TYPES))
        .groupBy("guid")
        .agg(F.max(change).alias("change"))
        .select("guid", "change.*")
    )


def merge_changes(catalog: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply upserts and deletes, marking each entity ``inserted``, ``updated`` or ``kept``.

    A change is applied only if it is newer than the entity. The feed does not include inputs,
    outputs or classifications, so those columns are left unchanged.
    """
    latest_changes = get_latest_changes(changes).select(
        "guid",
        struct("changed_at", "is_deleted", *CHANGE_VALUE_COLUMNS).alias("change"),
    )
    is_new = isnull("updated_at")
    should_apply = is_new | coalesce(
        col("change.changed_at") > col("updated_at"), lit(False)
    )
    column_to_field = {
        **{name: name for name in CHANGE_VALUE_COLUMNS},
        "updated_at": "changed_at",
    }
    merged_columns = {
        column: when(should_apply, col("change")[field]).otherwise(col(column))
        for column, field in column_to_field.items()
    }
    merge_result = (
        when(is_new, "inserted").when(should_apply, "updated").otherwise("kept")
    )
    return (
        catalog.join(latest_changes, "guid", "full")
        .filter(~(should_apply & col("change.is_deleted")))
        .withColumns({**merged_columns, "merge_result": merge_result})
        .drop("change")
    )
