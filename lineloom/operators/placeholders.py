"""Replace the placeholder GUIDs of published processes with catalog-assigned GUIDs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, struct, when

from lineloom.functions.identity import PROCESS_TYPES, is_placeholder
from lineloom.functions.times import descending_time_key
from lineloom.operators.processes import endpoint_columns
from lineloom.operators.reconcile import filter_new_processes
from lineloom.schemas import ENTITY_KEY


def adopt_guids(entities: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert process CREATE events from the change feed into the catalog copy.

    The latest event per key is used, with ties broken by smallest GUID. A published process takes
    that GUID and keeps its endpoints; a new key is inserted without endpoints. Both are marked
    ``announced`` and store the event time, so a late-arriving event can overwrite them only if it
    takes precedence under the same ordering.
    """
    latest_events = _get_latest_create_events(changes)
    is_updatable = is_placeholder(col("guid")) | col("announced").eqNullSafe(True)
    should_update = isnotnull("winner") & (
        is_placeholder(col("guid"))
        | (col("winner.rank") < _recency_sort_key("updated_at"))
    )
    event_values = {
        "guid": col("winner.rank.guid"),
        "name": coalesce("winner.name", "name"),
        "updated_at": col("winner.changed_at"),
        "announced": lit(True),
    }
    conditional_updates = {
        name: when(should_update, value).otherwise(col(name))
        for name, value in event_values.items()
    }
    updated = (
        entities.filter(is_updatable)
        .join(latest_events, ENTITY_KEY, "left")
        .withColumns(conditional_updates)
        .drop("winner")
    )
    unmatched_events = filter_new_processes(latest_events, entities).withColumn(
        "name", col("winner.name")
    )
    # Skip GUIDs that already exist under another key: those entities were renamed after creation.
    inserted = (
        unmatched_events.withColumns(event_values)
        .drop("winner")
        .join(entities, "guid", "left_anti")
    )
    unchanged = entities.filter(~is_updatable).join(
        updated.select("guid"), "guid", "left_anti"
    )
    return unchanged.unionByName(updated).unionByName(
        inserted, allowMissingColumns=True
    )


def get_guid_states(entities: DataFrame) -> DataFrame:
    """Return the GUID state of each process.

    A process is ``pending`` if its GUID is a placeholder, ``unmatched`` if it has no endpoints,
    and ``confirmed`` otherwise.
    """
    is_pending = is_placeholder(col("guid"))
    state = (
        when(is_pending, "pending")
        .when(isnull("inputs"), "unmatched")
        .otherwise("confirmed")
    )
    return entities.filter(col("type_name").isin(PROCESS_TYPES)).select(
        *ENTITY_KEY,
        state.alias("guid_state"),
        when(~is_pending, col("guid")).alias("catalog_guid"),
        *endpoint_columns("qualified_name"),
    )


def _get_latest_create_events(changes: DataFrame) -> DataFrame:
    is_process_create = (col("change_type") == "CREATE") & col("type_name").isin(
        PROCESS_TYPES
    )
    latest_event = F.min(
        struct(_recency_sort_key("changed_at").alias("rank"), "changed_at", "name")
    )
    create_events = changes.filter(is_process_create & isnotnull("qualified_name"))
    return create_events.groupBy(*ENTITY_KEY).agg(latest_event.alias("winner"))


def _recency_sort_key(time_column: str) -> Column:
    return struct(descending_time_key(time_column).alias("age"), "guid")
