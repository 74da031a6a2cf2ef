"""Plans that train a model and return its results. Holdout metrics are logged and saved."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from lineloom.learning import profiles
from lineloom.learning.habits import detect_anomalous_statements
from lineloom.learning.noise import classify_noise
from lineloom.learning.recurrence import forecast_recurrence
from lineloom.learning.suggestions import suggest_sources
from lineloom.plans.defaults import HOST
from lineloom.scratch import new_scratch_path
from lineloom.sources.tables import read_table


def noise_object_classifier(
    spark: SparkSession,
    tables: str,
    test_from: datetime = datetime(2025, 2, 17, tzinfo=UTC),
    model_folder: str | None = None,
) -> DataFrame:
    """Train on data stewards' labels and score each object for noise, to extend the deny rules."""
    history = read_table(spark, tables, "access_history")
    labels = read_table(spark, tables, "object_reviews")
    model_folder = model_folder or new_scratch_path(spark, "noise_model")
    return classify_noise(history, labels, test_from, model_folder).rows


def flow_recurrence_forecast(
    spark: SparkSession,
    tables: str,
    cutoff: datetime = datetime(2025, 2, 24, tzinfo=UTC),
) -> DataFrame:
    """Return each flow's probability of recurring in the week after ``cutoff``, and the outcome."""
    history = read_table(spark, tables, "access_history")
    return forecast_recurrence(
        history, cutoff, new_scratch_path(spark, "recurrence_model")
    ).rows


def usage_clusters(spark: SparkSession, tables: str, clusters: int = 6) -> DataFrame:
    """Cluster objects by usage profile to separate hubs, heavily used marts and inactive tables."""
    return profiles.cluster_usage_profiles(
        read_table(spark, tables, "access_history"), clusters
    )


def suggest_missing_lineage(
    spark: SparkSession, tables: str, host: str = HOST
) -> DataFrame:
    """Suggest the three most likely sources for each catalogued object with no upstream process."""
    table_names = ["catalog_entities", "access_history", "object_dependencies"]
    inputs = [read_table(spark, tables, name) for name in table_names]
    return suggest_sources(
        *inputs, host, new_scratch_path(spark, "suggestion_model")
    ).rows


def unusual_access(spark: SparkSession, tables: str) -> DataFrame:
    """Detect statements whose data flows or time of day are anomalous for their user."""
    return detect_anomalous_statements(read_table(spark, tables, "access_history"))
