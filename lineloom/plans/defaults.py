"""Default parameters shared by plans, and a temporary catalog copy that they can modify."""

from pyspark.sql import SparkSession

from lineloom.scratch import new_scratch_path
from lineloom.sinks.catalog import CatalogReplica

HOST = "wh.example"
FOCUS_OBJECT_NAME = "REFERENTIAL_VIDEO"
KEY_TABLE = "PRD_RAW.SHARED.REFERENTIAL_VIDEO"
REPORTING_HOST = "https://bi.example"


def create_catalog_copy(spark: SparkSession, tables: str) -> CatalogReplica:
    """Create an unmodified replica of the catalog export, backed by a new scratch path."""
    return CatalogReplica(spark, tables, new_scratch_path(spark, "catalog"))
