"""Materialise intermediate results in shared storage, so that they survive executor loss."""

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from lineloom.errors import SettingsError

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names, made ready for checkpoints.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    )
    if not checkpoint_dir:
        if context.master.partition("[")[0] != "local":
            raise SettingsError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="lineloom-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{ensure_checkpoint_dir(spark)}/lineloom/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and truncate their lineage with a reliable checkpoint."""
    ensure_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_measured(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialise ``rows`` and collect the named aggregate metrics in the same pass."""
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(rows.observe(observation, *metric_exprs)), observation.get


def materialize_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialise ``rows`` and count them in the same pass."""
    materialized, metrics = materialize_measured(rows, rows=count("*"))
    return materialized, metrics["rows"]


def materialize_as_parquet(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``rows`` as a new Parquet table and read them back.

    Unlike a checkpoint, a table gives the optimiser an accurate size and allows column pruning.
    """
    spark = rows.sparkSession
    path = path or new_scratch_path(spark, "table")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
