"""Predict which flows will run again, to distinguish recurring lineage from one-off copies."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_distinct,
    count_if,
    lit,
    log1p,
    some,
    try_divide,
    when,
    zeroifnull,
)

from lineloom.functions.times import elapsed
from lineloom.learning.classifier import Classifier, EvaluationResult
from lineloom.operators.flows import filter_flow_records
from lineloom.schemas import FLOW_COLUMNS
from lineloom.scratch import materialize


def forecast_recurrence(
    history: DataFrame,
    cutoff: datetime,
    model_dir: str,
    horizon: timedelta = timedelta(days=7),
) -> EvaluationResult:
    """Predict the probability that each flow seen before ``cutoff`` recurs within ``horizon``.

    The model is trained on features as of one horizon earlier, whose labels are known at the
    cutoff. Records at or after the cutoff are used only for ``recurred`` and for evaluation.
    """
    start_time = col("query_start_time")
    # Period 0 is the forecast window, period 1 the last before the cutoff, and so on backwards.
    period = ceil(elapsed(start_time, lit(cutoff), horizon)).alias("period")
    records = filter_flow_records(history).filter(start_time < cutoff + horizon)
    periods = materialize(
        records.groupBy(*FLOW_COLUMNS, period).agg(
            F.min(start_time).alias("first_run"), F.max(start_time).alias("last_run")
        )
    )
    training = _flows_as_of(periods, cutoff, horizon, periods_back=1)
    feature_columns = [
        name for name in training.columns if name not in (*FLOW_COLUMNS, "label")
    ]
    model = Classifier(model_dir, feature_columns)
    model.train(training)
    scored = materialize(
        model.score(_flows_as_of(periods, cutoff, horizon, periods_back=0))
    )

    past_counts = (
        records.filter(start_time < cutoff)
        .groupBy(*FLOW_COLUMNS)
        .agg(count_distinct("query_id").alias("past_statements"))
    )
    forecasts = scored.select(
        *FLOW_COLUMNS, col("label").alias("recurred"), col("score").alias("probability")
    )
    return EvaluationResult(
        past_counts.join(forecasts, FLOW_COLUMNS), model.evaluate(scored)
    )


def _flows_as_of(
    periods: DataFrame, cutoff: datetime, horizon: timedelta, periods_back: int
) -> DataFrame:
    """Build flow features and recurrence labels as of ``periods_back`` periods before the cutoff."""
    lag = col("period") - periods_back
    flows = (
        periods.groupBy(*FLOW_COLUMNS)
        .agg(
            some(lag == 0).alias("label"),
            count_if(lag > 0).alias("active_periods"),
            count_if(lag == 1).alias("ran_last_period"),
            count_if(lag == 2).alias("ran_period_before"),
            F.min(when(lag > 0, col("first_run"))).alias("first_run"),
            F.max(when(lag > 0, col("last_run"))).alias("last_run"),
        )
        .filter(col("active_periods") > 0)
    )
    features = _recurrence_features(cutoff - periods_back * horizon, horizon)
    return flows.withColumns(features).drop("active_periods", "first_run", "last_run")


def _recurrence_features(as_of: datetime, horizon: timedelta) -> dict[str, Column]:
    """Return regularity and recency features, with all durations in units of ``horizon``."""
    active_periods = col("active_periods")
    idle_time = elapsed("last_run", lit(as_of), horizon)
    lifetime = elapsed("first_run", "last_run", horizon)
    mean_interval = try_divide(lifetime, active_periods - 1)
    return {
        "idle": log1p(idle_time),
        "lifetime": log1p(lifetime),
        "steadiness": active_periods / (lifetime + idle_time + 1),
        "has_repeated": (active_periods > 1).cast("double"),
        "is_established": (active_periods > 2).cast("double"),
        "is_due": zeroifnull((mean_interval - idle_time).between(0, 1).cast("double")),
    }
