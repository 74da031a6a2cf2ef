"""Build per-user baselines from the access log and flag anomalous statements.

A baseline is the fraction of a user's active days on which each feature value occurred: source
schema or object, target database or object, or approximate hour. Days are counted rather than
statements, so a burst of anomalous statements in one night cannot skew its own baseline.

The log is first aggregated into patterns of user, source, target and hour. Baselines are built
and applied on those, and only the few anomalous patterns are joined back to their statements.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    call_function,
    col,
    concat_ws,
    inline,
    lit,
    log2,
    pmod,
    some,
    struct,
    when,
)

from lineloom.functions.names import extract_database, schema_path
from lineloom.functions.times import DAY, HOUR, time_bucket
from lineloom.operators.flows import filter_flow_records
from lineloom.scaling.joins import Sized, lookup_join
from lineloom.schemas import FLOW_COLUMNS
from lineloom.scratch import materialize

FEATURES = ["source_schema", "source", "target_database", "target", "hour"]
PATTERN_KEY = ["user_name", *FLOW_COLUMNS, "hour"]
USER_FEATURE_KEY = ["user_name", "trait", "value"]
DAYS_PER_WORD = 64


def detect_anomalous_statements(
    history: DataFrame, min_surprisal: float = 18.0
) -> DataFrame:
    """Return each statement's most anomalous flow, if it scores at least ``min_surprisal`` bits.

    The score sums the surprisal of the flow's five features for its user. A value seen on one
    day in 64 contributes 6 bits, so the default requires about three novel values at once;
    ``novel_traits`` lists the features whose value was seen on no other day. Users with little
    history cannot score highly. Statements with a null user are treated as one system user.
    """
    records = history.withColumn(
        "hour", pmod(time_bucket("query_start_time", HOUR), 24)
    )
    day_bitmaps = materialize(_build_day_bitmaps(records))
    patterns = filter_flow_records(day_bitmaps).select(*PATTERN_KEY).distinct()
    is_novel = col("days") == 1
    novel_features = [
        when(some(is_novel & (col("trait") == name)), name) for name in FEATURES
    ]
    anomalous_patterns = Sized.of(
        lookup_join(
            _explode_features(patterns),
            _build_user_baselines(day_bitmaps),
            USER_FEATURE_KEY,
        )
        .groupBy(*PATTERN_KEY)
        .agg(
            F.round(F.sum("bits"), 3).alias("surprise"),
            concat_ws(",", *novel_features).alias("novel_traits"),
        )
        .filter(col("surprise") >= min_surprisal)
    )
    statement_key = ["query_id", "query_start_time", "user_name"]
    return (
        lookup_join(
            filter_flow_records(records), anomalous_patterns.for_join(), PATTERN_KEY
        )
        .groupBy(*statement_key)
        .agg(F.max(struct("surprise", "novel_traits", *FLOW_COLUMNS)).alias("oddest"))
        .select(*statement_key, "oddest.*")
    )


def _build_day_bitmaps(records: DataFrame) -> DataFrame:
    """Encode each pattern's active days as bitmaps, one bit per day, to make unions cheap."""
    bit_index = pmod(time_bucket("query_start_time", DAY), DAYS_PER_WORD).cast("int")
    bit_mask = call_function("shiftleft", lit(1).cast("long"), bit_index)
    word_index = time_bucket("query_start_time", DAYS_PER_WORD * DAY).alias("word")
    return records.groupBy(*PATTERN_KEY, word_index).agg(
        bit_or(bit_mask).alias("day_bits")
    )


def _build_user_baselines(day_bitmaps: DataFrame) -> DataFrame:
    """Compute the distinct ``days`` and the surprisal in ``bits`` per user, feature and value.

    Activity also counts for the adjacent hours, so slight schedule drift is not flagged.
    """
    adjacent_hours = [
        _feature_struct("hour", pmod(col("hour") + offset, 24)) for offset in (-1, 1)
    ]
    feature_days = _count_days(
        _explode_features(day_bitmaps, *adjacent_hours), USER_FEATURE_KEY, "days"
    )
    active_days = _count_days(day_bitmaps, ["user_name"], "active_days")
    return lookup_join(feature_days, active_days, ["user_name"]).select(
        *USER_FEATURE_KEY, "days", log2(col("active_days") / col("days")).alias("bits")
    )


def _count_days(
    day_bitmaps: DataFrame, keys: list[str], output_column: str
) -> DataFrame:
    per_word = day_bitmaps.groupBy(*keys, "word").agg(
        bit_count(bit_or("day_bits")).alias(output_column)
    )
    return per_word.groupBy(*keys).agg(F.sum(output_column).alias(output_column))


def _explode_features(patterns: DataFrame, *extra_features: Column) -> DataFrame:
    """Explode each pattern into one row per non-null feature."""
    source, target = map(col, FLOW_COLUMNS)
    values = [
        schema_path(source),
        source,
        extract_database(target),
        target,
        col("hour"),
    ]
    features = [
        _feature_struct(name, value)
        for name, value in zip(FEATURES, values, strict=True)
    ]
    return patterns.select("*", inline(array(*features, *extra_features))).dropna(
        subset=["value"]
    )


def _feature_struct(name: str, value: Column) -> Column:
    return struct(lit(name).alias("trait"), value.cast("string").alias("value"))
