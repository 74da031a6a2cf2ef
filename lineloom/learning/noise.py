"""Classify objects as scratch, backup or tracking data that should be excluded from lineage."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    log1p,
    regexp_extract_all,
    struct,
    substring_index,
    translate,
    trim,
    try_element_at,
    upper,
    when,
    zeroifnull,
)

from lineloom.functions.names import extract_database, strip_quotes
from lineloom.functions.times import DAY, elapsed
from lineloom.learning.classifier import Classifier, EvaluationResult
from lineloom.operators.usage import explode_object_accesses
from lineloom.schemas import FLOW_COLUMNS
from lineloom.scratch import materialize


def classify_noise(
    history: DataFrame, reviews: DataFrame, test_start: datetime, model_dir: str
) -> EvaluationResult:
    """Score every object in the access log from its name tokens and usage features.

    Objects whose latest label predates ``test_start`` form the training set, and the other labelled
    objects form the test set. The model is saved to a new directory and reloaded for scoring.
    """
    features = _usage_features(history)
    feature_columns = [name for name in features.columns if name != "object_name"]
    split = (
        when(isnull("label"), "unlabelled")
        .when(col("reviewed_at") < test_start, "train")
        .otherwise("test")
    )
    dataset = materialize(
        features.join(_get_latest_labels(reviews), "object_name", "left").withColumns(
            {"data_split": split, "words": _tokenize_name(col("object_name"))}
        )
    )
    model = Classifier(model_dir, feature_columns, "words")
    model.train(dataset.filter(col("data_split") == "train"))
    scored = model.score(dataset)
    return EvaluationResult(
        scored.select("object_name", "data_split", col("score").alias("noise_score")),
        model.evaluate(scored.filter(col("data_split") == "test")),
    )


def _get_latest_labels(reviews: DataFrame) -> DataFrame:
    latest = F.max(struct("reviewed_at", "review_id", "is_noise"))
    return (
        reviews.filter(isnotnull("is_noise"))
        .groupBy("object_name")
        .agg(
            latest["is_noise"].alias("label"),
            latest["reviewed_at"].alias("reviewed_at"),
        )
    )


def _usage_features(history: DataFrame) -> DataFrame:
    """Compute log-scaled access counts, source and target counts, and days in use per object."""
    pair_stats = history.groupBy(*FLOW_COLUMNS).agg(
        count("*").alias("records"),
        F.min("query_start_time").alias("first"),
        F.max("query_start_time").alias("last"),
    )
    is_write = col("is_write")
    has_partner = isnotnull("partner")
    aggregations = {
        "plain_reads": F.sum(when(~is_write & ~has_partner, col("records"))),
        "feeding_reads": F.sum(when(~is_write & has_partner, col("records"))),
        "file_loads": F.sum(when(is_write & ~has_partner, col("records"))),
        "fed_writes": F.sum(when(is_write & has_partner, col("records"))),
        "sources": count_if(is_write & has_partner),
        "targets": count_if(~is_write & has_partner),
        "days_in_use": elapsed(F.min("first"), F.max("last"), DAY),
    }
    return (
        explode_object_accesses(pair_stats)
        .groupBy("object_name")
        .agg(
            *[
                log1p(zeroifnull(expr)).alias(name)
                for name, expr in aggregations.items()
            ]
        )
    )


def _tokenize_name(name: Column) -> Column:
    """Tokenize the unqualified name with digits masked; add database, first and last token tags."""
    normalized = translate(upper(strip_quotes(name)), "123456789", "000000000")
    tokens = regexp_extract_all(
        substring_index(normalized, ".", -1), lit(r"(\p{L}+|0+)")
    )
    tagged_tokens = [
        concat(lit("database:"), trim(extract_database(normalized))),
        concat(lit("first:"), try_element_at(tokens, lit(1))),
        concat(lit("last:"), try_element_at(tokens, lit(-1))),
    ]
    return concat(tokens, array_compact(array(*tagged_tokens)))
