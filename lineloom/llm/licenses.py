"""Detect license notices with a trained paragraph classifier, using only DataFrame operations.

A multinomial logistic regression over sparse word n-grams labels each paragraph with a license
family or ``unknown``. A prediction is confirmed only if the paragraph also matches one of that
family's templates.

The model is a small lookup table of n-grams. Joining to it filters out nearly all corpus n-grams
before the first shuffle, so only the few paragraphs with an in-vocabulary n-gram are aggregated.
"""

import logging
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    array_position,
    array_remove,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    element_at,
    exp,
    explode,
    explode_outer,
    get,
    lit,
    log,
    lower,
    pmod,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from lineloom.errors import require_positive
from lineloom.llm import license_templates
from lineloom.llm.corpus import to_keyed_records, text_or_empty
from lineloom.llm.license_templates import UNKNOWN, TrainingExample
from lineloom.llm.samples import bounded_sample
from lineloom.scaling.joins import Sized
from lineloom.scratch import materialize
from lineloom.sources.literals import create_literal_df

logger = logging.getLogger(__name__)

# Split paragraphs on blank lines and on newlines that are not from word wrapping: those after
# sentence-ending punctuation, or after a line longer than any plausible wrap width.
PARAGRAPH_BREAK = r"\n(?:\s*\n|(?<=[.!?][\p{Punct} \r]{0,4}\n)|(?<=[^\n]{160}\n))"
WORD_BREAK = r"[^\p{L}\p{N}]+"
FUNCTION_WORDS = "a|an|and|are|as|at|be|for|in|is|it|of|on|or|that|the|this|to|was|with"

BACKGROUND_PARAGRAPHS = 2000
MIN_SIMILARITY = 0.6
VARIANTS = 4
DROPOUT_MODULUS = 6
REGULARIZATION = 0.003
MAX_ITERATIONS = 200
TEMPERATURES = [0.25, 0.35, 0.5, 0.7, 1.0, 1.4, 2.0, 3.0]
UNKNOWN_SHIFTS = [step / 2 for step in range(-6, 7)]


@dataclass(frozen=True)
class LicenseModel:
    """Calibrated license classifier and its templates. ``families`` starts with ``unknown``.

    ``weights`` maps each ``gram`` to a ``weights`` array with one coefficient per family.
    ``templates`` has a row per ``family``, ``template`` and ``gram``, where ``share`` is the
    n-gram's normalized weight within the template.
    """

    families: list[str]
    intercepts: list[float]
    weights: Sized
    templates: Sized


def train_license_model(
    docs: DataFrame, max_background_paragraphs: int = BACKGROUND_PARAGRAPHS
) -> LicenseModel:
    """Train a classifier on license templates, with hard negatives and corpus text as ``unknown``.

    Samples up to ``max_background_paragraphs`` paragraphs and drops any that match a template.
    A quarter of the examples is held out for probability calibration. The corpus may be empty.
    """
    require_positive(background=max_background_paragraphs)
    spark = docs.sparkSession
    families = [
        UNKNOWN,
        *sorted({family for family, _ in license_templates.templates()}),
    ]
    templates = _compute_template_weights(
        _extract_example_ngrams(spark, license_templates.templates())
    )
    base_examples = _extract_example_ngrams(
        spark, license_templates.build_training_examples()
    )
    vectorizer = CountVectorizer(
        inputCol="grams", outputCol="features", binary=True
    ).fit(base_examples)
    examples = _augment_with_dropout(base_examples).unionByName(
        _sample_background(docs, templates, max_background_paragraphs)
    )
    label = (
        (array_position(lit(families), col("family")) - 1).cast("int").alias("label")
    )
    examples = vectorizer.transform(examples).select("features", label, "held_back")
    examples = materialize(
        examples.repartition(1).sortWithinPartitions(*examples.columns)
    )
    estimator = LogisticRegression(
        regParam=REGULARIZATION, maxIter=MAX_ITERATIONS, tol=1e-3
    )
    lr_model = estimator.fit(examples.filter(~col("held_back")))
    if lr_model.summary.totalIterations >= MAX_ITERATIONS:
        logger.warning(
            "the licence classifier had not converged after %d steps", MAX_ITERATIONS
        )
    temperature, unknown_shift = _fit_calibration(
        lr_model.transform(examples.filter("held_back"))
    )
    coefficients = (lr_model.coefficientMatrix.toArray() / temperature).T.tolist()
    rows = [
        {"gram": ngram, "weights": coefs}
        for ngram, coefs in zip(vectorizer.vocabulary, coefficients)
    ]
    weights = create_literal_df(spark, rows, "gram string, weights array<double>")
    intercepts = (lr_model.interceptVector.toArray() / temperature).tolist()
    intercepts[0] += unknown_shift
    return LicenseModel(families, intercepts, Sized.of(weights), templates)


def scan_licenses(
    docs: DataFrame, model: LicenseModel, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Return ``doc_id``, ``license``, ``probability``, ``families`` and ``findings`` for each row.

    Each finding holds a zero-based ``paragraph`` index, the predicted ``family`` and its
    ``probability``, the closest ``template`` and its ``similarity``, and a ``confirmed`` flag set
    when that meets ``min_similarity``. ``families`` lists the confirmed families in document order.
    ``license`` is the most probable of them, with ties going to the earliest. If none is confirmed,
    it is ``unknown`` with a null probability.

    Text is never truncated. Null or empty text has no findings. Duplicate rows and rows with null
    ids each get their own result, and empty input yields empty output.
    """
    keyed_docs = to_keyed_records(docs, text=text_or_empty())
    predictions = _predict_families(_extract_paragraph_ngrams(keyed_docs), model)
    matches = _match_templates(predictions, model.templates, ["family", "gram"])
    is_confirmed = (col("similarity") >= min_similarity).alias("confirmed")
    finding = struct(
        "paragraph", "family", "probability", "template", "similarity", is_confirmed
    )
    findings_by_doc = matches.groupBy("key").agg(
        sort_array(collect_list(finding)).alias("findings")
    )
    findings = coalesce("findings", array())
    confirmed = F.filter(findings, lambda x: x["confirmed"])
    max_probability = array_max(confirmed["probability"])
    top_finding = get(
        confirmed,
        array_position(confirmed["probability"], max_probability).cast("int") - 1,
    )
    return keyed_docs.join(findings_by_doc, "key", "left").select(
        col("key.id").alias("doc_id"),
        coalesce(top_finding["family"], lit(UNKNOWN)).alias("license"),
        max_probability.alias("probability"),
        array_distinct(confirmed["family"]).alias("families"),
        findings.alias("findings"),
    )


def _extract_paragraph_ngrams(keyed_docs: DataFrame) -> DataFrame:
    """Extract word unigrams and bigrams as ``grams`` for each ``key`` and ``paragraph`` index."""
    paragraphs = posexplode_outer(split("text", PARAGRAPH_BREAK)).alias(
        "paragraph", "text"
    )
    words = array_remove(split(lower("text"), WORD_BREAK), "").alias("words")
    next_words = F.slice("words", 2, size("words"))
    bigrams = zip_with(
        "words", next_words, lambda word, next_word: concat_ws(" ", word, next_word)
    )
    tokenized = keyed_docs.select("key", paragraphs).select("key", "paragraph", words)
    return tokenized.select("key", "paragraph", concat("words", bigrams).alias("grams"))


def _extract_example_ngrams(
    spark: SparkSession, examples: list[TrainingExample]
) -> DataFrame:
    """Return each example's ``family``, ``text`` and distinct n-grams without stop words."""
    rows = [{"key": example._asdict(), "text": example.text} for example in examples]
    texts = create_literal_df(
        spark, rows, "key struct<family string, text string>, text string"
    )
    stop_word_pattern = f"(^| )({FUNCTION_WORDS})( |$)"
    filtered_ngrams = F.filter(
        array_distinct("grams"), lambda ngram: ~ngram.rlike(stop_word_pattern)
    )
    return _extract_paragraph_ngrams(texts).select(
        "key.*", filtered_ngrams.alias("grams")
    )


def _compute_template_weights(templates: DataFrame) -> Sized:
    """Weight template n-grams by rarity across families, so that license names count the most."""
    ngrams = templates.select("family", "text", explode("grams"))
    ngrams = ngrams.toDF("family", "template", "gram").coalesce(1)
    rarity = 1 / sqrt(size(collect_set("family").over(Window.partitionBy("gram"))))
    normalized_weight = col("share") / F.sum("share").over(
        Window.partitionBy("template")
    )
    return Sized.of(
        ngrams.withColumn("share", rarity).withColumn("share", normalized_weight)
    )


def _match_templates(
    paragraphs: DataFrame, templates: Sized, join_keys: list[str]
) -> DataFrame:
    """Replace ``grams`` with the best ``template`` and its ``similarity`` (weighted coverage)."""
    group_cols = [name for name in paragraphs.columns if name != "grams"]
    ngrams = paragraphs.select(
        *group_cols, explode_outer(array_distinct("grams")).alias("gram")
    )
    similarities = (
        ngrams.join(templates.for_join(), join_keys, "left")
        .groupBy(*group_cols, "template")
        .agg(F.round(zeroifnull(F.sum("share")), 6).alias("similarity"))
    )
    best_match = F.max(struct("similarity", "template")).alias("closest")
    return (
        similarities.groupBy(*group_cols)
        .agg(best_match)
        .select(*group_cols, "closest.*")
    )


def _augment_with_dropout(examples: DataFrame) -> DataFrame:
    """Return each example plus variants with some n-grams dropped to simulate paraphrasing."""

    def should_keep(ngram: Column) -> Column:
        hash_bucket = pmod(xxhash64("text", "variant", ngram), DROPOUT_MODULUS)
        return (col("variant") == 1) | (hash_bucket > 0)

    variants = examples.withColumn("variant", explode(sequence(lit(1), lit(VARIANTS))))
    is_holdout = (col("variant") == VARIANTS).alias("held_back")
    return variants.select(
        "family", F.filter("grams", should_keep).alias("grams"), is_holdout
    )


def _sample_background(docs: DataFrame, templates: Sized, limit: int) -> DataFrame:
    """Sample corpus paragraphs that match no template and label them ``unknown``."""
    texts = docs.select(
        xxhash64(text_or_empty()).alias("key"), text_or_empty().alias("text")
    )
    sample_hash = xxhash64("key", "paragraph")
    paragraphs = _extract_paragraph_ngrams(
        bounded_sample(texts, ["key"], limit).distinct()
    )
    sampled = materialize(paragraphs.orderBy(sample_hash).limit(limit))
    matches = _match_templates(sampled.coalesce(1), templates, ["gram"])
    notices = matches.filter(col("similarity") >= MIN_SIMILARITY)
    is_holdout = (pmod(sample_hash, VARIANTS) == 0).alias("held_back")
    negatives = sampled.join(notices, ["key", "paragraph"], "left_anti")
    return negatives.select(lit(UNKNOWN).alias("family"), "grams", is_holdout)


def _fit_calibration(holdout: DataFrame) -> tuple[float, float]:
    """Grid search for the temperature and ``unknown`` shift that minimize holdout log loss."""

    def calibrate_logit(logit: Column, index: Column) -> Column:
        return logit / col("temperature") + when(index == 0, col("shift")).otherwise(0)

    trials = (
        holdout.select("label", vector_to_array(col("rawPrediction")).alias("logits"))
        .withColumn("temperature", explode(lit(TEMPERATURES)))
        .withColumn("shift", explode(lit(UNKNOWN_SHIFTS)))
        .withColumn("logits", transform("logits", calibrate_logit))
    )
    log_loss = avg(log(_reciprocal_softmax(get("logits", col("label"))))).alias("loss")
    best_params = (
        trials.groupBy("temperature", "shift").agg(log_loss).orderBy("loss").first()
    )
    return best_params.temperature, best_params.shift


def _reciprocal_softmax(logit: Column) -> Column:
    """Compute the reciprocal of the softmax probability of ``logit`` within ``logits``."""
    return aggregate("logits", lit(0.0), lambda acc, x: acc + exp(x - logit))


def _predict_families(paragraphs: DataFrame, model: LicenseModel) -> DataFrame:
    """Return paragraphs classified as a known ``family``, with their in-vocabulary ``grams``."""
    ngrams = paragraphs.select("key", "paragraph", explode_outer("grams").alias("gram"))
    features = sort_array(collect_set(struct("gram", "weights"))).alias("features")
    logits = aggregate(
        "features.weights",
        lit(model.intercepts).cast("array<double>"),
        lambda acc, weights: zip_with(
            acc, weights, lambda total, weight: total + weight
        ),
    )
    max_logit = array_max("logits")
    family = element_at(
        lit(model.families), array_position("logits", max_logit).cast("int")
    )
    featurized = (
        ngrams.join(model.weights.for_join(), "gram")
        .groupBy("key", "paragraph")
        .agg(features)
    )
    predictions = featurized.withColumn("logits", logits).select(
        "key",
        "paragraph",
        family.alias("family"),
        (1 / _reciprocal_softmax(max_logit)).alias("probability"),
        col("features.gram").alias("grams"),
    )
    return predictions.filter(col("family") != UNKNOWN)
