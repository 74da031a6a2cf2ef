"""Suggest sources for catalogued objects that have no upstream process.

Two models, trained on objects with upstream processes, predict which sources appear in lineage.

The pair model scores pairs with direct evidence: a dependency declared in the warehouse, a flow in
the query log, or a matching name, such as a table shares with its stage or with its original in
another system. The schema model scores every source that feeds a schema, however rarely, once per
schema and target type. A pair takes the higher of its scores, so each object's top sources are
found exactly without joining it to all the sources of its schema.
"""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_size,
    array_union,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    desc,
    every,
    explode,
    isnotnull,
    isnull,
    least,
    lit,
    log,
    log1p,
    pmod,
    row_number,
    size,
    split,
    substring_index,
    translate,
    upper,
    when,
    xxhash64,
    zeroifnull,
)

from lineloom.functions import identity
from lineloom.functions.names import split_name, schema_path, strip_quotes
from lineloom.functions.times import DAY, elapsed
from lineloom.learning.classifier import Classifier, EvaluationResult
from lineloom.operators.flows import filter_flow_records
from lineloom.operators.reconcile import get_object_keys
from lineloom.scaling.joins import lookup_join, tiled_join
from lineloom.schemas import ENTITY_KEY, FLOW_COLUMNS
from lineloom.scratch import materialize

PAIR_KEY = ["source", "target"]
SOURCE_KEY = ["source_type_name", "source_qualified_name"]
TARGET_KEY = ["target_type_name", "target_qualified_name"]
LINK_KEY = ["source_qualified_name", "target_qualified_name"]
PEER_GROUP_KEY = ["schema", "target_type_name"]
EVIDENCE_COLUMNS = ["declared", "observed", "days_observed", "namesake"]
HOLDOUT_MODULUS = 5
# Placeholder database in the dotted name of an object outside the warehouse.
EXTERNAL = "outside"


def suggest_sources(
    catalog: DataFrame,
    history: DataFrame,
    dependencies: DataFrame,
    host: str,
    model_dir: str,
    top_k: int = 3,
) -> EvaluationResult:
    """Suggest the most likely sources for each warehouse object without upstream lineage."""
    objects = materialize(_warehouse_objects(catalog, host))
    sources = materialize(_as_sources(objects.unionByName(_external_objects(catalog))))
    lineage_targets, links = _known_lineage(catalog)
    targets = materialize(_as_targets(objects, lineage_targets))
    evidence = materialize(_direct_evidence(history, dependencies))
    pairs = materialize(
        _label_pairs(_build_candidate_pairs(evidence, sources, targets), links)
    )

    is_train = isnotnull("label") & ~col("held_out")
    feature_columns = [*EVIDENCE_COLUMNS, "ambiguity", "same_schema", "name_overlap"]
    pair_model = Classifier(f"{model_dir}/pairs", feature_columns, "words")
    pair_model.train(pairs.filter(is_train))
    schema_scores = _score_schema_sources(
        tiled_join(_schema_shares(evidence), sources, ["source"]),
        targets,
        links.join(pairs, LINK_KEY, "left_anti"),
        f"{model_dir}/schemas",
    )
    # Take one extra candidate, since an object may be among the top sources of its own schema.
    schema_candidates = lookup_join(
        targets,
        _top_sources_per_group(schema_scores, PEER_GROUP_KEY, top_k + 1),
        PEER_GROUP_KEY,
    )
    scored = materialize(
        pair_model.score(pairs)
        .unionByName(_label_pairs(schema_candidates, links), allowMissingColumns=True)
        .groupBy(*TARGET_KEY, *SOURCE_KEY, "has_upstream", "held_out", "label")
        .agg(
            *[
                F.max(name).alias(name)
                for name in ["score", "schema_share", *EVIDENCE_COLUMNS]
            ]
        )
    )
    suggestions = _top_sources_per_group(
        scored.filter(~col("has_upstream")), TARGET_KEY, top_k
    ).select(
        *TARGET_KEY,
        "suggestion_rank",
        *SOURCE_KEY,
        "score",
        _evidence_text().alias("evidence"),
    )
    is_test = isnotnull("label") & col("held_out")
    return EvaluationResult(suggestions, pair_model.evaluate(scored.filter(is_test)))


def _warehouse_objects(catalog: DataFrame, host: str) -> DataFrame:
    """Return the host's objects with an upper-case dotted ``name`` that ignores type and case."""
    obj = identity.parse_qualified_name(col("qualified_name"))
    return (
        get_object_keys(catalog)
        .filter((obj.host == host) & obj.name.isNotNull())
        .withColumn(
            "name", upper(identity.dotted_name(obj.database, obj.schema, obj.name))
        )
    )


def _external_objects(catalog: DataFrame) -> DataFrame:
    """Return external objects, each with a ``name`` built from its last two URL segments."""
    path_suffix = substring_index("qualified_name", "/", -2)
    name = concat(lit(f"{EXTERNAL}."), upper(translate(path_suffix, "/", ".")))
    return (
        catalog.filter(isnull("inputs") & isnull("outputs"))
        .filter(~col("type_name").startswith(identity.OBJECT_TYPE_PREFIX))
        .select(*ENTITY_KEY, name.alias("name"))
        .distinct()
    )


def _as_sources(objects: DataFrame) -> DataFrame:
    """Return objects as sources, with ``ambiguity`` as the log count of objects with that name."""
    name_ambiguity = objects.groupBy("name").agg(log(count("*")).alias("ambiguity"))
    return lookup_join(objects, name_ambiguity, ["name"]).toDF(
        *SOURCE_KEY, "source", "ambiguity"
    )


def _as_targets(objects: DataFrame, lineage_targets: DataFrame) -> DataFrame:
    return (
        objects.toDF(*TARGET_KEY, "target")
        .join(lineage_targets, "target_qualified_name", "left")
        .withColumn("has_upstream", isnotnull("all_clear"))
        .withColumn("schema", schema_path(col("target")))
        .withColumn("held_out", pmod(xxhash64("target"), HOLDOUT_MODULUS) == 0)
    )


def _direct_evidence(history: DataFrame, dependencies: DataFrame) -> DataFrame:
    """Return pairs of dotted names observed in the query log or declared by the warehouse."""
    span = elapsed(F.min("query_start_time"), F.max("query_start_time"), DAY)
    observed = (
        filter_flow_records(history)
        .groupBy(*FLOW_COLUMNS)
        .agg(log1p(span).alias("days_observed"))
        .select(
            *[upper(strip_quotes(col(name))) for name in FLOW_COLUMNS], "days_observed"
        )
        .toDF(*PAIR_KEY, "days_observed")
        .withColumn("observed", lit(1.0))
    )
    declared = dependencies.select(
        *map(upper, identity.dotted_endpoint_names()), lit(1.0)
    )
    return _merge_evidence(observed, declared.toDF(*PAIR_KEY, "declared"))


def _build_candidate_pairs(
    evidence: DataFrame, sources: DataFrame, targets: DataFrame
) -> DataFrame:
    """Pair catalogued objects that have direct evidence or matching names, and add features."""
    _, schema, name = split_name(col("target"))
    matching_names = array("target", identity.dotted_name(lit(EXTERNAL), schema, name))
    name_matches = targets.select("target", explode(matching_names), lit(1.0))
    pairs = materialize(
        _merge_evidence(evidence, name_matches.toDF("target", "source", "namesake"))
    )
    with_sources = materialize(tiled_join(pairs, sources, ["source"]))
    return tiled_join(with_sources, targets, ["target"]).withColumns(
        _features("target")
    )


def _schema_shares(evidence: DataFrame) -> DataFrame:
    """Compute each source's share of the links into each schema it feeds."""
    link_counts = evidence.groupBy(
        schema_path(col("target")).alias("schema"), "source"
    ).count()
    totals = link_counts.groupBy("schema").agg(F.sum("count").alias("links"))
    share = (col("count") / col("links")).alias("schema_share")
    return lookup_join(link_counts, totals, ["schema"]).select(
        "schema", "source", share
    )


def _score_schema_sources(
    schema_sources: DataFrame,
    targets: DataFrame,
    links_without_evidence: DataFrame,
    model_dir: str,
) -> DataFrame:
    """Estimate how likely a schema's source is to feed one of its objects, given no other evidence.

    Training examples are aggregated into a positive and a negative row, weighted by the number of
    peers with and without the source.
    """
    is_train = col("all_clear") & ~col("held_out")
    peer_counts = targets.groupBy(*PEER_GROUP_KEY).agg(
        count_if(is_train).alias("peers")
    )
    linked = links_without_evidence.join(
        targets.filter(is_train), "target_qualified_name"
    )
    hits = linked.groupBy(*PEER_GROUP_KEY, "source_qualified_name").agg(
        count("*").alias("hits")
    )
    candidates = materialize(
        lookup_join(schema_sources, peer_counts, ["schema"])
        .join(hits, [*PEER_GROUP_KEY, "source_qualified_name"], "left")
        .withColumns({"hits": zeroifnull("hits"), "log_share": log("schema_share")})
        .withColumns(_features("schema"))
    )
    examples = candidates.withColumn("label", explode(lit([True, False])))
    weight = when(col("label"), col("hits")).otherwise(col("peers") - col("hits"))
    model = Classifier(
        model_dir, ["log_share", "ambiguity", "same_schema"], regularization=1e-5
    )
    model.train(examples.withColumn("cases", weight).filter(weight > 0), weight="cases")
    return model.score(candidates).select(
        *PEER_GROUP_KEY, *SOURCE_KEY, "schema_share", "score"
    )


def _top_sources_per_group(
    scored: DataFrame, group_key: list[str], top_k: int
) -> DataFrame:
    """Return the ``top_k`` highest-scoring sources per group, with their ``suggestion_rank``."""
    window = Window.partitionBy(*group_key).orderBy(
        desc("score"), *reversed(SOURCE_KEY)
    )
    ranked = scored.withColumn("suggestion_rank", row_number().over(window))
    return ranked.filter(col("suggestion_rank") <= top_k)


def _merge_evidence(*dfs: DataFrame) -> DataFrame:
    df = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
    columns = [name for name in df.columns if name not in PAIR_KEY]
    return df.groupBy(*PAIR_KEY).agg(
        *[zeroifnull(F.max(name)).alias(name) for name in columns]
    )


def _known_lineage(catalog: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the objects written by processes, and the unambiguous lineage links.

    A process with multiple inputs and multiple outputs does not record which input feeds which
    output, so ``all_clear`` is false for its outputs.
    """
    is_unambiguous = least(array_size("inputs"), array_size("outputs")) == 1
    outputs = catalog.select(
        "inputs",
        is_unambiguous.alias("is_clear"),
        explode("outputs.qualified_name").alias(LINK_KEY[1]),
    )
    lineage_targets = outputs.groupBy(LINK_KEY[1]).agg(
        every("is_clear").alias("all_clear")
    )
    links = outputs.filter("is_clear").select(
        explode("inputs.qualified_name"), LINK_KEY[1]
    )
    return lineage_targets, materialize(links.toDF(*LINK_KEY).distinct())


def _label_pairs(pairs: DataFrame, links: DataFrame) -> DataFrame:
    """Drop self-pairs and add ``label``: whether the pair is linked, or null if unknown."""
    joined = pairs.join(links.withColumn("linked", lit(True)), LINK_KEY, "left")
    label = coalesce("linked", when(col("all_clear"), False))
    return joined.filter(col(LINK_KEY[0]) != col(LINK_KEY[1])).withColumn(
        "label", label
    )


def _features(target_column: str) -> dict[str, Column]:
    """Build name similarity features, plus ``words`` tokens for the type and database pairs."""
    source = split_name(col("source"))
    target = split_name(col(target_column))
    source_tokens = split(source[2], "_")
    target_tokens = split(target[2], "_")
    shared_count = size(array_intersect(source_tokens, target_tokens))
    return {
        "same_schema": (source[1] == target[1]).cast("double"),
        "name_overlap": shared_count / size(array_union(source_tokens, target_tokens)),
        "words": array(
            concat_ws(">", "source_type_name", "target_type_name"),
            concat_ws(">", source[0], target[0]),
        ),
    }


def _evidence_text() -> Column:
    labels = {
        "declared": "declared",
        "observed": "observed",
        "schema_share": "usual_in_schema",
        "namesake": "same_name",
    }
    return concat_ws(
        ",", *[when(col(name) > 0, label) for name, label in labels.items()]
    )
