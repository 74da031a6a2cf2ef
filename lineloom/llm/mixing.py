"""Mix data sources into a single training order using a time-varying weight schedule.

A source's weight is the rate at which training consumes its tokens. Integrating that rate gives its
cumulative token demand, which ends at the source's target. Its documents are shuffled per epoch and
concatenated, and each is scheduled for when demand reaches its midpoint. A range sort on that time
interleaves the sources, so the mixture follows the schedule throughout training.

Planning uses only ids and sizes. No task holds an entire source, and the sources are not collected
to the driver.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    every,
    explode,
    forall,
    greatest,
    least,
    lit,
    sequence,
    sort_array,
    sqrt,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from lineloom.errors import SettingsError, require_positive
from lineloom.llm.corpus import (
    to_keyed_records,
    text_or_empty,
    unwrap_records,
    word_count,
)
from lineloom.scaling.joins import Sized, lookup_join
from lineloom.scaling.ordered import running_total
from lineloom.scratch import materialize, materialize_as_parquet

MAX_EPOCHS = 3


@dataclass(frozen=True)
class MixPlan:
    """A planned training order. ``draws`` has one row for each time a document is sampled."""

    rows: DataFrame
    sizes: DataFrame
    sources: Sized
    draws: DataFrame

    def documents(self, *extra_cols: str) -> DataFrame:
        """Return the sampled rows in training order, with any ``extra_cols`` from ``draws``.

        Available columns are ``position`` (token offset), ``progress`` (point in the schedule, from
        0 to 1) and ``epoch`` (number of earlier uses of the document).
        """
        sampled = self.rows.select("key", "record").join(self.draws, "key")
        return unwrap_records(sampled.orderBy("position"), *extra_cols)

    def usage(self) -> DataFrame:
        """Report the source target and tokens ``taken`` for every input row, sampled or not."""
        positions_by_doc = self.draws.groupBy("key").agg(
            sort_array(collect_list("position")).alias("used")
        )
        positions = coalesce("used", array())
        sizes_with_targets = lookup_join(
            self.sizes, self.sources.for_join(), ["source"]
        )
        return sizes_with_targets.join(positions_by_doc, "key", "left").select(
            col("key.id").alias("doc_id"),
            "size",
            "source_size",
            "target",
            (col("size") * F.size(positions)).alias("taken"),
            "source",
            positions.alias("positions"),
        )


def plan_mix(
    docs: DataFrame,
    schedule: DataFrame,
    size: Column | None = None,
    budget: float | None = None,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> MixPlan:
    """Plan a training mix of ``budget`` tokens, defaulting to the total size of the corpus.

    ``schedule`` has one row per ``source`` with two or more ``weights``, evenly spaced from the
    start of training to the end and linearly interpolated. The budget is allocated in proportion to
    mean weight. Each target is capped at ``max_epochs`` times the source's size, and the excess is
    redistributed to the other sources. ``size`` is a document's token count (default: word count).

    Documents are never split, so a source misses its target by at most half a document. Null is
    treated as a regular source. Documents of zero or null size and sources without a schedule are
    never sampled. Duplicate rows count as separate documents, and ties are broken by id. The plan
    is deterministic for the same rows and arguments. Empty input yields an empty plan.
    """
    require_positive(max_epochs=max_epochs, budget=1 if budget is None else budget)
    size = (
        word_count(text_or_empty()) if size is None else zeroifnull(size).cast("long")
    )
    keyed_docs = to_keyed_records(docs, source=col("source").cast("string"), size=size)
    doc_sizes = materialize_as_parquet(keyed_docs.drop("record"))
    sources = _compute_token_targets(
        doc_sizes, _validate_schedule(schedule), budget, max_epochs
    )
    draws = materialize(_schedule_draws(doc_sizes, sources, seed))
    ordered_draws = running_total(
        draws, [], ["progress", "key", "epoch"], col("size"), "end"
    )
    position = (col("end") - col("size")).alias("position")
    return MixPlan(
        keyed_docs,
        doc_sizes,
        sources,
        ordered_draws.select("key", "epoch", "progress", position),
    )


def _validate_schedule(schedule: DataFrame) -> DataFrame:
    weights = col("weights").cast("array<double>")
    schedule = materialize(schedule.select(col("source").cast("string"), weights))
    in_range = forall("weights", lambda weight: (weight >= 0) & (weight < float("inf")))
    is_valid = coalesce((F.size("weights") >= 2) & in_range, lit(False))
    source_checks = schedule.groupBy("source").agg(
        (every(is_valid) & (count("*") == 1)).alias("ok")
    )
    if invalid_row := source_checks.filter(~col("ok")).first():
        raise SettingsError(
            f"{invalid_row.source!r} needs one list of two or more non-negative weights"
        )
    return schedule


def _compute_token_targets(
    doc_sizes: DataFrame, schedule: DataFrame, budget: float | None, max_epochs: int
) -> Sized:
    """Return each source's size, ``weights``, cumulative ``areas`` and token ``target``."""
    weights = col("weights")
    cumulative_areas = aggregate(
        sequence(lit(0), F.size(weights) - 2),
        array(lit(0.0)).cast("array<double>"),
        lambda acc, i: array_append(acc, acc[i] + (weights[i] + weights[i + 1]) / 2),
    )
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = Sized.of(
        lookup_join(source_sizes, schedule, ["source"], "left")
        .withColumn("weights", coalesce(weights, lit([0.0, 0.0])))
        .withColumn("areas", cumulative_areas)
    )
    mean_weight = element_at("areas", -1) / (F.size("areas") - 1)
    cap = (col("source_size") * max_epochs).cast("double")
    tokens_per_weight = _solve_tokens_per_weight(sources.rows, mean_weight, cap, budget)
    return sources.bounding(
        sources.rows.withColumn("target", least(cap, mean_weight * tokens_per_weight))
    )


def _solve_tokens_per_weight(
    sources: DataFrame, weight: Column, cap: Column, budget: float | None
) -> float:
    """Solve for the tokens per unit weight at which the capped targets sum to the budget.

    Uses water-filling: each iteration distributes the remaining budget across the uncapped sources,
    until no more sources reach their cap.
    """
    tokens_per_weight = 0.0
    while True:
        is_capped = cap <= weight * tokens_per_weight
        total_budget, capped_tokens, uncapped_weight = sources.agg(
            _exact_sum(col("source_size")) if budget is None else lit(budget),
            _exact_sum(when(is_capped, cap)),
            _exact_sum(when(~is_capped, weight)),
        ).first()
        if (
            not uncapped_weight
            or (total_budget - capped_tokens) / uncapped_weight <= tokens_per_weight
        ):
            return tokens_per_weight
        tokens_per_weight = (total_budget - capped_tokens) / uncapped_weight


def _exact_sum(values: Column) -> Column:
    """Sum as decimals so that, unlike a floating-point sum, row order cannot affect the result."""
    return zeroifnull(F.sum(values.cast("decimal(38, 18)"))).cast("double")


def _schedule_draws(doc_sizes: DataFrame, sources: Sized, seed: int) -> DataFrame:
    """Sample documents up to each source's token target and assign each draw its ``progress``."""
    last_epoch = ceil(col("target") / col("source_size")).cast("int") - 1
    candidate_draws = (
        lookup_join(doc_sizes.filter(col("size") > 0), sources.for_join(), ["source"])
        .filter(col("target") > 0)
        .select(
            *doc_sizes.columns, explode(sequence(lit(0), last_epoch)).alias("epoch")
        )
        .withColumn("turn", xxhash64(lit(seed), "epoch", "key"))
    )
    draws_with_offsets = running_total(
        candidate_draws, ["source"], ["epoch", "turn", "key"], col("size"), "end"
    )
    midpoint = col("end") - col("size") / 2
    return (
        lookup_join(draws_with_offsets, sources.for_join(), ["source"])
        .filter(midpoint < col("target"))
        .withColumn("area", midpoint / col("target") * element_at("areas", -1))
        .select("key", "epoch", "size", _progress_at_area().alias("progress"))
    )


def _progress_at_area() -> Column:
    """Return the progress in [0, 1] at which the area under the weight curve reaches ``area``.

    The area is quadratic within each segment. This uses the form of the quadratic formula that is
    numerically stable when the slope is near zero.
    """
    num_segments = F.size("areas") - 1
    num_started = F.size(
        F.filter("areas", lambda cumulative_area: cumulative_area <= col("area"))
    )
    segment = least(num_started, num_segments) - 1
    start_weight = col("weights")[segment]
    remaining_area = col("area") - col("areas")[segment]
    slope = col("weights")[segment + 1] - start_weight
    current_weight = sqrt(
        greatest(start_weight * start_weight + 2 * slope * remaining_area, lit(0.0))
    )
    return (
        segment
        + zeroifnull(try_divide(2 * remaining_area, start_weight + current_weight))
    ) / num_segments
