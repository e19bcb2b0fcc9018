"""Mix sources according to target weights, with exact word counts.

Each source gets a word budget and is repeated in full for as many epochs as fit. To fill the remainder, its documents
are put in a seeded random order and selected until the running total of their sizes reaches the budget. Running totals
are computed over range partitions, so a source that dominates the corpus is spread across many tasks. Texts are never
sorted, and sources are never collected to the driver, regardless of their number.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.corpus import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    row_key,
    materialize,
    text_or_empty,
)
from holdfast.operators.joins import skew_aware_lookup
from holdfast.operators.ordering import with_global_row_number, with_running_totals


@dataclass(frozen=True)
class MixConfig:
    """Configuration for mixing sources.

    ``weigh`` receives one row per source, with ``source`` and ``source_size``, and adds a ``weight`` column. Sources
    with a null or non-positive weight are excluded. The mix contains ``volume`` times the corpus word count, with each
    source capped at ``max_epochs`` epochs.
    """

    weigh: Callable[[DataFrame], DataFrame]
    volume: float = 1.0
    max_epochs: float = 4.0
    seed: int = 42


def round_robin_weights(weights: Sequence[float]) -> Callable[[DataFrame], DataFrame]:
    """Return a function that assigns ``weights`` round-robin to the sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        weight_index = ((F.col("place") - 1) % len(weights)).cast("int")
        numbered = with_global_row_number(sources, [F.col("source").asc_nulls_last()])
        return numbered.withColumn(
            "weight", F.lit([float(weight) for weight in weights])[weight_index]
        )

    return assign_weights


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``taken`` and ``row_key`` per input row.

    Sizes are word counts. ``taken`` includes repeats and sums to the rounded target within each source; at most one
    document per source is truncated. A null source is treated like any other. Rows with null or duplicate ids are each
    counted and each get a result. A text with no words has size 0 and is never selected. The result is deterministic
    regardless of how the input is partitioned.
    """
    sizes = docs.select(
        "doc_id",
        "source",
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long").alias("size"),
        row_key(F.struct("*")).alias("row_key"),
    )
    sizes = materialize(sizes, "sizes").withColumn(
        "draw", F.xxhash64(F.lit(config.seed), "doc_id")
    )
    sources = materialize(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size")), "sources"
    )
    source_key = F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias(
        "source_key"
    )
    targets = materialize(
        source_targets(sources, config).select(source_key, "source_size", "target"),
        "targets",
    )

    running_totals = with_running_totals(
        sizes, ["source"], ["draw", "row_key"], ["size"]
    )
    size = F.col("size")
    budget = F.round("target").cast("long")
    partial_epoch_words = F.zeroifnull(F.try_mod(budget, F.col("source_size")))
    full_epochs = F.zeroifnull(
        F.round(F.try_divide(budget - partial_epoch_words, F.col("source_size")))
    ).cast("long")
    remaining_budget = F.greatest(
        partial_epoch_words - (F.col("size_through") - size), F.lit(0)
    )
    taken = (full_epochs * size + F.least(remaining_budget, size)).alias("taken")
    with_targets = skew_aware_lookup(
        running_totals.select("*", source_key), targets, "source_key", "draw"
    )
    return with_targets.select(
        "doc_id", "source", "size", "source_size", "target", taken, "row_key"
    )


def source_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add each source's ``target``: its weighted share, with any excess over a cap redistributed to the other sources.

    Sources reach their caps in order of cap-to-weight ratio. For each source, assuming that all earlier ones are capped
    gives a candidate number of words per unit of weight for the rest. The largest candidate is the correct value.
    """
    weight = F.col("weight")
    cap = F.col("source_size") * float(config.max_epochs)
    clamped_weight = F.greatest(F.nanvl(weight.cast("double"), F.lit(0.0)), F.lit(0.0))
    weighted = config.weigh(sources).select(
        "source", "source_size", clamped_weight.alias("weight")
    )
    reverse_cap_order = [F.try_divide(cap, weight).desc(), F.col("source")]
    running_totals = with_running_totals(
        weighted, [], reverse_cap_order, ["source_size", "weight"]
    )
    corpus_size = F.col("source_size_total")
    uncapped_budget = config.volume * corpus_size - config.max_epochs * (
        corpus_size - F.col("source_size_through")
    )
    (words_per_weight,) = running_totals.agg(
        F.max(F.try_divide(uncapped_budget, F.col("weight_through")))
    ).first()
    return weighted.withColumn(
        "target", F.least(cap, weight * (words_per_weight or 0.0))
    )


def mix_corpus(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the mixed corpus with the input schema, emitting each row once per epoch in which ``plan_mix`` selects it.

    If a source's budget runs out partway through a document, that copy is truncated after the last word that fits.
    """
    size, taken = F.col("size"), F.col("taken")
    plan = plan_mix(docs, config).filter(taken > 0).select("row_key", "size", "taken")
    keyed_rows = docs.select(
        row_key(F.struct("*")).alias("row_key"), F.struct("*").alias("row")
    )
    words_left = F.explode(F.sequence(taken, F.lit(1), -size)).alias("words_left")
    copies = (
        keyed_rows.dropDuplicates(["row_key"])
        .join(plan, "row_key")
        .select("row", "size", words_left)
    )
    text = F.col("row.text")
    truncated_text = F.when(
        F.col("words_left") < size, _first_words(text, F.col("words_left"))
    ).otherwise(text)
    return copies.select(
        F.col("row").withField("text", truncated_text).alias("row")
    ).select("row.*")


def _first_words(text: Column, n_words: Column) -> Column:
    word_end_pattern = f"(?={WHITESPACE_PATTERN})(?<!{WHITESPACE_PATTERN})(?!\\A)"
    return F.array_join(
        F.slice(F.split(text, word_end_pattern), 1, n_words.cast("int")), ""
    )
