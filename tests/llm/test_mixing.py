from collections import Counter
from dataclasses import replace
from functools import cache
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from holdfast.llm import queries
from holdfast.llm.mixing import MixConfig, mix_corpus, plan_mix
from holdfast.llm.queries import TRAINING_MIX
from tests.llm.samples import (
    collect_row_counts,
    create_corpus_df,
    make_edge_case_docs,
    generate_text,
    read_table_rows,
    split_words,
)
from tests.support import data_dir

SCHEMA = "doc_id long, text string, source string"


@cache
def skewed_docs():
    hot_docs = [
        (i, " \n" + generate_text(5 + i % 40, i).replace(" ", " \t", 3), "hot")
        for i in range(300)
    ]
    other_docs = [
        (300 + i, generate_text(30, i), source)
        for i, source in zip(range(120), cycle(["B", "a", "é", "", None]))
    ]
    return (
        hot_docs
        + other_docs
        + [(*doc, "odd") for doc in make_edge_case_docs()]
        + [(500, "", "wordless")]
    )


def reference_source_targets(source_sizes, volume=1.5, max_epochs=2):
    weights = dict(
        zip(
            sorted(source_sizes, key=lambda source: (source is None, source or "")),
            cycle([5, 2, 1]),
        )
    )
    capped_targets = {}
    while True:
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        remaining_budget = volume * sum(source_sizes.values()) - sum(
            capped_targets.values()
        )
        allocations = {
            source: remaining_budget * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            source: max_epochs * source_sizes[source]
            for source in uncapped_weights
            if allocations[source] > max_epochs * source_sizes[source]
        }
        if not newly_capped:
            return capped_targets | allocations
        capped_targets |= newly_capped


def assert_exact_budgets(plan_rows, docs, volume=1.5):
    source_sizes = Counter()
    for _, text, source in docs:
        source_sizes[source] += len(split_words(text))
    assert Counter((row.doc_id, row.size) for row in plan_rows) == Counter(
        (doc_id, len(split_words(text))) for doc_id, text, _ in docs
    )
    for source, target in reference_source_targets(source_sizes, volume).items():
        source_rows = [row for row in plan_rows if row.source == source]
        assert all(
            row.source_size == source_sizes[source]
            and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert abs(sum(row.taken for row in source_rows) - target) <= 0.5 + 1e-6
        assert all(0 <= row.taken <= 2 * row.size for row in source_rows)
        assert sum(row.taken % row.size > 0 for row in source_rows if row.size) <= 1


@pytest.mark.parametrize("volume", [0.2, 1.5, 3.0])
def test_allocates_exact_budget_per_source(spark, as_if_large, volume):
    plan_df = plan_mix(
        create_corpus_df(spark, skewed_docs(), SCHEMA),
        replace(TRAINING_MIX, volume=volume),
    )
    assert_exact_budgets(plan_df.collect(), skewed_docs(), volume)


def test_report_has_exact_budgets_on_sample_corpus(spark):
    docs = read_table_rows("documents", ["doc_id", "text", "source"])
    assert_exact_budgets(queries.source_mix(spark, data_dir("sf0.01")).collect(), docs)


def test_mix_matches_planned_word_counts_regardless_of_partitioning(spark):
    docs_df = create_corpus_df(spark, skewed_docs(), SCHEMA)
    config = replace(TRAINING_MIX, volume=0.5)
    planned_counts = Counter()
    actual_counts = Counter()
    for row in plan_mix(docs_df.coalesce(1), config).collect():
        planned_counts[row.doc_id] += row.taken
    mixed_df = mix_corpus(docs_df, config)
    assert mixed_df.columns == docs_df.columns
    for row in mixed_df.collect():
        actual_counts[row.doc_id] += len(split_words(row.text))
        assert any(
            doc_id == row.doc_id and (text or "").startswith(row.text)
            for doc_id, text, _ in skewed_docs()
        )
    assert actual_counts == +planned_counts


def test_sampling_depends_on_seed_and_excludes_unweighted_sources(spark):
    config = MixConfig(
        lambda sources_df: sources_df.withColumn(
            "weight", F.when(F.col("source") == "hot", 1)
        ),
        volume=0.05,
    )
    docs_df = create_corpus_df(spark, skewed_docs(), SCHEMA)
    first_sample, second_sample = (
        collect_row_counts(
            plan_mix(docs_df, replace(config, seed=seed)).filter("taken > 0"), "doc_id"
        )
        for seed in (1, 2)
    )
    assert first_sample != second_sample and max(first_sample | second_sample) < (300,)


def test_empty_input_returns_empty_mix(spark):
    assert mix_corpus(create_corpus_df(spark, [], SCHEMA), TRAINING_MIX).isEmpty()
