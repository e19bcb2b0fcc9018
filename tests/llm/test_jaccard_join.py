import random
from collections import Counter
from itertools import combinations
from math import comb

import pytest

from holdfast.llm import jaccard_join, queries
from holdfast.llm.components import connected_components
from holdfast.llm.jaccard_join import (
    JaccardConfig,
    cheapest_boundary,
    drop_near_duplicates,
    jaccard_components,
    jaccard_links,
)
from holdfast.sources.tables import create_local_df
from tests.llm.samples import (
    collect_row_counts,
    create_corpus_df,
    replace_words,
    make_edge_case_docs,
    generate_text,
    load_sample_docs,
    split_words,
)
from tests.support import data_dir

COLUMNS = ["doc_id", "n_shingles", "component_id"]


def shingles(text, size):
    words = [word.encode().lower() for word in split_words(text)]
    return frozenset(
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    )


def brute_force_similar_pairs(docs, config):
    shingle_sets = [shingles(text, config.shingle_words) for _, text in docs]
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= config.percent * (
            len(left) + len(right) - overlap
        ):
            yield i, j


def brute_force_components(docs, config):
    components = [{idx} for idx in range(len(docs))]
    for i, j in brute_force_similar_pairs(docs, config):
        merged = components[i] | components[j]
        for idx in merged:
            components[idx] = merged
    component_ids = (
        min({docs[idx][0] for idx in component} - {None}, default=None)
        for component in components
    )
    shingle_counts = (len(shingles(text, config.shingle_words)) for _, text in docs)
    return Counter(zip((doc_id for doc_id, _ in docs), shingle_counts, component_ids))


def make_near_duplicate_docs():
    """Build near-duplicates above and below the threshold, a transitive chain, shared boilerplate and short texts."""
    rng = random.Random(7)
    base_text = generate_text(120, 1)
    chain_words = generate_text(400, 2).split()
    boilerplate = generate_text(60, 3)
    texts = [
        replace_words(
            base_text, rng.sample(range(120), rng.randint(1, 4)), rng.choice("xy")
        )
        for _ in range(70)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 200, 6)]
    texts += [f"{boilerplate} {generate_text(i % 15, 100 + i)}" for i in range(40)]
    texts += [" ".join(chain_words[300 : 300 + length]) for length in range(1, 25)]
    texts += ["A  b", "a\nB", "É b", "é b", "a a a a a a", "a a a a a a a a"]
    rng.shuffle(texts)
    return list(enumerate(texts)) + make_edge_case_docs()


@pytest.mark.parametrize(
    "similarity, boundary",
    [(JaccardConfig(4, 85), None), (JaccardConfig(), 0), (JaccardConfig(), 99)],
)
def test_components_match_brute_force_at_any_boundary(spark, similarity, boundary):
    docs = make_near_duplicate_docs()
    components_df = jaccard_components(
        create_corpus_df(spark, docs), similarity, boundary
    )
    assert collect_row_counts(components_df, *COLUMNS) == brute_force_components(
        docs, similarity
    )


def test_small_sets_of_frequent_words_with_split_posting_lists(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "PART_SIZE", 5)
    rng = random.Random(1)
    config = JaccardConfig(1, 70)
    docs = [
        (i, " ".join(rng.sample("abcdefghijklmnop", rng.randint(1, 9))))
        for i in range(200)
    ]
    components_df = jaccard_components(
        create_corpus_df(spark, docs), config, boundary=3
    )
    assert collect_row_counts(components_df, *COLUMNS) == brute_force_components(
        docs, config
    )


def test_links_include_all_similar_pairs_of_distinct_sets(spark):
    docs = [(i, text) for i, (_, text) in enumerate(make_near_duplicate_docs())]
    members_df, links_df = jaccard_links(create_corpus_df(spark, docs), boundary=12)
    digests = dict(members_df.collect())
    expected = {
        frozenset([digests[i], digests[j]])
        for i, j in brute_force_similar_pairs(docs, JaccardConfig())
    }
    assert Counter(map(frozenset, links_df.collect())) == Counter(
        link for link in expected if len(link) == 2
    )


def test_large_near_duplicate_cluster_needs_few_comparisons(spark, monkeypatch):
    candidate_counts = []
    original_verify = jaccard_join._verified
    monkeypatch.setattr(
        jaccard_join,
        "_verified",
        lambda *args: candidate_counts.append(args[0].count())
        or original_verify(*args),
    )
    base_text = generate_text(200, 1)
    docs = [(i, replace_words(base_text, [i % 200], f"v{i}-")) for i in range(1000)]
    assert collect_row_counts(
        jaccard_components(create_corpus_df(spark, docs)), "component_id"
    ) == {(0,): 1000}
    assert sum(candidate_counts) < 5 * len(docs)


def test_large_near_duplicate_cluster_generates_few_shingle_pairs(spark, monkeypatch):
    pair_counts = []

    def cheapest_boundary_spy(prefixes_df):
        boundary = cheapest_boundary(prefixes_df)
        pair_counts.append(
            sum(
                comb(len(row.prefix), 2)
                for row in prefixes_df.collect()
                if len(row.prefix) <= boundary
            )
        )
        return boundary

    monkeypatch.setattr(jaccard_join, "cheapest_boundary", cheapest_boundary_spy)
    base_text = generate_text(200, 1)
    docs = [(i, replace_words(base_text, [i % 200], f"v{i}-")) for i in range(300)]
    assert collect_row_counts(
        jaccard_components(create_corpus_df(spark, docs)), "component_id"
    ) == {(0,): 300}
    assert pair_counts[0] < len(docs)


def test_cheapest_boundary_grows_with_shingle_frequency(spark):
    def compute_boundary(n_sets):
        prefixes = [([{"n_sets": n_sets}] * length,) for length in range(2, 40)]
        return cheapest_boundary(
            create_local_df(spark, prefixes, "prefix array<struct<n_sets long>>")
        )

    assert [compute_boundary(2), compute_boundary(10), compute_boundary(1000)] == [
        5,
        21,
        39,
    ]


def test_deduplication_keeps_one_row_per_component(spark):
    base_text = generate_text(200, 1)
    docs_df = create_corpus_df(
        spark,
        [
            (3, base_text),
            (2, replace_words(base_text, [5], "x")),
            (2, replace_words(base_text, [5], "x")),
            *make_edge_case_docs(),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = {(2, replace_words(base_text, [5], "x")), *make_edge_case_docs()} - {
        (None, generate_text(70, 9007))
    }
    assert collect_row_counts(deduplicated_df, "doc_id", "text") == Counter(expected)


def test_empty_input_has_no_components(spark):
    assert jaccard_components(create_corpus_df(spark, [])).isEmpty()


def test_long_chain_in_random_order_forms_one_component(spark):
    nodes = random.Random(1).sample(range(100), 100)
    links_df = create_local_df(
        spark,
        [*zip(nodes, nodes[1:]), (500, 501), (501, 500), (7, 7)],
        "one long, other long",
    )
    assert dict(connected_components(links_df).collect()) == dict.fromkeys(nodes, 0) | {
        500: 500,
        501: 500,
    }


def test_report_matches_brute_force_on_sample_corpus(spark):
    report_df = queries.near_duplicate_groups(spark, data_dir("sf0.01"))
    assert collect_row_counts(report_df, *COLUMNS) == brute_force_components(
        load_sample_docs(), JaccardConfig(4, 85)
    )
