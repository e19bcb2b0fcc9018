import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from holdfast.llm import decontamination, queries
from holdfast.llm.decontamination import (
    MatchConfig,
    contamination_report,
    decontaminate,
    find_contamination,
)
from holdfast.llm.simhash import block_keys, nearby_block_keys, with_fingerprint
from holdfast.sources.tables import create_local_df
from tests.llm.samples import (
    collect_row_counts,
    create_corpus_df,
    replace_words,
    make_edge_case_docs,
    generate_text,
    load_sample_docs,
    read_table_rows,
)
from tests.support import data_dir

ITEMS_SCHEMA = "item_id long, text string"


def to_signed_int64(value):
    return (value + 2**63) % 2**64 - 2**63


def brute_force_matches(docs, items, config):
    def shingles(words):
        return set(zip(*(words[offset:] for offset in range(config.shingle_words))))

    shingle_freq = Counter(
        shingle
        for item in {item for _, item in items}
        for shingle in shingles(item.split())
    )
    tokenized_docs = [
        (doc_id, text.split(), shingles(text.split())) for doc_id, text in docs
    ]
    matches = {}
    for item_id, item in items:
        length, item_shingles = len(item.split()), shingles(item.split())
        total_weight = sum(
            Fraction(1, shingle_freq[shingle]) for shingle in item_shingles
        )
        for doc_id, words, doc_shingles in tokenized_docs:
            if item_shingles & doc_shingles:
                windows = (
                    shingles(words[start : start + length])
                    for start in range(len(words))
                )
                scores = [
                    sum(
                        Fraction(1, shingle_freq[shingle])
                        for shingle in item_shingles & window
                    )
                    / total_weight
                    for window in windows
                ]
                if float(max(scores)) >= config.min_similarity:
                    matches[doc_id, item_id, scores.index(max(scores))] = float(
                        max(scores)
                    )
    return matches


def assert_matches_brute_force(spark, docs, items, config=MatchConfig()):
    expected = brute_force_matches(docs, items, config)
    matches = find_contamination(
        create_corpus_df(spark, docs),
        create_corpus_df(spark, items, ITEMS_SCHEMA),
        config,
    ).collect()
    assert len(matches) == len(expected) > 0
    assert {
        (row.doc_id, row.item_id, row.start): row.similarity for row in matches
    } == pytest.approx(expected)


@pytest.mark.parametrize("max_features", [1, 2, 9, 52])
def test_fingerprint_is_bitwise_majority_of_hashes(spark, max_features):
    rng = random.Random(max_features)
    rows = [
        (size, [to_signed_int64(rng.getrandbits(64)) for _ in range(size)])
        for size in range(1, max_features + 1)
    ]
    fingerprints_df = with_fingerprint(
        create_local_df(spark, rows, "size int, hashes array<long>"),
        "hashes",
        max_features,
    )
    assert dict(fingerprints_df.drop("hashes").collect()) == {
        size: to_signed_int64(
            sum(
                1 << bit
                for bit in range(64)
                if 2 * sum(h >> bit & 1 for h in hashes) > size
            )
        )
        for size, hashes in rows
    }


@pytest.mark.parametrize("radius", [3, 7, 11])
def test_fingerprints_within_hamming_radius_share_a_block_key(spark, radius):
    rng = random.Random(radius)
    evenly_spread_masks = [sum(1 << (bit % 4 * 16 + bit // 4) for bit in range(radius))]
    flip_masks = evenly_spread_masks + [
        sum(1 << bit for bit in rng.sample(range(64), radius)) for _ in range(200)
    ]
    pairs = [
        (
            to_signed_int64(fingerprint := rng.getrandbits(64)),
            to_signed_int64(fingerprint ^ mask),
        )
        for mask in flip_masks
    ]
    keys_overlap = F.arrays_overlap(
        block_keys(F.col("one"), F.lit(5)),
        nearby_block_keys(F.col("other"), F.lit(5), radius),
    )
    assert (
        create_local_df(spark, pairs, "one long, other long")
        .filter(~keys_overlap)
        .isEmpty()
    )


def test_finds_copies_of_any_length_at_any_offset(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(decontamination, "INDEX_ENTRIES_PER_SCAN", 50_000)
    items = [(length, generate_text(length, length)) for length in [*range(5, 64), 300]]
    docs, expected = [], Counter()
    for length, item in items:
        for start in range(11):
            reformatted = item.upper().replace(" ", ",\n") if start % 2 else item
            docs.append(
                (
                    len(docs),
                    f"{generate_text(start, 1000 + start)} «{reformatted}» {generate_text(start % 3, 2000)}",
                )
            )
            expected[len(docs) - 1, length, 1.0, start] = 1
    matches_df = find_contamination(
        create_corpus_df(spark, docs), create_corpus_df(spark, items, ITEMS_SCHEMA)
    )
    assert (
        collect_row_counts(matches_df, "doc_id", "item_id", "similarity", "start")
        == expected
    )


def test_finds_edited_copies_without_false_positives(spark):
    items = [(i, generate_text(45 + i % 30, i)) for i in range(60)]
    docs = [
        (
            i,
            f"{generate_text(i, 100 + i)} {replace_words(item, [i % 45], 'x')} {generate_text(9, 200)}",
        )
        for i, item in items
    ]
    # Swapping adjacent words preserves the fingerprint but changes every shingle.
    swapped = " ".join(items[1][1].split()[pos ^ 1] for pos in range(46))
    docs += [
        (100, swapped),
        (101, " ".join(items[0][1].split()[:35]) + " " + generate_text(30, 300)),
    ]
    matches = find_contamination(
        create_corpus_df(spark, docs), create_corpus_df(spark, items, ITEMS_SCHEMA)
    ).collect()
    assert all(
        row.doc_id == row.item_id and 0.8 <= row.similarity < 1 for row in matches
    )
    assert len(matches) >= 54


def test_finds_all_edited_or_truncated_copies_meeting_threshold(spark):
    # The corrupted copies are synthetic test data.
    rng, texts = random.Random(1), []
    items = [(length, generate_text(length, length)) for length in range(15, 60)]
    for length, item in items:
        words, edit_pos, n_trimmed = (
            item.split(),
            rng.randrange(length - 2),
            (length - 4) // 5,
        )
        copies = [
            words[:edit_pos] + ["x"] * n_inserted + words[edit_pos + n_deleted :]
            for n_inserted, n_deleted in [(3, 3), (2, 0), (0, 2)]
        ]
        for copy in map(
            " ".join,
            [*copies, words[n_trimmed:], words[:-n_trimmed], words[: -n_trimmed - 1]],
        ):
            prefix = generate_text(rng.randrange(1, 30), 1000)
            texts += [
                copy,
                f"{prefix} {copy}",
                f"{prefix} {copy} {generate_text(20, 2000)}",
            ]
    assert_matches_brute_force(spark, list(enumerate(texts)), items)


def test_repeated_and_shared_shingle_weights_are_exact_across_scans(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(decontamination, "INDEX_ENTRIES_PER_SCAN", 200)
    rng = random.Random(2)
    items = [(i, " ".join(rng.choices("abc", k=3 + i))) for i in range(20)]
    docs = [(i, " ".join(rng.choices("abc", k=i))) for i in range(80)]
    assert_matches_brute_force(
        spark, docs, items, MatchConfig(shingle_words=3, min_similarity=0.6)
    )


def test_items_shorter_than_a_shingle_require_full_match(spark):
    items = [
        (1, "Alpha"),
        (2, "beta gamma"),
        (3, "beta gamma delta"),
        (4, "one two three four"),
        (5, "?!"),
        (6, ""),
    ]
    docs = [
        (1, "alpha"),
        (2, f"{generate_text(7, 1)} Beta, GAMMA delta"),
        (3, f"one two three four {generate_text(20, 2)}"),
    ]
    docs += [(4, "alphabet gamma beta one two three x four"), (5, "?!"), (6, "")]
    matches_df = find_contamination(
        create_corpus_df(spark, docs),
        create_corpus_df(spark, [*items, (7, generate_text(20, 2))], ITEMS_SCHEMA),
    )
    expected = [
        (1, 1, 1.0, 0),
        (2, 2, 1.0, 7),
        (2, 3, 1.0, 7),
        (3, 4, 1.0, 0),
        (3, 7, 1.0, 4),
    ]
    assert collect_row_counts(
        matches_df, "doc_id", "item_id", "similarity", "start"
    ) == Counter(expected)


def test_finds_embedded_items_in_scripts_without_spaces(spark):
    # The questions and the corrupted copy are synthetic test data.
    items = [
        (1, "哪一条河流经这座古老的城市"),
        (2, "このかわはどこへながれますか"),
        (3, "แม่น้ำสายใดไหลผ่านเมืองนี้"),
    ]
    docs = [
        (1, f"请问{items[0][1]}呢"),
        (2, f"では{items[1][1]}ね"),
        (3, f"ถาม{items[2][1]}ครับ"),
    ]
    docs += [(4, "哪一条河流经这座古老的城镇"), (5, "这座城市没有河流")]
    matches_df = find_contamination(
        create_corpus_df(spark, docs), create_corpus_df(spark, items, ITEMS_SCHEMA)
    )
    expected = [(1, 1, 1.0, 2), (2, 2, 1.0, 2), (3, 3, 1.0, 3), (4, 1, 8 / 9, 0)]
    assert collect_row_counts(
        matches_df, "doc_id", "item_id", "similarity", "start"
    ) == Counter(expected)


def test_shingles_shared_across_items_are_downweighted(spark):
    shared_prefix = generate_text(10, 1)
    items_df = create_corpus_df(
        spark,
        [(i, f"{shared_prefix} {generate_text(38, 10 + i)}") for i in range(4)],
        ITEMS_SCHEMA,
    )
    docs_df = create_corpus_df(
        spark,
        [(1, replace_words(f"{shared_prefix} {generate_text(38, 10)}", [0], "x"))],
    )
    (row,) = find_contamination(
        docs_df, items_df, MatchConfig(min_similarity=0.5)
    ).collect()
    assert (row.item_id, row.similarity) == (
        0,
        pytest.approx((38 + 5 / 4) / (38 + 6 / 4)),
    )


def test_frequent_item_matches_once_per_document(spark, as_if_large):
    item = generate_text(40, 1)
    docs = [
        (
            i,
            f"{generate_text(10, 100 + i)} {generate_text(40, 500 + i) if i % 3 else item}",
        )
        for i in range(300)
    ]
    matches_df = find_contamination(
        create_corpus_df(spark, docs),
        create_corpus_df(
            spark, [(1, item), (2, item), (3, generate_text(40, 3))], ITEMS_SCHEMA
        ),
    )
    assert collect_row_counts(matches_df, "doc_id", "item_id") == Counter(
        (i, item_id) for i in range(0, 300, 3) for item_id in (1, 2)
    )


def test_handles_edge_case_documents_and_items(spark):
    leaked_text = " ".join(generate_text(70, 9007).split()[10:40])
    items_df = create_corpus_df(
        spark,
        [
            (1, leaked_text),
            (1, leaked_text),
            (2, leaked_text),
            (3, None),
            (4, "one"),
            (None, generate_text(70, 9008)),
        ],
        ITEMS_SCHEMA,
    )
    docs_df = create_corpus_df(spark, make_edge_case_docs())
    report = contamination_report(docs_df, items_df).collect()
    assert len(report) == len(make_edge_case_docs())
    flagged = Counter((row.doc_id, *row.item_ids) for row in report if row.contaminated)
    assert flagged == Counter([(9006, 1, 2), (None, 1, 2), (None,), (-9009, 4)])
    decontaminated_df = decontaminate(docs_df, items_df)
    assert decontaminated_df.columns == docs_df.columns
    contaminated_texts = generate_text(70, 9007), generate_text(70, 9008), "one"
    assert collect_row_counts(decontaminated_df, "doc_id", "text") == Counter(
        doc for doc in make_edge_case_docs() if doc[1] not in contaminated_texts
    )


def test_handles_empty_inputs(spark):
    assert decontaminate(
        create_corpus_df(spark, make_edge_case_docs()),
        create_corpus_df(spark, [], ITEMS_SCHEMA),
    ).count() == len(make_edge_case_docs())
    assert contamination_report(
        create_corpus_df(spark, []),
        create_corpus_df(spark, [(1, generate_text(20, 1))], ITEMS_SCHEMA),
    ).isEmpty()


def test_report_lists_exactly_the_leaked_items_in_sample_corpus(spark):
    items = sorted(read_table_rows("benchmark", ["item_id", "text"]))
    expected = {
        doc_id: [item_id for item_id, item in items if item in text]
        for doc_id, text in load_sample_docs()
    }
    assert any(expected.values())
    assert (
        dict(
            queries.benchmark_leaks(spark, data_dir("sf0.01"))
            .select("doc_id", "item_ids")
            .collect()
        )
        == expected
    )
