import zlib
from collections import Counter

import pytest

from holdfast.llm import queries
from holdfast.llm.quality_classifier import CHUNK_BYTES, fit_classifier, score_quality
from tests.llm.samples import (
    create_corpus_df,
    make_edge_case_docs,
    generate_text,
    read_table_rows,
)
from tests.support import data_dir, pairwise_auc

LABELS_SCHEMA = "doc_id long, quality int"


def make_labelled_docs():
    """Build synthetic documents: prose for odd IDs and spam for even IDs."""
    return [
        (
            i,
            (
                generate_text(60, i)
                if i % 2
                else generate_text(60, i).upper().replace(" ", "!! ")
            ),
        )
        for i in range(60)
    ]


def test_held_out_scores_are_accurate_and_calibrated(spark):
    rows_by_id = {
        row.doc_id: row
        for row in queries.quality_scores(spark, data_dir("sf0.1")).collect()
    }
    assert len(rows_by_id) == 10_000
    for doc_id, row in rows_by_id.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    labels = read_table_rows("labels", ["doc_id", "quality"], "sf0.1")
    true_labels, scores = zip(
        *(
            (quality, rows_by_id[doc_id].score)
            for doc_id, quality in labels
            if rows_by_id[doc_id].held_out
        )
    )
    assert pairwise_auc(true_labels, scores) > 0.97
    assert sum(
        quality == (score >= 0.3) for quality, score in zip(true_labels, scores)
    ) > 0.96 * len(true_labels)
    assert sum(scores) == pytest.approx(sum(true_labels), rel=0.03)


def test_model_is_unaffected_by_partitioning_and_invalid_labels(spark):
    docs = make_labelled_docs()
    labels = [(i, i % 2) for i in range(50)]
    invalid_labels = [(None, 1), (50, None), (51, 7), (52, 0), (52, 1), (777, 1)]
    model = fit_classifier(
        create_corpus_df(spark, docs), create_corpus_df(spark, labels, LABELS_SCHEMA)
    )
    assert model == fit_classifier(
        create_corpus_df(spark, docs * 2).coalesce(1),
        create_corpus_df(spark, labels * 2 + invalid_labels, LABELS_SCHEMA),
    )

    scored_rows = score_quality(
        create_corpus_df(spark, docs[50:] + make_edge_case_docs()), model
    ).collect()
    assert Counter(row.doc_id for row in scored_rows) == Counter(
        doc_id for doc_id, _ in docs[50:] + make_edge_case_docs()
    )
    scores = {row.doc_id: row.score for row in scored_rows}
    assert (
        all(0 <= score <= 1 for score in scores.values())
        and scores[9001] == scores[9002]
    )
    assert [round(scores[doc_id]) for doc_id in range(50, 60)] == [0, 1] * 5


def test_training_sample_respects_max_examples(spark):
    labels_df = create_corpus_df(spark, [(i, i % 2) for i in range(60)], LABELS_SCHEMA)
    model = fit_classifier(
        create_corpus_df(spark, make_labelled_docs()), labels_df, max_examples=6
    )
    dictionaries = model.good_dictionary + model.bad_dictionary
    assert sum(text.encode() in dictionaries for _, text in make_labelled_docs()) <= 6


def test_dictionary_includes_long_texts_in_full_up_to_chunk_limit(spark):
    docs = [(i, generate_text(2000, i)) for i in range(8)]
    training_dfs = create_corpus_df(spark, docs), create_corpus_df(
        spark, [(i, 1) for i in range(8)], LABELS_SCHEMA
    )
    dictionary = fit_classifier(*training_dfs).good_dictionary
    included_texts = [
        text.encode() for _, text in docs if text[:40].encode() in dictionary
    ]
    assert included_texts and len(dictionary) == sum(map(len, included_texts))
    assert (
        0
        < len(fit_classifier(*training_dfs, max_pieces=2).good_dictionary)
        <= 2 * CHUNK_BYTES
    )


def test_handles_no_labels_single_class_and_empty_input(spark):
    docs_df = create_corpus_df(spark, make_labelled_docs() + make_edge_case_docs())
    no_label_model = fit_classifier(docs_df, create_corpus_df(spark, [], LABELS_SCHEMA))
    assert {row.score for row in score_quality(docs_df, no_label_model).collect()} == {
        0.5
    }
    positive_only_model = fit_classifier(
        docs_df,
        create_corpus_df(
            spark,
            [(doc_id, 1) for doc_id in [*range(60), 9001, 9002, 9005]],
            LABELS_SCHEMA,
        ),
    )
    assert all(
        row.score > 0.9 for row in score_quality(docs_df, positive_only_model).collect()
    )
    assert score_quality(create_corpus_df(spark, []), positive_only_model).isEmpty()
