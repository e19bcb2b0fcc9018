import random
import re
from collections import Counter

from holdfast.llm import queries
from holdfast.llm.licenses import LICENSE_NAMES, Notice, scan_licenses
from tests.llm.samples import (
    collect_row_counts,
    create_corpus_df,
    make_edge_case_docs,
    generate_text,
    load_sample_docs,
)


def reference_exact_name_matches(text):
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    matches = [
        (start, label)
        for label, phrase, _ in LICENSE_NAMES
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = sorted({label for _, label in matches})
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        ",".join(labels),
    )


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def test_exact_name_matching_agrees_with_reference(spark, tmp_path):
    edge_cases = [
        "CC-BY cc_by\ncc by",
        "submit license",
        "mit licensed",
        "é MIT\n\nLicense.",
        "éMIT license",
    ]
    edge_cases += [
        "a mit license",
        "GNU (General) Public-License; Apache License mit license",
        "mit license",
    ]
    edge_cases += ["cc cc by by"]
    docs = load_sample_docs() + make_edge_case_docs() + list(enumerate(edge_cases))
    create_corpus_df(spark, docs).write.parquet(f"{tmp_path}/documents.parquet")
    report_df = queries.license_notices(spark, str(tmp_path))
    actual = collect_row_counts(
        report_df,
        "doc_id",
        "n_words",
        "n_base",
        "first_word",
        "last_word",
        "base_labels",
    )
    assert actual == Counter(
        (doc_id, *reference_exact_name_matches(text)) for doc_id, text in docs
    )
    for row in report_df.collect():
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert 0 <= row.score <= 1 and bool(row.score) == bool(row.labels)


def test_fuzzy_match_span_refers_to_original_text(spark):
    # The misspellings are intentional.
    text = "😀 Café — see the  Mozila PUBLIC-Licence, v2. All rights reserved."
    matches = scan_licenses(create_corpus_df(spark, [(1, text)])).first().matches
    assert [
        (match.label, text[match.start : match.end], match.word, match.edits)
        for match in matches
    ] == [
        ("mpl", "Mozila PUBLIC-Licence", 5, 2),
        ("proprietary", "All rights reserved", 9, 0),
    ]


def test_seed_filter_finds_all_matches_within_max_edit_distance(spark):
    notice = Notice("gpl", "gnu general public license", 3)
    rng = random.Random(5)
    docs = []
    for doc_id in range(150):
        # Intentionally corrupt the phrase with random edits.
        chars = list(notice.phrase)
        for pos in rng.sample(range(len(chars)), rng.randint(0, 5)):
            chars[pos] = rng.choice(["", "x", " ", chars[pos] + "q"])
        docs.append(
            (
                doc_id,
                f"{generate_text(doc_id % 3, doc_id)} {''.join(chars)} {generate_text(doc_id % 2, -doc_id)}",
            )
        )
    matches_by_doc = {
        row.doc_id: row.matches
        for row in scan_licenses(create_corpus_df(spark, docs), [notice]).collect()
    }
    for doc_id, text in docs:
        words = text.split()
        ngrams = (
            " ".join(words[start:end])
            for end in range(len(words) + 1)
            for start in range(end)
        )
        min_distance = min(edit_distance(ngram, notice.phrase) for ngram in ngrams)
        assert [match.edits for match in matches_by_doc[doc_id]] == (
            [min_distance] if min_distance <= 3 else []
        )


def test_empty_input_returns_empty_result(spark):
    assert scan_licenses(create_corpus_df(spark, [])).isEmpty()
