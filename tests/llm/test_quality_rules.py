import re
from collections import Counter

from holdfast.llm import queries
from holdfast.llm.quality_rules import (
    MINIMAL,
    RULES,
    STANDARD,
    STRICT,
    rule_ablations,
    apply_policy,
    filter_by_policy,
    evaluate_rules,
)
from tests.llm.samples import (
    collect_row_counts,
    create_corpus_df,
    make_edge_case_docs,
    get_physical_plan,
    generate_text,
    load_sample_docs,
    read_table_rows,
    split_words,
)
from tests.support import data_dir

METRIC_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
CLEAN_TEXT = generate_text(80, 1) + "."
FAILING_TEXT_BY_RULE = {
    "too_few_words": generate_text(49, 2) + ".",
    "repeated_phrases": " ".join([generate_text(30, 3) + "."] * 2),
    "many_symbols": CLEAN_TEXT.replace(" ", "# ", 9),
    "odd_word_length": " ".join(word * 5 for word in CLEAN_TEXT.split()),
    "shouting": CLEAN_TEXT.upper(),
    "few_letters": CLEAN_TEXT.replace(" ", "12345 "),
    "some_repeated_lines": "\n".join([CLEAN_TEXT, "Home.", "Home."]),
    "unfinished_lines": CLEAN_TEXT.replace(" ", "\n", 2),
}


def reference_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference_on_edge_cases(spark):
    edge_cases = [
        "a a a",
        "a a a a",
        "a b c x a b c",
        "x\n \nx\n \nx \nx\r\n",
        "ab c d a bc d",
        "<#>&|*$%",
    ]
    docs = make_edge_case_docs() + list(enumerate(edge_cases))
    expected = Counter(
        (doc_id, *reference_quality_metrics(text)) for doc_id, text in docs
    )
    assert (
        collect_row_counts(
            evaluate_rules(create_corpus_df(spark, docs)), "doc_id", *METRIC_COLUMNS
        )
        == expected
    )


def test_each_rule_sets_its_own_failure_bit(spark):
    docs = [(RULES[name].bit, text) for name, text in FAILING_TEXT_BY_RULE.items()] + [
        (-1, CLEAN_TEXT)
    ]
    failure_bits = dict(
        evaluate_rules(create_corpus_df(spark, docs))
        .select("doc_id", "failure_bits")
        .collect()
    )
    assert failure_bits == {-1: 0} | {
        RULES[name].bit: 1 << RULES[name].bit for name in FAILING_TEXT_BY_RULE
    }


def test_policies_and_ablations_are_derived_from_failure_bits(spark):
    docs = [*enumerate([CLEAN_TEXT, *FAILING_TEXT_BY_RULE.values(), "SHORT AND LOUD."])]
    evaluated_df = evaluate_rules(create_corpus_df(spark, docs))
    assert [
        apply_policy(evaluated_df, policy).filter("kept").count()
        for policy in (MINIMAL, STANDARD, STRICT)
    ] == [7, 3, 1]
    ablations = {
        (row.policy_version, row.rule): tuple(row)[2:]
        for row in rule_ablations(evaluated_df).collect()
    }
    assert ablations[2, "shouting"] == (3, 2, 1, 80)
    assert ablations[2, "too_few_words"] == (3, 2, 1, 49)
    assert ablations[1, "too_few_words"] == (7, 2, 2, 52)


def test_filter_returns_rows_unchanged_and_computes_metrics_once(spark):
    docs_df = create_corpus_df(spark, make_edge_case_docs())
    filtered_df = filter_by_policy(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert collect_row_counts(filtered_df, "doc_id", "text") == Counter(
        doc for doc in make_edge_case_docs() if len(split_words(doc[1])) >= 50
    )
    plan = get_physical_plan(
        filter_by_policy(queries.read_corpus_table(spark, data_dir("sf0.001")))
    )
    assert plan.count("sort_array") == 1 and not re.search(
        "Exchange|Python|Arrow", plan
    )


def test_empty_input_returns_empty_results(spark):
    assert (
        filter_by_policy(create_corpus_df(spark, [])).isEmpty()
        and rule_ablations(evaluate_rules(create_corpus_df(spark, []))).isEmpty()
    )


def test_report_matches_reference_metrics_and_quality_labels(spark):
    rows_by_id = {
        row.doc_id: row
        for row in queries.rule_verdicts(spark, data_dir("sf0.01")).collect()
    }
    for doc_id, text in load_sample_docs():
        n_words, *_, n_repeat_words = expected = reference_quality_metrics(text)
        assert tuple(rows_by_id[doc_id][name] for name in METRIC_COLUMNS) == expected
        assert rows_by_id[doc_id].base_failed == (
            n_words < 50 or 2 * n_repeat_words > n_words
        )
    for doc_id, quality in read_table_rows("labels", ["doc_id", "quality"]):
        assert rows_by_id[doc_id].kept == (
            quality == 1 and not rows_by_id[doc_id].base_failed
        )
