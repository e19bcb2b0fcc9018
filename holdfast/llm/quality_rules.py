"""Heuristic quality rules, with results stored as a bitmask of failures.

Text metrics are computed once, in a projection with no shuffle, and each failed rule sets one bit. A policy is a mask
over those bits, so changing the policy or measuring a rule's impact reads only the rule results, never the texts.
"""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.names import alias_columns
from holdfast.llm.corpus import WORD_PATTERN, let, text_or_empty

REPEAT_WINDOW = 3


@dataclass(frozen=True)
class QualityRule:
    bit: int
    fails_when: str


# Persisted rule results depend on these bit positions: assign a new bit to any new or changed rule.
RULES = {
    "too_few_words": QualityRule(0, "n_words < 50"),
    "repeated_phrases": QualityRule(1, "100 * n_repeat_words > 50 * n_words"),
    "many_symbols": QualityRule(2, "100 * n_symbols > 10 * n_words"),
    "mostly_repeated_lines": QualityRule(3, "100 * n_dup_lines > 50 * n_lines"),
    "odd_word_length": QualityRule(
        4, "word_chars < 2 * n_words OR word_chars > 12 * n_words"
    ),
    "shouting": QualityRule(5, "100 * n_capitals > 40 * n_letters"),
    "few_letters": QualityRule(6, "100 * n_letters < 60 * word_chars"),
    "some_repeated_lines": QualityRule(7, "100 * n_dup_lines > 20 * n_lines"),
    "unfinished_lines": QualityRule(8, "100 * n_finished_lines < 50 * n_lines"),
}


@dataclass(frozen=True)
class QualityPolicy:
    """A versioned set of rules. A document that fails any of them is rejected."""

    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << RULES[name].bit for name in set(self.rules))

    def violations(self) -> Column:
        return F.col("failure_bits").bitwiseAND(self.mask)

    def keeps(self) -> Column:
        return self.violations() == 0


MINIMAL = QualityPolicy(1, ("too_few_words", "repeated_phrases"))
STANDARD = QualityPolicy(
    2,
    (
        *MINIMAL.rules,
        "many_symbols",
        "mostly_repeated_lines",
        "odd_word_length",
        "shouting",
        "few_letters",
    ),
)
STRICT = QualityPolicy(3, (*STANDARD.rules, "some_repeated_lines", "unfinished_lines"))


def evaluate_rules(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, the text metrics and ``failure_bits`` for each input row.

    Rows are evaluated independently, so null and duplicate ids pass through. A null or empty text has 0 for every
    metric and fails ``too_few_words``.
    """
    return _evaluate_rules(docs, F.col("doc_id"))


def apply_policy(
    rule_results: DataFrame, policy: QualityPolicy = STANDARD
) -> DataFrame:
    """Add the policy's ``kept`` flag and ``policy_version`` to the rule results."""
    return rule_results.withColumns(
        {"kept": policy.keeps(), "policy_version": F.lit(policy.version)}
    )


def filter_by_policy(docs: DataFrame, policy: QualityPolicy = STANDARD) -> DataFrame:
    """Return the input rows that pass the policy, unchanged and including duplicates."""
    return (
        _evaluate_rules(docs, F.struct("*").alias("row"))
        .filter(policy.keeps())
        .select("row.*")
    )


def rule_ablations(
    rule_results: DataFrame,
    policies: Iterable[QualityPolicy] = (MINIMAL, STANDARD, STRICT),
) -> DataFrame:
    """For each policy and rule, count documents kept, documents failing the rule, and what removing it would recover."""
    bitmask_counts = rule_results.groupBy("failure_bits").agg(
        F.count("*").alias("n_docs"), F.sum("n_words").alias("n_words")
    )
    policy_rules = [
        F.struct(
            F.lit(policy.version).alias("policy_version"),
            F.lit(name).alias("rule"),
            F.lit(1 << RULES[name].bit).cast("long").alias("flag"),
            policy.violations().alias("violations"),
        )
        for policy in policies
        for name in policy.rules
    ]
    violations = F.col("violations")
    flag = F.col("flag")

    def sum_if(col_name: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(col_name)).otherwise(0))

    return (
        bitmask_counts.select("n_docs", "n_words", F.inline(F.array(*policy_rules)))
        .groupBy("policy_version", "rule")
        .agg(
            sum_if("n_docs", violations == 0).alias("n_kept"),
            sum_if("n_docs", violations.bitwiseAND(flag) != 0).alias("n_failed"),
            sum_if("n_docs", violations == flag).alias("n_regained"),
            sum_if("n_words", violations == flag).alias("words_regained"),
        )
    )


def _evaluate_rules(docs: DataFrame, passthrough_col: Column) -> DataFrame:
    # Predicates are not pushed down through a generator, so filtering on the bits cannot recompute the metrics.
    metrics = docs.select(
        passthrough_col, F.inline(F.transform(F.array(text_or_empty()), _text_metrics))
    )
    flags = (
        F.shiftleft(F.expr(rule.fails_when).cast("long"), rule.bit)
        for rule in RULES.values()
    )
    return metrics.withColumn("failure_bits", sum(flags))


def _text_metrics(text: Column) -> Column:
    def count_chars(char_class: str) -> Column:
        return F.length(F.regexp_replace(text, f"[^{char_class}]+", ""))

    def compute_metrics(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": count_chars("#*$%&|<>"),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_finished_lines": F.regexp_count(
                text, F.lit(r"""[.!?"'”»。！？][\x20\t\r]*+(?:\n|\z)""")
            ),
            "n_letters": count_chars(r"\p{L}\p{M}"),
            "n_capitals": count_chars(r"\p{Lu}"),
        }
        return F.struct(
            *alias_columns({name: count.cast("long") for name, count in counts.items()})
        )

    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    all_words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    return let(
        all_words,
        lambda words: let(non_blank_lines, lambda lines: compute_metrics(words, lines)),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once. Sorting makes duplicate n-grams adjacent."""

    def make_ngram(start: Column) -> Column:
        phrase = F.concat_ws(
            " ", *(words[start + offset] for offset in range(REPEAT_WINDOW))
        )
        return F.struct(phrase.alias("phrase"), start.alias("start"))

    def count_covered_words(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            prev_phrase, next_phrase = (
                F.get(sorted_ngrams, index + offset)["phrase"] for offset in (-1, 1)
            )
            return (ngram["phrase"] == prev_phrase) | (ngram["phrase"] == next_phrase)

        starts = F.filter(sorted_ngrams, is_duplicate)["start"]
        positions = F.transform(
            starts,
            lambda start: F.array(*(start + offset for offset in range(REPEAT_WINDOW))),
        )
        return F.size(F.array_distinct(F.flatten(positions)))

    ngrams = F.transform(
        F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW), make_ngram
    )
    return F.when(
        F.size(words) > REPEAT_WINDOW, let(F.sort_array(ngrams), count_covered_words)
    ).otherwise(0)
