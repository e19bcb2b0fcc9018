"""Predefined corpus reports over a directory of Parquet tables: ``documents``, ``labels`` and ``benchmark``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.llm.corpus import materialize, vocabulary_path
from holdfast.llm.decontamination import contamination_report
from holdfast.llm.jaccard_join import JaccardConfig, jaccard_components
from holdfast.llm.licenses import LICENSE_NAMES, scan_licenses
from holdfast.llm.mixing import MixConfig, round_robin_weights, plan_mix
from holdfast.llm.quality_classifier import fit_classifier, score_quality
from holdfast.llm.quality_rules import MINIMAL, apply_policy, evaluate_rules
from holdfast.llm.substring_dedup import remove_duplicate_substrings
from holdfast.llm.token_files import read_token_files, write_token_files
from holdfast.sources.files import fresh_folder
from holdfast.sources.tables import table_path

TRAINING_MIX = MixConfig(round_robin_weights([5, 2, 1]), volume=1.5, max_epochs=2)
END_ID = 2
MIN_GOOD_SCORE = 0.3


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being good. 20% of documents are held out of training for evaluation."""
    docs = read_corpus_table(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_classifier(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= MIN_GOOD_SCORE).cast("int").alias("predicted")
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    plan = plan_mix(read_corpus_table(spark, data_dir), TRAINING_MIX)
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document duplicates 50+ byte spans of an earlier one, and a hash of the remaining text."""
    return remove_duplicate_substrings(
        read_corpus_table(spark, data_dir), min_bytes=50
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics, failed rules, and results under the minimal and standard policies."""
    rule_results = materialize(
        evaluate_rules(read_corpus_table(spark, data_dir)), "ledger"
    )
    base_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    base_failed = (~MINIMAL.keeps()).alias("base_failed")
    return apply_policy(rule_results).select(
        *base_cols, base_failed, "kept", "failure_bits", "policy_version"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using an 85% Jaccard threshold on four-word shingles."""
    return jaccard_components(
        read_corpus_table(spark, data_dir), JaccardConfig(shingle_words=4, percent=85)
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences each document mentions. The base columns count only exact matches of the four most common."""
    base_phrases = [notice.phrase for notice in LICENSE_NAMES]
    base_matches = F.filter(
        "matches",
        lambda match: match["phrase"].isin(base_phrases) & (match["edits"] == 0),
    )

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches["label"])), ",")

    return scan_licenses(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches["word"]).alias("first_word"),
        F.array_max(base_matches["word"]).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max("matches.score"), F.lit(0.0)).alias("score"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document is contaminated with benchmark items, and which ones."""
    return contamination_report(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def token_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's offset and checksum in the corpus token files."""
    return token_manifest(read_corpus_table(spark, data_dir)).drop("folder")


def token_manifest(docs: DataFrame) -> DataFrame:
    """Write the token files to the shared directory, then read them back and return a manifest row per document."""
    output_dir = fresh_folder(docs.sparkSession, "tokens")
    write_token_files(docs, output_dir, vocabulary_path("byte_bpe_50k.json"), END_ID)
    tokenized_docs = read_token_files(docs.sparkSession, output_dir).withColumn(
        "folder", F.lit(output_dir)
    )
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"), "folder"
    )
