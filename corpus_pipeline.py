"""Pipeline that turns raw documents into token files for language model training.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes the full
output of the previous stage.
"""

from pyspark.sql import DataFrame, SparkSession

from holdfast.llm.corpus import materialize
from holdfast.llm.decontamination import decontaminate
from holdfast.llm.jaccard_join import JaccardConfig, drop_near_duplicates
from holdfast.llm.mixing import mix_corpus
from holdfast.llm.quality_rules import filter_by_policy
from holdfast.llm.queries import TRAINING_MIX, read_corpus_table, token_manifest


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the standard quality rules. Null and empty texts are dropped."""
    return filter_by_policy(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id document in each group of exact or near duplicates. Repeated rows are kept once."""
    return drop_near_duplicates(docs, JaccardConfig(shingle_words=5, percent=80))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. An empty table drops nothing."""
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the training mix, with one row per sampled document per epoch. Null is treated as a regular source."""
    return mix_corpus(docs, TRAINING_MIX)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files and return a manifest with each input row's position and the output directory."""
    return token_manifest(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", remove_benchmark_leaks),
    ("source_mix", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output in the shared directory."""
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
