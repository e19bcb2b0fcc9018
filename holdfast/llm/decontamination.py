"""Detection of benchmark contamination in training documents.

The shingle at each word position of each document is looked up in an index of benchmark shingles. Candidate pairs come
from prefix filtering: an item's seeds are its rarest shingles, enough that the rest cannot reach the minimum
similarity. Every match therefore contains a seed, while boilerplate does not pair a document with every item that uses
it. For each document-item pair, one sweep over the shared shingles gives the exact similarity of all item-sized
windows.

Only matching shingles are shuffled, never the texts. The index is broadcast; a large index is split into fixed-size
parts with one scan each. Verification of an item that occurs in many documents is spread across tasks to avoid skew.
"""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.errors import SettingsError
from holdfast.llm.corpus import (
    row_key,
    filter_by_row_keys,
    session_settings,
    materialize,
    select_texts,
    text_or_empty,
)
from holdfast.operators.joins import skew_aware_lookup
from holdfast.sources.tables import create_empty_df

# Approximate total word count of the shingles looked up in one scan of the documents.
INDEX_ENTRIES_PER_SCAN = 2**23
# Tolerance so that floating-point rounding does not reject a similarity exactly at the threshold.
ROUNDING = 1e-12
# Scripts written without spaces between words, plus the kana prolonged sound mark, which belongs to no script.
UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}ーｰ"
# ASCII is listed first as a fast path that skips the Unicode script lookup.
WORD = (
    rf"[a-z0-9[\p{{L}}\p{{M}}\p{{N}}&&[^{UNSPACED}]]]+|[\p{{L}}\p{{M}}\p{{N}}]\p{{M}}*"
)


@dataclass(frozen=True)
class MatchConfig:
    """Match settings: a window must reach ``min_similarity``, measured on shingles of ``shingle_words`` words."""

    shingle_words: int = 5
    min_similarity: float = 0.8

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.min_similarity <= 1:
            raise SettingsError(
                "Shingles need a word, and the similarity lies in (0, 1]"
            )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return ``doc_id``, ``row_key``, ``item_id``, ``similarity`` and ``start`` for each document-item match.

    ``benchmark`` has ``item_id`` and ``text``. Words are lowercased runs of letters and digits. Similarity is the
    weighted fraction of the item's distinct shingles found in an item-sized window; a shingle shared by k distinct
    items, such as a boilerplate question, has weight 1/k. ``start`` is the zero-based word offset of the best window.

    Every copy that reaches ``min_similarity`` is found, even if edited or truncated. A text shorter than the item is
    treated as one window, and ties go to the earliest window.

    An item shorter than one shingle is a single shingle of all its words. In scripts without spaces, such as Chinese,
    Japanese and Thai, each letter is a word. Texts and items that are null or have no words never match. Null ids are
    preserved, and duplicate rows in either table are reported once.
    """
    # Spark's default lowercasing makes every executor initialise ICU tables first, which takes seconds.
    with session_settings(
        docs.sparkSession, {"spark.sql.icu.caseMappings.enabled": "false"}
    ):
        return materialize(_find_matches(docs, benchmark, config), "matches")


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, matched ``item_ids`` and the best ``similarity`` (or null) per input row."""
    matches = find_contamination(docs, benchmark, config).groupBy("row_key")
    matches = matches.agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        F.max("similarity").alias("similarity"),
    )
    report = docs.select("doc_id", row_key().alias("row_key")).join(
        matches, "row_key", "left"
    )
    item_ids = F.coalesce("item_ids", F.array()).alias("item_ids")
    return report.select(
        "doc_id",
        F.isnotnull("similarity").alias("contaminated"),
        item_ids,
        "similarity",
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows that contain a benchmark item, leaving the rest unchanged."""
    return filter_by_row_keys(docs, find_contamination(docs, benchmark, config), "anti")


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    items = benchmark.select("item_id", _words().alias("words")).filter(
        F.size("words") > 0
    )
    items = items.withColumn("item", F.xxhash64("words"))
    item_shingles = materialize(_weighted_shingles(items, config), "shingles")
    hits = _find_shingle_hits(docs, item_shingles)

    seeds = item_shingles.filter("seed").select("shingle", "item")
    seed_hits = skew_aware_lookup(
        hits.select("row_key", "shingle").distinct(),
        seeds,
        "shingle",
        "row_key",
        "inner",
    )
    candidates = materialize(
        seed_hits.select("row_key", "item").distinct(), "candidates"
    )
    candidate_shingles = skew_aware_lookup(
        candidates, item_shingles, "item", "row_key", "inner"
    )
    # Force a sort-merge join: hits compress so well that Spark would underestimate their size and broadcast them.
    shared_shingles = candidate_shingles.join(
        hits.hint("merge"), ["row_key", "shingle"]
    )
    matches = _best_windows(shared_shingles).filter(
        _meets_min_similarity(F.col("similarity"), config)
    )
    item_ids = items.select("item", "item_id").distinct()
    return skew_aware_lookup(
        matches, item_ids, "item", "row_key", "inner", hot_in=candidates
    ).select("doc_id", "row_key", "item_id", "similarity", "start")


def _weighted_shingles(items: DataFrame, config: MatchConfig) -> DataFrame:
    """Return the ``size``, ``weight`` and ``seed`` flag for each ``item`` and distinct ``shingle``.

    Each row also has the item's ``length`` in words and its ``total`` weight. Weights are decimals so that their sums
    do not depend on summation order.
    """
    length = F.size("words")
    size = F.least(length, F.lit(config.shingle_words))
    sized_items = items.select(
        "item", "words", length.alias("length"), size.alias("size")
    )
    shingles = (
        _places(sized_items)
        .select("item", "length", "size", _shingle().alias("shingle"))
        .distinct()
    )
    one = F.lit(1).cast("decimal(1, 0)")
    weights = (
        shingles.groupBy("shingle")
        .agg((one / F.count("*")).alias("weight"))
        .filter("weight < 1")
    )
    weighted = skew_aware_lookup(shingles, weights, "shingle", "item").withColumn(
        "weight", F.coalesce("weight", one)
    )
    item_window = Window.partitionBy("item")
    cumulative_weight = F.sum("weight").over(item_window.orderBy("weight", "shingle"))
    weighted = weighted.withColumn("total", F.sum("weight").over(item_window))
    return weighted.withColumn(
        "seed", _meets_min_similarity(_weight_fraction(cumulative_weight), config)
    )


def _find_shingle_hits(docs: DataFrame, shingles: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``row_key``, ``place`` and ``shingle`` for each hash match; false positives are possible."""
    sizes, n_entries = shingles.agg(F.collect_set("size"), F.sum("size")).first()
    if not sizes:
        return create_empty_df(
            docs.sparkSession, "doc_id long, row_key string, place int, shingle string"
        )

    doc_words = select_texts(docs).select(
        "doc_id", row_key().alias("row_key"), _words().alias("words")
    )
    valid_sizes = F.filter(F.lit(sorted(sizes)), lambda size: size <= F.size("words"))
    positions = _places(doc_words.select("*", F.explode(valid_sizes).alias("size")))
    doc_shingles = positions.select(
        "doc_id", "row_key", "place", _shingle().alias("shingle")
    )
    key = F.xxhash64("shingle")
    n_scans = math.ceil(n_entries / INDEX_ENTRIES_PER_SCAN)
    index_parts = (
        shingles.filter(F.pmod(key, n_scans) == i).select(key.alias("key"))
        for i in range(n_scans)
    )
    scans = (
        doc_shingles.join(F.broadcast(part), key == F.col("key"), "semi").distinct()
        for part in index_parts
    )
    return reduce(DataFrame.union, (materialize(scan, "hits") for scan in scans))


def _best_windows(shared_shingles: DataFrame) -> DataFrame:
    """Compute the best ``similarity`` and its ``start`` per document and ``item`` from their shared shingles."""
    pair_keys = ["doc_id", "row_key", "item"]
    pair_window = Window.partitionBy(*pair_keys)
    pos = F.col("place")
    weight = F.col("weight")
    ordered_window = pair_window.orderBy("shingle", "place")
    prev = F.when(
        F.lag("shingle").over(ordered_window) == F.col("shingle"),
        F.lag(pos).over(ordered_window),
    )
    # Count a shingle once per window: an occurrence only contributes to windows that exclude the previous occurrence.
    spans = shared_shingles.withColumn(
        "first", F.greatest(pos + F.col("size") - F.col("length"), prev + 1, F.lit(0))
    )
    enter_event = F.struct(F.col("first").alias("start"), weight.alias("change"))
    exit_event = F.struct((pos + 1).alias("start"), (-weight).alias("change"))
    return (
        spans.select(*pair_keys, "total", F.inline(F.array(enter_event, exit_event)))
        .withColumn(
            "similarity",
            _weight_fraction(F.sum("change").over(pair_window.orderBy("start"))),
        )
        .groupBy(*pair_keys)
        .agg(
            F.max(F.struct("similarity", (-F.col("start")).alias("earliness"))).alias(
                "best"
            )
        )
        .select(
            *pair_keys, "best.similarity", (-F.col("best.earliness")).alias("start")
        )
    )


def _weight_fraction(weight: Column) -> Column:
    return weight.cast("double") / F.col("total").cast("double")


def _meets_min_similarity(similarity: Column, config: MatchConfig) -> Column:
    return similarity >= config.min_similarity - ROUNDING


def _words() -> Column:
    return F.regexp_extract_all(F.lower(text_or_empty()), F.lit(WORD), 0)


def _places(df: DataFrame) -> DataFrame:
    """Explode each row by shingle start position (``place``). Rows must have at least ``size`` ``words``."""
    return df.select(
        "*",
        F.explode(F.sequence(F.lit(0), F.size("words") - F.col("size"))).alias("place"),
    )


def _shingle() -> Column:
    return F.concat_ws(" ", F.slice("words", F.col("place") + 1, F.col("size")))
