"""Exact Jaccard similarity self-join on word shingles, using the size-aware algorithm.

1. Deduplicate documents with identical shingle sets. Prune sets with too many unique shingles to match any other.
2. Sort shingles by ascending frequency. Similar sets share two shingles in their prefixes under this ordering.
3. Generate candidate pairs. A set with a short prefix is light: it enumerates the shingle pairs in its prefix and is
   joined to the light sets with the same pair. A heavy set scans the posting list of each of its shingles instead.
   The boundary is the prefix length with the lowest estimated cost (Deng, Tao and Li, "Overlap Set Similarity Joins
   with Theoretical Guarantees", 2018).
4. Verify the candidate pairs against their full shingle sets.

A cluster of near duplicates would produce a quadratic number of candidates. To avoid this, every set in a hot posting
list is first compared with one pivot. Sets that match the pivot are already connected, so only the unmatched sets
(``is_stray``) are paired with the rest of the list. This runs before step 3, so a list with no unmatched sets adds
nothing to the estimated cost and yields no pairs. The shingles and signatures of such a cluster are hot keys, so every
join on them is salted.
"""

from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.errors import SettingsError
from holdfast.llm.components import connected_components
from holdfast.llm.corpus import (
    broadcast_if_small,
    row_key,
    filter_by_row_keys,
    materialize,
)
from holdfast.llm.shingling import shingle_sets
from holdfast.operators.joins import skew_aware_lookup, salted_lookup

# A posting list with more sets than this is considered hot and is assigned a pivot.
CROWDED = 4
# Posting lists are split across tasks in buckets of roughly this many sets.
PART_SIZE = 1024


@dataclass(frozen=True)
class JaccardConfig:
    """Two sets of ``shingle_words``-word shingles match if their Jaccard similarity is at least ``percent`` percent."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 50 < self.percent <= 100:
            raise SettingsError(
                "A shingle needs a word, and the similarity must be over 50 and at most 100 percent"
            )

    def links(self, overlap: Column, size: Column, other_size: Column) -> Column:
        return 100 * overlap.cast("long") >= self.percent * (
            size + other_size - overlap
        )

    def may_link(self, overlap: Column, size: Column) -> Column:
        """Check whether a set meets the threshold in the best case, where the other set holds only the overlap."""
        return self.links(overlap, size, overlap)


def jaccard_components(
    docs: DataFrame,
    similarity: JaccardConfig = JaccardConfig(),
    boundary: int | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the minimum id in its component) for each input row.

    A text with no words matches nothing. Rows are matched on text only, so rows with the same id can end up in
    different components. A row with a null id is matched like any other but never supplies the component id.
    ``boundary`` overrides the maximum prefix length of a light set; it affects performance only, never the result.
    """
    components = _assign_components(docs, similarity, boundary)
    min_ids = materialize(
        components.filter("n_shingles > 0")
        .groupBy("root")
        .agg(F.min("doc_id").alias("leader")),
        "leaders",
    )
    component_id = F.coalesce("leader", "doc_id").alias("component_id")
    return skew_aware_lookup(components, min_ids, "root", "row_key").select(
        "doc_id", "n_shingles", component_id
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: JaccardConfig = JaccardConfig()
) -> DataFrame:
    """Keep the row with the minimum id in each component, plus all rows with no words. Rows are returned unchanged."""
    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "row_key")
    row_counts = (
        _assign_components(docs, similarity, None)
        .filter("n_shingles > 0")
        .groupBy("root", "doc_id", "row_key")
        .count()
    )
    survivors = row_counts.groupBy("root").agg(
        F.min(sort_key)["row_key"].alias("keeper"), F.sum("count").alias("n_rows")
    )
    duplicates = skew_aware_lookup(
        row_counts,
        materialize(survivors.filter("n_rows > 1"), "keepers"),
        "root",
        "row_key",
        "inner",
    )
    duplicates = materialize(
        duplicates.filter("row_key != keeper OR count > 1"), "copies"
    )

    repeated_survivors = filter_by_row_keys(
        docs, duplicates.filter("row_key = keeper"), "semi"
    )
    deduplicated = repeated_survivors.select(
        row_key().alias("row_key"), F.struct("*").alias("row")
    ).dropDuplicates(["row_key"])
    return filter_by_row_keys(docs, duplicates, "anti").union(
        deduplicated.select("row.*")
    )


def jaccard_links(
    docs: DataFrame,
    similarity: JaccardConfig = JaccardConfig(),
    boundary: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``doc_id`` and set ``digest``, and all edges (``first``, ``second``) between distinct sets.

    The edge count is quadratic in the size of a near-duplicate cluster. ``jaccard_components`` avoids that cost.
    """
    doc_digests, sets = _candidate_sets(docs, similarity)
    postings = _prefix_postings(sets, similarity).withColumn("is_stray", F.lit(True))
    edges = _verified(
        _candidate_pairs(_signatures(postings, similarity, boundary), similarity),
        sets,
        similarity,
    )
    for side in ("first", "second"):
        edges = edges.join(
            sets.select(F.col("set_id").alias(side), "digest"), side
        ).withColumn(side, F.col("digest"))
        edges = edges.drop("digest")
    return doc_digests.select("doc_id", "digest"), edges.select("first", "second")


def _assign_components(
    docs: DataFrame, similarity: JaccardConfig, boundary: int | None
) -> DataFrame:
    """Return ``doc_id``, ``row_key``, ``n_shingles`` and ``root`` (a unique component key) for each input row."""
    doc_digests, sets = _candidate_sets(docs, similarity)
    pivot_edges, remaining_postings = _prune_hot_postings(
        _prefix_postings(sets, similarity), sets, similarity
    )
    candidates = _candidate_pairs(
        _signatures(remaining_postings, similarity, boundary), similarity
    )
    edges = pivot_edges.union(_verified(candidates, sets, similarity))

    node_digests = sets.select(F.col("set_id").alias("node"), "digest")
    roots = (
        connected_components(edges)
        .join(broadcast_if_small(node_digests), "node")
        .select("digest", "root")
    )
    roots = skew_aware_lookup(
        roots, node_digests.toDF("root", "root_digest"), "root", "digest"
    ).drop("root")
    with_roots = skew_aware_lookup(
        doc_digests, materialize(roots, "roots"), "digest", "row_key"
    )
    return with_roots.select(
        "doc_id",
        "row_key",
        "n_shingles",
        F.coalesce("root_digest", "digest").alias("root"),
    )


def _candidate_sets(
    docs: DataFrame, similarity: JaccardConfig
) -> tuple[DataFrame, DataFrame]:
    """Return each row with its set's digest and size, and the distinct sets that could match another set.

    A set cannot match if it has more unique shingles than the threshold allows. Most sets can be pruned by counting
    only the shingles in a fixed fraction of the hash range, somewhat larger than the allowed fraction.
    """
    sample_fraction = (100 - similarity.percent) / 60
    hash_cutoff = int(sample_fraction * 2**64) - 2**63
    size = F.size("shingles").cast("long")
    sampled_shingles = F.filter(
        "shingles", lambda shingle: shingle < hash_cutoff
    ).alias("counted")
    all_sets = shingle_sets(docs, similarity.shingle_words)
    doc_digests = materialize(
        all_sets.select(
            "doc_id", "row_key", "digest", size.alias("n_shingles"), sampled_shingles
        ),
        "members",
    )

    digest_hash = F.xxhash64("digest").alias("owner")
    owners = doc_digests.select(
        digest_hash, F.explode("counted").alias("shingle")
    ).groupBy("shingle")
    owners = owners.agg(
        F.min("owner").alias("owner"), F.max("owner").alias("last_owner")
    ).filter("owner = last_owner")
    unique_counts = owners.groupBy("owner").agg(F.count("*").alias("n_own"))
    distinct_sets = (
        doc_digests.filter("n_shingles > 0")
        .groupBy("digest", "n_shingles")
        .agg(F.min("row_key").alias("row_key"))
    )
    # Ignore the count if two digests have a hash collision, since it is then unsafe to prune on.
    n_unique = F.when(
        F.count("*").over(Window.partitionBy("owner")) == 1, F.col("n_own")
    )
    candidates = (
        distinct_sets.select("*", digest_hash)
        .join(unique_counts, "owner", "left")
        .withColumn("n_shared", F.col("n_shingles") - F.zeroifnull(n_unique))
        .filter(similarity.may_link(F.col("n_shared"), F.col("n_shingles")))
    )
    candidate_docs = filter_by_row_keys(
        docs.select("doc_id", "text"),
        materialize(candidates.select("row_key"), "linkable"),
        "semi",
    )
    sets = shingle_sets(candidate_docs, similarity.shingle_words).select(
        "digest", size.alias("size"), "shingles"
    )
    sets = sets.dropDuplicates(["digest"]).withColumn(
        "set_id", F.monotonically_increasing_id()
    )
    return doc_digests.drop("counted"), materialize(sets, "sets")


def _prefix_postings(sets: DataFrame, similarity: JaccardConfig) -> DataFrame:
    """Return one posting per ``shingle`` in each set's prefix, with the shingle's frequency as ``n_sets``.

    The prefix holds the set's rarest shingles among those that also occur in another set. It is long enough to include
    the first two shingles shared with any matching set. ``rest`` counts the set's shared shingles from this one onward.
    """
    shingles = sets.select("set_id", "size", F.explode("shingles").alias("shingle"))
    frequencies = materialize(
        shingles.groupBy("shingle")
        .agg(F.count("*").alias("n_sets"))
        .filter("n_sets > 1"),
        "frequencies",
    )
    by_rarity = F.sort_array(F.collect_list(F.struct("n_sets", "shingle"))).alias(
        "by_rarity"
    )
    sorted_sets = (
        salted_lookup(shingles, frequencies, "shingle", "set_id", "inner")
        .groupBy("set_id", "size")
        .agg(by_rarity)
    )
    n_shared = F.size("by_rarity")
    slack = n_shared - F.ceil(F.col("size") * similarity.percent / 100).cast("int")
    prefix = F.slice("by_rarity", 1, slack + 2).alias("prefix")
    prefixes = materialize(
        sorted_sets.filter(slack >= 0).select(
            "set_id", "size", n_shared.alias("n_shared"), prefix
        ),
        "rarest",
    )
    exploded = prefixes.select("*", F.posexplode("prefix").alias("place", "held"))
    return exploded.select(
        "set_id", "size", (F.col("n_shared") - F.col("place")).alias("rest"), "held.*"
    )


def _prune_hot_postings(
    postings: DataFrame, sets: DataFrame, similarity: JaccardConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the edges to the pivots of hot posting lists, and the postings still needed for candidate generation.

    Two sets that these edges do not connect cannot both match a list's pivot, so one of them is flagged ``is_stray`` in
    every list they share. ``n_sets`` is replaced by the number of sets that a scan of the list would have to compare.
    """
    # Add 1 because this may be the second shingle that two sets have in common.
    entry = F.struct("set_id", "size", (F.col("rest") + 1).alias("reach"))
    # The pivot is the set with the smallest fraction of shingles rarer than this one.
    centrality = (F.col("rest") / F.col("size")).alias("centrality")
    list_stats = postings.groupBy("shingle").agg(
        F.count("*").alias("n_listed"),
        F.min("size").alias("least_size"),
        F.max(F.struct(centrality, entry.alias("entry")))["entry"].alias("pivot"),
    )
    pivot = F.col("pivot")
    hot_lists = materialize(list_stats.filter(F.col("n_listed") > CROWDED), "crowds")
    with_pivots = skew_aware_lookup(postings, hot_lists, "shingle", "set_id")
    with_pivots = with_pivots.filter(
        pivot.isNull()
        | similarity.links(entry["reach"], entry["size"], F.col("least_size"))
    )
    pivot_edges = (
        with_pivots.filter(_is_candidate_pair(entry, pivot, similarity))
        .select(*_ordered_pair(entry, pivot))
        .distinct()
    )
    pivot_edges = materialize(_verified(pivot_edges, sets, similarity), "spokes")

    matched_pairs = broadcast_if_small(pivot_edges).withColumn("is_linked", F.lit(True))
    flagged = with_pivots.select("*", *_ordered_pair(entry, pivot)).join(
        matched_pairs, ["first", "second"], "left"
    )
    flagged = flagged.withColumn(
        "is_stray", F.isnull("is_linked") & ~entry.eqNullSafe(pivot)
    )
    unmatched_counts = (
        flagged.filter(pivot.isNotNull() & F.col("is_stray"))
        .groupBy("shingle")
        .agg(F.count("*").alias("n_strays"))
    )
    flagged = skew_aware_lookup(
        flagged,
        materialize(unmatched_counts, "strays"),
        "shingle",
        "set_id",
        hot_in=postings,
    )
    list_length = F.coalesce("n_listed", F.least("n_sets", F.lit(CROWDED)))
    n_sets = (
        F.when(F.col("is_stray"), list_length)
        .otherwise(F.col("n_strays"))
        .alias("n_sets")
    )
    return pivot_edges, flagged.select(
        "set_id", "size", "rest", "shingle", n_sets, "is_stray"
    ).filter("n_sets > 0")


def cheapest_boundary(prefixes: DataFrame) -> int:
    """Return the maximum prefix length for light sets that minimises the estimated cost.

    A light set's cost is the number of pairs it enumerates; a heavy set's is the total length of the lists it scans.
    """
    length = F.size("prefix").cast("long")
    scan_cost = F.aggregate(
        "prefix.n_sets", F.lit(0.0), lambda acc, n_sets: acc + n_sets
    )
    cost_saving = F.sum(scan_cost - length * (length - 1) / 2)
    savings_by_length = sorted(
        prefixes.groupBy(length.alias("length")).agg(cost_saving).collect()
    )
    cumulative_savings = zip(
        accumulate(saving for _, saving in savings_by_length),
        (length for length, _ in savings_by_length),
    )
    return max([(0, 0), *cumulative_savings])[1]


def _signatures(
    postings: DataFrame, similarity: JaccardConfig, boundary: int | None
) -> DataFrame:
    """Return each set's ``entry`` and ``is_stray`` flag for each ``signature`` (a shingle or a shingle pair).

    An entry's ``reach`` is an upper bound on its overlap with any set it is first paired with under this signature.
    Two entries are paired only if one is a probe (``seeks``): a heavy set under a shingle, or a light set under a
    shingle pair. A shingle pair inherits ``is_stray`` from its rarer shingle.
    """
    rarest_first = F.sort_array(
        F.collect_list(F.struct("rest", "shingle", "n_sets", "is_stray")), asc=False
    )
    prefixes = materialize(
        postings.groupBy("set_id", "size").agg(rarest_first.alias("prefix")), "prefixes"
    )
    is_light = F.size("prefix") <= (
        cheapest_boundary(prefixes) if boundary is None else boundary
    )
    exploded = prefixes.select("*", F.posexplode("prefix").alias("place", "held"))
    current, earlier = F.col("held"), F.col("earlier")

    def make_entry(max_overlap: Column, is_probe: Column) -> Column:
        return F.struct(
            "set_id", "size", max_overlap.alias("reach"), is_probe.alias("seeks")
        )

    singles = exploded.filter(similarity.may_link(current["rest"], F.col("size")))
    singles = singles.select(
        current["shingle"], make_entry(current["rest"], ~is_light), current["is_stray"]
    )
    pairs = exploded.filter(is_light).select(
        "*", F.explode(F.slice("prefix", 1, F.col("place"))).alias("earlier")
    )
    pair_hash = F.xxhash64(earlier["shingle"], current["shingle"])
    pairs = pairs.select(
        pair_hash, make_entry(current["rest"] + 1, F.lit(True)), earlier["is_stray"]
    )
    return singles.union(pairs).toDF("signature", "entry", "is_stray")


def _candidate_pairs(entries: DataFrame, similarity: JaccardConfig) -> DataFrame:
    """Pair each ``is_stray`` entry with the other entries in its posting list. Long lists are joined in buckets."""
    list_stats = entries.groupBy("signature").agg(
        F.min("entry.size").alias("least_size"),
        F.ceil(F.count("*") / PART_SIZE).alias("n_parts"),
        ((F.count("*") > 1) & F.bool_or("entry.seeks") & F.bool_or("is_stray")).alias(
            "is_sought"
        ),
    )
    left, right = F.col("visitor"), F.col("entry")
    eligible = salted_lookup(
        entries,
        materialize(list_stats.filter("is_sought"), "lists"),
        "signature",
        "entry",
        "inner",
    )
    eligible = eligible.filter(
        similarity.links(right["reach"], right["size"], F.col("least_size"))
    )
    bucketed = eligible.select(
        "signature",
        F.pmod(F.xxhash64("entry.set_id"), "n_parts").alias("part"),
        "entry",
    )
    all_buckets = F.explode(F.sequence(F.lit(0), F.col("n_parts") - 1)).alias("part")
    return (
        eligible.filter("is_stray")
        .select("signature", all_buckets, right.alias("visitor"))
        .join(bucketed, ["signature", "part"])
        .filter(
            (left["seeks"] | right["seeks"])
            & _is_candidate_pair(left, right, similarity)
        )
        .select(*_ordered_pair(left, right))
        .distinct()
    )


def _is_candidate_pair(
    left: Column, right: Column, similarity: JaccardConfig
) -> Column:
    max_overlap = F.least(left["reach"], right["reach"])
    return (left["set_id"] != right["set_id"]) & similarity.links(
        max_overlap, left["size"], right["size"]
    )


def _ordered_pair(left: Column, right: Column) -> tuple[Column, Column]:
    ids = left["set_id"], right["set_id"]
    return F.least(*ids).alias("first"), F.greatest(*ids).alias("second")


def _verified(
    pairs: DataFrame, sets: DataFrame, similarity: JaccardConfig
) -> DataFrame:
    """Return the pairs that meet the threshold. The joins are salted because one pivot can appear in most pairs."""
    pairs = id_pairs = materialize(pairs, "pairs")
    for side, other_side in (("first", "second"), ("second", "first")):
        side_sets = sets.select("set_id", "size", "shingles").toDF(
            side, f"{side}_size", f"{side}_set"
        )
        pairs = salted_lookup(
            pairs, side_sets, side, other_side, "inner", hot_in=id_pairs
        )
    overlap = F.size(F.array_intersect("first_set", "second_set"))
    is_match = F.exists(
        F.array(overlap),
        lambda count: similarity.links(
            count, F.col("first_size"), F.col("second_size")
        ),
    )
    return pairs.filter(is_match).select("first", "second")
