"""Exact-size stratified splits that are deterministic for a seed, regardless of row order or partitioning.

Each row's key is hashed with the seed, and each split takes the lowest remaining hashes (``draw``) of each label.
The rows are never sorted or shuffled: a few histogram passes find the cutoff hash of each split, so assigning a
row only takes a comparison against those cutoffs.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.columns import CUSTOMER_ROLES, LABEL, ROW_ID, ColumnRoles
from holdfast.errors import DataError
from holdfast.functions.names import col
from holdfast.functions.numbers import int_div
from holdfast.functions.scores import encode_label
from holdfast.operators.joins import skew_aware_lookup
from holdfast.sources.files import checkpoint_rows

TEST_FRACTION = 0.2
SEED = 42
MIN_ROWS = 2

# Each histogram pass resolves this many more bits of the hash, until few enough candidates remain to collect them.
BITS_PER_PASS = 10
LISTABLE_DRAWS = 4096


class LabelCounts(NamedTuple):
    """Row counts per class, indexable by label (0 or 1)."""

    negatives: int
    positives: int

    @property
    def total(self) -> int:
        return self.negatives + self.positives

    def without(self, part: LabelCounts) -> LabelCounts:
        return LabelCounts(
            self.negatives - part.negatives, self.positives - part.positives
        )

    def share(self, fraction: float) -> LabelCounts:
        """Allocate ``ceil(fraction * total)`` rows proportionally between the labels; rounding ties go to label 1."""
        size = math.ceil(Fraction(str(fraction)) * self.total)
        positives = (
            (2 * self.positives * size + self.total) // (2 * self.total) if size else 0
        )
        return LabelCounts(size - positives, positives)


# Label counts by split name, and a function that computes them from a dataset's label counts.
SplitSizes = dict[str, LabelCounts]
QuotaFn = Callable[[LabelCounts], SplitSizes]


def train_test_quotas(test_fraction: float = TEST_FRACTION) -> QuotaFn:
    def compute_quotas(counts: LabelCounts) -> SplitSizes:
        test = counts.share(test_fraction)
        return {"test": test, "train": counts.without(test)}

    return compute_quotas


def train_valid_test_quotas(fraction: float = TEST_FRACTION) -> QuotaFn:
    """Hold out ``fraction`` of the rows for testing, then the same fraction of the remainder for validation."""

    def compute_quotas(counts: LabelCounts) -> SplitSizes:
        test = counts.share(fraction)
        valid = counts.without(test).share(fraction)
        return {
            "test": test,
            "valid": valid,
            "train": counts.without(test).without(valid),
        }

    return compute_quotas


def kfold_quotas(n_folds: int) -> QuotaFn:
    """Return a quota function for folds named "1", "2", ... whose sizes differ by at most one per label."""

    def compute_quotas(counts: LabelCounts) -> SplitSizes:
        return {
            str(fold + 1): LabelCounts(*((n + fold) // n_folds for n in counts))
            for fold in range(n_folds)
        }

    return compute_quotas


@dataclass(frozen=True, eq=False)
class Split:
    """A split assignment: ``part`` evaluates to a row's split name, and ``sizes`` holds the split sizes per group."""

    part: Column
    sizes: list[SplitSizes]

    def assign(self, df: DataFrame) -> DataFrame:
        return df.withColumn("split_name", self.part)

    def select(self, df: DataFrame, part: str) -> DataFrame:
        return df.filter(self.part == part)

    def n_rows(self, part: str) -> int:
        return sum(split_sizes[part].total for split_sizes in self.sizes)

    def require_feasible(self) -> None:
        """Raise ``DataError`` if any label or split has too few rows for training or evaluation."""
        for split_sizes in self.sizes:
            row_counts = {
                f"label {label}": sum(counts[label] for counts in split_sizes.values())
                for label in (0, 1)
            }
            row_counts |= {
                f"the {name} set": counts.total for name, counts in split_sizes.items()
            }
            violations = [
                f"{name} has {size}"
                for name, size in row_counts.items()
                if size < MIN_ROWS
            ]
            if violations:
                raise DataError(
                    f"A split needs {MIN_ROWS} rows per label and per set, but {', '.join(violations)}"
                )


def stratify(
    df: DataFrame,
    quota_fn: QuotaFn,
    seed: int = SEED,
    key: Sequence[str] = (ROW_ID,),
    group: str | None = None,
    n_groups: int = 1,
) -> Split:
    """Compute a stratified split of rows with a 0/1 label, using the sizes returned by ``quota_fn``.

    ``key`` must be unique within each group and label. ``group`` names a column of zero-based indices for
    ``n_groups`` groups, each of which is split independently.
    """
    stratum = 2 * F.col(group) + F.col(LABEL) if group else F.col(LABEL)
    row_hash = F.xxhash64(F.lit(seed), *key)
    hashes_df = df.select(stratum.alias("stratum"), row_hash.alias("draw"))

    buckets = _count_buckets(hashes_df, 64 - BITS_PER_PASS)
    totals = [
        sum(bucket.size for bucket in buckets[stratum_id])
        for stratum_id in range(2 * n_groups)
    ]
    sizes = [
        quota_fn(LabelCounts(*totals[2 * group_id : 2 * group_id + 2]))
        for group_id in range(n_groups)
    ]

    *leading_splits, last_split = sizes[0]
    searches = {}
    for stratum_id in range(2 * n_groups):
        rank = 0
        for name in leading_splits:
            rank += sizes[stratum_id // 2][name][stratum_id % 2]
            if rank:
                searches[name, stratum_id] = _RankSearch(stratum_id, rank).narrowed(
                    buckets
                )
    cutoffs = _find_draws_at_ranks(hashes_df, searches)

    split_name = F.lit(last_split)
    for name in reversed(leading_splits):
        stratum_cutoffs = F.lit(
            [cutoffs.get((name, stratum_id)) for stratum_id in range(2 * n_groups)]
        )
        split_name = F.when(
            row_hash <= F.get(stratum_cutoffs, stratum), name
        ).otherwise(split_name)
    return Split(split_name, sizes)


def split_by_entity(
    df: DataFrame, entity_column: str, quota_fn: QuotaFn, seed: int = SEED
) -> DataFrame:
    """Add ``split_name``, assigning all rows of an entity, such as a customer, to the same split.

    Quotas count entities, and an entity has label 1 if any of its rows does. A row with a null entity key is treated
    as its own entity.
    """
    fallback_id = F.when(col(entity_column).isNull(), F.col(ROW_ID)).alias(ROW_ID)
    keyed_df = df.withColumn("_owner", F.struct(col(entity_column), fallback_id))
    entities_df = checkpoint_rows(
        keyed_df.groupBy("_owner").agg(F.max(LABEL).alias(LABEL))
    )
    assignments_df = (
        stratify(entities_df, quota_fn, seed, key=["_owner"])
        .assign(entities_df)
        .drop(LABEL)
    )
    return skew_aware_lookup(keyed_df, assignments_df, "_owner", spread_by=ROW_ID).drop(
        "_owner"
    )


def compute_segment_quotas(
    export: DataFrame,
    column: str,
    test_fraction: float = TEST_FRACTION,
    roles: ColumnRoles = CUSTOMER_ROLES,
) -> DataFrame:
    """Return the label counts, split feasibility and test quotas for each value of ``column``."""
    label = encode_label(roles.target)
    fraction = Fraction(str(test_fraction))
    counts_df = export.groupBy(col(column)).agg(
        F.count_if(label == 1).alias("n_yes"),
        F.count_if(label == 0).alias("n_no"),
        F.count_if(label.isNull()).alias("n_bad"),
    )
    n_yes, n_no = F.col("n_yes"), F.col("n_no")
    n_rows = n_yes + n_no
    n_test = int_div(
        n_rows * fraction.numerator + (fraction.denominator - 1), fraction.denominator
    )
    is_feasible = F.least(n_yes, n_no, n_test, n_rows - n_test) >= MIN_ROWS
    # Cast to decimal because the product of two counts can overflow a bigint.
    test_yes = F.when(
        is_feasible,
        int_div(2 * n_yes.cast("decimal(19)") * n_test + n_rows, 2 * n_rows),
    )
    return counts_df.withColumns(
        {"feasible": is_feasible, "test_yes": test_yes, "test_no": n_test - test_yes}
    )


class _Bucket(NamedTuple):
    """A histogram bucket that counts a stratum's hashes from ``low`` to ``high``, inclusive."""

    low: int
    high: int
    size: int


class _RankSearch(NamedTuple):
    """The state of a search for the hash at the 1-based rank ``place`` within ``bucket``."""

    stratum: int
    place: int
    bucket: _Bucket = _Bucket(-(2**63), 2**63 - 1, 0)

    def narrowed(self, finer_buckets: Mapping[int, Sequence[_Bucket]]) -> _RankSearch:
        rank = self.place
        for bucket in finer_buckets[self.stratum]:
            if self.bucket.low <= bucket.low <= self.bucket.high:
                if rank <= bucket.size:
                    return _RankSearch(self.stratum, rank, bucket)
                rank -= bucket.size
        raise DataError("The rows changed while they were being split")


def _count_buckets(hashes_df: DataFrame, suffix_bits: int) -> dict[int, list[_Bucket]]:
    """Return each stratum's hash histogram in ascending order, ignoring the lowest ``suffix_bits`` bits."""
    buckets = defaultdict(list)
    for stratum, prefix, size in sorted(
        hashes_df.groupBy("stratum", F.shiftright("draw", suffix_bits))
        .count()
        .collect()
    ):
        buckets[stratum].append(
            _Bucket(prefix << suffix_bits, ((prefix + 1) << suffix_bits) - 1, size)
        )
    return buckets


def _find_draws_at_ranks(
    hashes_df: DataFrame, searches: dict[tuple[str, int], _RankSearch]
) -> dict[tuple[str, int], int]:
    """Find the hash at each target rank, narrowing all searches in shared passes until each bucket is one value."""
    suffix_bits = 64 - BITS_PER_PASS
    while searches and suffix_bits:
        candidates_df = hashes_df.filter(
            _in_search_bucket(searches.values(), suffix_bits)
        )
        can_collect = all(
            search.bucket.size <= LISTABLE_DRAWS for search in searches.values()
        )
        suffix_bits = 0 if can_collect else max(suffix_bits - BITS_PER_PASS, 0)
        buckets = _count_buckets(candidates_df, suffix_bits)
        searches = {
            target: search.narrowed(buckets) for target, search in searches.items()
        }
    return {target: search.bucket.low for target, search in searches.items()}


def _in_search_bucket(searches: Iterable[_RankSearch], suffix_bits: int) -> Column:
    """Check whether a hash is in one of its stratum's search buckets, using one lookup for any number of strata."""
    prefixes = defaultdict(list)
    for search in searches:
        prefixes[search.stratum].append(search.bucket.low >> suffix_bits)
    prefixes_by_stratum = F.lit(
        [prefixes[stratum] for stratum in range(max(prefixes) + 1)]
    )
    return F.array_contains(
        F.get(prefixes_by_stratum, "stratum"), F.shiftright("draw", suffix_bits)
    )
