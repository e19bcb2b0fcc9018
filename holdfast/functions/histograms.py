"""Ten-bin histograms stored as arrays of counts, and distance measures for comparing them."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from holdfast.functions.names import ColumnOrName, col
from holdfast.functions.numbers import clamp, finite_or_null, safe_divide

N_BINS = 10


def clamped_bin(scaled_value: Column) -> Column:
    """Return the bin index of a value measured in bin widths. The outer bins are unbounded; nulls are preserved."""
    return F.when(
        scaled_value.isNotNull(),
        F.floor(clamp(scaled_value, 0.0, N_BINS - 1.0)).cast("int"),
    )


def fixed_width_bin(value: ColumnOrName, width: float) -> Column:
    """Return the index among ten fixed-width bins starting at 0, or null for a null or non-finite value."""
    return clamped_bin(finite_or_null(value) / width)


def probability_bin(probability: ColumnOrName = "probability") -> Column:
    return clamped_bin(N_BINS * col(probability))


def bin_counts(bin_no: ColumnOrName) -> Column:
    """Return an aggregate expression that counts the rows in each bin."""
    bin_no = col(bin_no)
    return F.array(*(F.count_if(bin_no == i) for i in range(N_BINS)))


def added(counts: ColumnOrName, other_counts: ColumnOrName) -> Column:
    """Add two histograms element-wise, treating a null histogram as empty."""
    return F.coalesce(F.zip_with(counts, other_counts, _add), counts, other_counts)


def js_divergence(counts: ColumnOrName, other_counts: ColumnOrName) -> Column:
    """Compute the base-2 Jensen-Shannon divergence between two histograms after normalising them.

    The result is 0 for identical distributions, 1 for disjoint ones, and null if either histogram is null or empty.
    """
    terms = F.zip_with(
        _normalize_counts(counts),
        _normalize_counts(other_counts),
        lambda p, q: _kl_term(p, q) + _kl_term(q, p),
    )
    return F.aggregate(
        terms, F.lit(0.0), _add, lambda kl_sum: clamp(kl_sum / 2, 0.0, 1.0)
    )


def chi_square(
    counts: ColumnOrName, other_counts: ColumnOrName, n_values: Column, n_other: Column
) -> Column:
    """Compute Pearson's chi-square homogeneity statistic for two histograms with the given sample sizes."""

    def bin_term(count: Column, other_count: Column) -> Column:
        return safe_divide(
            (count / n_values - other_count / n_other) ** 2, count + other_count
        )

    return (
        F.aggregate(F.zip_with(counts, other_counts, bin_term), F.lit(0.0), _add)
        * n_values
        * n_other
    )


def _normalize_counts(counts: ColumnOrName) -> Column:
    def divide_by_total(total: Column) -> Column:
        return F.when(total > 0, F.transform(counts, lambda count: count / total))

    return F.aggregate(counts, F.lit(0.0), _add, divide_by_total)


def _kl_term(p: Column, q: Column) -> Column:
    """Return one bin's term in the Kullback-Leibler divergence of ``p`` from the mixture ``(p + q) / 2``."""
    return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)


def _add(left: Column, right: Column) -> Column:
    return left + right
