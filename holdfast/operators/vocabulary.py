"""Category vocabularies, stored as DataFrames to support any cardinality.

Values are compared as exact strings, and null is treated as a separate category.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from holdfast.columns import CUSTOMER_ROLES, ColumnRoles
from holdfast.functions.names import alias_columns, col, literal_array
from holdfast.operators.joins import join_null_safe, skew_aware_lookup
from holdfast.operators.ordering import with_global_row_number
from holdfast.sources.files import checkpoint_rows

NULL_NAME = "nan"
VALUE = ["column_name", "category"]

# Vocabularies up to this size are inlined in the query plan as literals; larger ones are joined.
MAX_INLINED_VALUES = 1000


def categories_as_strings(columns: Iterable[str]) -> dict[str, Column]:
    return {name: col(name).cast("string") for name in columns}


def unpivot_categories(
    df: DataFrame, columns: Sequence[str], *id_columns: str
) -> DataFrame:
    """Unpivot the categorical columns into (column_name, category) rows, keeping ``id_columns``."""
    if not columns:
        return df.select(
            *id_columns, *(F.lit(None).cast("string").alias(name) for name in VALUE)
        ).limit(0)
    return df.unpivot(
        list(id_columns), alias_columns(categories_as_strings(columns)), *VALUE
    )


def category_counts(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Count the rows for each value of each categorical column."""
    # Group by column index and restore the names afterwards, to avoid hashing and comparing a name for every value.
    string_columns = categories_as_strings(columns)
    exploded = F.posexplode(
        F.array(*string_columns.values()).cast("array<string>")
    ).alias("_column_no", "category")
    counts_df = (
        df.select(*keys, exploded)
        .groupBy(*keys, "_column_no", "category")
        .agg(F.count("*").alias("n_rows"))
    )
    column_name = F.get(literal_array(list(string_columns), "string"), "_column_no")
    return counts_df.select(
        *keys, column_name.alias("column_name"), "category", "n_rows"
    )


def category_numeric_value(df: DataFrame, roles: ColumnRoles) -> Column:
    """Return a category's numeric sort key if its column is numeric in ``df`` or declared as integer, else null."""
    numeric_columns = [
        name
        for name in roles.categories
        if isinstance(df.schema[name].dataType, NumericType)
    ]
    return F.when(
        F.col("column_name").isin(*numeric_columns, *roles.integer_categories),
        F.col("category").try_cast("double"),
    )


def with_category_positions(
    values_df: DataFrame, order: Sequence[Column | str]
) -> DataFrame:
    """Add each value's global position (``place``) and the first position of its column (``first_place``).

    ``order`` must keep the values of each column contiguous.
    """
    ranked_df = with_global_row_number(values_df, order)
    # Safe to broadcast: one row per categorical column.
    first_positions_df = F.broadcast(
        ranked_df.groupBy("column_name").agg(F.min("place").alias("first_place"))
    )
    return ranked_df.join(first_positions_df, "column_name")


def fit_vocabulary(df: DataFrame, roles: ColumnRoles = CUSTOMER_ROLES) -> DataFrame:
    """Return every category with the name and index of its one-hot indicator in the feature vector.

    Values are sorted ascending within each column (numbers by value, strings by code point, nulls last). The first is
    dropped as the reference category, encoded as all zeros. The indicators follow the numeric features, in the order
    of the categorical columns.
    """
    column_name = F.col("column_name")
    category = F.col("category")
    position = F.col("place")
    counts_df = category_counts(df, roles.categories).withColumns(
        {
            "column_no": F.array_position(
                literal_array(roles.categories, "string"), column_name
            ),
            "number": category_numeric_value(df, roles),
        }
    )
    sort_order = ["column_no", F.asc_nulls_last("number"), category.asc_nulls_last()]
    has_indicator = position > F.col("first_place")
    # Subtract one dropped reference category for each column up to and including this one.
    feature_no = len(roles.numeric) + position - F.col("column_no")
    return with_category_positions(counts_df, sort_order).select(
        *VALUE,
        "n_rows",
        (~has_indicator).alias("dropped"),
        F.when(has_indicator, indicator_name(column_name, category)).alias(
            "feature_name"
        ),
        F.when(has_indicator, feature_no.cast("int")).alias("feature_no"),
    )


def find_unseen_values(values_df: DataFrame, known_df: DataFrame) -> DataFrame:
    """Return the rows of ``values_df`` whose (column_name, category) is not in ``known_df``."""
    return join_null_safe(values_df, known_df.select(*VALUE), VALUE, "left_anti")


def compute_unseen_shares(
    df: DataFrame, known_df: DataFrame, columns: Sequence[str], source_column: str
) -> DataFrame:
    """Return the unseen categories for each value of ``source_column``, with their row counts and shares."""
    counts_df = checkpoint_rows(category_counts(df, columns, [source_column]))
    # Every row has exactly one value per column, so the counts of any one column sum to the source's row count.
    totals_df = (
        counts_df.filter(F.col("column_name") == columns[0])
        .groupBy(source_column)
        .agg(F.sum("n_rows").alias("n_all"))
    )
    row_share = (F.col("n_rows") / F.col("n_all")).alias("row_share")
    return (
        find_unseen_values(counts_df, known_df)
        .join(totals_df, source_column)
        .select(*counts_df.columns, row_share)
    )


def encode_sparse(
    df: DataFrame, vocabulary: DataFrame, key: str, roles: ColumnRoles = CUSTOMER_ROLES
) -> DataFrame:
    """One-hot encode each row as the names (``active_features``) and indices (``active``) of its nonzero indicators,
    and count its out-of-vocabulary values in ``n_unseen``.
    """
    vocabulary_rows = vocabulary.take(MAX_INLINED_VALUES + 1)
    if len(vocabulary_rows) <= MAX_INLINED_VALUES:
        return _encode_by_projection(df, vocabulary_rows, key, roles.categories)
    return _encode_by_join(df, vocabulary, key, roles.categories)


def diff_feature_layouts(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return each indicator's index in both vocabularies, and whether it was added, removed, moved or unchanged."""
    old_indices_df, new_indices_df = (
        vocabulary.filter(~F.col("dropped")).select(
            *VALUE, F.col("feature_no").alias(name)
        )
        for vocabulary, name in ((old, "old_no"), (new, "new_no"))
    )
    old_no, new_no = F.col("old_no"), F.col("new_no")
    change_kind = (
        F.when(old_no.isNull(), "added")
        .when(new_no.isNull(), "removed")
        .when(old_no == new_no, "same")
    )
    return (
        old_indices_df.unionByName(new_indices_df, allowMissingColumns=True)
        .groupBy(*VALUE)
        .agg(F.max(old_no).alias("old_no"), F.max(new_no).alias("new_no"))
        .withColumn("change_kind", change_kind.otherwise("moved"))
    )


def indicator_name(column_name: Column, category: Column) -> Column:
    return F.concat_ws("_", column_name, F.coalesce(category, F.lit(NULL_NAME)))


def _encode_by_projection(
    df: DataFrame, vocabulary_rows: Sequence[Row], key: str, columns: Sequence[str]
) -> DataFrame:
    # "" and 0 are never valid feature names or indices, so they serve as sentinels for "no indicator". Unlike
    # array_compact, array_remove supports codegen.
    feature_names = [F.lit("")]
    feature_indices = [F.lit(0)]
    n_unseen = F.lit(0)
    for column_name, value in categories_as_strings(columns).items():
        entries = [row for row in vocabulary_rows if row.column_name == column_name]
        null_position = next(
            (
                position
                for position, row in enumerate(entries, 1)
                if row.category is None
            ),
            0,
        )
        position = F.array_position(
            literal_array([row.category for row in entries], "string"), value
        ).cast("int")
        position = F.coalesce(position, F.lit(null_position))
        feature_names.append(
            literal_array(["", *(row.feature_name or "" for row in entries)], "string")[
                position
            ]
        )
        feature_indices.append(
            literal_array([0, *(row.feature_no or 0 for row in entries)], "int")[
                position
            ]
        )
        n_unseen += (position == 0).cast("int")
    return df.select(
        key,
        F.array_remove(F.array(*feature_names), "").alias("active_features"),
        F.array_remove(F.array(*feature_indices), 0).alias("active"),
        n_unseen.alias("n_unseen"),
    )


def _encode_by_join(
    df: DataFrame, vocabulary: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Encode rows by joining them to the vocabulary.

    Frequent categories are hot keys, which ``skew_aware_lookup`` spreads across partitions. Each row collects at most
    one feature per column.
    """
    join_key = F.struct(*VALUE).alias("value")
    values_df = unpivot_categories(df, columns, key).select(key, join_key)
    lookup_df = vocabulary.select(join_key, "dropped", "feature_name", "feature_no")
    active_features = F.collect_list(
        F.when(~F.col("dropped"), F.struct("feature_no", "feature_name"))
    )
    return (
        skew_aware_lookup(values_df, lookup_df, "value", spread_by=key)
        .groupBy(key)
        .agg(
            F.sort_array(active_features)["feature_name"].alias("active_features"),
            F.sort_array(active_features)["feature_no"].alias("active"),
            F.count_if(F.isnull("dropped")).cast("int").alias("n_unseen"),
        )
    )
