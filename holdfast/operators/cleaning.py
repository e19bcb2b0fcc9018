"""Clean raw customer rows into typed values for training and monitoring."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.columns import CUSTOMER_ROLES, LABEL, ROW_ID, ColumnRoles, require_columns
from holdfast.functions.names import ColumnOrName, alias_columns, col
from holdfast.functions.numbers import parse_decimal, finite_or_null
from holdfast.functions.scores import is_valid_label, encode_label
from holdfast.operators.joins import skew_aware_lookup
from holdfast.sources.files import checkpoint_rows


def clean_features(
    df: DataFrame, *extra_columns: ColumnOrName, roles: ColumnRoles = CUSTOMER_ROLES
) -> DataFrame:
    """Select ``extra_columns``, then the numeric columns as doubles, then the categorical columns unchanged."""
    return df.select(
        *extra_columns,
        *alias_columns(clean_numbers(df, roles)),
        *map(col, roles.categories),
    )


def clean_numbers(
    df: DataFrame, roles: ColumnRoles = CUSTOMER_ROLES
) -> dict[str, Column]:
    """Return each numeric column as a double expression. Missing values are null, or 0 in zero-filled columns."""
    return {
        name: F.zeroifnull(value) if name in roles.zero_filled else value
        for name, value in _parsed_numbers(df, roles).items()
    }


def labelled_rows(export: DataFrame, roles: ColumnRoles = CUSTOMER_ROLES) -> DataFrame:
    """Return the row id, 0/1 label and cleaned features for rows with a valid label."""
    label = encode_label(roles.target).alias(LABEL)
    return clean_features(
        export.filter(is_valid_label(roles.target)), ROW_ID, label, roles=roles
    )


def clean_export(export: DataFrame, roles: ColumnRoles = CUSTOMER_ROLES) -> DataFrame:
    """Drop the customer id, clean numeric columns, add a ``was_filled`` flag and encode the label as 1, 0 or null.

    All rows are kept. Integer columns cannot contain NaN or infinity, so they keep their type unless zero-filled.
    """
    require_columns(export.columns, roles.named)
    int_columns = {
        name for name, dtype in export.dtypes if dtype in ("int", "bigint")
    } - set(roles.zero_filled)
    cleaned = {
        name: col(name) if name in int_columns else expr
        for name, expr in clean_numbers(export, roles).items()
    }
    parsed = _parsed_numbers(export, roles)
    was_filled = F.lit(False)
    for name in roles.zero_filled:
        was_filled |= parsed[name].isNull()
    return export.select(
        ROW_ID,
        *map(col, roles.for_columns(export.columns).categories),
        *alias_columns(cleaned),
        was_filled.alias("was_filled"),
        encode_label(roles.target).alias(LABEL),
    )


def is_mergeable(roles: ColumnRoles = CUSTOMER_ROLES) -> Column:
    """Return whether a row has a non-null customer id and a valid churn label."""
    return col(roles.id).isNotNull() & is_valid_label(roles.target)


def latest_labelled_records(
    export: DataFrame, roles: ColumnRoles = CUSTOMER_ROLES
) -> DataFrame:
    """Deduplicate by customer id, keeping all columns of the latest record with a valid label.

    Selecting a full row requires a sort, so ids are counted first and only rows with duplicate ids are sorted.
    Partial aggregation reduces those rows before the shuffle.
    """
    value_columns = [col(name) for name in export.columns if name != roles.id]
    valid_df = export.filter(is_mergeable(roles)).withColumn(
        "_id_hash", F.xxhash64(col(roles.id))
    )
    duplicates = checkpoint_rows(
        valid_df.groupBy("_id_hash")
        .agg(F.count("*").alias("_n_rows"))
        .filter(F.col("_n_rows") > 1)
    )
    with_counts = skew_aware_lookup(valid_df, duplicates, "_id_hash", spread_by=ROW_ID)
    latest = (
        with_counts.filter(F.isnotnull("_n_rows"))
        .groupBy(col(roles.id))
        .agg(F.max_by(F.struct(*value_columns), ROW_ID).alias("_record"))
        .select(col(roles.id), "_record.*")
    )
    return latest.union(
        with_counts.filter(F.isnull("_n_rows")).select(col(roles.id), *value_columns)
    )


def _parsed_numbers(df: DataFrame, roles: ColumnRoles) -> dict[str, Column]:
    dtypes = dict(df.dtypes)
    return {
        name: parse_decimal(name) if dtypes[name] == "string" else finite_or_null(name)
        for name in roles.numeric
    }
