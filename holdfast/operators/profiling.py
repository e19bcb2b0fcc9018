"""Profile an export's labels and columns before training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.columns import CUSTOMER_ROLES, LABEL, ROW_ID, ColumnRoles
from holdfast.functions.names import alias_columns, col
from holdfast.functions.numbers import finite_or_null
from holdfast.functions.scores import encode_label
from holdfast.sources.tables import create_local_df


def label_counts(export: DataFrame, roles: ColumnRoles = CUSTOMER_ROLES) -> DataFrame:
    """Return the encoded label, row count, row share and first row ID for each raw target value."""
    return export.groupBy(
        col(roles.target), encode_label(roles.target).alias(LABEL)
    ).agg(
        F.count("*").alias("n_rows"),
        (F.count("*") / export.count()).alias("row_share"),
        F.min(ROW_ID).alias("first_row_id"),
    )


def profile_columns(
    export: DataFrame, roles: ColumnRoles = CUSTOMER_ROLES
) -> DataFrame:
    """Return each column's role, missing and blank counts, and exact distinct count."""
    # Adding 0 normalises -0.0 to 0.0, so that both cast to the same string.
    string_cols = {
        name: (finite_or_null(name) + 0.0 if dtype == "double" else col(name)).cast(
            "string"
        )
        for name, dtype in export.dtypes
        if name != ROW_ID
    }
    value, count = F.col("value"), F.col("count")
    stats_df = (
        export.unpivot([], alias_columns(string_cols), "column_name", "value")
        .groupBy("column_name", value)
        .count()
        .groupBy("column_name")
        .agg(
            F.sum(count).alias("n_rows"),
            F.sum(F.when(value.isNull(), count)).alias("n_missing"),
            F.sum(F.when(F.trim(value) == "", count)).alias("n_blank"),
            F.count(value).alias("n_distinct"),
        )
    )
    column_roles = [(name, roles.role_of(name)) for name in string_cols]
    roles_df = create_local_df(
        export.sparkSession, column_roles, "column_name string, column_role string"
    )
    return roles_df.join(F.broadcast(stats_df), "column_name", "left").fillna(0)
