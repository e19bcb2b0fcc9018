"""Parse and validate delivered CSV files, stored as one row per line. Headers may differ between files."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.columns import CUSTOMER_ROLES, ColumnRoles
from holdfast.functions.csv_text import parse_csv_line, unless_missing
from holdfast.functions.names import col
from holdfast.functions.numbers import parse_decimal, parse_integer
from holdfast.operators.joins import skew_aware_lookup
from holdfast.sources.files import checkpoint_rows

LINE_KEY = ["file_id", "line_no"]


def parse_headers(lines: DataFrame) -> DataFrame:
    """Return ``file_id`` and a ``header`` array of column names for each file with a parseable first line."""
    first_lines = lines.filter(
        (F.col("line_no") == 1) & (F.col("line_text") != "")
    ).select("file_id", "line_text")
    return (
        first_lines.distinct()
        .select("file_id", parse_csv_line("line_text").alias("header"))
        .dropna()
    )


def parse_lines(lines: DataFrame, roles: ColumnRoles = CUSTOMER_ROLES) -> DataFrame:
    """Deduplicate and parse data lines, adding a ``status`` and, when it is ``ok``, the typed values.

    The other statuses are ``bad_header``, ``malformed`` and ``bad_number``. ``categories`` holds the fields without
    a named role, and ``category_names`` holds their column names.
    """
    layouts = checkpoint_rows(_file_layouts(lines, roles))
    joined = skew_aware_lookup(
        lines.filter(_is_data_line()).distinct(),
        layouts,
        "file_id",
        spread_by="line_no",
        hot_in=lines,
    )
    fields = F.col("fields")
    raw_values = {
        name: F.get(fields, F.col("named_at")[index])
        for index, name in enumerate(roles.named)
    }
    values = {
        name: parse_decimal(text) if name in roles.numeric else text
        for name, text in raw_values.items()
    }
    values |= {name: F.zeroifnull(values[name]) for name in roles.zero_filled}
    values["categories"] = F.transform(
        "categories_at", lambda index: F.get(fields, index)
    )

    status = F.when(F.isnull("width"), "bad_header")
    status = status.when(
        fields.isNull() | (F.size(fields) > F.col("width")), "malformed"
    )
    for name in roles.numeric:
        status = status.when(
            raw_values[name].isNotNull() & col(name).isNull(), "bad_number"
        )

    valid_values = [
        F.when(F.col("status") == "ok", col(name)).alias(name) for name in values
    ]
    return (
        joined.withColumn(
            "fields", F.transform(parse_csv_line("line_text"), unless_missing)
        )
        .withColumns(values)
        .withColumn("status", status.otherwise("ok"))
        .select(*lines.columns, "status", *valid_values, "category_names")
    )


def category_field(name: str) -> Column:
    """Return a parsed record's value for the given categorical column, or null if its file lacks the column."""
    return F.get("categories", _index_of(name, "category_names"))


def with_category_columns(
    records: DataFrame, roles: ColumnRoles = CUSTOMER_ROLES
) -> DataFrame:
    """Expand the ``categories`` array of parsed records into one column per categorical feature.

    In integer-valued categorical columns, ``2.0`` is normalised to ``2``. Other text, such as ``3+``, is unchanged.
    """
    columns = {name: category_field(name) for name in roles.categories}
    for name in columns.keys() & roles.integer_categories:
        columns[name] = F.coalesce(
            parse_integer(columns[name]).cast("string"), columns[name]
        )
    return records.withColumns(columns).drop("categories", "category_names")


def category_types(records: DataFrame) -> DataFrame:
    """List the categorical columns in order of first appearance, and whether all their non-null values are decimals."""
    fields = records.select("*", F.posexplode("category_names").alias("at", "name"))
    value = F.col("categories")[F.col("at")]
    return (
        fields.filter(
            F.array_position("category_names", F.col("name")) == F.col("at") + 1
        )
        .groupBy("file_id", "at", "name")
        .agg(
            F.bool_and(value.isNull() | parse_decimal(value).isNotNull()).alias(
                "is_decimal"
            )
        )
        .groupBy(F.col("name").alias("column_name"))
        .agg(
            F.min(F.struct("file_id", "at")).alias("first_seen"),
            F.bool_and("is_decimal").alias("is_decimal"),
        )
        .orderBy("first_seen")
        .drop("first_seen")
    )


def validate_files(lines: DataFrame, roles: ColumnRoles = CUSTOMER_ROLES) -> DataFrame:
    """Report each file's data line count, missing named columns and categorical columns.

    ``fit_for`` is ``training`` if no named column is missing, ``none`` if a numeric one is, and ``scoring`` otherwise.
    """
    n_lines = F.count_distinct(F.when(_is_data_line(), F.col("line_no")))
    header = F.coalesce("header", F.array())
    missing_columns = F.array_except(F.lit(list(roles.named)), header)
    is_missing_numeric = F.arrays_overlap(missing_columns, F.lit(list(roles.numeric)))
    return (
        lines.groupBy("file_id")
        .agg(n_lines.alias("n_lines"))
        .join(parse_headers(lines), "file_id", "left")
        .select(
            "file_id",
            "n_lines",
            missing_columns.alias("absent_columns"),
            _category_names(header, roles).alias("category_columns"),
            F.when(F.size(missing_columns) == 0, "training")
            .when(is_missing_numeric, "none")
            .otherwise("scoring")
            .alias("fit_for"),
        )
    )


def infer_schema(lines: DataFrame, roles: ColumnRoles = CUSTOMER_ROLES) -> DataFrame:
    """Infer each column's role and narrowest type (integer, decimal or text) per file.

    Field counts are pre-aggregated by line width before the join with the headers, which avoids a line-level join.
    """
    columns = parse_headers(lines).select(
        "file_id",
        F.size("header").alias("width"),
        F.posexplode("header").alias("place", "column_name"),
    )
    sums = [
        F.sum(
            F.when(F.col("line_width") <= F.col("width"), F.col(name)).otherwise(0)
        ).alias(name)
        for name in ("n_fields", "n_values", "n_decimals", "n_fractional")
    ]
    column_counts = columns.join(_field_counts(lines), ["file_id", "place"], "left")
    totals = column_counts.groupBy("file_id", "place", "column_name").agg(*sums)

    role_by_name = F.map_from_arrays(
        F.lit(list(roles.named)), F.lit([roles.role_of(name) for name in roles.named])
    )
    n_values = F.col("n_values")
    inferred_type = (
        F.when(n_values == 0, "empty")
        .when(F.col("n_decimals") < n_values, "text")
        .when(F.col("n_fractional") > 0, "decimal")
        .otherwise("integer")
    )
    # Every line has a first field, so the maximum field count across columns equals the file's line count.
    n_lines = F.max("n_fields").over(Window.partitionBy("file_id"))
    return totals.select(
        "file_id",
        (F.col("place") + 1).alias("column_no"),
        "column_name",
        F.coalesce(role_by_name[F.col("column_name")], F.lit("category")).alias(
            "column_role"
        ),
        inferred_type.alias("inferred_type"),
        n_values,
        (n_lines - n_values).alias("n_missing"),
    )


def _is_data_line() -> Column:
    return (F.col("line_no") > 1) & (F.col("line_text") != "")


def _file_layouts(lines: DataFrame, roles: ColumnRoles) -> DataFrame:
    """Return the field indices of the named and categorical columns for each file that has all numeric columns."""
    header = F.col("header")
    category_indices = F.transform(
        header, lambda name, index: F.when(~name.isin(*roles.named), index)
    )
    return (
        parse_headers(lines)
        .filter(F.size(F.array_except(F.lit(list(roles.numeric)), header)) == 0)
        .select(
            "file_id",
            F.size(header).alias("width"),
            F.array(*(_index_of(name, "header") for name in roles.named)).alias(
                "named_at"
            ),
            F.array_compact(category_indices).alias("categories_at"),
            _category_names(header, roles).alias("category_names"),
        )
    )


def _field_counts(lines: DataFrame) -> DataFrame:
    """Count total, non-missing, decimal and fractional fields per file, line width and field index."""
    value = F.col("value")
    return (
        lines.filter(_is_data_line())
        .select(*LINE_KEY, "line_text")
        .distinct()
        .select("file_id", parse_csv_line("line_text").alias("fields"))
        .select(
            "file_id",
            F.size("fields").alias("line_width"),
            F.posexplode_outer("fields").alias("place", "field"),
        )
        .withColumn("value", unless_missing("field"))
        .groupBy("file_id", "line_width", "place")
        .agg(
            F.count("*").alias("n_fields"),
            F.count(value).alias("n_values"),
            F.count(parse_decimal(value)).alias("n_decimals"),
            F.count_if(value.rlike("[.eE]")).alias("n_fractional"),
        )
    )


def _category_names(header: Column, roles: ColumnRoles) -> Column:
    return F.filter(header, lambda name: ~name.isin(*roles.named))


def _index_of(name: str, array_column: str) -> Column:
    """Return the first zero-based index of ``name`` in an array, or -1 if absent (``F.get`` then returns null)."""
    return F.array_position(array_column, name).cast("int") - 1
