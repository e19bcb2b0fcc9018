"""Feature encoding job for delivered CSV files whose categorical columns are not declared in advance."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.columns import LABEL
from holdfast.concurrency import run_concurrently
from holdfast.functions.names import alias_columns, col, literal_array
from holdfast.functions.numbers import parse_decimal
from holdfast.functions.scores import encode_label
from holdfast.operators.deliveries import LINE_KEY, category_field, category_types
from holdfast.operators.scaling import Scaler
from holdfast.operators.vocabulary import encode_sparse, fit_vocabulary, indicator_name
from holdfast.plans.ingestion import ingest_lines, read_deliveries
from holdfast.plans.workspace import Workspace
from holdfast.settings import Settings
from holdfast.sources import files
from holdfast.sources.stores import write_table


def run_encoding_job(spark: SparkSession, settings: Settings) -> DataFrame:
    """Ingest the ``deliveries``, then fit and apply a scaler and a sparse one-hot encoding on all accepted records.

    A categorical column whose values are all decimals is compared and sorted numerically. Writes the scaler, column
    types, vocabulary and encoded records to a new directory under ``encoded``, and returns the encoded records.
    """
    settings.require("workspace")
    workspace = Workspace(settings.workspace)
    roles = settings.columns
    output_dir = workspace.new_path("encoded")
    records_df = ingest_lines(
        read_deliveries(spark, settings), workspace, roles
    ).accepted
    inferred_columns, scaler = run_concurrently(
        spark,
        category_types(records_df).collect,
        lambda: Scaler.fit(records_df, roles.numeric),
    )
    column_types = {
        name: "decimal" if is_decimal else "text"
        for name, is_decimal in inferred_columns
    }
    files.write_json(
        spark,
        f"{output_dir}/preprocessing.json",
        {"scaler": scaler.statistics, "category_types": column_types},
    )

    # Headers can contain arbitrary names, so alias the columns by index. Adding 0.0 normalizes -0.0 to 0.0.
    category_columns = {
        str(index): (
            parse_decimal(category_field(name)) + 0.0
            if is_decimal
            else category_field(name)
        )
        for index, (name, is_decimal) in enumerate(inferred_columns)
    }
    record = F.struct(
        *LINE_KEY, encode_label(roles.target).alias(LABEL), *map(col, roles.numeric)
    ).alias("record")
    indexed_df = records_df.select(record, *alias_columns(category_columns))
    indexed_roles = replace(roles, categories=tuple(category_columns))
    vocabulary_df = fit_vocabulary(indexed_df, indexed_roles)
    original_name = literal_array(list(column_types), "string")[
        F.col("column_name").cast("int")
    ]
    name_columns = {
        "column_name": original_name,
        "feature_name": F.when(
            ~F.col("dropped"), indicator_name(original_name, F.col("category"))
        ),
    }
    n_indicators = (
        write_table(vocabulary_df.withColumns(name_columns), f"{output_dir}/vocabulary")
        .filter(~F.col("dropped"))
        .count()
    )

    encoded_df = encode_sparse(
        indexed_df, vocabulary_df, "record", indexed_roles
    ).select("record.*", "active")
    scaled_features = F.array(*map(scaler.scaled, roles.numeric)).alias("scaled")
    n_features = F.lit(len(roles.numeric) + n_indicators).alias("n_features")
    return write_table(
        encoded_df.select(*LINE_KEY, scaled_features, "active", n_features, LABEL),
        f"{output_dir}/records",
    )
