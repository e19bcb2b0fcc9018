"""Raw scoring calls: JSON bodies of the form ``{"instances": [[tenure, monthly, total, indicators...], ...]}``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.columns import ROW_ID
from holdfast.functions.json_text import parse_number_matrix, extract_json_member
from holdfast.functions.times import utc_date
from holdfast.operators.batching import BATCH_SIZE, with_batch_no

# Names of the numeric features at the start of each vector; the indicators follow them.
SCALED_COLUMNS = ("tenure_scaled", "monthly_scaled", "total_scaled")

INSTANCE_KEYS = ["request_id", "instance_no"]


def build_requests(df: DataFrame, vector: Column) -> DataFrame:
    """Batch the rows into scoring requests in ``row_id`` order, each with up to ``BATCH_SIZE`` vectors.

    Rows are sorted into batches before encoding, while they are still narrow.
    """
    batch_rows = F.collect_list(F.struct(ROW_ID, F.to_json(vector).alias("vector")))
    vectors_json = F.array_join(F.sort_array(batch_rows)["vector"], ",")
    return (
        with_batch_no(df)
        .groupBy("batch_no")
        .agg(
            F.min(ROW_ID).alias("first_row_id"),
            F.count("*").alias("n_instances"),
            F.format_string('{"instances":[%s]}', vectors_json).alias("body"),
        )
    )


def parse_requests(requests: DataFrame) -> DataFrame:
    """Add ``request_date``, ``n_instances``, ``status`` and ``vectors``, which is null unless the status is ``ok``.

    The status is the first validation error that applies: bad_json, no_instances, too_many, bad_value, bad_width.
    """
    instances_json = F.col("request.instances")
    matrix = F.col("matrix")
    n_instances = (
        F.when(matrix.isNotNull(), F.size(matrix))
        .when(instances_json.startswith("["), F.json_array_length(instances_json))
        .otherwise(0)
    )
    width = F.size(matrix[0])
    status = (
        F.when(F.isnull("request"), "bad_json")
        .when(F.col("n_instances") == 0, "no_instances")
        .when(F.col("n_instances") > BATCH_SIZE, "too_many")
        .when(matrix.isNull(), "bad_value")
        .when(
            (width < len(SCALED_COLUMNS))
            | F.exists(matrix, lambda vector: F.size(vector) != width),
            "bad_width",
        )
        .otherwise("ok")
    )
    return (
        requests.withColumns(
            {
                "request_date": utc_date("received_at"),
                "request": extract_json_member("body", "instances"),
            }
        )
        .withColumn("matrix", parse_number_matrix(instances_json))
        .withColumn("n_instances", n_instances)
        .withColumn("status", status)
        .withColumn("vectors", F.when(F.col("status") == "ok", matrix))
        .drop("request", "matrix")
    )


def vectors(parsed_df: DataFrame) -> DataFrame:
    """Explode the valid requests into one row per ``vector``, with a 1-based ``instance_no``."""
    # Exploding an expression stops Spark from inferring a filter on it, which would parse each body again.
    exploded_df = parsed_df.select(
        "*",
        F.posexplode(F.coalesce("vectors", F.array())).alias("instance_no", "vector"),
    )
    return exploded_df.withColumn("instance_no", F.col("instance_no") + 1)


def extract_numeric_features(parsed_df: DataFrame) -> DataFrame:
    """Deduplicate requests, dropping the body and indicators first to keep them out of the shuffle."""
    numeric_features = F.transform(
        "vectors", lambda vector: F.slice(vector, 1, len(SCALED_COLUMNS))
    ).alias("vectors")
    return parsed_df.select(
        "request_id", "endpoint_id", "received_at", "request_date", numeric_features
    ).distinct()


def instances(parsed_df: DataFrame) -> DataFrame:
    """Return one row per vector of the valid requests, with the numeric features as named columns."""
    vector = F.col("vector")
    return vectors(parsed_df).select(
        *INSTANCE_KEYS,
        "endpoint_id",
        "received_at",
        *(vector[i].alias(name) for i, name in enumerate(SCALED_COLUMNS)),
        F.slice(vector, len(SCALED_COLUMNS) + 1, F.size(vector)).alias("indicators"),
        "request_date",
    )


def status_counts(parsed_df: DataFrame) -> DataFrame:
    """Count requests and instances per endpoint, date and status, after deduplicating requests."""
    deduped_df = parsed_df.select(
        "request_id", "endpoint_id", "request_date", "status", "n_instances"
    ).distinct()
    return deduped_df.groupBy("endpoint_id", "request_date", "status").agg(
        F.count("*").alias("n_requests"), F.sum("n_instances").alias("n_instances")
    )
