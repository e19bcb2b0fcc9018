"""Ingestion queries for delivered CSV files and raw scoring requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.columns import CUSTOMER_ROLES, LABEL
from holdfast.operators import deliveries, requests, traffic
from holdfast.operators.deliveries import LINE_KEY
from holdfast.plans.encoding import run_encoding_job
from holdfast.plans.ingestion import ingest_lines, ingest_requests
from holdfast.queries.inputs import job_settings, new_stream_runner, new_workspace
from holdfast.sources.tables import read_table, stream_table
from holdfast.streaming.customers import keep_customer_table
from holdfast.streaming.traffic import log_payloads


def ingest_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered files into one typed table and return each data line's status and, if valid, parsed values."""
    result = ingest_lines(
        read_table(spark, data_dir, "export_lines"), new_workspace(spark)
    )
    accepted_df = result.accepted.select(
        *LINE_KEY, F.lit("ok").alias("status"), *CUSTOMER_ROLES.named, "categories"
    )
    return accepted_df.unionByName(
        result.rejected.select(*LINE_KEY, "status"), allowMissingColumns=True
    )


def export_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each delivered file's header and report whether the file is usable for training, scoring only, or neither."""
    return deliveries.validate_files(read_table(spark, data_dir, "export_lines"))


def export_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each delivered file's schema: every column's role in the model and a data type that fits all its values."""
    return deliveries.infer_schema(read_table(spark, data_dir, "export_lines"))


def encode_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full encoding job: scale and one-hot encode every parseable line using the inferred column types."""
    return run_encoding_job(spark, job_settings(spark, data_dir)).drop(LABEL)


def export_snapshot_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest record for each customer as export files arrive, so that retraining reads a single table."""
    customers_df = keep_customer_table(
        stream_table(spark, data_dir, "export_lines"), new_stream_runner(spark)
    )
    return customers_df.drop("delivered_at")


def ingest_request_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode valid scoring requests into one payload row per instance, mapping positional features to named columns."""
    result = ingest_requests(
        read_table(spark, data_dir, "request_log"), new_workspace(spark)
    )
    return result.accepted.drop("request_date")


def request_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each endpoint's daily scoring requests by validation status, to find clients that send malformed requests."""
    return requests.status_counts(
        requests.parse_requests(read_table(spark, data_dir, "request_log"))
    )


def payload_log_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every scored request exactly once as it arrives, and summarise the stored table by date and endpoint."""
    payloads_df = log_payloads(
        stream_table(spark, data_dir, "prediction_log"), new_stream_runner(spark)
    )
    return traffic.daily_summary(payloads_df)
