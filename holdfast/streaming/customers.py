"""Streaming jobs that ingest and score customer records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.boosting.model import BoostedModel
from holdfast.boosting.scoring import score
from holdfast.columns import CUSTOMER_ROLES, ROW_ID
from holdfast.operators.deliveries import LINE_KEY
from holdfast.plans.ingestion import ingest_lines
from holdfast.plans.models import select_model_inputs
from holdfast.plans.workspace import Workspace
from holdfast.sources.stores import KeyedTable
from holdfast.streaming.runner import StreamRunner, stream_inserts

SCORES_SCHEMA = f"{ROW_ID} bigint, customer_id string, model_id bigint, probability double, prediction int"

_RECORDS_SCHEMA = """file_id bigint, line_no bigint, delivered_at timestamp, customer_id string, tenure double,
    monthly_charges double, total_charges double, churn string"""


def keep_customer_table(lines: DataFrame, runner: StreamRunner) -> DataFrame:
    """Ingest export files, each complete in one micro-batch, and upsert the latest record for each customer.

    Records are ordered by delivery time, file and line, not by arrival. Malformed lines and records without an
    ID are quarantined.
    """
    workspace = Workspace(runner.folder)
    runner.for_each_batch(
        "load",
        lines,
        lambda batch_df: ingest_lines(batch_df, workspace, require_id=True),
    )
    latest_record = F.max(
        F.struct(
            "delivered_at", *LINE_KEY, *CUSTOMER_ROLES.numeric, CUSTOMER_ROLES.target
        )
    )
    customers_df = (
        stream_inserts(lines.sparkSession, workspace.records, _RECORDS_SCHEMA)
        .groupBy("customer_id")
        .agg(latest_record.alias("latest"), F.count("*").alias("n_records"))
        .select("customer_id", "latest.*", "n_records")
    )
    return runner.keep_current(
        customers_df, KeyedTable(f"{runner.folder}/customers", ["customer_id"])
    )


def score_records(
    records_df: DataFrame, runner: StreamRunner, model_id: int, model: BoostedModel
) -> DataFrame:
    """Score incoming records with a fixed model. The file sink's commit log guarantees exactly-once output."""
    scores_df = score(
        select_model_inputs(records_df, model, CUSTOMER_ROLES, ROW_ID, "customer_id"),
        model,
    ).select(
        ROW_ID,
        "customer_id",
        F.lit(model_id).cast("bigint").alias("model_id"),
        "probability",
        "prediction",
    )
    path = f"{runner.folder}/scores"
    runner.start("score", scores_df.writeStream.format("parquet").option("path", path))
    return records_df.sparkSession.read.schema(SCORES_SCHEMA).parquet(path)
