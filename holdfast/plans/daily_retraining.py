"""Daily retraining on all export files delivered to date."""

import hashlib
from collections.abc import Mapping, Sequence
from datetime import date
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.boosting.training import MODELS_PER_WAVE
from holdfast.boosting.trees import MODEL_NO
from holdfast.columns import LABEL
from holdfast.functions.scores import is_valid_label, encode_label
from holdfast.functions.times import utc_date
from holdfast.operators.cleaning import clean_features
from holdfast.operators.deliveries import LINE_KEY, with_category_columns
from holdfast.operators.splitting import LabelCounts
from holdfast.plans.gating import (
    MIN_LABEL_ROWS,
    GatedModel,
    label_count_aggregates,
    train_and_gate,
)
from holdfast.plans.ingestion import ingest_lines, read_deliveries
from holdfast.plans.registration import Candidate, Registry
from holdfast.plans.tracking import Run, run_together
from holdfast.plans.workspace import Workspace
from holdfast.settings import Settings
from holdfast.sources.tables import create_local_df

_RESULT_SCHEMA = "run_date date, n_rows bigint, test_rows bigint, auc double, status string, version_no int"


def run_daily_job(
    spark: SparkSession, settings: Settings, run_date: date | None = None
) -> DataFrame:
    """Ingest the delivered files, then retrain for ``run_date``, or backfill every delivery date if it is omitted."""
    settings.require("workspace", "model_name")
    lines_df = read_deliveries(spark, settings)
    records_df = ingest_lines(
        lines_df, Workspace(settings.workspace), settings.columns
    ).accepted
    if run_date:
        return retrain_for_dates(records_df, [run_date], settings)
    delivery_dates = lines_df.select(utc_date("delivered_at")).distinct().collect()
    return retrain_for_dates(records_df, [day for (day,) in delivery_dates], settings)


def retrain_for_dates(
    records_df: DataFrame, run_dates: Sequence[date], settings: Settings
) -> DataFrame:
    """For each date, train on the records delivered on or before it, gate the model, and register it if approved.

    Each date is logged as a run. Rerunning a date that already has a registered version keeps that version.
    """
    roles = settings.columns
    labelled_df = with_category_columns(
        records_df.filter(is_valid_label(roles.target)), roles
    )
    cleaned_df = clean_features(
        labelled_df,
        *LINE_KEY,
        "delivered_date",
        encode_label(roles.target).alias(LABEL),
        roles=roles,
    )
    counts_by_date = _cumulative_label_counts(cleaned_df, sorted(run_dates))
    results = [
        row
        for batch in batched(counts_by_date.items(), MODELS_PER_WAVE)
        for row in _retrain_batch(cleaned_df, dict(batch), settings)
    ]
    return create_local_df(records_df.sparkSession, results, _RESULT_SCHEMA)


def _cumulative_label_counts(
    df: DataFrame, run_dates: Sequence[date]
) -> dict[date, LabelCounts]:
    daily_counts = df.groupBy("delivered_date").agg(*label_count_aggregates()).collect()
    counts_by_date = {}
    for day in run_dates:
        counts_to_date = [row for row in daily_counts if row.delivered_date <= day]
        counts_by_date[day] = LabelCounts(
            sum(row.negatives for row in counts_to_date),
            sum(row.positives for row in counts_to_date),
        )
    return counts_by_date


def _retrain_batch(
    df: DataFrame, counts_by_date: Mapping[date, LabelCounts], settings: Settings
) -> list[tuple]:
    """Retrain for a batch of dates together, and return one result row per date."""
    spark, results = df.sparkSession, []
    runs = [
        Run(spark, settings, _run_id_for_date(settings, day)) for day in counts_by_date
    ]
    with run_together(
        runs, [settings.boosting.logged() | {"run_date": day} for day in counts_by_date]
    ) as run_metrics:
        models = _train_daily_models(
            df,
            [
                day
                for day, counts in counts_by_date.items()
                if min(counts) >= MIN_LABEL_ROWS
            ],
            settings,
        )
        versions = _register_approved_models(
            spark,
            {day: model for day, model in models.items() if model.approved},
            settings,
        )
        for (day, counts), metrics in zip(counts_by_date.items(), run_metrics):
            if model := models.get(day):
                status = "approved" if model.approved else "rejected"
                results.append(
                    (
                        day,
                        counts.total,
                        model.test_rows,
                        model.auc,
                        status,
                        versions.get(day),
                    )
                )
                metrics.update(model.metrics, n_rows=counts.total, status=status)
            else:
                results.append((day, counts.total, None, None, "skipped", None))
                metrics.update(n_rows=counts.total, status="skipped")
    return results


def _train_daily_models(
    df: DataFrame, run_dates: Sequence[date], settings: Settings
) -> dict[date, GatedModel]:
    """Train and gate one model per date, using the rows delivered on or before that date."""
    if not run_dates:
        return {}
    exploded_df = df.filter(F.col("delivered_date") <= run_dates[-1]).select(
        "*", F.posexplode(F.lit(list(run_dates))).alias(MODEL_NO, "run_date")
    )
    training_df = exploded_df.filter(F.col("delivered_date") <= F.col("run_date"))
    model_metadata = [{"run_date": str(day)} for day in run_dates]
    return dict(
        zip(
            run_dates,
            train_and_gate(
                training_df, model_metadata, settings.columns, LINE_KEY, settings
            ),
        )
    )


def _register_approved_models(
    spark: SparkSession, approved_models: Mapping[date, GatedModel], settings: Settings
) -> dict[date, int]:
    registry = Registry(spark, settings)
    model_name = settings.model_name
    versions = registry.register(
        [
            Candidate(
                model_name, _run_id_for_date(settings, day), model.model_path, model.auc
            )
            for day, model in approved_models.items()
        ]
    )
    if versions:
        registry.crown_newest(model_name)
    return {day: version.version_no for day, version in zip(approved_models, versions)}


def _run_id_for_date(settings: Settings, day: date) -> int:
    """Derive a deterministic run ID from the model name and date, so the registry can detect reruns."""
    return int.from_bytes(
        hashlib.sha256(f"{settings.model_name} {day}".encode()).digest()[:7]
    )
