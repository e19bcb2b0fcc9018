"""Jobs that prepare training data, including turning a raw export into encoded train and test sets."""

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.columns import LABEL, ROW_ID, ColumnRoles, require_columns
from holdfast.concurrency import run_concurrently
from holdfast.errors import DataError
from holdfast.functions.scores import is_valid_label
from holdfast.operators import cleaning
from holdfast.operators.preprocessing import Preprocessor
from holdfast.operators.splitting import Split, stratify, train_test_quotas
from holdfast.plans.workspace import Workspace
from holdfast.settings import Settings
from holdfast.sources import files
from holdfast.sources.exports import read_export
from holdfast.sources.stores import write_table
from holdfast.sources.tables import create_local_df

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class PreparedSets:
    """Output paths and dimensions of the prepared train and test sets."""

    train_path: str
    test_path: str
    preprocessing_path: str
    train_rows: int
    test_rows: int
    n_columns: int
    rejected_rows: int


def read_labelled_export(
    spark: SparkSession, path: str, settings: Settings
) -> DataFrame:
    """Read an export that must contain the id, numeric and target columns."""
    return _read_export(spark, path, settings.columns.named, settings)


def read_unlabelled_export(
    spark: SparkSession, path: str, settings: Settings
) -> DataFrame:
    """Read an export in which the id and target columns are optional."""
    return _read_export(spark, path, settings.columns.numeric, settings)


def prepare_training_rows(
    export: DataFrame, settings: Settings
) -> tuple[DataFrame, ColumnRoles]:
    """Return the export's validly labelled rows with cleaned features, along with its column roles."""
    require_columns(export.columns, settings.columns.named)
    roles = settings.columns.for_columns(export.columns)
    return cleaning.labelled_rows(export, roles), roles


def split_train_test(rows: DataFrame, settings: Settings) -> Split:
    """Return the configured stratified train/test split. Raises if a class or a set has too few rows."""
    split = stratify(rows, train_test_quotas(settings.test_fraction), settings.seed)
    split.require_feasible()
    for name, counts in split.sizes[0].items():
        logger.info(
            "The %s set has %d rows with label 0 and %d with label 1", name, *counts
        )
    return split


class Preparation:
    """A stratified train/test split of an export, with preprocessing fitted on the train set only.

    The export is cleaned once and written to ``output_dir``, which must not exist yet. Later steps read those stored
    rows. They keep one column per categorical feature, so their size does not depend on the vocabulary.
    """

    def __init__(self, export: DataFrame, output_dir: str, settings: Settings):
        self._folder = output_dir
        self._settings = settings
        rows, roles = prepare_training_rows(export, settings)
        self._split = split_train_test(rows, settings)
        self._rows, self._n_rejected = run_concurrently(
            export.sparkSession,
            lambda: write_table(
                self._split.assign(rows), f"{output_dir}/rows", "split_name"
            ),
            lambda: write_table(
                export.filter(~is_valid_label(roles.target)), f"{output_dir}/quarantine"
            ).count(),
        )
        self._preprocessor = Preprocessor.fit(self._set("train"), roles)
        self._preprocessor.save(export.sparkSession, f"{output_dir}/preprocessing.json")
        self._report_unseen_categories(f"{output_dir}/unseen_categories")

    def vectors(self) -> DataFrame:
        """Return every labelled row with its split name and its ``features`` as a single array."""
        return self._rows.select(
            ROW_ID, "split_name", LABEL, self._preprocessor.vector().alias("features")
        )

    def clean_sets(self) -> PreparedSets:
        """Report both sets in the format used for tree training: row id, label and cleaned features."""
        return self._report(
            "clean", f"{self._folder}/rows/split_name=", len(self._rows.columns) - 1
        )

    def encoded_sets(self) -> PreparedSets:
        """Write and report both sets encoded for other learners: named feature columns followed by the label."""

        def write_encoded(split_name: str) -> None:
            self._preprocessor.encode(self._set(split_name), LABEL).write.parquet(
                f"{self._folder}/{split_name}"
            )

        # Write each set separately; a partitioned write would sort the wide encoded rows in every task.
        run_concurrently(
            self._rows.sparkSession,
            lambda: write_encoded("train"),
            lambda: write_encoded("test"),
        )
        return self._report(
            "encoded", f"{self._folder}/", len(self._preprocessor.feature_names()) + 1
        )

    def _set(self, split_name: str) -> DataFrame:
        return self._rows.filter(F.col("split_name") == split_name)

    def _report(self, kind: str, path_prefix: str, n_columns: int) -> PreparedSets:
        sets = PreparedSets(
            train_path=f"{path_prefix}train",
            test_path=f"{path_prefix}test",
            preprocessing_path=f"{self._folder}/preprocessing.json",
            train_rows=self._split.n_rows("train"),
            test_rows=self._split.n_rows("test"),
            n_columns=n_columns,
            rejected_rows=self._n_rejected,
        )
        files.write_json(
            self._rows.sparkSession, f"{self._folder}/{kind}_sets.json", asdict(sets)
        )
        logger.info("Prepared %s", sets)
        return sets

    def _report_unseen_categories(self, path: str) -> None:
        if n_unseen := write_table(
            self._preprocessor.unseen(self._set("test")), path
        ).count():
            message = (
                f"{n_unseen} category value(s) occur only in the test set; see {path}"
            )
            if self._settings.strict_categories:
                raise DataError(message)
            logger.warning(message)


def run_preparation_job(spark: SparkSession, settings: Settings) -> DataFrame:
    """Split and encode ``training_export``. Returns the path, row count and column count of both sets."""
    settings.require("workspace", "training_export")
    export = read_labelled_export(spark, settings.training_export, settings)
    sets = Preparation(
        export, Workspace(settings.workspace).new_path("prepared"), settings
    ).encoded_sets()
    summary_rows = [
        ("train", sets.train_path, sets.train_rows, sets.n_columns),
        ("test", sets.test_path, sets.test_rows, sets.n_columns),
    ]
    return create_local_df(
        spark,
        summary_rows,
        "split_name string, path string, n_rows bigint, n_columns int",
    )


def write_split(export: DataFrame, output_dir: str, settings: Settings) -> DataFrame:
    """Write the labelled rows as unencoded train and test sets, with a report of their sizes."""
    rows, _ = prepare_training_rows(export, settings)
    split = split_train_test(rows, settings)
    stored_rows = write_table(split.assign(rows), f"{output_dir}/sets", "split_name")
    sizes = {name: counts._asdict() for name, counts in split.sizes[0].items()}
    files.write_json(export.sparkSession, f"{output_dir}/report.json", sizes)
    return stored_rows


def merge_export(export: DataFrame, source: str, workspace: Workspace) -> DataFrame:
    """Upsert an export's labelled customers into the training table, replacing whole records, and return the table.

    Rows without an id or a valid label are quarantined. Each record stores the export's name as ``source``, and keeps
    the name of the first export that contained the customer as ``first_source``, so the merge is idempotent.
    """
    spark = export.sparkSession
    table = workspace.training_table
    export.filter(~cleaning.is_mergeable()).write.parquet(
        workspace.new_path("unmergeable_rows")
    )
    lineage_columns = dict.fromkeys(("source", "first_source"), F.lit(source))
    records = cleaning.latest_labelled_records(export).withColumns(lineage_columns)
    if table.exists(spark):
        existing = table.read(spark, records.schema).select(
            "customer_id", F.col("first_source").alias("known_from")
        )
        joined = records.join(existing, "customer_id", "left")
        records = joined.withColumn(
            "first_source", F.coalesce("known_from", "source")
        ).drop("known_from")
    table.put(records)
    return table.read(spark, records.schema)


def _read_export(
    spark: SparkSession, path: str, required_columns: Sequence[str], settings: Settings
) -> DataFrame:
    quarantine_path = (
        Workspace(settings.workspace).new_path("unreadable_rows")
        if settings.workspace
        else None
    )
    return read_export(
        spark,
        path,
        required_columns,
        settings.columns,
        settings.multiline_csv,
        quarantine_path,
    )
