"""Streaming job that tracks training runs from the experiment tracker's events."""

from pyspark.sql import DataFrame

from holdfast.functions.times import utc_date
from holdfast.operators.runs import state_changes, step_states
from holdfast.sources.stores import InsertOnlyTable, KeyedTable
from holdfast.streaming.runner import StreamRunner


def track_steps(events: DataFrame, runner: StreamRunner) -> DataFrame:
    """Maintain the state, attempt count and duration of each step in each run."""
    changes_df = state_changes(events).withColumn("logged_date", utc_date("logged_at"))
    changes_table = InsertOnlyTable(
        f"{runner.folder}/state_changes", ["event_id"], "logged_date", "logged_at"
    )
    states_df = step_states(runner.store_once(changes_df, changes_table))
    return runner.keep_current(
        states_df, KeyedTable(f"{runner.folder}/step_states", ["run_id", "step_name"])
    )
