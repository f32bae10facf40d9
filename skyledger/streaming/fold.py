"""Stateful stream processing with table-backed state.

`applyInPandasWithState` and session windows send all rows of a key to one task, and the hottest site alone
can account for a third of the stream. This module instead computes the next state from the state table and a
micro-batch using ordinary DataFrame operators, which can distribute that site's rows across tasks.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from skyledger.sources.folders import Folder
from skyledger.sources.table import Table
from skyledger.streaming.runner import Batch, Pace, batch_writer, run_streams


@dataclass(frozen=True)
class StepResult:
    """Finalized results (`settled`), all results that may still change (`provisional`) and next state (`carried`)."""

    settled: DataFrame
    provisional: DataFrame
    carried: DataFrame


def run_stateful_batches(
    stream: DataFrame,
    update_state: Callable[[DataFrame, DataFrame], StepResult],
    result_schema: str,
    state_schema: str,
    folder: Folder,
    pace: Pace,
) -> DataFrame:
    """Apply `update_state(batch_df, state_df)` to each batch, then return all finalized and provisional results.

    The tables and checkpoint are stored under `folder`, and a later run resumes from there.
    """
    final_table = Table(folder / "settled", result_schema)
    provisional_table = Table(folder / "provisional", result_schema)
    state_table = Table(folder / "carried", state_schema)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        # The state table is committed last, so a partially written batch is replayed from the same state.
        if state_table.has_commit(batch.label) or batch_df.isEmpty():
            return
        result = update_state(batch_df, state_table.read())
        final_table.append_batch(result.settled, batch.label)
        provisional_table.replace(result.provisional, batch.label)
        state_table.replace(result.carried, batch.label)
        provisional_table.discard_own_superseded()
        state_table.discard_own_superseded()

    run_streams(batch_writer(stream, process_batch, folder / "progress"), pace=pace)
    return final_table.read().unionByName(provisional_table.read())
