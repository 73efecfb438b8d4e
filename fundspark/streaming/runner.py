"""Shared helper for starting streaming queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fundspark.session import pin_scope
from fundspark.workspace import Workspace


def start(
    workspace: Workspace,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    trigger_interval: str | None,
    output_mode: str = "append",
    writes_tables: bool = True,
) -> StreamingQuery:
    """Run `process_batch` on each micro-batch, resuming from the checkpoint of the stream `name`.

    With a `trigger_interval` such as "1 minute", the query runs indefinitely; otherwise it stops
    after processing all available data. Interrupted batches are replayed, so `process_batch` must
    be idempotent. If `writes_tables` is set, superseded folders are deleted between batches.
    """

    def process_and_clean_up(batch_df: DataFrame, batch_id: int) -> None:
        with pin_scope(workspace.spark):
            process_batch(batch_df, batch_id)
        if writes_tables:
            workspace.tidy()

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.foreachBatch(process_and_clean_up)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{workspace.stream_path(name)}/checkpoint")
        .trigger(**trigger)
        .start()
    )
