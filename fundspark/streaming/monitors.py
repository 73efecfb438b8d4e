"""Streaming jobs that monitor the quality of incoming data."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fundspark.operators import lateness, responses
from fundspark.schemas import TableSpec, build_columns_ddl
from fundspark.streaming import runner
from fundspark.streaming.admission import MAX_ROWS_PER_BATCH, start_in_id_order
from fundspark.workspace import Workspace

LATE_PRICES = TableSpec(
    name="late_prices",
    schema=(
        f"scheme_code string, {build_columns_ddl('bigint', lateness.COUNT_COLUMNS)}, max_days_late int, last_date date"
    ),
    key=("scheme_code",),
)

FETCH_HEALTH = TableSpec(
    name="fetch_health",
    schema=(
        "window_start timestamp_ntz, attempts bigint, timeouts bigint, throttled bigint,"
        " errors bigint, bad_bodies bigint, successes bigint"
    ),
    key=("window_start",),
)


def start_late_prices(
    workspace: Workspace,
    deliveries: DataFrame,
    trigger_interval: str | None = None,
    rows_per_batch: int = MAX_ROWS_PER_BATCH,
) -> StreamingQuery:
    """Maintain per-scheme lateness metrics in `LATE_PRICES`, processing batches in id order.

    The table holds the stream's state. A stateful operator would send all rows of a scheme to one
    task, whereas this aggregates each batch in parallel before merging it into the state.
    """
    table = workspace.table(LATE_PRICES)

    def upsert_totals(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(
            lateness.update_totals(table.read(), batch_df), label=f"batch-{batch_id}"
        )

    return start_in_id_order(
        workspace,
        LATE_PRICES.name,
        deliveries,
        upsert_totals,
        trigger_interval,
        rows_per_batch,
    )


def start_fetch_health(
    workspace: Workspace, attempts: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Count history service attempts by outcome and five-minute window in `FETCH_HEALTH`.

    There is no watermark, so late attempts are always counted. The state is one small row per
    window and does not grow with the number of attempts.
    """
    table = workspace.table(FETCH_HEALTH)
    return runner.start(
        workspace,
        FETCH_HEALTH.name,
        responses.aggregate_health_by_interval(attempts),
        lambda totals_df, _batch_id: table.upsert(totals_df),
        trigger_interval,
        output_mode="update",
    )
