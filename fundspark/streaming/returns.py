"""Streaming job that keeps each registered fund's latest price and returns up to date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fundspark.functions.horizons import HORIZONS, MEASURES
from fundspark.operators import returns
from fundspark.operators.joins import lookup
from fundspark.operators.master import get_isin_code_pairs
from fundspark.operators.ordering import latest_per_key
from fundspark.operators.series import is_usable
from fundspark.schemas import INPUT_SCHEMAS, TableSpec, build_columns_ddl
from fundspark.session import pin, run_concurrently
from fundspark.sources.batches import BatchTable, month_partition_sql
from fundspark.sources.price_store import compact_deliveries
from fundspark.streaming import runner
from fundspark.streaming.outlines import stream_date_indexes
from fundspark.workspace import Workspace

LIVE_RETURNS = TableSpec(
    name="live_returns",
    schema=(
        f"isin string, scheme_code string, nav_date date, nav double, {build_columns_ddl('double', MEASURES)}"
    ),
    key=("isin",),
)

# Partition for rows with a null date. Only date index (`outline`) rows have one.
_UNDATED_PARTITION = 0


def open_price_state(workspace: Workspace) -> BatchTable:
    """Open the table of all usable prices the stream has received, partitioned by month.

    Until it is compacted, a batch also holds one date index (`outline`) row per scheme.
    """
    path = f"{workspace.stream_path(LIVE_RETURNS.name)}/prices"
    schema = f"{INPUT_SCHEMAS['price_history']}, outline array<int>"
    return BatchTable(
        workspace.spark, path, schema, partition=month_partition_sql("nav_date")
    )


def start_returns_refresh(
    workspace: Workspace,
    deliveries_df: DataFrame,
    master_entries_df: DataFrame,
    funds_df: DataFrame,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that upserts `LIVE_RETURNS` rows for funds with new prices in each batch.

    A correction of any age can change a return, so the stream retains every price it receives.
    A date index per series identifies the months needed for its target dates, and each batch reads
    only those partitions: about ten on a typical day, regardless of how many schemes changed. Only
    the affected funds' rows are written. Conflicting prices are resolved by arrival id, so the
    result is unaffected by out-of-order or repeated delivery.
    """
    spark = workspace.spark
    price_state = open_price_state(workspace)
    table = workspace.table(LIVE_RETURNS)
    links_df = pin(
        get_isin_code_pairs(master_entries_df).join(funds_df, "isin", "left_semi")
    )
    usable_df = deliveries_df.where(is_usable())

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        date_indexes_df = _store_batch(price_state, batch_df, f"batch-{batch_id}")
        months, affected_df = run_concurrently(
            lambda: price_state.partitions_of(_get_required_months(date_indexes_df)),
            lambda: pin(_select_primary_links(links_df, date_indexes_df, table.read())),
        )
        prices_df = price_state.base(only=months).unionByName(
            price_state.added(only=months)
        )
        table.patch(
            lookup(
                affected_df,
                returns.current_returns(prices_df, affected_df),
                "scheme_code",
            )
        )

    stream_df = usable_df.unionByName(
        stream_date_indexes(usable_df), allowMissingColumns=True
    )
    return runner.start(
        workspace,
        LIVE_RETURNS.name,
        stream_df,
        process_batch,
        trigger_interval,
        "update",
    )


def _store_batch(price_state: BatchTable, batch_df: DataFrame, label: str) -> DataFrame:
    """Store a batch in one write, without shuffling its prices, and return its date indexes.

    Rows are sorted by date within each partition so that reads can skip unneeded months.
    """
    if label in price_state.labels():
        # Spark only commits streaming state if the batch is evaluated.
        batch_df.write.format("noop").mode("append").save()
    else:
        if price_state.is_fragmented():
            compact_deliveries(price_state)
        price_state.add(batch_df.sortWithinPartitions("nav_date"), label)
    return price_state.read(
        [price_state.labels()[label]], only=[_UNDATED_PARTITION]
    ).select("scheme_code", "outline")


def _select_primary_links(
    links_df: DataFrame, changed_df: DataFrame, stored_df: DataFrame
) -> DataFrame:
    """Return the ISIN-to-code links of changed schemes that are their fund's primary scheme.

    A fund may be listed under several codes; the primary one is its last entry that has prices.
    A scheme never loses its prices, so the primary is in either `changed_df` or `stored_df`.
    """
    changed_links_df = lookup(
        links_df, changed_df, "scheme_code", "left_semi"
    ).withColumn("is_fresh", F.lit(True))
    stored_links_df = links_df.join(stored_df, ["isin", "scheme_code"], "left_semi")
    candidates_df = changed_links_df.unionByName(
        stored_links_df.withColumn("is_fresh", F.lit(False))
    )
    return latest_per_key(candidates_df, ["isin"], ["row_id", "is_fresh"]).where(
        "is_fresh"
    )


def _get_required_months(date_indexes_df: DataFrame) -> DataFrame:
    """Return a `nav_date` in each month with a series' latest price or price as of a target date."""
    as_of_exprs = (
        f"array_max(filter(dates, day -> day <= {h.target}))" for h in HORIZONS
    )
    return (
        date_indexes_df.selectExpr(
            "transform(outline, day -> date_from_unix_date(day)) AS dates"
        )
        .selectExpr(
            "dates", "array_min(dates) AS first_date", "array_max(dates) AS last_date"
        )
        .selectExpr(f"explode(array(last_date, {', '.join(as_of_exprs)})) AS nav_date")
        .dropna()
    )
