"""Jobs that load prices, returns and uploads into a file-based or relational database.

Every load upserts validated rows by key, so the jobs are idempotent.
"""

import datetime as dt
import hashlib
import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from fundspark.functions.values import timestamp_literal
from fundspark.operators import constraints, day_blocks, load_batches, loading, master
from fundspark.operators.returns import select_scheme_codes
from fundspark.operators.series import build_price_blocks
from fundspark.plans.result import JobResult
from fundspark.schemas import PRICES, TableSpec
from fundspark.session import pin, checkpoint_with_metrics, run_concurrently
from fundspark.sources.change_log import LoadMetadata
from fundspark.sources.database import Database
from fundspark.sources.dated_table import EpochDays, RowStats
from fundspark.workspace import Workspace

log = logging.getLogger(__name__)

_PRICE_TIMESTAMP_COLUMNS = ("created_at", "updated_at")
_ACCEPTED_DAYS_SQL = "collect_set(if(prices_reason IS NULL, unix_date(nav_date), NULL))"


@dataclass(frozen=True)
class _LoadBatch:
    """Validated report `rows` committed together, with the epoch `days` of the accepted prices."""

    rows: DataFrame
    days: EpochDays
    origin: LoadMetadata


def _with_timestamps(
    df: DataFrame, columns: tuple[str, ...], run_time: dt.datetime
) -> DataFrame:
    return df.withColumns(dict.fromkeys(columns, timestamp_literal(run_time)))


def _upsert_prices(database: Database, load: _LoadBatch, run_time: dt.datetime) -> None:
    """Upsert prices by ISIN and date. Existing rows keep their timestamps."""
    prices_df = _with_timestamps(
        loading.extract_report_prices(load.rows), _PRICE_TIMESTAMP_COLUMNS, run_time
    )
    database.prices.upsert(prices_df, extent=RowStats(load.days), origin=load.origin)


def upsert_returns(
    database: Database,
    returns: DataFrame,
    run_time: dt.datetime,
    clear: DataFrame | None = None,
) -> None:
    """Upsert each fund's returns, overwriting every column except `created_at`."""
    timestamped_df = _with_timestamps(returns, ("last_updated", "created_at"), run_time)
    database.returns.upsert(timestamped_df, clear)


def validate_reports(workspace: Workspace, reports: DataFrame) -> JobResult:
    """Validate rows for the price and returns loads; record rejects as "rejected_report_rows"."""
    return _validate_and_plan_loads(workspace, reports, one_by_one=False)[0]


def _validate_and_plan_loads(
    workspace: Workspace, reports: DataFrame, one_by_one: bool
) -> tuple[JobResult, list[_LoadBatch]]:
    """Validate reports and plan one load per report, or a merged load under the latest run date."""
    validated_df, counts = checkpoint_with_metrics(
        loading.validate_report_rows(reports, workspace.database.funds.read()),
        report_rows=F.count("*"),
        days=F.expr(_ACCEPTED_DAYS_SQL),
        newest=F.max("run_date"),
    )
    merged_load = _LoadBatch(
        validated_df, counts.pop("days"), LoadMetadata(counts.pop("newest"))
    )
    counts |= workspace.record(
        rejected_report_rows=loading.get_rejected_report_rows(validated_df)
    )
    if not counts["report_rows"]:
        log.warning("there is no report to load")
        return JobResult(validated_df, counts, published=False), []
    return JobResult(validated_df, counts), (
        _split_loads_by_report(validated_df) if one_by_one else [merged_load]
    )


def _split_loads_by_report(validated_df: DataFrame) -> list[_LoadBatch]:
    """Return one load per run date, oldest first, labelled with a cumulative hash of the prices."""
    checksum_sql = "bit_xor(xxhash64(row_id, isin, nav_date, nav, prices_reason))"
    summary_df = validated_df.groupBy("run_date").agg(
        F.expr(checksum_sql), F.expr(_ACCEPTED_DAYS_SQL)
    )
    loads, running_hash = [], hashlib.sha256()
    for run_date, checksum, days in sorted(summary_df.collect()):
        running_hash.update(f"{run_date}:{checksum};".encode())
        report_df = validated_df.where(validated_df.run_date == run_date)
        loads.append(
            _LoadBatch(
                report_df, days, LoadMetadata(run_date, running_hash.hexdigest())
            )
        )
    return loads


def _prepare_loads(
    workspace: Workspace, reports: DataFrame, one_by_one: bool
) -> tuple[JobResult, list[_LoadBatch], int]:
    """Validate and plan the loads, and count those an earlier run committed to the price table.

    Replaying committed loads would produce the same prices but add spurious change log entries.
    """
    table = workspace.database.prices
    validate = partial(_validate_and_plan_loads, workspace, reports, one_by_one)
    (validation_result, loads), _ = run_concurrently(validate, table.set_up)
    labels = [load.origin.label for load in loads]
    last_label = table.last_label()
    return (
        validation_result,
        loads,
        labels.index(last_label) + 1 if last_label and last_label in labels else 0,
    )


def sync_daily(
    workspace: Workspace,
    reports: DataFrame,
    run_time: dt.datetime,
    one_by_one: bool = False,
) -> JobResult:
    """Upsert the latest price and the returns from every report row, without deleting any rows.

    Multiple reports are merged into one load. With `one_by_one`, each is committed separately,
    oldest first, so earlier commits survive a failure; the final tables are the same. Inserts and
    updates to the workspace's own price table are published to `Workspace.price_changes`.
    """
    validation_result, loads, num_committed = _prepare_loads(
        workspace, reports, one_by_one
    )
    validated_df = validation_result.rows
    database = workspace.database
    totals = {}
    # Stats compare against the pre-load returns; a file-based read keeps that snapshot after writes.
    stats_df = loading.compute_report_load_stats(
        validated_df, database.returns.read()
    ).drop("run_date")

    def collect_totals() -> None:
        totals.update(
            {
                name: sum(values)
                for name, values in stats_df.toArrow().to_pydict().items()
            }
        )

    for load_index, load in enumerate(loads):
        tasks = [] if load_index else [collect_totals]
        tasks += (
            [partial(_upsert_prices, database, load, run_time)]
            if load_index >= num_committed
            else []
        )
        write_returns = partial(
            upsert_returns,
            database,
            loading.extract_report_returns(load.rows),
            run_time,
        )
        if database.side_by_side:
            run_concurrently(*tasks, write_returns)
        else:
            run_concurrently(*tasks)
            write_returns()
        if one_by_one:
            workspace.tidy()
    log.info("daily load: %s", totals)
    return validation_result.with_counts(totals)


def sync_latest_prices(
    workspace: Workspace,
    reports: DataFrame,
    run_time: dt.datetime,
    one_by_one: bool = False,
) -> JobResult:
    """Upsert the latest prices like `sync_daily`, without loading returns."""
    validation_result, loads, num_committed = _prepare_loads(
        workspace, reports, one_by_one
    )
    for load in loads[num_committed:]:
        _upsert_prices(workspace.database, load, run_time)
        if one_by_one:
            workspace.tidy()
    return validation_result.with_counts(
        {"loads": len(loads) - num_committed, "loads_skipped": num_committed}
    )


def replace_returns(
    workspace: Workspace, report: DataFrame, run_time: dt.datetime
) -> JobResult:
    """Delete the stored returns that match the report's raw ISIN values, then load the report."""
    validation_result = validate_reports(workspace, report)
    report_isins_df = validation_result.rows.selectExpr(
        "written_isin AS isin"
    ).distinct()
    num_deleted = (
        workspace.database.returns.read()
        .join(report_isins_df, "isin", "left_semi")
        .count()
    )
    accepted_df = loading.extract_report_returns(validation_result.rows)
    upsert_returns(workspace.database, accepted_df, run_time, clear=report_isins_df)
    log.info("cleared the returns of %d funds", num_deleted)
    return validation_result.with_counts({"returns_cleared": num_deleted})


def checkpoint_listed_blocks(workspace: Workspace, entries: DataFrame) -> DataFrame:
    """Build price blocks for the master list's schemes and checkpoint them for reuse.

    The distinct codes are checkpointed and joined directly. With only a size estimate, Spark may
    push the join below the block aggregation and then not broadcast the codes, which shuffles
    every raw price record.
    """
    codes_df = pin(select_scheme_codes(entries).distinct())
    return pin(
        build_price_blocks(workspace.store.deliveries()).join(
            codes_df, "scheme_code", "left_semi"
        )
    )


def sync_history(
    workspace: Workspace,
    entries: DataFrame,
    run_time: dt.datetime,
    clear: bool = False,
    listed: DataFrame | None = None,
) -> JobResult:
    """Load every tracked series from the store under each of its ISINs, and return those prices.

    Invalid prices are recorded as "rejected_prices", entries with no prices as
    "entries_not_loaded". With `clear`, the loaded prices atomically overwrite the table, but only
    after the registry has been read and at least one price has passed validation. The store is
    read and joined to the master list once. An upsert never deletes rows, so it runs concurrently
    with the counts. Pass the output of `checkpoint_listed_blocks` for these entries as `listed`
    to avoid reading the store again.
    """
    table = workspace.database.prices
    funds_df = workspace.database.funds.read()

    def checkpoint_candidates() -> tuple[DataFrame, dict]:
        joined_df = loading.build_candidate_blocks(
            entries, workspace.store.deliveries(), funds_df, listed
        )
        block_starts_sql = (
            "collect_set(if(reason IS NULL, unix_date(block_start), NULL))"
        )
        price_count_sql = (
            "coalesce(sum(if(reason IS NULL, size(array_compact(nav)), 0)), 0)"
        )
        return checkpoint_with_metrics(
            joined_df, starts=F.expr(block_starts_sql), size=F.expr(price_count_sql)
        )

    blocks_df, metrics = run_concurrently(
        checkpoint_candidates, *([] if clear else [table.set_up])
    )[0]
    days = {
        start + offset
        for start in metrics["starts"]
        for offset in range(day_blocks.DAYS_PER_BLOCK)
    }
    candidates_df = loading.unpack_candidate_prices(blocks_df)
    prices_df = loading.select_history_prices(candidates_df)
    timestamped_df = _with_timestamps(prices_df, _PRICE_TIMESTAMP_COLUMNS, run_time)

    def record_rejects_and_count() -> dict[str, int]:
        observation = Observation()
        observed_df = candidates_df.observe(
            observation, *loading.candidate_count_aggregates()
        )
        return (
            _record_rejects(workspace, entries, observed_df, priced=blocks_df)
            | observation.get
        )

    upsert = partial(
        table.upsert, timestamped_df, extent=RowStats(days, metrics["size"])
    )
    counts = run_concurrently(record_rejects_and_count, *([] if clear else [upsert]))[0]
    if not counts["prices_upserted"]:
        log.warning("no price is valid, so the price table keeps its rows")
        return JobResult(prices_df, counts, published=False)
    if clear:
        table.replace(timestamped_df)
    log.info("historical load: %s", counts)
    return JobResult(prices_df, counts)


def sync_history_in_batches(
    workspace: Workspace, entries: DataFrame, run_time: dt.datetime, batch_size: int
) -> JobResult:
    """Load history like `sync_history`, committing batches in master list and date order.

    A failure stops the job but keeps the committed batches; a rerun completes the table.
    Returns a summary of each batch, and records the committed ones as "committed_batches".
    The store is read once.
    """
    table = workspace.database.prices
    funds_df = workspace.database.funds.read()

    def checkpoint_candidates() -> tuple[DataFrame, DataFrame, dict]:
        blocks_df = checkpoint_listed_blocks(workspace, entries)
        batched_df = load_batches.batch_candidate_prices(
            entries, blocks_df, funds_df, batch_size
        )
        # Sort rejected rows first, so a scan for accepted or rejected rows skips the other pages.
        sorted_df = batched_df.sortWithinPartitions(
            F.expr("if(reason IS NULL, batch_no, 0)")
        )
        accepted_key = F.expr("if(reason IS NULL, xxhash64(nav_date, isin), NULL)")
        return blocks_df, *checkpoint_with_metrics(
            sorted_df,
            batches=F.expr("coalesce(max(batch_no), 0)"),
            size=F.count("*"),
            days=F.expr("collect_set(if(reason IS NULL, unix_date(nav_date), NULL))"),
            keys=F.approx_count_distinct(accepted_key),
        )

    (blocks_df, candidates_df, counts), _ = run_concurrently(
        checkpoint_candidates, table.set_up
    )
    num_candidates = counts.pop("size")
    row_stats = RowStats(counts.pop("days"), counts.pop("keys"))
    batch_summary_df, reject_counts = run_concurrently(
        lambda: pin(load_batches.ledger(candidates_df, table.read(), num_candidates)),
        lambda: _record_rejects(
            workspace, entries, candidates_df.drop("offers"), priced=blocks_df
        ),
    )
    accepted_df = _with_timestamps(
        candidates_df.where("reason IS NULL"), _PRICE_TIMESTAMP_COLUMNS, run_time
    )
    num_committed = 0
    try:
        for num_committed in table.upsert_batches(
            accepted_df, counts["batches"], row_stats
        ):
            log.info("committed %d of %d batches", num_committed, counts["batches"])
    finally:
        counts |= workspace.record(
            committed_batches=batch_summary_df.where(F.col("batch_no") <= num_committed)
        )
    return JobResult(batch_summary_df, counts | reject_counts)


def rewrite_price_table(workspace: Workspace) -> JobResult:
    """Compact the workspace's price table into one folder, rebucketed for its size and session."""
    table = workspace.table(PRICES)
    table.replace(table.read())
    return JobResult(table.read(), {"prices": table.read().count()})


def _record_rejects(
    workspace: Workspace, entries: DataFrame, offers: DataFrame, priced: DataFrame
) -> dict[str, int]:
    return workspace.record(
        rejected_prices=offers.where("reason IS NOT NULL"),
        entries_not_loaded=master.find_entries_without_prices(entries, priced),
    )


def load_uploads(
    workspace: Workspace, spec: TableSpec, uploads_df: DataFrame
) -> JobResult:
    """Upsert the latest valid upload for each key into the table that `spec` describes.

    Invalid uploads are recorded as "rejected_<table>" with the rules they violate, and never
    overwrite a valid one.
    """
    validated_df = pin(
        constraints.with_rule_violations(
            uploads_df, spec, workspace.database.funds.read()
        )
    )
    counts = workspace.record(
        **{f"rejected_{spec.name}": validated_df.where("size(broken_rules) > 0")}
    )
    latest_df, metrics = checkpoint_with_metrics(
        loading.get_latest_valid_uploads(validated_df, spec), loaded=F.count("*")
    )
    workspace.database.open_table(spec).upsert(latest_df)
    return JobResult(latest_df, counts | metrics)
