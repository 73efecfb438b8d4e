"""Queries that run database loads and return the results."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from fundspark.functions.values import finite_or_null
from fundspark.operators import audit, loading
from fundspark.operators.ordering import get_max_date
from fundspark.plans import sync
from fundspark.queries.inputs import RUN_TIME, InputTables
from fundspark.schemas import (
    FACTSHEETS,
    FUNDS,
    HOLDINGS,
    PRICES,
    RETURN_COLUMNS,
    RETURNS,
)
from fundspark.session import empty_dataframe, pin
from fundspark.sources.jdbc import DEFAULT_BATCH_SIZE, embedded_database
from fundspark.workspace import Workspace


def report_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Return the saved report rows rejected by the price or returns load, with the reasons."""
    inputs = InputTables(spark, folder)
    sync.validate_reports(inputs.workspace, inputs["saved_reports"])
    return inputs.workspace.finding("rejected_report_rows")


def sync_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows read, skipped, inserted and updated for each saved report."""
    inputs = InputTables(spark, folder)
    validated_df = loading.validate_report_rows(
        inputs["saved_reports"], inputs["funds"]
    )
    return loading.compute_report_load_stats(validated_df, inputs["fund_returns"])


def daily_sync(
    spark: SparkSession, folder: str, run_time: dt.datetime = RUN_TIME
) -> DataFrame:
    """Upsert prices and returns from the saved reports, and return the updated returns table."""
    inputs = InputTables(spark, folder)
    sync.sync_daily(inputs.workspace, inputs["saved_reports"], run_time)
    return inputs.workspace.table(RETURNS).read_with_actions()


def latest_price_upsert(
    spark: SparkSession, folder: str, run_time: dt.datetime = RUN_TIME
) -> DataFrame:
    """Upsert prices from the saved reports, and return the updated price table."""
    inputs = InputTables(spark, folder)
    validated_df = sync.sync_latest_prices(
        inputs.workspace, inputs["saved_reports"], run_time
    ).rows
    return inputs.workspace.table(PRICES).read_with_actions(
        loading.extract_report_prices(validated_df)
    )


def price_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Load the saved reports one at a time, and return the log of price inserts and updates."""
    inputs = InputTables(spark, folder)
    sync.sync_latest_prices(
        inputs.workspace, inputs["saved_reports"], RUN_TIME, one_by_one=True
    )
    return inputs.workspace.price_changes.read().selectExpr(
        "run_date", "* EXCEPT (run_date, load)"
    )


def returns_replace(
    spark: SparkSession, folder: str, run_time: dt.datetime = RUN_TIME
) -> DataFrame:
    """Delete and reload the returns of the latest report's ISINs, and return the updated table."""
    inputs = InputTables(spark, folder)
    reports_df = inputs["saved_reports"]
    latest_report_df = reports_df.where(
        reports_df.run_date == get_max_date(reports_df, "run_date")
    )
    sync.replace_returns(inputs.workspace, latest_report_df, run_time)
    return inputs.workspace.table(RETURNS).read()


def historical_sync(
    spark: SparkSession, folder: str, run_time: dt.datetime = RUN_TIME
) -> DataFrame:
    """Load every tracked series under each of its ISINs, and return the updated price table."""
    inputs = InputTables(spark, folder)
    result = sync.sync_history(inputs.workspace, inputs["master_list"], run_time)
    return inputs.workspace.table(PRICES).read_with_actions(result.rows)


def batched_price_load(
    spark: SparkSession, folder: str, batch_size: int = DEFAULT_BATCH_SIZE
) -> DataFrame:
    """Load all history in separately committed batches, and return a summary of each batch."""
    inputs = InputTables(spark, folder)
    master_df = inputs["master_list"]
    return sync.sync_history_in_batches(
        inputs.workspace, master_df, RUN_TIME, batch_size
    ).rows


def historical_reload(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite the price table from the store, and summarise the changes per fund."""
    inputs = InputTables(spark, folder)
    sync.sync_history(inputs.workspace, inputs["master_list"], RUN_TIME, clear=True)
    return audit.summarize_reload_changes(
        inputs["fund_navs"], inputs.workspace.table(PRICES).read()
    )


def history_load_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run a historical load, and summarise the accepted and rejected prices per fund."""
    inputs = InputTables(spark, folder)
    candidates_df = loading.build_history_candidates(
        inputs["master_list"], inputs["price_history"], inputs["funds"]
    )
    return loading.summarize_candidate_outcomes(candidates_df)


def store_database_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each fund's database prices against those a historical load would write."""
    inputs = InputTables(spark, folder)
    candidates_df = loading.build_history_candidates(
        inputs["master_list"], inputs["price_history"], inputs["funds"]
    )
    return audit.reconcile(
        loading.select_history_prices(candidates_df), inputs["fund_navs"]
    )


def daily_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily pipeline end to end, and return an overview of each registered fund."""
    inputs = InputTables(spark, folder)
    inputs.run().daily(RUN_TIME)
    prices_table = inputs.workspace.table(PRICES)
    returns_table = inputs.workspace.table(RETURNS)
    overview_df = loading.build_fund_overview(
        inputs["funds"], prices_table.read(), returns_table.read_with_actions()
    )
    return overview_df.selectExpr(
        "* EXCEPT (has_returns, action)",
        "has_returns AND action != 'untouched' AS refreshed",
    )


def first_time_setup(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve codes, download missing history, load all prices and return the price table."""
    inputs = InputTables(spark, folder)
    result = inputs.run().first_time_setup(RUN_TIME)
    prices_df = inputs.workspace.table(PRICES).read_with_actions(result.rows)
    return prices_df.select(*PRICES.key, "nav", "action")


def database_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the saved reports to an embedded relational database, and read it back.

    The database runs in-process, so this query requires a local Spark session.
    """
    inputs = InputTables(spark, folder)
    with embedded_database(spark) as connection:
        # The embedded database does not support NaN or infinity.
        finite_columns = {name: finite_or_null(name) for name in RETURN_COLUMNS}
        connection.table(FUNDS).create(inputs["funds"])
        connection.table(RETURNS).create(
            inputs["fund_returns"].withColumns(finite_columns)
        )
        connection.table(PRICES).create(empty_dataframe(spark, PRICES.schema))
        workspace = Workspace.scratch(spark, database=connection.database())
        sync.sync_daily(workspace, inputs["saved_reports"], RUN_TIME, one_by_one=True)
        table_dfs = (connection.table(spec).read() for spec in (FUNDS, PRICES, RETURNS))
        return pin(loading.build_fund_overview(*table_dfs))


def holdings_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the latest valid upload for each position."""
    inputs = InputTables(spark, folder)
    result = sync.load_uploads(inputs.workspace, HOLDINGS, inputs["holding_uploads"])
    return result.rows.select(
        *HOLDINGS.key,
        "row_id",
        "instrument_name",
        "sector",
        "instrument_type",
        "coupon",
        "quantity",
        "market_value",
        "percentage_to_nav",
        "yield_value",
    )


def factsheet_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the latest valid factsheet for each registered fund."""
    inputs = InputTables(spark, folder)
    result = sync.load_uploads(
        inputs.workspace, FACTSHEETS, inputs["factsheet_uploads"]
    )
    return result.rows.select(
        "isin",
        "row_id",
        "scheme_name",
        "benchmark_isin",
        "fund_manager",
        "exit_load",
        "expense_ratio",
        "aum",
        "launch_date",
        "valid_uploads",
        "rejected_uploads",
    )
