"""Fixed schemas for the input tables, and constraints for the five database tables."""

import math
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from fundspark.functions.horizons import MEASURES

# Maps each database return column to its source measure in the report. The database spells
# its annualised columns "carg".
RETURN_SOURCES = {
    "return_1m": "abs_1m",
    "return_3m": "abs_3m",
    "return_6m": "abs_6m",
    "return_ytd": "abs_ytd",
    "return_1y": "abs_1y",
    "return_3y": "abs_3y",
    "return_5y": "abs_5y",
    "return_3y_carg": "cagr_3y",
    "return_5y_carg": "cagr_5y",
    "return_10y_carg": "cagr_10y",
    "return_since_inception": "abs_inception",
    "return_since_inception_carg": "cagr_inception",
}
RETURN_COLUMNS = tuple(RETURN_SOURCES)


def build_columns_ddl(data_type: str, column_names: Iterable[str]) -> str:
    """Build a DDL schema string for columns that share one data type."""
    return ", ".join(f"{name} {data_type}" for name in column_names)


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, primary key and row constraints.

    Updates skip the `insert_only` columns. When stored as files, the table is ordered by the key
    column `dated_by` if set, or else split into `hash_partitions` by the first key column.
    """

    name: str
    schema: str
    key: tuple[str, ...]
    dated_by: str | None = None
    hash_partitions: int = 64
    insert_only: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    ranges: Mapping[str, tuple[float, float]] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [column.split()[0] for column in self.schema.split(",")]

    @property
    def updated(self) -> list[str]:
        return [
            name for name in self.columns if name not in (*self.key, *self.insert_only)
        ]


FUNDS = TableSpec(
    name="funds",
    schema=(
        "isin string, scheme_name string, fund_type string, fund_subtype string, amc_name string,"
        " created_at timestamp_ntz, updated_at timestamp_ntz"
    ),
    key=("isin",),
    required=("isin", "scheme_name", "fund_type", "amc_name"),
    max_lengths={
        "isin": 12,
        "scheme_name": 255,
        "fund_type": 50,
        "fund_subtype": 100,
        "amc_name": 100,
    },
)

PRICES = TableSpec(
    name="fund_navs",
    schema=(
        "isin string, nav_date date, nav double, created_at timestamp_ntz, updated_at timestamp_ntz"
    ),
    key=("isin", "nav_date"),
    dated_by="nav_date",
    insert_only=("created_at", "updated_at"),
    required=("isin", "nav_date", "nav"),
    max_lengths={"isin": 12},
    ranges={"nav": (0.0, math.inf)},
)

# Schema of the price table's change log. `row_id` identifies the price's source row in the report.
PRICE_CHANGES_SCHEMA = "isin string, nav_date date, change string, old_nav double, nav double, row_id bigint"

RETURNS = TableSpec(
    name="fund_returns",
    schema=(
        f"isin string, {build_columns_ddl('double', RETURN_COLUMNS)},"
        " last_updated timestamp_ntz, created_at timestamp_ntz"
    ),
    key=("isin",),
    # Use a single partition, since every load updates the returns of nearly all funds.
    hash_partitions=1,
    insert_only=("created_at",),
    required=("isin",),
    max_lengths={"isin": 12},
    ranges={
        f"return_{horizon}": (-100.0, math.inf)
        for horizon in ("1m", "3m", "6m", "ytd", "1y", "3y", "5y")
    },
)

FACTSHEETS = TableSpec(
    name="factsheets",
    schema=(
        "isin string, scheme_name string, scheme_type string, sub_category string,"
        " plan_name string, amc string, lock_in string, exit_load string, fund_manager string,"
        " benchmark_name string, benchmark_isin string, risk_category string,"
        " riskometer_launch string, investment_objective string, asset_allocation string,"
        " custodian string, auditor string, rta string, isin_list string,"
        " registration_number string, scheme_code string, expense_ratio double,"
        " minimum_lumpsum double, minimum_sip double, min_additional_purchase double, aum double,"
        " launch_date date, nfo_open_date date, nfo_close_date date, reopen_date date,"
        " allotment_date date, last_updated timestamp_ntz, created_at timestamp_ntz"
    ),
    key=("isin",),
    insert_only=("created_at",),
    required=("isin",),
    max_lengths={
        "isin": 12,
        "scheme_name": 255,
        "scheme_type": 100,
        "sub_category": 100,
        "plan_name": 50,
        "amc": 100,
        "lock_in": 100,
        "fund_manager": 255,
        "benchmark_name": 255,
        "benchmark_isin": 12,
        "risk_category": 50,
        "riskometer_launch": 100,
        "custodian": 255,
        "auditor": 255,
        "rta": 255,
        "registration_number": 100,
        "scheme_code": 100,
    },
)

HOLDINGS = TableSpec(
    name="holdings",
    schema=(
        "isin string, instrument_isin string, instrument_name string, sector string,"
        " instrument_type string, coupon double, quantity double, market_value double,"
        " percentage_to_nav double, yield_value double, amc_name string, scheme_name string,"
        " last_updated timestamp_ntz, created_at timestamp_ntz"
    ),
    key=("isin", "instrument_isin"),
    insert_only=("created_at",),
    required=(
        "isin",
        "instrument_isin",
        "instrument_name",
        "instrument_type",
        "percentage_to_nav",
        "scheme_name",
    ),
    max_lengths={
        "isin": 12,
        "instrument_isin": 12,
        "instrument_name": 255,
        "sector": 255,
        "instrument_type": 100,
        "amc_name": 255,
        "scheme_name": 255,
    },
    ranges={"percentage_to_nav": (0.0, 100.0)},
)

_ATTEMPTS_SCHEMA = (
    "response_id bigint, scheme_code string, from_date date, to_date date,"
    " fetched_at timestamp_ntz, http_status int, body string"
)

# The first column of every input table is unique. If it is an id, higher values are more recent.
INPUT_SCHEMAS = {
    "price_history": "arrival_id bigint, scheme_code string, nav_date date, nav double",
    "feed_lines": "line_id bigint, feed_date date, line_text string",
    "api_responses": _ATTEMPTS_SCHEMA,
    "retry_responses": _ATTEMPTS_SCHEMA,
    "request_log": (
        "request_id bigint, run_date date, scheme_code string, from_date date, to_date date,"
        " outcome string"
    ),
    "history_files": "file_name string, content string",
    "master_list": "row_id bigint, isin string, scheme_code string, scheme_name string",
    "saved_reports": (
        f"row_id bigint, run_date date, nav_date string, nav string, {build_columns_ddl('string', MEASURES)},"
        " isin string, scheme_name string, scheme_code string"
    ),
    "funds": FUNDS.schema,
    "fund_navs": f"nav_id bigint, {PRICES.schema}",
    "fund_returns": RETURNS.schema,
    "factsheet_uploads": f"row_id bigint, {FACTSHEETS.schema}",
    "holding_uploads": f"row_id bigint, {HOLDINGS.schema}",
}
