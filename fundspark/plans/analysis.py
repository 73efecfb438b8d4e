"""Analysis jobs that also publish a table or record findings for manual review."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundspark.analytics import holdings, profiles
from fundspark.learning.fund_types import predict_types
from fundspark.operators import constraints, loading
from fundspark.plans.result import JobResult
from fundspark.schemas import FACTSHEETS, HOLDINGS
from fundspark.session import pin, checkpoint_with_metrics
from fundspark.workspace import Workspace

log = logging.getLogger(__name__)


def look_through_holdings(workspace: Workspace, uploads: DataFrame) -> JobResult:
    """Resolve funds of funds to instruments, recording circular holdings as "funds_in_circles"."""
    instruments, cyclic_funds = holdings.resolve_look_through_holdings(
        holdings.get_latest_positions(uploads)
    )
    return JobResult(instruments, workspace.record(funds_in_circles=cyclic_funds))


def check_fund_types(
    workspace: Workspace, series: DataFrame, funds: DataFrame
) -> JobResult:
    """Predict each fund's type and record mismatches with its label as "doubtful_fund_types"."""
    predictions, counts = checkpoint_with_metrics(
        predict_types(series, funds),
        funds_predicted=F.count("predicted_type"),
        funds_agreeing=F.expr("count_if(predicted_type = fund_type)"),
    )
    if counts["funds_predicted"]:
        log.info(
            "held-out accuracy: %.3f",
            counts["funds_agreeing"] / counts["funds_predicted"],
        )
    counts |= workspace.record(
        doubtful_fund_types=predictions.where("predicted_type != fund_type")
    )
    return JobResult(predictions, counts)


def publish_profiles(
    workspace: Workspace,
    prices: DataFrame,
    factsheet_uploads: DataFrame,
    holding_uploads: DataFrame,
) -> JobResult:
    """Overwrite the "fund_profiles" table, using only uploads that pass load validation."""
    funds = workspace.database.funds.read()
    returns = workspace.database.returns.read()
    valid_factsheets, valid_holdings = (
        loading.get_latest_valid_uploads(
            constraints.with_rule_violations(uploads, spec, funds), spec
        )
        for uploads, spec in (
            (factsheet_uploads, FACTSHEETS),
            (holding_uploads, HOLDINGS),
        )
    )
    weights = pin(valid_holdings.select(*HOLDINGS.key, "percentage_to_nav"))
    fund_profiles = profiles.fund_profiles(
        funds, prices, returns, valid_factsheets, weights
    )
    published = workspace.publish("fund_profiles", fund_profiles)
    return JobResult(published, {"profiles": published.count()})
