"""Jobs that build the master list and backfill its scheme codes."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundspark.operators import master, name_matching
from fundspark.plans.result import JobResult
from fundspark.session import pin, checkpoint_with_metrics
from fundspark.sources.csv_files import write_master
from fundspark.workspace import Workspace

log = logging.getLogger(__name__)

NAME_ORDER = ("scheme_name", "isin", "line_id")


def _publish(matches: DataFrame, path: str, sort_cols: Sequence[str]) -> JobResult:
    entries, counts = checkpoint_with_metrics(matches, entries=F.count("*"))
    if counts["entries"]:
        write_master(entries, path, sort_cols)
    else:
        log.warning(
            "no feed line matches, so the master list at %s is left as it is", path
        )
    return JobResult(entries, counts, published=counts["entries"] > 0)


def build_from_keywords(
    feed: DataFrame, keywords: Sequence[str], path: str
) -> JobResult:
    """Overwrite the master list with the schemes matching `keywords`, in feed order.

    The list is left unchanged if nothing matches.
    """
    return _publish(master.match_keywords(feed, keywords), path, ["line_id"])


def build_from_registry(workspace: Workspace, feed: DataFrame) -> JobResult:
    """Overwrite the master list with the registered funds found in the feed, sorted by name.

    The list is left unchanged if nothing matches. Unmatched registered funds are recorded as
    "funds_not_listed".
    """
    funds = workspace.database.funds.read()
    result = _publish(
        master.match_registry(feed, funds), workspace.master_path, NAME_ORDER
    )
    unmatched = funds.select("isin").join(
        result.rows.select("isin").distinct(), "isin", "left_anti"
    )
    return result.with_counts(workspace.record(funds_not_listed=unmatched))


def backfill_missing_codes(
    workspace: Workspace, entries: DataFrame, feed: DataFrame
) -> JobResult:
    """Fill missing codes from the feed. The master list is rewritten only if a code was missing."""
    backfilled, counts = checkpoint_with_metrics(
        master.backfill_codes(entries, feed),
        entries=F.count("*"),
        codes_filled=F.expr("count_if(status = 'filled')"),
        codes_unresolved=F.expr("count_if(status = 'unresolved')"),
    )
    log.info("master list: %s", counts)
    any_missing = counts["codes_filled"] + counts["codes_unresolved"] > 0
    if any_missing:
        write_master(backfilled, workspace.master_path, ["row_id"])
    return JobResult(backfilled, counts)


def suggest_codes(
    workspace: Workspace, entries: DataFrame, feed: DataFrame
) -> JobResult:
    """Suggest codes by name similarity for entries and registered funds whose ISIN the feed lacks.

    Fuzzy matches can be wrong, so they are only recorded for review, as "code_suggestions".
    """
    unlisted = pin(
        master.find_unlisted_records(entries, workspace.database.funds.read(), feed)
    )
    suggestions = name_matching.with_closest_scheme(
        unlisted, master.get_listed_names(feed)
    )
    counts = workspace.record(code_suggestions=suggestions)
    return JobResult(workspace.finding("code_suggestions"), counts)
