"""Tests for failed, interrupted and resumed downloads. The service URL and responses are fake."""

import datetime as dt
import itertools
import json
import random
from collections import Counter
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import parse_qsl, urlsplit

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from fundspark.errors import RequestLimitError
from fundspark.operators.date_ranges import open_ranges
from fundspark.plans import refresh
from fundspark.sources.http_client import HISTORY_RETRY_POLICY, HttpClient
from fundspark.sources.open_ranges import OpenRanges
from fundspark.sources.price_store import PriceStore
from fundspark.sources.remote import LiveHistoryService
from fundspark.workspace import Workspace
from tests.support import day, failing, make_df, values

MONDAY = day("2026-06-01")
TUESDAY = day("2026-06-02")
# Start dates of the three requests that make up a full download on Monday.
START_DATES = ["2016-06-03", "2021-05-27", "2026-05-20"]
REQUESTS_SCHEMA = (
    "scheme_code string, from_date date, to_date date, turn bigint, ok int"
)


@pytest.fixture
def service(spark, workspace, tmp_path):
    """Fake service that returns a price for each request's end date, unless a fault is injected."""
    calls_path = str(tmp_path / "calls.txt")
    faults_path = str(tmp_path / "faults.json")

    def transport(url, timeout):
        query = dict(parse_qsl(urlsplit(url).query))
        request_key = f"{query['sd_id']}@{query['from_date']}"
        with open(calls_path, "a") as log:
            log.write(request_key + "\n")
        fault = json.loads(Path(faults_path).read_text()).get(request_key)
        assert fault != "crash"
        records = [{"date": query["to_date"], "nav": "1.5"}]
        return fault or 200, json.dumps(
            {"data": {"nav_groups": [{"historical_records": records}]}}
        )

    def make_history_service(**options):
        """Create a new client on a reopened workspace, so that it sees only persisted state."""
        client = HttpClient(transport, wait=lambda seconds: None, connections=2)
        responses = Workspace(spark, workspace.root).responses
        return LiveHistoryService(
            "https://prices.example/history", client, responses, **options
        )

    def reset(down=()):
        Path(faults_path).write_text(json.dumps(dict(down)))
        Path(calls_path).write_text("")

    reset()
    return SimpleNamespace(
        history=make_history_service,
        reset=reset,
        calls=lambda: Counter(Path(calls_path).read_text().split()),
    )


@pytest.fixture
def plan(spark, workspace):
    """Plan full downloads of schemes 3, 1 and 2, in that order."""
    master_df = make_df(
        spark, "master_list", [(n, None, code) for n, code in enumerate("3132")]
    )
    return refresh.plan_download(
        workspace, master_df, make_df(spark, "feed_lines", []), MONDAY
    )


def run_refresh(run_date, workspace, history_service):
    master_df = make_df(workspace.spark, "master_list", [(1, None, "1")])
    feed_df = make_df(workspace.spark, "feed_lines", [])
    return refresh.refresh_history(
        workspace, master_df, feed_df, run_date, history_service
    )


def test_open_ranges_match_day_by_day_replay(spark, as_if_large):
    rng, base_date, rows, is_open = random.Random(5), day("1969-06-01"), [], {}
    for sequence_number in range(-2000, 2000):
        code, start = str(rng.choice([0, rng.randrange(300)])), rng.randrange(400)
        end = start + rng.choice(
            [-3, -1, 0, 0, 1, 2, 7, 8, 63, 64, rng.randrange(2000)]
        )
        succeeded = rng.random() < 0.5
        dates = (base_date + dt.timedelta(offset) for offset in (start, end))
        rows.append((code, *dates, sequence_number, int(succeeded)))
        is_open |= {(code, offset): not succeeded for offset in range(start, end + 1)}
    open_days = sorted(key for key, still_open in is_open.items() if still_open)
    range_starts = [
        (code, n) for code, n in open_days if not is_open.get((code, n - 1))
    ]
    range_ends = [n for code, n in open_days if not is_open.get((code, n + 1))]
    requests_df = make_df(spark, REQUESTS_SCHEMA, rows).selectExpr(
        "*", "ok = 1 AS succeeded"
    )
    assert values(open_ranges(requests_df)) == [
        (code, base_date + dt.timedelta(start), base_date + dt.timedelta(end))
        for (code, start), end in zip(range_starts, range_ends, strict=True)
    ]


def test_successful_request_splits_widest_possible_open_range(spark):
    rows = [("1", dt.date.min, dt.date.max, 1, 0), ("1", MONDAY, MONDAY, 1, 1)]
    requests_df = make_df(spark, REQUESTS_SCHEMA, rows).selectExpr(
        "*", "ok = 1 AS succeeded"
    )
    assert values(open_ranges(requests_df)) == [
        ("1", dt.date.min, day("2026-05-31")),
        ("1", TUESDAY, dt.date.max),
    ]


def test_retry_backfills_first_day_gap_after_successful_second_day(
    workspace, service, monkeypatch
):
    monkeypatch.setattr("fundspark.sources.open_ranges._MAX_UNSETTLED_RUNS", 1)
    service.reset(down={f"1@{START_DATES[0]}": 503, f"1@{START_DATES[1]}": 429})
    assert (
        run_refresh(MONDAY, workspace, service.history()).counts["failed_requests"] == 2
    )
    assert (
        run_refresh(TUESDAY, workspace, service.history()).counts["failed_requests"]
        == 0
    )
    assert values(workspace.open_ranges.read()) == [
        ("1", day(START_DATES[0]), day("2026-05-19"))
    ]

    service.reset(down={f"1@{START_DATES[1]}": 503})
    refresh.retry_failed_requests(workspace, service.history())
    still_open = values(workspace.finding("ranges_still_open"))
    assert still_open == [("1", day(START_DATES[1]), day("2026-05-19"))]

    for expected_calls in ({f"1@{START_DATES[1]}": 1}, {}):
        service.reset()
        counts = refresh.retry_failed_requests(workspace, service.history()).counts
        assert (service.calls(), counts["ranges_still_open"]) == (expected_calls, 0)
    assert values(workspace.store.series(), "nav_date") == [
        (day("2021-05-26"),),
        (day("2026-05-19"),),
        (MONDAY,),
        (TUESDAY,),
    ]


def test_failed_request_is_persisted_when_run_crashes_after_writing_prices(
    workspace, service
):
    service.reset(down={f"1@{START_DATES[0]}": 503})
    with failing(PriceStore, "add", once_done=True):
        run_refresh(MONDAY, workspace, service.history())
    assert values(workspace.open_ranges.read(), "from_date") == [(day(START_DATES[0]),)]


def test_ranges_stay_open_when_retry_crashes_before_writing_prices(
    spark, workspace, service
):
    request_log_df = make_df(
        spark, "request_log", [(1, MONDAY, "1", MONDAY, TUESDAY, None)]
    )
    workspace.open_ranges = OpenRanges(
        spark, f"{workspace.root}/open_ranges", request_log_df
    )
    with failing(PriceStore, "add"):
        refresh.retry_failed_requests(workspace, service.history())
    assert values(workspace.open_ranges.read()) == [("1", MONDAY, TUESDAY)]

    retry_result = refresh.retry_failed_requests(workspace, service.history())
    assert retry_result.counts == {
        "requests": 1,
        "prices_written": 1,
        "ranges_still_open": 0,
    }
    assert service.calls() == {f"1@{MONDAY}": 1}


def test_restart_skips_successful_requests(workspace, service, plan):
    service.reset(down={f"3@{START_DATES[1]}": 503})
    limited_service = service.history(wave_size=3, max_requests=4)
    with pytest.raises(RequestLimitError, match="4 of 9"):
        refresh.download_history(workspace, plan, limited_service, MONDAY)
    succeeded = {f"3@{START_DATES[0]}", f"3@{START_DATES[2]}", f"1@{START_DATES[0]}"}
    assert service.calls() == dict.fromkeys(succeeded, 1) | {f"3@{START_DATES[1]}": 3}
    assert workspace.responses.wave_count() == 2 and workspace.store.series().isEmpty()

    service.reset()
    service.history(job="retry").finish()
    restart_result = refresh.download_history(
        workspace, plan, service.history(wave_size=4), MONDAY
    )
    planned = {f"{code}@{start}" for code in "123" for start in START_DATES}
    assert service.calls() == dict.fromkeys(planned - succeeded, 1)
    assert restart_result.counts == {
        "requests": 9,
        "requests_skipped": 3,
        "requests_sent": 6,
        "failed_requests": 0,
        "prices_written": 9,
    }
    response_ids = values(workspace.responses.added(), "response_id")
    assert len(set(response_ids)) == len(response_ids) == 12
    assert service.history().download(plan).counts["requests_sent"] == 9


def test_partially_written_batch_is_not_committed(workspace, service, plan):
    service.reset(down={f"1@{START_DATES[2]}": "crash"})
    with pytest.raises((PySparkException, Py4JJavaError)):
        service.history(wave_size=3).download(plan)
    assert values(workspace.responses.added(), "scheme_code") == [("3",)] * 3
    service.reset()
    assert service.history().download(plan).outcomes().where("succeeded").count() == 9
    assert service.calls() == {
        f"{code}@{start}": 1 for code in "12" for start in START_DATES
    }


def test_rate_limit_applies_across_all_connections():
    """Every attempt fails immediately, so only the rate limit delays the retries."""
    send_times = []
    for connection in range(3):
        fake_clock = SimpleNamespace(seconds=0.0)
        client = HttpClient(
            transport=lambda url, timeout: send_times.append(fake_clock.seconds)
            or (503, ""),
            wait=lambda seconds: setattr(
                fake_clock, "seconds", fake_clock.seconds + seconds
            ),
            clock=lambda: fake_clock.seconds,
            connections=3,
            requests_per_second=4,
        )
        rate_limiter = client.turns(connection)
        for _ in range(2):
            list(client.attempts("url", HISTORY_RETRY_POLICY, turns=rate_limiter))
    assert [
        later - earlier for earlier, later in itertools.pairwise(sorted(send_times))
    ] == [0.25] * 17


def test_download_tasks_respect_rate_limit(service, plan, tmp_path):
    waits_path = str(tmp_path / "waits.txt")

    def record_wait(seconds):
        with open(waits_path, "a") as log:
            log.write(f"{seconds}\n")

    history_service = service.history()
    throttled_client = replace(
        history_service.client,
        wait=record_wait,
        clock=lambda: 0,
        requests_per_second=0.5,
    )
    replace(history_service, client=throttled_client).download(plan)
    assert Counter(Path(waits_path).read_text().split()) == {"4.0": 8, "6.0": 1}
