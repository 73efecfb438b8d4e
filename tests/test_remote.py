"""Tests for the remote service clients. All URLs and responses are synthetic."""

import datetime as dt
import io
import json
import urllib.error
import urllib.request
from pathlib import Path
from urllib.parse import parse_qsl, urlsplit

import pytest

from fundspark.errors import FeedUnavailableError
from fundspark.plans import refresh
from fundspark.queries import refresh as refresh_queries
from fundspark.queries import streams
from fundspark.sources.http_client import (
    FEED_RETRY_POLICY,
    HISTORY_RETRY_POLICY,
    HttpClient,
    http_get,
    is_json_object,
)
from fundspark.sources.remote import LiveFeed, LiveHistoryService
from tests.support import configured, day, append_input_file, make_df, values

RUN_DATE = day("2025-12-03")
FEED_URL = "https://prices.example/feed"
HISTORY_URL = "https://prices.example/history"
ENTRIES = [(1, "ISIN_A", None, "A"), (2, "ISIN_B", "2", "B"), (3, "ISIN_X", None, "X")]


@pytest.fixture
def client(tmp_path):
    """Return a stub HTTP client that logs each request to a file.

    Scheme 1 succeeds on the third attempt; scheme 2 always fails.
    """
    log_path = str(tmp_path / "calls.txt")

    def transport(url, timeout):
        assert timeout == 30
        with open(log_path, "a") as log:
            log.write(url + "\n")
        if url == FEED_URL:
            return 200, "Title\r\n\r\n1;ISIN_A;-;A;10;03-Dec-2025\r\n"
        query = dict(parse_qsl(urlsplit(url).query))
        records = [{"date": query["to_date"], "nav": "1.5"}]
        body = json.dumps({"data": {"nav_groups": [{"historical_records": records}]}})
        responses = [
            (None, None),
            (200, "<html>"),
            (200, body) if query["sd_id"] == "1" else (503, ""),
        ]
        return responses[Path(log_path).read_text().split().count(url) - 1]

    return HttpClient(transport, wait=lambda seconds: None, connections=2)


def test_download_persists_feed_and_all_attempts(spark, workspace, client, tmp_path):
    master_df = make_df(spark, "master_list", ENTRIES)
    history_service = LiveHistoryService(HISTORY_URL, client, workspace.responses)
    services = LiveFeed(spark, FEED_URL, client), history_service
    result = refresh.download_day(workspace, master_df, RUN_DATE, *services)

    start_dates = [day("2015-12-06"), day("2020-11-28"), day("2025-11-21")]
    assert result.counts == {
        "requests": 6,
        "requests_skipped": 0,
        "requests_sent": 6,
        "failed_requests": 3,
    }
    assert values(
        result.rows.where("succeeded").selectExpr("right(request, 4)", "attempt")
    ) == [("feed", 1), *[("id=1", 3)] * 3]
    assert values(
        workspace.finding("failed_requests"), "scheme_code", "from_date", "attempts"
    ) == [("2", start_date, 3) for start_date in start_dates]
    assert workspace.responses.added().count() == 18
    assert len((tmp_path / "calls.txt").read_text().split()) == 19
    assert values(workspace.feeds.read_numbered([RUN_DATE]), "line_no", "line_text")[
        :2
    ] == [
        (1, "Title\r"),
        (2, "\r"),
    ]


def test_failing_scheme_does_not_block_other_schemes(spark, workspace, client):
    master_df = make_df(spark, "master_list", [(1, "ISIN_A", "1", "A"), *ENTRIES[1:]])
    service = LiveHistoryService(HISTORY_URL, client, workspace.responses)
    result = refresh.refresh_history(
        workspace, master_df, make_df(spark, "feed_lines", []), RUN_DATE, service
    )
    assert result.counts == {
        "entries_without_code": 1,
        "failed_requests": 3,
        "prices_written": 3,
    }
    assert values(workspace.store.spans()) == [("1", day("2020-11-27"), RUN_DATE)]


def test_feed_download_rejects_html_error_page(spark):
    client = HttpClient(
        lambda url, timeout: (200, "<html>&nbsp;Soon</html>"), wait=lambda _: None
    )
    with pytest.raises(FeedUnavailableError, match="3 attempts"):
        LiveFeed(spark, FEED_URL, client).download(RUN_DATE)


@pytest.mark.parametrize(
    ("rule", "answers", "statuses", "waits"),
    [
        (
            HISTORY_RETRY_POLICY,
            [(429, "{}"), (200, "{}"), (200, "{}")],
            [429, 200],
            [0],
        ),
        (
            HISTORY_RETRY_POLICY,
            [(None, None), (200, "{"), (200, "{")],
            [None, 200, 200],
            [1, 1],
        ),
        (
            FEED_RETRY_POLICY,
            [(503, ""), (None, None), (200, "1;;;;;")],
            [503, None, 200],
            [2, 2],
        ),
    ],
)
def test_retries_follow_policy_delays_and_stop_on_first_success(
    rule, answers, statuses, waits
):
    answers, actual_waits = iter(answers), []
    client = HttpClient(lambda url, timeout: next(answers), wait=actual_waits.append)
    assert [
        attempt["http_status"] for attempt in client.attempts(HISTORY_URL, rule)
    ] == statuses
    assert actual_waits == waits


@pytest.mark.parametrize("lenient_session", ["false", "true"])
def test_client_and_queries_validate_json_consistently(
    spark, tmp_path, lenient_session
):
    record = '{"date": "2026-01-02", "nav": 1, "nav": 2.5}'
    groups = f'[{{"historical_records": [7, {record}]}}]'
    dup_key_body = f'{{"a": 1, "a": 2, "data": {{"nav_groups": {groups}}}}}'
    valid = [dup_key_body, '{"data": 3, "data": 4}', '{"a": "é\\n"}']
    suffixes = [', "end of body"] junk', " junk", "]", ", 1", "{}", ', "x": 1']
    invalid = [body + suffix for body in ("{}", dup_key_body) for suffix in suffixes]
    invalid += [
        '{"a": 1, "a": NaN}',
        "{'a': 1, 'a': 2}",
        '{"a": 1, "a": "\t"}',
        dup_key_body[:-1],
    ]
    assert [is_json_object(body) for body in valid + invalid] == [True] * 3 + [
        False
    ] * len(invalid)

    timestamp = dt.datetime(2026, 1, 2)
    input_dir = str(tmp_path)
    rows = [
        (n, str(n), RUN_DATE, RUN_DATE, timestamp, 200, b)
        for n, b in enumerate(valid + invalid)
    ]
    append_input_file(tmp_path, "api_responses", rows)
    with configured(spark, {"spark.sql.variant.allowDuplicateKeys": lenient_session}):
        outcomes_df = refresh_queries.fetch_outcomes(spark, input_dir).where(
            "succeeded"
        )
        assert values(outcomes_df, "response_id", "record_count") == [
            (0, 2),
            (1, 0),
            (2, 0),
        ]
        prices_df = refresh_queries.fetched_prices(spark, input_dir)
        assert values(prices_df, "position", "nav") == [(2, 2.5)]
        health_df = streams.stream_fetch_health(spark, input_dir)
        assert values(health_df, "successes", "bad_bodies") == [(3, len(invalid))]


@pytest.mark.parametrize("body", ["", "[]", "{} {}", '{"a": NaN}', '{"a": '])
def test_is_json_object_rejects_malformed_and_non_object_bodies(body):
    assert not is_json_object(body)


@pytest.mark.parametrize(
    ("error", "expected"),
    [
        (
            urllib.error.HTTPError(FEED_URL, 429, "", {}, io.BytesIO(b"slow down")),
            (429, "slow down"),
        ),
        (urllib.error.URLError("no route"), (None, None)),
        (TimeoutError(), (None, None)),
    ],
)
def test_http_get_converts_errors_to_responses(monkeypatch, error, expected):
    def raise_error(request, timeout):
        raise error

    monkeypatch.setattr(urllib.request, "urlopen", raise_error)
    assert http_get(FEED_URL, 30) == expected
