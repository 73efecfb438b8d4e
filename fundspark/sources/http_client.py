"""HTTP requests sent from executors, with every attempt kept as a row."""

import datetime as dt
import itertools
import json
import re
import sys
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from http.client import HTTPException

import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fundspark.operators.responses import FIRST_ERROR_STATUS, MAX_ATTEMPTS

# Tasks carry this module's code with them, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Takes a URL and a timeout in seconds. Gives the status and body, both None without an answer.
Transport = Callable[[str, float], tuple[int | None, str | None]]

_ATTEMPT_SCHEMA = "attempt int, fetched_at timestamp_ntz, http_status int, body string, succeeded boolean"
_ATTEMPTS_PER_BATCH = 100
_DATA_LINE_PATTERN = re.compile(r"^[ \t]*[0-9]+(;[^;\n]*){5}", re.MULTILINE)


def http_get(url: str, timeout: float) -> tuple[int | None, str | None]:
    request = urllib.request.Request(
        url, headers={"User-Agent": "fundspark", "Accept": "*/*"}
    )
    try:
        try:
            answer = urllib.request.urlopen(request, timeout=timeout)
        except urllib.error.HTTPError as refusal:
            answer = refusal
        with answer:
            return answer.status, answer.read().decode("utf-8", errors="replace")
    except (OSError, HTTPException):
        return None, None


def is_json_object(body: str) -> bool:
    def refuse(constant: str):
        raise ValueError(f"{constant} is not JSON")

    try:
        return isinstance(json.loads(body, parse_constant=refuse), dict)
    except (ValueError, RecursionError):
        return False


@dataclass(frozen=True)
class RetryPolicy:
    """Which bodies to accept, and the seconds to wait after an error status or another failure."""

    is_sound: Callable[[str], bool]
    after_error_status: float
    after_other_failure: float


HISTORY_RETRY_POLICY = RetryPolicy(
    is_json_object, after_error_status=0, after_other_failure=1
)
FEED_RETRY_POLICY = RetryPolicy(
    lambda body: bool(_DATA_LINE_PATTERN.search(body)), 2, 2
)


@dataclass(frozen=True)
class HttpClient:
    """How to call a service.

    Each of the `connections` is a task. Together they send at most `requests_per_second`, repeated
    attempts included, if that is given.
    """

    transport: Transport = http_get
    timeout_seconds: float = 30.0
    wait: Callable[[float], None] = time.sleep
    connections: int = 8
    requests_per_second: float | None = None
    clock: Callable[[], float] = time.monotonic

    def turns(self, connection: int) -> Iterator[None]:
        """Yields whenever the connection of that number may send again.

        Each connection keeps to an even share of the rate, so none needs to know of the others.
        They start staggered, and after a whole pause, as the wave before may only just have ended.
        """
        gap = 1 / self.requests_per_second if self.requests_per_second else 0
        due = self.clock() + gap * (self.connections + connection)
        while True:
            if (early := due - self.clock()) > 0:
                self.wait(early)
            due = self.clock() + gap * self.connections
            yield

    def attempts(
        self,
        url: str,
        rule: RetryPolicy,
        recorded: list | None = None,
        turns: Iterator | None = None,
    ) -> Iterator[dict]:
        """Call `url` until an answer is accepted, at most three times, each in one of `turns`.

        `recorded` answers stand in for the service; once they are used up, an attempt times out.
        """
        replayed = iter(
            (answer["http_status"], answer["body"]) for answer in recorded or ()
        )
        transport = (
            self.transport
            if recorded is None
            else lambda *_: next(replayed, (None, None))
        )
        for attempt, _ in zip(range(1, MAX_ATTEMPTS + 1), turns or self.turns(0)):
            status, body = transport(url, self.timeout_seconds)
            is_error = status is not None and status >= FIRST_ERROR_STATUS
            succeeded = (
                status is not None and not is_error and rule.is_sound(body or "")
            )
            yield {
                "attempt": attempt,
                "fetched_at": dt.datetime.now(dt.UTC).replace(tzinfo=None),
                "http_status": status,
                "body": body,
                "succeeded": succeeded,
            }
            if succeeded or attempt == MAX_ATTEMPTS:
                return
            self.wait(rule.after_error_status if is_error else rule.after_other_failure)

    def download(self, requests: DataFrame, rule: RetryPolicy) -> DataFrame:
        """Call each row's `url`; give one row per attempt.

        A column `recorded` is passed to `attempts`. Every evaluation calls the service again, so
        write the result before using it.
        """
        kept = requests.drop("recorded").schema
        schema = StructType([*kept, *StructType.fromDDL(_ATTEMPT_SCHEMA)])
        arrow_schema = to_arrow_schema(schema)

        def call(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            turns = self.turns(TaskContext.get().partitionId())
            attempts = (
                request | attempt
                for batch in batches
                for request in batch.to_pylist()
                for attempt in self.attempts(
                    request["url"], rule, request.get("recorded"), turns
                )
            )
            for rows in itertools.batched(attempts, _ATTEMPTS_PER_BATCH):
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)

        return requests.repartition(self.connections, "url").mapInArrow(call, schema)
