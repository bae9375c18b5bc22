"""Send rate-limited search requests to a photo service from parallel Spark tasks.

The functions that run in tasks are closures over plain values, so executors only need the Python
standard library and pandas.
"""

import http.client
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from datetime import datetime, timezone
from urllib.parse import urlencode

import pandas as pd
from pyspark.sql import DataFrame

from lodgelens import schemas

# Takes a query and returns (HTTP status, body). Both are None on a timeout or connection error.
PhotoService = Callable[[str], tuple[int | None, str | None]]

MAX_ATTEMPTS = 3
# Default rate limit: one request every 0.35 seconds.
DEFAULT_REQUESTS_PER_SECOND = 1 / 0.35

# Retryable failures unrelated to the query: timeouts, auth errors, throttling and server errors.
_REJECTED_STATUS_CODES = {None, 401, 403, 429, *range(500, 600)}
# Circuit breaker: after this many consecutive failed searches, a worker defers the remainder.
_MAX_CONSECUTIVE_FAILURES = 5


def http_service(
    url: str, access_key: str, per_page: int = 3, timeout: float = 10
) -> PhotoService:
    """Build a client for the JSON endpoint ``GET url?query=...&per_page=...&client_id=...``."""

    def search(query: str) -> tuple[int | None, str | None]:
        parameters = urlencode(
            {"query": query, "per_page": per_page, "client_id": access_key}
        )
        try:
            try:
                response = urllib.request.urlopen(
                    f"{url}?{parameters}", timeout=timeout
                )
            except urllib.error.HTTPError as http_error:
                response = http_error
            with response:
                return response.status, response.read().decode(errors="replace")
        except (OSError, http.client.HTTPException):
            return None, None

    return search


def send_searches(
    searches: DataFrame, service: PhotoService, workers: int, requests_per_second: float
) -> DataFrame:
    """Send each (request_id, query_text) and return one search log row per attempt.

    The rate limit is split evenly across workers. Each search is tried up to ``MAX_ATTEMPTS`` times
    with exponential backoff. Retries use consecutive request ids, so input ids must leave gaps.
    """
    interval = workers / requests_per_second
    columns = schemas.PHOTO_SEARCHES.names

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        next_send_at, consecutive_failures = time.monotonic() + interval, 0

        def search_with_retries(request_id: int, query: str) -> Iterator[tuple]:
            nonlocal next_send_at, consecutive_failures
            for attempt in range(MAX_ATTEMPTS):
                time.sleep(
                    max(0.0, next_send_at - time.monotonic())
                    + interval * (2**attempt - 1)
                )
                next_send_at, sent_at = time.monotonic() + interval, datetime.now(
                    timezone.utc
                )
                status, body = service(query)
                yield request_id + attempt, query, sent_at, status, body
                if status not in _REJECTED_STATUS_CODES:
                    consecutive_failures = 0
                    return
            consecutive_failures += 1

        for batch in batches:
            log_rows = []
            for request_id, query in zip(batch["request_id"], batch["query_text"]):
                if consecutive_failures < _MAX_CONSECUTIVE_FAILURES:
                    log_rows.extend(search_with_retries(request_id, query))
            if log_rows:
                yield pd.DataFrame(log_rows, columns=columns).astype(
                    {"status_code": "Int32"}
                )

    return searches.repartition(workers, "request_id").mapInPandas(
        send, schemas.PHOTO_SEARCHES
    )
