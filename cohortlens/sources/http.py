"""Fetching planned pages from the person service, on executors.

The plan (one row per page request) is spread over at most ``max_connections``
partitions; each task makes one request at a time and retries a failed attempt after
1 s and then 2 s. Until then it requests other pages, so waiting holds up no connection.
As long as a task has never found the service's host, a failed lookup counts for all
requests of the next second.
Every attempt becomes one output row shaped like the captured ``person_pages`` table, so
the rest of the package reads a live fetch and a captured one alike.

Fetching has side effects: write the result once (``fetch_to``) and derive page
outcomes and records from that copy, never from the lazy plan, so retries of a
Spark task or a second action do not fetch again.
"""

from __future__ import annotations

import datetime as dt
import heapq
import itertools
import logging
import socket
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.schemas import PAGE_ATTEMPT
from cohortlens.session import ship_code

log = logging.getLogger(__name__)

# The session setting naming the person service's endpoint. Without it, requests go to
# a reserved name that never resolves, so every attempt is recorded as failed.
SERVICE_URL_CONF = "cohortlens.person_service.url"
UNSET_SERVICE_URL = "https://person-service.invalid/api/v1/persons"
REQUEST_TIMEOUT_S = 20.0
MAX_CONNECTIONS = 10
ATTEMPTS = 3
# Waits before the second and the third attempt.
BACKOFF_S = (1.0, 2.0)
# Attempts without a response that a task passes on together.
ROWS_WITHOUT_BODY = 1000

# A transport takes (url, query parameters, timeout) and returns (status, body text);
# it raises on client-side failures such as timeouts and resets.
Transport = Callable[[str, dict, float], tuple[int, str]]


def urllib_transport(url: str, params: dict, timeout: float) -> tuple[int, str]:
    """Plain HTTP GET with the standard library; HTTP error statuses are returned, not raised."""
    full = f"{url}?{urllib.parse.urlencode(params)}"
    req = urllib.request.Request(full, headers={"Accept": "application/json"})
    try:
        with urllib.request.urlopen(req, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as e:
        body = e.read().decode("utf-8", errors="replace") if e.fp else ""
        return e.code, body


def share_failed_lookups(transport: Transport, clock: Callable[[], float] = time.monotonic) -> Transport:
    """``transport``, but while the host has never been found, requests soon after a failed lookup
    fail for the same reason, until the first retry is due.

    Where no name server answers, a lookup takes many seconds, which the request's timeout does not
    cut short. Each further attempt for a page still comes with a new lookup. Once the host was
    found, a failed lookup concerns its own request only, so that rare failures cost few attempts.
    """
    found, failed_at, reason = False, 0.0, None

    def send(url: str, params: dict, timeout: float) -> tuple[int, str]:
        nonlocal found, failed_at, reason
        if not found and reason and clock() - failed_at < BACKOFF_S[0]:
            raise urllib.error.URLError(reason)
        try:
            answer = transport(url, params, timeout)
        except Exception as e:
            if isinstance(e, urllib.error.URLError) and isinstance(e.reason, socket.gaierror):
                failed_at, reason = clock(), e.reason
            else:
                found = True
            raise
        found = True
        return answer

    return send


def request_params(gender: str, quantity: int, seed: int) -> dict:
    """The service's query parameters for one page."""
    return {"gender": gender, "_quantity": int(quantity), "_seed": int(seed)}


def _usable(status: int, body: str) -> bool:
    import json

    if not 200 <= status <= 299:
        return False
    def refuse(constant: str) -> None:
        raise ValueError(f"{constant} is no JSON")

    try:
        doc = json.loads(body, parse_constant=refuse)
    except ValueError:
        return False
    return isinstance(doc, dict) and isinstance(doc.get("data"), list)


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def request_page(
    transport: Transport,
    url: str,
    run_id: int,
    batch_id: int,
    gender: str,
    quantity: int,
    seed: int,
    attempt: int,
    timeout: float = REQUEST_TIMEOUT_S,
    now: Callable[[], dt.datetime] = utc_now,
) -> tuple[dict, bool]:
    """One attempt for one page, and whether its response is usable."""
    requested = now()
    status, body, error, received = None, None, None, None
    try:
        status, body = transport(url, request_params(gender, quantity, seed), timeout)
        received = now()
    except Exception as e:  # any client-side failure is recorded and retried
        error = f"{type(e).__name__}: {e}"
    row = {
        "run_id": run_id,
        "batch_id": batch_id,
        "attempt": attempt,
        "requested_at": requested,
        "received_at": received,
        "http_status": status,
        "body": body,
        "error": error,
    }
    return row, error is None and _usable(status, body)


def wait_before(attempt: int, backoff: tuple[float, ...] = BACKOFF_S) -> float:
    """Seconds between the failure of the attempt before ``attempt`` and this one."""
    return backoff[min(attempt - 2, len(backoff) - 1)]


def fetch_page(
    transport: Transport,
    url: str,
    run_id: int,
    batch_id: int,
    gender: str,
    quantity: int,
    seed: int,
    timeout: float = REQUEST_TIMEOUT_S,
    attempts: int = ATTEMPTS,
    backoff: tuple[float, ...] = BACKOFF_S,
    sleep: Callable[[float], None] = time.sleep,
    now: Callable[[], dt.datetime] = utc_now,
) -> list[dict]:
    """All attempts for one page, stopping at the first usable response."""
    rows = []
    for attempt in range(1, attempts + 1):
        if attempt > 1:
            sleep(wait_before(attempt, backoff))
        row, usable = request_page(transport, url, run_id, batch_id, gender, quantity, seed, attempt, timeout, now)
        rows.append(row)
        if usable:
            break
    return rows


def fetch_in_turn(
    pages: Iterable[tuple],
    request: Callable[..., tuple[dict, bool]],
    sleep: Callable[[float], None] = time.sleep,
    clock: Callable[[], float] = time.monotonic,
) -> Iterator[dict]:
    """All attempts for ``pages``, one request at a time, each page until its first usable response.

    ``request`` takes a page and the number of the attempt. While a page waits for its next
    attempt, others are requested; only when all that are left wait does the task sleep.
    """
    pages, order = iter(pages), itertools.count()
    waiting: list[tuple] = []  # (when due, order, attempt, page)
    while True:
        page, attempt = None, 1
        if not waiting or waiting[0][0] > clock():
            page = next(pages, None)
        if page is None:
            if not waiting:
                return
            due, _, attempt, page = heapq.heappop(waiting)
            if (left := due - clock()) > 0:
                sleep(left)
        row, usable = request(page, attempt)
        if not usable and attempt < ATTEMPTS:
            heapq.heappush(waiting, (clock() + wait_before(attempt + 1), next(order), attempt + 1, page))
        yield row


def _fetch_partitions(transport: Transport, url: str, timeout: float, sleep) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    columns = [f.name for f in PAGE_ATTEMPT.fields if f.name != "page_id"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        send = share_failed_lookups(transport)

        def request(page: tuple, attempt: int) -> tuple[dict, bool]:
            return request_page(send, url, *page, attempt, timeout)

        pages = (
            (int(r.run_id), int(r.batch_id), r.gender, int(r.quantity), int(r.seed)) for plan in batches for r in plan.itertuples(index=False)
        )
        rows = []
        for row in fetch_in_turn(pages, request, sleep):
            rows.append(row)
            # A task never holds more than one body; attempts without one are small.
            if row["body"] is not None or len(rows) == ROWS_WITHOUT_BODY:
                yield pd.DataFrame(rows, columns=columns)
                rows = []
        if rows:
            yield pd.DataFrame(rows, columns=columns)

    return run


def fetch_pages(
    plan: DataFrame,
    transport: Transport = urllib_transport,
    url: str | None = None,
    max_connections: int = MAX_CONNECTIONS,
    timeout: float = REQUEST_TIMEOUT_S,
    sleep: Callable[[float], None] = time.sleep,
) -> DataFrame:
    """Attempt rows for every planned page, fetched by at most ``max_connections`` tasks.

    ``transport`` and ``sleep`` must be importable on executors (module-level
    callables); tests pass scripted ones.
    """
    spark = plan.sparkSession
    ship_code(spark)
    url = url or spark.conf.get(SERVICE_URL_CONF, None)
    if not url:
        log.warning("%s is not set; every page request will fail", SERVICE_URL_CONF)
        url = UNSET_SERVICE_URL
    schema = PAGE_ATTEMPT
    out_schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields if f.name != "page_id")
    spread = plan.repartition(max_connections, "run_id", "batch_id")
    fetched = spread.mapInPandas(_fetch_partitions(transport, url, timeout, sleep), out_schema)
    page_id = F.xxhash64("run_id", "batch_id", "attempt")
    return fetched.select(page_id.alias("page_id"), *[c for c in fetched.columns])


def fetch_to(spark: SparkSession, plan: DataFrame, path: str, **kwargs) -> DataFrame:
    """Fetch once, write the captured attempts to ``path`` and return that copy."""
    fetch_pages(plan, **kwargs).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
