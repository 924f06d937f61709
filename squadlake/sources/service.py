"""Call the squad API from the executors, with one request per team."""

import itertools
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import UTC, datetime
from http.client import HTTPException
from typing import Any, NamedTuple
from urllib.parse import urlencode, urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from squadlake import schemas
from squadlake.workspace import materialize_with_size

# Request settings for the squad API.
TEAM_PARAMETER = "equipe"
HOST_HEADER = "x-rapidapi-host"
KEY_HEADER = "x-rapidapi-key"
TIMEOUT_SECONDS = 15

_CALLS_PER_BATCH = 500
# Roughly bounds the number of requests repeated when a task is retried.
_CALLS_PER_TASK = 2000


@dataclass(frozen=True)
class Request:
    """An HTTP GET request. ``team`` is the full input row, for transports that route by it."""

    url: str
    headers: Mapping[str, str] = field(repr=False)
    timeout_seconds: float
    team: Mapping[str, Any] = field(repr=False)


class Response(NamedTuple):
    status_code: int
    body: str | None


class _NoRedirectHandler(urllib.request.HTTPRedirectHandler):
    """Disable redirects to avoid leaking the access key to another host."""

    def http_error_302(self, *_) -> None:
        return None

    http_error_301 = http_error_303 = http_error_307 = http_error_308 = http_error_302


def http_get(request: Request) -> Response:
    """Send a GET request (the default transport). Raise on transport errors, not on HTTP status."""
    http_request = urllib.request.Request(request.url, headers=dict(request.headers))
    opener = urllib.request.build_opener(_NoRedirectHandler)
    try:
        response = opener.open(http_request, timeout=request.timeout_seconds)
    except urllib.error.HTTPError as http_error:
        response = http_error
    with response:
        return Response(
            response.status, response.read().decode("utf-8-sig", errors="replace")
        )


@dataclass(frozen=True)
class Service:
    """A client for the squad API, with its connection and concurrency settings.

    At most ``tasks * requests_per_task`` requests are in flight. If ``tasks`` is unset, the teams
    are split into partitions of bounded size, and the cluster runs one task per core. The access
    key is sent to executors only in the task closure, never in a column or query plan.
    """

    url: str
    access_key: str | None = field(repr=False)
    transport: Callable[[Request], Response] = http_get
    timeout_seconds: float = TIMEOUT_SECONDS
    tasks: int | None = None
    requests_per_task: int = 4

    def __post_init__(self) -> None:
        if not self.access_key:
            raise ValueError("The service needs an access key")
        # The HTTP client would also reject such a key, but would leak it in the error message.
        if not (self.access_key.isascii() and self.access_key.isprintable()):
            raise ValueError(
                "The access key holds characters that a header cannot carry"
            )

    def request_for(self, team: Mapping[str, Any]) -> Request:
        url_parts = urlsplit(self.url)
        query_parts = [url_parts.query, urlencode({TEAM_PARAMETER: team["team_id"]})]
        url = url_parts._replace(query="&".join(filter(None, query_parts))).geturl()
        headers = {HOST_HEADER: url_parts.hostname, KEY_HEADER: self.access_key}
        return Request(url, headers, self.timeout_seconds, team)

    def call(self, team: Mapping[str, Any]) -> dict[str, Any]:
        """Send one request, without retries, and return its call log row even if it fails."""
        requested_at = datetime.now(UTC)
        start_time = time.monotonic()
        status_code = body = error = None
        try:
            status_code, body = self.transport(self.request_for(team))
        except (OSError, HTTPException, ValueError) as exc:
            cause = getattr(exc, "reason", exc)
            error = "timeout" if isinstance(cause, TimeoutError) else "connection_error"
        return {
            "request_id": team.get("request_id"),
            "team_id": team["team_id"],
            "requested_at": requested_at,
            "logged_at": datetime.now(UTC),
            "source": self.url,
            "status_code": status_code,
            "error": error,
            "elapsed_ms": int(1000 * (time.monotonic() - start_time)),
            "body": body,
        }


def fetch(teams: DataFrame, service: Service) -> DataFrame:
    """Call the API for each row of ``teams`` and return the call log, keeping any ``request_id``.

    Every action on the result calls the API again, so write it once and read it back.
    """
    log_schema = to_arrow_schema(schemas.CALL_LOG)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending_teams = (team for batch in batches for team in batch.to_pylist())
        with ThreadPoolExecutor(service.requests_per_task) as pool:
            while chunk := list(itertools.islice(pending_teams, _CALLS_PER_BATCH)):
                yield pa.RecordBatch.from_pylist(
                    list(pool.map(service.call, chunk)), log_schema
                )

    sized_teams = materialize_with_size(teams)
    n_partitions = service.tasks or sized_teams.n_tasks(_CALLS_PER_TASK)
    call_log = sized_teams.rows.repartition(n_partitions, "team_id").mapInArrow(
        fetch_partition, schemas.CALL_LOG
    )
    return call_log.withColumn(
        "request_id", F.coalesce("request_id", F.xxhash64("team_id", "requested_at"))
    )
