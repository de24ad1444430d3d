"""Commit API source: executors fetch the latest page of commits for each repository."""

import http.client
import json
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import UTC, datetime

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitlake.schemas import TABLE_SCHEMAS
from commitlake.scratch import materialize

# Request URL, page size, media type and timeout.
PAGE_URL = "https://api.github.com/repos/{repository}/commits?per_page=50"
MEDIA_TYPE = "application/vnd.github.v3+json"
TIMEOUT_SECONDS = 30

# Responses are yielded to Spark in batches of this size, which caps how many a task holds in memory.
_PAGES_PER_BATCH = 64
_RESPONSE_COLUMNS = ["repository", "fetched_at", "status_code", "body", "attempts"]

Transport = Callable[[str], tuple[int | None, str | None]]


@dataclass(frozen=True)
class Retries:
    """Exponential backoff settings: maximum ``attempts`` per repository, and an initial delay that doubles per retry."""

    attempts: int = 3
    wait_seconds: float = 1.0


def http_get(url: str) -> tuple[int | None, str | None]:
    """Send a GET request and return its status and body. Both are None on a timeout or connection error."""
    request = urllib.request.Request(url, headers={"Accept": MEDIA_TYPE})
    try:
        with urllib.request.urlopen(request, timeout=TIMEOUT_SECONDS) as response:
            # file: URLs, used to replay recorded pages, have no status code.
            return response.status or 200, response.read().decode(errors="replace")
    except urllib.error.HTTPError as error:
        return error.code, None
    except (OSError, http.client.HTTPException):
        return None, None


def is_transient(status: int | None, body: str | None) -> bool:
    """Return True for a retryable failure: no response, a rate limit, a server error, or a non-array body."""
    if status is None or status >= 400:
        return status is None or status == 429 or status >= 500
    try:
        # ``int`` rejects NaN and Infinity, which are not valid JSON.
        return not isinstance(json.loads(body or "", parse_constant=int), list)
    except (ValueError, RecursionError):
        return True


def fetch_pages(
    repositories_df: DataFrame,
    url: str = PAGE_URL,
    transport: Transport = http_get,
    max_connections: int = 4,
    retries: Retries = Retries(),
) -> DataFrame:
    """Return the final response for each distinct ``repository``, in the ``commit_pages`` schema plus ``attempts``.

    Each task runs up to ``max_connections`` concurrent requests and retries transient failures (see ``is_transient``).
    A request that still fails produces a row instead of raising. Responses are materialized eagerly, so rereading
    them does not call the API again.
    """

    def fetch_with_retries(repository: str) -> tuple:
        request_url = url.format(repository=urllib.parse.quote(repository))
        response, attempts = transport(request_url), 1
        while attempts < retries.attempts and is_transient(*response):
            time.sleep(retries.wait_seconds * 2 ** (attempts - 1))
            response = transport(request_url)
            attempts = attempts + 1
        return repository, datetime.now(UTC), *response, attempts

    def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with ThreadPoolExecutor(max_connections) as pool:
            for batch in batches:
                for start in range(0, len(batch), _PAGES_PER_BATCH):
                    chunk = batch.iloc[start : start + _PAGES_PER_BATCH]
                    responses = list(pool.map(fetch_with_retries, chunk["repository"]))
                    pages = pd.DataFrame(responses, columns=_RESPONSE_COLUMNS)
                    yield pages.assign(request_id=chunk["request_id"].to_numpy())

    num_partitions = repositories_df.sparkSession.sparkContext.defaultParallelism
    distinct_repos_df = (
        repositories_df.select("repository")
        .dropna()
        .distinct()
        .repartition(num_partitions, "repository")
    )
    requests_df = distinct_repos_df.withColumn(
        "request_id", F.monotonically_increasing_id()
    )
    return materialize(
        requests_df.mapInPandas(
            fetch_partition, TABLE_SCHEMAS["commit_pages"] + ", attempts INT"
        )
    )
