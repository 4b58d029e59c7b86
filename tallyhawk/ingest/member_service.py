"""Call the live member service from executors and record its responses.

Recorded responses use the ``history_responses`` schema, so downstream processing is identical
for live and replayed data, and earlier extractions serve as the cache.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import datetime
from decimal import Decimal
from http.client import HTTPException
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhawk.errors import ServiceUnavailableError
from tallyhawk.functions.dates import timestamp_literal
from tallyhawk.functions.text import read_number
from tallyhawk.ingest.history import (
    ExtractionResult,
    ingest_histories,
    get_registry_ids,
)
from tallyhawk.operators.keyed import with_surrogate_keys
from tallyhawk.sources.schemas import INPUT_SCHEMAS
from tallyhawk.sources.tables import Store

# Takes a registry ID and returns the status and body of a single request. Raises OSError on timeout.
FetchFn = Callable[[int], tuple[int, str]]


class MemberService(Protocol):
    """Client interface for a single extraction from the member service."""

    def status(self, registry_id: int) -> int | None:
        """Return the HTTP status of the first request for a member, or None if there is no response."""

    def ask(self, ledger_df: DataFrame) -> DataFrame:
        """Return the responses for the ledger's members, along with those from earlier extractions."""


@dataclass(frozen=True)
class LiveService:
    store: Store
    fetch: FetchFn
    run_at: datetime

    def status(self, registry_id: int) -> int | None:
        try:
            return self.fetch(registry_id)[0]
        except (OSError, HTTPException):
            return None

    def ask(self, ledger_df: DataFrame) -> DataFrame:
        return record_responses(self.store, ledger_df, self.fetch, self.run_at)


@dataclass(frozen=True)
class RecordedService:
    """Replays the latest extraction from a table of recorded responses."""

    responses: DataFrame

    def status(self, registry_id: int) -> int | None:
        is_latest = F.col("run_at") == self.responses.agg(F.max("run_at")).scalar()
        attempts_df = self.responses.filter(
            is_latest & (read_number("registry_id") == registry_id)
        )
        return attempts_df.agg(F.min_by("http_status", "response_id")).first()[0]

    def ask(self, ledger_df: DataFrame) -> DataFrame:
        return self.responses


def fetch_histories(
    store: Store,
    ledger_df: DataFrame,
    service: MemberService,
    failure_budget: Decimal,
    use_cache: bool = False,
) -> ExtractionResult:
    """Run an extraction and overwrite the history snapshot if failures are within budget.

    Raises:
        ServiceUnavailableError: If ``use_cache`` is False and the first request fails. No other members are fetched.
    """
    probe_id = (
        None
        if use_cache
        else get_registry_ids(ledger_df).agg(F.min("registry_id")).first()[0]
    )
    if probe_id is not None and (
        (status := service.status(probe_id)) is None or status >= 400
    ):
        raise ServiceUnavailableError(
            f"the member service answered {status or 'nothing'}; the stored histories were kept"
        )
    return ingest_histories(
        store, ledger_df, service.ask(ledger_df), failure_budget, use_cache
    )


def http_fetch(url_template: str, timeout_seconds: float = 30) -> FetchFn:
    """Build a fetch function from a URL template with a ``{registry_id}`` placeholder."""

    def fetch(registry_id: int) -> tuple[int, str]:
        from urllib.error import HTTPError
        from urllib.request import Request, urlopen

        request = Request(
            url_template.format(registry_id=registry_id),
            headers={"Accept": "application/json"},
        )
        try:
            with urlopen(request, timeout=timeout_seconds) as response:
                return response.status or 200, response.read().decode(errors="replace")
        except HTTPError as error:
            return error.code, error.read().decode(errors="replace")

    return fetch


def record_responses(
    store: Store,
    ledger_df: DataFrame,
    fetch: FetchFn,
    run_at: datetime,
    max_attempts: int = 3,
    pause_seconds: float = 2,
    connections: int = 64,
    give_up_after: int = 20,
) -> DataFrame:
    """Fetch the history of every member in the ledger, log each attempt and return the full response log.

    ``connections`` limits concurrent requests. Each ID is retried with linear backoff until it returns
    status 200 with a ``data`` array or reaches ``max_attempts``. As a circuit breaker, a partition stops
    sending requests after ``give_up_after`` consecutive IDs get only timeouts or server errors.
    """

    # Nested so that it is pickled by value and executors do not need this package installed.
    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import json
        import time

        schema = pa.schema(
            {
                "registry_id": pa.string(),
                "attempt": pa.int32(),
                "http_status": pa.int32(),
                "body": pa.string(),
            }
        )

        def fetch_with_retries(registry_id: int) -> Iterator[tuple]:
            for attempt in range(1, max_attempts + 1):
                time.sleep(pause_seconds * (attempt - 1))
                status = body = None
                try:
                    status, body = fetch(registry_id)
                    succeeded = status == 200 and isinstance(
                        json.loads(body)["data"], list
                    )
                except (OSError, HTTPException, ValueError, LookupError, TypeError):
                    succeeded = False
                yield str(registry_id), attempt, status, body
                if succeeded:
                    return

        consecutive_failures = 0
        for batch in batches:
            for registry_id in batch["registry_id"].to_pylist():
                if consecutive_failures < give_up_after:
                    attempts = list(fetch_with_retries(registry_id))
                    consecutive_failures = (
                        0
                        if any(status and status < 500 for _, _, status, _ in attempts)
                        else consecutive_failures + 1
                    )
                    yield pa.record_batch(
                        list(zip(*attempts, strict=True)), schema=schema
                    )

    response_log = store.log("history_responses", INPUT_SCHEMAS["history_responses"])
    ids_df = get_registry_ids(ledger_df).repartition(connections, F.col("registry_id"))
    responses_df = ids_df.mapInArrow(
        fetch_partition, "registry_id string, attempt int, http_status int, body string"
    )
    response_log.append(
        with_surrogate_keys(
            responses_df.withColumn("run_at", timestamp_literal(run_at)),
            response_log.read(),
            "response_id",
        )
    )
    return response_log.read()
