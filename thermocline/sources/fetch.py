"""Bulk HTTP-style fetching as a Spark job, with an injected transport.

A table of requests is spread over ``partitions`` tasks (which also bounds
how many calls run at once). Each task walks its requests, follows cursors
page by page, waits ``backoff * attempt`` seconds and retries on a rate-limit
status up to ``max_attempts`` times, pauses between calls, and turns any
failure into an ``error`` on that request's row so the other requests carry
on. The transport is any picklable callable
``transport(request: dict, cursor) -> Response``; tests and offline runs use
transports that replay recorded responses.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

RATE_LIMITED = 429

FETCH_SCHEMA = T.StructType([
    T.StructField("request_id", T.StringType()), T.StructField("page", T.IntegerType()),
    T.StructField("status", T.IntegerType()), T.StructField("body", T.StringType()),
    T.StructField("attempts", T.IntegerType()), T.StructField("error", T.StringType()),
])


@dataclass
class Response:
    status: int
    body: str | None
    next_cursor: object = None


class RecordedTransport:
    """Serves pages recorded in the request's ``recorded`` column (a list of bodies)."""

    def __call__(self, request: dict, cursor):
        pages = list(request.get("recorded") or [])
        i = 0 if cursor is None else int(cursor)
        if i >= len(pages):
            return Response(404, None)
        return Response(200, pages[i], i + 1 if i + 1 < len(pages) else None)


def _runner(transport: Callable, max_attempts: int, backoff: float, pause: float, sleep: Callable):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for request in pdf.to_dict("records"):
                rid, cursor, page = str(request["request_id"]), None, 0
                while True:
                    attempt, resp, error = 0, None, None
                    while attempt < max_attempts:
                        attempt += 1
                        try:
                            resp = transport(request, cursor)
                        except Exception as exc:
                            resp, error = None, f"{type(exc).__name__}: {exc}"
                            break
                        if resp.status != RATE_LIMITED:
                            break
                        if attempt < max_attempts:
                            sleep(backoff * attempt)
                    if resp is None:
                        out.append((rid, page, None, None, attempt, error))
                        break
                    failed = resp.status != 200
                    out.append((rid, page, resp.status, resp.body, attempt,
                                f"status {resp.status}" if failed else None))
                    if failed or resp.next_cursor is None:
                        break
                    cursor, page = resp.next_cursor, page + 1
                    if pause:
                        sleep(pause)
                if pause:
                    sleep(pause)
            yield pd.DataFrame(out, columns=[f.name for f in FETCH_SCHEMA.fields]).astype(
                {"page": "Int32", "status": "Int32", "attempts": "Int32"})
    return run


def fetch_requests(requests: DataFrame, transport: Callable, partitions: int = 4, max_attempts: int = 4,
                   backoff: float = 2.0, pause: float = 0.25, sleep: Callable = time.sleep) -> DataFrame:
    """Run every request (``request_id`` plus transport fields) and return one row per page fetched."""
    spread = requests.repartition(partitions, "request_id")
    return spread.mapInPandas(_runner(transport, max_attempts, backoff, pause, sleep), FETCH_SCHEMA)
