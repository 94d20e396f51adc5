"""Fetch directional surveys from the authenticated survey service.

One GET per well runs inside the executors (``mapInPandas``), with the
number of partitions bounding the number of concurrent requests.  The raw
responses are returned as rows so that the caller saves them once and every
later step reads the saved copy instead of fetching again.  Credentials are
read from the executor's environment and never enter a column.
"""
from __future__ import annotations

import base64
import datetime as _dt
import os
import time
import urllib.error
import urllib.request
from typing import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RESPONSE_SCHEMA = "api string, http_status int, body string, fetched_at timestamp_ntz, error string"

# (url) -> (status, body); raises on transport failure.
Transport = Callable[[str], tuple[int | None, str | None]]


def http_transport(user_env: str = "SURVEY_SERVICE_USER", secret_env: str = "SURVEY_SERVICE_SECRET",
                   timeout_s: float = 10.0) -> Transport:
    """Basic-authenticated GET; user and secret come from environment variables."""

    def get(url: str) -> tuple[int | None, str | None]:
        req = urllib.request.Request(url)
        user, secret = os.environ.get(user_env), os.environ.get(secret_env)
        if user and secret:
            token = base64.b64encode(f"{user}:{secret}".encode()).decode()
            req.add_header("Authorization", f"Basic {token}")
        try:
            with urllib.request.urlopen(req, timeout=timeout_s) as resp:
                return resp.status, resp.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as e:
            return e.code, e.read().decode("utf-8", errors="replace")

    return get


def _get_all_with_retries(transport: Transport, urls: list[str], attempts: int, backoff_s: float) -> list[tuple]:
    """Status, body, error and time of each request's last answer.  Requests
    are tried up to ``attempts`` times while the transport fails or the service
    answers 5xx.  Those to be repeated wait together, not one after another, so
    a service that is down costs a few pauses however many wells there are."""
    answers: list[tuple] = [()] * len(urls)
    todo = list(range(len(urls)))
    for attempt in range(max(1, attempts)):
        if attempt:
            time.sleep(backoff_s * (2 ** (attempt - 1)))
        failed = []
        for i in todo:
            status, body, error = None, None, None
            try:
                status, body = transport(urls[i])
            except Exception as exc:  # the failure is reported as data
                error = f"{type(exc).__name__}: {exc}"
            answers[i] = status, body, error, _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
            if error is not None or (status is not None and status >= 500):
                failed.append(i)
        todo = failed
        if not todo:
            break
    return answers


def _get_with_retries(transport: Transport, url: str, attempts: int, backoff_s: float):
    """Status, body and error of one request's last answer."""
    return _get_all_with_retries(transport, [url], attempts, backoff_s)[0][:3]


def fetch_surveys(requests: DataFrame, transport: Transport | None = None, concurrency: int = 8,
                  attempts: int = 3, backoff_s: float = 0.5) -> DataFrame:
    """Responses for rows of (API14, REQUEST_URL): one request each (retried
    on transport errors and 5xx answers); a failure gives a null status and
    the error text.  ``concurrency`` partitions bound the parallel requests."""
    transport = transport or http_transport()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            answers = _get_all_with_retries(transport, list(pdf["REQUEST_URL"]), attempts, backoff_s)
            out = [(api, status, body, at, error) for api, (status, body, error, at) in zip(pdf["API14"], answers)]
            yield pd.DataFrame(out, columns=["api", "http_status", "body", "fetched_at", "error"]).astype(
                {"http_status": "Int32"})

    todo = requests.select("API14", "REQUEST_URL").repartition(concurrency, F.col("API14"))
    return todo.mapInPandas(run, RESPONSE_SCHEMA)
