"""Fetching records for a table of keys (for example one API request per ticker)."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame

from lakeworks.session import ship_package

FETCH_SCHEMA = "key string, requested_at timestamp, http_status int, body string"


def fetch_records(keys: DataFrame, fetch: Callable[[str], tuple[int, str | None]], key: str = "key") -> DataFrame:
    """Call ``fetch(key)`` once per key on the executors and keep the raw response.

    ``fetch`` returns ``(http_status, body)``; an exception becomes status -1
    with the error text as body, so one failing request never fails the job.
    Keys are processed in parallel across the key table's partitions; the
    responses are raw text to be classified and parsed by Spark afterwards.
    A retried task calls the service again, so land (write) the responses once
    and read them back rather than evaluating this DataFrame twice.
    """
    ship_package(keys.sparkSession)

    def run(batches):
        for pdf in batches:
            out = []
            for k in pdf[key]:
                when = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
                try:
                    status, body = fetch(k)
                except Exception as exc:
                    status, body = -1, f"{type(exc).__name__}: {exc}"
                out.append((k, when, int(status), body))
            yield pd.DataFrame(out, columns=["key", "requested_at", "http_status", "body"])

    return keys.select(keys[key].cast("string").alias("key")).mapInPandas(run, FETCH_SCHEMA)
