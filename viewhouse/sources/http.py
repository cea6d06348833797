"""Fetching view documents from the page-view API on the executors.

Requests are spread over ``concurrency`` partitions, which bounds how many
connections the cluster opens at once; each task fetches its requests one
after another with a timeout.  Every attempt is kept - status, body and
time - so parsing and retry decisions happen later, in Spark.  A task retry
repeats its requests, which the latest-attempt rule makes harmless.
"""

from __future__ import annotations

import datetime as dt
import sys
import urllib.error
import urllib.request
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from viewhouse.schemas import FETCHED_DOCUMENTS

# The fetch code runs in Python workers; ship it by value so executors need
# no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

KEYS = ["project", "article", "access", "start_day", "end_day", "url"]
USER_AGENT = "viewhouse/0.1 (page-view warehouse loader)"


def fetch_one(url: str, timeout: float) -> tuple[int | None, str | None]:
    """(status, body) of one GET; status None when no response came back."""
    request = urllib.request.Request(url, headers={"User-Agent": USER_AGENT})
    try:
        with urllib.request.urlopen(request, timeout=timeout) as response:
            status = getattr(response, "status", None) or 200
            return status, response.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as error:
        return error.code, error.read().decode("utf-8", errors="replace")
    except urllib.error.URLError as error:
        if isinstance(error.reason, FileNotFoundError):
            return 404, None
        return None, None
    except (TimeoutError, OSError):
        return None, None


def _fetcher(base_url: str, timeout: float):
    base = base_url.rstrip("/")

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            results = [fetch_one(base + path, timeout) for path in batch["url"]]
            out = batch[KEYS].copy()
            out["http_status"] = pd.array([s for s, _ in results], dtype="Int32")
            out["body"] = [b for _, b in results]
            out["fetched_at"] = pd.Timestamp(dt.datetime.now(dt.timezone.utc))
            yield out

    return fetch


def fetch_documents(requests: DataFrame, base_url: str, concurrency: int = 8,
                    timeout: float = 30.0) -> DataFrame:
    """One fetched document per request row (columns ``KEYS``, ``url`` a path).

    Returns the request keys with http_status, body and fetched_at.
    """
    spread = requests.select(*KEYS).repartition(concurrency, *KEYS)
    return spread.mapInPandas(_fetcher(base_url, timeout), FETCHED_DOCUMENTS)

