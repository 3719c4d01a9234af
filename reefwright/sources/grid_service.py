"""HTTP client for the live temperature service. Requests run on the executors."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from urllib.error import HTTPError
from urllib.request import urlopen

import pandas as pd
from pyspark.sql import DataFrame

from reefwright import defaults, schemas
from reefwright.operators.shipping import register_pickle_by_value
from reefwright.operators.skew import salted_join
from reefwright.sources.scratch import written_table

register_pickle_by_value(__name__)

Transport = Callable[[str, float], tuple[int, str | None]]
"""Takes a URL and a timeout in seconds; returns the status code and the body, or raises."""


def http_get(url: str, timeout: float) -> tuple[int, str | None]:
    """Send a GET request and return the status code and body. This is the default transport."""
    try:
        with urlopen(url, timeout=timeout) as response:
            return response.status, response.read().decode("utf-8", errors="replace")
    except HTTPError as error:
        return error.code, None


def _fetch_or_null(
    transport: Transport, timeout: float, url: str
) -> tuple[str, int | None, str | None]:
    try:
        return url, *transport(url, timeout)
    except Exception:
        return url, None, None


def fetch_responses(
    requests: DataFrame,
    transport: Transport = http_get,
    timeout: float = defaults.FETCH_TIMEOUT_SECONDS,
    num_partitions: int | None = None,
    connections_per_task: int = 4,
) -> DataFrame:
    """Fetch the response for each ``reef_id, event_time, url`` row. Transport errors yield a null status code.

    Each distinct URL is fetched once, and the responses are materialized so that downstream stages
    and their retries do not repeat the requests. Concurrent requests are capped at ``num_partitions``
    (one per core by default) times ``connections_per_task``.
    """

    def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with ThreadPoolExecutor(connections_per_task) as pool:
            for batch in batches:
                results = pool.map(
                    partial(_fetch_or_null, transport, timeout), batch["url"]
                )
                yield pd.DataFrame(
                    results, columns=["url", "status_code", "body"]
                ).astype({"status_code": "Int32"})

    num_partitions = (
        num_partitions or requests.sparkSession.sparkContext.defaultParallelism
    )
    urls = requests.select("url").dropna().distinct().repartition(num_partitions, "url")
    responses = written_table(
        urls.mapInPandas(fetch_partition, "url string, status_code int, body string")
    )
    return salted_join(requests, responses, ["url"], "reef_id", "left").select(
        schemas.column_names(schemas.RESPONSES)
    )
