"""Fetching the feeds: one HTTP GET per request row, run in parallel on executors.

``fetch_responses`` spreads the request rows over ``partitions`` tasks and
calls a *transport* for each row inside ``mapInPandas``; the partition
count bounds how many requests are in flight at once.  A transport takes
the request row (a dict) and returns ``(status, headers, body, error)``;
it never raises, so one failed request cannot stop the others.

* ``http_transport`` performs real GETs with a timeout.
* ``replay_transport`` answers from captured responses carried on the
  request rows (``replay_*`` columns), which lets the whole ingest path run
  against an earlier capture without a network.

Task retries repeat requests, so results are landed once
(``ingest_sources``) and everything else reads the landed rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame

Transport = Callable[[dict], tuple]

FETCHED_SCHEMA = (
    "source_name string, request_url string, source_parameters string, response_code int, "
    "response_headers map<string,string>, body string, fetch_error string"
)


def http_transport(timeout_seconds: float = 30.0) -> Transport:
    """GET ``request_url``; HTTP errors keep their status, headers and body."""

    def get(request: dict) -> tuple:
        import urllib.error
        import urllib.request

        try:
            with urllib.request.urlopen(request["request_url"], timeout=timeout_seconds) as response:
                body = response.read().decode("utf-8", "replace")
                return response.status, dict(response.headers.items()), body, None
        except urllib.error.HTTPError as failed:
            return failed.code, dict(failed.headers.items()), failed.read().decode("utf-8", "replace"), None
        except Exception as failed:
            return None, {}, None, f"{type(failed).__name__}: {failed}"

    return get


def replay_transport() -> Transport:
    """Answer each request with the captured response on its row."""

    def get(request: dict) -> tuple:
        if request.get("replay_code") is None and request.get("replay_body") is None:
            return None, None, None, "no captured response for this request"
        headers = request.get("replay_headers")
        headers = None if headers is None else dict(headers)
        return request["replay_code"], headers, request.get("replay_body"), None

    return get


def fetch_responses(requests: DataFrame, transport: Transport, partitions: int) -> DataFrame:
    """One captured response per request row (``source_name``, ``request_url``, ``source_parameters``)."""

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for record in batch.to_dict("records"):
                # pandas marks missing numbers as NaN; transports see None.
                request = {k: (None if isinstance(v, float) and v != v else v) for k, v in record.items()}
                status, headers, body, error = transport(request)
                out.append(
                    {
                        "source_name": request["source_name"],
                        "request_url": request["request_url"],
                        "source_parameters": request["source_parameters"],
                        "response_code": None if status is None else int(status),
                        "response_headers": headers,
                        "body": body,
                        "fetch_error": error,
                    }
                )
            frame = pd.DataFrame(out, columns=["source_name", "request_url", "source_parameters", "response_code",
                                                "response_headers", "body", "fetch_error"])
            frame["response_code"] = frame["response_code"].astype("Int32")
            yield frame

    return requests.repartition(partitions).mapInPandas(fetch, FETCHED_SCHEMA)
