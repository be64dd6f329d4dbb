"""Looking titles up at the poem service.

Each catalog title becomes one lookup ``<base>/title/<percent-encoded title>``.
Requests run on the executors in ``mapInPandas``; the number of partitions of
the title table bounds how many requests run at once.  A transport is a
function ``title -> (status, body)``, so tests pass an in-process fake and no
test touches the network.

Spark may run a task twice (a lost executor, a speculative copy), which would
repeat its requests, so a caller writes the returned log once and reads it
back before using it (``quire.sources.storage.write_version``).

``replay_lookups`` answers the same lookups from an already recorded log
instead of the service, for offline runs and reprocessing.
"""

from __future__ import annotations

import http.client
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions.text import is_blank

Transport = Callable[[str], tuple[int, str | None]]

LOOKUP_SCHEMA = "seq long, request_title string, status int, body string, fetched_at timestamp"

RETRY_STATUSES = {429, 500, 502, 503, 504}


def http_transport(base_url: str, timeout: float = 10.0, retries: int = 3, backoff: float = 0.5) -> Transport:
    """GET ``<base_url>/title/<title>``; retry busy or failing replies a
    bounded number of times, and return the last status and body."""

    def get(title: str) -> tuple[int, str | None]:
        url = f"{base_url.rstrip('/')}/title/{urllib.parse.quote(title, safe='')}"
        status, body = 0, None
        for attempt in range(retries + 1):
            if attempt:
                time.sleep(backoff * 2 ** (attempt - 1))
            try:
                with urllib.request.urlopen(url, timeout=timeout) as reply:
                    return reply.status, reply.read().decode("utf-8", errors="replace")
            except urllib.error.HTTPError as err:
                status, body = err.code, err.read().decode("utf-8", errors="replace")
                if status not in RETRY_STATUSES:
                    return status, body
            except (OSError, http.client.HTTPException) as err:
                status, body = 0, str(err)
        return status, body

    return get


def _lookup_batches(transport: Transport) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            statuses, bodies, stamps = [], [], []
            for title in batch["title"]:
                status, body = transport(title)
                statuses.append(status)
                bodies.append(body)
                stamps.append(pd.Timestamp.now(tz="UTC").tz_localize(None))
            yield pd.DataFrame(
                {
                    "seq": batch["seq"].astype("int64"),
                    "request_title": batch["title"],
                    "status": pd.Series(statuses, dtype="int32"),
                    "body": bodies,
                    "fetched_at": stamps,
                }
            )

    return run


def fetch_poems(title_catalog: DataFrame, transport: Transport, concurrency: int = 8) -> DataFrame:
    """Look up every non-blank catalog title; one log row per seq with the
    reply's status and body and the time it arrived."""
    titles = title_catalog.where(~is_blank("title")).select("seq", "title").repartition(concurrency)
    return titles.mapInPandas(_lookup_batches(transport), LOOKUP_SCHEMA)


def replay_lookups(title_catalog: DataFrame, recorded: DataFrame) -> DataFrame:
    """Answer every non-blank catalog title from a recorded lookup log: the
    latest recorded reply of its seq, or a null status when the seq was never
    looked up."""
    from quire.operators.responses import dedupe_responses

    latest = dedupe_responses(recorded).select("seq", "status", "body", "fetched_at")
    titles = title_catalog.where(~is_blank("title")).select("seq", F.col("title").alias("request_title"))
    return titles.join(latest, "seq", "left").select("seq", "request_title", "status", "body", "fetched_at")
