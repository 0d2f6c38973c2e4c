"""Fetching queued URLs politely: paced per host, retried with back-off.

One Python worker handles all URLs of a host, so that nobody else asks it meanwhile. A worker
with several hosts always turns to the one that may be asked next, and passes pages on as they
come. The network client is the caller's ``transport`` (an object with
``get(url, timeout) -> (status, content_type, body_bytes)``), created once per
worker task. Bodies are decoded with the declared charset, else UTF-8, replacing
bad bytes. Fetching is a side effect: write the result before reusing it.
"""

from __future__ import annotations

import heapq
import os
import re
import time
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from urllib.parse import unquote, urlparse

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ATTEMPTS = 3
TIMEOUT_S = 20.0
PAUSE_S = 1.0
BACKOFF_S = 2.0
BACKOFF_CAP_S = 10.0
USER_AGENT = "listingbot/1.0 (+catalogue monitoring)"

#: URLs that a worker looks ahead to find hosts that it may ask now.
LOOK_AHEAD = 10_000
#: Fetched pages that a worker holds before it passes them on.
HELD_PAGES, HELD_CHARACTERS = 1000, 8 << 20

COLUMNS = ["target_id", "url", "http_status", "html", "attempts", "error"]
FETCH_SCHEMA = "target_id bigint, url string, http_status int, html string, attempts int, error string"


def decode_body(body: bytes, content_type: str | None) -> str:
    m = re.search(r"charset=([\w\-]+)", content_type or "", re.I)
    enc = m.group(1) if m else "utf-8"
    try:
        return body.decode(enc, errors="replace")
    except LookupError:
        return body.decode("utf-8", errors="replace")


class LocalFileTransport:
    """Offline transport: serves ``file:`` URLs and bare paths below one folder; no network."""

    def __init__(self, folder: str):
        self.folder = os.path.realpath(folder)

    def get(self, url: str, timeout: float):
        p = urlparse(url)
        if p.scheme.lower() not in ("", "file") and len(p.scheme) != 1:
            raise ConnectionError("no network transport configured")
        path = os.path.realpath(unquote(p.path) if p.scheme else url)
        if os.path.commonpath([path, self.folder]) != self.folder:
            raise PermissionError("outside the folder of local pages")
        with open(path, "rb") as fh:
            return 200, None, fh.read()


def fetch_in_turn(urls: Iterable[tuple[int, str, str]], transport, pause_s: float, backoff_s: float, attempts: int,
                  timeout_s: float, clock=time) -> Iterator[tuple]:
    """Page rows of ``(target_id, url, host)``, each fetched as soon as its host may be asked again.

    After a request its host rests for ``pause_s``, and after a failure for the back-off if that is longer.
    """
    urls, waiting, hosts, rested, held = iter(urls), {}, [], {}, 0
    while True:
        while held < LOOK_AHEAD and (row := next(urls, None)) is not None:
            target, url, host = row
            if host not in waiting:
                waiting[host] = deque()
                heapq.heappush(hosts, (rested.pop(host, 0.0), host))
            waiting[host].append((target, url, 1))
            held += 1
        if not held:
            return
        at, host = heapq.heappop(hosts)
        if at > (now := clock.monotonic()):
            clock.sleep(at - now)
        target, url, attempt = waiting[host].popleft()
        status, html, error, rest = None, None, None, pause_s
        try:
            status, content_type, body = transport.get(url, timeout_s)
            if status >= 400:
                raise OSError(f"HTTP {status}")
            html = decode_body(body, content_type)
        except Exception as exc:  # every failure is retried, then reported on the row
            error = f"{type(exc).__name__}: {exc}"
        again = error is not None and attempt < attempts
        if again:
            waiting[host].appendleft((target, url, attempt + 1))
            rest = max(rest, min(backoff_s ** attempt, BACKOFF_CAP_S) if backoff_s > 0 else 0)
        now = clock.monotonic()
        if waiting[host]:
            heapq.heappush(hosts, (now + rest, host))
        else:
            del waiting[host]
            rested[host] = now + rest
            if len(rested) > LOOK_AHEAD:
                rested = {h: t for h, t in rested.items() if t > now}
        if not again:
            held -= 1
            yield target, url, status, html, attempt, error


def fetch_pages(targets: DataFrame, transport_factory: Callable[[], object], pause_s: float = PAUSE_S,
                backoff_s: float = BACKOFF_S, attempts: int = ATTEMPTS, timeout_s: float = TIMEOUT_S) -> DataFrame:
    """``target_id, url`` in; one page row per target out (html or error, attempts).

    URLs without a host are local. They need no pauses between them and are spread over all workers.
    """
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)", 1))
    host = F.when(host == "", F.concat(F.lit("file:"), "url")).otherwise(host)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        urls = (row for b in batches for row in zip(b["target_id"], b["url"], b["_host"]))
        out, size = [], 0
        for page in fetch_in_turn(urls, transport_factory(), pause_s, backoff_s, attempts, timeout_s):
            out.append(page)
            size += len(page[3] or "")
            if size >= HELD_CHARACTERS or len(out) >= HELD_PAGES:
                yield pd.DataFrame(out, columns=COLUMNS)
                out, size = [], 0
        if out:
            yield pd.DataFrame(out, columns=COLUMNS)

    # Every host's first URL comes first, then every second one, so that looking ahead finds many hosts.
    turn = F.row_number().over(Window.partitionBy("_host").orderBy("target_id"))
    return (targets.select("target_id", "url", host.alias("_host")).repartition("_host").withColumn("_turn", turn)
            .sortWithinPartitions("_turn", "_host").mapInPandas(run, FETCH_SCHEMA))
