"""Paged collection API as a Spark data source (``format("collection_pages")``).

The API serves objects (``/object``) and the classification catalog
(``/classification``) 100 records per page.  This source lands one row per
HTTP response -- run, classification, page, status, landing time and the raw
body -- exactly the shape of the landing tables, so the validation and ingest
jobs apply unchanged.

Object pages are fetched in parallel: on the driver, ``partitions()`` asks for
page 1 of every requested classification to learn ``info.pages`` and deals all
pages out to a fixed number of ``lanes``; each lane is one task.  A classification
whose first answer fails is read by one lane, which learns the page count itself.
Every page in range is landed, even after a failure -- the sequential stop rules are
applied later by the validation jobs.  A lane waits ``delay`` times the number of
lanes between its requests, so all lanes together keep the API's pace of one
request per ``delay`` seconds, however many pages there are.  The catalog has no
page count, so it is read in one partition until the first page without records.

Transports: ``http`` (``base_url``, with the caller's ``apikey``, timeouts and
bounded retries) and ``files`` (saved responses below ``folder`` laid out as
``<endpoint>/<classification>/page-<n>.json``), which replays a past fetch
without a network.
"""

from __future__ import annotations

import datetime as dt
import itertools
import json
import os
import time
import urllib.error
import urllib.parse
import urllib.request
from dataclasses import dataclass

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

OBJECT_PAGES_DDL = ("run_id bigint, class_idx int, classification_name string, page int, "
                    "status int, fetched_at timestamp, body string")
CATALOG_PAGES_DDL = "run_id bigint, page int, status int, fetched_at timestamp, body string"

# Status recorded when no HTTP response arrived at all (connection error or timeout).
NO_RESPONSE_STATUS = 599


def page_file(folder: str, endpoint: str, classification: str | None, page: int) -> str:
    """Location of a saved response for the file transport."""
    part = urllib.parse.quote(classification or "_", safe="")
    return os.path.join(folder, endpoint, part, f"page-{page}.json")


@dataclass
class Transport:
    """Fetches one page; returns (status, body text or None)."""

    kind: str
    base_url: str | None
    folder: str | None
    apikey: str | None
    size: int
    timeout: float
    retries: int

    def fetch(self, endpoint: str, classification: str | None, page: int):
        if self.kind == "files":
            path = page_file(self.folder, endpoint, classification, page)
            if not os.path.exists(path):
                return 404, None
            with open(path, encoding="utf-8") as fh:
                return 200, fh.read()
        params = {"size": self.size, "page": page}
        if self.apikey:
            params["apikey"] = self.apikey
        if classification is not None:
            params["classification"] = classification
        url = f"{self.base_url.rstrip('/')}/{endpoint}?{urllib.parse.urlencode(params)}"
        for attempt in range(self.retries + 1):
            try:
                with urllib.request.urlopen(url, timeout=self.timeout) as resp:
                    return resp.status, resp.read().decode("utf-8", errors="replace")
            except urllib.error.HTTPError as err:
                body = err.read().decode("utf-8", errors="replace") if err.fp else None
                if err.code not in (429, 500, 502, 503) or attempt == self.retries:
                    return err.code, body
            except (urllib.error.URLError, TimeoutError):
                if attempt == self.retries:
                    return NO_RESPONSE_STATUS, None
            time.sleep(min(2 ** attempt, 30))
        return NO_RESPONSE_STATUS, None


def _transport(options) -> Transport:
    kind = options.get("transport", "http")
    if kind not in ("http", "files"):
        raise ValueError("transport must be 'http' or 'files'")
    return Transport(kind, options.get("base_url"), options.get("folder"),
                     options.get("apikey"), int(options.get("size", 100)),
                     float(options.get("timeout", 30)), int(options.get("retries", 2)))


def _info_pages(body: str | None) -> int:
    try:
        pages = json.loads(body)["info"]["pages"]
        return pages if isinstance(pages, int) and pages >= 1 else 1
    except (TypeError, ValueError, KeyError):
        return 1


def _utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


@dataclass
class Lane(InputPartition):
    """One task's share of the pages.

    ``last_pages`` has the last page of every classification, null where it is not
    known.  Known pages are dealt to the lanes one by one, the others by classification.
    """

    number: int
    lanes: int
    names: list[str]
    last_pages: list[int | None]
    wait: float

    def known_pages(self):
        """The (classification index, page) pairs of this lane."""
        before = 0
        for idx, last in enumerate(self.last_pages):
            first = 1 + (self.number - before) % self.lanes
            for page in range(first, (last or 0) + 1, self.lanes):
                yield idx, page
            before += last or 0

    def unknown(self):
        """The classifications this lane reads whole, by index."""
        return [i for i, last in enumerate(self.last_pages)
                if last is None and i % self.lanes == self.number]


class CollectionPagesReader(DataSourceReader):
    def __init__(self, options):
        self.options = dict(options)
        self.endpoint = self.options.get("endpoint", "object")
        self.run_id = int(self.options.get("run_id", 0))
        self.delay = float(self.options.get("delay", 0.2))
        self.lanes = max(1, int(self.options.get("lanes", 8)))

    def partitions(self):
        if self.endpoint == "classification":
            return [Lane(0, 1, [], [], self.delay)]
        names = json.loads(self.options.get("classifications", "[]"))
        transport, last_pages = _transport(self.options), []
        for name in names:
            if last_pages:
                time.sleep(self.delay)
            status, body = transport.fetch("object", name, 1)
            last_pages.append(_info_pages(body) if status == 200 else None)
        return [Lane(i, self.lanes, names, last_pages, self.delay * self.lanes)
                for i in range(self.lanes)]

    def read(self, partition: Lane):
        transport = _transport(self.options)
        if self.endpoint == "classification":
            page = 1
            while True:
                status, body = transport.fetch("classification", None, page)
                yield (self.run_id, page, status, _utc_now(), body)
                try:
                    records = json.loads(body).get("records") if body else None
                except (ValueError, AttributeError):
                    records = None
                if not records:
                    return
                page += 1
        waits = itertools.chain([0.0], itertools.repeat(partition.wait))

        def land(idx, page):
            time.sleep(next(waits))
            name = partition.names[idx]
            status, body = transport.fetch("object", name, page)
            return self.run_id, idx, name, page, status, _utc_now(), body

        for idx, page in partition.known_pages():
            yield land(idx, page)
        for idx in partition.unknown():
            first = land(idx, 1)
            yield first
            for page in range(2, _info_pages(first[-1]) + 1):
                yield land(idx, page)


class CollectionPagesDataSource(DataSource):
    """``spark.read.format("collection_pages")``: land API responses as rows."""

    @classmethod
    def name(cls):
        return "collection_pages"

    def schema(self):
        if self.options.get("endpoint", "object") == "classification":
            return CATALOG_PAGES_DDL
        return OBJECT_PAGES_DDL

    def reader(self, schema):
        return CollectionPagesReader(self.options)


def register(spark) -> None:
    """Make ``format("collection_pages")`` available in this session."""
    spark.dataSource.register(CollectionPagesDataSource)


def read_object_pages(spark, classifications: list[str], run_id: int, **options):
    """Land every page of the given classifications (one fetch each)."""
    register(spark)
    reader = (spark.read.format("collection_pages").option("endpoint", "object")
              .option("classifications", json.dumps(list(classifications)))
              .option("run_id", str(run_id)))
    for key, value in options.items():
        reader = reader.option(key, str(value))
    return reader.load()


def read_catalog_pages(spark, run_id: int, **options):
    """Land the classification catalog, page by page until an empty page."""
    register(spark)
    reader = (spark.read.format("collection_pages").option("endpoint", "classification")
              .option("run_id", str(run_id)))
    for key, value in options.items():
        reader = reader.option(key, str(value))
    return reader.load()
