"""A Spark data source that pages through the request API in parallel.

``spark.read.format("paged_requests")`` splits the requested time window
into disjoint slices, one input partition each, and every executor task
pages through its slice until a short page.  A slice is read in key order,
and each page asks for the keys from the last one seen on, so requests that
arrive or vanish between two pages shift no other row out of sight.  Records
without a key follow, by offset.  A failed or cut-off response, or one that
is not a JSON array (an error object, a truncated body), is asked for again
a bounded number of times and then fails the task instead of being read as
records.  Values keep the text that was sent: ``41.10`` stays ``41.10``.

Two filters are supported, matching the two extracts of the pipeline:

* ``mode=created``: requests created in ``[start, end)`` (``end`` may be
  omitted for an open-ended cut-off such as the 90-day backfill);
* ``mode=changed``: requests created **or** modified in ``[start, end)``.
  Slices stay disjoint: a slice takes rows created in it, plus rows
  modified in it whose creation time is missing or outside the window.

Options: ``url``, ``start``, ``end``, ``mode``, ``slices`` (default 4, the
number of parallel readers), ``page_size`` (default 5000), ``retries``
(default 3), ``timeout`` (seconds, default 60).
"""

from __future__ import annotations

import datetime as dt
import http.client
import json
import time
import urllib.parse
import urllib.request

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from requestflow.schema import KEY, RAW_SCHEMA

FORMAT = "paged_requests"
_FMT = "%Y-%m-%dT%H:%M:%S.000"


class PageError(RuntimeError):
    """A page that is not a JSON array after all retries."""


def _q(t: dt.datetime) -> str:
    return t.strftime(_FMT)


def slice_filter(mode: str, a: dt.datetime, b: dt.datetime | None, w0: dt.datetime, w1: dt.datetime | None) -> str:
    """The ``$where`` of one slice ``[a, b)`` of the window ``[w0, w1)``."""
    created = f"created_date >= '{_q(a)}'" + (f" AND created_date < '{_q(b)}'" if b else "")
    if mode == "created":
        return created
    if mode != "changed" or b is None or w1 is None:
        raise ValueError("mode=changed needs a closed window; mode must be 'created' or 'changed'")
    outside = f"(created_date IS NULL OR created_date < '{_q(w0)}' OR created_date >= '{_q(w1)}')"
    modified = f"last_modified_date >= '{_q(a)}' AND last_modified_date < '{_q(b)}'"
    return f"({created}) OR ({modified} AND {outside})"


def read_page(fetch, where: str, page_size: int, offset: int, retries: int) -> list[dict]:
    """One page of records, numbers as the text that was sent."""
    for attempt in range(retries + 1):
        try:
            text = fetch(where, page_size, offset)
            page = json.loads(text, parse_int=str, parse_float=str)
        except (OSError, http.client.HTTPException) as e:  # HTTP errors, timeouts and cut-off bodies among them
            text, page = f"{type(e).__name__}: {e}", None
        except ValueError:
            page = None
        if isinstance(page, list) and all(isinstance(r, dict) for r in page):
            return page
        if attempt < retries:
            time.sleep(min(2**attempt, 30))
    raise PageError(f"page at offset {offset} of [{where}] is not a JSON array of records: {text[:200]!r}")


def page_through(fetch, where: str, page_size: int, retries: int = 3, key: str = KEY):
    """Yield the records of one filter: those with a key in key order, then those without.

    A page starts at the last key seen, and as many records of that key as
    were read before are passed over.  So a key that several records share is
    read whole even where a page ends between them.
    """
    since, last, read = f"({where}) AND {key} IS NOT NULL", None, 0
    while True:
        # More records of one key than a page holds can only be passed over by the API.
        offset = read if read >= page_size else 0
        page = read_page(fetch, since, page_size, offset, retries)
        known = 0 if offset else min(read, sum(r[key] == last for r in page))
        yield from page[known:]
        if len(page) < page_size:
            break
        newest = page[-1][key]
        read = sum(r[key] == newest for r in page[known:]) + (read if newest == last else 0)
        last = newest
        since = f"({where}) AND {key} >= '{last.replace("'", "''")}'"
    offset = 0
    while True:
        page = read_page(fetch, f"({where}) AND {key} IS NULL", page_size, offset, retries)
        yield from page
        if len(page) < page_size:
            return
        offset += page_size


def _cell(value, data_type):
    if value is None:
        return None
    name = data_type.typeName()
    if name == "struct":
        if not isinstance(value, dict):
            return None
        return tuple(_cell(value.get(f.name), f.dataType) for f in data_type.fields)
    if name == "boolean":
        return value if isinstance(value, bool) else None
    return value if isinstance(value, str) else json.dumps(value)


class TimeSlice(InputPartition):
    def __init__(self, where: str):
        self.where = where


class PagedRequestsReader(DataSourceReader):
    def __init__(self, options: dict, schema):
        self.options = options
        self.schema = schema

    def partitions(self):
        o = self.options
        w0 = dt.datetime.fromisoformat(o["start"])
        w1 = dt.datetime.fromisoformat(o["end"]) if o.get("end") else None
        n = max(1, int(o.get("slices", 4)))
        mode = o.get("mode", "created")
        # A window without an end is cut up to now, and its last slice stays open.
        until = w1 or max(w0, dt.datetime.now())
        step = (until - w0) / n
        bounds = [w0 + step * i for i in range(n)] + [w1]
        return [TimeSlice(slice_filter(mode, bounds[i], bounds[i + 1], w0, w1)) for i in range(n)]

    def fetch(self, where: str, limit: int, offset: int) -> str:
        """The response text of one page."""
        order = f"{KEY}, created_date, last_modified_date"
        query = urllib.parse.urlencode({"$where": where, "$order": order, "$limit": limit, "$offset": offset})
        with urllib.request.urlopen(f"{self.options['url']}?{query}", timeout=float(self.options.get("timeout", 60))) as r:
            return r.read().decode("utf-8")

    def read(self, partition: TimeSlice):
        o = self.options
        fields = self.schema.fields
        for rec in page_through(self.fetch, partition.where, int(o.get("page_size", 5000)), int(o.get("retries", 3))):
            yield tuple(_cell(rec.get(f.name), f.dataType) for f in fields)


class PagedRequestsSource(DataSource):
    """``spark.read.format("paged_requests").option("url", ...).option("start", ...).load()``."""

    @classmethod
    def name(cls):
        return FORMAT

    def schema(self):
        return RAW_SCHEMA

    def reader(self, schema):
        return PagedRequestsReader(self.options, schema)


def register(spark) -> None:
    """Make ``format("paged_requests")`` available in this session."""
    spark.dataSource.register(PagedRequestsSource)
