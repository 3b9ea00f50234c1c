"""The parallel paged-API source, read from recorded responses.

The recorded response bodies are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import http.client
import json
import os
import re
import tempfile

import pytest

from requestflow.sources.paged_source import (
    PageError,
    PagedRequestsReader,
    PagedRequestsSource,
    page_through,
    slice_filter,
)
from requestflow.plans import pipeline, runs
from requestflow.schema import RAW_SCHEMA


def recs(start, n):
    return [{"sr_number": f"SR{start + i:04d}", "ward": 7, "duplicate": True,
             "location": {"latitude": "41.9", "longitude": "-87.6"}} for i in range(n)]


def answer(records, where, limit, offset) -> str:
    """What the API answers: the records that the key condition at the end of ``where`` lets through, in key order."""
    condition = re.search(r"AND sr_number (IS NULL|IS NOT NULL|>= '(.*)')$", where)
    if condition[1] == "IS NULL":
        found = [r for r in records if r.get("sr_number") is None]
    else:
        least = (condition[2] or "").replace("''", "'")
        found = sorted((r for r in records if r.get("sr_number") is not None and r["sr_number"] >= least), key=lambda r: r["sr_number"])
    return json.dumps(found[offset : offset + limit])


@pytest.mark.parametrize("n", [0, 1, 3, 4])
def test_page_through_reads_every_record_once(n):
    data = recs(0, n) + [{"ward": "1"}] * n
    got = list(page_through(lambda *page: answer(data, *page), "w", 3, retries=0))
    assert [r.get("sr_number") for r in got] == [f"SR{i:04d}" for i in range(n)] + [None] * n


def test_records_that_share_a_key_are_read_once_each():
    data = [{"sr_number": k, "status": str(i)} for i, k in enumerate("abbbbbbbcc'd'")]
    got = list(page_through(lambda *page: answer(data, *page), "w", 3, retries=0))
    assert sorted(r["status"] for r in got) == sorted(r["status"] for r in data)


def test_requests_that_come_and_go_between_pages_hide_no_others():
    data = recs(0, 30)
    asked = {r["sr_number"] for r in data}

    def fetch(*page):
        text = answer(data, *page)
        # What was read last vanishes after each answer, and two new requests arrive before and after it.
        if last := json.loads(text)[-1:]:
            data.remove(last[0])
            data.extend([{"sr_number": f"SA{len(data)}"}, {"sr_number": f"{last[0]['sr_number']}+"}])
        return text

    got = [r["sr_number"] for r in page_through(fetch, "w", 4, retries=0)]
    assert asked <= set(got) and len(got) == len(set(got))


def test_error_object_raises_after_retries():
    calls = []

    def fetch(where, limit, offset):
        calls.append(offset)
        return '{"error": true}'

    with pytest.raises(PageError):
        list(page_through(fetch, "w", 3, retries=1))
    assert len(calls) == 2


def test_changed_slices_are_disjoint():
    w0, w1 = dt.datetime(2024, 4, 15), dt.datetime(2024, 4, 16)
    mid = dt.datetime(2024, 4, 15, 12)
    first = slice_filter("changed", w0, mid, w0, w1)
    assert "created_date >= '2024-04-15T00:00:00.000' AND created_date < '2024-04-15T12:00:00.000'" in first
    assert "created_date IS NULL OR created_date < '2024-04-15T00:00:00.000'" in first


def record_responses(spark, name: str, records_of) -> None:
    """Register source ``name``, which answers from ``records_of(where)`` instead of a server."""

    class Reader(PagedRequestsReader):
        def fetch(self, where, limit, offset):
            return answer(records_of(re.match(r"\((.*)\) AND sr_number ", where)[1]), where, limit, offset)

    class Source(PagedRequestsSource):
        @classmethod
        def name(cls):
            return name

        def reader(self, schema):
            return Reader(self.options, schema)

    spark.dataSource.register(Source)


def test_source_reads_slices_in_parallel(spark):
    options = {"start": "2024-04-15T00:00:00", "end": "2024-04-16T00:00:00",
               "mode": "changed", "slices": "2", "page_size": "2", "retries": "0"}
    parts = PagedRequestsReader(options, RAW_SCHEMA).partitions()
    bodies = {parts[0].where: recs(0, 3), parts[1].where: recs(10, 2)}
    record_responses(spark, "recorded_slices", bodies.get)
    df = spark.read.format("recorded_slices").options(**options).load()
    assert df.rdd.getNumPartitions() == 2
    rows = df.collect()
    assert sorted(r.sr_number for r in rows) == ["SR0000", "SR0001", "SR0002", "SR0010", "SR0011"]
    assert {(r.ward, r.duplicate, r.location.latitude) for r in rows} == {("7", True, "41.9")}


def test_failed_requests_are_tried_again():
    answers = [OSError("429"), TimeoutError("slow"), http.client.IncompleteRead(b"[{"), '[{"sr_number": "a"}]', "[]"]

    def fetch(where, limit, offset):
        answer = answers.pop(0)
        if isinstance(answer, Exception):
            raise answer
        return answer

    assert list(page_through(fetch, "w", 3, retries=3)) == [{"sr_number": "a"}]
    with pytest.raises(PageError):
        list(page_through(lambda *a: '[{"sr_number": "a"}, 5]', "w", 3, retries=0))


def test_open_window_is_sliced():
    slices = PagedRequestsReader({"url": "u", "start": "2024-01-01", "slices": "200"}, RAW_SCHEMA).partitions()
    assert len(slices) == 200
    assert [" < " in s.where for s in slices] == [True] * 199 + [False]


def test_values_keep_the_text_that_was_sent(spark):
    body = '[{"sr_number": "a", "latitude": 41.10, "ward": 7, "location": {"latitude": 41.123456789012345678, "longitude": -87.60}}]'

    class Reader(PagedRequestsReader):
        def fetch(self, where, limit, offset):
            return "[]" if where.endswith("IS NULL") else body

    options = {"start": "2024-04-15", "end": "2024-04-16", "slices": "1"}
    reader = Reader(options, RAW_SCHEMA)
    (row,) = reader.read(reader.partitions()[0])
    got = dict(zip(RAW_SCHEMA.names, row))
    assert (got["latitude"], got["ward"], got["location"]) == ("41.10", "7", ("41.123456789012345678", "-87.60"))
