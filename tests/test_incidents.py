"""Chains and loops of duplicate requests, and what loads change."""

from __future__ import annotations

from requestflow.operators.changes import clean_changes
from requestflow.operators.incidents import chain_ends
from requestflow.schema import FEED_SCHEMA


def test_chains_of_any_length_and_loops(spark):
    links = [(f"n{i:03}", f"n{i + 1:03}") for i in range(100)]  # ends at n100, which has no link
    links += [("own", "own"), ("x", "y"), ("y", "x"), ("a", "b"), ("b", "z"), ("z", "m"), ("m", "q"), ("q", "z")]
    ends = {r.node: r.end for r in chain_ends(spark.createDataFrame(links, "node string, parent string")).collect()}
    assert len(ends) == len(links)
    assert {ends.pop(f"n{i:03}") for i in range(100)} == {"n100"}
    # a and b lead into the loop of z, m and q but aren't part of it.
    assert ends == {"own": "own", "x": "x", "y": "x", "a": "m", "b": "m", "z": "m", "m": "m", "q": "m"}


def test_changes_of_a_request_over_several_loads(spark):
    import datetime as dt

    def row(file, hour, created, status):
        found = dict.fromkeys(FEED_SCHEMA.fieldNames())
        found |= {"sr_number": "A", "created_date": created, "status": status, "landed_file": file, "landed_at": dt.datetime(2024, 4, 1, hour)}
        return tuple(found.values())

    valid, day = "2024-03-30T10:00:00.000", "requests_daily_2024-04-0{}.json".format
    feed = [
        row("requests_backfill_2024-03-31.json", 9, valid, "Open"),  # landed late, yet it comes first
        row(day(1), 1, valid, "Open"),
        row(day(2), 2, valid, "Completed"),
        row(day(3), 3, "N/A", "Completed"),
        row(day(4), 4, None, "Completed"),
        row(day(5), 5, valid, "Open"),
    ]
    found = clean_changes(spark.createDataFrame(feed, FEED_SCHEMA)).orderBy("landed_file").collect()
    assert [(r.landed_file, r.change, r.before_status, r.after_status) for r in found] == [
        (day(2), "changed", "Open", "Completed"),
        (day(3), "removed", "Completed", None),
        (day(5), "added", None, "Open"),
    ]


def test_links_are_not_broadcast(spark):
    ends = chain_ends(spark.createDataFrame([("a", "b"), ("b", "c"), ("x", "x")], "node string, parent string"))
    assert "Broadcast" not in ends._jdf.queryExecution().executedPlan().toString()
