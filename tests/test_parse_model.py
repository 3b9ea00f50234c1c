"""The time parser against a plain-Python model, on generated text."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from requestflow.functions.parsing import parse_timestamp

SHAPE = re.compile(r"\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?")


def model(text: str):
    if not SHAPE.fullmatch(text):
        return None
    try:
        return dt.datetime.fromisoformat(text.replace("T", " ") if len(text) > 10 else text)
    except ValueError:
        return None


def variants(t: dt.datetime):
    base = t.strftime("%Y-%m-%d")
    clock = t.strftime("%H:%M:%S")
    ms = f"{t.microsecond // 1000:03d}"
    return st.sampled_from([
        f"{base}T{clock}.{ms}", f"{base} {clock}", f"{base}T{clock}", base,
        f"{base}T{clock}.{ms}Z?", "N/A", "", f" {base}", "0000-00-00T00:00:00.000",
        f"{base[:8]}31T{clock}.{ms}", f"{base}T24:00:00.000", f"{base}T{clock}.{ms}000",
    ])


TEXT = st.datetimes(min_value=dt.datetime(1990, 1, 1), max_value=dt.datetime(2030, 12, 31)).flatmap(variants)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=st.lists(TEXT, min_size=1, max_size=30))
def test_parse_timestamp_matches_the_model(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(parse_timestamp("t", dates=True).alias("any"), parse_timestamp("t").alias("timed")).collect()
    assert [r["any"] for r in rows] == [model(t) for t in texts]
    assert [r.timed for r in rows] == [None if len(t) == 10 else model(t) for t in texts]
