"""The hand-written edge fixture: upsert, clean, metrics and report on day 2024-01-15."""

from __future__ import annotations

import pytest
from requestflow.operators.dedup import latest_per_key
from requestflow.operators.filters import geo_points

from .fixtures import edge_frames, ids

DAY = "2024-01-15"


@pytest.fixture(scope="module")
def frames(spark):
    return edge_frames(spark)


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_latest_per_key_on_batch(frames):
    _, batch = frames
    assert ids(latest_per_key(batch)) == ["b2", "b3", "b4", "b5", "b6", "b7", "b9"]
