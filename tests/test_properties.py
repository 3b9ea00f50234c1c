"""Properties that hold on any data, checked on the sf0.01 tables."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from requestflow import queries as q
from requestflow.operators.dedup import latest_per_key

from .conftest import spark_rows

DAY = "2024-04-15"


@pytest.fixture(scope="module")
def feed(spark, sf001):
    return q.feed(spark, sf001)


@pytest.fixture(scope="module")
def clean(spark, sf001):
    return q.clean_table(spark, sf001).cache()


def test_latest_per_key_is_idempotent_and_ignores_partitioning(feed):
    once = latest_per_key(feed)
    assert spark_rows(latest_per_key(once)) == spark_rows(once)
    shuffled = feed.repartition(13, F.rand(7)).sortWithinPartitions(F.rand(3))
    assert spark_rows(latest_per_key(shuffled)) == spark_rows(once)
