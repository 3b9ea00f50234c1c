"""Recovered areas on small rows; every request here is made up for the test."""

from __future__ import annotations

import math
import random

from requestflow.operators import areas
from requestflow.operators.areas import EARTH_RADIUS_M, recovered_areas

COLUMNS = "sr_number string, latitude double, longitude double, ward string, zip_code string"


def metres(a, b):
    (p, m), (q, n) = [tuple(map(math.radians, x)) for x in (a, b)]
    h = math.sin((p - q) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin((m - n) / 2) ** 2
    return 2 * EARTH_RADIUS_M * math.asin(math.sqrt(min(h, 1.0)))


def test_nearest_request_whatever_the_distance(spark):
    draw = random.Random(5)
    spots = [(41.8 + draw.gauss(0, 0.001), -87.6 + draw.gauss(0, 0.001)) for _ in range(150)]
    spots += [(draw.uniform(-90, 90), draw.uniform(-180, 180)) for _ in range(60)]
    spots += [(90.0, 0.0), (-90.0, 12.0), (0.0, 180.0), (0.0, -180.0), (0.0, 0.0)] + spots[:20]
    rows = [(f"R{i:03}", *at, draw.choice(["1", "2", "Unknown", ""]), "Unknown" if i % 9 else f"Z{i}") for i, at in enumerate(spots)]
    want = {}
    for column, name in ((3, "ward"), (4, "zip_code")):
        sources = [r for r in rows if r[column] not in ("Unknown", "")]
        for r in rows:
            if r[column] in ("Unknown", ""):
                d, s = min((metres(r[1:3], s[1:3]), s[0]) for s in sources)
                want[r[0], name] = (s, d)
    got = {(r.sr_number, r.area): r for r in recovered_areas(spark.createDataFrame(rows, COLUMNS), ["ward", "zip_code"]).collect()}
    assert set(got) == set(want)
    value = {(r[0], n): r[c] for r in rows for c, n in ((3, "ward"), (4, "zip_code"))}
    for key, (source, distance) in want.items():
        assert abs(got[key].distance_m - distance) < 1e-6
        assert got[key].source_sr_number == source or distance > 1e6
        assert got[key].value == value[got[key].source_sr_number, key[1]]


def test_requests_without_a_position_or_a_source(spark):
    rows = [("A", 41.0, -87.0, "Unknown", "Unknown"), ("B", 91.0, -87.0, "3", "60601"), ("C", None, -87.0, "3", "60601"), ("D", 41.0, None, "Unknown", "60601")]
    clean = spark.createDataFrame(rows, COLUMNS)
    assert recovered_areas(clean, ["ward", "zip_code"]).count() == 0
    far = spark.createDataFrame([("E", -41.0, 93.0, "7", "")], COLUMNS)
    got = recovered_areas(clean.union(far), ["ward", "zip_code"]).collect()
    assert [(r.sr_number, r.area, r.value, r.source_sr_number) for r in got] == [("A", "ward", "7", "E")]
    assert abs(got[0].distance_m - math.pi * EARTH_RADIUS_M) < 1
    assert recovered_areas(clean.limit(0), ["ward", "zip_code"]).count() == 0


def test_close_requests_leave_few_cubes_to_look_into(spark):
    near = lambda n: 41.8 + n * 1e-6  # steps of 11 cm
    sources = [(near(i), -87.6 + j * 1e-6, 1) for i in range(0, 60, 2) for j in range(60)]
    cubes = areas._Cubes(spark.createDataFrame(sources, "latitude double, longitude double, areas int"))
    assert cubes.smallest > areas.SMALL
    level = cubes.smallest - areas.STEP
    wanted = spark.createDataFrame([(1, near(i), -87.59997) for i in range(11, 49, 2)], "area int, latitude double, longitude double")
    around = areas._cubes_around(areas._reached(wanted, cubes, level), level)
    assert 19 <= around.count() < 19 * 14
    assert areas._narrowed(around, cubes, level).count() < 19 * 27
