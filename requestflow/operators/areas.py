"""Missing areas, recovered from the nearest located request that has them.

The nearest request is exact, however far it is.  Positions are points on
the unit sphere, which space is cut into cubes for, level by level, each
side half of the one before.  A position first looks into its own cube,
from small ones to larger ones, until one holds a request with the area.
That is a bound for the distance: of the cubes around, only those within it
can hold the nearest request, and they are cut into smaller cubes again
under a bound that gets tighter.

Requests at one position are searched for once, and a cube is joined as one
row that says which areas it has, so neither a busy address nor a dense
district makes a large group.  Only the smallest cubes are opened.  They are
12 m wide, or smaller where requests stand closer than that, so that what a
position looks at doesn't grow with the number of requests.
"""

from __future__ import annotations

from itertools import count, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from requestflow.schema import AREA_COLUMNS, UNKNOWN
from requestflow.session import stored

EARTH_RADIUS_M = 6_371_008.8
#: Levels of the largest cubes, of the smallest ones at first and at most, and how many levels a cube is cut down at once.
LARGEST, SMALL, SMALLEST, STEP = -2, 19, 28, 3
#: Smaller cubes are taken while a source shares its own with more sources than this, on average.
CROWDED = 8
#: What is looked for: an area, as a bit, at a position.
POSITION = ["area", "latitude", "longitude"]
CUBE = ["i", "j", "k"]


def _with_point(positions: DataFrame) -> DataFrame:
    """x, y and z from 0 to 2, so that one cube of the largest holds them all."""
    up, east = F.radians("latitude"), F.radians("longitude")
    return positions.select("*", (F.cos(up) * F.cos(east) + 1).alias("x"), (F.cos(up) * F.sin(east) + 1).alias("y"), (F.sin(up) + 1).alias("z"))


def _cube_of(level: int, prefix: str = "") -> list[Column]:
    """The cube that holds the point x, y, z; sides are 2 ** -level."""
    return [F.floor(F.col(axis) * 2.0**level).alias(prefix + name) for axis, name in zip("xyz", CUBE)]


def _square(parts) -> Column:
    return sum((p * p for p in parts), F.lit(0.0))


def _to_cube(level: int, prefix: str = "") -> Column:
    """Squared distance from x, y, z to the nearest point of a cube."""
    side = 2.0**-level
    lows = [F.col(prefix + c) * side for c in CUBE]
    return _square(F.greatest(low - F.col(a), F.col(a) - (low + side), F.lit(0.0)) for a, low in zip("xyz", lows))


def _across_cube(level: int, prefix: str = "") -> Column:
    """Squared distance from x, y, z to the farthest point of a cube: whatever is in it is no farther."""
    side = 2.0**-level
    lows = [F.col(prefix + c) * side for c in CUBE]
    return _square(F.greatest(F.col(a) - low, low + side - F.col(a)) for a, low in zip("xyz", lows))


def _within_reach(distance: Column) -> Column:
    # The margin is under a millimetre; it keeps rounding from ruling out the nearest.
    return distance <= F.col("reach") * (1 + 1e-9) + 1e-20


def _metres(latitude: Column, longitude: Column) -> Column:
    """Great-circle distance from the row's own position."""
    half = lambda a, b: F.pow(F.sin((F.radians(a) - F.radians(b)) / 2), 2)
    own = F.col("latitude")
    h = half(own, latitude) + F.cos(F.radians(own)) * F.cos(F.radians(latitude)) * half(F.col("longitude"), longitude)
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


class _Cubes:
    """The cubes of each level that aren't empty, with the areas that their sources have."""

    def __init__(self, sources: DataFrame):
        self._levels, points = {}, _with_point(sources)
        for self.smallest in count(SMALL, STEP):
            cubes = points.groupBy(*_cube_of(self.smallest)).agg(F.bit_or("areas").alias("areas"), F.count(F.lit(1)).alias("n"))
            self._levels[self.smallest] = stored(cubes, "area-cubes")
            company = self._levels[self.smallest].agg(F.sum(F.col("n") * F.col("n")) / F.sum("n")).first()[0]
            if self.smallest >= SMALLEST or (company or 0) <= CROWDED:
                break

    def inside(self, level: int) -> DataFrame:
        """The smaller cubes (inner_i, inner_j, inner_k) in each cube of ``level``."""
        if level + STEP not in self._levels:
            larger = self.inside(level + STEP).groupBy(*CUBE).agg(F.bit_or("areas").alias("areas"))
            self._levels[level + STEP] = stored(larger, "area-cubes")
        cubes = self._levels[level + STEP]
        return cubes.select("areas", *[F.shiftright(c, STEP).alias(c) for c in CUBE], *[F.col(c).alias(f"inner_{c}") for c in CUBE])


def _has_area() -> Column:
    return F.col("areas").bitwiseAND(F.col("area")) != 0


def _reached(wanted: DataFrame, cubes: _Cubes, level: int) -> DataFrame:
    """``wanted`` with ``reach``, a bound for the squared distance to a source in the own cube of ``level``; null if that has none."""
    own = _with_point(wanted).select("*", *_cube_of(level, "own_"))
    same = [F.col(f"own_{c}") == F.col(c) for c in CUBE]
    found = own.join(cubes.inside(level), [*same, _has_area()], "left")
    return found.groupBy(*POSITION).agg(F.min(_across_cube(level + STEP, "inner_")).alias("reach"))


def _cubes_around(reached: DataFrame, level: int) -> DataFrame:
    """The cubes of ``level`` within reach, which is their side at most."""
    steps = F.array(*[F.struct(*[F.lit(d).alias(f"d{c}") for d, c in zip(step, CUBE)]) for step in product((-1, 0, 1), repeat=3)])
    around = _with_point(reached).select("*", *_cube_of(level, "own_"), F.inline(steps))
    placed = around.select(*POSITION, "reach", *"xyz", *[(F.col(f"own_{c}") + F.col(f"d{c}")).alias(c) for c in CUBE])
    return placed.where(_within_reach(_to_cube(level))).select(*POSITION, "reach", *CUBE)


def _narrowed(pairs: DataFrame, cubes: _Cubes, level: int) -> DataFrame:
    """``pairs`` of a position and a cube of ``level``, the cube replaced by the smaller ones in it that can hold the nearest source."""
    joined = _with_point(pairs).join(cubes.inside(level), CUBE).where(_has_area())
    near = joined.select(*POSITION, "reach", *[f"inner_{c}" for c in CUBE], _to_cube(level + STEP, "inner_").alias("least"), _across_cube(level + STEP, "inner_").alias("most"))
    bound = F.least("reach", F.min("most").over(Window.partitionBy(*POSITION)))
    tighter = near.where(_within_reach(F.col("least"))).withColumn("reach", bound).where(_within_reach(F.col("least")))
    return tighter.select(*POSITION, "reach", *[F.col(f"inner_{c}").alias(c) for c in CUBE])


def nearest_sources(wanted: DataFrame, sources: DataFrame, columns) -> DataFrame:
    """For each row of ``wanted`` (area, latitude, longitude), the nearest of ``sources`` that has the area.

    An area is the bit of its place in ``columns``.  ``sources`` have one row
    per position: ``areas``, the bits of those it has, and for each of the
    columns sr_number and value.  Returns the position and ``nearest``:
    distance_m, source_sr_number and value; of equally near ones, the
    smallest sr_number.
    """
    cubes, left, found = _Cubes(sources), wanted, []
    for level in range(cubes.smallest - STEP, LARGEST - 1, -STEP):
        reached = stored(_reached(left, cubes, level), "area-reach")
        near = F.coalesce(F.col("reach") <= 4.0**-level, F.lit(False))
        found.append((level, reached.where(near)))
        left = reached.where(~near).drop("reach")
        if left.isEmpty():
            break
    pairs = None
    for level, reached in reversed(found):
        around = _cubes_around(reached, level)
        pairs = stored(_narrowed(pairs.unionByName(around) if pairs else around, cubes, level), "area-pairs")
    opened = _with_point(sources).select("areas", *columns, *[F.col(c).alias(f"at_{c}") for c in POSITION[1:]], *_cube_of(cubes.smallest))
    source = F.coalesce(*[F.when(F.col("area") == 1 << n, F.col(c)) for n, c in enumerate(columns)])
    choice = F.struct(_metres(F.col("at_latitude"), F.col("at_longitude")).alias("distance_m"), source["sr_number"].alias("source_sr_number"), source["value"].alias("value"))
    return pairs.join(opened, CUBE).where(_has_area()).groupBy(*POSITION).agg(F.min(choice).alias("nearest"))


def recovered_areas(clean: DataFrame, columns=AREA_COLUMNS) -> DataFrame:
    """Per request and missing area: sr_number, area (the column), value, source_sr_number, distance_m.

    An area is missing if it is unknown or empty.  Requests without a valid
    position neither get nor give one, and recovered values are not passed
    on.  A column that no located request has a value for gives no rows.
    """
    valid = F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
    located = stored(clean.where(valid).select("sr_number", "latitude", "longitude", *columns), "located-areas")
    missing = lambda c: F.col(c).isin(UNKNOWN, "")
    known = located.groupBy("latitude", "longitude").agg(*[F.min(F.when(~missing(c), F.struct("sr_number", F.col(c).alias("value")))).alias(c) for c in columns])
    areas = sum((F.when(F.col(c).isNotNull(), 1 << n).otherwise(0) for n, c in enumerate(columns)), F.lit(0))
    sources = stored(known.withColumn("areas", areas).where("areas != 0"), "area-sources")
    lacks = F.array_compact(F.array(*[F.when(missing(c), F.lit(1 << n)) for n, c in enumerate(columns)]))
    lacking = located.select("sr_number", "latitude", "longitude", F.explode(lacks).alias("area"))
    nearest = nearest_sources(lacking.select(*POSITION).distinct(), sources, columns)
    name = F.coalesce(*[F.when(F.col("area") == 1 << n, F.lit(c)) for n, c in enumerate(columns)])
    return lacking.join(nearest, POSITION).select("sr_number", name.alias("area"), "nearest.value", "nearest.source_sr_number", "nearest.distance_m")
