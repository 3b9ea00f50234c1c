"""From raw records to clean rows.

``clean_rows`` is the whole clean step: latest row per key first, then typing
and filling, then dropping rows without a key or a valid creation time.  The
order matters: a key whose newest row lacks a valid creation time disappears,
and an older valid row does not stand in for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from requestflow.functions.parsing import (
    fill_unknown,
    missing_location,
    parse_double,
    parse_timestamp,
)
from requestflow.operators.dedup import latest_per_key
from requestflow.schema import AREA_COLUMNS, CLEAN_COLUMNS, CREATED, KEY


def clean_projection(raw: DataFrame, keep=()) -> DataFrame:
    """Type and fill raw records into the 21 clean columns, row for row.

    Times and coordinates are parsed (bad text becomes null), the four area
    codes are rendered as text with null becoming ``Unknown``, the location
    flag is derived from the parsed coordinates, and everything else passes
    unchanged.  Other fields are dropped, except the ``keep`` columns, which
    follow the clean ones.
    """
    lat = parse_double("latitude")
    lon = parse_double("longitude")
    typed = {
        "created_date": parse_timestamp("created_date"),
        "last_modified_date": parse_timestamp("last_modified_date"),
        "closed_date": parse_timestamp("closed_date"),
        "latitude": lat,
        "longitude": lon,
        "is_missing_location": missing_location(lat, lon),
    }
    for c in AREA_COLUMNS:
        typed[c] = fill_unknown(c)
    return raw.select(*[typed.get(c, F.col(c)).alias(c) for c in CLEAN_COLUMNS], *keep)


def require_fields(rows: DataFrame, columns=(KEY, CREATED)) -> DataFrame:
    """Drop rows in which any of ``columns`` is null (after typing)."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return rows.where(cond)


def clean_rows(raw: DataFrame) -> DataFrame:
    """The clean table of a raw table: one typed row per valid key."""
    return require_fields(clean_projection(latest_per_key(raw)))


def clean_from_current(current: DataFrame) -> DataFrame:
    """Clean rows from rows that already hold one row per key."""
    return require_fields(clean_projection(current))
