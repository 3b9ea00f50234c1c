"""Marked places in texts: (kind, start, end) in code points, the end exclusive."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StringType, StructField, StructType

Span = tuple[int, int, str]
SPAN = StructType([StructField("kind", StringType()), StructField("start", IntegerType()), StructField("end", IntegerType()), StructField("base", BooleanType())])
_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("base", pa.bool_())]))


def span_column(base: Callable[[str], list[Span]], more: Callable[[str, list[Span]], list[Span]], kinds: tuple[str, ...]) -> Callable[[Column], Column]:
    """A column function giving the spans of whole texts, by start and then kind in the order of ``kinds``.

    ``base`` finds spans by fixed patterns; ``more`` gets these too and adds
    its own.  A null text has no spans.
    """
    rank = {k: i for i, k in enumerate(kinds)}

    @F.arrow_udf(ArrayType(SPAN))
    def find(texts: pa.Array) -> pa.Array:
        out = []
        for value in texts:
            text = value.as_py() or ""
            known = base(text)
            found = [(s, rank[k], e, k, True) for s, e, k in known] + [(s, rank[k], e, k, False) for s, e, k in more(text, known)]
            out.append([{"kind": k, "start": s, "end": e, "base": b} for s, _, e, k, b in sorted(found)])
        return pa.array(out, _ARROW)

    return find


def gaps(length: int, taken: list[Span]) -> list[tuple[int, int]]:
    """The ranges of a text of ``length`` that no span of ``taken`` covers."""
    out, at = [], 0
    for start, end, _ in sorted(taken):
        if start > at:
            out.append((at, start))
        at = max(at, end)
    return [*out, (at, length)] if at < length else out


def listed(spans: Column) -> Column:
    """Spans as kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def base_only(spans: Column) -> Column:
    return F.filter(spans, lambda s: s["base"])


def count_of(spans: Column, kind: str) -> Column:
    """How many spans the fixed pattern of ``kind`` found."""
    return F.size(F.filter(spans, lambda s: s["base"] & (s["kind"] == kind))).cast("long")
