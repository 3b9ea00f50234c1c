"""A set of texts to look for in a corpus, such as the items of a benchmark."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PART = 1 << 25


def parts(items: DataFrame, id: str, text: str, most: int = PART) -> Iterator[pa.Table]:
    """The rows of ``items`` as tables of ``id`` and ``text``, each of about ``most`` bytes of text, one after another.

    However large the set, only one part at a time is on the driver and sent
    to the tasks.  Rows that share an id come in one part.
    """
    size = items.agg(F.sum(F.octet_length(text))).first()[0] or 0
    n = -(-size // most) or 1
    for i in range(n):
        yield items.where(F.pmod(F.xxhash64(id), F.lit(n)) == i).select(F.col(id).alias("id"), F.col(text).alias("text")).toArrow()
