"""Keep one version of every key.

Both operators here are a top-1-per-key window (``row_number() == 1``), which
Catalyst plans as a ``WindowGroupLimit`` on each side of the shuffle: every
map task first reduces its rows to one per key, so a hot key -- the group of
all null keys, say -- reaches the reducer as one row per map task instead of
as a third of the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from requestflow.schema import KEY, LANDED_AT, LANDED_FILE, VERSION

_RANK = "__rank"


def row_fingerprint(df: DataFrame, exclude: Sequence[str] = ()) -> Column:
    """A hash of the whole row, used as the last tie-breaker.

    Two differing rows that share the greatest version are then decided the
    same way whatever the partitioning or input order.
    """
    cols = [F.col(c) for c in df.columns if c not in exclude]
    return F.xxhash64(*cols)


def row_position(df: DataFrame) -> list[Column] | None:
    """Where each row sits in its Parquet files, or None for other inputs.

    As a tie-breaker this is as deterministic as a fingerprint of the row
    but reads no data column, so column pruning still reaches the scan.
    """
    # The file is named by a hash of its path: 8 bytes in every sort key
    # instead of the whole path.
    cols = [F.xxhash64(F.col("_metadata.file_path")), F.col("_metadata.row_index")]
    try:
        df.select(*cols).schema
    except AnalysisException:
        return None
    return [c.asc() for c in cols]


def last_tie_breakers(df: DataFrame) -> list[Column]:
    """The final tie-breaker: row position when known, else a row fingerprint."""
    return row_position(df) or [row_fingerprint(df).desc()]


def top_per_key(df: DataFrame, key: str | Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of every key under ``order``; null keys form one group."""
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RANK, F.row_number().over(w)).where(F.col(_RANK) == 1).drop(_RANK)


def latest_per_key(
    df: DataFrame,
    key: str = KEY,
    version: str = VERSION,
    tie_breakers: Sequence[Column] | None = None,
) -> DataFrame:
    """Each key's most recently modified row.

    Versions compare as stored (ISO text sorts in time order) and a null
    version ranks lowest.  Ties on the greatest version go to the given
    tie-breakers; by default the most recently landed copy wins (when the
    rows carry their landing file), then the row's position in its files
    (or, for other inputs, a fingerprint of the row) decides.
    """
    if tie_breakers is None:
        ties = [F.col(c).desc_nulls_last() for c in (LANDED_AT, LANDED_FILE) if c in df.columns]
        ties += last_tie_breakers(df)
    else:
        ties = list(tie_breakers)
    return top_per_key(df, key, [F.col(version).desc_nulls_last(), *ties])


def current_rows(
    feed: DataFrame,
    key: str = KEY,
    version: str = VERSION,
    landed_at: str = LANDED_AT,
    landed_file: str = LANDED_FILE,
) -> DataFrame:
    """Each key's row as it stands after every landed file was applied in landing order.

    Loading files one by one -- each reduced to its latest row per key and
    upserted, so the later file always wins -- leaves every key with the
    newest row of the last file that holds it.  That is one top-1 window
    ordered by landing time first and version second, computed in a single
    shuffle instead of one rewrite of the table per file.
    """
    order = [
        F.col(landed_at).desc_nulls_last(),
        F.col(landed_file).desc_nulls_last(),
        F.col(version).desc_nulls_last(),
        *last_tie_breakers(feed),
    ]
    return top_per_key(feed, key, order)


def latest_in_file_order(
    rows: DataFrame,
    position: Sequence[str],
    file_col: str = LANDED_FILE,
    key: str = KEY,
    version: str = VERSION,
) -> DataFrame:
    """The batch that applying several files one by one amounts to.

    Applying files in order -- each reduced to its latest row per key and
    upserted, the later file winning -- is the same as one upsert of: for
    every key, the newest row of the last file holding it; and for null
    keys, which never match, one row per file.  ``position`` orders the
    files (e.g. landing time, then name).
    """
    by_position = [F.col(c).desc_nulls_last() for c in position]
    newest = [F.col(version).desc_nulls_last(), *last_tie_breakers(rows)]
    keyed = top_per_key(rows.where(F.col(key).isNotNull()), key, [*by_position, *newest])
    nullkey = top_per_key(rows.where(F.col(key).isNull()), file_col, newest)
    return keyed.unionByName(nullkey)
