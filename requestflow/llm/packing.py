"""Packing documents into token sequences of one length by the sum-of-squares rule.

A document goes where the squared counts of open sequences per residual gap
become smallest: that keeps sequences of every gap in stock, so later
documents find one that they fill exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from requestflow.llm.encoding import encoder, model_bytes
from requestflow.llm.staging import stage
from requestflow.llm.words import batches, mix

LENGTH = 1024
END = 2
SHARE = 200_000


def sum_of_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset of each of ``lengths``, none above ``capacity``, placed in the given order."""
    count = np.zeros(capacity + 1, np.int64)  # open sequences by gap; full ones don't count
    opened: list[list[int]] = [[] for _ in range(capacity + 1)]
    sequence, offset, used, never = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), 0, 1 << 60
    for i, size in enumerate(lengths.tolist()):
        # How the sum changes when a sequence moves from gap g to g - size; a full one leaves it.
        change = np.where(count[size:] > 0, 2 * (count[: capacity + 1 - size] - count[size:] + 1), never)
        change[0] -= 1
        left = int(change.argmin())
        if change[left] <= (2 * count[capacity - size] + 1 if size < capacity else 0):
            gap = left + size
            count[gap] -= 1
            sequence[i] = opened[gap].pop()
        else:
            left, gap, used = capacity - size, capacity, used + 1
            sequence[i] = used - 1
        offset[i] = capacity - gap
        if left:
            count[left] += 1
            opened[left].append(int(sequence[i]))
    return sequence, offset


def token_pieces(docs: DataFrame, path: str, id: str, text: str, capacity: int, end: int) -> DataFrame:
    """The tokens of each text and ``end``, cut into pieces of ``capacity``; only the first may be shorter."""
    model = model_bytes(path)

    def cut(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches(rows, "text"):
            ids, at = encoder(model).encode(batch.column("text"))
            row, piece, start, length, check = [], [], [], [], []
            for i, (a, b) in enumerate(zip(at[:-1].tolist(), at[1:].tolist())):
                own = np.append(ids[a:b], end).astype("<u4")
                first = (len(own) - 1) % capacity + 1
                for k, e in enumerate(range(first, len(own) + 1, capacity)):
                    s = e - capacity if k else 0
                    row.append(i)
                    piece.append(k)
                    start.append(s)
                    length.append(e - s)
                    check.append(crc32(own[s:e].tobytes()))
            whole = lambda x, kind=pa.int64(): pa.array(x, kind)
            yield pa.record_batch({"id": batch.column("id").take(whole(row)), "piece": whole(piece, pa.int32()), "start": whole(start), "length": whole(length), "ids_crc32": whole(check)})

    kind = docs.schema[id].dataType.simpleString()
    read = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    return read.mapInArrow(cut, f"id {kind}, piece int, start long, length long, ids_crc32 long")


def pack(docs: DataFrame, path: str, id: str = "doc_id", text: str = "text", capacity: int = LENGTH, end: int = END) -> DataFrame:
    """One row per piece: ``id``, piece, start, length, ids_crc32, sequence_id, offset.

    A null text is empty and gives one piece, the ``end`` token.  Repeated
    rows are packed each on their own.  A full piece is a sequence by itself;
    the others are packed in shares of about ``SHARE``: first those over half
    a sequence, which never share one, then the short ones in mixed order.
    """
    pieces = stage(token_pieces(docs, path, id, text, capacity, end).withColumn("row", F.monotonically_increasing_id()), "pieces")
    part = pieces.where(F.col("length") < capacity)
    shares = -(-part.count() // SHARE) or 1

    def place(share: pa.Table) -> pa.Table:
        length, row = share["length"].to_numpy(), share["row"].to_numpy()
        order = np.lexsort((mix(row.astype(np.uint64)), np.where(2 * length > capacity, -length, 0)))
        sequence, offset = np.zeros(len(row), np.int64), np.zeros(len(row), np.int64)
        sequence[order], offset[order] = sum_of_squares(length[order], capacity)
        sequence += share["share"].to_numpy().astype(np.int64) << 40
        return share.drop_columns(["share", "row"]).append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))

    names = ["id", "piece", "start", "length", "ids_crc32"]
    schema = pieces.select(names).schema.add("sequence_id", "long").add("offset", "long")
    shared = part.withColumn("share", F.pmod(F.xxhash64("row"), F.lit(shares))).groupBy("share").applyInArrow(place, schema)
    full = pieces.where(F.col("length") == capacity).select(*names, (-1 - F.col("row")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return shared.union(full).withColumnRenamed("id", id)
