"""How many tokens each text has."""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from requestflow.llm.encoding import encoder, model_bytes
from requestflow.llm.words import BLOCK, slices


@lru_cache(maxsize=2)
def sentence_pieces(model: bytes):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_proto=model)


def token_count(path: str) -> Callable[[Column], Column]:
    """A column function that counts tokens by the file at ``path``: ``tokenizers`` for .json, ``sentencepiece`` for .model.

    Only lengths leave the workers.  Each batch is encoded in parts of like
    size in bytes, whatever the number of texts in them.
    """
    model, whole = model_bytes(path), path.endswith(".model")

    def lengths(texts: pa.Array) -> np.ndarray:
        if whole:
            return np.array([len(x) for x in sentence_pieces(model).encode(texts.to_pylist(), num_threads=1)], np.int64)
        return encoder(model).lengths(texts)

    @F.arrow_udf(LongType())
    def count(texts: pa.Array) -> pa.Array:
        texts = pc.fill_null(texts, "")
        parts = [lengths(texts[part]) for part in slices(pc.binary_length(texts).to_numpy(zero_copy_only=False), 2 * BLOCK)]
        return pa.array(np.concatenate([np.zeros(0, np.int64), *parts]))

    return count


def count_tokens(docs: DataFrame, path: str, text: str = "text", limit: int = 512) -> DataFrame:
    """``docs`` with n_bytes (UTF-8), n_tokens and over_limit (more than ``limit`` tokens); a null text is empty.

    No begin, end or other special token is added, and nothing is cut or
    padded.  Columns of these names are replaced.
    """
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long")
    return docs.withColumn("n_bytes", size).withColumn("n_tokens", token_count(path)(F.col(text))).withColumn("over_limit", F.col("n_tokens") > limit)
