"""Token ids of whole text columns, each distinct piece of text encoded once.

A byte-level tokenizer first splits a text into words with the space before
them.  Cutting a text in front of white space, or between a letter and a
full stop or comma, never changes its tokens, so such pieces are encoded on
their own and remembered: words repeat, and a lookup costs far less than
merging their bytes again.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa

from requestflow.llm.words import hashed, raw

REMEMBERED = 1_500_000
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_STOP = np.zeros(256, bool)
_STOP[list(b",.!?;:")] = True
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True


def pieces(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Where texts that begin at ``at`` can be cut without changing their tokens, both ends included.

    White space is cut off only after a character that is surely none: the
    Unicode spaces have 2 bytes from C2 or 3 bytes from E1 to E3.
    """
    before = np.zeros((3, len(data)), np.uint8)
    for back in (1, 2, 3):
        before[back - 1, back:] = data[:-back] if len(data) > back else data[:0]
    one, two, three = before
    solid = (one > 0x20) & ~((one >= 0x80) & ((two == 0xC2) | ((three >= 0xE1) & (three <= 0xE3))))
    cut = (_SPACE[data] & solid) | (_STOP[data] & _LETTER[one])
    cut[at[at < len(data)]] = True
    return np.append(np.flatnonzero(cut), len(data))


class Encoder:
    """Token ids of many texts by a ``tokenizers`` file, with its defaults and without added special tokens."""

    def __init__(self, model: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_buffer(model)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.forget()

    def forget(self) -> None:
        self.known, self.first, self.size, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros(0, np.uint32)

    def learn(self, names: np.ndarray, texts: list[bytes]) -> None:
        found = []
        for i in range(0, len(texts), 10_000):
            found += [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast([t.decode() for t in texts[i : i + 10_000]], add_special_tokens=False)]
        size = np.array([len(x) for x in found], np.int32)
        where = np.searchsorted(self.known, names)
        self.known = np.insert(self.known, where, names)
        self.first = np.insert(self.first, where, len(self.ids) + np.cumsum(size) - size)
        self.size = np.insert(self.size, where, size)
        self.ids = np.concatenate([self.ids, *found])

    def lookup(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The remembered place of every piece of the texts, in order, and where each text's pieces begin."""
        data, at = raw(texts)
        if not len(data):
            return np.zeros(0, np.int64), np.zeros(len(at), np.int64)
        cuts = pieces(data, at)
        names, where, which = np.unique(hashed(data, cuts[:-1], cuts[1:]), return_index=True, return_inverse=True)
        if len(self.known) > REMEMBERED:
            self.forget()
        place = np.minimum(np.searchsorted(self.known, names), max(len(self.known) - 1, 0))
        new = self.known[place] != names if len(self.known) else np.ones(len(names), bool)
        if new.any():
            buffer = data.tobytes()
            self.learn(names[new], [buffer[cuts[i] : cuts[i + 1]] for i in where[new].tolist()])
        return np.searchsorted(self.known, names)[which], np.searchsorted(cuts, at)

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """The number of tokens of each text."""
        places, begins = self.lookup(texts)
        return np.diff(np.concatenate([[0], np.cumsum(self.size[places], dtype=np.int64)])[begins])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All token ids in a row, and where each text's ids begin."""
        places, begins = self.lookup(texts)
        size = self.size[places].astype(np.int64)
        ends = np.concatenate([[0], np.cumsum(size)])
        return self.ids[np.repeat(self.first[places] - ends[:-1], size) + np.arange(ends[-1])], ends[begins]


@lru_cache(maxsize=2)
def encoder(model: bytes) -> Encoder:
    """The encoder of this worker process for a tokenizer file's content."""
    return Encoder(model)


def model_bytes(path: str) -> bytes:
    """A tokenizer file's content, read once where the job starts and sent along with the functions that use it."""
    with open(path, "rb") as f:
        return f.read()
