"""Secrets in texts: known formats, and strings that look random.

A long string without spaces is random if the Shannon entropy of its
characters, over a sliding window, passes what its character class reaches
by chance but names, words and numbers don't.  A string shorter than the window
is one window, and needs less in the ratio of what its length can reach.
Harmless random strings are on an allow list.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from math import log2

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from requestflow.llm.spans import Span, gaps, span_column

KINDS = ("assign", "access", "hex", "random")
WINDOW = 20
SHORTEST = 16
#: Bits for each character that a window must hold, by character class.
HEX_BITS, LOWER_BITS, MIXED_BITS, LETTER_BITS = 2.9, 3.6, 3.7, 3.9
#: A number, a short run of letters in any case, or a word in one; matched in one way only, so long lists of parts take linear time.
_PART = r"(?>[0-9]++|[A-Za-z]{1,15}+(?![A-Za-z])|[A-Z]?[a-z]++|[A-Z]++)"
#: UUIDs, dates and times, dotted or dashed words and numbers, file paths, words and numbers run together.
ALLOWED = (r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}", r"[0-9]{4}-[0-9]{2}-[0-9]{2}([T_-][0-9]{2}([-_]?[0-9]{2}){0,2}([-_][0-9]{1,9})?(Z|[+-][0-9]{2}-?[0-9]{2})?)?", rf"{_PART}([-_/=+]++{_PART})*+[-_/=+]*", r"([A-Z]?[a-z]{3,}+|[A-Z]{4,}+|[0-9]++|[-_/=+])+")

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")
_DIGIT = re.compile(r"[0-9]")
_TERM = [0.0] + [c * log2(c) for c in range(1, WINDOW + 1)]


def known_secrets(text: str) -> list[Span]:
    """Assigned passwords and tokens, access keys and long hexadecimal strings."""
    found = [(m.start(), m.end(), "hex") for m in _HEX.finditer(text)]
    if "=" in text or ":" in text:
        found += [(m.start(), m.end(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        found += [(m.start(), m.end(), "access") for m in _ACCESS.finditer(text) if m.end() - m.start() >= 18]
    return found


def entropies(text: str, window: int = WINDOW) -> list[float]:
    """Bits for each character in every window of ``text``; each step counts one character in and one out."""
    counts: dict[str, int] = {}
    total, out = 0.0, []
    for i, c in enumerate(text):
        n = counts.get(c, 0)
        counts[c] = n + 1
        total += _TERM[n + 1] - _TERM[n]
        if i + 1 >= window:
            out.append(log2(window) - total / window)
            old = text[i + 1 - window]
            n = counts[old]
            counts[old] = n - 1
            total += _TERM[n - 1] - _TERM[n]
    return out


def bits_needed(text: str) -> float:
    """What a window must hold, by the character class of the whole string; more than possible for numbers and for letters of one case."""
    digits, mixed = bool(_DIGIT.search(text)), bool(re.search(r"[A-Z]", text) and re.search(r"[a-z]", text))
    if text.isdigit() or not digits and not mixed:
        return 9.0
    if re.fullmatch(r"[0-9a-fA-F]+", text):
        return HEX_BITS
    return LETTER_BITS if not digits else MIXED_BITS if mixed else LOWER_BITS


def random_strings(text: str, known: list[Span], allowed: re.Pattern, candidate: re.Pattern) -> list[Span]:
    """Parts of ``candidate`` strings whose windows look random, apart from allowed strings; ``known`` spans are cut out first."""
    found = []
    for start, end in gaps(len(text), known):
        for m in candidate.finditer(text, start, end):
            if allowed.fullmatch(m[0]):
                continue
            window = min(WINDOW, len(m[0]))
            least = bits_needed(m[0]) * log2(window) / log2(WINDOW)
            high = [i for i, bits in enumerate(entropies(m[0], window)) if bits >= least]
            if high:
                found.append((m.start() + high[0], m.start() + high[-1] + window, "random"))
    return found


def find_secrets(docs: DataFrame, text: str = "text", allowed: Iterable[str] = ALLOWED, shortest: int = SHORTEST) -> DataFrame:
    """``docs`` with spans: kind, start, end and base (whether a known format) of every secret in the whole text.

    Random strings have at least ``shortest`` characters; shorter ones can't be
    told from names.  Null and empty texts have no spans; a column named
    spans is replaced.
    """
    pattern = re.compile("|".join(f"(?:{x})" for x in allowed) or r"(?!)")
    candidate = re.compile(rf"[A-Za-z0-9+/_=-]{{{shortest},}}")
    return docs.withColumn("spans", span_column(known_secrets, lambda t, known: random_strings(t, known, pattern, candidate), KINDS)(F.col(text)))
