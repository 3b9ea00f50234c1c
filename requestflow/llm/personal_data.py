"""Personal data in texts: fixed formats, and a classifier for looser ones.

Generators with high recall propose spans that may overlap.  Boosted trees
judge each by its format and the words before it, and a threshold that was
calibrated on held-out examples selects those to redact.  Spans of the fixed
formats always stay.
"""

from __future__ import annotations

import random
import re
from functools import lru_cache

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from requestflow.llm.boosting import fit, probability
from requestflow.llm.spans import Span, span_column

KINDS = ("email", "ip", "card", "phone", "contact", "number", "account")
EXAMPLES = 8_000
PRECISION = 0.995

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_HOST = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
#: Tried only where a run of digits begins, or a long run would be read once for each digit.
_IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
#: Written-out addresses have at most 64 characters before the "at" and 63 in a host's name, as real ones do, and a lower-case ending.
GENERATORS = {
    "contact": re.compile(r"(?<![\w.])\w[\w.+-]{0,63} ?(?:\(at\)|\[at\]| at ) ?\w[\w-]{0,62} ?(?:\(dot\)|\[dot\]| dot |\.) ?[a-z]{2,12}\b"),
    "account": re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"),
}
#: A group of digits that isn't part of a word, and what may stand between neighbouring groups.
_GROUP = re.compile(r"(?<!\w)[0-9]++(?![\w%])")
_BETWEEN = re.compile(r"[ ()./-]{1,2}")
_LEFT, _RIGHT = re.compile(r"[0-9]([ ().,/-]{1,2})$"), re.compile(r"([ ().,/-]{1,2})[0-9]")
#: Words before personal numbers and addresses, and before other numbers, in English, German, French and Spanish.
PERSONAL_CUES = (
    "phone", "tel", "telephone", "call", "mobile", "cell", "fax", "ssn", "social", "security", "card", "iban", "account", "contact", "mail", "email", "reach", "write",
    "telefon", "telefonnummer", "handy", "handynummer", "mobil", "ruf", "rufen", "anrufen", "erreichbar", "erreichen", "konto",
    "téléphone", "portable", "appelez", "appeler", "appelle", "joindre", "joignable", "compte",
    "teléfono", "móvil", "llama", "llame", "llamar", "llámame", "llámenos", "contacto", "cuenta",
)
OTHER_CUES = (
    "version", "order", "invoice", "isbn", "date", "since", "from", "year", "total", "price", "no", "number", "page", "part", "ticket", "build", "id", "serial", "model",
    "bestellung", "rechnung", "seriennummer", "artikel", "summe", "preis", "seit", "seite",
    "commande", "facture", "série", "article", "prix", "depuis",
    "pedido", "factura", "serie", "artículo", "precio", "desde", "página",
)
PERSONAL = re.compile(rf"\b(?:{'|'.join(PERSONAL_CUES)})\b", re.I)
OTHER = re.compile(rf"\b(?:{'|'.join(OTHER_CUES)})\b|[$€£#]\s*$", re.I)
#: How phone numbers are written: those that are known by their form, and those that other numbers share; # is any digit.
CLEAR_PHONES = ("(###) ###-####", "###-###-####", "0## #### ####")
OTHER_PHONES = ("01## #######", "01##/#######", "0##-######", "0## ######", "0# ## ## ## ##", "6## ### ###", "6## ## ## ##", "9## ### ###")

def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    twice = lambda d: d * 2 - 9 * (d > 4)
    return sum(twice(int(c)) if i % 2 else int(c) for i, c in enumerate(reversed(digits))) % 10 == 0


def emails(text: str) -> list[Span]:
    """Addresses, looked for around each @, so a long text without spaces takes no longer than others."""
    found, end, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        host = _HOST.match(text, at + 1) if start < at else None
        if host:
            end = host.end()
            found.append((start, end, "email"))
        at = text.find("@", max(at + 1, end))
    return found


def known_data(text: str) -> list[Span]:
    """Email and IP addresses, card numbers and international phone numbers."""
    found = emails(text)
    if not _DIGIT.search(text):
        return found
    digits = lambda m: re.sub(r"[^0-9]", "", m[0])
    found += [(*m.span(), "ip") for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p[-3:]) <= 255 for p in m[0].split("."))]
    found += [(*m.span(), "card") for m in _CARD.finditer(text) if 12 <= len(digits(m)) <= 19 and luhn(digits(m))]
    if "+" in text:
        found += [(*m.span(), "phone") for m in _PHONE.finditer(text) if 9 <= len(digits(m)) <= 15]
    return found


def features(text: str, start: int, end: int, kind: str) -> list[int]:
    """Format and context of a span as small whole numbers; among them, how closely other digits stand beside it."""
    span, before = text[start:end], text[max(0, start - 40) : start]
    groups = re.findall(r"[0-9]+", span)
    shape = [min(len(g), 9) for g in groups[:4]] + [0] * (4 - min(4, len(groups)))
    count = sum(map(len, groups))
    left, right = _LEFT.search(text[max(0, start - 3) : start]), _RIGHT.match(text[end : end + 3])
    beside = [0 if m is None else 2 if m[1].strip(" ,") else 1 for m in (left, right)]
    marks = [span.count(c) > 0 for c in "( -./"] + [bool(groups) and groups[0][0] == "0"]
    return [KINDS.index(kind), *beside, min(count, 20), min(len(groups), 9), *shape, *map(int, marks), int(12 <= count <= 19 and luhn("".join(groups))), int(bool(PERSONAL.search(before))), int(bool(OTHER.search(before))), int("at)" in span or "at]" in span)]


def numbers(text: str) -> list[Span]:
    """Every run of neighbouring digit groups with 7 to 19 digits."""
    groups, found = [m.span() for m in _GROUP.finditer(text)], []
    for i, (start, _) in enumerate(groups):
        count, last = 0, start
        for a, b in groups[i:]:
            count += b - a
            if count > 19 or a > start and not _BETWEEN.fullmatch(text, last, a):
                break
            last = b
            if count >= 7:
                opened = text[start - 1 : start] == "(" and ")" in text[start:b]
                found.append((start - opened, b, "number"))
    return found


def candidates(text: str) -> list[Span]:
    """What the generators propose; spans may overlap."""
    digits = bool(_DIGIT.search(text))
    wanted = [k for k in GENERATORS if k == "contact" and (" at " in text or "(at)" in text or "[at]" in text) or k != "contact" and digits]
    return [(*m.span(), k) for k in wanted for m in GENERATORS[k].finditer(text)] + (numbers(text) if digits else [])


def example(draw: random.Random) -> tuple[str, list[tuple[int, int]]]:
    """One made-up sentence with a number or address in it, often beside other numbers, and where personal ones stand."""
    n = lambda k: "".join(draw.choice("0123456789") for _ in range(k))
    word = lambda: "".join(draw.choice("abcdefghiklmnoprstuvw") for _ in range(draw.randint(2, 8)))
    filled = lambda form: "".join(n(1) if c == "#" else c for c in form)
    personal, clear, shared = draw.random() < 0.5, filled(draw.choice(CLEAR_PHONES)), filled(draw.choice(OTHER_PHONES))
    if personal:
        cue, value = draw.choice([
            (draw.choice(PERSONAL_CUES), clear), (draw.choice((*PERSONAL_CUES, "phone number", "tel no")), clear), (draw.choice(PERSONAL_CUES), shared), (draw.choice(PERSONAL_CUES), shared),
            ("ssn", f"{n(3)}-{n(2)}-{n(4)}"), ("contact", f"{word()} (at) {word()} (dot) com"), ("mail", f"{word()}[at]{word()}.org"), ("iban", f"DE{n(2)} {n(4)} {n(4)} {n(4)} {n(4)} {n(2)}"),
        ])
        if value != shared and draw.random() < 0.1:
            cue = word()
        elif draw.random() < 0.5:
            cue += f" {draw.choice(('me at', 'unter', 'mich an unter', 'au', 'le', 'al', 'en el', 'is', word()))}"
    else:
        cue, value = draw.choice([
            ("order", n(draw.randint(7, 12))), ("since", f"{n(4)}-{n(2)}-{n(2)}"), ("total", f"{n(3)} {n(3)} {n(3)}"), ("isbn", f"978-{n(1)}-{n(4)}-{n(4)}-{n(1)}"), ("from", f"19{n(2)}-20{n(2)}"),
            (draw.choice(OTHER_CUES), clear), (draw.choice(OTHER_CUES), shared), (word(), f"{n(3)} {n(3)} {n(3)}"),
            ("part", f"AB{n(2)} {n(4)} {n(4)}"), (word(), n(draw.randint(7, 19))), ("version", f"{n(1)}.{n(2)}.{n(5)}"), (word(), ".".join(n(draw.randint(1, 3)) for _ in range(4))), ("met", f"{word()} at {word()} . {word()}"), (word(), f"{n(2)}/{n(2)}/{n(4)}"), (word(), f"{n(4)} {n(4)}"),
        ])
    values = [(value, personal)]
    if value[-1].isdigit() and draw.random() < 0.5:
        beside = draw.choice([(value, personal), (f"20{n(2)}-{n(2)}-{n(2)}", False), (n(draw.randint(1, 6)), False), (f"{n(2)}:{n(2)}:{n(2)}", False)])
        values.insert(draw.randint(0, 1), beside)
    text, found, mark = f"{word()} {word()} {cue} ", [], draw.choice([" ", " ", ", ", ","])
    for value, own in values:
        found += [(len(text), len(text) + len(value))] if own else []
        text += value + (mark if len(values) > 1 else " ")
    return f"{text}{word()}", found


@lru_cache(maxsize=1)
def trained(examples: int = EXAMPLES, precision: float = PRECISION) -> tuple[list, float]:
    """Trees and threshold from ``examples`` made-up sentences.

    A third is held out; the threshold is the lowest whose selection there
    has the ``precision``.
    """
    draw, rows = random.Random(7), []
    for _ in range(examples):
        text, personal = example(draw)
        rows += [(features(text, s, e, k), int((s, e) in personal)) for s, e, k in candidates(text)]
    x, y = np.array([r for r, _ in rows]), np.array([label for _, label in rows])
    fitted = len(x) * 2 // 3
    forest = fit(x[:fitted], y[:fitted])
    p = np.array([probability(forest, row) for row in x[fitted:].tolist()])
    order = np.argsort(-p)
    right = np.cumsum(y[fitted:][order]) / np.arange(1, len(order) + 1)
    good = np.flatnonzero(right >= precision)
    return forest, float(p[order][good[-1]]) if len(good) else 1.1


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with spans: kind, start, end and base (whether a fixed format) of personal data in the whole text.

    Null and empty texts have none; a column named spans is replaced.
    """
    forest, least = trained()

    def more(text: str, known: list[Span]) -> list[Span]:
        taken = bytearray(len(text))
        for start, end, _ in known:
            taken[start:end] = b"\1" * (end - start)
        scored = sorted((-probability(forest, features(text, *c)), c) for c in candidates(text) if not any(taken[c[0] : c[1]]))
        chosen: list[Span] = []
        for p, (start, end, kind) in scored:
            if -p >= least and not any(taken[start:end]):
                chosen.append((start, end, kind))
                taken[start:end] = b"\1" * (end - start)
        return chosen

    return docs.withColumn("spans", span_column(known_data, more, KINDS)(F.col(text)))


def redacted(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in angle brackets; of overlapping spans, the first."""
    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))
    step = lambda s, x: F.when(x["start"] < s["at"], s).otherwise(F.struct(F.concat(s["text"], F.substring(text, s["at"] + 1, x["start"] - s["at"]), F.lit("<"), x["kind"], F.lit(">")).alias("text"), x["end"].alias("at")))
    return F.aggregate(spans, start, step, lambda s: F.concat(s["text"], F.substring(text, s["at"] + 1, F.length(text))))
