"""Find e-mail addresses, IP addresses, card numbers and phone numbers, also disguised ones.

Plain identifiers are found in the text as it is.  For disguised ones a
transducer rewrites the text: look-alike letters become ASCII letters, spelled
digits become digits, "(at)" and "(dot)" become signs.  It remembers which
source characters each rewritten character stands for, so that what is found in
the rewritten text is reported by its place in the source.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_left

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

_LOCAL = r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
_EMAIL_GOES_ON = re.compile(_LOCAL)
# An address starts where a run of its characters starts, so that long runs are read once; so do numbers.
_EMAIL = re.compile(r"(?<![A-Za-z0-9._%+-])" + _LOCAL)
_IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Cyrillic and Greek letters, and the Latin letters that they look like.
LOOKALIKES = dict(
    zip(
        "АВЕЅІЈКМНОРСТУХаеѕіјорсухԁԛԝ" "ΑΒΕΖΗΙΚΜΝΟΡΤΥΧορν",
        "ABESIJKMHOPCTYXaesijopcyxdqw" "ABEZHIKMNOPTYXopv",
        strict=True,
    )
)
# Zero to nine in English, German, French and Spanish.
DIGIT_WORDS = {
    word: str(digit)
    for words in (
        "zero one two three four five six seven eight nine",
        "null eins zwei drei vier fünf sechs sieben acht neun",
        "zéro un deux trois quatre cinq six sept huit neuf",
        "cero uno dos tres cuatro cinco seis siete ocho nueve",
    )
    for digit, word in enumerate(words.split())
}
# Characters without width, which split a word unseen.
_HIDDEN = "­​‌‍⁠﻿"

_WORD = "|".join(sorted(DIGIT_WORDS, key=len, reverse=True))
_DOUBLES = "".join(LOOKALIKES)
_WIDE = "！-～\U0001d400-\U0001d7ff"  # full-width and mathematical forms of ASCII characters
# Runs of white space or look-alikes are tried from their start only, so that long ones are read once.
_GAP = r"(?:(?<!\s)\s++)?+"
_DISGUISE = re.compile(
    rf"""
    (?P<sign> [{_HIDDEN}{_WIDE}]+ | (?<=[A-Za-z0-9@])[{_DOUBLES}]+ | (?<![{_DOUBLES}])[{_DOUBLES}]++(?=[A-Za-z0-9@]) )
    | (?P<at> {_GAP}[\[({{<]\s*+(?:at|@)\s*+[\])}}>]\s*+
        | (?<=\w)\s++at\s++(?=[\w-]++\s++dot\s++[\w-]) )
    | (?P<dot> {_GAP}[\[({{<]\s*+(?:dot|\.)\s*+[\])}}>]\s*+ | (?<=\w)\s++dot\s++(?=\w) )
    | (?P<plus> \bplus\s++(?=(?:{_WORD}|[0-9])\b) )
    | (?P<digit> \b(?:{_WORD})\b )
    """,
    re.VERBOSE | re.IGNORECASE,
)
# Most texts have none of these, and are then not rewritten.
_ODD_SIGNS = re.compile(rf"[{_HIDDEN}{_WIDE}{_DOUBLES}]")
_BRACKETED = re.compile(r"[\[({<]\s*(?:at|@|dot|\.)\s*[\])}>]")
_SPELLED = re.compile(rf"\b(?:{_WORD})[\s-]+(?:{_WORD}|[0-9])")


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _emails(text: str) -> list[tuple[int, int]]:
    found, at = [], 0
    while "@" in text:
        # behind a match the same run may go on with another address
        match = (at and _EMAIL_GOES_ON.match(text, at)) or _EMAIL.search(text, at)
        if not match:
            break
        found.append(match.span())
        at = match.end()
    return found


def find_plain(text: str) -> list[tuple[str, int, int]]:
    """Undisguised identifiers as (kind, start, end), in the order of KINDS and then by start."""
    spans = [("email", *s) for s in _emails(text)]
    for m in _IP.finditer(text):
        if all(int(part.lstrip("0")[:4] or "0") <= 255 for part in m[0].split(".")):
            spans.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and _luhn(digits):
            spans.append(("card", *m.span()))
    for m in _PHONE.finditer(text):
        if 8 <= sum(map(str.isdigit, m[0])) <= 15:
            spans.append(("phone", *m.span()))
    return spans


def _disguised(text: str) -> bool:
    """Whether anything in the text could be a disguise; cheap, since every text is asked."""
    if not text.isascii() and _ODD_SIGNS.search(text):
        return True
    low = text.lower()
    if "dot" in low or any(b in low for b in "([{<") and _BRACKETED.search(low):
        return True
    return not DIGIT_WORDS.keys().isdisjoint(low.replace("-", " ").split()) and bool(_SPELLED.search(low))


def _plain_sign(char: str) -> str:
    return "" if char in _HIDDEN else LOOKALIKES.get(char) or unicodedata.normalize("NFKC", char)


def undisguise(text: str) -> tuple[str, list[int], list[int]] | None:
    """The rewritten text, and for each of its characters where the source it stands for starts and ends.

    None for a text with nothing to rewrite.
    """
    if not _disguised(text):
        return None
    out: list[str] = []
    starts: list[int] = []
    ends: list[int] = []
    at = 0
    for m in _DISGUISE.finditer(text):
        kind, found = m.lastgroup, m[0]
        out.append(text[at : m.start()])
        starts += range(at, m.start())
        ends += range(at + 1, m.start() + 1)
        if kind == "sign":
            new = [(_plain_sign(c), i, i + 1) for i, c in enumerate(found, m.start())]
        else:
            new = [({"at": "@", "dot": ".", "plus": "+"}.get(kind) or DIGIT_WORDS.get(found.lower(), found), *m.span())]
        for chars, start, end in new:
            out.append(chars)
            starts += [start] * len(chars)
            ends += [end] * len(chars)
        at = m.end()
    if not at:
        return None
    out.append(text[at:])
    starts += range(at, len(text))
    ends += range(at + 1, len(text) + 1)
    return "".join(out), starts, ends


def find_personal_data(text: str | None) -> list[tuple[str, int, int, bool]]:
    """All identifiers of a text as (kind, start, end, disguised), ends exclusive, by kind and start.

    A disguised one that overlaps a plain one of its kind is left out.
    """
    plain = find_plain(text or "")
    spans = [(*s, False) for s in plain]
    rewritten = undisguise(text or "")
    if rewritten:
        new, starts, ends = rewritten
        places = {kind: [(s, e) for k, s, e in plain if k == kind] for kind in KINDS}
        for kind, start, end in find_plain(new):
            start, end = starts[start], ends[end - 1]
            # plain ones of a kind do not overlap, so the last that starts before this one's end also ends last
            before = bisect_left(places[kind], (end,))
            if not before or places[kind][before - 1][1] <= start:
                spans.append((kind, start, end, True))
    return sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1]))


def personal_data(text: Column) -> Column:
    """The identifiers of a text column as array<struct<kind, start, end, disguised>>; none for null or empty texts."""
    kind = pa.list_(pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64(), "disguised": pa.bool_()}))

    @F.arrow_udf("array<struct<kind: string, start: bigint, end: bigint, disguised: boolean>>")
    def find(texts: pa.Array) -> pa.Array:
        names = ("kind", "start", "end", "disguised")
        return pa.array([[dict(zip(names, s)) for s in find_personal_data(t.as_py())] for t in texts], kind)

    return find.asNondeterministic()(text)


def _listed(spans: Column) -> Column:
    """Spans as kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, the number of plain identifiers of each kind, a SHA-256 of their list, and all spans."""
    spans = F.col("found")
    plain = F.filter(spans, lambda s: ~s["disguised"])
    kinds = F.transform(plain, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("bigint").alias(f"n_{k}") for k in KINDS]
    return docs.select("doc_id", personal_data(F.col("text")).alias("found")).select(
        "doc_id", *counts, F.sha2(_listed(plain), 256).alias("base_sha256"), _listed(spans).alias("spans")
    )
