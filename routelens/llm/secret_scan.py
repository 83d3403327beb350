"""Find passwords, keys and tokens in texts, by fixed formats and by how random a string looks.

Secrets of a known format are found by patterns.  Other long strings are scored
by two character Markov models, one of random strings and one of ordinary
identifiers; where the first explains a string much better, it is reported too.
Everything runs in DataFrame functions.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .frames import free_name

KINDS = ("assign", "access", "hex", "random")

_VALUE = r"[A-Za-z0-9+/_.=-]+"
# kind, pattern, and the least length of its last group; a match that is too short is dropped, not retried.
FORMATS = (
    ("assign", rf"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?({_VALUE})""", 12),
    ("access", r"(AKIA[A-Z0-9]{14,})", 18),
    ("hex", r"([0-9a-f]{16,})", 16),
)
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
SPANS = "array<struct<start: bigint, end: bigint, value: string>>"
CANDIDATE = r"([A-Za-z0-9+/_=-]{16,})"
MIN_RATIO = 1.5  # log-likelihood ratio per character pair from which a string counts as random
SAMPLE_DOCS = 5_000  # documents of each label from which strings are taken
CHUNK = 256  # matches handled together, so that the work on a text grows with their number and not its square


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use` of a value that is computed once, however often it is named there."""
    return F.transform(F.array(value), use)[0]


def _chunks(items: Column) -> Column:
    """An array cut into arrays of CHUNK items."""
    starts = F.filter(F.sequence(F.lit(1), F.size(items) + 1, F.lit(CHUNK)), lambda i: i <= F.size(items))
    return F.transform(starts, lambda i: F.slice(items, i, F.lit(CHUNK)))


def _matches(text: Column, pattern: str, least: int) -> Column:
    """The matches of `pattern` as array<struct<start, end, value>>, in code points; `value` is its group.

    Splitting at the pattern gives the text between the matches, so running
    lengths give their places.
    """
    parts = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(1)).alias("value"),
    )
    none = F.array().cast(SPANS)

    def add(state: Column, part: Column) -> Column:
        begin = state["at"] + F.char_length(part["gap"])
        end = begin + F.coalesce(F.char_length(part["match"]), F.lit(0))
        found = F.struct(begin.alias("start"), end.alias("end"), part["value"].alias("value"))
        # the part behind the last match has no match of its own
        keep = part["match"].isNotNull() & (F.char_length(part["value"]) >= least)
        spans = F.when(keep, F.concat(state["spans"], F.array(found))).otherwise(state["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    def add_chunk(state: Column, chunk: Column) -> Column:
        start = F.struct(state["at"].alias("at"), none.alias("spans"))
        return _with(
            F.aggregate(chunk, start, add),
            lambda new: F.struct(new["at"].alias("at"), F.concat(state["chunks"], F.array(new["spans"])).alias("chunks")),
        )

    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(f"array<{SPANS}>").alias("chunks"))
    found = _with(parts, lambda p: F.flatten(F.aggregate(_chunks(p), start, add_chunk)["chunks"]))
    return F.when(text.rlike(pattern), found).otherwise(none)


def _of_kind(spans: Column, kind: str) -> Column:
    place = F.lit(KINDS.index(kind))
    return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), place.alias("kind"), s["end"].alias("end"), s["value"].alias("value")))


def known_secrets(text: Column) -> Column:
    """Secrets of a known format as array<struct<start, kind, end, value>>, by start and then kind (a place in KINDS)."""
    return F.sort_array(F.concat(*[_of_kind(_matches(text, pattern, least), kind) for kind, pattern, least in FORMATS]))


def labelled_strings(docs: DataFrame, sample_docs: int = SAMPLE_DOCS) -> DataFrame:
    """Training strings (token, random) from about `sample_docs` documents (doc_id, text) with known secrets and as many without.

    Values of secrets in a known format are random strings; words of eight or
    more characters in texts without such secrets are ordinary ones.
    """
    holds = F.lit(False)
    for _, pattern, least in FORMATS:
        holds = holds | F.col("text").rlike(pattern.replace(f"({_VALUE})", f"{_VALUE[:-1]}{{{least},}}"))
    held = docs.where(F.col("text").isNotNull()).select("doc_id", "text", holds.alias("holds"))
    counts = {r["holds"]: r["count"] for r in held.groupBy("holds").count().collect()}
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    shares = [sample_docs / max(1, counts.get(label, 0)) for label in (True, False)]
    drawn = held.where(place < max(shares)).where(place < F.when(F.col("holds"), shares[0]).otherwise(shares[1]))
    sample = drawn.select("text", known_secrets(F.col("text")).alias("found"))
    words = F.regexp_extract_all("text", F.lit(r"([A-Za-z0-9+/_=-]{8,})"), F.lit(1))
    tokens = F.when(F.size("found") > 0, F.transform("found", lambda s: s["value"])).otherwise(words)
    return sample.select(F.explode(tokens).alias("token"), (F.size("found") > 0).alias("random"))


def train(samples: DataFrame) -> list[float]:
    """Log-likelihood ratios of all character pairs, from labelled strings (token string, random boolean).

    Each model gives the chance of a character after the one before it, with one
    added to every count.  At most two numbers per pair come to the driver.  All
    ratios are 0 unless there are strings of both labels.
    """
    # the last character has none behind it, which gives a null
    paired = _with(F.split("token", ""), lambda c: F.zip_with(c, F.slice(c, 2, F.size(c)), lambda a, b: F.concat(a, b)))
    pairs = samples.where(F.char_length("token") > 1).select("random", F.explode(paired).alias("pair"))
    known = pairs.where(F.col("pair").rlike(r"^[A-Za-z0-9+/_=-]{2}$"))
    counts = {(r["random"], r["pair"]): r["count"] for r in known.groupBy("random", "pair").count().toLocalIterator()}
    if len({random for random, _ in counts}) < 2:
        return [0.0] * len(ALPHABET) ** 2
    after = {(label, a): sum(counts.get((label, a + b), 0) for b in ALPHABET) for label in (True, False) for a in ALPHABET}

    def chance(label: bool, a: str, b: str) -> float:
        return (counts.get((label, a + b), 0) + 1) / (after[label, a] + len(ALPHABET))

    return [math.log(chance(True, a, b) / chance(False, a, b)) for a in ALPHABET for b in ALPHABET]


def randomness(token: Column, ratios: list[float]) -> Column:
    """The mean log-likelihood ratio over the character pairs of a string of ALPHABET's characters."""
    # one constant, where an array of thousands of literals would slow the planner
    table = F.split(F.lit(",".join(map(repr, ratios))), ",").cast("array<double>")

    def add(state: Column, char: Column) -> Column:
        here = F.instr(F.lit(ALPHABET), char)
        ratio = F.when(state["before"] > 0, F.element_at(table, (state["before"] - 1) * len(ALPHABET) + here)).otherwise(0.0)
        return F.struct(here.alias("before"), (state["total"] + ratio).alias("total"))

    start = F.struct(F.lit(0).alias("before"), F.lit(0.0).alias("total"))
    return F.aggregate(F.split(token, ""), start, add)["total"] / (F.char_length(token) - 1)


def find_secrets(docs: DataFrame, ratios: list[float], into: str = "found", text_col: str = "text") -> DataFrame:
    """Add `into`, the secrets of each text as array<struct<start, kind, end, value>>; ends are exclusive.

    A random-looking string that overlaps a secret of known format is left out.
    Null and empty texts have no secrets.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    known, strings = free_name(docs, "known"), free_name(docs, "strings")

    def unknown(chunk: Column) -> Column:
        """The random-looking strings of a chunk; only secrets between its ends can overlap them."""
        near = F.filter(F.col(known), lambda k: (k["start"] < F.element_at(chunk, -1)["end"]) & (chunk[0]["start"] < k["end"]))
        return _with(
            near,
            lambda near: F.filter(
                chunk,
                lambda c: (randomness(c["value"], ratios) >= MIN_RATIO)
                & ~F.exists(near, lambda k: (k["start"] < c["end"]) & (c["start"] < k["end"])),
            ),
        )

    other = F.when(F.size(strings) > 0, F.flatten(F.transform(_chunks(F.col(strings)), unknown))).otherwise(F.col(strings))
    return (
        docs.withColumns({known: known_secrets(text), strings: _of_kind(_matches(text, CANDIDATE, 16), "random")})
        .withColumn(into, F.sort_array(F.concat(F.col(known), other)))
        .drop(known, strings)
    )


def _listed(spans: Column) -> Column:
    """Spans as kind:start:end, comma-joined."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, its secrets of each known format, a SHA-256 of their list, and all spans found."""
    spans = F.col("found")
    known = F.filter(spans, lambda s: s["kind"] < len(FORMATS))
    kinds = F.transform(spans, lambda s: s["kind"])
    counts = [
        (F.size(spans) - F.size(F.array_remove(kinds, i))).cast("bigint").alias(f"n_{kind}")
        for i, (kind, _, _) in enumerate(FORMATS)
    ]
    ratios = train(labelled_strings(docs))
    return find_secrets(docs.select("doc_id", "text"), ratios).select(
        "doc_id", *counts, F.sha2(_listed(known), 256).alias("base_sha256"), _listed(spans).alias("spans")
    )
