"""Group documents that are nearly the same, by the five-word runs they share.

BagMinHash signatures are cut into bands; documents that agree in a band form a
bucket.  A task takes one bucket with the word runs of its documents and compares
all of them that are not yet in one group, counting common runs with repeats.  Only
the links that join groups leave the task, so their number grows with the documents
and not with the pairs.  A bucket too large for one task is cut into parts, and every
two parts meet in a task.  The links' connected components are the groups.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .bag_minhash import signatures
from .frames import free_name, written
from .words import hash_words, mix, split_words

WORDS = 5
SIMILARITY = 0.8
PLACES = 150
BAND = 6  # places in a band; at similarity 0.8, all 25 bands miss a pair once in 2,000 times
BATCH_WORDS = 500_000
PART_RUNS = 4_000_000  # word runs of a bucket that a task takes, twice for two parts

_SKETCH = pa.struct({"words": pa.binary(), "bands": pa.list_(pa.int64()), "runs": pa.binary()})
_LINKS = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def word_runs(words: list[bytes]) -> np.ndarray:
    """The 48-bit hashes of all runs of WORDS words, with repeats; a shorter text is one run."""
    if not words:
        return np.empty(0, np.uint64)
    hashes = hash_words(b" ".join(words))
    n = max(1, len(hashes) - WORDS + 1)
    run = np.zeros(n, np.uint64)
    for i in range(min(WORDS, len(hashes))):
        run = mix(run + hashes[i : i + n])
    return run >> np.uint64(16)


def bag_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """The common share of two bags of hashes, counted with repeats; 0 for two empty bags."""
    values, places = np.unique(np.concatenate((a, b)), return_inverse=True)
    counts = [np.bincount(p, minlength=len(values)) for p in (places[: len(a)], places[len(a) :])]
    return float(np.minimum(*counts).sum() / max(1, np.maximum(*counts).sum()))


def band_keys(bags: list[np.ndarray]) -> np.ndarray:
    """For each bag one 64-bit key per band of its signature."""
    numbered = [(np.uint64(i) << np.uint64(48)) | bag for i, bag in enumerate(bags)]
    runs, weights = np.unique(np.concatenate(numbered), return_counts=True)
    owners = (runs >> np.uint64(48)).astype(np.int64)
    rows = signatures(owners, runs & np.uint64(2**48 - 1), weights, len(bags), PLACES)
    keys = np.tile(np.arange(PLACES // BAND, dtype=np.uint64), (len(bags), 1))
    for i in range(BAND):
        keys = mix(keys + rows[:, i::BAND])
    return keys.view(np.int64)


def distinct_runs(bag: np.ndarray) -> np.ndarray:
    """A bag as a set of 32-bit hashes: the first, second, ... occurrence of a run are different elements."""
    runs = np.sort(bag)
    new = np.concatenate(([True], runs[1:] != runs[:-1])) if len(runs) else np.empty(0, bool)
    first = np.maximum.accumulate(np.where(new, np.arange(len(runs)), 0))
    return (mix(runs + (np.arange(len(runs)) - first).astype(np.uint64)) >> np.uint64(32)).astype(np.uint32)


def _sketch(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """A digest of a text's words, its band keys and its word runs; null for a text without words."""
    for batch in texts:
        out: list[dict | None] = []
        digests, bags, held = [], [], 0
        for i, text in enumerate(batch):
            words = split_words(text.as_py())
            digests.append(hashlib.blake2b(b" ".join(words), digest_size=16).digest() if words else None)
            bags.append(word_runs(words))
            held += len(words)
            if held >= BATCH_WORDS or len(bags) == 2**15 or i == len(batch) - 1:
                keys = band_keys(bags)
                out.extend({"words": d, "bands": k, "runs": distinct_runs(b).tobytes()} if d else None for d, k, b in zip(digests, keys, bags))
                digests, bags, held = [], [], 0
        yield pa.array(out, _SKETCH)


def spanning_links(sets: list[np.ndarray], parts: np.ndarray, similarity: float) -> list[tuple[int, int]]:
    """Links that connect all sets whose similarity reaches `similarity`, directly or by way of others.

    Sets run from small to large, since two of too different size cannot be similar
    enough.  Each is compared at once with all larger ones that are in another group.
    If there are two parts, only sets of different parts are compared.
    """
    sizes = np.array([len(s) for s in sets])
    order = np.argsort(sizes, kind="stable")
    sizes, parts = sizes[order], parts[order]
    codes = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)[1]
    starts = np.cumsum(sizes) - sizes
    group = np.arange(len(sets))
    marked = np.zeros(len(codes) + 1, bool)
    both = parts.min() != parts.max()
    links = []
    for i in range(len(sets) - 1):
        last = np.searchsorted(sizes, sizes[i] / similarity + 1e-9, side="right")
        others = i + 1 + np.flatnonzero((group[i + 1 : last] != group[i]) & (~both | (parts[i + 1 : last] != parts[i])))
        if not len(others):
            continue
        own = codes[starts[i] : starts[i] + sizes[i]]
        marked[own] = True
        ends = np.cumsum(sizes[others])
        at = np.arange(ends[-1]) + np.repeat(starts[others] - (ends - sizes[others]), sizes[others])
        common = np.add.reduceat(marked[codes[at]], ends - sizes[others], dtype=np.int64)
        marked[own] = False
        for j in others[common >= similarity * (sizes[i] + sizes[others] - common)].tolist():
            if group[j] != group[i]:
                group[group == group[j]] = group[i]
                links.append((int(order[i]), int(order[j])))
    return links


def connect(links: DataFrame) -> DataFrame:
    """Connected components of links (a, b): every linked node with the smallest node of its component (node, root).

    Each step hangs all neighbours of a node under the smallest one, first the
    larger and then the smaller neighbours, until only stars are left.
    """
    edges = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "links")
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = larger.distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").select(F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("least").alias("b"))
        stars = written(smaller.distinct(), "links")
        # as many edges, and none of them new: nothing moved
        if not stars.join(edges, ["a", "b"], "left_anti").head(1) and stars.count() == edges.count():
            return stars.select(F.col("a").alias("node"), F.col("b").alias("root"))
        edges = stars


def _buckets(sketches: DataFrame, part_runs: int) -> DataFrame:
    """The buckets that have to be compared: key, doc and the number of parts the bucket is cut into.

    Texts with equal words are represented by their smallest doc_id.  Of buckets
    with the same documents one is enough.
    """
    texts = sketches.where("words is not null").groupBy("words")
    texts = texts.agg(F.min("doc_id").alias("doc"), F.first("bands").alias("bands"), F.first("n_runs").alias("n_runs"))
    members = written(texts.select("doc", "n_runs", F.explode("bands").alias("key")), "members")
    sets = members.groupBy("key").agg(
        F.count("*").alias("n"),
        F.sum("n_runs").alias("n_runs"),
        F.bit_xor(F.xxhash64("doc")).alias("x"),
        F.bit_xor(F.xxhash64("doc", F.lit(1))).alias("y"),
    )
    sets = sets.where("n > 1").groupBy("n", "x", "y").agg(F.min("key").alias("key"), F.first("n_runs").alias("n_runs"))
    return members.select("key", "doc").join(sets.select("key", F.ceil(F.col("n_runs") / part_runs).alias("parts")), "key")


def _compared(members: DataFrame, sketches: DataFrame, similarity: float) -> DataFrame:
    """Links (a, b) within all buckets."""

    def link(bucket: pa.Table) -> pa.Table:
        docs, first = np.unique(bucket["doc"].to_numpy(), return_index=True)
        sets = [np.frombuffer(r, np.uint32) for r in bucket["runs"].take(pa.array(first)).to_pylist()]
        found = spanning_links(sets, bucket["part"].to_numpy()[first], similarity)
        return pa.Table.from_arrays([pa.array([docs[p[i]] for p in found], pa.int64()) for i in (0, 1)], schema=_LINKS)

    runs = sketches.where("words is not null").select(F.col("doc_id").alias("doc"), "runs")
    part = F.pmod(F.xxhash64("doc"), F.col("parts"))
    other = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1))
    # the members grow with the documents, so both sides are dealt by document at every size
    dealt = members.hint("merge").join(runs, "doc").withColumn("part", part).withColumn("other", other)
    tasks = dealt.withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other"))
    return tasks.groupBy("key", "low", "high").applyInArrow(link, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY, part_runs: int = PART_RUNS) -> DataFrame:
    """One row per row of `docs` (doc_id, text): doc_id, group_id and kept.

    `group_id` is the smallest doc_id of the group, and that document is kept.
    Texts with the same words are in one group, whatever their case, signs and
    spacing.  A text without words is in a group of its own.  Rows that repeat a
    doc_id are judged alike; rows without one are left out.
    """
    sketch = F.arrow_udf(_sketch, "struct<words: binary, bands: array<bigint>, runs: binary>").asNondeterministic()
    sketched = docs.where("doc_id is not null").select("doc_id", sketch("text").alias("sketch"))
    n_runs = F.octet_length("sketch.runs") / 4
    sketches = written(sketched.select("doc_id", "sketch.words", "sketch.bands", "sketch.runs", n_runs.alias("n_runs")), "sketches")
    members = written(_buckets(sketches, part_runs), "buckets")
    groups = connect(_compared(members, sketches, similarity))
    first = sketches.where("words is not null").groupBy("words").agg(F.min("doc_id").alias("doc"))
    first = first.join(groups, F.col("doc") == F.col("node"), "left").select("words", F.coalesce("root", "doc").alias("group_id"))
    rows = sketches.select("doc_id", "words").join(first, "words", "left")
    group = F.coalesce("group_id", "doc_id")
    return rows.select("doc_id", group.alias("group_id"), (F.col("doc_id") == group).alias("kept"))


def drop_near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """`docs` with one document of each group of near duplicates, columns unchanged."""
    name = free_name(docs, "dropped")
    dropped = near_duplicates(docs, similarity).where(~F.col("kept")).select(F.col("doc_id").alias(name))
    return docs.join(dropped, docs["doc_id"] == dropped[name], "left_anti")
