"""Draw documents that resemble a target text collection, by importance resampling.

Words are hashed to buckets.  A bucket's gain tells how much more frequent it is in
the target than in the documents, and a document's weight is the mean gain of its words.
With noise from a Gumbel distribution added, the highest scores are a draw without
replacement by weight.

Scores are ranked by a radix sort over the whole cluster: for every digit of the key,
least significant first, each row moves to the place given by the number of rows with a
smaller digit and of rows with the same digit before it.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .frames import written
from .words import split_words

BUCKETS = 10_000
MIN_WORDS = 20
PERCENT = 10
SEED = 2024
DIGIT_BITS = 12
BLOCK_ROWS = 100_000  # rows whose places are counted together in a sorting pass
CHUNK_BYTES = 4_000_000  # text whose words are hashed at once
LONG_WORD = 64  # bytes; longer words are hashed one by one


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & np.uint32(1), table >> np.uint32(1) ^ np.uint32(0xEDB88320), table >> np.uint32(1))
    return table


_CRC = _crc_table()


def word_buckets(text: bytes, buckets: int = BUCKETS) -> np.ndarray:
    """The bucket of each word of `text`, whose words are joined by single blanks: its CRC-32 modulo `buckets`.

    All words take their next byte in one step, from long to short ones, so that those still open are in front.
    """
    if not text:
        return np.empty(0, np.int64)
    raw = np.frombuffer(text, np.uint8)
    blanks = np.flatnonzero(raw == 32)
    starts = np.concatenate(([0], blanks + 1))
    lengths = np.concatenate((blanks, [len(raw)])) - starts
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = starts[order], lengths[order]
    crc = np.full(len(starts), 0xFFFFFFFF, np.uint32)
    n_long = int(np.searchsorted(-lengths, -LONG_WORD))
    open_ = np.searchsorted(-lengths, -np.arange(1, LONG_WORD + 1), side="right")
    for i in range(LONG_WORD):
        part = slice(n_long, int(open_[i]))
        if part.stop <= n_long:
            break
        crc[part] = _CRC[(crc[part] ^ raw[starts[part] + i]) & np.uint32(255)] ^ crc[part] >> np.uint32(8)
    crc ^= np.uint32(0xFFFFFFFF)
    for i in range(n_long):
        crc[i] = zlib.crc32(text[starts[i] : starts[i] + lengths[i]])
    out = np.empty(len(crc), np.int64)
    out[order] = crc % np.uint32(buckets)
    return out


def _chunks(texts: pa.Array) -> Iterator[tuple[list[int], np.ndarray]]:
    """The word buckets of some texts at a time, and how many words each of these texts has."""
    counts, parts, held = [], [], 0
    for i, text in enumerate(texts):
        words = split_words(text.as_py())
        counts.append(len(words))
        if words:
            parts.append(b" ".join(words))
            held += len(parts[-1])
        if held >= CHUNK_BYTES or i == len(texts) - 1:
            yield counts, word_buckets(b" ".join(parts))
            counts, parts, held = [], [], 0


def count_buckets(texts: DataFrame) -> np.ndarray:
    """How many words of the column `text` fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, found in _chunks(batch.column(0)):
                total += np.bincount(found, minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": pa.array(used, pa.int64()), "n": pa.array(total[used], pa.int64())})

    out = np.zeros(BUCKETS, np.int64)
    parts = texts.select("text").mapInArrow(count, "bucket bigint, n bigint")
    for row in parts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # one row per bucket at most
        out[row["bucket"]] = row["n"]
    return out


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of how much more frequent each bucket is in the target, rounded down."""
    all_documents, all_target = int(documents.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    ratios = (float((t + 1) * all_documents) / float((s + 1) * all_target) for s, t in zip(documents.tolist(), target.tolist()))
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], np.int64)


def noise(doc_id: int, seed: int = SEED) -> int:
    """A thousand times a Gumbel-distributed number that depends on the id and the seed alone, rounded down."""
    drawn = int(sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 2**32)))


def score_documents(docs: DataFrame, target: DataFrame, seed: int = SEED) -> DataFrame:
    """Per row of `docs` (doc_id, text): doc_id, n_features, weight and score, judged by the texts of `target`."""
    gains = docs.sparkSession.sparkContext.broadcast(bucket_gains(count_buckets(docs), count_buckets(target)))

    @F.arrow_udf("struct<n: bigint, weight: bigint, noise: bigint>")
    def judge(texts: pa.Array, ids: pa.Array) -> pa.Array:
        counts, sums = [], []
        for some, found in _chunks(texts):
            running = np.concatenate(([0], np.cumsum(gains.value[found])))
            ends = np.cumsum(some)
            counts += some
            sums += (running[ends] - running[ends - some]).tolist()
        weights = [s // n if n else 0 for s, n in zip(sums, counts)]
        noises = [None if i is None else noise(i, seed) for i in ids.to_pylist()]
        return pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in (counts, weights, noises)], ["n", "weight", "noise"])

    judged = docs.select("doc_id", judge.asNondeterministic()("text", F.col("doc_id").cast("bigint")).alias("judged"))
    weight = F.col("judged")["weight"]
    return judged.select("doc_id", F.col("judged")["n"].alias("n_features"), weight.alias("weight"), (weight + F.col("judged")["noise"]).alias("score"))


def _digits(rows: DataFrame, keys: list[Column]) -> list[Column]:
    """The digits of a composite key of integers, least significant first; as many as the values' range needs."""
    ends = rows.agg(*[f(k) for k in keys for f in (F.min, F.max)]).first()
    digits = []
    for i in reversed(range(len(keys))):
        low, high = ends[2 * i], ends[2 * i + 1]
        for shift in range(0, (high - low).bit_length() if low is not None else 0, DIGIT_BITS):
            digits.append(F.shiftright(keys[i] - F.lit(low), shift).bitwiseAND(2**DIGIT_BITS - 1))
    return digits


def radix_ranks(rows: DataFrame, keys: list[Column], block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Add `place`, the position from 0 of every row in ascending order of integer `keys`.

    Rows with equal keys keep an arbitrary order.  `rows` must not have columns
    named place, block, digit, before or smaller.
    """
    digits = _digits(rows, keys)
    placed = written(rows.withColumn("place", F.monotonically_increasing_id()), "places")
    block = F.shiftright("place", 33)  # at first, the partition that the generated number names
    for digit in digits or [F.lit(0)]:
        dealt = placed.withColumn("block", block).withColumn("digit", digit)
        counts = dealt.groupBy("digit", "block").agg(F.count("*").alias("n"))
        sizes = counts.groupBy("digit").agg(F.sum("n").alias("n"))  # at most 2**DIGIT_BITS rows
        smaller = F.coalesce(F.sum("n").over(Window.orderBy("digit").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        earlier = Window.partitionBy("digit").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
        counts = counts.select("digit", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
        starts = counts.join(F.broadcast(sizes.select("digit", smaller.alias("smaller"))), "digit")
        within = F.row_number().over(Window.partitionBy("digit", "block").orderBy("place")) - 1
        moved = dealt.withColumn("place", within).join(starts, ["digit", "block"])
        moved = moved.withColumn("place", F.col("place") + F.col("before") + F.col("smaller"))
        placed = written(moved.select(*rows.columns, "place"), "places")
        block = F.floor(F.col("place") / block_rows)
    return placed


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS, seed: int = SEED) -> DataFrame:
    """Per row of `docs` (doc_id, text): doc_id, n_features, weight, score and rank.

    Of the documents with at least `min_words` words, `percent` % are drawn: those with
    the highest scores, ties by smaller doc_id.  They are ranked from 1; for all others
    rank is null.  Texts that are null or have no words weigh 0.  Rows that repeat a
    doc_id count and may be drawn each; rows without one have no score and are never
    drawn.  An empty target is like one with every word equally likely.
    """
    scored = written(score_documents(docs, target, seed), "scores")
    able = (F.col("n_features") >= min_words) & F.col("score").isNotNull()
    ranked = radix_ranks(scored.where(able), [-F.col("score"), F.col("doc_id")])
    drawn = ranked.count() * percent // 100
    rank = F.when(F.col("place") < drawn, F.col("place") + 1)
    return ranked.select(*scored.columns, rank.alias("rank")).unionByName(
        scored.where(~able).withColumn("rank", F.lit(None).cast("bigint"))
    )
