import math
import random
import re
import zlib
from collections import Counter
from hashlib import sha256

from pyspark.sql import functions as F

from routelens.llm import resampling

from .tables import ODD_TEXTS, documents


def _buckets(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [zlib.crc32(w.encode()) % 10_000 for w in re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)]


def _expected(rows, target):
    """Scores and ranks by plain counting and sorting."""
    words = [_buckets(t) for _, t in rows]
    s, t = Counter(b for w in words for b in w), Counter(b for x in target for b in _buckets(x))
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000))))
    out = []
    for (i, _), w in zip(rows, words):
        weight = sum(map(gain, w)) // len(w) if w else 0
        h = int(sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        out.append([i, len(w), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))])
    able = sorted((r for r in out if r[1] >= 20), key=lambda r: (-r[3], r[0]))
    ranks = {r[0]: n for n, r in enumerate(able[: len(able) // 10], 1)}
    return sorted((*r, ranks.get(r[0])) for r in out)


def test_draw_equals_plain_counting_and_sorting(spark):
    rng = random.Random(4)
    vocabulary = [*(f"w{i}" for i in range(300)), "Über", "x" * 64, "y" * 65, "z" * 200]
    texts = [" ".join(rng.choices(vocabulary, k=rng.choice([0, 5, 19, 20, 60]))) for _ in range(400)] + ODD_TEXTS
    target = [" ".join(vocabulary[:40]), None, "Z, W1; w2"]
    rows = list(enumerate(texts, -3))
    got = resampling.resample(documents(spark, texts, -3), spark.createDataFrame([(t,) for t in target], "text string"))
    assert sorted(map(tuple, got.collect())) == _expected(rows, target)


def test_places_follow_the_order_of_keys(spark):
    rng = random.Random(6)
    rows = [(rng.choice([-(2**40), 0, 7, 2**33]) + rng.randrange(3), rng.randrange(10**12), 1) for _ in range(3000)]
    frame = spark.createDataFrame(rows, "a bigint, b bigint, c bigint").repartition(7)
    got = resampling.radix_ranks(frame, [-F.col("a"), F.col("b")], block_rows=100).orderBy("place").collect()
    assert [r.place for r in got] == list(range(3000))
    assert [(r.a, r.b) for r in got] == sorted(((a, b) for a, b, _ in rows), key=lambda r: (-r[0], r[1]))


def test_draw_of_no_and_repeated_documents(spark):
    docs = documents(spark, ["a " * 20, None] * 10)
    none = spark.createDataFrame([], "text string")
    assert resampling.resample(docs.limit(0), none).count() == 0
    unnamed = docs.union(docs).withColumn("doc_id", F.when(F.col("doc_id") > 2, F.col("doc_id")))
    drawn = [r.doc_id for r in resampling.resample(unnamed, none).collect() if r.rank]
    assert len(drawn) == 1 and drawn[0] is not None  # of 18 with an id
    assert sum(r.rank is not None for r in resampling.resample(docs.union(docs), none).collect()) == 2
