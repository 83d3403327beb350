import os
import random
import time

from pyspark.sql import functions as F

from routelens.llm import toxicity

from .tables import ODD_TEXTS, documents


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_automaton_accepts_what_is_one_error_away():
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("abcé", k=rng.randint(1, 8)))
    terms = sorted({word() for _ in range(25)})
    lexicon = toxicity.Lexicon(terms)
    words = [word() for _ in range(3000)]
    text = ", ".join(w.upper() if i % 3 else w for i, w in enumerate(words))
    found = {s: (terms[t], errors) for s, _, t, errors in lexicon.matches(text)}
    at = 0
    for w in words:
        near = min((_distance(w, t) for t in terms if _distance(w, t) <= (len(t) >= toxicity.EDIT_CHARS)), default=None)
        assert found.get(at, (None, None))[1] == near
        assert near is None or _distance(w, found[at][0]) == near
        at += len(w) + 2
    assert toxicity.Lexicon([]).matches("any text") == []


def test_long_texts_take_time_in_proportion():
    lexicon = toxicity.Lexicon(["nitwit"])
    seconds = []
    for n in (100_000, 400_000):
        start = time.perf_counter()
        text = "nitwit a " * n + "x" * n
        found = toxicity.find_matches(lexicon, text)
        assert toxicity.context_counts(text, found) == [n, 0, n, 0]
        seconds.append(time.perf_counter() - start)
    assert seconds[1] < 12 * seconds[0]


def test_quoted_abuse_is_told_from_abuse(spark):
    # made-up sentences with a made-up insult
    rng = random.Random(2)
    filler = lambda n: " ".join(rng.choices([f"word{i}" for i in range(400)], k=n))
    rows = []
    for i in range(400):
        kind = i % 4
        middle = ["grobnik", '"you grobnik"', "„grobnik“", filler(1)][kind]
        rows.append((i, f"{filler(20)} {middle} {filler(20)}", int(kind == 0)))
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, x) for i, _, x in rows], "doc_id bigint, toxic int")
    assert {r.doc_id for r in toxicity.toxicity_report(docs, labels).where("predicted = 1").collect()} == set(range(0, 400, 4))
    model = toxicity.learn_toxicity(docs, labels)
    new = documents(spark, ["you are such a gr0bnik here", 'he said "grobnik" again', "nothing to see", *ODD_TEXTS])
    scores = [r.judged.score >= 0.5 for r in toxicity.judge_texts(new, model).orderBy("doc_id").collect()]
    assert scores == [True] + [False] * (2 + len(ODD_TEXTS))


def test_without_labels_of_both_kinds(spark):
    docs = documents(spark, ["a b c", None])
    for labels, predicted in (([], 0), ([(1, 0), (2, None)], 0), ([(1, 1)], 1)):
        labels = spark.createDataFrame(labels, "doc_id bigint, toxic int")
        assert {r.predicted for r in toxicity.toxicity_report(docs, labels).collect()} == {predicted}
    assert toxicity.toxicity_report(docs.limit(0), labels).count() == 0


def test_toxicity_of_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    rows = toxicity.toxicity_report(docs, labels).where("held_out").join(labels, "doc_id")
    caught, left = rows.agg(F.avg(F.when(F.col("toxic") == 1, F.col("predicted"))), F.avg(F.when(F.col("toxic") == 0, 1 - F.col("predicted")))).first()
    assert caught > 0.9 and left > 0.99
