import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from routelens.llm import merkle

from .tables import ODD_TEXTS, documents


def _hash(text):
    return sha256(text.encode("utf-8")).hexdigest()


def _leaf(row, text):
    values = (row.doc_id, row.source, row.lang, row.n_chars, text)
    return _hash("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def _root(nodes, follow=None):
    """The root of a list of digests, and the siblings on the way of one of them, by hashing every level as a whole."""
    beside = []
    while len(nodes) > 1:
        runs = [nodes[i : i + 3] for i in range(0, len(nodes), 3)]
        if follow is not None:
            beside += [n for i, n in enumerate(runs[follow // 3]) if i != follow % 3]
            follow //= 3
        nodes = [_hash("".join(r)) for r in runs]
    return nodes[0], beside


def _expected(rows, deliver):
    sources = {}
    for r in sorted(rows, key=lambda r: (r.doc_id is not None, r.doc_id or 0, _leaf(r, r.text))):
        sources.setdefault(r.source, []).append(r)
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    leaves = {s: [_leaf(r, r.text) for r in sources[s]] for s in names}
    subroots = [_root(leaves[s])[0] for s in names]
    out = []
    for at, s in enumerate(names):
        for i, r in enumerate(sources[s]):
            beside = _root(leaves[s], i)[1] + _root(subroots, at)[1]
            changed = list(leaves[s])
            changed[i] = _leaf(r, deliver(r.text))
            root = _root(subroots)[0]
            folded = _root([*subroots[:at], _root(changed)[0], *subroots[at + 1 :]])[0]
            out.append((r.doc_id, leaves[s][i], subroots[at], root, _hash("".join(beside)), folded, folded == root))
    return sorted(out, key=str)


@pytest.mark.parametrize("height", [1, 2, 7])  # trees of many blocks, of a few, and of one
def test_manifest_equals_trees_hashed_as_a_whole(spark, height):
    rng = random.Random(height)
    rows = [(i, rng.choice(["a\nb", "", "\n", "ä"]), None, rng.choice(["big", "big", "é", "z", None]), i % 5) for i in rng.sample(range(1000), 70)]
    rows += [(5000, None, "en", "lone", None), rows[0], (None, "x\ny", "de", "big", 3)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    got = merkle.verification_report(docs, F.replace("text", F.lit("\n"), F.lit("")), height)
    want = _expected(docs.collect(), lambda t: t and t.replace("\n", ""))
    assert sorted((tuple(r)[:7] for r in got.collect()), key=str) == want
    assert {w[-1] for w in want} == {True, False}


def test_a_version_copies_ancestors_only():
    leaves = [_hash(str(i)) for i in range(100)]
    levels = merkle.block_levels(leaves, 100)
    version = merkle.new_version("changed", merkle.siblings_of(levels, 41))
    assert len(version) == len(levels) == 6
    assert version[-1] == _root([*leaves[:41], "changed", *leaves[42:]])[0]


def test_manifest_of_odd_and_no_documents(spark):
    docs = documents(spark, ODD_TEXTS)
    assert merkle.verification_report(docs, F.col("text")).where("verified").count() == len(ODD_TEXTS)
    assert merkle.verification_report(docs.limit(0), F.col("text")).count() == 0
