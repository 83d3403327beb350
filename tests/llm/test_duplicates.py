import random

import numpy as np

from routelens.llm import bag_minhash
from routelens.llm.exact_duplicates import drop_exact_duplicates, exact_duplicates
from routelens.llm.near_duplicates import bag_similarity, connect, drop_near_duplicates, near_duplicates, word_runs
from routelens.llm.words import split_words

from .tables import ODD_TEXTS, documents


def test_exact_duplicates_keep_longest_then_smallest_id(spark):
    docs = documents(spark, ["a b", "ab", "a  b", "a  b", None, "", "c d", "cd"])
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_duplicates(docs, salts=3).collect()}
    assert got == {
        1: (3, 4, False), 2: (3, 4, False), 3: (3, 4, True), 4: (3, 4, False),
        5: (5, 2, True), 6: (5, 2, False), 7: (7, 1, True), 8: (8, 1, True),
    }
    left = drop_exact_duplicates(docs)
    assert left.columns == docs.columns and {r.doc_id for r in left.collect()} == {3, 5, 7, 8}


def test_exact_duplicates_of_no_rows_and_repeated_rows(spark):
    docs = documents(spark, ["a", "b"])
    assert exact_duplicates(docs.limit(0)).count() == 0
    assert sorted(r.group_size for r in exact_duplicates(docs.union(docs)).collect()) == [2, 2, 2, 2]


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(5)
    for _ in range(5):
        a = rng.integers(1, 40, 50)
        b = np.maximum(0, a + rng.integers(-8, 9, 50))
        items = np.arange(50, dtype=np.uint64)
        bags, values, weights = (np.concatenate(x) for x in ((np.zeros(50, int), np.ones((b > 0).sum(), int)), (items, items[b > 0]), (a, b[b > 0])))
        one, two = bag_minhash.signatures(bags, values, weights, 2, 4000)
        assert abs((one == two).mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.04


def _components(texts, similarity):
    """The smallest place in each text's group, by comparing all pairs."""
    bags = [word_runs(split_words(t)) for t in texts]
    root = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if bag_similarity(bags[i], bags[j]) >= similarity:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return root


def test_near_duplicates_equal_components_of_all_pairs(spark):
    rng = random.Random(7)
    words = [f"w{i}" for i in range(3000)]
    texts = []
    for _ in range(12):
        base = rng.choices(words, k=150)
        for _ in range(rng.randint(1, 6)):
            copy = list(base)
            for at in rng.sample(range(150), rng.choice([0, 1, 2, 12])):
                copy[at] = rng.choice(words)
            texts.append(" ".join(copy))
    got = {r.doc_id: r.group_id for r in near_duplicates(documents(spark, texts, 0)).collect()}
    assert got == dict(enumerate(_components(texts, 0.8)))


def test_near_duplicates_links_every_pair_of_a_crowded_bucket(spark):
    # copies that all share buckets, though only few pairs are similar enough
    rng = random.Random(3)
    words = [f"w{i}" for i in range(3000)]
    base = rng.choices(words, k=300)
    texts = []
    for _ in range(60):
        copy = list(base)
        for at in rng.sample(range(300), 2):
            copy[at] = rng.choice(words)
        texts.append(" ".join(copy))
    for part_runs in (10**6, 5000):  # each bucket in one task and in several
        got = {r.doc_id: r.group_id for r in near_duplicates(documents(spark, texts, 0), 0.9, part_runs).collect()}
        assert got == dict(enumerate(_components(texts, 0.9))) and len(set(got.values())) > 5


def test_near_duplicates_of_odd_texts(spark):
    docs = documents(spark, ODD_TEXTS)
    got = {r.doc_id: r.group_id for r in near_duplicates(docs).collect()}
    assert got == {i: 4 if i == 5 else i for i in range(1, len(ODD_TEXTS) + 1)}
    assert drop_near_duplicates(docs).count() == len(ODD_TEXTS) - 1
    assert near_duplicates(docs.limit(0)).count() == 0


def test_connect_finds_long_chains(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(100, 101), (101, 100)]
    got = {r.node: r.root for r in connect(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert all(got.get(i, 0) == 0 for i in range(41)) and got[101] == 100
