import os
from collections import Counter

import corpus_pipeline
from routelens.llm.mixing import mix_sources

from .tables import documents


def test_stages_keep_the_columns_and_drop_copies(spark, monkeypatch):
    reached = []

    def mix(spark, docs, folder, stage=corpus_pipeline.mix):
        reached.append(docs)
        return stage(spark, docs, folder)

    monkeypatch.setattr(corpus_pipeline, "STAGES", [*corpus_pipeline.STAGES[:-1], ("source mixing", mix)])
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    mixed = corpus_pipeline.run(spark, folder)
    assert mixed.columns[: len(docs.columns)] == docs.columns
    assert 0.8 * docs.count() < reached[0].count() < docs.where("text is not null").count()


def test_mix_holds_each_document_as_often_as_it_is_taken(spark):
    rows = [(i, "w " * (1 + i * 37 % 50), f"s{i % 3}") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    copies = {r.doc_id: r.copies for r in mix_sources(docs).collect()}
    mixed = corpus_pipeline.mix(spark, docs, "").collect()
    assert set(copies.values()) == {0, 1, 2}
    assert Counter(r.doc_id for r in mixed) == Counter(copies)
    assert len({(r.doc_id, r.copy) for r in mixed}) == len(mixed)


def test_stages_bear_repeated_rows_odd_names_and_no_rows(spark, tmp_path):
    words = [f"w{i}" for i in range(400)]
    rows = [(i, " ".join(words[i : i + 60]), "a", 1, 2) for i in range(0, 300, 5)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, size int, copy int")
    once = corpus_pipeline.deduplicate(spark, docs.union(docs), "")
    assert sorted(r.doc_id for r in once.collect()) == list(range(0, 300, 5))
    mixed = corpus_pipeline.mix(spark, docs.union(docs), "")
    assert mixed.columns == [*docs.columns, "copy_"] and 175 <= mixed.count() <= 185
    spark.createDataFrame([], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents(spark, ["a"]).limit(0), str(tmp_path)).count() == 0


def test_exact_duplicates_without_ids_or_with_a_repeated_id(spark):
    rows = [(None, "a"), (None, "a "), (None, "b"), (1, "b"), (2, "b"), (3, "c"), (3, "c"), (3, "d"), (2, "e"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    left = [(r.doc_id, (r.text or "").strip()) for r in corpus_pipeline.deduplicate(spark, docs, "").collect()]
    assert sorted(left, key=str) == sorted([(None, "a"), (1, "b"), (3, "c"), (3, "d"), (2, "e"), (None, "")], key=str)
