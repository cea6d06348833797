"""The chain from documents to packed sequences on awkward tables."""

import random
from collections import Counter

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")

COLUMNS = "doc_id long, text string, lang string, source string, n_chars int, score string, kept int, copies int, copy int, n_words int"


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "en", s, None if t is None else len(t), "x", 1, 2, 3, 4) for i, t, s in rows], COLUMNS)


def invented_rows():
    """Invented sentences, long enough to pass the rules; some rows are null, empty, repeated or share an id."""
    rnd = random.Random(6)
    words = [rnd.choice("bcdfglmnprst") + rnd.choice("aeiou") + rnd.choice("lmnrst") + rnd.choice(["", "er", "ing", "o"]) for _ in range(400)]
    rows = [(i, " ".join(" ".join(rnd.choices(words, k=9)).capitalize() + "." for _ in range(8)), rnd.choice(["a", "b", None]))
            for i in range(120)]
    return rows + [rows[3], rows[3], (500, None, "a"), (501, "", "b"), (4, "Another text under a known id. " * 3, "a")]


def test_all_stages_take_clashing_columns_nulls_and_repeated_rows(spark):
    docs = documents(spark, invented_rows())
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, corpus_pipeline.materialize(stage(spark, docs, ""), "test")
        if name != "packing":
            assert docs.schema.simpleString() == before.schema.simpleString()
    assert docs.count() > 0 and {"doc_id", "sequence_id", "offset"} <= set(docs.columns)


def test_the_mix_takes_each_repeated_row_as_often_as_the_others(spark):
    rows = [(i, f"word{i} " * 30, "a") for i in range(10)] + [(1, "word1 " * 30, "a")] * 2
    taken = Counter(r["doc_id"] for r in corpus_pipeline.mix_sources(spark, documents(spark, rows), "").collect())
    assert taken[1] % 3 == 0 and max(taken[i] for i in taken if i != 1) <= 2 and taken[1] <= 6


def test_stages_take_a_table_without_rows(spark):
    docs = documents(spark, [])
    for _, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.materialize(stage(spark, docs, ""), "test")
    assert docs.count() == 0
