"""Manifest, ranked search and removal of repeats against plain versions, with small invented rows."""

import math
import random
import re
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from viewhouse.llm.merkle_manifest import folded, leaf_digest, merkle_manifest, proof_digest
from viewhouse.llm.repeated_passages import FIRST, LATER, ONCE, SuffixFamily, remove_repeated_passages
from viewhouse.llm.term_tree import ranked_documents

import numpy as np


def digest(text):
    return sha256(text.encode()).hexdigest()


def plain_tree(leaves):
    """Root of a list of digests, and what each is put between on its way up."""
    steps, level, below = [[] for _ in leaves], list(leaves), [[i] for i in range(len(leaves))]
    while len(level) > 1:
        for i in range(len(level)):
            first = i - i % 2
            around = ("".join(level[first:i]), "".join(level[i + 1 : first + 2]))
            for leaf in below[i]:
                steps[leaf].append(around)
        level = [digest("".join(level[i : i + 2])) for i in range(0, len(level), 2)]
        below = [sum(below[i : i + 2], []) for i in range(0, len(below), 2)]
    return level[0], steps


def manifest_of(spark, rows):
    """Rows of ``id, lang, text`` with their manifest; other columns have names that the code uses itself."""
    docs = spark.createDataFrame([(*row, "x", 1) for row in rows], "id long, lang string, text string, tree string, n int")
    leaves = docs.withColumn("leaf", leaf_digest(F.col("id"), F.col("lang"), F.col("text")))
    return merkle_manifest(leaves, "lang", ["id"])


def test_manifest_equals_a_plain_tree(spark):
    rnd = random.Random(1)
    # the group "b" is larger than a run, and one group has a single leaf; equal rows and nulls occur
    rows = [(i, "b", f"text {i}") for i in range(4099)] + [(i, rnd.choice([None, "", "a", "é"]), None if i % 9 == 0 else "t" * i)
                                                          for i in range(60)] + [(7, "one", "x"), (None, "a", "x"), (5, "a", "same"), (5, "a", "same")]
    rnd.shuffle(rows)
    found = manifest_of(spark, rows).select(
        "id", "lang", "text", "leaf", "subroot", "root", folded(F.col("leaf"), F.col("proof")).alias("folded"),
        proof_digest(F.col("proof")).alias("proof"), "tree", "n").collect()

    def leaf(row):
        return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))

    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = []
    for name in names:
        groups[name].sort(key=lambda row: (row[0] is not None, row[0] or 0, leaf(row)))
        trees.append(plain_tree([leaf(row) for row in groups[name]]))
    root, above = plain_tree([subroot for subroot, _ in trees])
    expected = [(*row, leaf(row), subroot, root, root, digest("".join(a + b for a, b in steps + upper)), "x", 1)
                for name, (subroot, below), upper in zip(names, trees, above) for row, steps in zip(groups[name], below)]
    assert Counter(map(tuple, found)) == Counter(expected)


def test_manifest_finds_a_changed_row_and_takes_tables_without_rows_or_with_one(spark):
    rows = manifest_of(spark, [(i, "a", "x") for i in range(5)])
    changed = leaf_digest(F.col("id"), F.col("lang"), F.when(F.col("id") == 3, "y").otherwise(F.col("text")))
    found = rows.select("id", (folded(changed, F.col("proof")) == F.col("root")).alias("right")).collect()
    assert {row["id"] for row in found if not row["right"]} == {3}
    assert manifest_of(spark, []).collect() == []
    single = manifest_of(spark, [(1, None, None)]).first()
    assert single["leaf"] == single["subroot"] == single["root"] == digest("1:1--") and single["proof"] == []


def test_suffix_family_keeps_few_levels_and_marks_every_repeat():
    rng, family = np.random.default_rng(2), SuffixFamily()
    prints = rng.integers(0, 6000, 8000).astype(np.uint64)
    for at in range(0, 8000, 250):
        family.add(prints[at : at + 250])
    uses = Counter(prints.tolist())
    assert [m == ONCE for m in family.marks[:8000]] == [uses[p] == 1 for p in prints.tolist()]
    firsts = Counter(prints[family.marks[:8000] == FIRST].tolist())
    assert firsts == {p: 1 for p, n in uses.items() if n > 1} and LATER in family.marks
    assert len(family.levels) < 10


@pytest.mark.parametrize("length", [5, 40, 200])
def test_repeats_equal_comparing_all_strings(spark, length):
    rnd = random.Random(length)
    passages = ["".join(rnd.choice("abé \n") for _ in range(n)) for n in (length, length + 1, 3 * length, 700)]
    texts = [None, "", "short", "x" * (length - 1), "y" * (3 * length), "z" * length, passages[3], passages[3]]
    for _ in range(150):
        parts = [rnd.choice(passages)[rnd.randrange(3) :] if rnd.random() < 0.4 else
                 "".join(rnd.choice("abcdefghijklmnop") for _ in range(rnd.randrange(2 * length))) for _ in range(4)]
        texts.append("".join(parts))
    docs = spark.createDataFrame([(i % 150, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, block string")
    found = remove_repeated_passages(docs.repartition(5), length=length).collect()
    data = [(i % 150, (t or "").encode()) for i, t in enumerate(texts)]
    uses = Counter(b[p : p + length] for _, b in data for p in range(len(b) - length + 1))
    expected = []
    for doc, b in data:
        gone = {x for p in range(len(b) - length + 1) if uses[b[p : p + length]] > 1 for x in range(p, p + length)}
        starts = [x for x in sorted(gone) if x - 1 not in gone]
        ends = [x + 1 for x in sorted(gone) if x + 1 not in gone]
        expected.append((doc, len(b), tuple(zip(starts, ends)), bytes(y for x, y in enumerate(b) if x not in gone)))
    got = [(r["doc_id"], r["n_bytes"], tuple(map(tuple, r["spans"])), bytes(r["kept"])) for r in found]
    assert Counter(got) == Counter(expected)


def test_repeats_in_a_table_without_rows(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def plain_ranks(docs, items, top):
    def terms(text):
        lower = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
        return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(lower)))

    held = [(i, terms(text)) for i, text in docs]
    holding = Counter(term for _, found in held for term in found)
    n_docs, n_all = sum(1 for _, found in held if found), sum(found.total() for _, found in held)
    out = []
    for item, text in dict.fromkeys(items):
        ranked = []
        for i, found in held:
            m = 25 + 75 * found.total() * n_docs // max(n_all, 1)
            score = sum(n * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1)))
                        * (10**9 * found[t] // (1000 * found[t] + 8 * m)) for t, n in terms(text).items())
            if score > 0:
                ranked.append((-score, i))
        out += [(item, k + 1, i, -score) for k, (score, i) in enumerate(sorted(ranked)[:top])]
    return sorted(out, key=str)


def test_ranked_documents_equal_scoring_every_document(spark):
    rnd = random.Random(4)
    words = [f"w{i}" for i in range(60)] + ["É", "x-y", "A", "a", "ü1"]
    docs = [(i, " ".join(rnd.choices(words, weights=range(1, 66), k=rnd.choice([1, 5, 30, 200])))) for i in range(900)]
    docs += [(1000 + i, docs[3][1]) for i in range(100)] + [(2000, None), (2001, ""), (2002, "- !"), (3, docs[3][1])]
    items = [("a", docs[3][1]), ("a", docs[3][1]), ("b", "w1 W1 w1 w2"), ("c", None), ("d", ""), ("e", "unheard"), (None, "é"), ("f", "a x")]
    found = ranked_documents(spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, score int").repartition(3),
                             spark.createDataFrame([(*i, 0) for i in items], "item_id string, text string, rank int"), top=7)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=str) == plain_ranks(docs, items, 7)


def test_ranked_documents_of_tables_without_rows(spark):
    none, some = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "doc_id long, text string")
    nothing, item = spark.createDataFrame([], "item_id string, text string"), spark.createDataFrame([("x", "a")], "item_id string, text string")
    assert ranked_documents(none, item).collect() == ranked_documents(some, nothing).collect() == []
