"""Measures, tokens and counts of texts against plain Python."""

import random
import re
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from viewhouse.llm import rule_ledger
from viewhouse.llm.grammar_files import LEAST_USES, compress, expand, expansion_lengths, read_documents, read_one, write_shards
from viewhouse.llm.textblocks import text_blocks
from viewhouse.llm.tokens import encoder, tokenizer_path, with_end_ids
from viewhouse.llm.unigram_counts import UnigramVocabulary, token_counts
from viewhouse.session import scratch_path

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Invented texts with odd white space, marks, scripts and repeats
ODD = [None, "", " ", "\n\n", "a", "A a\na a\n\na a", "x " * 60, "é́ ñ b　c", "中文 字", "it's <|endoftext|> 12 34", "a<|endoftext|><|startoftext|> b <|endof", "text|> c",
       "one two three four five six seven eight nine " * 3, "w" * 3000, "line one\nline one\n line one\n"]


def random_texts(n, letters=" \n\tab,.'é#$1中"):
    rnd = random.Random(4)
    return ["".join(rnd.choice(letters) for _ in range(rnd.randint(0, 60))) for _ in range(n)]


def plain_measures(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    times = Counter(windows)
    covered = {j for i, w in enumerate(windows) if times[w] > 1 for j in range(i, i + 8)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return {"n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
            "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(covered)}


def test_measures_equal_plain_python(spark):
    texts = ODD + random_texts(300)
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, n_words long")
    for row in rule_ledger.ledger(docs, ["doc_id"]).collect():
        expected = plain_measures(texts[row.doc_id])
        assert {k: row[k] for k in expected} == expected
        assert bool(row.failures & 1) == (row.n_words < 20)


def test_ablations_count_what_only_one_rule_rejects(spark):
    entries = spark.createDataFrame([(0,), (1,), (1,), (3,), (2,), (64,)], "failures long")
    found = {r.rule: (r.n_failed, r.n_only) for r in rule_ledger.ablations(entries, "base").collect()}
    assert found == {"few_words": (3, 2), "repeated_windows": (2, 1)}


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_encoding_whole_texts(name):
    texts = ODD + random_texts(500)
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    for first, end, block in text_blocks(pa.array(texts), 2000):
        ids, offsets = with_end_ids(*encoder(tokenizer_path(name)).encode(block), 7)
        for i in range(first, end):
            expected = tokenizer.encode(texts[i] or "", add_special_tokens=False).ids + [7]
            assert ids[offsets[i - first]:offsets[i - first + 1]].tolist() == expected


def best_split(vocabulary, word):
    """Plain forward pass over one word, scoring every substring."""
    scores = dict(zip(vocabulary.codes.tolist(), vocabulary.scores.tolist()))
    data, best = b" " + word.encode(), {0: (0, 0)}
    for end in range(1, len(data) + 1):
        options = []
        for start in range(end):
            if start not in best:
                continue
            piece, code = data[start:end], 0
            for byte in piece:
                code = (code * 0x100000001B3 + byte + 1) % 2**64
            if code in scores:
                options.append((best[start][0] + scores[code], -best[start][1] - 1))
            elif len(piece) == 1 and piece[0] < 128 or len(piece) > 1 and piece[0] >= 0xC0 and all(b & 0xC0 == 0x80 for b in piece[1:]) \
                    and (end == len(data) or data[end] & 0xC0 != 0x80):
                options.append((best[start][0] + vocabulary.unknown * 4096 - len(piece), -best[start][1] - len(piece)))
        if options:
            score, tokens = max(options)
            best[end] = (score, -tokens)
    return best[len(data)][1]


def test_trie_counts_equal_word_by_word_counts(spark):
    path = tokenizer_path("piece_bpe_32k.model")
    vocabulary = UnigramVocabulary(path)
    texts = ODD[:11] + random_texts(60, " abcdefghinorstéü中\U0001f600") + ["international internal interns Straße"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in token_counts(docs, ["doc_id"], path).collect():
        words = WORD.findall(texts[row.doc_id] or "")
        assert (row.n_words, row.n_tokens) == (len(words), sum(best_split(vocabulary, w) for w in words))
    assert sentencepiece.SentencePieceProcessor(model_file=path).get_piece_size() == 32000


def test_long_words_are_counted_like_short_ones():
    vocabulary = UnigramVocabulary(tokenizer_path("piece_bpe_32k.model"))
    rnd = random.Random(8)
    for length in (150, 250):
        word = "".join(rnd.choice("abcdefghinorst\u00e9\u00fc\u4e2d\U0001f600") for _ in range(length))
        data = np.frombuffer(word.encode(), np.uint8)
        assert vocabulary.count_words(data, np.array([0]), np.array([len(data)])).tolist() == [best_split(vocabulary, word)]
    begun = time.process_time()
    data = np.frombuffer(bytes(rnd.choice(b"abcdefghijklmnopqrstuvwxyz0123456789") for _ in range(1_000_000)), np.uint8)
    assert 200_000 < vocabulary.count_words(data, np.array([0]), np.array([len(data)]))[0] < 1_000_000
    assert time.process_time() - begun < 20


def test_grammar_round_trip():
    rng = np.random.default_rng(1)
    for ids in (np.zeros(0, np.uint32), np.full(999, 5, np.uint32), rng.integers(0, 9, 5000).astype(np.uint32)):
        sequence, rules, first = compress(ids, 2)
        assert (expand(sequence, rules, first) == ids).all()
        assert expansion_lengths(rules, first).tolist() == [len(expand(np.array([first + i], np.uint32), rules, first))
                                                           for i in range(len(rules))]
    assert len(compress(np.full(999, 5, np.uint32), 2)[0]) < 100


def test_no_frequent_pair_is_left():
    rng = np.random.default_rng(2)
    passage = rng.integers(3, 5000, 300)
    ids = np.concatenate([np.append(passage, [5000 + i, 2]) for i in range(40)]).astype(np.uint32)
    sequence, rules, first = compress(ids, 2)
    assert (expand(sequence, rules, first) == ids).all()
    pairs = Counter((a, b) for a, b in zip(sequence.tolist(), sequence[1:].tolist()) if 2 not in (a, b))
    assert max(pairs.values()) < LEAST_USES
    assert len(sequence) == 40 * 3  # the passage, its number and the end


def test_shards_give_back_every_document(spark):
    texts = ODD + random_texts(100) + ["the same words again and again"] * 40
    docs = spark.createDataFrame([(3 * i, t) for i, t in enumerate(texts)], "doc_id long, text string").repartition(5)
    path = scratch_path(spark, "shards")
    write_shards(docs, path, tokenizer_path("word_bpe_49k.json"), 2)
    shards = spark.read.parquet(path)
    tokenizer = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    start, found = 0, {r.doc_id: r for r in read_documents(shards).collect()}
    for i, text in enumerate(texts):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], np.uint32)
        row = found[3 * i]
        assert (row.start, row.n_tokens, bytes(row.ids)) == (start, len(ids), ids.tobytes())
        start += len(ids)
    shard = next(r.asDict() for r in shards.collect() if 30 in np.frombuffer(r.doc_ids, np.int64))
    assert read_one(shard, 30).tobytes() == bytes(found[30].ids)
