"""Packing: token ids as the tokenizer gives them, full sequences, and few of them."""

import json
import math
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from parcelflow.llm import packing
from parcelflow.llm.packing import WordTokenizer, default_tokenizer, pack_documents, packing_plan, packing_report


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(default_tokenizer())


def check(rows, pieces, tokenizer, capacity):
    """Pieces and their places; returns the number of sequences."""
    expected = []
    for doc, text in rows:
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        for i, at in enumerate(range(0, len(ids), capacity)):
            own = ids[at : at + capacity]
            expected.append((doc, i, at, len(own), zlib.crc32(own.tobytes())))
    assert sorted((p[:5] for p in pieces), key=str) == sorted(expected, key=str)
    sequences = defaultdict(list)
    for p in pieces:
        sequences[p[5]].append((p[6], p[3]))
    for own in sequences.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= capacity
    return len(sequences)


def test_words_have_the_ids_of_whole_texts(tokenizer):
    rng, words = random.Random(4), WordTokenizer(tokenizer.to_str())
    parts = ["The", "it's", "x'll'd", "don’t", "≠", "é", "İI", "Σας", "3.14", "a\x01b", " ", " ", "<|x|>", "日本", "ﬁ", "''", "&&&", "«É»", "e\u0301a", "<", "\u0338", "Über-9", "\x85", "\x1c"]
    for _ in range(500):
        text = "".join(rng.choice(parts) + rng.choice(["", " ", "\n", "\t "]) for _ in range(12))
        assert np.frombuffer(words.ids(text.encode()), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_letters_that_fall_apart(tokenizer):
    """Letters that normalising parts from their marks, which then join the punctuation behind them."""
    words, rng = WordTokenizer(tokenizer.to_str()), random.Random(9)
    texts = ["पे\u095c,", "\ufb2a.", "(\u0130)", "x\u0958-\u0958!", "e\u0301,", "\u212b;\u0344"]
    letters = [chr(c) for c in range(0x80, 0x11000) if not 0xD800 <= c < 0xE000]
    texts += ["".join(rng.choice([rng.choice(letters), rng.choice("aZ9,.(-\u0301")]) for _ in range(6)) for _ in range(40_000)]
    texts += ["".join(rng.choices(letters[:0x200], k=4)) for _ in range(20_000)]
    for text in texts:
        assert np.frombuffer(words.ids(text.encode()), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, ascii(text)


def test_other_tokenizers(tokenizer):
    rules = json.loads(tokenizer.to_str())
    rules["normalizer"]["normalizers"].pop()  # keeps capitals
    own = Tokenizer.from_str(json.dumps(rules))
    text = "Two WORDS, 12 İ's"
    assert np.frombuffer(WordTokenizer(own.to_str()).ids(text.encode()), "<u4").tolist() == own.encode(text, add_special_tokens=False).ids
    with pytest.raises(ValueError):
        WordTokenizer(Tokenizer.from_file(default_tokenizer().replace("word_bpe_49k", "byte_bpe_50k")).to_str())


def test_small_sequences(spark, tokenizer, monkeypatch):
    monkeypatch.setattr(packing, "RANK_TOKENS", 500)
    rng = random.Random(8)
    rows = [(i, " ".join(["word"] * rng.randrange(90))) for i in range(400)]
    rows += [(None, None), (None, ""), (3, rows[3][1]), (3, rows[3][1]), (7, "long " * 20_000)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, length string")
    got = pack_documents(docs, capacity=64).collect()
    n = check(rows, [(r.doc_id, r.piece, r.start, r.length, zlib.crc32(r.ids), r.sequence_id, r.offset) for r in got], tokenizer, 64)
    assert n <= 1.02 * math.ceil(sum(r.length for r in got) / 64) + 1
    assert pack_documents(docs.limit(0)).count() == 0


def test_plan_is_close_to_the_fewest_sequences():
    rng = np.random.default_rng(1)
    sizes = np.minimum(rng.lognormal(6, 1.2, 50_000).astype(int) + 1, 4096)
    plan = packing_plan(np.bincount(sizes, minlength=4097), 4096)
    assert plan[:, 2].sum() == len(sizes)
    n = max(row[3] + row[2] for row in plan)
    assert n <= 1.002 * math.ceil(sizes.sum() / 4096)


def test_report_over_tables(spark, tables, tokenizer):
    rows = [tuple(r) for r in spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()]
    got = packing_report(spark, tables).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
    pieces = [tuple(r) for r in got.collect()]
    assert check(rows, pieces, tokenizer, 4096) <= 1.01 * math.ceil(sum(p[3] for p in pieces) / 4096) + 1
