"""Packing as an exact round trip, and token ids against the whole tokenizer."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from vitrine.llm import packing

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

# Invented texts with unusual characters, and strings that are special tokens.
ODD_TEXTS = [
    "I'm a.b,c don't  É,é–, 'S it's",
    "a<|endoftext|>B <|STARTOFTEXT|> x",
    "ΑΣ Σ ﬁ ½    x \x1c y é É, K ñ...¿qué?",
    "naïve—word's 10,000$ __x__ ß İ",
    "́a 한국어 日本 🙂🙂 a🙂b",
    "é's é' x'll9'd",
    "",
    " \n\t",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(PATH)


def test_ids_are_those_of_the_whole_tokenizer(tokenizer):
    with open(PATH, encoding="utf-8") as f:
        by_words = packing.WordTokenizer(f.read())
    for text in ODD_TEXTS:
        assert by_words.encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_ids_of_random_characters(tokenizer):
    rng = random.Random(1)
    parts = [*"aAbé É×÷ßÿÀ'’.,;!019 \t\n½–—ñ́日本🙂İΣﬁ\x01\x00\x1c\xa0\x85µªº", "the", "of", "'s", "'LL", "<|", "|>", "ing"]
    by_words = packing.WordTokenizer(tokenizer.to_str())
    for _ in range(5000):
        text = "".join(rng.choices(parts, k=rng.randrange(14)))
        assert by_words.encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids, ascii(text)


def test_many_empty_texts_share_sequences(spark):
    pieces = packing.pack(spark.range(20_000).selectExpr("id AS doc_id", "'' AS text").coalesce(1), PATH, with_ids=False)
    lengths = [r["sum(length)"] for r in pieces.groupBy("sequence_id").sum("length").collect()]
    # Pools close by their number of pieces, so each may leave a sequence partly empty.
    assert sum(lengths) == 20_000 and len(lengths) <= 12


def test_every_token_lies_in_one_piece(spark, tokenizer):
    rng = random.Random(2)
    texts = [None, *ODD_TEXTS, "word " * 2047, "word " * 4095, "ab cd " * 9000]
    texts += [" ".join(rng.choices("the of and to in is was for".split(), k=rng.randint(1, 3000))) for _ in range(60)]
    rows = [(i if i != 3 else None, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)
    pieces = packing.pack(docs, PATH).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert len(p.ids) == p.length
        assert zlib.crc32(np.array(p.ids, "<u4").tobytes()) == p.ids_crc32
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    assert set(by_doc) == {r[0] for r in rows}
    for i, text, _ in rows:
        own = sorted(by_doc[i], key=lambda p: p.start)
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [packing.END_ID]
        assert [x for p in own for x in p.ids] == want
        assert all(p.doc_tokens == len(want) for p in own)
    for own in by_sequence.values():
        end = 0
        for p in sorted(own, key=lambda p: p.offset):
            assert p.offset == end
            end += p.length
        assert end <= packing.SEQUENCE_TOKENS
    tokens = sum(p.length for p in pieces)
    # Each of the three partitions may leave one window's worth of room and a little more.
    assert len(by_sequence) * packing.SEQUENCE_TOKENS <= 1.02 * tokens + 3 * 2 * packing.SEQUENCE_TOKENS


def test_windows_are_nearly_equal():
    rng = random.Random(4)
    sizes = [rng.randint(1, 2000) for _ in range(300)] + [20] * 400
    window, sums = packing.even_windows(sizes, 60)
    assert np.bincount(window, sizes, 60).tolist() == sums.tolist()
    assert sums.max() - sums.min() <= 60


def test_windows_grow_until_they_fit():
    pool = [(i, 0, 1500) for i in range(7)]
    packed = packing.pack_pool(pool, 2048)
    assert all(sum(p[2] for p in own) <= 2048 for own in packed)
    assert sum(p[2] for own in packed for p in own) == 7 * 1500


def test_empty_table(spark):
    assert packing.pack(spark.createDataFrame([], "doc_id long, text string"), PATH).collect() == []
