"""Windows hold every token once, almost without padding; levels follow the sum of squares; ids equal the tokenizer's."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from balancebook.llm.online_packing import Piece, Windows, pack_online
from balancebook.llm.tokens import ByteTokenizer

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD = ["", " ", "a\x1c!b\tc  d", "é ́x", "it's 12,345 <|endoftext|>x <|end", "日本語 \U0001f600!", "\r\n\n x\x00y  ", "don'T  \n stop", "x" * 3000]


def test_ids_equal_the_tokenizer(spark):
    plain = Tokenizer.from_file(PATH)
    definition = open(PATH, encoding="utf-8").read()
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet")).select("text").limit(150).collect()
    for tokenizer in (ByteTokenizer(definition), ByteTokenizer(definition, stretch=20)):
        for text in [*ODD, *(r.text or "" for r in docs), *(a + b for a in ODD for b in ODD)]:
            assert tokenizer.ids(text).tolist() == plain.encode(text, add_special_tokens=False).ids, text


def test_levels_minimise_the_sum_of_squares():
    r = random.Random(3)
    capacity = 40
    windows = Windows(capacity)
    for _ in range(3000):
        length = r.choice([3, 7, 7, 11, 19, 23, 39])
        counts = windows.counts.copy()

        def squares(level):
            after = counts.copy()
            after[level] -= bool(level)
            if level + length < capacity:
                after[level + length] += 1
            return int((after**2).sum())

        choices = {h: squares(h) for h in range(capacity - length + 1) if h == 0 or counts[h]}
        assert choices[windows.best_level(length)] == min(choices.values())
        list(windows.add(Piece(None, length, 0, np.ones(length, "<u4"))))


@pytest.mark.parametrize("max_open", [4096, 3])
def test_every_token_lies_in_one_place(spark, max_open):
    r = random.Random(4)
    rows = [(i, " ".join(r.choice(["alpha", "beta,", "Gamma9", "é"]) for _ in range(r.choice([0, 3, 40, 90, 300])))) for i in range(300)]
    rows += [(900, None), (900, None), (None, "x"), rows[3], (901, "word " * 5000)]
    docs = spark.createDataFrame([(*row, 1) for row in rows], "doc_id long, text string, offset int")
    out = pack_online(docs.repartition(3), PATH, capacity=128, max_open=max_open).collect()
    plain = Tokenizer.from_file(PATH)
    expected = sorted((i if i is not None else -1, n, int(x)) for i, text in rows
                      for n, x in enumerate([*plain.encode(text or "", add_special_tokens=False).ids, 0]))
    assert sorted((x.doc_id if x.doc_id is not None else -1, x.start + n, int(v))
                  for x in out for n, v in enumerate(np.frombuffer(x.ids, "<u4"))) == expected
    windows = {}
    for x in out:
        assert x.length == len(x.ids) // 4 > 0
        windows.setdefault(x.sequence_id, []).append((x.offset, x.length))
    for own in windows.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= 128 and at & (at - 1) == 0
    if max_open > 3:  # few documents are cut that a window could hold
        short = [x for x in out if x.doc_tokens < 128]
        assert len(short) < 1.2 * len({(x.doc_id, x.doc_tokens) for x in short})


def test_empty_table(spark):
    assert pack_online(spark.createDataFrame([], "doc_id long, text string"), PATH).count() == 0
