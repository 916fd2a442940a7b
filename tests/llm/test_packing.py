"""Packings hold every token once, stay near the least possible number, and ids equal the tokenizer's."""

import gc
import os
import pickle
import random
import weakref
import zlib

import numpy as np
from tokenizers import Tokenizer

from balancebook.llm.packing import crossover, evolve, first_packing, pack_documents
from balancebook.llm.tokens import Vocabulary, WordTokenizer

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD = ["", " ", "a\x1c!b\tc d", "é ́x", "ΟΔΟΣ Straße İstanbul ŉ", "it's 12,345 <|endoftext|>x <|end", "日本語 \U0001f600!", "\r\n\n x\x00y", "don'T"]


def test_ids_equal_the_tokenizer(spark):
    plain = Tokenizer.from_file(PATH)
    words = WordTokenizer(open(PATH, encoding="utf-8").read(), remembered=50)
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet")).select("text").limit(150).collect()
    for text in [*ODD, *(r.text or "" for r in docs), *(a + b for a in ODD for b in ODD)]:
        assert words.ids(text) == np.array(plain.encode(text, add_special_tokens=False).ids, "<u4").tobytes(), text


def test_tokenizer_goes_with_its_vocabulary():
    vocabulary = pickle.loads(pickle.dumps(Vocabulary(PATH, WordTokenizer)))
    tokenizer = weakref.ref(vocabulary.tokenizer)
    assert vocabulary.tokenizer is tokenizer()
    del vocabulary
    gc.collect()
    assert tokenizer() is None


def test_crossover_keeps_every_piece():
    rng = np.random.default_rng(1)
    lengths = rng.integers(1, 100, 300).tolist()
    a, b = (first_packing(lengths, 100, rng, x) for x in (0.0, 0.5))
    for packing in (a, b, crossover(lengths, 100, a, b, rng), evolve(lengths, 100, [a, b], rng, 30)):
        assert sorted(x for own in packing for x in own) == list(range(300))
        assert max(sum(lengths[x] for x in own) for own in packing) <= 100
    assert len(evolve(lengths, 100, [a, b], rng, 30)) <= min(len(a), len(b))


def test_sequences_are_gapless_and_few(spark):
    r = random.Random(4)
    rows = [(i, " ".join(r.choice(["alpha", "beta,", "Gamma9", "é"]) for _ in range(r.choice([0, 3, 40, 90, 300])))) for i in range(300)]
    rows += [(900, None), (900, None), (None, "x"), rows[3], (901, "word " * 5000)]
    plain = Tokenizer.from_file(PATH)
    out = pack_documents(spark.createDataFrame(rows, "doc_id long, text string").repartition(5), PATH, capacity=128).collect()
    expected = []
    for key, text in rows:
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 0]
        expected += [(key or -1, n, at, len(ids[at : at + 128]), zlib.crc32(np.array(ids[at : at + 128], "<u4").tobytes()))
                     for n, at in enumerate(range(0, len(ids), 128))]
    assert sorted((x.doc_id or -1, x.piece, x.start, x.length, x.ids_crc32) for x in out) == sorted((k if k != 0 else -1, *x) for k, *x in expected)
    sequences = {}
    for x in out:
        sequences.setdefault(x.sequence_id, []).append((x.offset, x.length))
    for own in sequences.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= 128
    assert len(sequences) <= 1.02 * sum(x.length for x in out) / 128 + 1


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), PATH).count() == 0


def test_words_seen_once_take_little_memory():
    with open(PATH, encoding="utf-8") as file:
        tokenizer = WordTokenizer(file.read())
    first = tokenizer.ids("some made up words")
    for start in range(0, 300_000, 5000):
        tokenizer.ids(" ".join(f"w{n}" for n in range(start, start + 5000)))
    assert len(tokenizer.recent) + len(tokenizer.older) < 220_000
    assert tokenizer.ids("some made up words") == first
