"""Cross-parsing against a plain search for longest matches, and held-out accuracy."""

import os
import random

import numpy as np
from pyspark.sql import functions as F

from balancebook.llm.language_id import identify_languages, language_samples, phrase_steps, rare_steps
from balancebook.llm.samples import held_out


def test_automaton_finds_longest_matches():
    r = random.Random(1)
    for width in [5, 2, 1] * 10:
        sample = [r.randrange(3) for _ in range(60)]
        text = [r.randrange(4) for _ in range(80)]
        steps, rare = phrase_steps(np.array(sample), width)
        state, phrases = 0, 1
        for c in text:
            step = int(steps[state * width + c] if c < width else rare_steps(rare, np.array([state]), np.array([c]))[0])
            state, phrases = step >> 1, phrases + (step & 1)
        expected, at = 0, 0
        inside = lambda x: any(sample[i : i + len(x)] == x for i in range(len(sample)))
        while at < len(text):
            at += text[at] == 3  # an unknown symbol opens a phrase and the next match goes on with it
            n = 0
            while at + n < len(text) and inside(text[at : at + n + 1]):
                n += 1
            expected, at = expected + 1, at + n
        assert phrases - expected in (0, 1)  # an unknown first symbol closes an empty phrase


def test_held_out_accuracy(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    out = identify_languages(docs, language_samples(docs)).where(held_out() & F.col("lang").isNotNull() & (F.length("text") > 100))
    right, n = out.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert n > 100 and right > 0.97


def test_languages_that_share_a_large_alphabet(spark):
    r = random.Random(3)
    letters = [chr(0x4E00 + i) for i in range(1500)]
    words = {name: ["".join(r.sample(letters, 2)) for _ in range(1500)] for name in ("x", "y")}
    samples = tuple((name, "".join(r.choices(words[name], k=10_000))) for name in words)
    rows = [(i, "".join(r.choices(words["xy"[i % 2]], k=8)), "xy"[i % 2]) for i in range(200)]
    out = identify_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"), samples).collect()
    assert sum(row.lang == row.lang_pred for row in out) > 195


def test_odd_texts(spark):
    rows = [(1, "the cat and the dog", "en"), (2, "der hund und die katze", "de"), (3, None, "en"), (4, "", None), (5, "12 !?", "de"),
            (None, "the dog", None), (6, "the dog " * 5000, None), (7, "日本", None), (6, "der Hund", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("score", F.lit("clash"))
    samples = (("de", "der hund und die katze"), ("en", "the cat and the dog"))
    out = sorted(((r.doc_id or 0, r.lang_pred) for r in identify_languages(docs, samples).collect()))
    assert out[:6] == [(0, "en"), (1, "en"), (2, "de"), (3, "und"), (4, "und"), (5, "und")]
    assert out[6:8] == [(6, "de"), (6, "en")] and out[8][1] in ("de", "en")
    assert {r.lang_pred for r in identify_languages(docs, ()).collect()} == {"und"}
    assert identify_languages(docs.limit(0), language_samples(docs.limit(0))).count() == 0


def test_a_worker_drops_the_parsers_with_their_stage(spark):
    docs = spark.createDataFrame([(i, "some words to read") for i in range(50)], "doc_id long, text string").repartition(8)
    assert identify_languages(docs, (("de", "worte zum lesen " * 20), ("en", "words to read " * 20))).where("lang_pred = 'en'").count() == 50

    def left(batches):
        import gc

        import pyarrow as pa

        from balancebook.llm.language_id import Parsers

        for _ in batches:
            yield pa.RecordBatch.from_arrays([pa.array([sum(isinstance(x, Parsers) for x in gc.get_objects())])], ["n"])

    assert {row.n for row in docs.mapInArrow(left, "n long").collect()} == {0}
