"""Removal of repeated passages on small made-up documents."""

import random

from balancebook.llm import repeated_passages as module
from balancebook.llm.repeated_passages import repeated_passages, without_repeats

SCHEMA = "doc_id long, text string, cuts_0 string"


def sentence(r, n):
    return " ".join(f"{r.choice('abcdefgh')}{r.randrange(10**6)}" for _ in range(n)).capitalize() + "."


def test_first_occurrence_stays_and_offsets_hold(spark):
    r = random.Random(5)
    passage = " ".join(sentence(r, 15) for _ in range(4))
    rows = []
    for i in range(30):
        own = [" ".join(sentence(r, 8) for _ in range(3)) for _ in range(2)]
        text = f"{own[0]} él{i}an {passage} {own[1]} Yes it is." if i % 3 == 1 else "\n".join(own) + " Yes it is."
        rows.append((i, text, "x"))
    texts = {i: t for i, t, _ in rows}
    docs = spark.createDataFrame(rows + [(90, None, None), (91, "", "x"), (92, " \n", "x")], SCHEMA)
    spans = repeated_passages(docs).collect()
    assert {s.doc_id for s in spans} == {i for i in range(30) if i % 3 == 1} - {1}
    for s in spans:
        assert texts[s.doc_id][s.start : s.start + s.length] == passage and s.first_doc_id == 1
    out = {row.doc_id: row.text for row in without_repeats(docs).collect()}
    assert out.keys() == {*texts, 90, 91, 92}
    for i, text in texts.items():
        assert out[i] == (text.replace(passage, "") if i % 3 == 1 and i != 1 else text)


def test_one_long_sentence_in_the_middle_of_lines(spark):
    r = random.Random(7)
    words = lambda n: " ".join(f"w{r.randrange(10**9)}" for _ in range(n))
    passages = [words(n) for n in (19, 20, 21, 33, 76)]
    rows = [(10 * i + j, f"{words(9)} {p} {words(9)}", "") for i, p in enumerate(passages) for j in range(3)]
    texts = {i: t for i, t, _ in rows}
    found = {s.doc_id: (texts[s.doc_id][s.start : s.start + s.length], s.n_words, s.first_doc_id)
             for s in repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {10 * i + j: (p, len(p.split()), 10 * i) for i, p in enumerate(passages) if i for j in (1, 2)}


def test_same_words_as_comparing_every_window(spark):
    r = random.Random(8)
    pool = [r.choice("abcdefgh") + str(r.randrange(60)) for _ in range(400)]
    texts = []
    for _ in range(60):
        parts = []
        for _ in range(r.randrange(1, 6)):
            at = r.randrange(380)
            parts += pool[at : at + r.randrange(1, 50)] * r.choice((1, 1, 1, 3))
        texts.append(parts)
    texts += [["la"] * 100, ["la"] * 45, ["la", "li", "lo"] * 30]
    first, expected = {}, set()
    for i, words in enumerate(texts):
        for at in range(len(words) - 19):
            doc, place = first.setdefault(tuple(words[at : at + 20]), (i, at))
            if doc != i or at - place >= 20:
                expected |= {(i, at + k) for k in range(20)}
    docs = spark.createDataFrame([(i, " ".join(words), "") for i, words in enumerate(texts)], SCHEMA).repartition(5)
    found = []
    for s in repeated_passages(docs).collect():
        before = " ".join(texts[s.doc_id])[: s.start].count(" ")
        found += [(s.doc_id, before + k) for k in range(s.n_words)]
    assert len(found) == len(set(found)) and set(found) == expected


def test_copies_repeated_rows_and_ids(spark):
    r = random.Random(6)
    text = " ".join(sentence(r, 12) for _ in range(5))
    other = " ".join(sentence(r, 12) for _ in range(5))
    docs = spark.createDataFrame([(3, text, ""), (3, text, ""), (5, text.upper(), ""), (7, other, ""), (7, text, ""), (None, other, "")], SCHEMA)
    out = sorted((row.doc_id or -1, row.text) for row in without_repeats(docs).collect())
    assert out == [(-1, other), (3, text), (3, text)]


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert repeated_passages(docs).count() == 0 and without_repeats(docs).columns == docs.columns


def test_bounded_tables_change_nothing(spark):
    r = random.Random(9)
    passages = [" ".join(f"w{r.randrange(10**9)}" for _ in range(n)) for n in (20, 31, 60)]
    docs = spark.createDataFrame([(i if i else None, f"{sentence(r, 9)} {r.choice(passages)} {sentence(r, 9)} {r.choice(passages)}", "") for i in range(30)]
                                 + [(40, None, ""), (41, "", "")], SCHEMA)
    order = ["doc_id", "start"]
    expected = repeated_passages(docs).orderBy(order).collect()
    assert len(expected) > 40 and repeated_passages(docs, most_bits=64).orderBy(order).collect() == expected


def test_frequent_and_other_passages_are_found_alike(spark, monkeypatch):
    r = random.Random(10)
    passages = [" ".join(f"w{r.randrange(10**9)}" for _ in range(n)) for n in (20, 31, 60)]
    docs = spark.createDataFrame([(i if i else None, f"{sentence(r, 9)} {r.choice(passages)} {sentence(r, 9)} {r.choice(passages)}", "") for i in range(30)], SCHEMA)
    found = []
    for share in (1, 40, 10**9):  # no key is frequent, some are, all are
        monkeypatch.setattr(module, "FREQUENT_SHARE", share)
        found.append(repeated_passages(docs).orderBy("doc_id", "start").collect())
    assert len(found[0]) > 20 and found[0] == found[1] == found[2]


def test_compared_units_move_once(spark, monkeypatch):
    # As with long tables, nothing is small enough to be sent to every task.
    monkeypatch.setattr(module, "SMALL_BYTES", -1)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        units = spark.createDataFrame([(i, 1, i % 3, i, False) for i in range(9)], "doc_id long, text_key long, digest long, word int, frequent boolean")
        placed = module._with_first_place(units)
        assert {(row.doc_id, row.kept.doc_id) for row in placed.collect()} == {(i, i % 3) for i in range(9)}
        seldom = placed._jdf.queryExecution().optimizedPlan().children().head().toString()
        assert "Window" in seldom and "Join" not in seldom
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
