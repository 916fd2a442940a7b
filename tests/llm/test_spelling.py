"""Near words equal those of a comparison of all pairs; forms, roots and counts follow their definitions."""

import random
import re
from collections import Counter

import pytest

from balancebook.llm.spelling import count_words, near_words, spelling_variants, stretches


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def made_up_words(r):
    words = {"".join(r.choice("abé") for _ in range(r.randint(1, 12))) for _ in range(300)}
    for word in list(words)[:150]:
        i = r.randrange(len(word))
        words |= {word[:i] + word[i + 1 :], word[:i] + "z" + word[i:], word[:i] + "ÿ" + word[i + 1 :]}
    return sorted(words - {""})


def test_near_words_equal_all_pairs(spark):
    words = made_up_words(random.Random(1))
    expected = {(a, b) for a in words for b in words if a < b and near(a, b)}
    found = near_words(spark.createDataFrame([(w,) for w in words], "word string").repartition(5)).collect()
    assert len(found) == len(expected) and {tuple(sorted(row)) for row in found} == expected


def test_variants_follow_their_definition(spark):
    r = random.Random(2)
    counts = {w: r.choice([1, 3, 3, 4, 6, 7, 13, 30, 200]) for w in made_up_words(r)}
    found = {row.word: row for row in spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()}
    known = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    assert set(found) == set(known)
    form, others = {}, {}
    for word, n in known.items():
        others[word] = sorted((x for x in known if near(word, x)), key=lambda x: (-known[x], x))
        form[word] = next((x for x in others[word][:1] if known[x] >= 2 * n), None)
    for word, row in found.items():
        root = word
        while form[root]:
            root = form[root]
        assert row.asDict() == {"word": word, "form": form[word], "root": root, "n": known[word], "n_near": len(others[word]),
                                "form_n": known.get(form[word])}
    assert len({row.root for row in found.values()}) < len(found)


def test_words_of_texts(spark):
    texts = ["Straße straße STRASSE, l'été 3×4 ÀB àb", None, "", "日本x\U0001f600y", "Ω one\x00two", "Word " * 300_000, "w" * 1_200_000 + " end"]
    expected = Counter()
    for text in texts:
        expected.update(re.findall("[A-Za-zÀ-ÿ]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")))
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int").repartition(3)
    assert {row.word: row.n for row in count_words(docs).collect()} == dict(expected)
    assert len(list(stretches(texts[5]))) == 2 and "".join(stretches(texts[6])) == texts[6]


def test_no_words(spark):
    assert spelling_variants(count_words(spark.createDataFrame([], "text string"))).count() == 0
    with pytest.raises(ValueError):
        spelling_variants(spark.createDataFrame([], "word string, n long"), ratio=1)
