"""The shingle join against all pairs of small made-up corpora."""

import random
import re

import numpy as np
from pyspark.sql import functions as F

from balancebook.llm.shingle_join import near_copy_groups, one_per_group, pack_set, signature, unpack_set


def brute(rows, words, percent):
    sets = []
    for _, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(w[i : i + words]) for i in range(len(w) - words + 1)} if len(w) >= words else {tuple(w)} - {()})
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            common = len(sets[i] & sets[j])
            if common and 100 * common >= percent * len(sets[i] | sets[j]):
                root[find(i)] = find(j)
    smallest = {}
    for i, (key, _) in enumerate(rows):
        smallest[find(i)] = min(key, smallest.get(find(i), key))
    return sorted((rows[i][0], len(sets[i]), smallest[find(i)]) for i in range(len(rows)))


def corpus(seed, n=220):
    r = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)] + ["Über", "ÉTÉ", "x y"]
    bases = [[r.choice(vocabulary) for _ in range(r.choice([1, 2, 3, 5, 12, 60, 150]))] for _ in range(14)]
    line = [r.choice(vocabulary) for _ in range(12)]
    rows = []
    for i in range(n):
        text = list(r.choice(bases) if r.random() < 0.8 else [r.choice(vocabulary) for _ in range(40)])
        for _ in range(r.choice([0, 0, 1, 1, 2, 3, 6])):
            text[r.randrange(len(text))] = r.choice(vocabulary)
        if r.random() < 0.3:
            text = line + text
        rows.append((i * 7 % n, r.choice([" ", "\n", " \t"]).join(text).upper() if i % 9 == 0 else " ".join(text)))
    return rows + [(n, None), (n + 1, ""), (n + 2, " \n "), (n + 3, "one"), (n + 4, "ONE"), rows[0], rows[0]]


def test_groups_equal_all_pairs(spark):
    for seed, words, percent in ((1, 3, 90), (2, 5, 70)):
        rows = corpus(seed)
        docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("token", F.lit("extra"))
        out = near_copy_groups(docs.repartition(5), words, percent)
        assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in out.collect()) == brute(rows, words, percent)


def test_empty_table(spark):
    assert near_copy_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_one_document_of_each_group_stays(spark):
    rows = corpus(4)
    docs = spark.createDataFrame(rows + [(None, "alone and without an id"), (None, None)], "doc_id long, text string").withColumn("kept_doc", F.lit(1))
    out = one_per_group(docs, 5, 80)
    assert out.columns == docs.columns
    kept = {key for key, _, component in brute(rows, 5, 80) if key == component}
    assert sorted(-1 if r.doc_id is None else r.doc_id for r in out.collect()) == [-1, -1, *sorted(kept)]


def test_near_copies_without_ids(spark):
    words = [f"w{i}" for i in range(60)]
    texts = [" ".join(words), " ".join(words[:-1]), " ".join(words[1:]), "another text of its own"]
    docs = spark.createDataFrame([(None, t) for t in texts + texts[:1]], "doc_id long, text string").repartition(4)
    out = [row.text for row in one_per_group(docs).collect()]
    assert len(out) == 2 and texts[3] in out


def test_signatures_never_differ_more_than_the_sets():
    rng = np.random.default_rng(5)
    for size in (0, 1, 40, 900, 20_000):
        a = np.unique(rng.integers(0, 2**63, size).astype(np.uint64))
        b = np.unique(np.concatenate([a[size // 10 :], rng.integers(0, 2**63, size // 20 + 1).astype(np.uint64)]))
        bits = int(np.bitwise_count(signature(a) ^ signature(b)).sum())
        assert bits <= len(np.setxor1d(a, b))
        assert not (signature(a) ^ signature(a[::-1])).any()


def test_packed_sets_keep_their_size_prefix_and_overlap():
    tokens = np.unique(np.random.default_rng(7).integers(0, 1 << 63, 1000, dtype=np.uint64))
    one, other = tokens[:700], tokens[300:]
    packed = unpack_set(pack_set(one, one[5:25][::-1]))
    assert len(packed) == 700 and set(packed[:20]) == set(one[5:25] >> np.uint64(16))
    assert set(packed) & set(unpack_set(pack_set(other, other[:9]))) == set(tokens[300:700] >> np.uint64(16))
