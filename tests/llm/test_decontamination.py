"""Benchmark hits against a search of every window, on made-up texts."""

import random

from balancebook.llm.decontamination import benchmark_hits, without_benchmark


def shingles(words):
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def brute(docs, items):
    weight = lambda s: sum(min(sum(map(len, x)), 255) for x in s)
    hits = set()
    for d, text in docs:
        words = (text or "").lower().split()
        for i, item in items:
            own = (item or "").lower().split()
            for start in range(max(len(words) - len(own), 0) + 1 if len(own) >= 5 else 0):
                window = shingles(words[start : start + len(own)])
                if window and weight(window & shingles(own)) >= 0.8 * weight(window | shingles(own)):
                    hits.add((d, i))
    return hits


def test_hits_equal_all_windows(spark):
    r = random.Random(2)
    word = lambda: r.choice("abcdefg") * r.randrange(1, 4) + str(r.randrange(60))
    items = [(i, " ".join(word() for _ in range(r.choice([4, 5, 6, 20, 40])))) for i in range(25)] + [(90, None), (91, ""), (3, "a b")]
    docs = []
    for d in range(120):
        words = [word() for _ in range(r.choice([0, 3, 50, 200]))]
        if d % 2:
            part = r.choice(items[:25])[1].split()
            if d % 4 == 1 and len(part) > 30:
                part[r.choice([0, 1, -1, 20])] = "changed"
            at = r.randrange(len(words) + 1)
            words[at:at] = part
        docs.append((d, r.choice([" ", "\n", "\t "]).join(words).upper() if d % 3 else " " + " ".join(words)))
    docs += [(200, None), (201, ""), docs[5], docs[5]]
    table = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "'clash' as item_id", "1 as text_key")
    benchmark = spark.createDataFrame(items, "item_id long, text string").selectExpr("*", "'clash' as doc_id")
    rows = benchmark_hits(table, benchmark).collect()
    expected = brute(docs, items)
    assert len(expected) > 40 and len(rows) == len(expected)
    assert {(x.doc_id, x.item_id) for x in rows} == expected
    clean = [d for d, _ in docs if d not in {x for x, _ in expected}]
    assert sorted(x.doc_id for x in without_benchmark(table, benchmark).collect()) == sorted(clean)
    assert without_benchmark(table, benchmark.limit(0)).count() == len(docs)
    assert benchmark_hits(table.limit(0), benchmark).count() == 0
