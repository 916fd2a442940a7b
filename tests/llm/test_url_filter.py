"""Rules, URL parts and the classifier on made-up URLs."""

from balancebook.llm.queries import url_verdicts
from balancebook.llm.url_filter import judge_urls

RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def judged(spark, urls, rules=RULES):
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    return {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, rules).collect()}


def test_longest_rule_wins_and_parts(spark):
    out = judged(spark, ["http://WWW.Example.org/es/Ab?q=/x#y", "https://example.org/en/12", "http://notexample.org/es/", "x://a.org",
                         "http://com/de/", "http://mycom/de/", "no scheme", None, "", "a://b://c/d", "http://h.com?x/fr/", "http://a.com/fr/\n1#z"])
    assert out[0] == ("www.example.org", "/es/Ab", "example.org/es/", "block")
    assert out[1][2:] == ("example.org/en/1", "block")
    assert out[2][2:] == ("org/", "allow")
    assert out[3][:3] == ("a.org", "", None)
    assert out[4][2:] == ("com/de/", "block") and out[5][2] is None
    assert [out[i][:3] for i in (6, 7, 8)] == [("", "", None)] * 3
    assert out[9][:2] == ("b:", "//c/d") and out[10][:2] == ("h.com", "") and out[11][:3] == ("a.com", "/fr/\n1", "com/fr/")
    assert {v[3] for v in out.values()} <= {"allow", "block"}


def test_classifier_generalises_to_other_hosts(spark):
    seen = [f"http://site{i}.com/{'de' if i % 2 else 'fr'}/{i * 37}" for i in range(200)]
    new = [f"http://site{i}.net/{'de' if i % 2 else 'fr'}/{i * 91}" for i in range(60)]
    out = judged(spark, seen + new)
    right = sum(out[200 + i][3] == ("block" if i % 2 else "allow") for i in range(60))
    assert right >= 55


def test_no_labels_and_empty_table(spark):
    assert judged(spark, ["http://a.net/x"], {"org/": "allow"})[0] == ("a.net", "/x", None, "allow")
    assert judged(spark, []) == {}


def test_verdicts_of_known_sites(spark, tmp_path):
    urls = ["http://a.org/x", "http://example.org/es/1", "http://example.org/en/12", "http://example.org/en/2", "http://a.com/fr/1", "http://a.com/de/1"]
    spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").write.parquet(f"{tmp_path}/pages.parquet")
    found = {r.page_id: (r.rule, r.verdict) for r in url_verdicts(spark, str(tmp_path)).collect()}
    assert found == {0: ("org/", "allow"), 1: ("example.org/es/", "block"), 2: ("example.org/en/1", "block"), 3: ("org/", "allow"),
                     4: ("com/fr/", "allow"), 5: ("com/de/", "block")}
