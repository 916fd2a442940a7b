"""Allow or block URLs: rules first, then a classifier that the rules' own cases train.

A rule is ``host/path-prefix``.  It fits its host and all subdomains when the URL's
path starts with its own; the longest fitting rule decides.  URLs without a rule are
judged by logistic regression on hashed character n-grams of host and path, trained
from a small table of labelled URLs.

NULL URLs and URLs without ``://`` have an empty host and path.  They are judged by
the classifier like others.  Without labels of both kinds everything is allowed.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def with_host_and_path(urls: DataFrame) -> DataFrame:
    """Add ``host`` (A-Z lower-cased) and ``path`` of ``url``."""
    part = lambda n: F.coalesce(F.regexp_extract("url", r"(?s)^.*?://([^/?#]*)([^?#]*)", n), F.lit(""))
    return urls.withColumns({"host": F.translate(part(1), UPPER, LOWER), "path": part(2)})


def fitting_rule(rules: dict[str, str]) -> Column:
    """The longest rule that fits ``host`` and ``path``, else NULL."""

    def fits(rule: str) -> Column:
        host, slash, path = rule.partition("/")
        return ((F.col("host") == host) | F.endswith("host", F.lit("." + host))) & F.startswith("path", F.lit(slash + path))

    return F.coalesce(*(F.when(fits(r), F.lit(r)) for r in sorted(rules, key=lambda r: (-len(r), r))), F.lit(None).cast("string"))


def character_grams(text: Column, sizes: tuple[int, ...] = (3, 4, 5)) -> Column:
    """All runs of so many characters of ``text``; none if it is shorter."""
    grams = lambda n: F.when(F.length(text) >= n, F.transform(F.sequence(F.lit(1), F.length(text) - n + 1), lambda i: text.substr(i, F.lit(n)))) \
        .otherwise(F.array().cast("array<string>"))
    return F.concat(*(grams(n) for n in sizes))


def with_grams(urls: DataFrame) -> DataFrame:
    return urls.withColumn("grams", character_grams(F.concat(F.lit("^"), "host", F.lit(" "), "path", F.lit("$"))))


def judge_urls(pages: DataFrame, rules: dict[str, str], labelled: DataFrame | None = None, per_label: int = 2000) -> DataFrame:
    """Per page: ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` map each rule to ``allow`` or ``block``.  ``labelled`` has (url, verdict); by default it is made of the
    pages that rules decide.  At most ``per_label`` distinct URLs of each verdict train the classifier, chosen by hash.
    """
    def verdict(rule: Column) -> Column:
        return F.coalesce(*(F.when(rule == r, F.lit(v)) for r, v in sorted(rules.items())), F.lit(None).cast("string"))

    parsed = with_host_and_path(pages.select("page_id", "url")).withColumn("rule", fitting_rule(rules))
    known = (parsed.withColumn("verdict", verdict(F.col("rule"))) if labelled is None
             else with_host_and_path(labelled.select("url", "verdict"))).select("host", "path", "verdict")
    chosen = [known.where(F.col("verdict") == v).distinct().orderBy(F.xxhash64("host", "path"), "host", "path").limit(per_label)
              for v in ("allow", "block")]
    table = with_grams(chosen[0].unionByName(chosen[1])).select("grams", (F.col("verdict") == "block").cast("double").alias("label"))
    table = table.cache()
    labels = {r.label for r in table.select("label").distinct().collect()}
    if len(labels) < 2:
        table.unpersist()
        return parsed.select("page_id", "host", "path", "rule", F.coalesce(verdict(F.col("rule")), F.lit("allow")).alias("verdict"))
    model = Pipeline(stages=[
        HashingTF(inputCol="grams", outputCol="features", numFeatures=1 << 16, binary=True),
        LogisticRegression(regParam=0.001, maxIter=25, standardization=False),
    ]).fit(table)
    table.unpersist()
    judged = model.transform(with_grams(parsed))
    return judged.select("page_id", "host", "path", "rule", F.coalesce(
        verdict(F.col("rule")), F.when(F.col("prediction") == 1.0, "block").otherwise("allow")).alias("verdict"))
