import re

import pytest
from pyspark.sql import functions as F

from creditlens.llm.urls import RULES, character_model, judge_urls, mean_ratio
from creditlens.session import materialize

URLS = ["http://A.example.NET/en/1?x#y", "https://net/", "http://a.net", "http://a.net?/", "x://b.org/fr/z", "b.org/fr/",
        "http://notnet.com/", "http://example.com/de/1://x", "HTTP://Éxample.com/DE/", None, "", "http://", "a://b://c/d\ne"]


def expected(url):
    if url is None or "://" not in url:
        return "", "", None, None
    host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [(len(h + p), h + p, v) for v, h, p in RULES if ("." + host).endswith("." + h) and path.startswith(p)]
    return host, path, *(max(fits)[1:] if fits else (None, None))


def test_rules_and_parts(spark):
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(URLS + URLS[:3])], "page_id long, url string, host string")
    rows = judge_urls(pages).collect()
    assert len(rows) == len(URLS) + 3
    for row in rows:
        host, path, rule, verdict = expected(row.row.url)
        assert (row.host, row.path, row.rule) == (host, path, rule), row
        assert row.verdict == verdict if verdict else row.verdict in ("allow", "block")


def test_model_tells_unseen_urls_apart(spark):
    # Made-up hosts: rules know the .net and .org ones, the model has to judge .com ones by their looks.
    good = [f"http://news{i}.org/fr/story-about-weather-{i}" for i in range(200)]
    bad = [f"http://xx{i}.net/win-cash-casino-{i}" for i in range(200)]
    asked = [f"http://blog{i}.com/story-about-weather-{i}" for i in range(50)] + [
        f"http://q{i}.com/win-cash-casino-{i}" for i in range(50)]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(good + bad + asked)], "page_id long, url string")
    got = {r.row.url: r.verdict for r in judge_urls(pages).collect()}
    right = sum((got[u] == "allow") == ("weather" in u) for u in asked)
    assert right >= 90


@pytest.mark.parametrize("good_host,bad_host", [(g, b) for g, b in ((0, 0), (1, 2))])
def test_model_judges_where_each_side_has_one_host(spark, good_host, bad_host):
    # Made-up hosts: whether or not a host is among those held out, both sides have to be learned and compared.
    good = [f"http://news{good_host}.org/fr/story-about-weather-{i}" for i in range(60)]
    bad = [f"http://xx{bad_host}.net/win-cash-casino-{i}" for i in range(60)]
    asked = [f"http://q{i}.com/{path}-{i}" for i in range(20) for path in ("story-about-weather", "win-cash-casino")]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(good + bad + asked)], "page_id long, url string")
    got = {r.row.url: r.verdict for r in judge_urls(pages).collect()}
    assert sum((got[u] == "allow") == ("weather" in u) for u in asked) >= 36


def test_characters_of_all_texts_are_not_broadcast(spark):
    texts = materialize(spark.range(0, 500, 1, 1).select(
        F.concat(F.lit("news.org/fr/"), "id").alias("text"), (F.col("id") % 2).alias("accepted"), (1 - F.col("id") % 2).alias("rejected")))
    scores = mean_ratio(texts, character_model(texts), "text")
    assert "BuildLeft" not in scores._jdf.queryExecution().executedPlan().toString()
    assert scores.where("score is not null").count() == 500


def test_empty_table(spark):
    pages = spark.createDataFrame([("x", None)], "url string, page_id long").where(F.lit(False))
    assert judge_urls(pages).count() == 0
