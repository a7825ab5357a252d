"""Rules for addresses by their definition, and held-out accuracy of the trees."""

from __future__ import annotations

import random

from sensorlake.llm.urls import RULES, filter_urls

SCHEMA = "page_id long, url string, label double, score string, suffix string"


def _rows(spark, urls):
    return spark.createDataFrame([(i, u, None, "x", "y") for i, u in enumerate(urls)], SCHEMA)


def _expected(url):
    if not url or "://" not in url:
        return "", "", None
    rest = url.split("://", 1)[1].split("?")[0].split("#")[0]
    host, slash, path = rest.partition("/")
    host, path = "".join(c.lower() if c.isascii() else c for c in host), slash + path
    fitting = [r for _, r in RULES if f".{host}".endswith("." + r.split("/")[0]) and path.startswith("/" + r.split("/", 1)[1])]
    return host, path, max(fitting, key=len, default=None)


def test_rules_by_their_definition(spark):
    hosts = ["example.com", "www.example.com", "A.WWW.Example.com", "myexample.com", "com", "net", "a.net", "internet", "x.org", "ÀB.com", ""]
    urls = [f"http://{h}{p}" for h in hosts for p in ["", "/", "/en", "/en/", "/en/1?a=/es/", "/fr/x#y/z", "/es/\n", "?x=/en/", "#/en/", "/a://b.net/es/"]]
    urls += [None, "", "no address", "//example.com/en/", "http:/example.com", "://example.com/en/", "http://a.com/" + "x" * 100_000, urls[3], urls[3]]
    found = {r["page_id"]: r for r in filter_urls(_rows(spark, urls)).collect()}
    assert len(found) == len(urls)
    for i, url in enumerate(urls):
        assert (found[i]["host"], found[i]["path"], found[i]["rule"]) == _expected(url), url
        if found[i]["rule"]:
            assert (found[i]["verdict"], found[i]["rule"]) in RULES
        assert found[i]["verdict"] in ("allow", "block")


def test_trees_find_unwanted_addresses_that_no_rule_names(spark):
    """Made-up addresses: unwanted ones are long, with digits and parameters."""
    draw = random.Random(2)

    def address(unwanted):
        word = "".join(draw.choices("aeioulnrst", k=8))
        if unwanted:
            return f"http://{word}-{draw.randrange(10**6)}.site{draw.randrange(50)}.info/{draw.randrange(10**9)}?a={draw.randrange(10**6)}&b={draw.randrange(10**6)}"
        return f"https://{word}.org/{word}/{draw.choice(['about', 'news', 'index'])}{draw.choice(['', '.html', '?p=1'])}"

    kinds = [draw.random() < 0.4 for _ in range(1600)]
    urls = [address(k) for k in kinds]
    labelled = spark.createDataFrame([(u, float(k)) for u, k in zip(urls[:1000], kinds, strict=False)], "url string, label double")
    found = filter_urls(_rows(spark, urls[1000:]), rules=[], labelled=labelled).collect()
    right = sum((r["verdict"] == "block") == kinds[1000 + r["page_id"]] for r in found)
    assert len(found) == 600 and right >= 0.97 * 600


def test_without_labels_everything_is_allowed(spark):
    assert {r["verdict"] for r in filter_urls(_rows(spark, ["http://a.org/", None])).collect()} == {"allow"}
    assert filter_urls(_rows(spark, [])).count() == 0
