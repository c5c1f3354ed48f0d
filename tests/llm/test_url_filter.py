"""URL rules against a plain reading of them, and the models on unseen URLs."""

from __future__ import annotations

import re

from feedflow.llm.queries import URL_RULES, judged_urls
from feedflow.llm.url_filter import judge_urls


def plain(url):
    host = path = ""
    if url and "://" in url:
        host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1], re.S).groups()
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [r for r in URL_RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(r.host + r.path), default=None)
    return host, path, best and best.host + best.path, best and best.verdict


def test_rules(spark, data_dir):
    urls = [None, "", "x.org/", "http://X.ORG", "http://X.ORG/?a", "https://a.example.org/es/1#b", "ftp://EXAMPLE.org/en/12?/"]
    urls += ["http://notexample.org/es/", "http://com/fr/", "http://b.com/de/x://y", "http://é.com:80/de/", "http://a.net/\n/de/?", "://org/"]
    urls += [r.url for r in spark.read.parquet(f"{data_dir}/pages.parquet").select("url").collect()] + urls[:3]
    pages = spark.createDataFrame([(i, url, "x") for i, url in enumerate(urls)], "page_id long, url string, score string")
    rows = judge_urls(pages, URL_RULES).collect()
    assert sorted(r.page_id for r in rows) == list(range(len(urls)))
    for row in rows:
        host, path, rule, verdict = plain(urls[row.page_id])
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.verdict == (verdict or row.verdict) and row.verdict in ("allow", "block")
    assert judge_urls(pages.limit(0), URL_RULES).count() == 0


def test_models_recognise_what_the_rules_reject(spark):
    hosts = ["garden", "museum", "kitchen", "library"]
    urls = [f"http://{h}-{i}.com/fr/{h}" for h in hosts for i in range(20)]
    urls += [f"http://cheap-{i}-pills.com/de/casino-{i}" for i in range(60)]
    unseen = {"http://cheap-pills.net/casino": "block", "http://garden-museum.net/library": "allow"}
    pages = spark.createDataFrame([(url,) for url in [*urls, *unseen]], "url string")
    found = {"http://" + r.host + r.path: r.verdict for r in judge_urls(pages, URL_RULES, ()).collect()}
    assert {url: found[url] for url in unseen} == unseen


def test_query_keeps_every_page(spark, odd_dir):
    assert judged_urls(spark, odd_dir).count() == spark.read.parquet(f"{odd_dir}/pages.parquet").count()
