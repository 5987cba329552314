"""Hosts, paths, rules and page outcomes against plain restatements. All pages are made up for the tests."""

import re

from earworm.llm import url_filter

URLS = [None, "", "no scheme", "http://", "http://EXAMPLE.net/en/a?x=/de/", "https://www.Example.NET/en", "ftp://example.com/de/#f",
        "http://a.example.com/de/x", "http://notexample.com/de/x", "http://x.org/fr/", "http://x.org/FR/", "http://org/fr/1", "http://net",
        "http://net/", "http://a.net?b/", "http://a.net/\nen/", "x://y://z.net/p", "http://É.net/é", "http://example.com:80/de/"]


def brute_force(url):
    host, path = "", ""
    if url and "://" in url:
        host, rest = re.match(r"([^/?#]*)(.*)", url.split("://", 1)[1], re.S).groups()
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
        path = re.split(r"[?#]", rest)[0]
    fits = [r for r in url_filter.RULES for h, p in [r.split("/", 1)] if (host == h or host.endswith("." + h)) and path.startswith("/" + p)]
    rule = max(fits, key=len, default=None)
    return host, path, rule, url_filter.RULES.get(rule, "allow")


def test_urls_are_parsed_and_ruled_as_by_brute_force(spark):
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(URLS * 2)], "page_id long, url string, host string")
    labels = spark.createDataFrame([(0, 1, None)], "page_id long, quality int, toxic int")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, labels).collect()}
    assert got == {i: brute_force(u) for i, u in enumerate(URLS * 2)}


def test_hosts_whose_pages_hold_no_text_are_blocked(spark):
    prose = "The quick brown fox jumps over the lazy dog near our old river bank."
    good = f"<html><style>p {{}}</style><p class='a'>{prose}</p><!-- {prose} --></html>"
    bad = [f"<script>{prose}</script><p>Buy now", f"<p>{'cheap pills sold here today ' * 9}", None, "", f"<!-- {prose}", f"<SCRIPT>{prose}"]
    rows = [(i, f"http://{host}.com/{i}", html) for i, (host, html) in enumerate([("good", good)] * 30 + [("bad", b) for b in bad * 5])]
    pages = spark.createDataFrame([*rows, (None, "http://bad.com/", good)], "page_id long, url string, html string")
    outcomes = url_filter.text_outcomes(pages)
    assert {r.page_id: r.quality for r in outcomes.collect()} == {**{i: int(i < 30) for i in range(60)}, None: 1}
    assert {(r.host, r.verdict) for r in url_filter.judge_urls(pages, outcomes).collect()} == {("good.com", "allow"), ("bad.com", "block")}
