import re

import pytest

from reviewscope.llm.url_filter import UrlRule, fit_url_classifier, judge_urls

RULES = [
    UrlRule("allow", "com", "/"),
    UrlRule("block", "shop.com", "/sale/"),
    UrlRule("allow", "old.shop.com", "/sale/"),
    UrlRule("block", "net", "/x"),
]


def brute_force(url):
    found = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (found[1], found[2]) if found else ("", "")
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fitting = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fitting, key=lambda r: len(r.name), default=None)
    return host, path, best and best.name, best and best.verdict


@pytest.fixture(scope="module")
def classifier(spark):
    # made-up hosts
    bad = [f"http://{s}{w}.org/{i}" for i in range(4) for s in ("", "www.") for w in ("casino-one", "big-casino", "casinos")]
    good = [f"http://{s}{w}.org/{i}" for i in range(4) for s in ("", "www.") for w in ("museum", "library", "gardens", "weather")]
    rows = [(u, "block") for u in bad] + [(u, "allow") for u in good] + [(None, "allow"), ("http://x.org", None)]
    return fit_url_classifier(spark.createDataFrame(rows, "url string, verdict string"))


def test_rules_equal_brute_force(spark, classifier):
    urls = [
        "http://Shop.COM/sale/1", "http://old.shop.com/sale/?a=://b.net/x", "https://workshop.com/sale/", "a.com/",
        "http://shop.com", "http://net/x", "http://a.net/y", "http://a.net/xy#z", "", None, "http://shop.com?/sale/",
        "x://É.com/\nsale", "http://shop.com/sale/" + "a" * 50_000, "http://net/x", "ftp://u:p@a.net:80/x",
    ]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id int, url string, verdict string")
    got = judge_urls(pages, RULES, classifier).collect()
    assert len(got) == len(urls)
    for row in got:
        host, path, rule, verdict = brute_force(urls[row["page_id"]])
        assert (row["host"], row["path"], row["rule"]) == (host, path, rule)
        assert row["verdict"] == verdict if verdict else row["verdict"] in ("allow", "block")
    assert judge_urls(pages.limit(0), RULES, classifier).count() == 0


def test_classifier_generalises_to_new_hosts(spark, classifier):
    urls = [("http://m.casino-royal.org/7", "block"), ("http://grand-casino.org/", "block"),
            ("http://city-library.org/7", "allow"), ("http://qqq.org/zzz", "allow")]
    pages = spark.createDataFrame([(w, u) for u, w in urls], "page_id string, url string")
    assert all(r["page_id"] == r["verdict"] for r in judge_urls(pages, RULES, classifier).collect())


def test_long_rule_lists_judge_alike(spark, classifier):
    hosts = ["shop.com", "old.shop.com", "a.old.shop.com", "workshop.com", "a.net", "net", "x.org", "com.", ""]
    urls = [f"http://{host}{path}" for host in hosts for path in ("", "/", "/sale/1", "/xy")] + [None, "http://net/x"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    others = [UrlRule("block", f"made-up-{i}.example", "/") for i in range(1000)]
    short, long = (sorted(judge_urls(pages, rules, classifier).collect()) for rules in (RULES, [*others, *RULES]))
    assert len(long) == len(urls) and long == short
