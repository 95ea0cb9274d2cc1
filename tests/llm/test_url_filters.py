"""URL rules against a plain search through all rules, on rows made up here."""

import random

import pytest

from forumpulse.llm import url_filters

URLS = [
    None, "", "no scheme", "://", "http://", "http://net", "http://net/", "HTTP://A.Example.NET/en/x?y#z", "http://example.net?/en/",
    "http://a.example.net/en", "http://example.net./en/", "ftp://badexample.net/en/", "https://example.com/de/a/b://c", "x://org/fr/\nnext",
    "http://" + "a." * 3000 + "net/" + "b/" * 3000, "http://example.com/de/", "http://example.com/de/",
]
RULES = [
    ("net", "/", "block"), ("example.net", "/en/", "allow"), ("EXAMPLE.com", "/de/", "block"), ("example.com", "/de/", "allow"),
    ("com", "/de/a/", "allow"), ("org", "/f", "block"), ("org", "", "allow"), (None, "/", "block"), ("net", None, "block"), ("net", "/en/x", None),
]


def plain(url, rules):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        host, rest = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:end]), rest[end:]
        path = rest[:min([rest.find(c) for c in "?#" if c in rest], default=len(rest))]
    fitting = [
        (len(h + p), len(h), v == "block", h.lower() + p, v) for h, p, v in rules
        if None not in (h, p, v) and (host == h.lower() or host.endswith("." + h.lower())) and path.startswith(p)
    ]
    best = max(fitting, default=(0, 0, False, None, "allow"))
    return host, path, best[3], best[4]


@pytest.mark.parametrize("most_broadcast", [url_filters.MOST_BROADCAST_BYTES, 0])
def test_longest_fitting_rule_decides(spark, monkeypatch, most_broadcast):
    monkeypatch.setattr(url_filters, "MOST_BROADCAST_BYTES", most_broadcast)
    r = random.Random(3)
    some = [f"http://{'.'.join(r.choice(['a', 'net', 'org', 'com', 'example']) for _ in range(r.randint(1, 4)))}"
            f"{''.join(r.choice(['/', 'en', 'de', 'fr', 'a']) for _ in range(r.randint(0, 6)))}" for _ in range(300)]
    urls = URLS + some
    pages = spark.createDataFrame([(i % 310, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    found = url_filters.url_verdicts(pages, rules).collect()
    assert sorted(map(str, found)) == sorted(
        str(type(found[0])(page_id=i % 310, host=h, path=p, rule=rule, verdict=v))
        for i, u in enumerate(urls) for h, p, rule, v in [plain(u, RULES)])


def test_empty_tables(spark):
    pages = spark.createDataFrame([(1, "http://a.net/")], "page_id long, url string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    assert url_filters.url_verdicts(pages, rules.limit(0), "block").collect() == [(1, "a.net", "/", None, "block")]
    assert url_filters.url_verdicts(pages.limit(0), rules).collect() == []
