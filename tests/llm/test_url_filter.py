"""Verdicts on made-up addresses: rules against a plain loop, reputations on planted hosts."""

import random
import re

from pyspark.sql import functions as F

from cohortlens.llm.url_filter import filter_urls, is_bad_page, registered_domain

RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "a.example.com/de/x"), ("allow", "com/")]
PAGES = "page_id long, url string, html string, host string, rule int"


def plain(url):
    """Host, path, rule and its verdict."""
    host = path = ""
    if url and "://" in url:
        rest = url[url.index("://") + 3 :]
        host = re.match("[^/?#]*", rest).group()
        path = re.match("[^?#]*", rest[len(host) :]).group()
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fits = [(len(r), r, v) for v, r in RULES for h, p in [r.split("/", 1)] if ("." + host).endswith("." + h) and path.startswith("/" + p)]
    return (host, path, *max(fits, default=(0, None, None))[1:])


def test_rules(spark):
    pick = random.Random(2)
    hosts = ["net", "NET", "example.net", "xexample.net", "a.example.com", "b.a.example.com", "example.com.", "example.com:80", "É.com", "", "org", "." * 50 + "net"]
    urls = ["https://" + pick.choice(hosts) + pick.choice(["", "/", "/en/", "/en", "/de/x/1", "/de/y", "?/en/", "#://net/", "/a\nb"]) for _ in range(300)]
    urls += [None, "", "net/", "x://y://net/", "://net/"]
    rows = [(None if i == 2 else i // 2, u, None, "clash", i) for i, u in enumerate(urls)]
    found = filter_urls(spark.createDataFrame(rows, PAGES).repartition(4), RULES).collect()
    wanted = [(i, host, path, rule, verdict or "allow") for (i, u, *_), (host, path, rule, verdict) in zip(rows, map(plain, urls))]
    assert sorted(map(repr, (tuple(r)[:5] for r in found))) == sorted(map(repr, wanted))


def test_domains(spark):
    given = {
        "a.b.example.com": "example.com", "example.com": "example.com", "com": "com", "x.example.co.uk": "example.co.uk", "co.uk": "co.uk",
        "shop.example.de:8080": "example.de", "10.0.0.1:80": "10.0.0.1", "[::1]": "[::1]", "": "", "example.org.": "example.org",
    }
    rows = spark.createDataFrame([(h,) for h in given], "host string").select("host", registered_domain(F.col("host")))
    assert dict(map(tuple, rows.collect())) == given


def test_bad_pages(spark):
    pages = [("<p>Plain text.</p><script>$$$$$</script><style>#a{}</style>", False), ("<p>w### ***</p>", True), ("<br><!-- x -->", None), (None, None), ("", None)]
    found = spark.createDataFrame([(h,) for h, _ in pages], "html string").select(is_bad_page("html")).collect()
    assert [r[0] for r in found] == [b for _, b in pages]


def test_reputation(spark):
    """Much evidence blocks a host, and many bad hosts block their neighbours; a single bad page does not."""
    good, bad, pages = "<p>Plain text of a page.</p>", "<p>### $$$ *** %%%</p>", []

    def add(host, n_good, n_bad):
        pages.extend((len(pages) + k, f"http://{host}/{k}", good if k < n_good else bad, "", 0) for k in range(n_good + n_bad))

    for i in range(40):
        add(f"www.fine{i}.com", 20, 0)
        add(f"s{i}.farm.com", 0, 5)
    add("www.bad.com", 2, 60)
    add("www.once.com", 0, 1)
    pages += [(-1, "http://new.farm.com/", None, "", 0), (-2, "http://new.fine1.com/", None, "", 0)]
    verdicts = {r.host: r.verdict for r in filter_urls(spark.createDataFrame(pages, PAGES), []).collect()}
    blocked = {h for h, v in verdicts.items() if v == "block"}
    assert blocked == {*(f"s{i}.farm.com" for i in range(40)), "new.farm.com", "www.bad.com"}


def test_no_pages(spark):
    assert filter_urls(spark.createDataFrame([], PAGES), RULES).count() == 0
