"""Hosts, paths and rules against plain Python, and how trust spreads."""

import random
import re

from ordersmith.llm.jobs import URL_RULES
from ordersmith.llm.url_filter import Rule, judge_urls, spread

URLS = [
    None, "", "nothing", "http://A.Example.NET/en/x?q#f", "https://example.com/de/1", "https://sub.example.com/de", "x://org/fr/",
    "ftp://deep.a.org/fr/y#z/", "http://notexample.com/de/1", "http://a.net", "http://a.net/", "http://a.com?x=http://b.net/", "://net/en/",
    "http://a.com/p://q.net/r", "http://É.ORG/fr/É?x", "http://u@h.com:80/a\nb?c", "http://network/x", "one://two://three/x",
]


def plain(url):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.match(r"[^/?#]*", rest).group()
        path = re.match(r"[^?#]*", rest[len(host) :]).group()
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fits = [r for r in URL_RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    return host, path, max(fits, key=lambda r: len(r.text)).text if fits else None


def test_hosts_paths_and_rules(spark):
    pages = spark.createDataFrame([(i, u, None) for i, u in enumerate(URLS)], "page_id long, url string, html string")
    verdicts = {r.text: r.verdict for r in URL_RULES}
    rows = judge_urls(pages, URL_RULES).collect()
    assert {r["page_id"]: (r["host"], r["path"], r["rule"]) for r in rows} == {i: plain(u) for i, u in enumerate(URLS)}
    assert all(r["verdict"] == verdicts[r["rule"]] for r in rows if r["rule"])
    assert {r["verdict"] for r in rows} <= {"allow", "block"}


def link(*hosts):
    return "".join(f'<a class="x" href="https://{h}/p">to</a>' for h in hosts)


def test_trust_follows_links_and_distrust_goes_back(spark):
    rows = [
        (1, "http://good.org/fr/1", link("liked.com")),
        (2, "http://bad.net/x", link("innocent.com")),
        (3, "http://liked.com/1", None),
        (4, "http://farm.com/1", link("bad.net")),
        (5, "http://innocent.com/1", ""),
        (6, "http://island.com/1", link("island.com")),
        (6, "http://island.com/1", link("island.com")),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "'clash' AS host")
    found = judge_urls(pages, URL_RULES).collect()
    assert len(found) == len(rows)
    assert {r["host"]: r["verdict"] for r in found} == {
        "good.org": "allow", "bad.net": "block", "liked.com": "allow", "farm.com": "block", "innocent.com": "allow", "island.com": "allow"
    }


def test_without_links_only_rules_block(spark):
    """Neither a common ending nor a blocked path of the same host says anything about a url."""
    urls = ["http://spam.co.uk/1", "http://bbc.co.uk/1", "http://co.uk/", "http://a.com/bad/1", "http://a.com/good", "http://sub.a.com/"]
    pages = spark.createDataFrame([(i, u, "<p>no links</p>") for i, u in enumerate(urls)], "page_id long, url string, html string")
    found = judge_urls(pages, [Rule("spam.co.uk/", "block"), Rule("a.com/bad/", "block")]).collect()
    assert {r["url"] for r in found if r["verdict"] == "block"} == {urls[0], urls[3]}


def test_distrust_reaches_hosts_many_links_away(spark):
    chain = [f"h{i}.com" for i in range(14)]
    rows = [(i, f"http://{host}/", link(to)) for i, (host, to) in enumerate(zip(chain, [*chain[1:], "bad.net"]))]
    pages = spark.createDataFrame([*rows, (99, "http://bad.net/x", None)], "page_id long, url string, html string")
    assert {r["verdict"] for r in judge_urls(pages, URL_RULES).collect()} == {"block"}


def test_scores_equal_the_converged_walk(spark):
    rng = random.Random(3)
    links = sorted({(f"h{rng.randrange(12)}", f"h{rng.randrange(12)}") for _ in range(40)})
    seeds = {"h0": (1.0, 0.0), "h1": (0.0, 0.5), "h2": (0.0, 0.5)}
    want = {}
    for _ in range(300):
        new = {h: [0.15 * x for x in seeds.get(h, (0, 0))] for h in {*seeds, *(h for pair in links for h in pair)}}
        for a, b in links:
            new[b][0] += 0.85 * want.get(a, (0, 0))[0] / sum(x == a for x, _ in links)
            new[a][1] += 0.85 * want.get(b, (0, 0))[1] / sum(y == b for _, y in links)
        want = new
    found = spread(spark.createDataFrame(links, "source string, target string"), spark.createDataFrame([(h, *s) for h, s in seeds.items()], "host string, trust double, distrust double"))
    got = {r["host"]: (r["trust"], r["distrust"]) for r in found.collect()}
    assert all(abs(x - y) < 1e-4 for h in want for x, y in zip(want[h], got.get(h, (0, 0))))


def test_no_pages(spark):
    assert judge_urls(spark.createDataFrame([], "page_id long, url string, html string"), URL_RULES).count() == 0
