"""Rules against a plain-Python version, and scores on a small invented web."""

import re

import pytest

from spark_demand.llm.link_trust import DAMPING, STEPS, UrlRule, judge_pages

RULES = [UrlRule("org", "/", "allow"), UrlRule("example.org", "/es/", "block"), UrlRule("bad.com", "/", "block")]
LINK = '<a class="x" href="https://{}/a">x</a> <a href="/own">y</a>'
PAGES = [
    (1, "https://Good.ORG/x?y#z", LINK.format("Friend.net")),
    (2, "http://friend.net/", LINK.format("friend2.net")),
    (3, "http://friend2.net", None),
    (4, "http://bad.com/", None),
    (5, "https://seller.net/a", LINK.format("bad.com") * 3),
    (6, "https://agent.net/a", LINK.format("seller.net")),
    (7, "https://a.example.org/es/1", ""),
    (8, "https://alone.net/es/1#a?b", ""),
    (9, None, None), (10, "no address", "<a href=//x.net>"), (10, "", ""), (None, "a://notorg/?://b.org/", ""),
    (11, "http://org", ""), (12, "HTTP://É.Org/\nes", ""),
]


def test_rules_and_links(spark):
    pages = spark.createDataFrame([(*p, "clash") for p in PAGES], "page_id bigint, url string, html string, trust string")
    got = judge_pages(pages, RULES).collect()
    assert len(got) == len(PAGES)
    lower = lambda s: re.sub("[A-Z]", lambda m: m[0].lower(), s)
    for page, url, _ in PAGES:
        _, found, rest = (url or "").partition("://")
        host, path = re.match(r"([^/?#]*)([^?#]*)", rest if found else "").groups()
        fit = [r for r in RULES if f".{lower(host)}".endswith(f".{r.host}") and path.startswith(r.path)]
        best = max(fit, key=lambda r: len(r.host + r.path), default=None)
        own = [r for r in got if (r.page_id, r.host, r.path) == (page, lower(host), path)]
        assert own and all(r.rule == (best and best.host + best.path) for r in own)
        assert all(r.verdict == best.verdict for r in own if best)
    verdict = {r.host: r.verdict for r in got if r.rule is None}
    assert {h for h, v in verdict.items() if v == "block"} == {"seller.net", "agent.net"}
    trust = {r.host: r.trust for r in got}
    assert trust["good.org"] > trust["friend.net"] > trust["friend2.net"] > 0 == trust["alone.net"]


def plain_scores(links, seeds):
    """Scores after the same number of steps, with dictionaries."""
    score = start = dict(seeds)
    for _ in range(STEPS):
        now = {h: (1 - DAMPING) * s for h, s in start.items()}
        for a, b in links:
            now[b] = now.get(b, 0) + DAMPING * score.get(a, 0) / sum(x == a for x, _ in links)
        score = now
    return score


def test_good_hosts_stay(spark):
    rules = [UrlRule("com", "/ok", "allow"), UrlRule("com", "/bad", "block"), UrlRule("uk", "/bad", "block")]
    links = [("blog.net", "large.com"), ("fan.net", "mean.com"), ("fan.net", "large.com")]
    links += [(f"far{k}.net", "mean.com") for k in range(9)]
    urls = ["large.com/ok"] * 14 + ["large.com/bad"] * 7 + ["large.com/x", "mean.com/x", "mean.com/bad", "even.com/ok", "even.com/bad", "even.com/x"]
    urls += ["one.co.uk/bad", "one.co.uk/x", "two.co.uk/x", "mean.com/bad", "sub.mean.com/x"]
    rows = [(k, f"http://{u}", None) for k, u in enumerate(urls)] + [(99, f"http://{a}/", LINK.format(b)) for a, b in links]
    got = judge_pages(spark.createDataFrame(rows, "page_id bigint, url string, html string"), rules).collect()
    hosts = {r.host: r for r in got if r.rule is None}
    blocked = {h for h, r in hosts.items() if r.verdict == "block"}
    # Those far from it have a trace of distrust; the two under the registry are strangers.
    assert blocked == {"mean.com", "one.co.uk"}
    own = [*links, ("mean.com", "sub.mean.com"), ("sub.mean.com", "mean.com")]
    trust = plain_scores(own, {"large.com": 7})
    distrust = plain_scores([(b, a) for a, b in own], {"mean.com": 2, "one.co.uk": 1})
    for host, row in hosts.items():
        assert (row.trust, row.distrust) == pytest.approx((trust.get(host, 0), distrust.get(host, 0)))


def test_empty_table(spark):
    assert judge_pages(spark.createDataFrame([], "page_id bigint, url string, html string"), RULES).collect() == []
