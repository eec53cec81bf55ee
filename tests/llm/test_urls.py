"""URL rules against a plain reading of them, and trust on a small web."""

from __future__ import annotations

import os
import re

from roadsight.llm.urls import DAMPING, ROUNDS, RULES, judge_urls, page_verdicts, spread

SCHEMA = "page_id long, url string, html string, host string, trust int"


def by_hand(url):
    if url is None or "://" not in url:
        return "", "", None
    rest = url.split("://", 1)[1]
    host = re.split("[/?#]", rest, maxsplit=1)[0]
    path = re.split("[?#]", rest[len(host):], maxsplit=1)[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    return host, path, max(fits, key=lambda r: len(r.host + r.path), default=None)


def test_rules(spark):
    urls = [None, "", "no scheme", "http://", "HTTP://WWW.Example.COM/en/x?y#z", "http://a.example.com/en/", "http://com/",
            "http://example.com/en", "http://example.com", "http://example.com?x=/en/", "http://a.net/es/1", "http://net/fr/",
            "http://xnet/fr/", "http://a.org/x://b.com/en/", "http://É.net/fr/#a?b", "x\ny://www.example.com/en/\n?", "http://b.net/de/"]
    table = spark.createDataFrame([(i, u, None, "x", 1) for i, u in enumerate(urls)], SCHEMA)
    for r in judge_urls(table, RULES).collect():
        host, path, rule = by_hand(urls[r.page_id])
        assert (r.host, r.path, r.rule) == (host, path, rule and rule.host + rule.path), urls[r.page_id]
        assert r.verdict == rule.verdict if rule else r.verdict in ("allow", "block")
    assert judge_urls(table.where("false"), RULES).count() == 0


def test_distrust_flows_against_links(spark):
    bad = '<a href="http://bad.net/">x</a>'
    pages = [(i, "http://bad.net/es/1", None, None, None) for i in range(3)]
    pages += [(10, "http://farm.org/", bad, None, None), (11, "http://shop.org/", "<a href='//ok.com/'>", None, None),
              (12, "http://ok.com/", '<A HREF = "https://Cited.org/x">', None, None), (13, "http://cited.org/", "", None, None)]
    got = {r.page_id: r for r in judge_urls(spark.createDataFrame(pages, SCHEMA), RULES).collect()}
    assert got[10].verdict == "block" and got[10].distrust > 0 == got[10].trust
    assert [got[i].verdict for i in (11, 12, 13)] == ["allow"] * 3 and got[13].trust > 0 == got[11].trust


def test_scores_equal_power_iteration(spark):
    links = [("a", "b", 2), ("a", "c", 1), ("b", "c", 1), ("c", "a", 1), ("d", "c", 3)]
    seeds = {"a": (1.0, 0.0), "b": (0.0, 0.5), "c": (0.0, 0.0), "d": (0.0, 1.0)}
    got = {r.host: (r.trust, r.distrust) for r in spread(
        spark.createDataFrame([(h, *s) for h, s in seeds.items()], "host string, trusted double, blocked double"),
        spark.createDataFrame(links, "src string, dst string, weight long")).collect()}
    for side, edges in ((0, links), (1, [(b, a, w) for a, b, w in links])):
        score = {h: (1 - DAMPING) * s[side] for h, s in seeds.items()}
        for _ in range(ROUNDS):
            score = {h: (1 - DAMPING) * seeds[h][side] + DAMPING * sum(
                score[a] * w / sum(x for s, _, x in edges if s == a) for a, b, w in edges if b == h) for h in seeds}
        assert all(abs(got.get(h, (0, 0))[side] - score[h]) < 1e-9 for h in seeds)


def test_every_page_is_judged(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    found = page_verdicts(spark, folder)
    assert found.count() == spark.read.parquet(f"{folder}/pages.parquet").count()
    assert found.where("verdict not in ('allow', 'block')").count() == 0
