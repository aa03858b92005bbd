"""The longest rule decides; hosts without rules follow the link graph."""

import random

from vectorlane.llm import url_filter


def link(*hosts):
    return "".join(f'<a class="x" href="http://{h}/p">t</a>' for h in hosts)


def test_rules_and_link_graph(spark):
    # Made-up hosts: "farm" links to blocked pages only, "friend" is linked from trusted ones.
    rows = [
        ("http://Shop.COM/x?q=1", "allow", "com/", "shop.com", "/x"),
        ("https://a.example.com/en/1#t", "block", "example.com/en/", "a.example.com", "/en/1"),
        ("https://www.example.com/en/", "allow", "www.example.com/en/", "www.example.com", "/en/"),
        ("https://notexample.com/en/", "allow", "com/", "notexample.com", "/en/"),
        ("http://com", "allow", None, "com", ""),
        ("http://bad.net/fr/1", "block", "net/fr/", "bad.net", "/fr/1"),
        ("http://bad.net/fr/2", "block", "net/fr/", "bad.net", "/fr/2"),
        ("http://bad.net/other", "block", None, "bad.net", "/other"),
        ("http://farm.org/1", "block", None, "farm.org", "/1"),
        ("http://friend.org/1", "allow", None, "friend.org", "/1"),
        ("no scheme", "allow", None, "", ""),
        (None, "allow", None, "", ""),
        ("x://y?://z", "allow", None, "y", ""),
    ]
    html = {"http://farm.org/1": link("bad.net"), "http://Shop.COM/x?q=1": link("friend.org") + '<a href="/own">o</a>', "http://bad.net/fr/1": link("bad.net") * 3}
    html |= {"http://bad.net/other": None}
    pages = spark.createDataFrame([(i, r[0], html.get(r[0], ""), "old") for i, r in enumerate(rows)], "page_id long, url string, html string, rule string")
    found = {r.page_id: r for r in url_filter.judge_pages(pages).collect()}
    for i, (url, verdict, rule, host, path) in enumerate(rows):
        r = found[i]
        assert (r.verdict, r.rule, r.host, r.path) == (verdict, rule, host, path), url
    assert url_filter.judge_pages(pages.limit(0)).count() == 0


def plain_pagerank(seeds, links, rounds=400):
    """Personalised PageRank by plain loops; a host without links keeps its score."""
    hosts = set(seeds) | {h for edge in links for h in edge}
    out = {h: sum(n for (src, _), n in links.items() if src == h) for h in hosts}
    score = {h: seeds.get(h, 0.0) for h in hosts}
    for _ in range(rounds):
        fresh = {h: 0.15 * seeds.get(h, 0.0) + (0 if out[h] else 0.85 * score[h]) for h in hosts}
        for (src, dst), n in links.items():
            fresh[dst] += 0.85 * score[src] * n / out[src]
        score = fresh
    return score


def test_scores_equal_plain_pagerank(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "TOLERANCE", 1e-7)
    rng = random.Random(3)
    links = {(f"h{rng.randint(0, 14)}", f"h{rng.randint(0, 19)}"): rng.randint(1, 5) for _ in range(60)}
    seeds = [(f"h{i}", *rng.choice([(1.0, 0.0, 1.0), (0.0, 1.0, 1.0), (0.25, 0.5, 1.0), (0.0, 0.0, 0.1)])) for i in range(15)]
    table = spark.createDataFrame(seeds, "host string, trust double, distrust double, weight double")
    edges = spark.createDataFrame([(a, b, n) for (a, b), n in links.items()], "src string, dst string, links long")
    found = {r.host: (r.trust, r.distrust) for r in url_filter.spread(table, edges).collect()}
    against = {(b, a): n for (a, b), n in links.items()}
    column = lambda i: {row[0]: row[i] for row in seeds}
    for place, (score, graph) in enumerate([(column(1), links), (column(2), against)]):
        part, whole = plain_pagerank(score, graph), plain_pagerank(column(3), graph)
        for host, values in found.items():
            assert abs(values[place] - (part[host] / whole[host] if whole[host] else 0)) < 1e-4, host
    assert set(found) == {h for edge in links for h in edge} | {row[0] for row in seeds}
