"""Address rules on hand-worked cases, and template verdicts learned from them."""

from stratocast.llm.url_filter import Rule, judge, page_verdicts, pool_alike

CASES = [
    ("http://Example.COM/en/1", "example.com", "/en/1", "example.com/en/", "block"),
    ("https://www.example.com/en/x?y#z", "www.example.com", "/en/x", "www.example.com/en/", "allow"),
    ("http://a.www.example.com/en/", "a.www.example.com", "/en/", "www.example.com/en/", "allow"),
    ("http://badexample.com/en/1", "badexample.com", "/en/1", "com/", "allow"),
    ("http://x.net/es/1", "x.net", "/es/1", "net/es/", "block"),
    ("http://x.net/ES/1", "x.net", "/ES/1", None, None),
    ("http://shop.com", "shop.com", "", None, None),
    ("http://shop.com?q=/a/b", "shop.com", "", None, None),
    ("example.com/en/1", "", "", None, "allow"),
    (None, "", "", None, "allow"),
    ("", "", "", None, "allow"),
    ("a://b://c/d", "b:", "//c/d", None, None),
]


def test_hosts_paths_and_longest_rules(spark):
    pages = spark.createDataFrame([(i, c[0], "h", 0.5, "old") for i, c in enumerate(CASES)], "page_id long, url string, host string, share double, judged string")
    rows = judge(pages).orderBy("page_id").collect()
    assert len(rows) == len(CASES)
    for row, (_, host, path, rule, verdict) in zip(rows, CASES):
        assert (row.judged.host, row.judged.path, row.judged.rule) == (host, path, rule)
        assert row.judged.verdict == (verdict or row.judged.verdict) and row.judged.verdict in ("allow", "block") and row.host == "h"
    assert judge(pages.limit(0)).count() == 0


def test_templates_carry_verdicts_to_pages_without_rule(spark):
    rules = (Rule("block", "site.org/spam/a"), Rule("allow", "site.org/news/"))
    urls = [f"http://site.org/{kind}/{sub}{i}/page" for kind, sub in (("spam", "a"), ("spam", "b"), ("news", "n")) for i in range(200)]
    pages = spark.createDataFrame([(u,) for u in urls] + [("http://other.org/blog/1",)], "url string")
    found = {r.url: r.judged.verdict for r in judge(pages, rules).collect()}
    assert all(found[u] == ("allow" if "/news/" in u else "block") for u in urls)


def test_pages_unlike_any_labelled_one_are_allowed(spark, mid_dir):
    rows = page_verdicts(spark, mid_dir).where("host like '%.net' or host like '%.org'").collect()
    blocked = {(r.host[-3:], r.path.split("/")[1]) for r in rows if r.verdict == "block"}
    allowed = {(r.host[-3:], r.path.split("/")[1]) for r in rows if r.verdict == "allow"}
    assert blocked == {("net", "es"), ("net", "fr")}
    assert allowed == {("net", "en"), ("net", "de"), *(("org", x) for x in ("en", "de", "es", "fr"))}


def test_small_branches_pool_with_siblings_like_them(spark):
    assert pool_alike([(0, 900), (1, 8), (5, 6), (290, 300)]) == [(0, 900), (1, 8), (295, 306), (295, 306)]
    assert pool_alike([]) == [] and pool_alike([(2, 3)]) == [(2, 3)]
    rules = (Rule("block", "site.org/spam/a"), Rule("block", "site.org/junk/a"), Rule("allow", "site.org/news/"), Rule("allow", "site.org/blog/a"))
    kinds = (("spam/a", 200), ("junk/a", 3), ("junk/b", 3), ("news/a", 2_000), ("blog/a", 3), ("blog/b", 3))
    pages = spark.createDataFrame([(f"http://site.org/{kind}{i}",) for kind, n in kinds for i in range(n)], "url string")
    found = {(r.judged.path[:7], r.judged.verdict) for r in judge(pages, rules).collect()}
    assert found == {("/spam/a", "block"), ("/junk/a", "block"), ("/junk/b", "block"), ("/news/a", "allow"), ("/blog/a", "allow"), ("/blog/b", "allow")}
