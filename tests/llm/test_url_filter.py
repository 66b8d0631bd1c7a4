"""URL filter: rules, and decisions that reach aliases."""

from sparktab.llm import url_filter

RULES = [("allow", "org/"), ("block", "bad.org/x/"), ("block", "net/z")]
# Made-up pages: a chain of redirects into a blocked address, aliases of it, and odd addresses.
PAGES = [
    (1, "https://WWW.Bad.org/x/1?q=1#f", None), (2, "http://a.com/1", '<meta http-equiv="refresh" content="0; url=http://b.com/1">'),
    (3, "http://b.com/1", '<link rel="canonical" href="http://c.net/zz">'), (4, "http://m.a.com/1.html#top", ""), (5, "http://d.com/", ""),
    (6, None, None), (7, "no address", "x"), (8, "http://bad.org", ""), (9, "http://e.com/1", '<link href="http://ok.org/1" rel=canonical>'),
    (10, "http://e.com/1/", '<link rel="canonical" href="http://c.net/zy">'), (5, "http://d.com/", "")]


def test_verdicts(spark):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    rows = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_filter.judge(pages, RULES).collect()}
    assert rows == {
        1: ("www.bad.org", "/x/1", "bad.org/x/", "block"), 2: ("a.com", "/1", None, "block"), 3: ("b.com", "/1", None, "block"),
        4: ("m.a.com", "/1.html", None, "block"), 5: ("d.com", "/", None, "allow"), 6: ("", "", None, "allow"), 7: ("", "", None, "allow"),
        8: ("bad.org", "", None, "allow"), 9: ("e.com", "/1", None, "allow"), 10: ("e.com", "/1/", None, "allow")}


def test_relative_targets(spark):
    base = "http://a.com/x/y/p.html?q=1#f"
    expected = {"/new": "http://a.com/new", "//b.com/n": "http://b.com/n", "n": "http://a.com/x/y/n", "../n?a=/../b": "http://a.com/x/n?a=/../b",
                "../../../n/./m": "http://a.com/n/m", "..": "http://a.com/x/", "?r=2": "http://a.com/x/y/p.html?r=2", "": "http://a.com/x/y/p.html",
                "https://c.com/1/../2": "https://c.com/2", "mailto:x": "mailto:x"}
    rows = spark.createDataFrame([(base, t) for t in expected] + [("http://a.com", "n")], "base string, target string")
    found = rows.select("target", url_filter.resolved(rows["base"], rows["target"])).collect()
    assert [tuple(r) for r in found] == [*expected.items(), ("n", "http://a.com/n")]


def test_decisions_reach_relative_and_later_links(spark):
    # Made-up pages of a host where only /zz is blocked.
    link, refresh = '<link rel="canonical" href="{}">', '<meta http-equiv="refresh" content="0; url={}">'
    pages = [(1, "http://a.com/1", link.format("/new")), (2, "http://a.com/new", refresh.format("//c.net/zz")),
             (3, "http://d.com/x/1", link.format("http://ok.com/1") + link.format("http://c.net/zz")),
             (4, "http://e.com/1", '<base href="http://c.net/">' + link.format("zz")), (5, "http://f.com/1", link.format("zz"))]
    found = url_filter.judge(spark.createDataFrame(pages, "page_id long, url string, html string"), RULES).collect()
    assert {r["page_id"]: r["verdict"] for r in found} == {1: "block", 2: "block", 3: "block", 4: "block", 5: "allow"}


def test_given_links_clashing_names_and_no_pages(spark):
    pages = spark.createDataFrame([(1, "http://a.com/1", None, "old")], "page_id long, url string, html string, verdict string")
    links = spark.createDataFrame([("http://a.com/1", "http://c.net/z1"), (None, "x")], "source string, target string")
    assert [r["verdict"] for r in url_filter.judge(pages, RULES, links=links).collect()] == ["block"]
    assert url_filter.judge(pages.limit(0), RULES).count() == 0


def test_names_that_clash_with_the_operator_s_own(spark):
    pages = spark.createDataFrame([(1, "http://c.net/zz", None, "a", "b", "old")], "page_id long, url string, html string, _alias string, _blocked string, Verdict string")
    found = url_filter.judge(pages, RULES)
    assert found.columns == ["page_id", "url", "html", "_alias", "_blocked", "host", "path", "rule", "verdict"]
    assert found.first()["verdict"] == "block" and found.first()["_alias"] == "a"
