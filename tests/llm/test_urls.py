"""Rules and learned verdicts for addresses."""

from __future__ import annotations

from roadrisk.llm.labelled_urls import labelled_addresses
from roadrisk.llm.urls import judge_urls

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
CASES = [
    ("http://A.Example.NET/en/1?x#y", "a.example.net", "/en/1", "example.net/en/"),
    ("https://example.net/fr/", "example.net", "/fr/", "net/"),
    ("https://net/", "net", "/", "net/"),
    ("https://b.net", "b.net", "", None),
    ("https://notexample.com/de/1", "notexample.com", "/de/1", None),
    ("https://m.example.com/de/a://b", "m.example.com", "/de/a://b", "example.com/de/"),
    ("x://é.org?q=/fr/", "é.org", "", None),
    ("mailto:someone", "", "", None), ("", "", "", None), (None, "", "", None),
    ("a\nb://h.org/fr/\nc#d", "h.org", "/fr/\nc", "org/fr/"),
]


def test_parts_and_rules(spark):
    pages = spark.createDataFrame([(i, x[0], "h") for i, x in enumerate(CASES)], "page_id long, url string, Host string")
    none = spark.createDataFrame([], "host string, path string, verdict string")
    got = judge_urls(pages, RULES, none).orderBy("page_id").collect()
    assert [(x.host, x.path, x.rule) for x in got] == [x[1:] for x in CASES]
    assert [x.verdict for x in got] == [RULES.get(x[3], "allow") for x in CASES]


def test_learned_verdicts_carry_over(spark):
    rows = [(f"shop{i}.bad-casino.com", f"/win/{i}", "block") for i in range(80)] + [(f"news{i}.paper.com", f"/story/{i}", "allow") for i in range(80)]
    labelled = spark.createDataFrame(rows, "host string, path string, verdict string")
    pages = spark.createDataFrame([(1, "http://other.bad-casino.com/win/now"), (2, "http://daily.paper.com/story/x")], "page_id long, url string")
    assert [x.verdict for x in judge_urls(pages, RULES, labelled).orderBy("page_id").collect()] == ["block", "allow"]
    one = labelled.where("verdict = 'block'")
    assert {x.verdict for x in judge_urls(pages, RULES, one).collect()} == {"block"}


def test_shipped_table_tells_kinds_of_sites_apart(spark):
    """Hosts made up for this test, none of them in the table."""
    labelled = spark.createDataFrame(labelled_addresses(), "host string, path string, verdict string")
    bad = ["casino-win.com", "free-bets.io", "cheap-pills-here.com", "spam-farm.org", "ads-track.com", "xxx-porn.com"]
    good = ["thren.example.com", "www.cooking-school.org", "blog.thewh.com", "stadtarchiv.org", "m.ththda.example.com", "gazette.org"]
    rows = [(f"https://{host}/{lang}/{k}", host in bad) for host in bad + good for lang in ("en", "de", "fr", "es") for k in (7, 460)]
    pages = spark.createDataFrame([(i, url) for i, (url, _) in enumerate(rows)], "page_id long, url string")
    got = {x.page_id: x.verdict == "block" for x in judge_urls(pages, {}, labelled).collect()}
    assert sum(got[i] == x[1] for i, x in enumerate(rows)) >= 0.95 * len(rows)
    # No ordinary page is blocked for its language.
    assert [url for i, (url, unwanted) in enumerate(rows) if got[i] and not unwanted] == []


def test_no_pages(spark):
    pages = spark.createDataFrame([], "page_id long, url string")
    labelled = spark.createDataFrame(labelled_addresses(), "host string, path string, verdict string")
    assert judge_urls(pages, RULES, labelled).count() == 0
