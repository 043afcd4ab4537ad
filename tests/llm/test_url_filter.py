"""Allow and block lists against a plain version, on made-up pages."""

import random

import pytest

from moodflow.llm import url_filter


def _plain_rule(url):
    rest = (url or "").partition("://")[2]
    host, path = "", ""
    for i, c in enumerate(rest + "?"):
        if c in "/?#":
            host = "".join(x.lower() if x.isascii() else x for x in rest[:i])
            path = rest[i:].partition("#")[0].partition("?")[0]
            break
    fits = [(len(h + p), h + p, v) for h, p, v in url_filter.RULES if f".{host}".endswith(f".{h}") and path.startswith(p)]
    return (host, path, *(max(fits)[1:] if fits else (None, None)))


def _judged(spark, rows, redirects=None):
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, host string")
    links = redirects and spark.createDataFrame(redirects, "from_url string, to_url string")
    found = url_filter.judge_pages(pages, url_filter.rule_table(spark), links).collect()
    assert len(found) == len(rows)
    return {r["page_id"]: tuple(r)[1:] for r in found}


def test_rules_match_plain_version(spark):
    rng = random.Random(0)
    hosts = ["org", "example.org", "A.Example.org", "xexample.org", "a.com", "com", "b.net", "", "É.org", "a..org", "org:80"]
    paths = ["", "/", "/es/", "/es", "/en/1?x=/es/", "/en/12#/fr/", "/fr/a", "/de/", "?/de/", "#a", "/DE/", "/de/\n"]
    urls = [f"{s}{h}{p}" for s in ("http://", "HTTPS://", "") for h in hosts for p in paths]
    urls += [None, None, "", "://", "a?b=http://example.org/es/", "http://example.org/es/" + "x" * 50_000]
    rng.shuffle(urls)
    got = _judged(spark, [(i, u, None) for i, u in enumerate(urls)])
    for i, url in enumerate(urls):
        host, path, rule, verdict = _plain_rule(url)
        assert got[i] == (host, path, rule, verdict or "allow"), url


def _canonical(target):
    return f"<head><link href='{target}' data-x=1 rel=canonical></head>"


def test_blocks_reach_aliases_but_not_allowed_pages(spark):
    blocked = "http://example.org/es/1"
    rows = [
        (1, "http://a.net/1", _canonical(blocked)),
        (2, "http://a.net/2", '<META content="0; URL=/1" http-equiv="Refresh">'),  # by way of page 1
        (3, "http://a.com/fr/3", _canonical(blocked)),  # a rule allows it
        (4, "http://a.net/4", f"<!-- {_canonical(blocked)} --><script>'{_canonical(blocked)}'</script>"),
        (5, "http://a.net/5", _canonical("//A.NET/6#x")),
        (6, "http://a.net/6", _canonical("http://a.net/6")),
        (7, "http://a.net/7?a=1&b=2", None),
        (8, "http://a.net/dir/8", _canonical("7?a=1&amp;b=2")),
        (9, None, _canonical(blocked)),
        (10, "http://a.net", _canonical("#top")),
        (10, "http://a.net", None),  # a repeated row
    ]
    redirects = [("http://a.net/dir/7?a=1&b=2", "http://b.com/de/"), ("http://A.net/", "http://example.org/en/1"), (None, blocked)]
    verdicts = {i: r[3] for i, r in _judged(spark, rows, redirects).items()}
    expected = {1: "block", 2: "block", 3: "allow", 4: "allow", 5: "allow", 6: "allow", 7: "allow", 8: "block", 9: "allow", 10: "block"}
    assert verdicts == expected


@pytest.mark.parametrize("rules", [(), url_filter.RULES[:1]])
def test_no_pages_and_few_rules(spark, rules):
    table = url_filter.rule_table(spark, url_filter.RULES).limit(0) if not rules else url_filter.rule_table(spark, rules)
    nothing = spark.createDataFrame([], "page_id long, url string, html string")
    assert url_filter.judge_pages(nothing, table).columns == ["page_id", "host", "path", "rule", "verdict"]
    assert url_filter.judge_pages(nothing, table).count() == 0
