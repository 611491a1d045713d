"""Indexed rules give the verdicts of trying every rule."""

from ordertrail.llm.queries import URL_RULES
from ordertrail.llm.url_rules import Rule, judge_urls

# Invented addresses around the edges of hosts and paths.
URLS = ["http://a.example.com/en/1", "http://WWW.Example.com/en/?q", "http://www.example.com/EN/x", "https://x.net/es/", "http://x.net/es",
        "http://net/fr/a#b", "http://xnet/fr/", "http://example.com", "http://example.com?x=/en/", "no scheme.com/en/", None, "",
        "http://example.com.org/en/", "ftp://a.b.net/fr/x?y#z", "http://planet/es/", "x://y://www.example.com/en/", "http:///en/"]


def _plain(host, path, rules):
    best = None
    for rule in rules:
        own_host, slash, own_path = rule.pattern.partition("/")
        if (host == own_host or host.endswith("." + own_host)) and path.startswith(slash + own_path):
            best = rule if best is None or len(rule.pattern) > len(best.pattern) else best
    return (best.pattern, best.verdict) if best else (None, "allow")


def test_matches_trying_every_rule(spark):
    pages = spark.createDataFrame(list(enumerate(URLS)), "page_id long, url string")
    rules = [*URL_RULES, Rule("block", "org"), Rule("block", "example.com/e")]
    got = {r.page_id: r for r in judge_urls(pages, rules).collect()}
    assert len(got) == len(URLS)
    for i, url in enumerate(URLS):
        rest = url.split("://", 1)[1] if url and "://" in url else ""
        end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        host = "".join(c.lower() if c.isascii() else c for c in rest[:end])
        path = rest[end:].split("?")[0].split("#")[0]
        assert (got[i].host, got[i].path) == (host, path)
        assert (got[i].rule, got[i].verdict) == _plain(host, path, rules)


def test_wildcards_and_no_rules(spark):
    pages = spark.createDataFrame([(1, "http://ads7.site.com/x/track/1"), (2, "http://site.com/x")], "page_id long, url string")
    rules = [Rule("block", "ads*.site.com/*/track"), Rule("block", "*")]
    assert {r.page_id: r.rule for r in judge_urls(pages, rules).collect()} == {1: "ads*.site.com/*/track", 2: "*"}
    assert {r.verdict for r in judge_urls(pages, []).collect()} == {"allow"}
    assert judge_urls(pages.limit(0), rules).count() == 0
