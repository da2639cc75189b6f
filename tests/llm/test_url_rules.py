import re

import pytest
from inkling.llm.url_rules import DEFAULT_RULES, default_rules, judge_urls, judged_pages

NESTED = [("allow", "org/"), ("block", "b.org/x"), ("allow", "b.org/x/y"), ("block", "a.b.org/"), ("allow", "b.org/x"), ("block", "com"), ("allow", "x.com/é")]
URLS = [
    None, "", "no scheme/b.org/x", "http://", "http://ORG", "http://org/", "https://b.org/x", "https://b.org/x", "https://B.org/x/y?q=/x#f",
    "http://c.b.org/x/yz", "http://a.b.org/x/y", "http://ab.org/x", "http://com", "http://x.com/é/1", "http://x.com?/é", "http://x.com:80/é",
    "http://.org/", "http://b.org./x", "a://b.org/u://com/x", "http://b.org#/x", "http://org.b/x", "http://b.org/\nx", "http://ÉX.com/",
]


def judged(url, rules, default):
    parts = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda m: m[0].lower(), parts[1]), parts[2]) if parts else ("", "")
    best = None
    for verdict, rule in rules:
        rule_host, slash, rest = rule.partition("/")
        if (host == rule_host or host.endswith("." + rule_host)) and path.startswith(slash + rest):
            best = max(best or (0, "", ""), (len(rule), verdict, rule))
    return host, path, best and best[2], best[1] if best else default


@pytest.mark.parametrize("rules", [NESTED, list(DEFAULT_RULES), []])
def test_every_address_gets_its_longest_rule(spark, rules):
    pages = spark.createDataFrame([(i, u, "extra") for i, u in enumerate(URLS)] + [(0, None, "extra")], "page_id long, url string, host string")
    got = judge_urls(pages, spark.createDataFrame(rules, "verdict string, rule string"), default="block").collect()
    assert len(got) == len(URLS) + 1
    for row in got:
        assert tuple(row)[1:] == judged(URLS[row.page_id], rules, "block"), URLS[row.page_id]


def test_the_pages_of_a_crawl(spark, odd):
    urls = {r.page_id: r.url for r in spark.read.parquet(f"{odd}/pages.parquet").collect()}
    got = judged_pages(spark, odd).collect()
    assert len(got) == spark.read.parquet(f"{odd}/pages.parquet").count()
    assert all(tuple(r)[1:] == judged(urls[r.page_id], DEFAULT_RULES, "allow") for r in got)
    assert {r.rule for r in got} > {None, "org/"}


def test_no_pages(spark):
    empty = spark.createDataFrame([], "page_id long, url string")
    assert judge_urls(empty, default_rules(spark)).count() == 0


def test_runs_without_python(spark, odd):
    plan = judged_pages(spark, odd)._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow|ExistingRDD", plan)
