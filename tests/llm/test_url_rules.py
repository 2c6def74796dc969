"""URL rules against regular expressions and SQL, on made-up URLs and on the page tables."""

import os
import random
import re

import duckdb
import pytest

from seqyard.llm import url_rules


def as_pattern(rule: str) -> re.Pattern:
    """The same rule as a regular expression over bytes."""
    literal_slash, out = False, []
    for i, c in enumerate(rule):
        if c == "*":
            last = not rule[i:].strip("*")
            out.append("[\\s\\S]*" if last or literal_slash else "[^/]*")
        else:
            literal_slash |= c == "/"
            out.append(re.escape(c))
    return re.compile("".join(out).encode())


def test_all_rules_at_once_equal_single_patterns():
    rng = random.Random(2)
    rules = ["".join(rng.choices("ab./*", k=rng.randrange(1, 12))) for _ in range(150)] + ["*", "é*", "a" * 200 + "*"]
    texts = ["".join(rng.choices("ab./", k=rng.randrange(0, 14))).encode() for _ in range(300)] + [b"", "éa".encode(), b"a" * 5000]
    found = url_rules.Automaton(rules).fits(texts)
    assert found.tolist() == [[bool(as_pattern(r).fullmatch(t)) for r in rules] for t in texts]


def test_longest_site_rule_wins_and_other_urls_are_judged_by_wildcards(spark):
    urls = ["http://Example.ORG/es/1", "http://sub.example.org/en/12?x", "http://notexample.org/es/", "http://org", "http://a.com/fr/", "http://a.com/x/de/",
            "http://big-casino.net/", "http://a.net/big-casino", "http://a.net/login#x", None, "example.org/es/", "", "x://a.org/" + "y" * 50_000, "http://a.net/b/c.exe"]
    frame = spark.createDataFrame([(i, u, "x") for i, u in enumerate([*urls, urls[0]])], "page_id int, url string, verdict string")
    found = {r.page_id: r for r in url_rules.judge_urls(frame, url_rules.SITES, url_rules.UNWANTED).collect()}
    assert [found[i].rule for i in range(15)] == ["example.org/es/", "example.org/en/1", "org/", None, "com/fr/", *[None] * 7, "org/", None, "example.org/es/"]
    assert "".join(found[i].verdict[0] for i in range(15)) == "bbaaaababaaaabb"
    assert (found[0].host, found[0].path, found[1].path, found[9].host, found[10].path) == ("example.org", "/es/1", "/en/12", "", "")
    assert url_rules.judge_urls(frame.limit(0), url_rules.SITES).count() == 0
    assert {r.verdict for r in url_rules.judge_urls(frame, []).collect()} == {"allow"}


@pytest.mark.parametrize("size", ["sf0.1", "odd"])
def test_pages_equal_sql(spark, size):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], size)
    with duckdb.connect() as db:
        db.execute(f"CREATE VIEW pages AS SELECT * FROM '{tables}/pages.parquet'")
        expected = db.execute(url_rules.JUDGED_PAGES).fetchall()
    found = [tuple(r) for r in url_rules.pages_by_url_rules(spark, tables).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str) and len({r[4] for r in found}) == 2
