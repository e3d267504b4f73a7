"""Tests for URL filtering rules. All URLs are synthetic."""

import random
import re
from itertools import product

from candlemill.llm.url_filters import (
    filter_urls,
    pattern_rules,
    build_rule_index,
    site_rules,
)
from tests.llm.corpus import (
    preserves_clashing_columns,
    uses_python_udf,
    table,
    with_clashing_columns,
)


def make_rules(spark, sites=(), patterns=()):
    site_rules_df = site_rules(
        table(spark, sites, "verdict string, host string, path string")
    )
    return site_rules_df.unionByName(
        pattern_rules(table(spark, patterns, "verdict string, pattern string"))
    )


def evaluate_urls(spark, urls, **rules):
    pages = with_clashing_columns(
        table(spark, [(url, "old") for url in urls], "url string, host string")
    )
    result_df = filter_urls(pages, make_rules(spark, **rules))
    assert not uses_python_udf(result_df)
    rows = result_df.collect()
    assert len(rows) == len(urls) and preserves_clashing_columns(rows)
    return {
        row.url: (row.host, row.path, row.site_rule or row.pattern_rule, row.verdict)
        for row in rows
    }


def test_longest_site_rule_takes_precedence_with_pattern_fallback(spark):
    sites = [
        ("allow", "org", "/"),
        ("block", "Example.org", "/en/1"),
        ("block", None, "/"),
    ] * 2
    sites += [("allow", "tie.test", None), ("block", "tie.test", "")]
    patterns = [
        ("block", "^casino^"),
        ("block", "/get/*.exe^"),
        ("block", "spam"),
        ("block", None),
    ]
    patterns += [("allow", "^casino^royale^")]
    long_path = "/" + "a/" * 50_000
    expected = {
        "x://W.Example.ORG/en/12?a#b": (
            "w.example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/EN/1": ("example.org", "/EN/1", "org/", "allow"),
        "http://notexample.org/en/1": ("notexample.org", "/en/1", "org/", "allow"),
        "http://example.org": ("example.org", "", None, "allow"),
        "http://example.org:80/en/1": ("example.org:80", "/en/1", None, "allow"),
        "http://a.test?to=http://example.org/en/1": ("a.test", "", None, "allow"),
        "http://a.test/.example.org/en/1": (
            "a.test",
            "/.example.org/en/1",
            None,
            "allow",
        ),
        "http://tie.test": ("tie.test", "", "tie.test", "block"),
        "http://tie.tests/": ("tie.tests", "/", None, "allow"),
        "http://casino.org/": ("casino.org", "/", "org/", "allow"),
        "http://É.test/#Casino": ("É.test", "/", "^casino^", "block"),
        "http://casinos.test/": ("casinos.test", "/", None, "allow"),
        "http://a.test/casino-royale": (
            "a.test",
            "/casino-royale",
            "^casino^royale^",
            "allow",
        ),
        "http://a.test/get/x\n.EXE": ("a.test", "/get/x\n.EXE", "/get/*.exe^", "block"),
        "http://a.test/get/x_exe": ("a.test", "/get/x_exe", None, "allow"),
        "http://antispammer.test": ("antispammer.test", "", "spam", "block"),
        f"http://org{long_path}": ("org", long_path, "org/", "allow"),
        "example.org/en/1/spam": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    assert (
        evaluate_urls(spark, [*expected] * 2, sites=sites, patterns=patterns)
        == expected
    )


def test_indexed_pattern_lookup_matches_brute_force(spark):
    rng = random.Random(2)
    patterns = {
        "".join(rng.choices(["a", "b", "ab", "/", ".", "^", "*"], k=5))
        for _ in range(60)
    }
    patterns = [pattern for pattern in patterns if pattern.count("*") < 2]
    urls = [
        "x://" + "".join(parts) for parts in product(["a", "b", "/", "."], repeat=5)
    ]
    char_to_regex = {"*": ".*", "^": r"(^|[^a-z]|$)", ".": r"\."}

    def find_longest_match(url):
        matches = [
            p
            for p in patterns
            if re.search("".join(char_to_regex.get(c, c) for c in p), url[4:])
        ]
        return max(matches, key=lambda pattern: (len(pattern), pattern), default=None)

    actual = evaluate_urls(
        spark, urls, patterns=[("block", pattern) for pattern in patterns]
    )
    assert {url: row[2] for url, row in actual.items()} == {
        url: find_longest_match(url) for url in urls
    }


def test_rule_is_indexed_by_rarest_complete_token(spark):
    url_tokens = table(
        spark, [("example",)] * 5 + [("org",)] * 3 + [("en",)] * 2, "token string"
    )
    rules = make_rules(
        spark,
        [("block", "example.org", "/en/1")],
        [("block", "ads*^org^"), ("block", "x")],
    )
    index = build_rule_index(rules, url_tokens).select("name", "token")
    assert dict(index.collect()) == {
        "example.org/en/1": "en",
        "ads*^org^": "org",
        "x": "",
    }


def test_empty_tables(spark):
    assert evaluate_urls(spark, [], patterns=[("block", "a")]) == {}
    assert evaluate_urls(spark, ["x://a/b"]) == {"x://a/b": ("a", "/b", None, "allow")}
