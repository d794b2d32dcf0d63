"""Tests for URL filtering. All hosts and URLs are synthetic."""

import random
import re

from citeloom.llm import queries, queries_sql
from citeloom.llm.url_filter import (
    UNWANTED_PATTERNS,
    index_rules,
    classify_urls,
    compile_pattern_rules,
    compile_site_rules,
)
from citeloom.storage import create_local_df
from tests.support import assert_matches_sql, assert_same_rows, get_physical_plan, table

LONG_PATH = "/en/" + "a/" * 20_000
CASES = [
    (None, "", "", None, "allow"),
    ("", "", "", None, "allow"),
    ("example.com/en/1", "", "", None, "allow"),
    ("http://example.com", "example.com", "", None, "allow"),
    ("http://example.com?x=/en/", "example.com", "", None, "allow"),
    ("http://EXAMPLE.com/en/1?q#f", "example.com", "/en/1", "example.com/en/", "block"),
    ("http://example.com/EN/1", "example.com", "/EN/1", "com/", "allow"),
    ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
    (
        "x://a.www.example.com/en/#/x",
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    (
        "http://awww.example.com/en/",
        "awww.example.com",
        "/en/",
        "example.com/en/",
        "block",
    ),
    ("http://É.net/fr/\n", "É.net", "/fr/\n", "net/fr/", "block"),
    ("x://net/es/://b.com/", "net", "/es/://b.com/", "net/es/", "block"),
    ("http://a.org/b.net/es/", "a.org", "/b.net/es/", None, "allow"),
    ("http://a.net:80/es/", "a.net:80", "/es/", None, "allow"),
    ("http://casino.com/", "casino.com", "/", "com/", "allow"),
    ("http://big-CASINO.org/", "big-casino.org", "/", None, "block"),
    ("http://occasinoal.org/", "occasinoal.org", "/", None, "allow"),
    (
        f"http://example.com{LONG_PATH}",
        "example.com",
        LONG_PATH,
        "example.com/en/",
        "block",
    ),
]


def make_site_rules(spark, rows):
    return compile_site_rules(
        create_local_df(spark, rows, "verdict string, host string, path string")
    )


def make_block_pattern_rules(spark, patterns):
    rows = [("block", pattern) for pattern in patterns]
    return compile_pattern_rules(
        create_local_df(spark, rows, "verdict string, pattern string")
    )


def make_pages_df(spark, urls):
    rows = [(None, url, "extra", "extra", "old") for url in urls]
    schema = "page_id long, url string, token string, row string, rule string"
    return create_local_df(spark, rows, schema)


def plain_regex(pattern: str) -> re.Pattern:
    metacharacters = {"*": ".*", "^": "(^|[^a-z0-9]|$)", "|": "(^|$)"}
    return re.compile(
        "".join(metacharacters.get(c, re.escape(c)) for c in pattern), re.IGNORECASE
    )


def test_classifies_edge_case_urls_and_ignores_invalid_rules(spark, either_path):
    invalid_rules = [
        ("block", None, "/"),
        (None, "org", "/"),
        ("block", "com", "?x"),
        ("block", "", ""),
    ]
    rules_df = make_site_rules(spark, [*queries.SITE_RULES * 2, *invalid_rules])
    rules_df = rules_df.unionByName(
        make_block_pattern_rules(spark, ["^casino^", None, ""])
    )
    classified_df = classify_urls(
        make_pages_df(spark, [case[0] for case in CASES] * 2), rules_df
    )
    assert_same_rows(
        classified_df.select("url", "host", "path", "rule", "verdict"), CASES * 2
    )
    assert classified_df.filter("token = 'extra' AND row = 'extra'").count() == 2 * len(
        CASES
    )


def test_block_rule_wins_ties_and_null_path_matches_any_path(spark):
    rules_df = make_site_rules(
        spark, [("allow", "a.org", None), ("block", "A.org", "")]
    )
    classified_df = classify_urls(
        make_pages_df(spark, ["x://a.org", "x://b.a.org/c", "x://a.organ"]), rules_df
    )
    expected = [("a.org", "block"), ("a.org", "block"), (None, "allow")]
    assert_same_rows(classified_df.select("rule", "verdict"), expected)


def test_indexed_pattern_matching_matches_brute_force(spark):
    rng = random.Random(0)
    fragments = ["a", "B", "ab", "1", ".", "/", "-", "\\", "("]
    addresses = {
        "h/" + "".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(300)
    }
    patterns = {
        "".join(rng.choices([*fragments, *"*^^|"], k=rng.randint(2, 6)))
        for _ in range(300)
    }
    regexes = {pattern: plain_regex(pattern) for pattern in patterns}
    expected = []
    for address in addresses:
        matching_patterns = [
            pattern for pattern, regex in regexes.items() if regex.search(address)
        ]
        expected.append(
            (
                f"x://{address}",
                max(matching_patterns, key=lambda p: (len(p), p), default=None),
            )
        )
    classified_df = classify_urls(
        make_pages_df(spark, [url for url, _ in expected]),
        make_block_pattern_rules(spark, patterns),
    )
    assert_same_rows(classified_df.select("url", "pattern"), expected)


def test_rule_is_indexed_by_its_rarest_complete_token(spark):
    postings_df = create_local_df(
        spark, [("www",)] * 3 + [("shop",)] * 2 + [("ads",)], "token string"
    )
    rules_df = make_block_pattern_rules(
        spark, ["|www.shop.*/ads/", "^www.shop.ads", "track*"]
    )
    expected = [("|www.shop.*/ads/", "ads"), ("^www.shop.ads", "shop"), ("track*", "")]
    assert_same_rows(
        index_rules(rules_df, postings_df).select("name", "token"), expected
    )


def test_handles_empty_pages_or_rules(spark):
    assert (
        classify_urls(
            make_pages_df(spark, []), make_site_rules(spark, queries.SITE_RULES)
        ).collect()
        == []
    )
    classified_df = classify_urls(
        make_pages_df(spark, ["x://a.com/"]),
        make_site_rules(spark, []),
        default="block",
    )
    assert_same_rows(classified_df.select("rule", "verdict"), [(None, "block")])


def test_query_matches_sql_without_python_udfs(spark, data_dir):
    result_df = queries.url_verdicts(spark, data_dir)
    assert_matches_sql(result_df, queries_sql.URL_VERDICTS, data_dir)
    assert not re.search("Python|Arrow|NestedLoop|html", get_physical_plan(result_df))


def test_query_with_stored_patterns_matches_brute_force(spark, data_dir, tmp_path):
    (tmp_path / "pages.parquet").symlink_to(f"{data_dir}/pages.parquet")
    patterns_df = create_local_df(
        spark, [("block", "/de/")], "verdict string, pattern string"
    )
    patterns_df.write.parquet(str(tmp_path / "url_patterns.parquet"))
    regexes = list(map(plain_regex, ["/de/", *UNWANTED_PATTERNS]))
    expected = []
    for page in table(data_dir, "pages"):
        host, path = re.search("://([^/?#]*)([^?#]*)", page["url"]).groups()
        matching_rules = [
            (site + path_prefix, verdict)
            for verdict, site, path_prefix in queries.SITE_RULES
            if f".{host.lower()}".endswith(f".{site}") and path.startswith(path_prefix)
        ]
        pattern_decision = None, (
            "block" if any(r.search(page["url"]) for r in regexes) else "allow"
        )
        decision = max(
            matching_rules, key=lambda rule: len(rule[0]), default=pattern_decision
        )
        expected.append((page["page_id"], host.lower(), path, *decision))
    result_df = queries.url_verdicts(spark, str(tmp_path))
    assert_same_rows(result_df.drop("pattern"), expected)
    assert (None, "block") in {row[-2:] for row in expected}
    assert "Join" not in get_physical_plan(result_df)
