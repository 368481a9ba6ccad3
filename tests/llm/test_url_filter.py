"""Tests for URL filtering against a brute-force reference implementation. All URLs are synthetic."""

import random
import re

from ledgercast.llm.url_filter import RULE_SCHEMA, apply_url_rules

PAGE_SCHEMA = "page_id bigint, url string"


def reference_url_filter(page_id, url, rules, default):
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = host.encode().lower().decode()
    matching_rules = [
        (
            len(domain + (prefix or "")),
            len(domain),
            verdict,
            domain.lower() + (prefix or ""),
        )
        for verdict, domain, prefix in rules
        if domain
        and verdict
        and f".{host}".endswith(f".{domain.lower()}")
        and path.startswith(prefix or "")
    ]
    _, _, verdict, rule = max(matching_rules, default=(0, 0, default, None))
    return page_id, host, path, rule, verdict


def assert_filter_matches_reference(rows_of, pages, rules, default="allow"):
    actual = apply_url_rules(
        rows_of(PAGE_SCHEMA, pages), rows_of(RULE_SCHEMA, rules), default
    ).collect()
    assert sorted(map(tuple, actual), key=str) == sorted(
        {reference_url_filter(*page, rules, default) for page in pages}, key=str
    )


def test_many_nested_rules_with_skewed_host(spark, rows_of):
    rng = random.Random(0)

    def random_host():
        return ".".join(rng.choices(["a", "ab", "b", "a-b"], k=rng.randint(1, 3)))

    def random_path():
        return (
            "/"
            + "".join(rng.choices("é/", k=rng.randint(0, 3)))
            + "x" * rng.randint(0, 70)
        )

    rules = [
        (rng.choice(["allow", "block"]), random_host(), random_path())
        for _ in range(600)
    ]
    pages = [
        (
            n,
            (
                f"http://{random_host()}{random_path()}"
                if n % 3
                else "http://a.b/é/xxxxxxxx"
            ),
        )
        for n in range(1500)
    ]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        assert_filter_matches_reference(rows_of, pages, rules)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_url_and_rule_edge_cases(rows_of):
    rules = [
        ("allow", "com", "/"),
        ("allow", "com", "/"),
        ("block", "Example.COM", "/en/"),
        ("allow", "example.com", "/en/"),
        ("allow", "com", "/en/12345678"),
        ("allow", "org", None),
        ("allow", None, "/"),
        (None, "net", "/"),
    ]
    urls = [
        None,
        "",
        "example.com/en/",
        "http://",
        "HTTP://WWW.EXAMPLE.COM/EN/",
        "x://É.com/",
        "http://a.org?q=/en/",
    ]
    urls += [
        "http://example.com",
        "http://example.com:80/en/",
        "http://notexample.com/en/",
        "http://a.net/#://b.com/",
    ]
    urls += [
        "http://example.com/en/12345678",
        "http://example.com/en/\U0010ffff\n" + "x" * 50_000,
        "http://com./",
    ]
    assert_filter_matches_reference(
        rows_of,
        [*enumerate(urls), (0, None), (None, "http://a.com/")],
        rules,
        default="block",
    )


def test_empty_pages_or_rules(rows_of):
    assert_filter_matches_reference(rows_of, [], [("block", "com", "/")])
    assert_filter_matches_reference(rows_of, [(1, "http://a.com/")], [])
