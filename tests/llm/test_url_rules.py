"""Test the URL rule range join against brute-force matching. All URLs are synthetic."""

import random
import re

from orderlake.llm.url_rules import drop_blocked, classify_urls
from tests.llm.support import (
    NO_BROADCAST_CONF,
    SMALL_ARROW_BATCH_CONF,
    sort_rows,
    with_conflicting_columns,
)
from tests.support import create_df, settings

PAGE_SCHEMA = "page_id long, url string"
RULE_SCHEMA = "host string, path string, verdict string"
RULES = [
    ("org", "/", "allow"),
    ("Example.org", "/es/", "block"),
    ("example.org", "/es/", "allow"),
    ("org", "/es/a/long/path", "allow"),
    ("spam.test", None, "block"),
    ("spam.test", None, "block"),
    (None, "/private", "block"),
    ("example.org", "www", "block"),
    ("example.org", "/a#", "block"),
    ("test", "/", None),
]
URLS = [
    "https://WWW.Example.ORG/es/x?q=/y#z",
    "http://example.org/es/a/long/path/on",
    "http://notexample.org/es/",
    "http://example.org.test/es/",
    "http://www.example.org",
    "http://example.org?/es/",
    "http://example.org/ES/",
    "http://example.org/a#b",
    "http://example.org:80/es/",
    "http://a.b.spam.test",
    "http://spam-not.test/",
    "http://É.spam.test/é\n",
    "x/?u=ftp://spam.test/a://b",
    "file:///private/key",
    "http://example.org/" + "long/" * 20_000,
    "example.org/es/",
    "",
    None,
]


def brute_force_url_verdicts(pages, rules):
    for page_id, url in pages:
        match = re.search("://([^/?#]*)([^?#]*)", url or "")
        host, path = (
            (match[1].encode().lower().decode(), match[2]) if match else ("", "")
        )
        matching_rules = []
        for domain, prefix, verdict in rules:
            domain = (domain or "").lower()
            prefix = prefix or ""
            in_domain = not domain or f".{host}".endswith(f".{domain}")
            if verdict and in_domain and path.startswith(prefix):
                matching_rules.append(
                    (len(domain + prefix), len(domain), verdict, domain + prefix)
                )
        *_, verdict, rule = max(matching_rules, default=("allow", None))
        yield page_id, url, host, path, rule, verdict


def test_edge_case_urls_and_rules(spark):
    rows = [*enumerate(URLS), (0, URLS[0]), (0, URLS[1]), (None, URLS[0])]
    pages_df = with_conflicting_columns(
        create_df(spark, PAGE_SCHEMA, rows), "row host path key rule verdict page"
    )
    expected = list(brute_force_url_verdicts(rows, RULES))
    assert sort_rows(
        classify_urls(pages_df, create_df(spark, RULE_SCHEMA, RULES)).collect()
    ) == sort_rows(expected)
    assert expected[0][2:] == ("www.example.org", "/es/x", "example.org/es/", "block")

    filtered_df = drop_blocked(pages_df, create_df(spark, RULE_SCHEMA, RULES))
    assert filtered_df.columns == pages_df.columns
    expected_allowed = [row[:2] for row in expected if row[-1] == "allow"]
    assert sort_rows(filtered_df.select("page_id", "url").collect()) == sort_rows(
        expected_allowed
    )


def test_deeply_nested_rules_across_range_partitions_with_skewed_urls(spark):
    rng = random.Random(0)

    def generate_host_and_path():
        host = ".".join(
            rng.choices(["a", "b", "a-b", ""], [4, 4, 1, 1], k=rng.randint(1, 4))
        )
        return host, "".join(rng.choices(["/", "/a", "/ab", "/é"], k=rng.randrange(4)))

    rules = [
        (*generate_host_and_path(), rng.choice(["allow", "block"])) for _ in range(150)
    ]
    rows = [
        (n, "http://" + ("".join(generate_host_and_path()) if n % 3 else "a.b.a/a"))
        for n in range(1500)
    ]
    with settings(
        spark,
        NO_BROADCAST_CONF
        | SMALL_ARROW_BATCH_CONF
        | {"spark.sql.shuffle.partitions": "23"},
    ):
        actual = classify_urls(
            create_df(spark, PAGE_SCHEMA, rows), create_df(spark, RULE_SCHEMA, rules)
        ).collect()
    assert sort_rows(actual) == sort_rows(brute_force_url_verdicts(rows, rules))


def test_empty_tables(spark):
    assert (
        classify_urls(
            create_df(spark, PAGE_SCHEMA, []), create_df(spark, RULE_SCHEMA, RULES)
        ).collect()
        == []
    )
    classified_df = classify_urls(
        create_df(spark, PAGE_SCHEMA, [(1, URLS[0])]),
        create_df(spark, RULE_SCHEMA, []),
        "block",
    )
    assert classified_df.select("rule", "verdict").collect() == [(None, "block")]
