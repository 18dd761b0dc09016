from __future__ import annotations

import random
import re
from itertools import product

import pytest

from carestrata.llm.queries import URL_RULES
from carestrata.llm.url_filter import Vocabulary, classify_urls
from tests.llm.corpora import assert_extra_columns_preserved, documents
from tests.support import assert_rows, make_df

# Synthetic URLs with the expected host, path, rule and verdict.
RULE_CASES = [
    (
        "https://WWW.Example.com/en/x?q=/#f",
        "www.example.com",
        "/en/x",
        "www.example.com/en/",
        "allow",
    ),
    (
        "http://a.b.example.com/en/",
        "a.b.example.com",
        "/en/",
        "example.com/en/",
        "block",
    ),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
    ("http://warez.example.com/", "warez.example.com", "/", "com/", "allow"),
    ("http://warez.example.com", "warez.example.com", "", None, "block"),
    ("http://example.net:80/es/", "example.net:80", "/es/", None, "allow"),
    ("x://net/fr/a://b\nc", "net", "/fr/a://b\nc", "net/fr/", "block"),
    ("http://É.net?/es/", "É.net", "", None, "allow"),
    ("example.net/es/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
    (None, "", "", None, "allow"),
]
# Synthetic paths with the expected strict terms, soft terms and verdict.
KEYWORD_CASES = [
    ("essex/alphabet/specialist", [], [], "allow"),
    ("WAREZ2", ["warez"], [], "block"),
    ("?q=a%20%6Beygen", ["keygen"], [], "block"),
    ("casino/casino/casino", [], ["casino"], "allow"),
    ("casino-bonus", [], ["bonus", "casino"], "block"),
    ("free-hot-soup", [], ["free", "hot"], "allow"),
    ("betting", [], ["betting"], "allow"),
    ("é" * 200_000 + "porn/xxx", ["xxx"], [], "block"),
]


def pages(spark, urls):
    return documents(spark, [(None, url) for url in urls]).withColumnRenamed(
        "text", "url"
    )


def make_rule_table(spark, rows):
    return make_df(spark, "rule string, verdict string", rows)


@pytest.fixture(params=["mapping", "table"])
def as_rules(request, spark):
    return (
        dict
        if request.param == "mapping"
        else lambda rules: make_rule_table(spark, rules.items())
    )


def test_longest_matching_rule_takes_precedence(spark, as_rules):
    classified_df = classify_urls(
        pages(spark, [url for url, *_ in RULE_CASES]), as_rules(URL_RULES)
    )
    assert_rows(
        classified_df.select("url", "host", "path", "rule", "verdict"), RULE_CASES
    )
    assert_extra_columns_preserved(classified_df)


def test_nested_and_equal_length_rules_match_brute_force(spark, as_rules):
    hosts = [
        ".".join(labels)
        for depth in (1, 2, 3)
        for labels in product("aÉ", repeat=depth)
    ]
    paths = [
        "/" + "".join(letters)
        for depth in (0, 1, 2)
        for letters in product("a/", repeat=depth)
    ]
    rule_parts = list(product(hosts, paths))[::3]
    rules = {
        host + path: ("allow", "block")[n % 2]
        for n, (host, path) in enumerate(rule_parts)
    }

    def find_longest_match(host, path):
        matches = [
            (h, p)
            for h, p in rule_parts
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        return (
            "".join(
                max(
                    matches,
                    key=lambda rule: (len("".join(rule)), len(rule[0])),
                    default=(),
                )
            )
            or None
        )

    url_parts = product([*hosts, "a." * 50_000 + "a", ""], [*paths, "", "/aa/a"])
    expected = [
        (f"x://{h}{p}", rule := find_longest_match(h, p), rules.get(rule, "allow"))
        for h, p in url_parts
    ]
    classified_df = classify_urls(
        pages(spark, [url for url, *_ in expected]), as_rules(rules)
    )
    assert_rows(classified_df.select("url", "rule", "verdict"), expected)


def test_large_rule_table_handles_nulls_duplicates_conflicts_and_domain_skew(spark):
    rules_df = spark.range(200_000).selectExpr(
        "format_string(IF(id % 2 = 0, 'site%d.example/', 'example.org/user/%d/'), id) AS rule",
        "'block' AS verdict",
    )
    edge_cases = [
        (None, "block"),
        ("example/", None),
        ("SITE2.example/", "allow"),
        ("site4.example/", "block"),
    ]
    expected = [
        *[("http://www.site2.example/x", "site2.example/", "block")] * 500,
        ("http://site4.example/", "site4.example/", "block"),
        ("http://site3.example/", None, "allow"),
        ("http://example.org/user/199999/a", "example.org/user/199999/", "block"),
        ("http://example.org/user/19999", None, "allow"),
    ]
    classified_df = classify_urls(
        pages(spark, [url for url, *_ in expected]),
        rules_df.union(make_rule_table(spark, edge_cases)),
    )
    assert_rows(classified_df.select("url", "rule", "verdict"), expected)


def test_blocks_on_one_strict_or_multiple_soft_whole_word_matches(spark):
    expected = [
        (f"https://example.org/{path}", *outcome) for path, *outcome in KEYWORD_CASES
    ]
    classified_df = classify_urls(pages(spark, [url for url, *_ in expected]))
    assert_rows(
        classified_df.select("url", "strict_terms", "soft_terms", "verdict"), expected
    )


def test_empty_vocabulary_allows_all_and_malformed_rule_raises(spark, as_rules):
    pages_df = pages(spark, ["http://example.org/warez"])
    assert_rows(
        classify_urls(pages_df, as_rules({}), Vocabulary((), {})).select("verdict"),
        [("allow",)],
    )
    with pytest.raises(ValueError, match="example.org"):
        classify_urls(pages_df, as_rules({"example.org": "block"}))


def test_large_vocabulary_table_matches_brute_force_without_temp_column_collisions(
    spark,
):
    rng = random.Random(8)
    terms = ["".join(letters) for letters in product("abcdefghij", repeat=5)]
    weights = {term: rng.choice([None, *[0.5, 1.0, 1.5] * 5]) for term in terms}
    edge_cases = [(None, 1.0), (" ", None), (f" {terms[0].upper()} ", 0.0)]
    terms_df = make_df(
        spark, "term string, weight double", [*weights.items(), *edge_cases]
    )
    urls = [
        "http://x.org/"
        + "".join(rng.choice(terms) + rng.choice("-/z") for _ in range(4))
        for _ in range(300)
    ]

    def compute_verdict(url):
        hit_weights = [
            weights[word] for word in set(re.findall("[a-z]+", url)) if word in weights
        ]
        return (
            "block"
            if None in hit_weights or len(hit_weights) > 1 and sum(hit_weights) >= 2
            else "allow"
        )

    pages_df = make_df(
        spark,
        "url string, _salt int, _salts int, _hot_key int",
        [(url, 1, 2, 3) for url in urls],
    )
    rules_df = make_df(spark, "rule string, verdict string", [("net/", "block")])
    classified_df = classify_urls(pages_df, rules_df, Vocabulary.from_table(terms_df))
    assert_rows(
        classified_df.select(*pages_df.columns, "verdict"),
        [(url, 1, 2, 3, compute_verdict(url)) for url in urls],
    )
    with pytest.raises(ValueError, match="larger"):
        Vocabulary.from_table(terms_df, most_bytes=1000)
