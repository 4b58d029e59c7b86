"""Tests for URL filtering. All URLs are synthetic."""

from itertools import combinations, product
from random import Random

import pytest

from tallyhawk.llm.queries import SITE_RULES, url_verdicts
from tallyhawk.llm.url_filter import (
    ALLOW,
    BLOCK,
    MINED_RULE_SCHEMA,
    SiteRule,
    classify_urls,
    mine_url_rules,
)
from tallyhawk.sources.frames import create_small_df
from tests.helpers import assert_same_rows, get_final_plan, read_table, values
from tests.llm.texts import table, add_conflicting_columns

LABELLED_SCHEMA = "url string, unwanted boolean"


def pages(spark, urls):
    return add_conflicting_columns(
        table(
            spark, "pages", [(page_id, url, None) for page_id, url in enumerate(urls)]
        )
    )


def mine_rules_brute_force(examples, min_count):
    """Return the support and confidence of each minimal high-confidence itemset, given (tokens, label) pairs."""
    strong_rules = {}
    for size in (1, 2, 3):
        for rule in combinations(
            sorted(set().union(*(tokens for tokens, _ in examples))), size
        ):
            labels = [
                unwanted for tokens, unwanted in examples if tokens.issuperset(rule)
            ]
            is_strong = sum(labels) >= min_count and sum(labels) / len(labels) >= 0.9
            if is_strong and not any(
                set(existing_rule) < set(rule) for existing_rule in strong_rules
            ):
                strong_rules[rule] = sum(labels), sum(labels) / len(labels)
    return strong_rules


def test_longest_matching_site_rule_takes_precedence(spark):
    cases = [
        (
            "https://WWW.Example.ORG/es/A?x=/en/#y",
            "www.example.org",
            "/es/A",
            "example.org/es/",
            BLOCK,
        ),
        (
            "http://example.org/en/12",
            "example.org",
            "/en/12",
            "example.org/en/1",
            BLOCK,
        ),
        ("http://example.org/en/21", "example.org", "/en/21", "org/", ALLOW),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", ALLOW),
        ("http://example.org?next=/es/", "example.org", "", None, ALLOW),
        ("http://example.org:80/es/", "example.org:80", "/es/", None, ALLOW),
        ("x://É.com/de/\n://b.org/", "É.com", "/de/\n://b.org/", "com/de/", BLOCK),
        (
            "http://com/fr/" + "a/" * 50_000,
            "com",
            "/fr/" + "a/" * 50_000,
            "com/fr/",
            ALLOW,
        ),
        ("http://example.com/DE/", "example.com", "/DE/", None, ALLOW),
        ("example.com/de/", "", "", None, ALLOW),
        ("", "", "", None, ALLOW),
        (None, "", "", None, ALLOW),
    ]
    empty_rules_df = create_small_df(spark, [], MINED_RULE_SCHEMA)
    classified_df = classify_urls(
        pages(spark, [case[0] for case in cases]), SITE_RULES, empty_rules_df
    )
    assert [row[1:5] for row in values(classified_df)] == [case[1:] for case in cases]


def test_mined_rules_are_minimal_high_confidence_itemsets(spark, strategy):
    rng, examples = Random(6), {}
    for i, (first, second, page) in enumerate(
        list(
            product(
                ["free", "daily", "city"],
                ["bets", "news", "pills"],
                ["home", "win", "help"],
            )
        )
        * 8
    ):
        unwanted = ((first, second) == ("free", "bets") or second == "pills") != (
            rng.random() < 0.04
        )
        tokens = {f"host:{first}", f"host:{second}", "host:example", f"path:{page}"}
        examples[f"http://{first}-{second}.example/{page}/{i}"] = tokens, unwanted
    rows = [(url, unwanted) for url, (_, unwanted) in examples.items()]
    rows += [*rows[:50], (None, True), ("http://a/", None)]
    labelled_df = add_conflicting_columns(create_small_df(spark, rows, LABELLED_SCHEMA))
    rules_df = mine_url_rules(labelled_df, min_count=10)

    expected = mine_rules_brute_force(examples.values(), 10)
    assert {("host:pills",), ("host:bets", "host:free")} <= set(expected)
    assert_same_rows(
        rules_df.drop("token").collect(),
        [(" ".join(rule), *metrics) for rule, metrics in expected.items()],
    )

    unseen_urls = [
        "http://BETS.free.test/x",
        "http://free.test/bets",
        "http://pills.test/",
        "http://pills.test/ok/",
        None,
    ]
    classified_df = classify_urls(
        pages(spark, unseen_urls * 2), [SiteRule(ALLOW, "test", "/ok/")], rules_df
    )
    assert [verdict for _, verdict in values(classified_df, "page_id", "verdict")] == [
        BLOCK,
        ALLOW,
        BLOCK,
        ALLOW,
        ALLOW,
    ] * 2
    assert "Python" not in get_final_plan(classified_df)


@pytest.mark.parametrize("basket_size", [0, 8])
def test_mining_finds_all_rules_in_urls_with_many_tokens(spark, basket_size):
    rng, examples = Random(2), {}
    for i in range(300):
        words = rng.sample("abcdefghijklmn", rng.randint(3, 13))
        unwanted = (
            {"a", "m", "n"} <= set(words)
            or {"c", "d"} <= set(words)
            or rng.random() < 0.1
        )
        examples[f"http://{i}/{'/'.join(words)}"] = {
            f"path:{word}" for word in words
        }, unwanted
    labelled_df = create_small_df(
        spark,
        [(url, unwanted) for url, (_, unwanted) in examples.items()],
        LABELLED_SCHEMA,
    )
    rules_df = mine_url_rules(labelled_df, min_count=10, basket_size=basket_size)

    expected = mine_rules_brute_force(examples.values(), 10)
    assert {("path:a", "path:m", "path:n"), ("path:c", "path:d")} <= set(expected)
    assert_same_rows(
        rules_df.drop("token").collect(),
        [(" ".join(rule), *metrics) for rule, metrics in expected.items()],
    )


def test_long_pattern_does_not_cause_combinatorial_explosion(spark):
    path = "/".join(map("".join, product("abcdefgh", repeat=2)))
    rows = [
        (f"http://{site}.example/{path}/{page}", site == "spam")
        for site in ("spam", "news")
        for page in range(20)
    ]
    assert values(
        mine_url_rules(create_small_df(spark, rows, LABELLED_SCHEMA)), "mined_rule"
    ) == ["host:spam"]


def test_handles_empty_input_and_tied_site_rules(spark):
    rules_df = mine_url_rules(create_small_df(spark, [], LABELLED_SCHEMA))
    assert (
        rules_df.isEmpty() and classify_urls(pages(spark, []), [], rules_df).isEmpty()
    )
    tied_rules = [SiteRule(ALLOW, "test"), SiteRule(BLOCK, "test")]
    assert values(
        classify_urls(pages(spark, ["http://a.test/"]), tied_rules, rules_df), "verdict"
    ) == [BLOCK]


def test_classifies_every_sample_page(spark, samples):
    results = url_verdicts(spark, str(samples / "sf0.01")).collect()
    urls = {
        page["page_id"]: page["url"] for page in read_table(samples / "sf0.01", "pages")
    }
    assert sorted(row.page_id for row in results) == sorted(urls)
    assert all(f"://{row.host}{row.path}" in urls[row.page_id] for row in results)
    verdicts = {rule.host + rule.path: rule.verdict for rule in SITE_RULES}
    assert {(row.rule, row.verdict) for row in results if row.rule} == set(
        verdicts.items()
    )
