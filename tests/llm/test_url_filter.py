"""Tests for allow/block list rules on hand-picked URLs, and for rule mining against brute force."""

from itertools import combinations
from random import Random
from string import ascii_lowercase

import pytest
from pyspark.sql.functions import lit

from growthflow.llm.url_filter import (
    ALLOW,
    BLOCK,
    classify_urls,
    create_listed_rules,
    mine_rules,
)
from growthflow.operators import joins
from tests.llm.corpus import CONFLICTING_COLUMNS
from tests.support.rows import make_df, sort_rows, collect_sorted_rows

# All URLs in this module are synthetic.
URL_RULES = [
    (BLOCK, "net", "/"),
    (ALLOW, "Example.net", "/en/"),
    (ALLOW, "a.org", "/"),
    (BLOCK, "org", "/ab"),
]


def make_labelled_urls_df(rows):
    return make_df("url string, verdict string", rows).coalesce(2)


def make_pages_df(rows):
    pages = make_df("page_id bigint, url string", rows).coalesce(2)
    return pages.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))


@pytest.fixture(scope="module")
def mined():
    """Mine rules from URLs where "cheap" and "pills" predict blocking only in combination."""
    verdict_by_site = {"cheap-pills": BLOCK, "cheap-books": ALLOW, "about-pills": ALLOW}
    rows = [
        (f"http://{site}.com/{n}", verdict_by_site[site])
        for site in verdict_by_site
        for n in range(9)
    ]
    return mine_rules(
        make_labelled_urls_df([*rows, (None, BLOCK), ("http://x.com", None)])
    ).cache()


def test_mines_itemset_when_individual_tokens_are_not_predictive(mined):
    assert collect_sorted_rows(mined) == [(["host:cheap", "host:pills"], 9, 1.0)]


@pytest.mark.parametrize("broadcast_limit", [joins.BROADCAST_LIMIT_BYTES, 0])
def test_longest_listed_rule_takes_precedence_over_mined_rules(
    spark, mined, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    long_host = "a." * 5000 + "net"
    spam_host = "É.pills.cheap.example.net"
    cases = [
        (
            "HTTP://W.Example.NET/en/x?q=/#f",
            "w.example.net",
            "/en/x",
            "example.net/en/",
            ALLOW,
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", BLOCK),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", BLOCK),
        ("http://example.net?x=/", "example.net", "", None, ALLOW),
        ("http://net:80/", "net:80", "/", None, ALLOW),
        ("http://planet/\n://net/", "planet", "/\n://net/", None, ALLOW),
        ("http://a.org/abc", "a.org", "/abc", "org/ab", BLOCK),
        (f"://{long_host}/", long_host, "/", "net/", BLOCK),
        (f"http://{spam_host}/en/", spam_host, "/en/", "example.net/en/", ALLOW),
        ("http://PILLS4cheap.info", "pills4cheap.info", "", None, BLOCK),
        ("http://cheap.info/pills", "cheap.info", "/pills", None, ALLOW),
        *[(url, "", "", None, ALLOW) for url in (None, "", "example.net/")],
    ]
    rows = [*enumerate(cases), (0, cases[0]), (0, cases[1]), (None, cases[9])]
    pages = make_pages_df((page_id, case[0]) for page_id, case in rows)
    classified = classify_urls(
        pages, create_listed_rules(spark, URL_RULES), mined
    ).drop("mined_rule", "confidence")
    assert collect_sorted_rows(classified) == sort_rows(
        (page_id, *case[1:]) for page_id, case in rows
    )


@pytest.mark.parametrize(
    ("letters", "longest"), [("abcdefghij", 6), (ascii_lowercase[:20], 14)]
)
def test_mined_rules_match_brute_force(letters, longest):
    rng, examples = Random(3), {}
    for n in range(600):
        words = set(rng.sample(letters, rng.randint(1, longest)))
        should_block = words >= {"a", "b"} or words >= {"c", "d", "e"} or "j" in words
        examples[f"://{n}/{'-'.join(words)}"] = words, should_block != (
            rng.random() < 0.03
        )
    expected = {}
    for rule in (set(r) for size in (1, 2, 3) for r in combinations(letters, size)):
        labels = [blocked for words, blocked in examples.values() if words >= rule]
        if sum(labels) >= max(8, 0.9 * len(labels)) and not any(
            rule > itemset for itemset in expected
        ):
            expected[frozenset(rule)] = sum(labels), sum(labels) / len(labels)

    rows = [
        (url, BLOCK if blocked else ALLOW) for url, (_, blocked) in examples.items()
    ]
    rules = mine_rules(make_labelled_urls_df(rows + rows[:99]), min_count=8).collect()
    assert {
        frozenset(t[-1] for t in rule.tokens): rule[1:] for rule in rules
    } == expected
    assert {frozenset("ab"), frozenset("cde"), frozenset("j")} <= set(expected)


def test_frequent_path_with_many_tokens_avoids_combinatorial_explosion():
    path = "/".join(map("".join, combinations(ascii_lowercase, 4)))
    rules = mine_rules(
        make_labelled_urls_df((f"http://{n}/{path}", BLOCK) for n in range(5))
    )
    assert [len(tokens) for (tokens,) in collect_sorted_rows(rules, "tokens")] == [
        1
    ] * len(path.split("/"))


def test_mines_itemset_from_urls_with_long_shared_path(spark):
    shared_path = "/".join(map("".join, combinations(ascii_lowercase, 3)))
    rows = [(f"http://cheap-pills.com/{n}/{shared_path}", BLOCK) for n in range(20)]
    rows += [(f"http://shop.com/{n}/{shared_path}", ALLOW) for n in range(5)]
    rows += [
        (f"http://{site}.com/{n}", ALLOW)
        for site in ("cheap", "pills")
        for n in range(20)
    ]
    rules = mine_rules(make_labelled_urls_df(rows))
    host_tokens = ["host:cheap", "host:pills"]
    path_host_pairs = [
        [f"path:{word}", host]
        for word in shared_path.split("/")
        for host in host_tokens
    ]
    assert collect_sorted_rows(rules) == sort_rows(
        (tokens, 20, 1.0) for tokens in [host_tokens, *path_host_pairs]
    )
    classified = classify_urls(
        make_pages_df([(1, rows[0][0])]), create_listed_rules(spark, []), rules
    )
    assert collect_sorted_rows(classified, "verdict") == [(BLOCK,)]


def test_mines_separate_rules_for_tokens_that_always_cooccur():
    verdict_by_path = {"a/b/x/y": BLOCK, "a/b": ALLOW, "x/y": ALLOW}
    rules = mine_rules(
        make_labelled_urls_df(
            (f"://{n}/{p}", verdict_by_path[p])
            for p in verdict_by_path
            for n in range(4)
        )
    )
    assert collect_sorted_rows(rules) == [
        ([f"path:{a}", f"path:{x}"], 4, 1.0) for a in "ab" for x in "xy"
    ]


def test_handles_empty_rules_and_pages(spark, mined):
    empty_rules = create_listed_rules(spark, []), mine_rules(make_labelled_urls_df([]))
    assert collect_sorted_rows(
        classify_urls(make_pages_df([(1, "http://a.net/")]), *empty_rules), "verdict"
    ) == [(ALLOW,)]
    assert (
        collect_sorted_rows(
            classify_urls(
                make_pages_df([]), create_listed_rules(spark, URL_RULES), mined
            )
        )
        == []
    )
