"""Test explicit URL rules on handwritten cases and mined rules against brute-force counts. All URLs are synthetic."""

import random
from collections import Counter
from itertools import combinations

from tapemill.llm.queries import URL_RULES, url_verdicts
from tapemill.llm.url_filter import (
    filter_urls,
    mine_block_rules,
    create_rules_df,
    build_weak_labels,
)
from tests.compare import assert_rows_equal
from tests.llm.corpora import add_conflicting_columns

LONG_HOST = "a." * 20_000 + "net"

# url, host, path, rule, verdict
CASES = [
    (
        "https://WWW.Example.NET/en/A?x=/de/#y",
        "www.example.net",
        "/en/A",
        "example.net/en/",
        "allow",
    ),
    ("https://example.net/EN/1", "example.net", "/EN/1", "net/", "block"),
    ("https://badexample.net/en/1", "badexample.net", "/en/1", "net/", "block"),
    ("https://example.net", "example.net", "", None, "allow"),
    ("https://example.net?/en/", "example.net", "", None, "allow"),
    ("https://internet/", "internet", "/", None, "allow"),
    ("https://net/", "net", "/", "net/", "block"),
    ("https://net/", "net", "/", "net/", "block"),
    ("http://example.com/de", "example.com", "/de", None, "allow"),
    (
        "http://m.example.com/de/\n1",
        "m.example.com",
        "/de/\n1",
        "example.com/de/",
        "block",
    ),
    ("http://É.org/fr/http://b.net/", "É.org", "/fr/http://b.net/", "org/fr/", "allow"),
    (f"http://{LONG_HOST}/", LONG_HOST, "/", "net/", "block"),
    ("example.net/en/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def create_labelled_urls_df(spark, rows):
    return spark.createDataFrame(list(rows), "url string, blocked boolean")


def pages(spark, urls):
    return spark.createDataFrame(
        [(None, url) for url in urls], "page_id long, url string"
    )


def test_longest_matching_explicit_rule_takes_precedence(spark):
    pages_df = add_conflicting_columns(pages(spark, [case[0] for case in CASES]))
    verdicts_df = filter_urls(
        pages_df,
        create_rules_df(spark, URL_RULES),
        mine_block_rules(create_labelled_urls_df(spark, [])),
    )
    assert_rows_equal(
        verdicts_df.select("url", "host", "path", "rule", "verdict"), CASES
    )


def test_mined_rules_are_minimal_confident_itemsets_and_classify_unseen_urls(spark):
    rng = random.Random(8)
    rows = []
    total_counts = Counter()
    blocked_counts = Counter()
    for i in range(600):
        host_words = rng.sample(["free", "spins", "news", "lotto", "shop", "daily"], 2)
        path = rng.choice(["win", "faq", "buy"])
        blocked = (
            "lotto" in host_words or ("free" in host_words and path == "win")
        ) != (rng.random() < 0.03)
        rows.append((f"http://{'-'.join(host_words)}.test/{path}/{i}", blocked))
        tokens = sorted(
            [*(f"host:{word}" for word in (*host_words, "test")), f"path:{path}"]
        )
        itemsets = [
            itemset for size in (1, 2, 3) for itemset in combinations(tokens, size)
        ]
        total_counts.update(itemsets)
        blocked_counts.update(itemsets * blocked)
    confident_itemsets = [
        c
        for c in blocked_counts
        if blocked_counts[c] >= 12 and blocked_counts[c] / total_counts[c] >= 0.9
    ]
    minimal_itemsets = [
        c
        for c in confident_itemsets
        if not any(set(other) < set(c) for other in confident_itemsets)
    ]
    expected_rules = [
        (list(c), blocked_counts[c] / 600, blocked_counts[c] / total_counts[c])
        for c in minimal_itemsets
    ]

    rows += [*rows[:50], (None, True), ("http://a.test/", None)]
    mined_rules_df = mine_block_rules(
        create_labelled_urls_df(spark, rows), min_support=0.02
    )
    assert_rows_equal(
        mined_rules_df.select("combination", "support", "confidence"), expected_rules
    )
    unseen_urls = [
        "http://free.example/win",
        "http://free.example/faq",
        "http://win.example/free",
        "http://lotto.org/fr/",
    ]
    verdicts_df = filter_urls(
        pages(spark, unseen_urls), create_rules_df(spark, URL_RULES), mined_rules_df
    ).select("url", "verdict", "mined_rule")
    rule_names = ["host:free & path:win", None, None, "host:lotto"]
    assert_rows_equal(
        verdicts_df, zip(unseen_urls, ["block", "allow", "allow", "allow"], rule_names)
    )


def test_mines_token_pair_separated_by_many_shared_tokens(spark):
    filler = "/".join(f"m{first}{second}" for first in "abcdef" for second in "abcdef")
    token_pairs = [(first, last) for first in ("aa", "ab") for last in ("zy", "zz")] * 4
    rows = [
        (f"http://x.test/{a}/{filler}/{z}/{n}", (a, z) == ("aa", "zz"))
        for n, (a, z) in enumerate(token_pairs)
    ]
    assert_rows_equal(
        mine_block_rules(create_labelled_urls_df(spark, rows)).select("combination"),
        [(["path:aa", "path:zz"],)],
    )


def test_mined_rules_block_abusive_sample_hosts_with_few_false_positives(
    spark, large_dir
):
    unlisted_rows = url_verdicts(spark, large_dir).filter("rule IS NULL").collect()
    abusive, benign = (
        [row.verdict for row in unlisted_rows if ("-" in row.host) == is_abusive]
        for is_abusive in (True, False)
    )
    assert abusive.count("block") > 0.9 * len(abusive) and benign.count(
        "allow"
    ) > 0.95 * len(benign)


def test_empty_input_returns_no_rows(spark):
    pages_df = pages(spark, [])
    rules_df = create_rules_df(spark, URL_RULES)
    assert (
        filter_urls(
            pages_df, rules_df, mine_block_rules(build_weak_labels(pages_df, rules_df))
        ).collect()
        == []
    )
