"""All sites in these tests are fictional."""

import random
from itertools import combinations

import pytest

from playstrata.llm.queries import HOST_RULES
from playstrata.llm.url_filter import TokenRule, classify_urls, mine_token_rules
from tests.llm.corpus import with_conflicting_columns


def create_labelled_urls_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "url string, verdict string")
    )


def collect_url_verdicts(spark, urls, host_rules=(), token_rules=()) -> list[tuple]:
    urls_df = create_labelled_urls_df(spark, [(url, "stale") for url in urls])
    verdicts_df = classify_urls(urls_df, host_rules, token_rules)
    return list(
        map(
            tuple,
            verdicts_df["host", "path", "rule", "verdict", "mined_rule"].collect(),
        )
    )


def test_longest_matching_host_rule_takes_precedence(spark):
    expected = {
        "https://A.Example.COM/en/X?q=/y": (
            "a.example.com",
            "/en/X",
            "example.com/en/",
            "block",
        ),
        "://m.www.example.com/en/#": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://net/es/a://b": ("net", "/es/a://b", "net/es/", "block"),
        "http://example.com?/en/": ("example.com", "", None, "allow"),
        "http://É.net:80/fr/\n": ("É.net:80", "/fr/\n", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    assert [
        row[:4] for row in collect_url_verdicts(spark, expected, HOST_RULES)
    ] == list(expected.values())


def test_mined_rules_apply_only_when_no_host_rule_matches(spark):
    rules = [
        TokenRule(("host:win", "path:free"), 1, 0.2),
        TokenRule(("query:bet",), 0.9, 0.1),
    ]
    expected = {
        "http://big-WIN.test/free/?bet=1": ("block", "host:win & path:free"),
        "http://win.test/paid": ("allow", None),
        "http://free.test/win": ("allow", None),
        "http://win.com/free": ("allow", None),
        f"http://a.test/{'/'.join(map(str, range(20_000)))}?bet": (
            "block",
            "query:bet",
        ),
    }
    actual = collect_url_verdicts(spark, [*expected, *expected], HOST_RULES, rules)
    assert [row[3:] for row in actual] == [*expected.values()] * 2


@pytest.mark.parametrize("filler_words", [0, 16])
def test_mined_rules_match_brute_force(spark, filler_words):
    rng = random.Random(0)
    words = ["free", "pills", "casino", "news", "shop", "blog", "win"]
    baskets = [set(rng.sample(words, 3)) for _ in range(400)]
    blocked = [
        ({"free", "pills"} <= basket or "casino" in basket) != (rng.random() < 0.03)
        for basket in baskets
    ]
    fillers = [f"item{number}" for number in range(filler_words)]
    baskets = [
        basket | {word for word in fillers if rng.random() < 0.8} for basket in baskets
    ]
    expected = {}
    for tokens in (
        set(itemset)
        for n in (1, 2, 3, 4)
        for itemset in combinations(words + fillers, n)
    ):
        verdicts = [
            is_blocked
            for basket, is_blocked in zip(baskets, blocked)
            if tokens <= basket
        ]
        is_rule = sum(verdicts) >= 8 and sum(verdicts) / len(verdicts) >= 0.9
        if is_rule and not any(set(antecedent) < tokens for antecedent in expected):
            expected[tuple(sorted(tokens))] = (
                sum(verdicts) / len(verdicts),
                sum(verdicts) / 400,
            )
    rows = [
        (f"http://site.test/{'/'.join(basket)}", "block" if is_blocked else "allow")
        for basket, is_blocked in zip(baskets, blocked)
    ]
    mined_rules = mine_token_rules(
        create_labelled_urls_df(spark, rows), min_support=0.02
    )
    assert ("free", "pills") in expected and ("casino",) in expected
    assert set(mined_rules) == {
        TokenRule(tuple(f"path:{word}" for word in tokens), *metrics)
        for tokens, metrics in expected.items()
    }


def test_frequent_url_with_many_tokens_avoids_combinatorial_explosion(spark):
    frequent_url = f"http://spam.test/{'/'.join(f'w{number}' for number in range(500))}"
    edge_case_rows = [(None, "block"), ("", "allow"), ("http://a.test/", None)]
    rows = (
        [(frequent_url, "block")] * 30
        + [(f"http://s{n}.test/", "allow") for n in range(58)]
        + edge_case_rows
    )
    mined_rules = mine_token_rules(create_labelled_urls_df(spark, rows))
    assert [rule[1:] for rule in mined_rules] == [(1, 30 / 90)] * 501
    verdicts = [
        row[3]
        for row in collect_url_verdicts(
            spark, [frequent_url, "http://s1.test/"], (), mined_rules
        )
    ]
    assert verdicts == ["block", "allow"]


def test_long_template_tokens_are_grouped_into_one_item(spark):
    template = [f"w{number}" for number in range(500)]
    rows = [
        (f"http://a.test/bet?{'&'.join(template)}", "block"),
        (f"http://a.test/news?{'&'.join(template)}", "allow"),
        ("http://a.test/bet", "allow"),
    ]
    tokens = ("path:bet", *sorted(f"query:{word}" for word in template))
    assert mine_token_rules(create_labelled_urls_df(spark, rows * 10)) == [
        TokenRule(tokens, 1, 10 / 30)
    ]


def test_exceeding_max_rules_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="3 rules"):
        mine_token_rules(
            create_labelled_urls_df(spark, [("http://a.test/bet", "block")] * 5),
            max_rules=2,
        )


def test_empty_input_returns_no_rules_or_verdicts(spark):
    assert mine_token_rules(create_labelled_urls_df(spark, [])) == []
    assert collect_url_verdicts(spark, [], HOST_RULES) == []
