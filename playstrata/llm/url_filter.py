"""URL filtering with host rules and association rules mined from labelled URLs.

FP-growth finds the URL token itemsets associated with the "block" label. Itemsets that meet the
support and confidence thresholds become rules, and an inverted index limits matching to rules that
share a token with the URL. Classification needs no shuffle, so it is unaffected by host skew.

A URL with n frequent tokens has 2**n itemsets. Three optimizations limit this without losing rules:

1. A token that is a rule on its own is never combined with others, as those rules are redundant.
2. Other tokens that occur in exactly the same URLs (e.g. from one template) merge into one item.
3. Baskets that are still long are split into chunks, and every combination of k chunks is mined,
   where k is the maximum rule size. This can only overcount, so candidates are recounted exactly.
"""

import math
import string
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from itertools import combinations
from typing import NamedTuple

import pyarrow as pa
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playstrata.llm.columns import text_or_empty
from playstrata.operators.joins import lookup
from playstrata.sources.scratch import (
    materialize,
    materialize_steps,
    materialize_with_aggregate,
)

ALLOW, BLOCK = "allow", "block"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_MINED_RULES_SCHEMA = (
    "items array<string>, tokens array<string>, confidence double, support double"
)
_BLOCK_ITEMS = 3


class HostRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to the ``path`` prefix."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """The rule as written in a list, such as ``example.com/en/``."""
        return self.host + self.path


class TokenRule(NamedTuple):
    """An association rule that blocks URLs containing all of ``tokens``.

    ``confidence`` is the fraction of matching labelled URLs that were blocked. ``support`` is the
    fraction of all labelled URLs that both match and were blocked.
    """

    tokens: tuple[str, ...]
    confidence: float
    support: float


def extract_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``."""
    return F.translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def extract_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def tokenize_url(url: Column | str) -> Column:
    """Return a URL's distinct lowercase alphanumeric tokens, prefixed with host, path or query."""

    def extract_tokens(prefix: str, group: int) -> Column:
        words = F.regexp_extract_all(
            F.lower(_extract_url_part(url, group)), F.lit(r"[\p{L}\p{N}]+"), 0
        )
        return F.transform(words, lambda word: F.concat(F.lit(f"{prefix}:"), word))

    return F.array_distinct(
        F.concat(
            extract_tokens("host", 1),
            extract_tokens("path", 2),
            extract_tokens("query", 3),
        )
    )


def apply_host_rules(pages: DataFrame, rules: Iterable[HostRule]) -> DataFrame:
    """Add each ``url``'s ``host`` and ``path``, the longest matching ``rule`` and its ``verdict``.

    Ties go to the first rule listed. If no rule matches, both are null. A null URL or one without
    ``://`` has an empty host and path. Existing columns with these four names are overwritten.
    """
    host, path = F.col("host"), F.col("path")
    name = verdict = F.when(F.lit(False), "")
    for rule in sorted(rules, key=lambda rule: -len(rule.name)):
        matches = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        name = name.when(matches, rule.name)
        verdict = verdict.when(matches, rule.verdict)
    parsed = pages.withColumns(
        {"host": extract_host("url"), "path": extract_path("url")}
    )
    return parsed.withColumns({"rule": name, "verdict": verdict})


def mine_token_rules(
    labelled: DataFrame,
    min_support: float = 0.005,
    min_confidence: float = 0.9,
    min_urls: int = 5,
    max_items: int = 4,
    max_rules: int = 500_000,
) -> list[TokenRule]:
    """Mine non-redundant blocking rules from ``url`` and ``verdict``, highest confidence first.

    A rule must match at least ``min_urls`` blocked URLs and meet ``min_support`` and
    ``min_confidence``. It has up to ``max_items`` items and requires all tokens of each. All tokens
    of all URLs are used. Rows with a verdict other than allow or block are ignored, duplicate rows
    are counted separately, and empty input yields no rules.

    The rules are sent to every classification task, so finding more than ``max_rules`` is an error.
    """
    if max_items < 1:
        raise ValueError("A rule must be allowed at least one item")
    spark = labelled.sparkSession
    valid = labelled.filter(F.col("verdict").isin(ALLOW, BLOCK))

    def mine_rules() -> DataFrame:
        urls, total = materialize_with_aggregate(
            valid.select(
                F.monotonically_increasing_id().alias("url_id"),
                tokenize_url("url").alias("tokens"),
                (F.col("verdict") == BLOCK).alias("blocked"),
            ),
            F.count("*"),
        )
        min_count = max(math.ceil(min_support * total), min_urls, 1)
        postings = urls.select("url_id", "blocked", F.explode("tokens").alias("token"))
        items, num_items = materialize_with_aggregate(
            _find_frequent_items(postings, min_count, min_confidence), F.count("*")
        )
        if not num_items:
            return spark.createDataFrame([], _MINED_RULES_SCHEMA)
        baskets = materialize(_build_baskets(postings, items))
        counts = _count_candidate_matches(
            _candidates(baskets, min_count, max_items), baskets
        )
        rules = counts.filter(
            (F.col("hits") >= min_count) & (_confidence() >= min_confidence)
        )
        return _with_tokens(rules, items).select(
            "items",
            "tokens",
            _confidence().alias("confidence"),
            (F.col("hits") / total).alias("support"),
        )

    mined_rules = materialize_steps(spark, mine_rules)
    if (count := mined_rules.count()) > max_rules:
        raise ValueError(
            f"{count} rules are more than max_rules; raise that or min_support"
        )
    rules = {
        tuple(items): TokenRule(tuple(tokens), *metrics)
        for items, tokens, *metrics in mined_rules.collect()
    }
    pruned_rules = _prune_redundant_rules(rules)
    return sorted(
        pruned_rules, key=lambda rule: (-rule.confidence, -rule.support, rule.tokens)
    )


def first_matching_rule(url: Column | str, rules: Sequence[TokenRule]) -> Column:
    """Return the tokens of the first rule the URL fully matches, joined by `` & ``, or null."""
    token_counts = Counter(token for rule in rules for token in rule.tokens)
    index = defaultdict(list)
    for position, rule in enumerate(rules):
        rarest_token = min(rule.tokens, key=token_counts.get)
        index[rarest_token].append((position, frozenset(rule.tokens)))
    names = pa.array([" & ".join(rule.tokens) for rule in rules], pa.string())

    def find_first_match(tokens: set[str]) -> int | None:
        entries = (entry for token in tokens for entry in index.get(token, ()))
        return min(
            (position for position, required in entries if required <= tokens),
            default=None,
        )

    def match_batch(url_tokens: pa.Array) -> pa.Array:
        positions = [find_first_match(set(tokens)) for tokens in url_tokens.to_pylist()]
        return names.take(pa.array(positions, pa.int32()))

    return F.arrow_udf(match_batch, "string")(tokenize_url(url))


def classify_urls(
    pages: DataFrame, host_rules: Iterable[HostRule], token_rules: Sequence[TokenRule]
) -> DataFrame:
    """Run :func:`apply_host_rules`, then block any remaining URLs that match a ``mined_rule``.

    All other URLs are allowed, including null and empty ones. Each row is classified independently
    by its full URL, so duplicates are preserved and get the same verdict. An existing
    ``mined_rule`` column is overwritten.
    """
    mined_verdict = F.when(F.col("mined_rule").isNull(), ALLOW).otherwise(BLOCK)
    no_host_rule = F.col("rule").isNull()
    return (
        apply_host_rules(pages, host_rules)
        .withColumn(
            "mined_rule", F.when(no_host_rule, first_matching_rule("url", token_rules))
        )
        .withColumn("verdict", F.coalesce("verdict", mined_verdict))
    )


def _extract_url_part(url: Column | str, group: int) -> Column:
    return F.regexp_extract(text_or_empty(url), _URL_PARTS_PATTERN, group)


def _rule_count_aggregates() -> list[Column]:
    return [F.count_if("blocked").alias("hits"), F.count("*").alias("uses")]


def _confidence() -> Column:
    return F.col("hits") / F.col("uses")


def _find_frequent_items(
    postings: DataFrame, min_count: int, min_confidence: float
) -> DataFrame:
    """Find the frequent items, each identified by the smallest ``token`` in its ``tokens``.

    An item's tokens all occur in a single URL, which bounds the array size. ``alone`` is set for
    single-token rules.
    """
    url_set_hashes = [F.bit_xor(F.xxhash64(F.lit(seed), "url_id")) for seed in (1, 2)]
    return (
        postings.groupBy("token")
        .agg(*_rule_count_aggregates(), F.array(*url_set_hashes).alias("urls"))
        .filter(F.col("hits") >= min_count)
        .groupBy(
            "urls",
            F.when(_confidence() >= min_confidence, F.col("token")).alias("alone"),
        )
        .agg(F.min("token").alias("token"), F.collect_list("token").alias("tokens"))
        .drop("urls")
    )


def _build_baskets(postings: DataFrame, items: DataFrame) -> DataFrame:
    """For each URL, build one ``basket`` per single-token rule and one for its remaining items."""
    return (
        lookup(postings, items.select("token", "alone"), "token")
        .groupBy("url_id", "blocked", "alone")
        .agg(F.sort_array(F.collect_list("token")).alias("basket"))
        .select("blocked", "basket")
    )


def _candidates(baskets: DataFrame, min_count: int, max_items: int) -> DataFrame:
    """Mine a superset of the rule-sized itemsets found in at least ``min_count`` blocked URLs."""
    num_chunks = F.greatest(
        F.ceil(F.size("basket") / _BLOCK_ITEMS).cast("int"), F.lit(max_items)
    )
    chunk = F.slice("basket", F.col("block") * _BLOCK_ITEMS + 1, _BLOCK_ITEMS)
    subsets = baskets.filter("blocked").withColumns(
        {"block": F.lit(-1), "items": F.array()}
    )
    for remaining in range(max_items, 0, -1):
        chunk_id = F.explode(F.sequence(F.col("block") + 1, num_chunks - remaining))
        subsets = subsets.withColumn("block", chunk_id).withColumn(
            "items", F.concat("items", chunk)
        )
    subsets, count = materialize_with_aggregate(subsets.select("items"), F.count("*"))
    itemsets = FPGrowth(minSupport=(min_count - 0.5) / count).fit(subsets).freqItemsets
    candidates = itemsets.filter(F.size("items") <= max_items)
    return candidates.select(
        F.sort_array("items").alias("items"), F.col("items")[0].alias("key")
    )


def _count_candidate_matches(candidates: DataFrame, baskets: DataFrame) -> DataFrame:
    """Compute exact ``hits`` and ``uses`` per candidate by joining to the baskets on ``key``."""
    counts = (
        baskets.groupBy("basket")
        .agg(*_rule_count_aggregates())
        .withColumn("key", F.explode("basket"))
    )
    matches = counts.join(candidates, "key").filter(
        F.size(F.array_except("items", "basket")) == 0
    )
    return matches.groupBy("items").agg(
        *(F.sum(name).alias(name) for name in ("hits", "uses"))
    )


def _with_tokens(rules: DataFrame, items: DataFrame) -> DataFrame:
    rule_items = lookup(rules.withColumn("token", F.explode("items")), items, "token")
    tokens = F.sort_array(F.flatten(F.collect_list("tokens")))
    return rule_items.groupBy(*rules.columns).agg(tokens.alias("tokens"))


def _prune_redundant_rules(rules: dict[tuple[str, ...], TokenRule]) -> list[TokenRule]:
    """Drop rules whose items are a superset of another rule's, as they block no additional URLs."""

    def is_redundant(items: tuple[str, ...]) -> bool:
        sizes = range(1, len(items))
        return any(
            subset in rules for size in sizes for subset in combinations(items, size)
        )

    return [rule for items, rule in rules.items() if not is_redundant(items)]
