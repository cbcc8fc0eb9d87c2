"""URL filtering with allowlist/blocklist rules and association rules mined from labelled URLs.

Everything runs in the JVM. Both rule sets are DataFrames matched with joins, so they can be arbitrarily large.
"""

from collections.abc import Iterable

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    array_remove,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    exists,
    explode,
    forall,
    greatest,
    inline,
    length,
    lit,
    lower,
    nvl2,
    regexp_extract,
    sequence,
    size,
    sort_array,
    split,
    startswith,
    struct,
    substring_index,
    transform,
    translate,
)

from tapemill.operators.staging import broadcast_if_small, stage

ALLOW, BLOCK = "allow", "block"

# Hostname keywords that indicate gambling, pornography, drug sales, advertising or piracy.
ABUSE_WORDS = "ads adult bets betting casino escort jackpot pills poker porn spam torrent viagra warez xxx".split()

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_BUNDLE = 3
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _parse_host_and_path() -> list[Column]:
    host, path = (
        regexp_extract(coalesce("url", lit("")), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    return [
        translate(host, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()).alias("host"),
        path.alias("path"),
    ]


def _words(col_name: str) -> Column:
    return array_remove(split(lower(col_name), r"\P{L}+"), "")


def _tokens() -> Column:
    """Return the distinct words in ``host`` and ``path``, each prefixed with its source column name."""

    def prefix_words(col_name: str) -> Column:
        return transform(
            _words(col_name), lambda word: concat(lit(f"{col_name}:"), word)
        )

    return array_union(prefix_words("host"), prefix_words("path")).alias("tokens")


def create_rules_df(spark: SparkSession, rules: Iterable[tuple[str, str]]) -> DataFrame:
    """A table of ``verdict``, ``host`` and ``path`` from a few rules such as ``("block", "example.com/de/")``."""
    pairs = array(*(struct(lit(verdict), lit(rule)) for verdict, rule in rules))
    pairs = pairs.cast("array<struct<verdict: string, rule: string>>")
    url_rules = spark.range(1, numPartitions=1).select(inline(pairs))
    return url_rules.withColumn("url", concat(lit("://"), "rule")).select(
        "verdict", *_parse_host_and_path()
    )


def _match_url_rules(urls: DataFrame, url_rules: DataFrame) -> DataFrame:
    """Return the longest ``rule`` and its ``verdict`` per matched ``host`` and ``path``. Block rules win ties."""
    rules = url_rules.select(
        "verdict", col("host").alias("domain"), col("path").alias("prefix")
    ).dropna()
    (max_depth,) = rules.agg(F.max(size(split("domain", r"\.")))).first()
    domains = array(
        *(
            substring_index("host", ".", -depth)
            for depth in range(1, (max_depth or 1) + 1)
        )
    )
    candidates = urls.withColumn("domain", explode(domains)).join(
        broadcast_if_small(rules), "domain"
    )
    rule = concat("domain", "prefix")
    longest_match = F.max(struct(length(rule), "verdict", rule.alias("rule"))).alias(
        "longest"
    )
    matches = (
        candidates.filter(startswith("path", "prefix"))
        .groupBy("host", "path")
        .agg(longest_match)
    )
    return matches.select("host", "path", "longest.rule", "longest.verdict")


def build_weak_labels(
    pages: DataFrame, url_rules: DataFrame, abuse_words: Iterable[str] = ABUSE_WORDS
) -> DataFrame:
    """Build weak labels (``url``, ``blocked``) for an unlabelled crawl, one per host and path.

    A URL takes the verdict of its matching rule. Unmatched URLs are blocked if the host has any of ``abuse_words``.
    """
    urls = pages.groupBy(*_parse_host_and_path()).agg(F.min("url").alias("url"))
    has_abuse_word = exists(_words("host"), lambda word: word.isin(list(abuse_words)))
    is_blocked = coalesce(col("verdict") == BLOCK, has_abuse_word).alias("blocked")
    return urls.join(
        _match_url_rules(urls, url_rules), ["host", "path"], "left"
    ).select("url", is_blocked)


def _join_matching_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to every rule whose ``combination`` is a subset of the row's ``tokens``.

    The rules form an inverted index keyed by each rule's rarest ``token``, which limits join fan-out on common words.
    """
    postings = df.withColumn("token", explode("tokens")).join(
        broadcast_if_small(rules), "token"
    )
    return postings.filter(
        forall("combination", lambda token: array_contains("tokens", token))
    )


def _build_bounded_baskets(urls: DataFrame, max_tokens: int) -> DataFrame:
    """Build baskets of ``items`` such that any ``max_tokens`` of a URL's ``tokens`` co-occur in at least one.

    FP-growth enumerates itemsets of every size, so its cost doubles with each token that URLs share. To bound this, a
    long URL's tokens are chunked, with one basket per combination of ``max_tokens`` chunks. A short URL is one basket.
    """
    num_chunks = greatest(ceil(size("tokens") / _BUNDLE).cast("int"), lit(max_tokens))
    baskets = urls.select(
        "tokens", lit(-1).alias("bundle"), F.slice("tokens", 1, 0).alias("items")
    )
    for remaining in range(max_tokens, 0, -1):
        baskets = baskets.withColumn(
            "bundle", explode(sequence(col("bundle") + 1, num_chunks - remaining))
        )
        chunk = F.slice("tokens", col("bundle") * _BUNDLE + 1, _BUNDLE)
        baskets = baskets.withColumn("items", concat("items", chunk))
    return baskets.select("items")


def _mine_frequent_itemsets(
    examples: DataFrame, min_count: float, max_tokens: int
) -> DataFrame:
    """Return each token ``combination`` found in at least ``min_count`` blocked URLs, with its rarest ``token``.

    The result may also include some itemsets below the threshold.
    """
    postings = examples.select(
        "host", "path", "blocked", explode("tokens").alias("token")
    )
    token_counts = postings.groupBy("token").agg(
        count("*").alias("urls"), count_if("blocked").alias("hits")
    )
    token_counts = broadcast_if_small(
        stage(token_counts.filter(col("hits") >= min_count), "url-tokens")
    )

    blocked_urls = (
        postings.filter("blocked").join(token_counts, "token").groupBy("host", "path")
    )
    blocked_urls = blocked_urls.agg(sort_array(collect_list("token")).alias("tokens"))
    baskets = stage(_build_bounded_baskets(blocked_urls, max_tokens), "url-baskets")
    fp_growth = FPGrowth(
        minSupport=min((min_count - 0.5) / max(baskets.count(), 1), 1.0)
    )
    itemsets = fp_growth.fit(baskets).freqItemsets.filter(size("items") <= max_tokens)

    items = itemsets.select(
        sort_array("items").alias("combination"), explode("items").alias("token")
    )
    rarest_token = F.min(struct("urls", "token"))["token"].alias("token")
    return stage(
        items.join(token_counts, "token").groupBy("combination").agg(rarest_token),
        "url-combinations",
    )


def mine_block_rules(
    labelled: DataFrame,
    min_support: float = 0.002,
    min_confidence: float = 0.9,
    min_urls: int = 3,
    max_tokens: int = 3,
) -> DataFrame:
    """Mine association rules that predict ``blocked`` from the tokens in a ``url``'s host and path.

    FP-growth finds itemsets of up to ``max_tokens`` tokens whose blocked URLs number at least ``min_urls`` and make up
    at least ``min_support`` of all labelled URLs. ``support`` and ``confidence`` are then computed over all labelled
    URLs. Rules below ``min_confidence`` are pruned, as are redundant rules that are supersets of another rule.

    URLs are deduplicated by host and path, and count as blocked if any duplicate is. Null URLs and labels are dropped.
    """
    examples = (
        labelled.select("url", col("blocked").cast("boolean"))
        .dropna()
        .groupBy(*_parse_host_and_path())
    )
    examples = stage(
        examples.agg(F.max("blocked").alias("blocked")).select("*", _tokens()),
        "url-examples",
    )
    num_urls = examples.count()
    min_count = max(min_support * num_urls, min_urls, 1)

    matches = _join_matching_rules(
        examples, _mine_frequent_itemsets(examples, min_count, max_tokens)
    )
    hits = count_if("blocked")
    scored = matches.groupBy("combination", "token").agg(
        hits.alias("hits"), (hits / count("*")).alias("confidence")
    )
    rules = stage(
        scored.filter(
            (col("confidence") >= min_confidence) & (col("hits") >= min_count)
        ),
        "url-rules",
    )

    pairs = _join_matching_rules(
        rules.select(col("combination").alias("tokens")), rules
    )
    redundant = pairs.filter(size("combination") < size("tokens")).select(
        col("tokens").alias("combination")
    )
    minimal_rules = rules.join(redundant, "combination", "anti")
    return stage(
        minimal_rules.withColumn("support", col("hits") / max(num_urls, 1)).drop(
            "hits"
        ),
        "url-rules",
    )


def filter_urls(
    pages: DataFrame, url_rules: DataFrame, mined_rules: DataFrame
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``mined_rule`` and ``confidence`` for each row's ``url``.

    The host extends from the first ``://`` to ``/``, ``?``, ``#`` or the end, with A-Z lowercased. The path follows, up
    to ``?``, ``#`` or the end. A rule in ``url_rules`` matches its host and all subdomains by path prefix, and the
    longest match wins. If none matches, a URL is blocked when it contains every token of a rule in ``mined_rules``.
    The highest-confidence mined rule is reported, with ties broken by name.

    A URL that is null or has no ``://`` gets an empty host and path and is allowed. All rows are kept, including
    duplicates. Existing columns with the same names are overwritten, and empty input produces empty output.
    """
    parsed = pages.select(struct("*").alias("row"), *_parse_host_and_path())
    urls = parsed.select("host", "path").distinct()
    rule_name = array_join("combination", " & ").alias("mined_rule")
    top_rule = F.min(struct(-col("confidence"), rule_name, "confidence")).alias(
        "surest"
    )
    mined_matches = (
        _join_matching_rules(urls.select("*", _tokens()), mined_rules)
        .groupBy("host", "path")
        .agg(top_rule)
    )
    matches = stage(
        _match_url_rules(urls, url_rules).join(mined_matches, ["host", "path"], "full"),
        "url-findings",
    )
    result = parsed.join(
        broadcast_if_small(matches.select("*", "surest.*").drop("surest")),
        ["host", "path"],
        "left",
    )
    result = result.withColumn(
        "verdict", coalesce("verdict", nvl2("mined_rule", lit(BLOCK), lit(ALLOW)))
    )
    new_cols = ["host", "path", "rule", "verdict", "mined_rule", "confidence"]
    return result.select(
        *(
            col("row")[name].alias(name)
            for name in pages.columns
            if name not in new_cols
        ),
        *new_cols,
    )
