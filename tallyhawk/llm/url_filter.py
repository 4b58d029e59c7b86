"""Allow or block URLs using hand-written site rules, falling back to rules mined from labels.

FP-growth finds frequent itemsets of URL tokens among unwanted pages. Itemsets that also predict the
label with high confidence become rules. Only built-in functions and Spark ML are used.
"""

import string
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhawk.llm.corpus import scratch
from tallyhawk.operators.lookups import prepare_lookup
from tallyhawk.sources.frames import create_small_df, union_all
from tallyhawk.sources.workspace import as_parquet

ALLOW, BLOCK = "allow", "block"

MINED_RULE_SCHEMA = "mined_rule string, token string, support bigint, confidence double"

_HOST_PATH_QUERY = r"://([^/?#]*)([^?#]*)([^#]*)"


class SiteRule(NamedTuple):
    """A rule that matches URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def url_host(url: Column) -> Column:
    return F.translate(
        _url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def url_path(url: Column) -> Column:
    return _url_part(url, 2)


def url_tokens(url: Column) -> Column:
    """Return the distinct lowercase alphabetic tokens, prefixed with their URL component, e.g. ``host:casino``."""

    def tokenize(component: str, group: int) -> Column:
        words = F.regexp_extract_all(
            F.lower(_url_part(url, group)), F.lit(r"\p{L}+"), 0
        )
        return F.transform(words, lambda word: F.concat(F.lit(f"{component}:"), word))

    return F.array_distinct(
        F.concat(tokenize("host", 1), tokenize("path", 2), tokenize("query", 3))
    )


def _url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_PATH_QUERY, group)


def mine_url_rules(
    labelled: DataFrame,
    min_support: float = 0.005,
    min_count: int = 5,
    min_confidence: float = 0.9,
    max_rule_tokens: int = 3,
    basket_size: int = 8,
) -> DataFrame:
    """Mine blocking rules from rows of ``url`` and ``unwanted``.

    A rule is a set of tokens, stored space-separated in ``mined_rule``. Its ``support`` is the number of
    unwanted URLs containing all of them, and must reach both ``min_count`` and the ``min_support`` fraction of
    unwanted URLs. Its ``confidence`` is the fraction of matching labelled URLs that are unwanted. Supersets of
    other rules are pruned. ``token`` is the rule's rarest token, used as its index key.

    FP-growth enumerates every subset of a frequent basket, so one long URL pattern could yield billions of
    itemsets. It therefore runs only on URLs with up to ``basket_size`` frequent tokens, which finds every rule
    that matches none of the longer URLs. Rules that do match a longer URL are grown one token at a time, so
    ``basket_size`` does not affect the result. Null URLs and labels are skipped, rows are deduplicated, and
    empty input gives no rules.
    """
    spark = labelled.sparkSession
    is_confident = F.col("confidence") >= min_confidence
    with scratch(spark) as materialize:
        valid_urls = labelled.select("url", "unwanted").dropna().distinct()
        examples = materialize(
            valid_urls.withColumn("tokens", url_tokens(F.col("url")))
        )
        threshold = max(min_count, min_support * examples.filter("unwanted").count())
        occurrences = examples.select(
            "url", "unwanted", F.explode("tokens").alias("token")
        )
        frequent = prepare_lookup(
            _compute_support_and_confidence(occurrences, "token").filter(
                F.col("support") >= threshold
            )
        )
        per_url = occurrences.filter("unwanted").join(frequent, "token").groupBy("url")
        baskets = materialize(
            per_url.agg(F.sort_array(F.collect_list("token")).alias("tokens")).drop(
                "url"
            )
        )
        is_short = F.size("tokens") <= basket_size
        n_short, n_long = baskets.agg(
            F.count_if(is_short), F.count_if(~is_short)
        ).first()

        def filter_by_support(candidates: DataFrame) -> DataFrame:
            """Score candidate rules against all examples and keep those that meet the support threshold."""
            rule_tokens = candidates.select(
                "mined_rule", F.explode(F.split("mined_rule", " ")).alias("token")
            )
            rarest_token = F.min(F.struct("n_urls", "token"))["token"].alias("token")
            indexed = (
                rule_tokens.join(frequent, "token")
                .groupBy("mined_rule")
                .agg(rarest_token)
            )
            scored = _compute_support_and_confidence(
                _match_rules(examples.drop("url"), indexed), "mined_rule", "token"
            )
            return materialize(scored.filter(F.col("support") >= threshold))

        rule_dfs = []
        if n_short:
            fp_growth = FPGrowth(
                itemsCol="tokens", minSupport=min(1.0, (threshold - 0.5) / n_short)
            )
            itemsets = fp_growth.fit(baskets.filter(is_short)).freqItemsets.filter(
                F.size("items") <= max_rule_tokens
            )
            rule_dfs.append(
                filter_by_support(
                    itemsets.select(
                        F.array_join(F.sort_array("items"), " ").alias("mined_rule")
                    )
                )
            )
        if n_long:
            rule_dfs += _grow_rules(
                materialize(baskets.filter(~is_short).distinct()),
                filter_by_support,
                is_confident,
                max_rule_tokens,
            )
        if not rule_dfs:
            return create_small_df(spark, [], MINED_RULE_SCHEMA)
        return as_parquet(
            _prune_superset_rules(
                materialize(
                    union_all(rule_dfs).filter(is_confident).drop("n_urls").distinct()
                )
            )
        )


def classify_urls(
    pages: DataFrame, site_rules: Sequence[SiteRule], mined_rules: DataFrame
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and the best mined rule for each input row.

    The longest matching site rule takes precedence, and blocking rules win ties. If none matches, a URL is
    blocked when it contains all tokens of a mined rule. ``mined_rule`` and ``confidence`` report the matching
    rule with the highest confidence, with ties going to the name that sorts last.

    A null URL, or one without ``://``, has an empty host and path and is allowed. Long URLs are not truncated.
    Null ids and duplicate rows are passed through, extra columns are ignored, and empty input gives empty output.
    """
    url = F.col("url")
    host = F.col("host")
    path = F.col("path")
    matches = _match_rules(
        pages.select("url", url_tokens(url).alias("tokens")), mined_rules
    )
    best = (
        matches.groupBy("url")
        .agg(F.max(F.struct("confidence", "mined_rule")).alias("best"))
        .select("url", "best.*")
    )
    parsed = pages.select(
        "page_id", "url", url_host(url).alias("host"), url_path(url).alias("path")
    )

    site_matches = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(
            site_rules,
            key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK),
        )
    ]
    site_match = F.coalesce(
        *site_matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )
    verdict = F.coalesce(
        "site.verdict", F.when(F.col("mined_rule").isNotNull(), BLOCK), F.lit(ALLOW)
    )
    joined = parsed.join(prepare_lookup(best), "url", "left").withColumn(
        "site", site_match
    )
    return joined.select(
        "page_id",
        "host",
        "path",
        "site.rule",
        verdict.alias("verdict"),
        "mined_rule",
        "confidence",
    )


def _compute_support_and_confidence(occurrences: DataFrame, *by: str) -> DataFrame:
    counts = occurrences.groupBy(*by).agg(
        F.count("*").alias("n_urls"), F.count_if("unwanted").alias("support")
    )
    return counts.withColumn("confidence", F.col("support") / F.col("n_urls"))


def _match_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join rows to the rules that their ``tokens`` satisfy, using each rule's rarest token as the join key."""
    candidates = df.withColumn("token", F.explode_outer("tokens")).join(
        prepare_lookup(rules), "token"
    )
    return candidates.filter(
        F.size(F.array_except(F.split("mined_rule", " "), "tokens")) == 0
    )


def _grow_rules(
    baskets: DataFrame,
    filter_by_support: Callable[[DataFrame], DataFrame],
    is_confident: Column,
    max_rule_tokens: int,
) -> Iterator[DataFrame]:
    """Yield, by length, the frequent rules in the baskets that are or could extend to a minimal confident rule.

    Rules that meet the confidence threshold are not extended. An extension is pruned if its new token removes no
    false positives, since any rule is then as good without that token (Bayardo, Agrawal and Gunopulos, 1999).
    The search over a fixed URL pattern therefore stops at token pairs.
    """
    rules = filter_by_support(
        baskets.select(F.explode("tokens").alias("mined_rule")).distinct()
    )
    yield rules
    for _ in range(max_rule_tokens - 1):
        frontier = rules.filter(~is_confident).selectExpr(
            "mined_rule", "token", "n_urls - support AS wanted_before"
        )
        if frontier.isEmpty():
            return
        extensions = _match_rules(baskets, frontier).select(
            "mined_rule", "wanted_before", F.explode("tokens").alias("added")
        )
        ordered = extensions.filter("added > substring_index(mined_rule, ' ', -1)")
        candidates = ordered.selectExpr(
            "concat(mined_rule, ' ', added) AS mined_rule", "wanted_before"
        ).distinct()
        refined = (
            filter_by_support(candidates)
            .join(candidates, "mined_rule")
            .filter("n_urls - support < wanted_before")
        )
        rules = as_parquet(refined.drop("wanted_before"))
        yield rules


def _prune_superset_rules(rules: DataFrame) -> DataFrame:
    itemsets = rules.select(
        F.col("mined_rule").alias("extension"),
        F.split("mined_rule", " ").alias("tokens"),
    )
    supersets = (
        _match_rules(itemsets, rules)
        .filter("extension <> mined_rule")
        .select(F.col("extension").alias("mined_rule"))
    )
    return rules.join(supersets, "mined_rule", "left_anti")
