"""URL filtering with allow/block rules, falling back to boosted trees when no rule matches.

All logic, including the fitted trees, is evaluated as Spark SQL expressions.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastetrail.functions.columns import double, literal, named_exprs
from tastetrail.llm.boosting import BoostedTrees, BoostingParams
from tastetrail.operators.joins import Summary, lookup_join
from tastetrail.storage.scratch import materialize_as_parquet

# Pseudocount of URLs used to smooth each suffix's block rate towards the overall rate.
_SUFFIX_SMOOTHING = 20

_LEXICAL_FEATURES = {
    "url_length": "length(url)",
    "host_length": "length(host)",
    "host_depth": "regexp_count(host, '[^.]+')",
    "host_hyphens": "regexp_count(host, '-')",
    "path_depth": "regexp_count(path, '[^/]+')",
    "digit_ratio": "regexp_count(url, '[0-9]') / greatest(length(url), 1)",
    "entropy": """aggregate(
        transform(run_ends, (last, k) -> (last - coalesce(get(run_ends, k - 1), 0)) / size(chars)),
        0D, (bits, share) -> bits - share * log2(share))""",
    "query_length": "length(query)",
    "parameters": "regexp_count(query, '[^&;]+')",
    "suffix_length": "length(suffix)",
    "extension_length": "length(regexp_extract(path, '[.]([^./]*+)$', 1))",
}
FEATURES = (*_LEXICAL_FEATURES, "suffix_share", "suffix_block_rate")


class Rule(NamedTuple):
    """A rule matching URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


def parse_urls(df: DataFrame, *keep_columns: str) -> DataFrame:
    """Return ``keep_columns``, ``url``, and its ``host``, ``path``, ``query`` and host ``suffix``.

    The host follows the first ``://`` and has A-Z lowercased. All parts are empty for a URL that
    is null or has no ``://``.
    """
    uppercase = literal(string.ascii_uppercase)
    lowercase = literal(string.ascii_lowercase)
    url_parts = named_exprs(
        host=f"translate(regexp_extract(url, '://([^/?#]*)', 1), {uppercase}, {lowercase})",
        path="regexp_extract(url, '://[^/?#]*([^?#]*)', 1)",
        query="regexp_extract(url, '://[^?#]*[?]?([^#]*)', 1)",
    )
    urls = df.select(*keep_columns, *named_exprs(url="coalesce(url, '')")).select(
        "*", *url_parts
    )
    return urls.select("*", *named_exprs(suffix="substring_index(host, '.', -1)"))


def lexical_features(urls: DataFrame) -> DataFrame:
    """Add features derived from the URL alone to the output of :func:`parse_urls`.

    ``entropy`` is in bits per character, computed from the run lengths of the sorted characters.
    """
    run_ends_sql = (
        "filter(sequence(1, size(chars)), k -> NOT chars[k - 1] <=> get(chars, k))"
    )
    return (
        urls.withColumn("chars", F.expr("sort_array(split(url, ''))"))
        .withColumn("run_ends", F.expr(run_ends_sql))
        .select(*urls.columns, *named_exprs(**_LEXICAL_FEATURES))
    )


@dataclass(frozen=True)
class UrlModel:
    """Boosted trees and the host suffix statistics they were trained on."""

    suffixes: Summary
    trees: BoostedTrees

    def score(self, urls: DataFrame) -> DataFrame:
        """Add ``block_probability`` to the output of :func:`parse_urls`."""
        features = _with_suffix_statistics(lexical_features(urls), self.suffixes)
        return features.select(
            *urls.columns, self.trees.probability().alias("block_probability")
        )


def train_url_model(
    labelled_urls: DataFrame, boosting: BoostingParams | None = None
) -> UrlModel:
    """Train a model on all ``(url, blocked)`` rows whose boolean label is not null."""
    urls = parse_urls(labelled_urls.filter("blocked IS NOT NULL"), "blocked")
    examples = materialize_as_parquet(
        lexical_features(urls).select("blocked", "suffix", *_LEXICAL_FEATURES)
    )
    suffix_counts = Summary.of(
        examples.groupBy("suffix").agg(
            *named_exprs(urls="count(*)", blocks="count_if(blocked)")
        ),
        *named_exprs(urls="sum(urls)", blocks="sum(blocks)"),
    )
    features = _with_suffix_statistics(examples, suffix_counts)
    return UrlModel(
        suffix_counts, (boosting or BoostingParams()).fit(features, FEATURES, "blocked")
    )


def _with_suffix_statistics(df: DataFrame, suffix_counts: Summary) -> DataFrame:
    total_urls = suffix_counts.measures["urls"] or 1
    prior_blocks = double(
        _SUFFIX_SMOOTHING * (suffix_counts.measures["blocks"] or 0) / total_urls
    )
    statistics = named_exprs(
        suffix_share=f"urls / {total_urls}",
        suffix_block_rate=f"(blocks + {prior_blocks}) / (urls + {_SUFFIX_SMOOTHING})",
    )
    with_counts = lookup_join(df, suffix_counts, "suffix", "left").fillna(
        0, ["urls", "blocks"]
    )
    return with_counts.select(*df.columns, *statistics)


def apply_rules(urls: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the longest matching ``rule`` and its ``blocked`` flag to :func:`parse_urls` output.

    Both are null if no rule matches. Ties go to the longer host, then to block rules.
    """
    sorted_rules = sorted(
        rules,
        key=lambda rule: (
            -len(rule.host + rule.path),
            -len(rule.host),
            rule[0] == "allow",
        ),
    )
    when_clauses = " ".join(
        f"WHEN endswith('.' || host, {literal(f'.{host}')}) AND startswith(path, {literal(path)}) "
        f"THEN named_struct('rule', {literal(host + path)}, 'blocked', {verdict == 'block'})"
        for verdict, host, path in sorted_rules
    )
    null_rule_sql = "CAST(NULL AS struct<rule: string, blocked: boolean>)"
    matched_rule = F.expr(f"CASE {when_clauses} END" if rules else null_rule_sql)
    return urls.withColumn("fitting", matched_rule).select(*urls.columns, "fitting.*")


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    model: UrlModel | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Return ``page_id, host, path, rule, verdict, block_probability`` per ``(page_id, url)`` row.

    A matching rule determines the verdict. Otherwise it is ``block`` if the model's probability
    exceeds ``threshold``, and ``allow`` if not. If no model is given, one is trained on the pages
    labelled by the rules; if there are none, all pages are allowed. Null URLs are treated as empty
    strings, and duplicate rows are preserved.
    """
    urls = apply_rules(parse_urls(pages, "page_id"), rules)
    scored = (model or train_url_model(urls)).score(urls)
    is_blocked = F.coalesce("blocked", F.col("block_probability") > threshold)
    verdict = F.when(is_blocked, "block").otherwise("allow").alias("verdict")
    return scored.select(
        "page_id", "host", "path", "rule", verdict, "block_probability"
    )
