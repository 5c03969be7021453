"""URL filtering by explicit rules and empirical-Bayes host reputation. Everything here runs in the JVM.

Each host's bad-page rate follows a hierarchical beta-binomial model. Its prior mean is the posterior mean of its
registered domain, whose prior comes from its suffix, whose prior is the global rate. A host with few labelled pages
is therefore shrunk towards its domain's rate, while one with many is dominated by its own data.
"""

import functools
from collections.abc import Sequence
from dataclasses import dataclass
from statistics import NormalDist
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    arrays_overlap,
    coalesce,
    col,
    concat,
    count_if,
    expr,
    greatest,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    regexp_replace,
    size,
    split,
    sqrt,
    struct,
    substring_index,
    when,
)

from cellreach.llm.documents import ascii_lower
from cellreach.llm.groups import salted_left_join
from cellreach.operators.columns import with_columns_evaluated_once
from cellreach.scratch import materialize

# Common multi-label public suffixes. For any other host, the suffix is its last label.
PUBLIC_SUFFIXES = (
    "ac.jp",
    "ac.uk",
    "blogspot.com",
    "co.in",
    "co.jp",
    "co.kr",
    "co.nz",
    "co.uk",
    "co.za",
    "com.ar",
    "com.au",
    "com.br",
    "com.cn",
    "com.mx",
    "com.tr",
    "edu.au",
    "github.io",
    "gov.au",
    "gov.uk",
    "net.au",
    "org.au",
    "org.uk",
)
# Words typical of gambling, pharmacy and adult spam.
SPAM_WORDS = (
    "bets",
    "betting",
    "casino",
    "cialis",
    "jackpot",
    "payday",
    "pills",
    "poker",
    "porn",
    "viagra",
    "xxx",
)

_LEVELS = ("suffix", "domain", "site")
# Prior strength (a pseudo-count of pages) is clamped to this range, regardless of the variance within a level.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 2.0, 200.0


class Rule(NamedTuple):
    """An ``allow`` or ``block`` rule that matches the ``path`` prefix on a host and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"


def split_url(url: Column) -> dict[str, Column]:
    """Extract the ASCII-lowercased ``host`` and the ``path``. Both are empty if the URL is null or lacks ``://``."""
    host, path = (
        regexp_extract(coalesce(url, lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return {"host": ascii_lower(host), "path": path}


def _with_domain_levels(df: DataFrame, suffixes: Sequence[str]) -> DataFrame:
    """Add ``site`` (the host without user info, port or trailing dot) and its ``domain`` and ``suffix``."""
    site, suffix_label_count = col("site"), lit(1)
    for count in sorted({suffix.count(".") + 1 for suffix in suffixes}):
        suffix_label_count = when(
            substring_index(site, ".", -count).isin(*suffixes), count
        ).otherwise(suffix_label_count)
    is_ip_address = site.rlike(r"^(\[.*\]|[\d.]+)$")
    return (
        df.withColumn("site", regexp_replace("host", r"^.*@|\.?:\d*$|\.$", ""))
        .withColumn("labels", suffix_label_count)
        .withColumn(
            "domain",
            when(is_ip_address, site).otherwise(
                expr("substring_index(site, '.', -labels - 1)")
            ),
        )
        .withColumn(
            "suffix",
            when(is_ip_address, "").otherwise(
                expr("substring_index(site, '.', -labels)")
            ),
        )
        .drop("labels")
    )


def label_page_quality(
    pages: DataFrame,
    spam_words: Sequence[str] = SPAM_WORDS,
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Label fetched pages by their visible text, returning ``url`` and ``bad`` (null for a page without words).

    A page is bad if it contains a spam word, if under 70% of its characters are letters, digits or whitespace, or if
    it is so repetitive that its distinct word count is below the square root of its total word count.
    """
    markup_pattern = (
        r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*>|&#?\w+;"
    )
    visible_text = lower(regexp_replace("html", markup_pattern, " "))
    texts = with_columns_evaluated_once(
        pages.select(col(url_col).alias("url"), col(html_col).alias("html")),
        text=visible_text,
    )
    tokenized = with_columns_evaluated_once(
        texts, words=array_remove(split("text", r"[^\p{L}\p{M}\p{N}]+"), "")
    )
    tokenized = with_columns_evaluated_once(
        tokenized, vocabulary=array_distinct("words")
    )
    is_bad = (
        arrays_overlap("vocabulary", lit(list(spam_words)).cast("array<string>"))
        | (regexp_count("text", lit(r"[^\p{L}\p{M}\p{N}\s]")) > 0.3 * length("text"))
        | (size("vocabulary") < sqrt(size("words")))
    )
    return tokenized.select("url", when(size("words") > 0, is_bad).alias("bad"))


def _estimate_prior_strength(level_counts: DataFrame) -> float:
    """Estimate a level's prior strength, as a pseudo-count of pages, by the method of moments.

    The variance of a beta-binomial count is ``n p (1 - p) (1 + (n - 1) / (strength + 1))``. Each row's terms
    are divided by its page count, so that one very large host does not dominate the estimate.
    """
    page_count = col("pages")
    variance = col("prior") * (1 - col("prior"))
    observed_variance = F.pow(col("bad") - page_count * col("prior"), 2) / page_count
    excess, max_excess = level_counts.agg(
        F.sum(observed_variance - variance), F.sum((page_count - 1) * variance)
    ).first()
    if not max_excess or excess <= 0:
        return _STRONGEST_PRIOR
    return round(min(max(max_excess / excess - 1, _WEAKEST_PRIOR), _STRONGEST_PRIOR), 6)


@dataclass(frozen=True)
class ReputationModel:
    """A fitted model holding the overall bad-page rate and each level's prior strength and posterior table.

    Each table has a key column named after its level, the posterior ``mean`` and its ``weight`` in pages.
    """

    overall: float
    strengths: dict[str, float]
    posteriors: dict[str, DataFrame]
    suffixes: Sequence[str]

    def rate(self, hosts: DataFrame, confidence: float) -> DataFrame:
        """Score distinct ``host`` values with the posterior mean ``bad_rate`` and its lower bound ``bad_rate_bound``.

        Unlabelled hosts fall back to their prior. The bound is the normal approximation of the beta quantile.
        """
        scored = _with_domain_levels(hosts, self.suffixes)
        for level, posterior in self.posteriors.items():
            prefixed = posterior.toDF(level, f"{level}_mean", f"{level}_weight")
            scored = salted_left_join(
                materialize(scored), prefixed, level, spread_by="host"
            )
        mean = coalesce("site_mean", "domain_mean", "suffix_mean", lit(self.overall))
        stddev = sqrt(
            mean
            * (1 - mean)
            / (coalesce("site_weight", lit(self.strengths["site"])) + 1)
        )
        lower_bound = greatest(
            mean - NormalDist().inv_cdf(confidence) * stddev, lit(0.0)
        )
        return scored.select(
            "host", mean.alias("bad_rate"), lower_bound.alias("bad_rate_bound")
        )


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    """Return the ``name`` and ``verdict`` of the longest rule matching ``host`` and ``path``; block rules win ties."""

    def add_rule_branch(case_expr: Column, rule: Rule) -> Column:
        matches_host = concat(lit("."), "host").endswith(f".{rule.host}")
        outcome = struct(
            lit(rule.host + rule.path).alias("name"), lit(rule.verdict).alias("verdict")
        )
        return case_expr.when(matches_host & col("path").startswith(rule.path), outcome)

    if invalid_verdicts := {rule.verdict for rule in rules} - {"allow", "block"}:
        raise ValueError(f"a rule must allow or block, not {sorted(invalid_verdicts)}")
    sorted_rules = sorted(
        rules,
        key=lambda rule: (-len(rule.host + rule.path), rule.verdict != "block", rule),
    )
    empty_case_expr = when(
        lit(False), lit(None).cast("struct<name: string, verdict: string>")
    )
    return functools.reduce(add_rule_branch, sorted_rules, empty_case_expr)


def classify_urls(
    pages: DataFrame,
    reputation: ReputationModel,
    rules: Sequence[Rule] = (),
    max_bad_rate: float = 0.5,
    confidence: float = 0.95,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Classify each page's URL as allowed or blocked, returning one row per input row.

    The output columns are ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``bad_rate`` and ``bad_rate_bound``.
    The longest matching rule applies, and block rules win ties. If no rule matches, a page is blocked when its host's
    bad-page rate exceeds ``max_bad_rate`` with the given posterior ``confidence``, and allowed otherwise.

    A null or malformed URL gets an empty host and path and is scored as an unknown host. IDs are passed through, so
    they may be null or duplicated. Empty input returns no rows. URLs are not truncated, and other columns are ignored.
    """
    url_parts = [part.alias(name) for name, part in split_url(col(url_col)).items()]
    urls = materialize(pages.select(col(id_col).alias("page_id"), *url_parts))
    scored = salted_left_join(
        urls,
        reputation.rate(urls.select("host").distinct(), confidence),
        "host",
        spread_by="page_id",
    )
    reputation_verdict = when(col("bad_rate_bound") > max_bad_rate, "block").otherwise(
        "allow"
    )
    return scored.withColumn("fit", _longest_matching_rule(rules)).select(
        *urls.columns,
        col("fit.name").alias("rule"),
        coalesce("fit.verdict", reputation_verdict).alias("verdict"),
        "bad_rate",
        "bad_rate_bound",
    )


def fit_reputation(
    page_labels: DataFrame, suffixes: Sequence[str] = PUBLIC_SUFFIXES
) -> ReputationModel:
    """Fit the model on the ``(url, bad)`` rows that have a host and a label. If there are none, all rates are zero."""
    labelled = page_labels.select(
        split_url(col("url"))["host"].alias("host"), col("bad").cast("boolean")
    )
    labelled = with_columns_evaluated_once(labelled, bad=col("bad")).filter(
        "host != '' AND bad IS NOT NULL"
    )
    host_counts = labelled.groupBy("host").agg(
        F.count("*").alias("pages"), count_if("bad").alias("bad")
    )
    counts = materialize(_with_domain_levels(host_counts, suffixes))
    sum_exprs = [F.sum(name).alias(name) for name in ("pages", "bad")]
    page_count, bad_count = counts.agg(*sum_exprs).first()
    overall_rate = (bad_count + 0.5) / (page_count + 1) if page_count else 0.0

    strengths, posteriors = {}, {}
    for parent, level in zip((None, *_LEVELS), _LEVELS):
        if parent:
            priors = posteriors[parent].select(parent, col("mean").alias("prior"))
            level_counts = salted_left_join(
                counts.groupBy(parent, level).agg(*sum_exprs),
                priors,
                parent,
                spread_by=level,
            )
        else:
            level_counts = (
                counts.groupBy(level)
                .agg(*sum_exprs)
                .withColumn("prior", lit(overall_rate))
            )
        level_counts = materialize(level_counts)
        strength = strengths[level] = _estimate_prior_strength(level_counts)
        weight = col("pages") + strength
        mean = (col("bad") + strength * col("prior")) / weight
        posteriors[level] = level_counts.select(
            level, mean.alias("mean"), weight.alias("weight")
        )
    return ReputationModel(overall_rate, strengths, posteriors, suffixes)
