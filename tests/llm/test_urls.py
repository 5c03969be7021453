"""Test URL filtering rules and host reputation. All URLs and pages are synthetic test data."""

import math

import numpy as np
import pytest

from cellreach.llm import queries, urls
from tests.llm.corpus import generate_text, uses_python_udf, add_conflicting_columns
from tests.support import read_table, records, rows


def fit(spark, counts: dict[str, tuple[int, int]]) -> urls.ReputationModel:
    """Fit a reputation model from per-host (bad, good) page counts, with some invalid rows added."""
    examples = [
        (f"http://{host}/", n < num_bad)
        for host, (num_bad, num_good) in counts.items()
        for n in range(num_bad + num_good)
    ]
    examples += [(None, True), ("no scheme", True), ("http://unlabelled.com/", None)]
    return urls.fit_reputation(
        add_conflicting_columns(
            spark.createDataFrame(examples, "url string, bad boolean")
        )
    )


def run_url_filter(spark, page_urls, reputation, rules=()) -> list[tuple]:
    pages_df = add_conflicting_columns(
        spark.createDataFrame(enumerate(page_urls), "page_id long, url string")
    )
    return [row[1:] for row in rows(urls.classify_urls(pages_df, reputation, rules))]


@pytest.fixture(scope="module")
def no_reputation(spark):
    return fit(spark, {})


def test_longest_matching_rule_takes_precedence(spark, no_reputation):
    cases = {
        "HTTP://WWW.Example.NET/en/a?x=/de/": (
            "www.example.net",
            "/en/a",
            "example.net/en/",
            "allow",
        ),
        "https://example.net/EN/#/en/": ("example.net", "/EN/", "net/", "block"),
        "https://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "https://example.net?x": ("example.net", "", None, "allow"),
        "https://example.net:80/": ("example.net:80", "/", None, "allow"),
        "https://internet/": ("internet", "/", None, "allow"),
        "a://example.com/de/b://org/fr/": (
            "example.com",
            "/de/b://org/fr/",
            "example.com/de/",
            "block",
        ),
        "://É.org/fr/\n"
        + "x" * 100_000: ("É.org", "/fr/\n" + "x" * 100_000, "org/fr/", "allow"),
        "example.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    assert [
        row[:4]
        for row in run_url_filter(spark, cases, no_reputation, queries.URL_RULES)
    ] == list(cases.values())


def test_duplicate_rows_null_ids_tied_rules_and_empty_input(spark, no_reputation):
    pages_df = spark.createDataFrame(
        [(None, "http://a.b/"), *[(1, "http://a.b/")] * 2], "page_id long, url string"
    )
    tied_rules = [urls.Rule("allow", "a.b"), urls.Rule("block", "a.b")]
    assert rows(
        urls.classify_urls(pages_df, no_reputation, tied_rules), "page_id", "verdict"
    ) == [(None, "block"), (1, "block"), (1, "block")]
    assert run_url_filter(spark, [], no_reputation) == []


def test_scores_of_sparsely_labeled_hosts_shrink_toward_parent_domain(spark):
    counts = {f"{name}.spam.co.uk": (19, 1) for name in "abc"} | {
        "fine.spam.co.uk": (0, 40),
        "once.news.co.uk": (1, 0),
    }
    counts |= {f"www.{name}.co.uk": (1, 59) for name in ("news", "wiki", "shop")} | {
        "10.0.0.1": (30, 0)
    }
    reputation = fit(spark, counts)
    expected = {
        "a.spam.co.uk": "block",
        "me@A.spam.co.uk.:8080": "block",
        "b.spam.co.uk": "allow",
        "fine.spam.co.uk": "allow",
        "once.news.co.uk": "allow",
        "10.0.0.1": "block",
    }
    hosts = [*expected, "new.spam.co.uk", "new.news.co.uk", "new.co.uk", "new.zz"]
    actual = run_url_filter(
        spark,
        [f"http://{host}/" for host in hosts],
        reputation,
        [urls.Rule("allow", "b.spam.co.uk")],
    )
    assert [row[3] for row in actual[: len(expected)]] == list(expected.values())

    def compute_posterior_mean(
        num_bad: int, num_pages: int, level: str, prior: float
    ) -> float:
        return (num_bad + reputation.strengths[level] * prior) / (
            num_pages + reputation.strengths[level]
        )

    suffix_rate = compute_posterior_mean(61, 281, "suffix", 91.5 / 312)
    spam_rate = compute_posterior_mean(57, 100, "domain", suffix_rate)
    news_rate = compute_posterior_mean(2, 61, "domain", suffix_rate)
    site_rate = compute_posterior_mean(19, 20, "site", spam_rate)
    lower_bound = site_rate - 1.644854 * math.sqrt(
        site_rate * (1 - site_rate) / (20 + reputation.strengths["site"] + 1)
    )
    assert actual[0][4:] == actual[1][4:] == pytest.approx((site_rate, lower_bound))
    assert [row[4] for row in actual[len(expected) :]] == pytest.approx(
        [spam_rate, news_rate, suffix_rate, 91.5 / 312]
    )


def test_fit_recovers_prior_strength(spark):
    rng = np.random.default_rng(0)
    bad_counts = rng.binomial(25, rng.beta(3, 7, 600)).tolist()
    reputation = fit(
        spark,
        {
            f"h{n}.example.com": (count, 25 - count)
            for n, count in enumerate(bad_counts)
        },
    )
    assert reputation.strengths["site"] == pytest.approx(10, rel=0.25)


def test_page_quality_labels_use_visible_text(spark):
    cases = {
        f"<script>casino('</p>')</script><!-- pills --><a href='/poker'>{generate_text(1)}</a> &amp; alphabets": False,
        f"<p>{generate_text(1)} Best CASINO!</p>": True,
        "<p>win### big$$$ now***</p>": True,
        "again " * 50: True,
        "<p>" + generate_text(2, 200_000): False,
        "<p> </p><script>never closed": None,
        None: None,
    }
    pages_df = add_conflicting_columns(
        spark.createDataFrame(zip(map(str, range(9)), cases), "url string, html string")
    )
    labeled_df = urls.label_page_quality(pages_df)
    assert [is_bad for _, is_bad in rows(labeled_df)] == list(
        cases.values()
    ) and not uses_python_udf(labeled_df)


def test_reputation_blocks_only_spam_hosts_in_sample_pages(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    result_df = queries.url_verdicts(spark, data_dir)
    actual = records(result_df)
    assert not uses_python_udf(result_df) and len(actual) == len(
        read_table(data_dir, "pages")
    )
    blocked_hosts = {
        row["host"]
        for row in actual
        if row["rule"] is None and row["verdict"] == "block"
    }
    assert blocked_hosts and all(
        any(word in host for word in urls.SPAM_WORDS) for host in blocked_hosts
    )
