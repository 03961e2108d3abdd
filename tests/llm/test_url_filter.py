"""Tests for URL filter rules and host reputation. All hosts, credentials and pages are synthetic."""

from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from opsglass.llm import url_filter
from opsglass.llm.queries import URL_RULES
from opsglass.llm.url_filter import label_page_quality, classify_urls, create_rule_table
from tests.comparing import assert_rows, collect_column

PAGES = "page_id long, url string"
OUTCOMES = "url string, bad boolean"


def test_longest_matching_rule_takes_precedence(spark, frame):
    long_host = "a." * 20_000 + "net"
    cases = {
        "https://A.Example.com/en/1?q=/x#y": (
            "a.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        "http://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?/en/": ("example.com", "", None, "allow"),
        "ftp://É.net/es/x://y\n": ("É.net", "/es/x://y\n", "net/es/", "block"),
        f"://{long_host}/fr/": (long_host, "/fr/", "net/fr/", "block"),
        "http://tied.test/": ("tied.test", "/", "tied.test/", "block"),
        "example.net/es/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    extra_rules = [
        ("allow", "tied.test/"),
        ("block", "tied.test/"),
        ("perhaps", "notexample.com/"),
    ]
    pages_df = frame(
        f"{PAGES}, host string, rules int",
        [(None, url, "clash", 1) for url in cases] * 2,
    )
    classified_df = classify_urls(
        pages_df,
        frame(OUTCOMES, []),
        create_rule_table(spark, [*URL_RULES, *extra_rules]),
    )
    assert_rows(
        classified_df.select("host", "path", "rule", "verdict"), [*cases.values()] * 2
    )


def test_hosts_with_few_labels_shrink_toward_domain_prior(spark, frame, no_broadcast):
    counts_by_host = {
        f"h{host}.good{domain}.co.uk": (2, 40)
        for domain in range(8)
        for host in range(3)
    }
    counts_by_host |= {f"h{host}.spam.co.uk": (36, 40) for host in range(3)}
    counts_by_host |= {
        "unlucky.good1.co.uk": (1, 1),
        "lucky.spam.co.uk": (0, 1),
        "hacked.good2.co.uk": (35, 60),
    }
    outcomes = [
        (f"http://{host}/", n < bad_count)
        for host, (bad_count, page_count) in counts_by_host.items()
        for n in range(page_count)
    ]
    expected_verdicts = {
        "h0.good0.co.uk": "allow",
        "unlucky.good1.co.uk": "allow",
        "unheard-of.co.uk": "allow",
        "192.0.2.1": "allow",
        "h1.spam.co.uk": "allow",
        "h0.spam.co.uk": "block",
        "lucky.spam.co.uk": "block",
        "user:secret@new.spam.co.uk.:8080": "block",
        "hacked.good2.co.uk": "block",
    }
    pages_df = frame(PAGES, [(1, f"http://{host}/") for host in expected_verdicts])
    labelled_df = frame(
        OUTCOMES, [*outcomes, (None, True), ("http://h0.good0.co.uk/", None)]
    )
    classified_df = classify_urls(
        pages_df, labelled_df, create_rule_table(spark, [("allow", "h1.spam.co.uk/")])
    )
    assert_rows(classified_df.select("host", "verdict"), expected_verdicts.items())


def test_recovers_prior_strength_from_simulated_data(frame):
    rng = Random(4)
    groups = [
        (n % 3, 50, rng.binomialvariate(50, rng.betavariate(4, 16)))
        for n in range(3000)
    ]
    strength = url_filter._estimate_prior_strength(
        frame("parent int, pages long, bad long", groups), "parent"
    )
    assert strength == pytest.approx(20, rel=0.15)


def test_lower_bound_approximates_beta_quantile(frame):
    shape_params = [(1.0, 9.0), (2.0, 2.0), (9.0, 1.0), (30.0, 70.0), (900.0, 20.0)]
    expected = [
        np.quantile(np.random.default_rng(1).beta(alpha, beta, 400_000), 0.05)
        for alpha, beta in shape_params
    ]
    posteriors_df = frame(
        "mean double, weight double",
        [(alpha / (alpha + beta), alpha + beta) for alpha, beta in shape_params],
    )
    lower_bound = url_filter._beta_lower_bound(F.col("mean"), F.col("weight"), 1.6449)
    assert collect_column(
        posteriors_df.select(lower_bound.alias("low")), "low"
    ) == pytest.approx(expected, abs=0.005)


def test_page_quality_labels_use_main_text_only(frame):
    html_template = "<head><title>x</title></head><script>a='</p>'</script><nav>Home | A | B</nav><p>{}</p><!-- x -->"
    pages = [
        html_template.format("A <b>fine</b> day."),
        html_template.format("Win&amp;&amp;&amp; it."),
        "",
        None,
    ]
    labelled_df = label_page_quality(
        frame("url string, html string", [("u", html) for html in pages])
    )
    assert collect_column(labelled_df, "bad") == [False, True, None, None]


def test_handles_empty_page_and_rule_tables(spark, frame):
    assert_rows(
        classify_urls(
            frame(PAGES, []), frame(OUTCOMES, []), create_rule_table(spark, [])
        ),
        [],
    )
