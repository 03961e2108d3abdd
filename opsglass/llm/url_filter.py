"""Classify URLs using explicit rules, falling back to a learned host reputation when no rule matches.

Reputation is a hierarchical beta-binomial model. A host's bad-page rate has a beta prior centred on
the rate of its registered domain, whose prior is centred on the rate of its suffix. The prior strength
at each level is estimated from the labels, so a host with few labelled pages relies mostly on its prior.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opsglass.llm.corpus import create_literal_table, index_range, empty_if_null
from opsglass.llm.quality import QualityRules, clean_lines
from opsglass.operators.lookup import lookup_join
from opsglass.operators.reuse import materialize_as_parquet

ALLOW, BLOCK = "allow", "block"
# Common two-label public suffixes. For all other hosts, the suffix is the last label.
TWO_LABEL_SUFFIXES = tuple("""
    com.ar com.au net.au org.au com.br com.cn co.in co.jp ne.jp or.jp co.ke co.kr com.mx co.nz com.sg com.tr
    com.tw ac.uk co.uk gov.uk org.uk co.za blogspot.com github.io
    """.split())
_LEVELS = ("suffix", "domain", "site")
# Prior strength as a pseudo-count of pages: minimum, maximum, and the default when it cannot be estimated.
_WEAKEST_PRIOR = 1.0
_STRONGEST_PRIOR = 1000.0
_DEFAULT_PRIOR = 10.0
_HTML_BOILERPLATE = (
    r"(?is)<(?:(script|style|head|nav|footer)\b.*?(?:</\1\s*>|\z)|!--.*?(?:-->|\z))"
)
_BLOCK_TAG = r"(?i)</?(?:p|br|div|li|tr|h[1-6])\b[^<>]*+>"


@dataclass(frozen=True)
class ReputationThresholds:
    """A host is blocked if its bad-page rate exceeds `max_bad_share` with probability `confidence`."""

    max_bad_share: float = 0.3
    confidence: float = 0.95
    suffixes: Sequence[str] = TWO_LABEL_SUFFIXES


def create_rule_table(
    spark: SparkSession, rules: Sequence[tuple[str, str]]
) -> DataFrame:
    """Build a `verdict`, `host`, `path` table from a short list of rules like `("block", "example.com/ads/")`."""
    parsed_rules = [
        (verdict, *url_prefix.partition("/")) for verdict, url_prefix in rules
    ]
    rows = [
        (verdict, host, slash + rest) for verdict, host, slash, rest in parsed_rules
    ]
    return create_literal_table(spark, rows, "verdict", "host", "path")


def label_page_quality(
    pages_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Label each page's `url` as `bad` if line cleaning removes too much of the main text in its `html`.

    The label is null for pages with null or empty HTML.
    """
    lines = F.regexp_replace(
        F.regexp_replace("html", _HTML_BOILERPLATE, ""), _BLOCK_TAG, "\n"
    )
    text = F.replace(
        F.regexp_replace(lines, "<[^<>]*+>", ""), F.lit("&amp;"), F.lit("&")
    )
    is_bad = clean_lines(text, rules)["lost_share"] > rules.max_lost_share
    return pages_df.select("url", F.when(F.col("html") != "", is_bad).alias("bad"))


def classify_urls(
    pages_df: DataFrame,
    outcomes_df: DataFrame,
    rules_df: DataFrame,
    thresholds: ReputationThresholds = ReputationThresholds(),
) -> DataFrame:
    """Classify the `url` of each row in `pages_df` as allowed or blocked.

    `outcomes_df` contains the `url` and `bad` label of each labelled page. `rules_df` contains `verdict`,
    `host` and `path`. A rule matches its host and all subdomains when its path is a prefix of the URL's.
    The longest match takes precedence, and ties resolve to block. Unmatched URLs fall back to reputation.

    Returns `page_id`, `host`, `path`, the matched `rule`, the `verdict`, and the host's estimated
    `bad_share` with its lower credible bound `bad_share_low`.

    The host is parsed from the first `://` up to `/`, `?` or `#`, with ASCII letters lowercased. The path
    follows it, up to `?` or `#`. Both are empty if the URL is null or has no `://`, and the empty host is
    classified like any other. Null labels and rules with a null host or an unknown verdict are ignored.
    Rows are not deduplicated, a null `page_id` is preserved, and extra columns are ignored. With no
    outcomes, only rules can block a URL; with no pages, the result is empty.
    """
    urls_df = pages_df.select(
        "page_id", _host("url").alias("host"), _url_part("url", 2).alias("path")
    )
    hosts_df = materialize_as_parquet(
        _count_outcomes(urls_df, outcomes_df, thresholds.suffixes)
    )
    posteriors_df = _compute_posteriors(hosts_df, thresholds.confidence)
    host_lookup_df = lookup_join(
        posteriors_df,
        materialize_as_parquet(_rules_by_host(hosts_df, rules_df)),
        ["host"],
        "left",
    )
    matching_rules = F.filter("rules", lambda rule: F.startswith("path", rule["path"]))
    joined_df = lookup_join(
        urls_df, materialize_as_parquet(host_lookup_df), ["host"]
    ).withColumn("deciding", F.array_max(matching_rules))
    reputation_verdict = F.when(
        F.col("bad_share_low") > thresholds.max_bad_share, BLOCK
    ).otherwise(ALLOW)
    verdict = F.coalesce("deciding.verdict", reputation_verdict).alias("verdict")
    return joined_df.select(
        "page_id",
        "host",
        "path",
        "deciding.rule",
        verdict,
        "bad_share",
        "bad_share_low",
    )


def _url_part(url_col: str, group: int) -> Column:
    return F.regexp_extract(empty_if_null(url_col), "://([^/?#]*)([^?#]*)", group)


def _ascii_lower(text: Column | str) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _host(url_col: str) -> Column:
    return _ascii_lower(_url_part(url_col, 1))


def _count_outcomes(
    urls_df: DataFrame, outcomes_df: DataFrame, suffixes: Sequence[str]
) -> DataFrame:
    """Count labelled `pages` and `bad` pages per host, and add the host's key at each hierarchy level.

    `site` is the host without user info, port or trailing dot. An IP address is treated as its own domain.
    """
    labels_df = outcomes_df.select(
        _host("url").alias("host"), F.col("bad").cast("boolean")
    )
    combined_df = labels_df.unionByName(
        urls_df.select("host"), allowMissingColumns=True
    )
    counts_df = combined_df.groupBy("host").agg(
        F.count("bad").alias("pages"), F.count_if("bad").alias("bad")
    )
    site = F.regexp_replace(F.substring_index("host", "@", -1), r"\.?(?::\d*)?\z", "")
    last_one, last_two, last_three = (
        F.substring_index("site", ".", -num_labels) for num_labels in (1, 2, 3)
    )
    is_ip_address = F.col("site").rlike(r"^(?:[\d.]*\z|\[)")
    has_two_label_suffix = last_two.isin(*suffixes)
    return counts_df.withColumn("site", site).withColumns(
        {
            "domain": F.when(is_ip_address, F.col("site"))
            .when(has_two_label_suffix, last_three)
            .otherwise(last_two),
            "suffix": F.when(is_ip_address, "")
            .when(has_two_label_suffix, last_two)
            .otherwise(last_one),
            "web": F.lit(""),
        }
    )


def _compute_posteriors(hosts_df: DataFrame, confidence: float) -> DataFrame:
    """Estimate `bad_share` and `bad_share_low` per host by shrinking each level towards its parent."""
    page_count = F.col("pages")
    bad_count = F.col("bad")
    agg_exprs = [F.sum(page_count).alias("pages"), F.sum(bad_count).alias("bad")]
    parents_df = (
        hosts_df.groupBy("web")
        .agg(*agg_exprs)
        .withColumn("bad_share", F.try_divide(bad_count, page_count))
    )
    for parent_level, level in zip(("web", *_LEVELS), _LEVELS):
        groups_df = hosts_df.groupBy(parent_level, level).agg(*agg_exprs)
        groups_df = materialize_as_parquet(
            lookup_join(
                groups_df,
                parents_df.select(parent_level, F.col("bad_share").alias("prior")),
                [parent_level],
            )
        )
        prior_strength = _estimate_prior_strength(groups_df, parent_level)
        weight = page_count + prior_strength
        parents_df = groups_df.withColumns(
            {
                "bad_share": (bad_count + prior_strength * F.col("prior")) / weight,
                "weight": weight,
            }
        )
    lower_bound = _beta_lower_bound(
        F.col("bad_share"), F.col("weight"), NormalDist().inv_cdf(confidence)
    )
    sites_df = parents_df.select(
        "site", "bad_share", lower_bound.alias("bad_share_low")
    )
    return lookup_join(hosts_df.select("host", "site"), sites_df, ["site"]).drop("site")


def _estimate_prior_strength(groups_df: DataFrame, parent_col: str) -> float:
    """Estimate the prior strength, as a pseudo-count of pages, using the method of moments.

    Under a beta-binomial model, the variance of sibling rates around their pooled rate is the binomial
    sampling variance plus an overdispersion term proportional to 1 / (strength + 1).
    """
    page_count = F.col("pages").cast("double")
    bad_count = F.col("bad").cast("double")
    pooled_rate = F.sum(bad_count) / F.sum(page_count)
    degrees_of_freedom = F.count("*") - 1
    variance = pooled_rate * (1 - pooled_rate)
    sum_of_squares = (
        F.sum(bad_count * bad_count / page_count) - F.sum(bad_count) * pooled_rate
    )
    moments_df = (
        groups_df.filter(page_count > 0)
        .groupBy(parent_col)
        .agg(
            (sum_of_squares - variance * degrees_of_freedom).alias("excess"),
            (
                variance
                * (
                    F.sum(page_count)
                    - F.sum(page_count * page_count) / F.sum(page_count)
                    - degrees_of_freedom
                )
            ).alias("room"),
        )
    )
    [(excess, max_excess)] = (
        moments_df.agg(F.sum("excess"), F.sum("room")).fillna(0.0).collect()
    )
    if max_excess < 1e-9:
        return _DEFAULT_PRIOR
    return (
        min(max(max_excess / excess - 1, _WEAKEST_PRIOR), _STRONGEST_PRIOR)
        if excess > 0
        else _STRONGEST_PRIOR
    )


def _beta_lower_bound(mean: Column, concentration: Column, z_score: float) -> Column:
    """Compute a lower quantile of a beta distribution using Paulson's approximation.

    The cube root of the odds, relative to the odds at the mean, is approximately a ratio of two normal
    variables. Returns zero when there is too little evidence for the approximation to have a solution.
    """
    alpha, beta = (
        F.greatest(rate * concentration, F.lit(0.25)) for rate in (mean, 1 - mean)
    )
    alpha_variance = 1 / (9 * alpha)
    beta_variance = 1 / (9 * beta)
    alpha_term, beta_term = (
        (1 - variance) ** 2 - z_score**2 * variance
        for variance in (alpha_variance, beta_variance)
    )
    cross_term = (1 - alpha_variance) * (1 - beta_variance)
    odds = (
        alpha
        / beta
        * (alpha_term / (cross_term + F.sqrt(cross_term**2 - alpha_term * beta_term)))
        ** 3
    )
    return F.when((mean > 0) & (alpha_term > 0), odds / (1 + odds)).when(
        mean.isNotNull(), 0.0
    )


def _rules_by_host(hosts_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Collect the `rules` for each host and its parent domains as structs; the greatest takes precedence."""
    host_suffix = _ascii_lower("host")
    path = empty_if_null("path")
    rule_name = F.concat(host_suffix, path)
    rule = F.struct(
        F.length(rule_name).alias("length"),
        "verdict",
        rule_name.alias("rule"),
        path.alias("path"),
    )
    valid_rules_df = rules_df.filter(
        F.col("host").isNotNull() & F.col("verdict").isin(ALLOW, BLOCK)
    )
    suffix_rules_df = valid_rules_df.select(
        host_suffix.alias("ending"), rule.alias("rule")
    )
    [(max_depth,)] = (
        suffix_rules_df.agg(F.max(F.size(F.split("ending", r"\.")))).fillna(0).collect()
    )
    host_suffixes = F.transform(
        index_range(F.lit(max_depth)),
        lambda depth: _last_labels(F.col("host"), depth + 1),
    )
    candidates_df = hosts_df.select(
        "host", F.explode(F.array_distinct(host_suffixes)).alias("ending")
    )
    return (
        lookup_join(candidates_df, suffix_rules_df, ["ending"])
        .groupBy("host")
        .agg(F.collect_set("rule").alias("rules"))
    )


def _last_labels(host: Column, num_labels: Column) -> Column:
    return F.call_function("substring_index", host, F.lit("."), -num_labels)
