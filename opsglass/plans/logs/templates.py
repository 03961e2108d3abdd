"""Log template mining, used to propose new parsing and noise rules."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsglass.functions.text import WILDCARD, normalize_whitespace
from opsglass.operators.lookup import lookup_join
from opsglass.operators.reuse import materialize_as_parquet, with_column_evaluated_once
from opsglass.plans.logs.parsing import MONTHS, WEEKDAYS, is_error_line, process_logs

_COUNT_COLUMNS = (
    "line_count",
    "unparsed_lines",
    "error_lines",
    "labelled_real",
    "labelled_noise",
)
_NGRAM_SIZES = [1, 2]
# Matches the header of a malformed line: either bracketed fields that start with a timestamp, or
# a timestamp, host and program.
_LENIENT_HEADER_PATTERN = (
    r"\A(?:\[[^\]]{0,30}\d:\d\d[^\]]*+\](?: \[(?!client )[^\]]*+\])*+"
    r"|.{0,30}?\d:\d\d\S*+ ++\S++ ++[^\s:]++:) "
)
# Matches a token containing a digit, or an abbreviated weekday or month. The zero in "0 errors" is
# excluded because it determines the meaning of the message.
_VARIABLE_TOKEN_PATTERN = (
    r"(?<![^ ])(?!0 (?i:error|fail|warn))"
    rf"(?:[^ 0-9]*+[0-9][^ ]*+|\[?(?:{'|'.join(WEEKDAYS + MONTHS)})(?![^ ]))"
)
_WILDCARD_RUN_PATTERN = (
    rf"(?<![^ ]){re.escape(WILDCARD)}(?: {re.escape(WILDCARD)}(?![^ ]))++"
)


def mine_templates(
    raw_logs: DataFrame,
    min_variants: int = 6,
    min_support: int = 5,
    noise_share: float = 0.8,
) -> DataFrame:
    """Group deduplicated log lines into templates, each with counts, an example and a matching regex.

    Both parsed and unparsed lines are used, with headers stripped. Tokens containing digits are masked,
    unless their context (the surrounding tokens) always has the same value and occurs at least
    `min_support` times. Other unigrams and bigrams are masked when at least `min_variants` distinct
    values share a context, repeating until convergence. Adjacent wildcards are collapsed into one.

    `proposal` flags actionable templates. It is `parsing rule` for templates with at least
    `min_support` unparsed lines, and `noise rule` for error templates with at least `min_support`
    operator-labelled lines, of which a fraction of at least `noise_share` are labelled noise.
    """
    lines = materialize_as_parquet(_mask_variable_tokens(raw_logs))
    masked = materialize_as_parquet(_aggregate_by_template(lines))
    templates = materialize_as_parquet(
        _aggregate_by_template(
            _replace_tokens(masked, _find_constant_contexts(lines, min_support))
        )
    )
    variable_contexts = _find_variable_contexts(templates, min_variants)
    while True:
        variable_contexts = materialize_as_parquet(variable_contexts)
        generalized = materialize_as_parquet(
            _replace_tokens(templates, variable_contexts)
        )
        if generalized.filter("changed").isEmpty():
            break
        templates = _aggregate_by_template(generalized)
        variable_contexts = variable_contexts.union(
            _find_variable_contexts(templates, min_variants)
        ).distinct()

    labelled_count = F.col("labelled_real") + F.col("labelled_noise")
    is_noise = (labelled_count >= min_support) & (
        F.col("labelled_noise") >= labelled_count * noise_share
    )
    is_unparsed = F.col("unparsed_lines") >= min_support
    proposal = F.when(is_noise & (F.col("error_lines") > 0), "noise rule").when(
        is_unparsed, "parsing rule"
    )
    return templates.withColumns(
        {"regex": template_regex(F.col("template")), "proposal": proposal}
    )


def template_regex(template: Column) -> Column:
    """Build a regex that matches a template's messages, with one capture group per wildcard."""
    escaped = F.regexp_replace(template, r"[\\.^$|?*+()\[\]{}]", r"\\$0")
    with_flexible_whitespace = F.replace(escaped, F.lit(" "), F.lit(r"[ \t]+"))
    with_capture_groups = F.replace(
        with_flexible_whitespace, F.lit(WILDCARD.replace("*", r"\*")), F.lit("(.+?)")
    )
    return F.concat(F.lit(r"(?s)^[ \t]*"), with_capture_groups, F.lit(r"[ \t]*$"))


def _mask_variable_tokens(raw_logs: DataFrame) -> DataFrame:
    label = F.col("triage_label")
    lines = process_logs(
        raw_logs.select("line_id", "log_type", "ingest_ts", "message", label).distinct()
    )
    lines = with_column_evaluated_once(
        lines,
        "example",
        F.coalesce("text", F.regexp_replace("message", _LENIENT_HEADER_PATTERN, "")),
    )
    count_conditions = {
        "line_count": F.lit(True),
        "unparsed_lines": ~F.col("parsed"),
        "error_lines": is_error_line(),
        "labelled_real": label.eqNullSafe("real"),
        "labelled_noise": label.eqNullSafe("noise"),
    }
    return lines.select(
        "log_type",
        F.regexp_replace(
            normalize_whitespace(F.col("example")), _VARIABLE_TOKEN_PATTERN, WILDCARD
        ).alias("template"),
        *[count_conditions[name].cast("long").alias(name) for name in _COUNT_COLUMNS],
        F.col("ingest_ts").alias("first_seen"),
        F.col("ingest_ts").alias("last_seen"),
        "example",
        F.when(~F.col("parsed"), F.col("message")).alias("unparsed_example"),
    )


def _aggregate_by_template(templates: DataFrame) -> DataFrame:
    return templates.groupBy("log_type", "template").agg(
        *[F.sum(name).alias(name) for name in _COUNT_COLUMNS],
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.min("example").alias("example"),
        F.min("unparsed_example").alias("unparsed_example"),
    )


def _explode_ngrams(templates: DataFrame) -> DataFrame:
    """Return one row per unigram and bigram, from `word` at `place` to `last_word` at `last_place`.

    `context` is a hash of the two tokens on each side. Counting tokens per context avoids pairwise
    template comparisons and lets rare messages benefit from common ones that share a phrase.
    Wildcard-only contexts are dropped as uninformative.
    """
    start_pos = F.col("place")
    end_pos = F.col("last_place")
    context_tokens = [
        F.get("words", index)
        for index in (start_pos - 2, start_pos - 1, end_pos + 1, end_pos + 2)
    ]
    return (
        with_column_evaluated_once(templates, "words", F.split("template", " "))
        .select("*", F.posexplode("words").alias("place", "word"))
        .withColumn(
            "last_place",
            F.explode(F.array(*[start_pos + size - 1 for size in _NGRAM_SIZES])),
        )
        .filter(
            (end_pos < F.size("words"))
            & F.greatest(*[token != WILDCARD for token in context_tokens])
        )
        .withColumns(
            {
                "last_word": F.get("words", end_pos),
                "context": F.xxhash64(F.array_join(F.array(context_tokens), " ", "")),
            }
        )
    )


def _is_masked_token() -> Column:
    return (F.col("word") == WILDCARD) & (F.col("place") == F.col("last_place"))


def _find_constant_contexts(lines: DataFrame, min_support: int) -> DataFrame:
    """Find contexts whose masked token always has the same value, returned as `replacement`."""
    tokenized = with_column_evaluated_once(
        lines, "written", F.split(normalize_whitespace(F.col("example")), " ")
    )
    context_stats = (
        _explode_ngrams(tokenized)
        .filter(_is_masked_token())
        .groupBy("context", F.col("written")[F.col("place")].alias("value"))
        .count()
        .groupBy("context")
        .agg(
            F.min("value").alias("replacement"),
            F.count("*").alias("values"),
            F.sum("count").alias("support"),
        )
    )
    is_constant = (F.col("values") == 1) & (F.col("support") >= min_support)
    return materialize_as_parquet(
        context_stats.filter(is_constant).select("context", "replacement")
    )


def _find_variable_contexts(templates: DataFrame, min_variants: int) -> DataFrame:
    """Find contexts with at least `min_variants` distinct tokens at each end of their n-grams.

    The `replacement` for each context is a wildcard.
    """
    variant_count = F.least(F.count_distinct("word"), F.count_distinct("last_word"))
    context_stats = (
        _explode_ngrams(templates)
        .groupBy("context")
        .agg(variant_count.alias("variants"))
    )
    return context_stats.filter(F.col("variants") >= min_variants).select(
        "context", F.lit(WILDCARD).alias("replacement")
    )


def _replace_tokens(templates: DataFrame, replacements: DataFrame) -> DataFrame:
    """Replace tokens by context, collapse adjacent wildcards, and flag modified templates as `changed`."""
    templates_with_id = templates.withColumn(
        "id", F.unhex(F.md5(F.to_json(F.array("log_type", "template"))))
    )
    ngrams = _explode_ngrams(templates_with_id).select(
        "id", "place", "word", "last_place", "last_word", "context"
    )
    matches = lookup_join(ngrams, replacements, ["context"]).filter(
        (F.col("replacement") == WILDCARD) | _is_masked_token()
    )
    boundary_tokens = F.arrays_zip(
        F.array("place", "last_place").alias("place"),
        F.array("word", "last_word").alias("word"),
    )
    changed_tokens = matches.select(
        "id", "replacement", F.inline(boundary_tokens)
    ).filter(F.col("word") != F.col("replacement"))
    edits = changed_tokens.groupBy("id").agg(
        F.collect_set(F.struct("place", "replacement")).alias("edits")
    )
    templates_with_edits = with_column_evaluated_once(
        templates_with_id.join(edits, "id", "left"),
        "edit_at",
        F.map_from_entries("edits"),
    )
    tokens = F.transform(
        F.split("template", " "),
        lambda token, pos: F.coalesce(F.col("edit_at")[pos], token),
    )
    template = F.regexp_replace(
        F.array_join(tokens, " "), _WILDCARD_RUN_PATTERN, WILDCARD
    )
    changed = F.col("edits").isNotNull().alias("changed")
    return templates_with_edits.withColumn("template", template).select(
        *templates.columns, changed
    )
