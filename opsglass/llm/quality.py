"""Line-level quality filtering: remove lines that fail a rule and reject documents that lose too much text.

All rules are per-row column expressions, so there is no shuffle and no Python runs on executors.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsglass.functions.arrays import let
from opsglass.llm.corpus import (
    all_distinct,
    covered_length,
    empty_if_null,
    split_words,
    array_sum,
    wrap_rows,
)
from opsglass.operators.reuse import with_column_evaluated_once

SYMBOLS = "#*$%&|<>"
# Common web page template phrases that mark a short line as boilerplate.
BOILERPLATE_PHRASES = (
    "accept cookies",
    "uses cookies",
    "cookie policy",
    "privacy policy",
    "terms of use",
    "terms of service",
    "enable javascript",
    "skip to content",
    "subscribe to our newsletter",
    "click here",
    "lorem ipsum",
)
_MENU_SEPARATORS, _PILING_MARKS = "|>»·•/", "#*$%&|<>!?=~^_"
_SENTENCE_END = r"[.!?…:][\"'”’)\]]?(?:\s|$)|[。！？।؟]"
_REPEATED_WORD = r" (\S++)(?= \1 \1(?!\S))"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the line-level and document-level quality rules.

    A line is navigation if separators split it into three or more items averaging at most
    `menu_item_chars` characters. It fails the punctuation rule if it has no sentence terminator, or if
    symbol runs such as `###` exceed `max_mark_share` of its length. It is boilerplate if it contains one
    of the `phrases` and is at most `boilerplate_chars` long, or if it duplicates an earlier line and is
    at least `repeated_line_chars` long. It fails the stutter rule if words repeated three times in a row
    exceed `max_stutter_share` of its length.

    A document needs at least `min_words` words, with at most `max_repeat_percent` of them in repeated
    n-grams of `repeat_window` words. Line removal may drop at most `max_lost_share` of its characters.
    """

    menu_item_chars: int = 30
    max_mark_share: float = 0.1
    phrases: Sequence[str] = BOILERPLATE_PHRASES
    boilerplate_chars: int = 200
    repeated_line_chars: int = 20
    max_stutter_share: float = 0.25
    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_lost_share: float = 0.3


def judge_documents(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute quality metrics and pass/fail flags for each row.

    Returns `doc_id` and metrics on the original text: `n_words`, `word_chars`, `n_symbols`,
    `n_dup_lines` and `n_repeat_words`, which compares n-grams by 64-bit hash. `base_failed` is true if
    the text is too short or too repetitive. `kept` is true if it is neither and is within `max_lost_share`.
    The remaining columns are `lost_share`, `n_removed_lines`, `failed_rules` and the cleaned `text`.

    Null text is treated as empty and fails the length check. Rows are evaluated independently, including
    duplicates and rows with null IDs. Extra columns are ignored, and empty input produces an empty result.
    """
    rows = _with_quality_flags(
        documents.select("doc_id", empty_if_null("text").alias("text")), rules
    )
    non_blank_lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"\S"))
    duplicate_line_count = let(
        non_blank_lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
    )
    return rows.select(
        "doc_id",
        "counts.n_words",
        "counts.word_chars",
        F.length(F.regexp_replace("text", f"[^{SYMBOLS}]+", ""))
        .cast("long")
        .alias("n_symbols"),
        duplicate_line_count.cast("long").alias("n_dup_lines"),
        "counts.n_repeat_words",
        "base_failed",
        "kept",
        "cleaned.*",
    )


def clean_documents(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass `judge_documents`, with all input columns and with failed lines removed."""
    passing_rows = _with_quality_flags(
        wrap_rows(documents, text=empty_if_null("text")), rules
    ).filter("kept")
    return passing_rows.select(
        F.col("row").withField("text", F.col("cleaned.text")).alias("row")
    ).select("row.*")


def clean_lines(text: Column, rules: QualityRules = QualityRules()) -> Column:
    """Apply the line rules and return a struct of `lost_share`, `n_removed_lines`, `failed_rules` and `text`."""

    def evaluate_line(line: Column, is_duplicate: Column) -> Column:
        symbol_count = F.length(
            F.regexp_replace(line, f"[^{_MENU_SEPARATORS}{_PILING_MARKS}]+", "")
        )
        rule = let(
            symbol_count > 1,
            lambda has_symbols: _first_failed_rule(
                line, is_duplicate, has_symbols, rules
            ),
        )
        return F.struct(line.alias("line"), rule.alias("rule"))

    def count_chars(lines: Column) -> Column:
        return array_sum(F.transform(lines["line"], F.length))

    def summarize(line_results: Column) -> Column:
        failed = F.filter(line_results, lambda entry: entry["rule"].isNotNull())
        passed = F.filter(line_results, lambda entry: entry["rule"].isNull())
        return F.struct(
            F.coalesce(
                F.try_divide(count_chars(failed), count_chars(line_results)), F.lit(0.0)
            ).alias("lost_share"),
            F.size(failed).cast("long").alias("n_removed_lines"),
            F.sort_array(F.array_distinct(failed["rule"])).alias("failed_rules"),
            F.array_join(passed["line"], "\n").alias("text"),
        )

    line_results = let(
        F.split(empty_if_null(text), "\n"),
        lambda lines: F.zip_with(lines, _duplicate_flags(lines), evaluate_line),
    )
    return let(line_results, summarize)


def _first_failed_rule(
    line: Column, is_duplicate: Column, has_symbols: Column, rules: QualityRules
) -> Column:
    """Return the name of the first rule a line fails, or null if it passes. Blank lines always pass.

    Most lines have no symbols, so `has_symbols` short-circuits the regexes that require them.
    """
    length = F.length(line)

    def exceeds_share(pattern: str, max_share: float) -> Column:
        return (
            length - F.length(F.regexp_replace(line, pattern, "")) > max_share * length
        )

    item_count = F.regexp_count(line, F.lit(f" [{_MENU_SEPARATORS}] ")) + 1
    phrase_pattern = (
        "|".join(re.escape(phrase.lower()) for phrase in rules.phrases) or "(?!)"
    )
    has_phrase = (length <= rules.boilerplate_chars) & F.lower(line).rlike(
        phrase_pattern
    )
    has_excess_symbols = has_symbols & exceeds_share(
        f"[{_PILING_MARKS}]{{2,}}", rules.max_mark_share
    )
    return (
        F.when(~line.rlike(r"\S"), F.lit(None).cast("string"))
        .when(
            has_symbols
            & (item_count >= 3)
            & (length <= item_count * rules.menu_item_chars),
            "navigation",
        )
        .when(
            has_phrase | (is_duplicate & (length >= rules.repeated_line_chars)),
            "boilerplate",
        )
        .when(~line.rlike(_SENTENCE_END) | has_excess_symbols, "punctuation")
        .when(exceeds_share(_REPEATED_WORD, rules.max_stutter_share), "stutter")
    )


def _with_quality_flags(rows: DataFrame, rules: QualityRules) -> DataFrame:
    counts = _count_words(F.col("text"), rules.repeat_window)
    rows = with_column_evaluated_once(rows, "counts", counts)
    rows = with_column_evaluated_once(
        rows, "cleaned", clean_lines(F.col("text"), rules)
    )
    n_words = F.col("counts.n_words")
    n_repeat_words = F.col("counts.n_repeat_words")
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * n_words
    )
    passed = ~base_failed & (F.col("cleaned.lost_share") <= rules.max_lost_share)
    return rows.withColumns({"base_failed": base_failed, "kept": passed})


def _count_words(text: Column, ngram_size: int) -> Column:
    def count_repeated_words(ngrams: Column) -> Column:
        def find_duplicate_starts(sorted_entries: Column) -> Column:
            def has_duplicate(entry: Column, index: Column) -> Column:
                return entry["item"].isin(
                    *[
                        F.get(sorted_entries, index + offset)["item"]
                        for offset in (-1, 1)
                    ]
                )

            return F.filter(sorted_entries, has_duplicate)["place"]

        return F.when(all_distinct(ngrams), 0).otherwise(
            covered_length(
                let(_sort_with_positions(ngrams), find_duplicate_starts),
                F.lit(ngram_size),
            )
        )

    def compute_counts(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            let(_window_hashes(words, ngram_size), count_repeated_words).alias(
                "n_repeat_words"
            ),
        )

    return let(split_words(text), compute_counts)


def _window_hashes(words: Column, ngram_size: int) -> Column:
    """Hash each word n-gram. The window length doubles on each pass, so 8-grams take three passes."""

    def extend_hashes(step: int, hashes: Column) -> Column:
        return F.zip_with(
            hashes,
            F.slice(hashes, step + 1, F.size(hashes)),
            lambda left, right: F.xxhash64(left, right),
        )

    hashes, current_size = words, 1
    while step := min(current_size, ngram_size - current_size):
        hashes, current_size = (
            let(hashes, partial(extend_hashes, step)),
            current_size + step,
        )
    return F.slice(hashes, 1, F.greatest(F.size(words) - ngram_size + 1, F.lit(0)))


def _duplicate_flags(items: Column) -> Column:
    """Return a boolean array marking each item that duplicates an earlier one."""

    def compare_adjacent(sorted_entries: Column) -> Column:
        def flag_duplicate(entry: Column, index: Column) -> Column:
            is_duplicate = entry["item"].eqNullSafe(
                F.get(sorted_entries, index - 1)["item"]
            )
            return F.struct(
                entry["place"].alias("place"), is_duplicate.alias("is_repeat")
            )

        return F.sort_array(F.transform(sorted_entries, flag_duplicate))["is_repeat"]

    all_false = F.array_repeat(F.lit(False), F.size(items))
    return F.when(all_distinct(items), all_false).otherwise(
        let(_sort_with_positions(items), compare_adjacent)
    )


def _sort_with_positions(items: Column) -> Column:
    """Sort each `item` with its index (`place`). Duplicates become adjacent, avoiding quadratic time on long texts."""
    return F.sort_array(
        F.transform(
            items,
            lambda item, index: F.struct(item.alias("item"), index.alias("place")),
        )
    )
