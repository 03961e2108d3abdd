"""Detect benchmark contamination in a corpus, including items with changed numbers, names or units.

Texts are canonicalized into templates that replace those values with typed placeholders. Sliding windows
(n-grams) of the templates are joined by hash, and the original values are then compared: a
re-parameterised question must substitute each of the item's values consistently.

A document's excerpt is the set of windows it shares with the benchmark. Excerpts are deduplicated before
comparison, so an instruction prefix common to many items and documents does not cause a join explosion.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsglass.functions.arrays import let
from opsglass.llm.corpus import (
    all_distinct,
    covered_length,
    index_range,
    find_all_matches,
    wrap_rows,
)
from opsglass.operators.lookup import lookup_join
from opsglass.operators.reuse import materialize_as_parquet, with_column_evaluated_once

TOKEN = r"[\p{L}\p{M}]+|[0-9]+(?:[.,][0-9]+)*+|[%$€£]"
NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"
# Spelled-out numbers.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand
    million billion dozen
""".split()
# Units of length, weight, volume, time and money. Each also matches with a plural "s".
UNITS = """
    mm cm km millimeter centimeter meter kilometer millimetre centimetre metre kilometre inch inches foot
    feet yard mile mph mg kg gram kilogram ton tonne ounce oz pound lb ml liter litre cup pint gallon
    second minute hour day week month year cent dollar euro yen rupee $ € £ % percent degree
""".split()
# Words that often start a sentence or question and are not treated as names when capitalised.
SENTENCE_STARTERS = """
    a an the this that these those there it he she they we you his her their its my our your each every all
    some no in on at of for from to with by after before during if when while since as and but or so then
    now how what which who why where is are was were do does did can will find given let suppose calculate
""".split()
# Cap the Bloom filter at this many 64-bit rows so that it can always be broadcast.
_FILTER_ROWS = 2**20


@dataclass(frozen=True)
class OverlapThresholds:
    """The minimum overlap with a benchmark item for a document to be flagged as contaminated.

    Matching uses sliding windows of `window` words. A document is contaminated if its matches cover
    `words` words of one item, or all of a shorter item. Unless that many match verbatim, they must also
    cover `template_share` of the item, or `template_words` words regardless of item length. Items shorter
    than a window only match verbatim, and items with fewer than `min_item_words` words are ignored as
    too generic.
    """

    window: int = 8
    words: int = 13
    template_share: float = 0.5
    min_item_words: int = 5
    template_words: int = 25


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    overlap: OverlapThresholds = OverlapThresholds(),
) -> DataFrame:
    """Check each document against a benchmark of `item_id` and `text`, ignoring case and punctuation.

    Returns `doc_id`, `contaminated` and the number of matched items `n_items`. For the item with the
    highest coverage, also returns its `item_id`, its word `coverage` and the `match` type (`verbatim` or
    `reparameterised`). Ties are broken by the smallest `item_id`, and items with the same words are
    deduplicated.

    Documents with null or empty text are clean, and items with null or empty text match nothing. Each
    input row gets an output row, including duplicates and null ids. Extra columns are ignored. An empty
    benchmark leaves every document clean, and an empty corpus gives an empty result.
    """
    keyed_docs = documents.select("doc_id", _document_key().alias("document"))
    results = lookup_join(
        keyed_docs,
        _find_contaminated_documents(documents, benchmark, overlap),
        ["document"],
        "left",
    ).fillna({"n_items": 0})
    return results.select(
        "doc_id", (F.col("n_items") > 0).alias("contaminated"), "n_items", "best.*"
    )


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    overlap: OverlapThresholds = OverlapThresholds(),
) -> DataFrame:
    """Drop the rows that `find_contamination` would flag, preserving all input columns."""
    keyed_docs = wrap_rows(documents, document=_document_key())
    contaminated_keys = _find_contaminated_documents(
        documents, benchmark, overlap
    ).select("document")
    return lookup_join(keyed_docs, contaminated_keys, ["document"], "left_anti").select(
        "row.*"
    )


def _document_key() -> Column:
    """Build a join key that distinguishes documents even when `doc_id` is null or duplicated."""
    return F.concat_ws("/", "doc_id", F.hex(F.xxhash64("text")))


def _find_contaminated_documents(
    documents: DataFrame, benchmark: DataFrame, overlap: OverlapThresholds
) -> DataFrame:
    """Return each contaminated `document` key with its matched item count `n_items` and its `best` match."""
    index = materialize_as_parquet(_index_items(benchmark, overlap))
    excerpts = materialize_as_parquet(
        _build_excerpts(_candidate_windows(documents, index, overlap), index)
    )
    distinct_excerpts = excerpts.groupBy("excerpt").agg(
        F.first("windows").alias("windows")
    )
    matches = materialize_as_parquet(
        _compare(
            distinct_excerpts.select("excerpt", F.inline("windows")), index, overlap
        )
    )
    return materialize_as_parquet(
        lookup_join(excerpts.drop("windows"), matches, ["excerpt"]).drop("excerpt")
    )


def _build_excerpts(candidates: DataFrame, index: DataFrame) -> DataFrame:
    """Collect each document's indexed `windows`, positioned relative to the first, and hash them as `excerpt`."""
    matched_windows = lookup_join(
        candidates, index.select("hash").distinct(), ["hash"], "left_semi"
    )
    sorted_windows = F.sort_array(F.collect_set(F.struct("place", "hash", "words")))
    per_document = matched_windows.groupBy("document").agg(
        sorted_windows.alias("windows"), F.min("place").alias("origin")
    )
    relative_windows = F.transform(
        "windows",
        lambda window: window.withField("place", window["place"] - F.col("origin")),
    )
    return per_document.select(
        "document", relative_windows.alias("windows")
    ).withColumn("excerpt", F.md5(F.to_json("windows")))


def _compare(
    excerpt_windows: DataFrame, index: DataFrame, overlap: OverlapThresholds
) -> DataFrame:
    """Align excerpt windows with item windows and keep the excerpts that meet the overlap thresholds."""
    hits = lookup_join(excerpt_windows, index, ["hash"])
    is_verbatim = F.col("words") == F.col("item_words")
    group_keys = ["excerpt", "item", "item_id", "item_size", "width"]
    alignments = (
        hits.filter(is_verbatim | F.col("distinctive"))
        .groupBy(*group_keys, F.col("place") - F.col("item_place"))
        .agg(
            F.collect_set("item_place").alias("matched"),
            F.collect_set(F.when(is_verbatim, F.col("item_place"))).alias("verbatim"),
            F.array_distinct(
                F.flatten(F.collect_set(_placeholder_substitutions()))
            ).alias("fillings"),
        )
    )

    accepted_positions = F.when(
        _is_consistent(F.col("fillings")), F.col("matched")
    ).otherwise(F.col("verbatim"))
    windows = alignments.select(
        *group_keys,
        F.inline(F.arrays_zip(accepted_positions.alias("accepted"), "verbatim")),
    )
    covered_counts = windows.groupBy(*group_keys).agg(
        *[
            covered_length(F.collect_set(name), F.col("width")).alias(name)
            for name in ("accepted", "verbatim")
        ]
    )
    min_words = F.least(F.lit(overlap.words), "item_size")
    coverage = F.col("accepted") / F.col("item_size")
    meets_template_threshold = (coverage >= overlap.template_share) | (
        F.col("accepted") >= overlap.template_words
    )
    is_template_match = (F.col("accepted") >= min_words) & meets_template_threshold
    match_type = F.when(F.col("verbatim") == F.col("accepted"), "verbatim").otherwise(
        "reparameterised"
    )
    item_match = F.struct(
        "item_id", coverage.alias("coverage"), match_type.alias("match")
    )
    return (
        covered_counts.filter((F.col("verbatim") >= min_words) | is_template_match)
        .groupBy("excerpt")
        .agg(
            F.count("*").alias("n_items"),
            F.min_by(item_match, F.struct(-coverage, "item_id", "item")).alias("best"),
        )
    )


def _canonicalize(text: Column | str, mask_names: Column) -> Column:
    """Return a struct of the text's lower-case `words` and the corresponding `template` tokens."""

    def to_template_token(token: Column, word: Column) -> Column:
        is_name = (
            mask_names
            & (token != word)
            & ~word.isin(SENTENCE_STARTERS)
            & token.rlike(r"^\p{Lu}\p{M}*\p{Ll}")
        )
        return (
            F.when(word.between("0", ":") | word.isin(NUMBER_WORDS), NUMBER)
            .when(word.isin(*UNITS, *[f"{unit}s" for unit in UNITS]), UNIT)
            .when(is_name, NAME)
            .otherwise(word)
        )

    def build_struct(tokens: Column, words: Column) -> Column:
        return F.struct(
            words.alias("words"),
            F.zip_with(tokens, words, to_template_token).alias("template"),
        )

    return let(
        find_all_matches(text, TOKEN),
        lambda tokens: let(
            F.transform(tokens, F.lower), lambda words: build_struct(tokens, words)
        ),
    )


def _explode_windows(texts: DataFrame, max_width: int) -> DataFrame:
    """Explode `canonical` into one row per window of `width` words, with its start `place` and template `hash`."""
    positions = index_range(F.size("canonical.words") - F.col("width") + 1)
    return texts.withColumn("place", F.explode(positions)).withColumn(
        "hash", F.xxhash64(*_window_tokens("template", max_width))
    )


def _window_tokens(field: str, max_width: int) -> list[Column]:
    tokens = F.col("canonical")[field]
    start = F.col("place")
    return [
        F.when(F.col("width") > offset, tokens[start + offset])
        for offset in range(max_width)
    ]


def _index_items(benchmark: DataFrame, overlap: OverlapThresholds) -> DataFrame:
    """Index the windows of all items, with and without name masking so that copies with changed case match."""
    normalised_text = F.lower(F.concat_ws(" ", find_all_matches("text", TOKEN)))
    keyed_items = benchmark.select(
        "item_id", "text", F.md5(normalised_text).alias("item")
    )
    min_ids = keyed_items.groupBy("item").agg(F.min("item_id").alias("item_id"))
    variants = keyed_items.select("item", "text").distinct().join(min_ids, "item")
    variants = variants.withColumn("with_names", F.explode(F.lit([True, False])))
    items = with_column_evaluated_once(
        variants, "canonical", _canonicalize("text", F.col("with_names"))
    )
    word_count = F.size("canonical.words")
    items = items.filter(word_count >= overlap.min_item_words).withColumn(
        "width", F.least(word_count, F.lit(overlap.window))
    )
    template = F.array(*_window_tokens("template", overlap.window))
    placeholder_count = sum(
        F.coalesce(_is_placeholder(token), F.lit(False)).cast("int")
        for token in _window_tokens("template", overlap.window)
    )
    windows = _explode_windows(items, overlap.window).select(
        "hash",
        "item",
        "item_id",
        word_count.alias("item_size"),
        "width",
        F.col("place").alias("item_place"),
        F.array(*_window_tokens("words", overlap.window)).alias("item_words"),
        template.alias("template"),
        (
            (word_count >= overlap.window)
            & (4 * placeholder_count < 3 * overlap.window)
        ).alias("distinctive"),
    )
    return windows.distinct()


def _candidate_windows(
    documents: DataFrame, index: DataFrame, overlap: OverlapThresholds
) -> DataFrame:
    """Pre-filter corpus windows with a single-hash Bloom filter of the index, so rejected ones are never shuffled.

    Windows with names are also probed without name masking, to match copies that capitalise different words.
    """
    row_idx = F.shiftright("hash", 6).bitwiseAND(_FILTER_ROWS - 1)
    bit_idx = F.col("hash").bitwiseAND(63).cast("int")
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_idx)
    bloom_filter = index.groupBy(row_idx.alias("filter_row")).agg(
        F.bit_or(mask).alias("bits")
    )
    widths = [width for (width,) in index.select("width").distinct().collect()]

    texts = documents.select(_document_key().alias("document"), "text")
    texts = with_column_evaluated_once(
        texts, "canonical", _canonicalize("text", F.lit(True))
    )
    windows = _explode_windows(
        texts.withColumn("width", F.explode(F.lit(widths).cast("array<int>"))),
        overlap.window,
    )
    token_pairs = zip(
        _window_tokens("template", overlap.window),
        _window_tokens("words", overlap.window),
    )
    unmasked_names_hash = F.xxhash64(
        *[F.when(token == NAME, word).otherwise(token) for token, word in token_pairs]
    )
    hashes = F.when(F.col("name_free") == F.col("hash"), F.array("hash")).otherwise(
        F.array("hash", "name_free")
    )
    windows = windows.withColumn("name_free", unmasked_names_hash).withColumn(
        "hash", F.explode(hashes)
    )
    is_bit_set = (row_idx == F.col("filter_row")) & (F.bit_get("bits", bit_idx) == 1)
    candidates = windows.join(F.broadcast(bloom_filter), is_bit_set)
    return candidates.select(
        "document",
        "place",
        "hash",
        F.array(*_window_tokens("words", overlap.window)).alias("words"),
    )


def _is_placeholder(token: Column) -> Column:
    return token.isin(NUMBER, NAME, UNIT)


def _placeholder_substitutions() -> Column:
    """Return the `kind`, item value (`was`) and document value (`now`) of each placeholder in a matched window."""

    def build_substitution(token: Column, position: Column) -> Column:
        def get_value(words_col: str) -> Column:
            return F.when(
                token == UNIT, F.rtrim(F.col(words_col)[position], F.lit("s"))
            ).otherwise(F.col(words_col)[position])

        substitution = F.struct(
            token.alias("kind"),
            get_value("item_words").alias("was"),
            get_value("words").alias("now"),
        )
        return F.when(_is_placeholder(token), substitution)

    return F.array_compact(F.transform("template", build_substitution))


def _is_consistent(substitutions: Column) -> Column:
    """Check that each value has exactly one replacement and that distinct names map to distinct names."""
    name_substitutions = F.filter(
        substitutions, lambda substitution: substitution["kind"] == NAME
    )
    return all_distinct(substitutions["was"]) & all_distinct(name_substitutions["now"])
