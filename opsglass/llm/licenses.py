"""Detect licences by TF-IDF cosine similarity to templates, with inheritance through the directory tree."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsglass.functions.arrays import let
from opsglass.llm.corpus import null_safe_join_key, find_all_matches, empty_if_null
from opsglass.llm.license_templates import ALL_RIGHTS_RESERVED, default_templates
from opsglass.operators.lookup import lookup_join
from opsglass.operators.reuse import materialize_as_parquet, with_column_evaluated_once

UNKNOWN = "NOASSERTION"
# Keyword regex, applied to lower-case text, that selects the paragraphs of a long notice to concatenate.
LEGAL_WORDS = "licen[cs]|copyright|rights reserved|redistribut|permission|warrant|public domain|creative commons"
_LICENSE_FILE = r"(?i)^(?:(?:un)?licen[cs]e|copying)(?:-[\w-]++(?:\.\d+)?)?(?:\.(?:txt|md|rst|lesser|lib))?$"
# A line with no letter or digit, such as an empty comment line, ends a paragraph.
_PARAGRAPH_BREAK = r"\n[^\p{L}\p{N}\n]*+\n"
_SENTENCE_BREAK = r"\n|[.!?]\s"
_WORD = r"\p{L}\p{M}*\p{L}"
# For a term that occurs n times, the squared sublinear TF (1 + ln n)^2 is less than n times this bound.
_SQUARED_TF_BOUND = 1.5


def scan_licenses(
    files: DataFrame,
    templates: DataFrame | None = None,
    min_score: float = 0.6,
    legal_words: str = LEGAL_WORDS,
) -> DataFrame:
    """Detect the licence of each file in a DataFrame of `doc_id`, `repo`, `path` and `text`.

    Each paragraph and sentence is compared with the `templates` (`license`, `text`), as is the full text
    of a licence file (LICENSE, COPYING, etc.). In other files, paragraphs matching `legal_words` are also
    concatenated into one passage, and paragraphs with high template vocabulary overlap into another.
    Among passages with a cosine similarity of at least `min_score`, the one with the largest TF-IDF dot
    product is selected, with "all rights reserved" used only as a fallback. Remaining ties are broken by
    licence name. Passages with only numbers and single letters, such as "v3" or "[0, 1]", never match.

    A file with no stated licence inherits from the licence file in the nearest enclosing directory of
    its `repo`. An unmatched licence file is labelled NOASSERTION, which is also inherited.

    Returns `doc_id`, `repo`, `path`, `license`, its `score`, its `origin` (`stated` or `inherited`) and
    the `license_path` that it was inherited from. The last four are null for a file with no licence.

    A null text has no stated licence, a null path belongs to no directory, and a null `repo` is treated
    as a separate repository. Each input row gets an output row, including duplicates and null ids. Extra
    columns are ignored, and an empty table gives an empty result.
    """
    templates = (
        default_templates(files.sparkSession) if templates is None else templates
    )
    vocabulary, unseen_idf = _build_vocabulary(templates)
    file_notices = materialize_as_parquet(
        _find_notices(
            files, _passage_filter(vocabulary, unseen_idf, min_score), legal_words
        )
    )
    distinct_notices = (
        file_notices.filter(F.size("notice") > 0)
        .groupBy("digest")
        .agg(F.first("notice").alias("notice"))
    )
    matches = materialize_as_parquet(
        _match_notices(distinct_notices, vocabulary, unseen_idf, min_score)
    )
    file_licenses = lookup_join(
        file_notices.drop("notice"), matches, ["digest"], "left"
    )
    fallback_license = F.when(F.col("is_license_file"), UNKNOWN)
    file_licenses = materialize_as_parquet(
        file_licenses.withColumn(
            "license", F.coalesce("license", fallback_license)
        ).drop("digest")
    )

    with_inherited = lookup_join(
        file_licenses,
        materialize_as_parquet(_resolve_inherited_licenses(file_licenses)),
        ["repo_key", "directory"],
        "left",
    )
    has_stated = F.col("license").isNotNull()
    has_inherited = F.col("inherited").isNotNull()
    return with_inherited.select(
        "doc_id",
        "repo",
        "path",
        F.coalesce("license", "inherited.license").alias("license"),
        F.when(has_stated, F.col("score"))
        .otherwise(F.col("inherited.score"))
        .alias("score"),
        F.when(has_stated, "stated").when(has_inherited, "inherited").alias("origin"),
        F.when(~has_stated, F.col("inherited.path")).alias("license_path"),
    )


def _passage_filter(
    vocabulary: DataFrame, unseen_idf: Column, min_score: float
) -> Callable[[Column], Column]:
    """Build a predicate that prunes passages that have no words or cannot reach `min_score` with any template.

    Out-of-vocabulary terms increase a passage's norm without contributing to any dot product, so cosine
    similarity is at most the ratio of the in-vocabulary norm to the full norm. The predicate never
    underestimates this ratio, so the bound causes no false negatives.
    """
    idf_by_term = dict(vocabulary.select("term", "idf").collect())
    known_terms = [F.lit(term) for term in sorted(idf_by_term)]
    max_squared_weight = _SQUARED_TF_BOUND * max(idf_by_term.values(), default=0) ** 2
    # Allow for scores being rounded to six decimal places before they are compared.
    squared_threshold = max(min_score - 1e-6, 0) ** 2

    def has_enough_known_terms(terms: Column, estimate_bigrams: bool) -> Column:
        def meets_threshold(unseen_terms: Column) -> Column:
            known_count = F.size(terms) - F.size(unseen_terms)
            unseen_count = F.size(F.array_distinct(unseen_terms))
            if estimate_bigrams:
                # Every word except the last starts one bigram, which is out of vocabulary if the word is.
                known_count = 2 * known_count
                unseen_count = 2 * unseen_count - 1
            return (
                (1 - squared_threshold) * max_squared_weight * known_count
                >= squared_threshold * unseen_idf**2 * unseen_count
            )

        return let(
            F.filter(terms, lambda term: ~term.isin(known_terms)), meets_threshold
        )

    def may_match(words: Column) -> Column:
        # Check unigrams first to reject most passages without building their bigrams.
        return has_enough_known_terms(words, True) & let(
            _with_bigrams(words), lambda terms: has_enough_known_terms(terms, False)
        )

    return lambda passage: let(_tokenize(passage), may_match) & passage.rlike(_WORD)


def _find_notices(
    files: DataFrame, may_match: Callable[[Column], Column], legal_words: str
) -> DataFrame:
    """Extract each file's `directory` and candidate passages (`notice`). Identical notices share a `digest`."""
    text = empty_if_null("text")
    filename = F.substring_index("path", "/", -1)
    is_license_file = empty_if_null(filename).rlike(_LICENSE_FILE)

    def build_passages(paragraphs: Column, candidates: Column) -> Column:
        legal_paragraphs = F.filter(
            paragraphs, lambda paragraph: F.lower(paragraph).rlike(legal_words)
        )
        concatenated = F.array(
            F.array_join(legal_paragraphs, "\n\n"), F.array_join(candidates, "\n\n")
        )
        extra_passages = F.concat(
            F.when(is_license_file, F.array(text)).otherwise(concatenated),
            F.split(text, _SENTENCE_BREAK),
        )
        return F.array_union(
            candidates, F.filter(F.array_except(extra_passages, paragraphs), may_match)
        )

    notice = let(
        F.split(text, _PARAGRAPH_BREAK),
        lambda paragraphs: let(
            F.filter(paragraphs, may_match),
            lambda candidates: build_passages(paragraphs, candidates),
        ),
    )
    directory_parts = F.split(
        F.left("path", F.length("path") - F.length(filename)), "/"
    )
    file_notices = with_column_evaluated_once(
        files.select("doc_id", "repo", "path", "text"), "notice", notice
    )
    return file_notices.select(
        "doc_id",
        "repo",
        "path",
        null_safe_join_key("repo").alias("repo_key"),
        F.array_join(
            F.filter(directory_parts, lambda part: ~part.isin("", ".")), "/"
        ).alias("directory"),
        is_license_file.alias("is_license_file"),
        "notice",
        F.md5(F.to_json("notice")).alias("digest"),
    )


def _tokenize(text: Column | str) -> Column:
    """Split text into lower-case words and version numbers."""
    normalised_text = F.regexp_replace(
        F.replace(F.lower(text), F.lit("licenc"), F.lit("licens")), r"\.0\b", ""
    )
    return find_all_matches(normalised_text, r"\p{L}+|\d+(?:\.\d+)?")


def _with_bigrams(words: Column) -> Column:
    bigrams = F.transform(
        words, lambda word, i: F.concat(word, F.lit(" "), F.get(words, i + 1))
    )
    return F.concat(words, F.array_compact(bigrams))


def _term_frequencies(texts: DataFrame, *keys: str) -> DataFrame:
    """Compute the sublinear term frequency `tf` of each unigram and bigram `term`, grouped by `keys`."""
    terms = texts.select(
        *keys, F.explode(let(_tokenize("text"), _with_bigrams)).alias("term")
    )
    return terms.groupBy(*keys, "term").agg((1 + F.log(F.count("*"))).alias("tf"))


def _build_vocabulary(templates: DataFrame) -> tuple[DataFrame, Column]:
    """Return an inverted index (`term`, `idf`, `postings`) of L2-normalised templates, and the IDF of unseen terms.

    Document frequency counts licences rather than templates, so terms repeated across one licence's
    templates are not down-weighted.
    """
    valid_templates = templates.select("license", "text").dropna().distinct()
    term_freqs = materialize_as_parquet(
        _term_frequencies(
            valid_templates.withColumn("template", F.xxhash64("license", "text")),
            "license",
            "template",
        )
    )
    license_count = term_freqs.select("license").distinct().count()

    def idf(doc_freq: Column) -> Column:
        return 1 + F.log((1 + license_count) / (1 + doc_freq))

    term_idfs = term_freqs.groupBy("term").agg(
        idf(F.count_distinct("license")).alias("idf")
    )
    tf_idf = term_freqs.join(term_idfs, "term").withColumn(
        "weight", F.col("tf") * F.col("idf")
    )
    norms = tf_idf.groupBy("template").agg(
        F.sqrt(F.sum(F.col("weight") ** 2)).alias("length")
    )
    unit_vectors = tf_idf.join(norms, "template").withColumn(
        "weight", F.col("weight") / F.col("length")
    )
    postings = F.collect_list(F.struct("license", "template", "weight")).alias(
        "postings"
    )
    return materialize_as_parquet(
        unit_vectors.groupBy("term", "idf").agg(postings)
    ), idf(F.lit(0))


def _match_notices(
    notices: DataFrame, vocabulary: DataFrame, unseen_idf: Column, min_score: float
) -> DataFrame:
    """Return the best `license` and `score` per matched `digest`, using sparse dot products over shared terms."""
    terms = _term_frequencies(
        notices.select("digest", F.posexplode("notice").alias("passage", "text")),
        "digest",
        "passage",
    )
    term_weight = F.col("tf") * F.coalesce("idf", unseen_idf)
    terms = lookup_join(terms, vocabulary, ["term"], "left").withColumn(
        "own", term_weight
    )

    # Add a posting with a null template to get the passage's dot product with itself, i.e. its squared norm.
    self_posting = F.struct(
        F.lit(None).alias("license"),
        F.lit(None).alias("template"),
        F.col("own").alias("weight"),
    )
    postings = F.coalesce(
        F.concat("postings", F.array(self_posting)), F.array(self_posting)
    )
    dot_products = (
        terms.select("digest", "passage", "own", F.inline(postings))
        .groupBy("digest", "passage", "license", "template")
        .agg(F.sum(F.col("own") * F.col("weight")).alias("product"))
    )
    squared_norm = F.max(F.when(F.col("template").isNull(), F.col("product")))
    cosine = F.col("product") / F.sqrt(
        squared_norm.over(Window.partitionBy("digest", "passage"))
    )
    scored = dot_products.withColumns(
        {"score": F.round(cosine, 6), "evidence": F.round("product", 6)}
    )
    matches = scored.filter(
        F.col("template").isNotNull() & (F.col("score") >= min_score)
    )

    def select_best_match(
        df: DataFrame, keys: list[str], *order_by: Column
    ) -> DataFrame:
        best_match = F.min_by(
            F.struct("license", "score", "evidence"), F.struct(*order_by, "license")
        )
        return (
            df.groupBy(*keys).agg(best_match.alias("winner")).select(*keys, "winner.*")
        )

    per_passage = select_best_match(matches, ["digest", "passage"], -F.col("score"))
    per_notice = select_best_match(
        per_passage,
        ["digest"],
        F.col("license") == ALL_RIGHTS_RESERVED,
        -F.col("evidence"),
        -F.col("score"),
    )
    return per_notice.drop("evidence")


def _resolve_inherited_licenses(files: DataFrame) -> DataFrame:
    """Return the nearest licence file at or above each directory as `inherited`, breaking ties by highest score."""
    sort_key = F.struct(-F.coalesce("score", F.lit(0.0)), "license", "path")
    directory_licenses = (
        files.filter("is_license_file")
        .groupBy("repo_key", F.col("directory").alias("ancestor"))
        .agg(F.min_by(F.struct("license", "score", "path"), sort_key).alias("grant"))
    )
    directories = files.select("repo_key", "directory").dropna().distinct()
    ancestors = F.transform(
        F.sequence(F.lit(0), F.size(F.split("directory", "/"))),
        lambda depth: F.call_function(
            "substring_index", F.col("directory"), F.lit("/"), depth
        ),
    )
    directory_ancestors = directories.withColumn("ancestor", F.explode(ancestors))
    ancestor_licenses = lookup_join(
        directory_ancestors,
        materialize_as_parquet(directory_licenses),
        ["repo_key", "ancestor"],
    )
    return ancestor_licenses.groupBy("repo_key", "directory").agg(
        F.max_by("grant", F.length("ancestor")).alias("inherited")
    )
