"""Mix sources to target weights using hash-based sampling, without sorting or shuffling documents.

Each document gets a deterministic 40-bit hash. A source contributes a number of full epochs plus the
documents whose hash is below a threshold. Thresholds grow with the budget, so the mixes are nested:
the mix for a smaller budget is always a subset of the mix for a larger one.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsglass.llm.corpus import index_range, null_safe_join_key, split_words, wrap_rows
from opsglass.operators.lookup import lookup_join
from opsglass.operators.reuse import materialize_as_parquet

_LEVELS, _BITS_PER_LEVEL = 4, 10
_SAMPLING_HASH_BITS = _LEVELS * _BITS_PER_LEVEL

Weights = Callable[[Column], Column]


def fixed_weights(
    weights: Mapping[str | None, float], default_weight: float = 0.0
) -> Weights:
    """Assign weights by source name. The key `None` matches documents with a null source."""

    def get_weight(source: Column) -> Column:
        cases = [
            F.when(source.eqNullSafe(name), value) for name, value in weights.items()
        ]
        return F.coalesce(*cases, F.lit(default_weight))

    return get_weight


def round_robin_weights(*weights: float) -> Weights:
    """Assign weights round-robin to the sources in code point order, with the null source last."""

    def get_weight(source: Column) -> Column:
        rank = F.row_number().over(Window.orderBy(source.asc_nulls_last())) - 1
        return F.lit([float(value) for value in weights])[rank % len(weights)]

    return get_weight


@dataclass(frozen=True)
class MixConfig:
    """Settings for allocating a word budget across sources.

    Words are allocated in proportion to `weights`, capped at `max_epochs` times each source's size.
    Any excess is redistributed to the other sources by weight. Sources without a positive weight are
    not sampled. Changing `seed` selects a different sample of documents.
    """

    weights: Weights
    max_epochs: float = 2.0
    seed: int = 0


def plan_mixes(
    documents: DataFrame, config: MixConfig, budgets: Sequence[float]
) -> DataFrame:
    """Build a per-row sampling plan for nested mixes. Each budget is a multiple of the corpus word count.

    Returns `budget`, `doc_id`, `source`, the document's `size` in words, its source's `source_size` and
    `target`, and the number of `copies` and words `taken`. Each source is within half a document of its target.

    Null text counts as zero words, and a null source is treated as a separate source. Duplicate rows all
    count and have the same hash, so they are sampled together. A null `doc_id` gets no special handling.
    Extra columns are ignored, and empty input produces an empty result.
    """
    sizes = _compute_document_sizes(documents, config)
    plan = lookup_join(
        sizes, _compute_sampling_thresholds(sizes, config, budgets), ["source_key"]
    ).withColumn("copies", _copy_count())
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return plan.select(
        "budget",
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        "copies",
        sampled_words,
    )


def mix_sources(documents: DataFrame, config: MixConfig, budget: float) -> DataFrame:
    """Return one mix with all input columns, emitting each row as many times as `plan_mixes` specifies."""
    thresholds = _compute_sampling_thresholds(
        _compute_document_sizes(documents, config), config, [budget]
    )
    rows = wrap_rows(
        documents, source_key=null_safe_join_key("source"), draw=_sampling_hash(config)
    )
    copies = lookup_join(rows, thresholds, ["source_key"]).select(
        "row", F.explode(index_range(_copy_count()))
    )
    return copies.select("row.*")


def _sampling_hash(config: MixConfig) -> Column:
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(config.seed), "doc_id", "text"), 64 - _SAMPLING_HASH_BITS
    )


def _copy_count() -> Column:
    return F.col("epochs") + (F.col("draw") < F.col("threshold")).cast("int")


def _compute_document_sizes(documents: DataFrame, config: MixConfig) -> DataFrame:
    size = F.size(split_words("text")).cast("long")
    derived_columns = {
        "source_key": null_safe_join_key("source"),
        "size": size,
        "draw": _sampling_hash(config),
    }
    return materialize_as_parquet(
        documents.select("doc_id", "source", "text")
        .withColumns(derived_columns)
        .drop("text")
    )


def _compute_source_targets(
    sizes: DataFrame, config: MixConfig, budgets: Sequence[float]
) -> DataFrame:
    """Compute the `target` per source and budget, split into full `epochs` and remaining words (`wanted`).

    Uses water-filling: sources reach their caps in order of cap-to-weight ratio. For each source, assuming
    all preceding sources are capped gives a candidate level (words per unit of weight) for the rest. The
    highest candidate is the actual level. The window functions run over one row per source.
    """
    if not budgets or min(*budgets, config.max_epochs) < 0:
        raise ValueError(
            "a mix needs a budget, and neither that nor max_epochs may be negative"
        )
    size = F.col("source_size")
    weight = F.col("weight")
    sources = sizes.groupBy("source_key", "source").agg(
        F.sum("size").alias("source_size")
    )
    sources = sources.withColumn(
        "weight", F.greatest(config.weights(F.col("source")).cast("double"), F.lit(0.0))
    )
    sources = sources.withColumn(
        "budget", F.explode(F.lit(sorted({float(budget) for budget in budgets})))
    )

    cap = size * float(config.max_epochs)
    budget_window = Window.partitionBy("budget")
    ascending_window = budget_window.orderBy(F.try_divide(cap, weight), "source_key")
    descending_window = budget_window.orderBy(
        F.try_divide(cap, weight).desc(), F.desc("source_key")
    )
    capped_words = F.sum(F.when(weight > 0, cap)).over(ascending_window) - cap
    level = F.try_divide(
        F.col("budget") * F.sum(size).over(budget_window) - capped_words,
        F.sum(weight).over(descending_window),
    )
    target = F.least(
        cap, weight * F.coalesce(F.max("level").over(budget_window), F.lit(0.0))
    )
    targets = sources.withColumn("level", level).withColumn("target", target)
    epochs = F.coalesce(F.floor(F.try_divide("target", size)), F.lit(0)).cast("int")
    remaining_words = F.col("target") - epochs * size
    return targets.select(
        "source_key",
        "budget",
        size,
        "target",
        epochs.alias("epochs"),
        remaining_words.alias("wanted"),
    )


def _compute_sampling_thresholds(
    sizes: DataFrame, config: MixConfig, budgets: Sequence[float]
) -> DataFrame:
    """Return the source targets with the hash `threshold` that samples the words remaining after full epochs."""
    targets = materialize_as_parquet(_compute_source_targets(sizes, config, budgets))
    unmet_targets = targets.filter(F.col("wanted") > 0)
    boundaries = unmet_targets.select(
        "source_key", "budget", "wanted", F.lit(0).cast("long").alias("prefix")
    )
    for level in range(_LEVELS):
        boundaries = materialize_as_parquet(
            _refine_boundary_buckets(
                sizes,
                boundaries.drop("words"),
                _SAMPLING_HASH_BITS - level * _BITS_PER_LEVEL,
            )
        )
    include_boundary = (2 * F.col("wanted") >= F.col("words")).cast("int")
    thresholds = boundaries.select(
        "source_key", "budget", (F.col("prefix") + include_boundary).alias("threshold")
    )
    return lookup_join(targets, thresholds, ["source_key", "budget"], "left").fillna(
        {"threshold": 0}
    )


def _refine_boundary_buckets(
    sizes: DataFrame, boundaries: DataFrame, remaining_bits: int
) -> DataFrame:
    """Build a word count histogram for each boundary bucket and select the sub-bucket that crosses the target."""
    prefixed = sizes.select(
        "source_key",
        "size",
        "draw",
        F.shiftright("draw", remaining_bits).alias("prefix"),
    )
    boundary_rows = lookup_join(prefixed, boundaries, ["source_key", "prefix"])
    next_prefix = F.shiftright("draw", remaining_bits - _BITS_PER_LEVEL).alias("prefix")
    histogram = boundary_rows.groupBy(
        "source_key", "budget", "wanted", next_prefix
    ).agg(F.sum("size").alias("words"))
    preceding_words = F.sum("words").over(
        Window.partitionBy("source_key", "budget").orderBy("prefix")
    ) - F.col("words")
    remainders = histogram.withColumn("wanted", F.col("wanted") - preceding_words)
    return remainders.filter(
        (F.col("wanted") >= 0) & (F.col("wanted") < F.col("words"))
    )
