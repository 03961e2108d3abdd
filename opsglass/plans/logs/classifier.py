"""A classifier, trained on operator labels, that separates real errors from noise in log lines."""

from datetime import datetime

from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsglass.functions.text import mask_numbers
from opsglass.functions.times import timestamp_literal
from opsglass.operators.classification import (
    fit_classifier,
    load_classifier,
    with_probability,
)
from opsglass.operators.reuse import cached
from opsglass.sources import folders
from opsglass.sources.sinks import overwrite_table

MODEL_NAME = "triage_model"
_NUM_HASH_FEATURES = 2**15
_REG_PARAM = 0.003


def get_candidate_error_lines(raw_logs: DataFrame) -> DataFrame:
    """Return the distinct lines of any log type that contain "error" or "failed", ignoring case."""
    candidates = raw_logs.filter(F.col("message").rlike("(?i)error|failed"))
    return candidates.select(
        "line_id", "ingest_ts", "message", "triage_label"
    ).distinct()


def _with_features(lines: DataFrame) -> DataFrame:
    """Add hashed bag-of-words features. Timestamps, hosts and IDs contain digits, so they are masked out."""
    tokens = F.regexp_extract_all(
        F.lower(mask_numbers(F.col("message"))), F.lit(r"\p{L}+"), 0
    )
    hashing_tf = HashingTF(
        inputCol="words",
        outputCol="features",
        numFeatures=_NUM_HASH_FEATURES,
        binary=True,
    )
    return hashing_tf.transform(lines.withColumn("words", tokens)).drop(
        "message", "words"
    )


def _with_prediction(lines: DataFrame, model) -> DataFrame:
    predicted = F.when(F.col("p_real") >= 0.5, "real").otherwise("noise")
    return with_probability(lines, model, "p_real").withColumn("predicted", predicted)


def train_triage_model(
    raw_logs: DataFrame, dest: str, held_out_from: datetime
) -> DataFrame:
    """Train and save the triage model, then classify each candidate error line as real or noise.

    Lines ingested at or after `held_out_from` form the holdout set and are excluded from training.
    Accuracy on the labelled holdout lines is written to `triage_accuracy`.
    """
    label = F.col("triage_label")
    has_label = label.isin("real", "noise")
    is_holdout = F.col("held_out")
    lines = _with_features(get_candidate_error_lines(raw_logs)).withColumn(
        "held_out", F.col("ingest_ts") >= timestamp_literal(held_out_from)
    )
    with cached(lines):
        model = fit_classifier(
            lines.filter(has_label & ~is_holdout), label == "real", _REG_PARAM
        )
        model.write().overwrite().save(folders.join_path(dest, MODEL_NAME))
        predictions = _with_prediction(lines, model).select(
            "line_id", "held_out", "p_real", "predicted", label
        )
        predictions = overwrite_table(predictions, dest, "triaged_lines")

    accuracy = predictions.filter(has_label & is_holdout).agg(
        F.count("*").alias("held_out_labels"),
        F.avg((F.col("predicted") == label).cast("double")).alias("accuracy"),
    )
    overwrite_table(accuracy, dest, "triage_accuracy")
    return predictions.drop("triage_label")


def score_log_lines(raw_logs: DataFrame, trained: str) -> DataFrame:
    """Score candidate error lines with the model saved under the directory `trained`."""
    model = load_classifier(folders.join_path(trained, MODEL_NAME))
    return _with_prediction(
        _with_features(get_candidate_error_lines(raw_logs)), model
    ).select("line_id", "p_real", "predicted")
