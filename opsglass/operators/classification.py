"""Train, apply and evaluate binary classifiers on a `features` vector column."""

import warnings

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsglass.functions.arrays import literal_array
from opsglass.operators.reuse import materialize
from opsglass.operators.sequences import with_running_total

_MAX_ITERATIONS = 100


def fit_classifier(
    examples_df: DataFrame, is_positive: Column, reg_param: float
) -> LogisticRegressionModel:
    """Fit a logistic regression with L2 penalty `reg_param` to limit the influence of rare features.

    Duplicate examples are collapsed into one weighted row, so training iterates over distinct
    examples only. One zero-vector example per class acts as a prior, so that empty or single-class
    training data still produces a model with finite, conservative probabilities.
    """
    num_features = examples_df.schema["features"].metadata["ml_attr"]["num_attrs"]
    empty_examples_df = examples_df.sparkSession.range(2, numPartitions=1).withColumn(
        "nothing", literal_array([])
    )
    prior_df = HashingTF(
        inputCol="nothing", outputCol="features", numFeatures=num_features
    ).transform(empty_examples_df)
    training_df = (
        examples_df.select("features", is_positive.cast("double").alias("label"))
        .unionByName(
            prior_df.select("features", F.col("id").cast("double").alias("label"))
        )
        .groupBy("features", "label")
        .count()
        # A fixed row order makes floating-point sums, and therefore the model, reproducible across runs.
        .sortWithinPartitions("label", "features")
    )
    estimator = LogisticRegression(
        weightCol="count",
        regParam=reg_param,
        standardization=False,
        maxIter=_MAX_ITERATIONS,
        tol=1e-4,
    )
    model = estimator.fit(materialize(training_df))
    if model.summary.totalIterations >= _MAX_ITERATIONS:
        warnings.warn(
            f"the classifier had not converged after {_MAX_ITERATIONS} steps",
            RuntimeWarning,
            stacklevel=2,
        )
    return model


def load_classifier(path: str) -> LogisticRegressionModel:
    """Load a saved classifier."""
    return LogisticRegressionModel.load(path)


def with_probability(
    df: DataFrame, model: LogisticRegressionModel, output_col: str
) -> DataFrame:
    """Add the predicted probability of the positive class as `output_col`."""
    positive_probability = vector_to_array(F.col(model.getProbabilityCol()))[1]
    return model.transform(df).select(
        *df.columns, positive_probability.alias(output_col)
    )


def compute_auc(
    scored_df: DataFrame, probability_col: str, is_positive: Column
) -> DataFrame:
    """Compute the exact ROC AUC, returning one row with `positives`, `negatives` and `auc`.

    Concordant pairs are counted using running totals over the distinct scores. Ties count as half.
    """
    positives = F.col("positives")
    negatives = F.col("negatives")
    score_counts_df = scored_df.groupBy(probability_col).agg(
        F.count_if(is_positive).alias("positives"),
        F.count_if(~is_positive).alias("negatives"),
    )
    slice_by = F.floor(F.col(probability_col) * 100_000)
    cumulative_df = with_running_total(
        score_counts_df,
        [],
        [probability_col],
        "negatives",
        "negatives_so_far",
        slice_by,
    )
    concordant_pairs = F.sum(positives * (F.col("negatives_so_far") - negatives / 2))
    return cumulative_df.agg(
        F.coalesce(F.sum(positives), F.lit(0)).alias("positives"),
        F.coalesce(F.sum(negatives), F.lit(0)).alias("negatives"),
        F.try_divide(
            concordant_pairs, F.sum(positives).cast("double") * F.sum(negatives)
        ).alias("auc"),
    )
