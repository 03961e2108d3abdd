"""Train and apply a model of baseline transaction failure probability.

The model uses transaction attributes and account history, but no time features. Many failures with
a low predicted probability therefore indicate an incident.
"""

from datetime import datetime

from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsglass.functions.times import timestamp_literal
from opsglass.operators.classification import (
    fit_classifier,
    load_classifier,
    compute_auc,
    with_probability,
)
from opsglass.operators.lookup import lookup_join
from opsglass.plans.banking.investigation import has_completed, has_failed
from opsglass.sources import folders
from opsglass.sources.sinks import read_stored, overwrite_table

MODEL_NAME = "failure_model"
ACCOUNT_TABLE = "account_risk"
_NUM_HASHED_FEATURES = 2**10
_L2_PENALTY = 1e-4

# Pseudocount added to an account's observed and expected failures to smooth its risk towards 1.
_PRIOR_FAILURES = 3.0


def _with_features(transactions: DataFrame) -> DataFrame:
    amount = F.col("amount").cast("double")
    features = {
        "kind": F.coalesce("transaction_type", F.lit("")),
        # Log10-scaled absolute amount, rounded to 0.1 and centered on an amount of 100.
        "magnitude": F.zeroifnull(F.rint(10 * F.log10(F.abs(amount) + 1)) / 10 - 2),
        "sign": F.coalesce(F.signum(amount).cast("string"), F.lit("")),
        "no_account": F.col("account_number").isNull().cast("double"),
    }
    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=_NUM_HASHED_FEATURES
    )
    return hasher.transform(transactions.withColumns(features)).drop(*features)


def _compute_account_risk(scored_history: DataFrame) -> DataFrame:
    """Compute each account's ratio of observed to expected failures, smoothed towards 1."""
    risk = (F.count_if(has_failed()) + _PRIOR_FAILURES) / (
        F.sum("p_usual") + _PRIOR_FAILURES
    )
    account_history = scored_history.filter(F.col("account_number").isNotNull())
    return account_history.groupBy("account_number").agg(risk.alias("risk"))


def _with_failure_probability(scored: DataFrame, account_risk: DataFrame) -> DataFrame:
    """Add `p_failed`, the failure probability after scaling the baseline odds by account risk."""
    base_probability = F.col("p_usual")
    failure_weight = base_probability * F.coalesce("risk", F.lit(1.0))
    joined = lookup_join(
        scored.drop("features"), account_risk, ["account_number"], "left"
    )
    return joined.withColumn(
        "p_failed", failure_weight / (failure_weight + (1 - base_probability))
    )


def _is_settled() -> Column:
    return has_failed() | has_completed()


def train_failure_model(
    bank_transactions: DataFrame, dest: str, held_out_from: datetime
) -> DataFrame:
    """Train and save the failure model, then score all transactions with a non-null timestamp.

    A logistic regression on type and amount is adjusted by an account risk lookup table, which can
    scale with the number of accounts. Transactions at or after `held_out_from` are held out from
    both. The holdout AUC is written to `failure_ranking`.
    """
    is_holdout = F.col("held_out")
    transactions = _with_features(
        bank_transactions.filter(F.col("created_at").isNotNull())
    ).select(
        "id",
        "account_number",
        "status",
        "features",
        (F.col("created_at") >= timestamp_literal(held_out_from)).alias("held_out"),
    )
    is_training_row = _is_settled() & ~is_holdout
    model = fit_classifier(
        transactions.filter(is_training_row), has_failed(), _L2_PENALTY
    )
    model.write().overwrite().save(folders.join_path(dest, MODEL_NAME))
    scored = with_probability(transactions, model, "p_usual")
    account_risk = overwrite_table(
        _compute_account_risk(scored.filter(is_training_row)), dest, ACCOUNT_TABLE
    )

    predictions = _with_failure_probability(scored, account_risk).select(
        "id", "held_out", "p_failed", "status"
    )
    predictions = overwrite_table(predictions, dest, "failure_chances")
    holdout_auc = compute_auc(
        predictions.filter(_is_settled() & is_holdout), "p_failed", has_failed()
    )
    overwrite_table(holdout_auc, dest, "failure_ranking")
    return predictions.drop("status")


def score_transactions(bank_transactions: DataFrame, trained: str) -> DataFrame:
    """Predict each transaction's failure probability using the model saved under `trained`."""
    model = load_classifier(folders.join_path(trained, MODEL_NAME))
    account_risk = read_stored(
        bank_transactions.sparkSession,
        trained,
        ACCOUNT_TABLE,
        "account_number string, risk double",
    )
    transactions = _with_features(bank_transactions).select(
        "id", "account_number", "features"
    )
    return _with_failure_probability(
        with_probability(transactions, model, "p_usual"), account_risk
    ).select("id", "p_failed")
