"""Prioritize alerts by referral probability, using a model trained on past decisions."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhawk.alerts.decisions import CLEARED, DECISION_ORDER_COLUMNS, REFERRED
from tallyhawk.alerts.publication import ALERT_KEY
from tallyhawk.functions.dates import timestamp_literal
from tallyhawk.sources.workspace import checkpoint_with_metrics

HOLDOUT_START = date(2026, 8, 15)

# Magnitude and frequency of spending above peers. Labelled alerts are scarce, so the model is
# small, and the features are asinh-transformed or clipped to limit the influence of outliers.
FEATURES = {
    "excess": "asinh(relative_deviation)",
    "persistence": "least(greatest(try_divide(months_above, months_spent), 0), 1)",
}

# L2 regularization strength as a pseudo-count: significant for a hundred labels, negligible for thousands.
_PRIOR_ROWS = 5


def label_alerts(snapshots: DataFrame, decisions: DataFrame) -> DataFrame:
    """Add ``label`` from each alert's latest conclusive decision: 1 if referred, 0 if cleared, otherwise null."""
    was_referred = (F.col("verdict") == REFERRED).cast("int")
    conclusive_decisions = decisions.filter(F.col("verdict").isin(REFERRED, CLEARED))
    labels = conclusive_decisions.groupBy(*ALERT_KEY).agg(
        F.max_by(was_referred, F.struct(*DECISION_ORDER_COLUMNS)).alias("label")
    )
    return snapshots.join(labels, ALERT_KEY, "left")


def score_alerts(
    labelled_alerts: DataFrame, holdout_start: date = HOLDOUT_START
) -> DataFrame:
    """Predict referral probabilities with a logistic regression trained on alerts before ``holdout_start``."""
    is_training = ~F.col("is_holdout") & F.isnotnull("label")
    alerts, label_counts = checkpoint_with_metrics(
        labelled_alerts.select(
            *ALERT_KEY,
            "label",
            (F.col("data_as_of") >= timestamp_literal(holdout_start)).alias(
                "is_holdout"
            ),
            *(
                F.expr(f"coalesce({feature}, 0D) AS {name}")
                for name, feature in FEATURES.items()
            ),
        ),
        labels=F.count_if(is_training),
        referred=F.count_if(is_training & (F.col("label") == 1)),
    )
    if 0 < label_counts["referred"] < label_counts["labels"]:
        score = _fit_logistic_regression(
            alerts.filter(is_training), _PRIOR_ROWS / label_counts["labels"]
        )
    else:
        score = F.lit((label_counts["referred"] + 1) / (label_counts["labels"] + 2))
    return alerts.withColumn("referral_score", score).drop(*FEATURES)


def _fit_logistic_regression(training_df: DataFrame, reg_param: float) -> Column:
    """Fit the model and return its predicted probability as an expression over the feature columns."""
    features_df = training_df.select(
        "label", array_to_vector(F.array(*FEATURES)).alias("features")
    )
    model = LogisticRegression(regParam=reg_param, tol=1e-4).fit(features_df)
    terms = (
        F.col(name) * float(weight)
        for name, weight in zip(FEATURES, model.coefficients, strict=True)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
