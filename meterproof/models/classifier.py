"""Training and evaluation of the binary classifier used by both forecasts."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_REG_PARAM = 0.02
_SCORE_BINS = 1_000


class ClassificationMetrics(NamedTuple):
    """Evaluation metrics for predicted probabilities against binary labels.

    ``auc`` is the fraction of positive-negative pairs ranked correctly, with ties counting half. It is None
    unless both classes are present. ``brier`` is the mean squared error of the probabilities.
    """

    rows: int
    positives: int
    auc: float | None
    brier: float | None


class Forecast(NamedTuple):
    """Scored rows and their evaluation metrics against the actual outcomes."""

    scores: DataFrame
    quality: ClassificationMetrics


def fit_logistic_regression(
    train_df: DataFrame, features: Mapping[str, Column], label_col: str
) -> Column:
    """Fit a logistic regression and return its predicted probability as a native column expression.

    Null features are imputed as 0. If the training data does not contain both classes, no model is
    fitted and every row gets the smoothed base rate.
    """
    n_rows, n_positives = train_df.agg(F.count("*"), F.count_if(label_col)).first()
    if n_positives in (0, n_rows):
        return F.lit((n_positives + 1) / (n_rows + 2))
    imputed_features = {
        name: F.zeroifnull(feature.cast("double")) for name, feature in features.items()
    }
    feature_cols = (feature.alias(name) for name, feature in imputed_features.items())
    labelled_df = train_df.select(
        *feature_cols, F.col(label_col).cast("double").alias("label")
    )
    assembled_df = VectorAssembler(
        inputCols=list(imputed_features), outputCol="features"
    ).transform(labelled_df)
    estimator = LogisticRegression(regParam=_REG_PARAM, maxIter=50, tol=1e-4)
    model = estimator.fit(assembled_df.select("features", "label"))
    terms = (
        feature * float(weight)
        for feature, weight in zip(
            imputed_features.values(), model.coefficients.toArray()
        )
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))


def evaluate_predictions(
    scores_df: DataFrame, probability_col: str, label_col: str
) -> ClassificationMetrics:
    """Compute ROC AUC and the Brier score. AUC is approximated from probability bins of width 0.001."""
    error = F.col(probability_col) - F.col(label_col).cast("double")
    bins_df = scores_df.groupBy(F.floor(F.col(probability_col) * _SCORE_BINS)).agg(
        F.count_if(label_col), F.count_if(~F.col(label_col)), F.sum(error * error)
    )
    n_positives = n_negatives = concordant_pairs = squared_error = 0
    for _, bin_positives, bin_negatives, bin_squared_error in sorted(bins_df.collect()):
        concordant_pairs += bin_positives * (n_negatives + bin_negatives / 2)
        n_positives = n_positives + bin_positives
        n_negatives = n_negatives + bin_negatives
        squared_error = squared_error + bin_squared_error
    n_rows = n_positives + n_negatives
    auc = (
        concordant_pairs / (n_positives * n_negatives)
        if n_positives and n_negatives
        else None
    )
    return ClassificationMetrics(
        n_rows, n_positives, auc, squared_error / n_rows if n_rows else None
    )
