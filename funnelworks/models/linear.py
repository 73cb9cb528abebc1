"""Regularised linear models over categorical features with dirty, missing or unseen values.

Categories are hashed rather than indexed, so no vocabulary is collected and an unseen category has no learned
coefficient. Training rows with identical features are first aggregated into weighted rows, so the cost of each
optimiser iteration scales with the number of distinct feature combinations rather than the input row count.
"""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expm1, greatest, lit, log1p, trim

from funnelworks.functions.labels import normalize_label
from funnelworks.sources.workspace import materialize

HASH_BUCKETS = 1 << 14
# Ridge penalty, expressed in training rows. Shrinks the coefficients of rare categories toward zero.
PRIOR_ROWS = 4.0
_SOLVER_PARAMS = {
    "weightCol": "weight",
    "standardization": False,
    "maxIter": 60,
    "tol": 1e-4,
}


def label(column: str) -> Column:
    """Trim and case-normalize a categorical column, replacing missing values with a placeholder category."""
    return normalize_label(trim(column), "(missing)").alias(column)


def _hash_features(df: DataFrame, feature_columns: Sequence[str]) -> DataFrame:
    return FeatureHasher(
        numFeatures=HASH_BUCKETS, inputCols=list(feature_columns), outputCol="features"
    ).transform(df)


def predict_probability(
    train_df: DataFrame,
    scoring_df: DataFrame,
    feature_columns: Sequence[str],
    target_column: str,
) -> DataFrame:
    """Fit a logistic regression to a 0/1 target and add the predicted probability to ``scoring_df`` as ``score``.

    Falls back to the smoothed base rate if the training data does not contain both classes.
    """
    weighted_df = materialize(
        train_df.groupBy(*feature_columns, target_column).agg(
            count("*").alias("weight")
        ),
        "training",
    )
    total, positives = weighted_df.selectExpr(
        "coalesce(sum(weight), 0)", f"coalesce(sum(weight * {target_column}), 0)"
    ).first()
    if positives in (0, total):
        return scoring_df.withColumn("score", lit((positives + 1) / (total + 2)))
    estimator = LogisticRegression(
        labelCol=target_column, regParam=PRIOR_ROWS / total, **_SOLVER_PARAMS
    )
    predictions = estimator.fit(_hash_features(weighted_df, feature_columns)).transform(
        _hash_features(scoring_df, feature_columns)
    )
    return predictions.select(
        *scoring_df.columns, vector_to_array("probability")[1].alias("score")
    )


def predict_amount(
    train_df: DataFrame,
    scoring_df: DataFrame,
    feature_columns: Sequence[str],
    target_column: str,
) -> DataFrame:
    """Fit a linear regression and add a non-negative ``predicted`` amount, or 0 if there is no training data.

    The target is log-transformed, so feature effects are multiplicative and outliers do not dominate the fit.
    """
    log_target = log1p(greatest(target_column, lit(0)))
    grouped = train_df.groupBy(*feature_columns).agg(
        count("*").alias("weight"), avg(log_target).alias("label")
    )
    weighted_df = materialize(grouped, "training")
    total, min_label, max_label = weighted_df.agg(
        F.sum("weight"), F.min("label"), F.max("label")
    ).first()
    if min_label == max_label:
        return scoring_df.withColumn("predicted", expm1(lit(min_label or 0.0)))
    estimator = LinearRegression(
        solver="l-bfgs", regParam=PRIOR_ROWS / total, **_SOLVER_PARAMS
    )
    predictions = estimator.fit(_hash_features(weighted_df, feature_columns)).transform(
        _hash_features(scoring_df, feature_columns)
    )
    return predictions.select(
        *scoring_df.columns, greatest(expm1("prediction"), lit(0.0)).alias("predicted")
    )
