"""Linear models that can be fitted to any training set, including empty and single-class ones.

Features are SQL expressions. True maps to 1, and false and null map to 0.
"""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.ml.regression import GeneralizedLinearRegressionModel as LinearModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, expr, lit

_L2_PENALTY = 1e-3


def feature_vector(features: Sequence[str]) -> Column:
    values = ", ".join(map(_to_double_sql, features))
    return array_to_vector(expr(f"array({values})")).alias("features")


def fit_classifier(df: DataFrame, features: Sequence[str], label: str) -> LinearModel:
    """Fit a logistic regression with Newton's method (IRLS), which needs only a few passes."""
    return _fit(df, features, label, "binomial", prior_weight=0.5)


def fit_regression(df: DataFrame, features: Sequence[str], label: str) -> LinearModel:
    """Fit a ridge regression in a single pass."""
    return _fit(df, features, label, "gaussian", prior_weight=1e-6)


def linear_predictor(model: LinearModel, features: Sequence[str]) -> Column:
    """Return the linear predictor as SQL arithmetic, which supports codegen unlike ``transform``."""
    weights = zip(model.coefficients.toArray(), features, strict=True)
    terms = (f"{weight}D * {_to_double_sql(feature)}" for weight, feature in weights)
    return expr(" + ".join([f"{model.intercept}D", *terms]))


def predict_probability(model: LinearModel, features: Sequence[str]) -> Column:
    """Return a classifier's predicted probability of the positive class."""
    return 1 / (1 + exp(-linear_predictor(model, features)))


def _to_double_sql(feature: str) -> str:
    return f"zeroifnull(double({feature}))"


def _fit(
    df: DataFrame, features: Sequence[str], label: str, family: str, prior_weight: float
) -> LinearModel:
    """Fit a generalized linear model.

    Two low-weight pseudo-examples with all-zero features, labelled 0 and 1, guarantee a solution.
    """
    examples = df.select(
        feature_vector(features),
        expr(f"double({label}) AS label"),
        lit(1.0).alias("weight"),
    )
    pseudo_examples = df.sparkSession.range(0, 2, 1, 1).select(
        feature_vector(["0"] * len(features)),
        col("id").cast("double"),
        lit(prior_weight),
    )
    estimator = GeneralizedLinearRegression(
        family=family, regParam=_L2_PENALTY, tol=1e-2, weightCol="weight"
    )
    training_df = examples.union(pseudo_examples).persist()
    try:
        return estimator.fit(training_df)
    finally:
        training_df.unpersist()
