"""Linear models fitted with Spark ML and returned as column expressions.

Features are passed as expressions and should be bounded in magnitude; missing values are treated as 0.
Scoring with a column expression avoids ML vectors and UDFs.
"""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, lit, log, posexplode, tanh

from tapemill.functions.clock import DAY, floor_time
from tapemill.functions.numeric import finite_or_zero

DEFAULT_PROBABILITY = 0.5

_RIDGE_PENALTY = 1e-3
_TOLERANCE = 1e-4


def get_latest_day_start(df: DataFrame, time_col: str) -> int | None:
    """Return the start of the latest UTC day in ``df`` in epoch microseconds, or None if ``df`` is empty."""
    return df.agg(floor_time(F.max(time_col), DAY)).first()[0]


def bounded_log_return(price: Column, base_price: Column, scale: float) -> Column:
    """Compute the log return from ``base_price``, divided by ``scale`` and bounded to [-1, 1] with tanh."""
    return tanh((log(price) - log(base_price)) / scale)


def _to_finite_doubles(features: Sequence[Column]) -> list[Column]:
    return [finite_or_zero(feature.cast("double")) for feature in features]


def _assemble_feature_vector(features: Sequence[Column]) -> Column:
    vector = array_to_vector(array(*_to_finite_doubles(features)))
    return vector.alias("features", metadata={"ml_attr": {"num_attrs": len(features)}})


def _linear_predictor(model, features: Sequence[Column]) -> Column:
    terms = [
        feature * float(weight)
        for feature, weight in zip(_to_finite_doubles(features), model.coefficients)
    ]
    return sum(terms, lit(model.intercept))


def fit_logistic_regression(
    training: DataFrame,
    features: Sequence[Column],
    positives: Column,
    negatives: Column,
) -> Column:
    """Fit a weighted logistic regression and return the positive-class probability as a column expression.

    ``positives`` and ``negatives`` give each row's outcomes as counts or booleans. Falls back to
    ``DEFAULT_PROBABILITY`` unless both classes occur in the training data.
    """
    outcomes = posexplode(
        array(negatives.cast("double"), positives.cast("double"))
    ).alias("label", "weight")
    examples = training.select(_assemble_feature_vector(features), outcomes).filter(
        col("weight") > 0
    )
    if examples.agg(F.max("label") - F.min("label")).first()[0] != 1:
        return lit(DEFAULT_PROBABILITY)
    model = LogisticRegression(
        weightCol="weight", regParam=_RIDGE_PENALTY, tol=_TOLERANCE
    ).fit(examples)
    return 1 / (1 + exp(-_linear_predictor(model, features)))


def fit_ridge_regression(
    training: DataFrame, features: Sequence[Column], target: Column
) -> Column:
    """Fit a ridge regression in one pass and return its prediction as a column expression.

    If the target is constant, predicts that constant, or 0 if there are no target values.
    """
    min_target, max_target = training.agg(F.min(target), F.max(target)).first()
    if min_target == max_target:
        return lit(min_target or 0.0)
    examples = training.select(
        _assemble_feature_vector(features), target.alias("label")
    )
    return _linear_predictor(
        LinearRegression(solver="normal", regParam=_RIDGE_PENALTY).fit(examples),
        features,
    )
