"""Ridge logistic regression, fitted by MLlib and applied as a plain column expression."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, greatest, least, lit


class LogisticModel(NamedTuple):
    """A fitted model with an intercept and one coefficient per feature column."""

    intercept: float
    coefficients: dict[str, float]

    def probability(self) -> Column:
        """Return the predicted probability of the positive class, strictly between 0 and 1."""
        terms = (
            col(name).cast("double") * coef for name, coef in self.coefficients.items()
        )
        log_odds = least(greatest(sum(terms, lit(self.intercept)), lit(-30)), lit(30))
        return 1 / (1 + exp(-log_odds))


def fit_logistic_regression(
    examples: DataFrame, feature_cols: Sequence[str], total_weight: int
) -> LogisticModel:
    """Fit a model that minimizes the total log loss plus half the sum of squared coefficients.

    Each row of ``examples`` represents ``weight`` identical examples, and the weights sum to
    ``total_weight``. Both classes of the boolean ``label`` must be present.
    """
    features = array_to_vector(
        array(*(col(name).cast("double") for name in feature_cols))
    )
    training = examples.select(
        col("label").cast("double"), "weight", features.alias("features")
    )
    # MLlib regularizes the mean loss, so divide the penalty by the total weight.
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=1 / total_weight,
        standardization=False,
        maxIter=200,
        tol=1e-8,
    )
    model = estimator.fit(training)
    return LogisticModel(
        model.intercept, dict(zip(feature_cols, map(float, model.coefficients)))
    )
