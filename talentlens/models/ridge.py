"""Ridge regression on binary features."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, least, lit, stddev_pop

from talentlens.models.encoding import fit_presence_encoder

# Feature limit of Spark's single-pass normal equation solver. Larger models need an iterative one.
_MAX_DIRECT_FEATURES = 4096


@dataclass(frozen=True)
class RidgeModel:
    """A fitted model with an intercept, one weight per feature and the training label range."""

    encoder: CountVectorizerModel
    regression: LinearRegressionModel
    lowest: float
    highest: float

    @property
    def weights(self) -> dict[str, float]:
        """The regression coefficients, keyed by feature name."""
        weights = self.regression.coefficients.toArray().tolist()
        return dict(zip(self.encoder.vocabulary, weights, strict=True))

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` clipped to the training label range. Unseen features are ignored."""
        predictions = self.regression.transform(self.encoder.transform(df)).drop(
            "features"
        )
        clipped = least(greatest("prediction", lit(self.lowest)), lit(self.highest))
        return predictions.withColumn("prediction", clipped)


def fit_ridge(
    training_df: DataFrame,
    penalty: float,
    max_direct_traits: int = _MAX_DIRECT_FEATURES,
) -> RidgeModel | None:
    """Fit a ridge regression model, or return None if the training set is empty.

    Minimises the sum of squared errors plus ``penalty`` times the sum of squared weights.
    ``training_df`` must have a ``label`` and a non-empty string array ``traits``, and is scanned
    several times. The intercept is unpenalised and no standardisation is applied. Every feature
    gets a weight, and both Spark solvers converge to the same solution.
    """
    count, min_label, max_label, label_stddev = training_df.agg(
        F.count("*"), F.min("label"), F.max("label"), stddev_pop("label")
    ).first()
    if not count:
        return None
    encoder = fit_presence_encoder(training_df, "traits")

    # Spark uses mean squared error and divides the penalty by the label's standard deviation
    # (population for the normal solver, sample for L-BFGS). Scale regParam to cancel out both.
    use_normal_solver = len(encoder.vocabulary) <= max_direct_traits
    if not use_normal_solver and count > 1:
        label_stddev *= (count / (count - 1)) ** 0.5
    regression = LinearRegression(
        regParam=penalty * label_stddev / count,
        standardization=False,
        solver="normal" if use_normal_solver else "l-bfgs",
        tol=1e-14,
        maxIter=1000,
    ).fit(encoder.transform(training_df))
    return RidgeModel(encoder, regression, min_label, max_label)
