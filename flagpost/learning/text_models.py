"""Scorers trained on text: a hate classifier and a regressor that approximates the external service.

Both are linear models over binary hashed token features of the cleaned text, so model size is independent of
vocabulary size. Both implement the scorer interface of :mod:`flagpost.operators.scoring`.
"""

from pyspark.ml import Model
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagpost.functions.text import tokens
from flagpost.learning.fitting import (
    CONVERGENCE_PARAMS,
    aggregation_depth,
    cache_for_training,
)
from flagpost.session import cached

# Tokens are hashed into this many features, regardless of the training set size.
NUM_FEATURES = 1 << 17

# L2 penalty on the summed loss. It keeps the weights of rare terms near zero and weakens as the training set grows.
PENALTY = 2.0


def _with_features(cleaned: DataFrame, num_features: int) -> DataFrame:
    tokenized = cleaned.withColumn(
        "_tokens", tokens(F.coalesce("preprocessed", F.lit("")))
    )
    hashing_tf = HashingTF(
        inputCol="_tokens", outputCol="_features", numFeatures=num_features, binary=True
    )
    return hashing_tf.transform(tokenized)


def _fit(
    estimator: LogisticRegression | LinearRegression,
    examples: DataFrame,
    label_bounds: tuple[float, float],
    num_features: int,
) -> Model:
    """Fit ``estimator`` on the ``preprocessed`` and ``label`` columns.

    One empty-text example is added at each of the ``label_bounds`` as a prior, so fitting succeeds even if the
    training set is empty or has only one label value.
    """
    prior = examples.sparkSession.range(1, numPartitions=1).select(
        F.lit(""), F.explode(F.lit(list(label_bounds)))
    )
    num_rows = examples.count() + len(label_bounds)
    estimator.setParams(
        featuresCol="_features",
        predictionCol="_prediction",
        regParam=PENALTY / num_rows,
        standardization=False,
        aggregationDepth=aggregation_depth(examples),
        **CONVERGENCE_PARAMS,
    )
    labelled = examples.select("preprocessed", F.col("label").cast("double")).union(
        prior
    )
    with cached(
        _with_features(labelled, num_features).select("_features", "label")
    ) as training_df:
        return estimator.fit(cache_for_training(training_df))


def _null_if_no_text(value: Column) -> Column:
    return F.when(F.col("preprocessed").isNotNull(), value)


class HateClassifier:
    """Binary hate classifier. When called as a scorer, it sets ``score`` to ``1 - 2 * p_hate``."""

    repeatable = True

    def __init__(self, model: LogisticRegressionModel):
        self.model = model

    @classmethod
    def train(
        cls, examples: DataFrame, path: str, num_features: int = NUM_FEATURES
    ) -> "HateClassifier":
        """Train on ``preprocessed`` and a boolean ``label``, save to ``path`` and return the reloaded model."""
        estimator = LogisticRegression(
            probabilityCol="_probability", rawPredictionCol=""
        )
        _fit(estimator, examples, (0.0, 1.0), num_features).save(path)
        return cls.load(path)

    @classmethod
    def load(cls, path: str) -> "HateClassifier":
        """Load the model that :meth:`train` saved to ``path``."""
        return cls(LogisticRegressionModel.load(path))

    def with_probability(self, cleaned: DataFrame) -> DataFrame:
        """Add ``p_hate``, which is null only for rows with null text."""
        predictions = self.model.transform(
            _with_features(cleaned, self.model.numFeatures)
        )
        return predictions.select(
            *cleaned.columns,
            _null_if_no_text(vector_to_array("_probability")[1]).alias("p_hate"),
        )

    def __call__(self, cleaned: DataFrame) -> DataFrame:
        return (
            self.with_probability(cleaned)
            .withColumn("score", 1 - 2 * F.col("p_hate"))
            .drop("p_hate")
        )


class ScoreRegressor:
    """Linear regression model that predicts sentiment scores from text."""

    repeatable = True

    def __init__(self, model: LinearRegressionModel):
        self.model = model

    @classmethod
    def train(
        cls, examples: DataFrame, path: str, num_features: int = NUM_FEATURES
    ) -> "ScoreRegressor":
        """Train on ``preprocessed`` and a ``label`` in [-1, 1], save to ``path`` and return the reloaded model."""
        _fit(
            LinearRegression(solver="l-bfgs"), examples, (-1.0, 1.0), num_features
        ).save(path)
        return cls.load(path)

    @classmethod
    def load(cls, path: str) -> "ScoreRegressor":
        """Load the model that :meth:`train` saved to ``path``."""
        return cls(LinearRegressionModel.load(path))

    def __call__(self, cleaned: DataFrame) -> DataFrame:
        predictions = self.model.transform(
            _with_features(cleaned, self.model.numFeatures)
        )
        clipped = F.greatest(F.lit(-1.0), F.least("_prediction", F.lit(1.0)))
        return predictions.select(
            *cleaned.columns, _null_if_no_text(clipped).alias("score")
        )
