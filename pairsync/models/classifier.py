"""Logistic regression over categorical and discretized numeric features."""

from collections.abc import Mapping
from typing import Self

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_repeat, col, get, lit

from pairsync.sources.scratch import materialize

# Size of the hashed feature space. Every categorical value maps to a coefficient, regardless of cardinality.
HASHED_FEATURES = 2**16
MAX_ITERATIONS = 25
REGULARIZATION = 0.003


class Classifier:
    """Predicts a label from 0 to ``classes`` - 1 from string ``categorical_features`` and rounded numeric ``measures``.

    Training rows are first aggregated by feature combination, so the optimiser iterates over weighted examples
    instead of the full dataset.
    """

    def __init__(
        self,
        categorical_features: Mapping[str, Column],
        measures: Mapping[str, Column],
        classes: int,
    ):
        self._evidence = {
            f"_{name}": value
            for name, value in {**categorical_features, **measures}.items()
        }
        self._hasher = FeatureHasher(
            numFeatures=HASHED_FEATURES,
            inputCols=list(self._evidence),
            outputCol="features",
        )
        self._labels = self._possible = range(classes)
        self._model: LogisticRegressionModel | None = None

    def fit(self, labelled: DataFrame) -> Self:
        """Fit on the ``label`` column. A class with no examples is never predicted, unless ``labelled`` is empty."""
        examples = materialize(
            labelled.withColumns(self._evidence)
            .groupBy(*self._evidence, "label")
            .count()
        )
        observed_labels = [
            row.label for row in examples.select("label").distinct().collect()
        ]
        self._possible = observed_labels or self._labels
        if len(observed_labels) > 1:
            estimator = LogisticRegression(
                family="multinomial",
                weightCol="count",
                maxIter=MAX_ITERATIONS,
                regParam=REGULARIZATION,
                tol=1e-4,
            )
            self._model = estimator.fit(self._hasher.transform(examples))
        return self

    def with_probabilities(self, rows: DataFrame) -> DataFrame:
        """Add ``probabilities``, an array with one entry per class."""
        if self._model is None:
            scored = rows.withColumn("_odds", array_repeat(lit(1.0), len(self._labels)))
        else:
            scored = self._model.transform(
                self._hasher.transform(rows.withColumns(self._evidence))
            )
            scored = scored.withColumn("_odds", vector_to_array(col("probability")))
        class_scores = [
            get("_odds", label) if label in self._possible else lit(0.0)
            for label in self._labels
        ]
        return scored.select(
            *rows.columns,
            array(*(score / sum(class_scores) for score in class_scores)).alias(
                "probabilities"
            ),
        )
