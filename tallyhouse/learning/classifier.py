"""Binary classification with logistic regression."""

from __future__ import annotations

from pyspark.ml import Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.sources.scratch import materialize

# Spark sums gradients in a nondeterministic order. Rounding hides the floating-point noise, so
# the same training data gives the same probabilities.
_DECIMAL_PLACES = 6


def predict(
    training_df: DataFrame,
    label_column: str,
    encoder: Transformer,
    scoring_df: DataFrame,
    output_column: str,
) -> DataFrame:
    """Fit on ``training_df`` and add the positive-class probability to ``scoring_df``.

    ``encoder`` converts its input columns into the ``features`` vector. Identical training rows
    are collapsed into one weighted row. If either class is missing from the training data,
    ``output_column`` holds the Laplace-smoothed positive rate for every row.
    """
    label = F.col(label_column).cast("double").alias("label")
    weighted_df = materialize(
        training_df.groupBy(*encoder.getInputCols(), label).agg(
            F.count("*").alias("weight")
        )
    )
    class_counts = dict(weighted_df.groupBy("label").sum("weight").collect())
    if len(class_counts) < 2:
        return scoring_df.withColumn(
            output_column,
            F.lit((class_counts.get(1.0, 0) + 1) / (sum(class_counts.values()) + 2)),
        )
    estimator = LogisticRegression(weightCol="weight", regParam=1e-3, tol=1e-4)
    predictions = estimator.fit(encoder.transform(weighted_df)).transform(
        encoder.transform(scoring_df)
    )
    probability = F.round(vector_to_array(F.col("probability"))[1], _DECIMAL_PLACES)
    return predictions.select(*scoring_df.columns, probability.alias(output_column))
