"""From scores to probabilities by isotonic regression.

Scores are first counted by value, so ties and repeats cost nothing.  The
regression pools values by range in parallel and joins the pools at the end.
Pools have ever higher bad rates, so there are far fewer of them than rows.
"""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit(scored: DataFrame, score: str = "score", label: str = "label") -> IsotonicRegressionModel:
    """The never falling mapping of scores to probabilities with the least
    squared error over rows with label 0 or 1; straight lines lie between
    neighbouring scores, and the ends go on beyond them."""
    by_value = scored.groupBy(F.col(score).alias("_value")).agg(
        F.count("*").cast("double").alias("_rows"), F.avg(label).alias("_rate"))
    return IsotonicRegression(featuresCol="_value", labelCol="_rate", weightCol="_rows", predictionCol="probability").fit(by_value)


def probabilities(scored: DataFrame, model: IsotonicRegressionModel, score: str = "score") -> DataFrame:
    """Add ``probability``."""
    return model.setFeaturesCol(score).transform(scored)
