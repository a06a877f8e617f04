"""Training, persistence, scoring and evaluation of a logistic regression over numeric columns."""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    col,
    count,
    exp,
    floor,
    greatest,
    least,
    lit,
    when,
)

from cardsieve.storage import Location

log = logging.getLogger(__name__)

REGULARIZATION = 0.001

# Scores are rounded to this precision and clipped away from 0 and 1 to keep the log loss finite.
SCORE_DECIMALS = 6

# Number of equal-width score bins used to approximate ROC AUC.
QUALITY_BINS = 2000


@dataclass(frozen=True)
class Classifier:
    """Logistic regression weights by feature column, saved as JSON so they can be used outside Spark."""

    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(cls, train_df: DataFrame, feature_cols: Sequence[str]) -> Classifier:
        """Fit a model that predicts `label`. Return a constant model unless both classes are present."""
        if train_df.select("label").distinct().count() < 2:
            return cls(0.0, {})
        vectors_df = VectorAssembler(
            inputCols=list(feature_cols), outputCol="features"
        ).transform(train_df)
        model = LogisticRegression(regParam=REGULARIZATION).fit(vectors_df)
        return cls(
            model.intercept,
            dict(zip(feature_cols, model.coefficients.toArray().tolist())),
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Classifier:
        return cls(**json.loads(Location(spark, f"{folder}/model.json").read_bytes()))

    def save(self, spark: SparkSession, folder: str) -> None:
        Location(spark, f"{folder}/model.json").publish(
            json.dumps(asdict(self), indent=1)
        )

    def score(self) -> Column:
        """Return the predicted probability of label 1."""
        terms = (col(feature) * weight for feature, weight in self.weights.items())
        probability = 1 / (1 + exp(-sum(terms, lit(self.intercept))))
        epsilon = 10.0**-SCORE_DECIMALS
        clipped = least(greatest(probability, lit(epsilon)), lit(1 - epsilon))
        return bround(clipped, SCORE_DECIMALS)


@dataclass(frozen=True)
class EvaluationMetrics:
    """Binary classification metrics. A metric is None when it is undefined for the data."""

    rows: int
    positives: int
    mean_score: float | None
    log_loss: float | None
    roc_auc: float | None

    @classmethod
    def measure(cls, scored_df: DataFrame) -> EvaluationMetrics:
        likelihood = when(col("label") == 1, col("score")).otherwise(1 - col("score"))
        bins = (
            scored_df.groupBy(floor(col("score") * QUALITY_BINS))
            .agg(count("*"), F.sum("label"), F.sum("score"), -F.sum(F.log(likelihood)))
            .collect()
        )
        row_count = positives = 0
        score_sum = loss_sum = concordant_pairs = 0.0
        for _, bin_count, bin_positives, bin_score_sum, bin_loss_sum in sorted(bins):
            concordant_pairs += bin_positives * (
                row_count - positives + (bin_count - bin_positives) / 2
            )
            row_count = row_count + bin_count
            positives = positives + bin_positives
            score_sum = score_sum + bin_score_sum
            loss_sum = loss_sum + bin_loss_sum
        total_pairs = positives * (row_count - positives)
        return cls(
            row_count,
            positives,
            score_sum / row_count if row_count else None,
            loss_sum / row_count if row_count else None,
            concordant_pairs / total_pairs if total_pairs else None,
        )

    def report(self, spark: SparkSession, folder: str) -> None:
        """Log the metrics and save them in the model folder."""
        log.info("Held-out quality of the model in %s: %s", folder, self)
        Location(spark, f"{folder}/quality.json").publish(
            json.dumps(asdict(self), indent=1)
        )
